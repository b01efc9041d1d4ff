"""Program for spark-submit that runs the ingest and sync jobs; see dualsite.plans.site_jobs."""

from dualsite.plans.site_jobs import main

if __name__ == "__main__":
    main()
