"""Behavioural models over transactions and the job log: segments, anomaly scores, volume
forecasts and sync-failure prediction.

Every model is fitted on Spark: features are grouped aggregations (map-side combined, so a hot
account costs one partial row per task), and the learners are Spark ML estimators or closed-form
least squares expressed as aggregates. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dualsite.functions.rules import OUTFLOW_TYPES, TRANSACTION_TYPES, cents, txn_date
from dualsite.operators.runs import INGEST_WAIT_SECONDS, unique_tries
from dualsite.sources.storage import work_root

# Six-hour parts of the day used for the timing profile: night, morning, afternoon, evening.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def _hour() -> F.Column:
    return F.substring("transaction_timestamp", 12, 2).cast("int")


def account_profiles(clean: DataFrame) -> DataFrame:
    """Per account: volume, value, type mix and timing mix of its clean transactions."""
    n = F.count(F.lit(1))
    typ = F.col("transaction_type")
    part = F.floor(_hour() / 6)
    return clean.groupBy("account_number").agg(
        n.alias("txn_count"),
        (F.sum(cents()) / 100).alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.count_distinct(txn_date()).alias("active_days"),
        *[(F.count_if(typ == t) / n).alias(f"{t.lower()}_share") for t in TRANSACTION_TYPES],
        *[(F.count_if(part == i) / n).alias(f"{p}_share") for i, p in enumerate(DAY_PARTS)])


def _materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder, so iterative fitting reads the
    features instead of recomputing them from the transactions, and a lost executor does not
    replay the whole lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Fitting stops on convergence, far below this.
MAX_ITERATIONS = 1000


def _require_convergence(iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the model did not converge in {MAX_ITERATIONS} iterations")


PROFILE_FEATURES = (["txn_count", "total_amount", "avg_amount", "active_days"]
                    + [f"{t.lower()}_share" for t in TRANSACTION_TYPES]
                    + [f"{p}_share" for p in DAY_PARTS])


def account_segments(clean: DataFrame, accounts: DataFrame, k: int = 5,
                     seed: int = 7) -> DataFrame:
    """Cluster accounts into ``k`` behavioural segments with k-means on standardised profiles.

    Volume and value enter as logarithms so a few very large accounts do not define the
    segments alone; the account kind from the master list is one-hot encoded. Returns one row
    per account with its segment, distance to the segment centre and the profile used.
    """
    profiles = account_profiles(clean)
    kinds = accounts.select("account_number", "account_kind")
    data = _materialized(profiles.join(kinds, "account_number", "left")
                         .withColumn("account_kind", F.coalesce("account_kind", F.lit("UNKNOWN")))
                         .withColumn("log_count", F.log1p("txn_count"))
                         .withColumn("log_total", F.log1p("total_amount")))
    numeric = ["log_count", "log_total", "avg_amount", "active_days"] + PROFILE_FEATURES[4:]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="account_kind", outputCol="kind_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["kind_index"], outputCols=["kind_vec"]),
        VectorAssembler(inputCols=numeric + ["kind_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=MAX_ITERATIONS),
    ])
    model = pipeline.fit(data)
    _require_convergence(model.stages[-1].summary.numIter)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(data)
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    features = vector_to_array("features")
    distance = F.sqrt(F.aggregate(
        F.zip_with(features, F.element_at(centre_col, F.col("segment") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return scored.select("account_number", F.col("segment").cast("int").alias("segment"),
                         distance.alias("distance"), "account_kind", *PROFILE_FEATURES)


def transaction_anomaly_scores(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score each clean transaction by how unusual it is for its own account.

    Four parts: ``amount_z`` (distance of the amount from the account's mean in standard
    deviations), ``type_rarity`` (one minus the account's share of that type), ``time_rarity``
    (one minus the account's share of that part of the day) and ``limit_excess`` (how far an
    outflow alone exceeds the account's daily limit, as a fraction of the limit; 0 without a
    limit or below it). ``score`` is ``|amount_z|`` plus the other three; accounts with one
    transaction have ``amount_z`` 0.

    The per-account statistics come from one aggregation joined back to the rows; adaptive
    execution sees that table's real size after its shuffle, broadcasts it when small and
    otherwise splits a hot account's partition in the sort-merge join. The daily limits join the
    statistics first, so the rows are joined once.
    """
    typ = F.col("transaction_type")
    part = F.floor(_hour() / 6).cast("int")
    n = F.count(F.lit(1))
    stats = clean.groupBy("account_number").agg(
        n.alias("n"), F.avg("amount").alias("mean"), F.stddev_pop("amount").alias("sd"),
        *[(F.count_if(typ == t) / n).alias(f"type_{t}") for t in TRANSACTION_TYPES],
        *[(F.count_if(part == i) / n).alias(f"part_{i}") for i in range(len(DAY_PARTS))])
    rows = clean.select("transaction_id", "account_number", "transaction_type", "amount",
                        "transaction_timestamp", part.alias("part"))
    limits = accounts.select("account_number", "daily_limit")
    joined = rows.join(stats.join(limits, "account_number", "left"), "account_number")
    type_share = F.coalesce(*[F.when(typ == t, F.col(f"type_{t}")) for t in TRANSACTION_TYPES],
                            F.lit(0.0))
    part_share = F.coalesce(*[F.when(F.col("part") == i, F.col(f"part_{i}"))
                              for i in range(len(DAY_PARTS))], F.lit(0.0))
    z = F.when(F.col("sd") > 0, (F.col("amount") - F.col("mean")) / F.col("sd")).otherwise(0.0)
    limit = F.col("daily_limit")
    excess = F.coalesce(F.when(typ.isin(*OUTFLOW_TYPES) & (limit > 0),
                               F.greatest(F.col("amount") / limit - 1, F.lit(0.0))), F.lit(0.0))
    return joined.select(
        "transaction_id", "account_number", "transaction_type", "amount",
        "transaction_timestamp", z.alias("amount_z"), (1 - type_share).alias("type_rarity"),
        (1 - part_share).alias("time_rarity"), excess.alias("limit_excess"),
        (F.abs(z) + (1 - type_share) + (1 - part_share) + excess).alias("score"))


def daily_volume_forecast(clean: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Per type, forecast daily count and amount for the ``horizon_days`` after the last
    observed day, with a least-squares linear trend over the observed days.

    Each type's fit is closed-form from five sums (n, Σx, Σy, Σxy, Σx²) over its daily
    totals, so the whole fit is two aggregations; days without transactions count as zero.
    """
    daily = (clean.groupBy("transaction_type", txn_date().alias("d"))
             .agg(F.count(F.lit(1)).cast("double").alias("cnt"),
                  (F.sum(cents()) / 100).cast("double").alias("amt")))
    first, last = daily.agg(F.min("d")).scalar(), daily.agg(F.max("d")).scalar()
    grid = (daily.select("transaction_type").distinct()
            .select("transaction_type", F.explode(F.sequence(first, last)).alias("d"))
            .join(daily, ["transaction_type", "d"], "left")
            .select("transaction_type", "d", F.datediff("d", first).cast("double").alias("x"),
                    F.coalesce("cnt", F.lit(0.0)).alias("cnt"),
                    F.coalesce("amt", F.lit(0.0)).alias("amt"),
                    first.alias("first"), last.alias("last")))
    fits = grid.groupBy("transaction_type", "first", "last").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum("cnt").alias("sc"), F.sum(F.col("x") * F.col("cnt")).alias("sxc"),
        F.sum("amt").alias("sa"), F.sum(F.col("x") * F.col("amt")).alias("sxa"))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")

    def slope(sy: str, sxy: str) -> F.Column:
        return F.when(den != 0, (F.col("n") * F.col(sxy) - F.col("sx") * F.col(sy)) / den).otherwise(0.0)

    fitted = fits.select("transaction_type", "first", "last", "n",
                         slope("sc", "sxc").alias("bc"), slope("sa", "sxa").alias("ba"),
                         "sx", "sc", "sa")
    fitted = (fitted.withColumn("ac", (F.col("sc") - F.col("bc") * F.col("sx")) / F.col("n"))
              .withColumn("aa", (F.col("sa") - F.col("ba") * F.col("sx")) / F.col("n")))
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("h"))
    x = F.datediff("last", "first") + F.col("h")
    return ahead.select(
        "transaction_type", F.date_add("last", F.col("h")).alias("forecast_date"),
        F.greatest(F.col("ac") + F.col("bc") * x, F.lit(0.0)).alias("forecast_count"),
        F.greatest(F.col("aa") + F.col("ba") * x, F.lit(0.0)).alias("forecast_amount"))


def sync_try_features(runs: DataFrame, files: DataFrame) -> DataFrame:
    """One row per sync try with features known when it starts and its logged outcome.

    Every feature comes from facts dated at or before the start (the slot's time for a try that never
    started): ended tries of the dataset, that slot's ingest if it has finished, and primary files
    written on earlier days. Per dataset, tries and facts stand on one timeline with running sums;
    files count on it once a day.
    """
    tries = unique_tries(runs)
    begins = F.coalesce("started_at", "scheduled_for")
    ingested = (tries.where((F.col("job_name") == "ingest") & (F.col("state") == "success"))
                .groupBy("dataset", "scheduled_for").agg(F.min("finished_at").alias("ingested_at")))
    sync = tries.where(F.col("job_name") == "sync")
    asked = sync.join(ingested, ["dataset", "scheduled_for"], "left").select(
        "dataset", begins.alias("at"),
        F.struct("run_id", "scheduled_for", "try_number", "ingested_at", "state").alias("asked"))
    # Some tries are logged as finished before they started; their outcome has no date to go by.
    ended = (sync.where(F.col("state").isin("success", "failed") & (F.col("finished_at") > begins))
             .groupBy("dataset", F.col("finished_at").alias("at"))
             .agg(F.count_if(F.col("state") == "failed").alias("failures"), F.count("*").alias("ended")))
    next_day = F.date_add(F.to_date("modified_at"), 1).cast("timestamp_ntz")
    written = (files.where((F.col("site") == "primary-dc") & ~F.col("is_marker"))
               .groupBy("dataset", next_day.alias("at"))
               .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")))
    timeline = asked.unionByName(ended, allowMissingColumns=True).unionByName(written, allowMissingColumns=True)
    upto = Window.partitionBy("dataset").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = timeline.select("dataset", "at", "asked", *[
        F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in ("failures", "ended", "files", "bytes")])
    known = known.where(F.col("asked").isNotNull()).select("*", "asked.*")
    in_time = F.col("ingested_at") <= F.col("scheduled_for") + F.make_dt_interval(secs=F.lit(INGEST_WAIT_SECONDS))
    finished = F.coalesce(F.col("ingested_at") <= F.col("at"), F.lit(False))
    return known.select(
        "run_id", "dataset", "scheduled_for", "try_number",
        F.coalesce((finished & in_time).cast("double"), F.lit(0.0)).alias("gate_open"),
        F.when(finished, F.expr("timestampdiff(SECOND, scheduled_for, ingested_at)")).otherwise(-1)
        .cast("double").alias("ingest_seconds"),
        ((F.col("failures") + 1) / (F.col("ended") + 2)).alias("prior_failure_rate"),
        F.log1p("files").alias("log_files"), F.log1p("bytes").alias("log_bytes"),
        F.dayofweek("scheduled_for").cast("double").alias("weekday"),
        "state", (F.col("state") == "failed").cast("double").alias("label"))


FAILURE_FEATURES = ["try_number", "gate_open", "ingest_seconds", "prior_failure_rate",
                    "log_files", "log_bytes", "weekday"]


def sync_failure_prediction(runs: DataFrame, files: DataFrame,
                            train_fraction: float = 0.7) -> DataFrame:
    """Logistic-regression failure probability for every sync try.

    Trained on ended tries of the earliest ``train_fraction`` of slots (a time split, so the model never
    learns from the future of what it scores); every try is scored and marked as train or test.
    """
    feats = _materialized(sync_try_features(runs, files).withColumn(
        "try_number", F.col("try_number").cast("double")))
    slot_time = F.unix_micros(F.col("scheduled_for").cast("timestamp"))
    cutoff = (feats.select("scheduled_for").distinct()
              .agg(F.percentile_approx(slot_time, train_fraction, 10000)).scalar())
    split = feats.withColumn("split", F.when(slot_time <= cutoff, "train").otherwise("test"))
    assembler = VectorAssembler(inputCols=FAILURE_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1,
                            elasticNetParam=0.0, maxIter=MAX_ITERATIONS)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(
        split.where((F.col("split") == "train") & F.col("state").isin("success", "failed")))
    scale, fitted = model.stages[1], model.stages[2]
    _require_convergence(fitted.summary.totalIterations)
    # Score with built-in expressions from the fitted weights: no model object is shipped to
    # the tasks, only one weight, mean and scale per feature.
    margin = F.lit(float(fitted.intercept))
    for name, w, mu, sd in zip(FAILURE_FEATURES, fitted.coefficients.toArray(),
                               scale.mean.toArray(), scale.std.toArray()):
        if sd > 0:
            margin = margin + F.lit(float(w)) * (F.col(name) - F.lit(float(mu))) / F.lit(float(sd))
    p_fail = 1 / (1 + F.exp(-margin))
    return split.select("run_id", "dataset", "scheduled_for",
                        F.col("try_number").cast("int").alias("try_number"), "split",
                        p_fail.alias("failure_probability"),
                        (p_fail >= 0.5).alias("predicted_failure"), "state")
