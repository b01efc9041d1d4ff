"""Hadoop file-system access for snapshot publication.

Everything that touches storage metadata (exists, list, rename, delete) goes through this module,
so the one non-public handle it needs (``spark._jvm``) lives in a single place. Paths are any
Hadoop-compatible URI: ``file:``, ``hdfs:``, ``s3a:``, ``abfs:`` and so on.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class FileEntry:
    path: str
    size: int
    modified_ms: int
    is_dir: bool


class Storage:
    """Thin wrapper over ``org.apache.hadoop.fs.FileSystem`` for one Spark session."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _path(self, uri: str):
        return self._jvm.org.apache.hadoop.fs.Path(uri)

    def _fs(self, uri: str):
        return self._path(uri).getFileSystem(self._conf)

    def qualify(self, uri: str) -> str:
        """Fully qualified form of ``uri`` (scheme, authority, normalised slashes)."""
        p = self._path(uri)
        return str(self._fs(uri).makeQualified(p).toString())

    def exists(self, uri: str) -> bool:
        return bool(self._fs(uri).exists(self._path(uri)))

    def is_dir(self, uri: str) -> bool:
        fs = self._fs(uri)
        p = self._path(uri)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def mkdirs(self, uri: str) -> None:
        self._fs(uri).mkdirs(self._path(uri))

    def list_dir(self, uri: str) -> list[FileEntry]:
        fs = self._fs(uri)
        out = []
        for st in fs.listStatus(self._path(uri)):
            out.append(FileEntry(str(st.getPath().toString()), int(st.getLen()),
                                 int(st.getModificationTime()), bool(st.isDirectory())))
        return out

    def list_files(self, uri: str) -> list[FileEntry]:
        """All files below ``uri``, recursively."""
        fs = self._fs(uri)
        it = fs.listFiles(self._path(uri), True)
        out = []
        while it.hasNext():
            st = it.next()
            out.append(FileEntry(str(st.getPath().toString()), int(st.getLen()),
                                 int(st.getModificationTime()), False))
        return out

    def data_files(self, uri: str) -> list[FileEntry]:
        """Files Spark would read as data: not hidden (``_`` or ``.``) at any level below ``uri``."""
        root = self.qualify(uri).rstrip("/")
        out = []
        for f in self.list_files(uri):
            rel = self.qualify(f.path)[len(root):].strip("/")
            if not any(part.startswith(("_", ".")) for part in rel.split("/")):
                out.append(f)
        return out

    def rename(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``; ``dst`` must not exist. Raises on any failure.

        Hadoop moves ``src`` *inside* ``dst`` when ``dst`` is an existing directory and still
        returns true, so the destination is checked before and after.
        """
        fs = self._fs(src)
        if fs.exists(self._path(dst)):
            raise FileExistsError(f"rename target already exists: {dst}")
        ok = fs.rename(self._path(src), self._path(dst))
        if not ok or not fs.exists(self._path(dst)) or fs.exists(self._path(src)):
            raise OSError(f"rename failed: {src} -> {dst}")

    def copy(self, src: str, dst: str) -> str:
        """Copy one small file to ``dst``, which must not exist, and return ``dst``."""
        if self.exists(dst):
            raise FileExistsError(f"copy target already exists: {dst}")
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            self._fs(src), self._path(src), self._fs(dst), self._path(dst), False, self._conf)
        return dst

    def set_modified(self, uri: str, modified_ms: int) -> None:
        """Set a file's modification time (file sources read new files oldest first)."""
        self._fs(uri).setTimes(self._path(uri), int(modified_ms), -1)

    def delete_own(self, uri: str) -> None:
        """Delete a path that this process created itself during the current run."""
        self._fs(uri).delete(self._path(uri), True)

    def has_marker(self, uri: str) -> bool:
        return self.exists(join(uri, SUCCESS_MARKER))

    def _catalog_utils(self):
        return self._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils

    def escape_path_name(self, value: str) -> str:
        """A partition value as Spark writes it in a ``key=value`` directory name."""
        return str(self._catalog_utils().escapePathName(value))

    def partition_value(self, directory: str) -> str | None:
        """The value of a ``key=value`` directory name; null for Spark's null partition."""
        value = directory.split("=", 1)[1]
        if value == "__HIVE_DEFAULT_PARTITION__":
            return None
        return str(self._catalog_utils().unescapePathName(value))


def join(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def parent_and_name(uri: str) -> tuple[str, str]:
    stripped = uri.rstrip("/")
    idx = stripped.rfind("/")
    return stripped[:idx], stripped[idx + 1:]


def overlaps(storage: Storage, a: str, b: str) -> bool:
    """True when ``a`` and ``b`` are equal or one contains the other."""
    qa = storage.qualify(a).rstrip("/") + "/"
    qb = storage.qualify(b).rstrip("/") + "/"
    return qa.startswith(qb) or qb.startswith(qa)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def work_root(spark: SparkSession) -> str:
    """Shared scratch folder for job outputs: the session's ``spark.checkpoint.dir``.

    On a cluster this must be a shared, durable location named by the deployment. Only a
    local-mode session without the setting gets a fresh local folder, which is then also set as
    the session's checkpoint directory.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if configured:
        if not context_dir:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    local = tempfile.mkdtemp(prefix="dualsite-work-")
    spark.sparkContext.setCheckpointDir(local)
    return os.path.abspath(local)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work root for one job run."""
    return join(work_root(spark), unique_name(label))
