"""Session helpers: Hadoop file-system access and shared scratch folders.

Jobs that must cut lineage or stage intermediate state write under the folder
that the cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Whether a query's shuffle files are removed as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster it must be configured (``spark.checkpoint.dir``). A
    single-machine session (``local[...]`` master) without one gets a fresh
    private folder, since there the local disk is the only storage."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, object store or a mounted volume) before running this job")
        root = tempfile.mkdtemp(prefix="revsight-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the folder named by spark.checkpoint.dir."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(checkpoint_root(spark))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/revsight/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and
    read it back: later steps neither compute it again nor depend on the
    executors that did. The shuffle files of the write are released with its end.
    ``schema`` names other types that are stored alike."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(schema or df.schema).parquet(path)


class HadoopFS:
    """Thin access to the Hadoop FileSystem of a path (local, HDFS, s3a, ...)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._path_cls(path)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._p(path)))

    def is_dir(self, path: str) -> bool:
        return bool(self.fs.exists(self._p(path)) and self.fs.getFileStatus(self._p(path)).isDirectory())

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(self._p(path)))

    def rename(self, path: str, to: str) -> None:
        """Give a path that this process wrote in the same run its final name."""
        if not self.fs.rename(self._p(path), self._p(to)):
            raise OSError(f"can't rename {path} to {to}")

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self._p(path))

    def write_text(self, path: str, text: str, overwrite: bool = False) -> bool:
        """Create a small text file; False if it exists and overwrite is off."""
        try:
            out = self.fs.create(self._p(path), overwrite)
        except Exception as exc:  # the file exists (FileAlreadyExistsException)
            if "AlreadyExists" in str(exc) or "already exists" in str(exc):
                return False
            raise
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete(self, path: str) -> None:
        """Remove a path this process created in the same run."""
        self.fs.delete(self._p(path), True)
