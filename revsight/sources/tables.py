"""Readers for the raw tables of one dataset folder.

A dataset folder holds one table per name, either ``<name>.parquet`` (file or
folder of Parquet) or ``<name>.json`` (JSON Lines). Each reader applies the
declared schema from :mod:`revsight.sources.schemas`; JSON is never inferred.
A JSON line that cannot be parsed ends the job with an error that shows it, or is
left out if ``skip_malformed`` is set; it never becomes a row of NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsight.session import HadoopFS
from revsight.sources.schemas import FEEDBACK_SCHEMAS


class ReviewTables:
    """The raw tables of one dataset: ``reviews``, ``users``, ``review_feed``,
    ``review_langs`` and ``predictions``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 skip_malformed: bool = False):
        if fmt not in ("parquet", "json"):
            raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'json'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.json_mode = "DROPMALFORMED" if skip_malformed else "FAILFAST"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        schema = FEEDBACK_SCHEMAS[name]
        reader = self.spark.read.schema(schema)
        if self.fmt == "json":
            return reader.option("mode", self.json_mode).json(self.path(name))
        return reader.parquet(self.path(name))

    def reviews(self) -> DataFrame:
        return self.read("reviews")

    def users(self) -> DataFrame:
        return self.read("users")

    def review_feed(self) -> DataFrame:
        return self.read("review_feed")

    def review_langs(self) -> DataFrame:
        return self.read("review_langs")

    def predictions(self) -> DataFrame:
        return self.read("predictions")

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The same table read incrementally with Structured Streaming."""
        reader = self.spark.readStream.schema(FEEDBACK_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path = self.path(name)
        if not HadoopFS(self.spark, path).is_dir(path):
            # The file source reads folders or globs; a single-file table is
            # read through a glob that matches only that file.
            path = path[:-1] + "[" + path[-1] + "]"
        return reader.option("mode", self.json_mode).json(path) if self.fmt == "json" else reader.parquet(path)
