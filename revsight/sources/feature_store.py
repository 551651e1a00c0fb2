"""The versioned feature store: Parquet under ``<output_path>/<tag>``, one
folder per split (``train``, ``test``, ``general``), so a reader of one split
never touches the others. A tag is written once and never overwritten."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.session import HadoopFS


def tag_path(output_path: str, tag: str) -> str:
    if not tag or "/" in tag:
        raise ValueError(f"invalid feature tag {tag!r}")
    return f"{output_path.rstrip('/')}/{tag}"


def refuse_existing_tag(spark: SparkSession, output_path: str, tag: str) -> str:
    """The tag's folder; an error if it exists already (checked before any work)."""
    path = tag_path(output_path, tag)
    if HadoopFS(spark, path).exists(path):
        raise FileExistsError(f"feature tag {tag!r} already exists at {path}")
    return path


def write_features(df: DataFrame, output_path: str, tag: str) -> str:
    """Write a table with a ``split`` column; fails if the tag exists."""
    path = tag_path(output_path, tag)
    df.write.mode("errorifexists").partitionBy("split").parquet(path)
    fs = HadoopFS(df.sparkSession, path)
    for name in fs.list_names(path):
        if name.startswith("split="):
            fs.rename(f"{path}/{name}", f"{path}/{name.removeprefix('split=')}")
    return path


def splits(spark: SparkSession, output_path: str, tag: str) -> list[str]:
    path = tag_path(output_path, tag)
    fs = HadoopFS(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"unknown feature tag {tag!r} under {output_path}")
    return [n for n in fs.list_names(path) if fs.is_dir(f"{path}/{n}") and not n.startswith(("_", "."))]


def read_all(spark: SparkSession, output_path: str, tag: str) -> DataFrame:
    """All stored rows of a tag, with the name of their split in ``split``."""
    path = tag_path(output_path, tag)
    parts = [spark.read.parquet(f"{path}/{name}").withColumn("split", F.lit(name)) for name in splits(spark, output_path, tag)]
    return functools.reduce(DataFrame.unionByName, parts)


def read_split(spark: SparkSession, output_path: str, tag: str, split: str) -> DataFrame:
    """The stored rows of one split, without the ``split`` column.

    Fails on an unknown tag or split, and when the train and test folders of
    the tag do not hold the same columns."""
    path = tag_path(output_path, tag)
    names = splits(spark, output_path, tag)
    if split not in names:
        raise FileNotFoundError(f"feature tag {tag!r} has no split {split!r} (has {names})")
    if "train" in names and "test" in names:
        train_cols = spark.read.parquet(f"{path}/train").schema.fieldNames()
        test_cols = spark.read.parquet(f"{path}/test").schema.fieldNames()
        if train_cols != test_cols:
            raise ValueError(f"train and test columns differ: {train_cols} vs {test_cols}")
    return spark.read.parquet(f"{path}/{split}")
