"""Access to the corpus tables of a dataset folder, and steps that several
operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.session import staged

__all__ = ["corpus_table", "fresh_name", "in_holdout", "labelled_sample", "staged"]


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` (Parquet file or folder) of the dataset in ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_holdout(doc_id: Column) -> Column:
    """Whether a document is in the fifth of the corpus that no classifier learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts and 0/1 labels of at most ``max_rows`` labelled documents outside
    the holdout, drawn by hash of the id: columns ``text`` and ``label``."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~in_holdout(F.col("doc_id")))
              .select(F.col("doc_id").alias("chosen_id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(max_rows))
    # At most max_rows pairs of numbers: small enough for every executor.
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
            .select(F.coalesce("text", F.lit("")).alias("text"), "label"))
