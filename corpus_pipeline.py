"""From raw documents to training sequences, in five stages.

Each stage reads what the one before it wrote as Parquet. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.benchmark_overlap import benchmark_leaks
from revsight.llm.line_spread import drop_shared_lines
from revsight.llm.sequence_packing import pack_documents
from revsight.llm.similarity_join import near_duplicates
from revsight.llm.tables import corpus_table, staged
from revsight.llm.toxicity import fit_toxicity, score_toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in the only column of ``rejected``."""
    gone = rejected.toDF("rejected_id").distinct()
    return docs.join(gone, docs["doc_id"] == gone["rejected_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely than not toxic go."""
    model = fit_toxicity(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "labels"))
    return _without(docs, score_toxicity(docs, model).where("score >= 0.5").select("doc_id"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that many sites share go, but for the first document that has them."""
    return drop_shared_lines(docs).select(docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays."""
    return _without(docs, near_duplicates(docs).where("class_id <> doc_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return _without(docs, benchmark_leaks(docs, corpus_table(spark, sf_dir, "benchmark")).select("doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What is left is cut and packed into sequences of 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a dataset folder; the packed pieces."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
