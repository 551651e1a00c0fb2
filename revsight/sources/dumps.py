"""Loading raw JSON Lines dumps, in which some lines may be damaged.

Lines are parsed with a declared schema. A line that isn't a JSON object, or has text where a number
belongs, gives no row; it is kept as it is, with the name of its file, so that it can be mended and loaded later.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``lines`` (column ``value``) with ``row``, NULL for malformed ones. Blank lines are left out,
    absent keys are NULL, and unknown keys are ignored."""
    damaged = "malformed_line"
    # Only an object can be a row: other JSON values would pass as rows of NULLs.
    whole = F.from_json("value", T.StructType([*schema.fields, T.StructField(damaged, T.StringType())]),
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": damaged})
    return (lines.where(F.trim(F.translate("value", "\t\r", "  ")) != "").withColumn("row", whole)
            .withColumn("row", F.when(F.col(f"row.{damaged}").isNull() & F.col("value").rlike(r"^\s*\{"), F.col("row").dropFields(damaged))))


def load_dump(spark: SparkSession, path: str, schema: T.StructType, table_path: str, quarantine_path: str) -> DataFrame:
    """Load the dump at ``path`` (a file or folder of JSON Lines). Well-formed lines are written as Parquet to
    ``table_path``, malformed ones (``file``, ``line``) to ``quarantine_path``. Returns one row with the numbers
    of ``loaded`` and ``malformed`` lines."""
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"))
    parsed = parse_lines(lines, schema).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.where("row is not null").select("row.*").write.parquet(table_path)
        parsed.where("row is null").select("file", F.col("value").alias("line")).write.parquet(quarantine_path)
    finally:
        parsed.unpersist()
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias(name)) for p, name in ((table_path, "loaded"), (quarantine_path, "malformed"))]
    return counts[0].join(counts[1], how="inner")  # one row each


def load_dumps(spark: SparkSession, sources: dict[str, tuple[str, T.StructType]], root: str) -> DataFrame:
    """Load several dumps (name: path and schema) into ``tables/<name>`` and ``quarantine/<name>`` under ``root``.
    Returns ``dump, loaded, malformed``, which is stored as ``report``, too."""
    report = None
    for name, (path, schema) in sources.items():
        found = load_dump(spark, path, schema, f"{root}/tables/{name}", f"{root}/quarantine/{name}").select(F.lit(name).alias("dump"), "loaded", "malformed")
        report = found if report is None else report.unionAll(found)
    report.write.parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")
