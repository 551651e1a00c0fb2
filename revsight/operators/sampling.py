"""Reproducible sampling, splitting and fold assignment.

Every draw is a hash of (purpose, seed, key) (see
:func:`revsight.functions.hashing.uniform`), so results do not depend on how
the input is partitioned and reruns give the same rows.

Exact-size selections (``sample_exact``, ``validation_holdout``) need the k
smallest rows by a per-row key. Rather than sorting everything into one task,
:func:`smallest_k_mask` narrows down the k-th key with a few histogram passes
over a cached single-column projection; each pass brings back at most a few
thousand bin counts, and only the final handful of boundary rows is ranked.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.functions.hashing import selection_key, uniform

SEED = 42

# Bits resolved per histogram pass (4,096 bins).
_BITS_PER_PASS = 12


def sample_fraction(df: DataFrame, rate: float, key: str = "review_id",
                    seed: int = SEED, purpose: str = "sample") -> DataFrame:
    """Bernoulli sample: each key is kept with probability ``rate``; rows
    sharing a key are kept or dropped together."""
    if not 0.0 <= rate <= 1.0:
        raise ValueError(f"sample rate must lie in [0, 1], got {rate}")
    if rate >= 1.0:
        return df
    if rate <= 0.0:
        return df.where(F.lit(False))
    return df.where(uniform(key, purpose, seed) < F.lit(rate))


def split_column(weights: dict[str, float] | None, key: str = "review_id",
                 seed: int = SEED, purpose: str = "split") -> Column:
    """A split name per row: split i owns the draws in [c_i, c_i + w_i) of the
    normalised cumulative weights. No weights: every row is 'general'."""
    if not weights:
        return F.lit("general")
    total = float(sum(weights.values()))
    if total <= 0 or any(w < 0 for w in weights.values()):
        raise ValueError(f"split weights must be non-negative with a positive sum: {weights}")
    u = uniform(key, purpose, seed)
    names = list(weights)
    cum, expr = 0.0, None
    for name in names[:-1]:
        cum += weights[name] / total
        cond = u < F.lit(cum)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))


def split_train_test(df: DataFrame, weights: dict[str, float] | None = None,
                     key: str = "review_id", seed: int = SEED) -> DataFrame:
    """Adds ``split``: 'train' / 'test' by weight (default 0.95 / 0.05)."""
    if weights is None:
        weights = {"train": 0.95, "test": 0.05}
    return df.withColumn("split", split_column(weights, key, seed))


def _in_range(keys: DataFrame, lo: int, width: int) -> DataFrame:
    """Rows of the single column ``_k`` in [lo, lo + 2**width)."""
    c = F.col("_k")
    cond = c >= F.lit(lo)
    if lo + (1 << width) < (1 << 63):
        cond = cond & (c < F.lit(lo + (1 << width)))
    return keys if lo == 0 and width >= 63 else keys.where(cond)


def _kth_key(keys: DataFrame, col: str, k: int) -> tuple[int, int, int]:
    """(v, below, ties): the k-th smallest value v (1-based) of the
    non-negative bigint column ``col``, the number of values below v and the
    number equal to it."""
    ks = keys.select(F.col(col).alias("_k"))
    lo, width, below, ties = 0, 63, 0, 0
    while width:
        shift = max(0, width - _BITS_PER_PASS)
        bins = (_in_range(ks, lo, width).groupBy(F.shiftright(F.col("_k") - F.lit(lo), shift).alias("b"))
                .count().collect())
        for b, ties in sorted((int(r["b"]), int(r["count"])) for r in bins):
            if below + ties >= k:
                lo, width = lo + (b << shift), shift
                break
            below += ties
        else:
            raise ValueError("k exceeds the number of keys")
    return lo, below, ties


def smallest_k_mask(df: DataFrame, key: Column, k: int, rows: int | None = None) -> DataFrame:
    """``df`` with boolean ``_selected`` true on exactly ``min(k, rows)``
    rows: those with the smallest ``key`` (a non-negative bigint).

    Rows tying at the boundary value are identical rows (see
    :func:`revsight.functions.hashing.selection_key`), so which copies are
    taken does not change the result; only that group is numbered."""
    keyed = df.withColumn("_key", key)
    n = keyed.count() if rows is None else rows
    if k >= n:
        return df.withColumn("_selected", F.lit(True))
    if k <= 0:
        return df.withColumn("_selected", F.lit(False))
    narrow = keyed.select("_key").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        v, below, ties = _kth_key(narrow, "_key", k)
    finally:
        narrow.unpersist()
    take = k - below
    if take >= ties:
        return keyed.withColumn("_selected", F.col("_key") <= F.lit(v)).drop("_key")
    rest = keyed.where(F.col("_key") != F.lit(v)).withColumn("_selected", F.col("_key") < F.lit(v))
    tie = keyed.where(F.col("_key") == F.lit(v)).withColumn(
        "_selected", F.row_number().over(Window.partitionBy("_key").orderBy("_key")) <= F.lit(take))
    return rest.unionByName(tie).drop("_key")


def row_selection_key(df: DataFrame, key: str, purpose: str, seed: int) -> Column:
    return selection_key(key, purpose, seed, *df.columns)


def sample_exact(df: DataFrame, n: int, key: str = "review_id", seed: int = SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, chosen by the keyed draw; a repeated
    input row can be drawn up to as often as it occurs."""
    marked = smallest_k_mask(df, row_selection_key(df, key, "exact", seed), n)
    return marked.where("_selected").drop("_selected")


def validation_holdout(df: DataFrame, fraction: float = 0.9, key: str = "review_id",
                       seed: int = SEED) -> DataFrame:
    """Adds ``holdout``: exactly ``round(fraction * rows)`` rows (half to even)
    are 'train', the rest 'validation'."""
    n = df.count()
    k = int(round(fraction * n))
    marked = smallest_k_mask(df, row_selection_key(df, key, "holdout", seed), k, rows=n)
    return (marked.withColumn("holdout", F.when(F.col("_selected"), "train").otherwise("validation"))
                  .drop("_selected"))


def sample_complement(df: DataFrame, sample: DataFrame, key: str = "review_id") -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``sample``."""
    keys = sample.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(keys, key, "left_anti")


def stratified_folds(df: DataFrame, label: str = "label", k: int = 5,
                     key: str = "review_id", seed: int = SEED,
                     shards: int = 256) -> DataFrame:
    """Adds ``fold`` in 0..k-1, with fold sizes of each label equal to within
    one row.

    Rows are spread over ``shards`` hash shards, so that no window holds all
    rows of a label; within a (label, shard) group rows are numbered
    by the keyed draw, and each group starts where the previous group of the
    same label stopped, counting modulo k."""
    ordered = (df.withColumn("_fk", row_selection_key(df, key, "fold", seed))
                 .withColumn("_shard", F.pmod(F.col("_fk"), F.lit(shards)).cast("int")))
    sizes = ordered.groupBy(label, "_shard").count()
    # Start offsets per (label, shard): a running total over a table of at
    # most (labels x shards) rows.
    offsets = sizes.withColumn(
        "_start", F.coalesce(F.sum("count").over(
            Window.partitionBy(label).orderBy("_shard")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("count")
    w = Window.partitionBy(label, "_shard").orderBy("_fk")
    numbered = ordered.withColumn("_rn", F.row_number().over(w))
    out = numbered.join(offsets, [label, "_shard"], "left")
    return (out.withColumn("fold", F.pmod(F.col("_start") + F.col("_rn") - 1, F.lit(k)).cast("int"))
               .drop("_fk", "_shard", "_rn", "_start"))
