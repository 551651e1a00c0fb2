"""Dataset profiles: summaries, histograms, box-plot numbers, correlations,
missing values and per-class statistics.

Each profile reads its rows once or twice for all requested columns (never a
job per column) and returns a small long-form table. A value is missing when it is
NULL or, for floating-point columns, NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revsight.operators.ranks import running_totals
from revsight.session import staged

QUARTILES = (0.25, 0.5, 0.75)


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def present_value(df: DataFrame, col: str) -> Column:
    """The column as double, NULL where it is NULL or NaN."""
    c = F.col(col).cast("double")
    if isinstance(_types(df)[col], (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(F.col(col)), c)
    return c


def is_missing(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    if isinstance(_types(df)[col], (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of any numeric type, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def column_family(df: DataFrame, pattern: str = "compliment") -> list[str]:
    """Columns whose name contains ``pattern``."""
    return [c for c in df.columns if pattern in c]


def _unpivot(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def _present_frame(df: DataFrame, columns: list[str]) -> DataFrame:
    """One double column ``_v<i>`` per requested column, NULL when missing."""
    return df.select(*[present_value(df, c).alias(f"_v{i}") for i, c in enumerate(columns)])


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, n): how often each value occurs; missing ones are counted as NULL."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), present_value(df, c).alias("value")) for c in columns])
    return df.select(F.inline_outer(pairs)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def value_ranks(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, n, upto, total) of the present values: ``upto`` values are no greater, out of ``total``."""
    ranked = staged(running_totals(value_counts(df, columns).where("value is not null"), "column", ["value"], {"upto": "n"}), "ranks")
    # One row for each column of the table: always small.
    return ranked.join(F.broadcast(ranked.groupBy("column").agg(F.max("upto").alias("total"))), "column")


def _for_all(df: DataFrame, columns: list[str], stats: DataFrame, counted: str) -> DataFrame:
    """``stats`` with a row for columns without values, too."""
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return listed.join(F.broadcast(stats), "column", "left").fillna(0, [counted])


def summary_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, count, mean, stddev, min, q1, median, q3, max) over present
    values. Quartiles are data values: the smallest v with at least p of the
    values <= v. The rows are read once, to count equal values; the exact ranks
    of these come from running totals, so no task holds a whole column."""
    ranks = value_ranks(df, columns)
    means = ranks.groupBy("column").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"))
    squares = F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), F.lit(2)))
    stats = ranks.join(F.broadcast(means), "column").groupBy("column").agg(
        F.sum("n").alias("count"), F.first("mean").alias("mean"),
        F.sqrt(F.try_divide(squares, F.sum("n") - 1)).alias("stddev"), F.min("value").alias("min"),
        *[F.min(F.when(F.col("upto") >= p * F.col("total"), F.col("value"))).alias(q) for q, p in zip(("q1", "median", "q3"), QUARTILES)],
        F.max("value").alias("max"))
    return _for_all(df, columns, stats, "count")


def distribution_drift(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """(column, before_mean, after_mean, before_missing, after_missing, distance): how the values of two tables differ.

    ``distance`` is the greatest difference, over all values, between the shares of present values that are no greater:
    0 for equal distributions, 1 for separate ranges. Means and distance are NULL without present values, shares of
    missing values are NULL for a table without rows."""
    zero = F.lit(0).cast("long")
    both = (value_counts(before, columns).select("column", "value", F.col("n").alias("before"), zero.alias("after"))
            .unionAll(value_counts(after, columns).select("column", "value", zero, "n"))
            .groupBy("column", "value").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    sides, present = ("before", "after"), F.col("value").isNotNull()
    ranked = running_totals(both, "column", ["value"], {f"{s}_upto": F.when(present, F.col(s)) for s in sides})
    totals = ranked.groupBy("column").agg(*[F.max(f"{s}_upto").alias(f"{s}_total") for s in sides])
    share = {s: F.try_divide(F.col(f"{s}_upto"), F.col(f"{s}_total")) for s in sides}
    stats = ranked.join(F.broadcast(totals), "column").groupBy("column").agg(
        *[F.try_divide(F.sum(F.col("value") * F.col(s)), F.first(f"{s}_total")).alias(f"{s}_mean") for s in sides],
        *[F.try_divide(F.sum(F.when(present, 0).otherwise(F.col(s))), F.sum(s)).alias(f"{s}_missing") for s in sides],
        F.max(F.abs(share["before"] - share["after"])).alias("distance"))
    listed = before.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return listed.join(F.broadcast(stats), "column", "left")


def approx_quantiles(df: DataFrame, columns: list[str],
                     probabilities=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """(column, p, value): approximate quantiles from mergeable sketches in a
    single pass; rank error at most n / accuracy."""
    pv = _present_frame(df, columns)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = pv.agg(*[F.percentile_approx(f"_v{i}", probs, accuracy).alias(f"a{i}")
                    for i, _ in enumerate(columns)])
    rows = []
    for i, c in enumerate(columns):
        for j, p in enumerate(probabilities):
            rows.append(F.struct(F.lit(c).alias("column"), F.lit(float(p)).alias("p"),
                                 F.col(f"a{i}")[j].cast("double").alias("value")))
    return _unpivot(wide, rows).where(F.col("value").isNotNull())


def _min_max(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    pv = _present_frame(df, columns)
    row = pv.agg(*[F.min(f"_v{i}").alias(f"lo{i}") for i, _ in enumerate(columns)],
                 *[F.max(f"_v{i}").alias(f"hi{i}") for i, _ in enumerate(columns)]).collect()[0]
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def bin_index(v: Column, lo: float, hi: float, n: int) -> Column:
    """1-based equal-width bin of v in [lo, hi]: bin i covers
    [lo + (i-1)(hi-lo)/n, lo + i(hi-lo)/n), the last bin also holds hi."""
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(1))
    b = F.floor((v - F.lit(lo)) * F.lit(float(n)) / F.lit(hi - lo)).cast("int") + 1
    # least() skips NULL, so missing values are kept out explicitly.
    return F.when(v.isNotNull(), F.least(b, F.lit(n)))


def bin_edge(lo: float, hi: float, n: int, i: Column) -> Column:
    """Lower edge of bin i (1-based); bin n + 1's edge is hi."""
    return F.lit(lo) + (i - 1).cast("double") * F.lit(hi - lo) / F.lit(float(n))


def histograms(df: DataFrame, columns: list[str], bins: int | dict[str, int] = 20) -> DataFrame:
    """(column, bin, lower, upper, label, frequency) with equal-width bins from
    each column's min to max. Empty bins are listed with 0; a constant column
    gives one bin; ``label`` is the lower edge truncated toward zero.

    Two passes: min and max (two numbers per column), then one grouped count
    over (column, bin), which is pre-aggregated on every partition."""
    nbins = bins if isinstance(bins, dict) else {c: bins for c in columns}
    ranges = _min_max(df, columns)
    spark = df.sparkSession
    pv = _present_frame(df, columns)
    structs, grid = [], []
    for i, c in enumerate(columns):
        lo, hi = ranges[c]
        if lo is None:
            continue
        n = 1 if hi == lo else nbins[c]
        structs.append(F.struct(F.lit(c).alias("column"),
                                bin_index(F.col(f"_v{i}"), lo, hi, n).alias("bin")))
        for b in range(1, n + 1):
            lower = lo + (b - 1) * (hi - lo) / n
            upper = hi if b == n else lo + b * (hi - lo) / n
            grid.append((c, b, float(lower), float(upper)))
    if not structs:
        return spark.createDataFrame([], "column string, bin int, lower double, upper double, label bigint, frequency bigint")
    counts = (pv.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")
              .where(F.col("bin").isNotNull()).groupBy("column", "bin")
              .agg(F.count(F.lit(1)).alias("frequency")))
    # The bin grid has (columns x bins) rows: a fixed, small table.
    edges = spark.createDataFrame(grid, "column string, bin int, lower double, upper double")
    out = edges.join(F.broadcast(counts), ["column", "bin"], "left")
    return out.select("column", "bin", "lower", "upper",
                      F.when(F.col("lower") >= 0, F.floor("lower")).otherwise(F.ceil("lower"))
                      .cast("bigint").alias("label"),
                      F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"))


def box_stats(df: DataFrame, columns: list[str], whisker: float = 1.5) -> DataFrame:
    """(column, n, q1, median, q3, lower_whisker, upper_whisker, outliers):
    interpolated quartiles, whiskers at the most extreme values within
    ``whisker`` IQR of the box, and the count of values beyond them."""
    ranks, names = value_ranks(df, columns), ("q1", "median", "q3")
    place = {q: p * (F.col("total") - 1) for q, p in zip(names, QUARTILES)}
    at = {f"{q}_{side}": F.min(F.when(F.col("upto") > rounded(place[q]), F.col("value")))
          for q in names for side, rounded in (("low", F.floor), ("high", F.ceil))}
    box = ranks.groupBy("column", "total").agg(*[v.alias(k) for k, v in at.items()])
    # Weights of both neighbours, as a place between two values asks for.
    box = box.select("column", *[(F.col(f"{q}_low") * (1 - place[q] + F.floor(place[q])) + F.col(f"{q}_high") * (place[q] - F.floor(place[q]))).alias(q)
                                 for q in names])
    reach, v = whisker * (F.col("q3") - F.col("q1")), F.col("value")
    low, high = F.col("q1") - reach, F.col("q3") + reach
    stats = ranks.join(F.broadcast(box), "column").groupBy("column", *names).agg(
        F.sum("n").alias("n"), F.min(F.when(v >= low, v)).alias("lower_whisker"), F.max(F.when(v <= high, v)).alias("upper_whisker"),
        F.sum(F.when((v < low) | (v > high), F.col("n")).otherwise(0)).alias("outliers"))
    return _for_all(df, columns, stats, "n").fillna(0, ["outliers"]).select(
        "column", "n", *names, "lower_whisker", "upper_whisker", "outliers")


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-NULL; NULL for a constant side
    or fewer than two rows."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def target_correlation(df: DataFrame, columns: list[str], target: str,
                       nulls: str = "zero") -> DataFrame:
    """(column, r): Pearson r of each column with ``target`` in one pass.
    ``nulls='zero'`` reads NULL and NaN as 0 over all rows; ``'pairwise'``
    uses the rows where both are present."""
    if nulls not in ("zero", "pairwise"):
        raise ValueError(f"nulls must be 'zero' or 'pairwise', got {nulls!r}")

    def val(c):
        v = present_value(df, c)
        return F.coalesce(v, F.lit(0.0)) if nulls == "zero" else v

    t = val(target)
    wide = df.agg(*[pearson(val(c), t).alias(f"r{i}") for i, c in enumerate(columns)])
    return _unpivot(wide, [F.struct(F.lit(c).alias("column"), F.col(f"r{i}").alias("r"))
                           for i, c in enumerate(columns)])


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """(a, b, r, rows) for every ordered pair, over pairwise complete rows."""
    vals = {c: present_value(df, c) for c in columns}
    aggs, structs = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            aggs += [pearson(vals[a], vals[b]).alias(f"r{i}_{j}"),
                     F.regr_count(vals[b], vals[a]).alias(f"n{i}_{j}")]
    wide = df.agg(*aggs)
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            k = f"{min(i, j)}_{max(i, j)}"
            structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                    F.col(f"r{k}").alias("r"), F.col(f"n{k}").cast("bigint").alias("rows")))
    return _unpivot(wide, structs)


def top_correlated(correlations: DataFrame, target: str, k: int = 4,
                   absolute: bool = False) -> DataFrame:
    """(rank, column, r): the k columns most correlated with the target,
    target excluded, by signed r (or |r|), ties by column name."""
    key = F.abs("r") if absolute else F.col("r")
    top = (correlations.where((F.col("column") != F.lit(target)) & F.col("r").isNotNull())
           .orderBy(key.desc(), F.col("column").asc()).limit(k))
    rows = top.collect()
    spark = correlations.sparkSession
    return spark.createDataFrame([(i + 1, r["column"], r["r"]) for i, r in enumerate(rows)],
                                 "rank int, column string, r double")


def missing_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, missing, rows): NULL-or-NaN count per column in one pass."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(columns)])
    return _unpivot(wide, [F.struct(F.lit(c).alias("column"), F.col(f"m{i}").cast("bigint").alias("missing"),
                                    F.col("_rows").cast("bigint").alias("rows"))
                           for i, c in enumerate(columns)])


def missing_rows(df: DataFrame, column: str, show: list[str]) -> DataFrame:
    """The rows where ``column`` is missing, projected to ``show``."""
    return df.where(is_missing(df, column)).select(*show)


def class_counts(df: DataFrame, label: str = "usefulness") -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))


def class_means(df: DataFrame, columns: list[str], label: str = "usefulness") -> DataFrame:
    """(label, column, mean, present): per-class mean over present values."""
    aggs = []
    for i, c in enumerate(columns):
        v = present_value(df, c)
        aggs += [F.avg(v).alias(f"m{i}"), F.count(v).alias(f"n{i}")]
    wide = df.groupBy(label).agg(*aggs)
    return wide.select(label, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("mean"),
                 F.col(f"n{i}").cast("bigint").alias("present"))
        for i, c in enumerate(columns)])).alias("_s")).select(label, "_s.*")


def density_grid(df: DataFrame, features: list[str], target: str, bins: int = 20) -> DataFrame:
    """(feature, x_bin, y_bin, x_lower, y_lower, count): joint counts of each
    feature and the target on an equal-width grid over the rows where both
    are present. Only non-empty cells are listed."""
    spark = df.sparkSession
    if not features:
        return spark.createDataFrame([], "feature string, x_bin int, y_bin int, x_lower double, y_lower double, count bigint")
    t = present_value(df, target)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), present_value(df, f).alias("x"), t.alias("y"))
        for f in features])).alias("_p")).select("_p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    ranges = {r["feature"]: r for r in pairs.groupBy("feature").agg(
        F.min("x").alias("xlo"), F.max("x").alias("xhi"),
        F.min("y").alias("ylo"), F.max("y").alias("yhi")).collect()}
    if not ranges:
        return spark.createDataFrame([], "feature string, x_bin int, y_bin int, x_lower double, y_lower double, count bigint")

    def per_feature(make):
        expr = None
        for f, r in ranges.items():
            cond = F.col("feature") == F.lit(f)
            expr = F.when(cond, make(r)) if expr is None else expr.when(cond, make(r))
        return expr

    def nb(lo, hi):
        return 1 if lo == hi else bins

    xb = per_feature(lambda r: bin_index(F.col("x"), r["xlo"], r["xhi"], nb(r["xlo"], r["xhi"])))
    yb = per_feature(lambda r: bin_index(F.col("y"), r["ylo"], r["yhi"], nb(r["ylo"], r["yhi"])))
    cells = pairs.select("feature", xb.alias("x_bin"), yb.alias("y_bin")).groupBy(
        "feature", "x_bin", "y_bin").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    xl = per_feature(lambda r: bin_edge(r["xlo"], r["xhi"], nb(r["xlo"], r["xhi"]), F.col("x_bin")))
    yl = per_feature(lambda r: bin_edge(r["ylo"], r["yhi"], nb(r["ylo"], r["yhi"]), F.col("y_bin")))
    return cells.select("feature", "x_bin", "y_bin", xl.alias("x_lower"), yl.alias("y_lower"), "count")
