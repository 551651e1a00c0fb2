"""Mean imputation of the numeric feature columns.

Means are taken over joined rows (so prolific authors weigh more), skipping
NULL and NaN. Integer columns are filled with the mean truncated toward zero,
double columns with the mean itself, exactly as MLlib ``Imputer`` does when its
output is cast back to the input type.
"""

from __future__ import annotations

from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revsight.operators.prepare import IMPUTED_COLUMNS


def present(col: str, dtype: T.DataType):
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def missing(col: str, dtype: T.DataType):
    return ~present(col, dtype)


def imputer(columns=IMPUTED_COLUMNS) -> Imputer:
    return Imputer(inputCols=list(columns), outputCols=list(columns), strategy="mean")


def impute_fit(df: DataFrame, columns=IMPUTED_COLUMNS) -> DataFrame:
    """(column, mean, present, fill) over the rows of ``df`` in one pass.
    Fails when a column has no present value, as the imputer would."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in columns:
        ok = present(c, types[c])
        aggs += [F.avg(F.when(ok, F.col(c).cast("double"))).alias(f"m_{c}"),
                 F.count_if(ok).alias(f"n_{c}")]
    row = df.agg(*aggs).collect()[0]
    spark = df.sparkSession
    out = []
    for c in columns:
        mean, n = row[f"m_{c}"], int(row[f"n_{c}"])
        if n == 0:
            raise ValueError(f"cannot impute column {c!r}: it has no present value")
        integral = isinstance(types[c], T.IntegralType)
        fill = float(int(mean)) if integral else float(mean)
        out.append((c, float(mean), n, fill))
    return spark.createDataFrame(out, "column string, mean double, present bigint, fill double")
