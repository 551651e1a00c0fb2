"""The usefulness label and its fixed integer encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names in class-id order: 0, 1, 2.
CLASS_NAMES = ("Not useful", "Useful", "Very useful")


def usefulness(votes: Column | str, low: int = 1, high: int = 5,
               null_label: str | None = "Useful") -> Column:
    """``votes <= low`` is 'Not useful', ``votes >= high`` 'Very useful',
    anything else 'Useful'. NULL votes give ``null_label``."""
    v = F.col(votes) if isinstance(votes, str) else votes
    return (F.when(v.isNull(), F.lit(null_label))
            .when(v <= low, F.lit(CLASS_NAMES[0]))
            .when(v >= high, F.lit(CLASS_NAMES[2]))
            .otherwise(F.lit(CLASS_NAMES[1])))


def label_id(name: Column | str) -> Column:
    """Class name to its fixed id (0, 1, 2); unknown names give NULL."""
    n = F.col(name) if isinstance(name, str) else name
    expr = F.lit(None).cast("int")
    for i, cls in reversed(list(enumerate(CLASS_NAMES))):
        expr = F.when(n == cls, F.lit(i)).otherwise(expr)
    return expr
