"""Date parsing for review and sign-up times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading calendar date followed by nothing, a space or 'T'.
_LEADING_DATE = r"^(\d{4}-\d{2}-\d{2})(?:\z|[ T])"

# The reference year subtracted from the sign-up year to form user_age.
AGE_BASE_YEAR = 1970


def leading_date(s: Column | str) -> Column:
    """The date at the start of a ``yyyy-MM-dd[ T]...`` string.

    Other formats, impossible days (``2019-02-30``) and NULL give NULL rather
    than failing the job.
    """
    c = F.col(s) if isinstance(s, str) else s
    return F.regexp_extract(c, _LEADING_DATE, 1).try_cast("date")


def signup_age(s: Column | str, base_year: int = AGE_BASE_YEAR) -> Column:
    """Sign-up year minus ``base_year`` (newer accounts score higher)."""
    return (F.year(leading_date(s)) - F.lit(base_year)).cast("int")
