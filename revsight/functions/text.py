"""Text measures and the word tokenizer behind the TF-IDF features.

Two notions of a word exist on purpose:

* ``text_words`` counts pieces cut at the plain space U+0020 only
  (number of spaces plus one), as the feature table defines it;
* ``tokens`` lower-cases and cuts at each of the six ASCII whitespace
  characters, keeping inner and leading empty pieces and dropping trailing
  ones, which is the tokenizer the hashed TF-IDF vectors are built from.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that cut tokens: space, tab, LF, VT, FF, CR.
TOKEN_SEPARATORS = " \t\n\x0b\x0c\r"
_CUT = "[ \\t\\n\\x0B\\f\\r]"
_TRAILING = _CUT + "+\\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_length(text: Column | str) -> Column:
    """Number of Unicode code points; NULL for NULL text."""
    return F.length(_c(text)).cast("int")


def text_words(text: Column | str) -> Column:
    """Number of U+0020 spaces plus one; NULL for NULL text."""
    t = _c(text)
    return (F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))) + 1).cast("int")


def flatten_lines(text: Column | str) -> Column:
    """Line feeds read as spaces (used for language detection only)."""
    return F.translate(_c(text), "\n", " ")


def tokens(text: Column | str) -> Column:
    """Lower-case word tokens, cut at ASCII whitespace.

    ``''`` gives ``['']``, ``' '`` gives ``[]``, ``'A  b '`` gives
    ``['a', '', 'b']``; NULL text gives ``[]``. Punctuation stays attached and
    other whitespace, such as the no-break space, does not cut.
    """
    t = _c(text)
    trimmed = F.regexp_replace(F.lower(t), _TRAILING, "")
    empty = F.array().cast("array<string>")
    return (F.when(t.isNull(), empty)
            .when(t == "", F.array(F.lit("")))
            .when(trimmed == "", empty)
            .otherwise(F.split(trimmed, _CUT, -1)))
