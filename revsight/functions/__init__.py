"""Column expressions shared by all jobs. Every function returns a native
Spark ``Column``, so it stays inside whole-stage code generation."""

from revsight.functions.dates import leading_date, signup_age
from revsight.functions.hashing import content_hash, selection_key, uniform
from revsight.functions.labels import (CLASS_NAMES, label_id, usefulness)
from revsight.functions.text import (flatten_lines, text_length, text_words,
                                     tokens)

__all__ = [
    "CLASS_NAMES", "content_hash", "flatten_lines", "label_id", "leading_date",
    "selection_key", "signup_age", "text_length", "text_words", "tokens",
    "uniform", "usefulness",
]
