"""Declared schemas of the raw inputs. Reading with a declared schema skips
the inference scan and pins types, so a stray value cannot change a column's
type between runs."""

from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REVIEWS = _struct(
    ("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _D),
    ("useful", _L), ("funny", _L), ("cool", _L), ("text", _S), ("date", _S))

COMPLIMENTS = ("hot", "more", "profile", "cute", "list", "note", "plain",
               "cool", "funny", "writer", "photos")

USERS = _struct(
    ("user_id", _S), ("name", _S), ("review_count", _L), ("yelping_since", _S),
    ("useful", _L), ("funny", _L), ("cool", _L), ("elite", _S), ("friends", _S),
    ("fans", _L), ("average_stars", _D),
    *[(f"compliment_{c}", _L) for c in COMPLIMENTS])

REVIEW_FEED = _struct(
    ("seq", _L), ("received_at", T.TimestampType()), ("review_id", _S),
    ("user_id", _S), ("business_id", _S), ("stars", _D), ("text", _S), ("date", _S))

REVIEW_LANGS = _struct(("review_id", _S), ("lang", _S))

PREDICTIONS = _struct(
    ("model", _S), ("review_id", _S), ("label", _I), ("prediction", _I),
    ("scores", T.ArrayType(_D)))

FEEDBACK_SCHEMAS = {
    "reviews": REVIEWS, "users": USERS, "review_feed": REVIEW_FEED,
    "review_langs": REVIEW_LANGS, "predictions": PREDICTIONS,
}
