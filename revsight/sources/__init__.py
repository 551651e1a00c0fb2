"""Typed readers for the raw tables, the versioned feature store and the
versioned store of fitted transforms."""

from revsight.sources.schemas import (FEEDBACK_SCHEMAS, PREDICTIONS, REVIEW_FEED,
                                      REVIEW_LANGS, REVIEWS, USERS)
from revsight.sources.tables import ReviewTables

__all__ = ["FEEDBACK_SCHEMAS", "PREDICTIONS", "REVIEW_FEED", "REVIEW_LANGS",
           "REVIEWS", "USERS", "ReviewTables"]
