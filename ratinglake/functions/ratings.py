"""Star rating validation and sentiment classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

MIN_STARS, MAX_STARS = 1, 5

# Inclusive star rating range for each sentiment.
SENTIMENTS = {"positive": (4, 5), "neutral": (3, 3), "negative": (1, 2)}


def is_rating(rating_column: str = "stars") -> Column:
    """Check whether the value is on the 1-to-5 scale; return false for NaN and null for null."""
    return col(rating_column).between(MIN_STARS, MAX_STARS)


def rating_or_null(rating_column: str = "stars") -> Column:
    return when(is_rating(rating_column), col(rating_column))


def is_extreme(rating_column: str = "stars") -> Column:
    return col(rating_column).isin(MIN_STARS, MAX_STARS)


def has_sentiment(name: str, rating_column: str = "stars") -> Column:
    return col(rating_column).between(*SENTIMENTS[name])


def sentiment(rating_column: str = "stars") -> Column:
    """Classify a rating as ``positive``, ``neutral`` or ``negative``; return null if it is out of range."""
    return coalesce(
        *(when(has_sentiment(name, rating_column), name) for name in SENTIMENTS)
    )
