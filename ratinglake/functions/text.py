"""Parse and normalize string columns that contain codes or delimited lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    nullif,
    sort_array,
    split,
    transform,
    trim,
    try_element_at,
)

CATEGORY_SEPARATOR = ", "
FRIEND_SEPARATOR = ","
NO_FRIENDS = "None"

# The states, provinces and territories that businesses are listed in, keyed by postal abbreviation.
STATE_NAMES = {
    "AB": "Alberta",
    "AZ": "Arizona",
    "CA": "California",
    "CO": "Colorado",
    "DE": "Delaware",
    "FL": "Florida",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "LA": "Louisiana",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MO": "Missouri",
    "MT": "Montana",
    "NC": "North Carolina",
    "NJ": "New Jersey",
    "NV": "Nevada",
    "PA": "Pennsylvania",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VI": "Virgin Islands",
    "VT": "Vermont",
    "WA": "Washington",
}


def state_name(code: Column, names: Mapping[str, str] = STATE_NAMES) -> Column:
    """Map a state code to its name, leaving unknown codes and nulls unchanged."""
    if not names:
        return code
    lookup = map_from_arrays(lit(list(names)), lit(list(names.values())))
    return coalesce(try_element_at(lookup, code), code)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a business name for comparison."""
    return lower(trim_to_null(name))


def split_list(text: Column | str, separator: str) -> Column:
    """Split on a literal separator without trimming, keeping empty and duplicate tokens."""
    return split(text, rf"\Q{separator}\E")


def category_list(categories: Column | str) -> Column:
    """Split a category string into an array, preserving the entries exactly as listed."""
    return split_list(categories, CATEGORY_SEPARATOR)


def category_set(categories: Column | str) -> Column:
    """Return the distinct, non-empty categories in sorted order."""
    return sort_array(array_distinct(array_remove(category_list(categories), "")))


def split_friends(friends: Column | str) -> Column:
    """Split a friend list and trim spaces from each token."""
    return transform(split_list(friends, FRIEND_SEPARATOR), lambda token: trim(token))


def friends_count(friends: Column | str, raw_tokens: bool = False) -> Column:
    """Count the entries in a friend list, excluding blanks and the ``NO_FRIENDS`` placeholder; return 0 for null.

    With ``raw_tokens``, count every comma-separated token and return -1 for null, matching the convention
    used in stored snapshots.
    """
    if raw_tokens:
        return coalesce(array_size(split_list(friends, FRIEND_SEPARATOR)), lit(-1))
    entries = array_remove(array_remove(split_friends(friends), ""), NO_FRIENDS)
    return coalesce(array_size(entries), lit(0))
