"""Transform decoded records into rows for the keyed tables. Shared by streaming and batch jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, isnan, posexplode
from pyspark.sql.types import DecimalType

from ratinglake.entities import BUSINESS, USER, Entity
from ratinglake.functions.numbers import to_decimal
from ratinglake.functions.text import (
    STATE_NAMES,
    category_list,
    friends_count,
    state_name,
)
from ratinglake.operators.skew import skew_join


@dataclass(frozen=True)
class ShapingRules:
    """Deployment-specific transformation settings.

    ``state_names`` maps state codes to names; if empty, codes are unchanged. ``require_category`` drops businesses
    without a category list. ``raw_friend_tokens`` counts blanks and placeholders as friends.
    """

    state_names: Mapping[str, str] | DataFrame = field(
        default_factory=lambda: STATE_NAMES
    )
    require_category: bool = True
    raw_friend_tokens: bool = True


def filter_geolocated(businesses: DataFrame) -> DataFrame:
    """Keep businesses whose latitude is neither null nor NaN. Longitude isn't checked."""
    return businesses.where(col("latitude").isNotNull() & ~isnan("latitude"))


def explode_categories(businesses: DataFrame) -> DataFrame:
    """Return one row per business and listed category, with a 0-based ``list_position``."""
    return businesses.select(
        "*", posexplode(category_list("categories")).alias("list_position", "category")
    )


def with_state_names(
    businesses: DataFrame, state_names: Mapping[str, str] | DataFrame
) -> DataFrame:
    """Expand ``state`` codes using a mapping or a ``(state, state_name)`` lookup table, keeping unmatched codes."""
    if isinstance(state_names, Mapping):
        return businesses.withColumn("state", state_name(col("state"), state_names))
    joined = skew_join(businesses, state_names, ["state"], [BUSINESS.key])
    return joined.withColumn("state", coalesce("state_name", "state")).select(
        *businesses.columns
    )


def with_decimals(records: DataFrame, entity: Entity) -> DataFrame:
    """Convert double columns to the decimal types in the entity's stored schema."""
    decimal_columns = [
        column
        for column in entity.stored_schema
        if isinstance(column.dataType, DecimalType)
    ]
    return records.withColumns(
        {
            column.name: to_decimal(col(column.name), column.dataType)
            for column in decimal_columns
        }
    )


def transform_records(
    records: DataFrame, entity: Entity, rules: ShapingRules = ShapingRules()
) -> DataFrame:
    """Keep the records that are valid for the entity's table, and derive or convert its stored columns."""
    records = records.where(col(entity.key).isNotNull())
    if entity == BUSINESS:
        if rules.require_category:
            records = records.where(col("categories").isNotNull())
        records = with_state_names(filter_geolocated(records), rules.state_names)
        records = records.withColumn("category", get(category_list("categories"), 0))
    elif entity == USER:
        records = records.withColumn(
            "friends_count", friends_count("friends", rules.raw_friend_tokens)
        )
    return with_decimals(records, entity)
