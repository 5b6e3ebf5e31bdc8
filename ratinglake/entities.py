"""Schemas, topic names and table names for the business, review and user entities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INTEGER = IntegerType()
DOUBLE = DoubleType()
COORDINATE = DecimalType(10, 7)
BUSINESS_STARS = DecimalType(2, 1)
USER_STARS = DecimalType(3, 2)

# Review vote and user compliment columns, in schema order.
VOTES = ("useful", "funny", "cool")
COMPLIMENTS = (
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
)


@dataclass(frozen=True)
class Entity:
    """Metadata for one record type.

    ``schema`` describes records in source files and messages, and ``stored_schema`` describes rows in the
    keyed table. ``rating`` names the 1-to-5 rating column. ``kept_whole`` lists source fields that the
    stored row only summarises, but that the lake also retains in full for reporting.
    """

    name: str
    file_format: str
    topic: str
    table: str
    warehouse_table: str
    rating: str
    schema: StructType
    stored_schema: StructType
    kept_whole: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key column, which is always the first field."""
        return self.schema.names[0]

    @property
    def fields(self) -> list[str]:
        return list(self.schema.names)

    @property
    def full_schema(self) -> StructType:
        """The stored schema, followed by the source fields listed in ``kept_whole``."""
        return StructType(
            [*self.stored_schema, *(self.schema[name] for name in self.kept_whole)]
        )


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


BUSINESS = Entity(
    name="business",
    file_format="csv",
    topic="business",
    table="business_table",
    warehouse_table="dim_business",
    rating="stars",
    schema=StructType(
        _fields(TEXT, "business_id", "name", "city", "state")
        + _fields(DOUBLE, "latitude", "longitude", "stars")
        + _fields(INTEGER, "review_count", "is_open")
        + _fields(TEXT, "categories")
    ),
    stored_schema=StructType(
        _fields(TEXT, "business_id", "name", "city", "state")
        + _fields(COORDINATE, "latitude", "longitude")
        + _fields(BUSINESS_STARS, "stars")
        + _fields(INTEGER, "review_count", "is_open")
        + _fields(TEXT, "category")
    ),
    kept_whole=("categories",),
)

_REVIEW_SCHEMA = StructType(
    _fields(TEXT, "review_id", "user_id", "business_id")
    + _fields(INTEGER, "stars")
    + _fields(TEXT, "date")
    + _fields(INTEGER, *VOTES)
)

REVIEW = Entity(
    name="review",
    file_format="jsonl",
    topic="reviews",
    table="review_table",
    warehouse_table="fact_review",
    rating="stars",
    schema=_REVIEW_SCHEMA,
    stored_schema=_REVIEW_SCHEMA,
)

USER = Entity(
    name="user",
    file_format="csv",
    topic="users",
    table="user_table",
    warehouse_table="dim_user",
    rating="average_stars",
    schema=StructType(
        _fields(TEXT, "user_id", "name")
        + _fields(INTEGER, "review_count", *VOTES)
        + _fields(TEXT, "friends")
        + _fields(INTEGER, "fans")
        + _fields(DOUBLE, "average_stars")
        + _fields(INTEGER, *COMPLIMENTS)
    ),
    stored_schema=StructType(
        _fields(TEXT, "user_id", "name")
        + _fields(INTEGER, "review_count", *VOTES, "fans")
        + _fields(USER_STARS, "average_stars")
        + _fields(INTEGER, *COMPLIMENTS, "friends_count")
    ),
)

ENTITIES = (BUSINESS, REVIEW, USER)
ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}
