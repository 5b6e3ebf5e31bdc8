"""Daily cleaning jobs: each row is either accepted for the warehouse or quarantined with a reject reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratinglake.entities import BUSINESS, REVIEW, USER, VOTES, Entity
from ratinglake.operators.cleaning import (
    REJECT_REASON,
    filter_accepted,
    clean_rows,
    rejected,
)
from ratinglake.session import run_in_parallel, parallel_map
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import store, store_by_month


def clean_and_store(lake: Lake, records: DataFrame, entity: Entity) -> DataFrame:
    """Clean the records, write accepted and rejected rows to separate tables, and return the union of both."""
    cleaned = clean_rows(records, entity)
    # Recomputing the cleaned rows is cheaper than caching them, so each write scans the records independently.
    accepted_df, rejected_df = run_in_parallel(
        lake.spark,
        lambda: store_by_month(
            filter_accepted(cleaned), lake.table(f"clean_{entity.name}")
        ),
        lambda: store(rejected(cleaned), lake.quarantine(f"{entity.name}_records")),
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def review_daily_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Trim ids and parse dates in review records, and quarantine invalid rows."""
    cleaned = clean_and_store(
        Lake.at(spark, root), Dataset(spark, data_dir).records(REVIEW), REVIEW
    )
    id_cols = ("seq", "review_id", "user_id", "business_id")
    return cleaned.select(
        *id_cols, "stars", "review_ts", "review_date", *VOTES, REJECT_REASON
    )


def dimension_daily_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Trim business and user fields, validate ids and ratings, and quarantine invalid rows."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, root)

    def clean_entity(entity: Entity) -> DataFrame:
        cleaned = clean_and_store(lake, dataset.records(entity), entity).withColumn(
            "entity", lit(entity.name)
        )
        return cleaned.withColumnsRenamed(
            {entity.key: "record_id", entity.rating: "stars"}
        )

    businesses, users = parallel_map(spark, clean_entity, (BUSINESS, USER))
    combined = businesses.unionByName(users, allowMissingColumns=True)
    return combined.select(
        "entity", "seq", "record_id", "name", "city", "state", "stars", REJECT_REASON
    )
