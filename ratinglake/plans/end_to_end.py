"""End-to-end pipeline: source files, topics, keyed tables, snapshots, warehouse and dashboard."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct

from ratinglake.entities import BUSINESS, ENTITIES, REVIEW, USER, Entity
from ratinglake.functions.ratings import is_rating
from ratinglake.functions.times import utc
from ratinglake.operators.shaping import ShapingRules
from ratinglake.operators.skew import skew_join
from ratinglake.plans.ingest import consume, create_lake_consumer
from ratinglake.plans.loads import load_snapshot
from ratinglake.plans.publish import publish_to_lake
from ratinglake.session import parallel_map
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.snapshots import SnapshotFolder
from ratinglake.sources.tables import Table

RUN_TIME = utc("2024-01-15")


def messages_to_warehouse(
    messages: DataFrame,
    entity: Entity,
    lake: Lake,
    run_time: datetime,
    rules: ShapingRules = ShapingRules(),
) -> DataFrame:
    """Ingest an entity's messages into its keyed table, export a snapshot, then load and return its warehouse table."""
    consumer = create_lake_consumer(lake, entity, rules)
    consume(lake, consumer, messages)
    snapshots = SnapshotFolder(lake.spark, lake.snapshots(entity), entity.full_schema)
    snapshots.export(consumer.table.full_rows(), run_time)
    target = Table(
        lake.spark, lake.warehouse(entity.warehouse_table), entity.full_schema
    )
    load_snapshot(snapshots, target, run_time, lake.quarantine(f"{entity.name}_items"))
    return target.read()


def summarize_by_state(
    fact_review: DataFrame, dim_business: DataFrame, dim_user: DataFrame
) -> DataFrame:
    """Aggregate rated reviews by state: review count, mean rating, and distinct matched businesses and users."""
    businesses = dim_business.select(
        "business_id", "state", col("business_id").alias("known_business")
    )
    users = dim_user.select("user_id", col("user_id").alias("known_user"))
    reviews = skew_join(
        fact_review.where(is_rating()), businesses, ["business_id"], ["review_id"]
    )
    return (
        skew_join(reviews, users, ["user_id"], ["review_id"], count_in=fact_review)
        .groupBy("state")
        .agg(
            count("*").alias("reviews"),
            count_distinct("known_business").alias("businesses"),
            count_distinct("known_user").alias("reviewers"),
            avg("stars").alias("mean_stars"),
        )
    )


def run_pipeline(
    lines: Mapping[str, DataFrame], lake: Lake, run_time: datetime, rules: ShapingRules
) -> DataFrame:
    """Load each entity's ``lines`` into the warehouse in parallel and return a summary by state.

    Rerunning with the same lines republishes them but leaves the warehouse unchanged.
    """

    def load_entity(entity: Entity) -> DataFrame:
        topic = publish_to_lake(lines[entity.name], entity, lake)
        return messages_to_warehouse(topic.subscribe(), entity, lake, run_time, rules)

    return summarize_by_state(
        *parallel_map(lake.spark, load_entity, (REVIEW, BUSINESS, USER))
    )


def files_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the full pipeline for all three sources and return a warehouse summary by state."""
    dataset = Dataset(spark, data_dir)
    lines = {entity.name: dataset.lines(entity) for entity in ENTITIES}
    return run_pipeline(
        lines,
        Lake.at(spark, root),
        run_time,
        ShapingRules(state_names=dataset.state_names()),
    )
