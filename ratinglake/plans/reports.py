"""Jobs that publish summary reports from a lake's warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratinglake.analytics.headlines import REPORT_COLUMNS, build_summary_reports
from ratinglake.entities import BUSINESS, REVIEW
from ratinglake.operators.shaping import ShapingRules
from ratinglake.plans.end_to_end import RUN_TIME, messages_to_warehouse
from ratinglake.session import parallel_map
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import Table, store

REPORTED_ENTITIES = (REVIEW, BUSINESS)


def publish_reports(lake: Lake) -> DataFrame:
    """Rebuild and overwrite the lake's three reports from its warehouse tables, and return their union."""
    tables = (
        Table(lake.spark, lake.warehouse(entity.warehouse_table)).read()
        for entity in REPORTED_ENTITIES
    )
    reports = build_summary_reports(*tables)

    def publish(name: str) -> DataFrame:
        return store(reports[name], lake.report(name)).withColumn("report", lit(name))

    combined, *others = parallel_map(lake.spark, publish, reports)
    for report in others:
        combined = combined.unionByName(report, allowMissingColumns=True)
    return combined.select("report", *REPORT_COLUMNS)


def topics_to_reports(
    streams: Mapping[str, DataFrame],
    lake: Lake,
    run_time: datetime,
    rules: ShapingRules = ShapingRules(),
) -> DataFrame:
    """Load the business and review streams, keyed by entity name, into the warehouse and publish the reports."""
    parallel_map(
        lake.spark,
        lambda entity: messages_to_warehouse(
            streams[entity.name], entity, lake, run_time, rules
        ),
        REPORTED_ENTITIES,
    )
    return publish_reports(lake)


def live_warehouse_reports(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the warehouse from the topics, and report on sentiment, business performance and industry trends."""
    data = Dataset(spark, data_dir)
    streams = {entity.name: data.message_stream(entity) for entity in REPORTED_ENTITIES}
    return topics_to_reports(
        streams, Lake.at(spark, root), run_time, ShapingRules(data.state_names())
    )
