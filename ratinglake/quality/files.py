"""Data quality checks for source files before they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from ratinglake.entities import ENTITIES, Entity
from ratinglake.operators.frames import union_all
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.files import BLANK, MALFORMED, PARSED, STATUS, parse_lines


def audit_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Count the blank, malformed, missing-id and valid lines and the distinct ids in each file."""
    record_id = col(entity.key)
    status = col(STATUS)
    return (
        parse_lines(lines, entity, entity.schema[:1])
        .groupBy(lit(entity.name).alias("entity"), "file_name")
        .agg(
            count("*").alias("total_lines"),
            count_if(status == BLANK).alias("blank_lines"),
            count_if(status == MALFORMED).alias("malformed_lines"),
            count_if((status == PARSED) & record_id.isNull()).alias("keyless_lines"),
            count(record_id).alias("good_lines"),
            count_distinct(record_id).alias("distinct_ids"),
        )
    )


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, malformed, missing-id and valid lines in every source file."""
    dataset = Dataset(spark, data_dir)
    return union_all(audit_lines(dataset.lines(entity), entity) for entity in ENTITIES)
