"""Incremental star schema loads, with surrogate keys and placeholders for late-arriving dimension members."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    replace,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from ratinglake.entities import BUSINESS, ENTITIES, REVIEW, USER, Entity
from ratinglake.functions.times import (
    timestamp_literal,
    format_snapshot_label,
    parse_snapshot_label,
    utc,
)
from ratinglake.operators.frames import union_all
from ratinglake.operators.reviews import with_review_time
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.operators.skew import skew_join, hot_key_rows, shuffle_skew_join
from ratinglake.scratch import materialize, scratch_scope
from ratinglake.session import parallel_map
from ratinglake.sources.dataset import Dataset, record_schema
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import KeyedTable

# Surrogate key of the unknown member, referenced by facts with a null business or user id.
UNKNOWN_MEMBER_KEY = 0
FACT_SCHEMA = (
    "review_id string, seq bigint, business_key bigint, user_key bigint, date_key int, stars int, "
    "useful int, funny int, cool int"
)
BACKFILL_TIMES = (utc("2022-01-01"), utc("2023-01-01"))


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact's foreign key doesn't match exactly one dimension member."""


class Dimension(KeyedTable):
    """A dimension table with one member per natural key and stable surrogate keys.

    Placeholders have a null ``seq``, so any source record supersedes them.
    """

    def __init__(self, spark: SparkSession, folder: str, entity: Entity) -> None:
        self.entity = entity
        self.surrogate = f"{entity.name}_key"
        schema = record_schema(entity).add(self.surrogate, "long")
        super().__init__(
            spark, f"{folder}/{entity.warehouse_table}", schema, [entity.key], ["seq"]
        )

    def load(
        self, records: DataFrame, reviews: DataFrame, run_label: str
    ) -> DataFrame | None:
        """Upsert a run's ``records``, adding placeholders for missing members referenced by its ``reviews``.

        Returns each id with its ``n_reviews``, or None without reading any data if the run is already loaded.
        """
        if self.has_write(run_label):
            return None
        key, surrogate = self.entity.key, self.surrogate
        all_ids = records.select(key, lit(False).alias("is_review")).union(
            reviews.select(key, lit(True))
        )
        id_counts = all_ids.groupBy(key).agg(
            count("*").alias("n_rows"), count_if("is_review").alias("n_reviews")
        )
        id_counts = id_counts.select(
            key, "n_reviews", (col("n_rows") - col("n_reviews")).alias("n_records")
        )
        member_counts = materialize(
            id_counts.join(self.read().select(key, surrogate), key, "left")
        )
        members = member_counts.where(isnotnull(key)).select(key, surrogate)
        # All versions of a member share a surrogate key, so there is no need to deduplicate first.
        max_key = self.versions().agg(F.max(surrogate)).first()[0] or UNKNOWN_MEMBER_KEY
        numbered = (
            OrderedGroups.of(members.where(isnull(surrogate)), [], [key])
            .with_position("place")
            .to_frame()
        )
        new_members = materialize(
            numbered.select(key, (col("place") + max_key).alias(surrogate))
        )

        # Include the placeholders in the join so that all rows are already partitioned by id for the upsert.
        placeholders = new_members.select(key).union(
            self.spark.range(1, numPartitions=1).select(lit(None))
        )
        rows = records.where(isnotnull(key)).unionByName(
            placeholders, allowMissingColumns=True
        )
        key_lookup = members.dropna().union(new_members)
        hot_keys = _filter_hot_keys(member_counts, "n_records")
        keyed_rows = skew_join(
            rows,
            key_lookup,
            [key],
            ["seq"],
            count_in=hot_keys,
            count=F.sum("n_records"),
        )
        self.upsert(self.with_no_member(keyed_rows), run_label)
        return member_counts.select(key, "n_reviews")

    def with_no_member(self, df: DataFrame) -> DataFrame:
        """Assign ``UNKNOWN_MEMBER_KEY`` to rows with a null natural key."""
        key = when(isnull(self.entity.key), UNKNOWN_MEMBER_KEY).otherwise(
            col(self.surrogate)
        )
        return df.withColumn(self.surrogate, key)

    def members(self, run_label: str) -> DataFrame:
        """Return the surrogate key, natural key, name and status of each member after a run."""
        return self.read(before=self.number_of(run_label) + 1).select(
            self.surrogate, self.entity.key, *self._described()
        )

    def histories(self, batch_cutoffs: Sequence[int]) -> DataFrame:
        """Return each member's keys and its name and status history, tagged with the ``runs`` from ``read_each``."""
        history = collect_list(struct("runs", *self._described())).alias(
            f"{self.entity.name}_history"
        )
        return (
            self.read_each(batch_cutoffs, "runs")
            .groupBy(self.surrogate, self.entity.key)
            .agg(history)
        )

    def _described(self) -> tuple[Column, Column]:
        status = (
            when(isnull(self.entity.key), "none")
            .when(isnull("seq"), "placeholder")
            .otherwise("known")
        )
        return col("name").alias(f"{self.entity.name}_name"), status.alias(
            f"{self.entity.name}_status"
        )


class StarSchema:
    """``fact_review``, ``dim_business`` and ``dim_user`` under ``folder``. Writes are labelled by run time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.dimensions = [
            Dimension(spark, folder, entity) for entity in (BUSINESS, USER)
        ]
        self.facts = KeyedTable(
            spark,
            f"{folder}/{REVIEW.warehouse_table}",
            FACT_SCHEMA,
            [REVIEW.key],
            ["seq"],
        )

    def load(self, records: Mapping[str, DataFrame], run_time: datetime) -> None:
        """Load the ``records`` that arrived since the last run and before ``run_time``, truncated to seconds.

        Facts are written last, so an interrupted run can be completed by retrying it. A run at or before the
        last completed one is a no-op.
        """
        run_label = format_snapshot_label(run_time)
        last_run_label = self.facts.last_name()
        if last_run_label and run_label <= last_run_label:
            return
        is_new = col("arrived_at") < timestamp_literal(parse_snapshot_label(run_label))
        if last_run_label:
            is_new &= col("arrived_at") >= timestamp_literal(
                parse_snapshot_label(last_run_label)
            )
        reviews = records[REVIEW.name].where(is_new & isnotnull(REVIEW.key))

        def load_dimension(dimension: Dimension) -> DataFrame | None:
            return dimension.load(
                records[dimension.entity.name].where(is_new), reviews, run_label
            )

        with scratch_scope():
            review_counts = parallel_map(
                self.facts.spark, load_dimension, self.dimensions
            )
            date_key = zeroifnull(
                replace(col("review_date").cast("string"), lit("-")).cast("int")
            )
            facts = with_review_time(reviews).withColumn("date_key", date_key)
            for dimension, counts in zip(self.dimensions, review_counts):
                key, surrogate = dimension.entity.key, dimension.surrogate
                key_lookup = dimension.members(run_label).select(key, surrogate)
                key_counts = (
                    reviews.withColumn("n_reviews", lit(1))
                    if counts is None
                    else _filter_hot_keys(counts, "n_reviews")
                )
                facts = shuffle_skew_join(
                    facts,
                    key_lookup,
                    [key],
                    ["seq"],
                    count_in=key_counts,
                    count=F.sum("n_reviews"),
                )
                facts = dimension.with_no_member(facts)
            facts = materialize(
                facts.select(
                    *(name for name in facts.columns if name in self.facts.schema.names)
                )
            )
            _check_referential_integrity(facts, self.dimensions, run_label)
            self.facts.upsert(facts, run_label)
        for table in (self.facts, *self.dimensions):
            table.compact_recent()

    def state_after(self, run_time: datetime) -> dict[str, int]:
        """Map each table's path to its write count after the given run, or its current count if there is no such run."""
        run_label = format_snapshot_label(run_time)
        tables = (self.facts, *self.dimensions)
        return {
            table.path: min(table.number_of(run_label) + 1, table.next_batch())
            for table in tables
        }

    def wide_facts(self, states: Sequence[Mapping[str, int]]) -> DataFrame:
        """Join the facts to their dimensions as of each state from ``state_after``, numbered by ``run_no``.

        Each fact is joined once, regardless of how many runs it spans, and then exploded to one row per run.
        """
        wide = self.facts.read_each(
            [state[self.facts.path] for state in states], "runs"
        )
        foreign_keys = _unpivot_foreign_keys(self.facts.versions(), self.dimensions)
        hot_keys = materialize(
            _filter_hot_keys(foreign_keys.groupBy("dimension", "key").count(), "count")
        )
        for index, dimension in enumerate(self.dimensions):
            members = dimension.histories([state[dimension.path] for state in states])
            key_counts = hot_keys.where(col("dimension") == index).withColumnRenamed(
                "key", dimension.surrogate
            )
            wide = shuffle_skew_join(
                wide,
                members,
                [dimension.surrogate],
                [REVIEW.key],
                key_counts,
                F.sum("count"),
            )
        wide = wide.withColumn("run_no", explode("runs"))
        columns = ["run_no", REVIEW.key, "stars", "date_key"]
        for dimension in self.dimensions:
            name = dimension.entity.name
            run_versions = F.filter(
                f"{name}_history",
                lambda member: array_contains(member["runs"], col("run_no")),
            )
            wide = wide.withColumn(name, get(run_versions, 0))
            columns += [
                dimension.surrogate,
                dimension.entity.key,
                f"{name}.{name}_name",
                f"{name}.{name}_status",
            ]
        return wide.select(*columns)


def _filter_hot_keys(counts: DataFrame, count_column: str) -> DataFrame:
    """Keep rows whose count exceeds the hot key threshold. Parquet statistics let Spark skip files with none."""
    return counts.where(col(count_column) > hot_key_rows(counts.sparkSession))


def _unpivot_foreign_keys(
    facts: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return one row per fact and dimension, with the ``dimension`` index and the foreign ``key``."""
    keys = array(*(dimension.surrogate for dimension in dimensions))
    return facts.select(posexplode(keys).alias("dimension", "key"))


def _check_referential_integrity(
    facts: DataFrame, dimensions: Sequence[Dimension], run_label: str
) -> None:
    keys = _unpivot_foreign_keys(facts, dimensions).withColumn("is_member", lit(False))
    for index, dimension in enumerate(dimensions):
        keys = keys.union(
            dimension.members(run_label)
            .select(lit(index), dimension.surrogate, lit(True))
            .dropna()
        )
    match_counts = keys.groupBy("dimension", "key").agg(
        count_if("is_member").alias("members"),
        bool_or(~col("is_member")).alias("has_facts"),
    )
    if (
        violation := match_counts.where("has_facts AND members != 1")
        .orderBy("dimension", "key")
        .first()
    ):
        path = dimensions[violation.dimension].path
        raise ReferentialIntegrityError(
            f"{path} has {violation.members} members with key {violation.key}."
        )


def star_schema_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_times: Sequence[datetime] | None = None,
) -> DataFrame:
    """Load the star schema incrementally, and return the facts joined to their dimensions after each run.

    If ``run_times`` is omitted, two yearly runs are followed by one that loads the rest of the archive.
    """
    data = Dataset(spark, data_dir)
    star = StarSchema(spark, Lake.at(spark, root).warehouse("star"))
    records = {entity.name: data.records(entity) for entity in ENTITIES}
    if run_times is None:
        arrival_times = union_all(df.select("arrived_at") for df in records.values())
        end = arrival_times.agg(
            unix_seconds(
                greatest(F.max("arrived_at"), timestamp_literal(BACKFILL_TIMES[-1]))
            )
        ).first()[0]
        run_times = [*BACKFILL_TIMES, datetime.fromtimestamp(end + 1, timezone.utc)]
    states = []
    for run_time in sorted(run_times):
        star.load(records, run_time)
        states.append(star.state_after(run_time))
    return star.wide_facts(states)
