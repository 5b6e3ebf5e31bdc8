"""The keyed tables populated by the consumers: business_table, review_table and user_table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratinglake.entities import Entity
from ratinglake.operators.dedup import latest_per_key
from ratinglake.operators.skew import skew_join
from ratinglake.sources.folders import exists
from ratinglake.sources.tables import KeyedTable, WriteId
from ratinglake.sources.topics import ENVELOPE, MESSAGE_ORDER, POSITION


class EntityTable(KeyedTable):
    """A keyed table with one row per record id.

    Each row stores the ordering columns of its source message, so an older message never overwrites it.
    """

    kept_per: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, path: str, entity: Entity, clustered: bool = False
    ) -> None:
        schema = StructType(
            [
                *entity.full_schema,
                *(ENVELOPE[name] for name in MESSAGE_ORDER + self.kept_per),
            ]
        )
        cluster_by = [entity.key] if clustered else []
        super().__init__(
            spark, path, schema, [entity.key, *self.kept_per], MESSAGE_ORDER, cluster_by
        )
        self.entity = entity

    def current(self) -> DataFrame:
        """Return the current rows with only the entity's stored columns."""
        return self.read().select(*self.entity.stored_schema.names)

    def full_rows(self) -> DataFrame:
        """Return the current rows with the stored columns plus the fields that are retained in full."""
        return self.read().select(*self.entity.full_schema.names)


class RevocableEntityTable(EntityTable):
    """An entity table that can roll back a delivery batch after it has been partially written.

    It stores one row per id *and* delivery batch, so excluding a batch restores the rows it superseded.
    """

    kept_per = ("batch_id",)

    def __init__(self, spark: SparkSession, path: str, entity: Entity) -> None:
        super().__init__(spark, path, entity)
        schema = "batch_id bigint, n_rows bigint, n_keys bigint"
        self.rejected_batches = KeyedTable(
            spark, f"{path}/rejected_batches", schema, ["batch_id"]
        )

    def read(self, before: WriteId | None = None) -> DataFrame:
        rejected_batch_ids = self.rejected_batches.read(before).select("batch_id")
        accepted_rows = skew_join(
            super().read(before),
            rejected_batch_ids,
            ["batch_id"],
            POSITION,
            "left_anti",
        )
        return latest_per_key(accepted_rows, [self.entity.key], MESSAGE_ORDER)


def open_entity_table(spark: SparkSession, path: str, entity: Entity) -> EntityTable:
    """Open the entity table at ``path``, detecting whether its consumer writes it as a revocable table.

    A missing path raises ``FileNotFoundError``. If it were treated as an empty table, exporting it would
    wipe the warehouse.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}.")
    revocable = RevocableEntityTable(spark, path, entity)
    return (
        revocable
        if revocable.rejected_batches.is_written()
        else EntityTable(spark, path, entity)
    )
