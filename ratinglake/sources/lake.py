"""The default data lake layout: output paths for every pipeline stage under one root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ratinglake.entities import ENTITIES, Entity
from ratinglake.scratch import new_folder
from ratinglake.sources.tables import Table


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lake:
        """Return the lake at ``root``, defaulting to a new, empty lake in the cluster's shared folder."""
        return cls(spark, root or new_folder(spark, "lake"))

    def topic(self, entity: Entity) -> str:
        return f"{self.root}/topics/{entity.topic}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def snapshots(self, entity: Entity, file_format: str = "json") -> str:
        return f"{self.root}/snapshots/{entity.table}/{file_format}"

    def warehouse(self, name: str) -> str:
        return f"{self.root}/warehouse/{name}"

    def feed(self, entity: Entity) -> str:
        return f"{self.root}/feeds/{entity.table}"

    def replica(self, entity: Entity) -> str:
        return f"{self.root}/replicas/{entity.table}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def stream(self, name: str) -> str:
        """Return the folder for a streaming report's tables and checkpoint."""
        return f"{self.root}/streams/{name}"

    def register_warehouse(self) -> None:
        """Register dim_business, fact_review and dim_user as temporary views, skipping any not yet loaded."""
        for entity in ENTITIES:
            table = Table(self.spark, self.warehouse(entity.warehouse_table))
            if table.is_written():
                table.read().createOrReplaceTempView(entity.warehouse_table)
