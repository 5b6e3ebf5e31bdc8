"""Base classes for streaming reports, which update tables incrementally from a checkpointed stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratinglake.sources.tables import Table
from ratinglake.streaming.runner import await_all, start_stream


class StreamingReport(ABC):
    """A streaming report whose ``tables`` and checkpoint are stored under ``path``."""

    # The column by which micro-batches must be ordered, if any.
    in_order_of: str | None = None

    def __init__(self, path: str, *tables: Table) -> None:
        self.folder = path
        self.tables = tables

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the report's current results."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint. Trigger every ``interval`` if given, otherwise stop once caught up."""
        checkpoint = f"{self.folder}/checkpoint"
        return start_stream(
            self.prepare(stream),
            self.update,
            checkpoint,
            self.tables,
            interval,
            self.in_order_of,
        )

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate and return the report."""
        await_all(self.start(stream, interval))
        return self.read()


class StreamAppender(StreamingReport):
    """Appends each micro-batch to a table after applying ``transform``, which may be any batch transformation."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.transform = transform
        self.rows = Table(spark, f"{path}/rows", schema)
        super().__init__(path, self.rows)

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        self.rows.append(self.transform(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.rows.read()
