"""Warehouse table backends: file system paths, the Spark catalog and external JDBC databases."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise
from string import ascii_lowercase, digits

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratinglake.sources.tables import Table

# Non-transactional file formats. Spark overwrites them by deleting the existing files first.
_PLAIN_FORMATS = ("parquet", "orc", "json", "csv", "avro", "hive")


@dataclass(frozen=True)
class CatalogTable:
    """A table in the Spark session catalog."""

    spark: SparkSession
    name: str

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").saveAsTable(self.name)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table atomically.

        Parquet and ORC tables are written to a new location and then repointed. The old files are not deleted.
        """
        if not self.spark.catalog.tableExists(self.name):
            return self.append(rows)
        rows = rows.to(self.read().schema)
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        }
        provider = details.get("Provider", "").lower()
        if provider not in _PLAIN_FORMATS:
            return rows.writeTo(self.name).overwrite(lit(True))
        if (
            provider not in ("parquet", "orc")
            or {"# Partition Information", "Num Buckets"} & details.keys()
        ):
            raise ValueError(
                f"{self.name} can't be replaced all at once; use plain Parquet or a transactional format."
            )
        base_location = re.sub(
            r"-load-[0-9a-f]{12}$", "", details["Location"].rstrip("/")
        )
        location = f"{base_location}-load-{uuid.uuid4().hex[:12]}"
        rows.write.save(location, provider)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION :location", {"location": location}
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


@dataclass(frozen=True)
class JdbcTable:
    """A table in an external database. Its first column must be a string ID."""

    spark: SparkSession
    url: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict)

    def append(self, rows: DataFrame) -> None:
        self._load(rows)

    def replace(self, rows: DataFrame) -> None:
        self._load(rows, f"DELETE FROM {self.name}")

    def read(self) -> DataFrame:
        """Read the table in parallel, with one JDBC partition per leading character of the ID."""
        reader = self.spark.read
        properties = dict(self.properties)
        key = self._quoted(
            reader.jdbc(self.url, self.name, properties=properties).columns[0]
        )
        return reader.jdbc(
            self.url,
            self.name,
            predicates=build_id_range_predicates(key),
            properties=properties,
        )

    def _load(self, rows: DataFrame, *pre_statements: str) -> None:
        """Write to a staging table, then run ``pre_statements`` and copy to the target in one transaction.

        A direct write would not be atomic, because each Spark task commits independently.
        """
        staging_table = f"{self.name}_load_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(map(self._quoted, rows.columns))
        rows.limit(0).write.jdbc(self.url, self.name, "ignore", dict(self.properties))
        rows.write.jdbc(self.url, staging_table, "error", dict(self.properties))
        insert_sql = (
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
        )
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in (
                    *pre_statements,
                    insert_sql,
                    f"DROP TABLE {staging_table}",
                ):
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _quoted(self, column: str) -> str:
        return (
            getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier(column)
        )

    def _connect(self) -> JavaObject:
        properties = getattr(self.spark._jvm, "java.util.Properties")()
        properties.putAll(dict(self.properties))
        return getattr(self.spark._jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )


def build_id_range_predicates(key: str) -> list[str]:
    """Build non-overlapping SQL predicates that cover every value of a string column, including null."""
    boundaries = digits + ascii_lowercase
    key_expr = f"LOWER({key})"
    ranges = [
        f"{key_expr} >= '{low}' AND {key_expr} < '{high}'"
        for low, high in pairwise(boundaries)
    ]
    return [
        f"{key} IS NULL OR {key_expr} < '{boundaries[0]}'",
        *ranges,
        f"{key_expr} >= '{boundaries[-1]}'",
    ]


WarehouseTable = Table | CatalogTable | JdbcTable


def open_warehouse_table(spark: SparkSession, location: str) -> WarehouseTable:
    """Open the table at ``location``, which is ``catalog:NAME``, ``jdbc:URL#NAME`` or a directory path."""
    if location.startswith("catalog:"):
        return CatalogTable(spark, location.removeprefix("catalog:"))
    if location.startswith("jdbc:"):
        url, _, name = location.rpartition("#")
        if not url:
            raise ValueError("A JDBC location must end in #TABLE.")
        return JdbcTable(spark, url, name)
    return Table(spark, location)
