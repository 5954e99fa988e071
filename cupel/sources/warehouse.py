"""Warehouse storage: three catalog databases of managed Parquet tables.

Tables are addressed by name only. The catalog owns their files, and nothing else deletes them. A
merge does not rewrite those files: it adds a partition to ``<table>__changes``, and a table
property tracks how many of these changesets are committed.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cupel.functions.sql import string_literal, quoted
from cupel.schemas import SOURCE_TABLES
from cupel.sources.changes import CHANGE_NO, build_changeset, apply_changes
from cupel.sources.scratch import new_folder

PartitionSpec = Mapping[str, int | str]

LAYERS = ("bronze", "silver", "gold")

# Partition column for tables that are loaded incrementally by batch.
BATCH_COLUMN = "batch_id"

_STAGED_SUFFIX = "__staged"
_CHANGES_SUFFIX = "__changes"
_PROPERTY_PREFIX = "cupel."
_INTERNAL_PROPERTIES = {"version", "merged_by", "changes"}
_STORAGE_CLAUSE = """USING parquet OPTIONS (
    partitionOverwriteMode 'dynamic',
    mapreduce.fileoutputcommitter.marksuccessfuljobs 'false'
)"""


@dataclass(frozen=True)
class Layer:
    """The database for one warehouse layer, created lazily with its first table."""

    spark: SparkSession
    name: str
    database: str
    location: str | None = None

    def create(self) -> None:
        """Create the database if it does not exist."""
        location_clause = (
            f"LOCATION {string_literal(self.location)}" if self.location else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} {location_clause}"
        )

    def drop(self, sparing: Collection[str] = ()) -> None:
        """Drop the whole database, or only the other tables if any table in ``sparing`` exists."""
        if any(map(self.has_table, sparing)):
            for table in set(self.tables()).difference(sparing):
                self._drop_table(table)
        else:
            self.spark.sql(f"DROP DATABASE IF EXISTS {quoted(self.database)} CASCADE")

    def tables(self) -> list[str]:
        """Return the sorted names of the layer's tables."""
        if not self.spark.catalog.databaseExists(self.database):
            return []
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self._qualified(table))

    def scan(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the table with committed changesets applied, including other sessions' writes."""
        df = self._written(table)
        if count := self.change_count(table):
            df = self._changed(
                table, self.properties(table)["merged_by"].split(","), count
            )
        return df if columns is None else df.select(*columns)

    def properties(self, table: str) -> dict[str, str]:
        """Return the ``cupel.*`` table properties with the prefix removed."""
        property_rows = self.spark.sql(
            f"SHOW TBLPROPERTIES {self._qualified(table)}"
        ).collect()
        prefixed_rows = (
            row for row in property_rows if row.key.startswith(_PROPERTY_PREFIX)
        )
        return {
            row.key.removeprefix(_PROPERTY_PREFIX): row.value for row in prefixed_rows
        }

    def change_count(self, table: str) -> int:
        """Return the number of changesets committed since the table's last full rewrite."""
        has_changes = self.has_table(table + _CHANGES_SUFFIX)
        return int(self.properties(table).get("changes", 0)) if has_changes else 0

    def versions(self, *tables: str) -> str:
        """Return a version token that changes when any of the tables is replaced or merged into."""
        table_props = (
            self.properties(table) if self.has_table(table) else {} for table in tables
        )
        return " ".join(
            f"{props.get('version')}+{props.get('changes', 0)}" for props in table_props
        )

    def row_count(self, table: str) -> int:
        """Return the table's row count, or 0 if it does not exist."""
        return self.scan(table).count() if self.has_table(table) else 0

    def ensure_table(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist.

        Raises ``ValueError`` if an existing table lacks the partition columns, because a
        partition overwrite would then replace all of its rows.
        """
        if self.has_table(table):
            if partition_by and not set(partition_by) <= set(self._columns(table)):
                raise ValueError(
                    f"{self.database}.{table} is not partitioned by {partition_by}"
                )
            return
        self.create()
        columns = ", ".join(
            f"{quoted(c.name)} {c.dataType.simpleString()}" for c in schema
        )
        ddl = f"CREATE TABLE IF NOT EXISTS {self._qualified(table)} ({columns}) {_STORAGE_CLAUSE}"
        if partition_by:
            ddl += f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        self.spark.sql(f"{ddl} {_tblproperties_clause(version=uuid4().hex)}")

    def define_table(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self._drop_table(table)
        self._drop_table(table + _CHANGES_SUFFIX)
        self.ensure_table(table, schema, partition_by)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to an existing table, matching columns by name."""
        self._insert(table, rows, overwrite=False)

    def overwrite_partitions(self, table: str, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, committing once all are written.

        ``rows`` may be derived from the table itself. Other partitions are left unchanged.
        """
        self._insert(table, rows, overwrite=True)

    def drop_partitions(self, table: str, partitions: Sequence[PartitionSpec]) -> None:
        """Drop the given partitions if they exist."""
        if clauses := ", ".join(map(_partition_clause, partitions)):
            self.spark.sql(
                f"ALTER TABLE {self._qualified(table)} DROP IF EXISTS {clauses}"
            )

    def new_folder(self, prefix: str) -> str:
        """Return a unique path under the database location, for use with :meth:`take_over`."""
        self.create()
        location = self.spark.catalog.getDatabase(self.database).locationUri
        return f"{location}/{prefix}-{uuid4().hex}"

    def take_over(
        self, table: str, path: str, partition: PartitionSpec | None = None
    ) -> None:
        """Point an empty table, or a single partition, at the Parquet files in ``path``."""
        action = f"ADD {_partition_clause(partition)}" if partition else "SET"
        self.drop_partitions(table, [partition] if partition else [])
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} {action} LOCATION {string_literal(path)}"
        )

    def replace_keys(
        self,
        table: str,
        keys: Sequence[str],
        rows: DataFrame,
        deleted_keys: DataFrame | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Upsert ``rows`` by ``keys`` and delete the existing rows that match ``deleted_keys``.

        Only the changeset is written. It is committed atomically after ``verify`` has checked the
        merged result. If anything fails before the commit, the next changeset overwrites it.
        """
        change_no = self.change_count(table) + 1
        changes_table = table + _CHANGES_SUFFIX
        changeset = build_changeset(
            change_no, rows.select(*self._columns(table)), deleted_keys
        )
        self.ensure_table(changes_table, changeset.schema, [CHANGE_NO])
        self.drop_partitions(changes_table, [{CHANGE_NO: change_no}])
        self.append(changes_table, changeset)
        if verify is not None:
            verify(self._changed(table, keys, change_no))
        if (
            not self._written(changes_table)
            .filter(col(CHANGE_NO) == change_no)
            .isEmpty()
        ):
            self._note(table, merged_by=",".join(keys), changes=change_no)

    def compact(self) -> None:
        """Fully rewrite each table that has changesets, so that reads no longer need a join."""
        changes_tables = (
            name for name in self.tables() if name.endswith(_CHANGES_SUFFIX)
        )
        for table in (name.removesuffix(_CHANGES_SUFFIX) for name in changes_tables):
            self.finish_publishing(table)
            columns = self.spark.catalog.listColumns(self._qualified(table))
            partition_by = [column.name for column in columns if column.isPartition]
            props = self.properties(table)
            custom_props = {
                name: props[name] for name in props.keys() - _INTERNAL_PROPERTIES
            }
            df = self.scan(table).hint("rebalance", *partition_by)
            self.publish(table, df, partition_by=partition_by, **custom_props)

    def full_refresh(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **properties: str,
    ) -> None:
        """Recreate the table, load ``rows`` into it, then set ``properties``.

        If the write fails, the table is left empty and the properties are not set.
        """
        self.define_table(table, rows.schema, partition_by)
        self.append(table, rows)
        if properties:
            self._note(table, **properties)

    def publish(
        self,
        table: str,
        rows: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
        partition_by: Sequence[str] = (),
        **properties: str,
    ) -> None:
        """Write ``rows`` to a staging table, check it with ``verify``, then swap it in.

        The target keeps its existing rows if the write fails or ``verify`` raises. ``rows`` may be
        derived from the target itself.
        """
        self.finish_publishing(table)
        staging_table = table + _STAGED_SUFFIX
        self.ensure_table(table, rows.schema)
        try:
            self.full_refresh(staging_table, rows, partition_by, **properties)
            if verify is not None:
                verify(self.scan(staging_table))
        except Exception:
            self._drop_table(staging_table)
            raise
        self._drop_table(table)
        self.finish_publishing(table)

    def finish_publishing(self, table: str) -> None:
        """Complete a pending swap by renaming the staging table if the target has been dropped."""
        staging_table = table + _STAGED_SUFFIX
        if self.has_table(staging_table) and not self.has_table(table):
            self._drop_table(table + _CHANGES_SUFFIX)
            self.spark.sql(
                f"ALTER TABLE {self._qualified(staging_table)} RENAME TO {self._qualified(table)}"
            )

    def _note(self, table: str, **properties: int | str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} SET {_tblproperties_clause(**properties)}"
        )

    def _written(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table))

    def _changed(
        self, table: str, keys: Sequence[str], max_change_no: int
    ) -> DataFrame:
        changes = self._written(table + _CHANGES_SUFFIX).filter(
            col(CHANGE_NO) <= max_change_no
        )
        return apply_changes(self._written(table), changes, keys)

    def _insert(self, table: str, rows: DataFrame, overwrite: bool) -> None:
        columns = self._columns(table)
        aligned_df = (
            rows if rows.columns == columns else rows.selectExpr(*map(quoted, columns))
        )
        aligned_df.write.insertInto(self._qualified(table), overwrite)

    def _columns(self, table: str) -> list[str]:
        return self.spark.table(self._qualified(table)).columns

    def _drop_table(self, table: str) -> None:
        if self.has_table(table):
            self.spark.sql(f"DROP TABLE {self._qualified(table)}")

    def _qualified(self, table: str) -> str:
        return f"{quoted(self.database)}.{quoted(table)}"


@dataclass(frozen=True)
class Warehouse:
    """Raw data in ``bronze``, cleansed data in ``silver`` and the star schema in ``gold``."""

    bronze: Layer
    silver: Layer
    gold: Layer

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "Warehouse":
        """Return the warehouse backed by ``<name>_bronze``, ``<name>_silver`` and ``<name>_gold``."""
        return cls(*(Layer(spark, layer, f"{name}_{layer}") for layer in LAYERS))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the shared scratch directory, for one-off runs."""
        name = f"scratch_{uuid4().hex}"
        root = new_folder(spark, "warehouse")
        layers = (
            Layer(spark, layer, f"{name}_{layer}", f"{root}/{layer}")
            for layer in LAYERS
        )
        return cls(*layers)

    @property
    def layers(self) -> tuple[Layer, Layer, Layer]:
        """The layers in load order."""
        return self.bronze, self.silver, self.gold

    def reset_layers(self, sparing: Collection[str] = ()) -> None:
        """Drop and recreate all layers, then create the empty bronze tables.

        This deletes every table not listed in ``sparing``, so layer loads never call it.
        """
        for layer in self.layers:
            layer.drop(sparing)
            layer.create()
        for table in SOURCE_TABLES:
            self.bronze.define_table(table.name, table.bronze)


def _partition_clause(values: PartitionSpec) -> str:
    spec = ", ".join(
        f"{quoted(name)} = {string_literal(value)}" for name, value in values.items()
    )
    return f"PARTITION ({spec})"


def _tblproperties_clause(**values: int | str) -> str:
    pairs = (
        f"{string_literal(_PROPERTY_PREFIX + name)} = {string_literal(v)}"
        for name, v in values.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"
