"""Catalog tables with atomic appends and overwrites.

A stored concept set is never reviewed again, so partial writes must not become visible. Delta
tables guarantee this natively. Parquet tables rely on two atomic operations:

* an append writes to a hidden staging folder inside the table and then renames it;
* an overwrite writes a new version next to the old one and then updates the catalog location.

Previous versions are retained, so active readers are unaffected. Concurrent writers are not
supported. Use Delta on object stores, where renames are not atomic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, raise_error, when
from pyspark.sql.types import DataType, StructField, StructType

from termjury.sources import files
from termjury.sources.scratch import compressed_writer, scratch_path, unique_name

PARQUET = "parquet"
DELTA = "delta"

# Non-transactional formats, which an overwrite may convert to Parquet.
_FILE_FORMATS = (PARQUET, "orc", "avro", "json", "csv", "hive")

_RECURSIVE_LOOKUP_OPTION = "recursiveFileLookup"


class BatchId(NamedTuple):
    """Idempotency key for an append, so replaying it after a restart adds no duplicates."""

    writer: str
    number: int


class Part(NamedTuple):
    """A Parquet folder with the rows of one append."""

    path: str
    schema: StructType

    @classmethod
    def in_scratch(cls, df: DataFrame) -> "Part":
        """Write ``df`` to scratch storage as a part outside any table."""
        part = cls(scratch_path(df.sparkSession, "rows"), df.schema)
        compressed_writer(df).parquet(part.path)
        return part


def read_parts(spark: SparkSession, parts: Sequence[Part]) -> DataFrame:
    """Read one or more parts in a single scan, filling missing columns with null."""
    fields = {field.name: field for part in parts for field in part.schema}
    return spark.read.schema(StructType([*fields.values()])).parquet(
        *(part.path for part in parts)
    )


class _StorageLayout(NamedTuple):
    format: str
    location: str
    partitioned: bool
    reads_subfolders: bool

    @property
    def is_flat_parquet(self) -> bool:
        return self.format == PARQUET and not self.partitioned


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame; ``limit(0)`` lets the optimizer eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Table:
    """A reference to a named catalog table.

    ``folder`` holds the versions of a Parquet table and defaults to a path under its database.
    ``format`` applies only when the table is created.
    """

    spark: SparkSession
    name: str
    folder: str | None = None
    format: str = PARQUET

    def __post_init__(self) -> None:
        if self.format not in (PARQUET, DELTA):
            raise ValueError(
                f"A table is stored as {PARQUET} or {DELTA}, not as {self.format}"
            )

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self, if_absent: StructType | None = None) -> DataFrame:
        """Read the table. Given ``if_absent``, a missing table reads as empty with that schema.

        A table that exists but cannot be read always raises: treating it as empty would repeat
        the paid review of every concept set.
        """
        if if_absent is not None and not self.exists():
            return empty_frame(self.spark, if_absent)
        location = self._storage().location
        if location and not files.exists(self.spark, location):
            raise FileNotFoundError(
                f"Table {self.name} has lost its files at {location}"
            )
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def start_from(self, parquet_path: str, schema: StructType) -> None:
        """Create an external table over existing files. Later writes go to a new location."""
        # The catalog would resolve a relative path against the database location.
        location = files.qualify_path(self.spark, parquet_path)
        self.spark.catalog.createTable(self.name, location, PARQUET, schema)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Append ``df``, creating the table if needed, and return the appended rows as stored.

        Columns are matched by name. New columns extend the schema, and missing ones read as null.
        The append fails if a value cannot be cast losslessly to its column's existing type.
        """
        return read_parts(self.spark, [self.add(df, batch)])

    def add(self, df: DataFrame, batch: BatchId | None = None) -> Part:
        """Like ``append``, but return the written ``Part`` instead of reading it back."""
        storage = self._storage_to_change()
        if storage:
            df = self._aligned(df)
        if (storage or self).format == DELTA:
            return self._append_to_delta(df, batch)
        if storage and not storage.is_flat_parquet:
            raise ValueError(
                f"Appending to {self.name} would not be atomic. "
                "Convert it once with table.replace(table.read()), or keep it in Delta."
            )

        part_name = f"{batch.writer}_{batch.number}" if batch else unique_name("rows")
        if storage and storage.reads_subfolders:
            self._add_part(df, storage.location, part_name)
            return Part(f"{storage.location}/{part_name}", df.schema)

        # The folder of a table created elsewhere must not be modified, so copy its rows to a new
        # version, but only when there are rows or columns to add.
        version_path = self._new_version(storage)
        new_part = Part(f"{version_path}/{part_name}", df.schema)
        compressed_writer(df).parquet(new_part.path)
        if storage:
            existing_df = self.read()
            if (
                df.columns == existing_df.columns
                and read_parts(self.spark, [new_part]).isEmpty()
            ):
                return new_part
            compressed_writer(existing_df).parquet(
                f"{version_path}/{unique_name('rows')}"
            )
        self._point_at(version_path, df.schema, storage)
        return new_part

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the data and schema, and return the stored table. ``df`` may read the table."""
        storage = self._storage_to_change()
        if (storage or self).format == DELTA:
            df.write.saveAsTable(self.name, DELTA, "overwrite", overwriteSchema="true")
        else:
            version_path = self._new_version(storage)
            compressed_writer(df).parquet(f"{version_path}/{unique_name('rows')}")
            self._point_at(version_path, df.schema, storage)
        return self.spark.table(self.name)

    def _add_part(self, df: DataFrame, version_path: str, part_name: str) -> None:
        if files.exists(self.spark, f"{version_path}/{part_name}"):
            # Already committed before a crash. Compute the batch anyway so streaming state advances.
            df.write.save(format="noop", mode="append")
        else:
            staging_path = f"{version_path}/{unique_name('_staged')}"
            compressed_writer(df).parquet(staging_path)
            self._add_columns(df.schema)
            files.publish(self.spark, staging_path, f"{version_path}/{part_name}")
        self.spark.catalog.refreshTable(self.name)

    def _append_to_delta(self, df: DataFrame, batch: BatchId | None) -> Part:
        txn_options = (
            {"txnAppId": batch.writer, "txnVersion": str(batch.number)} if batch else {}
        )
        part = Part.in_scratch(df)
        writer = read_parts(self.spark, [part]).write
        writer.saveAsTable(
            self.name, DELTA, "append", mergeSchema="true", **txn_options
        )
        return part

    def _aligned(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table's column order and types, with any new columns last."""
        table_schema = self.spark.table(self.name).schema
        widened = empty_frame(df.sparkSession, table_schema).unionByName(
            df, allowMissingColumns=True
        )
        field_pairs = zip(table_schema, widened.schema)
        return widened.withColumns(
            {
                old.name: _lossless_cast(old, widened[old.name], new.dataType)
                for old, new in field_pairs
                if old.dataType != new.dataType
            }
        )

    def _storage_to_change(self) -> _StorageLayout | None:
        storage = self._storage() if self.exists() else None
        if storage and storage.format not in (*_FILE_FORMATS, DELTA):
            raise ValueError(
                f"Cannot write to {self.name}, which is {storage.format or 'a view'}"
            )
        return storage

    def _storage(self) -> _StorageLayout:
        rows = self._sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:table)").collect()
        details = dropwhile(
            lambda row: row.col_name != "# Detailed Table Information", rows
        )
        metadata = {row.col_name: row.data_type for row in details}
        return _StorageLayout(
            format=metadata.get("Provider", "").lower(),
            location=metadata.get("Location", ""),
            partitioned=any(row.col_name == "# Partition Information" for row in rows)
            or "Num Buckets" in metadata,
            reads_subfolders=f"{_RECURSIVE_LOOKUP_OPTION}=true"
            in metadata.get("Storage Properties", ""),
        )

    def _new_version(self, storage: _StorageLayout | None) -> str:
        if self.folder:
            folder = files.qualify_path(self.spark, self.folder)
        elif storage and storage.reads_subfolders:
            folder = storage.location.rpartition("/")[0]
        else:
            catalog = self.spark.catalog
            database, _, table = self.name.replace("`", "").rpartition(".")
            database_uri = catalog.getDatabase(
                database or catalog.currentDatabase()
            ).locationUri
            folder = f"{database_uri}/{table}.versions"
        return f"{folder}/{unique_name('version')}"

    def _point_at(
        self, version_path: str, schema: StructType, storage: _StorageLayout | None
    ) -> None:
        if storage is None:
            self._create(version_path, schema)
        elif storage.is_flat_parquet and self._fits_into(schema):
            self._add_columns(schema)
            if not storage.reads_subfolders:
                self._alter(
                    f"SET SERDEPROPERTIES ('{_RECURSIVE_LOOKUP_OPTION}' = 'true')"
                )
            escaped = version_path.replace("\\", "\\\\").replace("'", "\\'")
            self._alter(f"SET LOCATION '{escaped}'")
        else:
            self._recreate(version_path, schema)

    def _recreate(self, version_path: str, schema: StructType) -> None:
        # Dropping a managed table would delete its files, so rename the old table instead.
        backup = Table(self.spark, unique_name(f"{self.name.replace('`', '')}_retired"))
        self._alter(f"RENAME TO {backup.name}")
        try:
            self._create(version_path, schema)
        except Exception:
            backup._alter(f"RENAME TO {self.name}")
            raise

    def _create(self, version_path: str, schema: StructType) -> None:
        options = {_RECURSIVE_LOOKUP_OPTION: "true"}
        self.spark.catalog.createTable(
            self.name, version_path, PARQUET, schema, **options
        )

    def _fits_into(self, schema: StructType) -> bool:
        table_dtypes = self.spark.table(self.name).dtypes
        target_dtypes = [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        return table_dtypes == target_dtypes[: len(table_dtypes)]

    def _add_columns(self, schema: StructType) -> None:
        new_fields = schema.fields[len(self.spark.table(self.name).columns) :]
        if new_fields:
            self._alter(f"ADD COLUMNS ({StructType(new_fields).toNullable().toDDL()})")

    def _alter(self, clause: str) -> None:
        self._sql(f"ALTER TABLE IDENTIFIER(:table) {clause}")

    def _sql(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, args={"table": self.name})


def as_table(spark: SparkSession, table: Table | str) -> Table:
    """Convert a table name to a ``Table``, or return an existing ``Table`` unchanged."""
    return Table(spark, table) if isinstance(table, str) else table


def _lossless_cast(target: StructField, value: Column, source_type: DataType) -> Column:
    narrowed = value.try_cast(target.dataType)
    error_prefix = (
        f"The {target.dataType.simpleString()} column {target.name} cannot hold "
    )
    cast_error = raise_error(concat(lit(error_prefix), value.cast("string")))
    return when(narrowed.try_cast(source_type).eqNullSafe(value), narrowed).otherwise(
        cast_error
    )
