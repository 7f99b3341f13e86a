"""Named Parquet tables under one root directory, registered in Spark's catalog with one schema per layer.

The table ``gold.daily_revenue`` is stored in ``<root>/gold/daily_revenue``::

    definition.json      columns, comment and active directory, used to register the table in a new session
    <id>/blue, green     data files; a full refresh writes to the inactive directory and then switches to it
    <id>/progress        checkpoints of the streams that write to the table

Only one process may write to a warehouse at a time.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import re
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.scratch import new_scratch_path, generate_unique_id
from tillhouse.sources.files import Folder, OwnedFolder

# ID of the load or micro-batch that wrote a row.
BATCH_COLUMN = "_batch"

# Original batch ID of a row that compaction has moved to a later batch.
FIRST_BATCH_COLUMN = "_first_batch"

CATALOG = "spark_catalog"

DEFINITION_FILE = "definition.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableDefinition:
    """Metadata needed to register a table in the catalog."""

    storage_id: str
    columns: dict[str, str]
    partition_by: list[str]
    comment: str
    side: str = "blue"
    views: dict[str, dict[str, str]] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)


class Warehouse:
    """The tables stored under ``root``. Warehouses can share a catalog if each has a distinct ``schema_prefix``."""

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = "") -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.schema_prefix = schema_prefix
        self._tables: dict[str, Table] = {}
        self._lock = threading.Lock()

    @classmethod
    def private(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Create a warehouse with a unique schema prefix, by default at a new path in the shared scratch directory."""
        return cls(
            spark,
            root or new_scratch_path(spark, "warehouse"),
            f"run_{generate_unique_id()}_",
        )

    def qualify(self, name: str) -> str:
        """Return the catalog identifier for ``layer.table``. Here and below, ``name`` may be catalog-qualified."""
        qualified_name = self.schema_prefix + self._plain(name)
        if not re.fullmatch(r"\w+\.\w+", qualified_name, re.ASCII):
            raise ValueError(
                f"A table is named [{CATALOG}.]layer.table in letters, digits and underscores: {name!r}"
            )
        return qualified_name

    def table(self, name: str) -> Table:
        """Return a handle to ``layer.table``, which may not exist yet."""
        name = self._plain(name)
        with self._lock:
            if name not in self._tables:
                self._tables[name] = Table(self, name)
            return self._tables[name]

    def find(self, name: str) -> Table:
        """Look up a table by name, falling back to the base table of a view with that name."""
        table, name = self.table(name), self._plain(name)
        return (
            table
            if table.exists
            else next(
                (other for other in self.attach_all() if name in other.views), table
            )
        )

    def require(self, name: str) -> Table:
        """Look up a table with ``find`` and raise ``LookupError`` if it does not exist."""
        table = self.find(name)
        if not table.exists:
            raise LookupError(f"There is no {name} in {self.folder.uri}.")
        return table

    def read(self, name: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        self.require(name)
        return self.spark.table(self.qualify(name))

    def attach_all(self) -> list[Table]:
        """Return all stored tables, registering them in the session's catalog as needed."""
        names = [
            ".".join(path.split("/")[:2])
            for path in self.folder.glob(f"*/*/{DEFINITION_FILE}")
        ]
        return [table for table in map(self.table, names) if table.exists]

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the stored tables. Table drops are persisted through ``Table.drop``."""
        tables = self.attach_all()
        result_df = self.spark.sql(statement)
        if result_df._jdf.queryExecution().logical().nodeName() in (
            "DropTable",
            "DropNamespace",
        ):
            for table in tables:
                if not self.spark.catalog.tableExists(table.name):
                    table.drop()
        return result_df

    def _plain(self, name: str) -> str:
        """Normalize a name to ``layer.table``, stripping the catalog and schema prefix if it is fully qualified."""
        catalog, _, rest = name.partition(".")
        return (
            rest.removeprefix(self.schema_prefix)
            if catalog == CATALOG and "." in rest
            else name
        )


class Table:
    """A handle to a warehouse table. Use ``Warehouse.table`` to get an instance."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = warehouse.qualify(name)
        self._home = name.replace(".", "/")
        self._lock = threading.RLock()
        metadata = json.loads(
            warehouse.folder.read_text(f"{self._home}/{DEFINITION_FILE}") or "null"
        )
        self._definition = TableDefinition(**metadata) if metadata else None
        if self.exists and self._catalog_location() != self.location:
            self._register()

    @property
    def exists(self) -> bool:
        return self._definition is not None

    @property
    def columns(self) -> list[str]:
        return list(self._definition.columns)

    @property
    def column_types(self) -> Mapping[str, str]:
        return self._definition.columns

    @property
    def partition_by(self) -> list[str]:
        return self._definition.partition_by

    @property
    def comment(self) -> str:
        return self._definition.comment

    @property
    def views(self) -> list[str]:
        return list(self._definition.views)

    @property
    def properties(self) -> Mapping[str, Any]:
        """Metadata that jobs persist with the table, such as whether a one-time load has completed."""
        return self._definition.properties if self.exists else {}

    @property
    def location(self) -> str:
        return self._storage(self._definition, self._definition.side)

    @property
    def revision(self) -> int:
        """The number of times rows have been deleted from an otherwise append-only table."""
        return self.properties.get("revision", 0)

    @property
    def origin(self) -> str:
        """An identifier that is stable as long as rows are only appended, regardless of file layout."""
        return f"{self._definition.storage_id}-{self.revision}"

    def progress_folder(self, flow_id: str) -> str:
        """Return the checkpoint location for a stream that writes to this table. Dropping the table resets it."""
        return self._storage(self._definition, f"progress/{flow_id}")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def batches(self, after: int = -1) -> DataFrame:
        """Read the sealed batches with IDs greater than ``after``. Each row has its original batch ID."""
        return self._past(
            self.read().filter(F.col(BATCH_COLUMN) <= self.sealed_batch), after
        )

    def read_stream(self, after: int = -1, **options: Any) -> DataFrame:
        """Stream the same rows as ``batches``, passing ``options`` to the file source. All batches must be sealed."""
        self.require_sealed()
        return self._past(
            self.spark.readStream.options(maxFileAge="36500d", **options).table(
                self.name
            ),
            after,
        )

    def require_sealed(self) -> None:
        if self.last_batch() > self.sealed_batch or self.properties.get("draft"):
            raise RuntimeError(
                f"The last load of {self.name} was interrupted. Run it again first."
            )

    def partitions(self) -> list[str]:
        """List the top-level partition directories as ``column=value``."""
        return Folder(self.spark, self.location).glob(f"{self.partition_by[0]}=*")

    def last_batch(self) -> int:
        """Return the latest batch ID of a table partitioned by ``BATCH_COLUMN``, or -1 if it is empty."""
        return max(
            (int(name.removeprefix(f"{BATCH_COLUMN}=")) for name in self.partitions()),
            default=-1,
        )

    @property
    def sealed_batch(self) -> int:
        """The ID of the latest batch that downstream tables can safely consume, or -1 if there is none."""
        return self.properties.get("sealed_batch", -1)

    def seal(self, batch_id: int) -> None:
        """Mark all batches through ``batch_id`` as final. Replaying one would make a stream read it twice."""
        if batch_id > self.sealed_batch:
            self.set_properties(sealed_batch=batch_id)

    def ensure(
        self,
        schema: StructType | str,
        comment: str,
        partition_by: Sequence[str] = (),
        **properties: Any,
    ) -> Table:
        """Create an empty table if it does not already exist."""
        with self._lock:
            if not self.exists:
                definition = self._define(schema, comment, partition_by, properties)
                self.warehouse.folder.create(self._storage(definition, definition.side))
                self._save(definition)
                self._register()
        return self

    def replace(
        self,
        rows: DataFrame,
        comment: str,
        partition_by: Sequence[str] = (),
        **properties: Any,
    ) -> Table:
        """Overwrite the whole table with ``rows``. Readers see the previous data until the write completes."""
        old = self._definition
        new = self._define(rows.schema, comment, partition_by, properties)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(
            self._storage(new, new.side), partitionBy=new.partition_by or None
        )
        self._save(new)
        same_schema = old and list(old.columns.items()) == list(new.columns.items())
        if (
            same_schema
            and old.comment == comment
            and not (old.partition_by or partition_by)
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(self.location)}"
            )
        else:
            self._register()
        return self

    def rewrite(self, rows: DataFrame, **properties: Any) -> Table:
        """Overwrite the table via ``replace``, preserving its comment, partitioning and unspecified properties."""
        return self.replace(
            rows, self.comment, self.partition_by, **{**self.properties, **properties}
        )

    def release_replaced_rows(self) -> bool:
        """Delete the data superseded by ``replace`` if this process created the table. Return whether it did."""
        if owned_folder := self._own_folder():
            owned_folder.remove(self._idle_side())
        return owned_folder is not None

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the columns of ``rows`` to match the table schema, filling missing columns with null."""
        input_columns = set(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({f'`{name}`' if name in input_columns else 'NULL'} AS {data_type}) AS `{name}`"
                for name, data_type in self._definition.columns.items()
            )
        )

    def append(self, rows: DataFrame) -> None:
        self._insert(rows, overwrite=False)

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch to a table partitioned by ``BATCH_COLUMN``. A replay overwrites the previous attempt."""
        self.replace_partitions(rows.withColumn(BATCH_COLUMN, F.lit(batch_id)))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Dynamically overwrite only the partitions present in ``rows``, which may be derived from this table."""
        self._insert(rows, overwrite=True)

    def replace_batches(self, rows: DataFrame, batch_ids: Sequence[int]) -> None:
        """Overwrite the given batches, truncating any absent from ``rows``. ``rows`` must not read this table."""
        rows = rows.filter(F.col(BATCH_COLUMN).isin(*batch_ids))
        self.replace_partitions(rows)
        empty_df = self.conform(rows).drop(BATCH_COLUMN).limit(0)
        for missing_id in set(batch_ids) - {
            batch_id for (batch_id,) in rows.select(BATCH_COLUMN).distinct().collect()
        }:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({BATCH_COLUMN} = {missing_id}) TABLE {{rows}}",
                rows=empty_df,
            )

    def add_columns(self, columns: Mapping[str, str]) -> None:
        """Add any missing ``columns`` to the table schema. The new columns are null in existing rows."""
        current = self._definition
        if columns.keys() - current.columns.keys():
            merged_columns = _move_partition_columns_last(
                {**current.columns, **columns, **current.columns}, current.partition_by
            )
            self._save(dataclasses.replace(current, columns=merged_columns))
            self._register()

    def set_properties(self, **properties: Any) -> None:
        self._save(
            dataclasses.replace(
                self._definition, properties={**self.properties, **properties}
            )
        )
        if "current_rows" in properties:
            self._register_views()

    def expose(self, view_name: str, condition: str, comment: str) -> None:
        """Create or replace a view of the rows matching a SQL condition, excluding metadata columns.

        If the ``current_rows`` property is set to a SELECT from ``{stored}``, the view reads from that query.
        """
        views = {
            **self._definition.views,
            view_name: {"condition": condition, "comment": comment},
        }
        if views != self._definition.views:
            self._save(dataclasses.replace(self._definition, views=views))
            self._register_views()

    def conceal(self, view_name: str) -> None:
        """Drop a view if it is defined on this table."""
        if view_name in self.views:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.warehouse.qualify(view_name)}")
            views = {
                name: view
                for name, view in self._definition.views.items()
                if name != view_name
            }
            self._save(dataclasses.replace(self._definition, views=views))

    def drop(self) -> None:
        """Drop the table if it exists. The next write creates a new table in a new directory.

        Files are deleted only if this process created them. Files from an earlier run are left in place,
        and their location is logged for manual cleanup.
        """
        if not self.exists:
            return
        storage_path = self._storage(self._definition, "")
        owned_folder = self._own_folder()
        for view_name in self.views:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.warehouse.qualify(view_name)}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._save(None)
        if owned_folder:
            owned_folder.remove()
        else:
            log.warning(
                "Dropped %s. Nothing reads %s any more.", self.name, storage_path
            )

    def _own_folder(self) -> OwnedFolder | None:
        return self.warehouse.folder.find_own(
            f"{self._home}/{self._definition.storage_id}"
        )

    def _idle_side(self) -> str:
        return "green" if self._definition.side == "blue" else "blue"

    def _past(self, rows: DataFrame, batch_id: int) -> DataFrame:
        rows = rows.filter(F.col(BATCH_COLUMN) > batch_id)
        if FIRST_BATCH_COLUMN not in self.columns:
            return rows
        return (
            rows.withColumn(BATCH_COLUMN, F.coalesce(FIRST_BATCH_COLUMN, BATCH_COLUMN))
            .drop(FIRST_BATCH_COLUMN)
            .filter(F.col(BATCH_COLUMN) > batch_id)
        )

    def _storage(self, definition: TableDefinition, relative_path: str) -> str:
        return f"{self.warehouse.folder.uri}/{self._home}/{definition.storage_id}/{relative_path}"

    def _define(
        self,
        schema: StructType | str,
        comment: str,
        partition_by: Sequence[str],
        properties: dict[str, Any],
    ) -> TableDefinition:
        """Build the definition for a new table or for the next full refresh of an existing one."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        columns = _move_partition_columns_last(
            {c.name: c.dataType.simpleString() for c in struct}, partition_by
        )
        metadata = dict(
            columns=columns,
            partition_by=list(partition_by),
            comment=comment,
            properties=properties,
        )
        if self.exists:
            return dataclasses.replace(
                self._definition, side=self._idle_side(), **metadata
            )
        storage_id = generate_unique_id()
        self.warehouse.folder.make_own(f"{self._home}/{storage_id}")
        return TableDefinition(storage_id, **metadata)

    def _save(self, definition: TableDefinition | None) -> None:
        definition_json = json.dumps(
            definition and dataclasses.asdict(definition), indent=2
        )
        self.warehouse.folder.write_text(
            f"{self._home}/{DEFINITION_FILE}", definition_json
        )
        self._definition = definition

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        # Concurrent writes to the same path would share Hadoop's temporary directory.
        with self._lock:
            self.conform(rows).write.insertInto(self.name, overwrite=overwrite)
            # A micro-batch writes through its own session, which leaves this session's cached file listing stale.
            self.spark.catalog.refreshTable(self.name)

    def _catalog_location(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        ).get("location")

    def _register(self) -> None:
        """Register the table as an external table, so that dropping the catalog entry keeps the files."""
        definition = self._definition
        existing_location = self._catalog_location()
        if existing_location and not existing_location.startswith(
            f"{self.warehouse.folder.uri}/{self._home}/"
        ):
            raise ValueError(
                f"{self.name} already names a table at {existing_location}. Choose another schema prefix."
            )
        columns_ddl = ", ".join(
            f"`{name}` {data_type}" for name, data_type in definition.columns.items()
        )
        partition_columns = ", ".join(f"`{name}`" for name in definition.partition_by)
        if not existing_location:
            schema_location = (
                f"{self.warehouse.folder.uri}/{self._home.partition('/')[0]}"
            )
            schema_name = self.name.partition(".")[0]
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION {_quote_sql_string(schema_location)}"
            )
        # Stage a replacement under a temporary name until its partitions are recovered, so readers never see it empty.
        table_name = (
            f"{self.name}_{generate_unique_id()}" if existing_location else self.name
        )
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({columns_ddl}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                {f"PARTITIONED BY ({partition_columns})" if partition_columns else ""}
                LOCATION {_quote_sql_string(self.location)} COMMENT {_quote_sql_string(definition.comment)}"""
        )
        if partition_columns:
            self.spark.catalog.recoverPartitions(table_name)
        if existing_location:
            self.spark.sql(f"DROP TABLE {self.name}")
            self.spark.sql(f"ALTER TABLE {table_name} RENAME TO {self.name}")
        self._register_views()

    def _register_views(self) -> None:
        columns = ", ".join(
            f"`{name}`" for name in self.columns if not is_bookkeeping(name)
        )
        source_query = self.properties.get(
            "current_rows", "SELECT * FROM {stored}"
        ).format(stored=self.name)
        for name, view in self._definition.views.items():
            self.spark.sql(
                f"""CREATE OR REPLACE VIEW {self.warehouse.qualify(name)} COMMENT {_quote_sql_string(view["comment"])}
                    AS SELECT {columns} FROM ({source_query}) WHERE {view["condition"]}"""
            )


def is_bookkeeping(column: str) -> bool:
    """Return whether a column holds storage metadata, indicated by a single leading underscore."""
    return column.startswith("_") and not column.startswith("__")


def drop_metadata_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(*filter(is_bookkeeping, rows.columns))


def _move_partition_columns_last(
    columns: dict[str, str], partition_by: Sequence[str]
) -> dict[str, str]:
    """Move partition columns to the end to match the catalog's column order."""
    names = [name for name in columns if name not in partition_by] + list(partition_by)
    return {name: columns[name] for name in names}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
