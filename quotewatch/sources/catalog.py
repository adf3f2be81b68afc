"""Spark session catalog entries that expose saved tables to SQL and other tools.

A single-directory table is registered as an external table. Any other is a view over a partitioned external backing
table, so that it can also switch versions atomically. Changing or dropping an entry never modifies data files.
"""

import re
import threading
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotewatch.functions.names import quoted

TABLE_NAME_PATTERN = re.compile(r"[a-z]\w*\.[a-z]\w*", re.ASCII | re.IGNORECASE)
CATALOG_NAME_PATTERN = re.compile(
    r"[a-z]\w*(\.[a-z]\w*){1,2}", re.ASCII | re.IGNORECASE
)

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marks entries created by ad hoc runs, which any other run may replace.
SCRATCH_PROPERTY = "quotewatch.scratch"

_CATALOG_LOCK = threading.RLock()


class MissingTableError(ValueError):
    """The named table does not exist."""


def validate_table_name(name: str) -> str:
    """Validate that ``name`` has the form ``schema.table`` and return it in lower case."""
    if not TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a table name of the form schema.table.")
    return name.lower()


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether ``name``, which may be any string, is an existing ``schema.table`` or ``catalog.schema.table``."""
    try:
        return bool(CATALOG_NAME_PATTERN.fullmatch(name)) and spark.catalog.tableExists(
            name
        )
    except AnalysisException:
        return False


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table from any of the session's catalogs."""
    if not spark.catalog.tableExists(name):
        raise MissingTableError(f"Table {name} does not exist.")
    return spark.table(name)


def get_table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as ``Type`` and ``Provider``, or an empty dict if it does not exist."""
    with _CATALOG_LOCK:
        detail_rows = (
            spark.sql(f"DESCRIBE EXTENDED {name}").collect()
            if spark.catalog.tableExists(name)
            else []
        )
    return {row.col_name: row.data_type for row in detail_rows}


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the storage location of a session catalog table, or None if it has none."""
    return get_table_details(spark, name).get("Location")


class Entry:
    """Manages one table's catalog entry on behalf of a persistent or ``scratch`` warehouse.

    A scratch warehouse only creates missing entries and replaces scratch entries; it leaves all others unchanged.
    """

    def __init__(self, spark: SparkSession, name: str, scratch: bool = False):
        self._spark = spark
        self._name = name
        self._scratch = scratch
        self._properties = f"TBLPROPERTIES ('{SCRATCH_PROPERTY}' = '{scratch}')"

    def schema_to_keep(self) -> StructType | None:
        """Return the schema that downstream readers rely on, or None if there is none or the entry is not replaced.

        Raises:
            ValueError: If replacing the entry would destroy a table or view that this library does not own.
        """
        with _CATALOG_LOCK:
            details = {} if self._scratch else self._replaceable()
            return (
                self._spark.table(self._name).schema
                if details and not _is_scratch(details)
                else None
            )

    def point_at_folder(
        self,
        schema: StructType,
        location: str,
        recreate: bool = False,
        form: str = "parquet",
    ) -> None:
        """Register an external table at ``location``. An existing entry switches atomically unless it is recreated."""
        with _CATALOG_LOCK:
            if (details := self._replaceable()) is None:
                return
            if (
                not recreate
                and details.get("Provider") == form
                and _is_scratch(details) == self._scratch
            ):
                self._spark.sql(
                    f"ALTER TABLE {self._name} SET LOCATION {_to_sql_literal(location)}"
                )
            else:
                self._drop(details)
                self._create_table(
                    self._name,
                    schema,
                    f"USING {form} LOCATION {_to_sql_literal(location)} {self._properties}",
                )

    def point_at_partitions(
        self,
        schema: StructType,
        location: str,
        partition_by: Sequence[str],
        partitions: Mapping[str, str],
        query: str,
    ) -> None:
        """Register ``query`` as a view, where ``{rows}`` is a backing table with partitions such as ``year=2024``.

        The previous backing table is retained until the next switch, for queries that are just starting.
        """
        with _CATALOG_LOCK:
            if (details := self._replaceable()) is None:
                return
            backing_table = f"{self._name}__{uuid.uuid4().hex[:8]}"
            partition_clause = (
                f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            )
            self._create_table(
                backing_table,
                schema,
                f"USING parquet {partition_clause} LOCATION {_to_sql_literal(location)}",
            )
            self._add_partitions(backing_table, partitions)
            if details.get("Type") == "VIEW" and _is_scratch(details) == self._scratch:
                self._spark.sql(
                    f"ALTER VIEW {self._name} AS {query.format(rows=backing_table)}"
                )
            else:
                self._drop(details)
                self._spark.sql(
                    f"CREATE VIEW {self._name} {self._properties} AS {query.format(rows=backing_table)}"
                )
            self._drop_listings(except_for=(backing_table, self._listing(details)))

    def add_partitions(self, location: str, partitions: Mapping[str, str]) -> bool:
        """Add partitions if the entry has a backing table at ``location``, and return whether it has one."""
        with _CATALOG_LOCK:
            backing_table = self._listing(self._replaceable() or {})
            if (
                location_matches := bool(backing_table)
                and get_table_location(self._spark, backing_table) == location
            ):
                self._add_partitions(backing_table, partitions)
            return location_matches

    def _replaceable(self) -> dict[str, str] | None:
        """Return the entry's metadata, an empty dict if it does not exist, or None if it must not be replaced."""
        details = get_table_details(self._spark, self._name)
        if not details or _is_scratch(details):
            return details
        if self._scratch:
            return None
        if details.get("Type") != "EXTERNAL" and not self._listing(details):
            raise ValueError(
                f"{self._name} is not an external table; replacing it would lose what is not ours."
            )
        return details

    def _listing(self, details: Mapping[str, str]) -> str | None:
        match = re.search(
            rf"{re.escape(self._name)}__[0-9a-f]{{8}}\b", details.get("View Text", "")
        )
        return match and match[0]

    def _create_table(self, name: str, schema: StructType, definition: str) -> None:
        self._spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]}")
        self._spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) {definition}")

    def _drop(self, details: Mapping[str, str]) -> None:
        if details:
            self._spark.sql(
                f"DROP {'VIEW' if details['Type'] == 'VIEW' else 'TABLE'} {self._name}"
            )

    def _drop_listings(self, except_for: Sequence[str | None]) -> None:
        schema, _, table = self._name.rpartition(".")
        for row in self._spark.sql(
            f"SHOW TABLES IN {schema} LIKE '{table}__*'"
        ).collect():
            name = f"{schema}.{row.tableName}"
            is_stale_backing_table = (
                name not in except_for and self._listing({"View Text": name}) == name
            )
            if (
                is_stale_backing_table
                and get_table_details(self._spark, name)["Type"] == "EXTERNAL"
            ):
                self._spark.sql(f"DROP TABLE {name}")

    def _add_partitions(self, name: str, partitions: Mapping[str, str]) -> None:
        if clauses := [
            f"PARTITION ({_format_partition_spec(partition)}) LOCATION {_to_sql_literal(path)}"
            for partition, path in partitions.items()
        ]:
            self._spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")


def _is_scratch(details: Mapping[str, str]) -> bool:
    return f"{SCRATCH_PROPERTY}=True" in details.get("Table Properties", "")


def _format_partition_spec(partition: str) -> str:
    pairs = (segment.split("=") for segment in partition.split("/"))
    return ", ".join(
        f"{quoted(unquote(name))} = {'null' if value == NULL_PARTITION else _to_sql_literal(unquote(value))}"
        for name, value in pairs
    )


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
