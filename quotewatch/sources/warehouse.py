"""Named Parquet tables with atomic, versioned commits.

A plain Parquet overwrite deletes before it writes, so a concurrent read or a crash can expose a
partial table. Here every write goes to a new directory and then commits a small manifest listing the
directories that make up the table. Readers keep the snapshot they opened, and a failed job leaves the
previous version intact. The manifest also lists the deliveries applied so far, which makes appends
and merges idempotent. Nothing is deleted; see ``Warehouse.superseded_folders``.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotewatch.functions.names import column, quoted
from quotewatch.operators import upsert
from quotewatch.session import repartition_by_row_count, new_work_dir_path, no_rows
from quotewatch.sources import catalog
from quotewatch.sources.catalog import MissingTableError
from quotewatch.sources.files import CommitLog, Files

PREVIEW_ROWS = 5

GLOB_CHARACTERS = "*?[]{}"

# Delivery IDs are used in directory names.
DELIVERY_PATTERN = re.compile(r"[\w.-]+", re.ASCII)


class SchemaChangeError(ValueError):
    """Raised when a write would change the schema or partitioning of an existing table."""


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table.

    Attributes:
        number: The version number, starting at 1.
        columns: The schema in Spark's JSON format.
        partition_by: The partition columns.
        folders: Each partition's directory, relative to the table's. An unpartitioned table has the single key ``""``.
        deliveries: The IDs of the applied deliveries, oldest first.
        fold: For a merge-on-read table, the query that merges all layers into the current rows.
        days: The min and max date of each appended delivery, by partition, where recorded.
        key: The columns, if any, used to repartition a merge-on-read table before running the merge query.
        layer_rows: The row count of each layer of such a table, by partition, where recorded.
    """

    number: int
    columns: dict
    partition_by: list[str]
    folders: dict[str, str]
    deliveries: list[str]
    fold: str | None = None
    days: dict[str, list[str]] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    layer_rows: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The table schema, including partition columns."""
        return StructType.fromJson(self.columns)

    @property
    def n_saved_rows(self) -> int | None:
        """The total row count before merging, or None if any layer has no recorded count."""
        counts = [self.layer_rows.get(part) for part in self.folders]
        return None if None in counts else sum(counts)

    @property
    def query(self) -> str:
        """The SQL template that builds the table from its stored ``{rows}``."""
        names = [
            name
            for name in self.schema.names
            if not self.fold or name not in self.partition_by
        ]
        select_sql = f"SELECT {', '.join(map(quoted, names))} FROM {{rows}}"
        return self.fold.format(rows=f"({select_sql})") if self.fold else select_sql


class Warehouse:
    """Manages tables named ``schema.table`` under ``root``, a directory accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str, is_scratch: bool = False):
        self.spark, self.is_scratch = spark, is_scratch
        self.files = Files(spark, root)
        self.root = self.files.root
        if set(self.root) & set(GLOB_CHARACTERS):
            raise ValueError(
                f"Spark would read {self.root} as a pattern; choose a folder without {GLOB_CHARACTERS}."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the cluster's shared directory, for a one-off run.

        Its tables never replace a persistent warehouse's catalog entries.
        """
        return cls(spark, new_work_dir_path(spark), is_scratch=True)

    def tables(self) -> list[str]:
        """Return the names of all tables."""
        first_commits = self.files.glob(f"{self.root}/[a-z]*/*/_commits/{1:010d}.json")
        return [".".join(path.split("/")[-4:-2]) for path in first_commits]

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._current(name) is not None

    def version(self, name: str) -> TableVersion:
        """Return the table's current version."""
        version = self._current(name)
        if version is None:
            raise MissingTableError(f"Table {name} does not exist in {self.root}.")
        return version

    def read(self, name: str, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the table at ``version`` (default: latest). Later writes do not affect the result."""
        version = version or self.version(name)
        df = self._read_folders(name, version, version.folders)
        return (
            _apply_merge_query(df, version.query, version.key, version.n_saved_rows)
            if version.fold
            else df
        )

    def read_days(self, name: str, days: Collection[date]) -> DataFrame:
        """Read the table, pruning deliveries whose recorded date range contains none of ``days``."""
        version = self.version(name)
        dates = [day.isoformat() for day in days]
        pruned = {
            part
            for part, bounds in version.days.items()
            if not any(bounds[0] <= d <= bounds[1] for d in dates)
        }
        return self._read_folders(name, version, version.folders.keys() - pruned)

    def read_delivery(self, name: str, delivery: str) -> DataFrame:
        """Read the rows appended by one delivery, without listing the files of other deliveries."""
        version = self.version(name)
        path = self._paths(name, version)[f"delivery={delivery}"]
        return self.spark.read.schema(version.schema).parquet(path).drop("delivery")

    def preview(self, name: str, n_rows: int = PREVIEW_ROWS) -> list[Row]:
        """Return up to ``n_rows`` rows of the table."""
        return self.read(name).take(n_rows)

    def location(self, name: str) -> str:
        """Return the table's current data directory, or a glob matching exactly those if there are several."""
        folders = list(self.version(name).folders.values())
        return f"{self._folder(name)}/" + (
            folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        )

    def deliveries(self, name: str) -> list[str]:
        """Return the IDs of the deliveries applied to the table, oldest first."""
        version = self._current(name)
        return version.deliveries if version else []

    def superseded_folders(self, name: str, keep_versions: int = 1) -> list[str]:
        """Return the directories not referenced by the latest ``keep_versions`` versions, for retention cleanup."""
        version = self.version(name)
        log = CommitLog(self.files, self._folder(name))
        all_paths = self.files.glob(
            f"{self._folder(name)}/table_version=*" + "/*=*" * len(version.partition_by)
        )
        next_version_prefix = (
            f"{self._folder(name)}/table_version={version.number + 1:010d}"
        )
        recent = [
            TableVersion(**log.read(number))
            for number in range(version.number - 1, 0, -1)[: keep_versions - 1]
        ]
        referenced_paths = {
            path
            for retained in (version, *recent)
            for path in self._paths(name, retained).values()
        }
        return [
            path
            for path in all_paths
            if path < next_version_prefix and path not in referenced_paths
        ]

    def register_all(self) -> None:
        """Register all tables in the session catalog, so a new session without a metastore can query them in SQL."""
        for name in self.tables():
            self._register(name, self.version(name), redefine=True)

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        delivery: str | None = None,
        allow_schema_change: bool = False,
    ) -> DataFrame:
        """Overwrite the whole table, creating it and its schema if needed, and return the written rows.

        If ``delivery`` is given, it is added to the table's delivery history; otherwise the history is cleared.
        """
        prev = self._current(name)
        if not allow_schema_change:
            self._refuse_schema_change(name, prev, df.schema, partition_by)
        folders = self._write_files(name, prev, df, partition_by)
        version = self._commit(name, prev, df.schema, partition_by, folders, delivery)
        self._register(name, version, redefine=allow_schema_change)
        return self.read(name, version)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        *,
        emptied: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and keep all others (dynamic partition overwrite).

        ``emptied`` lists partitions, such as ``method=lof``, to overwrite even if ``df`` has no rows for them.
        """
        prev = self._current(name)
        self._refuse_schema_change(name, prev, df.schema, partition_by)
        retained = (
            {
                part: folder
                for part, folder in prev.folders.items()
                if part not in emptied
            }
            if prev
            else {}
        )
        folders = retained | self._write_files(name, prev, df, partition_by)
        self._register(
            name, self._commit(name, prev, df.schema, partition_by, folders, None)
        )

    def append(
        self, name: str, df: DataFrame, delivery: str, date_col: str | None = None
    ) -> None:
        """Append ``df`` as the partition for ``delivery``, unless that delivery was already applied.

        The min and max of ``date_col`` are recorded so that ``read_days`` can prune the partition.
        """
        prev, metrics = self._current(name), Observation()
        if self._was_taken_in(name, prev, delivery):
            return
        aggs = [
            agg(date_col).cast("string").alias(agg.__name__)
            for agg in (F.min, F.max)
            if date_col
        ]
        schema, added = self._write_delivery(
            name, prev, df.observe(metrics, *aggs) if aggs else df, delivery
        )
        date_ranges = (
            dict.fromkeys(added, [metrics.get[stat] or "" for stat in ("min", "max")])
            if aggs
            else {}
        )
        folders, date_ranges = (
            (prev.folders | added, prev.days | date_ranges)
            if prev
            else (added, date_ranges)
        )
        version = self._commit(
            name, prev, schema, ["delivery"], folders, delivery, None, date_ranges
        )
        # Register the previous delivery again, in case its run failed before updating the catalog.
        latest_partitions = dict(list(self._paths(name, version).items())[-2:])
        if not (
            prev
            and self._entry(name).add_partitions(self._folder(name), latest_partitions)
        ):
            self._register(name, version)

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        merge_sql: str,
        delivery: str,
        key: Sequence[str] = (),
        n_rows: int | None = None,
    ) -> None:
        """Upsert ``changes_df`` using a merge query from ``operators.upsert``, unless the delivery was already applied.

        Only the merged changes are written, as a new layer; layers are merged on read. The newest layers are
        periodically compacted as part of the same write.

        Pass the merge ``key`` if it is unique for most rows. Map-side aggregation then saves nothing and sorts
        whole input splits, so the rows are repartitioned into tasks of bounded size instead. This requires a count
        unless ``n_rows`` gives an upper bound. The layer's row count is recorded so that readers can skip counting.
        """
        prev, metrics = self._current(name), Observation()
        if self._was_taken_in(name, prev, delivery):
            return
        live = dict(prev.folders) if prev else {}
        layer_df = _apply_merge_query(changes_df, merge_sql, key, n_rows)
        if len(live) >= upsert.MOST_LAYERS:
            sizes = [self.files.size(path) for path in self._paths(name, prev).values()]
            to_compact = [
                live.popitem()[0] for _ in range(upsert.count_layers_to_compact(sizes))
            ]
            existing_df = self._read_folders(name, prev, to_compact).drop("delivery")
            layer_df = _apply_merge_query(
                existing_df.unionByName(layer_df), merge_sql, key
            )
        layer_df = (
            layer_df.observe(metrics, F.count("*").alias("rows")) if key else layer_df
        )
        schema, added = self._write_delivery(name, prev, layer_df, delivery)
        layer_rows = {
            part: prev.layer_rows[part] for part in live if part in prev.layer_rows
        }
        layer_rows |= dict.fromkeys(added, metrics.get["rows"]) if key else {}
        version = self._commit(
            name,
            prev,
            schema,
            ["delivery"],
            live | added,
            delivery,
            merge_sql,
            {},
            key,
            layer_rows,
        )
        self._register(name, version)

    def _read_folders(
        self, name: str, version: TableVersion, partitions: Collection[str]
    ) -> DataFrame:
        if not (
            paths := [
                path
                for part, path in self._paths(name, version).items()
                if part in partitions
            ]
        ):
            return no_rows(self.spark, version.schema.toDDL())
        reader = self.spark.read.schema(version.schema).option(
            "basePath", self._folder(name)
        )
        return reader.parquet(*paths).select(*map(column, version.schema.names))

    def _write_delivery(
        self, name: str, prev: TableVersion | None, df: DataFrame, delivery: str
    ) -> tuple[StructType, dict[str, str]]:
        """Stage ``df`` as one uncommitted partition; return the table schema and the partition's directory."""
        if not DELIVERY_PATTERN.fullmatch(delivery):
            raise ValueError(
                f"The label {delivery!r} may hold only letters, digits, dots, dashes and underscores."
            )
        schema = StructType([*df.schema, StructField("delivery", StringType())])
        partition = f"delivery={delivery}"
        self._refuse_schema_change(name, prev, schema, ["delivery"])
        folder = f"{_new_version_dir_name(prev)}/{partition}"
        df.write.parquet(f"{self._folder(name)}/{folder}")
        return schema, {partition: folder}

    def _was_taken_in(
        self, name: str, version: TableVersion | None, delivery: str
    ) -> bool:
        """Return whether the delivery was already applied. If so, sync the catalog in case its first run did not."""
        if version is None or delivery not in version.deliveries:
            return False
        self._register(name, version)
        return True

    def _write_files(
        self,
        name: str,
        prev: TableVersion | None,
        df: DataFrame,
        partition_by: Sequence[str],
    ) -> dict[str, str]:
        """Stage ``df`` in an uncommitted version directory and return the directory of each partition."""
        folder = _new_version_dir_name(prev)
        path = f"{self._folder(name)}/{folder}"
        rebalanced_df = (
            df.hint("rebalance", *map(column, partition_by)) if partition_by else df
        )
        rebalanced_df.write.partitionBy(*partition_by).parquet(path)
        leaf_dirs = [
            leaf.removeprefix(path)
            for leaf in self.files.glob(path + "/*=*" * len(partition_by))
        ]
        return {leaf.lstrip("/"): folder + leaf for leaf in leaf_dirs}

    def _commit(
        self,
        name: str,
        prev: TableVersion | None,
        schema: StructType,
        partition_by: Sequence[str],
        folders: dict[str, str],
        delivery: str | None,
        merge_sql: str | None = None,
        days: dict[str, list[str]] | None = None,
        key: Sequence[str] = (),
        layer_rows: dict[str, int] | None = None,
    ) -> TableVersion:
        """Commit ``folders`` as the table's next version. Fails if another writer has committed since ``prev``."""
        deliveries = [*(prev.deliveries if prev else []), delivery] if delivery else []
        number = _next_version_number(prev)
        columns = schema.toNullable().jsonValue()
        version = TableVersion(
            number,
            columns,
            list(partition_by),
            folders,
            deliveries,
            merge_sql,
            days or {},
            list(key),
            layer_rows or {},
        )
        CommitLog(self.files, self._folder(name)).commit(asdict(version))
        return version

    def _refuse_schema_change(
        self,
        name: str,
        prev: TableVersion | None,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        if prev and prev.partition_by != list(partition_by):
            raise SchemaChangeError(
                f"{name} is divided by {prev.partition_by}, not by {list(partition_by)}."
            )
        existing_schema = prev.schema if prev else self._entry(name).schema_to_keep()
        if existing_schema is None:
            return
        old, new = (
            {col.simpleString() for col in fields}
            for fields in (existing_schema, schema)
        )
        if old != new:
            raise SchemaChangeError(
                f"Writing {name} would add {sorted(new - old)} and lose {sorted(old - new)}."
            )

    def _register(
        self, name: str, version: TableVersion, redefine: bool = False
    ) -> None:
        entry = self._entry(name)
        paths = self._paths(name, version)
        if version.partition_by:
            entry.point_at_partitions(
                version.schema,
                self._folder(name),
                version.partition_by,
                paths,
                version.query,
            )
        else:
            entry.point_at_folder(version.schema, paths[""], redefine)

    def _entry(self, name: str) -> catalog.Entry:
        return catalog.Entry(
            self.spark, catalog.validate_table_name(name), self.is_scratch
        )

    def _folder(self, name: str) -> str:
        return f"{self.root}/{catalog.validate_table_name(name).replace('.', '/')}"

    def _paths(self, name: str, version: TableVersion) -> dict[str, str]:
        return {
            part: f"{self._folder(name)}/{folder}"
            for part, folder in version.folders.items()
        }

    def _current(self, name: str) -> TableVersion | None:
        manifest = CommitLog(self.files, self._folder(name)).latest()
        return TableVersion(**manifest) if manifest else None


def _apply_merge_query(
    df: DataFrame, merge_sql: str, key: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    if key:
        df = repartition_by_row_count(
            df, df.count() if n_rows is None else n_rows, *key
        )
    return df.sparkSession.sql(merge_sql, rows=df)


def _next_version_number(prev: TableVersion | None) -> int:
    return prev.number + 1 if prev else 1


def _new_version_dir_name(prev: TableVersion | None) -> str:
    """Return a directory name for the next version. It is unique per attempt, so retries need no cleanup."""
    return f"table_version={_next_version_number(prev):010d}-{uuid.uuid4().hex[:8]}"
