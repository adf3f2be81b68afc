"""Job that publishes each feed's derived table and anomalies to an existing catalog."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quotewatch.detectors.reports import label_of
from quotewatch.functions.names import column
from quotewatch.functions.parsing import finite_or_null
from quotewatch.operators.listings import ENRICHED_COLUMNS
from quotewatch.operators.volatility import compute_weekly_totals
from quotewatch.plans.detections import DETECTIONS
from quotewatch.plans.loads import LoadConfig, all_loads
from quotewatch.plans.runs import job_run
from quotewatch.session import checkpoint, new_work_dir_path, run_concurrently
from quotewatch.sources.catalog import Entry, get_table_details
from quotewatch.sources.warehouse import SchemaChangeError, Warehouse

SESSION_CATALOG = "spark_catalog"
IDENTIFIER_PATTERN = re.compile(r"[a-z]\w*", re.ASCII | re.IGNORECASE)

# Formats that store tables as plain directories. Others, such as Delta or Iceberg, manage their own atomic commits.
FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")

# Published (derived table, anomaly table) names, keyed by feed.
PUBLISHED_NAMES = {
    "gas": ("gas_prices", "gas_anomalies"),
    "gold": ("gold_prices", "gold_anomalies"),
    "volatility": ("vix_weekly", "vix_anomalies"),
    "listings": ("nasdaq_history", "nasdaq_anomalies"),
}


@dataclass(frozen=True)
class Destination:
    """The target catalog, schemas and format for published tables."""

    catalog: str = SESSION_CATALOG
    derived_schema: str = "published_etl"
    anomaly_schema: str = "published_ml"
    format: str = "parquet"

    def check(self, spark: SparkSession) -> None:
        """Raise ``ValueError`` for an invalid identifier, an unknown catalog or an unsupported format."""
        for name in (
            self.catalog,
            self.derived_schema,
            self.anomaly_schema,
            self.format,
        ):
            if not IDENTIFIER_PATTERN.fullmatch(name):
                raise ValueError(f"{name!r} is not a valid name.")
        if self.catalog != SESSION_CATALOG:
            if not spark.conf.get(f"spark.sql.catalog.{self.catalog}", None):
                raise ValueError(f"There is no catalog {self.catalog}.")
            return
        try:
            probe_df = spark.sql("SELECT 1 AS number, current_date() AS day")
            path = new_work_dir_path(spark)
            probe_df.write.save(path, self.format)
            spark.read.load(path, self.format, probe_df.schema).first()
        except Exception as cause:
            raise ValueError(
                f"The format {self.format} is not available for tables."
            ) from cause


def publish_feeds(
    warehouse: Warehouse,
    data_dir: str,
    destination: Destination,
    method: str = "lof",
    as_of_year: int | None = None,
) -> DataFrame:
    """Overwrite the eight published tables, creating catalog schemas as needed, and return their ``audit_tables`` report.

    Nothing is published if the destination is invalid or any existing table's schema would change.
    """
    spark = warehouse.spark
    schemas = (destination.derived_schema, destination.anomaly_schema)
    with job_run(warehouse, "catalog_publishing"):
        destination.check(spark)
        loads = all_loads(as_of_year)
        results = run_concurrently(
            spark,
            [
                partial(_build_published_tables, spark, data_dir, load, method)
                for load in loads.values()
            ],
        )
        tables = {
            f"{destination.catalog}.{schema}.{table}": df
            for feed, result in zip(loads, results)
            for schema, table, df in zip(schemas, PUBLISHED_NAMES[feed], result)
        }
        for name, df in tables.items():
            if (
                spark.catalog.tableExists(name)
                and (existing_dtypes := spark.table(name).dtypes) != df.dtypes
            ):
                raise SchemaChangeError(
                    f"Publishing would change {name} from {existing_dtypes} to {df.dtypes}."
                )
        for schema in schemas:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {destination.catalog}.{schema}")
        table_format = destination.format.lower()
        run_concurrently(
            spark,
            [
                partial(_overwrite_table, warehouse, name, df, table_format)
                for name, df in tables.items()
            ],
        )
        return audit_tables(spark, list(tables))


def audit_tables(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Profile every column of the given tables as read from the catalog, scanning each table once."""

    def profile_table(name: str) -> DataFrame:
        df = spark.table(name)
        table_format = get_table_details(spark, name).get("Provider", "").lower()
        column_profiles = []
        for position, field in enumerate(df.schema, start=1):
            numeric_value = (
                column(field.name)
                if isinstance(field.dataType, NumericType)
                else F.lit(None)
            )
            profile_exprs = {
                "table_name": F.lit(name),
                "column_name": F.lit(field.name),
                "position": F.lit(position),
                "data_type": F.lit(field.dataType.simpleString()),
                "format": F.lit(table_format),
                "n_rows": F.count("*"),
                "n_null": F.count_if(column(field.name).isNull()),
                "max_value": F.max(finite_or_null(numeric_value.cast("double"))),
            }
            column_profiles.append(
                F.struct(*[expr.alias(alias) for alias, expr in profile_exprs.items()])
            )
        return df.agg(F.array(*column_profiles).alias("columns")).select(
            F.inline("columns")
        )

    return reduce(DataFrame.union, map(profile_table, table_names))


def _build_published_tables(
    spark: SparkSession, data_dir: str, load: LoadConfig, method: str
) -> tuple[DataFrame, DataFrame]:
    """Return the derived and anomaly DataFrames to publish for a feed."""
    detection = DETECTIONS[load.feed.name]
    raw_df = load.clean(load.feed.read(spark, data_dir))
    settings = replace(detection.settings, methods=(method,))
    derived_df = checkpoint(load.derive(raw_df))
    anomalies_df = detection.score(derived_df, settings).filter(
        label_of(settings.methods[0]) == 1
    )
    if load.feed.name == "volatility":
        return compute_weekly_totals(raw_df), anomalies_df
    if load.feed.name == "listings":
        return (
            derived_df.select(
                "record_id", "symbol", "company_name", "sector", *ENRICHED_COLUMNS
            ),
            anomalies_df,
        )
    return derived_df, anomalies_df


def _overwrite_table(
    warehouse: Warehouse, name: str, rows: DataFrame, form: str
) -> None:
    """Overwrite one table. Plain file formats are written to a new directory first to prevent partial reads."""
    is_external = (
        get_table_details(warehouse.spark, name).get("Type", "EXTERNAL") == "EXTERNAL"
    )
    if is_external and form in FILE_FORMATS and name.startswith(f"{SESSION_CATALOG}."):
        path = f"{warehouse.root}/_published/{name}/{uuid.uuid4().hex}"
        rows.write.save(path, form)
        Entry(warehouse.spark, name).point_at_folder(
            rows.schema.toNullable(), path, form=form
        )
    else:
        rows.write.saveAsTable(name, form, "overwrite")
