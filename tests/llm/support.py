"""Small test corpora and DataFrame helpers. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_text(n_words: int, seed: object = 0) -> str:
    rng = Random(str(seed))
    syllables = "ka lo mi ne su ta ri vo é ß ñu 日".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Exceeds the chunk size that tasks process at a time.
VERY_LONG_TEXT = generate_text(200_000, "long")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\0",
    "a",
    "A a",
    "x" * 5000,
    "😀 İ ǅ\xa0  é",
    "\n\na\n \n \na\n",
    "a " * 40,
]


def create_indexed_df(
    spark: SparkSession, values: list, value_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame of ``values`` with sequential IDs starting at 0."""
    dtype = (
        pa.binary()
        if any(isinstance(value, bytes) for value in values)
        else pa.string()
    )
    table = pa.table(
        {
            id_col: pa.array(range(len(values)), pa.int64()),
            value_col: pa.array(values, dtype),
        }
    )
    return spark.createDataFrame(table).repartition(3)


def collect_ordered(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by the first column of ``df``."""
    table = df.select(df[0].alias("order"), *columns).toArrow().sort_by("order")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add map-typed columns under ``names`` and the operators' internal column names, to test name collisions."""
    internal = (
        "row",
        "id",
        "key",
        "_key",
        "_found",
        "_id",
        "_hash",
        "node",
        "value",
        "salt",
        "count",
        "odd name.1",
    )
    return df.withColumns(
        {name: F.create_map(F.lit(1), F.lit(name)) for name in (*internal, *names)}
    )
