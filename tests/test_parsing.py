"""Tests for parsing text fields and CSV lines. All inputs are synthetic, and most are deliberately malformed."""

import csv
import math
import re
from datetime import date
from itertools import product

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from quotewatch.functions.parsing import read_date, read_number, read_whole_number
from quotewatch.queries import inputs_sql
from tests.support import assert_same_rows, collect_rows

EXAMPLES = {
    read_date: {
        "2021-03-14": date(2021, 3, 14),
        " 2021-3-4T23:59:59Z\t": date(2021, 3, 4),
        "1833-01": date(1833, 1, 1),
        "2021": date(2021, 1, 1),
        **dict.fromkeys(
            [None, "", "03/14/2021", "2021-02-30", "12021-03-14", "20210314"]
        ),
    },
    read_number: {
        "4.": 4.0,
        " .5 ": 0.5,
        "-2e-3": -0.002,
        "nan": math.nan,
        "-INF": -math.inf,
        **dict.fromkeys([None, "", "n/a", "$3.21", "3,21", "3.21*", "1.5d", "0x1p3"]),
    },
    read_whole_number: {
        "2019.9": 2019,
        " +7 ": 7,
        **dict.fromkeys([None, "", "'19", "TBD", "2e3", "2147483648"]),
    },
}


def apply_parser(spark, parser, texts) -> list[tuple]:
    return collect_rows(
        spark.createDataFrame(pa.table({"text": list(texts)})).select(
            "text", parser(F.col("text"))
        )
    )


@pytest.mark.parametrize("reader", EXAMPLES)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_examples_with_and_without_ansi_mode(spark, reader, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert_same_rows(
        apply_parser(session, reader, EXAMPLES[reader]), EXAMPLES[reader].items()
    )


@pytest.mark.parametrize(
    ("reader", "in_sql", "pieces"),
    [
        (
            read_date,
            inputs_sql.as_date,
            ["", "2021", "0", "1", "-", "-02", "-3", " ", "T", "\x01", "+"],
        ),
        (
            read_number,
            inputs_sql.as_number,
            ["", "1", "0", ".", "e", "-", "d", "x", "p", " ", "\x01", "NaN"],
        ),
    ],
    ids=["dates", "numbers"],
)
def test_fast_path_matches_full_grammar(spark, reader, in_sql, pieces):
    texts = sorted({"".join(tokens) for tokens in product(pieces, repeat=5)})
    expected = duckdb.from_arrow(pa.table({"field": texts})).project(
        f"field, {in_sql('field')}"
    )
    assert_same_rows(apply_parser(spark, reader, texts), expected.fetchall())
