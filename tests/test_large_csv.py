"""Tests that CSV files larger than one input split are read in parallel and match an unsplit read."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from quotewatch.session import settings_applied
from quotewatch.sources.feeds import GAS, InvalidDeliveryError

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "4k"}


def test_file_with_quoted_newlines_is_split_across_partitions(spark, tmp_path):
    remarks = [f'checked\n"twice", {i}\n' for i in range(1000)]
    remarks[500] = "a remark of several splits\n" * 500
    records = [
        f'2024-01-02,{i},"{remark.replace('"', '""')}"'
        for i, remark in enumerate(remarks)
    ]
    (tmp_path / "gas.csv").write_text("\n".join(["Date,Price,remark", *records]))
    with settings_applied(spark, SMALL_SPLITS):
        delivery = GAS.read_csv(spark, str(tmp_path))
    rows = sorted(
        delivery.rows.select(
            "record_id", "remark", F.spark_partition_id().alias("task")
        ).collect()
    )
    assert [row.remark for row in rows] == remarks
    partition_ids = [row.task for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 150


def test_split_and_unsplit_reads_return_same_rows_and_malformed_lines(spark, tmp_path):
    # Synthetic data: fields with stray quotes, and lines with too few or too many fields.
    fields = [
        "1",
        "",
        '""',
        '"a,b"',
        '"a\nb"',
        '"\n\n"',
        '"a""\n""b"',
        '5" pipe',
        '"a"b"',
        '"a" "b',
        ' "c',
        '"é\r,"',
    ]
    rng = random.Random(5)
    for name, line_ending in {
        "unix 1.csv": "\n",
        "windows.csv": "\r\n",
        "classic.csv": "\r",
    }.items():
        lines = [
            ",".join(rng.choices(fields, k=rng.choice([0, 2, 3, 3, 3, 4])))
            for _ in range(800)
        ]
        text = "\n".join(["Date,Price,remark", *lines, '1,2,"never\nclosed'])
        (tmp_path / name).write_bytes(text.replace("\n", line_ending).encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(text.encode(), compresslevel=0)
    )
    (tmp_path / "small.csv").write_text("Date,Price,remark\n2024-01-02,3,\n")

    def read_sorted_rows() -> list[list[str]]:
        delivery = GAS.read_csv(spark, str(tmp_path))
        return [
            sorted(map(repr, df.collect()))
            for df in (delivery.rows.drop("record_id"), delivery.broken_lines)
        ]

    expected = read_sorted_rows()
    with settings_applied(spark, SMALL_SPLITS):
        assert read_sorted_rows() == expected


def test_large_file_with_mismatched_header_is_rejected(spark, tmp_path):
    for name, header in {"a.csv": "Date,Price", "b.csv": "Price,Date"}.items():
        (tmp_path / name).write_text(header + "\n1,2" * 2000)
    with settings_applied(spark, SMALL_SPLITS), pytest.raises(
        InvalidDeliveryError, match="header"
    ):
        GAS.read_csv(spark, str(tmp_path))
