"""Column expressions for arrays of spans (half-open byte ranges of a text)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewatch.llm.frames import let

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_TYPE)


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order.

    With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    """

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge_intervals,
    )


def remove_span_bytes(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` outside ``spans``, which must be sorted and disjoint."""

    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
        ends = F.array_append(spans["start"], F.length(data).cast("bigint"))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    return let(text.cast("binary"), concat_gaps)
