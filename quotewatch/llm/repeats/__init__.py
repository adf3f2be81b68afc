"""Exact substring deduplication using a distributed, longest-common-prefix-aware merge sort of suffixes."""

from quotewatch.llm.repeats.merge_sort import (
    SortLayout,
    find_repeats,
    kept_text,
    remove_repeats,
)

__all__ = ["SortLayout", "find_repeats", "kept_text", "remove_repeats"]
