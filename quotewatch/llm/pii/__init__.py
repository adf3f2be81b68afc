"""Replaces PII and secrets with keyed surrogates that preserve type, gender, script and format."""

from quotewatch.llm.pii.replacement import (
    assign_surrogates,
    find_entities,
    replace_personal_data,
)

__all__ = ["assign_surrogates", "find_entities", "replace_personal_data"]
