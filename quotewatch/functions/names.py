"""Helpers for column names from CSV headers and externally produced tables."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewatch.functions.parsing import ASCII_WHITE_SPACE


def quoted(name: str) -> str:
    """Quote an identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def normalised_name(header_field: str) -> str:
    """Normalise a header field such as ``VIX Close`` to the column name ``vix_close``."""
    return re.sub(" +", "_", header_field.strip(ASCII_WHITE_SPACE).lower())


def result_name(name: str, existing_cols: Iterable[str]) -> str:
    """Return ``name``, prefixed with ``detector_`` as needed to avoid colliding with an existing column."""
    existing_cols = {col_name.lower() for col_name in existing_cols}
    while name in existing_cols:
        name = f"detector_{name}"
    return name
