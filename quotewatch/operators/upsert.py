"""Merge queries that resolve a key's rows from multiple batches into its current rows.

A merge query is a SQL template over ``{rows}``. Its result must not depend on which parts of its input were
already merged, so that each batch can be written separately. It also defines the table's view in the catalog.
"""

from collections.abc import Sequence

# Compaction starts at this many layers and includes older layers while their sizes stay within this ratio.
MOST_LAYERS = 16
COMPACTION_SIZE_RATIO = 2


def aggregate_by_key_sql(key: Sequence[str], **aggregates: str) -> str:
    """Return a merge query that groups rows by key and applies the given SQL aggregates."""
    agg_exprs = [f"{aggregate} AS {name}" for name, aggregate in aggregates.items()]
    return f"SELECT {', '.join([*key, *agg_exprs])} FROM {{rows}} GROUP BY {', '.join(key)}"


def latest_row_sql(
    key: Sequence[str], value_cols: Sequence[str], order: Sequence[str], **totals: str
) -> str:
    """Return a merge query that keeps each key's latest row by ``order``, with aggregates over all of its rows."""
    latest_expr = f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)}))"
    return f"SELECT {', '.join([*key, 'latest.*', *totals])} FROM ({aggregate_by_key_sql(key, latest=latest_expr, **totals)})"


def latest_rows_with_ties_sql(key: Sequence[str], order: Sequence[str]) -> str:
    """Return a merge query that keeps each key's latest rows by ``order``, including ties such as one file's lines."""
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(f'{name} DESC' for name in order)})"
    return f"SELECT * EXCEPT (age) FROM (SELECT *, {rank_expr} AS age FROM {{rows}}) WHERE age = 1"


def count_layers_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the newest layers to compact into one, given the layer sizes from oldest to newest.

    An older layer is rewritten only once the newer ones reach a comparable total size, so small batches
    do not trigger a rewrite of most of a large table.
    """
    n_layers = 2
    while n_layers < len(sizes) and sizes[-n_layers - 1] <= COMPACTION_SIZE_RATIO * sum(
        sizes[-n_layers:]
    ):
        n_layers += 1
    return n_layers
