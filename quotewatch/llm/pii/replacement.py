"""Pseudonymises a corpus with a consistent one-to-one mapping from entities to surrogates.

A surrogate is a keyed function of its entity, so tasks compute the same one without coordination. The first pass
deduplicates the entities to find the few whose initial surrogate collides with another surrogate or with a real
value in the corpus. Only those entities are joined to the documents for the second pass, which rewrites the text.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewatch.functions.names import column
from quotewatch.llm.frames import unused_column_name, text_or_empty, with_arrow_columns
from quotewatch.llm.pii.detection import (
    IDENTIFIER_PREFILTER,
    NAME_PREFILTER,
    Mention,
    find_mentions,
)
from quotewatch.llm.pii.surrogates import generate_surrogate, match_mention_format
from quotewatch.operators.skew import measure_and_join_lookup
from quotewatch.session import checkpoint, checkpoint_measured

MAX_ATTEMPTS = 64

ENTITIES_SCHEMA = (
    "entities array<struct<start: bigint, end: bigint, kind: string, value: string>>"
)
MENTION_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "kind": pa.string(), "value": pa.string()}
)


def find_entities(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``entities``: the character span, kind and normalised value of each mention (empty for null text).

    The kinds are email, phone, address (street and house number), ipv4, ipv6, mac, card, iban, national_id,
    secret, private_key, given_name and family_name. Names are detected after a title or a known given name, and
    then wherever else they occur in the same text.
    """

    def detect_batch(texts: pa.Array) -> dict:
        mentions_by_row = {
            row: mentions for row, _, mentions in _iter_texts_with_mentions(texts)
        }
        return {
            "entities": pa.array(
                [mentions_by_row.get(row, []) for row in range(len(texts))],
                pa.list_(MENTION_TYPE),
            )
        }

    return with_arrow_columns(
        docs,
        detect_batch,
        ENTITIES_SCHEMA,
        F.make_valid_utf8(text_or_empty(text_column)),
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a ``surrogate`` that collides with no other surrogate or real value.

    When entities generate the same surrogate, the smallest value keeps it and the others retry; ``attempt``
    counts the retries. Given names are permuted among themselves, so their surrogates may equal a real name.

    Raises:
        RuntimeError: If a kind has so few unused values that collisions remain after ``MAX_ATTEMPTS`` attempts.
    """
    pending = entities.select("kind", "value").distinct()
    reserved = pending.filter("kind != 'given_name'").toDF("kind", "surrogate")
    assigned = []
    is_first = (
        F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy(F.asc_nulls_first("value"))
        )
        == 1
    )
    for attempt in range(MAX_ATTEMPTS):
        generate_batch = partial(_generate_surrogate_batch, key.encode(), attempt)
        generated = with_arrow_columns(
            pending, generate_batch, "surrogate string", F.col("value"), F.col("kind")
        )
        candidates = (
            generated.unionByName(reserved, allowMissingColumns=True)
            .withColumn("won", is_first)
            .dropna()
        )
        candidates, metrics = checkpoint_measured(
            candidates, lost=F.count_if(~F.col("won"))
        )
        assigned.append(
            candidates.filter("won").select(
                "kind", "value", "surrogate", F.lit(attempt).alias("attempt")
            )
        )
        if not metrics["lost"]:
            return reduce(DataFrame.union, assigned)
        pending = candidates.filter("not won").select("kind", "value")
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
    raise RuntimeError(
        f"{metrics['lost']} entities found no unused surrogate in {MAX_ATTEMPTS} draws."
    )


def replace_personal_data(
    docs: DataFrame, key: str, text_column: str = "text"
) -> DataFrame:
    """Replace every mention detected by ``find_entities`` with its entity's surrogate.

    The output is deterministic for a given key and corpus, regardless of row order. Anyone with the key can test
    guesses at the original values, and those values are written to the cluster's checkpoint directory, so protect
    both the key and the directory. Null texts and texts without mentions are unchanged. ``docs`` is read twice
    and must be deterministic.

    Returns:
        ``docs`` with the rewritten text, the mention count ``n_replaced`` and the sorted distinct ``entity_kinds``.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    hash_column, retries_column, rewritten_column = (
        unused_column_name(docs, base) for base in ("hash", "redraws", "rewritten")
    )
    text = column(text_column)
    mentions = find_entities(docs.select(text.alias("text"))).select(
        F.xxhash64("text"), F.inline("entities")
    )
    mentions = checkpoint(
        mentions.drop("start", "end").toDF(hash_column, "kind", "value")
    )
    retried_entities = (
        assign_surrogates(mentions, key).filter("attempt > 0").drop("surrogate")
    )
    grouped_by_text = measure_and_join_lookup(
        mentions, retried_entities, ["kind", "value"]
    ).groupBy(hash_column)
    retries = grouped_by_text.agg(
        F.collect_set(F.struct("kind", "value", "attempt")).alias(retries_column)
    )
    docs_with_retries = measure_and_join_lookup(
        docs.withColumn(hash_column, F.xxhash64(text)), retries, [hash_column], "left"
    )

    schema = f"{rewritten_column} string, n_replaced bigint, entity_kinds array<string>"
    valid_text = F.make_valid_utf8(text_or_empty(text_column))
    replaced = with_arrow_columns(
        docs_with_retries,
        partial(_rewrite_texts, key.encode(), rewritten_column),
        schema,
        valid_text,
        F.col(retries_column),
    )
    return replaced.withColumn(text_column, F.coalesce(rewritten_column, text)).drop(
        hash_column, retries_column, rewritten_column
    )


def _iter_texts_with_mentions(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield (row index, text, mentions) for each text that has mentions.

    Prefiltering in Arrow avoids converting most texts to Python strings.
    """
    may_have_identifiers, may_have_names = (
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        for pattern in (IDENTIFIER_PREFILTER, NAME_PREFILTER)
    )
    for row in np.flatnonzero(may_have_identifiers | may_have_names).tolist():
        text = texts[row].as_py()
        if mentions := find_mentions(text, may_have_names[row]):
            yield row, text, mentions


def _generate_surrogate_batch(
    key: bytes, attempt: int, values: pa.Array, kinds: pa.Array
) -> dict:
    entities = zip(kinds.to_pylist(), values.to_pylist())
    return {
        "surrogate": pa.array(
            [generate_surrogate(key, kind, value, attempt) for kind, value in entities],
            pa.string(),
        )
    }


def _rewrite_texts(key: bytes, name: str, texts: pa.Array, redraws: pa.Array) -> dict:
    """Return the rewritten texts in column ``name``, with null for texts that need no change."""
    rewritten = [None] * len(texts)
    counts = np.zeros(len(texts), np.int64)
    kinds = [[]] * len(texts)
    for row, text, mentions in _iter_texts_with_mentions(texts):
        attempts = {
            (entity["kind"], entity["value"]): entity["attempt"]
            for entity in redraws[row].as_py() or ()
        }
        parts, position = [], 0
        for start, end, kind, value in mentions:
            surrogate = generate_surrogate(
                key, kind, value, attempts.get((kind, value), 0)
            )
            parts += text[position:start], match_mention_format(
                text[start:end], kind, surrogate
            )
            position = end
        rewritten[row], counts[row] = "".join(parts) + text[position:], len(mentions)
        kinds[row] = sorted({mention.kind for mention in mentions})
    return {
        name: pa.array(rewritten, pa.string()),
        "n_replaced": counts,
        "entity_kinds": pa.array(kinds, pa.list_(pa.string())),
    }
