"""A Bloom filter cascade: an exact membership test for a known universe of keys (Larisch et al., 2017).

The first level stores the listed keys. The second stores the first level's false positives among the unlisted keys,
the third stores the second's false positives among the listed keys, and so on until a level has none.
A key is listed if the first level that rejects it stores unlisted keys. Levels are built by aggregation
and embedded as literals in the lookup expression, so neither step needs a join or a Python UDF.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewatch.llm.frames import let
from quotewatch.session import checkpoint_measured

# A level with n hashes has a false positive rate of about 2^-n. The first level is probed by the whole universe.
FIRST_LEVEL_HASHES = 10
LATER_LEVEL_HASHES = 4

WORD_BITS = 64


@dataclass(frozen=True)
class Level:
    """A single Bloom filter: its hash seeds and its bit array, stored as ``n_words`` comma-separated integers."""

    seeds: range
    n_words: int
    words: str

    @classmethod
    def holding(cls, keys: DataFrame, n_keys: int, seeds: range) -> "Level":
        """Build a filter from the ``key`` column, sized so that about half of its bits are set."""
        n_words = math.ceil(n_keys * len(seeds) / math.log(2) / WORD_BITS)
        bits = F.array(
            *[_bit_position(F.col("key"), F.lit(seed), n_words) for seed in seeds]
        )
        masks = keys.select(F.explode(bits).alias("bit")).selectExpr(
            f"bit div {WORD_BITS} as word",
            f"shiftleft(1L, int(bit % {WORD_BITS})) as mask",
        )
        masks_by_word = dict(masks.groupBy("word").agg(F.bit_or("mask")).collect())
        return cls(
            seeds,
            n_words,
            ",".join(str(masks_by_word.get(word, 0)) for word in range(n_words)),
        )

    def may_hold(self, key: Column) -> Column:
        """Return whether the filter might contain ``key``, meaning that all its bits are set."""
        # The optimizer folds this into one constant array.
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")

        def is_set(bit: Column) -> Column:
            return (
                F.getbit(
                    F.get(words, (bit / WORD_BITS).cast("int")),
                    (bit % WORD_BITS).cast("int"),
                )
                == 1
            )

        return F.forall(
            F.lit(list(self.seeds)),
            lambda seed: let(_bit_position(key, seed, self.n_words), is_set),
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that alternate between listed and unlisted keys. Exact only for keys in the universe."""

    levels: tuple[Level, ...]

    @classmethod
    def build(
        cls,
        listed_keys: DataFrame,
        universe: DataFrame,
        first_hashes: int = FIRST_LEVEL_HASHES,
        later_hashes: int = LATER_LEVEL_HASHES,
    ) -> "BloomCascade":
        """Build the cascade from two DataFrames with a single ``key`` column; either may be empty or have duplicates.

        The universe is read once, and only its distinct keys that pass the first level are shuffled. The
        first level uses about two bytes per listed key; the others together use a few bits per key that passed.
        """
        listed_keys, metrics = checkpoint_measured(listed_keys.distinct())
        if not metrics["rows"]:
            return cls(())
        levels = [Level.holding(listed_keys, metrics["rows"], range(first_hashes))]
        positives = universe.filter(levels[0].may_hold(F.col("key"))).selectExpr(
            "key", "false as listed"
        )
        grouped_keys = positives.unionByName(
            listed_keys.selectExpr("key", "true as listed")
        ).groupBy("key")
        unresolved = grouped_keys.agg(
            F.max("listed").alias("listed"), F.min("listed").alias("unseen")
        ).filter("not unseen")
        while True:
            should_insert = F.col("listed") == (len(levels) % 2 == 0)
            unresolved, metrics = checkpoint_measured(
                unresolved, to_hold=F.count_if(should_insert)
            )
            if not metrics["to_hold"]:
                return cls(tuple(levels))
            seed = levels[-1].seeds.stop
            levels.append(
                Level.holding(
                    unresolved.filter(should_insert),
                    metrics["to_hold"],
                    range(seed, seed + later_hashes),
                )
            )
            unresolved = unresolved.filter(levels[-1].may_hold(F.col("key")))

    def contains(self, key: Column) -> Column:
        """Return whether ``key``, which must belong to the universe, is listed."""
        rejections = [
            F.when(~level.may_hold(key), depth % 2 == 1)
            for depth, level in enumerate(self.levels)
        ]
        return F.coalesce(*rejections, F.lit(len(self.levels) % 2 == 1))


def _bit_position(key: Column, seed: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(seed, key), F.lit(n_words * WORD_BITS))
