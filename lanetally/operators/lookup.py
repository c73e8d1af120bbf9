"""Joins between a large table and a derived lookup table whose size is not known in advance."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lanetally.runtime import materialize, materialize_coalesced, get_parallelism
from lanetally.sources.columns import raw_column

# Keys with at least this share of the rows are salted; there are at most 100 such keys.
HOT_KEY_SHARE = 0.01
SALTS_PER_TASK = 4
# Maximum Bloom filter size in 64-bit words. Each key sets _BITS_PER_KEY bits within a single word.
MAX_FILTER_WORDS = 1 << 22
_BITS_PER_KEY = 4


class LookupTable:
    """A table with one row per key, materialized and sized once so that each join can choose its strategy.

    If it fits within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and the other side is never shuffled.
    Without this, Spark would only learn the size after that shuffle has started.
    """

    def __init__(self, df: DataFrame):
        self.frame, size_bytes = materialize_coalesced(df)
        self.is_empty = not size_bytes
        self.fits = size_bytes <= _get_broadcast_threshold(df.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The lookup table with a broadcast or merge hint, for joins whose left side cannot have hot keys."""
        return self.frame.hint("broadcast" if self.fits else "merge")

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        spread_by: str = "id",
    ) -> DataFrame:
        """Join ``df`` (the left side) to the lookup table using null-safe equality.

        If the lookup table is too large to broadcast, one pass detects the hot keys. Their rows are salted across all
        tasks by ``spread_by`` (or by all columns if it is absent), and their lookup row is replicated for each salt.
        """
        if any(
            df.schema[key].dataType != self.frame.schema[key].dataType for key in keys
        ):
            raise TypeError(
                f"the keys {list(keys)} must have the same types on both sides"
            )
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        lookup_df = self.hinted
        condition = [col(key).eqNullSafe(col(key_aliases[key])) for key in keys]
        if not self.fits:
            key_hash = xxhash64(*keys)
            (hot_keys,) = (
                df.select(key_hash.alias("key"))
                .freqItems(["key"], HOT_KEY_SHARE)
                .first()
            )
            num_salts = when(
                key_hash.isin(hot_keys),
                SALTS_PER_TASK * get_parallelism(df.sparkSession),
            ).otherwise(1)
            salt_columns = (
                [spread_by] if spread_by in df.columns else map(raw_column, df.columns)
            )
            df = df.withColumn(
                "_route", key_hash.bitwiseXOR(pmod(F.hash(*salt_columns), num_salts))
            )
            lookup_df = lookup_df.withColumn(
                "_salt", explode(sequence(lit(0), num_salts - 1))
            )
            lookup_df = lookup_df.withColumn(
                "_lookup_route", key_hash.bitwiseXOR(col("_salt"))
            )
            # Using the salted hash as the first join key also avoids nearly all string comparisons in the sort.
            condition.insert(0, col("_route") == col("_lookup_route"))
        joined_df = df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how)
        return joined_df.drop(*key_aliases.values(), "_route", "_salt", "_lookup_route")

    def sieve(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches with a Bloom filter, without shuffling it.

        Only the possible matches need to be joined. The filter is broadcast and its size is capped, so beyond
        about 30 million keys the false positive rate grows, but there are never false negatives.
        """
        num_words = min(MAX_FILTER_WORDS, self.frame.count() // _BITS_PER_KEY + 1)
        key_hash = xxhash64(
            *(col(name).cast(self.frame.schema[name].dataType) for name in keys)
        )
        word_index = pmod(
            shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY), lit(num_words)
        )
        one = lit(1).cast("long")
        offsets = (
            shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        mask = reduce(
            lambda acc, bit: acc.bitwiseOR(bit),
            (call_function("shiftleft", one, n) for n in offsets),
        )
        bloom_df = materialize(
            self.frame.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            )
        )
        probed_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
        may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed_df.where(may_match).drop("_word", "_bits"), probed_df.where(
            ~may_match
        ).drop("_word", "_bits")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
