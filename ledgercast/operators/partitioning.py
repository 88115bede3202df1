"""Choose join strategies, scan filters and partition counts from data statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgercast.functions.sql import columns, literal
from ledgercast.sources.files import get_input_size_bytes
from ledgercast.sources.scratch import materialize

MAX_BROADCAST_CELLS = 4_000_000
KEYS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 1 << 20
MIN_ROWS_TO_SPLIT = 500_000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame, bytes_per_partition: int) -> int:
    """Estimate a partition count from the input file size, with the session's shuffle partitions as the minimum.

    Adaptive query execution coalesces the partitions of an aggregation or window, but never splits oversized ones.
    """
    return max(
        get_shuffle_partitions(df),
        math.ceil(get_input_size_bytes(df) / bytes_per_partition),
    )


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``df``, with ``count`` rows, is small enough. Otherwise leave it for a shuffle join.

    ``df`` must contain only short values such as ids, numbers and dates, so that its row count bounds its size.
    """
    return broadcast(df) if count * len(df.columns) <= MAX_BROADCAST_CELLS else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the right side of a join, count it, and apply ``broadcast_if_small``.

    A large lookup enters the shuffle join with no existing partitioning, which adaptive query execution requires in
    order to split skewed keys on the left side.
    """
    materialized = materialize(df)
    return broadcast_if_small(materialized, materialized.count())


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``keys`` may be in ``wanted`` and definite non-matches.

    ``wanted`` should be materialized. Only the possible matches need an exact join. Uses a size-capped Bloom filter
    stored as a table of 64-bit words: it has no false negatives, but false positives increase with millions of keys.
    """
    dtypes = dict(wanted.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"
    word_id = f"pmod(shiftright({key_hash}, 18), {min(wanted.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = broadcast(
        wanted.groupBy(*columns(_word=word_id)).agg(*columns(_bits=f"bit_or({mask})"))
    )
    may_match = expr(f"_word = {word_id} AND (~_bits & ({mask})) = 0")
    return df.join(bloom_filter, may_match, "left_semi"), df.join(
        bloom_filter, may_match, "left_anti"
    )


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a materialized ``df``, without shuffling it, into possible duplicates by ``key`` and unique rows.

    Only the possible duplicates need grouping; for a small table, that is every row. Each key maps to one bit of a
    64-bit word, and only these words are shuffled: one per 64 consecutive ids, or one per id if ids are sparse. Words
    with duplicates are merged into a size-capped filter which, as in ``prefilter_by_keys``, has no false negatives.
    """
    if df.count() < MIN_ROWS_TO_SPLIT:
        return df, df.limit(0)
    numeric_key = f"coalesce(try_cast({key} AS bigint), xxhash64({key}, isnull({key})))"
    word_id = f"shiftright({numeric_key}, 6)"
    mask = f"shiftleft(1L, int({numeric_key} & 63))"
    to_filter_index = f"pmod(xxhash64({{}}), {MAX_FILTER_WORDS})".format
    # A bit that cancels under XOR occurred at least twice. If that accounts for all rows, the other bits occurred once.
    duplicate_bits = "IF(copies = bit_count(seen) + bit_count(even), even, seen)"
    bitmap = materialize(
        df.groupBy(*columns(word=word_id))
        .agg(
            *columns(
                seen=f"bit_or({mask})",
                even=f"bit_or({mask}) ^ bit_xor({mask})",
                copies="count(*)",
            )
        )
        .filter("copies > bit_count(seen)")
        .groupBy(*columns(_word=to_filter_index("word")))
        .agg(*columns(_bits=f"bit_or({duplicate_bits})"))
    )
    may_match = expr(f"_word = {to_filter_index(word_id)} AND (_bits & {mask}) != 0")
    return df.join(broadcast(bitmap), may_match, "left_semi"), df.join(
        broadcast(bitmap), may_match, "left_anti"
    )


def range_filter(df: DataFrame, column: str) -> str:
    """Build a predicate from the column's min and max in ``df``, so a scan of another table can skip files."""
    low, high = df.selectExpr(f"min({column})", f"max({column})").first()
    return f"{column} BETWEEN {literal(low)} AND {literal(high)}"
