"""Substring deduplication: remove long word sequences that already occur earlier in the corpus.

Querying every shard's index with every document would be quadratic, so the corpus is sharded by content:

1. Each window of words selects a *seed*, its short n-gram with the smallest hash (a minimizer). Identical windows
   have identical seeds. Adjacent windows that select the same seed position form a *passage*.
2. A seed that occurs once cannot be part of a duplicate. All other passages are sharded by seed.
3. Each shard builds an FM-index over its words and queries it with its passages. Backward search computes their
   matching statistics against earlier passages, and the intervals that reach the threshold are reported.
4. Hot seeds are salted across several shards. Their passages with unmatched windows are compared in another pass,
   with the whole window as the seed, so that each pass leaves only one copy per shard.

Hashes are used only for partitioning. Matching compares the words themselves, so the result is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgercast.errors import SettingsError
from ledgercast.functions.sql import columns
from ledgercast.llm.arrays import expand_run_indices, ngram_hashes, rebatch_by_text_size
from ledgercast.llm.corpus import (
    deduplicate_by_id,
    quote_identifier,
    store,
    select_texts,
    with_group_aggregates,
)
from ledgercast.llm.fm_index import FMIndex
from ledgercast.llm.words import VERBATIM, WHITESPACE
from ledgercast.operators.frames import union_all
from ledgercast.operators.partitioning import prefilter_by_keys
from ledgercast.sources.scratch import staged

MIN_WORDS = 50
_PASSAGE_SCHEMA = (
    "doc_id long, piece int, start int, byte_start int, bytes int, seed long"
)
_SEARCH_RESULT_SCHEMA = (
    "doc_id long, start int, end int, byte_start int, byte_end int, text binary"
)


@dataclass(frozen=True)
class ShardingSettings:
    """Tuning parameters for sharding the search. They do not affect the result."""

    seed_words: int = 8
    passages_per_seed: int = 1024  # per shard
    shard_bytes: int = 2 << 20


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    sharding: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Return the maximal spans covered by windows of ``min_words`` words that have an earlier occurrence.

    An occurrence is earlier if it has a smaller document ID, or starts earlier in the same document. Words are split
    on whitespace and compared verbatim. Returns ``doc_id``, the word range ``start`` to ``end`` and the UTF-8 byte
    range ``byte_start`` to ``byte_end``, both zero-based and end-exclusive.

    Null, empty and short texts have no spans, and long texts are never truncated. Null IDs, duplicate IDs and extra
    columns are handled as in ``select_texts``, so a duplicate row does not match itself. Empty input gives no rows.
    """
    if min(min_words, sharding.seed_words) < 1 or sharding.passages_per_seed < 4:
        raise SettingsError(
            "windows and seeds need a word, and a shard must take four passages of a seed"
        )
    segments = select_texts(docs).selectExpr(
        "doc_id", "0 AS start", "0 AS byte_start", "binary(text) AS text"
    )
    seed_words = min(sharding.seed_words, min_words)
    intervals = []
    while True:
        results = _run_search_pass(segments, min_words, seed_words, sharding)
        intervals.append(results.filter("end IS NOT NULL").drop("text"))
        segments = results.filter("end IS NULL").select(*segments.columns)
        seed_words = min_words
        if segments.isEmpty():
            return _merge_intervals(union_all(intervals))


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    sharding: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Remove the spans from ``find_repeated_spans``, returning ``doc_id``, ``text`` and the word count ``n_removed``.

    Text outside the spans is preserved byte for byte, including adjacent whitespace. Null text is treated as empty.
    """
    texts = select_texts(docs)
    return _remove_spans(texts, find_repeated_spans(texts, min_words, sharding)).select(
        "doc_id", "text", "n_removed"
    )


def drop_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    sharding: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Deduplicate text like ``remove_repeated_spans``, keeping all columns and dropping documents left with no words.

    Documents without repeated spans are unchanged, even if their text is null or empty.
    """
    other_cols = [quote_identifier(name) for name in docs.columns if name != "text"]
    deduped = deduplicate_by_id(docs).selectExpr(
        "doc_id", "string(text) AS text", f"struct({', '.join(other_cols)}) AS rest"
    )
    return (
        _remove_spans(deduped, find_repeated_spans(docs, min_words, sharding))
        .filter(f"n_removed = 0 OR text RLIKE r'[^{WHITESPACE}]'")
        .selectExpr(
            *(
                "text" if name == "text" else f"rest.{quote_identifier(name)}"
                for name in docs.columns
            )
        )
    )


def _run_search_pass(
    segments: DataFrame, window: int, seed_words: int, sharding: ShardingSettings
) -> DataFrame:
    """Return the repeated intervals found in document segments, plus unresolved passages with a null ``end``."""
    find_passages = partial(_find_passages, window=window, seed_words=seed_words)
    with staged(segments.mapInArrow(find_passages, _PASSAGE_SCHEMA)) as passages:
        candidates = store(
            with_group_aggregates(
                passages, ["seed"], having="copies > 1", copies="count(*)"
            )
        )
    n_shards = math.ceil(
        (candidates.selectExpr("sum(bytes)").first()[0] or 1) / sharding.shard_bytes
    )
    salt = f"pmod(xxhash64(doc_id, start), ceil(copies / {sharding.passages_per_seed}))"
    candidate_segments, _ = prefilter_by_keys(
        segments, store(candidates.select("doc_id").distinct()), ["doc_id"]
    )
    sharded = (
        candidate_segments.selectExpr("doc_id", "byte_start AS piece", "text")
        .join(candidates, ["doc_id", "piece"])
        .selectExpr(
            f"pmod(xxhash64(seed, {salt}), {n_shards}) AS shard",
            f"copies > {sharding.passages_per_seed} AS spread",
            "doc_id",
            "start",
            "byte_start",
            "substring(text, byte_start - piece + 1, bytes) AS text",
        )
    )
    return store(
        sharded.groupBy("shard").applyInArrow(
            lambda shard: _search_shard(shard, window), _SEARCH_RESULT_SCHEMA
        )
    )


def _minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, by the upper 32 bits. Ties go to the first."""
    packed = hashes >> 32 << 32 | np.arange(len(hashes))
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered = covered + step
    return packed & 0xFFFFFFFF


def _find_passages(
    batches: Iterator[pa.RecordBatch], window: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = VERBATIM.split(batch["text"])
        seeds = ngram_hashes(words.hashes(), seed_words)
        segment, offset = expand_run_indices(np.maximum(words.counts - window + 1, 0))
        window_starts = words.bounds[segment] + offset
        seed_idx = _minimizers(seeds, window - seed_words + 1)[window_starts]
        first = np.flatnonzero(np.diff(seed_idx, prepend=-1))
        last = np.flatnonzero(np.diff(seed_idx, append=-1))
        segment = segment[first]
        byte_starts = words.starts[window_starts[first]]
        segment_start = batch["byte_start"].to_numpy()[segment]
        positions = {
            "piece": segment_start,
            "start": batch["start"].to_numpy()[segment] + offset[first],
            "byte_start": segment_start + byte_starts - words.text_starts[segment],
            "bytes": words.ends[window_starts[last] + window - 1] - byte_starts,
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(segment),
                **_cast_to_int32(positions),
                "seed": seeds[seed_idx[first]],
            }
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the repeated intervals and unresolved passages of one shard.

    Identical windows never share a passage, so a window is a duplicate if and only if an earlier passage contains it.
    Each distinct passage text is indexed once and queried twice: as its first occurrence and as any later one.
    """
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    encoded_texts = shard["text"].combine_chunks().dictionary_encode()
    text_ids = encoded_texts.indices.to_numpy()
    words = VERBATIM.split(encoded_texts.dictionary)
    symbols = words.strings().dictionary_encode().indices.to_numpy() + 1
    index = FMIndex(symbols, words.bounds)
    distinct_ids = np.arange(len(encoded_texts.dictionary))
    first_stats = index.matching_statistics(symbols, words.bounds, distinct_ids, window)
    later_stats = index.matching_statistics(
        symbols, words.bounds, (distinct_ids + 1) * (np.bincount(text_ids) > 1), window
    )

    is_first = np.diff(np.maximum.accumulate(text_ids), prepend=-1) > 0
    passage, offset = expand_run_indices(words.counts[text_ids] - window + 1)
    word_idx = words.bounds[text_ids[passage]] + offset
    match_len = np.where(
        is_first[passage], first_stats[word_idx], later_stats[word_idx]
    )
    has_unmatched = np.bincount(passage[match_len == 0], minlength=len(shard)) > 0

    is_maximal = (match_len > 0) & (
        (offset == 0) | (np.diff(match_len, prepend=0) >= 0)
    )
    passage = passage[is_maximal]
    offset = offset[is_maximal]
    word_idx = word_idx[is_maximal]
    match_len = match_len[is_maximal]
    start = shard["start"].to_numpy()[passage] + offset
    byte_shift = (
        shard["byte_start"].to_numpy()[passage] - words.text_starts[text_ids[passage]]
    )
    positions = {
        "start": start,
        "end": start + match_len,
        "byte_start": words.starts[word_idx] + byte_shift,
        "byte_end": words.ends[word_idx + match_len - 1] + byte_shift,
    }
    intervals = pa.table(
        {"doc_id": shard["doc_id"].take(passage), **_cast_to_int32(positions)}
    )
    unresolved = shard.select(["doc_id", "start", "byte_start", "text"]).filter(
        has_unmatched & shard["spread"].to_numpy()
    )
    return pa.concat_tables([intervals, unresolved], promote_options="default")


def _cast_to_int32(arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {name: values.astype(np.int32) for name, values in arrays.items()}


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals within each document."""
    window_spec = "PARTITION BY doc_id ORDER BY start"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.selectExpr("*", f"start > {prev_max_end} AS apart")
        .selectExpr("*", f"count_if(apart) OVER ({window_spec}) AS span")
        .groupBy("doc_id", "span")
        .agg(
            *columns(
                start="min(start)",
                end="max(end)",
                byte_start="min(byte_start)",
                byte_end="max(byte_end)",
            )
        )
        .drop("span")
    )


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from the ``text`` column and add ``n_removed``. Unaffected documents are not shuffled."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        *columns(
            resumes="array_prepend(sort_array(collect_list(byte_end)), 0)",
            stops="sort_array(collect_list(byte_start))",
            n_removed="sum(end - start)",
        )
    )
    segment_sql = (
        "string(substring(text, resume + 1, coalesce(stop, length(text)) - resume))"
    )
    remaining_text_sql = (
        f"array_join(zip_with(resumes, stops, (resume, stop) -> {segment_sql}), '')"
    )
    spans_by_doc = store(spans_by_doc)
    affected, unaffected = prefilter_by_keys(docs, spans_by_doc, ["doc_id"])
    return (
        affected.selectExpr("* EXCEPT (text)", "binary(text) AS text")
        .join(spans_by_doc, "doc_id", "left")
        .selectExpr(
            "* EXCEPT (text, resumes, stops, n_removed)",
            f"IF(n_removed IS NULL, string(text), {remaining_text_sql}) AS text",
            "coalesce(n_removed, 0) AS n_removed",
        )
        .unionByName(unaffected.selectExpr("*", "0L AS n_removed"))
    )
