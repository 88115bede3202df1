"""Benchmark decontamination: a prefix-filtered set join between documents and sliding windows of benchmark items.

A window is a set of positional shingles. If a document span must contain all but ``m`` of them, it contains at least
one of any ``m + 1``. So only each window's ``m + 1`` shingles with the lowest corpus frequency are joined with the
documents. A matching shingle determines the window's start position; if the window fits within the document there,
the candidate is verified by comparing the words.

A benchmark that fits in a few blocks is joined map-side, one block at a time, without shuffling any text. Each block
costs two corpus scans, though, so a larger benchmark stays distributed and uses shuffle joins, whose number of scans
is independent of the benchmark's size. Both strategies give the same result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgercast.errors import SettingsError
from ledgercast.functions.sql import columns
from ledgercast.llm.arrays import rebatch_by_text_size
from ledgercast.llm.corpus import store, select_texts, exclude_documents
from ledgercast.llm.windows import OverlapSettings, BenchmarkWindows, join_batches
from ledgercast.llm.words import ALPHANUMERIC
from ledgercast.operators.frames import union_all
from ledgercast.operators.ordered import running_totals

BLOCK_BYTES = 4 << 20
MAX_BLOCKS = 8


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    block_bytes: int = BLOCK_BYTES,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return ``n_words``, matched word ``spans``, ``item_ids``, ``n_hit`` and ``contaminated`` for each ``doc_id``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits, with A-Z lowercased. An item
    shorter than a window counts as one window. ``n_hit`` counts the words in any span, and the contamination threshold
    is inclusive. A block holds ``block_bytes`` of items, plus at most one extra item, and no more than ``max_blocks``
    blocks are ever sent to the tasks.

    Null texts and texts without words, on either side, match nothing; long texts are not truncated. Duplicate items
    count once, and an item with a null id still matches but is omitted from ``item_ids``. Null and duplicate document
    ids and extra columns are handled as in ``select_texts``. An empty corpus returns no rows, and an empty benchmark
    flags no documents.
    """
    if (
        min(settings.window_words, settings.shingle_words) < 1
        or not 0 < settings.contained_percent <= 100
    ):
        raise SettingsError(f"{settings} describes no overlap")
    texts = select_texts(docs)
    items = store(
        benchmark.selectExpr("item_id", "string(text) AS text")
        .filter("text <> ''")
        .distinct()
    )
    if (
        items.selectExpr("sum(octet_length(text))").first()[0] or 0
    ) <= max_blocks * block_bytes:
        matches = union_all(
            _map_side_join(texts, block, settings)
            for block in _blocks(items, block_bytes)
        )
    else:
        matches = _shuffle_join(texts, items, settings)

    covered_words_sql = """aggregate(
        spans, named_struct('words', 0L, 'reached', 0L),
        (seen, span) -> named_struct(
            'words', seen.words + greatest(span.end - greatest(span.start, seen.reached), 0),
            'reached', greatest(seen.reached, span.end))
    ).words"""
    doc_aggregates = columns(
        n_words="max(n_words)",
        spans="sort_array(collect_list(struct(start, end, item_id)) FILTER (WHERE start IS NOT NULL))",
        item_ids="sort_array(collect_set(item_id))",
    )
    return (
        _merge_spans(matches)
        .groupBy("doc_id")
        .agg(*doc_aggregates)
        .selectExpr("*", f"{covered_words_sql} AS n_hit")
        .selectExpr(
            "*",
            f"n_hit > 0 AND 100 * n_hit >= {settings.contaminated_percent} * n_words AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop the documents flagged by ``contamination``, preserving all columns."""
    return exclude_documents(
        docs, contamination(docs, benchmark, settings).filter("contaminated")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping match spans for each document and item."""
    window_spec = "PARTITION BY doc_id, item_id ORDER BY start, end"
    prev_max_end_sql = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        matches.repartition("doc_id")
        .selectExpr("*", f"start >= {prev_max_end_sql} AS apart")
        .selectExpr("*", f"count_if(apart) OVER ({window_spec}) AS span")
        .groupBy("doc_id", "item_id", "span")
        .agg(*columns(n_words="max(n_words)", start="min(start)", end="max(end)"))
    )


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    with_totals = running_totals(
        items, [], ["item_id", "text"], {"bytes": "octet_length(text)"}
    )
    with_block = store(
        with_totals.selectExpr(
            "item_id",
            "text",
            f"(bytes - octet_length(text)) DIV {block_bytes} AS block",
        )
    )
    for block_id in sorted(
        row.block for row in with_block.select("block").distinct().collect()
    ) or [0]:
        yield with_block.filter(f"block = {block_id}")


def _map_side_join(
    texts: DataFrame, block: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return one row per document with ``n_words``, and one per match with ``item_id``, ``start`` and ``end``."""
    windows = BenchmarkWindows(block.toArrow(), settings)
    prefixes = windows.prefixes(_count_shingles(texts, windows))
    schema = f"doc_id long, n_words long, item_id {dict(block.dtypes)['item_id']}, start long, end long"
    return store(
        texts.mapInArrow(
            partial(join_batches, windows=windows, prefixes=prefixes), schema
        )
    )


def _count_shingles(texts: DataFrame, windows: BenchmarkWindows) -> np.ndarray:
    """Return the corpus frequency of each shingle in the block. The counts affect join performance, not results."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(windows.shingles), np.int64)
        for batch in rebatch_by_text_size(batches):
            np.add.at(counts, windows.look_up(ALPHANUMERIC.split(batch["text"]))[2], 1)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_partition, "shingle long, n long")
        .groupBy("shingle")
        .agg(*columns(n="sum(n)"))
        .toArrow()
    )
    return np.bincount(
        totals["shingle"].to_numpy(), totals["n"].to_numpy(), len(windows.shingles)
    )


def _shuffle_join(
    texts: DataFrame, items: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Find the same matches as ``_map_side_join``, using shuffle joins to support benchmarks of any size.

    The right side of each shingle or window join is materialized so adaptive query execution can split skewed keys.
    """
    item_windows = store(
        items.selectExpr("item_id", f"{ALPHANUMERIC.sql('text')} AS words")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {settings.window_words - 1}, 1))) AS first",
        )
        .selectExpr(
            "item_id", f"slice(words, first, {settings.window_words}) AS wording"
        )
        .filter("size(wording) > 0")
        .distinct()
    )
    windows = (
        item_windows.selectExpr(
            "wording", f"least(size(wording), {settings.shingle_words}) AS width"
        )
        .distinct()
        .selectExpr(
            "*",
            f"(size(wording) - width + 1) * {100 - settings.contained_percent} DIV 100 AS spare",
        )
    )
    widths = [row.width for row in windows.select("width").distinct().collect()] or [
        settings.shingle_words
    ]
    docs = texts.selectExpr("doc_id", f"{ALPHANUMERIC.sql('text')} AS words")
    shingles = (
        docs.selectExpr("*", "posexplode_outer(words) AS (place, word)")
        .selectExpr("*", f"explode(array({', '.join(map(str, widths))})) AS width")
        .filter("place + width <= size(words)")
        .selectExpr(
            "doc_id",
            "size(words) AS n_words",
            "place",
            "xxhash64(slice(words, place + 1, width)) AS shingle",
        )
    )
    mismatch_count_sql = " + ".join(
        f"int({i} + width <= size(wording) AND slice(stretch, {i + 1}, width) <> slice(wording, {i + 1}, width))"
        for i in range(settings.window_words)
    )
    matches = (
        shingles.join(_select_prefix_shingles(windows, shingles), "shingle")
        .selectExpr("*", "place - offset AS start")
        .filter("start >= 0 AND start + size(wording) <= n_words")
        .join(docs, "doc_id")
        .selectExpr("*", "slice(words, start + 1, size(wording)) AS stretch")
        .filter(f"{mismatch_count_sql} <= spare")
        .join(item_windows, "wording")
        .selectExpr(
            "doc_id",
            "item_id",
            "bigint(start) AS start",
            "bigint(start + size(wording)) AS end",
        )
    )
    doc_lengths = texts.selectExpr(
        "doc_id", f"{ALPHANUMERIC.count_sql('text')} AS n_words"
    )
    return doc_lengths.unionByName(matches, allowMissingColumns=True)


def _select_prefix_shingles(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Select each window's ``spare + 1`` rarest shingles and their offsets, dropping those absent from the corpus."""
    return store(
        windows.selectExpr("*", "explode(sequence(0, size(wording) - width)) AS offset")
        .selectExpr("*", "xxhash64(slice(wording, offset + 1, width)) AS shingle")
        .join(store(shingles.groupBy("shingle").count()), "shingle", "left")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY wording ORDER BY count NULLS FIRST, offset) AS rarity",
        )
        .filter("rarity <= spare + 1 AND count > 0")
        .drop("rarity", "count")
    )
