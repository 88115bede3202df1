"""Index the word windows of a bounded block of benchmark items and join them with document batches within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgercast.llm.arrays import (
    lengths_to_offsets,
    expand_run_indices,
    ngram_hashes,
    mix64,
    slice_by_size,
    rebatch_by_text_size,
)
from ledgercast.llm.words import ALPHANUMERIC, WordBatch

CANDIDATE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class OverlapSettings:
    """Thresholds for matching benchmark text and flagging a document as contaminated."""

    window_words: int = 13
    shingle_words: int = 3
    contained_percent: int = (
        100  # of a window's shingles; lower values tolerate word substitutions
    )
    contaminated_percent: int = 5  # of a document's words


class BenchmarkWindows:
    """The distinct windows of each item in a benchmark block, with words encoded as IDs in the block's vocabulary."""

    def __init__(self, items: pa.Table, settings: OverlapSettings):
        words = ALPHANUMERIC.split(items["text"])
        encoded = words.strings().dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.steps = np.arange(settings.window_words)

        lengths = np.minimum(words.counts, settings.window_words)
        item, offset = expand_run_indices(
            np.where(lengths > 0, words.counts - lengths + 1, 0)
        )
        start = words.bounds[item] + offset
        _, distinct = np.unique(
            np.column_stack([item, self._stretches(self.words, start)]),
            axis=0,
            return_index=True,
        )
        self.item = item[distinct]
        self.start = start[distinct]
        self.length = lengths[item[distinct]]
        self.width = np.minimum(self.length, settings.shingle_words)
        self.size = self.length - self.width + 1
        self.spare = self.size * (100 - settings.contained_percent) // 100

        self.widths = np.unique(self.width).tolist()
        width_at = np.repeat(np.minimum(lengths, settings.shingle_words), words.counts)
        hashes = np.zeros(len(self.words), np.int64)
        for width, shingles in self._shingles(self.words):
            np.copyto(
                hashes[: len(shingles)],
                shingles,
                where=width_at[: len(shingles)] == width,
            )
        self.shingle_at, distinct_hashes = pd.factorize(hashes)
        self.shingles = pd.Index(distinct_hashes)

    def _stretches(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return ids.take(starts[:, None] + self.steps, mode="clip")

    def _shingles(self, word_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        word_hashes = mix64(word_ids.astype(np.uint64))
        return ((width, ngram_hashes(word_hashes, width)) for width in self.widths)

    def look_up(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a batch's word IDs (-1 if out of vocabulary) and the positions and IDs of its benchmark shingles."""
        word_ids = (
            pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        )
        positions = [np.empty(0, np.int64)]
        matched_ids = [np.empty(0, np.int64)]
        for _, hashes in self._shingles(word_ids):
            shingle_ids = self.shingles.get_indexer(hashes)
            positions.append(np.flatnonzero(shingle_ids >= 0))
            matched_ids.append(shingle_ids[positions[-1]])
        return word_ids, np.concatenate(positions), np.concatenate(matched_ids)

    def prefixes(self, frequency: np.ndarray) -> "Prefixes":
        """Build a prefix filter from each window's rarest shingles, taking just enough that any match contains one."""
        shingles = self._stretches(self.shingle_at, self.start)
        by_rarity = np.argsort(
            np.where(self.steps < self.size[:, None], frequency[shingles], np.inf),
            kind="stable",
        )
        window, rank = np.nonzero(self.steps <= self.spare[:, None])
        offset = by_rarity[window, rank]
        shingle = shingles[window, offset]
        order = np.argsort(shingle)
        return Prefixes(
            lengths_to_offsets(np.bincount(shingle, minlength=len(self.shingles))),
            window[order],
            offset[order],
        )

    def contained(
        self, window: np.ndarray, word_ids: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Return whether enough of each window's shingles match ``word_ids`` when aligned at ``start``."""
        word_mismatch = self._stretches(word_ids, start) != self._stretches(
            self.words, self.start[window]
        )
        mismatch_cumsum = np.pad(np.cumsum(word_mismatch, axis=1), [(0, 0), (1, 0)])
        shingle_end = np.minimum(self.steps + self.width[window, None], len(self.steps))
        shingle_mismatch = (
            np.take_along_axis(mismatch_cumsum, shingle_end, axis=1)
            > mismatch_cumsum[:, :-1]
        )
        return (shingle_mismatch & (self.steps < self.size[window, None])).sum(
            axis=1
        ) <= self.spare[window]


@dataclass(frozen=True)
class Prefixes:
    """Inverted index from shingles to (window, offset) postings. Shingle ``s`` spans ``bounds[s]:bounds[s + 1]``."""

    bounds: np.ndarray
    window: np.ndarray
    offset: np.ndarray


def join_batches(
    batches: Iterator[pa.RecordBatch], windows: BenchmarkWindows, prefixes: Prefixes
) -> Iterator[pa.RecordBatch]:
    """Yield one row with each document's word count, plus one row per span that matches a benchmark item's windows."""
    for batch in rebatch_by_text_size(batches):
        words = ALPHANUMERIC.split(batch["text"])
        nulls = pa.nulls(len(batch), pa.int64())
        null_cols = {
            "item_id": pa.nulls(len(batch), windows.item_ids.type),
            "start": nulls,
            "end": nulls,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": words.counts, **null_cols}
        )

        word_ids, positions, shingles = windows.look_up(words)
        candidate_counts = prefixes.bounds[shingles + 1] - prefixes.bounds[shingles]
        for chunk in slice_by_size(candidate_counts, CANDIDATE_BATCH_SIZE):
            match, offset = expand_run_indices(candidate_counts[chunk])
            posting = prefixes.bounds[shingles[chunk][match]] + offset
            position = positions[chunk][match]
            doc = np.searchsorted(words.bounds, position, side="right") - 1
            window = prefixes.window[posting]
            start = position - prefixes.offset[posting]
            end = start + windows.length[window]
            in_bounds = np.flatnonzero(
                (start >= words.bounds[doc]) & (end <= words.bounds[doc + 1])
            )
            hits = in_bounds[
                windows.contained(window[in_bounds], word_ids, start[in_bounds])
            ]
            if len(hits):
                doc, item, start, end = _merge_overlaps(
                    doc[hits], windows.item[window[hits]], start[hits], end[hits]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc),
                        "n_words": words.counts[doc],
                        "item_id": windows.item_ids.take(item),
                        "start": start - words.bounds[doc],
                        "end": end - words.bounds[doc],
                    }
                )


def _merge_overlaps(
    doc: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping matches per item and document. Relies on all windows of an item having the same length."""
    order = np.lexsort((start, item))
    doc = doc[order]
    item = item[order]
    start = start[order]
    end = end[order]
    is_boundary = (item[1:] != item[:-1]) | (start[1:] >= end[:-1])
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    return doc[is_first], item[is_first], start[is_first], end[is_last]
