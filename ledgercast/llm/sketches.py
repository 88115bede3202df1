"""Shingle sets, bottom-k sketches, and pairwise comparison of a bounded tile of documents within one task."""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgercast.llm.arrays import (
    lengths_to_offsets,
    expand_run_indices,
    ngram_hashes,
    to_list_array,
    rebatch_by_text_size,
)
from ledgercast.llm.words import LOWERCASE

# Shorter n-grams occur by chance in a fixed fraction of documents, so their posting lists would grow with the corpus.
MIN_INFORMATIVE_WORDS = 5


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents are near-duplicates if the Jaccard similarity of their shingle sets is at least ``percent``.

    Each shingle is identified by one 64-bit hash, and a sketch keeps the ``sketch_size`` smallest. Each of the two
    sketch-based filters has a false negative rate of at most ``miss_rate`` for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_rate: float = 1e-6

    @cached_property
    def key_values(self) -> int:
        """The number of consecutive sketch values per inverted index key: one, unless the shingles are very short."""
        run_lengths = range(-(-MIN_INFORMATIVE_WORDS // self.shingle_words), 1, -1)
        return next(
            (
                n
                for n in run_lengths
                if n * (100 - self.percent) < 100 and self.sure_runs(n)
            ),
            1,
        )

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair to be verified."""
        return self.sure_runs(1) / self.sketch_size

    def sure_runs(self, run_length: int) -> int:
        """Return a lower bound on the runs of consecutive values shared by two full sketches of near-duplicates.

        The bound fails with probability at most ``miss_rate``.
        """
        match_prob = self.percent / 100
        probs = np.zeros(
            (run_length, self.sketch_size + 1)
        )  # indexed by [current match streak, runs so far]
        probs[0, 0] = 1
        for _ in range(self.sketch_size):
            prev_probs, probs = probs, np.zeros_like(probs)
            probs[0] = (1 - match_prob) * prev_probs.sum(axis=0)
            probs[1:] += match_prob * prev_probs[:-1]
            probs[-1, 1:] += match_prob * prev_probs[-1, :-1]
        return int(
            np.searchsorted(np.cumsum(probs.sum(axis=0)), self.miss_rate, side="right")
        )

    def sure_keys_sql(self, set_size: str) -> str:
        """Return SQL for a lower bound on the index keys a set shares with any near-duplicate.

        Small sets fit entirely in their sketch.
        """
        intact_percent = 100 - self.key_values * (100 - self.percent)
        return f"least({self.sure_runs(self.key_values)}, ({set_size} * {intact_percent} + 99) DIV 100)"

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle counts as one shingle."""
        words = LOWERCASE.split(texts)
        shingle_size = self.shingle_words
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, shingle_size)
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= shingle_size:
                values = np.sort(shingles[start : end - shingle_size + 1])
                sets.append(values[np.concatenate([[True], values[1:] != values[:-1]])])
            else:
                sets.append(ngram_hashes(hashes[start:end], max(end - start, 1)))
        return sets

    def sketch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the size and digest of each document's shingle set, and an index key for each sketch value."""
        padding = np.zeros(self.key_values - 1, np.int64)
        for batch in rebatch_by_text_size(batches):
            sets = self.sets(batch["text"])
            sizes = np.array([len(values) for values in sets])
            sketch_sizes = np.minimum(sizes, self.sketch_size)
            padded = np.concatenate(
                [
                    part
                    for values in sets
                    for part in (values[: self.sketch_size], padding)
                ]
            )
            doc_idx, _ = expand_run_indices(sketch_sizes)
            keys = ngram_hashes(padded, self.key_values)[
                np.arange(len(doc_idx)) + doc_idx * len(padding)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": [
                        hashlib.blake2b(values, digest_size=16).digest()
                        for values in sets
                    ],
                    "keys": to_list_array(keys, lengths_to_offsets(sketch_sizes)),
                }
            )

    def set_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document's full shingle set, serialized as bytes."""
        for batch in rebatch_by_text_size(batches):
            packed = [values.tobytes() for values in self.sets(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": packed})

    def estimates(
        self, query: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Estimate the Jaccard similarity between ``query`` and each candidate set.

        The estimate is the fraction of their union's sketch that appears in both individual sketches.
        """
        sketches = [values[: self.sketch_size] for values in candidates]
        query = query[: self.sketch_size]
        lengths = np.array([len(sketch) for sketch in sketches])
        values, (candidate_idx, offset) = np.concatenate(sketches), expand_run_indices(
            lengths
        )
        query_rank = np.searchsorted(query, values)
        shared = np.flatnonzero(query.take(query_rank, mode="clip") == values)
        shared_counts = np.bincount(candidate_idx[shared], minlength=len(candidates))
        union_rank = (
            offset[shared] + query_rank[shared] - expand_run_indices(shared_counts)[1]
        )
        retained_counts = np.bincount(
            candidate_idx[shared], union_rank < self.sketch_size, len(candidates)
        )
        return retained_counts / np.minimum(
            len(query) + lengths - shared_counts, self.sketch_size
        )

    def verify(self, query: np.ndarray, candidates: Sequence[np.ndarray]) -> np.ndarray:
        """Return whether each candidate's exact Jaccard similarity with ``query`` meets the threshold."""
        values, sizes = np.concatenate(candidates), np.array(
            [len(values) for values in candidates]
        )
        is_shared = query.take(np.searchsorted(query, values), mode="clip") == values
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(query) + sizes - intersection_sizes
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return the edges that merge the connected components of near-duplicate documents in a tile.

        Pairs on the same non-zero ``side`` or already in the same component are skipped.
        """
        sets = [
            np.frombuffer(packed, np.int64) for packed in tile["shingles"].to_pylist()
        ]
        sizes = np.array([len(values) for values in sets])
        sides = tile["side"].to_numpy()
        initial_labels = tile["component_id"].to_numpy()
        labels = initial_labels.copy()
        for doc, overlaps in enumerate(
            _count_overlaps([values[: self.sketch_size] for values in sets])
        ):
            smaller = np.minimum(sizes[:doc], sizes[doc])
            larger = np.maximum(sizes[:doc], sizes[doc])
            candidates = np.flatnonzero(
                (overlaps / np.minimum(larger, self.sketch_size) >= self.least_estimate)
                & (100 * smaller >= self.percent * larger)
                & (sides[:doc] * sides[doc] <= 0)
                & (labels[:doc] != labels[doc])
            )
            # Check the best candidate first: the rest are usually in its component and can then be skipped.
            candidates = candidates[np.argsort(-overlaps[candidates])]
            for group in (candidates[:1], candidates[1:]):
                if len(group := group[labels[group] != labels[doc]]):
                    group = group[
                        self.estimates(sets[doc], [sets[i] for i in group])
                        >= self.least_estimate
                    ]
                if len(group):
                    to_merge = np.append(
                        labels[group[self.verify(sets[doc], [sets[i] for i in group])]],
                        labels[doc],
                    )
                    labels[(labels[:, None] == to_merge).any(axis=1)] = to_merge.min()
        return pa.table({"doc_id": initial_labels, "component_id": labels}).filter(
            initial_labels != labels
        )


def _count_overlaps(sketches: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the number of values each sketch shares with every earlier sketch, using an inverted index."""
    lengths = np.array([len(sketch) for sketch in sketches])
    values = np.concatenate(sketches)
    order = np.argsort(values, kind="stable")
    postings = expand_run_indices(lengths)[0][order]
    list_start = np.searchsorted(values[order], values)
    n_preceding = np.argsort(order) - list_start
    for doc, (start, end) in enumerate(pairwise(lengths_to_offsets(lengths))):
        value_idx, offset = expand_run_indices(n_preceding[start:end])
        yield np.bincount(
            postings[list_start[start + value_idx] + offset], minlength=doc
        )
