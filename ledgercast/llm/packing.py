"""Best-fit-decreasing bin packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum length. Chunks are hash-partitioned into shards of bounded size, and
each shard is packed largest first: a chunk goes into the sequence it fits most tightly, or else opens a new one of the
length with the lowest cost per token. Finally, each sequence is shrunk to the shortest length that fits its contents.

Packing shuffles only token counts. ``build_packed_sequences`` then assembles the actual tokens.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgercast.errors import SettingsError
from ledgercast.functions.sql import columns
from ledgercast.llm.arrays import BATCH_BYTES, lengths_to_offsets, to_list_array
from ledgercast.llm.corpus import store, select_texts
from ledgercast.llm.tokens import Tokenizer

_PLACEMENT_SCHEMA = "sequence_id long, capacity long, filled long, offset long, doc_id long, token_start long, n_tokens long"


@dataclass(frozen=True)
class BinSettings:
    """Allowed sequence lengths and their cost model, measured in token equivalents.

    A sequence costs a fixed ``overhead`` plus its tokens, including padding. Attention doubles the token cost at length
    ``attention_parity``. Medium lengths are therefore cheapest per token, and long ones are used only for long chunks.
    """

    lengths: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    overhead: float = 128
    attention_parity: float = 32_768
    shard_pieces: int = 20_000

    def cost(self, length: int) -> float:
        return self.overhead + length * (1 + length / self.attention_parity)


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, settings: BinSettings = BinSettings()
) -> DataFrame:
    """Return one row per document chunk, with its placement in a sequence.

    A chunk is the ``n_tokens`` tokens of ``doc_id`` starting at ``token_start``. It is placed at ``offset`` in sequence
    ``sequence_id``, which uses ``filled`` of its ``capacity`` tokens. Every document ends with the end token, so a null
    or empty text takes one token. Every token is placed exactly once, regardless of text length.

    Ties in chunk size are broken by id, so the result doesn't depend on partitioning. Null ids, duplicate ids and extra
    columns are handled as in ``select_texts``. Empty input returns no rows.
    """
    if min(settings.lengths, default=0) < 1:
        raise SettingsError("packing needs positive sequence lengths")
    max_length = max(settings.lengths)
    chunks = store(
        select_texts(docs)
        .mapInArrow(
            partial(_count_tokens, tokenizer=tokenizer), "doc_id long, total long"
        )
        .selectExpr(
            "*", f"explode(sequence(0L, total - 1, {max_length})) AS token_start"
        )
        .selectExpr(
            "doc_id",
            "token_start",
            f"least(total - token_start, {max_length}) AS n_tokens",
        )
    )
    n_shards = max(math.ceil(chunks.count() / settings.shard_pieces), 1)
    sharded = chunks.selectExpr(
        "*", f"pmod(xxhash64(doc_id, token_start), {n_shards}) AS shard"
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, n_shards, settings), _PLACEMENT_SCHEMA
    )


def build_packed_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build training sequences from the placements that ``pack_documents`` returned for the same documents.

    Returns one row per ``sequence_id``: its ``tokens``, padded to capacity with the end token, and the ``doc_ids`` and
    ``lengths`` of its chunks in order, from which an attention mask can be derived.
    """
    tokens = select_texts(docs).mapInArrow(
        partial(_tokenize_batches, tokenizer=tokenizer),
        "doc_id long, tokens array<int>",
    )
    chunk_sql = "struct(offset, doc_id, n_tokens, slice(tokens, token_start + 1, n_tokens) AS tokens)"
    return (
        tokens.join(placements, "doc_id")
        .groupBy("sequence_id", "capacity", "filled")
        .agg(*columns(pieces=f"sort_array(collect_list({chunk_sql}))"))
        .selectExpr(
            "sequence_id",
            f"concat(flatten(pieces.tokens), array_repeat({tokenizer.end_id}, int(capacity - filled))) AS tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.n_tokens AS lengths",
        )
    )


def best_fit(
    sizes: Sequence[int], settings: BinSettings
) -> tuple[list[int], list[int], list[int]]:
    """Pack chunks sorted by descending size. Return each chunk's bin and offset, and each bin's token count."""
    ascending_sizes = sizes[::-1]
    prefix_sums = [0, *accumulate(ascending_sizes)]
    open_bins, total_free = [], 0  # open_bins holds sorted (free tokens, bin id) pairs
    bin_ids, offsets, bin_loads = [], [], []

    def cost_per_token(length: int, size: int, n_remaining: int) -> float:
        """Estimate a new bin's cost per token, counting remaining chunks that also fit, less free space in open bins."""
        eligible_tokens = prefix_sums[
            bisect_right(ascending_sizes, length - size, hi=n_remaining)
        ]
        return settings.cost(length) / min(
            length, size + max(eligible_tokens - total_free, 0)
        )

    for i, size in enumerate(sizes):
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free, bin_id = open_bins.pop(best_index)
        else:
            cost_fn = partial(cost_per_token, size=size, n_remaining=len(sizes) - i - 1)
            free = min(
                (length for length in settings.lengths if length >= size), key=cost_fn
            )
            bin_id = len(bin_loads)
            total_free += free
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        total_free -= size
        if free > size:
            insort(open_bins, (free - size, bin_id))
    return bin_ids, offsets, bin_loads


def _pack_shard(shard: pa.Table, n_shards: int, settings: BinSettings) -> pa.Table:
    shard = shard.sort_by(
        [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
    )
    bin_ids, offsets, bin_loads = map(
        np.array, best_fit(shard["n_tokens"].to_pylist(), settings)
    )
    lengths = np.sort(settings.lengths)
    return pa.table(
        {
            "sequence_id": bin_ids * n_shards + shard["shard"].to_numpy(),
            "capacity": lengths[np.searchsorted(lengths, bin_loads)][bin_ids],
            "filled": bin_loads[bin_ids],
            "offset": offsets,
            **{name: shard[name] for name in ("doc_id", "token_start", "n_tokens")},
        }
    )


def _count_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    for batch, encoded in tokenizer.encode(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "total": encoded.lengths() + 1}
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    for batch, encoded in tokenizer.encode(batches, BATCH_BYTES):
        lengths = encoded.lengths()
        tokens = np.insert(encoded.tokens(), np.cumsum(lengths), tokenizer.end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "tokens": to_list_array(tokens, lengths_to_offsets(lengths + 1)),
            }
        )
