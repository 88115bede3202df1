"""Text scoring with a hashed maximum-entropy language model trained on the corpus.

A token's probability is the product of its class probability, its slot's probability within the class (both from
``maxent``), and its add-one smoothed frequency within the slot. The most frequent tokens have dedicated slots. All
others, seen or unseen, are hashed into the remaining slots by their last two bytes, which capture the suffix and
punctuation.

Counts cover every training token and stay distributed. Tasks receive only a bounded head vocabulary, and rarer tokens
are looked up with a join. Training shards all texts by id. In each step, that step's shards run gradient descent in
parallel from the same weights, and their results are averaged. The model therefore depends only on the data.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import SettingsError
from ledgercast.functions.sql import columns
from ledgercast.llm.arrays import (
    lengths_to_offsets,
    expand_run_indices,
    to_list_array,
    mix64,
    rebatch_by_text_size,
)
from ledgercast.llm.corpus import store, select_texts
from ledgercast.llm.maxent import BOUNDARY, CONTEXT_LENGTH, MaxEnt
from ledgercast.llm.words import LOWERCASE

END = 0  # hash of the end-of-text token
ADAGRAD_INITIAL_ACCUMULATOR = (
    10.0  # damps AdaGrad's first updates, so that a context seen once has little effect
)
CHUNK_ROWS, SHARDS_PER_SUM = 2048, 64
_STATE_CHUNK_SCHEMA = "shard long, chunk long, cells binary"


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model and training hyperparameters. They bound the size of everything collected or sent to tasks."""

    classes: int = 16  # also the number of slots per class
    hash_bits: int = 17
    head_tokens: int = 1 << 18
    shard_tokens: int = 3_000_000
    steps: int = 3
    least_shards: int = 2  # minimum number of shards per step
    learning_rate: float = 0.4


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent tokens in descending count order, and the number of slots shared by token suffix."""

    tokens: pd.Index
    counts: np.ndarray
    shared_slots: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the token hashes, their ranks (-1 if not in the head), each text's length, and the encoded stream."""
        tokens, suffix_slots, lengths = _tokenize(texts, self.shared_slots)
        ranks = self.tokens.get_indexer(tokens)
        codes = np.where(
            (ranks >= 0) & (ranks < BOUNDARY - self.shared_slots),
            ranks + self.shared_slots,
            suffix_slots,
        )
        stream = np.insert(
            codes.astype(np.uint16),
            np.repeat(lengths_to_offsets(lengths)[:-1], CONTEXT_LENGTH),
            BOUNDARY,
        )
        return tokens, ranks, lengths, stream


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare`` holds the ``token`` and ``count`` of every token outside the head vocabulary."""

    head: HeadVocabulary
    rare: DataFrame
    maxent: MaxEnt
    total_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` and ``score``, the text's log10 probability, for each ``doc_id``.

        ``base_score`` is the log10 probability under the add-one unigram model, a baseline that ``score`` should beat.

        A null or empty text is scored as just the end-of-text token, and long texts are not truncated. Null and
        duplicate ids and extra columns are handled as in ``select_texts``. Empty input returns no rows.
        """
        schema = "doc_id long, n_tokens long, slot_score double, count_score double, beyond array<long>"
        scored = store(
            select_texts(docs).mapInArrow(
                partial(_score_batches, head=self.head, maxent=self.maxent), schema
            )
        )
        rare_scores = (
            scored.selectExpr("doc_id", "explode(beyond) AS token")
            .join(self.rare, "token")
            .groupBy("doc_id")
            .agg(*columns(n_rare="count(*)", rare_score="sum(log10(count + 1))"))
        )
        count_score_sql = "count_score + coalesce(rare_score, 0)"
        return scored.join(rare_scores, "doc_id", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - size(beyond) + coalesce(n_rare, 0) AS n_known",
            f"{count_score_sql} - n_tokens * log10({self.total_tokens + self.distinct_tokens + 1}) AS base_score",
            f"{count_score_sql} + slot_score AS score",
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory, so that later sessions can score with it."""
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer,
            tokens=self.head.tokens.to_numpy(),
            counts=self.head.counts,
            slot_of=self.maxent.slot_of,
            slot_mass=self.maxent.slot_mass,
            state=self.maxent.state,
            sizes=[self.head.shared_slots, self.total_tokens, self.distinct_tokens],
        )
        self.rare.write.parquet(f"{path}/rare")
        self.rare.sparkSession.createDataFrame(
            pa.table({"arrays": [buffer.getvalue()]})
        ).write.parquet(f"{path}/head")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the model that ``save`` wrote to ``path``. Rare token counts stay distributed."""
        arrays = np.load(io.BytesIO(spark.read.parquet(f"{path}/head").first().arrays))
        shared_slots, total_tokens, distinct_tokens = arrays["sizes"].tolist()
        head = HeadVocabulary(
            pd.Index(arrays["tokens"]), arrays["counts"], shared_slots
        )
        maxent = MaxEnt(arrays["slot_of"], arrays["slot_mass"], arrays["state"])
        return cls(
            head,
            spark.read.parquet(f"{path}/rare"),
            maxent,
            total_tokens,
            distinct_tokens,
        )


def train_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Train on every token of ``docs``: whitespace-delimited words with A-Z lowercased, plus an end-of-text token.

    Tokens are identified by a 64-bit hash, which also breaks frequency ties. Nulls and duplicates are handled as in
    ``LanguageModel.score``. An empty corpus yields an empty vocabulary and a uniform distribution over suffix slots.
    """
    if (
        settings.classes not in range(2, 129, 2)
        or min(settings.steps, settings.least_shards) < 1
    ):
        raise SettingsError(
            f"{settings} needs an even number of classes up to 128, a step and a shard"
        )
    texts = select_texts(docs)
    shared_slots = settings.classes**2 // 2
    counts = store(
        texts.mapInArrow(
            partial(_count, shared_slots=shared_slots),
            "token long, ending long, count long",
        )
        .groupBy("token", "ending")
        .agg(*columns(count="sum(count)"))
        .selectExpr("*", "int(8 * log2(count)) AS level")
    )
    histogram = (
        counts.groupBy("level", "ending")
        .agg(*columns(types="count(*)", tokens="sum(count)"))
        .toArrow()
    )
    levels, suffix_slots, type_counts, token_counts = (
        column.to_numpy() for column in histogram.columns
    )
    types_at_or_above_level = np.cumsum(np.bincount(levels, type_counts)[::-1])[::-1]
    min_head_level = int(
        np.count_nonzero(types_at_or_above_level > settings.head_tokens)
    )
    head_table = counts.where(f"level >= {min_head_level}").toArrow()
    head_table = head_table.sort_by([("count", "descending"), ("token", "ascending")])
    head = HeadVocabulary(
        pd.Index(head_table["token"].to_numpy()),
        head_table["count"].to_numpy(),
        shared_slots,
    )

    # Each shared slot gets one extra pseudocount for the unseen tokens whose suffix maps to it.
    suffix_mass = (
        np.bincount(suffix_slots, type_counts + token_counts, shared_slots) + 1.0
    )
    maxent = _init_model(head, head_table["ending"].to_numpy(), suffix_mass, settings)
    maxent = _train_maxent(texts, head, maxent, int(token_counts.sum()), settings)
    rare_counts = counts.where(f"level < {min_head_level}").select("token", "count")
    return LanguageModel(
        head, rare_counts, maxent, int(token_counts.sum()), int(type_counts.sum())
    )


def _init_model(
    head: HeadVocabulary,
    head_suffix_slots: np.ndarray,
    suffix_mass: np.ndarray,
    settings: LanguageModelSettings,
) -> MaxEnt:
    """Initialize a model with zero weights, which is equivalent to the add-one unigram model."""
    num_slots = settings.classes**2
    num_shared = head.shared_slots
    num_dedicated = min(num_slots - num_shared, len(head.counts))
    mass = np.full(num_slots, 1e-12)
    mass[num_shared : num_shared + num_dedicated] = head.counts[:num_dedicated] + 1
    mass[:num_shared] = suffix_mass - np.bincount(
        head_suffix_slots[:num_dedicated], head.counts[:num_dedicated] + 1, num_shared
    )
    state = np.zeros((1 << settings.hash_bits, settings.classes + 1), np.float32)
    state[:, -1] = ADAGRAD_INITIAL_ACCUMULATOR
    code_to_slot = np.concatenate(
        [np.arange(num_shared + num_dedicated), head_suffix_slots[num_dedicated:]]
    )[:BOUNDARY]
    return MaxEnt(code_to_slot, mass.reshape(settings.classes, -1), state)


def _train_maxent(
    texts: DataFrame,
    head: HeadVocabulary,
    maxent: MaxEnt,
    total_tokens: int,
    settings: LanguageModelSettings,
) -> MaxEnt:
    num_shards = max(
        math.ceil(total_tokens / settings.shard_tokens / settings.steps),
        settings.least_shards,
    )
    encoded = store(
        texts.mapInArrow(
            partial(_encode_batches, head=head), "doc_id long, codes binary"
        ).selectExpr(
            "*",
            f"pmod(xxhash64(doc_id, 'step'), {settings.steps}) AS step",
            f"pmod(xxhash64(doc_id, 'shard'), {num_shards}) AS shard",
        )
    )
    for step in range(settings.steps):
        maxent = _run_averaging_round(
            encoded.where(f"step = {step}"), num_shards, maxent, settings.learning_rate
        )
    return maxent


def _run_averaging_round(
    encoded: DataFrame, num_shards: int, maxent: MaxEnt, learning_rate: float
) -> MaxEnt:
    """Run gradient descent on each shard and apply the mean update, computed by tree aggregation per chunk."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        codes = np.frombuffer(
            b"".join(shard.sort_by("doc_id")["codes"].to_pylist()), np.uint16
        )
        delta = (
            maxent.trained_on(codes, learning_rate, seed=shard_id) - maxent.state
        ) / np.float32(num_shards)
        starts = range(0, len(delta), CHUNK_ROWS)
        chunks = [delta[start : start + CHUNK_ROWS].tobytes() for start in starts]
        return pa.table(
            {"shard": [shard_id] * len(chunks), "chunk": list(starts), "cells": chunks}
        )

    changes = encoded.groupBy("shard").applyInArrow(train_shard, _STATE_CHUNK_SCHEMA)
    remaining_shards = num_shards
    while remaining_shards > 1:
        grouped = changes.selectExpr(
            "*", f"shard DIV {SHARDS_PER_SUM} AS parent"
        ).groupBy("parent", "chunk")
        changes = grouped.applyInArrow(_sum_updates, _STATE_CHUNK_SCHEMA)
        remaining_shards = math.ceil(remaining_shards / SHARDS_PER_SUM)
    state = maxent.state.copy()
    for row in store(changes).collect():
        state[row.chunk : row.chunk + CHUNK_ROWS] += np.frombuffer(
            row.cells, np.float32
        ).reshape(-1, state.shape[1])
    return replace(maxent, state=state)


def _sum_updates(changes: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(chunk, np.float32)
        for chunk in changes.sort_by("shard")["cells"].to_pylist()
    )
    return pa.table(
        {
            "shard": changes["parent"][:1],
            "chunk": changes["chunk"][:1],
            "cells": [total.tobytes()],
        }
    )


def _tokenize(
    texts: pa.Array, shared_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash and suffix slot, and the number of tokens in each text."""
    words = LOWERCASE.split(texts)
    data = np.frombuffer(words.data, np.uint8)
    suffixes = (
        data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64) << np.uint64(8)
        | data[words.ends - 1]
    )
    suffix_slots = (mix64(suffixes) % np.uint64(shared_slots)).view(np.int64)
    return (
        np.insert(words.hashes(), words.bounds[1:], END),
        np.insert(suffix_slots, words.bounds[1:], 0),
        words.counts + 1,
    )


def _count(
    batches: Iterator[pa.RecordBatch], shared_slots: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        tokens, suffix_slots, _ = _tokenize(batch["text"], shared_slots)
        token_ids, unique_tokens = pd.factorize(tokens)
        slot_by_token = np.empty(len(unique_tokens), np.int64)
        slot_by_token[token_ids] = suffix_slots
        yield pa.record_batch(
            {
                "token": unique_tokens,
                "ending": slot_by_token,
                "count": np.bincount(token_ids),
            }
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], head: HeadVocabulary
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        _, _, lengths, stream = head.encode(batch["text"])
        codes = [
            stream[start:end].tobytes()
            for start, end in pairwise(lengths_to_offsets(lengths + CONTEXT_LENGTH))
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "codes": codes})


def _score_batches(
    batches: Iterator[pa.RecordBatch], head: HeadVocabulary, maxent: MaxEnt
) -> Iterator[pa.RecordBatch]:
    """For each text, sum log10(slot probability / slot mass) over all tokens and log10(count + 1) over head tokens."""
    log_mass = np.log10(maxent.slot_mass).ravel()
    log_count = np.append(np.log10(head.counts + 1), 0)
    for batch in rebatch_by_text_size(batches):
        tokens, ranks, lengths, stream = head.encode(batch["text"])
        slots = maxent.slot_of[stream[stream != BOUNDARY]]
        doc_index = expand_run_indices(lengths)[0]
        is_rare = ranks < 0
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "slot_score": np.bincount(
                    doc_index, maxent.log10_slot_probabilities(stream) - log_mass[slots]
                ),
                "count_score": np.bincount(doc_index, log_count[ranks]),
                "beyond": to_list_array(
                    tokens[is_rare],
                    lengths_to_offsets(
                        np.bincount(doc_index[is_rare], minlength=len(batch))
                    ),
                ),
            }
        )
