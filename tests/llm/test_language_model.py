import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgercast.llm.language_model import (
    LanguageModel,
    LanguageModelSettings,
    train_language_model,
)
from ledgercast.llm.maxent import BOUNDARY, MaxEnt
from tests.compare import assert_rows
from tests.llm.corpora import collect_by_id, documents

SMALL_TRAINING_CONFIG = LanguageModelSettings(classes=8, hash_bits=12, head_tokens=40)


def generate_sentences(seed):
    """Generate three-word sentences where the first word determines the third and the second is random."""
    rng = random.Random(seed)
    return " ".join(
        f"Who{n} filler{rng.randrange(300)} does{n}"
        for n in (rng.randrange(10) for _ in range(20))
    )


@pytest.fixture(scope="module")
def texts():
    return {seed: generate_sentences(seed) for seed in range(300)} | {300: None}


@pytest.fixture(scope="module")
def model(spark, texts):
    return train_language_model(documents(spark, texts), SMALL_TRAINING_CONFIG)


def test_counts_and_base_scores_include_tail_tokens(spark, texts, model):
    counts = Counter(
        token
        for text in texts.values()
        for token in [*(text or "").lower().split(), None]
    )
    assert len(model.head.tokens) <= SMALL_TRAINING_CONFIG.head_tokens < len(counts)
    assert (model.total_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    eval_texts = {1: generate_sentences(1000), 2: "never seen who3", 3: None}
    expected = []
    for doc_id, text in eval_texts.items():
        token_counts = [
            counts[token] for token in [*(text or "").lower().split(), None]
        ]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    assert_rows(model.score(documents(spark, eval_texts)).drop("score"), expected)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    words = generate_sentences(2000).split()
    shuffled = random.Random(0).sample(words, len(words))
    scores = collect_by_id(
        model.score(documents(spark, {1: " ".join(words), 2: " ".join(shuffled)}))
    )
    assert scores[1].base_score == pytest.approx(scores[2].base_score)
    assert scores[2].score < scores[1].base_score < scores[1].score - 0.5 * len(words)


def test_training_is_independent_of_partitioning(spark, texts, model):
    repartitioned_model = train_language_model(
        documents(spark, texts).repartition(5), SMALL_TRAINING_CONFIG
    )
    assert np.array_equal(repartitioned_model.maxent.state, model.maxent.state)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = documents(spark, {1: generate_sentences(3000), 2: "never seen", 3: None})
    model.save(str(tmp_path))
    assert_rows(
        LanguageModel.load(spark, str(tmp_path)).score(docs),
        model.score(docs).collect(),
    )


def test_slot_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    maxent = MaxEnt(
        np.arange(16),
        rng.uniform(1, 9, (4, 4)),
        rng.normal(size=(64, 5)).astype(np.float32),
    )
    streams = (
        np.array([BOUNDARY, BOUNDARY, 3, 7, code], np.uint16) for code in range(16)
    )
    assert sum(
        10 ** maxent.log10_slot_probabilities(stream)[-1] for stream in streams
    ) == pytest.approx(1, abs=1e-5)


def test_model_trained_on_empty_corpus_scores_all_tokens_as_unknown(spark):
    scored = (
        train_language_model(documents(spark, {}), SMALL_TRAINING_CONFIG)
        .score(documents(spark, {1: "a b"}))
        .first()
    )
    assert (scored.n_tokens, scored.n_known, scored.base_score) == (3, 0, 0)
    assert scored.score == pytest.approx(3 * math.log10(1 / 32), abs=1e-4)
