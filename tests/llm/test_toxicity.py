"""Tests for toxicity scoring. All insults and obfuscated spellings are synthetic test data."""

import random

import pytest

from ledgercast.errors import MissingInputError
from ledgercast.llm.lexicon import Lexicon, LexiconMatcher
from ledgercast.llm.toxicity import (
    THRESHOLD,
    LexiconFitSettings,
    fit_lexicon,
    load_lexicon,
    save_lexicon,
    toxicity_scores,
)
from tests.llm.corpora import collect_by_id, documents, random_words


@pytest.mark.parametrize(
    ("text", "matches"),
    [
        ("You IDIOT!! idiot$$$ @idiot", {"idiot": 3}),
        ("1d10t m0r0n $tup!d 10ser", {"idiot": 1, "moron": 1, "stupid": 1, "loser": 1}),
        (
            "іdіоt ｍｏｒｏｎ stu\u200bpid “scum”",
            {"idiot": 1, "moron": 1, "stupid": 1, "scum": 1},
        ),
        ("idiotic oxymoron closer", {"idiot*": 1}),
        ("shut,\n up", {"shut up": 1}),
        ("The trash can is full of trash; garbage-collection helps", {"trash": 1}),
        ("", {}),
    ],
)
def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, matches):
    assert LexiconMatcher(Lexicon()).match(text)[1] == matches


def test_numeric_tokens_are_not_decoded_as_leetspeak():
    assert LexiconMatcher(Lexicon({"sos": 1.0}, ())).match("505 s05") == (2, {"sos": 1})
    assert LexiconMatcher(Lexicon({}, ())).match("505 s05") == (2, {})


def test_score_decreases_with_text_length_and_counts_trailing_terms(spark):
    texts = {
        length: " ".join([*random_words(1, length), "stupid", "idiot"])
        for length in (10, 300, 20_000)
    }
    scores = collect_by_id(toxicity_scores(documents(spark, texts | {0: ""})))
    assert (
        scores[10].score
        > THRESHOLD
        > scores[300].score
        > scores[20_000].score
        > scores[0].score
        > 0
    )


def test_load_lexicon_returns_latest_saved_version(spark, tmp_path):
    with pytest.raises(MissingInputError):
        load_lexicon(spark, str(tmp_path))
    latest_lexicon = Lexicon(
        {"grümpf*": 0.1 + 0.2}, ("grümpf cake",), bias=-1.5, half_words=7
    )
    for lexicon in (Lexicon(), latest_lexicon):
        save_lexicon(spark, lexicon, str(tmp_path))
    assert load_lexicon(spark, str(tmp_path)) == latest_lexicon


def test_fit_lexicon_learns_stems_that_match_unseen_word_forms(spark):
    rng, texts = random.Random(0), {}
    for doc_id in range(400):
        words = random_words(doc_id, rng.randrange(30, 400)) + ["grumpf"] * (
            doc_id % 3 == 0
        )
        if doc_id % 8 == 0:
            words += [
                f"grumpf{suffix}"
                for suffix in random_words(-doc_id, 2 + len(words) // 60)
            ]
        texts[doc_id] = " ".join(words)
    label_rows = [(n, int(n % 8 == 0)) for n in range(250)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, texts)
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    lexicon = fit_lexicon(docs, labels_df, fitting=LexiconFitSettings(max_labelled=200))
    assert (
        lexicon.weights.keys() >= {*Lexicon().weights, "grumpf*"}
        and "gru*" not in lexicon.weights
    )
    flagged_ids = {
        n
        for n, row in collect_by_id(toxicity_scores(docs, lexicon)).items()
        if row.score >= THRESHOLD
    }
    assert flagged_ids == set(range(0, 400, 8))


@pytest.mark.parametrize("known", [[], [(1, 0)], [(1, 1)], [(2, 1), (3, 0)]])
def test_fit_lexicon_returns_default_for_uninformative_labels(spark, known):
    docs = documents(spark, {1: "some words", 2: None, 3: ""})
    assert (
        fit_lexicon(docs, spark.createDataFrame(known, "doc_id long, toxic int"))
        == Lexicon()
    )
