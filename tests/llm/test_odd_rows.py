"""Test every document operator against nulls, very long texts, duplicate rows, column name conflicts and empty input."""

import pytest

from ledgercast.llm.corpus import deduplicate_by_id
from ledgercast.llm.decontamination import contamination, drop_contaminated
from ledgercast.llm.language_model import LanguageModelSettings, train_language_model
from ledgercast.llm.licenses import scan_licenses
from ledgercast.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from ledgercast.llm.packing import pack_documents
from ledgercast.llm.quality import evaluate_quality_rules
from ledgercast.llm.substrings import remove_repeated_spans, drop_repeats
from ledgercast.llm.tokens import Tokenizer
from ledgercast.llm.toxicity import drop_toxic, toxicity_scores
from tests.compare import assert_rows

LONG_DOC_WORD_COUNT = 60_000
LONG = " ".join(f"w{n}" for n in range(LONG_DOC_WORD_COUNT))
UNBROKEN = "x" * 300_000
CONFLICTING_COLUMNS = "score count key start end n_words words rest row original component_id n_removed stops `a.b`".split()
BYTE_TOKENIZER = Tokenizer({bytes([code]): code for code in range(256)})
WORD_COUNTS = [0, 0, 0, LONG_DOC_WORD_COUNT, 1, 2, 3]


def items(docs):
    return docs.sparkSession.createDataFrame(
        [(1, "not there")], "item_id long, text string"
    )


MEASURES = {
    "toxicity": (
        lambda docs: toxicity_scores(docs).select("doc_id", "n_words"),
        WORD_COUNTS,
    ),
    "licenses": (
        lambda docs: scan_licenses(docs).select("doc_id", "n_words"),
        WORD_COUNTS,
    ),
    "quality": (
        lambda docs: evaluate_quality_rules(docs).select("doc_id", "n_words"),
        WORD_COUNTS,
    ),
    "contamination": (
        lambda docs: contamination(docs, items(docs)).select("doc_id", "n_words"),
        WORD_COUNTS,
    ),
    "groups": (
        lambda docs: find_duplicate_groups(docs).select("component_id", "n_shingles"),
        [0, 0, 0, LONG_DOC_WORD_COUNT - 4, 1, 1, 1],
    ),
    "repeats": (
        lambda docs: remove_repeated_spans(docs).select("doc_id", "text"),
        ["", "", " \n", LONG, UNBROKEN, "a b", "c d e"],
    ),
    "model": (
        lambda docs: train_language_model(
            docs, LanguageModelSettings(hash_bits=8, steps=1)
        )
        .score(docs)
        .select("doc_id", "n_known"),
        [count + 1 for count in WORD_COUNTS],
    ),
    "packing": (
        lambda docs: pack_documents(docs, BYTE_TOKENIZER)
        .groupBy("doc_id")
        .sum("n_tokens"),
        [1, 1, 3, len(LONG) + 1, len(UNBROKEN) + 1, 4, 6],
    ),
}
FILTERS = {
    "toxic": drop_toxic,
    "near_duplicates": drop_near_duplicates,
    "repeats": drop_repeats,
    "contaminated": lambda docs: drop_contaminated(docs, items(docs)),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (None, n, text)
        for n, text in enumerate([None, "", " \n", LONG, UNBROKEN, "a b", "c d e"])
    ]
    rows += [
        (None, 5, "a b"),
        ("en", 6, "c"),
        ("en", 6, None),
        ("en", None, "no id"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "lang string, doc_id long, text string").coalesce(
        2
    )
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS),
        "map('k', 1) AS tags",
    )


def test_deduplicate_by_id_keeps_row_with_max_text(docs):
    deduplicated_df = deduplicate_by_id(docs).filter("doc_id >= 5")
    assert_rows(
        deduplicated_df.select("doc_id", "text", "lang"),
        [(5, "a b", None), (6, "c d e", None)],
    )


@pytest.mark.parametrize("name", MEASURES)
def test_operators_return_one_complete_result_per_document(docs, name):
    operator, expected = MEASURES[name]
    assert_rows(operator(docs), enumerate(expected))
    assert operator(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("name", FILTERS)
def test_filters_preserve_clean_documents_and_schema(docs, name):
    filtered_df = FILTERS[name](docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(filtered_df, docs.take(7))
    assert FILTERS[name](docs.limit(0)).isEmpty()
