import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.llm.arrays import lengths_to_offsets
from ledgercast.llm.fm_index import FMIndex
from ledgercast.llm.substrings import (
    ShardingSettings,
    remove_repeated_spans,
    drop_repeats,
    find_repeated_spans,
)
from ledgercast.session import configured
from tests.compare import assert_rows
from tests.llm.corpora import collect_by_id, documents, apply_random_edits, random_words


def deduplicate_by_brute_force(texts, window):
    seen_ngrams, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = (text or "").split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        deduplicated[doc_id] = (
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ],
            len(removed_positions),
        )
    return deduplicated


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=70), min_size=1, max_size=12),
    st.integers(1, 5),
)
def test_matching_statistics_equal_longest_matches_in_earlier_passages(
    passages, min_length
):
    symbols = np.array([ord(char) for char in "".join(passages)])
    offsets = lengths_to_offsets(list(map(len, passages)))
    expected = []
    for index, text in enumerate(passages):
        preceding_text = " ".join(passages[:index])
        for start in range(len(text)):
            lengths = range(min_length, len(text) - start + 1)
            expected.append(
                max(
                    (n for n in lengths if text[start : start + n] in preceding_text),
                    default=0,
                )
            )
    actual = FMIndex(symbols, offsets).matching_statistics(
        symbols, offsets, np.arange(len(passages)), min_length
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("window", "sharding"),
    [
        (20, ShardingSettings()),
        (6, ShardingSettings(seed_words=2, passages_per_seed=8, shard_bytes=20_000)),
    ],
)
def test_span_removal_matches_brute_force_across_sharding_settings(
    spark, window, sharding
):
    passage = random_words(1, 45)
    line = random_words(2, 4)
    texts = {
        n: random_words(100 + n, n % 30)
        + passage[n % 7 :]
        + random_words(200 + n, 9)
        + line
        + random_words(n, 9)
        for n in range(40)
    }
    texts |= {100 + n: apply_random_edits(random_words(3, 200), n, n) for n in range(8)}
    texts |= {
        -5: ["again"] * 70,
        -4: ["tick", "tock"] * 40,
        -3: random_words(4, 600, vocabulary=3),
        -2: random_words(5, 25) * 3,
    }
    texts = {doc_id: " ".join(words) for doc_id, words in texts.items()} | {
        500: None,
        501: "",
        502: "a b",
        503: "a b",
    }
    rows_by_id = collect_by_id(
        remove_repeated_spans(documents(spark, texts), window, sharding)
    )
    assert {
        doc_id: (row.text.split(), row.n_removed) for doc_id, row in rows_by_id.items()
    } == deduplicate_by_brute_force(texts, window)


def test_spans_report_word_and_byte_offsets_and_removal_preserves_whitespace(spark):
    docs = documents(
        spark, {1: "é b c d", 2: "ñ\n\nÉ é\tb  c\n\nend", 3: " b c d\n", 4: None}
    )
    assert_rows(find_repeated_spans(docs, 3), [(2, 2, 5, 7, 14), (3, 0, 3, 1, 6)])
    assert_rows(
        drop_repeats(docs, 3), [(1, "é b c d"), (2, "ñ\n\nÉ \n\nend"), (4, None)]
    )


def test_documents_without_repeats_skip_shuffle_via_broadcast_anti_join(spark, capsys):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_repeats(
            documents(spark, {1: "a b c", 2: "a b c d", 3: "e f g"}), 3
        )
        deduplicated_df.explain()
        assert_rows(deduplicated_df, [(1, "a b c"), (2, " d"), (3, "e f g")])
    assert re.search("BroadcastHashJoin.*LeftAnti", capsys.readouterr().out)
