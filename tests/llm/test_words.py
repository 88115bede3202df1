import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.llm.words import ALPHANUMERIC, LOWERCASE, VERBATIM
from tests.llm.corpora import documents

RULES = [VERBATIM, LOWERCASE, ALPHANUMERIC]


def split_words_with_regex(rule, text):
    if rule.lower_case:
        text = text.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    return re.findall(f"[^{rule.separators}]+", text)


@settings(deadline=None, database=None)
@given(
    st.sampled_from(RULES),
    st.lists(st.text("aA \n\t\0_É\u00a0😀,1", max_size=40), max_size=6),
)
def test_batch_split_matches_regex_and_hashes_words_consistently(rule, texts):
    words = rule.split(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words_with_regex(rule, text)]
    assert [word.decode() for word in words.strings().to_pylist()] == expected
    assert words.counts.tolist() == [
        len(split_words_with_regex(rule, text)) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@pytest.mark.parametrize("rule", RULES)
def test_sql_split_matches_regex(spark, rule):
    texts = dict(enumerate(["", " \n", "A_b\x0bC\u00a0d \x1cÉ\u212a İ😀,x\x85y"]))
    rows = (
        documents(spark, texts)
        .selectExpr("text", rule.sql("text"), rule.count_sql("text"))
        .collect()
    )
    assert all(
        words == split_words_with_regex(rule, text) and count == len(words)
        for text, words, count in rows
    )
