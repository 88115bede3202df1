"""Test the built-in queries on the sample tables against reference SQL where possible, otherwise held-out ground truth."""

import html
import re

import pytest

from ledgercast.definitions import load_sql_definition
from ledgercast.llm import queries
from ledgercast.llm.chat import chat_digests
from ledgercast.llm.corpus import read_table
from tests.compare import assert_matches_sql, assert_rows


@pytest.mark.parametrize(
    ("query", "name", "beyond_sql"),
    [
        (queries.license_scan, "common_license_names", ["labels", "score"]),
        (
            queries.quality_verdicts,
            "text_measurements",
            ["kept", "failure_bits", "reasons"],
        ),
        (queries.near_duplicate_groups, "near_duplicate_groups", []),
        (queries.benchmark_contamination, "benchmark_contamination", []),
        (queries.repeated_substrings, "repeated_substrings", []),
    ],
)
def test_query_matches_sql_definition(spark, source, query, name, beyond_sql):
    assert_matches_sql(
        query(spark, source).drop(*beyond_sql), load_sql_definition(name), source
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, source
):
    scores_df = queries.language_model_scores(spark, source)
    assert_matches_sql(
        scores_df.drop("score"), load_sql_definition("unigram_scores"), source
    )
    score, base_score = (
        scores_df.where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    )
    assert base_score < score < 0


def test_toxicity_agrees_with_held_out_labels(spark, source):
    labeled_df = (
        queries.toxicity(spark, source)
        .where("held_out")
        .join(read_table(spark, source, "labels"), "doc_id")
    )
    recall, false_positive_rate = labeled_df.selectExpr(
        *(f"avg(predicted) FILTER (WHERE toxic = {label})" for label in (1, 0))
    ).first()
    assert recall >= 0.5 and false_positive_rate <= 0.02


def test_page_texts_match_article_element_blocks(spark, source):
    expected = []
    for page in read_table(spark, source, "pages").collect():
        article = "".join(
            re.findall("<article>(.*)</article>", page.html or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(queries.page_texts(spark, source), expected)


def test_packing_includes_every_document_with_low_padding(spark, source):
    pieces_df = queries.sequence_packing(spark, source)
    doc_ids = read_table(spark, source, "documents").select("doc_id").collect()
    assert_rows(pieces_df.where("token_start = 0").select("doc_id"), doc_ids)
    assert (
        pieces_df.where("offset = 0")
        .selectExpr("sum(filled) / sum(capacity)")
        .first()[0]
        > 0.97
    )


def test_formatted_chats_include_every_turn(spark, source):
    turn_counts = (
        read_table(spark, source, "conversations").groupBy("conv_id").count().collect()
    )
    assert_rows(
        chat_digests(queries.formatted_chats(spark, source)).select(
            "conv_id", "n_turns"
        ),
        turn_counts,
    )


@pytest.mark.parametrize("query", [queries.license_scan, queries.formatted_chats])
def test_sql_only_query_plans_have_no_python_udfs_or_cross_joins(
    spark, source, query, capsys
):
    query(spark, source).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
