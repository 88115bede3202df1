"""Tests for the corpus CLI. All pages, toxic text and chat turns are synthetic."""

import pytest

from ledgercast.llm.cli import main
from tests.compare import assert_rows
from tests.llm.corpora import random_words

STORY = " ".join(random_words(1, 60))
QUESTION = " ".join(random_words(2, 15))


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(tmp_path):
    def run_command(command, input_path, *options):
        assert main([command, input_path, str(tmp_path / command), *options]) == 0
        return str(tmp_path / command)

    return run_command


def test_commands_chain_from_pages_to_sequences(spark, table, run):
    texts = {1: STORY, 2: "You stupid idiot!", 3: QUESTION}
    pages = [
        (n, None, f"<nav>Home</nav><article><p>{text}</p></article>")
        for n, text in texts.items()
    ]
    docs_path = run(
        "extract", table("pages", pages, "page_id long, url string, html string")
    )
    benchmark_path = table("items", [(1, QUESTION)], "item_id long, text string")
    clean_path = run(
        "drop-contaminated", run("drop-toxic", docs_path), "--benchmark", benchmark_path
    )
    assert_rows(spark.read.parquet(clean_path), [(1, None, STORY)])
    sequences = spark.read.parquet(run("pack", clean_path, "--lengths", "1024", "4096"))
    assert_rows(sequences.selectExpr("doc_ids", "size(tokens)"), [([1], 1024)])


def test_existing_output_or_missing_input_fails_without_modifying_data(
    spark, table, run, tmp_path
):
    turns_path = table(
        "turns",
        [(1, 0, "user", "hi")],
        "conv_id long, turn long, role string, text string",
    )
    chats_path = run("format-chats", turns_path, "--turns")
    assert main(["format-chats", turns_path, chats_path, "--turns"]) == 1
    assert (
        main(["format-chats", str(tmp_path / "absent"), str(tmp_path / "unused")]) == 1
    )
    assert_rows(
        spark.read.parquet(chats_path).select("text"),
        [("<|im_start|>user\nhi<|im_end|>\n",)],
    )
