import re

import pytest

from ledgercast.llm.decontamination import MAX_BLOCKS, contamination
from ledgercast.llm.windows import OverlapSettings
from tests.compare import assert_rows
from tests.llm.corpora import collect_by_id, documents, apply_random_edits, random_words

parametrize_join_strategy = pytest.mark.parametrize(
    "max_blocks", [MAX_BLOCKS, 0], ids=["in_scan", "by_shuffle"]
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def hits_by_brute_force(text, items, overlap):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(r"[^\W_]+", (item_text or "").lower())
        window_size = min(len(item_words), overlap.window_words)
        shingle_size = min(window_size, overlap.shingle_words)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0):
            for doc_start in range(len(words) - window_size + 1):
                word_matches = [
                    a == b
                    for a, b in zip(
                        words[doc_start : doc_start + window_size],
                        item_words[item_start:],
                    )
                ]
                shingle_matches = [
                    all(word_matches[n : n + shingle_size])
                    for n in range(window_size - shingle_size + 1)
                ]
                if 100 * sum(shingle_matches) >= overlap.contained_percent * len(
                    shingle_matches
                ):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@parametrize_join_strategy
@pytest.mark.parametrize(
    ("overlap", "block_bytes"),
    [(OverlapSettings(), 300), (OverlapSettings(contained_percent=70), 1 << 20)],
)
def test_contamination_matches_brute_force_across_block_sizes(
    spark, overlap, block_bytes, max_blocks
):
    long_item = random_words(1, 40)
    repetitive_item = random_words(2, 60, vocabulary=2)
    items = [
        (1, " ".join(long_item)),
        (2, " ".join(long_item[20:])),
        (10, " ".join(repetitive_item)),
        (3, "Two, words"),
        (4, "single"),
    ]
    items += [
        (4, "single"),
        (5, None),
        (6, "?!"),
        (None, "nameless item"),
        (7, "x " * 20),
    ]
    texts = {
        n: " ".join(
            random_words(50 + n, 8 * n) + apply_random_edits(long_item, n, n % 5)
        )
        for n in range(12)
    }
    texts |= {
        20: " ".join(long_item[:12]),
        21: " ".join(long_item[12:24]),
        22: "TWO--words single",
        23: "two",
        24: "words",
    }
    texts |= {
        25: " ".join(random_words(3, 400, vocabulary=2)),
        26: "a nameless item",
        27: "x " * 40,
        28: None,
        29: "",
    }
    texts |= {30: "single" + " y" * 19, 31: "single" + " y" * 20}
    result_df = contamination(
        documents(spark, texts),
        benchmark(spark, items),
        overlap,
        block_bytes,
        max_blocks,
    )
    expected = [
        (doc_id, *hits_by_brute_force(text, items, overlap))
        for doc_id, text in texts.items()
    ]
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


@parametrize_join_strategy
def test_spans_report_word_offsets_of_each_match(spark, max_blocks):
    item_text = " ".join(random_words(1, 20))
    docs = documents(spark, {1: f"a b {item_text} c {item_text}"})
    rows_by_id = collect_by_id(
        contamination(docs, benchmark(spark, [(9, item_text)]), max_blocks=max_blocks)
    )
    assert rows_by_id[1].spans == [(2, 22, 9), (23, 43, 9)]


@pytest.mark.parametrize(
    ("items", "max_blocks"), [([], 1), ([(1, None), (2, "...")], 1), ([(2, "...")], 0)]
)
def test_no_contamination_when_benchmark_has_no_windows(spark, items, max_blocks):
    result_df = contamination(
        documents(spark, {1: "a b"}), benchmark(spark, items), max_blocks=max_blocks
    )
    assert_rows(result_df, [(1, 2, [], [], 0, False)])
