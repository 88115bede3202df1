import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from ledgercast.errors import SettingsError
from ledgercast.llm.components import connected_components
from ledgercast.llm.near_duplicates import find_duplicate_groups
from ledgercast.llm.sketches import SimilaritySettings
from tests.compare import assert_rows
from tests.llm.corpora import documents, apply_random_edits, random_words


def groups_by_brute_force(texts, size, threshold_percent=80):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + size])
            for n in range(max(len(words) - size + 1, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_percent * len(shingles[left] | shingles[right]):
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in component_ids.items()
            }
    return [(doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in texts]


@pytest.mark.parametrize(("size", "block_documents"), [(2, 400), (2, 10), (5, 10)])
def test_duplicate_groups_match_brute_force_across_block_sizes(
    spark, size, block_documents
):
    edited_copies = [
        apply_random_edits(random_words(1, 160), seed, seed % (30 // size))
        for seed in range(110)
    ]
    sliding_windows = [
        random_words(2, 500)[start : start + 100] for start in range(0, 300, 8)
    ]
    boilerplate = [random_words(3, 90) + random_words(10 + n, n) for n in range(40)]
    short_docs = [random_words(4, 14)[:length] for length in range(15)] + [
        [word.upper() for word in random_words(4, 3)],
        ["a"],
        ["A"],
    ]
    texts = [
        " ".join(words)
        for words in edited_copies + sliding_windows + boilerplate + short_docs
    ] + [None, " ", ""]
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts, start=-20))
    groups_df = find_duplicate_groups(
        documents(spark, texts), SimilaritySettings(shingle_words=size), block_documents
    )
    assert_rows(groups_df, groups_by_brute_force(texts, size))


def test_groups_pairs_at_threshold_but_not_below(spark):
    texts = {}
    for n in range(1, 80):
        words = [f"{n}:{position}" for position in range(5 * n + 2)]
        texts |= {4 * n: words[: 4 * n + 1], 4 * n + 1: words[: 5 * n + 1]}
        texts |= {4 * n + 2: words[::-1][: 4 * n + 1], 4 * n + 3: words[::-1]}
    groups_df = find_duplicate_groups(
        documents(spark, {n: " ".join(words) for n, words in texts.items()}),
        SimilaritySettings(2),
    )
    assert_rows(
        groups_df.select("doc_id", "component_id"),
        [(n, n - (n % 4 == 1)) for n in texts],
    )


def test_union_sketch_estimates_jaccard_and_is_exact_for_small_sets():
    hashes = np.random.default_rng(0).integers(-(2**62), 2**62, 10_000)
    query = np.sort(hashes[:9000])
    candidates = [
        np.sort(hashes[1000:]),
        np.sort(hashes[4000:]),
        np.sort(hashes[9000:]),
    ]
    expected = [
        np.isin(
            np.union1d(query, candidate)[:128], np.intersect1d(query, candidate)
        ).mean()
        for candidate in candidates
    ]
    assert (
        SimilaritySettings().estimates(query, candidates).tolist()
        == expected
        == pytest.approx([0.8, 0.5, 0], abs=0.1)
    )
    assert SimilaritySettings().estimates(
        np.sort(hashes[:9]), [np.sort(hashes[1:10])]
    ) == [0.8]


def test_rejects_sketch_size_too_small_for_false_negative_rate(spark):
    with pytest.raises(SettingsError):
        find_duplicate_groups(documents(spark, {}), SimilaritySettings(sketch_size=4))


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*pairwise(chain), *((200, leaf) for leaf in range(100, 110)), (300, 300)]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 110), 200]
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
