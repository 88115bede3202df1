import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken

from ledgercast.llm.packing import (
    BinSettings,
    best_fit,
    pack_documents,
    build_packed_sequences,
)
from ledgercast.llm.tokens import SPLIT_PATTERN, load_tokenizer
from tests.compare import assert_rows
from tests.llm.corpora import collect_by_id, documents, random_words


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def encode(tokenizer):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def test_deduplicated_chunk_encoding_matches_per_text_encoding(tokenizer, encode):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\n",
        "\u00a0",
        "\u2003",
        "\x85",
        "'s",
        "it",
        "é",
        "12",
        "!",
        "😀",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    for batch in (texts, [""]):
        [(_, encoded)] = tokenizer.encode([pa.record_batch({"text": batch})])
        assert encoded.lengths().tolist() == [len(encode(text)) for text in batch]
        assert encoded.tokens().tolist() == [
            token for text in batch for token in encode(text)
        ]


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit([7, 6, 5, 3, 3, 2], BinSettings(lengths=(10,))) == (
        [0, 1, 2, 0, 1, 2],
        [0, 0, 0, 7, 6, 5],
        [10, 9, 7],
    )


def test_best_fit_selects_new_bin_length_by_cost():
    assert best_fit([4] * 4, BinSettings((4, 16), overhead=100))[2] == [16]
    assert (
        best_fit([4] * 4, BinSettings((4, 16), overhead=0, attention_parity=8))[2]
        == [4] * 4
    )
    assert best_fit([5] * 3, BinSettings((8, 16), overhead=0, attention_parity=64))[
        2
    ] == [15]


def test_packed_sequences_contain_every_token_once_with_low_padding(
    spark, tokenizer, encode
):
    rng = random.Random(0)
    bin_settings = BinSettings(
        (32, 64, 256), overhead=8, attention_parity=512, shard_pieces=150
    )
    texts = {
        n: " ".join(random_words(n, int(rng.lognormvariate(2, 1.3))))
        for n in range(400)
    } | {400: None}
    docs = documents(spark, texts)
    packing_plan_df = pack_documents(docs, tokenizer, bin_settings)
    pieces = packing_plan_df.orderBy("doc_id", "token_start").collect()
    sequences = collect_by_id(
        build_packed_sequences(docs, packing_plan_df, tokenizer), "sequence_id"
    )

    unpacked_tokens = {doc_id: [] for doc_id in texts}
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        unpacked_tokens[piece.doc_id] += sequence.tokens[
            piece.offset : piece.offset + piece.n_tokens
        ]
        assert (
            piece.filled == sum(sequence.lengths) and piece.doc_id in sequence.doc_ids
        )
        assert (
            len(sequence.tokens)
            == piece.capacity
            == min(n for n in bin_settings.lengths if n >= piece.filled)
        )
    assert unpacked_tokens == {
        doc_id: [*encode(text or ""), tokenizer.end_id]
        for doc_id, text in texts.items()
    }
    assert Counter(piece.doc_id for piece in pieces) == {
        n: -(-len(tokens) // 256) for n, tokens in unpacked_tokens.items()
    }
    assert sum(map(len, unpacked_tokens.values())) > 0.97 * sum(
        len(sequence.tokens) for sequence in sequences.values()
    )
    assert_rows(pack_documents(docs.repartition(5), tokenizer, bin_settings), pieces)
