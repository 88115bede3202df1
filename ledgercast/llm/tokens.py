"""Batched byte-level BPE tokenization with a pretrained vocabulary."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from ledgercast.errors import SettingsError
from ledgercast.llm.arrays import (
    BATCH_BYTES,
    lengths_to_offsets,
    expand_run_indices,
    rebatch_by_text_size,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the UTF-8 leading bytes that may start a whitespace or control character.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class EncodedBatch:
    """A tokenized batch: each text is a sequence of chunks, and each distinct chunk maps to a slice of ``ids``."""

    text_bounds: np.ndarray
    chunks: np.ndarray
    chunk_lengths: np.ndarray
    ids: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(
            lengths_to_offsets(self.chunk_lengths[self.chunks])[self.text_bounds]
        )

    def tokens(self) -> np.ndarray:
        """Return the concatenated token IDs of all texts."""
        chunk_idx, offset = expand_run_indices(self.chunk_lengths[self.chunks])
        return self.ids[
            lengths_to_offsets(self.chunk_lengths)[self.chunks[chunk_idx]] + offset
        ]


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by its merge ranks. The first ID after the vocabulary is the end-of-document token."""

    ranks: dict[bytes, int]

    @property
    def end_id(self) -> int:
        return len(self.ranks)

    def encode(
        self, batches: Iterator[pa.RecordBatch], batch_bytes: int = 2 * BATCH_BYTES
    ) -> Iterator[tuple]:
        """Yield batches of about ``batch_bytes`` bytes of ``text``, each paired with its ``EncodedBatch``.

        The space before a word always starts a new token, so texts are split there and each distinct chunk is encoded
        only once per batch. The token IDs are the same as when encoding each text separately.
        """
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        for batch in rebatch_by_text_size(batches, batch_bytes):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            data = np.frombuffer(b"".join([*texts, b" "]), np.uint8)
            text_starts = lengths_to_offsets(list(map(len, texts)))
            is_boundary = np.append((data[:-1] == 0x20) & ~_MAYBE_SPACE[data[1:]], True)
            is_boundary[text_starts] = True
            boundaries = np.flatnonzero(is_boundary)
            buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
            chunks = pa.Array.from_buffers(
                pa.large_string(), len(boundaries) - 1, buffers
            ).dictionary_encode()
            chunk_tokens = pa.array(
                map(encoding.encode_ordinary, chunks.dictionary.to_pylist()),
                pa.list_(pa.int32()),
            )
            lengths = chunk_tokens.value_lengths().to_numpy()
            ids = chunk_tokens.values.to_numpy()
            yield batch, EncodedBatch(
                np.searchsorted(boundaries, text_starts),
                chunks.indices.to_numpy(),
                lengths,
                ids,
            )


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a ``.tiktoken`` rank file, by default from ``TOKENIZER_DIR``. Executors do not need a copy of the file."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise SettingsError("pass the path of a vocabulary, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in lines})
