"""Word tokenization, both as SQL expressions and vectorized over a batch of texts within a task."""

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from ledgercast.llm.arrays import GOLDEN, lengths_to_offsets, expand_run_indices, mix64

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts. Text ``t`` spans the word indices ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    inside: np.ndarray  # mask of the bytes in data that belong to a word
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.inside]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each full word, computed in 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        word_idx, chunk_idx = expand_run_indices(chunk_counts)
        remaining_bytes = lengths[word_idx] - 8 * chunk_idx
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = (
            uint64_view[self.starts[word_idx] + 8 * chunk_idx]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        prefix_sums = np.cumsum(
            mix64(mix64(chunks) + remaining_bytes.view(np.uint64) * GOLDEN)
        ).view(np.int64)
        return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=0)


@dataclass(frozen=True)
class WordSplitter:
    """Splits text into words on ``separators``, an ASCII regex character class that must include the space."""

    separators: str
    lower_case: bool  # whether to lowercase before splitting (ASCII A-Z only)

    def sql(self, text_expr: str) -> str:
        """Return a SQL expression for the array of words in ``text_expr``."""
        if self.lower_case:
            text_expr = (
                f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
            )
        return f"regexp_extract_all({text_expr}, r'[^{self.separators}]+', 0)"

    def count_sql(self, text_expr: str) -> str:
        """Return a SQL expression for the number of words in ``text_expr``."""
        return f"bigint(regexp_count({text_expr}, r'[^{self.separators}]+'))"

    def split(self, texts: pa.Array) -> WordBatch:
        """Split a column of strings or UTF-8 bytes into words. The column must not contain nulls."""
        parts = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join([b"", *parts, b" " * 8])
        if self.lower_case:
            data = data.lower()
        separator = re.compile(f"[{self.separators}]")
        in_word = np.frombuffer(
            data.translate(
                bytes(not separator.match(chr(code)) for code in range(256))
            ),
            bool,
        )
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_starts = lengths_to_offsets([len(part) + 1 for part in parts]) + 1
        return WordBatch(
            data,
            in_word,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )


WHITESPACE = r"\x20\x09-\x0D"
VERBATIM = WordSplitter(WHITESPACE, lower_case=False)
LOWERCASE = WordSplitter(WHITESPACE, lower_case=True)
ALPHANUMERIC = WordSplitter(r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F", lower_case=True)
