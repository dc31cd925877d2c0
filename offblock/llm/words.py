"""Vectorized word tokenization and hashing for Arrow batches of text, without creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)

# Lookup tables mapping each UTF-8 byte to 1 if it is part of a word, else 0. Non-ASCII bytes count as letters.
NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts, which are concatenated in ``data``, each followed by a newline.

    Text ``i`` starts at byte ``offsets[i]`` and contains the words with indices in ``[bounds[i], bounds[i + 1])``.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes = NON_WHITESPACE) -> "Words":
        """Tokenize texts into maximal runs of ``alphabet`` bytes. A null text has no words."""
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
        )
        is_word_byte = np.frombuffer(b"\0" + data.translate(alphabet), np.bool_)
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = transitions[::2].copy()
        ends = transitions[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenize texts, ignoring case and punctuation. Character offsets are preserved."""
        return cls.of(pc.utf8_lower(texts), ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word, packed into a uint64."""
        return self.read(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = self.prefixes(8) + lengths.view(np.uint64) * _GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            chunk_counts = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, chunk_counts)
            chunk_offsets = 8 * (positions_within_groups(chunk_counts) + 1)
            tail_chunks = self.read(
                self.starts[word_indices] + chunk_offsets,
                np.minimum(lengths[word_indices] - chunk_offsets, 8),
            )
            tail_chunks = mix64(
                tail_chunks + chunk_offsets.view(np.uint64) * _GOLDEN_GAMMA
            )
            hashes[long_words] += np.add.reduceat(
                tail_chunks, np.cumsum(chunk_counts) - chunk_counts
            )
        return mix64(hashes)

    def code_points(self, text_index: int, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to character offsets within the given text."""
        start, end = self.offsets[text_index : text_index + 2]
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8)[start:end] >> 6 == 2
        )
        return positions - start - np.searchsorted(continuations, positions - start)

    def read(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read ``sizes`` bytes (at most 8) from ``data`` at each position as a little-endian uint64."""
        sliding_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        return sliding_view[positions] & _LOW_BYTE_MASKS[sizes]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets. The array must not contain nulls."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), np.bool_)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def ngram_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> np.ndarray:
    """Return the hash of the n-gram ending at each word. N-grams are truncated at the start of a text.

    ``word_counts`` holds the number of words in each text.
    """
    first_word_indices = (np.cumsum(word_counts) - word_counts)[word_counts > 0]
    ngrams = word_hashes
    for _ in range(n - 1):
        prev_ngrams = np.roll(ngrams, 1)
        prev_ngrams[first_word_indices] = 0
        ngrams = mix64(prev_ngrams * _GOLDEN_GAMMA + word_hashes)
    return ngrams
