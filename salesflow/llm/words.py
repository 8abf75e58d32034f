"""Convert batches of texts to arrays of 64-bit word hashes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_WHITESPACE = " \t\n\v\f\r"
# Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
# Words up to this length use vectorised hashing in 8-byte chunks; longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


_WHITESPACE_TABLE = _build_translation_table(_WHITESPACE)
_PUNCTUATION_TABLE = _build_translation_table(_WHITESPACE + string.punctuation)


class Hashes(NamedTuple):
    """A ragged array of hashes, where text i corresponds to ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def of(self, text_index: int) -> np.ndarray:
        return self.values[self.offsets[text_index] : self.offsets[text_index + 1]]

    def where(self, mask: np.ndarray) -> "Hashes":
        indices = np.flatnonzero(mask)
        return Hashes(self.values[indices], np.searchsorted(indices, self.offsets))


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def hash_whitespace_tokens(texts: pa.Array) -> Hashes:
    """Split on ASCII whitespace, lowercase A-Z and hash each token. Null text produces no hashes."""
    return _hash_words(texts, _WHITESPACE_TABLE)


def hash_normalized_words(texts: pa.Array) -> Hashes:
    """Hash Unicode-lowercased words, split on whitespace and punctuation. Null text produces no hashes."""
    return _hash_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        ),
        _PUNCTUATION_TABLE,
    )


def build_shingle_sets(words: Hashes, width: int) -> Hashes:
    """Return each text's sorted, distinct ``width``-word shingle hashes. A shorter non-empty text is one shingle."""
    counts = words.counts
    hashes = np.full(len(words.values), _GOLDEN_RATIO)
    short_text_hashes = np.zeros(len(counts), np.uint64)
    for shift in range(min(width, len(hashes))):
        hashes *= _GOLDEN_RATIO
        hashes[: len(hashes) - shift] += words.values[shift:]
        at_text_end = counts == shift + 1
        short_text_hashes[at_text_end] = hashes[words.offsets[:-1][at_text_end]]
    is_short = (counts > 0) & (counts < width)
    hashes[words.offsets[:-1][is_short]] = short_text_hashes[is_short]

    last_starts = words.offsets[:-1] + np.maximum(counts - width, 0)
    shingles = Hashes(_splitmix64(hashes), words.offsets).where(
        np.arange(len(hashes)) <= np.repeat(last_starts, counts)
    )
    for text_index in range(len(counts)):
        shingles.of(text_index).sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.where(is_first_occurrence[:-1])


def _hash_words(texts: pa.Array, translation_table: bytes) -> Hashes:
    encoded_texts = pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()
    buffer = b" ".join([b"", *encoded_texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(buffer, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = lengths.astype(np.uint64) * _GOLDEN_RATIO
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset) if offset else slice(None)
        chunk = (
            uint64_view[starts[active] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        )
        hashes[active] = _splitmix64(hashes[active] ^ chunk)
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(buffer[starts[i] : starts[i] + lengths[i]])
    return Hashes(
        hashes,
        np.searchsorted(
            starts, counts_to_offsets([len(text) + 1 for text in encoded_texts])
        ),
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixer in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
