"""Encode batches of texts as token IDs using a ``tokenizers`` vocabulary file."""

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesflow.llm.words import counts_to_offsets

# About 120 MB per Python worker. The cache is cleared when it exceeds this size.
_MAX_CACHED_WORDS = 800_000
_MAX_CACHED_WORD_CHARS = 40
# Fast path: most words match this pattern and can skip the expensive normalisation and pre-tokenisation.
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
_PROBE_TEXT = "Plain words, UPPER Case. and\tit's  1 naïve ÉTÉ Straße (test)!? x"


class Encoder:
    """Encodes texts without special tokens, padding or truncation. Null text is treated as empty.

    ``by_word`` encodes each distinct word once and caches the result. It requires a tokenizer that
    lowercases, drops whitespace, and never merges across whitespace or from letters into punctuation,
    so that a text's token IDs are the concatenation of its words' IDs. Raises ``ValueError`` if
    per-word and full-text encoding disagree on a probe text.
    """

    def __init__(self, vocabulary_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = by_word
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        # Map each Latin-1 letter to its pre-tokenised form, which may be two byte-level symbols.
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letters = filter(_PLAIN_WORD_PATTERN.match, map(chr, range(256)))
        self._spellings = {
            ord(char): pre_tokenizer.pre_tokenize_str(char)[0][0]
            for char in letters
            if pre_tokenizer
        }
        probe = pa.array([_PROBE_TEXT])
        if by_word and not np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole(probe)[0]
        ):
            raise ValueError("this vocabulary cannot be applied word by word")

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        texts = pc.fill_null(texts, "")
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        token_ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(token_ids), counts_to_offsets(list(map(len, token_ids)))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        cache_get = self._known.get
        packed = [
            cache_get(word) or self._packed_ids(word)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        flat_ids = np.frombuffer(b"".join(packed), np.uint32)
        dictionary_ids = pa.LargeListArray.from_arrays(
            counts_to_offsets(list(map(len, packed))) // 4, flat_ids
        )
        ids_per_word = dictionary_ids.take(words.indices)
        return (
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _packed_ids(self, word: str) -> bytes:
        """Encode an uncached word as packed token IDs, caching the result unless the word is too long."""
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if not match:
            packed = array(
                "I", self._tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
        elif word == (letters := match[1].lower()):
            tokens = self._model.tokenize(
                word if word.isascii() else word.translate(self._spellings)
            )
            packed = array("I", [token.id for token in tokens]).tobytes()
        else:
            packed = b"".join(
                [
                    self._known.get(part) or self._packed_ids(part)
                    for part in (letters, match[2])
                    if part
                ]
            )
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            self._known[word] = packed
        return packed


@lru_cache(maxsize=1)
def shared_encoder(vocabulary_json: str, by_word: bool) -> Encoder:
    """Return the per-process encoder, so its vocabulary and word cache are reused across tasks."""
    return Encoder(vocabulary_json, by_word)
