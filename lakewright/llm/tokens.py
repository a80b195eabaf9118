"""Batch-encode texts to token ids using a ``tokenizers`` definition file."""

import json
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from tokenizers import Tokenizer

from lakewright.llm.arrays import sizes_to_offsets
from lakewright.llm.texts import build_binary_array

# Limits worker memory. Words that do not fit in the cache are re-encoded for every slice that contains them.
_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 256


class Encoder:
    """Encodes texts on a single worker, producing the tokenizer's ids without adding special tokens.

    A plain byte-level BPE tokenizer never merges the end of a word with the following whitespace. For these
    tokenizers, each distinct word is encoded once and cached, which is several times faster and gives the same ids.
    """

    def __init__(self, definition: Broadcast):
        self._definition = definition
        self._known: dict[bytes, int] = {}
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._encodes_words_apart:
            encodings = self._tokenizer.encode_batch_fast(
                [text.decode() for text in texts], add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.array(
                [len(token_ids) for token_ids in ids]
            )
        words, word_offsets = _split_at_word_ends(texts)
        encoded = words.dictionary_encode()
        ids = self._ids_of(encoded.dictionary.to_numpy(zero_copy_only=False)).take(
            encoded.indices
        )
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[word_offsets]
        ).astype(np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encodes_words_apart(self) -> bool:
        tokenizer = self._tokenizer
        config = (
            json.loads(tokenizer.pre_tokenizer.__getstate__())
            if tokenizer.pre_tokenizer
            else {}
        )
        is_byte_level = {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }.items() <= config.items()
        has_context_sensitive_tokens = any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or token.content.split() != [token.content]
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        return (
            is_byte_level
            and tokenizer.normalizer is None
            and not has_context_sensitive_tokens
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    def _ids_of(self, words: np.ndarray) -> pa.ListArray:
        cache_indices = np.fromiter(
            map(self._known.get, words, repeat(-1)), np.int64, len(words)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words[cache_misses])]
        )
        if len(ids) <= _WORD_CACHE_SIZE:
            self._known.update(
                zip(words[cache_misses], cache_indices[cache_misses].tolist())
            )
            self._known_ids = ids
        return ids.take(cache_indices)

    def _encode_words(self, words: Sequence[bytes]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for batch in map(list, batched(map(bytes.decode, words), _WORDS_PER_CALL))
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(list(map(len, words))),
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _split_at_word_ends(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends, returning the segments and the index of each text's first segment.

    Splits before each space or newline that follows a visible ASCII character or a character from U+00C0 to U+07FF,
    none of which is whitespace.
    """
    joined = b"".join(texts)
    data = np.frombuffer(b"\0\0" + joined + b"\0", np.uint8)
    text_offsets = sizes_to_offsets(list(map(len, texts)))
    prev2_byte = data[:-2]
    prev_byte = data[1:-1]
    current_byte = data[2:]
    after_word = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (prev2_byte >= 0xC3) & (prev2_byte <= 0xDF)
    )
    is_boundary = after_word & (
        (current_byte == ord(" ")) | (current_byte == ord("\n"))
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(joined, boundaries), np.searchsorted(
        boundaries, text_offsets
    )
