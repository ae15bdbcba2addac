"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from snapmart.llm.arrays import RaggedArray, to_binary_array, utf8_bytes

ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 800_000
_WORDS_PER_CALL = 128
_SEPARATOR = "~"
_SPACING_PROBE = " The  cat's\tin\n\nthe 2 0 , . (hat) a b\r\n"


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer that can be broadcast, so that executors do not need its file.

    If the tokenizer drops whitespace, a text's token ids are the concatenated ids of its words.
    Each worker then tokenizes a word once and caches the result, which is several times faster.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids without adding special tokens. Null texts yield no ids."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._drops_white_space:
            word_lists = pc.ascii_split_whitespace(texts)
            packed = utf8_bytes(self._recall(word_lists.flatten()))
            offsets = packed.offsets[word_lists.offsets.to_numpy()]
        else:
            packed = utf8_bytes(self._tokenize_each(texts.to_pylist()))
            offsets = packed.offsets
        return RaggedArray(packed.values.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        ids_by_word = np.concatenate(
            [self._ids(word) for word in _SPACING_PROBE.split()]
        )
        return (
            np.array_equal(ids_by_word, self._ids(_SPACING_PROBE))
            and len(self._divider) == 1
        )

    @cached_property
    def _divider(self) -> np.ndarray:
        return self._ids(_SEPARATOR)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _forget(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, tokenizing only cache misses."""
        if len(self._known_words) > _CACHED_WORDS:
            self._forget()
        num_cached = len(self._known_words)
        # Dictionary encoding keeps first-occurrence order, so new words follow the cached ones.
        encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        new_words = (
            encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = (
            self._tokenize_words(new_words[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._known_words = encoded.dictionary
        return self._known_ids.take(encoded.indices[num_cached:])

    def _tokenize_words(self, words: Sequence[str]) -> pa.Array:
        """Tokenize all words in one call by joining them with a separator.

        Fall back to one call per word if any word also produces the separator's token id.
        """
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        separator_indices = np.flatnonzero(ids == self._divider)
        if len(separator_indices) != len(words) - 1:
            return self._tokenize_each(words)
        ids_by_word = RaggedArray(
            ids, np.concatenate([[0], separator_indices, [len(ids)]])
        )
        return to_binary_array(ids_by_word.where(ids != self._divider))

    def _tokenize_each(self, texts: Sequence[str]) -> pa.Array:
        return pa.array([self._ids(text).tobytes() for text in texts], pa.binary())
