"""Batch text encoding with a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import functools
import os
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from drawledger.llm.arrays import RaggedArray

DEFAULT_VOCABULARY = "word_bpe_49k.json"
MAX_CACHE_BYTES = 48 * 1024 * 1024

_PUNCTUATION = ".,;:!?#$%&*"
_BYTE_CLASSES = bytes(
    1 if chr(byte) in string.ascii_letters else 3 * (chr(byte) in _PUNCTUATION)
    for byte in range(256)
)
_PROBE_TEXT = "One  two\nthree's\t4 5 . é \r\n\x0b\x0c " + " ".join(
    f"{letter}{punct}{punct}"
    for letter in string.ascii_letters
    for punct in _PUNCTUATION
)


def vocabulary_path(
    name: str = DEFAULT_VOCABULARY, directory: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``).

    The file must be available on every executor.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


class Encoder:
    """Produces the same token IDs as tokenizing whole texts, without adding special tokens.

    If the tokenizer drops whitespace and splits letters from punctuation, texts can be encoded word
    by word. Each distinct word in a batch is then encoded only once, with a size-limited cache
    shared across batches. Other tokenizers receive the texts unchanged.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        text_ids, *word_ids = self._ids(
            [_PROBE_TEXT, *_words(pa.array([_PROBE_TEXT]))[0].as_py()]
        )
        self._wordwise = text_ids == b"".join(word_ids)

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        """Return the ``uint32`` token IDs of each text."""
        if not self._wordwise:
            return RaggedArray.from_bytes(
                pa.array(self._ids(texts.to_pylist()), pa.binary()), np.uint32
            )
        words = _words(texts)
        dict_array = words.values.dictionary_encode()
        ids = RaggedArray.from_bytes(
            self._word_ids(dict_array.dictionary).take(dict_array.indices), np.uint32
        )
        return RaggedArray(ids.values, ids.offsets[words.offsets.to_numpy()])

    def _word_ids(self, words: pa.StringArray) -> pa.BinaryArray:
        lookup = self._known.filter(pc.is_in(self._known["word"], words))
        uncached = words.filter(
            pc.invert(pc.is_in(words, lookup["word"].combine_chunks()))
        )
        encoded = pa.table(
            {
                "word": uncached,
                "ids": pa.array(self._ids(uncached.to_pylist()), pa.binary()),
            }
        )
        if len(uncached) and self._known.nbytes + encoded.nbytes <= MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, encoded])
        lookup = pa.concat_tables([lookup, encoded])
        indices = pc.index_in(words, lookup["word"].combine_chunks())
        return lookup["ids"].combine_chunks().take(indices)

    def _ids(self, texts: list[str], batch_size: int = 512) -> list[bytes]:
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), batch_size)
            for encoding in encode(texts[start : start + batch_size])
        ]


def _words(texts: pa.StringArray) -> pa.ListArray:
    """Split texts on ASCII whitespace and between an ASCII letter and following punctuation."""
    raw = RaggedArray.from_bytes(texts)
    classes = np.frombuffer(raw.values.tobytes().translate(_BYTE_CLASSES), np.uint8)
    split_points = np.flatnonzero(np.diff(classes) == 2) + 1
    offsets = raw.offsets + np.searchsorted(split_points, raw.offsets)
    spaced = RaggedArray(np.insert(raw.values, split_points, ord(" ")), offsets)
    return pc.ascii_split_whitespace(spaced.to_bytes().view(pa.string()))


@functools.lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the encoder for ``path``, cached per process for reuse across tasks."""
    return Encoder(path)
