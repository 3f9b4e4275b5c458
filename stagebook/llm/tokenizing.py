"""Applying a tokenizer of the ``tokenizers`` library to the texts of one task."""

from __future__ import annotations

import os
import string
from array import array

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stagebook.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

_MEMO_BYTES = 128 << 20
_MEMO_ENTRY_BYTES = 150
_SPACING_PROBE = "One two  three,\tfour's\n\nfive 67 \u0301é. "
# Latin, Greek and Cyrillic letters, of which no two combine under Unicode normalisation.
_LETTERS = [
    letter
    for letter in map(chr, (*range(0x250), *range(0x386, 0x500)))
    if letter.isalpha()
]


def load_tokenizer(definition: str, specials_as_text: bool = False) -> Tokenizer:
    """The tokenizer of a JSON definition, set to take whole texts on one thread."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = specials_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ignores_spacing(tokenizer: Tokenizer) -> bool:
    """Whether a trial text gets the same ids as its words do one by one."""
    return _encode_texts(tokenizer, _SPACING_PROBE) == _encode_texts(
        tokenizer, *_SPACING_PROBE.split()
    )


def encode_whole(tokenizer: Tokenizer, texts: pa.Array, typecode: str) -> pa.Array:
    """Each text's ids, packed as numbers of an ``array`` type."""
    return pa.array(
        [
            array(typecode, _encode_texts(tokenizer, text)).tobytes()
            for text in texts.to_pylist()
        ],
        pa.binary(),
    )


class WordTokenCache(dict[str, bytes]):
    """The packed ids of words, for a tokenizer that ``ignores_spacing``, kept up to a fixed amount of memory.

    Most of a tokenizer's time goes into normalising and splitting. So it is asked once how it spells each
    letter and at which punctuation it splits, and a word of only such letters goes straight to its model.
    """

    def __init__(self, tokenizer: Tokenizer, typecode: str):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._typecode = typecode
        self._bytes = 0
        self._spelling = _spelling(tokenizer)
        self._letters = frozenset(map(chr, self._spelling))
        self._marks = "".join(
            mark
            for mark in string.punctuation
            if _encode_texts(tokenizer, f"a{mark}")
            == _encode_texts(tokenizer, "a", mark)
        )
        added = tokenizer.get_added_tokens_decoder().values()
        if any(
            self._letters.issuperset(token.content.rstrip(self._marks))
            for token in added
        ):
            self._letters = frozenset()

    def encode(self, texts: pa.Array) -> pa.Array:
        """The same as ``encode_whole``, looking up each distinct word once."""
        if self._bytes > _MEMO_BYTES:
            self.clear()
            self._bytes = 0
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        known = list(
            map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))
        )
        data, bounds = flatten_bytes(
            pa.array(known, pa.large_binary()).take(words.indices)
        )
        return to_binary_array(
            data, bounds[lengths_to_offsets(split.value_lengths().to_numpy())]
        )

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(self._marks)
        if not stem or not self._letters.issuperset(stem):
            packed = array(
                self._typecode, _encode_texts(self._tokenizer, word)
            ).tobytes()
        elif stem != word:
            packed = self[stem] + self[word[len(stem) :]]
        else:
            tokens = self._model.tokenize(word.translate(self._spelling))
            packed = array(self._typecode, [token.id for token in tokens]).tobytes()
        self[word] = packed
        self._bytes += _MEMO_ENTRY_BYTES + len(word) + len(packed)
        return packed


def _encode_texts(tokenizer: Tokenizer, *texts: str) -> list[int]:
    return [
        token
        for text in texts
        for token in tokenizer.encode(text, add_special_tokens=False).ids
    ]


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """What reaches the model of each letter, for those that are the same at a word's start, middle and end."""

    def pieces(word: str) -> list[str]:
        word = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)]

    alone = {letter: "".join(pieces(letter)) for letter in _LETTERS}
    return {
        ord(letter): spelled
        for letter, spelled in alone.items()
        if pieces("a".join(3 * letter)) == ["a".join(3 * [spelled])]
    }
