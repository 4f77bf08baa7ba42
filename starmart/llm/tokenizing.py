"""Document tokenization from a ``tokenizers`` file, with a per-worker word cache.

Most words in a corpus are repeats, and tokenizing a word is much slower than a cache lookup. Texts are therefore split
at word boundaries, and only cache misses are tokenized. This gives the same ids as tokenizing the full text, provided
the tokenizer never merges across those boundaries. Other tokenizers fall back to full-text tokenization.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starmart.llm.arrays import to_binary_array, flatten_binary
from starmart.llm.texts import LazyTranslationTable, decode_texts

# Size limit for a worker's cache of words and token ids. The cache is cleared once it exceeds this.
MEMORY_BYTES = 80 << 20
# Punctuation that marks a word boundary when it follows a letter.
PUNCTUATION = b'!"#$%&()*+,-./:;?'
# Sentinel for characters that cannot be passed directly to the tokenizer model.
FALLBACK_MARKER = "\0"
# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Lookup table: whether a byte pair ends in a one- or two-byte UTF-8 letter, both before and after lowercasing.
ENDS_IN_LETTER = np.array(
    [
        bytes(pair).decode("utf-8", "replace").lower()[-1].isalpha()
        for pair in product(range(256), repeat=2)
    ]
).reshape(256, 256)
# Covers every kind of word boundary. If its per-word and full-text token ids differ, the word cache is disabled.
PROBE_TEXT = "Of the 1 000 it's a camelCase word.\nNext:\n\n  indented, (x) \n y\t z  é 語\n語 !\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(folder) / name)


class DocumentEncoder:
    """Encodes texts without special tokens. Special token strings in the input are treated as ordinary text."""

    def __init__(self, definition: str, eos_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_id
        self._model, self._spellings = self._tokenizer.model, LazyTranslationTable(
            self._spelling
        )
        self._letter = "".join(self._model_inputs("a"))
        self._space = "".join(self._model_inputs(" a")).removesuffix(self._letter)
        self._forget()
        probe = pa.array([PROBE_TEXT.encode()])
        all_special = all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._by_words = all_special and self._word_ids(probe).equals(
            _to_id_list_array([self._text_ids(PROBE_TEXT)])
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a binary column, appending the EOS id to each text. Return the flat token ids and text offsets."""
        id_lists = (
            self._word_ids(texts)
            if self._by_words
            else _to_id_list_array(map(self._text_ids, decode_texts(texts)))
        )
        offsets = id_lists.offsets.to_numpy()
        token_ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
        return token_ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _word_ids(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_binary(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        id_lists = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(np.searchsorted(boundaries, text_offsets)),
            id_lists.values,
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        # Probe with the cached words so that the hash table is built only from the batch's words.
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = _to_id_list_array(map(self._new_word_ids, decode_texts(new_words)))
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _new_word_ids(self, word: str) -> list[int]:
        """Tokenize a word. Words of plain letters bypass the normalizer and pre-tokenizer, which dominate the cost."""
        translated = word.removeprefix(" ").translate(self._spellings)
        if not translated or FALLBACK_MARKER in translated:
            return self._text_ids(word)
        return [
            token.id
            for token in self._model.tokenize(
                self._space + translated if word[0] == " " else translated
            )
        ]

    def _spelling(self, character: str) -> str:
        """Return a cased letter's model input if it is the same alone and within a word, else ``FALLBACK_MARKER``."""
        translated = "".join(self._model_inputs(character))
        expected = f"{self._space}{self._letter}{translated}{self._letter}"
        is_cased = unicodedata.category(character) in ("Ll", "Lu")
        return (
            translated
            if is_cased and self._model_inputs(f" a{character}a") == [expected]
            else FALLBACK_MARKER
        )

    def _model_inputs(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, eos_id: int
) -> Callable[[], DocumentEncoder]:
    """Broadcast the tokenizer and return a getter for the worker's encoder. Only the driver needs the tokenizer file.

    Workers retain a broadcast value for as long as their tasks use it, so the word cache is reused across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> DocumentEncoder:
        state = broadcast_state.value
        if "encoder" not in state:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["encoder"] = DocumentEncoder(state["definition"], eos_id)
        return state["encoder"]

    return get_encoder


def _to_id_list_array(rows: Iterable[list[int]]) -> pa.ListArray:
    token_ids, offsets = array("I"), [0]
    for row in rows:
        token_ids.fromlist(row)
        offsets.append(len(token_ids))
    return pa.ListArray.from_arrays(offsets, np.asarray(token_ids, np.uint32))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find boundaries at text edges, whitespace after visible text, the end of a single newline, and ``PUNCTUATION``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:] <= max(PUNCTUATION)) + 1
    byte = data[candidates]
    prev_byte = data[candidates - 1]
    prev2_byte = data[candidates - 2]
    follows_visible = (prev_byte > ord(" ")) & ~(
        (prev_byte >= 0x80) & np.isin(prev2_byte, UNICODE_SPACE_BYTES)
    )
    ends_word = np.isin(byte, list(PUNCTUATION)) & ENDS_IN_LETTER[prev2_byte, prev_byte]
    is_boundary[candidates] = (
        np.isin(byte, list(b" \n")) & follows_visible
    ) | ends_word
    line_starts = (
        candidates[(byte == ord("\n")) & follows_visible & (candidates + 1 < len(data))]
        + 1
    )
    is_boundary[
        line_starts[(data[line_starts] > ord(" ")) & (data[line_starts] < 0x80)]
    ] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
