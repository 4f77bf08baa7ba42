"""Normalization and hashing of personal names for fuzzy matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import upper

# Cyrillic-to-Latin transliteration table. The hard and soft signs are dropped.
_CYRILLIC_TO_LATIN = {
    **dict(zip("АБВГДЕЁЗИЙКЛМНОПРСТУФХЫЭ", "ABVGDEEZIIKLMNOPRSTUFHYE")),
    **{
        "Ж": "ZH",
        "Ц": "TS",
        "Ч": "CH",
        "Ш": "SH",
        "Щ": "SHCH",
        "Ъ": "",
        "Ь": "",
        "Ю": "IU",
        "Я": "IA",
    },
}
# Maps accented uppercase Latin letters to their ASCII base letters.
_ACCENTED_TO_BASE = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.isupper() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}
# Romanization schemes use J, Y and I for the same sound.
_PHONETIC_EQUIVALENTS = ("JY", "II")

_NAME_NOISE_PATTERN = r"\([^)]*\)|\b[DLO]'|\p{M}"


def tokenize_name(name: Column | str) -> Column:
    """Split a name into sorted, unaccented uppercase Latin words, dropping parenthesized text and particles like d'."""
    char_map = {**_CYRILLIC_TO_LATIN, **_ACCENTED_TO_BASE}
    single_char_map = {
        letter: replacement
        for letter, replacement in char_map.items()
        if len(replacement) == 1
    }
    uppercased = upper(name)
    transliterated = F.translate(
        uppercased, "".join(single_char_map), "".join(single_char_map.values())
    )
    for letter in sorted(char_map.keys() - single_char_map.keys()):
        transliterated = F.replace(
            transliterated, F.lit(letter), F.lit(char_map[letter])
        )
    is_ascii = F.length(name) == F.octet_length(name)
    cleaned = F.regexp_replace(
        F.when(is_ascii, uppercased).otherwise(transliterated), _NAME_NOISE_PATTERN, ""
    )
    normalized = F.translate(cleaned, *_PHONETIC_EQUIVALENTS)
    return F.sort_array(F.regexp_extract_all(normalized, F.lit(r"\p{L}+"), 0))


def hash_typo_variants(words: Column, min_word_length: int = 4) -> Column:
    """Hash a name and each of its single-character deletion variants, ignoring the order of ``words``.

    Two names share a hash if they differ by one edit: an insertion, deletion, substitution or adjacent transposition.
    Words shorter than ``min_word_length`` are left intact, since one edit to a short word makes it a different name.
    """

    def hash_word(word: Column) -> Column:
        # A name's hash is the sum of its word hashes. Shift right so that the sum does not overflow.
        return F.shiftright(F.xxhash64(word), 16)

    def hash_deletions(name_hash: Column, word: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(word))
        other_words_hash = name_hash - hash_word(word)
        hashes = F.transform(
            positions,
            lambda pos: other_words_hash
            + hash_word(F.overlay(word, F.lit(""), pos, 1)),
        )
        return F.when(F.length(word) >= min_word_length, hashes).otherwise(
            F.array(name_hash)
        )

    def hash_all_variants(name_hash: Column) -> Column:
        return F.array_union(
            F.array(name_hash),
            F.flatten(F.transform(words, lambda w: hash_deletions(name_hash, w))),
        )

    return F.aggregate(
        words,
        F.lit(0).cast("bigint"),
        lambda acc, w: acc + hash_word(w),
        hash_all_variants,
    )
