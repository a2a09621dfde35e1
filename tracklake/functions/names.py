"""Normalization and blocking keys for fuzzy matching of artist names and song titles."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.functions.columns import bind

# Words that are often added or omitted across variants of the same act's name.
_STOP_WORDS = ["the", "and", "band", "official"]
# Below this range, a one-letter edit likely means a different name. Above it, the name is unlikely to be hand-typed.
_TYPO_LENGTH_RANGE = (6, 100)

_ASCII_FOLDING_MAP = {
    letter: match[1].lower()
    for letter in map(chr, range(0xC0, 0x2000))
    if (
        match := re.match(r"LATIN SMALL LETTER (\w) WITH", unicodedata.name(letter, ""))
    )
}


def name_blocking_keys(name: Column) -> Column:
    """Return blocking keys shared by names that differ only in case, accents, punctuation, stop words and one of:
    word order, a word abbreviated to its initial, or a single letter. A symbol-only name is used as its own key.
    """

    def build_keys(tokens: Column) -> Column:
        def abbreviate_token(_: Column, index: Column) -> Column:
            return _join_sorted_words(
                F.transform(
                    tokens,
                    lambda token, i: F.when(i == index, _initial(token)).otherwise(
                        token
                    ),
                )
            )

        joined = F.array_join(tokens, "")
        abbreviated_keys = F.when(
            F.size(tokens) > 1, F.transform(tokens, abbreviate_token)
        ).otherwise(F.array())
        return F.concat(
            F.array(joined, _join_sorted_words(tokens)),
            abbreviated_keys,
            bind(joined, _deletion_variants),
        )

    def remove_stop_words(tokens: Column) -> Column:
        filtered = F.filter(tokens, lambda token: ~token.isin(_STOP_WORDS))
        return (
            F.when(F.size(filtered) > 0, filtered)
            .when(F.size(tokens) > 0, tokens)
            .otherwise(F.array(F.trim(name)))
        )

    return F.array_remove(
        F.array_distinct(
            bind(bind(_normalize_and_tokenize(name), remove_stop_words), build_keys)
        ),
        "",
    )


def normalize_title(title: Column) -> Column:
    """Lowercase a title and strip accents, punctuation and suffixes such as ' - Remastered' or ' (Live)'."""
    return F.array_join(
        _normalize_and_tokenize(F.regexp_replace(title, r"(?s) (- |[(\[]).*", "")), " "
    )


def _normalize_and_tokenize(text: Column) -> Column:
    without_diacritics = F.regexp_replace(
        F.lower(text), r"\p{InCombiningDiacriticalMarks}", ""
    )
    normalized = F.translate(
        without_diacritics,
        "".join(_ASCII_FOLDING_MAP),
        "".join(_ASCII_FOLDING_MAP.values()),
    )
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _join_sorted_words(tokens: Column) -> Column:
    return F.array_join(F.sort_array(tokens), " ")


def _initial(token: Column) -> Column:
    return F.regexp_replace(token, r"^(\p{L}).*", "$1")


def _deletion_variants(name: Column) -> Column:
    def delete_letter(character: Column, index: Column) -> Column:
        return F.when(
            character.rlike(r"\p{L}"), F.overlay(name, F.lit(""), index + 1, 1)
        )

    variants = F.array_compact(F.transform(F.split(name, ""), delete_letter))
    return F.when(F.length(name).between(*_TYPO_LENGTH_RANGE), variants).otherwise(
        F.array()
    )
