"""Homoglyph folding, which normalises obfuscated spellings of a word to one canonical form (its skeleton)."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc

# Maps each Latin letter to the digits, symbols and Cyrillic or Greek letters substituted for it. A "1" or a
# capital "I" can also replace an "l", so "l" and "i" share one skeleton.
HOMOGLYPHS = {
    "a": "4@аАαΑ",
    "b": "8вВьβΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "3еЕεΕ",
    "g": "69ɡ",
    "h": "нНһΗ",
    "i": "1!lıіІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "μυ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "2Ζ",
}

_HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}

# Treat trailing symbols as punctuation and standalone digits as numbers, rather than as homoglyphs.
_TRAILING_SYMBOLS_PATTERN = r"[@$!]+([^\pL\pN@$!]|$)"
_NUMBERS_PATTERN = r"(^|\s)[0-9]+([[:punct:]\s]+[0-9]+)*[[:punct:]]*(\s|$)"


class _SkeletonTable(dict):
    """A translation table that computes and caches each character's skeleton on first lookup."""

    def __missing__(self, code_point: int) -> str:
        normalised = unicodedata.normalize(
            "NFKC", _HOMOGLYPH_TO_LETTER.get(chr(code_point), chr(code_point))
        )
        visible = (
            char
            for char in normalised
            if unicodedata.category(char) not in ("Mn", "Me", "Mc", "Cf")
        )
        casefolded = "".join(
            _HOMOGLYPH_TO_LETTER.get(char, char) for char in visible
        ).casefold()
        self[code_point] = "".join(
            _HOMOGLYPH_TO_LETTER.get(char, char if char.isalnum() else " ")
            for char in casefolded
        )
        return self[code_point]


_SKELETON_TABLE = _SkeletonTable()


def fold_texts(texts: pa.Array) -> list[str]:
    """Normalise each text to space-separated word skeletons. Nulls become empty strings.

    Skeletons are insensitive to case, width, invisible characters, uncomposed combining marks and `HOMOGLYPHS`.
    Accented letters are preserved, because they distinguish harmless words from offensive ones in many languages.
    """
    cleaned = pc.replace_substring_regex(
        texts.fill_null(""), _TRAILING_SYMBOLS_PATTERN, r" \1"
    )
    cleaned = pc.replace_substring_regex(cleaned, _NUMBERS_PATTERN, " ")
    return [
        " ".join(unicodedata.normalize("NFC", text).translate(_SKELETON_TABLE).split())
        for text in cleaned.to_pylist()
    ]
