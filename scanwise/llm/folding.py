"""Normalize obfuscated spellings to a canonical form, so that a lexicon needs only one entry per word."""

import re
import unicodedata
from functools import cache

# Maps each Latin letter to its Cyrillic, Greek and phonetic homoglyphs.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβь",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еεё",
    "g": "ɡ",
    "h": "нһΗ",
    "i": "іιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "пηΝ",
    "o": "оοσ",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "Ζ",
}

# Leetspeak digit and symbol substitutions. Since 1 can mean i or l, both letters are normalized to i.
DIGIT_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEETSPEAK_TABLE = str.maketrans(DIGIT_SUBSTITUTIONS | SYMBOL_SUBSTITUTIONS)
_SPECIAL_UNICODE_CHARS = re.compile(r"[^\x00-\x7fà-öø-ÿß]+")
_LEETSPEAK_CHARS = re.compile(r"[0-9@$!]+")
_ASCII_FOLD = bytes(
    (
        ord("i")
        if chr(byte) == "l"
        else byte if byte > 0x7F or chr(byte).isalnum() else ord(" ")
    )
    for byte in range(256)
)


def fold_text(text: str) -> str:
    """Return the text as normalized lowercase words separated by single spaces.

    Compatibility forms and homoglyphs are mapped to Latin letters, and invisible characters are removed.
    Digits and symbols are converted only when adjacent to a letter, so standalone numbers are preserved.
    Accents are kept because they distinguish words.
    """
    if not text.isascii():
        text = _SPECIAL_UNICODE_CHARS.sub(
            _fold_special_unicode, unicodedata.normalize("NFKC", text)
        )
    text = _LEETSPEAK_CHARS.sub(_fold_leetspeak, text)
    return b" ".join(text.encode().lower().translate(_ASCII_FOLD).split()).decode()


def _fold_special_unicode(match: re.Match) -> str:
    return "".join(map(_fold_character, match[0]))


@cache
def _fold_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return ""
    if category[0] not in "LMN":
        return " "
    lowered = character.lower()[0]
    return _HOMOGLYPH_TO_LATIN.get(character) or _HOMOGLYPH_TO_LATIN.get(
        lowered, lowered
    )


def _fold_leetspeak(match: re.Match) -> str:
    matched, (start, end), text = match[0], match.span(), match.string
    after_letter = text[max(start - 1, 0) : start].isalpha()
    before_letter = text[end : end + 1].isalpha()
    if not (after_letter or before_letter):
        return matched
    # Treat ! and @ at a word boundary, and long runs of symbols, as punctuation.
    trimmed = matched if after_letter else matched.lstrip("!@")
    trimmed = trimmed if before_letter else trimmed.rstrip("!@")
    if len(trimmed) > 2 and not trimmed.strip("".join(SYMBOL_SUBSTITUTIONS)):
        return " "
    return trimmed.translate(_LEETSPEAK_TABLE)
