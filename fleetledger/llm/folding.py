"""Normalize obfuscated text: fold case, replace homoglyphs, decode leetspeak and strip invisible characters."""

import unicodedata

import numpy as np
import pyarrow as pa

from fleetledger.llm.batches import sizes_to_offsets, mark_run_starts
from fleetledger.llm.characters import N_CODE_POINTS, build_letter_and_number_masks

# Cyrillic, Greek and phonetic homoglyphs of Latin letters. Accents are preserved because they distinguish words.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒ",
    "c": "сСϲϹ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙıİ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they represent.
SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SIGNS = {"@": "a", "$": "s", "!": "i"}
# The soft hyphen and the zero-width characters.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

_SPACE = ord(" ")
_CASED_PLANES_END = 0x20000


class TextNormalizer:
    """Normalizes text to lowercase words separated by single spaces, with a leading and a trailing space.

    Digits are decoded as letters only when adjacent to a letter, and symbols only when followed by one, so
    standalone numbers and trailing exclamation marks are not mistaken for leetspeak.
    """

    def __init__(self) -> None:
        is_letter, _ = build_letter_and_number_masks()
        table = np.where(is_letter, np.arange(N_CODE_POINTS), _SPACE).astype(np.uint32)[
            :_CASED_PLANES_END
        ]
        for code_point in range(_CASED_PLANES_END):
            folded = unicodedata.normalize("NFKC", chr(code_point)).lower()
            if len(folded) == 1 and (
                folded.isalnum()
                or folded in SIGNS
                or unicodedata.category(folded)[0] == "M"
            ):
                table[code_point] = ord(folded)
        for latin, homoglyphs in HOMOGLYPHS.items():
            table[[ord(character) for character in homoglyphs]] = ord(latin)
        table[[ord(character) for character in INVISIBLE]] = 0
        self._table = table

    def __call__(self, texts: pa.Array) -> list[str]:
        """Normalize the texts. Nulls are treated as empty, and invalid UTF-8 bytes act as word separators."""
        padded = [
            f" {data.decode(errors='replace')} "
            for data in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ]
        original = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        code_points = np.where(
            original < _CASED_PLANES_END,
            self._table.take(original, mode="clip"),
            original,
        )
        # No character normalizes to a line feed, so it can replace each text's leading space as a delimiter.
        code_points[sizes_to_offsets([len(text) for text in padded])[:-1]] = ord("\n")
        code_points = code_points[code_points != 0]
        _decode_leetspeak(code_points)
        code_points = code_points[
            (code_points != _SPACE) | (np.roll(code_points, 1) > _SPACE)
        ]
        return [
            f" {text}"
            for text in code_points.tobytes().decode("utf-32-le").split("\n")[1:]
        ]


def _decode_leetspeak(code_points: np.ndarray) -> None:
    """Replace leetspeak digits and symbols with letters, and the remaining symbols with spaces, in place."""
    indices = np.flatnonzero((code_points > _SPACE) & (code_points < ord("a")))
    is_run_start = mark_run_starts(indices - np.arange(len(indices)))
    run_ids = np.cumsum(is_run_start) - 1
    after_letter = (code_points[indices[is_run_start] - 1] >= ord("a"))[run_ids]
    before_letter = (code_points[indices[np.roll(is_run_start, -1)] + 1] >= ord("a"))[
        run_ids
    ]
    original = code_points[indices]
    for digit, letter in SUBSTITUTES.items():
        code_points[
            indices[(original == ord(digit)) & (after_letter | before_letter)]
        ] = ord(letter)
    for symbol, letter in SIGNS.items():
        is_symbol = original == ord(symbol)
        code_points[indices[is_symbol]] = np.where(
            before_letter[is_symbol], ord(letter), _SPACE
        )
