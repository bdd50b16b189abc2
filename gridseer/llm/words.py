"""Vectorised word tokenisation over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridseer.llm.arrays import flatten_bytes, span_hashes

SPACE_BYTE = ord(" ")


def _fold_two_byte_char(character: str) -> bytes:
    lower = character.lower().encode()
    return (
        b"  "
        if not character.isalnum()
        else lower if len(lower) == 2 else character.encode()
    )


# Translation tables that lowercase letters and replace word separators with spaces, preserving byte offsets.
_BYTES = [bytes([value]) for value in range(256)]
_KEEP_PUNCTUATION = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
_DROP_PUNCTUATION = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)
_TWO_BYTE_FOLDS = np.array(
    [list(_fold_two_byte_char(chr(code))) for code in range(0x80, 0x800)], np.uint8
)


@dataclass(frozen=True)
class Words:
    """Word spans of a batch. Word ``i`` is ``folded[starts[i]:ends[i]]``; text ``t`` starts at word ``offsets[t]``."""

    original: np.ndarray
    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word."""
        return span_hashes(self.folded, self.starts, self.ends)

    def character_offsets(self, text_idx: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert buffer byte offsets within one text to character offsets from the start of that text."""
        start = self.text_starts[text_idx]
        n_continuations = self._continuations.searchsorted(
            byte_offsets
        ) - self._continuations.searchsorted(start)
        return byte_offsets - start - n_continuations

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.original & 0xC0 == 0x80)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lowercase A to Z. Null texts produce no words."""
    original, text_starts = _concat_with_spaces(texts)
    return _split(
        original,
        np.frombuffer(original.tobytes().translate(_KEEP_PUNCTUATION), np.uint8),
        text_starts,
    )


def split_alphanumeric(texts: pa.Array) -> Words:
    """Split on whitespace and punctuation, and lowercase Latin, Greek and Cyrillic. Null texts produce no words."""
    original, text_starts = _concat_with_spaces(texts)
    folded = np.frombuffer(bytearray(original).translate(_DROP_PUNCTUATION), np.uint8)
    lead_offsets = np.flatnonzero(original[:-2] >= 0xC2)
    lead_offsets = lead_offsets[original[lead_offsets + 1] >= 0x80]
    first_bytes = original[lead_offsets].astype(np.intp)
    second_bytes = original[lead_offsets + 1]

    is_two_byte = first_bytes < 0xE0
    code_points = (first_bytes[is_two_byte] & 0x1F) << 6 | second_bytes[
        is_two_byte
    ] & 0x3F
    folded[lead_offsets[is_two_byte, None] + np.arange(2)] = _TWO_BYTE_FOLDS[
        code_points - 0x80
    ]
    # U+2000 to U+203F and U+3000 to U+303F contain the typographic and ideographic spaces, dashes and quotes.
    is_separator = ((first_bytes == 0xE2) | (first_bytes == 0xE3)) & (
        second_bytes == 0x80
    )
    folded[lead_offsets[is_separator, None] + np.arange(3)] = SPACE_BYTE
    return _split(original, folded, text_starts)


def _concat_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )


def _split(original: np.ndarray, folded: np.ndarray, text_starts: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(folded != SPACE_BYTE, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        original,
        folded,
        text_starts,
        starts,
        ends,
        np.searchsorted(starts, text_starts),
    )
