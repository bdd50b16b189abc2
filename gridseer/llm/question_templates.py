"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridseer.llm.arrays import KeyIndex, list_sums, mix64, lengths_to_offsets, ranges
from gridseer.llm.stop_words import STOP_WORDS
from gridseer.llm.words import SPACE_BYTE, Words, split_alphanumeric

WORD, NUMBER, UNIT, NAME = range(4)

# Spelled-out numbers, and units of measure, currency and time. Spelled-out units also match with a plural "s".
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
_SPELLED_UNITS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milliliter millilitre liter litre cup pint quart gallon milligram gram kilogram ounce pound ton tonne second minute
    hour day week month year cent dollar euro rupee degree volt watt joule calorie""".split()
_OTHER_UNITS = """inch inches foot feet percent yen mm cm m km ft yd mi ml l mg g kg oz lb lbs sec min h hr mph
    kph""".split()


def _index(words: list[str]) -> KeyIndex:
    return KeyIndex(np.unique(split_alphanumeric(pa.array(words)).hashes()))


_KNOWN_KINDS = {
    WORD: _index(sorted(STOP_WORDS)),
    NUMBER: _index(_NUMBER_WORDS),
    UNIT: _index(
        [*_SPELLED_UNITS, *(f"{unit}s" for unit in _SPELLED_UNITS), *_OTHER_UNITS]
    ),
}


@dataclass(frozen=True)
class Tokens:
    """A tokenised batch of texts. Token ``i`` spans the words from ``word_offsets[i]`` to ``word_offsets[i + 1]``.

    ``values`` holds hashes of the lowercased token text. ``symbols`` holds the same hashes for regular words, but
    encodes only the token type for placeholders.
    """

    kinds: np.ndarray
    values: np.ndarray
    symbols: np.ndarray
    word_offsets: np.ndarray
    offsets: np.ndarray
    is_literal: bool = False


def tokenise_literal_and_template(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the literal and template tokenisations of the texts.

    A name is a capitalised word that is not a stop word, number or unit. Adjacent parts of a name or number, as in
    ``Mary Ann`` or ``1,250.5``, are merged into one placeholder. The literal tokenisation is case-insensitive, so it
    still matches duplicates with different capitalisation.
    """
    words = split_alphanumeric(texts)
    hashes = words.hashes()
    literal_kinds = np.zeros(len(hashes), np.uint8)
    literal = Tokens(
        literal_kinds,
        hashes,
        hashes,
        np.arange(len(hashes) + 1),
        words.offsets,
        is_literal=True,
    )

    kinds = _classify_words(words, hashes)
    is_token_start = ~_continues_slot(words, kinds)
    token_starts = np.flatnonzero(is_token_start)
    word_offsets = np.append(token_starts, len(hashes))
    values = hashes[token_starts]
    kinds = kinds[token_starts]
    multiword_indices = np.flatnonzero(np.diff(word_offsets) > 1)
    n_parts = word_offsets[multiword_indices + 1] - token_starts[multiword_indices]
    part_hashes = mix64(
        hashes[ranges(token_starts[multiword_indices], n_parts)]
        + ranges(0, n_parts).view(np.uint64)
    )
    values[multiword_indices] = list_sums(
        part_hashes, lengths_to_offsets(n_parts), np.uint64
    )
    symbols = np.where(
        kinds == WORD, values, mix64(np.arange(4, dtype=np.uint64))[kinds]
    )
    return literal, Tokens(
        kinds,
        values,
        symbols,
        word_offsets,
        np.searchsorted(token_starts, words.offsets),
    )


def _classify_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    first_bytes = words.original[words.starts]
    is_capitalised = first_bytes != words.folded[words.starts]
    multibyte = np.flatnonzero(first_bytes >= 0xC2)
    is_capitalised[multibyte] |= (
        words.original[words.starts[multibyte] + 1]
        != words.folded[words.starts[multibyte] + 1]
    )
    kinds = is_capitalised * np.uint8(NAME)
    kinds[(first_bytes >= ord("0")) & (first_bytes <= ord("9"))] = NUMBER
    capitalised_indices = np.flatnonzero(is_capitalised)
    kinds[
        capitalised_indices[_KNOWN_KINDS[WORD].find(hashes[capitalised_indices])[0]]
    ] = WORD
    for kind in (NUMBER, UNIT):
        kinds[_KNOWN_KINDS[kind].find(hashes)[0]] = kind
    return kinds


def _continues_slot(words: Words, kinds: np.ndarray) -> np.ndarray:
    same_kind_indices = (
        np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != WORD)) + 1
    )
    is_adjacent = (
        words.starts[same_kind_indices] - words.ends[same_kind_indices - 1] == 1
    )
    has_valid_separator = np.isin(
        words.original[words.starts[same_kind_indices] - 1], [SPACE_BYTE, *b"-.,/:"]
    )
    is_continuation = np.zeros(len(kinds) + 1, bool)
    is_continuation[same_kind_indices[is_adjacent & has_valid_separator]] = True
    is_continuation[words.offsets] = False
    return is_continuation[:-1]
