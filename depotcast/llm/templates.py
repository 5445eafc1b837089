"""Convert text to templates with typed placeholders for numbers, units and names."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from depotcast.llm.words import (
    WordSpans,
    hash_words,
    splitmix64_mix,
    unpack_with_separators,
    unpack_binary_array,
    words_to_binary_array,
    word_spans_from_mask,
)

# Token kinds. A template replaces all non-literal kinds up to and including its depth.
LITERAL, NUMBER, UNIT, NAME = range(4)

# Numbers that are commonly written out.
_NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. Recognised only after a number.
_UNIT_SYMBOLS = """
mm cm m km ft yd mi mg g kg oz lb lbs ml l s sec min h hr hrs mph kph kb mb gb usd eur gbp
foot feet inch inches penny pennies pence percent yen yuan
""".split()
_UNIT_NOUNS = """
millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart
gallon second minute hour day week month year cent dollar euro rupee degree watt volt joule calorie
""".split()
_UNITS = [*_UNIT_SYMBOLS, *_UNIT_NOUNS, *(f"{noun}s" for noun in _UNIT_NOUNS)]

# Words that are capitalised because they start a sentence.
_SENTENCE_OPENERS = """
a an the this that these those there each every all some i you he she it we they his her their our
what which who when where why how if and but or so then after before in on at by for from of to
with is are was were do does did can find calculate compute solve let given suppose
""".split()

_IS_TOKEN_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
_IS_SIGN = np.array([chr(code) in "+-*/^%=<>" for code in range(256)])

# Scripts written without spaces (Thai, Chinese, Japanese) are tokenized per character.
_UNSPACED_SCRIPT_RANGES = [(0x0E00, 0x0E7F), (0x2E80, 0x9FFF)]
_FULL_WIDTH_PUNCTUATION = [
    (0xFF01, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
]


class Tokens(NamedTuple):
    """Hashes of the lower-cased tokens, their kinds, and each text's token offset.

    `signs` hashes the arithmetic operators between a token and the previous one, or is 0 if none.
    """

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray
    signs: np.ndarray

    def slots(self, depth: int) -> np.ndarray:
        """Return a mask of the tokens replaced by placeholders at the given template depth."""
        return (self.kinds != LITERAL) & (self.kinds <= depth)


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into alphanumeric tokens and classify each token.

    Tokens starting with a digit are numbers, and other capitalised words are names. In scripts
    written without spaces, each character is a separate token.
    """
    words = _split_tokens(texts)
    encoded = words_to_binary_array(words).dictionary_encode()
    vocab = encoded.dictionary.cast(pa.string())
    token_ids = encoded.indices.to_numpy()
    lowercase_vocab = pc.utf8_lower(vocab)
    data, offsets = unpack_binary_array(lowercase_vocab)

    def is_in(word_list: list[str]) -> np.ndarray:
        return pc.is_in(lowercase_vocab, pa.array(word_list)).to_numpy(
            zero_copy_only=False
        )

    is_title = pc.utf8_is_title(vocab).to_numpy(zero_copy_only=False)
    is_number = _is_digit(data[offsets[:-1]]) | is_in(_NUMBER_WORDS)
    vocab_kinds = np.select(
        [is_number, is_title & ~is_in(_SENTENCE_OPENERS)], [NUMBER, NAME], LITERAL
    )
    kinds = vocab_kinds.astype(np.uint8)[token_ids]
    after_number = np.setdiff1d(np.flatnonzero(kinds == NUMBER) + 1, words.bounds)
    kinds[after_number[is_in(_UNITS)[token_ids[after_number]]]] = UNIT
    vocab_hashes = hash_words(WordSpans(data, offsets[:-1], offsets[1:], offsets))
    return Tokens(vocab_hashes[token_ids], kinds, words.bounds, _hash_operators(words))


def _hash_operators(words: WordSpans) -> np.ndarray:
    positions = np.flatnonzero(_IS_SIGN[words.data])
    codes = words.data[positions].astype(np.uint64)
    operator_hashes = np.zeros(len(words.starts) + 1, np.uint64)
    np.add.at(
        operator_hashes, np.searchsorted(words.starts, positions), splitmix64_mix(codes)
    )
    return operator_hashes[:-1]


def _split_tokens(texts: pa.Array) -> WordSpans:
    data, offsets = unpack_with_separators(texts)
    in_token = _IS_TOKEN_BYTE[data]
    # Exclude UTF-8 encoded Latin-1 symbols, general punctuation, currency signs and CJK punctuation.
    for lead_byte, max_second_byte, length in (
        (0xC2, 0xBF, 2),
        (0xE2, 0x82, 3),
        (0xE3, 0x80, 3),
    ):
        starts = np.flatnonzero(data == lead_byte)
        in_token[
            starts[data[starts + 1] <= max_second_byte, None] + np.arange(length)
        ] = False
    separators = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    in_token[separators] = _is_digit(data[separators - 1]) & _is_digit(
        data[separators + 1]
    )
    in_token[_find_bytes_in_ranges(data, _FULL_WIDTH_PUNCTUATION)] = False
    char_tokens = _find_bytes_in_ranges(data, _UNSPACED_SCRIPT_RANGES)
    char_tokens = char_tokens[in_token[char_tokens[:, 0]]]
    in_token[char_tokens] = False
    word_spans = word_spans_from_mask(data, offsets, in_token)
    starts = np.sort(np.append(word_spans.starts, char_tokens[:, 0]), kind="stable")
    ends = np.sort(np.append(word_spans.ends, char_tokens[:, -1] + 1), kind="stable")
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def _find_bytes_in_ranges(
    data: np.ndarray, ranges: list[tuple[int, int]]
) -> np.ndarray:
    """Return the byte positions of each three-byte character whose code point is in `ranges`."""
    positions = np.flatnonzero(data[:-2] >> 4 == 0xE)[:, None] + np.arange(3)
    code_points = (data[positions] & [0x0F, 0x3F, 0x3F]) @ [1 << 12, 1 << 6, 1]
    return positions[
        np.any(
            [(code_points >= low) & (code_points <= high) for low, high in ranges],
            axis=0,
        )
    ]


def _is_digit(codes: np.ndarray) -> np.ndarray:
    return (codes >= ord("0")) & (codes <= ord("9"))
