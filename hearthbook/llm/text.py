"""Vectorized word splitting, character normalization and hashing for chunks of UTF-8 text."""

import unicodedata
from functools import cache

import numpy as np
import xxhash

from hearthbook.llm.arrays import (
    Ragged,
    Runs,
    lengths_to_bounds,
    find_runs,
    iter_overlapping_slices,
)

SPACE = ord(" ")

# All letters and digits are in the first four Unicode planes, so their code points fit in 18 bits.
CHARACTER_BITS = 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Longer spans are rare, and faster to hash individually than in vectorized 8-byte blocks.
_MAX_VECTORIZED_HASH_BYTES = 96


def find_word_runs(texts: Ragged) -> Runs:
    """Return the byte ranges of the words in each text, splitting on ASCII whitespace."""
    data = texts.values
    return find_runs((data != SPACE) & ((data < 0x09) | (data > 0x0D)), texts.bounds)


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return Ragged(texts.values + is_upper.view(np.uint8) * np.uint8(32), texts.bounds)


def decode_code_points(texts: Ragged) -> Ragged:
    """Decode each text into code points. Invalid UTF-8 bytes become replacement characters."""
    decoded = [str(texts[row].data, "utf-8", "replace") for row in range(len(texts))]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return Ragged(code_points, lengths_to_bounds([len(text) for text in decoded]))


def fold_characters(code_points: np.ndarray, kinds: str) -> np.ndarray:
    """Lowercase the code points, replacing any whose category is not in ``kinds`` with a space.

    ``kinds`` lists Unicode major categories: L for letters, M for marks and N for numbers.
    """
    result = np.empty(len(code_points), np.uint32)
    for chunk_slice in iter_overlapping_slices(len(code_points)):
        _build_folding_table(kinds).take(
            code_points[chunk_slice], mode="clip", out=result[chunk_slice]
        )
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]`` that depends only on those bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_blocks = uint64_view[starts] & _LOW_BYTES.take(lengths, mode="clip")
    hashes = mix64(first_blocks + lengths.astype(np.uint64) * GOLDEN_RATIO)
    pending = np.flatnonzero((lengths > 8) & (lengths <= _MAX_VECTORIZED_HASH_BYTES))
    for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        blocks = uint64_view[starts[pending] + offset] & _LOW_BYTES.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[remaining_bytes > 8]
    for span in np.flatnonzero(lengths > _MAX_VECTORIZED_HASH_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(padded[starts[span] : ends[span]])
    return hashes


def hash_words(texts: Ragged) -> Ragged:
    """Return the word hashes of each text."""
    words = find_word_runs(texts)
    return Ragged(hash_spans(texts.values, words.starts, words.ends), words.bounds)


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive values.

    Uses prefix doubling. If the values are themselves hashes, collisions occur only by chance.
    """
    hashes = values.astype(np.uint64)
    prefix_length = 1
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        combined = hashes[:-step] * _MULTIPLIERS[0]
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        prefix_length = prefix_length + step
    hashes *= GOLDEN_RATIO
    return hashes


@cache
def _build_folding_table(kinds: str) -> np.ndarray:
    characters = map(chr, range(2**CHARACTER_BITS))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in kinds else SPACE
            for c in characters
        ],
        np.uint32,
    )
