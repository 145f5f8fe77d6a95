"""Block codec for token ids using a static range asymmetric numeral system (rANS; Duda, 2013).

Token ``n`` of a block belongs to lane ``n % lanes``. Each lane has its own coder state; the lanes
advance in lockstep and share one interleaved stream of 32-bit words (Giesen, 2014). The block
layout is little-endian:

* header: the magic bytes ``rANS``, token count, lane count and steps per checkpoint;
* per checkpoint: its stream offset, the CRC-32 of the ids up to the next one, and all lane states;
* the word stream.

Decoding requires only the frequency table and can start at any checkpoint.
"""

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from hearthbook.llm.arrays import lengths_to_bounds

MAX_LANES = 2048
STEPS_PER_CHECKPOINT = 256

_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sQII")

# Renormalization keeps each state in [2**31, 2**63) by writing or reading one 32-bit word at a time.
_STATE_BITS = 63
_WORD_BITS = 32
_LOWEST_STATE = 2 ** (_STATE_BITS - _WORD_BITS)


class CorruptBlockError(ValueError):
    """Raised when a block cannot be decoded to its original token ids."""


@dataclass(frozen=True)
class FrequencyTable:
    """Quantized token frequencies that sum to ``2**precision`` slots; zero for unseen ids."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Normalize counts to a power-of-two total of at least 16 times the vocabulary size."""
        n_slots = 2 ** (len(counts).bit_length() + 4)
        is_present = counts > 0
        scaled_counts = counts / max(counts.sum(), 1) * (n_slots - is_present.sum())
        frequencies = scaled_counts.astype(np.int64) + is_present
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def precision(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def first_slots(self) -> np.ndarray:
        return lengths_to_bounds(self.frequencies)

    @cached_property
    def slot_owners(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype="<u4"), self.frequencies
        )


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode ``ids`` as a block. Every id must have a nonzero frequency in ``table``."""
    if not table.frequencies[ids].all():
        raise ValueError("a token id is missing from the frequency table")
    lanes = int(np.clip(len(ids) // (2 * STEPS_PER_CHECKPOINT) + 1, 1, MAX_LANES))
    interval = lanes * STEPS_PER_CHECKPOINT
    checkpoints = np.zeros(-(-len(ids) // interval), _checkpoint_dtype(lanes))
    states = np.full(lanes, _LOWEST_STATE, np.int64)
    emitted = []
    for offset in reversed(range(0, len(ids), lanes)):
        symbols = ids[offset : offset + lanes].astype(np.intp)
        state = states[: len(symbols)]
        frequency = table.frequencies[symbols]
        renorm_lanes = np.flatnonzero(
            state >> (_STATE_BITS - table.precision) >= frequency
        )
        emitted.append(state[renorm_lanes].astype("<u4"))
        state[renorm_lanes] >>= _WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << table.precision) + remainder + table.first_slots[symbols]
        )
        if offset % interval == 0:
            checkpoints[offset // interval] = (
                0,
                _checksum(ids[offset : offset + interval]),
                states,
            )
    emitted.reverse()
    checkpoints["word"] = lengths_to_bounds([len(words) for words in emitted])[
        :-1:STEPS_PER_CHECKPOINT
    ]
    header = _HEADER.pack(_MAGIC, len(ids), lanes, STEPS_PER_CHECKPOINT)
    return b"".join([header, checkpoints.tobytes(), *emitted])


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the ids in ``[start, stop)``, reading only the checkpoint intervals that cover them."""
    try:
        magic, n_tokens, lanes, steps = _HEADER.unpack_from(block)
        if magic != _MAGIC:
            raise ValueError("it does not begin like a block")
        interval = lanes * steps
        checkpoints = np.frombuffer(
            block, _checkpoint_dtype(lanes), -(-n_tokens // interval), _HEADER.size
        )
        stream = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
        stop = n_tokens if stop is None else min(stop, n_tokens)
        aligned_start = start - start % interval
        decoded = [
            _decode_from_checkpoint(
                checkpoints[offset // interval],
                stream,
                min(interval, n_tokens - offset),
                table,
            )
            for offset in range(aligned_start, stop, interval)
        ]
    except (ArithmeticError, ValueError, struct.error) as error:
        raise CorruptBlockError(f"a block of tokens is damaged: {error}") from error
    return np.concatenate([np.empty(0, "<u4"), *decoded])[
        start - aligned_start : stop - aligned_start
    ]


def _decode_from_checkpoint(
    checkpoint: np.void, stream: np.ndarray, n_tokens: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].astype(np.int64)
    stream_pos = int(checkpoint["word"])
    ids = np.empty(n_tokens, "<u4")
    for offset in range(0, n_tokens, len(states)):
        state = states[: n_tokens - offset]
        slot = state & (2**table.precision - 1)
        symbols = table.slot_owners[slot].astype(np.intp)
        ids[offset : offset + len(symbols)] = symbols
        state >>= table.precision
        state *= table.frequencies[symbols]
        state += slot - table.first_slots[symbols]
        renorm_lanes = np.flatnonzero(state < _LOWEST_STATE)
        state[renorm_lanes] = (state[renorm_lanes] << _WORD_BITS) | stream[
            stream_pos : stream_pos + len(renorm_lanes)
        ]
        stream_pos += len(renorm_lanes)
    if _checksum(ids) != checkpoint["checksum"]:
        raise ValueError("its checksum does not match")
    return ids


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("checksum", "<u4"), ("states", "<i8", (lanes,))])


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
