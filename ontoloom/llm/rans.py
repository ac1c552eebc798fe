"""Entropy coding of integers with a static range asymmetric numeral system.

Many coder states run side by side over a block, one array operation per step,
and share one stream of 32-bit words. A block needs nothing but the frequency
table to be decoded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 4096
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass
class FrequencyTable:
    """Symbols that occur, their scaled frequencies (sum 2**bits) and the sums before each."""

    symbols: np.ndarray
    frequency: np.ndarray
    bits: int

    @property
    def before(self) -> np.ndarray:
        return np.cumsum(self.frequency) - self.frequency


def scaled_table(values: np.ndarray) -> FrequencyTable:
    """Scale the counts of all values, ids from a vocabulary, to a power of two, at least 1 each."""
    counts = np.bincount(values)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    bits = max(16, int(len(symbols)).bit_length() + 2)
    total = 1 << bits
    frequency = np.maximum(1, counts * (total - len(symbols)) // max(1, counts.sum()))
    if len(symbols):
        frequency[np.argmax(frequency)] += total - frequency.sum()  # what rounding left over
    return FrequencyTable(symbols.astype(np.uint32), frequency.astype(np.uint32), bits)


def encode(values: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode a block: the final states, then the words that the decoder will read in order."""
    lanes = min(LANES, max(1, len(values) // 64))
    place = np.zeros(int(table.symbols.max(initial=0)) + 1, np.int64)
    place[table.symbols] = np.arange(len(table.symbols))
    index = place[values]
    frequency, before = table.frequency.astype(np.uint64)[index], table.before.astype(np.uint64)[index]
    bits = np.uint64(table.bits)
    limit = frequency << (np.uint64(63) - bits)
    state, words = np.full(lanes, _LOW, np.uint64), []
    for begin in range((len(values) - 1) // lanes * lanes, -1, -lanes):
        part = slice(begin, begin + lanes)
        f, active = frequency[part], state[: len(frequency[part])]
        full = active >= limit[part]
        words.append(active[full].astype(np.uint32))
        active[full] >>= _WORD
        quotient = active // f
        active[:] = (quotient << bits) + (active - quotient * f) + before[part]
    return np.uint32(lanes).tobytes() + state.tobytes() + np.concatenate([*words[::-1], np.zeros(0, np.uint32)]).tobytes()


def decode(data: bytes, n: int, table: FrequencyTable, slots: np.ndarray | None = None) -> np.ndarray:
    """The n values of a block. `slots` (see `slot_index`) may be shared between blocks."""
    if slots is None:
        slots = slot_index(table)
    lanes = int(np.frombuffer(data, np.uint32, 1)[0])
    state = np.frombuffer(data, np.uint64, lanes, 4).copy()
    words = np.frombuffer(data, np.uint32, -1, 4 + 8 * lanes)
    frequency, before = table.frequency.astype(np.uint64), table.before.astype(np.uint64)
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    out, at = np.empty(n, np.uint32), 0
    for begin in range(0, n, lanes):
        active = state[: min(lanes, n - begin)]
        slot = active & mask
        index = slots[slot]
        out[begin : begin + lanes] = table.symbols[index]
        active[:] = frequency[index] * (active >> bits) + slot - before[index]
        low = np.flatnonzero(active < _LOW)
        active[low] = active[low] << _WORD | words[at : at + len(low)]
        at += len(low)
    return out


def slot_index(table: FrequencyTable) -> np.ndarray:
    """For each of the 2**bits slots, the place of its symbol in the table."""
    return np.repeat(np.arange(len(table.symbols)), table.frequency)
