"""Canonical Huffman codes of limited length, and bit streams that decode from many points at once."""

from __future__ import annotations

import numpy as np

#: The longest code in bits; a decoding table has 2 to this power entries.
MAX_BITS = 16

#: A checkpoint is kept for every so many ids of a stream.
SPACING = 512


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits per symbol of the best prefix code with codes of at most ``max_bits`` (package-merge).

    Symbols that never occur get 0 bits.
    """
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    bits = np.zeros(len(counts), np.int64)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need codes of more than {max_bits} bits")
    if len(used) < 2:
        bits[used] = 1
        return bits
    weights = counts[used].astype(np.int64)
    levels, packages = [], weights[:0]
    for _ in range(max_bits):
        level = np.concatenate([weights, packages])
        order = np.argsort(level, kind="stable")
        levels.append(order < len(used))
        packages = level[order][:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
    chosen = 2 * len(used) - 2
    for symbol in reversed(levels):
        single = int(symbol[:chosen].sum())
        bits[used[:single]] += 1
        chosen = 2 * (chosen - single)
    return bits


class Code:
    """The canonical code given by its lengths: shorter codes first, then smaller symbols."""

    def __init__(self, bits: np.ndarray, max_bits: int = MAX_BITS):
        self.bits, self.max_bits = np.asarray(bits, np.int64), max_bits
        used = np.flatnonzero(self.bits)
        order = used[np.argsort(self.bits[used], kind="stable")]
        spans = 1 << (max_bits - self.bits[order])
        #: Each code with zeros behind it, up to ``max_bits``.
        self.codes = np.zeros(len(self.bits), np.int64)
        self.codes[order] = np.cumsum(spans) - spans
        #: What the next ``max_bits`` bits of a stream begin with.
        self.symbols = np.zeros(1 << max_bits, np.uint32)
        self.symbols[:spans.sum()] = np.repeat(order, spans)
        self.sizes = np.zeros(1 << max_bits, np.int64)
        self.sizes[:spans.sum()] = np.repeat(self.bits[order], spans)

    def encode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        """The bit streams of several runs of ids, run i being ``ids[ends[i]:ends[i + 1]]``.

        Returns the streams one after another, the bytes at which each begins and ends, all
        checkpoints (bits from the start of their stream), and where each run's checkpoints end.
        """
        size = self.bits[ids]
        until = np.append(0, np.cumsum(size))
        bits_before, lengths = until[ends], np.diff(ends)
        bytes_before = np.append(0, np.cumsum(-(-np.diff(bits_before) // 8)))
        at = until[:-1] + np.repeat(8 * bytes_before[:-1] - bits_before[:-1], lengths)
        # Each code lies in one or two 32-bit words. Codes don't overlap, so their sums are the words.
        window = self.codes[ids].astype(np.uint64) << np.uint64(64 - self.max_bits) >> (at & 31).astype(np.uint64)
        at >>= 5
        n_words = int(bytes_before[-1]) // 4 + 2
        words = np.bincount(at, window >> np.uint64(32), n_words)
        words += np.bincount(at + 1, window & np.uint64(0xFFFFFFFF), n_words)
        marks = -(-lengths // SPACING)
        mark_ends = np.append(0, np.cumsum(marks))
        nth = np.arange(mark_ends[-1]) - np.repeat(mark_ends[:-1], marks)
        checkpoints = until[np.repeat(ends[:-1], marks) + SPACING * nth] - np.repeat(bits_before[:-1], marks)
        return words.astype(">u4").tobytes()[:bytes_before[-1]], bytes_before, checkpoints, mark_ends

    def decode(self, stream: bytes, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``counts[i]`` ids from bit ``begins[i]`` on for every i, one run after another.

        All runs advance together, an id each at a time, so long streams decode as arrays.
        """
        data = np.frombuffer(stream + b"\0\0\0", np.uint8).astype(np.uint32)
        #: The 24 bits from each byte on.
        window = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        order = np.argsort(-counts, kind="stable")
        at, target = begins[order].astype(np.int64), (np.cumsum(counts) - counts)[order]
        running = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
        out = np.empty(int(counts.sum()), np.uint32)
        for step, n in enumerate(running):
            at = at[:n]
            bits = window[at >> 3] >> (24 - self.max_bits - (at & 7)) & (1 << self.max_bits) - 1
            out[target[:n] + step] = self.symbols[bits]
            at = at + self.sizes[bits]
        return out
