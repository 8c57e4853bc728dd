"""Sets of hashed word shingles, and their sketches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Registers of a sketch. Each is the leading-zero count (5 bits) and the first bits behind the
#: leading one (11 bits) of the smallest of a set's hashes under its own hash function.
REGISTERS = 252
MANTISSA_BITS = 11

#: How often registers of different smallest hashes agree by chance.
CHANCE = 1 / 3 / (1 << MANTISSA_BITS)

_FACTORS = np.random.default_rng(7).integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = np.random.default_rng(8).integers(0, 1 << 32, REGISTERS, dtype=np.uint32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its different shingles of ``width`` words.

    A-Z count as a-z. A text of fewer words is one shingle as a whole; one without words has none.
    """
    cut = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = cut.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(real))[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
    coded = words.dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    word = hashes[coded.indices.to_numpy()[real]] if len(hashes) else hashes
    rolled = word[:len(word) - width + 1] if len(word) >= width else word[:0]
    for k in range(1, width):
        rolled = mix(rolled) + word[k:k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(ends, ends[1:]):
        if b - a >= width:
            sets.append(np.unique(rolled[a:b - width + 1]))
        else:
            whole = np.array([xxhash.xxh3_64_intdigest(word[a:b].tobytes())], np.uint64)
            sets.append(whole if b > a else word[:0])
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set that isn't empty."""
    short, least = (shingles >> np.uint64(32)).astype(np.uint32)[:, None], None
    for start in range(0, len(short), 512):
        found = (short[start:start + 512] * _FACTORS ^ _SHIFTS).min(axis=0)
        least = found if least is None else np.minimum(least, found)
    # Of least + 1, exponent and fraction give the leading zeros and the bits behind the leading one.
    fraction, exponent = np.frexp(least.astype(np.float64) + 1)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    return (32 - np.minimum(exponent, 32)).astype(np.uint16) << np.uint16(MANTISSA_BITS) | mantissa


def similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches, without the registers that agree by chance."""
    agree = (one == other).mean(axis=-1)
    return np.clip((agree - CHANCE) / (1 - CHANCE), 0, 1)
