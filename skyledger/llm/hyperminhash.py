"""HyperMinHash sketches; see Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

The leading bits of a hash select its bucket. Each bucket's minimum hash is compressed into a 16-bit register, a quarter
the size of a MinHash value: the number of leading zeros and the ten bits after the first set bit. An empty bucket's
register is 0.
"""

import numpy as np

from skyledger.llm.words import mix64, is_run_start

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
REGISTER = np.dtype("<u2")
_MANTISSA_BITS = 10
_FRACTION_BITS = 53
# Acceptable probability that a pair exactly at the threshold shares no LSH band. It drops sharply as similarity rises.
_BAND_MISS_RATE = 1e-5
# Number of standard errors an estimate may fall below the threshold before the pair is pruned.
_ESTIMATE_MARGIN = 5.5


def build_registers(sorted_hashes: np.ndarray) -> np.ndarray:
    """Build the sketch of one set from its 64-bit hashes, sorted in ascending order."""
    buckets = sorted_hashes >> np.uint64(64 - BUCKET_BITS)
    is_bucket_min = is_run_start(buckets)
    remaining_bits = (
        sorted_hashes[is_bucket_min] << np.uint64(BUCKET_BITS)
    ) >> np.uint64(64 - _FRACTION_BITS)
    significand, bit_length = np.frexp(
        (remaining_bits | np.uint64(1)).astype(np.float64)
    )
    leading_zeros = _FRACTION_BITS - bit_length
    mantissa = ((2 * significand - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(BUCKETS, REGISTER)
    registers[buckets[is_bucket_min]] = (leading_zeros + 1) << _MANTISSA_BITS | mantissa
    return registers


def band_width(threshold: float) -> int:
    """Return the most registers per LSH band that keep the false negative rate at ``threshold`` acceptable."""
    valid_widths = (
        width
        for width in range(1, 17)
        if (1 - threshold**width) ** (BUCKETS // width) <= _BAND_MISS_RATE
    )
    return max(valid_widths, default=1)


def band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Compute one 64-bit key per LSH band of ``width`` registers for each sketch."""
    n_bands = BUCKETS // width
    bands = _densify_sketches(sketches)[:, : n_bands * width].reshape(
        len(sketches), n_bands, width
    )
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for column in range(width):
        keys = mix64(keys + bands[:, :, column])
    return keys.view(np.int64)


def _densify_sketches(sketches: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed, pseudorandom probe sequence.

    Without this, all short texts would collide in their empty bands. See Shrivastava, "Optimal Densification for Fast
    and Accurate Minwise Hashing" (2017).
    """
    tagged_registers = np.where(
        sketches > 0,
        sketches.astype(np.uint32) << BUCKET_BITS | np.arange(BUCKETS, dtype=np.uint32),
        0,
    )
    densified = tagged_registers.copy()
    rows, buckets = np.nonzero(tagged_registers == 0)
    for probe_buckets in (
        mix64(np.arange(BUCKETS**2, dtype=np.uint64))
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    ):
        probed_values = tagged_registers[rows, probe_buckets[buckets]]
        densified[rows, buckets] = probed_values
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    return densified


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of random register collisions between two disjoint, non-empty sets.

    A bucket's minimum is approximately exponentially distributed, with the set's size per bucket as its rate. Two
    minima collide if they have the same number of leading zeros and the same truncated mantissa.
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    range_starts = 0.5 ** np.arange(1, _FRACTION_BITS + 1)
    p_both_above = np.exp(-np.outer(left_rate + right_rate, range_starts))
    mean_cell_width = (
        (p_both_above - p_both_above**2) @ range_starts / (1 << _MANTISSA_BITS)
    )
    return BUCKETS * mean_cell_width * left_rate * right_rate / (left_rate + right_rate)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of occupied buckets for each pair of sketches."""
    n_matching = np.count_nonzero((left == right) & (left > 0), axis=1)
    n_occupied = np.count_nonzero(left | right, axis=1)
    return (
        n_matching - expected_collisions(left_sizes, right_sizes)
    ) / n_occupied, n_occupied


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, n_occupied: np.ndarray
) -> np.ndarray:
    """Return false where an estimate is below the threshold by more than the sampling error margin plus one bucket."""
    return estimates + 1 / n_occupied >= threshold - _ESTIMATE_MARGIN * np.sqrt(
        threshold * (1 - threshold) / n_occupied
    )
