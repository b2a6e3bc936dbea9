"""Hashing and bitwise operations on numpy arrays of unsigned 64-bit integers."""

import numpy as np

_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 output function. Different seeds give independent hashes of the same values."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def simhash_by_group(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Compute the SimHash (strict bitwise majority) of each contiguous group of hashes. Empty groups return zero.

    Each addition updates eight one-byte counters, one per bit position, so groups are summed in segments
    of at most 255 hashes to avoid overflow.
    """
    if not len(hashes):
        return np.zeros(len(group_sizes), np.uint64)
    group_offsets = np.append(0, np.cumsum(group_sizes))
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[::255] = is_boundary[group_offsets] = True
    segment_starts = np.flatnonzero(is_boundary[:-1])
    bit_counts = np.zeros((len(segment_starts) + 1, 8, 8), np.int32)
    for bit in range(8):
        packed_counts = np.add.reduceat(
            (hashes >> np.uint64(bit)) & _LOW_BIT_OF_EACH_BYTE, segment_starts
        )
        bit_counts[1:, :, bit] = packed_counts.view(np.uint8).reshape(-1, 8)
    cumulative_counts = np.cumsum(bit_counts.reshape(-1, 64), axis=0, dtype=np.int32)
    group_counts = np.diff(
        cumulative_counts[np.searchsorted(segment_starts, group_offsets)], axis=0
    )
    return (
        np.packbits(
            group_counts > (group_sizes // 2)[:, None], axis=1, bitorder="little"
        )
        .view(np.uint64)
        .ravel()
    )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed or unsigned 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
