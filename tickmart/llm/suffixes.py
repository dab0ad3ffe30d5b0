"""Suffix array and longest previous factors of one shard's bytes (Crochemore and Ilie, 2008)."""

import numpy as np

from tickmart.llm import arrays


def longest_previous_factors(
    data: bytes, starts: np.ndarray, positions: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest match length at a smaller position for each suffix in ``starts``, capped at ``limit`` bytes.

    Common prefix length never increases with distance in suffix order, so the longest match is with
    the nearest preceding or following suffix in that order that has a smaller position.
    """
    blocks = arrays.sliding_uint64(data, ">").astype(np.uint64)
    order = suffix_order(blocks, starts, limit)
    starts = starts[order]
    positions = positions[order]
    next_smaller = len(order) - 1 - previous_smaller(positions[::-1])[::-1]
    max_lengths = np.zeros(len(order), np.int64)
    for neighbours in previous_smaller(positions), next_smaller:
        valid = np.flatnonzero((neighbours >= 0) & (neighbours < len(order)))
        match_lengths = _common_prefix_lengths(
            blocks, starts[valid], starts[neighbours[valid]], limit
        )
        max_lengths[valid] = np.maximum(max_lengths[valid], match_lengths)
    factors = np.empty_like(max_lengths)
    factors[order] = max_lengths
    return factors


def suffix_order(blocks: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Argsort suffixes by at least their first ``depth`` bytes. Each pass breaks ties using the next few bytes."""
    step = (64 - len(starts).bit_length()) // 8
    order = np.empty(len(starts), np.int64)
    slots = suffixes = np.arange(len(starts))
    keys, offset = blocks[starts], 8
    while len(slots):
        key_order = np.argsort(keys)
        order[slots] = suffixes = suffixes[key_order]
        if offset >= depth:
            break
        is_run_start = arrays.run_start_mask(keys[key_order])
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots = slots[tied]
        suffixes = suffixes[tied]
        groups = np.cumsum(is_run_start[tied]).view(np.uint64)
        keys = groups << 8 * step | blocks[starts[suffixes] + offset] >> 64 - 8 * step
        offset += step
    return order


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's nearest preceding smaller value, or -1 if there is none.

    Each search ascends a min segment tree until a left sibling has a smaller value, then descends that subtree.
    """
    tree = [values]
    while len(tree[-1]) > 1:
        even_length = len(tree[-1]) // 2 * 2
        tree.append(np.minimum(tree[-1][0:even_length:2], tree[-1][1:even_length:2]))
    nearest = np.full(len(values), -1)
    pending = np.arange(len(values))
    for height, minima in enumerate(tree):
        node = pending >> height
        query_values = values[pending]
        is_found = (node & 1 == 1) & (minima[node - 1] < query_values)
        found = np.flatnonzero(is_found)
        node = node[found] - 1
        query_values = query_values[found]
        for level in reversed(tree[:height]):
            node = 2 * node + (level[2 * node + 1] < query_values)
        nearest[pending[found]] = node
        pending = np.compress(~is_found, pending)
    return nearest


def _common_prefix_lengths(
    blocks: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, limit, 8):
        diff_bits = (blocks[left + offset] ^ blocks[right + offset]).byteswap()
        # Count trailing zero bits (64 if the blocks are equal) and convert to bytes.
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        matching = np.flatnonzero(diff_bits == 0)
        left = left[matching]
        right = right[matching]
        active = active[matching]
    return np.minimum(lengths, limit)
