"""Multiway number partitioning using the Karmarkar-Karp largest differencing method."""

import heapq
from random import Random

import numpy as np

# A window's load (total length) and its item indices.
Window = tuple[int, list[int]]

# Add windows after this many consecutive passes that each reduce the overflow by less than 10%.
_MAX_ATTEMPTS = 4


def partition_evenly(lengths: list[int], num_windows: int) -> list[Window]:
    """Partition items into at most ``num_windows`` windows of nearly equal load.

    Each item starts as a partial partition with one non-empty window. The two partial partitions with
    the largest spread between max and min load are merged, pairing the heaviest windows of one with
    the lightest of the other, until one remains. Only non-empty windows are stored, in a min-heap.
    """
    partials = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, item, max_load, windows = heapq.heappop(partials)
        _, _, other_max_load, other_windows = heapq.heappop(partials)
        max_load = max(max_load, other_max_load)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # Only this many pairs need merging; the remaining windows pair with an empty one and are unchanged.
        num_merges = len(windows) + len(other_windows) - num_windows
        if num_merges > 0:
            lightest = [heapq.heappop(other_windows) for _ in range(num_merges)]
            for other_load, other_items in reversed(lightest):
                load, items = heapq.heappop(windows)
                items += other_items
                other_windows.append((load + other_load, items))
                max_load = max(max_load, load + other_load)
        for window in other_windows:
            heapq.heappush(windows, window)
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(partials, (min_load - max_load, item, max_load, windows))
    return partials[0][3] if partials else []


def pack_windows(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bin-pack items into windows of at most ``capacity`` and return the item indices of each window.

    The window count starts at its lower bound. Differencing balances loads to within roughly the smallest
    item size, so some windows exceed the capacity. Each of those is rebalanced with a window that has spare
    capacity. Whenever progress stalls, enough windows are added to hold the remaining overflow.
    """
    if lengths.max(initial=0) > capacity:
        raise ValueError(
            f"an item of length {lengths.max()} cannot fit a window of {capacity}"
        )
    num_windows = max(
        1, -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum())
    )
    lengths, rng = lengths.tolist(), Random(0)
    windows, overflow, stalled_passes = (
        partition_evenly(lengths, num_windows),
        sum(lengths),
        0,
    )
    while overfull := [i for i, (load, _) in enumerate(windows) if load > capacity]:
        overflow, prev_overflow = (
            sum(windows[i][0] - capacity for i in overfull),
            overflow,
        )
        stalled_passes = (
            stalled_passes % _MAX_ATTEMPTS + 1 if overflow > 0.9 * prev_overflow else 0
        )
        if stalled_passes == _MAX_ATTEMPTS:
            windows += [(0, [])] * -(-overflow // capacity)
        underfull = [i for i, (load, _) in enumerate(windows) if load < capacity]
        underfull.sort(key=lambda i: (windows[i][0] - capacity) * rng.random())
        for src, dst in zip(rng.sample(overfull, len(overfull)), underfull):
            windows[dst], windows[src] = _split_by_subset_sum(
                windows[src][1] + windows[dst][1], lengths, capacity
            )
    return [items for _, items in windows if items]


def _split_by_subset_sum(
    items: list[int], lengths: list[int], capacity: int
) -> tuple[Window, Window]:
    """Split items into the fullest window within capacity and the rest. Bit ``n`` is set if load ``n`` is reachable."""
    bitsets, capacity_mask = [1], (2 << capacity) - 1
    for item in items:
        bitsets.append((bitsets[-1] | bitsets[-1] << lengths[item]) & capacity_mask)
    best_load = remaining_load = bitsets.pop().bit_length() - 1
    selected, unselected = [], []
    for item in reversed(items):
        if bitsets.pop() >> remaining_load & 1:
            unselected.append(item)
        else:
            selected.append(item)
            remaining_load -= lengths[item]
    return (best_load, selected), (
        sum(lengths[item] for item in unselected),
        unselected,
    )
