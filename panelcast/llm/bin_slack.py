"""Minimum bin slack packing: fill each bin as tightly as the remaining item lengths allow.

See Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping


def find_best_subset(
    capacity: int, lengths: Iterable[int], counts: Mapping[int, int]
) -> Counter[int]:
    """Return the count of each length that maximizes the total without exceeding ``capacity``.

    Solves bounded subset sum with a bitset: bit s of ``reachable`` is set if some subset sums to s.
    The search stops at an exact fit, so earlier lengths are preferred.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, history = 1, []
    for length in lengths:
        history.append((length, reachable))
        for _ in range(min(counts[length], capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    subset = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            subset[length] += 1
    return subset


def pack_bins(counts: Mapping[int, int], capacity: int) -> Iterator[list[int]]:
    """Yield the item lengths in each bin until all items in ``counts`` are packed.

    Each bin starts with the longest remaining item, which is the hardest to place, and uses short
    items last. Each packing pattern is reused as many times as the remaining counts allow.
    """
    remaining = +Counter(counts)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        slack = capacity - longest
        remaining[longest] -= 1
        pattern = find_best_subset(
            slack, reversed(lengths[: bisect_right(lengths, slack)]), remaining
        )
        remaining[longest] += 1
        pattern[longest] += 1

        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]
        for _ in range(repeats):
            yield sorted(pattern.elements(), reverse=True)
