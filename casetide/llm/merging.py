"""Two implementations of BPE merging. Both merge the leftmost pair with the lowest rank first."""

import sys
from heapq import heapify, heappop, heappush
from itertools import pairwise

MergeRanks = dict[tuple[str, str], int]
UNRANKED = sys.maxsize


def merge_by_rank_array(symbols: list[str], ranks: MergeRanks) -> list[str]:
    """Merge the symbols of a short word into tokens in O(n^2) time.

    One array holds the part boundaries, and another the rank of each adjacent pair. Each step scans
    for the lowest rank, deletes that boundary and updates the ranks on either side.
    """
    word = "".join(symbols)
    bounds = [*range(len(symbols)), len(word)]
    pair_ranks = [ranks.get(pair, UNRANKED) for pair in pairwise(symbols)]

    def get_pair_rank(index: int) -> int:
        start, middle, end = bounds[index : index + 3]
        return ranks.get((word[start:middle], word[middle:end]), UNRANKED)

    while pair_ranks and (min_rank := min(pair_ranks)) != UNRANKED:
        i = pair_ranks.index(min_rank)
        del bounds[i + 1], pair_ranks[i]
        if i > 0:
            pair_ranks[i - 1] = get_pair_rank(i - 1)
        if i < len(pair_ranks):
            pair_ranks[i] = get_pair_rank(i)
    return [word[start:end] for start, end in pairwise(bounds)]


def merge_by_heap(parts: list[str], ranks: MergeRanks) -> int:
    """Merge ``parts`` in place in O(n log n) time and return the number of merges.

    The parts form a doubly linked list, and a part merged into its predecessor is left empty. A
    min-heap holds the ranked adjacent pairs; stale entries are skipped when popped.
    """
    end = len(parts)
    prev_index = list(range(-1, end))
    next_index = list(range(1, end + 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(pairwise(parts)) if pair in ranks]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, i = heappop(heap)
        successor = next_index[i]
        if successor == end or ranks.get((parts[i], parts[successor])) != rank:
            continue
        merged = parts[i] = parts[i] + parts[successor]
        parts[successor] = ""
        left, right = prev_index[i], next_index[successor]
        next_index[i], prev_index[right] = right, i
        n_merges += 1
        if left >= 0 and (rank := ranks.get((parts[left], merged))) is not None:
            heappush(heap, (rank, left))
        if right < end and (rank := ranks.get((merged, parts[right]))) is not None:
            heappush(heap, (rank, i))
    return n_merges
