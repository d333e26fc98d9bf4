"""An LSH forest over one shard of vectors (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of hash codes, where each bit encodes the side of a random hyperplane.
An extra coordinate gives all vectors the same norm, which reduces maximum inner product search to
angular nearest neighbour search (Neyshabur and Srebro, 2015).
"""

import math
from collections.abc import Iterator

import numpy as np

from casetide.llm.batches import concat_index_ranges

HASH_BITS = 32
# Rows are hashed and scored in chunks of this size so that they stay in the CPU cache.
CHUNK_ROWS = 240
# Once the expected bucket size reaches about this many rows, prefixes shrink one bit at a time.
BUCKET_ROWS = 8


class LshForest:
    """An LSH forest stored in one flat array, with each hash code prefixed by its tree index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, n_trees: int, seed: int):
        self._ids = ids
        self._vectors = vectors
        self._n_trees = n_trees
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._radius = norms.max()
        shape = vectors.shape[1] + 1, n_trees * HASH_BITS
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        augmented = np.column_stack(
            [vectors / self._radius, np.sqrt(1 - (norms / self._radius) ** 2)]
        )
        trees = np.concatenate(
            [self._hash(chunk) for chunk in _split_into_chunks(augmented)]
        ).T.copy()
        self._rows = np.argsort(trees).astype(np.int32).ravel()
        trees.sort()
        self._strings = trees.ravel()

    def _hash(self, augmented: np.ndarray) -> np.ndarray:
        sign_bits = np.packbits(
            augmented.astype(np.float32) @ self._planes > 0, axis=-1
        )
        return np.arange(self._n_trees) << HASH_BITS | sign_bits.view(">u4")

    def search(
        self, query_id: int, query: np.ndarray, k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact inner products of the top ``k`` rows, excluding ``query_id``.

        All trees are traversed bottom-up in lockstep. The search stops once a row as good as the
        current k-th best would have been visited with probability ``recall`` (Aumueller et al.,
        2019), or at the root, where every row has been visited.
        """
        norm = math.hypot(*query)
        hashes = self._hash(np.append(query / norm, 0))
        low = high = np.searchsorted(self._strings, hashes)
        unvisited = self._ids != query_id
        ids, scores = self._ids[:0], np.empty(0)
        for depth in self._ascent(self._longest_prefix(hashes, low)):
            suffix_mask = (1 << HASH_BITS - depth) - 1
            next_low = np.searchsorted(self._strings, hashes & ~suffix_mask)
            next_high = np.searchsorted(self._strings, hashes | suffix_mask, "right")
            starts = np.append(next_low, high)
            ends = np.append(low, next_high)
            low, high = next_low, next_high
            is_candidate = np.zeros_like(unvisited)
            is_candidate.put(
                self._rows.take(concat_index_ranges(starts, ends - starts)), True
            )
            rows = np.flatnonzero(is_candidate & unvisited)
            unvisited[rows] = False
            products = np.concatenate(
                [self._products(chunk, query) for chunk in _split_into_chunks(rows)]
            )
            ids, scores = _top_k(
                np.append(ids, self._ids[rows]), np.append(scores, products), k
            )
            if (
                len(ids) == k
                and self._chance(scores[-1] / norm / self._radius, depth) > recall
            ):
                break
        return ids, scores

    def _longest_prefix(self, hashes: np.ndarray, positions: np.ndarray) -> int:
        """Return the longest prefix match length, checking next to each tree's insertion point."""
        adjacent_hashes = self._strings.take([positions - 1, positions], mode="clip")
        return HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length()

    def _ascent(self, depth: int) -> Iterator[int]:
        """Yield prefix lengths from ``depth`` to 0, with larger steps while buckets are sparse."""
        dense_depth = (len(self._ids) // BUCKET_ROWS).bit_length()
        while depth >= 0:
            yield depth
            depth -= max((depth - dense_depth + 1) // 2, 1)

    def _products(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute inner products. Unlike matmul, einsum rounds equal rows equally, keeping ties."""
        return np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)

    def _chance(self, cosine: float, depth: int) -> float:
        """Return the probability that a row at this cosine matches ``depth`` bits in any tree."""
        bit_collision_prob = 1 - math.acos(max(-1, min(cosine, 1))) / math.pi
        return 1 - (1 - bit_collision_prob**depth) ** self._n_trees


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + CHUNK_ROWS]
        for start in range(0, len(rows) or 1, CHUNK_ROWS)
    ]


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort([ids, -scores])[:k]
    return ids[order], scores[order]
