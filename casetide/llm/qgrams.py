"""Approximate passage matching within an edit distance: a q-gram filter, then banded alignment.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m + 1 - q(k + 1) of its q-grams with the text, all on k + 1 adjacent diagonals. Only diagonal bands
that reach this threshold are aligned, so the filter is lossless (Rasmussen, Stoye and Myers, 2006).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from casetide.llm.batches import concat_index_ranges
from casetide.llm.words import HASH_MULTIPLIER

# Padding that matches no character. A run longer than the edit budget separates two texts.
GAP = 0
# A q-gram key packs one byte per character into a 64-bit integer.
MAX_Q = 8
# Batch sizes for characters, q-gram hits and bands. Larger inputs are processed in chunks.
TILE_CHARS = 2**17
TILE_HITS = 2**20
ALIGNED_BANDS = 2**12


class PassageIndex:
    """A q-gram hash index over passages, which are given as arrays of code points."""

    def __init__(self, passages: Sequence[np.ndarray], error_rate: float, q: int):
        """``error_rate`` (edits per character) must leave at least one q-gram per passage intact."""
        if not 1 <= q <= MAX_Q:
            raise ValueError(f"q must lie between 1 and {MAX_Q}")
        self._q = q
        self._lengths = lengths = np.array([len(passage) for passage in passages])
        self._budgets = (lengths * error_rate).astype(int)
        self._thresholds = lengths + 1 - q * (self._budgets + 1)
        self.max_edits = int(self._budgets.max())
        self._characters = np.full((len(passages), lengths.max()), GAP, np.uint32)
        for row, passage in zip(self._characters, passages):
            row[: len(passage)] = passage

        max_length = self._characters.shape[1]
        positions = concat_index_ranges(
            np.arange(len(passages)) * max_length, lengths - q + 1
        )
        keys = self._gram_keys(self._characters.ravel())[positions]
        slot_bits = len(keys).bit_length() + 2
        self._shift = np.uint64(64 - slot_bits)
        slots = self._slots(keys)
        order = np.argsort(slots)
        self._keys = keys[order]
        self._passages, self._offsets = np.divmod(
            positions[order].astype(np.int32), max_length
        )
        slot_sizes = np.bincount(slots, minlength=2**slot_bits)
        self._occupied = slot_sizes > 0
        self._slot_starts = np.append(0, np.cumsum(slot_sizes)).astype(np.int32)

    def matches(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of passage ids, end offsets in ``text`` and edit distances for the matches.

        The results may contain duplicates.
        """
        overlap = self._characters.shape[1] + self.max_edits
        tiles = [(start, TILE_CHARS) for start in range(0, len(text), TILE_CHARS)]
        while tiles:
            start, size = tiles.pop()
            tile = text[start : start + size + overlap]
            keys = self._gram_keys(tile)
            slots = self._slots(keys)
            positions = np.flatnonzero(self._occupied.take(slots))
            slots = slots[positions]
            slot_starts = self._slot_starts[slots]
            slot_sizes = self._slot_starts[slots + 1] - slot_starts
            if slot_sizes.sum() > TILE_HITS and size > overlap:
                tiles += [(start, size // 2), (start + size // 2, size // 2)]
                continue
            entries = concat_index_ranges(slot_starts, slot_sizes)
            positions = np.repeat(positions, slot_sizes)
            hits = np.flatnonzero(self._keys[entries] == keys[positions])
            passage_ids, diagonals = self._dense_bands(entries[hits], positions[hits])
            for batch_start in range(0, len(passage_ids), ALIGNED_BANDS):
                batch = slice(batch_start, batch_start + ALIGNED_BANDS)
                matched_ids, ends, edits = self._align(
                    tile, passage_ids[batch], diagonals[batch]
                )
                yield matched_ids, start + ends, edits

    def _gram_keys(self, text: np.ndarray) -> np.ndarray:
        """Return the q-gram key at each position. Key collisions only add extra candidates."""
        folded = np.zeros(len(text) + MAX_Q, np.uint8)
        folded[: len(text)] = text ^ (text >> 8)
        windows = np.ndarray(len(text), "<u8", folded, strides=(1,))
        return windows & np.uint64(256**self._q - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * HASH_MULTIPLIER >> self._shift).view(np.int64)

    def _dense_bands(
        self, entries: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage id and first diagonal of each band that meets the q-gram threshold.

        A band spans two bins of k + 1 diagonals and overlaps the next band by one bin, so the
        q-grams of any match fall in the band that starts at the bin of their lowest diagonal.
        """
        bin_width = self.max_edits + 1
        max_length = self._characters.shape[1]
        bin_indices = (positions - self._offsets[entries] + max_length) // bin_width
        hits = self._passages[entries].astype(np.int64) << 32 | bin_indices
        bins, counts = np.unique(hits, return_counts=True)
        counts[:-1] += np.where(np.diff(bins) == 1, counts[1:], 0)
        passage_ids, bin_indices = np.divmod(
            bins[counts >= self._thresholds[bins >> 32]], 2**32
        )
        return passage_ids, bin_indices * bin_width - max_length

    def _align(
        self, text: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run semi-global alignment (free ends in the text) within each band, widened by k."""
        band_offsets = np.arange(4 * self.max_edits + 2, dtype=np.int16)[:, None]
        lengths = self._lengths[passage_ids]
        min_diagonals = diagonals - self.max_edits
        positions = (
            min_diagonals + np.arange(lengths.max() + len(band_offsets))[:, None]
        )
        in_bounds = (positions >= 0) & (positions < len(text))
        windows = np.where(in_bounds, text.take(positions, mode="clip"), GAP)
        costs = np.zeros((len(band_offsets), len(passage_ids)), np.int16)
        final_costs = np.empty_like(costs)
        for row, characters in enumerate(
            self._characters[passage_ids, : lengths.max()].T.copy()
        ):
            deletion_costs = costs[1:] + 1
            costs += windows[row : row + len(band_offsets)] != characters
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            costs = np.minimum.accumulate(costs - band_offsets) + band_offsets
            np.copyto(final_costs, costs, where=lengths == row + 1)
        offset, band = np.nonzero(final_costs <= self._budgets[passage_ids])
        return (
            passage_ids[band],
            (min_diagonals + lengths)[band] + offset,
            final_costs[offset, band],
        )
