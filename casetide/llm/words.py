"""Word tokenization with dictionary encoding, so each distinct word is processed once per batch."""

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# 2**64 divided by the golden ratio: an odd multiplier that spreads keys over the upper bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The seed used by Spark's xxhash64.
HASH_SEED = 42


class TokenizedTexts(NamedTuple):
    """For each word, ``codes`` holds its index in ``distinct`` and ``owners`` its text's index."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh64_intdigest, word_bytes, repeat(HASH_SEED)), np.uint64
        )


def split_words(texts: pa.Array, trim: str = "") -> TokenizedTexts:
    """Split texts on ASCII whitespace and strip the ``trim`` characters from both ends of each word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = pc.ascii_trim(word_lists.flatten(), trim) if trim else word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), word_lists.value_lengths()
    )
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices[is_non_empty]
    )


def combine_hashes(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence prefix's hash with its next item's hash into a 64-bit hash."""
    mixed = prefix_hashes * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += item_hashes
    mixed *= HASH_MULTIPLIER
    return mixed
