"""Encode text to BPE token ids and decode ids to text, without a shuffle.

Every function returns one output row per input row, including duplicates. Existing columns are
preserved unless a result column has the same name. The vocabulary is read from a local file and
broadcast; its size does not depend on the data.
"""

from array import array
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casetide.llm.batches import make_batch_udf, sanitize_text, with_udf_fields
from casetide.llm.merging import merge_by_heap, merge_by_rank_array
from casetide.llm.vocabulary import Vocabulary, WordCache

# The rank-array merge is quadratic, so longer words use a heap merge that yields the same tokens.
SHORT_WORD_BYTES = 256
TOKEN_IDS_TYPE = pa.list_(pa.int32())
ROUND_TRIP_TYPE = pa.struct({"token_ids": TOKEN_IDS_TYPE, "decoded": pa.string()})


def encode(
    docs_df: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` for each full text, without BOS or EOS tokens. Null is treated as empty.

    Special token strings in the text are encoded as the corresponding special tokens.
    """
    encode_udf = make_batch_udf(
        docs_df.sparkSession, _BpeCodec(tokenizer_file).encode, TOKEN_IDS_TYPE
    )
    return docs_df.withColumn("token_ids", encode_udf(sanitize_text(text_col)))


def decode(
    df: DataFrame, tokenizer_file: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` text for each list of token ids, including special tokens.

    Null and unknown ids are skipped, a null list decodes to the empty string, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    decode_udf = make_batch_udf(
        df.sparkSession, _BpeCodec(tokenizer_file).decode, pa.string()
    )
    return df.withColumn("decoded", decode_udf(df[token_ids_col]))


def round_trip(
    docs_df: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and ``decode`` in one pass to show the text as a model would receive it."""
    return with_udf_fields(
        docs_df,
        sanitize_text(text_col),
        _BpeCodec(tokenizer_file).round_trip,
        ROUND_TRIP_TYPE,
    )


def _encode_word(vocabulary: Vocabulary, word: str) -> bytes:
    if word in vocabulary.added_ids:
        return array("i", [vocabulary.added_ids[word]]).tobytes()
    symbols = vocabulary.symbols(word)
    if len(symbols) <= SHORT_WORD_BYTES:
        symbols = merge_by_rank_array(symbols, vocabulary.ranks)
    else:
        merge_by_heap(symbols, vocabulary.ranks)
    return array(
        "i", [vocabulary.ids[symbol] for symbol in symbols if symbol]
    ).tobytes()


class _BpeCodec:
    def __init__(self, tokenizer_file: str):
        self._vocabulary = Vocabulary(tokenizer_file)
        self._packed_ids = WordCache(partial(_encode_word, self._vocabulary))

    @cached_property
    def _pieces(self) -> pa.Array:
        return pa.array(self._vocabulary.pieces(), pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        get_packed_ids = self._packed_ids.__getitem__
        words_per_text = map(self._vocabulary.words, texts.to_pylist())
        token_ids = [
            np.frombuffer(b"".join(map(get_packed_ids, words)), np.int32)
            for words in words_per_text
        ]
        return pa.array(token_ids, TOKEN_IDS_TYPE)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        pieces = self._pieces.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._pieces)))
        )
        unknown_indices = np.flatnonzero(pieces.is_null())
        offsets = np.cumsum([0, *token_ids.value_lengths().fill_null(0).to_numpy()])
        known_pieces = pa.ListArray.from_arrays(
            offsets - np.searchsorted(unknown_indices, offsets), pieces.drop_null()
        )
        byte_strings = pc.binary_join(
            known_pieces, self._vocabulary.separator
        ).to_pylist()
        return pa.array(
            [byte_string.decode(errors="replace") for byte_string in byte_strings],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        token_ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, self.decode(token_ids)], type=ROUND_TRIP_TYPE
        )
