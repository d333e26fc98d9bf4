"""BPE token counting without materializing token ids or shuffling."""

import pyarrow as pa
from pyspark.sql import DataFrame

from casetide.llm.batches import make_batch_udf, sanitize_text
from casetide.llm.merging import merge_by_heap
from casetide.llm.vocabulary import Vocabulary, WordCache


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``: initial symbols minus merges, summed over all words in the text.

    BOS and EOS tokens are not added, and a special token in the text counts as one token. Null or
    empty texts have 0 tokens. All rows are preserved, including duplicates.
    """
    vocabulary = Vocabulary(tokenizer_file)

    def count_word_tokens(word: str) -> int:
        if word in vocabulary.added_ids:
            return 1
        symbols = vocabulary.symbols(word)
        return len(symbols) - merge_by_heap(symbols, vocabulary.ranks)

    count_cache = WordCache(count_word_tokens)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        word_lists = map(vocabulary.words, texts.to_pylist())
        return pa.array(
            [sum(map(count_cache.__getitem__, words)) for words in word_lists],
            pa.int64(),
        )

    count_udf = make_batch_udf(docs.sparkSession, count_batch_tokens, pa.int64())
    return docs.withColumn("n_tokens", count_udf(sanitize_text(text_col)))
