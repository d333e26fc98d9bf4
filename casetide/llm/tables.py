"""Readers for the corpus Parquet tables, stored at ``<tables_dir>/<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn,
role, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Files in the tokenizer directory, used to encode documents and to count their tokens.
ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table without transforming it."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout split used to evaluate classifiers."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_table(spark, tables_dir, "labels").filter(~is_held_out())
