import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from casetide.llm.batches import (
    SLICE_SIZE,
    make_batch_udf,
    concat_index_ranges,
    iter_slices,
    sanitize_text,
)
from casetide.llm.words import split_words


def test_iter_slices_preserves_values_and_order():
    values = pa.array(["", "ab", None, "cdefghij", "k", "l", "mnop"])
    assert [chunk.to_pylist() for chunk in iter_slices(values, 4)] == [
        ["", "ab", None, "cdefghij"],
        ["k", "l"],
        ["mnop"],
    ]
    assert not list(iter_slices(values[:0]))


def test_batch_udf_preserves_row_alignment_across_slices(spark):
    def get_lengths(texts):
        return pa.array([len(text) for text in texts.to_pylist()], pa.int64())

    base_length = SLICE_SIZE // 3
    df = spark.range(7, numPartitions=1)
    text = F.repeat(F.lit("x"), (F.col("id") + base_length).cast("int"))
    lengths_df = df.select("id", make_batch_udf(spark, get_lengths, pa.int64())(text))
    assert list(map(tuple, lengths_df.collect())) == [
        (i, i + base_length) for i in range(7)
    ]


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_utf8 = F.unhex(F.lit("61ff62")).cast("string")
    assert spark.range(1).select(sanitize_text(invalid_utf8)).first()[0] == "a\ufffdb"


def test_concat_index_ranges():
    assert concat_index_ranges(np.array([5, 9, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]


def test_split_words_tracks_source_text_index():
    words = split_words(pa.array([" b, a ", "", "!", "a\nb"]), trim=",!")
    assert words.distinct.take(words.codes).to_pylist() == ["b", "a", "a", "b"]
    assert words.owners.tolist() == [0, 0, 3, 3]
