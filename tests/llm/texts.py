"""Synthetic test texts and helpers for building small document DataFrames."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an el in or us".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "It's  they'll\n\nWE'RE   done. ",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|><|endoftext|><|endoftext|>",
    "ΟΔΟΣ İstanbul Straße ǅ ﬁ \u212a e\u0301 \u1112\u1161\u11ab",
    "漢字かな 🙂👩\u200d👩\u200d👧 ٣ ½ 12345",
    "nul\x00 \x1c\x1f \x85 \xa0 \u2028 \u3000 \u200b \ufeff \ufffd \U0010ffff",
    "back\\slash </w> x</w>",
]


def prose(seed: int, n_words: int) -> str:
    """Generate text from random syllables, deterministically for a given seed."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(words)


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Build a documents DataFrame from texts. IDs default to 0, 1, ...; other columns are null."""
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)).coalesce(
        2
    )


def collect_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> list:
    """Collect one column as a list, ordered by the ID column."""
    return df.select(id_column, column).toArrow().sort_by(id_column)[column].to_pylist()


def make_labelled_texts(seeds: range) -> tuple[list[str], list[int]]:
    """Generate clean texts (label 1), corrupting every third in one of three ways (label 0)."""
    texts = []
    for seed in seeds:
        text = prose(seed, 20 + seed % 50)
        keyword_stuffed = " ".join([text.split()[0]] * 40)
        corrupted = [
            text.replace(" ", "### "),
            text.upper().replace(" ", "!! "),
            keyword_stuffed,
        ]
        texts.append(text if seed % 3 else corrupted[seed // 3 % 3])
    return texts, [int(seed % 3 > 0) for seed in seeds]
