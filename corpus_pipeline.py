"""From raw documents to token ids: quality, near duplicates, benchmark leaks, secrets, encoding.

    spark-submit corpus_pipeline.py --tables corpus/ --output tokens/

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, whatever their names, and return empty output for empty input. Null text is evaluated as
an empty string; nulls in ``lang``, ``source`` or ``n_chars`` do not affect filtering.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.llm import bpe
from casetide.llm.decontamination import drop_contaminated
from casetide.llm.quality import drop_low_quality, train_classifier
from casetide.llm.secret_scan import redact_secrets
from casetide.llm.simhash import drop_near_duplicates
from casetide.llm.tables import ENCODING_TOKENIZER, read_table, read_training_labels
from casetide.llm.vocabulary import resolve_tokenizer_path
from casetide.partitioning import repartition_if_few_splits
from casetide.sources.tables import write_table
from casetide.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled documents in ``sf_dir``.

    Without labels, nothing is dropped. Duplicate rows get the same prediction.
    """
    training_data = read_table(spark, sf_dir, "documents"), read_training_labels(
        spark, sf_dir
    )
    return drop_low_quality(
        repartition_if_few_splits(docs), train_classifier(*training_data)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each SimHash cluster (Hamming distance <= 4, 4-word shingles).

    Duplicate rows form one cluster, as do all texts without words. Null ids sort last.
    """
    return drop_near_duplicates(repartition_if_few_splits(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a passage from the benchmark in ``sf_dir``."""
    return drop_contaminated(
        repartition_if_few_splits(docs), read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``, keeping every row. Null texts remain null."""
    masked_df = redact_secrets(repartition_if_few_splits(docs))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids``, their decoded text, and ``n_tokens`` on every row."""
    encoded_df = bpe.round_trip(
        repartition_if_few_splits(docs), resolve_tokenizer_path(ENCODING_TOKENIZER)
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
