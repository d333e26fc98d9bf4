"""Queries that run each text operator on a full corpus table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.llm import bpe
from casetide.llm.decontamination import find_leaks
from casetide.llm.extraction import extract_main_text, train_extractor
from casetide.llm.neighbours import find_nearest_neighbours
from casetide.llm.ngram_scores import score_documents
from casetide.llm.quality import score_quality, train_classifier
from casetide.llm.simhash import find_near_duplicate_groups
from casetide.llm.tables import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    is_held_out,
    read_table,
    read_training_labels,
)
from casetide.llm.token_counts import count_tokens
from casetide.llm.vocabulary import resolve_tokenizer_path
from casetide.partitioning import repartition_if_few_splits

CONTEXT_TOKENS = 1_024
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_if_few_splits(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded_df = bpe.round_trip(
        _read_documents(spark, tables_dir), resolve_tokenizer_path(ENCODING_TOKENIZER)
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        _read_documents(spark, tables_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag contaminated documents, with the matched benchmark items and minimum edit distance."""
    leaks_df = find_leaks(
        _read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_min("leaks.edits").alias("least_edits"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, tables_dir, "pages")
    extracted_df = extract_main_text(
        repartition_if_few_splits(pages), train_extractor(pages)
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def backoff_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))


BACKOFF_SCORES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^ \t-\r]+') AS pieces
    FROM documents
), trimmed AS (
    SELECT doc_id, generate_subscripts(pieces, 1) AS place,
        regexp_replace(unnest(pieces), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS word
    FROM split
), exploded AS (
    SELECT doc_id, place, word AS unigram, lag(word) OVER text || ' ' || word AS bigram,
        lag(word, 2) OVER text || ' ' || lag(word) OVER text || ' ' || word AS trigram
    FROM trimmed WHERE word <> ''
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT *,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY unigram) - count(*) OVER (PARTITION BY unigram, doc_id) AS c1,
        count(bigram) OVER (PARTITION BY bigram)
            - count(bigram) OVER (PARTITION BY bigram, doc_id) AS c2,
        count(trigram) OVER (PARTITION BY trigram)
            - count(trigram) OVER (PARTITION BY trigram, doc_id) AS c3
    FROM exploded
), scored AS (
    SELECT doc_id, c1 = 0 AS unseen,
        (c1 = 0)::INT + (bigram IS NOT NULL AND c2 = 0)::INT
            + (trigram IS NOT NULL AND c3 = 0)::INT AS backoffs,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text WHEN c2 > 0 THEN c2 / lag(c1) OVER text
            WHEN c1 > 0 THEN c1 / c0 ELSE 1 / (c0 + 1) END AS ratio
    FROM elsewhere
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    count(*) FILTER (unseen) AS n_unseen,
    coalesce(sum(ln(ratio) + backoffs * ln(0.4)), 0) AS log_score,
    exp(-avg(ln(ratio) + backoffs * ln(0.4))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    documents = read_table(spark, tables_dir, "documents")
    model = train_classifier(documents, read_training_labels(spark, tables_dir))
    scored_df = score_quality(_read_documents(spark, tables_dir), model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, tables_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each id divisible by 20."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return find_nearest_neighbours(queries, embeddings, NUM_NEIGHBOURS)
