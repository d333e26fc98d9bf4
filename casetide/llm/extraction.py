"""Extracting the main text of web pages.

A conditional random field labels a page's sequence of leaf blocks as main text or boilerplate. It
is trained on a bounded sample, and then applied to all pages without a shuffle.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.batches import make_batch_udf, sanitize_text
from casetide.llm.crf import FeatureSequence, Crf, fit_crf
from casetide.llm.page_blocks import Block
from casetide.llm.page_layout import extract_block_features, page_blocks
from casetide.llm.starter_pages import generate_starter_pages


def train_extractor(
    pages_df: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 128 * 2**10,
    html_col: str = "html",
) -> Crf:
    """Fit the model on the labelled starter pages and on a sample of ``pages_df``.

    The sample has at most ``max_pages`` pages of up to ``max_page_bytes``, selected by hash. To
    label a page manually, set ``data-label="main"`` on its main text elements and ``"boilerplate"``
    on nested elements to exclude. Otherwise, labels are inferred from an ``article`` or ``main``
    element. Pages with neither source of labels, null pages and duplicates are skipped.
    """
    eligible_df = (
        pages_df.select(sanitize_text(html_col).alias("html"))
        .filter(F.octet_length("html").between(1, max_page_bytes))
        .withColumn("draw", F.xxhash64("html"))
    )
    # Sample the hashes only; otherwise every task would send the full HTML of its local top N.
    sample_hashes_df = (
        eligible_df.select("draw").distinct().orderBy("draw").limit(max_pages)
    )
    sample_df = eligible_df.join(F.broadcast(sample_hashes_df), "draw").dropDuplicates(
        ["draw"]
    )
    sampled_pages = sorted(row["html"] for row in sample_df.collect())
    parsed = map(page_blocks, [*generate_starter_pages(), *sampled_pages])
    return fit_crf(
        [
            (_build_feature_sequence(blocks), labels)
            for blocks in parsed
            if (labels := _labels(blocks))
        ]
    )


def extract_main_text(
    pages_df: DataFrame, model: Crf, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks of each full page that the model labels as main text.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with single spaces. Null pages and pages with no main text produce an empty string. Malformed
    HTML is parsed on a best-effort basis. All rows are kept, and any ``text`` column is replaced.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_text(page, model) for page in batch.to_pylist()], pa.string()
        )

    extract_udf = make_batch_udf(pages_df.sparkSession, extract_batch, pa.string())
    return pages_df.withColumn("text", extract_udf(sanitize_text(html_col)))


def _extract_page_text(page: str, model: Crf) -> str:
    blocks = page_blocks(page)
    return " ".join(
        block.text
        for block, is_main in zip(blocks, model.decode(_build_feature_sequence(blocks)))
        if is_main
    )


def _build_feature_sequence(blocks: list[Block]) -> FeatureSequence:
    """Build the CRF input, marking consecutive blocks with the same parent and region as joined."""
    locations = [
        (block.element.path[1], block.element.innermost_region) for block in blocks
    ]
    joined = [
        location == previous
        for location, previous in zip(locations, [None, *locations])
    ]
    return FeatureSequence(extract_block_features(blocks), joined)


def _labels(blocks: list[Block]) -> list[bool]:
    """Return whether each block is main text, or an empty list if labels cannot be inferred."""
    elements = [block.element for block in blocks]
    if any(element.label for element in elements):
        return [element.label == "main" for element in elements]
    landmark = (
        "article"
        if any("article" in element.ancestry for element in elements)
        else "main"
    )
    inferred_labels = [
        landmark in element.ancestry
        and element.regions
        <= ({"content", "header"} if element.block_tag == "h1" else {"content"})
        for element in elements
    ]
    return inferred_labels if any(inferred_labels) else []
