"""Fuzzy matching of reported names to the register by exact edit distance, without a cross join.

Names are assigned blocking keys such that any two within the maximum distance share at least one
block, and only names in the same block are compared:

* Short strings are blocked by deletion variants: strings within distance k become equal after
  deleting at most k characters from each.
* Long strings have too many variants. A register string is split into k + 1 segments, one of which
  must appear unchanged, at nearly the same position, in any string within distance k (Li et al.,
  2011). If many names share a segment, their block is split again on the remaining characters.

Blocks that are still too large are salted to spread the comparisons across tasks.
"""

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.partitioning import salted_join, repartition_if_few_splits
from casetide.workspace import checkpoint, checkpoint_with_count

MAX_EDIT_DISTANCE = 2
SHORT_TEXT_LENGTH = 32
LARGE_BLOCK_THRESHOLD = 64


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to Unicode NFC, lowercase it and trim surrounding spaces."""

    @F.pandas_udf("string")
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return F.trim(F.lower(normalize_nfc(name)))


def match_names_to_register(
    reports: DataFrame, register: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Match each reported name to its closest register entry, if any; ties go to the lowest code.

    Each edit distance is searched only for names that have no closer match.
    """
    reported_names = checkpoint(
        reports.where(F.col("municipality") != "")
        .groupBy(F.col("municipality").alias("reported_name"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("text", normalize_name("reported_name"))
    )
    register_names = checkpoint(
        register.groupBy(normalize_name("municipality").alias("match")).agg(
            F.min("municipality_code").alias("code"), F.count("*").alias("entries")
        )
    )
    targets = repartition_if_few_splits(
        register_names.select(F.col("match").alias("text"))
    )
    matches = [
        targets.select("text", F.col("text").alias("match"), F.lit(0).alias("distance"))
    ]
    unmatched = reported_names.select("text").distinct()
    for distance in range(1, max_distance + 1):
        unmatched, n_unmatched = checkpoint_with_count(
            unmatched.join(matches[-1], "text", "left_anti")
        )
        if not n_unmatched:
            break
        matches.append(checkpoint(fuzzy_join_texts(unmatched, targets, distance)))
    best_matches = (
        reduce(DataFrame.unionByName, matches)
        .join(register_names, "match")
        .groupBy("text", "distance")
        .agg(F.min("code").alias("code"), F.sum("entries").alias("entries"))
        .groupBy("text")
        .agg(
            F.min_by("code", "distance").alias("municipality_code"),
            F.min("distance").alias("distance"),
            F.min_by("entries", "distance").alias("n_candidates"),
        )
    )
    return (
        reported_names.join(best_matches, "text", "left")
        .drop("text")
        .fillna({"n_candidates": 0})
    )


def fuzzy_join_texts(
    probes: DataFrame,
    targets: DataFrame,
    max_distance: int = MAX_EDIT_DISTANCE,
    short_text_length: int = SHORT_TEXT_LENGTH,
    large_block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return all probe ``text`` and target ``match`` pairs within ``max_distance`` edits.

    Both inputs must have a single ``text`` column of distinct values. The result includes each
    pair's ``distance``. ``short_text_length`` and ``large_block_threshold`` only affect performance.
    """
    # ``rest`` is the part of a string not yet known to be shared by all members of its block.
    initial_cols = {"block": F.lit(0).cast("bigint"), "rest": F.col("text")}
    probes = probes.withColumns(initial_cols)
    targets = targets.withColumns(initial_cols)
    length = F.length("rest")
    blocked_probes, blocked_targets = [], []
    while True:
        short_probes = probes.where(length <= short_text_length + max_distance)
        blocked_probes.append(_block_by_deletions(short_probes, max_distance))
        blocked_targets.append(
            _block_by_deletions(
                targets.where(length <= short_text_length), max_distance
            )
        )
        probes = _block_by_segments(
            probes, max_distance, short_text_length, slack=max_distance
        )
        targets = _block_by_segments(targets, max_distance, short_text_length, slack=0)
        probe_blocks = probes.select("block").distinct()
        targets, n_targets = checkpoint_with_count(
            targets.join(probe_blocks, "block", "left_semi")
        )
        if not n_targets:
            break
        block_sizes = targets.groupBy("block").count()
        large_blocks, n_large_blocks = checkpoint_with_count(
            block_sizes.where(F.col("count") > large_block_threshold)
        )
        blocked_probes.append(probes.select("text", "block"))
        blocked_targets.append(
            targets.join(large_blocks, "block", "left_anti").select("text", "block")
        )
        if not n_large_blocks:
            break
        probes = checkpoint(probes.join(large_blocks, "block", "left_semi").distinct())
        targets = targets.join(large_blocks, "block", "left_semi")
    candidates = reduce(DataFrame.union, blocked_targets).withColumnRenamed(
        "text", "match"
    )
    return (
        salted_join(
            reduce(DataFrame.union, blocked_probes),
            candidates,
            "block",
            large_block_threshold,
        )
        .select(
            "text",
            "match",
            F.levenshtein("text", "match", max_distance).alias("distance"),
        )
        .where(F.col("distance") >= 0)
        .distinct()
    )


def _block_by_deletions(texts: DataFrame, max_deletions: int) -> DataFrame:
    """Emit a blocking key per distinct variant of ``rest`` with at most ``max_deletions`` deletions."""
    # Position 0 deletes nothing.
    delete_char_sql = "left(each, at - 1) || substr(each, at + 1)"
    single_deletions_sql = (
        f"transform(sequence(0, length(each)), at -> {delete_char_sql})"
    )
    variants_sql = "array(rest)"
    for _ in range(max_deletions):
        variants_sql = f"array_distinct(flatten(transform({variants_sql}, each -> {single_deletions_sql})))"
    variants = texts.withColumn("variant", F.explode(F.expr(variants_sql)))
    return variants.select("text", F.xxhash64("block", "variant").alias("block"))


def _block_by_segments(
    texts: DataFrame, max_distance: int, short_text_length: int, slack: int
) -> DataFrame:
    """Emit a blocking key per segment of a long ``rest``, removing that segment from ``rest``.

    With ``slack``, a string is segmented for every target length within ``slack`` of its own, and
    each segment is also shifted by up to ``slack`` positions in either direction.
    """
    n_segments = max_distance + 1
    offsets = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    return (
        texts.where(F.length("rest") > short_text_length - slack)
        .withColumn("growth", offsets)
        .withColumn("shift", offsets)
        # The shift costs edits before the segment; the remaining length change costs edits after it.
        .where(F.expr(f"abs(shift) + abs(growth - shift) <= {slack}"))
        .withColumn("size", F.length("rest") - F.col("growth"))
        .where(F.col("size") > short_text_length)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(n_segments - 1))))
        .withColumn("start", F.expr(f"int(piece * size div {n_segments}) + shift"))
        .withColumn("stop", F.expr(f"int((piece + 1) * size div {n_segments}) + shift"))
        .where((F.col("start") >= 0) & (F.col("stop") <= F.length("rest")))
        .selectExpr(
            "text",
            "xxhash64(block, size, piece, substr(rest, start + 1, stop - start)) as block",
            "concat(left(rest, start), substr(rest, stop + 1)) as rest",
        )
    )
