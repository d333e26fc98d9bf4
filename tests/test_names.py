"""Tests for fuzzy matching by edit distance, using synthetic names and misspellings."""

import random

import pytest

from casetide.operators.names import match_names_to_register, fuzzy_join_texts
from tests.rows import report, make_reports_df, table, collect_sorted

LETTERS = "ab\N{LATIN SMALL LETTER E WITH ACUTE}\N{TULIP}"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        end = len(text)
        pos = rng.choice([0, end, rng.randint(0, end), rng.randint(0, end)])
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(
    "max_distance, short_text, crowded_block",
    [(2, 32, 64), (2, 9, 1), (1, 6, 2), (3, 12, 4)],
)
def test_fuzzy_join_with_blocking_matches_brute_force(
    spark, max_distance, short_text, crowded_block
):
    rng = random.Random(short_text)
    base_texts = [
        "".join(rng.choices(LETTERS, k=size))
        for size in (0, 2, 6, 9, 10, 13, 31, 33, 40)
    ]
    targets = {add_typos(rng, base_text) for base_text in base_texts for _ in range(10)}
    probes = {add_typos(rng, target) for target in sorted(targets) for _ in range(2)}
    input_dfs = [
        spark.createDataFrame(list(zip(texts)), "text string")
        for texts in (probes, targets)
    ]
    assert collect_sorted(
        fuzzy_join_texts(*input_dfs, max_distance, short_text, crowded_block)
    ) == sorted(
        (probe, target, distance)
        for probe in probes
        for target in targets
        if (distance := edit_distance(probe, target)) <= max_distance
    )


def test_name_matching_selects_closest_entry_and_counts_ties(spark):
    official_names = [
        "Bergen",
        "Bergen",
        "Borgen",
        "S\N{LATIN SMALL LETTER U WITH ACUTE}d",
    ]
    entries = [(9 - i, name, "P", 1, None) for i, name in enumerate(official_names)]
    register_df = table(spark, "municipalities", entries)
    expected = [
        (" BERGEN ", 1, 8, 0, 2),
        ("Birgen", 1, 7, 1, 3),
        ("Borg", 1, 7, 2, 1),
        ("Elders", 1, None, None, 0),
        ("Su\N{COMBINING ACUTE ACCENT}d", 1, 6, 0, 1),
    ]
    names = [None, "", *[row[0] for row in expected]]
    reports_df = make_reports_df(spark, [report(1, 1, name) for name in names])
    assert collect_sorted(match_names_to_register(reports_df, register_df)) == expected


def test_skewed_block_of_short_names_retains_all_candidates(spark, many_partitions):
    def make_name(first_offset, second_offset):
        return f"stad{chr(0x4E00 + first_offset)}{chr(0x5E00 + second_offset)}"

    official_names = [make_name(i, i) for i in range(1_500)]
    spellings = [
        make_name(i if i % 100 == 0 else 2_000 + i, 2_000) for i in range(1_500)
    ]
    entries = [(code, name, "P", 1, None) for code, name in enumerate(official_names)]
    reports_df = make_reports_df(
        spark, [report(1, 1, spelling) for spelling in spellings]
    )
    matched_df = match_names_to_register(
        reports_df, table(spark, "municipalities", entries)
    )
    assert collect_sorted(matched_df) == sorted(
        (spelling, 1, i, 1, 1) if i % 100 == 0 else (spelling, 1, 0, 2, 1_500)
        for i, spelling in enumerate(spellings)
    )
