"""Tests for chat formatting. All turns are synthetic."""

from hashlib import sha256
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casetide.llm.chat import (
    CHAT_ML,
    START_STATE,
    ChatTemplate,
    audit_chats,
    format_chats,
)
from tests.rows import get_physical_plan, collect_sorted

TURN_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)
BRACKET_TEMPLATE = ChatTemplate(
    turn_start="[#", role_end="]", turn_end="[#/]", control_prefix="[#"
)


def make_turns_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
    )
    return spark.createDataFrame(table)


def to_turn_rows(conversations):
    return [
        (conv_id, turn, *message)
        for conv_id, conversation in enumerate(conversations)
        for turn, message in enumerate(conversation)
    ][::-1]


def digests(conversation):
    plain_text = "".join(f"{role}\n{text}\n" for role, text in conversation)
    loss_text = "".join(text for role, text in conversation if role == "assistant")
    plain_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (plain_text, loss_text)
    )
    return len(conversation), plain_digest, len(loss_text), loss_digest


def run_audit(parts, template=CHAT_ML):
    return [row[1:5] for row in collect_sorted(audit_chats(parts, template))]


def test_loss_mask_covers_only_assistant_text(spark):
    turns = make_turns_df(spark, [(1, 1, "assistant", "a<|b"), (1, 0, "user", "q")])
    (chat,) = format_chats(turns).collect()
    assert list(map(tuple, chat.segments)) == [
        ("<|im_start|>user\n", False),
        ("q", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("a<\\|b", True),
        ("<|im_end|>\n", False),
    ]
    assert chat.text == "".join(segment.text for segment in chat.segments)
    chat_with_end_loss = format_chats(
        turns, ChatTemplate(loss_on_turn_end=True)
    ).first()
    assert [segment.loss for segment in chat_with_end_loss.segments] == [False] * 4 + [
        True
    ] * 2


@pytest.mark.parametrize("template", [CHAT_ML, BRACKET_TEMPLATE])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = Random(1)
    fragments = [
        template.turn_start,
        template.turn_end,
        *"<|[#]\\\n\r$1é🙂",
        "assistant",
        "",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ] + [[("\\\n" * 50_000, "<|" * 300_000), ("assistant", "\\" * 500_001)]]
    parts = format_chats(make_turns_df(spark, to_turn_rows(conversations)), template)
    assert run_audit(parts, template) == list(map(digests, conversations))


def run_machine(roles):
    state, violations = START_STATE, []
    for position, role in enumerate(roles):
        if role not in CHAT_ML.transitions[state]:
            violations.append(position)
        state = role if role in CHAT_ML.transitions else state
    return min(violations, default=None), state == "assistant"


@pytest.mark.parametrize("turns_per_part", [1, 2, 1_024])
def test_role_order_validation_matches_reference_state_machine(spark, turns_per_part):
    roles = ["system", "user", "assistant", "tool", "narrator"]
    sequences = [
        sequence for length in range(1, 5) for sequence in product(roles, repeat=length)
    ]
    turns = make_turns_df(
        spark,
        to_turn_rows([[(role, "x") for role in sequence] for sequence in sequences]),
    )
    audit_df = audit_chats(format_chats(turns, turns_per_part=turns_per_part))
    actual = collect_sorted(audit_df, "conv_id", "first_violation", "finished")
    assert [row[1:] for row in actual] == list(map(run_machine, sequences))


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -5_000, None, None),
        (None, 3, "assistant", None),
        (None, 2, "user", "who"),
    ]
    colliding_columns = dict.fromkeys(
        ["block", "state", "segments", "position"], F.lit(0)
    )
    assert run_audit(
        format_chats(make_turns_df(spark, rows).withColumns(colliding_columns))
    ) == [
        digests(
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", "last"),
            ]
        ),
        digests([("user", "who"), ("assistant", "")]),
    ]
    assert run_audit(format_chats(make_turns_df(spark, []))) == []


def test_large_conversation_is_split_into_bounded_parts_across_partitions(
    spark, many_partitions
):
    conversation = [(["user", "assistant"][i % 2], str(i)) for i in range(2_000)]
    parts = format_chats(
        make_turns_df(spark, to_turn_rows([conversation])), turns_per_part=99
    )
    sizes = parts.select("n_turns", F.spark_partition_id().alias("task")).toPandas()
    assert sizes.n_turns.max() == 99 and sizes.task.nunique() > 3
    assert run_audit(parts) == [digests(conversation)]
    assert audit_chats(parts).first().valid_order


def test_whole_flag_is_set_only_for_single_part_conversations(spark):
    turn_numbers = {1: [0, 1], 2: [0, 1, 2], 3: [7, 7, 7], 4: [8], 5: [1, 2]}
    rows = [
        (conv_id, turn, "assistant", "a")
        for conv_id in turn_numbers
        for turn in turn_numbers[conv_id]
    ]
    parts = format_chats(make_turns_df(spark, rows), turns_per_part=2)
    assert collect_sorted(parts.where("whole"), "conv_id") == [(1,), (4,)]
    conversations = [
        [("assistant", "a")] * len(turns) for turns in turn_numbers.values()
    ]
    assert run_audit(parts) == list(map(digests, conversations))


def test_plan_has_no_python_udfs_or_nested_loop_joins(spark):
    plan = get_physical_plan(
        audit_chats(format_chats(make_turns_df(spark, [(1, 0, "user", "q")])))
    )
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "Arrow", "NestedLoop")
    )


@pytest.mark.parametrize(
    "change", [{"turn_end": "</s>"}, {"control_prefix": "<"}, {"role_end": ""}]
)
def test_rejects_template_that_cannot_be_escaped(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
