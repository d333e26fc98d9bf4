"""Formatting conversations for fine-tuning, with built-in DataFrame functions only."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START_STATE = "<start>"
ESCAPE_CHAR = "\\"
TURNS_PER_PART = 1_024
_LAST_BLOCK = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format, allowed role transitions and loss mask settings for a conversation.

    A turn is rendered as ``turn_start``, role, ``role_end``, text, ``turn_end``. ``transitions``
    maps each state (``START_STATE`` or the last known role) to the roles allowed next.

    Both turn markers begin with ``control_prefix``. To prevent marker injection, roles and texts
    are escaped by doubling backslashes and inserting one between the prefix's two characters.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    control_prefix: str = "<|"
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START_STATE: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    final_states: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self):
        prefix = self.control_prefix
        if (
            len(prefix) != 2
            or len(self.role_end) != 1
            or len({*prefix, self.role_end, ESCAPE_CHAR}) < 4
        ):
            raise ValueError(
                "control_prefix needs two characters and role_end one, all different"
            )
        if not (
            self.turn_start.startswith(prefix) and self.turn_end.startswith(prefix)
        ):
            raise ValueError("turn_start and turn_end must begin with control_prefix")

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the state machine has a transition from ``state`` for ``role``."""
        transitions = self.transitions
        next_roles = F.map_from_arrays(
            F.lit(list(transitions)),
            F.array(*[F.lit(list(roles)) for roles in transitions.values()]),
        )
        return F.array_contains(F.element_at(next_roles, state), role)

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's header, content and end marker as structs of ``text`` and ``loss``."""
        escaped_role = F.replace(
            self.escape(role), F.lit(self.role_end), F.lit(ESCAPE_CHAR + self.role_end)
        )
        is_loss_role = role.isin(*self.loss_roles)
        layout = [
            (
                F.concat(F.lit(self.turn_start), escaped_role, F.lit(self.role_end)),
                F.lit(False),
            ),
            (self.escape(text), is_loss_role),
            (F.lit(self.turn_end), is_loss_role & F.lit(self.loss_on_turn_end)),
        ]
        return F.array(
            *[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in layout]
        )

    def escape(self, text: Column) -> Column:
        """Escape ``text`` so that it contains no turn markers. ``unescape`` is the inverse."""
        backslashes_escaped = F.replace(
            text, F.lit(ESCAPE_CHAR), F.lit(2 * ESCAPE_CHAR)
        )
        prefix = self.control_prefix
        return F.replace(
            backslashes_escaped, F.lit(prefix), F.lit(ESCAPE_CHAR.join(prefix))
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the ``role`` and ``text`` of each turn."""
        start, role_end, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        turn_pattern = F.lit(
            rf"(?s){start}((?:[^\\{role_end}]++|\\.)*+){role_end}(.*?){end}"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                unescape(role).alias("role"), unescape(text).alias("text")
            ),
        )


CHAT_ML = ChatTemplate()


def unescape(text: Column) -> Column:
    """Restore the original value of an escaped role or text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def extract_loss_text(segments: Column) -> Column:
    """Concatenate and unescape the segments that contribute to the loss, in order."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return unescape(F.array_join(loss_segments["text"], ""))


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Validate and format turns from the ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Other columns are ignored. A conversation whose turns are numbered below ``turns_per_part``
    produces one row. Longer ones are split across tasks into parts of at most that many turns.

    The output columns are ``conv_id``, ``first_position`` (number of turns before this part),
    ``n_turns``, ``first_violation`` (position of the part's first invalid role transition, or
    null), ``finished`` (the conversation ends in a final state), ``whole`` (this is its only
    part), ``segments`` (``text`` and ``loss``) and ``text`` (the concatenated segments).

    Turns with an invalid transition are reported but still formatted. Null roles and texts are
    treated as empty, and an unknown role leaves the state unchanged. Null turn numbers sort last,
    ties are broken by role and text, duplicate rows are kept, and null ids form one conversation.
    """
    role, state = F.col("role"), F.col("state")
    block_number = F.coalesce(
        F.floor(F.col("turn") / turns_per_part), F.lit(_LAST_BLOCK)
    )
    keyed_df = turns_df.select(
        F.struct("conv_id", block_number.alias("number")).alias("block"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn(
        "state", F.when(role.isin(*template.transitions) & (role != START_STATE), role)
    )

    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    index = F.row_number().over(block_window) - 1
    prev_state = F.coalesce(
        F.last(state, ignorenulls=True).over(preceding_window), "entry_state"
    )
    formatted_df = keyed_df.join(_compute_block_start_states(keyed_df), "block").select(
        "block",
        F.floor(index / turns_per_part).alias("part"),
        (F.col("turns_before") + index).alias("position"),
        template.allows(prev_state, role).alias("allowed"),
        F.col("end_state").isin(*template.final_states).alias("finished"),
        "total_turns",
        template.segments(role, F.col("text")).alias("segments"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    parts_df = formatted_df.groupBy("block", "part").agg(
        F.min("position").alias("first_position"),
        F.count("*").alias("n_turns"),
        F.min(F.when(~F.col("allowed"), F.col("position"))).alias("first_violation"),
        F.bool_and("finished").alias("finished"),
        (F.count("*") == F.max("total_turns")).alias("whole"),
        F.flatten(sorted_turns["segments"]).alias("segments"),
    )
    part_text = F.array_join("segments.text", "").alias("text")
    return parts_df.select("block.conv_id", "*", part_text).drop("block", "part")


def _compute_block_start_states(turns_df: DataFrame) -> DataFrame:
    """Compute each block's starting state and position from one small summary row per block."""
    sort_key = F.when(F.col("state").isNotNull(), F.struct("turn", "role"))
    blocks_df = turns_df.groupBy("block").agg(
        F.count("*").alias("n_turns"), F.max_by("state", sort_key).alias("state")
    )
    conv_window = Window.partitionBy("block.conv_id").orderBy("block.number")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_state = F.last("state", ignorenulls=True)
    return blocks_df.select(
        "block",
        F.coalesce(F.sum("n_turns").over(preceding_window), F.lit(0)).alias(
            "turns_before"
        ),
        F.sum("n_turns").over(full_window).alias("total_turns"),
        F.coalesce(last_state.over(preceding_window), F.lit(START_STATE)).alias(
            "entry_state"
        ),
        F.coalesce(last_state.over(full_window), F.lit(START_STATE)).alias("end_state"),
    )


def audit_chats(parts_df: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Compute per-conversation checksums of ``format_chats`` output to compare with the source.

    ``turns_sha256`` covers role, newline, text, newline for each turn parsed from the formatted
    text, and ``loss_sha256`` covers the unescaped loss text. Single-part conversations are hashed
    before the shuffle. SHA-256 digests cannot be combined, so the text of a multi-part conversation
    is shuffled and, unlike in formatting, must fit in one task.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_df = parts_df.withColumn(
        "turns", template.read_turns(F.col("text"))
    ).withColumns(
        {"plain": F.array_join(lines, ""), "loss": extract_loss_text(F.col("segments"))}
    )

    def hash_if_single_part(column: str) -> Column:
        return F.when(F.col("whole"), F.sha2(column, 256)).otherwise(F.col(column))

    def hash_conversation(column: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct("first_position", column)))
        concatenated = F.array_join(sorted_parts[column], "")
        return F.when(F.bool_and("whole"), concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    summary_columns = {
        "n_turns": F.size("turns"),
        "plain_piece": hash_if_single_part("plain"),
        "loss_chars": F.length("loss"),
        "loss_piece": hash_if_single_part("loss"),
        "formatted_chars": F.length("text"),
    }
    by_conversation = parsed_df.withColumns(summary_columns).groupBy("conv_id")
    return by_conversation.agg(
        F.sum("n_turns").alias("n_turns"),
        hash_conversation("plain_piece").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        hash_conversation("loss_piece").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.min("first_violation").isNull().alias("valid_order"),
        F.min("first_violation").alias("first_violation"),
        F.bool_and("finished").alias("finished"),
    )
