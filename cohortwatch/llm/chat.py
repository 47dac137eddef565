"""Format conversations for training: validate role order, apply a chat template and mask the loss.

Only DataFrame operations are used. Each conversation is split into parts covering a bounded range
of turn numbers, so a very long one is distributed across tasks. Its text is shuffled once.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 256

ROLE, TEXT = "{role}", "{text}"
_PLACEHOLDER = re.compile(f"({re.escape(ROLE)}|{re.escape(TEXT)})")
_START, _REJECTED = "start", "rejected"


@dataclass(frozen=True)
class Segment:
    """A turn template fragment, which may contain ROLE or TEXT, and the roles it has loss for."""

    form: str
    loss_roles: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn, and a state machine defining the valid role orders.

    ``transitions`` maps a state and a role to the next state, beginning at 'start'; a role not
    listed for the current state is out of order. ``controls`` are the control strings reserved for
    the template. Within turn text, they are escaped with a backslash after the first character, as
    are strings that already look escaped. Other text is unchanged, and escaping is reversible.
    """

    segments: tuple[Segment, ...]
    controls: tuple[str, ...]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]

    def __post_init__(self) -> None:
        if _PLACEHOLDER.findall(self._form) != [ROLE, TEXT]:
            raise ValueError(f"a turn must hold {ROLE} and then {TEXT}, once each")
        if not self._form.partition(TEXT)[2].startswith(self.controls):
            raise ValueError(
                "a control string must follow the text, to mark where it ends"
            )
        reserved_chars = {control[:1] for control in self.controls} | {"\\"}
        for control in self.controls:
            if (
                len(control) < 2
                or control[0] == "\\"
                or reserved_chars & set(control[1:])
            ):
                raise ValueError(
                    f"the control string {control!r} can't be escaped reversibly"
                )
        if _START not in self.transitions or _REJECTED in self.transitions:
            raise ValueError(
                f"there must be a state '{_START}', and none named '{_REJECTED}'"
            )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return F.regexp_replace(text, self._control_starts(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, "(" + self._control_starts(r"\\") + r")\\", "$1")

    def write_turn(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of (text, loss) segments. The role is URL-encoded."""
        substitutions = {ROLE: F.url_encode(role), TEXT: self.escape(text)}

        def render_segment(segment: Segment) -> Column:
            fragments = (
                substitutions.get(fragment, F.lit(fragment))
                for fragment in _PLACEHOLDER.split(segment.form)
            )
            has_loss = (
                role.isin(*segment.loss_roles) if segment.loss_roles else F.lit(False)
            )
            return F.struct(F.concat(*fragments).alias("text"), has_loss.alias("loss"))

        return F.array(*map(render_segment, self.segments))

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of (role, text) structs."""
        capture_groups = {ROLE: r"([\w.*+%-]*?)", TEXT: "(.*?)"}
        fragments = (
            capture_groups.get(fragment, re.escape(fragment))
            for fragment in _PLACEHOLDER.split(self._form)
        )
        turn_pattern = F.lit("(?s)" + "".join(fragments))
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                F.url_decode(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def next_state(self, state: Column, role: Column) -> Column:
        """Apply one state machine transition. The 'rejected' state is terminal."""
        branches = (
            F.when((state == from_state) & (role == allowed_role), to_state)
            for from_state, role_transitions in self.transitions.items()
            for allowed_role, to_state in role_transitions.items()
        )
        return F.coalesce(*branches, F.lit(_REJECTED))

    @property
    def _form(self) -> str:
        return "".join(segment.form for segment in self.segments)

    def _control_starts(self, escape_prefix: str) -> str:
        """Build a regex for a control string's first character, allowing backslashes after it."""
        return "|".join(
            rf"{re.escape(control[0])}(?={escape_prefix}\\*{re.escape(control[1:])})"
            for control in self.controls
        )


# The ChatML template, with loss computed on assistant text only.
CHATML = ChatTemplate(
    segments=(
        Segment(f"<|im_start|>{ROLE}\n"),
        Segment(TEXT, loss_roles=("assistant",)),
        Segment("<|im_end|>\n"),
    ),
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=("answered",),
)


def _state_struct(state: Column, rejected_turn: Column) -> Column:
    return F.struct(
        state.alias("state"), rejected_turn.cast("bigint").alias("rejected_turn")
    )


def _validate_role_order(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's index, along with its conversation's part count and end state.

    The state machine runs on each part from every possible state, so parts can be processed in
    parallel. Only the few outcomes per part are then composed sequentially.
    """

    def apply_turn(acc: Column, turn: Column) -> Column:
        state = template.next_state(acc["state"], turn["role"])
        next_acc = _state_struct(state, F.when(state == _REJECTED, turn["turn"]))
        return F.when(acc["state"] == _REJECTED, acc).otherwise(next_acc)

    def apply_part(acc: Column, part: Column) -> Column:
        return F.coalesce(F.get(part["outcomes"], state_index(acc["state"])), acc)

    def state_index(state: Column) -> Column:
        return F.array_position(states, state).cast("int") - 1

    target_states = {
        state
        for role_transitions in template.transitions.values()
        for state in role_transitions.values()
    }
    states = F.lit(sorted({*template.transitions, *target_states} - {_REJECTED}))
    roles = F.sort_array(F.collect_list(F.struct("turn", "role")))
    outcomes = F.transform(
        states,
        lambda state: F.aggregate(
            "roles", _state_struct(state, F.lit(None)), apply_turn
        ),
    )
    part = F.struct(F.col("key.block").isNull().alias("unnumbered"), "key", "outcomes")
    return (
        turns.groupBy("key")
        .agg(roles.alias("roles"))
        .select("key", outcomes.alias("outcomes"))
        .groupBy("key.conv_id")
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
        .select(
            F.col("parts.key").alias("keys"),
            F.size("parts").alias("n_parts"),
            F.aggregate(
                "parts", _state_struct(F.lit(_START), F.lit(None)), apply_part
            ).alias("end"),
        )
        .select("n_parts", "end.*", F.posexplode("keys").alias("part", "key"))
    )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows into one row per ``part`` of each conversation.

    A part covers ``turns_per_part`` turn numbers, so most conversations have only one. It contains
    ``segments`` (text and loss flag) and their concatenation, ``formatted``. Each part also has
    conversation-level columns: ``n_parts``, ``valid`` (the role order is allowed), ``rejected_turn``
    (the first invalid turn, if any) and ``complete`` (valid and ending in a final state).

    Duplicate and out-of-order rows are retained. Turns are sorted by number (nulls last), then by
    role and text. A null role or text is treated as empty, and rows with a null id form a single
    conversation. Other columns are ignored.
    """
    turn = F.col("turn").cast("bigint")
    turns = conversations.select(
        F.struct("conv_id", F.floor(turn / turns_per_part).alias("block")).alias("key"),
        turn.alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    rendered_turns = F.transform(
        sorted_turns, lambda row: template.write_turn(row["role"], row["text"])
    )
    parts = turns.groupBy("key").agg(F.flatten(rendered_turns).alias("segments"))
    return parts.join(_validate_role_order(turns, template), "key").select(
        "key.conv_id",
        "part",
        "n_parts",
        "segments",
        F.array_join("segments.text", "").alias("formatted"),
        (F.col("state") != _REJECTED).alias("valid"),
        "rejected_turn",
        F.col("state").isin(*template.final_states).alias("complete"),
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Audit formatted parts by computing digests of each conversation's parsed turns and loss text.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped segments included in the loss. SHA-256 can't be merged
    from partial hashes, so multi-part conversations are reassembled; no other text is shuffled.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    loss_texts = F.transform(
        loss_segments, lambda segment: template.unescape(segment["text"])
    )
    parsed_df = formatted.withColumn(
        "turns", template.read_turns(F.col("formatted"))
    ).withColumns(
        {"lines": F.array_join(lines, ""), "loss": F.array_join(loss_texts, "")}
    )

    def digest(column_name: str) -> Column:
        is_single_part = F.col("n_parts") == 1
        payload = (
            F.when(is_single_part, F.sha2(column_name, 256))
            .otherwise(F.col(column_name))
            .alias("sent")
        )
        concatenated = F.array_join(
            F.sort_array(F.collect_list(F.struct("part", payload)))["sent"], ""
        )
        return F.when(is_single_part, concatenated).otherwise(F.sha2(concatenated, 256))

    aggregations = {
        "n_turns": F.sum(F.size("turns")),
        "turns_sha256": digest("lines"),
        "loss_chars": F.sum(F.length("loss")),
        "loss_sha256": digest("loss"),
        "formatted_chars": F.sum(F.length("formatted")),
    }
    return (
        parsed_df.groupBy("conv_id", "n_parts", "valid", "complete")
        .agg(*(aggregation.alias(name) for name, aggregation in aggregations.items()))
        .select("conv_id", *aggregations, "valid", "complete")
    )
