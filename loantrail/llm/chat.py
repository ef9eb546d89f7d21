"""Format conversations as training text with loss masks, using a declarative chat template.

The template defines each role's markers, whether its turns contribute to the loss, and the allowed
role order as a finite-state machine. Everything runs in the JVM.

The state machine runs as a parallel prefix scan and never collects a whole conversation. Each block
of turn numbers is reduced to a state transition map, and the maps are composed level by level up to
the conversation. The start state is then propagated down this tree, so no row holds more than a few
hundred elements regardless of conversation length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from loantrail.llm.expressions import nested_literal
from loantrail.operators.frames import aggregate
from loantrail.operators.skew import left_join_lookup

REJECTED_STATE = "rejected"

_BLOCK_BITS = 7
_BLOCK_KEY = ["conv_id", "block"]


@dataclass(frozen=True)
class RoleFormat:
    """A role's opening and closing markers, and loss flags for its text and closing marker."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role formats and the state machine that validates turn order.

    ``transitions[state][role]`` is the next state; undefined transitions go to ``REJECTED_STATE``.
    For a role not in ``roles``, the role name is written between the first two ``other_role``
    markers and its text between the last two.
    """

    begin: str
    roles: Mapping[str, RoleFormat]
    other_role: tuple[str, str, str]
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: frozenset[str]

    def __post_init__(self) -> None:
        openings = [self.other_role[0], *(role.opening for role in self.roles.values())]
        if len(set(openings)) < len(openings):
            raise ValueError("every role needs an opening marker of its own")
        for marker, other in product(self.markers, repeat=2):
            if len(marker) < 2 or "\\" in marker:
                raise ValueError(
                    f"marker {marker!r} needs two characters or more, and no backslash"
                )
            suffixes = [marker[i:] for i in range(marker == other, len(marker))]
            if any(
                other.startswith(suffix) or suffix.startswith(other)
                for suffix in suffixes
            ):
                raise ValueError(f"markers {marker!r} and {other!r} can overlap")

    @property
    def markers(self) -> list[str]:
        pairs = ((role.opening, role.closing) for role in self.roles.values())
        return sorted({self.begin, *self.other_role}.union(*pairs))

    @property
    def states(self) -> list[str]:
        targets = (
            state for by_role in self.transitions.values() for state in by_role.values()
        )
        return list(
            dict.fromkeys([REJECTED_STATE, self.start, *self.transitions, *targets])
        )

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of every marker, even if already escaped.

        All other text, including backslashes, is unchanged.
        """
        return regexp_replace(text, self._marker_heads("*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._marker_heads("+") + r"\\", "$1")

    def _marker_heads(self, quantifier: str) -> str:
        patterns = (
            rf"{re.escape(m[0])}(?=\\{quantifier}{re.escape(m[1:])})"
            for m in self.markers
        )
        return f"{_build_marker_lookahead(self.markers)}({'|'.join(patterns)})"


# An optional system turn, then alternating user and assistant turns, ending with the assistant.
INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[RESP]", "</s>", learn_text=True),
    },
    other_role=("[ROLE]", "[TEXT]", "[/ROLE]"),
    transitions={
        "new": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    start="new",
    accepting=frozenset({"answered"}),
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format each row of ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    ``segments`` holds the opening marker, escaped text and closing marker as (``text``, ``loss``)
    structs. ``state`` is the state after the turn, ``final_state`` the state after the last turn,
    and ``valid`` whether that is an accepting state. Invalid conversations are also formatted.

    A null text or role is treated as empty. An unknown role or a null or duplicate turn number
    leads to ``REJECTED_STATE``; gaps in turn numbers are allowed. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored.
    """
    df = _assign_turn_blocks(turns)
    fsm = _StateMachine(template)
    df = left_join_lookup(df, fsm.blocks(df), _BLOCK_KEY)
    prefix = F.filter(
        "steps", lambda step: coalesce(step["turn"] <= col("turn"), lit(True))
    )
    return df.select(
        "conv_id",
        "turn",
        "role",
        _build_turn_segments(col("role"), col("text"), template).alias("segments"),
        fsm.name(fsm.run(col("entered"), prefix)).alias("state"),
        "final_state",
        _is_valid_conversation(template),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Like ``format_turns``, but return one row per conversation with ``segments`` and ``text``.

    Turns are sorted by turn number (nulls last), then by role and text. Use ``format_turns`` for
    conversations too large to fit in a single row.
    """
    df = _assign_turn_blocks(turns)
    turn_struct = struct(col("turn").isNull(), "turn", "role", "text").alias("turn")
    # Union the final state as an extra row per conversation; a join would shuffle the text again.
    states_df = _StateMachine(template).final_states(df)
    union_df = df.select("conv_id", turn_struct).unionByName(
        states_df, allowMissingColumns=True
    )
    grouped_df = aggregate(
        union_df,
        ["conv_id"],
        final_state="max(final_state)",
        turns="sort_array(collect_list(turn))",
    )
    turn_segments = transform(
        "turns", lambda turn: _build_turn_segments(turn["role"], turn["text"], template)
    )
    segments = concat(
        array(_build_segment(lit(template.begin))), flatten(turn_segments)
    )
    result_df = grouped_df.select(
        "conv_id",
        "final_state",
        _is_valid_conversation(template),
        segments.alias("segments"),
    )
    return result_df.withColumn("text", array_join("segments.text", ""))


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse formatted text into the ``role`` and original ``text`` of each turn."""
    role_prefix, role_suffix, other_closing = template.other_role
    role_by_marker = {role.opening: name for name, role in template.roles.items()}
    openings = [
        *map(re.escape, role_by_marker),
        f"{re.escape(role_prefix)}.*?{re.escape(role_suffix)}",
    ]
    closings = map(
        re.escape, [other_closing, *(role.closing for role in template.roles.values())]
    )
    closing_pattern = (
        f"{_build_marker_lookahead(template.markers)}(?:{'|'.join(closings)})"
    )
    pattern = lit(f"(?s)({'|'.join(openings)})(.*?){closing_pattern}")

    def parse_turn(opening: Column, content: Column) -> Column:
        role_length = length(opening) - len(role_prefix + role_suffix)
        inline_role = template.unescape(
            opening.substr(lit(len(role_prefix) + 1), role_length)
        )
        role = coalesce(
            nested_literal(role_by_marker, "map<string, string>")[opening], inline_role
        )
        return struct(role.alias("role"), template.unescape(content).alias("text"))

    return zip_with(
        *(regexp_extract_all(text, pattern, group) for group in (1, 2)), parse_turn
    )


def _build_marker_lookahead(markers: list[str]) -> str:
    """Build a lookahead that avoids trying each marker at every position; matches are unchanged."""
    return f"(?=[{''.join(sorted({re.escape(marker[0]) for marker in markers}))}])"


def _assign_turn_blocks(turns: DataFrame) -> DataFrame:
    return turns.selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"shiftright(bigint(turn), {_BLOCK_BITS}) AS block",
    )


def _is_valid_conversation(template: ChatTemplate) -> Column:
    return col("final_state").isin(*template.accepting).alias("valid")


def _build_segment(text: Column, loss: bool = False) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _build_turn_segments(
    role_name: Column, content: Column, template: ChatTemplate
) -> Column:
    text = template.escape(content)
    role_prefix, role_suffix, closing = map(lit, template.other_role)
    opening = concat(role_prefix, template.escape(role_name), role_suffix)
    segments = array(
        _build_segment(opening), _build_segment(text), _build_segment(closing)
    )
    for name, role in template.roles.items():
        role_segments = array(
            _build_segment(lit(role.opening)),
            _build_segment(text, role.learn_text),
            _build_segment(lit(role.closing), role.learn_closing),
        )
        segments = when(role_name == name, role_segments).otherwise(segments)
    return segments


class _StateMachine:
    """The template's transition table. State 0 is the reject state; symbol 0 always leads to it."""

    def __init__(self, template: ChatTemplate):
        self._states = template.states
        self._roles = list(template.roles)
        self._start = lit(self._states.index(template.start))
        transitions = (template.transitions.get(state, {}) for state in self._states)
        table = [
            [
                0,
                *(
                    self._states.index(by_role.get(role, REJECTED_STATE))
                    for role in self._roles
                ),
            ]
            for by_role in transitions
        ]
        self._table = nested_literal(table, "array<array<int>>")

    def name(self, state: Column) -> Column:
        return lit(self._states)[state]

    def run(self, state: Column, steps: Column) -> Column:
        return F.aggregate(
            steps, state, lambda acc, step: self._table[acc][step["symbol"]]
        )

    def final_states(self, turns: DataFrame) -> DataFrame:
        return self._tiers(turns)[-1].select("conv_id", "final_state")

    def blocks(self, turns: DataFrame) -> DataFrame:
        """Return each block with its ``steps``, entry state (``entered``) and ``final_state``."""
        *levels, resolved_df = self._tiers(turns)
        for level_df in reversed(levels):
            resolved_df = left_join_lookup(
                level_df, _propagate_entry_states(resolved_df), _BLOCK_KEY
            )
        return resolved_df.drop("effect")

    def _tiers(self, turns: DataFrame) -> list[DataFrame]:
        """Build tree levels from turn blocks up to conversations; turn numbers determine depth."""
        max_block = turns.selectExpr("max(greatest(block, ~block))").first()[0] or 0
        levels = [self._of_turns(turns)]
        while max_block := max_block >> _BLOCK_BITS:
            levels.append(self._of_blocks(levels[-1], shiftright("block", _BLOCK_BITS)))
        conversations = self._of_blocks(levels[-1], lit(0)).withColumns(
            {
                "entered": self._start,
                "final_state": self.name(col("effect")[self._start]),
            }
        )
        return [*levels, conversations]

    def _of_turns(self, turns: DataFrame) -> DataFrame:
        role_index = array_position(lit(self._roles), col("role")).cast("int")
        is_valid_turn = (count("*") == 1) & col("turn").isNotNull()
        symbol = when(is_valid_turn, F.max(role_index)).otherwise(0).alias("symbol")
        steps = sort_array(collect_list(struct("turn", "symbol"))).alias("steps")
        blocks = (
            turns.groupBy(*_BLOCK_KEY, "turn")
            .agg(symbol)
            .groupBy(*_BLOCK_KEY)
            .agg(steps)
        )
        return self._with_effect(blocks, lambda state: self.run(state, col("steps")))

    def _of_blocks(self, blocks: DataFrame, parent_id: Column) -> DataFrame:
        """Build the parent level, with child blocks sorted in ``parts`` (null block last)."""
        child = struct(col("block").isNull(), "block", "effect").alias("part")
        grouped = blocks.select("conv_id", parent_id.alias("block"), child).groupBy(
            *_BLOCK_KEY
        )
        level_df = grouped.agg(sort_array(collect_list("part")).alias("parts"))
        return self._with_effect(
            level_df, lambda state: _apply_transitions(state, col("parts"))
        )

    def _with_effect(
        self, blocks: DataFrame, transition: Callable[[Column], Column]
    ) -> DataFrame:
        all_states = lit(list(range(len(self._states))))
        return blocks.withColumn("effect", transform(all_states, transition))


def _apply_transitions(state: Column, children: Column) -> Column:
    return F.aggregate(children, state, lambda acc, child: child["effect"][acc])


def _propagate_entry_states(blocks: DataFrame) -> DataFrame:
    """Explode child blocks and derive each ``entered`` state from the preceding siblings."""
    children = blocks.select("*", posexplode("parts").alias("n_before", "part"))
    entry_state = _apply_transitions(
        col("entered"), F.slice("parts", 1, col("n_before"))
    )
    return children.select(
        "conv_id", "part.block", entry_state.alias("entered"), "final_state"
    )
