"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import product

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from loantrail.llm.chat import (
    INSTRUCTION_TEMPLATE,
    RoleFormat,
    format_conversations,
    format_turns,
    parse_turns,
)
from loantrail.llm.queries import CHAT_DIGESTS_SQL, chat_round_trip, read_conversations
from loantrail.sources.tables import create_small_dataframe
from tests.llm.support import collect_multiset, is_jvm_only_plan

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def make_turns(spark, rows):
    schema = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    df = create_small_dataframe(spark, rows, schema).coalesce(2)
    return df.selectExpr("*", "1 AS block", "1 AS steps", "1 AS segments", "1 AS state")


def test_round_trip_matches_source_digests(spark, medium_book):
    with duckdb.connect() as connection:
        path = f"{medium_book}/conversations.parquet"
        connection.execute(f"CREATE VIEW conversations AS FROM '{path}'")
        source = connection.sql(CHAT_DIGESTS_SQL)
        columns = source.columns
        expected = Counter(source.fetchall())
    result = chat_round_trip(read_conversations(spark, medium_book))
    assert is_jvm_only_plan(result) and collect_multiset(result, *columns) == expected


def test_loss_applies_only_to_assistant_text_and_markers_are_escaped(spark):
    rows = [(1, 7, "assistant", r"</s> a\b"), (1, 2, "user", "[INST] hi")]
    result = format_conversations(make_turns(spark, rows)).first()
    assert (
        result.text == r"<s>[INST][\INST] hi[/INST][RESP]<\/s> a\b</s>" and result.valid
    )
    assert [segment.text for segment in result.segments if segment.loss] == [
        r"<\/s> a\b"
    ]


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = random.Random(3)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        "\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 9)) for n in range(400)] + [
        "[RESP]x" * 50_000
    ]
    rows = [
        (n, 0, rng.choice([*ROLES.values(), texts[n // 2]]), t)
        for n, t in enumerate(texts)
    ]
    formatted = format_conversations(make_turns(spark, rows))
    parsed = formatted.select("conv_id", inline(parse_turns(col("text"))))
    assert collect_multiset(parsed, "conv_id", "0", "role", "text") == Counter(rows)


@pytest.mark.parametrize("gap", [3, 1000])
def test_state_machine_validates_role_sequences_across_blocks(spark, gap):
    sequences = [
        "".join(roles) for n in range(1, 5) for roles in product(ROLES, repeat=n)
    ]
    sequences += ["s" + "ua" * 300, "ua" * 150 + "a" + "ua" * 150, "ua" * 200 + "u"]
    rows = [
        (n, gap * i - 200, ROLES[role], "")
        for n, sequence in enumerate(sequences)
        for i, role in enumerate(sequence)
    ]
    formatted = format_turns(make_turns(spark, rows))
    assert collect_multiset(
        formatted, "conv_id", "valid", "state = 'answered'"
    ) == Counter(
        (
            n,
            *(
                bool(re.fullmatch("s?(ua)+", candidate))
                for candidate in (sequence, sequence[: i + 1])
            ),
        )
        for n, sequence in enumerate(sequences)
        for i in range(len(sequence))
    )
    assert collect_multiset(
        format_conversations(make_turns(spark, rows)), "conv_id", "valid"
    ) == Counter(
        (n, bool(re.fullmatch("s?(ua)+", sequence)))
        for n, sequence in enumerate(sequences)
    )


def test_long_conversation_is_rejected_from_first_invalid_turn(spark):
    n_turns, invalid_index = 100_000, 77_777
    turns = spark.range(n_turns).selectExpr(
        "1L AS conv_id",
        "200 * id AS turn",
        f"if(id % 2 = 0 OR id = {invalid_index}, 'user', 'assistant') AS role",
        "'' AS text",
    )
    states = (
        format_turns(turns).groupBy("state", "valid").agg(F.min("turn"), count("*"))
    )
    assert collect_multiset(states, "*") == {
        ("asked", False, 0, invalid_index // 2 + 1): 1,
        ("answered", False, 200, invalid_index // 2): 1,
        ("rejected", False, 200 * invalid_index, n_turns - invalid_index): 1,
    }


def test_turn_numbers_support_full_bigint_range(spark):
    roles_by_turn = {
        -(2**63): "system",
        -1: "user",
        0: "assistant",
        2**63 - 1: "user",
        None: "assistant",
    }
    formatted = format_turns(
        make_turns(spark, [(1, turn, role, "") for turn, role in roles_by_turn.items()])
    )
    expected_states = ["briefed", "asked", "answered", "asked", "rejected"]
    assert collect_multiset(formatted, "turn", "state") == Counter(
        zip(roles_by_turn, expected_states)
    )


def test_null_or_duplicate_turns_and_null_roles_are_formatted_but_invalid(spark):
    rows = [(1, 0, "user", "q"), (1, 1, "assistant", "a"), (1, 1, "assistant", "a")]
    rows += [(2, None, "assistant", "a"), (2, 5, "user", None), (3, 0, None, "x")]
    rows += [(None, 0, "user", ""), (None, 1, "assistant", None)]
    assert collect_multiset(
        format_conversations(make_turns(spark, rows)), "conv_id", "valid", "text"
    ) == {
        (1, False, "<s>[INST]q[/INST][RESP]a</s>[RESP]a</s>"): 1,
        (2, False, "<s>[INST][/INST][RESP]a</s>"): 1,
        (3, False, "<s>[ROLE][TEXT]x[/ROLE]"): 1,
        (None, True, "<s>[INST][/INST][RESP]</s>"): 1,
    }
    assert chat_round_trip(make_turns(spark, [])).collect() == []


def test_template_supports_custom_roles_and_transitions(spark):
    template = replace(
        INSTRUCTION_TEMPLATE,
        roles={"tool": RoleFormat("(tool)", "(done)", learn_closing=True)},
        transitions={"new": {"tool": "answered"}},
    )
    result = format_turns(make_turns(spark, [(1, 0, "tool", "42")]), template).first()
    assert result.valid and result.segments == [
        ("(tool)", False),
        ("42", False),
        ("(done)", True),
    ]


@pytest.mark.parametrize("begin", ["<", "a\\b", "INST", "x[", "[INST]x"])
def test_rejects_ambiguous_markers(begin):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCTION_TEMPLATE, begin=begin)
