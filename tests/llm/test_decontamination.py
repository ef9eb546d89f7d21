"""Tests for benchmark decontamination. All questions and people are fictional."""

from collections import Counter

import pytest

from loantrail.llm import decontamination
from loantrail.llm.decontamination import drop_contaminated, flag_contamination
from loantrail.llm.queries import benchmark_contamination
from tests.llm.support import (
    collect_multiset,
    make_documents,
    edge_case_documents,
    generate_text,
    is_jvm_only_plan,
    read_stored_rows,
)
from tests.support import settings

QUESTION_TEMPLATE = "{} walks {} {} and meets {}, who gives {} {} apples. How many has {} left after {} {}?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", "Tom", 12, "Ann", 3, "hours"
)
SHORT_BENCHMARK_ITEM = "Which river flows through old Quarrytown?"


def make_benchmark(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast", [True, False])
def test_flags_consistent_slot_substitutions_but_not_near_misses(
    spark, monkeypatch, broadcast
):
    cases = {
        BENCHMARK_ITEM: [(0, 0)],
        BENCHMARK_ITEM.upper(): [(0, 0)],
        BENCHMARK_ITEM.lower().replace(" ", " |\n"): [(0, 0)],
        QUESTION_TEMPLATE.format(
            "Zoë", 7.5, "km", "Raj", "Zoë", "ten", "Raj", 7.5, "days"
        ): [(0, 9)],
        QUESTION_TEMPLATE.format(
            "Zoë", 7, "km", "Raj", "Kim", 10, "Lee", 8, "days"
        ): [],
        QUESTION_TEMPLATE.format(
            "Zoë", 7, "km", "Zoë", "Zoë", 10, "Zoë", 7, "days"
        ): [],
        QUESTION_TEMPLATE.format(
            "he", "some", "steps", "her", "him", "red", "she", "a", "while"
        ): [],
        " ".join(BENCHMARK_ITEM.split()[:9]): [],
        SHORT_BENCHMARK_ITEM.replace("Quarrytown", "Millbrook"): [(1, 1)],
        " ".join(map(str, range(100, 130))): [],
        " ".join(map(str, range(20))): [(2, 0)],
    }
    docs = make_documents(
        spark,
        [
            f"{generate_text(n)}. {text} {generate_text(-n)}"
            for n, text in enumerate(cases)
        ],
    )
    items = make_benchmark(
        spark,
        [
            BENCHMARK_ITEM,
            SHORT_BENCHMARK_ITEM,
            " ".join(map(str, range(20))),
            "an",
            "",
            None,
        ],
    )
    if not broadcast:
        monkeypatch.setattr(
            decontamination, "broadcast_if_small", lambda table, limit: table
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flagged = flag_contamination(docs, items).orderBy("doc_id").collect()
    actual = [
        [(item.item_id, item.changed_slots) for item in row["items"]] for row in flagged
    ]
    assert actual == list(cases.values())
    assert [row.contaminated for row in flagged] == [
        bool(matches) for matches in actual
    ]


def test_matches_slot_heavy_items_with_substituted_values(spark):
    def join_numbers(start, count=20):
        return " ".join(map(str, range(start, start + count)))

    items = [
        "What is 15% of 200?",
        "Add 3 hours 20 minutes to 4 hours 55 minutes.",
        f"Sort {join_numbers(0)}",
        f"take {join_numbers(30, 9)} less {join_numbers(40, 9)} plus {join_numbers(50, 9)} {generate_text(50, 30)}",
        f"{generate_text(51, 20)} {join_numbers(60, 9)} 7 7 7 7",
    ]
    cases = {
        "What is 25% of 300?": [0],
        "What is 25% off 300?": [],
        "Add 5 hours 10 minutes to 2 hours 45 minutes.": [1],
        "Add 5 hours 10 minutes to 2 days 45 minutes.": [],
        "5 hours 10 minutes to 2 hours 45 minutes": [],
        f"Sort {join_numbers(100)}": [2],
        f"Table {join_numbers(100)}": [],
        join_numbers(0): [2],
        f"take {join_numbers(130, 9)} less {join_numbers(140, 9)} plus": [3],
        f"{join_numbers(130, 9)} less {join_numbers(140, 9)}": [],
        f"{generate_text(51, 20)} {join_numbers(160, 13)}": [4],
    }
    docs = make_documents(
        spark,
        [
            f"{generate_text(n)}. {text} {generate_text(-n)}"
            for n, text in enumerate(cases)
        ],
    )
    flagged = (
        flag_contamination(docs, make_benchmark(spark, items))
        .orderBy("doc_id")
        .collect()
    )
    assert [[item.item_id for item in row["items"]] for row in flagged] == list(
        cases.values()
    )


def test_boilerplate_counts_towards_match_without_join_explosion(spark, monkeypatch):
    boilerplate = "choose the best answer to the question that follows here"
    questions = [generate_text(1000 + n, 20).split() for n in range(50)]
    items = [" ".join([boilerplate, *question]) for question in questions]
    # The ten boilerplate tokens and nine question tokens only reach the match threshold together.
    contaminated_text = " ".join([boilerplate, "or", *questions[7][5:14]])
    texts = [
        contaminated_text,
        " ".join(questions[8][5:14]),
        *(f"{boilerplate} or {generate_text(n)}" for n in range(200)),
    ]

    original_fn = decontamination._judged
    hit_counts = []

    def record_hit_count(hits, rules):
        hit_counts.append(hits.count())
        return original_fn(hits, rules)

    monkeypatch.setattr(decontamination, "_judged", record_hit_count)
    flagged = flag_contamination(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    matches = flagged.selectExpr("doc_id", "inline(items)")
    assert collect_multiset(matches, "doc_id", "item_id", "matched_tokens") == {
        (0, 7, 19): 1
    }
    assert hit_counts == [3 + 2 + 2]


def test_matches_all_items_sharing_a_template(spark):
    quantities = range(100, 130)
    items = [
        QUESTION_TEMPLATE.format("Tom", 3, "km", "Ann", "Tom", n, "Ann", 3, "days")
        for n in quantities
    ]
    items += [" ".join([*BENCHMARK_ITEM.split()[:12], generate_text(1)])]
    flagged = flag_contamination(
        make_documents(spark, [BENCHMARK_ITEM]), make_benchmark(spark, items)
    )
    assert [item.item_id for item in flagged.first()["items"]] == list(range(30))


def test_flags_exactly_the_contaminated_sample_documents(spark, medium_book):
    items = [
        text.lower() for (text,) in read_stored_rows(medium_book, "benchmark", "text")
    ]
    rows = read_stored_rows(medium_book, "documents", "doc_id", "text")
    docs = ((doc_id, text.lower()) for doc_id, text in rows)
    result = benchmark_contamination(spark, medium_book)
    assert is_jvm_only_plan(result)
    expected = Counter((n, any(item in text for item in items)) for n, text in docs)
    assert collect_multiset(result, "doc_id", "contaminated") == expected


def test_edge_case_rows_are_flagged_independently(spark):
    docs = edge_case_documents(spark)
    items = make_benchmark(spark, [(None, generate_text(1)), (None, generate_text(1))])
    flagged = flag_contamination(docs, items).filter("contaminated")
    assert collect_multiset(flagged, "doc_id", "size(items)") == {
        (1, 1): 2,
        (None, 1): 1,
    }
    decontaminated = drop_contaminated(docs, items)
    assert (decontaminated.columns, decontaminated.count()) == (
        docs.columns,
        docs.count() - 3,
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        flag_contamination(
            make_documents(spark, []), make_benchmark(spark, [BENCHMARK_ITEM])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, [BENCHMARK_ITEM]), make_benchmark(spark, [])
        ).count()
        == 1
    )
