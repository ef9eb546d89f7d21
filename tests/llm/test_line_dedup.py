import random
from collections import Counter

import pytest

from loantrail.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from loantrail.llm.queries import deduplicated_lines
from loantrail.llm.scratch import ScratchDirectory
from tests.llm.brute_force import without_repeated_lines
from tests.llm.support import (
    collect_multiset,
    make_documents,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)


def test_sample_documents_match_brute_force(spark, small_book):
    ids, texts = zip(
        *sorted(read_stored_rows(small_book, "documents", "doc_id", "text"))
    )
    result = deduplicated_lines(spark, small_book)
    expected = without_repeated_lines(texts, word_edits=1)
    assert collect_multiset(result, "doc_id", "text") == Counter(zip(ids, expected))


@pytest.mark.parametrize("edits, alphabet", [(0, "ab"), (1, "aé🙂"), (2, "abcd")])
def test_dense_char_level_near_duplicates_match_brute_force(spark, edits, alphabet):
    rng = random.Random(edits)
    lines = ["".join(rng.choices(alphabet, k=rng.randint(0, 11))) for _ in range(600)]
    texts = ["\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)]
    result = deduplicate_lines(
        make_documents(spark, texts, partitions=2), edits, min_chars=4
    )
    expected = without_repeated_lines(texts, edits, min_chars=4)
    assert collect_multiset(result, "doc_id", "text") == Counter(enumerate(expected))


def test_detects_single_edit_in_long_line_and_counts_transposition_as_two(spark):
    line = generate_text(1, 20_000)
    lines = [
        line + "xy",
        line + "yx",
        line[:70_000] + "#" + line[70_000:] + "xy",
        line[1:] + "yx",
    ]
    result = deduplicate_lines(make_documents(spark, lines))
    assert collect_multiset(result, "doc_id", "n_near") == Counter(
        enumerate([0, 0, 1, 1])
    )


@pytest.mark.parametrize("edits", [1, 2])
def test_dense_word_level_near_duplicates_match_brute_force(spark, edits):
    rng = random.Random(edits)
    words = ["a", "or", "naïve", "🙂\xa0🙂", "whereas"]
    separators = rng.choices([" ", " ", "\t ", "\r"], k=600)
    lines = [
        separator.join(rng.choices(words, k=rng.randint(0, 10)))
        for separator in separators
    ]
    texts = ["\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)]
    docs = make_documents(spark, texts, partitions=2)
    result = deduplicate_lines(docs, min_chars=6, max_word_edits=edits)
    expected = without_repeated_lines(texts, min_chars=6, word_edits=edits)
    assert collect_multiset(result, "doc_id", "text") == Counter(enumerate(expected))


def test_line_within_one_word_edit_is_removed_and_counted_once(spark, tmp_path):
    prefix = generate_text(1, 10_000)
    suffix = generate_text(2, 10_000)
    cases = {
        f"{prefix} or {suffix}": 0,
        f"{prefix} as {suffix}": 1,
        f"{prefix} {suffix}": 1,
        f"moreover {prefix} or {suffix}": 1,
        f"{prefix} or {suffix}s": 1,
        f"{prefix} or{suffix}": 1,
        f"first {prefix} or {suffix} last": 0,
    }
    make_documents(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    result = deduplicated_lines(spark, str(tmp_path))
    assert collect_multiset(result, "doc_id", "n_near") == Counter(
        enumerate(cases.values())
    )


def test_finds_candidates_without_word_arrays_or_exploding_segments(
    spark, monkeypatch, capsys
):
    def explain_and_materialise(scratch, rows, original_fn=ScratchDirectory.table):
        rows.explain()
        return original_fn(scratch, rows)

    monkeypatch.setattr(ScratchDirectory, "table", explain_and_materialise)
    texts = []
    for seed, separator in enumerate([" ", "  ", "\t", "\v", "\f", "\r"]):
        words = generate_text(seed, 12).split()
        texts += [
            " ".join(words),
            separator + separator.join([*words, "naïve"]) + separator,
        ]
    texts += ["unbroken-line-of-naive-text", "unbroken-line-of-naïve-text"]
    result = deduplicate_lines(make_documents(spark, texts), max_word_edits=1)
    assert collect_multiset(result, "doc_id", "n_near") == Counter(
        enumerate([0, 1] * 7)
    )
    plans = capsys.readouterr().out
    assert "regexp_extract_all" not in plans and "explode(by_" not in plans


def test_edge_case_rows_keep_duplicate_lines_in_lowest_doc_id(spark):
    docs = edge_case_documents(spark)
    result = deduplicate_lines(docs).collect()
    assert len(result) == docs.count() and sum(row.text is None for row in result) == 2
    removal_counts = Counter(
        (row.doc_id, row.n_removed) for row in result if row.n_removed
    )
    assert removal_counts == Counter([(None, 1), (4, 3), (2**62, 1)])
    deduplicated = drop_repeated_lines(docs)
    assert (deduplicated.columns, deduplicated.count()) == (
        docs.columns,
        len(result) - 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents(spark, [])).collect() == []
