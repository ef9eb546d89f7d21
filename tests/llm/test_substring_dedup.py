import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loantrail.llm import substring_dedup
from loantrail.llm.queries import repeated_passages
from loantrail.llm.substring_dedup import remove_repeated_passages
from loantrail.llm.suffix_array import compute_permuted_lcp, suffix_array
from tests.llm.brute_force import deduplicate_passages
from tests.llm.support import (
    collect_multiset,
    make_documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    read_stored_rows,
)

RESULT_COLUMNS = ("doc_id", "size(spans)", "kept")


@settings(deadline=None, max_examples=200)
@given(
    st.binary() | st.lists(st.sampled_from([0, 1, 255])).map(bytes), st.integers(1, 6)
)
def test_suffix_array_and_lcp_match_brute_force(chunk, repeats):
    text = chunk * repeats
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(data)
    assert list(suffixes) == sorted(range(len(text)), key=lambda offset: text[offset:])
    adjacent_suffixes = pairwise([b"", *(text[offset:] for offset in suffixes)])
    expected_lcp = [len(commonprefix(pair)) for pair in adjacent_suffixes]
    assert list(compute_permuted_lcp(data, suffixes)[suffixes]) == expected_lcp


def test_sample_documents_match_brute_force(spark, small_book):
    rows = read_stored_rows(small_book, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert collect_multiset(repeated_passages(spark, small_book), "*") == Counter(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            spans,
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, spans, retained_bytes in deduplicate_passages(rows)
    )


@pytest.mark.parametrize("width", [9, 50])
def test_small_shards_and_hot_anchors_match_brute_force(spark, width):
    rng = random.Random(width)
    source = generate_text(0, 40) + "é" * 60 + "ab" * 40

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([3, width - 1, width, width + 1, 3 * width])
        ]

    rows = [
        (n // 2, str(n).join(sample_excerpt() for _ in range(n % 5)))
        for n in range(300)
    ]
    docs = make_documents(spark, rows, partitions=3)
    result = remove_repeated_passages(docs, width, shard_fragments=64, hot_anchor=20)
    assert collect_multiset(result, *RESULT_COLUMNS) == Counter(
        deduplicate_passages(rows, width)
    )


def test_suffix_array_handles_long_repeats_and_avoids_recursion_for_prose(monkeypatch):
    def assert_suffixes_sorted(text: bytes):
        expected = sorted(range(len(text)), key=lambda offset: text[offset:])
        assert list(suffix_array(np.frombuffer(text, np.uint8))) == expected

    assert_suffixes_sorted(generate_text(1, 400).encode() * 3)
    monkeypatch.delattr("loantrail.llm.suffix_array._substring_names")
    assert_suffixes_sorted((generate_text(1, 1500) + generate_text(1, 12)).encode())


def test_duplicate_texts_are_searched_once_with_bounded_partition_size(
    spark, monkeypatch
):
    def spy_matches(fragments, *limits, original_matches=substring_dedup._matches):
        matches_df = original_matches(fragments, *limits)
        calls.append(
            (collect_multiset(fragments, "doc_key"), matches_df.rdd.getNumPartitions())
        )
        return matches_df

    calls, text = [], generate_text(1, 400)
    monkeypatch.setattr(substring_dedup, "_matches", spy_matches)
    monkeypatch.setattr("loantrail.operators.sizing.ROWS_PER_TASK", 16)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, generate_text(2) + text),
        (None, text),
        (4, "a"),
        (5, "a"),
    ]
    result = remove_repeated_passages(make_documents(spark, rows))
    assert collect_multiset(result, *RESULT_COLUMNS) == Counter(
        deduplicate_passages(rows)
    )
    fragment_counts, num_partitions = calls[0]
    assert (
        set(fragment_counts) == {(1,), (3,)}
        and fragment_counts.total() <= 16 * num_partitions
    )


def test_edge_case_rows_match_brute_force(spark):
    result = remove_repeated_passages(edge_case_documents(spark))
    assert collect_multiset(result, *RESULT_COLUMNS) == Counter(
        deduplicate_passages(edge_case_rows())
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
