import base64
import random
import string
from collections import Counter

from loantrail.llm.compression_bands import assess_quality, drop_low_quality
from loantrail.llm.queries import document_quality
from tests.llm.brute_force import quality_measures
from tests.llm.support import (
    collect_multiset,
    make_documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    read_stored_rows,
)

MEASURES = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def generate_noise_text(n_words):
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(32)).decode() for _ in range(n_words)
    )


def test_measures_match_brute_force_and_high_quality_documents_are_retained(
    spark, small_book
):
    result = document_quality(spark, small_book)
    rows = read_stored_rows(small_book, "documents", "doc_id", "text")
    assert collect_multiset(result, *MEASURES) == Counter(
        (n, *quality_measures(text)) for n, text in rows
    )
    high_quality_ids = {
        n
        for n, quality in read_stored_rows(small_book, "labels", "doc_id", "quality")
        if quality
    }
    assert not high_quality_ids & {
        n
        for (n,) in collect_multiset(
            result.filter("NOT kept AND NOT base_failed"), "doc_id"
        )
    }


def test_each_rule_reports_its_rejection_reason(spark):
    # Synthetic low-quality text.
    repetitive_text = " ".join(
        f"item number {n} of the same old list" for n in range(300)
    )
    cases = {
        generate_text(1, 25): None,
        generate_text(2, 20_000): None,
        generate_text(3, 19): "few_words",
        (generate_text(4, 10) + " ") * 5: "repeated_words",
        repetitive_text: "repetitive",
        generate_noise_text(100): "incompressible",
        generate_text(5, 800) + generate_noise_text(101): "odd_chunks",
    }
    actual = collect_multiset(
        assess_quality(make_documents(spark, list(cases))), "doc_id", "reason", "kept"
    )
    assert actual == Counter(
        (n, reason, not reason) for n, reason in enumerate(cases.values())
    )


def test_compression_band_rejects_random_words_and_accepts_prose(spark):
    # Synthetic noise and simulated Chinese prose.
    rng = random.Random(1)

    def generate_words(alphabet, count, weights=None):
        lengths = rng.choices(range(2, 11), k=count)
        return " ".join(
            "".join(rng.choices(alphabet, weights, k=length)) for length in lengths
        )

    noise_texts = [
        generate_words(string.ascii_lowercase, count) for count in (350, 1000, 4000)
    ]
    noise_texts += [
        generate_words(string.ascii_letters + string.digits + "+/", count)
        for count in (30, 60, 100)
    ]
    hanzi = [chr(code) for code in rng.sample(range(0x4E00, 0x9FA0), 2000)]
    clean_texts = [generate_text(count, count) for count in (30, 100, 350, 4000)]
    clean_texts += [
        generate_words(hanzi, 250, [1 / (rank + 3) for rank in range(len(hanzi))])
    ]
    expected_reasons = ["incompressible"] * len(noise_texts) + [None] * len(clean_texts)
    actual = collect_multiset(
        assess_quality(make_documents(spark, noise_texts + clean_texts)),
        "doc_id",
        "reason",
    )
    assert actual == Counter(enumerate(expected_reasons))


def test_edge_case_rows_are_assessed_independently(spark):
    docs = edge_case_documents(spark)
    expected = Counter((n, *quality_measures(text)) for n, text in edge_case_rows())
    assert collect_multiset(assess_quality(docs), *MEASURES) == expected
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert collect_multiset(filtered, "doc_id") == {
        (1,): 3,
        (None,): 2,
        (5,): 1,
        (2**62,): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(make_documents(spark, [])).collect() == []
