"""Tests for PII sanitisation. All addresses and numbers are synthetic."""

from collections import Counter
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from loantrail.llm.personal_data import PII_KINDS, find_pii_mentions
from loantrail.llm.queries import personal_data_spans
from loantrail.llm.sanitisation import sanitise
from tests.llm import brute_force
from tests.llm.support import (
    collect_multiset,
    make_documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    read_stored_rows,
)

TEXT_FRAGMENTS = [*"a@._+- (0é🙂", "x@example.org", "10.0.0.1", ".256"]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 555 010 0199"]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_pii_mentions_match_brute_force(text):
    assert [
        (m.kind, m.start, m.end) for m in find_pii_mentions(text)
    ] == brute_force.find_pii_spans(text)


def test_scans_long_character_runs_in_linear_time():
    assert (
        find_pii_mentions("@ " + "a" * 1_000_000 + " " + "1" * 1_000_000 + ".2.3") == []
    )


def test_sample_base_spans_match_brute_force_and_clean_documents_have_no_spans(
    spark, small_book
):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, small_book).collect()
    }
    for doc_id, text in read_stored_rows(small_book, "documents", "doc_id", "text"):
        row, spans = rows_by_id[doc_id], brute_force.find_pii_spans(text)
        assert (
            row.base_sha256
            == sha256(brute_force.format_spans(spans).encode()).hexdigest()
        )
        assert [row[f"n_{k}"] for k in PII_KINDS] == [
            sum(s[0] == k for s in spans) for k in PII_KINDS
        ]
        assert bool(row.spans) == bool(spans)


def test_quasi_identifiers_are_generalised_or_redacted_even_without_nearby_pii(spark):
    texts = [
        "the Midwife of Quarrytown met the surgeon at the market, said Oncely of Copyville"
    ]
    texts += [
        f"the midwife of Quarrytown, Jo@example.org, met word{n}" for n in range(8)
    ]
    texts += ["Oncely jo@example.org", *["Copyville 10.0.0.1"] * 9]
    texts += [f"Nearcopy 10.0.0.2 edit{n % 3}" for n in range(30)]
    texts += [f"the surgeon of the market met word{n}" for n in range(197)] + [
        "Nearcopy"
    ] * 3
    result = (
        sanitise(make_documents(spark, texts, partitions=2)).orderBy("doc_id").collect()
    )
    assert [row.text for row in result[:2]] == [
        "the [clinician] of [REMOVED] met the surgeon at the market, said Oncely of Copyville",
        "the [clinician] of [REMOVED], [EMAIL], met word0",
    ]
    assert result[1].spans == [("term", 4, 11), ("term", 15, 25), ("email", 27, 41)]
    assert [row.text for row in result[-200:]] == texts[-200:]


def test_links_name_at_document_start_to_email_in_signature(spark):
    body = generate_text(1, 200)
    texts = [f"Quillfeather Often note{n} {body} jo@example.org" for n in range(3)]
    texts += [f"Spread note{n} {body} user{n % 3}@example.org" for n in range(9)]
    texts += [f"Often note{n} {body}" for n in range(40)]
    result = (
        sanitise(make_documents(spark, texts, partitions=2)).orderBy("doc_id").collect()
    )
    assert result[0].text == f"[REMOVED] Often note0 {body} [EMAIL]"
    kinds = [[span.kind for span in row.spans] for row in result]
    assert kinds == [["term", "email"]] * 3 + [["email"]] * 9 + [[]] * 40


def test_overlapping_mentions_are_fully_redacted(spark):
    result = sanitise(
        make_documents(spark, ["🙂 +1 555.010.0.199.7@example.org!"])
    ).first()
    assert result.text == "🙂 [PHONE][EMAIL]!"
    assert [span.kind for span in result.spans] == ["phone", "email"]


def test_edge_case_rows_and_empty_input_pass_through(spark):
    result = sanitise(edge_case_documents(spark))
    assert collect_multiset(result, "doc_id", "text") == Counter(
        (n, text or "") for n, text in edge_case_rows()
    )
    assert sanitise(make_documents(spark, [])).collect() == []
