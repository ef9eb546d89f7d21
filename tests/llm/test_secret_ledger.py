"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import random
from collections import Counter
from dataclasses import replace
from hashlib import sha256

from loantrail.llm.queries import document_secrets
from loantrail.llm.secret_ledger import BASE_RULES, BlobLedger, SecretRule, scan_history
from loantrail.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    collect_multiset,
    make_documents,
    edge_case_documents,
    edge_case_rows,
    is_jvm_only_plan,
    read_stored_rows,
)

TEXT_FRAGMENTS = ["token", "API_KEY", "Passwd", "ſecret", *"=: \"'\n🙂"]
TEXT_FRAGMENTS += ["AKIA", "EXAMPLE0", "0123456789ab"]


def test_sample_documents_match_brute_force(spark, medium_book):
    result = document_secrets(spark, medium_book)
    assert is_jvm_only_plan(result)
    expected = Counter()
    for doc_id, text in read_stored_rows(medium_book, "documents", "doc_id", "text"):
        spans = brute_force.format_spans(brute_force.secrets(text))
        counts = (spans.count(rule.kind) for rule in BASE_RULES)
        expected[doc_id, *counts, sha256(spans.encode()).hexdigest(), spans] += 1
    assert collect_multiset(result.drop("blob_id"), "*") == expected


def test_adversarial_texts_and_edge_case_rows_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=40))) for n in range(10, 300)]
    rows += [(8, "token=token: abcdefg"), (9, "secret=hunter22 " * 20_000)] * 2
    docs = edge_case_documents(spark).unionByName(
        make_documents(spark, rows), allowMissingColumns=True
    )
    result = scan_history(docs, BlobLedger(spark)).collect()
    assert Counter(
        (row.path.doc_id, brute_force.format_spans(row.secrets)) for row in result
    ) == Counter(
        (n, brute_force.format_spans(brute_force.secrets(text)))
        for n, text in rows + edge_case_rows()
    )


def test_detects_additional_secret_formats(spark):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "jwt": "eyJxxxxxxxxx.eyJyyyyyyyyy.zzzzzzzzzz",
        "bearer": "Authorization: Bearer " + "x" * 30,
        "url_login": "https://nobody:madeup@example.org/",
    }
    result = scan_history(
        make_documents(spark, list(texts.values())), BlobLedger(spark)
    )
    assert collect_multiset(result, "path.doc_id", "explode(secrets.kind)") == Counter(
        enumerate(texts)
    )


def test_detects_url_credentials_of_any_length(spark):
    logins = [
        f"://{'u' * user_len}:{'x' * password_len}@"
        for user_len, password_len in [(6, 129), (65, 6), (9, 500_000)]
    ]
    texts = [f"https{login}example.org/" for login in logins] + [
        "https://" + "x:" * 500_000
    ]
    result = scan_history(make_documents(spark, texts), BlobLedger(spark))
    expected = Counter(
        (n, "url_login", 5, 5 + len(login)) for n, login in enumerate(logins)
    )
    assert collect_multiset(result, "path.doc_id", "inline(secrets)") == expected


def test_private_key_span_includes_key_body(spark):
    header, footer = (
        f"-----{marker} EC PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    line = "\n" + "MadeUp+/" * 8
    truncated_key = header + line * 2
    complete_key = f"{header}\nProc-Type: 4,ENCRYPTED\n{line}\nXY==\n{footer}"
    large_keys = [header + line * 20_000, header + "\nx-y" * 50_000 + footer]
    keys_per_doc = [
        [complete_key],
        [truncated_key, complete_key, complete_key],
        large_keys,
    ]
    texts = [
        "🙂 " + " and well-known text ".join(keys) + " and so on"
        for keys in keys_per_doc
    ]
    result = (
        scan_history(make_documents(spark, texts), BlobLedger(spark))
        .orderBy("path")
        .collect()
    )
    assert [
        [text[s.start : s.end] for s in row.secrets] for text, row in zip(texts, result)
    ] == keys_per_doc


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))
    pin_rule = SecretRule("pin", "pin [0-9]{4}")
    key_rule = SecretRule("key", "key [a-z]+")
    history = [("a", 1, "pin 1234"), ("b", 1, "pin 1234"), ("a", 2, "key abc")]

    def scan(rules):
        schema = {"file": "string", "commit": "int", "text": "string"}
        versions = create_small_dataframe(spark, history, schema)
        result = scan_history(versions, ledger, ["file", "commit"], rules)
        n_pairs = ledger.entries().selectExpr("sum(size(rule_versions))").first()[0]
        return n_pairs, set(collect_multiset(result, "path.*", "explode(secrets.kind)"))

    assert (
        scan([pin_rule]) == scan([pin_rule]) == (2, {("a", 1, "pin"), ("b", 1, "pin")})
    )
    history += [("c", 3, "key abc"), ("a", 3, "nothing")]
    key_matches = {("a", 2, "key"), ("c", 3, "key")}
    assert scan([pin_rule, key_rule]) == (
        6,
        {("a", 1, "pin"), ("b", 1, "pin"), *key_matches},
    )
    assert scan([replace(pin_rule, pattern="pin [0-9]{6}"), key_rule]) == (
        9,
        key_matches,
    )


def test_empty_history_returns_no_rows(spark):
    assert scan_history(make_documents(spark, []), BlobLedger(spark)).collect() == []
