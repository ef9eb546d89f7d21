from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loantrail.llm.queries import default_tokenizer_file
from tests.llm import brute_force
from tests.llm.support import (
    collect_multiset,
    make_documents,
    edge_case_documents,
    generate_text,
)


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(docs):
        docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        items = make_documents(spark, [generate_text(99, 20)]).toDF("item_id", "text")
        items.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_applies_all_stages_and_packs_remaining_documents(spark, tables, monkeypatch):
    footer = "the same footer under every page"
    long_text = generate_text(13, 3000)
    near_duplicate = long_text + " with more words"
    assert (
        brute_force.simhash(long_text) ^ brute_force.simhash(near_duplicate)
    ).bit_count() <= 3
    rows = [
        (10, f"{generate_text(10)}\n{footer}"),
        (11, f"{footer}!\n{generate_text(11)}"),
        (12, "spam and eggs " * 30),
        (13, long_text),
        (14, near_duplicate),
        (15, f"{generate_text(15)} {generate_text(99, 20)}"),
    ]
    docs = edge_case_documents(spark).unionByName(
        make_documents(spark, rows), allowMissingColumns=True
    )

    def with_input_checks(stage):
        def run(session, input_docs, data_dir):
            assert input_docs.columns == [*docs.columns, "n_chars"]
            assert input_docs.filter("n_chars != length(text)").isEmpty()
            return stage(session, input_docs, data_dir)

        return run

    stages = [
        (name, with_input_checks(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    token_counts = Counter()
    for piece in corpus_pipeline.run(spark, tables(docs)).collect():
        token_counts.update(
            (piece.doc_id, token) for token in np.frombuffer(piece.token_ids, "<u4")
        )

    expected_rows = [
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(3)),
        (5, generate_text(5, 30_000)),
    ]
    expected_rows += [rows[0], (11, generate_text(11)), (13, long_text)]
    encode = Tokenizer.from_file(default_tokenizer_file()).encode
    assert token_counts == Counter(
        (n, token) for n, text in expected_rows for token in [*encode(text).ids, 0]
    )


def test_line_dedup_stage_removes_line_with_one_word_changed(spark):
    original, near_duplicate = (
        f"{generate_text(1)} {word} {generate_text(2)}" for word in ("or", "as")
    )
    docs = make_documents(spark, [original, f"{near_duplicate}\n{generate_text(3)}"])
    deduplicated = corpus_pipeline.line_dedup(spark, docs, "")
    assert collect_multiset(deduplicated, "doc_id", "text") == Counter(
        enumerate([original, generate_text(3)])
    )


def test_empty_corpus_returns_no_pieces(spark, tables):
    assert corpus_pipeline.run(spark, tables(make_documents(spark, []))).collect() == []
