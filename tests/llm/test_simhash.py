import random
from collections import Counter

import pytest

from loantrail.llm import simhash
from loantrail.llm.queries import near_duplicate_components
from loantrail.llm.simhash import drop_near_duplicates, simhash_components
from tests.llm import brute_force
from tests.llm.support import (
    collect_multiset,
    make_documents,
    edge_case_documents,
    edge_case_rows,
    read_stored_rows,
)

FINGERPRINT_HEX_SQL = "lower(lpad(hex(fingerprint), 16, '0'))"


def expected_simhash_rows(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    return Counter(
        zip(
            ids,
            (f"{fp:016x}" for fp in fingerprints),
            brute_force.connected_components(ids, fingerprints),
        )
    )


def test_components_match_brute_force(spark, small_book):
    rows = read_stored_rows(small_book, "documents", "doc_id", "text")
    assert collect_multiset(
        near_duplicate_components(spark, small_book), "*"
    ) == expected_simhash_rows(rows)


@pytest.mark.parametrize("distance, bucket_limit", [(3, 16), (1, 256)])
def test_dense_clusters_and_chains_match_brute_force(
    spark, monkeypatch, distance, bucket_limit
):
    rng = random.Random(7)
    variable_bits = rng.sample(range(64), 18)
    fingerprints = [
        sum(1 << bit for bit in variable_bits if rng.random() < 0.4) for _ in range(250)
    ]
    fingerprints.append(rng.getrandbits(64))
    for step in range(40):
        fingerprints.append(
            fingerprints[-1] ^ sum(1 << b for b in rng.sample(range(64), 1 + step % 4))
        )

    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: text.cast("long"))
    docs = make_documents(
        spark, [str(fp - (fp >> 63 << 64)) for fp in fingerprints], partitions=2
    )
    result = simhash_components(docs, max_distance=distance, bucket_limit=bucket_limit)
    components = brute_force.connected_components(
        list(range(len(fingerprints))), fingerprints, distance
    )
    assert 1 < len(set(components)) < len(fingerprints)
    assert collect_multiset(result, "doc_id", "component_id") == Counter(
        enumerate(components)
    )


def test_edge_case_rows_are_clustered_by_text_and_deduplicated(spark):
    docs = edge_case_documents(spark)
    assert collect_multiset(
        simhash_components(docs), "doc_id", FINGERPRINT_HEX_SQL, "component_id"
    ) == expected_simhash_rows(edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id") == {
        (1,): 2,
        (None,): 1,
        (-7,): 1,
        (4,): 1,
        (5,): 1,
        (6,): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(make_documents(spark, [])).collect() == []
