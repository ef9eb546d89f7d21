from collections import Counter

import pytest

from loantrail.llm.licence_model import fit
from loantrail.llm.licences import (
    sample_negative_paragraphs,
    scan_licences,
    train_licence_model,
)
from loantrail.llm.queries import document_licences
from tests.llm.support import (
    collect_multiset,
    make_documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    is_jvm_only_plan,
    read_stored_rows,
)

# Synthetic licence notices and hard negatives, with wording absent from the training data.
HELD_OUT_EXAMPLES = {
    "# Code made available under the Apache Licence,\n# Version 2.0, see NOTICE.": [
        "apache"
    ],
    "Everything here ships under the MIT license.": ["mit"],
    "(c) Example Ltd. All rights reserved. Shared under the BSD 3-Clause License.": [
        "bsd"
    ],
    "You may share it under the GNU General Public License, version 2.": ["gpl"],
    "The parser falls under the GNU Lesser General Public License, version 2.": [
        "lgpl"
    ],
    "THE SERVER COMES UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE.": ["agpl"],
    "// SPDX-License-Identifier: MPL-2.0": ["mpl"],
    "Photos are shared under CC BY-SA 4.0.": ["cc-by-sa"],
    "Text offered under a Creative Commons Attribution-NonCommercial 4.0 license.": [
        "cc-by-nc"
    ],
    "Data provided under CC BY 4.0 by the mapping office.": ["cc-by"],
    "© 2019 Example Press, all rights reserved": ["proprietary"],
    "Code is under the ISC License.\n\nMaps are under CC BY-ND 4.0.": [
        "cc-by-nd",
        "isc",
    ],
    "The general public may apply for a fishing license under the new act.": [],
    "He left MIT in the spring and flew an Apache for years.": [],
    "Wir sind mit allen Rechten einverstanden.": [],
    "Licensed under the Lakeside Research License, Version 1.1.": [],
}


@pytest.fixture(scope="module")
def model():
    return fit([generate_text(seed) for seed in range(50)])


def test_classifies_held_out_examples_by_licence_family(spark, model):
    texts = [
        f"{generate_text(n)}.\n{text}\n\n{generate_text(-n)}"
        for n, text in enumerate(HELD_OUT_EXAMPLES)
    ]
    result = (
        scan_licences(make_documents(spark, texts), model).orderBy("doc_id").collect()
    )
    confirmed_families = [
        [family for family in row.families if family != "unknown"] for row in result
    ]
    assert confirmed_families == list(HELD_OUT_EXAMPLES.values())


def test_prediction_without_template_match_is_unknown(spark, model):
    grant_clause = (
        "Permission is hereby granted, free of charge, to deal in the Software"
    )
    docs = make_documents(spark, [f"Intro.\n{grant_clause} without restriction."])
    (notice,) = scan_licences(docs, model).first().notices
    assert (notice.paragraph_no, notice.family, notice.predicted) == (
        1,
        "unknown",
        "mit",
    )
    assert notice.probability >= model.threshold and notice.similarity < 0.6


def test_negative_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    eligible_paragraphs = [f"{generate_text(n, 300)}." for n in range(40)]
    texts = [
        f"Under the MIT License.\n{generate_text(-1, 900)}.\n{text}\n"
        for text in eligible_paragraphs
    ] * 2
    sample = sample_negative_paragraphs(make_documents(spark, texts), 10, 3000)
    assert len(set(sample)) == len(sample) == 10 and set(sample) <= set(
        eligible_paragraphs
    )
    assert (
        sample_negative_paragraphs(make_documents(spark, texts, partitions=3), 10, 3000)
        == sample
    )


def test_detects_sample_notices_without_false_positives(spark, medium_book):
    keywords = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General",
    }
    keywords |= {"mit": "MIT License", "proprietary": "All rights reserved"}
    result = document_licences(spark, medium_book)
    assert is_jvm_only_plan(result)
    assert collect_multiset(result, "doc_id", "families") == Counter(
        (
            doc_id,
            ",".join(family for family, keyword in keywords.items() if keyword in text),
        )
        for doc_id, text in read_stored_rows(medium_book, "documents", "doc_id", "text")
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    notices = [(1, "All rights reserved.")] * 2 + [(None, "All rights reserved.")]
    docs = edge_case_documents(spark).unionByName(
        make_documents(spark, notices), allowMissingColumns=True
    )
    expected = Counter(
        [*((n, 0) for n, _ in edge_case_rows()), *((n, 1) for n, _ in notices)]
    )
    assert (
        collect_multiset(scan_licences(docs, model), "doc_id", "size(notices)")
        == expected
    )
    empty_docs = make_documents(spark, [])
    assert scan_licences(empty_docs, train_licence_model(empty_docs)).collect() == []
