import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loantrail.llm.packing import (
    DocumentPiece,
    solve_subset_sum,
    pack_sequences,
    pack_documents,
)
from loantrail.llm.queries import default_tokenizer_file, packed_pieces, explode_pieces
from loantrail.llm.tokens import Encoder
from tests.llm.support import (
    collect_multiset,
    make_documents,
    edge_case_documents,
    edge_case_rows,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Tokenizer.from_file(default_tokenizer_file()))


@settings(deadline=None)
@given(st.lists(st.integers(1, 19), max_size=8), st.integers(0, 40))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    selected = solve_subset_sum(
        [lengths.count(length) for length in range(20)], capacity
    )
    subset_sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert Counter(selected) <= Counter(lengths)
    assert sum(Counter(selected).elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_packs_tighter_than_greedy_without_splitting_documents():
    pieces = [
        DocumentPiece(n, size, 0, np.zeros(size))
        for n, size in enumerate([5, 4, 4, 3, 2, 2])
    ]
    sizes = [
        sorted(len(piece.ids) for piece in sequence)
        for sequence in pack_documents(pieces, 10, 10, 100)
    ]
    assert sizes == [[2, 3, 5], [2, 4, 4]]


EDGE_CASE_FRAGMENTS = [*"ab'.,! \n\t\r1é🙂\xa0\x85\x1c ", "'s", "  ", "<|endoftext|>"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [[*ids, 0] for ids in encoded] == [ids_of(text) for text in texts]


def test_packs_each_token_exactly_once_with_little_padding(spark, small_book, ids_of):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in packed_pieces(spark, small_book).orderBy("start").collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    for doc_id, text in read_stored_rows(small_book, "documents", "doc_id", "text"):
        ids, position = np.array(ids_of(text), "<u4"), 0
        for piece in by_document[doc_id]:
            assert (piece.start, piece.doc_tokens) == (position, len(ids))
            position += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : position])
        assert position == len(ids)

    token_counts = []
    for offsets, lengths in (zip(*sorted(spans)) for spans in by_sequence.values()):
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        token_counts.append(sum(lengths))
    assert max(token_counts) == 1024 and sum(token_counts) > 0.99 * 1024 * len(
        token_counts
    )


def test_packing_edge_case_rows_is_lossless_and_order_independent(spark, ids_of):
    def pack_and_explode(docs):
        return explode_pieces(
            pack_sequences(docs, default_tokenizer_file(), capacity=64, pool_size=5)
        )

    token_counts = Counter()
    for piece in pack_and_explode(edge_case_documents(spark)).collect():
        token_counts.update(
            (piece.doc_id, token) for token in np.frombuffer(piece.token_ids, "<u4")
        )
    assert token_counts == Counter(
        (n, token) for n, text in edge_case_rows() for token in ids_of(text)
    )
    forward_result, reversed_result = (
        pack_and_explode(make_documents(spark, edge_case_rows()[::step]))
        for step in (1, -1)
    )
    assert collect_multiset(forward_result, "*") == collect_multiset(
        reversed_result, "*"
    )


@pytest.mark.parametrize("n_documents, sizes", [(0, []), (2, [2]), (3, [8])])
def test_power_of_two_length_sequence_is_not_padded(spark, n_documents, sizes):
    sequences = pack_sequences(
        make_documents(spark, [""] * n_documents), default_tokenizer_file(), 8
    )
    assert [len(row.token_ids) // 4 for row in sequences.collect()] == sizes
