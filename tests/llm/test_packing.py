import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lootlens.llm import queries
from lootlens.llm.packing import (
    ID_TYPE,
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    with_storage_position,
    pack_documents,
)
from tests.compare import assert_dataframes_equal, get_query_plan
from tests.llm.samples import TEXT_SCHEMA, prose, table, words

SMALL_PACKING = PackingConfig(
    window=64,
    docs_per_lane=16,
    chars_per_run=3000,
    sentence_cut_penalty=2,
    forced_cut_penalty=500,
)
ROWS = [
    (None, "No id."),
    (-5, None),
    (1, ""),
    (2, "Twice."),
    (2, "Twice."),
    (3, " ".join(words(3, 3000))),
    *((key * 1000, prose(key, key * 3)) for key in range(4, 60)),
]


def collect_sorted(pieces):
    return pieces.orderBy("sequence_id", "offset").collect()


def get_token_ids(row):
    return np.frombuffer(row.ids, ID_TYPE).tolist()


@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_cut_cost_matches_brute_force_minimum(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]

    def cost(cuts):
        return sum(
            8 - (b - a) + penalties[positions.index(b)] if b - a <= 8 else 10**6
            for a, b in pairwise(cuts)
        )

    candidate_cuts = (
        inner
        for count in range(len(positions))
        for inner in combinations(positions[1:-1], count)
    )
    assert cost(find_optimal_cuts(positions, penalties, 8)) == min(
        cost([0, *inner, positions[-1]]) for inner in candidate_cuts
    )


def test_sequences_preserve_all_document_tokens_in_order(spark, encoder, library_ids):
    pieces = pack_documents(
        table(spark, TEXT_SCHEMA, reversed(ROWS)), encoder, SMALL_PACKING
    )
    documents = defaultdict(list)
    for piece in collect_sorted(pieces):
        assert piece.start == len(
            documents[piece.doc_position, piece.doc_id, piece.doc_tokens]
        )
        documents[piece.doc_position, piece.doc_id, piece.doc_tokens] += get_token_ids(
            piece
        )
    expected = [
        (key, len(library_ids(text)) + 1, [*library_ids(text), 1]) for key, text in ROWS
    ]
    assert [(*key[1:], ids) for key, ids in documents.items()] == expected

    sequences = (
        assemble_sequences(pieces, SMALL_PACKING, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert all(
        get_token_ids(row)[row.length :] == [7] * (64 - row.length)
        and row.offsets[0] == 0
        for row in sequences
    )
    assert [i for row in sequences for i in get_token_ids(row)[: row.length]] == [
        i for *_, ids in expected for i in ids
    ]


def test_documents_are_split_at_sentence_boundaries_when_possible(
    spark, encoder, library_ids
):
    pieces = collect_sorted(
        pack_documents(table(spark, TEXT_SCHEMA, ROWS[6:]), encoder, SMALL_PACKING)
    )
    assert {get_token_ids(piece)[-1] for piece in pieces} == {1, *library_ids(".")}


def test_packing_is_independent_of_partitioning(spark, encoder):
    assert_dataframes_equal(
        *(
            pack_documents(
                table(spark, TEXT_SCHEMA, ROWS, partitions), encoder, SMALL_PACKING
            )
            for partitions in (1, 7)
        )
    )


def test_packing_in_storage_order_avoids_shuffle(spark, encoder):
    docs = spark.range(9, numPartitions=2).selectExpr(
        "-id AS doc_id", "'Some text.' AS text"
    )
    pieces = pack_documents(docs, encoder, as_stored=True)
    assert "Exchange" not in get_query_plan(pieces)
    assert [piece.doc_id for piece in collect_sorted(pieces)] == [
        -key for key in range(9)
    ]


def test_storage_position_uses_partition_order_for_non_file_sources(spark):
    docs = spark.range(9, numPartitions=4).selectExpr(
        "-id AS doc_id", "'Some text.' AS text"
    )
    assert dict(with_storage_position(docs).select("position", "doc_id").collect()) == {
        key: -key for key in range(9)
    }


def test_empty_input_returns_no_pieces(spark, encoder):
    assert pack_documents(table(spark, TEXT_SCHEMA, []), encoder).count() == 0


def test_packed_pieces_query_fills_sequences_and_computes_checksums(
    spark, usual_dir, library_ids
):
    docs = queries.read_table(spark, usual_dir, "documents").collect()
    token_ids = {doc.doc_id: [*library_ids(doc.text), 1] for doc in docs}
    sequence_lengths = defaultdict(int)
    for piece in collect_sorted(queries.packed_pieces(spark, usual_dir)):
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], ID_TYPE)
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids.values()))
        > 0.98 * 2048 * len(sequence_lengths)
    )
