import os
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lootlens.llm import queries
from lootlens.llm.bpe import BytePairEncoder
from lootlens.llm.token_counts import count_tokens
from tests.compare import assert_rows_equal, get_query_plan
from tests.llm.samples import TEXT_SCHEMA, prose, table, words

FRAGMENTS = [
    *"'stlvermd aA1é日😀!.\n\t\r\x85\xa0\x1c\x00 ́",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|endof",
]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(texts)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        max_size=6,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, library_ids, texts):
    expected = [library_ids(text) for text in texts]
    assert encode_texts(encoder, texts) == expected
    assert encoder.count(texts).tolist() == [len(ids) for ids in expected]


def test_encodes_long_pre_tokens_and_unicode_scripts(encoder, library_ids):
    unicode_sample = "".join(
        chr(code_point)
        for code_point in range(1, 0x32000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        "a" * 100_001,
        "=" * 999,
        " " * 5000 + "x",
        "".join(words(1, 5000)),
        "1234567890" * 500,
        unicode_sample,
    ]
    assert encode_texts(encoder, texts) == [library_ids(text) for text in texts]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_counts_tokens_for_edge_case_rows(spark, encoder, library_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, "é <|endoftext|>"),
        (3, "é <|endoftext|>"),
        (None, "x"),
        (4, prose(0, 400_000)),
    ]
    expected = [
        (key, len((text or "").encode()), len(library_ids(text))) for key, text in rows
    ]
    assert_rows_equal(count_tokens(table(spark, TEXT_SCHEMA, rows), encoder), expected)
    assert count_tokens(table(spark, TEXT_SCHEMA, []), encoder).count() == 0


def test_document_tokens_query_counts_full_documents_without_shuffle(
    spark, usual_dir, library_ids
):
    docs = queries.read_table(spark, usual_dir, "documents").collect()
    sizes = [
        (doc.doc_id, len(doc.text.encode()), len(library_ids(doc.text))) for doc in docs
    ]
    result = queries.document_tokens(spark, usual_dir)
    assert "Exchange" not in get_query_plan(result)
    assert_rows_equal(result, [(*size, size[-1] > 512) for size in sizes])
