from collections import Counter

import pytest

import corpus_pipeline
from lootlens.llm.mixing import plan_mix, cyclic_weights
from lootlens.llm.queries import SOURCE_WEIGHTS
from lootlens.operators import frames
from lootlens.runtime import run_concurrently, clone_session
from tests.llm.samples import DOCUMENT_SCHEMA, apply_random_edits, junk, prose, table

CLEAN_DOCS = [
    (doc_id, prose(doc_id, 120), "en", ["a", "b", None][doc_id % 3])
    for doc_id in range(60)
]
DUPLICATE_DOCS = [
    (100, CLEAN_DOCS[0][1], "en", "b"),
    (101, apply_random_edits(CLEAN_DOCS[1][1], 0, 1), None, "a"),
    CLEAN_DOCS[2],
]
LOW_QUALITY_DOCS = [
    *((doc_id, junk(doc_id, 80), "en", "a") for doc_id in range(200, 215)),
    (300, None, None, None),
    (301, "", "en", "a"),
]


def run_pipeline(spark, data_dir, rows):
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id < 200)) for doc_id, *_ in rows if doc_id is not None]
    table(spark, "doc_id BIGINT, quality INT", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, 0])
def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, monkeypatch, library_ids, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    segments_df = run_pipeline(
        spark, tmp_path, CLEAN_DOCS + DUPLICATE_DOCS + LOW_QUALITY_DOCS
    )
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.dtypes == table(spark, DOCUMENT_SCHEMA, []).dtypes
        for stage_df in stage_dfs
    )
    filtered_ids, deduplicated_ids, mixed_ids = (
        [doc.doc_id for doc in stage_df.collect()] for stage_df in stage_dfs
    )
    assert sorted(filtered_ids) == sorted(
        doc_id for doc_id, *_ in CLEAN_DOCS + DUPLICATE_DOCS
    )
    assert sorted(deduplicated_ids) == list(range(60))
    assert (
        Counter(doc_id % 3 for doc_id in mixed_ids) == {0: 40, 1: 17, 2: 33}
        and max(Counter(mixed_ids).values()) == 2
    )
    first_segments = (
        segments_df.filter("start = 0").orderBy("sequence_id", "offset").collect()
    )
    assert [segment.doc_id for segment in first_segments] == mixed_ids
    assert segments_df.groupBy().sum("length").first()[0] == sum(
        len(library_ids(CLEAN_DOCS[doc_id][1])) + 1 for doc_id in mixed_ids
    )


def test_packing_preserves_mix_order_regardless_of_file_layout_and_parallelism(
    spark, tmp_path
):
    rows = [
        (
            doc_id,
            "So it goes. " * (40 + doc_id % 90) + f"No. {doc_id}",
            "en",
            "abc"[doc_id % 3],
        )
        for doc_id in range(4500)
    ]

    def mix_and_pack(shuffle_partitions, scan_partitions):
        scan_conf = {
            "spark.sql.files.minPartitionNum": scan_partitions,
            "spark.sql.files.openCostInBytes": "1",
        }
        session = clone_session(
            spark, {"spark.sql.shuffle.partitions": shuffle_partitions, **scan_conf}
        )
        mixed_df = corpus_pipeline.mix_sources(
            session, table(session, DOCUMENT_SCHEMA, rows), ""
        )
        mixed_df.write.option("maxRecordsPerFile", 1500).parquet(
            output_dir := f"{tmp_path}/{shuffle_partitions}"
        )
        assert len((stored_df := session.read.parquet(output_dir)).inputFiles()) > 3
        return (
            corpus_pipeline.pack_sequences(session, stored_df, "")
            .orderBy("sequence_id", "offset")
            .collect()
        )

    low_parallelism_rows, high_parallelism_rows = run_concurrently(
        spark, lambda args: mix_and_pack(*args), [("2", "1"), ("7", "4")]
    )
    planned_df = plan_mix(
        table(spark, DOCUMENT_SCHEMA, rows), cyclic_weights(SOURCE_WEIGHTS)
    ).pieces
    expected = (
        planned_df.filter("start = 0 AND 2 * epoch_words >= size")
        .orderBy("slot", "offset")
        .collect()
    )
    assert low_parallelism_rows == high_parallelism_rows and [
        row.doc_id for row in low_parallelism_rows if row.start == 0
    ] == [row.doc_id for row in expected]


def test_long_text_and_null_id_row_are_packed_without_truncation(
    spark, tmp_path, library_ids
):
    edge_cases = {99: prose(99, 150_000), None: prose(98, 120)}
    segments_df = run_pipeline(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *((doc_id, text, "en", "a") for doc_id, text in edge_cases.items()),
        ],
    )
    doc_lengths_df = (
        segments_df.groupBy("doc_position", "doc_id").sum("length").drop("doc_position")
    )
    assert set(doc_lengths_df.collect()) >= {
        (doc_id, len(library_ids(text)) + 1) for doc_id, text in edge_cases.items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).count() == 0
