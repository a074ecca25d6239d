import re
from collections import Counter, defaultdict

import pytest

from lootlens.llm import queries
from lootlens.llm.mixing import (
    WORD,
    MixConfig,
    mixed_documents,
    named_weights,
    plan_mix,
    cyclic_weights,
    source_schedule,
    allocate_document_words,
)
from tests.compare import assert_rows_equal, assert_dataframes_equal
from tests.llm.samples import prose, table

SOURCE_DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
ROWS = [
    *(
        (
            doc_id,
            prose(doc_id, 5 + doc_id % 40),
            ["big", "big", "big", "Zed", "é", None][doc_id % 6],
        )
        for doc_id in range(240)
    ),
    (300, None, "silent"),
    (301, " \t\r\n", "big"),
    (302, "one\xa0word two", "😀"),
    (303, prose(0, 3000), "big"),
]
SMALL_BLOCK_RECIPE = MixConfig(block_words=16)


def assert_meets_targets(result_df, rows):
    """Check allocations against a reference that redistributes the budget until no source exceeds its cap."""
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(re.findall(WORD, text or ""))
    sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)
    }, {}
    while True:
        words_per_weight = (1.5 * word_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped := [
                source
                for source, weight in weights.items()
                if weight * words_per_weight > 2 * word_counts[source]
            ]
        ):
            break
        targets |= {source: 2 * word_counts[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    targets |= {source: weight * words_per_weight for source, weight in weights.items()}
    documents = result_df.collect()
    allocated_words = Counter()
    assert len(documents) == len(rows)
    for doc in documents:
        assert doc.source_size == word_counts[
            doc.source
        ] and doc.target == pytest.approx(targets[doc.source])
        assert 0 <= doc.taken <= 2 * doc.size
        allocated_words[doc.source] += doc.taken
    assert all(
        abs(allocated_words[source] - target) <= 0.501
        for source, target in targets.items()
    )


def test_sources_meet_targets_regardless_of_partitioning(spark):
    weights = cyclic_weights([3, 1, 2])
    single_partition_df, multi_partition_df = (
        allocate_document_words(
            plan_mix(
                table(spark, SOURCE_DOCUMENT_SCHEMA, ROWS, partitions),
                weights,
                SMALL_BLOCK_RECIPE,
            )
        )
        for partitions in (1, 5)
    )
    assert_meets_targets(single_partition_df, ROWS)
    assert_dataframes_equal(single_partition_df, multi_partition_df)


def test_query_meets_source_targets(spark, usual_dir):
    rows = (
        queries.read_table(spark, usual_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_meets_targets(queries.source_mix(spark, usual_dir), rows)


def test_schedule_uses_van_der_corput_order_and_every_prefix_approximates_source_proportions(
    spark,
):
    allocations = [(0, 0, 5000), (1, 5000, 0), (2, 5000, 37), (3, 5037, 1200)]
    sources_df = spark.createDataFrame(
        allocations, "number INT, first_point BIGINT, blocks BIGINT"
    )
    block_sources = [
        source_id for source_id, _, blocks in allocations for _ in range(blocks)
    ]
    expected, scheduled_counts = [], Counter()
    for slot, point in enumerate(
        sorted(range(len(block_sources)), key=lambda point: f"{point:020b}"[::-1])
    ):
        expected.append(
            (block_sources[point], scheduled_counts[block_sources[point]], slot)
        )
        scheduled_counts[block_sources[point]] += 1
        assert all(
            abs(scheduled_counts[source_id] - (slot + 1) * blocks / len(block_sources))
            < 4
            for source_id, _, blocks in allocations
        )
    assert_rows_equal(source_schedule(sources_df, len(block_sources)), expected)


def test_slots_are_full_single_source_blocks_and_determine_document_order(spark):
    docs_df = table(spark, SOURCE_DOCUMENT_SCHEMA, ROWS)
    mix = plan_mix(
        docs_df,
        named_weights({"big": 1, None: 1}),
        MixConfig(budget=0.6, block_words=16),
    )
    segments = mix.pieces.orderBy("slot", "offset").collect()
    slot_sizes = defaultdict(int)
    for segment in segments:
        assert segment.offset == slot_sizes[segment.slot, segment.source]
        slot_sizes[segment.slot, segment.source] += segment.length
    assert [slot for slot, _ in slot_sizes] == list(range(len(slot_sizes)))
    assert {source for _, source in slot_sizes} == {"big", None} and sum(
        size != 16 for size in slot_sizes.values()
    ) <= 2

    mixed_df = mixed_documents(docs_df, mix)
    expected = [
        segment.doc_id
        for segment in segments
        if segment.start == 0 and 2 * segment.epoch_words >= segment.size
    ]
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and [doc.doc_id for doc in mixed_df.collect()] == expected
    )


def test_duplicate_rows_and_null_ids_are_grouped_and_allocated_up_to_cap(spark):
    docs_df = table(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s"), (None, "d e", None)],
    )
    mix = plan_mix(docs_df, cyclic_weights([1]), MixConfig(budget=5))
    assert_rows_equal(
        allocate_document_words(mix).select("doc_id", "size", "taken"),
        [(1, 4, 8), (None, 1, 2), (None, 2, 4)],
    )
    assert_dataframes_equal(mixed_documents(docs_df, mix), docs_df.union(docs_df))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_has_zero_allocation(spark, rows):
    mix = plan_mix(table(spark, SOURCE_DOCUMENT_SCHEMA, rows), cyclic_weights([1]))
    assert_rows_equal(
        allocate_document_words(mix), [(1, 0, 0, 0.0, 0, None, None)][: len(rows)]
    )
