from collections import Counter
from itertools import cycle

import pytest
import xxhash

from lootlens.llm.sharding import (
    assign_shards,
    build_lookup_table,
    count_shard_moves,
    write_shards,
)
from tests.compare import assert_dataframes_equal, get_query_plan
from tests.llm.samples import TEXT_SCHEMA, prose, table


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(build_lookup_table(range(64))).values()) == {1024, 1025}
    assert Counter(build_lookup_table({1: 1, 5: 2, 9: 7}, 101)) == {1: 10, 5: 20, 9: 71}


def reference_maglev_table(shards, size):
    """Build a Maglev lookup table round-robin, giving each shard the first free slot in its full preference list."""
    preferences, shard_by_slot = {}, {}
    for shard in shards:
        start, stride = (
            xxhash.xxh64_intdigest(b"%s %d" % (name, shard))
            for name in (b"start", b"stride")
        )
        preferences[shard] = [
            (start + i * (stride % (size - 1) + 1)) % size for i in range(size)
        ]
        assert sorted(preferences[shard]) == list(range(size))
    for _, shard in zip(range(size), cycle(sorted(shards))):
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(size)]


@pytest.mark.parametrize(
    "shards, size", [([4], 2), ([9, -2, 5], 7), (range(13), 13), (range(64), 1009)]
)
def test_shard_assignment_matches_reference_maglev(spark, shards, size):
    expected = reference_maglev_table(shards, size)
    assert build_lookup_table(shards, size) == expected
    df = spark.range(200).selectExpr(
        "id", f"pmod(xxhash64(string(id)), {size}) AS slot"
    )
    assert all(
        row.shard == expected[row.slot]
        for row in assign_shards(df, shards, "id", size).collect()
    )


def test_lookup_table_is_independent_of_shard_order():
    assert build_lookup_table([3, 1, 2], 1009) == build_lookup_table([1, 2, 3], 1009)


@pytest.mark.parametrize(
    "shards, size",
    [([], 7), ({1: 0}, 7), ([1], 9), (range(8), 7), ([1], 1), ([1], 2**31 - 1)],
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_adding_a_shard_rebalances_with_little_extra_movement(spark):
    moves = count_shard_moves(
        spark.range(40_000), range(19), range(20), key="id"
    ).collect()
    assert sum(row.n_rows for row in moves if row.shard == 19) == pytest.approx(
        2000, rel=0.1
    )
    assert (
        sum(row.n_rows for row in moves if row.shard not in (19, row.old_shard)) < 400
    )


def test_shard_assignment_uses_broadcast_join_and_ignores_key_type(spark):
    sharded_df = assign_shards(spark.range(100), range(4), key="id")
    assert "BroadcastHashJoin" in get_query_plan(
        sharded_df
    ) and "hashpartitioning" not in get_query_plan(sharded_df)
    string_key_df = assign_shards(
        spark.range(100).selectExpr("string(id) AS id"), range(4), key="id"
    )
    assert_dataframes_equal(
        string_key_df.selectExpr("bigint(id) AS id", "shard"), sharded_df
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, "a"), (None, None), (1, ""), (1, ""), (2, prose(0, 50_000)), (3, "b")],
    ],
)
def test_write_shards_preserves_all_rows(spark, tmp_path, rows):
    docs = table(spark, TEXT_SCHEMA, rows)
    written_df = write_shards(
        docs.selectExpr("*", "'old' AS shard"), str(tmp_path / "shards"), range(3)
    )
    assert_dataframes_equal(written_df, assign_shards(docs, range(3)))
    assert_dataframes_equal(written_df.drop("shard"), docs)
    assert written_df.select("doc_id", "shard").distinct().count() == len(
        {key for key, _ in rows}
    )
