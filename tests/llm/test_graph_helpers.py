import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
from pyspark.sql.functions import floor, sqrt

from lootlens.llm.batches import map_groups
from lootlens.llm.components import connected_components
from lootlens.llm.tiles import TILE_KEY, into_tiles
from lootlens.runtime import default_setting
from tests.compare import assert_rows_equal, assert_dataframes_equal
from tests.llm.samples import find_connected_components


def test_connected_components_of_long_path_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((150, node) for node in range(100, 200)),
        (7, 7),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    expected = [
        (node, root)
        for node, root in find_connected_components(range(400), edges).items()
        if node != root
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "id BIGINT, other BIGINT")),
        expected,
    )


def test_tiles_cover_each_pair_once_unless_both_members_are_settled(spark):
    members_df = spark.range(300).selectExpr(
        "id % 2 AS group", "id", "1 AS size", "id >= 60 AS settled"
    )
    tiles = defaultdict(list)
    for row in into_tiles(members_df, 20).orderBy("id").collect():
        tiles[tuple(row[name] for name in TILE_KEY)].append(row)
    pair_counts = Counter(
        (a.id, b.id)
        for (_, low, high), rows in tiles.items()
        for a, b in combinations(rows, 2)
        if low == high or a.block != b.block
    )
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(300), 2) if a < 60 and a % 2 == b % 2
    )
    assert max(map(len, tiles.values())) < 60


def test_splits_only_large_group_when_both_fit_in_one_block(spark):
    members_df = spark.range(3050).selectExpr(
        "id DIV 3000 AS group", "id", "1 AS size", "false AS settled"
    )
    tiles = into_tiles(members_df, 10**6).groupBy(*TILE_KEY).count().collect()
    large_group_counts, small_group_counts = (
        [tile["count"] for tile in tiles if tile.group == group] for group in (0, 1)
    )
    assert max(large_group_counts) < 1200 and sum(large_group_counts) <= 6 * 3000
    assert small_group_counts == [50]


def test_map_groups_preserves_groups_across_batch_boundaries(spark):
    def count_group_rows(batch, bounds):
        for start, end in zip(bounds, bounds[1:]):
            yield pa.record_batch(
                {"key": batch["key"][start : start + 1], "count": [end - start]}
            )

    df = spark.range(500).select(floor(sqrt("id")).alias("key"))
    with default_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert_dataframes_equal(
            map_groups(df, ["key"], count_group_rows, "key BIGINT, count BIGINT"),
            df.groupBy("key").count(),
        )
