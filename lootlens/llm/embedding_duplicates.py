"""Near-duplicate embedding detection using a neighbour graph refined by NN-descent (Dong, Charikar and Li, 2011).

Identical vectors are collapsed into one node. Every node keeps a list of its nearest neighbours; each iteration draws
candidates from its neighbours' neighbours and from nodes sharing its leaf in new random trees. Entries that meet the
threshold are *links*. A component is a *dense cluster* if one of its lists is full of links at maximum size. All links
of a dense cluster, internal and external, are found exactly and counted without being materialised.
"""

import logging
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    dense_rank,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lootlens.functions.numbers import zero_if_null, total
from lootlens.llm.batches import Batches, map_groups
from lootlens.llm.components import connected_components
from lootlens.llm.districts import assign_spatial_partitions
from lootlens.llm.local_joins import (
    NeighbourGraphConfig,
    generate_forest_candidates,
    neighbour_offers,
)
from lootlens.llm.tiles import TILE_KEY, into_tiles, replicate_to_bipartite_tiles
from lootlens.llm.vectors import (
    split_by_dimension,
    normalize_vectors,
    filter_valid_vectors,
)
from lootlens.operators.frames import broadcast_if_small, union_by_name
from lootlens.runtime import checkpointed

logger = logging.getLogger(__name__)

_COSINE_SENTINEL = -2.0
_ROUNDING_TOLERANCE = 1e-9


def embedding_components(
    embeddings: DataFrame, config: NeighbourGraphConfig = NeighbourGraphConfig()
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id``, ``kept`` and the graph's ``audited_recall``.

    Two vectors are linked if the search finds the pair and its cosine meets the threshold. ``component_id`` is the
    smallest id in the connected component, and that vector is kept. Vectors of different dimensions are not compared,
    and those dropped by :func:`filter_valid_vectors` have no links. Recall is null if the audited vectors have no
    true links. Other columns are ignored.
    """
    fingerprint = struct(
        xxhash64("vector").alias("low"), xxhash64("length", "vector").alias("high")
    )
    vectors = checkpointed(
        filter_valid_vectors(embeddings).withColumn("fingerprint", fingerprint)
    )
    nodes = vectors.groupBy("fingerprint", "length").agg(
        F.min("id").alias("id"),
        first("vector").alias("vector"),
        count("*").alias("copies"),
    )
    graph, edges, recall = build_neighbour_graph(nodes, config)
    components = broadcast_if_small(connected_components(edges))
    labelled_nodes = checkpointed(
        graph.join(components, "id", "left").withColumn(
            "group", coalesce("component", "id")
        )
    )
    dense_clusters = _find_dense_clusters(labelled_nodes, config)
    cross_counts = checkpointed(
        _count_cross_cluster_links(labelled_nodes, dense_clusters, config)
    )
    component_edges = cross_counts.select(
        col("home").alias("id"), col("group").alias("other")
    )
    merged_components = broadcast_if_small(
        connected_components(component_edges).toDF("group", "merged")
    )
    intra_counts = union_by_name(
        _count_graph_links(labelled_nodes, config),
        _count_intra_cluster_links(dense_clusters, config),
    )
    counts = union_by_name(
        intra_counts.groupBy("id").agg(F.max("linked").alias("linked")),
        cross_counts.select("id", "linked"),
    )
    node_results = (
        labelled_nodes.join(
            counts.groupBy("id").agg(F.sum("linked").alias("linked")), "id", "left"
        )
        .join(merged_components, "group", "left")
        .select(
            "fingerprint",
            coalesce("merged", "group").alias("group"),
            (zero_if_null("linked") + col("copies") - 1).alias("n_links"),
        )
    )
    linked_vectors = vectors.select("id", "fingerprint").join(
        broadcast_if_small(node_results.filter("n_links > 0")), "fingerprint"
    )
    component = coalesce("group", "id")
    return (
        embeddings.select(col("vec_id").cast("long").alias("id"))
        .distinct()
        .join(linked_vectors, "id", "left")
        .select(
            col("id").alias("vec_id"),
            zero_if_null("n_links").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
            lit(recall).cast("double").alias("audited_recall"),
        )
    )


def build_neighbour_graph(
    nodes: DataFrame, config: NeighbourGraphConfig
) -> tuple[DataFrame, DataFrame, float | None]:
    """Refine the neighbour lists of ``nodes(id, vector, length)`` until links converge and recall meets its target.

    Returns the nodes with their ``neighbours``, the number of ``links`` among those and the cosine ``floor`` that a
    new entry must exceed; pairs of ids connected by links; and the recall on the audit sample. The tolerance and the
    audit are based on lists with spare capacity, since the full lists of a dense cluster would otherwise dominate.
    """
    no_neighbours = array().cast(
        "array<struct<other:bigint,cosine:double,fresh:boolean>>"
    )
    graph = checkpointed(
        nodes.withColumns(
            {
                "neighbours": no_neighbours,
                "links": lit(0),
                "floor": lit(_COSINE_SENTINEL),
            }
        )
    )
    metrics = col("links"), least("links", zero_if_null("due")), col("due")
    unsaturated_totals = [
        total(when(_has_capacity(config), metric)) for metric in metrics
    ]
    edge_dfs = []
    ground_truth = None
    prev_links = -1
    recall = None
    for iteration in range(config.max_passes):
        candidates = generate_forest_candidates(graph, config, iteration)
        candidates = checkpointed(
            union_by_name(candidates, neighbour_offers(graph, config, iteration))
            if iteration
            else candidates
        )
        root_edges = candidates.filter(col("root") < col("id")).select(
            "id", col("root").alias("other")
        )
        edge_dfs.append(checkpointed(root_edges.distinct()))
        graph = checkpointed(_merge_candidates(graph, candidates, config))
        if ground_truth is None:
            ground_truth = _count_expected_links(graph, config)
        audited = graph.join(broadcast(ground_truth), "id", "left")
        total_links, unsaturated_links, found, expected = audited.agg(
            total("links"), *unsaturated_totals
        ).first()
        recall = found / expected if expected else None
        if (
            total_links - prev_links <= config.tolerance * unsaturated_links
            and found >= config.target_recall * expected
        ):
            break
        prev_links = total_links
    else:
        logger.warning(
            "The neighbour graph has not settled in %d passes; recall is %s",
            config.max_passes,
            recall,
        )
    return graph, union_by_name(*edge_dfs), recall


def _has_capacity(config: NeighbourGraphConfig) -> Column:
    """Return whether a node's neighbour list can hold another link."""
    return col("links") < config.max_neighbours


def _merge_candidates(
    graph: DataFrame, candidates: DataFrame, config: NeighbourGraphConfig
) -> DataFrame:
    """Merge candidates into the neighbour lists, doubling a list's capacity (up to the maximum) while links fill it."""
    existing = graph.select("id", inline("neighbours")).withColumn("fresh", lit(False))
    incoming = candidates.select(
        "id", inline(arrays_zip("others", "cosines")), lit(True)
    ).toDF(*existing.columns)
    is_link = col("cosine") >= config.threshold
    # A pair's cosine may differ by rounding error between groups; casting to float gives it a single rank.
    rank_window = Window.partitionBy("id").orderBy(
        is_link.desc(), col("cosine").cast("float").desc(), "other"
    )
    sorted_entries = sort_array(
        collect_list(struct("place", struct("other", "cosine", "fresh").alias("entry")))
    )
    neighbour_lists = (
        union_by_name(existing, incoming)
        .withColumn("place", dense_rank().over(rank_window))
        .filter(col("place") <= config.max_neighbours)
        .groupBy("id", "other")
        .agg(
            F.max("place").alias("place"),
            F.max("cosine").alias("cosine"),
            F.min("fresh").alias("fresh"),
        )
        .groupBy("id")
        .agg(
            sorted_entries["entry"].alias("entries"),
            F.max(when(is_link, col("place"))).alias("links"),
        )
    )
    doublings = greatest(
        floor(log2(col("links") / config.neighbours) + _ROUNDING_TOLERANCE) + 1, lit(0)
    )
    capacity = least(
        config.neighbours * F.pow(2, doublings), lit(config.max_neighbours)
    ).cast("int")
    return (
        graph.drop("links")
        .join(neighbour_lists, "id", "left")
        .withColumns(
            {
                "neighbours": coalesce(F.slice("entries", 1, capacity), "neighbours"),
                "floor": coalesce(
                    get("entries", capacity - 1)["cosine"], lit(_COSINE_SENTINEL)
                ),
                "links": zero_if_null("links"),
            }
        )
        .drop("entries")
    )


def _count_expected_links(graph: DataFrame, config: NeighbourGraphConfig) -> DataFrame:
    """Count expected links (``due``) by brute force for a sample of ``audit_size`` nodes with spare capacity."""
    vectors = graph.select("id", "vector", "length")
    eligible_nodes = graph.filter(_has_capacity(config)).select(*vectors.columns)
    sample = (
        eligible_nodes.orderBy(xxhash64("id", lit(config.seed)))
        .limit(config.audit_size)
        .toArrow()
    )
    queries = [
        (batch["id"].to_numpy(), unit_vectors)
        for batch, unit_vectors in split_by_dimension(sample.to_batches())
    ]

    def count_links(batches: Batches) -> Batches:
        for batch, unit_vectors in split_by_dimension(batches):
            for query_ids, query_vectors in queries:
                if query_vectors.shape[1] == unit_vectors.shape[1]:
                    is_link = (query_vectors @ unit_vectors.T >= config.threshold) & (
                        query_ids[:, None] != batch["id"].to_numpy()
                    )
                    yield pa.record_batch(
                        [query_ids, is_link.sum(axis=1)], ["id", "links"]
                    ).filter(is_link.any(axis=1))

    expected = least(F.sum("links"), lit(config.max_neighbours))
    return checkpointed(
        vectors.mapInArrow(count_links, "id BIGINT, links BIGINT")
        .groupBy("id")
        .agg(expected.alias("due"))
    )


def _count_graph_links(
    labelled_nodes: DataFrame, config: NeighbourGraphConfig
) -> DataFrame:
    """Count the vectors ``linked`` to each node by neighbour lists in either direction, excluding its own copies."""
    links = labelled_nodes.select("id", inline("neighbours")).filter(
        col("cosine") >= config.threshold
    )
    symmetric_links = (
        links.select("id", "other").union(links.select("other", "id")).distinct()
    )
    copy_counts = labelled_nodes.select(col("id").alias("other"), "copies")
    return (
        symmetric_links.join(copy_counts, "other")
        .groupBy("id")
        .agg(F.sum("copies").alias("linked"))
    )


def _find_dense_clusters(
    labelled_nodes: DataFrame, config: NeighbourGraphConfig
) -> DataFrame:
    """Return the nodes of components with a full neighbour list, with ``is_centre`` and the ``cosine`` to the centre."""
    density_key = struct("floor", "id")
    centres = (
        labelled_nodes.filter(~_has_capacity(config))
        .groupBy("group")
        .agg(
            max_by("vector", density_key).alias("centre"),
            F.max(density_key)["id"].alias("centre_id"),
        )
    )
    members = labelled_nodes.join(broadcast_if_small(centres), "group").select(
        "group",
        "id",
        "vector",
        "length",
        "copies",
        "centre",
        (col("id") == col("centre_id")).alias("is_centre"),
    )

    def add_centre_cosines(batches: Batches) -> Batches:
        for batch, unit_vectors in split_by_dimension(batches):
            cosines = (unit_vectors * normalize_vectors(batch["centre"])).sum(axis=1)
            yield batch.drop_columns("centre").append_column(
                "cosine", pa.array(cosines)
            )

    output_template = members.drop("centre").withColumn(
        "cosine", lit(None).cast("double")
    )
    return checkpointed(members.mapInArrow(add_centre_cosines, output_template.schema))


def _count_intra_cluster_links(
    dense_clusters: DataFrame, config: NeighbourGraphConfig
) -> DataFrame:
    """Count exactly the vectors ``linked`` to each node within its dense cluster, excluding its own copies.

    Nodes within half the threshold angle of the centre are all linked to each other, so they are counted without
    comparison. The remaining nodes are compared with their whole component, in tiles.
    """
    is_central = (
        col("cosine") >= math.sqrt((1 + config.threshold) / 2) + _ROUNDING_TOLERANCE
    )
    dense_clusters = dense_clusters.select(
        "group",
        "id",
        "vector",
        "copies",
        lit(1).alias("size"),
        is_central.alias("settled"),
    )
    central_nodes = dense_clusters.filter("settled").select("group", "id", "copies")
    sizes = broadcast_if_small(
        central_nodes.groupBy("group").agg(F.sum("copies").alias("central"))
    )
    central_counts = central_nodes.join(sizes, "group").select(
        "id", (col("central") - col("copies")).alias("linked")
    )

    def count_tile_links(batch: pa.RecordBatch, bounds: list[int]) -> Batches:
        for start, end in pairwise(bounds):
            tile = batch[start:end]
            low, high = (
                tile.filter(tile["block"].to_numpy() == tile[side].to_numpy())
                for side in TILE_KEY[1:]
            )
            if not len(low) or not len(high):
                continue
            is_link = (
                normalize_vectors(low["vector"]) @ normalize_vectors(high["vector"]).T
                >= config.threshold
            )
            if tile["low_block"][0] == tile["high_block"][0]:
                is_link = np.triu(is_link, 1)
            yield pa.record_batch(
                [low["id"], is_link @ high["copies"].to_numpy()], ["id", "linked"]
            )
            yield pa.record_batch(
                [high["id"], low["copies"].to_numpy() @ is_link], ["id", "linked"]
            )

    tile_counts = map_groups(
        into_tiles(dense_clusters, config.block_size),
        TILE_KEY,
        count_tile_links,
        "id BIGINT, linked BIGINT",
    )
    return (
        union_by_name(central_counts, tile_counts)
        .groupBy("id")
        .agg(F.sum("linked").alias("linked"))
    )


def _count_cross_cluster_links(
    labelled_nodes: DataFrame, dense_clusters: DataFrame, config: NeighbourGraphConfig
) -> DataFrame:
    """Count all links between dense clusters and outside nodes, as partial ``linked`` counts for both endpoints.

    Each row also shows that the node's ``home`` component is connected to the cluster's ``group``.
    """

    def count_tile_links(batch: pa.RecordBatch, bounds: list[int]) -> Batches:
        for targets, queries, cosines in _iter_tile_cosines(batch, bounds):
            is_link = cosines >= config.threshold
            for side, adjacency, other_side in (targets, is_link, queries), (
                queries,
                is_link.T,
                targets,
            ):
                has_link = adjacency.any(axis=1)
                counts = pa.array(adjacency[has_link] @ other_side["copies"].to_numpy())
                yield side.select(["id", "home", "group"]).filter(
                    has_link
                ).append_column("linked", counts)

    members = dense_clusters.select(
        "group", col("group").alias("home"), "id", "vector", "copies"
    )
    tiles = replicate_to_bipartite_tiles(
        members,
        _assign_candidate_clusters(labelled_nodes, dense_clusters, config),
        config.block_size,
    )
    return map_groups(
        tiles,
        TILE_KEY,
        count_tile_links,
        "id BIGINT, home BIGINT, group BIGINT, linked BIGINT",
    )


def _assign_candidate_clusters(
    labelled_nodes: DataFrame, dense_clusters: DataFrame, config: NeighbourGraphConfig
) -> DataFrame:
    """Return each node, with its ``home`` component, once per other dense cluster (``group``) it could link to.

    By the triangle inequality, a linked node's angle to the centre is at most the cluster radius plus the threshold
    angle. The same bound first prunes whole partitions of centres, and a node is shuffled only to those that remain.
    Between two dense clusters, only the one with the larger ``group`` is sent to the other, so pairs are compared once.
    """
    radius = acos(greatest(F.min("cosine") - _ROUNDING_TOLERANCE, lit(-1.0)))
    min_cosine = (
        cos(least(radius + math.acos(config.threshold), lit(math.pi)))
        - _ROUNDING_TOLERANCE
    )
    cluster_thresholds = broadcast_if_small(
        dense_clusters.groupBy("group").agg(min_cosine.alias("reach"))
    )
    columns = "length", col("group").alias("home"), "id", "vector", "copies", "reach"
    centres = (
        dense_clusters.filter("is_centre")
        .join(cluster_thresholds, "group")
        .select(*columns)
    )
    nodes = labelled_nodes.join(cluster_thresholds, "group", "left").select(*columns)

    def filter_candidates(batch: pa.RecordBatch, bounds: list[int]) -> Batches:
        for targets, queries, cosines in _iter_tile_cosines(batch, bounds):
            cluster_ids = targets["home"].to_numpy()
            is_unclustered = queries["reach"].is_null().to_numpy(zero_copy_only=False)
            is_candidate = cosines >= targets["reach"].to_numpy()[:, None]
            is_candidate &= is_unclustered | (
                queries["home"].to_numpy() > cluster_ids[:, None]
            )
            for cluster_index in np.flatnonzero(is_candidate.any(axis=1)):
                rows = queries.select(["home", "id", "vector", "copies"]).filter(
                    is_candidate[cluster_index]
                )
                yield rows.append_column(
                    "group", pa.array(np.full(len(rows), cluster_ids[cluster_index]))
                )

    vector_type = labelled_nodes.schema["vector"].dataType.simpleString()
    schema = (
        f"home BIGINT, id BIGINT, vector {vector_type}, copies BIGINT, group BIGINT"
    )
    centres, nodes = assign_spatial_partitions(
        centres, nodes, config.landmarks, config.block_size
    )
    return checkpointed(
        map_groups(
            replicate_to_bipartite_tiles(centres, nodes, config.block_size),
            TILE_KEY,
            filter_candidates,
            schema,
        )
    )


def _iter_tile_cosines(
    batch: pa.RecordBatch, bounds: list[int]
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]]:
    """Yield each tile's target rows, its query rows (``is_visitor``) and the cosine matrix between them."""
    for start, end in pairwise(bounds):
        tile = batch[start:end]
        is_query = tile["is_visitor"].to_numpy(zero_copy_only=False)
        targets = tile.filter(~is_query)
        queries = tile.filter(is_query)
        if len(targets) and len(queries):
            yield targets, queries, normalize_vectors(
                targets["vector"]
            ) @ normalize_vectors(queries["vector"]).T
