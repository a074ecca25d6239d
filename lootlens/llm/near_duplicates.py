"""Near-duplicate text detection using ProbMinHash sketches, LSH banding and exact verification.

1. Sketch every text in one pass. Deduplicate texts with identical words, keeping the smallest id.
2. Bucket texts that match on an entire band. A bucket's pivot (``host``) is its best-connected text.
3. Verify each text against those with the same best pivot. This resolves large groups in linear time.
4. Exhaustively verify, in tiles, the buckets whose texts are not all known to be connected. Nothing is capped, but
   oversized groups are first pruned by counting shingles, which removes texts that share no more than a passage.

Candidate pairs exist only inside tasks, which return a spanning forest of the links that they find.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from lootlens.functions.numbers import total
from lootlens.llm.batches import (
    Batches,
    map_batches,
    map_groups,
    lengths_to_offsets,
    slice_batches,
)
from lootlens.llm.components import connected_components
from lootlens.llm.probminhash import (
    WeightedShingles,
    SimilarityBounds,
    probability_jaccard,
    sketch,
)
from lootlens.llm.tiles import TILE_KEY, required_block_count, into_tiles
from lootlens.llm.words import shingle, split_words
from lootlens.operators.frames import broadcast_if_small, union_by_name
from lootlens.runtime import checkpointed

# Skip verification when a pair's estimated similarity is this many standard errors below the threshold.
_SKETCH_STD_ERRORS = 5
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Text is lower-cased and split on whitespace. A shingle that occurs ``n`` times has weight ``1 + ln(n)``, so a
    repeated line counts for more but cannot dominate a text. Banding misses a pair with similarity ``s`` with
    probability at most ``(1 - s ** band_width) ** bands``: 6 in 100,000 at 0.8. ``block_bytes`` limits the amount of
    text per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6
    block_bytes: int = 8 * 2**20

    @property
    def registers(self) -> int:
        return self.bands * self.band_width


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per ``doc_id``.

    ``class_id`` is the smallest id in the connected component, and ``kept`` is true for the document with that id.
    Two texts are linked if their probability Jaccard similarity meets the threshold. Empty and blank texts form one
    cluster. Null texts never match. Rows that share an id are treated as one document with all their links, and
    ``n_rows`` counts them. Null ids produce a single kept row with a null ``class_id``. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), make_valid_utf8("text").alias("text")
    )
    sketches = checkpointed(_compute_sketches(texts, config))
    unique_docs = checkpointed(
        sketches.dropna()
        .groupBy("fingerprint", "sketch")
        .agg(
            F.min("id").alias("id"),
            F.max("size").alias("size"),
            count("*").alias("copies"),
        )
    )
    canonical_ids = unique_docs.filter(col("copies") > 1).select(
        "fingerprint", col("id").alias("other")
    )
    exact_links = sketches.join(
        broadcast_if_small(canonical_ids), "fingerprint"
    ).select("id", "other")

    members = checkpointed(_assign_lsh_buckets(unique_docs, config))
    candidates = unique_docs.select("id", "sketch").join(
        members.select("id").distinct(), "id", "left_semi"
    )
    candidate_texts = checkpointed(
        texts.dropna().join(broadcast_if_small(candidates), "id")
    )
    pivot_links = checkpointed(
        _verify_links(_build_pivot_tiles(members, config), candidate_texts, config)
    )
    remaining_links = _verify_links(
        _build_unresolved_tiles(members, pivot_links, candidate_texts, config),
        candidate_texts,
        config,
    )

    clusters = broadcast_if_small(
        connected_components(union_by_name(exact_links, pivot_links, remaining_links))
    )
    return (
        sketches.groupBy("id")
        .agg(count("*").alias("n_rows"))
        .join(clusters, "id", "left")
        .select(
            col("id").alias("doc_id"),
            coalesce("component", "id").alias("class_id"),
            col("component").isNull().alias("kept"),
            "n_rows",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row of ``docs`` per cluster from :func:`cluster_near_duplicates`, plus all rows with a null id.

    If several rows share a retained id, keep the one whose text sorts first.
    """
    clusters = cluster_near_duplicates(docs, config)
    duplicate_ids = broadcast_if_small(
        clusters.filter(~col("kept") | (col("n_rows") > 1)).select("doc_id", "kept")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    unique_rows = rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")
    if duplicate_ids.filter("kept").count() == 0:
        return unique_rows
    duplicate_rows = rows.join(duplicate_ids.filter("kept"), "doc_id", "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy(asc_nulls_last("row.text"))
    )
    return unique_rows.unionByName(
        duplicate_rows.withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("row.*")
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's ``size``, ``sketch`` and shingle ``fingerprint``. Null texts get a null fingerprint."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            shingle_sets = _build_shingle_sets(batch, config)
            row_indices = np.repeat(
                np.arange(len(shingle_sets)), [len(s.hashes) for s in shingle_sets]
            )
            sketches = sketch(
                row_indices,
                *map(np.concatenate, zip(*shingle_sets)),
                len(shingle_sets),
                config.registers,
            )
            fingerprints = [
                xxhash.xxh3_128_digest(s.hashes.tobytes() + s.weights.tobytes())
                for s in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": pc.add(
                        pc.binary_length(batch["text"]).cast(pa.int64()),
                        config.registers,
                    ),
                    "sketch": pa.array(map(bytes, sketches), pa.binary()),
                    "fingerprint": pc.if_else(
                        batch["text"].is_valid(), pa.array(fingerprints), None
                    ),
                }
            )

    return map_batches(
        texts,
        sketch_batches,
        "id BIGINT, size BIGINT, sketch BINARY, fingerprint BINARY",
    )


def _assign_lsh_buckets(unique_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``id``, ``size`` and the pivot (``host``) for members of buckets with at least two texts.

    A text's ``reach`` is the total size of its buckets. In a group of near duplicates it is highest for the text that
    the others were derived from.
    """
    width = config.band_width
    band_hashes = [
        xxhash64(lit(i), substring("sketch", i * width + 1, width))
        for i in range(config.bands)
    ]
    entries = unique_docs.select(
        "id", "size", explode(array(*band_hashes)).alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("texts"))
        .filter(col("texts") > 1)
    )
    total_bucket_size = F.sum("texts").over(Window.partitionBy("id"))
    members = checkpointed(
        entries.join(broadcast_if_small(shared_buckets), "bucket")
        .withColumn("reach", total_bucket_size)
        .drop("texts")
    )
    pivots = members.groupBy("bucket").agg(F.max(struct("reach", "id")).alias("host"))
    return members.drop("reach").join(broadcast_if_small(pivots), "bucket")


def _build_pivot_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build tiles that group each text with its best pivot and a subset of the other texts assigned to that pivot."""
    assignments = members.groupBy("id").agg(
        F.max("host")["id"].alias("group"), F.max("size").alias("size")
    )
    assignments = checkpointed(assignments.filter(col("id") != col("group")))
    block_counts = assignments.groupBy("group").agg(
        required_block_count(col("size"), config.block_bytes).alias("blocks")
    )
    block_counts = broadcast_if_small(block_counts)
    member_rows = assignments.join(block_counts, "group").select(
        "group", "id", pmod(xxhash64("id"), "blocks").alias("low_block")
    )
    pivot_rows = block_counts.select(
        "group", "group", explode(sequence(lit(0), col("blocks") - 1))
    )
    return member_rows.union(pivot_rows).withColumns(
        {"high_block": col("low_block"), "label": col("id")}
    )


def _build_unresolved_tiles(
    members: DataFrame,
    links: DataFrame,
    candidate_texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Build tiles that cover every pair of texts in a bucket, unless ``links`` gives them the same ``label``."""
    labels = broadcast_if_small(links.groupBy("id").agg(F.min("other").alias("label")))
    labelled = members.join(labels, "id", "left").withColumn(
        "label", coalesce("label", "id")
    )
    buckets = labelled.groupBy("bucket").agg(
        F.max(when(col("id") == col("host.id"), col("label"))).alias("group"),
        (F.min("label") != F.max("label")).alias("mixed"),
    )
    candidates = labelled.join(
        broadcast_if_small(buckets.filter("mixed")), "bucket"
    ).select(
        "group", "id", "size", "label", (col("label") == col("group")).alias("settled")
    )
    return into_tiles(
        _without_cleared(checkpointed(candidates.distinct()), candidate_texts, config),
        config.block_bytes,
    )


def _without_cleared(
    candidates: DataFrame, candidate_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune ``candidates`` in oversized groups that provably cannot match any other label in their group.

    The fraction of a text's weight that it shares with another text is an upper bound on their similarity. One
    aggregation finds the shingles shared by several labels in a group, so the cost is linear, whereas tiling is
    quadratic. Groups that fit in one block are skipped, since their task applies the same bound.
    """
    is_unresolved = ~col("settled")
    group_sizes = (
        candidates.filter(is_unresolved)
        .groupBy("group")
        .agg(total("size").alias("size"))
    )
    oversized_groups = broadcast_if_small(
        group_sizes.filter(col("size") > config.block_bytes).select("group")
    )
    if oversized_groups.isEmpty():
        return candidates

    def add_shingle_weights(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            shingle_sets = _build_shingle_sets(batch, config)
            offsets = lengths_to_offsets([len(s.hashes) for s in shingle_sets])
            hashes = np.concatenate([s.hashes for s in shingle_sets]).astype(np.int64)
            weight_fractions = np.concatenate(
                [s.weights / s.weights.sum() for s in shingle_sets]
            )
            with_hashes = batch.drop_columns("text").append_column(
                "hashes", pa.ListArray.from_arrays(offsets, hashes)
            )
            yield with_hashes.append_column(
                "shares", pa.ListArray.from_arrays(offsets, weight_fractions)
            )

    texts = candidate_texts.select("id", "text").join(
        broadcast_if_small(candidates.drop("size").join(oversized_groups, "group")),
        "id",
    )
    keys = texts.drop("text")
    shingles = (
        map_batches(
            texts,
            add_shingle_weights,
            f"{keys.schema.toDDL()}, hashes ARRAY<BIGINT>, shares ARRAY<DOUBLE>",
        )
        .select(*keys.columns, inline(arrays_zip("hashes", "shares")))
        .withColumn("shingle", xxhash64("group", "hashes"))
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("shared")
    )
    # Weights of texts with the same id are summed, which can only raise their upper bound.
    below_threshold = (
        shingles.filter(is_unresolved)
        .join(broadcast_if_small(shingle_flags.filter("shared")), "shingle", "left")
        .groupBy("group", "id")
        .agg(total(when(col("shared"), col("shares"))).alias("ceiling"))
        .filter(col("ceiling") < config.threshold - 2 * _ROUNDING_TOLERANCE)
    )
    return checkpointed(candidates.join(below_threshold, ["group", "id"], "left_anti"))


def _verify_links(
    tiles: DataFrame, candidate_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the label pairs (``id``, ``other``) connected by verified near duplicates within each tile."""

    def verify_tiles(batch: pa.RecordBatch, bounds: list[int]) -> Batches:
        shingle_sets = (
            s
            for chunk in slice_batches([batch], "text")
            for s in _build_shingle_sets(chunk, config)
        )
        labels = batch["label"].to_numpy()
        groups = batch["group"].to_numpy()
        sketches = np.frombuffer(
            b"".join(batch["sketch"].to_pylist()), np.uint8
        ).reshape(len(batch), -1)
        links = []
        for start, end in pairwise(bounds):
            tile = [next(shingle_sets) for _ in range(start, end)]
            links += _find_spanning_links(
                tile,
                sketches[start:end],
                labels[start:end],
                groups[start],
                config.threshold,
            )
        yield pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["id", "other"]
        )

    rows = candidate_texts.join(
        broadcast_if_small(tiles.select(*TILE_KEY, "id", "label")), "id"
    )
    return map_groups(rows, TILE_KEY, verify_tiles, "id BIGINT, other BIGINT")


def _find_spanning_links(
    shingle_sets: list[WeightedShingles],
    sketches: np.ndarray,
    labels: np.ndarray,
    host: int,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Traverse the similarity graph and yield a link from each label reached to the root of its traversal.

    Traversal starts at the pivot (``host``) and restarts from each unvisited text. Exact similarity is computed only
    for pairs that pass the sketch agreement and overlap bound checks.
    """
    min_similarity = threshold - _ROUNDING_TOLERANCE
    num_registers = sketches.shape[1]
    min_agreement = num_registers * threshold - _SKETCH_STD_ERRORS * np.sqrt(
        num_registers * threshold * (1 - threshold)
    )
    similarity_bounds = SimilarityBounds(shingle_sets)
    unvisited = np.lexsort((labels, labels != host))
    unvisited = unvisited[
        similarity_bounds.shared_with_any[unvisited] >= min_similarity
    ]
    while len(unvisited):
        root = labels[unvisited[0]]
        stack = list(unvisited[labels[unvisited] == root])
        unvisited = unvisited[labels[unvisited] != root]
        while stack and len(unvisited):
            current, matched_labels = stack.pop(), set()
            candidates = unvisited[
                similarity_bounds.rough_ceilings(current, unvisited) >= min_similarity
            ]
            candidates = candidates[
                np.count_nonzero(sketches[candidates] == sketches[current], axis=1)
                >= min_agreement
            ]
            for other in candidates[
                similarity_bounds.ceilings(current, candidates) >= min_similarity
            ]:
                if (
                    labels[other] not in matched_labels
                    and probability_jaccard(shingle_sets[current], shingle_sets[other])
                    >= min_similarity
                ):
                    matched_labels.add(labels[other])
                    yield labels[other], root
            if matched_labels:
                is_matched = np.isin(labels[unvisited], list(matched_labels))
                stack = stack + list(unvisited[is_matched])
                unvisited = unvisited[~is_matched]


def _build_shingle_sets(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> list[WeightedShingles]:
    row_indices, hashes, counts = shingle(
        split_words(pc.utf8_lower(batch["text"])), config.shingle_words
    )
    weights = 1 + np.log(counts)
    bounds = lengths_to_offsets(np.bincount(row_indices, minlength=len(batch))).tolist()
    return [
        WeightedShingles(hashes[start:end], weights[start:end])
        for start, end in pairwise(bounds)
    ]
