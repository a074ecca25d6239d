"""Cosine nearest-neighbour search using randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector is normalized, centred, randomly rotated and quantized to its sign bits. Together with three stored
factors, the bits give an unbiased estimate of any inner product and an error bound. Searches scan only the codes.
A vector is fetched and scored exactly only if its upper bound reaches the query's best exact scores.
"""

import json
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)

from lootlens.functions.numbers import zero_if_null, total
from lootlens.llm.batches import (
    Batches,
    unpack_rows,
    map_batches,
    map_groups,
    lengths_to_offsets,
    run_bounds,
)
from lootlens.llm.vectors import (
    split_by_dimension,
    normalize_vectors,
    to_scaled_matrix,
    l2_norms,
    filter_valid_vectors,
)
from lootlens.operators.frames import union_by_name
from lootlens.runtime import checkpointed

# Query indices and code indices of the selected pairs, ordered by query, plus the estimates for all pairs.
CandidateSelection = tuple[np.ndarray, np.ndarray, np.ndarray]

_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_BLOCK_KEYS = ("length", "index_block")
_TILE_KEYS = (*_BLOCK_KEYS, "query_block")
_VALUES_PER_BLOCK = 2**22
# Batches are sized so that the query lookup tables and their per-code sums fit in the CPU cache.
_QUERY_BATCH_SIZE = 128
_CODE_BATCH_SIZE = 1024
_SIGNS_OF_BYTES = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * np.float32(2) - 1
)
_FLOAT_TOLERANCE = 1e-5
_DOUBLE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class OneBitConfig:
    """Settings for one-bit quantization and search.

    A code has one bit per dimension, and at least ``least_bits``. Bounds are ``error_width`` standard errors wide.
    Each task searches up to ``block_rows`` queries against as many vectors, or fewer for high-dimensional vectors.
    """

    least_bits: int = 256
    error_width: float = 2.5
    block_rows: int = 16_384
    seed: int = 42

    def rotation(self, dim: int) -> np.ndarray:
        """Return the rows of a random rotation matrix that apply to a zero-padded vector of dimension ``dim``."""
        num_bits = max(self.least_bits, -(-dim // 64) * 64)
        q, r = np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal((num_bits, dim))
        )
        return (q * np.sign(np.diag(r))).T

    def blocks(self, counts: Mapping[int, int]) -> Column:
        """Return the number of blocks needed for a row's ``length``, given the vector ``counts`` per dimension."""
        num_blocks = {
            dim: math.ceil(n / min(self.block_rows, _VALUES_PER_BLOCK / dim))
            for dim, n in counts.items()
        }
        return create_map(*map(lit, chain([0, 0], *num_blocks.items())))[col("length")]


@dataclass(frozen=True)
class OneBitIndex:
    """A vector index of one-bit codes.

    ``rows`` has ``id``, ``length``, ``vector``, and the packed ``code`` with its ``scale``, ``shift`` and ``error``.
    """

    rows: DataFrame
    counts: Mapping[int, int]
    centres: Mapping[int, np.ndarray]
    coding: OneBitConfig


def build_index(
    embeddings: DataFrame, coding: OneBitConfig = OneBitConfig()
) -> OneBitIndex:
    """Encode every vector that passes :func:`filter_valid_vectors`. Centroids are computed without sampling."""

    def sum_unit_vectors(batches: Batches) -> Batches:
        for _, unit_vectors in split_by_dimension(batches):
            yield pa.record_batch(
                {"vectors": [len(unit_vectors)], "sums": [unit_vectors.sum(axis=0)]}
            )

    vectors = checkpointed(filter_valid_vectors(embeddings))
    means = (
        vectors.mapInArrow(sum_unit_vectors, "vectors BIGINT, sums ARRAY<DOUBLE>")
        .select(
            size("sums").alias("length"),
            posexplode("sums").alias("axis", "sum"),
            "vectors",
        )
        .groupBy("length", "axis")
        # Rounding makes the codes independent of the order of summation.
        .agg(F.sum("vectors"), F.round(F.sum("sum") / F.sum("vectors"), 4))
    )
    counts, centroids = {}, {}
    for dim, axis, count, mean in means.collect():
        counts[dim] = count
        centroids.setdefault(dim, np.zeros(dim))[axis] = mean

    def encode(batches: Batches) -> Batches:
        rotations = {dim: coding.rotation(dim) for dim in centroids}
        for batch, unit_vectors in split_by_dimension(batches):
            codes = _encode(
                unit_vectors,
                centroids[unit_vectors.shape[1]],
                rotations[unit_vectors.shape[1]],
            )
            yield pa.record_batch(dict(zip(batch.column_names, batch.columns)) | codes)

    schema = (
        f"{vectors.schema.toDDL()}, code BINARY, scale FLOAT, shift FLOAT, error FLOAT"
    )
    return OneBitIndex(
        checkpointed(vectors.mapInArrow(encode, schema)), counts, centroids, coding
    )


def save_index(index: OneBitIndex, path: str) -> None:
    """Write an index to a new directory. Settings are written last, so a partial write cannot be loaded."""
    dim_stats = [
        (dim, count, index.centres[dim].tolist()) for dim, count in index.counts.items()
    ]
    settings = json.dumps({"coding": asdict(index.coding), "lengths": dim_stats})
    index.rows.write.parquet(f"{path}/rows")
    index.rows.sparkSession.range(0, 1, numPartitions=1).select(
        lit(settings)
    ).write.text(f"{path}/settings")


def load_index(spark: SparkSession, path: str) -> OneBitIndex:
    """Load an index written by :func:`save_index`."""
    settings = json.loads(spark.read.text(f"{path}/settings").first().value)
    counts = {dim: count for dim, count, _ in settings["lengths"]}
    centroids = {dim: np.array(centroid) for dim, _, centroid in settings["lengths"]}
    return OneBitIndex(
        spark.read.parquet(f"{path}/rows"),
        counts,
        centroids,
        OneBitConfig(**settings["coding"]),
    )


def nearest_neighbours(index: OneBitIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` for the top ``k`` matches found per query.

    ``queries`` has ``vec_id`` and ``embedding``, and may be of any size. Self-matches are excluded, and ties go to the
    smaller id. Only valid vectors of the query's dimension are compared, so a query may get fewer rows, or none.
    Other columns are ignored.

    The first scan shortlists each query's highest estimates across the index, and their exact scores set one
    threshold for all blocks. The second scan finds the codes whose upper bounds reach that threshold.
    """
    valid_queries = checkpointed(filter_valid_vectors(queries))
    shortlist_size = 3 * k + 1

    def select_top_k(matches: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    estimate_rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("estimate"), "candidate")
    )
    shortlist = (
        scan_codes(
            index,
            valid_queries,
            lambda block, batch: block.leading(batch, shortlist_size),
        )
        .select(
            *_BLOCK_KEYS,
            "id",
            inline(arrays_zip("candidates", "estimates")).alias(
                "candidate", "estimate"
            ),
        )
        .withColumn("place", estimate_rank)
        .filter(col("place") <= shortlist_size)
        .groupBy(*_BLOCK_KEYS, "id")
        .agg(collect_list("candidate").alias("candidates"))
    )
    first_pass = checkpointed(
        select_top_k(
            _rerank(index, shortlist.join(valid_queries.drop("length"), "id"), k)
        )
    )
    thresholds = first_pass.filter(col("rank") == k).select(
        col("query_id").alias("id"), col("score").alias("bar")
    )
    candidates = scan_codes(
        index, checkpointed(valid_queries.join(thresholds, "id")), CodeBlock.reaching
    ).drop("estimates")
    return select_top_k(
        union_by_name(first_pass.drop("rank"), _rerank(index, candidates, k)).distinct()
    )


def scan_codes(
    index: OneBitIndex,
    queries: DataFrame,
    selector: Callable[["CodeBlock", pa.RecordBatch], CandidateSelection],
) -> DataFrame:
    """Return the ``candidates`` chosen by ``selector``, with their ``estimates``, per query and index block.

    Each pair of query block and code block is processed in one task. The indexed vectors are not read.
    """
    coding, centroids = index.coding, index.centres
    num_index_blocks = coding.blocks(index.counts)
    num_query_blocks = coding.blocks(dict(queries.groupBy("length").count().collect()))

    def assign_tiles(
        rows: DataFrame,
        block_col: str,
        num_blocks: Column,
        other_col: str,
        num_other_blocks: Column,
    ) -> DataFrame:
        rows = rows.withColumn(block_col, _hash_block_id(num_blocks))
        return rows.withColumn(
            other_col, explode(sequence(lit(0), num_other_blocks - 1))
        )

    def scan_tiles(batch: pa.RecordBatch, bounds: list[int]) -> Batches:
        for start, end in pairwise(bounds):
            tile = batch[start:end]
            code_rows = tile.filter(tile["code"].is_valid()).sort_by("id")
            query_rows = tile.filter(tile["code"].is_null())
            if len(code_rows):
                yield from CodeBlock(
                    code_rows, centroids[tile["length"][0].as_py()], coding
                ).requests(query_rows, selector)

    tiles = union_by_name(
        assign_tiles(
            index.rows.drop("vector"),
            "index_block",
            num_index_blocks,
            "query_block",
            num_query_blocks,
        ),
        assign_tiles(
            queries, "query_block", num_query_blocks, "index_block", num_index_blocks
        ),
    )
    base_schema = tiles.select(*_BLOCK_KEYS, "id", "vector").schema.toDDL()
    return map_groups(
        tiles,
        _TILE_KEYS,
        scan_tiles,
        f"{base_schema}, candidates ARRAY<BIGINT>, estimates ARRAY<FLOAT>",
    )


def measure_recall(
    index: OneBitIndex, queries: DataFrame, k: int = 5, audit_size: int = 1024
) -> float:
    """Return recall@k for a hash-based sample of at most ``audit_size`` queries.

    Ground truth comes from a brute-force search of the original vectors. A vector that ties with a true neighbour
    counts as a hit. Recall is 1 if there are no true neighbours.
    """
    sample_hash = xxhash64("id", lit(index.coding.seed))
    sample = checkpointed(
        filter_valid_vectors(queries).orderBy(sample_hash).limit(audit_size)
    )
    query_batches = [
        (batch["id"].to_numpy(), vectors)
        for batch, vectors in split_by_dimension(sample.toArrow().to_batches())
    ]

    def compute_exact_top_k(batches: Batches) -> Batches:
        for batch, unit_vectors in split_by_dimension(batches):
            for ids, unit_queries in query_batches:
                if unit_queries.shape[1] == unit_vectors.shape[1]:
                    scores = np.where(
                        ids[:, None] != batch["id"].to_numpy(),
                        unit_queries @ unit_vectors.T,
                        -np.inf,
                    )
                    top_scores = np.sort(scores)[:, -k:]
                    rows, columns = np.isfinite(top_scores).nonzero()
                    yield pa.record_batch(
                        {"query_id": ids[rows], "score": top_scores[rows, columns]}
                    )

    ground_truth = (
        index.rows.select("id", "vector", "length")
        .mapInArrow(compute_exact_top_k, "query_id BIGINT, score DOUBLE")
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("query_id").orderBy(desc("score"))),
        )
        .filter(col("rank") <= k)
        .groupBy("query_id")
        .agg(
            F.count("*").alias("due"), (F.min("score") - _DOUBLE_TOLERANCE).alias("bar")
        )
    )
    matches = nearest_neighbours(
        index, sample.select("id", "vector").toDF("vec_id", "embedding"), k
    )
    scores = matches.groupBy("query_id").agg(collect_list("score").alias("scores"))
    hits = zero_if_null(
        array_size(F.filter("scores", lambda score: score >= col("bar")))
    )
    hit_count, expected_count = (
        ground_truth.join(scores, "query_id", "left")
        .agg(total(hits), total("due"))
        .first()
    )
    return hit_count / expected_count if expected_count else 1.0


class CodeBlock:
    """A block of index rows that estimates cosine similarity to normalized queries from the packed codes alone.

    Each query is quantized to integers and turned into a lookup table of its products with the 256 values of each
    byte. The inner product with a code then takes one 16-bit lookup per byte, so the codes are never unpacked.
    """

    def __init__(
        self, rows: pa.RecordBatch, centroid: np.ndarray, coding: OneBitConfig
    ):
        self._centre = centroid
        self._rotation = coding.rotation(len(centroid))
        self._ids, self._scales, self._shifts = (
            rows[name].to_numpy() for name in ("id", "scale", "shift")
        )
        self._codes = unpack_rows(rows["code"], np.uint8)
        self._errors = coding.error_width * rows["error"].to_numpy()

    def estimate(self, unit_queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimates and their error bounds, with one row per query and one column per code."""
        return self._estimates(unit_queries), self._bounds(unit_queries)

    def leading(self, queries: pa.RecordBatch, count: int) -> CandidateSelection:
        """Select the ``count`` codes with the highest estimates for each query."""
        estimates = self._estimates(normalize_vectors(queries["vector"]))
        count = min(count, len(self._ids))
        columns = np.argpartition(estimates, -count)[:, -count:]
        return np.repeat(np.arange(len(queries)), count), columns.ravel(), estimates

    def reaching(self, queries: pa.RecordBatch) -> CandidateSelection:
        """Select all codes whose upper bound is at least the query's threshold (the ``bar`` column)."""
        estimates, upper_bounds = self.estimate(normalize_vectors(queries["vector"]))
        upper_bounds += estimates
        return (
            *(
                upper_bounds >= queries["bar"].to_numpy().astype(np.float32)[:, None]
            ).nonzero(),
            estimates,
        )

    def requests(
        self,
        queries: pa.RecordBatch,
        selector: Callable[["CodeBlock", pa.RecordBatch], CandidateSelection],
    ) -> Batches:
        """Yield rerank requests: queries with the ids and estimates of the candidates chosen by ``selector``.

        Self-matches are excluded, and queries left without candidates are dropped.
        """
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            rows, columns, estimates = selector(self, batch)
            non_self_mask = batch["id"].to_numpy()[rows] != self._ids[columns]
            rows = rows[non_self_mask]
            columns = columns[non_self_mask]
            counts = np.bincount(rows, minlength=len(batch))
            requests = batch.select([*_BLOCK_KEYS, "id", "vector"])
            for name, values in (
                ("candidates", self._ids[columns]),
                ("estimates", estimates[rows, columns]),
            ):
                requests = requests.append_column(
                    name, pa.ListArray.from_arrays(lengths_to_offsets(counts), values)
                )
            yield requests.filter(counts > 0)

    def _estimates(self, unit_queries: np.ndarray) -> np.ndarray:
        rotated = (unit_queries - self._centre) @ self._rotation
        rotated = np.pad(rotated, [(0, 0), (0, -rotated.shape[1] % 8)])
        step_sizes = (
            np.abs(rotated).sum(axis=1, keepdims=True) / (2**15 - rotated.shape[1])
            + np.finfo(float).tiny
        )
        quantized = (
            np.rint(rotated / step_sizes)
            .astype(np.float32)
            .T.reshape(-1, 8, len(unit_queries))
        )
        tables = (_SIGNS_OF_BYTES @ quantized).astype(np.int16)
        estimates = np.empty((len(unit_queries), len(self._ids)), "f4")
        for start in range(0, len(self._ids), _CODE_BATCH_SIZE):
            codes = self._codes[start : start + _CODE_BATCH_SIZE]
            sums, lookup_buffer = np.zeros((2, len(codes), len(unit_queries)), np.int16)
            for table, byte_values in zip(tables, codes.T):
                sums += table.take(byte_values, axis=0, out=lookup_buffer, mode="clip")
            estimates[:, start : start + _CODE_BATCH_SIZE] = sums.T
        estimates *= self._scales
        estimates *= step_sizes.astype(np.float32)
        estimates += self._shifts
        estimates += (unit_queries @ self._centre).astype(np.float32)[:, None]
        return estimates

    def _bounds(self, unit_queries: np.ndarray) -> np.ndarray:
        """Return bounds covering each code's error plus about ten standard deviations of query rounding error."""
        rounding_error = self._scales * np.float32(3 * self._rotation.shape[1] / 2**15)
        bounds = np.outer(
            l2_norms(unit_queries - self._centre).astype(np.float32),
            self._errors + rounding_error,
        )
        bounds += _FLOAT_TOLERANCE
        return bounds


class VectorBlock:
    """The original vectors of a block of index rows, sorted by id."""

    def __init__(self, rows: pa.RecordBatch):
        self._ids = rows["id"].to_numpy()
        self._vectors = to_scaled_matrix(rows["vector"])
        self._norms = l2_norms(self._vectors)
        self._units = (self._vectors / self._norms[:, None]).astype(np.float32)

    def rerank(self, requests: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return exact cosine scores for each query's top ``k`` candidates, after pruning in single precision."""
        queries = to_scaled_matrix(requests["vector"])
        candidates = requests["candidates"]
        results = []
        indices = np.searchsorted(self._ids, candidates.flatten().to_numpy())
        rows_per_query = np.split(indices, np.cumsum(candidates.value_lengths())[:-1])
        for query_id, query, norm, rows in zip(
            requests["id"].to_numpy(), queries, l2_norms(queries), rows_per_query
        ):
            approx_scores = self._units.take(rows, axis=0) @ (query / norm).astype(
                np.float32
            )
            rows = rows[
                approx_scores
                >= np.sort(approx_scores)[-k:][0]
                - (len(query) + 2) * np.finfo(np.float32).eps
            ]
            scores = (self._vectors[rows] * query).sum(axis=1) / (
                norm * self._norms[rows]
            )
            top_k = np.lexsort((rows, -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), self._ids[rows[top_k]], scores[top_k])
            )
        return pa.record_batch(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )


def _encode(
    unit_vectors: np.ndarray, centroid: np.ndarray, rotation: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    rotated = (unit_vectors - centroid) @ rotation
    num_bits = rotation.shape[1]
    squared_norms = l2_norms(rotated) ** 2
    scale = squared_norms / np.maximum(
        np.abs(rotated).sum(axis=1), np.finfo(float).tiny
    )
    return {
        "code": pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary()),
        "scale": scale.astype(np.float32),
        "shift": ((unit_vectors - centroid) @ centroid).astype(np.float32),
        "error": np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        ).astype(np.float32),
    }


def _hash_block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("id"), num_blocks)


def _rerank(index: OneBitIndex, requests: DataFrame, k: int) -> DataFrame:
    """Compute exact scores for ``requests``. Each task holds one vector block in memory and streams the requests."""

    def split_by_block(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in (*_BLOCK_KEYS, "is_request")
            ]
            for start, end in pairwise(run_bounds(*keys)):
                yield tuple(key[start] for key in keys), batch[start:end]

    def rerank_partition(batches: Batches) -> Batches:
        for (*_, is_request), group in groupby(
            split_by_block(batches), lambda item: item[0]
        ):
            if not is_request:
                block = VectorBlock(pa.concat_batches([batch for _, batch in group]))
            else:
                yield from (block.rerank(batch, k) for _, batch in group)

    block_id = _hash_block_id(index.coding.blocks(index.counts))
    rows = union_by_name(
        index.rows.select("length", "id", "vector", block_id.alias("index_block")),
        requests,
    )
    rows = rows.withColumn("is_request", isnotnull("candidates")).repartition(
        *_BLOCK_KEYS
    )
    return map_batches(
        rows.sortWithinPartitions(*_BLOCK_KEYS, "is_request", "id"),
        rerank_partition,
        _MATCH_SCHEMA,
    )
