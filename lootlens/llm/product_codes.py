"""Product quantisation: compress vectors to one codebook index per subvector, using Lloyd's algorithm on integers.

Each subvector caches its nearest centroid and the exact distance to it. As long as that centroid is unchanged, only
centroids that have moved can be closer, so the rest are skipped (Kaukoranta, Fränti and Nevalainen, 2000).
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    conv,
    flatten,
    forall,
    from_json,
    get,
    lit,
    size,
    struct,
    substring,
    transform,
)

from lootlens.llm.batches import Batches, unpack_rows, map_batches, pack_rows
from lootlens.operators.frames import union_by_name
from lootlens.runtime import checkpointed
from lootlens.sources.location import Location

# Sentinel for a distance that has not been computed yet or does not fit in 63 bits.
UNKNOWN = -1

_CODEBOOKS_FILE = "codebooks.json"
_MAX_QUANTISED_VALUE = 2.0**62
_VALUES_PER_BATCH = 2**22


@dataclass(frozen=True)
class QuantiserConfig:
    """Product quantiser settings.

    Components are scaled by ``steps`` and floored to integers. Vectors are split into ``parts`` subvectors, each with
    a codebook of ``entries`` centroids (at most 256).
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    steps: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.entries <= 256:
            raise ValueError(
                f"A code has one byte per part, so there cannot be {self.entries} entries"
            )

    def cut(self, vectors: pa.Array, subvector_dim: int) -> np.ndarray:
        """Quantise vectors to integers indexed by (vector, subspace, dimension). Short vectors are zero-padded."""
        sizes = pc.list_value_length(vectors).to_numpy()
        clip_limit = _MAX_QUANTISED_VALUE / self.steps
        components = vectors.flatten().to_numpy().astype(np.float64)
        quantised = np.zeros((len(vectors), self.parts * subvector_dim), np.int64)
        quantised[np.arange(quantised.shape[1]) < sizes[:, None]] = np.floor(
            components.clip(-clip_limit, clip_limit) * self.steps
        )
        return quantised.reshape(len(vectors), self.parts, subvector_dim)


@dataclass(frozen=True)
class CompressedVectors:
    """Product-quantised vectors and their codebooks.

    ``codes`` holds each vector's ``code`` (one byte per subvector) and its squared ``error`` in quantised units.
    ``codebooks`` holds integer centroids in quantised units, indexed by (subspace, centroid, dimension).
    """

    codes: DataFrame
    codebooks: np.ndarray
    quantiser: QuantiserConfig

    def digest(self) -> str:
        """Return the SHA-256 of all centroid components, so readers can verify they have the right codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel())).encode()
        ).hexdigest()

    def decoded(self) -> Column:
        """Reconstruct each row's vector from its ``code``."""
        components = (self.codebooks / self.quantiser.steps).tolist()
        codebooks = from_json(
            lit(json.dumps(components)), "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
        )

        def lookup_centroid(codebook: Column, subspace: Column) -> Column:
            return get(
                codebook,
                conv(F.hex(substring("code", subspace + 1, lit(1))), 16, 10).cast(
                    "int"
                ),
            )

        return flatten(transform(codebooks, lookup_centroid))


def compress_vectors(
    embeddings: DataFrame,
    *passthrough_cols: str,
    quantiser: QuantiserConfig = QuantiserConfig(),
) -> CompressedVectors:
    """Fit codebooks on all of ``embeddings(vec_id, embedding)`` and encode each row, keeping ``passthrough_cols``.

    Codebooks are initialised from the vectors with the smallest ids (nulls last, ties broken by components), so there
    are never more centroids than vectors. Each subvector is assigned to its nearest centroid, with ties going to the
    lower index. Each centroid is updated to the floor of its cluster's mean, or left unchanged if the cluster is
    empty. The result depends only on the input rows.

    Vectors that are null or contain a null or non-finite component are dropped. The rest are zero-padded to the
    shortest common length divisible by the number of subvectors, and quantised components are clipped to a magnitude
    of 2**62. Errors that overflow BIGINT are null. Duplicate rows are preserved and each contributes to the fit; other
    columns are ignored.
    """
    vectors = _filter_finite_vectors(embeddings, passthrough_cols)
    (max_dim,) = vectors.agg(F.max(size("embedding"))).first()
    seeds = (
        vectors.orderBy(asc_nulls_last("row.vec_id"), "embedding")
        .limit(quantiser.entries)
        .toArrow()
    )
    subvector_dim = -(-(max_dim or 0) // quantiser.parts)
    codebooks = quantiser.cut(
        seeds["embedding"].combine_chunks(), subvector_dim
    ).swapaxes(0, 1)
    moved = np.ones(codebooks.shape[:2], bool)

    # Each iteration's state is cached with its short lineage intact, so partitions lost with an executor are recomputed.
    state = _init_assignments(vectors)
    for _ in range(quantiser.rounds):
        previous_state = state
        state = _assign_codes(state, codebooks, moved, quantiser).persist()
        new_codebooks = _update_codebooks(state, codebooks, quantiser)
        previous_state.unpersist()
        codebooks, moved = new_codebooks, (new_codebooks != codebooks).any(axis=2)
        if not moved.any():
            break
    codes = checkpointed(
        _assign_codes(state, codebooks, moved, quantiser).select(
            "row.*", "code", "error"
        )
    )
    state.unpersist()
    return CompressedVectors(codes, codebooks, quantiser)


def encode_vectors(
    embeddings: DataFrame, fitted: CompressedVectors, *passthrough_cols: str
) -> CompressedVectors:
    """Encode new ``embeddings`` with previously ``fitted`` codebooks, without a shuffle.

    Rows are handled as in :func:`compress_vectors`. The code and error are null if the vector exceeds the codebooks'
    total dimension or the codebooks are empty.
    """
    vectors, (num_subspaces, num_centroids, subvector_dim) = (
        _filter_finite_vectors(embeddings, passthrough_cols),
        fitted.codebooks.shape,
    )
    is_encodable = (size("embedding") <= num_subspaces * subvector_dim) & lit(
        num_centroids > 0
    )
    all_moved = np.ones((num_subspaces, num_centroids), bool)
    encoded = _assign_codes(
        _init_assignments(vectors.filter(is_encodable)),
        fitted.codebooks,
        all_moved,
        fitted.quantiser,
    )
    codes = union_by_name(encoded, vectors.filter(~is_encodable)).select(
        "row.*", "code", "error"
    )
    return CompressedVectors(codes, fitted.codebooks, fitted.quantiser)


def save_compressed(compressed: CompressedVectors, output_dir: str) -> None:
    """Write the codes first and the codebooks last. ``output_dir`` must not already contain codes."""
    compressed.codes.write.parquet(f"{output_dir}/codes")
    codebooks = {
        "shape": compressed.codebooks.shape,
        "components": compressed.codebooks.ravel().tolist(),
    }
    metadata_file = (
        Location(compressed.codes.sparkSession, output_dir) / _CODEBOOKS_FILE
    )
    metadata_file.write_json({"quantiser": asdict(compressed.quantiser), **codebooks})


def load_compressed(spark: SparkSession, input_dir: str) -> CompressedVectors:
    """Load the codes and codebooks written by :func:`save_compressed`."""
    metadata = (Location(spark, input_dir) / _CODEBOOKS_FILE).read_json()
    codebooks = np.array(metadata["components"], np.int64).reshape(metadata["shape"])
    return CompressedVectors(
        spark.read.parquet(f"{input_dir}/codes"),
        codebooks,
        QuantiserConfig(**metadata["quantiser"]),
    )


def reassign(
    subvectors: np.ndarray,
    codebook: np.ndarray,
    moved: np.ndarray,
    codes: np.ndarray,
    distances: np.ndarray,
) -> int:
    """Update the subvectors' ``codes`` and ``distances`` in place, and return the number of distances computed."""
    is_stale = moved[codes] | (distances == UNKNOWN)
    num_computed = 0
    for rows, candidates in ((is_stale, np.ones_like(moved)), (~is_stale, moved)):
        rows = np.flatnonzero(rows)
        candidates = np.flatnonzero(candidates)
        if len(candidates):
            diffs = subvectors[rows, None] - codebook[candidates]
            squared_distances = (diffs * diffs).sum(axis=2)
            nearest = candidates[squared_distances.argmin(axis=1)]
            min_distances = squared_distances.min(axis=1)
            update_mask = (
                is_stale[rows]
                | (min_distances < distances[rows])
                | (min_distances == distances[rows]) & (nearest < codes[rows])
            )
            codes[rows[update_mask]], distances[rows[update_mask]] = (
                nearest[update_mask],
                min_distances[update_mask],
            )
            num_computed += squared_distances.size
    return num_computed


def _filter_finite_vectors(
    embeddings: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return embeddings.filter(is_finite).select(
        struct("vec_id", *passthrough_cols).alias("row"), "embedding"
    )


def _init_assignments(vectors: DataFrame) -> DataFrame:
    return vectors.withColumns(
        {"code": lit(b""), "distances": lit(b""), "error": lit(None).cast("long")}
    )


def _assign_codes(
    state: DataFrame,
    codebooks: np.ndarray,
    moved: np.ndarray,
    quantiser: QuantiserConfig,
) -> DataFrame:
    def assign(batches: Batches) -> Batches:
        for batch, subvectors in _iter_subvector_batches(batches, codebooks, quantiser):
            codes = unpack_rows(batch["code"], np.uint8).copy()
            distances = unpack_rows(batch["distances"], np.int64)
            if not codes.size:
                codes = np.zeros(subvectors.shape[:2], np.uint8)
                distances = np.full(subvectors.shape[:2], UNKNOWN)
            distances = distances.astype(subvectors.dtype)
            for subspace, codebook in enumerate(codebooks):
                reassign(
                    subvectors[:, subspace],
                    codebook,
                    moved[subspace],
                    codes[:, subspace],
                    distances[:, subspace],
                )
            errors = _to_int64_distances(distances.sum(axis=1))
            assignment_cols = (
                pack_rows(codes),
                pack_rows(_to_int64_distances(distances)),
                pa.array(errors, mask=errors == UNKNOWN),
            )
            yield pa.record_batch(
                [batch["row"], batch["embedding"], *assignment_cols], batch.column_names
            )

    return map_batches(state, assign, state.schema)


def _update_codebooks(
    state: DataFrame, codebooks: np.ndarray, quantiser: QuantiserConfig
) -> np.ndarray:
    """Recompute the centroids. Each task emits one partial sum per centroid component, regardless of cluster size."""

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros(codebooks.shape, object)
        counts = np.zeros(codebooks.shape, np.int64)
        for batch, subvectors in _iter_subvector_batches(batches, codebooks, quantiser):
            membership = (
                unpack_rows(batch["code"], np.uint8).T[:, None]
                == np.arange(codebooks.shape[1])[:, None]
            )
            sums += membership.astype(np.int64) @ subvectors.swapaxes(0, 1)
            counts += membership.sum(axis=2, keepdims=True)
        used_indices = np.flatnonzero(counts)
        totals = pa.array(map(Decimal, sums.flat[used_indices]), pa.decimal128(38))
        yield pa.record_batch(
            {
                "component": used_indices,
                "total": totals,
                "parts": counts.flat[used_indices],
            }
        )

    assignments = state.select("embedding", "code")
    new_codebooks = codebooks.copy()
    partial_sums = map_batches(
        assignments,
        compute_partial_sums,
        "component BIGINT, total DECIMAL(38), parts BIGINT",
    )
    for component, total, count in (
        partial_sums.groupBy("component").sum("total", "parts").collect()
    ):
        new_codebooks.flat[component] = int(total) // count
    return new_codebooks


def _iter_subvector_batches(
    batches: Batches, codebooks: np.ndarray, quantiser: QuantiserConfig
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices with their subvectors, falling back to Python integers if int64 could overflow."""
    rows_per_slice = _VALUES_PER_BATCH // (codebooks.size + 1) + 1
    for batch in batches:
        for start in range(0, len(batch), rows_per_slice):
            rows = batch[start : start + rows_per_slice]
            subvectors = quantiser.cut(rows["embedding"], codebooks.shape[2])
            max_diff = sum(
                int(np.abs(values).max(initial=0)) for values in (subvectors, codebooks)
            )
            yield rows, (
                subvectors
                if max_diff**2 * subvectors[0].size < 2**63
                else subvectors.astype(object)
            )


def _to_int64_distances(distances: np.ndarray) -> np.ndarray:
    return np.where(distances < 2**63, distances, UNKNOWN).astype(np.int64)
