"""Synthetic text and vector data for tests."""

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id BIGINT, text STRING"
DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 3,
    [1.0, None, 2.0],
    [1.0, float("nan"), 2.0],
    [float("-inf"), 1.0, 2.0],
]

# Column names the operators use internally, plus two that Spark could resolve as a nested field or metadata column.
CONFLICTING_COLUMN_NAMES = "id row size slot kept keep lane host path paths length vector label content offset rule moment".split()
CONFLICTING_COLUMN_NAMES += "key count range code error spans lot page part place position meta.url _metadata".split()
_SYLLABLES = "ba ke li mo nu ra se ti vo zu an el".split()


def table(
    spark: SparkSession, ddl: str, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame with extra columns whose names collide with internal operator columns."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return (
        spark.createDataFrame(arrow_table, schema)
        .repartition(partitions)
        .withColumns(extra_columns)
    )


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    """Generate ``count`` random words, grouped into sentences of up to nine words."""
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def junk(seed: int, count: int) -> str:
    tokens = words(seed, count)
    variants = [
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(tokens),
        " ".join(tokens[:1] * count),
    ]
    return variants[seed % len(variants)]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for edit_index, position in enumerate(rng.sample(range(len(tokens)), num_edits)):
        tokens[position] = f"edit{seed}x{edit_index}"
    return " ".join(tokens)


def cosine_matrix(vectors: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarity matrix, with negative infinity on the diagonal."""
    rows = vectors.astype(np.float64)
    norms = np.sqrt((rows * rows).sum(axis=1))
    similarities = np.array([(rows * row).sum(axis=1) for row in rows]) / np.outer(
        norms, norms
    )
    np.fill_diagonal(similarities, -np.inf)
    return similarities


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
