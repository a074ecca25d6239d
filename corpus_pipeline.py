"""Turn raw documents into packed training sequences: filter by quality, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and processes the full
output of the previous stage. All but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from lootlens.llm.bpe import BytePairEncoder
from lootlens.llm.mixing import mixed_documents, plan_mix, cyclic_weights
from lootlens.llm.near_duplicates import drop_near_duplicates
from lootlens.llm.packing import with_storage_position, pack_documents
from lootlens.llm.quality import drop_low_quality
from lootlens.llm.queries import (
    DOCUMENT_PRIOR_LEVELS,
    SOURCE_WEIGHTS,
    piece_checksums,
    read_table,
)
from lootlens.runtime import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels table. Null and blank texts are dropped.

    Duplicate rows and rows with a duplicate or null id are classified independently.
    """
    return drop_low_quality(
        docs, read_table(spark, sf_dir, "labels"), DOCUMENT_PRIOR_LEVELS
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per cluster of exact or near duplicates, plus rows with a null text or id."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return whole documents in mixture order, each up to twice with its original id. Drop documents with no words.

    Rows with the same source and id, including a null id, are sampled together.
    """
    return mixed_documents(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, in storage order and return piece checksums. Null text counts as empty."""
    return piece_checksums(
        pack_documents(
            with_storage_position(docs), BytePairEncoder(), position="position"
        )
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_class),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each result as a table under a new ``output_dir`` (a scratch directory by default)."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
