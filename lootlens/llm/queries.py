"""Run each operator with production settings on a directory of documents, labels, pages, embeddings and URL lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    try_sum,
    unix_seconds,
    when,
    zeroifnull,
)

from lootlens.llm.bpe import BytePairEncoder
from lootlens.llm.collocations import find_collocations, top_collocations
from lootlens.llm.embedding_duplicates import embedding_components
from lootlens.llm.main_text import extract_main_text
from lootlens.llm.mixing import plan_mix, cyclic_weights, allocate_document_words
from lootlens.llm.near_duplicates import cluster_near_duplicates
from lootlens.llm.one_bit_search import build_index, nearest_neighbours
from lootlens.llm.packing import pack_documents
from lootlens.llm.product_codes import compress_vectors
from lootlens.llm.quality import score_quality
from lootlens.llm.secret_scan import (
    RULES,
    TAGGER_SECRET_TYPE,
    find_secrets,
    fit_tagger,
    listed,
)
from lootlens.llm.sharding import write_shards
from lootlens.llm.token_counts import count_tokens
from lootlens.llm.url_lists import apply_url_rules
from lootlens.operators.frames import broadcast_if_small
from lootlens.runtime import new_scratch_path

# Documents have no URL, so source and language are used as proxies for host and site section.
DOCUMENT_PRIOR_LEVELS = ("source", "lang")
SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = range(64)
TOKEN_LIMIT = 512
QUERY_SPACING = 50
PHRASES_PER_LANGUAGE = 2000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at a cosine similarity threshold of 0.9, its connected component and a keep flag."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def evaluate_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`apply_url_lists` on the ``captures`` and ``url_lists`` tables."""
    return apply_url_lists(
        read_table(spark, data_dir, "captures"),
        read_table(spark, data_dir, "url_lists"),
    )


def apply_url_lists(captures: DataFrame, url_lists: DataFrame) -> DataFrame:
    """Return each capture's time in Unix seconds, whether the lists as of that time allow it, and the deciding rule."""
    return apply_url_rules(captures, url_lists).select(
        "page_id",
        "url",
        unix_seconds("fetched_at").alias("fetch_time"),
        "kept",
        "action",
        "list_name",
        "rule",
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as 64 shards, by default to a scratch directory, and return each document's shard."""
    sharded_docs = write_shards(
        read_table(spark, data_dir, "documents"),
        output_dir or new_scratch_path(spark, "shards"),
        SHARDS,
    )
    return sharded_docs.select(
        "doc_id",
        "shard",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 and flag the one to keep per cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix 1.5 times the size of the corpus."""
    return allocate_document_words(
        plan_mix(
            read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return piece_checksums(
        pack_documents(read_table(spark, data_dir, "documents"), BytePairEncoder())
    ).drop("ids")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that a loader can verify their token ids."""
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_position",
        "ids",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 512 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), BytePairEncoder())
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % QUERY_SPACING == 0)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, with a keep flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, DOCUMENT_PRIOR_LEVELS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by type, a digest of full rule matches, and all rule and tagger spans."""

    def count_spans(secret_type: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == secret_type))
            .cast("long")
            .alias(f"n_{secret_type}")
        )

    docs = read_table(spark, data_dir, "documents")
    rule_spans = F.filter("spans", lambda span: span.kind != TAGGER_SECRET_TYPE)
    return find_secrets(docs, fit_tagger(docs), whole_matches=True).select(
        "doc_id",
        *map(count_spans, RULES),
        sha2(listed(rule_spans), 256).alias("base_sha256"),
        listed(col("spans")).alias("spans"),
        count_spans(TAGGER_SECRET_TYPE),
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language, ranked by association score."""
    return top_collocations(
        find_collocations(read_table(spark, data_dir, "documents")),
        PHRASES_PER_LANGUAGE,
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 8-byte code and quantisation error, its label's total error, and the codebook digest."""
    compressed = compress_vectors(read_table(spark, data_dir, "embeddings"), "label")
    total_error = when(count("error") == count("*"), try_sum("error"))
    label_errors = compressed.codes.groupBy(col("label").alias("group")).agg(
        total_error.alias("label_error")
    )
    return compressed.codes.join(
        broadcast_if_small(label_errors), col("label").eqNullSafe(col("group"))
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(compressed.digest()).alias("codebooks_sha256"),
    )
