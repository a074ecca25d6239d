"""Exact BPE token counts, computed with vectorized merges applied in rank order."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, zeroifnull

from lootlens.llm.batches import Batches, map_batches, slice_batches, sanitize_text
from lootlens.llm.bpe import BytePairEncoder


def count_tokens(
    docs: DataFrame,
    encoder: BytePairEncoder,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_bytes`` and ``n_tokens`` for each row's full text, in one pass without a shuffle.

    Null texts are treated as empty. Duplicate rows and null keys are preserved; other columns are ignored.
    """
    input_df = docs.select(
        key,
        zeroifnull(octet_length(text_col)).cast("long").alias("n_bytes"),
        sanitize_text(text_col).alias("text"),
    )

    def add_token_counts(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            counts = encoder.count(batch["text"].to_pylist())
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    return map_batches(
        input_df,
        add_token_counts,
        input_df.select(key, "n_bytes", col("n_bytes").alias("n_tokens")).schema,
    )
