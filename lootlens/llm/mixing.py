"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark functions.

Each source's documents are shuffled once per epoch, concatenated and split into fixed-size blocks of words. The mix
is a sequence of slots. The van der Corput sequence maps each slot to a point in the sources' cumulative targets, and
a source's n-th slot holds its n-th block. Any contiguous range of slots therefore approximates the target proportions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lootlens.functions.numbers import zero_if_null, total, integer_divide
from lootlens.operators.frames import broadcast_if_small
from lootlens.operators.ordered import (
    RunningSum,
    block_count,
    rows_before,
    with_running_sums,
)
from lootlens.runtime import checkpointed

WORD = r"[^\x20\x09-\x0D]+"

_POINTS_PER_ROW = 4096
_MIN_SLOTS_PER_TASK = 256


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a mix of ``budget`` times the corpus word count, with at most ``max_epochs`` per source."""

    budget: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 2048
    seed: int = 42


@dataclass(frozen=True)
class MixPlan:
    """The schedule and metadata for a mix, without the document text.

    ``sources`` has ``source``, ``source_size``, ``weight`` and ``target``. ``documents`` has ``doc_id``, ``source``
    and ``size``. Each row of ``pieces`` maps ``length`` words of a document, beginning at word ``start``, to an
    ``offset`` in a ``slot`` for one ``epoch``; ``epoch_words`` is the total number of words used from the document in
    that epoch. ``slots`` is the number of slots, which are indexed from 0.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame
    slots: int


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Column:
    """Build a weight expression for :func:`plan_mix` that looks up each source by name."""
    cases = [
        when(col("source").eqNullSafe(source), weight)
        for source, weight in weights.items()
    ]
    return coalesce(*cases, lit(default_weight))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last, for :func:`plan_mix`."""
    return get(lit(list(weights)), col("number") % len(weights))


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> MixPlan:
    """Schedule ``docs(doc_id, text, source)`` so that each source contributes its target, rounded to whole words.

    The budget is allocated by ``weight``, an expression over ``source`` and ``source_size``. Targets are capped at
    ``max_epochs``, and the excess is redistributed among the remaining sources. A null source is treated as its own
    source, and a null text has no words. Rows with the same source and id, even a null id, count as one document with
    their combined size. Other columns are ignored. The plan is deterministic for the same rows and seed.
    """
    doc_sizes = checkpointed(
        docs.groupBy("doc_id", "source").agg(
            total(regexp_count("text", lit(WORD))).alias("size")
        )
    )
    sources = broadcast_if_small(_compute_source_targets(doc_sizes, weight, config))
    documents = _join_null_safe(
        doc_sizes,
        sources.select("source", "number", "source_size", "target", "quota"),
        ["source"],
    )
    (num_slots,) = sources.agg(total("blocks")).first()
    pieces = _blocks(documents, config).join(
        source_schedule(sources, num_slots), ["number", "block"]
    )
    targets = sources.select("source", "source_size", "weight", "target")
    return MixPlan(
        targets,
        documents.drop("number", "quota"),
        pieces.drop("number", "block"),
        num_slots,
    )


def allocate_document_words(plan: MixPlan) -> DataFrame:
    """Return each document with its source's size and target, allocated word count (``taken``) and ``first_slot``."""
    allocations = plan.pieces.groupBy("doc_id", "source").agg(
        F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
    )
    return _join_null_safe(
        plan.documents, allocations, ["doc_id", "source"], "left"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zero_if_null("taken").alias("taken"),
        "source",
        "first_slot",
    )


def mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` in mix order, once per scheduled occurrence.

    Texts are never truncated: the document that crosses a source's target is included if at least half of it fits.
    Rows belonging to the same document are consecutive and sorted by text.
    The positions table grows with the document count, so it is never broadcast. Slots are contiguous and equally
    sized, so each task can be assigned a slot range without a sampling pass over the texts.
    """
    positions = plan.pieces.filter(
        (col("start") == 0) & (2 * col("epoch_words") >= col("size"))
    )
    rows = docs.select("doc_id", "source", struct("*").alias("row"))
    slots_per_task = max(
        plan.slots // _get_shuffle_partitions(docs) + 1, _MIN_SLOTS_PER_TASK
    )
    return (
        _join_null_safe(
            rows,
            positions.select("doc_id", "source", "slot", "offset"),
            ["doc_id", "source"],
        )
        .repartitionById(
            plan.slots // slots_per_task + 1,
            integer_divide("slot", slots_per_task).cast("int"),
        )
        .sortWithinPartitions("slot", "offset", "row.text")
        .select("row.*")
    )


def source_schedule(sources: DataFrame, num_points: int) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source.

    A source covers ``blocks`` of the ``num_points`` points, starting at ``first_point``. Slots map to points in
    bit-reversed order. The number of points in a range that precede a given point has a closed form, so slots are
    numbered, and ranked within their source, without a sort.
    """

    def count_preceding(upper_bound: Column) -> Column:
        """Count the points below ``upper_bound`` that precede the current point in bit-reversed order."""
        return aggregate(
            lit([1 << bit for bit in range(num_points.bit_length() + 1)]).cast(
                "array<bigint>"
            ),
            lit(0).cast("long"),
            lambda acc, bit: acc
            + when(col("point").bitwiseAND(bit) == 0, 0).otherwise(
                _ceil_divide(upper_bound - col("point") % bit, 2 * bit)
            ),
        )

    start = col("first_point")
    end = col("first_point") + col("blocks")
    return (
        sources.filter(col("blocks") > 0)
        .withColumn("from", explode(sequence(start, end - 1, lit(_POINTS_PER_ROW))))
        .repartition(_get_shuffle_partitions(sources), "from")
        .withColumn(
            "point",
            explode(sequence("from", least(col("from") + _POINTS_PER_ROW, end) - 1)),
        )
        .select(
            "number",
            (count_preceding(end) - count_preceding(start)).alias("block"),
            count_preceding(lit(num_points)).alias("slot"),
        )
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Compute each source's target by water-filling. Only these per-source rows go through unpartitioned windows.

    Sources reach their cap in order of cap divided by weight. Assuming that all preceding sources are capped gives
    each source a candidate level in words per unit of weight, and the highest candidate is the actual level.
    """
    word_cap = when(
        col("weight") > 0, config.max_epochs * col("source_size")
    ).otherwise(0.0)
    saturation_level = try_divide(word_cap, "weight")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(saturation_level, "number")
    remaining_budget = config.budget * F.sum("source_size").over(global_window) - (
        F.sum(word_cap).over(saturation_window) - word_cap
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(saturation_level.desc(), desc("number"))
    )
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "number", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("level", try_divide(remaining_budget, remaining_weight))
        .withColumn(
            "target",
            least(word_cap, col("weight") * F.max("level").over(global_window)),
        )
        .withColumn("quota", least(F.round("target").cast("long"), floor(word_cap)))
        .withColumn("blocks", _ceil_divide(col("quota"), config.block_words))
        .withColumn(
            "first_point",
            zero_if_null(F.sum("blocks").over(rows_before([], ["number"]))),
        )
    )


def _blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Split each source's shuffled documents into pieces at ``block`` boundaries, up to the source's quota.

    Running sums are computed over ranges of the shuffle key, so that a large source is spread over many tasks.
    """
    shuffle_key = shiftrightunsigned(xxhash64(lit(config.seed), "epoch", "doc_id"), 1)
    epoch_docs = (
        documents.filter((col("size") > 0) & (col("quota") > 0))
        .withColumn(
            "epoch",
            explode(
                sequence(lit(0), _ceil_divide(col("quota"), col("source_size")) - 1)
            ),
        )
        .select(
            "doc_id",
            "source",
            "number",
            "size",
            "quota",
            "epoch",
            shuffle_key.alias("lot"),
        )
        .withColumn("lots", integer_divide("lot", 2**63 // block_count(documents)))
    )
    running_sums = {"through": RunningSum(col("size"), per=["number"])}
    with_offsets = with_running_sums(
        epoch_docs,
        block=["number", "epoch", "lots"],
        order=["lot", "doc_id"],
        sums=running_sums,
    )
    doc_start = col("through") - col("size")
    doc_end = least("through", "quota")
    block_size = config.block_words
    piece_start = greatest(doc_start, col("block") * block_size)
    piece_end = least(doc_end, (col("block") + 1) * block_size)
    return (
        with_offsets.filter(doc_start < doc_end)
        .withColumn(
            "block",
            explode(
                sequence(
                    integer_divide(doc_start, block_size),
                    integer_divide(doc_end - 1, block_size),
                )
            ),
        )
        .select(
            *("doc_id", "source", "size", "number", "block", "epoch"),
            (doc_end - doc_start).alias("epoch_words"),
            (piece_start - doc_start).alias("start"),
            (piece_end - piece_start).alias("length"),
            (piece_start % block_size).alias("offset"),
        )
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ceil_divide(numerator: Column, denominator: Column | int) -> Column:
    return integer_divide(numerator + denominator - 1, denominator)


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
