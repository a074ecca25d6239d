"""The payment ledger and player spend metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    struct,
    try_divide,
)

from lootlens.functions.numbers import (
    CENTS,
    from_minor_units,
    zero_if_null,
    rounded_ratio,
    to_minor_units,
    total,
    integer_divide,
)
from lootlens.operators.calendar import filter_last_n_days
from lootlens.operators.frames import union_by_name
from lootlens.operators.ordered import (
    RunningSum,
    block_count,
    is_hot_key,
    range_block,
    rows_before,
    cumulative_window,
    with_running_sums,
)

TOP_PERCENTS = (1, 5, 10, 25, 50, 100)


def paid_cents() -> Column:
    """Return the payment amount in cents."""
    return to_minor_units("purchase_amount")


def payer_balances(purchases: DataFrame) -> DataFrame:
    """Return each payer's number of ``payments`` and total spend in ``cents``."""
    return purchases.groupBy("user_id").agg(
        count("*").alias("payments"), total(paid_cents()).alias("cents")
    )


def purchase_ledger(
    purchases: DataFrame, opening: DataFrame | None = None
) -> DataFrame:
    """Number each player's payments by date and ID, and add running totals.

    Adds ``is_first_purchase``, ``payment_count``, ``cumulative_amount`` (which resets daily)
    and ``lifetime_amount``. Every payment is numbered; null amounts count as 0 and refunds are subtracted.
    ``opening`` holds the :func:`payer_balances` for all days before those in ``purchases``, from which the
    counts and totals continue. Only hot keys are split into blocks; other accounts need a single shuffle.
    """
    entries = purchases.withColumns(
        {"_payments": lit(1), "_cents": zero_if_null(paid_cents())}
    )
    if opening is not None:
        opening_entries = opening.withColumnsRenamed(
            {"payments": "_payments", "cents": "_cents"}
        )
        entries = union_by_name(
            entries,
            opening_entries.withColumn("purchase_date", lit("0001-01-01").cast("date")),
        )
    day_key = ["user_id", "purchase_date"]
    is_hot_user = is_hot_key(purchases, "user_id")
    sums = {
        "payment_count": RunningSum(col("_payments"), per=["user_id"]),
        "_lifetime_cents": RunningSum(col("_cents"), per=["user_id"]),
        "_day_cents": RunningSum(col("_cents"), per=day_key),
    }
    window_sums = {
        name: F.sum(value).over(cumulative_window(keys, [*day_key, "purchase_id"]))
        for name, (value, keys) in sums.items()
    }
    hot_entries = entries.filter(is_hot_user).withColumn(
        "_id_block", _id_block(purchases.filter(is_hot_user))
    )
    ledger = union_by_name(
        entries.filter(~is_hot_user).repartition("user_id").withColumns(window_sums),
        with_running_sums(
            hot_entries, block=[*day_key, "_id_block"], order=["purchase_id"], sums=sums
        ),
    )
    return ledger.filter(col("purchase_id").isNotNull()).select(
        *purchases.columns,
        (col("payment_count") == 1).alias("is_first_purchase"),
        "payment_count",
        from_minor_units("_day_cents").alias("cumulative_amount"),
        from_minor_units("_lifetime_cents").alias("lifetime_amount"),
    )


def peak_day_spend(purchases: DataFrame) -> DataFrame:
    """Return each payer's highest intraday running total as ``peak_day_spend``.

    This equals the ledger's maximum ``cumulative_amount``, but needs only each block's total and peak.
    """
    day_key = ["user_id", "purchase_date"]
    block_key = [*day_key, "id_block"]
    block_stats = (
        purchases.withColumn("id_block", _id_block(purchases))
        .withColumn(
            "reached",
            F.sum(zero_if_null(paid_cents())).over(
                cumulative_window(block_key, ["purchase_id"])
            ),
        )
        .groupBy(*block_key)
        .agg(total(paid_cents()).alias("cents"), F.max("reached").alias("peak"))
    )
    block_offset = zero_if_null(F.sum("cents").over(rows_before(day_key, ["id_block"])))
    return (
        block_stats.withColumn("peak", block_offset + col("peak"))
        .groupBy("user_id")
        .agg(from_minor_units(F.max("peak")).alias("peak_day_spend"))
    )


def cumulative_spend(purchases: DataFrame) -> DataFrame:
    """Return the payment count, daily spend and cumulative lifetime spend per payer and purchase date."""
    daily_spend = purchases.groupBy("user_id", "purchase_date").agg(
        count("*").alias("payments"), total(paid_cents()).alias("cents")
    )
    return daily_spend.select(
        "user_id",
        "purchase_date",
        "payments",
        from_minor_units("cents").alias("day_spent"),
        from_minor_units(
            F.sum("cents").over(cumulative_window(["user_id"], ["purchase_date"]))
        ).alias("total_spent"),
    )


def category_revenue(purchases: DataFrame, as_of: date, n_days: int) -> DataFrame:
    """Return recent purchase count, revenue in whole units and revenue share per category, highest revenue first."""
    category_totals = (
        filter_last_n_days(purchases, "purchase_date", as_of, n_days)
        .groupBy("item_category")
        .agg(
            count("*").alias("purchase_count"),
            rounded_ratio(F.sum(paid_cents()), lit(CENTS), 0).alias("total_revenue"),
        )
    )
    grand_total = category_totals.agg(F.sum("total_revenue")).scalar()
    revenue_shares = category_totals.withColumn(
        "revenue_share", try_divide("total_revenue", grand_total)
    )
    return revenue_shares.orderBy(desc("total_revenue"))


def revenue_concentration(
    purchases: DataFrame, top_percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Compute revenue and minimum spend for each top-percent tier of payers, ranked by lifetime spend.

    Tier sizes are rounded up. Payers with equal spend are interchangeable, so the exact result only
    needs a histogram of payers by spend, ranked in blocks.
    """
    spend_histogram = (
        purchases.groupBy("user_id")
        .agg(total(paid_cents()).alias("cents"))
        .groupBy("cents")
        .agg(count("*").alias("tied"))
    )
    totals = spend_histogram.agg(
        struct(
            F.sum("tied").alias("payers"),
            F.sum(col("tied") * col("cents")).alias("cents"),
        )
    )
    # Spend spans several orders of magnitude, so bucket it on a logarithmic scale.
    log_bucket = floor(asinh("cents") * block_count(purchases) / 10)
    ranked = with_running_sums(
        spend_histogram.withColumns({"block": -log_bucket, "falling": -col("cents")}),
        block=["block"],
        order=["falling"],
        sums={"through": RunningSum(col("tied"), per=[])},
    )
    tier_size = integer_divide(col("everyone.payers") * col("top_pct") + 99, 100)
    payers_in_tier = least("tied", tier_size - (col("through") - col("tied")))
    tier_cents = F.sum(payers_in_tier * col("cents"))
    return (
        ranked.withColumn("everyone", totals.scalar())
        .withColumn("top_pct", explode(lit(list(top_percents)).cast("array<bigint>")))
        .filter(payers_in_tier > 0)
        .groupBy("top_pct")
        .agg(
            F.sum(payers_in_tier).alias("payers"),
            from_minor_units(F.min("cents")).alias("min_spend"),
            from_minor_units(tier_cents).alias("revenue"),
            try_divide(tier_cents, F.max("everyone.cents")).alias("revenue_share"),
        )
    )


def _id_block(purchases: DataFrame) -> Column:
    """Bucket ``purchase_id`` by quantile to split an account's high-volume day, regardless of ID distribution."""
    # Sampled ranges vary in size, so use more of them to balance the load across tasks.
    return range_block(purchases, "purchase_id", 4 * block_count(purchases))
