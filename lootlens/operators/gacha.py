"""Gacha draw metrics, player unit inventory and pickup event analysis.

A gacha is a paid random draw of a unit; identical rows in the draw log are separate draws. A pickup features
one unit over an inclusive date range, and pickups may overlap.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_arrays,
    sequence,
    sort_array,
    try_divide,
    try_element_at,
    upper,
    when,
)

from lootlens.functions.numbers import from_minor_units, total
from lootlens.functions.text import trimmed_or_null
from lootlens.operators.calendar import join_to_date_spine, pack_days, unpack_days
from lootlens.operators.frames import union_by_name
from lootlens.operators.payments import paid_cents
from lootlens.rules import (
    DRAW_COSTS,
    MIN_PICKUP_CANDIDATES,
    PICKUP_DRAW_TYPE,
    PICKUP_GRADES,
)

INVENTORY_KEY = ["user_id", "unit_id"]


def list_cost(gacha_type: Column) -> Column:
    """Return the list price in gems for a gacha type, or null if the type is unknown."""
    prices = map_from_arrays(lit(list(DRAW_COSTS)), lit(list(DRAW_COSTS.values())))
    return try_element_at(prices, gacha_type).cast("long")


def unit_holdings(draws: DataFrame) -> DataFrame:
    """Return the first draw date and draw count per player and unit."""
    return (
        draws.filter(isnotnull("result_unit_id"))
        .groupBy("user_id", col("result_unit_id").alias("unit_id"))
        .agg(F.min("gacha_date").alias("acquired_date"), count("*").alias("draw_count"))
    )


def unit_inventory(draws: DataFrame) -> DataFrame:
    """Return each player's units with their first draw date and default enhancement and favourite values."""
    return unit_holdings(draws).select(
        *INVENTORY_KEY,
        "acquired_date",
        lit(0).cast("long").alias("enhance_level"),
        lit(False).alias("is_favorite")
    )


def new_acquisitions(draws: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return inventory rows for the units in ``draws`` that the player does not already own."""
    return unit_inventory(draws).join(
        inventory.select(*INVENTORY_KEY), INVENTORY_KEY, "left_anti"
    )


def daily_new_acquisitions(draws: DataFrame) -> DataFrame:
    """Count each day's draws that yielded a unit, new units, duplicates and players who acquired a new unit."""
    unit_draws = draws.filter(isnotnull("result_unit_id")).select(
        "gacha_date", lit(1).alias("draws")
    )
    acquisitions = (
        unit_holdings(draws)
        .groupBy(col("acquired_date").alias("gacha_date"), "user_id")
        .agg(count("*").alias("gained"))
    )
    return (
        union_by_name(unit_draws, acquisitions)
        .groupBy("gacha_date")
        .agg(
            total("draws").alias("draw_count"),
            total("gained").alias("new_units"),
            count("gained").alias("users_with_new"),
        )
        .withColumn("duplicate_draws", col("draw_count") - col("new_units"))
    )


def gacha_drop_rates(draws: DataFrame) -> DataFrame:
    """Compute the observed drop rate and expected cost at list price for each gacha type and grade."""
    # Aggregate first so that label normalisation only runs on the few distinct raw values.
    raw_label_totals = draws.groupBy("gacha_type", "result_grade").agg(
        count("*").alias("draws"), total("cost_amount").alias("gems")
    )
    grade_totals = raw_label_totals.groupBy(
        lower(trimmed_or_null("gacha_type")).alias("gacha_type"),
        upper(trimmed_or_null("result_grade")).alias("result_grade"),
    ).agg(F.sum("draws").alias("draw_count"), F.sum("gems").alias("gems_spent"))
    rates = grade_totals.select(
        "gacha_type",
        "result_grade",
        "draw_count",
        (
            col("draw_count")
            / F.sum("draw_count").over(Window.partitionBy("gacha_type"))
        ).alias("drop_rate"),
        "gems_spent",
        list_cost(col("gacha_type")).alias("list_cost"),
    )
    return rates.withColumn("list_cost_per_result", col("list_cost") / col("drop_rate"))


def pickup_candidates(
    units: DataFrame, draws: DataFrame, min_candidates: int = MIN_PICKUP_CANDIDATES
) -> DataFrame:
    """Return the rare units eligible for a pickup (all units if too few are rare), with draw and owner counts."""
    is_rare = col("unit_grade").isin(*PICKUP_GRADES)
    candidates = units.filter(
        is_rare | (units.agg(count_if(is_rare)).scalar() < min_candidates)
    )
    popularity = (
        unit_holdings(draws)
        .groupBy("unit_id")
        .agg(F.sum("draw_count").alias("draw_count"), count("*").alias("owners"))
    )
    return (
        candidates.select("unit_id", "unit_name", "unit_grade")
        .join(popularity, "unit_id", "left")
        .fillna(0)
    )


def active_pickups(pickups: DataFrame) -> DataFrame:
    """Explode each pickup into one row per ``gacha_date``, so that a range join becomes an equi-join."""
    return pickups.filter(col("event_start_date") <= col("event_end_date")).select(
        "event_id",
        "unit_id",
        explode(sequence("event_start_date", "event_end_date")).alias("gacha_date"),
    )


def pickup_totals(pickups: DataFrame, draws: DataFrame) -> DataFrame:
    """Add event draw and distinct player counts to each pickup. A draw counts for every pickup active that day."""
    totals = (
        _filter_event_draws(draws)
        .join(active_pickups(pickups), "gacha_date")
        .groupBy("event_id")
        .agg(
            count("*").alias("total_gacha_count"),
            count_distinct("user_id").alias("unique_user_count"),
        )
    )
    return pickups.join(totals, "event_id", "left").fillna(
        0, ["total_gacha_count", "unique_user_count"]
    )


def pickup_draw_attribution(
    pickups: DataFrame, draws: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each day's featured units, event draw count and number of event draws that yielded a featured unit."""
    draw_results = _filter_event_draws(draws).select(
        "gacha_date", col("result_unit_id").alias("unit_id")
    )
    daily_unit_counts = (
        union_by_name(active_pickups(pickups), draw_results)
        .groupBy("gacha_date", "unit_id")
        .agg(
            count("event_id").alias("pickups"),
            count_if(isnull("event_id")).alias("draws"),
        )
    )
    is_featured = col("pickups") > 0
    daily_totals = daily_unit_counts.groupBy("gacha_date").agg(
        F.sum("pickups").alias("active_pickups"),
        sort_array(collect_list(when(is_featured, col("unit_id")))).alias(
            "featured_units"
        ),
        F.sum("draws").alias("event_draws"),
        total(when(is_featured, col("draws"))).alias("featured_draws"),
    )
    return join_to_date_spine(start, end, daily_totals, name="gacha_date").withColumns(
        {
            "featured_units": coalesce("featured_units", array().cast("array<bigint>")),
            "featured_rate": try_divide("featured_draws", "event_draws"),
        }
    )


def pickup_revenue_lift(
    pickups: DataFrame, events: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute revenue per active player-day during each pickup, and its lift over the all-time baseline."""
    daily_totals = (
        union_by_name(
            unpack_days(pack_days(events, "event_date"), "gacha_date").select(
                "gacha_date", lit(1).alias("players")
            ),
            purchases.select(
                col("purchase_date").alias("gacha_date"), paid_cents().alias("cents")
            ),
        )
        .groupBy("gacha_date")
        .agg(total("players").alias("players"), total("cents").alias("cents"))
    )
    revenue = from_minor_units(total("cents"))
    player_days = total("players")
    global_window = Window.partitionBy()
    # The unpartitioned window is safe because its input has only one row per day.
    baseline = try_divide(
        from_minor_units(F.sum("cents").over(global_window)),
        F.sum("players").over(global_window),
    )
    pickup_metrics = (
        active_pickups(pickups)
        .join(daily_totals.withColumn("usual", baseline), "gacha_date")
        .groupBy("event_id")
        .agg(
            player_days.alias("player_days"),
            revenue.alias("revenue"),
            try_divide(revenue, player_days).alias("revenue_per_player_day"),
            (100 * try_divide(revenue, player_days * F.max("usual")) - 100).alias(
                "lift_pct"
            ),
        )
    )
    return (
        pickups.select("event_id", "unit_id")
        .join(pickup_metrics, "event_id", "left")
        .fillna(0, ["player_days", "revenue"])
    )


def _filter_event_draws(draws: DataFrame) -> DataFrame:
    return draws.filter(col("gacha_type") == PICKUP_DRAW_TYPE)
