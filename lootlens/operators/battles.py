"""Battle metrics built from the battle, unit slot and saved line-up logs.

The battle logs contain exact duplicates. Rows with the same key are identical, so applying distinct to
the key and the required columns removes duplicates before the shuffle and without a sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from lootlens.functions.bitsets import bit_mask, member_count, word_index
from lootlens.functions.dates import month_start
from lootlens.functions.numbers import from_minor_units, to_minor_units, total
from lootlens.functions.text import UNKNOWN, parse_id, parse_id_list
from lootlens.operators.ordered import with_median_flags

SLOT_KEY = ["battle_id", "slot_position"]
PAIRING_KEY = ["pilot_id", "unit_id"]
PILOT_NAME_FORMAT = "Pilot_%03d"
SLOTS_PER_TASK = 500_000


def deduplicate_synergies(synergies: DataFrame) -> DataFrame:
    """Keep the row with the highest bonus for each pilot and unit, breaking ties by the greatest grade."""
    best_synergies = synergies.groupBy(*PAIRING_KEY).agg(
        F.max(struct("bonus_rate", "synergy_grade")).alias("best"),
        count("*").alias("listed_rows"),
    )
    return best_synergies.select(
        *PAIRING_KEY, "best.synergy_grade", "best.bonus_rate", "listed_rows"
    )


def explode_party_slots(lineups: DataFrame) -> DataFrame:
    """Explode line-ups into one row per slot. Invalid entries are dropped without renumbering the other slots."""
    battle_columns = ["user_id", "stage_id", "clear_yn", "event_date"]
    entries = (
        lineups.select("battle_id", "unit_ids", *battle_columns)
        .distinct()
        .select(
            "battle_id",
            *battle_columns,
            posexplode(split("unit_ids", ",")).alias("index", "entry"),
        )
    )
    return entries.select(
        "battle_id",
        (col("index") + 1).cast("long").alias("slot_position"),
        parse_id(col("entry")).alias("unit_id"),
        *battle_columns,
    ).filter(isnotnull("unit_id"))


def party_composition(slots: DataFrame) -> DataFrame:
    """Return each battle with comma-separated unit ids in slot order; the inverse of :func:`explode_party_slots`."""
    sorted_slots = sort_array(collect_set(struct("slot_position", "unit_id")))
    return slots.groupBy("battle_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("stage_id").alias("stage_id"),
        array_join(sorted_slots["unit_id"].cast("array<string>"), ",").alias(
            "unit_ids"
        ),
        size(sorted_slots).cast("long").alias("slot_count"),
        F.max("clear_yn").alias("clear_yn"),
        F.min("event_date").alias("event_date"),
    )


def party_pair_clear_rates(lineups: DataFrame) -> DataFrame:
    """Compute battles, wins, losses and clear rate for each pair of units that share a saved line-up.

    Pairs are generated from each line-up's array of distinct units and partially aggregated in the same task,
    so only per-pair counts are shuffled.
    """
    parties = (
        lineups.select("battle_id", "unit_ids", "clear_yn")
        .distinct()
        .select(
            sort_array(array_distinct(parse_id_list("unit_ids"))).alias("units"),
            "clear_yn",
        )
    )
    pairs = parties.select(
        "*", posexplode_outer("units").alias("index", "unit_a")
    ).select(
        "unit_a",
        explode(F.slice("units", col("index") + 2, size("units"))).alias("unit_b"),
        "clear_yn",
    )
    return (
        pairs.groupBy("unit_a", "unit_b")
        .agg(
            count("*").alias("battles"),
            count_if("clear_yn").alias("wins"),
            count_if(~col("clear_yn")).alias("losses"),
        )
        .withColumn("clear_rate", try_divide("wins", col("wins") + col("losses")))
    )


def stage_difficulty(battles: DataFrame) -> DataFrame:
    """Compute each stage's clear rate, exact median clear time and number of players who never cleared it."""
    clear_time = when(
        col("clear_yn") & (col("clear_time_sec") > 0), col("clear_time_sec")
    )
    clear_time_counts = (
        battles.select(
            "battle_id",
            "stage_id",
            "clear_yn",
            "attempt_count",
            "used_item_yn",
            clear_time.alias("seconds"),
        )
        .distinct()
        .groupBy("stage_id", "seconds")
        .agg(
            count("*").alias("battles"),
            *_outcome_counts(),
            F.sum("attempt_count").alias("attempts"),
            count("attempt_count").alias("with_attempts"),
            count_if("used_item_yn").alias("item_battles"),
        )
    )
    stage_stats = (
        with_median_flags(clear_time_counts, ["stage_id"], "seconds", "battles")
        .groupBy("stage_id")
        .agg(
            F.sum("battles").alias("battles"),
            _clear_rate(),
            try_divide(F.sum("attempts"), F.sum("with_attempts")).alias("avg_attempts"),
            avg(when(col("is_middle"), col("seconds"))).alias("median_clear_sec"),
            F.sum("item_battles").alias("item_battles"),
        )
    )
    player_counts = (
        battles.groupBy("stage_id", "user_id")
        .agg(count_if("clear_yn").alias("wins"))
        .groupBy("stage_id")
        .agg(
            count("*").alias("players"),
            count_if(col("wins") == 0).alias("players_without_clear"),
        )
    )
    return stage_stats.join(player_counts, "stage_id").select(
        "stage_id",
        "battles",
        "players",
        "clear_rate",
        "avg_attempts",
        "median_clear_sec",
        "item_battles",
        "players_without_clear",
    )


def unit_usage_rates(slots: DataFrame, units: DataFrame) -> DataFrame:
    """Compute each unit's monthly battles, players, pick rate (share of the month's battles) and clear rate.

    Battle ids are counted with bitsets, which deduplicate them and pack adjacent ids into one row. Slots are
    repartitioned by bitset word, with the partition count scaled to the input, and reduced to counts in each task.
    """
    num_partitions = max(
        slots.count() // SLOTS_PER_TASK + 1,
        slots.sparkSession.sparkContext.defaultParallelism,
    )
    usage_keys = ["usage_month", "unit_id"]
    encoded_slots = slots.withColumns(
        {
            "usage_month": month_start("event_date"),
            "word": word_index("battle_id"),
            "bits": bit_mask("battle_id"),
        }
    )
    battle_bitset = bit_or("bits").alias("bits")
    unit_stats = (
        encoded_slots.repartition(num_partitions, "word")
        .groupBy(*usage_keys, "word", "slot_position", "clear_yn")
        .agg(battle_bitset)
        # Unlike grouping sets, explode preserves the partitioning and avoids another shuffle.
        .withColumn("all_units", explode(lit([False, True])))
        .withColumn("unit_id", when(~col("all_units"), col("unit_id")))
        .groupBy(*usage_keys, "all_units", "word")
        .agg(
            battle_bitset,
            member_count(when(col("clear_yn"), col("bits")).otherwise(0)).alias("wins"),
            member_count(when(isnotnull("clear_yn"), col("bits")).otherwise(0)).alias(
                "decided"
            ),
        )
        .groupBy(*usage_keys, "all_units")
        .agg(member_count("bits").alias("battles"), _clear_rate())
        .withColumn(
            "month_battles", F.max("battles").over(Window.partitionBy("usage_month"))
        )
    )
    player_counts = encoded_slots.groupBy(*usage_keys).agg(
        count_distinct("user_id").alias("players")
    )
    return (
        unit_stats.join(player_counts, usage_keys)
        .join(units, "unit_id", "left")
        .withColumn("pick_rate", col("battles") / col("month_battles"))
        .select(
            *usage_keys,
            "unit_name",
            "unit_grade",
            "battles",
            "players",
            "pick_rate",
            "clear_rate",
        )
    )


def synergy_clear_rates(
    slots: DataFrame, synergies: DataFrame, units: DataFrame
) -> DataFrame:
    """Compute slot count, clear rate and mean bonus by unit grade and pilot synergy grade."""
    pairings = _aggregate_pairings(slots, synergies).join(units, "unit_id", "left")
    synergy_grade = when(isnull("listed_rows"), "none").otherwise(
        coalesce("synergy_grade", lit("ungraded"))
    )
    bonus_sum = from_minor_units(F.sum(to_minor_units("bonus_rate") * col("slots")))
    bonus_slots = F.sum(when(isnotnull("bonus_rate"), col("slots")))
    return pairings.groupBy(
        coalesce("unit_grade", lit(UNKNOWN)).alias("unit_grade"),
        synergy_grade.alias("synergy_grade"),
    ).agg(
        F.sum("slots").alias("slot_count"),
        _clear_rate(),
        try_divide(bonus_sum, bonus_slots).alias("avg_bonus_rate"),
    )


def pilot_usage_rates(slots: DataFrame, synergies: DataFrame) -> DataFrame:
    """Compute each pilot's slot count, clear rate, share of slots with a synergy, and most-used unit.

    Ties for the most-used unit go to the lowest unit id. The pilot name is derived from the pilot id.
    """
    usage_sort_key = when(isnotnull("unit_id"), struct("slots", -col("unit_id")))
    return (
        _aggregate_pairings(slots.filter(isnotnull("pilot_id")), synergies)
        .groupBy("pilot_id")
        .agg(
            format_string(PILOT_NAME_FORMAT, "pilot_id").alias("pilot_name"),
            F.sum("slots").alias("slot_count"),
            _clear_rate(),
            (
                total(when(isnotnull("listed_rows"), col("slots"))) / F.sum("slots")
            ).alias("synergy_rate"),
            max_by("unit_id", usage_sort_key).alias("usual_unit_id"),
        )
    )


def _aggregate_pairings(slots: DataFrame, synergies: DataFrame) -> DataFrame:
    """Count distinct ``slots`` and outcomes per pilot and unit, then left join the deduplicated synergies."""
    return (
        slots.select(*SLOT_KEY, *PAIRING_KEY, "clear_yn")
        .distinct()
        .groupBy(*PAIRING_KEY)
        .agg(count("*").alias("slots"), *_outcome_counts())
        .join(deduplicate_synergies(synergies), PAIRING_KEY, "left")
    )


def _outcome_counts() -> list[Column]:
    return [count_if("clear_yn").alias("wins"), count("clear_yn").alias("decided")]


def _clear_rate() -> Column:
    """Return wins as a share of non-null outcomes, aggregated from the :func:`_outcome_counts` columns."""
    return try_divide(F.sum("wins"), F.sum("decided")).alias("clear_rate")
