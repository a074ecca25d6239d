"""Monthly cohort analysis: retention, payer conversion and revenue."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    product,
    sequence,
    struct,
    substring_index,
    trunc,
    try_divide,
    when,
)

from lootlens.functions.dates import month_label
from lootlens.functions.numbers import (
    from_minor_units,
    rounded_ratio,
    to_minor_units,
    total,
)
from lootlens.functions.text import normalize_segment_label
from lootlens.operators.calendar import pack_days, player_days, unpack_days
from lootlens.operators.features import is_churned
from lootlens.operators.frames import union_by_name
from lootlens.operators.ordered import cumulative_window, with_median_flags
from lootlens.operators.payments import paid_cents

# Inclusive ranges of days since first activity. A player active within a range counts as retained.
RETURN_BANDS = {"day1": (1, 2), "day7": (6, 8), "day30": (28, 32)}
CURVE_DAYS = 30
PAYBACK_DAYS = 30
PLAYER_FLOW_STATES = ("new", "retained", "returned", "lapsed")


def cohort_retention(
    events: DataFrame, bands: Mapping[str, tuple[int, int]] = RETURN_BANDS
) -> DataFrame:
    """Compute the percentage of players retained in each band, by month of first activity.

    Players too new to have reached a band are still included in the denominator.
    """
    early_spans = (
        pack_days(events, "event_date")
        .withColumn("joined", F.min("first_day").over(Window.partitionBy("user_id")))
        .filter(
            datediff("first_day", "joined")
            <= max(band_end for _, band_end in bands.values())
        )
    )
    tenure_days = datediff("day", "joined")
    return (
        unpack_days(early_spans)
        .groupBy("user_id", "joined")
        .agg(
            *(
                bool_or(tenure_days.between(*bounds)).alias(band)
                for band, bounds in bands.items()
            )
        )
        .groupBy(month_label("joined").alias("cohort"))
        .agg(
            count("*").alias("cohort_size"),
            *(
                rounded_ratio(100 * count_if(band), count("*"), 1).alias(f"{band}_pct")
                for band in bands
            ),
        )
        .orderBy("cohort")
    )


def signup_retention_curve(
    users: DataFrame, events: DataFrame, as_of: date, horizon_days: int = CURVE_DAYS
) -> DataFrame:
    """Compute day-N retention per signup month, among users who have reached day N by ``as_of``."""
    observed_days = least(datediff(lit(as_of), "signup_date"), lit(horizon_days))
    observable = (
        users.filter(col("signup_date") <= as_of)
        .groupBy("signup_date")
        .agg(count("*").alias("observable"))
        .withColumn("day_number", explode(sequence(lit(0), observed_days)))
    )
    activity_spans = pack_days(events.filter(col("event_date") <= as_of), "event_date")
    retained = (
        unpack_days(activity_spans.join(users, "user_id"))
        .select("signup_date", datediff("day", "signup_date").alias("day_number"))
        .filter(col("day_number").between(0, horizon_days))
        .withColumn("retained", lit(1))
    )
    return (
        union_by_name(observable, retained)
        .groupBy(
            month_label("signup_date").alias("cohort"),
            col("day_number").cast("long").alias("day_number"),
        )
        .agg(
            total("observable").alias("observable_users"),
            total("retained").alias("retained_users"),
        )
        .withColumn("retention_rate", col("retained_users") / col("observable_users"))
    )


def weekly_player_flow(events: DataFrame, as_of: date) -> DataFrame:
    """Count each week's new, retained and returned players, and the previous week's players who lapsed.

    The week-over-week change in active players equals new plus returned minus lapsed. Weeks start on Monday,
    and the final week only includes activity through ``as_of``.
    """
    current_week_start = as_of - timedelta(days=as_of.weekday())
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_since_previous = datediff("day", lag("day").over(user_window))
    player_weeks = player_days(
        events.filter(col("event_date") <= as_of), trunc("event_date", "week")
    ).select(
        "day",
        when(days_since_previous == 7, "retained")
        .when(days_since_previous > 7, "returned")
        .alias("arrival"),
        datediff(lead("day").over(user_window), "day").eqNullSafe(7).alias("stays"),
    )
    transitions = array(
        struct(
            col("day").alias("week_start"),
            coalesce("arrival", lit("new")).alias("move"),
        ),
        struct(
            date_add("day", 7).alias("week_start"),
            when(~col("stays"), "lapsed").alias("move"),
        ),
    )
    return (
        player_weeks.select(inline(transitions))
        .filter(isnotnull("move") & (col("week_start") <= current_week_start))
        .groupBy("week_start")
        .agg(
            count_if(col("move") != "lapsed").alias("active_users"),
            *(
                count_if(col("move") == state).alias(f"{state}_users")
                for state in PLAYER_FLOW_STATES
            ),
        )
    )


def cohort_survival(events: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier survival curves by month of first activity.

    Lifetime is the number of days between a player's first and last activity. Players who have not churned are
    right-censored at their last activity, so that a shorter observation period does not penalise recent cohorts.
    """
    lifetimes = (
        events.groupBy("user_id")
        .agg(
            month_label(F.min("event_date")).alias("cohort"),
            datediff(F.max("event_date"), F.min("event_date"))
            .cast("long")
            .alias("lifetime_days"),
            is_churned(F.max("event_date"), as_of),
        )
        .groupBy("cohort", "lifetime_days")
        .agg(
            F.sum("is_churned").alias("churned_users"),
            F.sum(1 - col("is_churned")).alias("censored_users"),
        )
    )
    at_risk_window = Window.partitionBy("cohort").orderBy(desc("lifetime_days"))
    at_risk = F.sum(col("churned_users") + col("censored_users")).over(at_risk_window)
    survival = product(1 - col("churned_users") / col("users_at_risk"))
    return lifetimes.withColumn("users_at_risk", at_risk).withColumn(
        "survival_rate", survival.over(cumulative_window(["cohort"], ["lifetime_days"]))
    )


def cohort_payback(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute acquisition cost, 30-day revenue and lifetime revenue per signup month and channel."""
    daily_payments = purchases.groupBy("user_id", "purchase_date").agg(
        total(paid_cents()).alias("cents")
    )
    signups = users.select(
        "user_id",
        "signup_date",
        normalize_segment_label(substring_index("acquisition_channel", "?", 1)).alias(
            "channel"
        ),
        to_minor_units("acquisition_cost").alias("cost_cents"),
    )
    in_payback_period = datediff("purchase_date", "signup_date").between(
        0, PAYBACK_DAYS - 1
    )
    player_revenue = (
        signups.join(daily_payments, "user_id", "left")
        .groupBy(*signups.columns)
        .agg(
            F.sum(when(in_payback_period, col("cents"))).alias("early_cents"),
            F.sum("cents").alias("cents"),
        )
    )
    return (
        player_revenue.groupBy(month_label("signup_date").alias("cohort"), "channel")
        .agg(
            count("*").alias("signups"),
            from_minor_units(total("cost_cents")).alias("acquisition_cost"),
            count("cents").alias("paying_users"),
            from_minor_units(total("early_cents")).alias("revenue_30d"),
            from_minor_units(total("cents")).alias("revenue_total"),
        )
        .withColumn("revenue_30d_per_signup", col("revenue_30d") / col("signups"))
    )


def first_purchase_conversion(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute payers, repeat payers, exact median days to first purchase and mean first amount per signup month."""
    daily_payments = purchases.groupBy("user_id", "purchase_date").agg(
        count("*").alias("payments"),
        min_by(paid_cents(), "purchase_id").alias("first_cents"),
    )
    payers = daily_payments.groupBy("user_id").agg(
        F.sum("payments").alias("payments"),
        F.min("purchase_date").alias("first_date"),
        min_by("first_cents", "purchase_date").alias("first_cents"),
    )
    conversion_lag_histogram = (
        users.join(payers, "user_id", "left")
        .groupBy(
            month_label("signup_date").alias("cohort"),
            datediff("first_date", "signup_date").alias("wait"),
        )
        .agg(
            count("*").alias("signups"),
            count("payments").alias("first_payers"),
            count_if(col("payments") > 1).alias("repeat_payers"),
            F.sum("first_cents").alias("first_cents"),
            count("first_cents").alias("priced"),
        )
    )
    return (
        with_median_flags(conversion_lag_histogram, ["cohort"], "wait", "first_payers")
        .groupBy("cohort")
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("signups", "first_payers", "repeat_payers")
            ),
            avg(when(col("is_middle"), col("wait"))).alias("median_days_to_first"),
            try_divide(from_minor_units(F.sum("first_cents")), F.sum("priced")).alias(
                "avg_first_amount"
            ),
        )
    )
