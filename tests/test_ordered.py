"""Tests comparing the block-wise and bit-packed operators with pure Python reference implementations."""

import statistics
from datetime import date, timedelta
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, when

from lootlens.models.metrics import classification_metrics
from lootlens.operators.calendar import player_days
from lootlens.operators.ordered import range_block, with_median_flags, with_rank
from lootlens.operators.payments import payer_balances, peak_day_spend, purchase_ledger
from lootlens.runtime import default_setting
from lootlens.sources.tables import EVENTS, PURCHASES
from tests.compare import assert_rows_equal
from tests.rows import make_table_df, make_df_from_ddl

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)

DAYS = [date(2025, 7, 1) + timedelta(days=n) for n in range(3)]
purchase_ids = st.builds(
    lambda cluster, offset: cluster * 2**61 + offset,
    st.integers(-1, 2),
    st.integers(-2, 2),
)
payments = st.tuples(
    st.sampled_from("AAB"), st.sampled_from(DAYS), st.none() | st.integers(-500, 500)
)


@few_examples
@given(st.dictionaries(purchase_ids, payments, min_size=8))
def test_purchase_ledger_matches_reference_running_totals(spark, payments_by_id):
    expected, peak_spend = [], {}
    for purchase_id, (user, paid_on, _) in payments_by_id.items():
        history = [
            (d, c or 0)
            for i, (u, d, c) in payments_by_id.items()
            if u == user and (d, i) <= (paid_on, purchase_id)
        ]
        intraday_total = sum(cents for d, cents in history if d == paid_on) / 100
        expected.append(
            (
                purchase_id,
                paid_on,
                len(history),
                intraday_total,
                sum(cents for _, cents in history) / 100,
            )
        )
        peak_spend[user] = max(peak_spend.get(user, intraday_total), intraday_total)
    rows = [
        (i, user, paid_on, cents and cents / 100)
        for i, (user, paid_on, cents) in payments_by_id.items()
    ]
    purchases = make_table_df(
        spark, PURCHASES, "purchase_id user_id purchase_date purchase_amount", rows
    )
    columns = [
        "purchase_id",
        "purchase_date",
        "payment_count",
        "cumulative_amount",
        "lifetime_amount",
    ]
    is_last_day = col("purchase_date") == DAYS[-1]

    assert_rows_equal(purchase_ledger(purchases).select(columns), expected)
    incremental_ledger = purchase_ledger(
        purchases.filter(is_last_day), payer_balances(purchases.filter(~is_last_day))
    )
    assert_rows_equal(
        incremental_ledger.select(columns),
        [row for row in expected if row[1] == DAYS[-1]],
    )
    assert_rows_equal(peak_day_spend(purchases), list(peak_spend.items()))


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from("AB"), st.dates(date(1969, 10, 1), date(1970, 4, 1))),
        min_size=5,
    )
)
def test_bit_packed_player_days_are_deduplicated(spark, event_rows):
    assert_rows_equal(
        player_days(
            make_table_df(spark, EVENTS, "user_id event_date", event_rows * 2),
            "event_date",
        ),
        list(set(event_rows)),
    )


def test_median_flags_yield_median_for_all_small_histograms(spark):
    histograms = list(product(range(4), repeat=3))
    rows = [
        (n, value, weight)
        for n, weights in enumerate(histograms)
        for value, weight in zip((-4, 1, 8), weights)
    ]
    rows = [row for row in rows if row[2]] + [
        (n, None, 5) for n in range(len(histograms))
    ]
    flagged_df = with_median_flags(
        make_df_from_ddl(spark, "n BIGINT, x BIGINT, weight BIGINT", rows),
        ["n"],
        "x",
        "weight",
    )
    expected = [
        (n, statistics.median([-4] * low + [1] * middle + [8] * high) if n else None)
        for n, (low, middle, high) in enumerate(histograms)
    ]
    assert_rows_equal(
        flagged_df.groupBy("n").agg(avg(when(col("is_middle"), col("x")))), expected
    )


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0.0, 0.3, 0.3001, 0.5, 0.5001, 1.0]), st.integers(0, 1)
        ),
        min_size=6,
    )
)
def test_auc_equals_fraction_of_concordant_pairs(spark, scored_rows):
    positives, negatives = (
        [score for score, label in scored_rows if label == target_label]
        for target_label in (1, 0)
    )
    concordance = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
    result = classification_metrics(
        make_df_from_ddl(spark, "s DOUBLE, y BIGINT", scored_rows), "s", "y"
    ).first()
    assert result.auc == (
        pytest.approx(statistics.mean(concordance)) if concordance else None
    )
    assert result.true_positives == sum(score > 0.5 for score in positives)
    assert result.true_negatives == sum(score <= 0.5 for score in negatives)


def test_range_blocks_are_ordered_and_balanced_for_skewed_keys(spark):
    df = spark.range(20_000).selectExpr("if(id % 2 = 0, id * id * id, -id) AS key")
    blocks = df.groupBy(range_block(df, "key", 10).alias("block")).agg(
        F.min("key"), F.max("key"), count("*")
    )
    _, min_keys, max_keys, sizes = zip(*sorted(blocks.collect()))
    assert (
        all(
            max_key < next_min_key
            for max_key, next_min_key in zip(max_keys, min_keys[1:])
        )
        and max(sizes) < 4000
    )


def test_ranks_are_consecutive_across_partitions_and_ties(spark):
    df = spark.range(500).selectExpr("id", "greatest(id % 9 - 5, 0) AS value")
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        ranked = with_rank(df, [desc("value"), "id"], "rank")
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.value, row.id))
    assert_rows_equal(ranked, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)])
