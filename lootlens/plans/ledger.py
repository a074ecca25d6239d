"""Incrementally merge payments into the stored ledger, recomputing only the affected payers' recent rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, struct

from lootlens.operators.frames import broadcast_if_small, union_by_name
from lootlens.operators.payments import payer_balances, purchase_ledger
from lootlens.runtime import checkpointed
from lootlens.sources.store import Store
from lootlens.sources.tables import LEDGER, Table

_RUNNING_TOTAL_COLUMNS = ("payment_count", "cumulative_amount", "lifetime_amount")


def _sum_balances(balances: DataFrame) -> DataFrame:
    return balances.groupBy("user_id").agg(
        F.sum("payments").alias("payments"), F.sum("cents").alias("cents")
    )


BALANCES = Table(
    "payer_balances",
    LEDGER.zone,
    "user_id STRING, payments BIGINT, cents BIGINT",
    fold=_sum_balances,
)


def merge_payments(store: Store, payments: DataFrame) -> None:
    """Merge payments into the stored ledger in chronological order, ignoring any that it already contains.

    Running totals are recomputed only for the affected payers, from the batch's earliest purchase date onward. Opening
    totals come from the balances table, which is rebuilt if an interrupted run or another job has left it stale.
    Partitions are rewritten only if an existing row changes or a previous write was incomplete.
    """
    ledger, balances = store[LEDGER], store[BALANCES]
    ledger.recover()
    if not ledger.exists():
        ledger.replace_days(purchase_ledger(payments))
        return
    (first_day,) = payments.agg(F.min("purchase_date")).first()
    if first_day is None:
        return
    if not balances.summarises(ledger):
        balances.replace(payer_balances(ledger.read()), source_version=ledger.version())
    changed_rows = _get_changed_rows(
        payments,
        ledger.read(day for day in ledger.days() if day >= first_day),
        balances.read(),
    )
    has_updates_by_day = dict(
        changed_rows.groupBy("purchase_date").agg(bool_or("was_stored")).collect()
    )
    if not has_updates_by_day:
        return
    if any(has_updates_by_day.values()) or ledger.half_written():
        unchanged_rows = ledger.read(has_updates_by_day).join(
            broadcast_if_small(changed_rows.select("purchase_id")),
            "purchase_id",
            "left_anti",
        )
        ledger.restate_days(union_by_name(unchanged_rows, changed_rows))
    else:
        ledger.append(changed_rows)
    balances.append(
        payer_balances(changed_rows.filter(~col("was_stored"))),
        source_version=ledger.version(),
    )
    balances.compact_if_due()


def _get_changed_rows(
    payments: DataFrame, recent: DataFrame, balances: DataFrame
) -> DataFrame:
    """Return the ledger rows that ``payments`` insert or update in ``recent``, with updates flagged ``was_stored``."""
    payers = broadcast_if_small(payments.select("user_id").distinct())
    stored_rows = checkpointed(recent.join(payers, "user_id", "left_semi"))
    negated_recent_totals = payer_balances(stored_rows).withColumns(
        {"payments": -col("payments"), "cents": -col("cents")}
    )
    opening_balances = _sum_balances(
        union_by_name(
            balances.join(payers, "user_id", "left_semi"), negated_recent_totals
        )
    )
    entries = union_by_name(
        stored_rows.select(
            *payments.columns, struct(*_RUNNING_TOTAL_COLUMNS).alias("figures")
        ),
        payments.join(stored_rows, "purchase_id", "left_anti"),
    )
    changed_rows = purchase_ledger(checkpointed(entries), opening_balances).filter(
        ~col("figures").eqNullSafe(struct(*_RUNNING_TOTAL_COLUMNS))
    )
    return checkpointed(
        changed_rows.withColumn("was_stored", isnotnull("figures")).drop("figures")
    )
