"""Table-level updates shared by the batch and streaming jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from lootlens.operators.activity import refresh_last_login
from lootlens.operators.frames import union_by_name
from lootlens.operators.gacha import new_acquisitions, unit_inventory
from lootlens.operators.kpis import daily_game_metrics
from lootlens.operators.snapshots import apply_scores, user_daily_snapshot
from lootlens.period import Period
from lootlens.runtime import run_concurrently
from lootlens.sources.store import Store
from lootlens.sources.tables import (
    DRAWS,
    EVENTS,
    INVENTORY,
    METRICS,
    PURCHASES,
    SNAPSHOT,
    USERS,
    MissingTableError,
    TableSource,
)
from lootlens.sources.warehouse import Warehouse


def rebuild_marts(store: Store, users: DataFrame, period: Period) -> None:
    """Recompute the player snapshot and the KPIs from the stored logs. An empty mart is not written."""
    events, purchases = run_concurrently(store.spark, store.read, [EVENTS, PURCHASES])
    marts = {
        SNAPSHOT: user_daily_snapshot(events, purchases),
        METRICS: daily_game_metrics(
            events, purchases, users, period.launch, period.last_day
        ),
    }
    run_concurrently(
        store.spark, lambda mart: store[mart].replace_unless_empty(marts[mart]), marts
    )


def build_inventory(source: TableSource, store: Store) -> None:
    """Rebuild the stored inventory from the full draw log in ``source``."""
    if not source.exists(DRAWS):
        raise MissingTableError(
            f"Cannot build the unit inventory: the draw log {DRAWS.name} does not exist"
        )
    store[INVENTORY].replace(unit_inventory(source.read(DRAWS)))


def merge_inventory(store: Store, draws: DataFrame | None) -> DataFrame:
    """Append the units in ``draws`` that their players do not own yet; existing rows are never updated.

    Only new rows are written. A missing inventory is first built from the stored draw log, and an existing one
    is unchanged if there are no draws. Returns the full inventory, with new rows flagged ``is_new``.
    """
    inventory = store[INVENTORY]
    inventory.compact_if_due()
    existing_units = inventory.read()
    if not inventory.exists():
        build_inventory(store, store)
        if draws is not None:
            inventory.append(new_acquisitions(draws, inventory.read()))
        new_units = inventory.read()
    else:
        new_units = (
            existing_units.limit(0)
            if draws is None
            else inventory.append(new_acquisitions(draws, existing_units))
        )
    return union_by_name(
        existing_units.withColumn("is_new", lit(False)),
        new_units.withColumn("is_new", lit(True)),
    )


def update_last_logins(
    store: Store,
    reports: DataFrame,
    day: date,
    signups: DataFrame | None = None,
    since: date | None = None,
) -> DataFrame:
    """Update the stored players' last login dates through ``day``, inserting any new players from ``signups``.

    ``since`` is the start date of a multi-day catch-up. Returns the new table, with changed rows flagged ``updated``.
    """
    users = store.read(USERS)
    if signups is not None:
        users = users.unionByName(signups.join(users, "user_id", "left_anti"))
    refreshed_users = store.write(
        USERS, refresh_last_login(users, reports, day, since=since)
    )
    previous_logins = users.select("user_id", col("last_login_date").alias("_before"))
    is_updated = ~col("last_login_date").eqNullSafe(col("_before"))
    return refreshed_users.join(previous_logins, "user_id").select(
        *refreshed_users.columns, is_updated.alias("updated")
    )


def write_scores(
    store: Store,
    warehouse: Warehouse,
    scores: DataFrame,
    flag_column: str = "rescored",
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Apply churn scores to the stored snapshot, or to a replacement ``snapshot``, then save and publish it.

    Returns the published snapshot, with the rows of scored players flagged in ``flag_column``.
    """
    if snapshot is None:
        snapshot = store.read(SNAPSHOT)
    store[SNAPSHOT].replace_unless_empty(apply_scores(snapshot, scores))
    warehouse.publish(SNAPSHOT, store.read(SNAPSHOT))
    scored_users = scores.filter(isnotnull("churn_risk_score")).select(
        "user_id", lit(True).alias(flag_column)
    )
    return (
        warehouse.read(SNAPSHOT)
        .join(scored_users, "user_id", "left")
        .fillna({flag_column: False})
    )
