"""Weekly model refresh job. Stages persist their output to the store, so each can be retried independently.

An earlier week can be rerun at any time. Its features, models, baseline and scores are then saved alongside the
current ones without overwriting them.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, max_by, when

from lootlens.models.challenge import challenge_weeks
from lootlens.models.drift import baseline_table, save_baseline
from lootlens.models.outcomes import outcome_report, label_scores_with_outcomes
from lootlens.models.registry import Registry, version_table
from lootlens.models.scoring import score_churn
from lootlens.models.tasks import CHURN, LTV, Task
from lootlens.models.training import train_weeks
from lootlens.operators.features import churn_features, ltv_features, player_totals
from lootlens.operators.frames import union_by_name
from lootlens.operators.risk import SCORE, risk_level
from lootlens.operators.snapshots import apply_scores, user_daily_snapshot
from lootlens.period import Period
from lootlens.plans.maintenance import write_scores
from lootlens.runtime import checkpointed, run_concurrently
from lootlens.sources.store import Store
from lootlens.sources.tables import (
    CHURN_FEATURES,
    CHURN_SCORES,
    EVENTS,
    LTV_FEATURES,
    PURCHASES,
    SCORED_SNAPSHOT,
    SNAPSHOT,
    Table,
    TableSource,
)
from lootlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("features", "train", "score")
FEATURE_TABLES = (CHURN_FEATURES, LTV_FEATURES)
SCORE_OUTCOMES = Table("churn_score_outcomes", "reports")

_SCORES_TABLE_PREFIX = "scores_"


def refresh_models(
    source: TableSource,
    store: Store,
    warehouse: Warehouse,
    period: Period,
    stages: Collection[str] = STAGES,
    churn: Task = CHURN,
    ltv: Task = LTV,
    guarded: bool = False,
) -> DataFrame | None:
    """Build the churn and LTV feature tables, train each task's candidate models, and publish the churn scores.

    ``source`` provides the activity and payments, and is normally the warehouse itself. If ``guarded`` is set, the
    new churn model is promoted only if it beats the champion. If ``stages`` includes 'score', returns the published
    snapshot with the rows of scored players flagged ``scored``.
    """
    if unknown_stages := set(stages).difference(STAGES):
        raise ValueError(
            f"stages must be among {', '.join(STAGES)}, not {', '.join(sorted(unknown_stages))}"
        )

    def train(task: Task, table: Table) -> None:
        _train(
            task,
            {
                period.as_of: store.read(
                    _resolve_feature_table(store, table, period.as_of)
                )
            },
            store,
            guarded,
        )

    if "features" in stages:
        write_features(source, store, period.as_of)
    if "train" in stages:
        run_concurrently(
            store.spark, lambda pair: train(*pair), zip((churn, ltv), FEATURE_TABLES)
        )
    if "score" not in stages:
        return None
    # A new snapshot is already partitioned by player, so apply the scores before its first write.
    snapshot = (
        None
        if store.exists(SNAPSHOT)
        else user_daily_snapshot(source.read(EVENTS), source.read(PURCHASES))
    )
    return write_scores(
        store, warehouse, save_scores(store, period, churn), "scored", snapshot
    )


def catch_up_training(
    weeks: Mapping[Period, TableSource],
    store: Store,
    churn: Task = CHURN,
    ltv: Task = LTV,
) -> None:
    """Run the 'features' and 'train' stages of :func:`refresh_models` for each week, using that week's source.

    All models are fitted concurrently, but the store ends up the same as if the weeks had run sequentially.
    """
    features = _write_weekly_features(weeks, store, FEATURE_TABLES)
    run_concurrently(
        store.spark, lambda pair: _train(*pair, store), zip((churn, ltv), features)
    )


def run_champion_challenger(
    source: TableSource, store: Store, period: Period, churn: Task = CHURN
) -> DataFrame:
    """Build this week's churn features, train a challenger on them, and evaluate it against the current champion."""
    return run_champion_challenger_weeks({period: source}, store, churn)[period.as_of]


def run_champion_challenger_weeks(
    weeks: Mapping[Period, TableSource], store: Store, churn: Task = CHURN
) -> dict[date, DataFrame]:
    """Return each week's :func:`run_champion_challenger` result by run date. All models are fitted concurrently."""
    (features,) = _write_weekly_features(weeks, store, [CHURN_FEATURES])
    return challenge_weeks(churn, features, store)


def write_features(
    source: TableSource,
    store: Store,
    as_of: date,
    tables: Sequence[Table] = FEATURE_TABLES,
) -> list[DataFrame]:
    """Write a week's feature tables and read them back. Per-player totals are aggregated once and shared."""
    logs = source.read(EVENTS), source.read(PURCHASES)
    totals = checkpointed(player_totals(*logs)) if len(tables) > 1 else None

    def write_table(table: Table) -> DataFrame:
        if table == CHURN_FEATURES:
            features = churn_features(*logs, as_of, totals=totals)
        else:
            features = ltv_features(*logs, totals=totals)
        target = store[_resolve_feature_table(store, table, as_of)]
        target.replace(features, as_of=str(as_of))
        return target.read()

    return run_concurrently(store.spark, write_table, tables)


def get_scores_table(churn: Task, version: str, scored_on: date) -> Table:
    """Return the table of champion scores for a model version and scoring date."""
    return version_table(
        churn.name,
        version,
        f"{_SCORES_TABLE_PREFIX}{scored_on:%Y%m%d}",
        CHURN_SCORES.ddl,
    )


def save_scores(store: Store, period: Period, churn: Task = CHURN) -> DataFrame:
    """Score a week's features with the champion as of its run date, and save the scores under that version.

    They also replace the latest scores, unless the store has a newer champion or newer scores. Returns the latest scores.
    """
    registry = Registry(store, churn.name)
    run_date = period.as_of
    features = store.read(_resolve_feature_table(store, CHURN_FEATURES, run_date))
    version = registry.current_version(run_date)
    scores = score_churn(features, store, churn, run_date).withColumn(
        "scored_on", lit(run_date)
    )
    if version is not None:
        scores = store.write(get_scores_table(churn, version, run_date), scores)
    if (
        version == registry.current_version()
        and store.read(CHURN_SCORES).filter(col("scored_on") > run_date).isEmpty()
    ):
        store.write(CHURN_SCORES, scores)
    return store.read(CHURN_SCORES)


def read_saved_scores(
    store: Store, since: date = date.min, churn: Task = CHURN
) -> DataFrame:
    """Read all scores dated on or after ``since``, tagged with their ``version``. Older score folders are not read."""
    folder = Registry(store, churn.name).folder
    version_entries = (
        (version, name)
        for version in folder.names()
        for name in (folder / version).names()
    )
    scoring_runs = [
        (version, datetime.strptime(name, f"{_SCORES_TABLE_PREFIX}%Y%m%d").date())
        for version, name in version_entries
        if _SCORES_TABLE_PREFIX in name
    ]

    def read_scores(version: str, day: date) -> DataFrame:
        return store.read(get_scores_table(churn, version, day)).withColumn(
            "version", lit(version)
        )

    empty_scores = CHURN_SCORES.with_columns("version STRING").empty(store.spark)
    return union_by_name(
        empty_scores,
        *(read_scores(version, day) for version, day in scoring_runs if day >= since),
    )


def evaluate_saved_scores(
    source: TableSource, store: Store, period: Period, churn: Task = CHURN
) -> DataFrame:
    """Write and return the :func:`outcome_report` for the scores saved within the period's date range."""
    scores = read_saved_scores(
        store, period.as_of - timedelta(period.range_days), churn
    )
    return store.write(
        SCORE_OUTCOMES,
        outcome_report(
            label_scores_with_outcomes(scores, source.read(EVENTS), period.as_of)
        ),
    )


def roll_back(
    source: TableSource,
    store: Store,
    warehouse: Warehouse,
    period: Period,
    version: str,
    churn: Task = CHURN,
) -> DataFrame:
    """Withdraw a ``version`` of the churn model and publish scores from the previous champion, without retraining.

    That champion scores the latest features, and its drift baseline applies again. The snapshot is rebuilt from the
    logs in ``source``, so it retains no withdrawn scores. An interrupted job is safe to rerun.

    Returns each player's new score and risk level alongside the latest ones from the withdrawn version.
    """
    registry = Registry(store, churn.name)
    run_date = period.as_of
    if (registry.model_date() or run_date) > run_date or not store.read(
        CHURN_SCORES
    ).filter(col("scored_on") > run_date).isEmpty():
        raise ValueError(
            f"Cannot roll back as of {run_date}: {store.root} holds a later model or later scores"
        )
    registry.withdraw(version, run_date)
    scores = save_scores(store, period, churn)
    warehouse.publish(SNAPSHOT, rescore_snapshot(source, store))

    withdrawn_scores = read_saved_scores(store, churn=churn).filter(
        col("version") == version
    )
    latest_withdrawn = withdrawn_scores.groupBy("user_id").agg(
        max_by(SCORE, "scored_on").alias("withdrawn_score")
    )
    return scores.join(latest_withdrawn, "user_id", "left").select(
        "user_id",
        lit(registry.current_version()).alias("version"),
        SCORE,
        risk_level(),
        "withdrawn_score",
        when(isnotnull("withdrawn_score"), risk_level("withdrawn_score")).alias(
            "withdrawn_level"
        ),
    )


def rescore_snapshot(source: TableSource, store: Store) -> DataFrame:
    """Rebuild the stored snapshot from the logs in ``source`` with the latest saved churn scores, and return it.

    Runs after the nightly job, whose rebuild leaves only provisional scores. No model is loaded. ``scored_on`` is the
    date of a player's score, or null if the score is still provisional.
    """
    scores = store.read(CHURN_SCORES)
    if scores.isEmpty():
        log.warning(
            "Keeping the provisional scores: %s holds no saved ones", store.root
        )
    snapshot = user_daily_snapshot(source.read(EVENTS), source.read(PURCHASES))
    store[SCORED_SNAPSHOT].replace_unless_empty(
        apply_scores(snapshot, scores, carried=["scored_on"])
    )
    return store.read(SCORED_SNAPSHOT)


def _train(
    task: Task, weeks: Mapping[date, DataFrame], store: Store, guarded: bool = False
) -> None:
    """Train a task for each run date. If no model exists after the first, save its features as the drift baseline."""
    registry = Registry(store, task.name)
    first_run_date = min(weeks)
    had_model = registry.current_version() is not None
    train_fn = challenge_weeks if guarded and task.classifies else train_weeks
    train_fn(task, weeks, store)
    if (
        not had_model
        and registry.current_version(first_run_date) is None
        and not store.exists(baseline_table(task))
    ):
        save_baseline(task, weeks[first_run_date], store)


def _write_weekly_features(
    weeks: Mapping[Period, TableSource], store: Store, tables: Sequence[Table]
) -> list[dict[date, DataFrame]]:
    """Write each week's features in order and return them by table and run date, checkpointed to survive overwrites."""
    features = [{} for _ in tables]
    for period in sorted(weeks, key=lambda period: period.as_of):
        for features_by_date, df in zip(
            features, write_features(weeks[period], store, period.as_of, tables)
        ):
            features_by_date[period.as_of] = checkpointed(df)
    return features


def _resolve_feature_table(store: Store, table: Table, as_of: date) -> Table:
    """Return the feature table, or a date-suffixed variant if it already contains a later week's data."""
    is_superseded = str(as_of) < (store[table].note("as_of") or "")
    return (
        replace(table, name=f"{table.name}_{as_of:%Y%m%d}") if is_superseded else table
    )
