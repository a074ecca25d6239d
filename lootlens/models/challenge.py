"""Champion/challenger evaluation: promote a new weekly classifier only if it performs better on a shared holdout."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lootlens.models.dataset import is_held_out, filter_valid_rows
from lootlens.models.metrics import paired_auc
from lootlens.models.registry import Registry, Trial
from lootlens.models.scoring import predict
from lootlens.models.tasks import Task
from lootlens.models.training import train_weeks
from lootlens.runtime import checkpointed
from lootlens.sources.store import Store

log = logging.getLogger(__name__)

_TRIAL_METRIC_TYPES = {
    "champion_auc": "double",
    "challenger_auc": "double",
    "std_error": "double",
    "promoted": "boolean",
}


def challenge_champion(
    task: Task, features: DataFrame, store: Store, run_date: date
) -> DataFrame:
    """Train a challenger, compare it with the previous champion, and record the promotion decision.

    The challenger is saved as a separate version and stays inactive until promoted, which happens if its holdout AUC
    is higher or there is no comparable champion. Returns each valid player's label, the ``held_out`` flag, both
    models' scores on ``features``, and the trial metrics. The result is empty if there are too few players to
    train on.
    """
    return challenge_weeks(task, {run_date: features}, store)[run_date]


def challenge_weeks(
    task: Task, weeks: Mapping[date, DataFrame], store: Store
) -> dict[date, DataFrame]:
    """Run the :func:`challenge_champion` evaluation on the features of each run date.

    Challengers are trained concurrently, then evaluated in date order, so each is compared with the champion that
    results from the previous trial.
    """
    task, registry = replace(task, stable_hold_out=True), Registry(store, task.name)
    players_by_date = {
        day: checkpointed(filter_valid_rows(task, weeks[day])) for day in sorted(weeks)
    }
    challengers = {
        day: result.version
        for day, result in train_weeks(
            task, players_by_date, store, on_trial=True
        ).items()
    }
    return {
        day: _run_trial(task, players_by_date[day], registry, challengers.get(day), day)
        for day in players_by_date
    }


def _run_trial(
    task: Task,
    players: DataFrame,
    registry: Registry,
    challenger: str | None,
    run_date: date,
) -> DataFrame:
    champion = _get_previous_champion(registry, run_date)
    if challenger is None:
        return _with_trial_metrics(
            _score_with_both_models(task, players.limit(0), registry, None, None), {}
        )
    scored = checkpointed(
        _score_with_both_models(task, players, registry, champion, challenger)
    )
    comparison = paired_auc(
        scored.filter("held_out"), "champion_score", "challenger_score", task.label
    )
    test_size, champion_auc, challenger_auc, std_error = comparison.first()
    trial = Trial(
        champion,
        test_size,
        champion_auc,
        challenger_auc,
        std_error,
        promoted=champion is None
        or (challenger_auc is not None and challenger_auc > champion_auc),
    )
    registry.record_trial(challenger, trial, run_date)
    return _with_trial_metrics(scored, asdict(trial))


def _get_previous_champion(registry: Registry, run_date: date) -> str | None:
    """Return the version that was current the day before, so that reruns compare against the same champion."""
    version = registry.current_version(run_date - timedelta(days=1))
    if version and not registry.parameters(version).get("stable_hold_out"):
        log.warning(
            "Not comparing with %s of %s: it has learned from the held-out players",
            version,
            registry.folder,
        )
        return None
    return version


def _score_with_both_models(
    task: Task,
    players: DataFrame,
    registry: Registry,
    champion: str | None,
    challenger: str | None,
) -> DataFrame:
    versions = {"champion_score": champion, "challenger_score": challenger}
    for score_col, version in versions.items():
        if version is None:
            players = players.withColumn(score_col, lit(None).cast("double"))
        else:
            model = task.load(registry.model_path(version=version))
            players = predict(task, model, players).withColumnRenamed(
                "prediction", score_col
            )
    return players.select(
        "user_id", task.label, is_held_out().alias("held_out"), *versions
    )


def _with_trial_metrics(scored: DataFrame, metrics: dict) -> DataFrame:
    return scored.withColumns(
        {
            name: lit(metrics.get(name)).cast(dtype)
            for name, dtype in _TRIAL_METRIC_TYPES.items()
        }
    )
