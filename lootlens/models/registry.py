"""Model registry: saved models, champion metadata for each version, and run history."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, struct

from lootlens.models.tasks import DEFAULT_CANDIDATE, Model, Task
from lootlens.operators.frames import union_by_name
from lootlens.sources.location import Location
from lootlens.sources.store import Store
from lootlens.sources.tables import Table

ZONE = "models"
# A version's JSON metadata files, in write order. Keys in later files override earlier ones.
PLAN = "plan.json"
RECORD = "champion.json"
TRIAL = "trial.json"
WITHDRAWAL = "withdrawal.json"
_RUN_SCHEMA = (
    "version STRING, candidate BIGINT, train_size BIGINT, test_size BIGINT, parameters STRING, "
    "metrics STRING, is_champion BOOLEAN, run_date DATE, run_name STRING"
)
_TRIAL_SCHEMA = (
    "run_date DATE, version STRING, champion_version STRING, held_out BIGINT, champion_auc DOUBLE, "
    "challenger_auc DOUBLE, std_error DOUBLE, promoted BOOLEAN"
)
_METRICS_SCHEMA = "auc DOUBLE, f1 DOUBLE, rmse DOUBLE, mae DOUBLE, baseline_rmse DOUBLE"


@dataclass(frozen=True)
class Run:
    """Training parameters and evaluation metrics for one candidate."""

    candidate: int
    train_size: int
    test_size: int
    parameters: Mapping[str, Any]
    metrics: Mapping[str, float]


@dataclass(frozen=True)
class Trial:
    """Result of a champion/challenger evaluation on ``held_out`` players. Undefined metrics are None."""

    champion_version: str | None
    held_out: int
    champion_auc: float | None
    challenger_auc: float | None
    std_error: float | None
    promoted: bool


def version_table(experiment: str, version: str, name: str, ddl: str) -> Table:
    """Define a table stored in the directory of one of an experiment's model versions."""
    return Table(f"{experiment}/{version}/{name}", ZONE, ddl)


def select_champion(runs: Sequence[Run]) -> int:
    """Return the candidate with the highest AUC (lowest RMSE for regressors). Ties go to the lowest number."""

    def sort_key(run: Run) -> tuple[float, int]:
        return (
            -(run.metrics["auc"] or 0) if "auc" in run.metrics else run.metrics["rmse"]
        ), run.candidate

    return min(runs, key=sort_key).candidate


class Registry:
    """Append-only model registry for one experiment. Each training job gets a new version directory."""

    def __init__(self, store: Store, experiment: str):
        self._experiment = experiment
        self.folder = store.root / ZONE / experiment
        self._runs = store[Table(f"{experiment}_runs", ZONE, _RUN_SCHEMA)]
        self._trials = store[Table(f"{experiment}_trials", ZONE, _TRIAL_SCHEMA)]

    def new_version(self, run_date: date | None = None, on_trial: bool = False) -> str:
        """Create a version. With ``on_trial``, it cannot become current until :meth:`record_trial` promotes it."""
        latest = self.newest_version()
        version = f"v{int(latest[1:]) + 1 if latest else 1:06d}"
        (self.folder / version / PLAN).write_json(
            {"run_date": run_date and str(run_date), "promoted": not on_trial}
        )
        return version

    def newest_version(self) -> str | None:
        return max(self.folder.names(), default=None)

    def save_model(self, version: str, candidate: int, model: Model) -> None:
        """Save a model to a staging directory, then move it into place once all files are written."""
        staging_dir = self.folder / version / f"draft_{candidate}"
        model.save(staging_dir.uri)
        staging_dir.move_to(self._model_folder(version, candidate))

    def record(self, version: str, runs: Sequence[Run], run_date: date) -> None:
        """Append the runs to the history and write their run date and champion to the version's metadata."""
        champion = select_champion(runs)
        rows = [
            {
                **asdict(run),
                "version": version,
                "parameters": json.dumps(run.parameters),
                "metrics": json.dumps(run.metrics),
                "is_champion": run.candidate == champion,
                "run_date": run_date,
                "run_name": f"{self._experiment}_{run.candidate}_{run_date:%Y%m%d}",
            }
            for run in runs
        ]
        self._runs.append(
            self.folder.spark.createDataFrame(rows, _RUN_SCHEMA).coalesce(1)
        )
        self._runs.compact_if_due()
        record = {
            "champion": champion,
            "run_date": run_date.isoformat(),
            "runs": [asdict(run) for run in runs],
        }
        (self.folder / version / RECORD).write_json(record)

    def record_trial(self, version: str, trial: Trial, run_date: date) -> None:
        """Append a challenger's trial to the history. The decision takes effect once the JSON file is written."""
        row = {"run_date": run_date, "version": version, **asdict(trial)}
        self._trials.append(
            self.folder.spark.createDataFrame([row], _TRIAL_SCHEMA).coalesce(1)
        )
        self._trials.compact_if_due()
        (self.folder / version / TRIAL).write_json({**row, "run_date": str(run_date)})

    def withdraw(self, version: str, day: date) -> None:
        """Permanently exclude a version from serving without deleting its files. Requires a fallback version."""
        if version not in self.folder.names():
            raise ValueError(f"{self.folder} holds no version {version}")
        if not any(other != version for other in self._in_line()):
            raise ValueError(
                f"No other {self._experiment} model could take the place of {version}"
            )
        if not self.is_withdrawn(version):
            (self.folder / version / WITHDRAWAL).write_json(
                {"promoted": False, "withdrawn_on": str(day)}
            )

    def is_withdrawn(self, version: str) -> bool:
        return (self.folder / version / WITHDRAWAL).exists()

    def runs(self) -> DataFrame:
        """Return all recorded runs, with parameters and metrics as JSON."""
        return self._runs.read()

    def trials(self) -> DataFrame:
        """Return every recorded :class:`Trial`, with its run date and challenger version."""
        return self._trials.read()

    def champion(self, version: str) -> int:
        """Return a version's champion candidate, defaulting to candidate 1 if none is recorded."""
        return self._facts(version).get("champion", DEFAULT_CANDIDATE)

    def parameters(self, version: str) -> dict[str, Any]:
        """Return the parameters of a version's champion, or an empty dict if none are recorded."""
        runs = self._facts(version).get("runs", [])
        champion = self.champion(version)
        return next(
            (run["parameters"] for run in runs if run["candidate"] == champion), {}
        )

    def current_version(
        self, as_of: date = date.max, candidate: int | None = None
    ) -> str | None:
        """Return the latest promoted version with a saved model up to ``as_of``, ordered by run date, then version.

        Rejected challengers, withdrawn versions and reruns of earlier weeks never become current, complete or not.
        """
        return next(self._in_line(as_of, candidate), None)

    def model_path(
        self, candidate: int | None = None, version: str | None = None
    ) -> str | None:
        """Return a saved model's path. Defaults to the current version and its champion, or else candidate 1."""
        version = version or self.current_version(candidate=candidate)
        return version and self._saved(version, candidate)

    def model_date(self) -> date | None:
        """Return the run date of the current model, if known."""
        version = self.current_version()
        run_date = version and self._facts(version).get("run_date")
        return run_date and date.fromisoformat(run_date)

    def _in_line(
        self, as_of: date = date.max, candidate: int | None = None
    ) -> Iterator[str]:
        """Iterate over the current version and its fallbacks in priority order."""
        eligible, latest_date = [], ""
        for version in self.folder.names():
            metadata = self._facts(version)
            run_date = metadata.get("run_date") or latest_date
            latest_date = max(latest_date, run_date)
            if metadata.get("promoted", True) and run_date <= str(as_of):
                eligible.append((run_date, version))
        return (
            version
            for _, version in sorted(eligible, reverse=True)
            if self._saved(version, candidate)
        )

    def _saved(self, version: str, candidate: int | None) -> str | None:
        choices = (
            [candidate] if candidate else [self.champion(version), DEFAULT_CANDIDATE]
        )
        folders = (self._model_folder(version, choice) for choice in choices)
        return next((folder.uri for folder in folders if folder.exists()), None)

    def _facts(self, version: str) -> dict[str, Any]:
        files = (
            self.folder / version / name for name in (PLAN, RECORD, TRIAL, WITHDRAWAL)
        )
        return {
            key: value
            for file in files
            if file.exists()
            for key, value in file.read_json().items()
        }

    def _model_folder(self, version: str, candidate: int) -> Location:
        return self.folder / version / f"candidate_{candidate}"


def run_history(store: Store, tasks: Sequence[Task]) -> DataFrame:
    """Return metrics per run date, task and candidate. ``is_current`` flags each task's current champion.

    For dates that were rerun, keep the current version's runs if present, otherwise the latest version's.
    """

    def load_runs(task: Task) -> DataFrame:
        registry = Registry(store, task.name)
        is_current_version = col("version").eqNullSafe(registry.current_version())
        return registry.runs().withColumns(
            {"experiment": lit(task.experiment), "reigns": is_current_version}
        )

    priority = struct("reigns", "version")
    is_preferred = priority == F.max(priority).over(
        Window.partitionBy("experiment", "run_date")
    )
    return (
        union_by_name(*map(load_runs, tasks))
        .withColumns(
            {"counts": is_preferred, "metrics": from_json("metrics", _METRICS_SCHEMA)}
        )
        .filter("counts")
        .select(
            *(
                "run_date",
                "experiment",
                "candidate",
                "run_name",
                "train_size",
                "test_size",
                "metrics.*",
                "is_champion",
            ),
            (col("is_champion") & col("reigns")).alias("is_current"),
        )
    )
