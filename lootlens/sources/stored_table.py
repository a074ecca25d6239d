"""Commit log handling shared by partitioned and unpartitioned tables."""

from typing import Any

from lootlens.sources.location import Location
from lootlens.sources.tables import Table

COMMITS_FOLDER = "_commits"


class StoredTable:
    """A table stored as a directory of Parquet files with a commit log.

    Each write ends by adding a small, numbered JSON commit under ``_commits``. Readers use the latest
    commit, so uncommitted files from interrupted jobs are ignored. Only one writer per table is
    supported at a time.
    """

    def __init__(self, table: Table, folder: Location):
        self.spark = folder.spark
        self.table = table
        self.folder = folder

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this streaming micro-batch has already been committed to the table."""
        last_batch_id = self._state().get("batch_id", -1)
        # Spark only replays the latest batch, so a lower batch ID must come from a different checkpoint.
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.folder} is at batch {last_batch_id}, but its stream is at batch {batch_id}"
            )
        return batch_id == last_batch_id

    def version(self) -> int:
        """Return the data version, which increases on data changes but not on metadata updates or compaction."""
        return self._state().get("data_version", 0)

    def note(self, key: str) -> Any:
        """Return the latest table metadata value for ``key``, or ``None`` if unset."""
        return self._state().get(key)

    def set_notes(self, **metadata: Any) -> None:
        """Commit JSON-serializable table metadata. Values persist until overwritten."""
        self._commit(**metadata)

    def _state(self) -> dict[str, Any]:
        """Read the latest commit, locating it by exponential search to avoid listing a long commit log."""
        low, high = 0, 1
        while self._record(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._record(mid).exists() else (low, mid)
        return self._record(low).read_json() if low else {}

    def _commit_rows(self, batch_id: int | None = None, **changes: Any) -> None:
        """Commit a data change, using the commit number as the new data version."""
        self._commit(
            batch_id, data_version=self._state().get("number", 0) + 1, **changes
        )

    def _commit(self, batch_id: int | None = None, **changes: Any) -> None:
        state = {**self._state(), **changes}
        state["number"] = state.get("number", 0) + 1
        if batch_id is not None:
            state["batch_id"] = batch_id
        self._record(state["number"]).write_json(state)

    def _record(self, commit_number: int) -> Location:
        return self.folder / f"{COMMITS_FOLDER}/{commit_number:010d}.json"
