"""Storage for unpartitioned tables: dimensions, marts, features and reports."""

from collections.abc import Callable
from itertools import count
from typing import Any

from pyspark.sql import DataFrame

from lootlens.runtime import checkpointed
from lootlens.sources.location import Location
from lootlens.sources.stored_table import StoredTable
from lootlens.sources.tables import MissingTableError

MAX_PARTS = 16


class UnpartitionedTable(StoredTable):
    """A table stored as the numbered part directories listed in its latest commit.

    New rows are always written to an inactive part, so a job can overwrite a table it is reading, and
    a failed write leaves the table unchanged. Inactive parts are reused by later writes, so a DataFrame
    from :meth:`read` is only valid until the second subsequent write.
    """

    def exists(self) -> bool:
        return bool(self._parts())

    def paths(self) -> list[str]:
        """Return the paths of the active parts, each a plain Parquet directory."""
        return [(self.folder / part).uri for part in self._parts()]

    def read(self) -> DataFrame:
        """Read the current rows. An unwritten table reads as empty if it has a declared schema."""
        paths = self.paths()
        if len(paths) > 1 and self.table.fold:
            return self.table.fold(self._read(*paths))
        if paths:
            return self._read(*paths)
        if self.table.ddl is None:
            raise MissingTableError(
                f"Table {self.table.name} does not exist in {self.folder}"
            )
        return self.table.empty(self.spark)

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, **metadata: Any
    ) -> None:
        self._commit_rows(batch_id, parts=[self._write_part(rows)], **metadata)

    def replace_unless_empty(
        self, rows: DataFrame, get_metadata: Callable[[DataFrame], dict] = lambda df: {}
    ) -> bool:
        """Overwrite the table and commit the result of ``get_metadata``, or return False if ``rows`` is empty."""
        part = self._write_part(rows)
        written_df = self._read((self.folder / part).uri)
        # Checking the written part only reads a Parquet footer, whereas checking ``rows`` would compute it twice.
        if written_df.isEmpty():
            return False
        self._commit_rows(parts=[part], **get_metadata(written_df))
        return True

    def replace_if_different(self, rows: DataFrame) -> None:
        """Overwrite the table only if its contents differ from ``rows``. Assumes neither has duplicates."""
        rows = checkpointed(self.table.conform(rows))
        existing_df = self.read()
        if (
            not rows.union(existing_df)
            .groupBy(rows.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            self.replace(rows)

    def take_out(self, keys: DataFrame) -> None:
        """Delete rows matching ``keys`` by rewriting every affected part, including inactive ones."""

        def read_retained_rows(part: str) -> DataFrame:
            df = self._read((self.folder / part).uri)
            return df.join(keys, keys.columns, "left_anti").select(df.columns)

        def is_affected(part: str) -> bool:
            df = self._read((self.folder / part).uri)
            return (
                set(keys.columns) <= set(df.columns)
                and not df.join(keys, keys.columns, "left_semi").isEmpty()
            )

        for part in filter(is_affected, self._parts()):
            new_part = self._write_part(read_retained_rows(part))
            self._commit_rows(
                parts=[new_part if name == part else name for name in self._parts()]
            )
        inactive = (
            part
            for part in self.folder.names()
            if part not in self._parts() and (self.folder / part).names()
        )
        for part in filter(is_affected, inactive):
            self._write(checkpointed(read_retained_rows(part)), self.folder / part)

    def leftovers(self) -> list[Location]:
        """Return the directories that may contain orphaned files from interrupted writes."""
        parts = [self.folder / part for part in self.folder.names()]
        return [part / name for part in parts for name in part.folder_names()]

    def append(
        self, rows: DataFrame, batch_id: int | None = None, **metadata: Any
    ) -> DataFrame:
        """Append ``rows`` as a new part without rewriting existing data, and return the written rows."""
        part = self._write_part(rows)
        self._commit_rows(batch_id, parts=[*self._parts(), part], **metadata)
        return self._read((self.folder / part).uri)

    def summarises(self, source: StoredTable) -> bool:
        """Return whether the last committed ``source_version`` matches the current version of ``source``."""
        return self.note("source_version") == source.version()

    def compact_if_due(self) -> None:
        """Compact into one part once there are ``MAX_PARTS`` parts or the appended data is as large as the first.

        Compaction does not change query results. These thresholds amortise its cost over many appends.
        """
        sizes = [(self.folder / part).size() for part in self._parts()]
        if len(sizes) >= MAX_PARTS or (len(sizes) > 1 and sum(sizes[1:]) >= sizes[0]):
            self._commit(parts=[self._write_part(self.read())])

    def _parts(self) -> list[str]:
        return self._state().get("parts", [])

    def _write_part(self, rows: DataFrame) -> str:
        active_parts = self._parts()
        part = next(
            name
            for name in (f"part-{n:02d}" for n in count())
            if name not in active_parts
        )
        self._write(self.table.conform(rows), self.folder / part)
        return part

    def _write(self, rows: DataFrame, part: Location) -> None:
        rows.write.mode("overwrite").parquet(part.uri)

    def _read(self, *paths: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self.table.ddl)
            if self.table.ddl
            else self.spark.read
        )
        return reader.parquet(*paths)
