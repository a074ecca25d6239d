"""Streaming file source for the landing zone, and write helpers shared by the streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lootlens.sources.location import Location
from lootlens.sources.store import Store
from lootlens.sources.tables import Table
from lootlens.sources.whole_table import UnpartitionedTable

ZONE = "live"
CHECKPOINTS_FOLDER = "checkpoints"

# By default Spark silently skips files more than a week older than the newest one it has seen.
_READ_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Landing:
    """A directory where each log's Parquet files arrive under ``<folder>/<table>/``.

    ``files_per_batch`` limits the micro-batch size; by default a batch includes all available files. A job
    stops once it has caught up, unless ``poll_seconds`` sets a processing-time trigger interval.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def location(self, table: Table) -> Location:
        return Location(self.spark, self.folder) / table.name

    def stream(self, table: Table) -> DataFrame:
        """Read the table's landed files as a stream, using its declared schema."""
        self.location(table).make_folder()
        reader = self.spark.readStream.schema(table.ddl).options(**_READ_OPTIONS)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.location(table).uri)

    def run(
        self,
        stream: DataFrame,
        store: Store,
        job: str,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` on each micro-batch, resuming from the checkpoint for ``job``.

        The checkpoint is kept in the store because it is only valid together with the job's tables.
        """
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode).foreachBatch(handler).trigger(**trigger)
        )
        writer.option(
            "checkpointLocation", (store.root / CHECKPOINTS_FOLDER / job).uri
        ).start().awaitTermination()


def merge_batch_once(
    table: UnpartitionedTable, updates_df: DataFrame, batch_id: int, **metadata: int
) -> None:
    """Upsert ``updates_df`` (one row per key) into a merge-on-read table, unless the batch is already committed."""
    if not table.has_batch(batch_id):
        table.append(updates_df, batch_id, **metadata)
    table.compact_if_due()
