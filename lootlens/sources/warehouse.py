"""The served tables that reports, models and analysts read."""

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lootlens.runtime import new_scratch_path
from lootlens.sources.location import Location
from lootlens.sources.tables import Table
from lootlens.sources.whole_table import UnpartitionedTable

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "lootlens"


class Warehouse:
    """A database in the session catalog whose tables are stored under ``root``.

    Publishing is atomic: new data is written alongside the current version, and the table's catalog
    location is then switched to it. Readers never see a missing or partially loaded table.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"A database name is made of letters, digits and underscores, not {database!r}"
            )
        self.spark = spark
        self.root = Location(spark, root)
        self.database = database

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """A new warehouse in the work folder, under a database name that nothing else uses."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"{DEFAULT_DATABASE}_{uuid.uuid4().hex[:12]}",
        )

    def create_database(self) -> None:
        """Create the database in the catalog if it does not exist."""
        statement = f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :root"
        self.spark.sql(statement, {"root": self.root.absolute()})

    def exists(self, table: Table) -> bool:
        return self._stored(table).exists()

    def read(self, table: Table) -> DataFrame:
        """Read a serving table, or return an empty DataFrame if it has not been published."""
        return self._stored(table).read()

    def read_latest_day(self, table: Table) -> DataFrame:
        """Read the rows for the latest date. Marts record that date at publish time, so other dates are skipped."""
        stored_table = self._stored(table)
        df = stored_table.read()
        recorded_date = stored_table.note("latest_day")
        latest_date = (
            lit(recorded_date).cast("date")
            if recorded_date
            else df.agg(F.max(table.own_day)).scalar()
        )
        return df.filter(table.own_day == latest_date)

    def publish(self, table: Table, df: DataFrame) -> bool:
        """Overwrite a serving table. If ``df`` is empty, skip it with a warning and return False."""

        def get_date_metadata(written_df: DataFrame) -> dict[str, str]:
            return (
                written_df.agg(F.max(table.own_day).cast("string").alias("latest_day"))
                .first()
                .asDict()
            )

        stored_table = self._stored(table)
        if stored_table.exists():
            # A publish that failed after committing leaves the catalog pointing at the part about to be overwritten.
            self._point_catalog_at(stored_table)
        if table.by_day:
            published = stored_table.replace_unless_empty(df)
        else:
            # Sorting by date lets date filters skip most rows using Parquet statistics. Logs are already sorted.
            published = stored_table.replace_unless_empty(
                df.sortWithinPartitions(table.dated_by), get_date_metadata
            )
        if published:
            self._point_catalog_at(stored_table)
        else:
            log.warning("Not publishing %s: it has no rows", table.name)
        return published

    def _stored(self, table: Table) -> UnpartitionedTable:
        return UnpartitionedTable(table, self.root / table.name)

    def _point_catalog_at(self, stored_table: UnpartitionedTable) -> None:
        table = stored_table.table
        location = Location(self.spark, *stored_table.paths())
        qualified_name = f"`{self.database}`.`{table.name}`"
        params = {"files": location.absolute()}
        self.create_database()
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION :files", params)
        else:
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({table.ddl}) USING parquet LOCATION :files",
                params,
            )
