"""The Parquet store, laid out as ``<root>/<zone>/<table>``."""

from pyspark.sql import DataFrame, SparkSession

from lootlens.runtime import new_scratch_path
from lootlens.sources.day_log import DayLog
from lootlens.sources.location import Location
from lootlens.sources.tables import Table
from lootlens.sources.whole_table import UnpartitionedTable


class Store:
    """Parquet tables stored under ``root``, which defaults to a new scratch path in the work directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_path(spark, "store"))

    def __getitem__(self, table: Table) -> DayLog | UnpartitionedTable:
        table_cls = DayLog if table.by_day else UnpartitionedTable
        return table_cls(table, self.root / table.zone / table.name)

    def exists(self, table: Table) -> bool:
        return self[table].exists()

    def read(self, table: Table) -> DataFrame:
        """Read the full table using its declared schema. Return no rows if it has not been written."""
        return self[table].read()

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table, or the log partitions present in ``df``, and return the stored table."""
        if table.by_day:
            self[table].replace_days(df)
        else:
            self[table].replace(df)
        return self.read(table)
