"""Readers for tables exported by the game servers."""

from pyspark.sql import DataFrame, SparkSession

from lootlens.sources.location import Location
from lootlens.sources.tables import MissingTableError, Table


class Exports:
    """An export directory with one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def location(self, table: Table) -> Location:
        return self.folder / f"{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        return self.location(table).exists()

    def read(self, table: Table) -> DataFrame:
        """Read the full table using its declared schema."""
        if not self.exists(table):
            raise MissingTableError(
                f"Table {table.name} does not exist in {self.folder}"
            )
        return self.spark.read.schema(table.ddl).parquet(self.location(table).uri)


def read_exports(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read the exported tables and return them in the order given."""
    exports = Exports(spark, folder)
    return [exports.read(table) for table in tables]
