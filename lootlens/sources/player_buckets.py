"""Copies of served tables that are split alike by player, so that joins and totals by player need no shuffle."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, regexp_extract

from lootlens.sources.location import Location
from lootlens.sources.tables import Table
from lootlens.sources.warehouse import Warehouse
from lootlens.sources.whole_table import UnpartitionedTable

log = logging.getLogger(__name__)

BUCKETS = 16

# Spark suffixes bucket file names with the bucket ID and a file counter.
_BUCKET_ID_PATTERN = r"_(\d+)\.c\d+\."


class PlayerBuckets:
    """The bucketed ``<name>_by_player`` tables in a warehouse database, usable as a source in place of the warehouse.

    Each bucket is read by one task, so ``buckets`` should be roughly the largest table's size in GB. A player's
    bucket depends only on ``user_id`` and the bucket count.
    """

    def __init__(self, warehouse: Warehouse, buckets: int = BUCKETS):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.buckets = buckets

    def name(self, table: Table) -> str:
        """Return the bucketed table's qualified catalog name."""
        return f"`{self.warehouse.database}`.`{table.name}_by_player`"

    def exists(self, table: Table) -> bool:
        return self._stored(table).exists()

    def read(self, table: Table) -> DataFrame:
        """Read the table through the catalog so the planner can use its bucketing. Return no rows if unpublished."""
        if not self.exists(table):
            return table.empty(self.spark)
        # A union preserves bucketing only if the key has no table qualifier; withMetadata drops it by aliasing.
        return (
            self._offered(table)
            .select(*table.columns)
            .withMetadata("user_id", {"comment": "the bucket key"})
        )

    def read_with_bucket(self, table: Table) -> DataFrame:
        """Read the bucketed table with a ``bucket`` column parsed from each row's file name."""
        if not self.exists(table):
            return table.with_columns("bucket BIGINT").empty(self.spark)
        bucket_id = regexp_extract("_metadata.file_name", _BUCKET_ID_PATTERN, 1).cast(
            "long"
        )
        return self._offered(table).select(*table.columns, bucket_id.alias("bucket"))

    def publish(self, table: Table) -> bool:
        """Fully refresh the bucketed copy from the warehouse. Warn and skip if the table is not in the warehouse."""
        if not self.warehouse.exists(table):
            log.warning("Not splitting %s by player: it is not served", table.name)
            return False
        self.warehouse.create_database()
        if self._declared_buckets(self.name(table)) and self.exists(table):
            # A load interrupted after its commit leaves the catalog pointing at the part about to be overwritten.
            self._offered(table)
        self._stored(table).replace(
            self.warehouse.read(table), buckets=self.buckets, columns=table.ddl
        )
        self._offered(table)
        return True

    def _stored(self, table: Table) -> "_BucketFiles":
        folder = self.warehouse.root / f"{table.name}_by_player"
        return _BucketFiles(table, folder, self.warehouse.database, self.buckets)

    def _offered(self, table: Table) -> DataFrame:
        """Sync the catalog entry with the committed files and bucket count, and return the table.

        A mismatched bucket count would cause joins to miss matching rows.
        """
        stored_table = self._stored(table)
        name = self.name(table)
        num_buckets = stored_table.note("buckets")
        sql_args = {"files": Location(self.spark, *stored_table.paths()).absolute()}
        self.warehouse.create_database()
        if self._declared_buckets(name) == num_buckets:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION :files", sql_args)
        else:
            storage_clause = f"USING parquet CLUSTERED BY (user_id) SORTED BY (user_id) INTO {num_buckets} BUCKETS"
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(
                f"CREATE TABLE {name} ({stored_table.note('columns')}) {storage_clause} LOCATION :files",
                sql_args,
            )
        return self.spark.table(name)

    def _declared_buckets(self, name: str) -> int | None:
        if not self.spark.catalog.tableExists(name):
            return None
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if details["Type"] != "EXTERNAL":
            raise ValueError(
                f"The name {name} is taken by a table whose files the catalog owns"
            )
        return int(details.get("Num Buckets", 0))


class _BucketFiles(UnpartitionedTable):
    """Bucketed storage. Spark can only bucket catalog tables, so each part is written via a temporary external table."""

    def __init__(self, table: Table, folder: Location, database: str, buckets: int):
        super().__init__(table, folder)
        self._database, self._buckets = database, buckets

    def _write(self, df: DataFrame, part: Location) -> None:
        temp_table = f"`{self._database}`.draft_{uuid.uuid4().hex}"
        bucket_id = pmod(F.hash("user_id"), self._buckets)
        # Rebalancing keeps the file count per bucket low while splitting the skewed guest bucket across tasks.
        rebalanced_df = (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        writer = rebalanced_df.write.bucketBy(self._buckets, "user_id").sortBy(
            "user_id"
        )
        writer.saveAsTable(temp_table, "parquet", "overwrite", path=part.absolute())
        self.spark.sql(f"DROP TABLE {temp_table}")
