"""Validate the exported logs before loading, and quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, count_if, lit

from lootlens.operators.frames import union_by_name
from lootlens.operators.validation import RULES, find_invalid_rows
from lootlens.runtime import run_concurrently
from lootlens.sources.store import Store
from lootlens.sources.tables import Table, TableSource


def get_quarantine_table(table: Table) -> Table:
    """Return the table that stores a log's invalid rows and their ``failed_rules``."""
    return Table(table.name, "quarantine")


def validate_logs(source: TableSource, store: Store) -> DataFrame:
    """Overwrite each log's quarantine table, and return the checked and failed row counts per table and rule."""

    def validate_log(table: Table) -> DataFrame:
        df = source.read(table)
        rule_names = RULES[table].names
        invalid_rows = store.write(
            get_quarantine_table(table),
            find_invalid_rows(df, RULES[table], source.read),
        )
        failure_counts = invalid_rows.agg(
            *(
                count_if(array_contains("failed_rules", name)).alias(name)
                for name in rule_names
            )
        )
        return failure_counts.unpivot([], rule_names, "rule", "failed_rows").select(
            lit(table.name).alias("table_name"),
            "rule",
            lit(df.count()).cast("long").alias("checked_rows"),
            "failed_rows",
        )

    return union_by_name(*run_concurrently(store.spark, validate_log, RULES))
