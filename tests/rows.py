"""Helpers for building small test tables from Python rows. Omitted columns default to null."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lootlens.sources.tables import Table

ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

day = date.fromisoformat
instant = datetime.fromisoformat


def to_records(columns: str, rows: Iterable[tuple]) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(ddl: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, ddl.split(","))
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_table_df(
    spark: SparkSession, table: Table, columns: str = "", rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a DataFrame with the schema of ``table``, populating only ``columns``."""
    return spark.createDataFrame(
        make_arrow_table(table.ddl, to_records(columns, rows)), table.ddl
    )


def make_df_from_ddl(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    columns = " ".join(field.split()[0] for field in ddl.split(","))
    return make_table_df(spark, Table("rows", "test", ddl), columns, rows)


def write_file(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.ddl, rows), path)


def write_exports(export_dir: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    for table, rows in tables.items():
        write_file(export_dir / f"{table.name}.parquet", table, rows)
    return str(export_dir)
