"""Ad hoc SQL queries over named tables, for analysts and assistants."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lootlens.runtime import checkpointed

MAX_RESULT_ROWS = 500

_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_COMMENT = r"--[^\n]*(?:\n|\Z)|/\*(?:(?!\*/).)*\*/"
_TRAILING_SEMICOLON = re.compile(
    rf"({_QUOTED}|{_COMMENT})|;(?:[\s;]|{_COMMENT})*\Z", re.DOTALL
)


@dataclass(frozen=True)
class QueryResult:
    """A query's result rows, or its error message if it failed."""

    rows: DataFrame | None = None
    error: str | None = None


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    limit: int = MAX_RESULT_ROWS,
) -> QueryResult:
    """Run a single query and return its first ``limit`` rows, preserving its ordering.

    Tables are exposed as CTEs, so no temporary views remain in the session and non-query statements
    fail with a syntax error. This guards against mistakes; it is not access control.
    The query runs eagerly so runtime errors are reported the same way as parse and analysis errors.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = _TRAILING_SEMICOLON.sub(r"\1", sql).replace("{", "{{").replace("}", "}}")
    try:
        return QueryResult(
            rows=checkpointed(
                spark.sql(f"WITH {ctes} (\n{query}\n)", **tables).limit(limit)
            )
        )
    except PySparkException as error:
        return QueryResult(error=_first_line(str(error)))
    except Py4JJavaError as error:
        return QueryResult(error=_first_line(error.java_exception.toString()))


def _first_line(message: str) -> str:
    return message.strip().partition("\n")[0]
