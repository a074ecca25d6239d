"""Data quality rules and late-arrival metrics for the game logs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    date_format,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_date,
    when,
)

from lootlens.functions.dates import add_minutes
from lootlens.operators.frames import union_by_name
from lootlens.operators.gacha import list_cost
from lootlens.operators.ordered import cumulative_window
from lootlens.rules import PRICES
from lootlens.runtime import checkpointed
from lootlens.sources.tables import (
    BATTLES,
    DRAWS,
    MARKETING,
    PURCHASES,
    SESSIONS,
    UNITS,
    USERS,
    Table,
)

MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 32
_NUM_SALTS = 64


@dataclass(frozen=True)
class ForeignKeyRule:
    """A foreign key constraint: ``column`` must reference ``key`` in the ``catalogue`` table."""

    column: str
    catalogue: Table
    key: str


@dataclass(frozen=True)
class RuleSet:
    """Named validation rules for a log: foreign keys (``listed``) and row-level checks (``conditions``)."""

    listed: Mapping[str, ForeignKeyRule]
    conditions: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [*self.listed, *self.conditions]


def _id_matches_login() -> Column:
    prefix = concat(lit("S"), date_format(to_date("login_time"), "yyyyMMdd"))
    return col("session_id").rlike(r"\AS[0-9]{15,}\z") & col("session_id").startswith(
        prefix
    )


def _duration_matches_logout() -> Column:
    return col("logout_time") == add_minutes("login_time", "session_duration")


def _cost_is_list_price() -> Column:
    return col("cost_amount") == list_cost(col("gacha_type"))


def _time_matches_outcome() -> Column:
    won = col("clear_yn")
    seconds = col("clear_time_sec")
    return (won & (seconds > 0)) | (~won & (seconds == 0))


def _amount_is_valid_price() -> Column:
    return col("purchase_amount").isin(*PRICES)


def _conversion_follows_click() -> Column:
    return ~col("conversion_yn").eqNullSafe(True) | col("click_yn")


_KNOWN_USER = {"known_user": ForeignKeyRule("user_id", USERS, "user_id")}
_KNOWN_UNIT = {"known_unit": ForeignKeyRule("result_unit_id", UNITS, "unit_id")}

RULES = {
    SESSIONS: RuleSet(
        _KNOWN_USER,
        {"id_format": _id_matches_login, "duration": _duration_matches_logout},
    ),
    DRAWS: RuleSet(_KNOWN_USER | _KNOWN_UNIT, {"cost": _cost_is_list_price}),
    BATTLES: RuleSet(_KNOWN_USER, {"clear_time": _time_matches_outcome}),
    PURCHASES: RuleSet(_KNOWN_USER, {"price": _amount_is_valid_price}),
    MARKETING: RuleSet(_KNOWN_USER, {"funnel": _conversion_follows_click}),
}


def find_invalid_rows(
    df: DataFrame,
    rules: RuleSet,
    read_reference_table: Callable[[Table], DataFrame],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return rows that fail validation, with the rule names in ``failed_rules``. A null result counts as a failure."""
    flagged = df
    checks = {name: condition() for name, condition in rules.conditions.items()}
    for name, rule in rules.listed.items():
        reference_keys = read_reference_table(rule.catalogue).select(
            col(rule.key).alias(rule.column)
        )
        flagged = _flag_missing_keys(
            flagged, df, reference_keys, f"_{name}", max_broadcast_bytes
        )
        checks[name] = isnotnull(rule.column) & isnull(f"_{name}")
    failures = [when(~checks[name].eqNullSafe(True), name) for name in rules.names]
    invalid_rows = flagged.filter(coalesce(*failures).isNotNull())
    return invalid_rows.select(
        *df.columns, array_compact(array(*failures)).alias("failed_rules")
    )


def delivery_lateness(logs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the row count and cumulative fraction of rows arrived, per log and number of days late.

    This shows how long a day's metrics keep changing. Rows dated after their delivery have a negative delay.
    """
    delays = [
        df.select(
            lit(log.name).alias("table_name"),
            datediff("load_date", log.own_day).alias("days_late"),
        )
        for log, df in logs.items()
    ]
    cumulative_count = F.sum("row_count").over(
        cumulative_window(["table_name"], ["days_late"])
    )
    return (
        union_by_name(*delays)
        .groupBy("table_name", col("days_late").cast("long").alias("days_late"))
        .agg(count("*").alias("row_count"))
        .withColumn(
            "share_arrived",
            cumulative_count
            / F.sum("row_count").over(Window.partitionBy("table_name")),
        )
    )


def _flag_missing_keys(
    df: DataFrame,
    source_df: DataFrame,
    reference_keys: DataFrame,
    flag_col: str,
    max_bytes: int,
) -> DataFrame:
    """Add ``flag_col``: true where a row's non-null key is missing from ``reference_keys``, otherwise null.

    The users table is too large to broadcast, but there are usually few missing keys, so these are found and sized
    first. The log is shuffled only if they are also too large to broadcast, with salting to mitigate key skew.
    """
    (join_key,) = reference_keys.columns
    missing_keys = checkpointed(
        source_df.select(join_key)
        .dropna()
        .distinct()
        .join(reference_keys, join_key, "left_anti")
    )
    (estimated_bytes,) = missing_keys.agg(
        F.sum(octet_length(col(join_key).cast("string")) + _BYTES_PER_ENTRY)
    ).first()
    flagged_keys = missing_keys.withColumn(flag_col, lit(True))
    if (estimated_bytes or 0) <= max_bytes:
        return df.join(broadcast(flagged_keys), join_key, "left")
    salted_df = df.withColumn("_salt", spark_partition_id() % _NUM_SALTS)
    salted_keys = flagged_keys.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    return salted_df.join(salted_keys, [join_key, "_salt"], "left").drop("_salt")
