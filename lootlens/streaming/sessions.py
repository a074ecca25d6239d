"""Streaming upserts of session records into the current sessions table."""

from pyspark.sql import DataFrame

from lootlens.operators.sessions import current_sessions, is_open
from lootlens.sources.store import Store
from lootlens.sources.tables import SESSIONS, Table
from lootlens.streaming.landing import ZONE, Landing, merge_batch_once

CURRENT_SESSIONS = Table("current_sessions", ZONE, SESSIONS.ddl, fold=current_sessions)


def upsert_sessions(landing: Landing, store: Store) -> None:
    """Upsert new session records, keeping the latest by load date regardless of processing order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_once(store[CURRENT_SESSIONS], current_sessions(batch_df), batch_id)

    landing.run(landing.stream(SESSIONS), store, "sessions", process_batch)


def read_live_sessions(store: Store) -> DataFrame:
    """Return the latest record for each session, with an ``is_open`` flag."""
    return store.read(CURRENT_SESSIONS).withColumn("is_open", is_open())
