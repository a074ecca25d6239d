"""Suppression list for erased accounts, whose rows can still appear in old or late-arriving exports.

Only the SHA-256 hash of each account id is stored. Ids can be guessed, so the hash is pseudonymous, not anonymous.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2

from lootlens.operators.frames import broadcast_if_small
from lootlens.sources.store import Store
from lootlens.sources.tables import Table

ERASED_ACCOUNTS = Table("erased_accounts", "audit", "digest STRING")


def record_erased_accounts(store: Store, accounts_df: DataFrame) -> None:
    """Add accounts, given as distinct ``user_id`` rows, to the suppression list. Skip the write if none are new."""
    new_df = accounts_df.select(_hash_user_id().alias("digest")).join(
        store.read(ERASED_ACCOUNTS), "digest", "left_anti"
    )
    if not new_df.isEmpty():
        store[ERASED_ACCOUNTS].append(new_df)
        store[ERASED_ACCOUNTS].compact_if_due()


def exclude_erased_accounts(store: Store, df: DataFrame) -> DataFrame:
    """Filter out rows of accounts erased from the store. Rows with a null ``user_id`` are kept.

    The suppression list grows without bound, so it is first filtered to the accounts in ``df``. The result is usually
    small enough to broadcast, which avoids shuffling ``df``.
    """
    if not store.exists(ERASED_ACCOUNTS):
        return df
    erased_df = (
        df.select("user_id")
        .distinct()
        .join(
            store.read(ERASED_ACCOUNTS), _hash_user_id() == col("digest"), "left_semi"
        )
    )
    return df.join(broadcast_if_small(erased_df), "user_id", "left_anti").select(
        df.columns
    )


def _hash_user_id() -> Column:
    return sha2("user_id", 256)
