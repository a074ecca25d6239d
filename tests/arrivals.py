"""Sample rows for every log table, spread across several nightly loads in April."""

from dataclasses import replace
from datetime import timedelta

from lootlens.period import DEFAULT_PERIOD
from lootlens.sources import tables as t
from tests.rows import day, instant

# (load day, event day, user ID) for each log's rows. Includes one duplicate and several late arrivals.
ARRIVALS = [
    *[
        (10, 10, "U1"),
        (22, 20, "U2"),
        (22, 22, "U2"),
        (23, 23, "U2"),
        (24, 24, "U1"),
        (24, 24, "U1"),
    ],
    *[
        (24, 20, "U2"),
        (25, 25, "U2"),
        (26, 24, "U2"),
        (26, 26, "U1"),
        (27, 23, "U3"),
        (27, 27, "U2"),
    ],
]


def april(number):
    return day("2026-04-01") + timedelta(days=number - 1)


def nightly_period(number):
    return replace(DEFAULT_PERIOD, as_of=april(number + 1))


def landed_tables(load_days, held_up=()):
    """Build the rows loaded before April 23 or on ``load_days``, excluding the ``ARRIVALS`` indices in ``held_up``."""
    tables = {
        t.USERS: [
            {"user_id": user_id, "last_login_date": april(17)}
            for user_id in ("U1", "U2")
        ]
    }
    for table in t.LOGS:
        tables[table] = [
            {
                **dict.fromkeys(["purchase_id", "purchase_amount"], index),
                table.dated_by: (
                    instant(str(april(event_day)))
                    if table == t.SESSIONS
                    else april(event_day)
                ),
                "user_id": user_id,
                "result_unit_id": load_day // 24,
                "playtime_minutes": event_day,
                "login_yn": True,
                "load_date": april(load_day),
            }
            for index, (load_day, event_day, user_id) in enumerate(ARRIVALS)
            if (load_day < 23 or load_day in load_days) and index not in held_up
        ]
    return tables
