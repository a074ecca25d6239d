"""Small edge-case tables that satisfy key and required-column constraints but violate all other assumptions.

All data is synthetic, including the malformed labels and ID lists.
"""

import random
from datetime import date, datetime, time, timedelta

from lootlens.sources import tables as t
from tests.rows import day

LAST_DELIVERY = day("2026-04-27")
PLAYERS = ["U000000"] * 4 + [
    f"U{number:06d}" for number in (*range(1, 14), 999_999, 1_000_000)
]

# Date ranges spanning the launch, month and year ends, the start of the recent window, the daylight
# saving time transition, the churn cutoff and the as-of date.
DAYS = [
    day(start) + timedelta(days=offset)
    for start, length in [
        ("2025-06-29", 4),
        ("2025-07-06", 3),
        ("2025-07-29", 4),
        ("2025-12-31", 2),
        ("2026-01-27", 2),
        ("2026-03-08", 1),
        ("2026-03-30", 2),
        ("2026-04-13", 2),
        ("2026-04-19", 3),
        ("2026-04-25", 5),
    ]
    for offset in range(length)
]

LABELS = ["KR", "kr", " KR ", "", " ", "US", "Ünited", "unknown", None]
FLAGS = [True, True, False, None]
UNIT_IDS = [1, 2, 3, 10, 64, 999, None]
AMOUNTS = [
    990.0,
    990.0,
    99900.0,
    -990.0,
    -4900.0,
    0.0,
    0.01,
    0.5,
    1.15,
    1234.55,
    -0.25,
    None,
]
SCORES = [
    0.0,
    0.025,
    0.075,
    0.3999,
    0.4,
    0.5,
    0.5001,
    0.575,
    0.6999,
    0.7,
    0.7,
    1.0,
    1.25,
    -0.1,
    None,
]
ID_LISTS = [
    "1,2,3,4,5",
    "10,2,2,002",
    " 7 , 8,?,,9 ",
    "1\n,2\t,+3,-4,5.0,6",
    "1 2,٣,3",
    "999999999999999999,1000000000000000000,1",
    ",".join(map(str, range(40))),
    ",",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[t.Table, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def generate_rows(count: int, **pools: list) -> list[dict]:
        return [
            {name: choice(pool) for name, pool in pools.items()} for _ in range(count)
        ]

    def sample_load_date(event_date: date) -> date:
        return min(
            event_date + timedelta(days=choice([-1, 0, 0, 0, 1, 9, 400])), LAST_DELIVERY
        )

    def generate_log(table: t.Table, count: int, **pools: list) -> list[dict]:
        rows = generate_rows(
            count, **{"user_id": PLAYERS, table.dated_by: DAYS, **pools}
        )
        return [
            {**row, "load_date": sample_load_date(row[table.dated_by])} for row in rows
        ]

    def assign_keys(rows: list[dict], key: str, values) -> list[dict]:
        return [{**row, key: value} for row, value in zip(rows, values)]

    def sample_sparse_ids(count: int) -> list[int]:
        return rng.sample(
            [base + n for base in (-70, 65_500, 2**40) for n in range(count)], count
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(all_rows, len(all_rows))

    def generate_session_records(index: int) -> list[dict]:
        time_of_day = choice(
            [
                time(0),
                time(1, 30),
                time(1, 59, 59, 500_000),
                time(2),
                time(2, 30),
                time(23, 30),
            ]
        )
        login = datetime.combine(choice(DAYS), time_of_day)
        session_id = f"S{login:%Y%m%d}{index:07d}" + choice(
            ["", "", "", "1", "-r", "\n"]
        )
        return [
            {
                "session_id": session_id,
                "user_id": choice(PLAYERS[:8]),
                "login_time": login + timedelta(days=choice([0] * 9 + [1])),
                "logout_time": (
                    None if minutes is None else login + timedelta(minutes=minutes)
                ),
                "session_duration": choice(
                    [int(minutes or 0), int(minutes or 0), 30, -5, None]
                ),
                "load_date": load_date,
            }
            for load_date in sorted({sample_load_date(login.date()) for _ in range(2)})
            for minutes in [
                choice([30, 30, 60, 0, 0.5, -0.5, -10, 90.75, 3 * 1440, None])
            ]
        ]

    battles = assign_keys(
        generate_log(
            t.BATTLES,
            150,
            stage_id=[0, 1, 1, 2, 2, 200],
            attempt_count=[1, 5, None],
            clear_yn=FLAGS,
            clear_time_sec=[0, -3, 60, 61, 100, 599, None],
            used_item_yn=FLAGS,
        ),
        "battle_id",
        sample_sparse_ids(150),
    )
    slots = [
        {
            **battle,
            "slot_position": position,
            "unit_id": choice(UNIT_IDS),
            "pilot_id": choice([1, 2, 3, None]),
        }
        | choice(
            [{}] * 6
            + [
                {"clear_yn": choice(FLAGS)},
                {"user_id": choice(PLAYERS)},
                {"event_date": choice(DAYS)},
            ]
        )
        for battle in battles
        for position in rng.sample([-1, 1, 2, 3, 4, 5, 10, 65], choice([0, 1, 3, 5]))
    ]
    users = generate_rows(
        14,
        signup_date=DAYS,
        first_login_date=[*DAYS, None],
        last_login_date=[*DAYS[-12:], DAYS[0], None],
        country=LABELS,
        device_type=["ios", "iOS ", "", None],
        acquisition_channel=["paid", "Paid ?x=1?y", " sns", "?x", "", None],
        acquisition_cost=[0.0, 0.1, 4.35, None],
        ab_group=["A", "A", "B", "B", "a", None],
    )
    events = generate_log(
        t.EVENTS,
        200,
        login_yn=FLAGS,
        playtime_minutes=[1, 30, 2000, -15, None],
        level=[1, 7, 200, None],
        gacha_try_count=[0, 2, -1, None],
        session_count=[1, 3, None],
        consecutive_login_days=[1, 59, None],
        provisional_risk=SCORES,
    )
    payments = generate_log(
        t.PURCHASES,
        150,
        user_id=[*PLAYERS[:9], "U777777"],
        purchase_amount=AMOUNTS,
        item_category=LABELS,
    )
    impressions = generate_log(
        t.MARKETING,
        150,
        user_id=[*PLAYERS[:12], "U777777", None],
        impression_yn=FLAGS,
        click_yn=FLAGS,
        conversion_yn=[True, False, False, None],
        reward_amount=[1000.0, 1500.0, 1500.0, 2000.0, None],
        ad_cost=[0.0123, 0.05, None],
        ad_revenue=AMOUNTS,
    )
    draws = generate_log(
        t.DRAWS,
        200,
        gacha_type=["event", "event", "event", "Event ", "normal", "premium", "", None],
        result_grade=["N", "R", "SR", "SSR", "ssr", " R", "", None],
        result_unit_id=UNIT_IDS,
        cost_amount=[0, 100, 200, 300, None],
    )
    pickups = generate_rows(
        10, unit_id=UNIT_IDS[:4], event_start_date=DAYS, event_end_date=DAYS
    )
    synergies = generate_rows(
        12,
        pilot_id=[1, 2],
        unit_id=[1, 2, 10],
        synergy_grade=["S", "A", "a", None],
        bonus_rate=[1.05, 1.15, None],
    )
    return {
        t.USERS: assign_keys(users, "user_id", sorted(set(PLAYERS))),
        t.UNITS: assign_keys(
            generate_rows(5, unit_name=["Ada", "유닛"], unit_grade=["N", "SR", "ssr"]),
            "unit_id",
            [1, 2, 3, 4, 10],
        ),
        t.SYNERGIES: add_duplicates(synergies),
        t.PICKUPS: assign_keys(pickups, "event_id", range(10)),
        t.SESSIONS: add_duplicates(
            [
                record
                for index in range(250)
                for record in generate_session_records(index)
            ]
        ),
        t.DRAWS: add_duplicates(draws),
        t.BATTLES: add_duplicates(battles),
        t.SLOTS: add_duplicates(slots),
        t.LINEUPS: add_duplicates(
            [{**battle, "unit_ids": choice(ID_LISTS)} for battle in battles[:40]]
        ),
        t.EVENTS: add_duplicates(events)
        + generate_log(t.EVENTS, 2, user_id=["U555555"]),
        t.PURCHASES: assign_keys(payments, "purchase_id", sample_sparse_ids(150)),
        t.MARKETING: add_duplicates(impressions),
    }
