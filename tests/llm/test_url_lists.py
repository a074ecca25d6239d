import random
from datetime import datetime, timedelta

from lootlens.llm import queries, queries_sql
from lootlens.llm.url_lists import ACTIONS, apply_url_rules, build_validity_intervals
from lootlens.operators import frames
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, table

LIST_ENTRY_SCHEMA = (
    "list_name STRING, pattern STRING, action STRING, effective_at TIMESTAMP"
)
CAPTURE_SCHEMA = "page_id BIGINT, url STRING, fetched_at TIMESTAMP"


def days_to_timestamp(days: float | None) -> datetime | None:
    return None if days is None else datetime(2025, 1, 1) + timedelta(days)


def make_timestamped_df(spark, ddl, rows):
    return table(spark, ddl, [(*row[:-1], days_to_timestamp(row[-1])) for row in rows])


DEEPLY_NESTED_URL = "a." * 20_000 + "deep.example" + "/b" * 20_000
# These lists, sites and the credentials embedded in one URL are fake.
LIST_ENTRIES = [
    ("spam", "Bad.example", "block", 10),
    ("spam", "Bad.example", "block", 10),
    ("spam", "*.bad.example", "remove", 20),
    ("spam", "http://bad.example/", " Block", 3000),
    ("appeals", "bad.example/news", "allow", 12),
    ("appeals", "ok.bad.example", "allow", 0),
    ("tied", "tie.example", "remove", 5),
    ("tied", "tie.example", "block", 5),
    ("undated", "fine.example", "block", None),
    ("odd", "fine.example", "ponder", 0),
    ("odd", None, "block", 0),
    ("odd", "fine.example", None, 0),
    (None, "192.0.2.1", "block", -30_000),
    ("legal", "fine.example/a b/C", "block", 0),
    ("legal", "fine.example/bad", "block", 0),
    ("legal", DEEPLY_NESTED_URL, "block", 0),
]
EXPECTED_DECISIONS = [
    ("http://bad.example", 9.999, True, None),
    ("http://bad.example", 10, False, "bad.example"),
    ("HTTPS://user:word@WWW.Bad.Example.:8080/x?q=1#top", 19.999, False, "bad.example"),
    ("http://bad.example/", 20, True, None),
    ("bad.example/x", 9000, False, "bad.example"),
    ("http://bad.example/x", None, False, "bad.example"),
    ("http://bad.example/news/1", 11, False, "bad.example"),
    ("http://bad.example//news/1", 12, True, "bad.example/news"),
    ("http://bad.example/newsletter", 12, False, "bad.example"),
    ("http://a.ok.bad.example/news", 15, True, "ok.bad.example"),
    ("http://notbad.example/?u=bad.example", 15, True, None),
    ("http://tie.example", 5, False, "tie.example"),
    ("http://192.0.2.1/x", 0, False, "192.0.2.1"),
    ("http://fine.example/a%20b/C/d", 0, False, "fine.example/a b/C"),
    ("http://fine.example/a%20b/c/%zz", 0, True, None),
    (
        "http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000,
        15,
        False,
        "bad.example",
    ),
    (f"http://x.{DEEPLY_NESTED_URL}/c", 15, False, DEEPLY_NESTED_URL),
    (f"http://{DEEPLY_NESTED_URL}/..", 15, True, None),
    ("http://fine.example/ok/../bad/x", 0, False, "fine.example/bad"),
    ("http://fine.example/../ok/./a/%2e%2E/../bad", 0, False, "fine.example/bad"),
    ("http://fine.example/bad/../ok", 0, True, None),
    ("", 15, True, None),
    (None, 15, True, None),
]


def test_validity_interval_ends_at_next_entry_for_same_rule(spark):
    intervals = build_validity_intervals(
        make_timestamped_df(spark, LIST_ENTRY_SCHEMA, LIST_ENTRIES)
    ).filter("list_name = 'spam'")
    duration_days = intervals.selectExpr(
        "rule", "(unix_seconds(valid_to) - unix_seconds(valid_from)) / 86400"
    )
    assert_rows_equal(duration_days, [("bad.example", 10.0), ("bad.example", None)])


def test_applies_rules_in_effect_at_fetch_time(spark):
    captures = [
        (key, url, day) for key, (url, day, *_) in enumerate(EXPECTED_DECISIONS)
    ] + [(None, "bad.example", 15)] * 2
    result = apply_url_rules(
        make_timestamped_df(spark, CAPTURE_SCHEMA, captures),
        make_timestamped_df(spark, LIST_ENTRY_SCHEMA, LIST_ENTRIES),
    )
    expected = [
        (key, *decision[2:]) for key, decision in enumerate(EXPECTED_DECISIONS)
    ] + [(None, False, "bad.example")] * 2
    assert_rows_equal(result.select("page_id", "kept", "rule"), expected)


def test_non_broadcast_join_matches_replay_of_long_rule_history(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(3)

    def random_day():
        return rng.choice([0.001, 1, 300]) * rng.randint(-90, 90)

    entries = [
        (*map(rng.choice, ("xy", ["a.b", "a.b/p"], ACTIONS)), random_day())
        for _ in range(600)
    ]
    captures = [
        (key, rng.choice(["a.b/p", "a.b/q", "c.b/p"]), random_day())
        for key in range(500)
    ]

    def replay_rules(url, fetched_at):
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        )
        state = {
            (name, rule): action
            for name, rule, action, effective_at in sorted_entries
            if effective_at <= fetched_at
        }
        active = [
            (rule, action, name)
            for (name, rule), action in state.items()
            if action != "remove"
        ]
        return max(
            (entry for entry in active if url.startswith(entry[0])),
            default=(None, None, None),
        )

    result = apply_url_rules(
        make_timestamped_df(spark, CAPTURE_SCHEMA, captures),
        make_timestamped_df(spark, LIST_ENTRY_SCHEMA, entries),
    )
    expected = [
        (key, *replay_rules(url, fetched_at)) for key, url, fetched_at in captures
    ]
    assert_rows_equal(result.select("page_id", "rule", "action", "list_name"), expected)


def test_evaluate_captures_query_matches_sql(spark, tmp_path):
    rng = random.Random(4)
    url_prefixes = [
        host + path for host in ("a.b", "x.a.b", "c.b") for path in ("", "/p", "/p/q")
    ]
    entries = [
        (*map(rng.choice, ("xy", url_prefixes, ACTIONS)), day) for day in range(60)
    ]
    captures = [
        (key, f"http://{rng.choice(url_prefixes)}/{key}", rng.randint(-5, 65))
        for key in range(300)
    ]
    make_timestamped_df(spark, LIST_ENTRY_SCHEMA, entries).drop(
        *CONFLICTING_COLUMN_NAMES
    ).write.parquet(f"{tmp_path}/url_lists.parquet")
    make_timestamped_df(spark, CAPTURE_SCHEMA, captures).drop(
        *CONFLICTING_COLUMN_NAMES
    ).write.parquet(f"{tmp_path}/captures.parquet")
    assert_matches_sql(
        queries.evaluate_captures(spark, str(tmp_path)),
        str(tmp_path),
        queries_sql.CAPTURE_VERDICTS,
    )


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            table(spark, CAPTURE_SCHEMA, []),
            make_timestamped_df(spark, LIST_ENTRY_SCHEMA, LIST_ENTRIES),
        ).count()
        == 0
    )
    unmatched_df = apply_url_rules(
        make_timestamped_df(spark, CAPTURE_SCHEMA, [(1, "a.b", 0)]),
        table(spark, LIST_ENTRY_SCHEMA, []),
    )
    assert_rows_equal(unmatched_df.select("page_id", "kept"), [(1, True)])
