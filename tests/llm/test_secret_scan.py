"""All passwords, keys and tokens in these tests are fake."""

import hashlib
import importlib
import inspect
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lootlens.llm import queries
from lootlens.llm.crf import (
    BEGIN,
    INSIDE,
    TokenSequences,
    LinearChainCRF,
    fit_crf,
    likelihood_gradient,
)
from lootlens.llm.secret_examples import Example, generate_example
from lootlens.llm.secret_scan import (
    find_secrets,
    fit_tagger,
    load_tagger,
    redact_secrets,
    save_tagger,
    find_secret_spans,
)
from tests.compare import assert_rows_equal, get_query_plan
from tests.llm.samples import TEXT_SCHEMA, junk, prose, table

FAKE_HEX = "0123456789abcdef" * 2
FAKE_KEY = "mAd3Up7fOrT3sT9qZx2Lk8VbN4cR6yHw1JdE"
FAKE_KEY_FILE = f"{FAKE_KEY}+{FAKE_KEY}\nAb3dE5gh=="


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        table(
            spark,
            TEXT_SCHEMA,
            [(key, (prose if key % 5 else junk)(key, 60)) for key in range(1500)],
        )
    )


def find_rule_matches(text, group=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def tagged(texts, tagger):
    spans_per_text = find_secret_spans(pa.array(texts), tagger).to_pylist()
    return [
        [(span["start"], span["end"]) for span in spans if span["kind"] == "tagged"]
        for spans in spans_per_text
    ]


def score_tag_sequence(crf, chain, tags):
    transition_scores = crf.transitions[[0, *tags[:-1]], tags, chain.joints]
    return crf.scores(chain)[np.arange(len(tags)), tags].sum() + transition_scores.sum()


def random_chain(rng, size):
    return TokenSequences(
        rng.integers(0, 5, (2, size)),
        rng.integers(0, 2, size),
        rng.random(size) < 0.005,
    )


@pytest.mark.parametrize(
    "size, inertia", [(1, 0), (6, 0), (64, 0), (65, 9), (700, 0), (700, 300)]
)
def test_chunked_decoding_matches_sequential_viterbi(size, inertia):
    rng = np.random.default_rng(size)
    transitions = (
        rng.integers(-3, 4, (3, 3, 2)) + inertia * np.eye(3, dtype=int)[..., None]
    )
    crf = LinearChainCRF(rng.integers(-3, 4, (5, 3)), transitions)
    chain = random_chain(rng, size)
    paths = [(0, [0])]
    for scores, boundary_type in zip(crf.scores(chain), chain.joints):
        candidates = [
            [
                (s + transitions[p[-1], tag, boundary_type] + scores[tag], [*p, tag])
                for s, p in paths
            ]
            for tag in range(3)
        ]
        paths = [max(options, key=lambda path: path[0]) for options in candidates]
    best_score, (_, *tags) = max(paths, key=lambda path: path[0])
    assert crf.best_tags(chain).tolist() == tags
    assert size > 6 or best_score == max(
        score_tag_sequence(crf, chain, tags) for tags in product(range(3), repeat=size)
    )


def test_gradient_matches_finite_difference_of_exact_log_likelihood():
    rng = np.random.default_rng(0)
    tags = np.array([0, 1, 2, 0])
    chain = random_chain(rng, 4)
    weights = (rng.normal(size=(5, 3)), rng.normal(size=(3, 3, 2)))
    direction = [rng.normal(size=weight.shape) for weight in weights]

    def log_likelihood(step):
        crf = LinearChainCRF(
            *(weight + step * delta for weight, delta in zip(weights, direction))
        )
        all_scores = [
            score_tag_sequence(crf, chain, candidate)
            for candidate in product(range(3), repeat=4)
        ]
        return score_tag_sequence(crf, chain, tags) - np.logaddexp.reduce(all_scores)

    gradient = likelihood_gradient(
        LinearChainCRF(*weights),
        TokenSequences(*(array[..., None] for array in chain)),
        tags[:, None],
    )
    slope = sum((grad * delta).sum() for grad, delta in zip(gradient, direction))
    assert slope == pytest.approx((log_likelihood(1e-5) - log_likelihood(-1e-5)) / 2e-5)


def test_spans_only_cross_boundary_types_seen_inside_training_spans():
    def make_chain(features, boundary_types):
        padding = np.pad(np.zeros(len(boundary_types), bool), 1, constant_values=True)
        return TokenSequences([np.pad(features, 1)], np.pad(boundary_types, 1), padding)

    # In training, feature 2 only occurs inside a span, and always with token boundary type 1.
    crf = fit_crf(
        make_chain([0, 1, 2, 2] * 9, [0, 0, 1, 1] * 9),
        np.pad([0, BEGIN, INSIDE, INSIDE] * 9, 1),
        3,
        2,
        0,
    )
    assert (
        crf.best_tags(make_chain([1] + [2] * 500, [0] + [1] * 500)) == INSIDE
    ).sum() == 500
    assert INSIDE not in crf.best_tags(make_chain([1] + [2] * 500, [0] * 501))


def test_false_positive_rate_is_low_on_stdlib_source(tagger):
    modules = "argparse base64 hashlib hmac http.cookiejar json.decoder pickle ssl tarfile urllib.parse uuid".split()
    sources = [inspect.getsource(importlib.import_module(name)) for name in modules]
    assert (
        sum(map(len, tagged(sources, tagger)))
        < sum(source.count("\n") for source in sources) / 1000
    )


def test_detects_exact_spans_of_held_out_credentials_without_flagging_clean_text(
    tagger,
):
    rng = random.Random(7)
    examples = [
        generate_example(Example(prose(-key, rng.choice([5, 300])), []), rng)
        for key in range(2000, 3500)
    ]
    predicted = {
        (n, span)
        for n, spans in enumerate(tagged([text for text, _ in examples], tagger))
        for span in spans
    }
    expected = {(n, span) for n, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))
    assert not any(
        tagged(
            [
                make_text(key, 400)
                for key in range(5000, 5200)
                for make_text in (prose, junk)
            ],
            tagger,
        )
    )


@pytest.mark.parametrize(
    "line, secret",
    [
        ("curl -H 'Authorization: Bearer {}' https://api.example/v2", FAKE_KEY),
        ("DATABASE_URL=mysql://shop:{}@db.example:3306/shop", "Made9Up4Test"),
        ("the wifi password is {} if you need it", "Sunflower42!"),
        ('  smtpPwd: "{}"', "m4De#uP&9z"),
        ("GET /v1/items?limit=9&auth={}&sort=asc HTTP/1.1", FAKE_KEY),
        ("DEPLOY_KEY={}", "123e4567-e89b-12d3-a456-426614174000"),
        ("use {} for the deploy", f"demo_{FAKE_KEY}"),
        ("密钥是{}请保密", f"demo_{FAKE_KEY}"),
        (
            "-----BEGIN DSA PRIVATE KEY-----\n{}\n-----END DSA PRIVATE KEY-----",
            FAKE_KEY_FILE,
        ),
        ('settings.setProperty("mail.password", "{}");', "Made9Up4Test"),
        ('source.setPassword("{}");', "Sunflower42!"),
        ("CACHE_URL=redis://:{}@cache.example:6380/1", "Made9Up4Test"),
        ('const apiKey: string = "{}";', FAKE_KEY),
        ('const sortKey: string = "createdAt";', ""),
        ('event.setKey("ArrowLeft");', ""),
        ("password = getpass()", ""),
        ("the secret is patience, and the key is practice", ""),
        ("trace_id: 123e4567-e89b-12d3-a456-426614174000", ""),
        ("see AbstractSingletonProxyFactoryBean in version 2.14.1", ""),
    ],
)
def test_tagger_detects_secrets_missed_by_rules(tagger, line, secret):
    text = f"{prose(1, 30)}\n{line.format(secret)}\n{prose(2, 30)}"
    assert find_rule_matches(text) == []
    assert [text[start:end] for start, end in tagged([text], tagger)[0]] == [
        secret
    ] * bool(secret)


def test_rules_use_code_point_offsets_and_edge_case_rows_are_scanned_independently(
    spark, tagger
):
    texts = [
        f"é日😀 API_KEY\" : '{FAKE_HEX}' and x{FAKE_HEX[1:]}",
        "Token=AKIAMADEUP0000000 AKIASHORT0000 ſecret=abcdefgh toKen:1234567",
        "token=token=1234 secret =\nabcdefgh passwd:secret : abcdefgh",
        "ends in password =",
        "abcdefgh1 starts this one",
        f"{prose(0, 500_000)} {FAKE_HEX * 9000}",
        "\0",
        "",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (9, None)]
    result = find_secrets(table(spark, TEXT_SCHEMA, rows, partitions=1), tagger)
    per_row_spans = [
        (key, find_secret_spans(pa.array([text or ""]), tagger).to_pylist()[0])
        for key, text in rows
    ]
    assert sorted(map(repr, per_row_spans)) == sorted(
        repr(tuple(row.asDict(True).values())) for row in result.collect()
    )
    for (_, text), (_, spans) in zip(rows, per_row_spans):
        assert [
            tuple(span.values()) for span in spans if span["kind"] != "tagged"
        ] == find_rule_matches(text or "")


def test_redaction_merges_overlapping_spans(spark, tagger):
    rows = [
        (1, f'é token = "{FAKE_HEX}" and demo_{FAKE_KEY}'),
        (2, FAKE_HEX),
        (3, "Clean."),
        (4, None),
    ]
    expected = [
        (1, 'é token = "[SECRET]" and [SECRET]'),
        (2, "[SECRET]"),
        (3, "Clean."),
        (4, ""),
    ]
    assert_rows_equal(
        redact_secrets(table(spark, TEXT_SCHEMA, rows), tagger).drop("spans"), expected
    )


def test_tagger_save_load_round_trip(spark, tagger, tmp_path):
    rng = random.Random(3)
    path = str(tmp_path / "tagger.json")
    texts = [
        generate_example(Example(prose(key, 20), []), rng).text for key in range(200)
    ]
    save_tagger(spark, tagger, path)
    assert (
        tagged(texts, load_tagger(spark, path)) == tagged(texts, tagger) != [[]] * 200
    )


def test_tagger_learns_custom_format_from_labelled_examples_with_empty_corpus(spark):
    empty_df = table(spark, TEXT_SCHEMA, [])
    examples = [
        Example(f"door pin {pin} works", [(9, 13)]) for pin in range(1000, 1100)
    ]
    tagger = fit_tagger(empty_df, examples, passages=500)
    assert tagged(["my door pin 4711 now", "room 4711"], tagger) == [[(12, 16)], []]
    assert find_secrets(empty_df, tagger).collect() == []


def test_document_secrets_query_preserves_rule_spans_and_flags_no_clean_documents(
    spark, usual_dir
):
    result = queries.document_secrets(spark, usual_dir)
    assert "Exchange" not in get_query_plan(result)
    texts = dict(
        queries.read_table(spark, usual_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = result.collect()
    assert len(rows) == len(texts) and any(row.n_tagged for row in rows)
    for row in rows:
        rule_spans = find_rule_matches(texts[row.doc_id], group=0)
        formatted_spans = [":".join(map(str, span)) for span in rule_spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in rule_spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("tagged")
        ] == formatted_spans
        assert bool(row.n_tagged) == bool(rule_spans)


def test_document_secrets_query_reports_full_assignment_span_but_filters_on_value_length(
    spark, tmp_path
):
    rows = [
        (1, f'é Token = "{FAKE_HEX}"'),
        (2, "password: 1234567"),
        (3, "apikey=AKIAMADEUP000000"),
        (4, None),
    ]
    table(spark, TEXT_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 1, 0, 1, "assign:2:43,hex:11:43"),
        (2, 0, 0, 0, ""),
        (3, 1, 1, 0, "assign:0:23,access:7:23"),
        (4, 0, 0, 0, ""),
    ]
    result = queries.document_secrets(spark, str(tmp_path)).drop("spans", "n_tagged")
    assert_rows_equal(
        result,
        [
            (*counts, hashlib.sha256(spans.encode()).hexdigest())
            for *counts, spans in expected
        ],
    )
