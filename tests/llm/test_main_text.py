import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lootlens.llm import queries
from lootlens.llm.html_outline import PageParser
from lootlens.llm.main_text import (
    extract_main_text,
    count_host_path_votes,
    page_outlines,
)
from lootlens.llm.page_layout import PageLayout, hash_paths
from tests.compare import assert_rows_equal
from tests.llm.samples import prose, table

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# All pages, ads and user comments are synthetic.
FIRST = prose(1, 40)
SECOND = prose(2, 30)
NOISE = prose(3, 12)
TITLE = "<h1>The title</h1>"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
POST = f"<h2>The title</h2>{BODY}"
LINKS = "".join(f'<li><a href="/{n}">Link {n}</a>' for n in range(6))
COMMENTS = f"<p>{prose(4, 90)}</p>" * 5
LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{TITLE}{BODY}<aside>{NOISE}</aside>"
    f"<footer>{NOISE}</footer></article><section id=comments><article>{COMMENTS}</article></section></main>",
    "named boxes": f'<div id="topBar" class="siteHeader">{NOISE}</div><div class="cookie-notice">{NOISE}</div>'
    f'<div class="post post-17 comments-open">{TITLE}<div class="entry">{BODY}<div class="ad_2">{NOISE}</div></div>'
    f'<div class="comment-list">{COMMENTS}</div></div>',
    "nameless boxes": f"<div><ul>{LINKS}</ul></div><div><div>{TITLE}{BODY}</div><div>{NOISE}</div></div><p>{NOISE}",
    "a table": f"<table><tr><td><ul>{LINKS}</ul><td>{TITLE}{FIRST}<br>\n<br>{SECOND}<tr><td>{NOISE}</table>",
    "a form around all": f'<form><div class="sidebar-layout"><div class=x>{TITLE}{BODY}</div></div><button>Go</button>',
    "an interrupted article": f"{TITLE}<div class=part>{FIRST}</div><div class=z>{NOISE}</div><div class=part>{SECOND}",
    "sections": f"<article><header>{TITLE}<p>By someone</header><section>{FIRST}</section><section>{SECOND}</section>"
    f"<ul>{LINKS}</ul><form><p>{NOISE}</form></article>",
    "no containers": f"<html><head><title>Tab</title><style>p{{}}</style></head><body>{TITLE}{BODY}",
    "a frame named after its sidebar": f'<div class="layout sidebar-right"><article>{POST}</article></div><p>{NOISE}',
    "an article named after its section": f'<article class="story section-social">{POST}</article><div>{NOISE}</div>',
    "a form around a lesser title": f"<form><div>{POST}</div><button>Go</button></form>",
    "a widget": f'<div><h1>The name of the site</h1></div><div class="widget Blog">{POST}</div>'
    f"<div class=widget><h2>About</h2>{NOISE}</div><div class=comments>{COMMENTS}</div>",
    "a lead beside the body": f"<div>{TITLE}<div class=x>{FIRST[:9]}</div></div><div><h2>The title</h2>"
    f"<div class=lead>{FIRST}</div><div class=ad>{NOISE}</div><div class=body><p>{SECOND}</div></div>",
    "a body named like a widget": f"<article><header>{TITLE}</header><div class=text-widget>{BODY}</div></article>",
}


def extract_text(markup: str) -> str:
    return PageLayout(*PageParser().read(markup)).extract()[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_text(LAYOUTS[layout]) == f"The title\n\n{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p> a\n\t b&nbsp;c &amp;lt; &#233;&#x65E5; &copy </p>", "a b c &lt; é日 ©"),
        (
            "<p>un<b>bro</b>ken <a href='/x'>link</a><br>on<P><i>next",
            "unbroken link on\n\nnext",
        ),
        (
            '<p title="a>b">1 < 2 <!-- <p>no --> and 3 > 2<script>x="</p>"</script >.',
            "1 < 2 and 3 > 2.",
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<svg/>f<span style='display: none'>g</p><p>h",
            "aef\n\nh",
        ),
        (
            "<article><h2 id=related-work>Work</h2><ul><li>a<li>b</ul><pre>c\n d</pre>",
            "Work\n\na\n\nb\n\nc d",
        ),
        (
            "<div class=post><div class=post-header><h1>a</h1>by b</div><h2 class=header>c</h2>d",
            "a\n\nc\n\nd",
        ),
        (
            "<div class=x3ad9f><pre>x <span class=comment># y</span></pre></div><div class=ad1>Buy now</div>",
            "x # y",
        ),
        (
            "<p>The <span class=search-hit>river</span> <em class=alert>rose</em><i class=ad>!</i>.",
            "The river rose.",
        ),
        (
            "<article><section id=related-work>a</section><p class=share-price>b",
            "a\n\nb",
        ),
        ("<article><p>a<table><tr class=header><th>b", "a\n\nb"),
        (
            "<article>a<div class=related-posts>b</div><p class=share>c</p><div class=xy-comments>d</div>",
            "a",
        ),
        (
            f"<h1>a</h1><div class=lead>b</div><div class=body>{FIRST}</div>",
            f"a\n\nb\n\n{FIRST}",
        ),
        (f"<div><h1>a</h1><div>b</div><div>{FIRST}</div></div>", f"a\n\nb\n\n{FIRST}"),
        (
            f"<div class=ad>{FIRST}</div><div class=sidebar>{COMMENTS}</div><article>a</article>",
            "a",
        ),
        (
            f"<div><h1>a</h1><div class=lead>b</div><div><h2>c</h2>{FIRST}</div></div>",
            f"a\n\nb\n\nc\n\n{FIRST}",
        ),
        (
            f"<div><div class=brand><h1>Site</h1></div><div>Slogan</div><div>{FIRST}</div></div>",
            FIRST,
        ),
        (
            f"<div class=sidebar-left><h2>a</h2>{FIRST}</div><article>A teaser.</article>",
            f"a\n\n{FIRST}",
        ),
        (
            "<article><section id=discussion>a</section><section id=binary-search>b</section>",
            "a\n\nb",
        ),
        (
            "<article>a<section id=related>b</section><p class=social-share-v2>c<p class=cookie-law-info>d",
            "a",
        ),
        (
            f"<div><div class=title>a</div><div class=lead>b</div><div>{FIRST}</div></div>",
            f"a\n\nb\n\n{FIRST}",
        ),
        (f"<div class=cookie-notice>{NOISE}</div>", ""),
        ("<nav>menu</nav><article></article><footer>small print</footer>", ""),
        ("</div></p>plain<script>never closed", "plain"),
    ],
)
def test_converts_markup_to_plain_text_blocks(markup, text):
    assert extract_text(markup) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<a ",
        "<!--",
        '<a b="',
        "<script ",
        "</b>",
        "<br> ",
        "<span hidden>",
        "&",
    ],
)
def test_parses_repeated_malformed_markup_in_linear_time(piece):
    assert extract_text("<p>Text.</p>" + piece * 50_000).startswith("Text.")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(re.findall(r"<[^>]*>|\w+ ", "".join(LAYOUTS.values()))),
        max_size=30,
    ).map("".join)
)
def test_extraction_at_best_path_matches_default_extraction(markup):
    layout = PageLayout(*PageParser().read(markup))
    if path := layout.best_path():
        steps, parents, (best, *others) = layout.outline()
        path_hashes = hash_paths(steps, parents)
        assert layout.extract(path_hashes[best]) == (layout.extract()[0], path)
        assert len(
            {path, *(layout.extract(path_hashes[other])[1] for other in others)}
        ) == 1 + len(others)


def test_host_vote_corrects_misscored_page(spark):
    def make_page(page_id, article):
        return f'<div class="k page-{page_id}"><div class=m>{article}</div><div class=n>{NOISE}</div></div>'

    articles = [FIRST, SECOND, FIRST, "Brief.", ""]
    rows = [
        (page_id, f"https://A.example/{page_id}", make_page(page_id, article))
        for page_id, article in enumerate(articles)
    ]
    rows += [
        (5, "https://a.example/other", "<article>Other template.</article>"),
        (6, "//b.example", make_page(6, "Hi.")),
    ]
    pages_df = table(spark, PAGE_SCHEMA, rows)
    content_path = "body div.k.page-* div.m"
    noise_path = "body div.k.page-* div.n"
    other_path = "body article"
    votes = [
        ("a.example", content_path, 3),
        ("a.example", noise_path, 2),
        ("a.example", other_path, 1),
    ]
    assert_rows_equal(
        count_host_path_votes(pages_df), [*votes, ("b.example", noise_path, 1)]
    )
    expected = [
        *((page_id, article, content_path) for page_id, article in enumerate(articles)),
        (5, "Other template.", other_path),
    ]
    assert_rows_equal(
        extract_main_text(pages_df).drop("url"), [*expected, (6, NOISE, noise_path)]
    )
    with_prior_votes_df = extract_main_text(
        pages_df.filter("page_id = 3"), page_outlines(pages_df.filter("page_id < 3"))
    )
    assert with_prior_votes_df.first().text == "Brief."


def test_rare_template_does_not_use_common_template_path(spark):
    extra_divs = "".join(f"<div class={name}>A small box.</div>" for name in "opqrstu")
    news = f"<div class=m>{FIRST}</div><div class=n>{NOISE}</div>", FIRST, "body div.m"
    essay = (
        f"<div class=m>Teaser.</div><div class=e>{SECOND}</div>",
        SECOND,
        "body div.e",
    )
    one_off = f"<div class=m></div><article>{SECOND}</article>", SECOND, "body article"
    host_cases = [[news] * count + [essay] * 5 for count in (30, 50, 5000)]
    host_cases += [
        [news] * 50 + [(essay[0] + extra_divs, *essay[1:])] * 5,
        [news] * 50 + [essay, one_off],
    ]
    rows = [
        (page_id, f"//h{host}.example", *case)
        for host, cases in enumerate(host_cases)
        for page_id, case in enumerate(cases)
    ]
    result_df = extract_main_text(table(spark, PAGE_SCHEMA, [row[:3] for row in rows]))
    assert_rows_equal(
        result_df, [(page_id, url, text, path) for page_id, url, _, text, path in rows]
    )


def test_selects_pairwise_winner_among_multiple_override_paths(spark):
    def make_page(**text_by_class):
        return "".join(
            f"<div class={name}>{text}</div>" for name, text in text_by_class.items()
        )

    cases = [(make_page(m=FIRST, n=NOISE), FIRST)] * 40 + [
        (make_page(m="Teaser.", n=NOISE, e=SECOND), SECOND)
    ] * 3
    cases += [(make_page(m="Teaser.", n=NOISE, e="Brief."), "Brief.")]
    result_df = extract_main_text(
        table(
            spark,
            PAGE_SCHEMA,
            [(page_id, "a.example", case[0]) for page_id, case in enumerate(cases)],
        )
    )
    assert_rows_equal(
        result_df.select("page_id", "text"),
        [(page_id, text) for page_id, (_, text) in enumerate(cases)],
    )


def test_varying_css_classes_split_host_vote_only_when_they_identify_a_template(spark):
    def make_page(topic, first_text, second_text=NOISE):
        divs = (
            f'<div class="m {topic}">{first_text}</div><div class=n>{second_text}</div>'
        )
        return f'<div class="category-{topic} tag-{topic}">{divs}</div>'

    cases = [
        (make_page(topic, FIRST), FIRST)
        for topic in ("rain", "ball", "vote", "film", "food")
    ]
    cases += [
        (make_page("snow", "Brief."), "Brief."),
        *[(make_page("gallery", "Teaser.", SECOND), SECOND)] * 2,
    ]
    result_df = extract_main_text(
        table(
            spark,
            PAGE_SCHEMA,
            [(page_id, "a.example", case[0]) for page_id, case in enumerate(cases)],
        )
    )
    assert_rows_equal(
        result_df.select("page_id", "text"),
        [(page_id, text) for page_id, (_, text) in enumerate(cases)],
    )


@pytest.mark.parametrize("earlier_crawl", [False, True])
def test_counts_votes_for_all_host_templates(spark, earlier_crawl):
    cases = [
        (f"<div class=m>{FIRST}</div><div class=n>{NOISE}</div>", FIRST, "body div.m")
    ] * 30
    for name in "opqrstuvwxyz":
        cases += [(f"<div class={name}>{FIRST}</div>", FIRST, f"body div.{name}")] * 12
    cases += [
        (f"<div class=m>{NOISE}</div><div class=e>{SECOND}</div>", SECOND, "body div.e")
    ] * 10
    # The teaser is this page's highest-scoring container, so only votes from the same template can correct it.
    cases += [
        (f"<div class=m>{NOISE}</div><div class=e>Brief.</div>", "Brief.", "body div.e")
    ]
    cases += [
        ("<article>Other template.</article>", "Other template.", "body article"),
        (None, "", None),
    ]
    rows = [
        (index % 3 or None, "//a.example", *case) for index, case in enumerate(cases)
    ]
    rows += [(1, "//b.example", *cases[0])] * 2 + [(1, None, *cases[0])]
    pages_df = table(spark, PAGE_SCHEMA, [row[:3] for row in rows])
    result_df = extract_main_text(
        pages_df, page_outlines(pages_df) if earlier_crawl else None
    )
    assert_rows_equal(
        result_df, [(page_id, url, text, path) for page_id, url, _, text, path in rows]
    )


def test_handles_null_empty_duplicate_and_large_pages(spark):
    long_text = prose(0, 400_000)
    rows = [
        (1, None, None),
        (None, "", ""),
        (2, None, "<p>a"),
        (2, None, "<p>a"),
        (3, "x", f"<main>{long_text}"),
    ]
    expected = [
        (1, None, ""),
        (None, "", ""),
        (2, None, "a"),
        (2, None, "a"),
        (3, "x", long_text),
    ]
    assert_rows_equal(
        extract_main_text(table(spark, PAGE_SCHEMA, rows)).drop("path"), expected
    )
    assert extract_main_text(table(spark, PAGE_SCHEMA, [])).count() == 0


def test_query_returns_article_text_for_each_page(spark, usual_dir):
    expected = []
    for page in queries.read_table(spark, usual_dir, "pages").collect():
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, usual_dir).drop("path"), expected)
