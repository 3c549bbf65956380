"""Tests for main-text extraction. The sites are synthetic."""

import re
from collections import Counter
from html import unescape
from itertools import combinations, count
from random import Random

import pytest

from mintlake.llm.extraction import ExtractionConfig, extract_main_text
from mintlake.llm.markup import parse_page
from mintlake.llm.queries import main_texts
from tests.llm.support import (
    make_dataframe,
    sort_rows,
    generate_sentence,
    read_sample_rows,
)
from tests.support import physical_plan, sample_dir, values

MENU_HTML = "".join(
    f"<div><span>{n}</span></div>" for n in ("Home", "News", "Shop", "Help")
)
BOILERPLATE_NOTICE = (
    "This little site is kept by volunteers and owes nothing to anyone."
)


def make_non_semantic_page(*paragraphs):
    """Build a page with no semantic markup to identify its main content."""
    return f"{MENU_HTML}<div>{'<br>'.join(paragraphs)}</div><div>{BOILERPLATE_NOTICE}</div>"


def extract_article_text(html):
    inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    blocks = (
        " ".join(unescape(block).split()) for block in re.split("<[^>]*>", inner_html)
    )
    return "\n".join(filter(None, blocks))


def test_extracts_sample_articles_exactly(spark):
    result = main_texts(spark, sample_dir("sf0.1"))

    assert values(result, *result.columns) == sorted(
        (page_id, url, extract_article_text(html), len(extract_article_text(html)))
        for page_id, url, html in read_sample_rows(
            "pages", "page_id", "url", "html", scale="sf0.1"
        )
    )


@pytest.mark.parametrize("shard_pages", [256, 4])
def test_template_is_detected_by_repetition_alone(spark, shard_pages):
    rng = Random(1)
    articles = [
        [generate_sentence(rng, 30), generate_sentence(rng, 2)] for _ in range(30)
    ]
    articles[1].append(articles[0][0])
    articles[2] = [generate_sentence(rng, 50_000)]
    articles += [articles[3]] * 15
    rows = [
        (n, f"https://A.example/{n}", make_non_semantic_page(*a))
        for n, a in enumerate(articles)
    ]
    other_host_rows = [
        (100, "https://b.example/", f"<p>{BOILERPLATE_NOTICE}"),
        (None, None, f"<p>{BOILERPLATE_NOTICE}"),
    ] * 2
    blank_rows = [
        (101, "https://a.example/", None),
        (102, "http://a.example", make_non_semantic_page()),
    ]
    pages = make_dataframe(spark, rows + other_host_rows + blank_rows, "pages")

    result = extract_main_text(pages, ExtractionConfig(shard_pages=shard_pages))

    expected = [(n, "\n".join(article)) for n, article in enumerate(articles)]
    expected += [(100, BOILERPLATE_NOTICE), (None, BOILERPLATE_NOTICE)] * 2 + [
        (101, ""),
        (102, ""),
    ]
    assert values(result, "page_id", "text") == sort_rows(expected)


@pytest.mark.parametrize("shard_pages", [256, 4])
def test_section_boilerplate_is_removed_regardless_of_host_size(spark, shard_pages):
    rng = Random(5)
    notice, footer, quote = (generate_sentence(rng, 15) for _ in range(3))
    # Each pair holds a page's extra content and the blocks expected to be retained from it.
    extras = [(notice, [])] * 8 + [(quote, [quote])] * 7 + [("", [])] * 100
    extras += [(f"<footer>{footer}</footer>", [])] * 7 + [(footer, [])]
    bodies = [generate_sentence(rng, 30) for _ in extras]
    cases = [
        (make_non_semantic_page(body, x), [body, *retained])
        for body, (x, retained) in zip(bodies, extras)
    ]
    cases += [cases[8]] * 3 + [(f"<article>{notice}</article>", [notice]), (None, [])]
    rows = [(n, "//a.example", html) for n, (html, _) in enumerate(cases)]
    pages = make_dataframe(spark, [*rows, (len(rows), "//b.example", notice)], "pages")

    result = extract_main_text(
        pages, ExtractionConfig(min_pages=8, shard_pages=shard_pages)
    )

    expected = [*("\n".join(blocks) for _, blocks in cases), notice]
    assert values(result, "page_id", "text") == list(enumerate(expected))


def test_text_in_article_tag_is_removed_only_if_on_nearly_all_pages(spark):
    rng = Random(3)
    quote = generate_sentence(rng, 20)
    articles = [
        [generate_sentence(rng, 20), *[quote] * (n % 2), generate_sentence(rng, 9)]
        for n in range(10)
    ]
    rows = [
        (
            n,
            "//a.example",
            f"<article><p>{'<p>'.join(article)}<p>{BOILERPLATE_NOTICE}</article>",
        )
        for n, article in enumerate(articles)
    ]

    result = extract_main_text(make_dataframe(spark, rows, "pages"))

    assert values(result, "page_id", "text") == list(
        enumerate(map("\n".join, articles))
    )


@pytest.mark.parametrize("shard_pages", [256, 4])
def test_boilerplate_tagged_on_some_pages_is_detected_on_others(spark, shard_pages):
    rng = Random(4)
    articles = [
        [generate_sentence(rng, 12), generate_sentence(rng, 30)] for _ in range(12)
    ]
    articles += [articles[2]] * 60

    def make_semantic_page(title, body):
        sidebar = f"<aside><p>{articles[1][0]}<p>{generate_sentence(rng, 8)}</aside>"
        article = f"<article><h1>{title}</h1>{body}</article>"
        return f"<nav>{MENU_HTML}</nav>{article}{sidebar}<footer>{BOILERPLATE_NOTICE}</footer>"

    html_pages = [
        make_non_semantic_page(*articles[0]),
        *(make_semantic_page(*a) for a in articles[1:]),
    ]
    pages = make_dataframe(
        spark, [(n, "//a.example", html) for n, html in enumerate(html_pages)], "pages"
    )

    result = extract_main_text(pages, ExtractionConfig(shard_pages=shard_pages))

    # The title listed in every sidebar and the article duplicated on most pages are both retained.
    assert values(result, "page_id", "text") == list(
        enumerate(map("\n".join, articles))
    )


@pytest.mark.parametrize("shard_pages", [256, 7, 1])
def test_boilerplate_removal_matches_brute_force_substring_search(spark, shard_pages):
    rng = Random(2)
    sentences = [
        generate_sentence(rng, n_words) for n_words in (1, 1, 1, 1, 2, 2, 2, 3, 3, 4, 7)
    ]
    # Every page has enough unique text to avoid being treated as a duplicate.
    pages = [
        [
            [generate_sentence(rng, 20)],
            *(rng.choices(sentences, k=rng.randint(1, 4)) for _ in range(4)),
        ]
        for _ in range(60)
    ]

    def iter_long_substrings(blocks):
        flattened = sum(blocks, [])
        for start, end in combinations(range(len(flattened) + 1), 2):
            if len(" | ".join(flattened[start:end]).split()) >= 6:
                yield range(start, end), tuple(flattened[start:end])

    def remove_boilerplate(blocks):
        repeated_positions = {
            pos
            for span, substring in iter_long_substrings(blocks)
            if page_counts[substring] >= 3
            for pos in span
        }
        positions = count()
        scores = [
            sum(
                len(s.split()) * (1 if next(positions) in repeated_positions else -1)
                for s in b
            )
            for b in blocks
        ]
        return "\n".join(
            " ".join(block) for block, score in zip(blocks, scores) if score <= 0
        )

    page_counts = Counter(
        substring
        for blocks in pages
        for substring in dict(map(reversed, iter_long_substrings(blocks)))
    )
    rows = [
        (n, "//a.example", "<p>".join(map(" ".join, blocks)))
        for n, blocks in enumerate(pages)
    ]

    result = extract_main_text(
        make_dataframe(spark, rows * 2, "pages"),
        ExtractionConfig(shard_pages=shard_pages),
    )

    expected = list(enumerate(map(remove_boilerplate, pages)))
    assert sorted((row.page_id, row.text) for row in result.collect()) == sorted(
        expected * 2
    )
    assert 20 < sum(text.count("\n") for _, text in expected) < 220
    final_plan, *_ = physical_plan(result).partition("== Initial Plan ==")
    assert (
        final_plan.count("ArrowEvalPython")
        == final_plan.count("FlatMapGroupsInArrow")
        == 1
    )


def test_duplicated_article_is_retained_regardless_of_host_size(spark):
    rng, cases = Random(6), []
    for n_pages, n_copies in (
        (2, 2),
        (10, 2),
        (11, 2),
        (11, 3),
        (1_000, 7),
        (1_000, 8),
        (1_000, 900),
    ):
        article = [generate_sentence(rng, 25), generate_sentence(rng, 12)]
        for n in range(n_pages):
            paragraphs = (
                [f"Published on day {n}", *article]
                if n < n_copies
                else [generate_sentence(rng, 30)]
            )
            html = (
                make_non_semantic_page(*paragraphs)
                if n_pages > 2
                else "<p>".join(paragraphs)
            )
            cases.append(
                (f"//{n_pages}-{n_copies}.example", html, "\n".join(paragraphs))
            )

    result = extract_main_text(
        make_dataframe(spark, [(n, *c[:2]) for n, c in enumerate(cases)], "pages")
    )

    assert values(result, "page_id", "text") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_removes_repeated_boilerplate_from_sample_without_semantic_markup(spark):
    rows = read_sample_rows("pages", "page_id", "url", "html", scale="sf0.1")
    tag_pattern = re.compile(r"<(/?)(?:article|nav|footer|div|a)\b[^>]*>")
    stripped = [
        (page_id, url, tag_pattern.sub(r"<\1div>", html)) for page_id, url, html in rows
    ]

    texts = dict(
        values(
            extract_main_text(make_dataframe(spark, stripped, "pages")),
            "page_id",
            "text",
        )
    )

    blocks = {
        n: [(url.split("/")[2].lower(), b) for b in parse_page(html).texts]
        for n, url, html in rows
    }
    page_counts = Counter(block for page in blocks.values() for block in set(page))
    word_counts = Counter()
    for page_id, _, html in rows:
        expected = extract_article_text(html).split("\n")
        actual = texts[page_id].split("\n")
        for host, block in blocks[page_id]:
            if (
                block in expected
                or page_counts[host, block] >= 3
                and len(block.split()) >= 6
            ):
                word_counts[block in expected, block in actual] += len(block.split())
    # Allow some error, since some article passages also appear on several pages of the same host.
    assert word_counts[True, False] < 0.02 * word_counts[True, True]
    assert word_counts[False, True] < 0.1 * word_counts[False, False]


def test_boilerplate_class_inside_article_is_removed_only_if_repeated(spark):
    bodies = [
        [generate_sentence(Random(n), 30), generate_sentence(Random(10 + min(n, 1)), 9)]
        for n in range(3)
    ]
    template = "<article><p>{}<div class=promo>{}</div></article>"
    rows = [(n, "//a.example", template.format(*body)) for n, body in enumerate(bodies)]

    result = extract_main_text(make_dataframe(spark, rows, "pages"))

    expected = ["\n".join(bodies[0]), bodies[1][0], bodies[2][0]]
    assert values(result, "page_id", "text") == list(enumerate(expected))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> \n c&amp;&#233;&nbsp;&lt;p&gt;<P>d", ["ab c&é <p>", "d"]),
        (
            '<title>t</title><script>"</p>"</SCRIPT ><style>p{}</style><!-- <p>x -->a',
            ["a"],
        ),
        ("<i title=\"a > b\" id=x>1 < 2</i><img alt='<p>'>", ["1 < 2"]),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            "<div class='top ad-slot'><div>x</div>y</div>a<div id=comments><p>c</div>b",
            ["a", "b"],
        ),
        ("<div class='shadow has-sidebar'>a</div><p hidden>x<p>b", ["a", "b"]),
        (
            "x<main>y<article><header>t</header>a<footer>f</footer></article></main>",
            ["t", "a"],
        ),
        ("x<div role=main>a</div><article> </article>", ["a"]),
        (
            "<ul><li class=ad>x<li>a</ul></div></b>b<svg/>c<!-- unclosed",
            ["a", "b", "c"],
        ),
        (
            "<div><a>Home</a> | <a>Shop</a></div><p>See <a>this</a>.<p>* * *",
            ["See this.", "* * *"],
        ),
        (
            "<form><main><article><a>a</a><article>comment</article></article></main>",
            ["a"],
        ),
        ("a<script>unclosed<p>x", ["a"]),
        ("<div>" * 20_000 + "a" + "<a '" * 20_000, ["a"]),
        ("<article class='post comments-open'><p>a</article>", ["a"]),
        (
            "<div class=content-sidebar-wrap><article>a</article><div class=sidebar>s s</div>",
            ["a"],
        ),
        (
            "<div class=content-sidebar-wrap><p>a b<div class=sidebar>s s s</div></div>c",
            ["a b", "c"],
        ),
        ("<form><div><article>a</article></div></form>", ["a"]),
        (
            f"<form><p>{BOILERPLATE_NOTICE}<p>{BOILERPLATE_NOTICE}</form>",
            [BOILERPLATE_NOTICE] * 2,
        ),
        ("<form>Your name <input></form><div class=ad>x</div><article></article>", []),
        (
            "<main><p>the whole story</main><article>a teaser</article>",
            ["the whole story"],
        ),
        (
            "<article><h2 id=related-work>a</h2><section id=cookie-dough>b</section>c",
            ["a", "b", "c"],
        ),
        ("<article>Use <span class='token comment'>x</span> here.", ["Use x here."]),
        (
            "<article>the story</article><article>a much longer comment</article>",
            ["the story"],
        ),
        (
            "<article>a teaser</article><article><h1>t</h1>the story</article>",
            ["t", "the story"],
        ),
        (
            "the story<div id=comments><article>a much longer comment</article></div>",
            ["the story"],
        ),
        (
            "<article>a<div class=share><a>Mail</a> it</div><ol class=comment-list><li>c c",
            ["a"],
        ),
        (
            "<nav>n&amp;</nav>x<article>a <span hidden>y</span>b</article><p><a>z</a>",
            ["a b"],
        ),
    ],
    ids=count(),
)
def test_parse_page_extracts_content_blocks(html, blocks):
    assert parse_page(html).blocks == blocks
