"""Tests for HTML template inference and article extraction. All pages in this module are synthetic."""

from __future__ import annotations

import random
import re
from html import unescape

import pytest

from ratinglake.llm.html_pages import Page
from ratinglake.llm.html_slots import Template, extract_article_text
from ratinglake.llm.html_templates import infer_templates, extract_articles
from ratinglake.llm.queries import page_articles, read_table
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, add_conflicting_columns

PAGE_SCHEMA = "url string, html string"


def extract_without_template(html: str) -> str:
    return extract_article_text(Page(html), Template())


def make_page_without_semantic_markup(seed: int) -> tuple[str, str]:
    """Return ``(html, article_text)`` for a page whose tags and class names don't identify the article."""
    rng = random.Random(seed)

    def generate_words(n_words: int) -> str:
        return generate_text(rng.randrange(10**9), n_words)

    article = [
        generate_words(5),
        *(generate_words(40) for _ in range(rng.randint(1, 6))),
    ]
    comments = [
        (generate_words(2), generate_words(90)) for _ in range(rng.randint(0, 5))
    ]
    comments_html = "".join(
        f'<div class="k"><div class="w">{author}</div><p>{text}</p></div>'
        for author, text in comments
    )
    html = (
        f'<ul><li>{"<li>".join(rng.sample(["Home", "News", "Shop"], 3))}</ul>'
        f'<div class="c"><p>{generate_text(1, 300)}</p><p>{generate_text(2, 30)}</p></div>'
        f'<div class="m"><h1>{article[0]}</h1><div class="box{seed}"><p>{article[1]}</p>'
        f'<div class="z">{generate_text(seed % 3, 10)}</div>{"".join(f"<p>{text}</p>" for text in article[2:])}'
        f'<p>Tell your friends about us.</p></div><div class="d">{comments_html}</div></div>'
        f'<div class="s"><p>{generate_words(25)}</p></div><div class="f">Printed on day {seed}</div>'
    )
    return html, "\n\n".join(article)


def test_extracts_sample_articles_exactly(spark, sample_dir):
    expected = []
    for page in read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "</?p>|</?h1>",
            page.html.partition("<article>")[2].partition("</article>")[0],
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(unescape(re.sub("<[^>]*>", "", x)).split()) for x in blocks),
            )
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(page_articles(spark, sample_dir), expected)


def test_template_extraction_succeeds_where_single_page_extraction_fails(
    spark, at_both_sizes
):
    site = {
        f"https://Hot.example/{seed}": make_page_without_semantic_markup(seed)
        for seed in range(60)
    }
    assert not any(
        extract_without_template(html) == article for html, article in site.values()
    )
    pages_df = make_df(
        spark, [(url, html) for url, (html, _) in site.items()], PAGE_SCHEMA
    )
    assert_same_rows(
        extract_articles(pages_df).select("url", "text"),
        [(url, text) for url, (_, text) in site.items()],
    )


def test_precomputed_template_applies_only_to_pages_from_same_host(spark):
    templates_df = infer_templates(
        make_df(
            spark,
            [
                ("http://a.example/", make_page_without_semantic_markup(n)[0])
                for n in range(30)
            ],
            PAGE_SCHEMA,
        )
    )
    html, article = make_page_without_semantic_markup(99)
    boilerplate_html = re.sub(r"<h1>.*(<p>Tell)", r'<div class="box">\1', html)
    new_pages = [
        ("http://a.example/new", html),
        ("http://a.example/hollow", boilerplate_html),
        ("http://b.example/", html),
    ]
    extracted_df = extract_articles(
        make_df(spark, new_pages, PAGE_SCHEMA), templates_df
    ).select("url", "text")
    assert_same_rows(
        extracted_df,
        zip(
            (url for url, _ in new_pages), (article, "", extract_without_template(html))
        ),
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<h1>{}</h1><section class=lead><p>{}</section><section class=body><p>{}</section>"
        "<div class=ad>Buy</div><section class=conclusion><p>{}</section>",
        "<section class=lead><h2>{}</h2><p>{}</section><section class=body><div class=inner><p>{}</div></section>"
        "<section class=conclusion><p>{}</section>",
        "<div class=m><h1>{}</h1><div class=lead><p>{}</div><div class=body><p>{}</div><div class=end><p>{}</div></div>"
        "<div class=s><p>{}</div>",
    ],
)
def test_extracts_full_article_across_multiple_containers(spark, layout):
    rows, expected = [], []
    for seed in range(12):
        texts = [
            generate_text(10 * seed + i, n_words)
            for i, n_words in enumerate((5, 20, 200, 30, 25))
        ]
        rows.append(
            (
                f"http://a.example/{seed}",
                f"{layout.format(*texts)}<div class=f>Printed on day {seed}</div>",
            )
        )
        expected.append((rows[-1][0], "\n\n".join(texts[:4])))
    assert_same_rows(
        extract_articles(make_df(spark, rows, PAGE_SCHEMA)).select("url", "text"),
        expected,
    )


def test_duplicate_articles_and_common_lines_are_not_treated_as_boilerplate(spark):
    def make_page(*blocks: str) -> str:
        return f"<div class=ad>{generate_text(len(rows), 5)}</div><article><p>{'<p>'.join(blocks)}</article>"

    rows, expected = [], []
    for seed in range(20):
        articles = {
            "copies": [generate_text(1, 30), generate_text(2, 30)],
            "lines": [generate_text(seed, 30), *[generate_text(99, 9)] * (seed < 15)],
        }
        for host, blocks in articles.items():
            rows.append((f"http://{host}.example/{seed}", make_page(*blocks)))
            expected.append((rows[-1][0], "\n\n".join(blocks)))
    assert_same_rows(
        extract_articles(make_df(spark, rows, PAGE_SCHEMA)).select("url", "text"),
        expected,
    )


def test_tokens_in_varying_order_are_not_inferred_as_template(spark):
    blocks = [generate_text(seed, 10) for seed in range(4)]
    texts = [
        [*random.Random(seed).sample(blocks, 4), generate_text(10 + seed, 10)]
        for seed in range(12)
    ]
    pages_df = make_df(
        spark,
        [("http://a.example/", f"<div><p>{'<p>'.join(text)}</div>") for text in texts],
        PAGE_SCHEMA,
    )
    assert_same_rows(
        extract_articles(pages_df).select("text"),
        [("\n\n".join(text),) for text in texts],
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt; &#233;&#x1F600; <i>c</i>d \n\t e<br>f<br> <br>g",
            "a &amp; <b> é😀 cd e f\n\ng",
        ),
        (
            '<p title="a > b">1 < 2<!-- <p>x --><script>"</p><p>x"</SCRIPT > and 3',
            "1 < 2 and 3",
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>three<td>four</table>",
            "one\n\ntwo\n\nthree\n\nfour",
        ),
        (
            "<title>x</title><nav>menu</nav><aside>more</aside><form>Search</form><footer>end</footer>",
            "",
        ),
        (
            "<article><header><h1>Title</h1><p>byline</header><p>body<div hidden>x</div></article>",
            "Title\n\nbody",
        ),
        (
            "<article><p>short</article><div id=comments><article><p>a much longer remark</article></div>",
            "short",
        ),
        (
            '<form><div class="page has-sidebar"><h1>Title</h1><p>all in a form</div></form>',
            "Title\n\nall in a form",
        ),
        (
            "<header><h1>Site</h1></header><div><p>the text</p><a href=x>next page</a></div>",
            "the text",
        ),
        (
            "<table><tr><td>side column<td><h1>Title</h1>the text<br><br>goes on</table>",
            "Title\n\nthe text\n\ngoes on",
        ),
        (
            "<div class=c1><h1>Title</h1><p>the text</div><div class=c2><p>a rather longer remark",
            "Title\n\nthe text",
        ),
        ("<header><h1>Site</h1><p>and its motto</header><main></main>", ""),
        (
            "<div><button>Menu</div><article><p>the text</article><button>Top</button>",
            "the text",
        ),
        ("<article><p>one<video src=a.mp4>no player<p>two</article>", "one\n\ntwo"),
        (
            "<article><p>one</p><video><p>no player</p></video><p>two</article>",
            "one\n\ntwo",
        ),
        ("<p>one<svg><svg></svg><svg/><text>label</text></svg> two", "one two"),
        (
            "<p>one<template><template></template><p>unused</template><p>two",
            "one\n\ntwo",
        ),
        ("<p>one<object><script>'</object>code'</script></object> two", "one two"),
        (
            "<p>one <span hidden>spam <span>and</span> more</span>two <a class=ad href=x>Buy</a>",
            "one two",
        ),
        (
            "<p>one<span style='display: none'>spam<p>two <span class=comment>three</span>",
            "one\n\ntwo three",
        ),
        ("plain text", "plain text"),
        ("</div></p><p>cut <a href='x", "cut"),
    ],
)
def test_single_page_extraction(html, text):
    assert extract_without_template(html) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<",
        "<a b='",
        "<!--",
        "<script>",
        "</p>",
        "&#1",
        "1",
        "<p><video>",
        "<svg>",
        "<p><i hidden>",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert extract_without_template("<article>start &#" + piece * 100_000).startswith(
        "start"
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    rows = [
        (None, "<p>a"),
        ("nonsense", "<p>b"),
        ("http://a.example", f"<p>{long_text}"),
        ("http://a.example", ""),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, [*rows, ("http://a.example", None)] * 2, PAGE_SCHEMA)
    )
    expected = [(text, "extra") for text in ("a", "b", long_text, "", "") * 2]
    assert_same_rows(extract_articles(pages_df).select("text", "host"), expected)
    assert extract_articles(pages_df.limit(0)).isEmpty()
