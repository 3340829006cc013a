"""Test HTML extraction on pages with known article text. All sites and their contents are synthetic."""

import re
from html import unescape

import pytest

from sensorloom.llm import jobs
from sensorloom.llm.html_extraction import extract_main_text
from sensorloom.llm.html_page import PageParser
from sensorloom.llm.html_template import NO_CLASS, Template, nest_classes
from tests.llm.support import (
    collect_by_id,
    kept_clashing_columns,
    generate_text,
    with_conflicting_columns,
)

# Only the last layout uses semantic markup. The others need a template to separate the article from boilerplate.
LAYOUTS = {
    "opaque": """<div class=k1>{motto}</div><div class=k2>{links}</div><div class=k3><div class=k4><h1>{title}</h1>
        {paragraphs}<div class=k5>{advert}</div><p>{plea}</p></div><div class=k6>{comments}</div></div>
        <div class=k7><p>{legal}</p></div>""",
    "bare": """<div>{motto}</div><div>{links}</div><div><h1>{title}</h1>{paragraphs}</div><div>{advert}</div>
        <div>{legal}</div>""",
    "nested": "<table><tr><td>{links}<td><h1>{title}</h1>{paragraphs}{comments}<td>{legal}</table>",
    "grid": """<div class=row><div class=col>{motto}</div><div class=col>{teaser}</div></div>
        <div class=row><div class=col><h1>{title}</h1>{paragraphs}</div><div class=col><p>{teaser}</p></div></div>""",
    "sections": "<div class=a>{links}</div><div class=b><h1>{title}</h1>{sections}</div><div class=c>{teaser}</div>",
    "forum": "<div class=a><h1>{title}</h1>{paragraphs}</div><div class=b><p>{chatter}</p></div>",
    "named": """<header><h1>{motto}</h1><nav>{links}</nav></header><div class="page has-sidebar"><main><article>
        <header><h1>{title}</h1></header><div class=entry>{paragraphs}<div class=ad-slot>{advert}</div></div>
        <footer>{plea}</footer></article><section id=comments>{comments}</section></main><aside>{legal}</aside></div>
        <form><p>Sign up</p></form>""",
}


def site(layout: str, n_pages: int) -> list[tuple[str, str, str]]:
    """Generate (URL, HTML, article text) rows. On some pages the comments or legal text are longer than the article."""
    rows = []
    for page in range(n_pages):
        blocks = [
            generate_text(100 * page + i, 6 if page % 5 == 4 else 50)
            for i in range(1 + page % 4)
        ]
        blocks += ["A line that many articles quote."] * (page % 3 == 0)
        title = generate_text(9000 + page, 4)
        comment_template = "<div class=k8><div class=k9>{}</div><p>{}</p><div class=k10>Answer</div></div>"
        comments = (
            comment_template.format(
                generate_text(page + n, 1), generate_text(500 * page + n + 50, 25)
            )
            for n in range(page % 7)
        )
        body = LAYOUTS[layout].format(
            title=title,
            paragraphs="".join(f"<p>{block}</p>" for block in blocks),
            sections="".join(
                f"<div class=s><div class=t><p>{block}</p></div></div>"
                for block in blocks
            ),
            teaser=generate_text(6000 + page, 10),
            chatter=generate_text(6500 + page, 150),
            links="".join(
                f"<a href=/{word}>{word}</a> "
                for word in generate_text(7000 + page, 12).split()
            ),
            comments="".join(comments),
            advert=generate_text(8000 + page % 3, 15),
            motto="Our site",
            plea="Please support us.",
            legal=generate_text(8100, 200),
        )
        html = f"<html><head><title>{title} - Our site</title></head><body>{body}</body></html>"
        rows.append(
            (f"https://{layout}.example/{page}", html, "\n".join([title, *blocks]))
        )
    return rows


def pages(spark, rows):
    return spark.createDataFrame(rows, "url string, html string, expected string")


def assert_extracted(spark, rows):
    result_rows = extract_main_text(
        with_conflicting_columns(pages(spark, rows), "text", "host")
    ).collect()
    assert len(result_rows) == len(rows) and all(
        map(kept_clashing_columns, result_rows)
    )
    for row in result_rows:
        assert row.text == row.expected, row.url


def test_job_extracts_every_article(spark, data_dir, table):
    rows_by_id = collect_by_id(jobs.extract_articles(spark, data_dir), "page_id")
    for page in table("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        assert rows_by_id[page["page_id"]][1:] == (page["url"], text, len(text))


@pytest.mark.parametrize("large", [False, True])
def test_templates_separate_article_from_boilerplate(spark, large, request):
    if large:
        request.getfixturevalue("at_scale")
    assert_extracted(spark, [row for layout in LAYOUTS for row in site(layout, 30)])


def test_handles_edge_case_pages(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (None, None, ""),
        ("http://a/", None, ""),
        ("http://a/", "", ""),
        (None, "<p>no address", "no address"),
    ]
    rows += [
        ("http://b/", f"<article><p>{long_text}</p></article>", long_text),
        ("http://c/", "<div>" * 20_000 + "deep", "deep"),
    ]
    rows += site("named", 1) * 10
    rows += [
        (
            "http://d/",
            "<h1>Same</h1><p>Every page is a copy.",
            "Same\nEvery page is a copy.",
        )
    ] * 10
    rows += [
        (
            "http://e/",
            "<div><div class=p>Copies</div><div class=p>too</div></div>",
            "Copies\ntoo",
        )
    ] * 10
    assert_extracted(spark, rows)


def test_handles_empty_input(spark):
    assert_extracted(spark, [])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp; b&#33; &lt;p&gt; &copy\n\t c</p>", "a & b! <p> © c"),
        (
            "<p>un<b>bro</b>ken <a href='x>y'>link</a> text<br>next<p>last",
            "unbroken link text\nnext\nlast",
        ),
        (
            "<script>if (a<b) w('</p>')</script><style>p{}</style><!-- <p>no</p> --><P>yes</P></div>",
            "yes",
        ),
        ("<p>1 < 2 <span hidden>no <span>no</span> no</span>yes", "1 < 2 yes"),
        ("<p>yes<button>no</button><p style='display: none'>no", "yes"),
        ("<ul><li>one<li>two</ul><p>cut <a href=", "one\ntwo\ncut"),
        (
            "<form><div><h1>Title</h1><p>A page wrapped in a form.</div></form>",
            "Title\nA page wrapped in a form.",
        ),
        ("<nav>menu</nav><article></article><footer>small print</footer>", ""),
        (f"<p>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(9),
)
def test_extracts_single_page_with_empty_template(html, text):
    assert Template().article(PageParser().read(html)) == text


def test_classes_must_be_ordered_and_nested():
    class_by_token = {"A": 1, "B": 1, "C": 1, "m": 2, "n": 2, "x": 3, "y": 3}

    def get_parents(tokens):
        return {
            class_id: parent
            for class_id, _, parent in nest_classes(tokens, class_by_token)
        }

    assert get_parents("Am.nmxynBC") == {1: NO_CLASS, 2: 1, 3: 2}
    assert get_parents("AmnnmBC") == {1: NO_CLASS}
    assert get_parents("AmBnxyC") == {1: NO_CLASS, 3: 1}
