import re
from collections import Counter
from html import unescape

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.markup import PageOutline
from tallyhouse.llm.queries import main_texts
from tallyhouse.llm.style_tree import extract_main_text
from tests.llm.corpus import (
    collect_by_id,
    collect,
    make_random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"<>/\"'= x&",
    "<p>",
    "</p>",
    "<li>",
    "<td>",
    "<a href>",
    "<main>",
    "</div>",
    "<!--",
]


def run_extraction(spark, rows):
    schema = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    return extract_main_text(with_conflicting_columns(table(spark, schema, rows)))


def make_unlabelled_page(page_id: int) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from main content."""
    return f"""<div><div>Home Products About</div><div>Welcome to the best site there is</div></div>
        <div><h2>Title {make_random_text(3, page_id)}</h2><p>{make_random_text(60, page_id)}<p>Thanks for reading.</div>
        <div><div>{make_random_text(40, "small print")}</div><div>Served in {page_id} ms</div></div>
        <div><a href=/{page_id}>{make_random_text(6, -page_id)}</a></div>"""


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>c<br>d &amp;lt; &#233;&nbsp;\n e<p>f", ["abc d &lt; é e", "f"]),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- <p>x -->1 < 2',
            ["1 < 2"],
        ),
        (
            '<DIV title="a>b">x<ul><li>y<li>z</ul>w</div></span>v',
            ["x", "y", "z", "w", "v"],
        ),
        ("<title>t</title>kept<!-- never closed", ["kept"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [text for _, text in PageOutline("host", html).blocks] == blocks


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_produces_valid_outline(fragments):
    outline = PageOutline("host", "".join(fragments))
    assert all(node.parent < index for index, node in enumerate(outline.nodes) if index)


def test_learns_template_per_site(spark, at_scale):
    rows = [
        (page_id, f"https://Big.test/{page_id}", make_unlabelled_page(page_id))
        for page_id in range(12)
    ]
    result = collect_by_id(
        run_extraction(
            spark, [*rows, (12, "https://lone.test/", make_unlabelled_page(12))]
        ),
        "page_id",
    )
    for page_id in range(12):
        assert (
            result[page_id]["text"]
            == f"Title {make_random_text(3, page_id)} {make_random_text(60, page_id)} Thanks for reading."
        )
    assert "Welcome" in result[12]["text"]


def test_uses_semantic_markup_when_template_cannot_be_inferred(spark):
    def make_page(page_id: int) -> str:
        return f"""<form><header>Site</header><div class="cookieNotice">We use {page_id}</div><nav>Menu</nav>
            <div class="page has-sidebar"><article><header><h1>Title</h1></header><p>A <a href=x>linked</a> story
            <span class="ad">Buy {page_id}</span> ends.<p hidden>No</p><div id="comments"><article>{make_random_text(80, page_id)}
            </article></div></article><div>Today is {page_id}</div><aside>More</aside></div></form>"""

    rows = [
        (0, "http://lone.test", make_page(0)),
        *((n, "http://mirror.test", make_page(n)) for n in range(1, 30)),
    ]
    assert {row["text"] for row in collect(run_extraction(spark, rows))} == {
        "Title A linked story ends."
    }


def test_removes_page_specific_text_outside_article(spark):
    def make_article_parts(page_id: int) -> list[str]:
        return [
            make_random_text(num_words, (page_id, num_words))
            for num_words in (4, 15, 40, 30, 20)
        ]

    def make_page(page_id: int) -> str:
        comments = "".join(
            f"<div class=k><p>{make_random_text(35, (page_id, n))}</div>"
            for n in range(4)
        )
        article_template = "<h1>{}</h1><div class=b>{}</div><div class=c><p>{}<p>{}</div><div class=c><p>{}</div>"
        return f"<div class=a>{make_random_text(9, page_id)}</div><div>{article_template.format(*make_article_parts(page_id))}<div>{comments}</div></div>"

    result = collect(
        run_extraction(
            spark,
            [(page_id, "http://site.test", make_page(page_id)) for page_id in range(5)],
        )
    )
    assert all(
        row["text"] == " ".join(make_article_parts(row["page_id"])) for row in result
    )


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(50_000, 0)
    cases = [
        (None, None, ""),
        ("", "", ""),
        (None, "plain", "plain"),
        ("u", "<nav>only</nav>", ""),
    ]
    cases += [("v", "<p>twice", "twice")] * 5 + [
        ("w", f"<p>{long_text}", long_text),
        ("x", "<div>" * 3000 + "deep", "deep"),
    ]
    result = collect(
        run_extraction(spark, [(None, url, html) for url, html, _ in cases])
    )
    assert Counter((row["url"], row["html"], row["text"]) for row in result) == Counter(
        cases
    )
    assert collect(run_extraction(spark, [])) == []


def test_report_matches_reference(spark, medium_dir):
    expected = []
    for page in read_sample_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(main_texts(spark, medium_dir).collect()) == sorted(expected)
