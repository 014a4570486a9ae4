"""Tests for main text extraction on synthetic sites with known article text."""

from __future__ import annotations

import html
import re

import pytest

from careatlas.llm.html_extraction import extract_main_text
from careatlas.llm.page_trees import (
    MAX_NODES_PER_PATH,
    serialize_page,
    deserialize_page,
)
from careatlas.llm.queries import page_main_texts
from careatlas.llm.wrappers import Wrapper
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import settings, sorted_rows

# Only the first layout has semantic markup. The others rely on page alignment to identify the main content.
LAYOUTS = {
    "declared": """<header><h1>The Site</h1></header><nav>{menu}</nav><div class="cookieBar">We use cookies</div>
        <form><main><article><header><h1>{title}</h1></header>{body}<div class="ad-slot">{advert}</div>
        <form>Sign up {advert}</form><section id="comments"><article><p>{comment}</p></article></section></article>
        </main></form><aside>{advert}</aside><footer>All rights reserved</footer>""",
    "unnamed": """<div>The Site</div><div>{menu}</div><div>{advert}</div><div><div><h1>{title}</h1>{body}
        <p>Tell your friends about us</p></div><div><h3>Readers say</h3><div>{comment}</div></div></div>
        <div>All rights reserved</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1><div>Printed on recycled pixels</div>{body}<td>{advert}
        <tr><td>All rights reserved</table>""",
    "headline apart": """<div class="x1"><div class="q"><h1>{title}</h1></div><div class="z">{body}</div>
        <div class="k">{advert}</div></div><div class="y"><p>{terms}</p></div>""",
}


def generate_page(layout, seed):
    title = generate_text(seed, 5)
    paragraphs = [generate_text(100 * seed + i, 40) for i in range(2 + seed % 4)]
    page = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="".join(
            f"<li><a href=/{i}>{generate_text(seed + i, 2)}</a>"
            for i in range(3 + seed % 3)
        ),
        advert=generate_text(-seed - 1, 8),
        comment=generate_text(seed + 7000, 25),
        terms=generate_text(99_999, 400),
    )
    return f"<html><head><title>{title}</title><body>{page}", "\n".join(
        [title, *paragraphs]
    )


def extract_main_texts(*pages):
    parsed = [deserialize_page(serialize_page(page)) for page in pages]
    return list(map(Wrapper(parsed).main_text, parsed))


def extract_article_text(page):
    blocks = re.split(
        "</?(?:h1|p|br)>",
        re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("count", [3, 20])
def test_template_is_removed(layout, count):
    pages, articles = zip(
        *(generate_page(layout, seed) for seed in range(1, count + 1))
    )
    assert extract_main_texts(*pages) == list(articles)


def test_duplicate_articles_are_not_treated_as_template():
    page, article = generate_page("declared", 1)
    edited_page = page.replace("</p>", " more</p>", 1)
    assert extract_main_texts(page, page, page, edited_page)[:3] == [article] * 3


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        (
            f"plain  &amp;\n simple &eacute;&#x41;&#{'9' * 5000};&nbsp;&amp",
            "plain & simple éA\ufffd &",
        ),
        ("<p>a<b>b<p>c</b>d<br>e</i></div><ul><li>f<li>g</ul>h", "ab\ncd\ne\nf\ng\nh"),
        (
            '<p>a<script>x="</p>"</script> b<!-- c --><style>p{}</style><span hidden>d</span><![if x]><![?]>',
            "a b",
        ),
        ('<p>cut off <a href="x', "cut off"),
        ("<div>" * 5000 + "deep<script>x</script><p>er", "deep\ner"),
        (
            "".join(f"<h2>{n}</h2><div><p>p{n}</div>" for n in range(5000)),
            "\n".join(f"{n}\np{n}" for n in range(5000)),
        ),
    ],
    ids=["empty", "references", "unclosed", "unseen", "cut off", "deep", "long"],
)
def test_malformed_and_extreme_markup(page, text):
    assert extract_main_texts(page, page) == [text, text]


def test_nested_lists_have_bounded_node_count_and_preserve_text():
    def build_nested_divs(name, depth):
        inner_html = (
            "".join(build_nested_divs(f"{name}.{i}", depth - 1) for i in range(20))
            if depth
            else name
        )
        return f"<div>{inner_html}</div>"

    pages = [
        f"<div>The Site</div>{build_nested_divs(name, 3)}<div>All rights reserved</div>"
        for name in "abc"
    ]
    assert (
        len(list(deserialize_page(serialize_page(pages[0])).root.walk()))
        < 3 * MAX_NODES_PER_PATH
    )
    assert extract_main_texts(*pages) == [
        "\n".join(re.findall(r"[abc][.0-9]+", page)) for page in pages
    ]


def generate_div_only_page(seed, num_siblings, num_links):
    paragraphs = [generate_text(1000 * seed + i, 12) for i in range(num_siblings - 2)]
    menu = " ".join(
        f"<a href=/{i}>{generate_text(-i - 1, 3)}</a>" for i in range(num_links)
    )
    return "".join(
        f"<div>{block}</div>" for block in [menu, *paragraphs, "All rights reserved"]
    ), "\n".join(paragraphs)


@pytest.mark.parametrize("links", [3, 60])
@pytest.mark.parametrize("siblings", [32, 33, 200])
@pytest.mark.parametrize("long_pages", [1, 9, 10])
def test_removes_menu_and_footer_regardless_of_sibling_count(
    long_pages, siblings, links
):
    sizes = [6] * (10 - long_pages) + [siblings] * long_pages
    pages, articles = zip(
        *(
            generate_div_only_page(seed, size, links)
            for seed, size in enumerate(sizes, 1)
        )
    )
    assert extract_main_texts(*pages) == list(articles)


@pytest.mark.parametrize("siblings", [25, 26])
def test_removes_menu_and_footer_regardless_of_node_count_across_sections(siblings):
    sizes = [*[6] * 9, siblings]
    page_sections = [
        [generate_div_only_page(5 * seed + i, size, 3) for i in range(5)]
        for seed, size in enumerate(sizes, 1)
    ]
    pages = [
        "".join(f"<section>{markup}</section>" for markup, _ in sections)
        for sections in page_sections
    ]
    assert extract_main_texts(*pages) == [
        "\n".join(text for _, text in sections) for sections in page_sections
    ]


@pytest.mark.parametrize("teasers", [31, 32])
def test_extracts_article_regardless_of_teaser_count(teasers):
    articles = [generate_text(seed, 400) for seed in range(1, 6)]
    pages = [
        f"<div><p>{article}</div>"
        + "".join(f"<div>Story {page_index}.{i}</div>" for i in range(teasers))
        for page_index, article in enumerate(articles)
    ]
    assert extract_main_texts(*pages) == articles


def test_frequent_value_in_long_lists_is_not_treated_as_template():
    lists = [
        [f"{step}.{i}" if i % step else "n/a" for i in range(1, 100)]
        for step in (7, 11, 13, 17, 23)
    ]
    pages = ["".join(f"<div>{value}</div>" for value in values) for values in lists]
    assert extract_main_texts(*pages) == ["\n".join(values) for values in lists]


def test_articles_are_extracted_exactly(spark, medium_data):
    articles = sorted(
        (page_id, url, extract_article_text(page))
        for page_id, url, page in read_rows(medium_data, "pages")
    )
    assert sorted_rows(page_main_texts(spark, medium_data)) == [
        (*row, len(row[2])) for row in articles
    ]


def test_articles_are_extracted_without_semantic_markup(spark, tmp_path, medium_data):
    pages = read_rows(medium_data, "pages")
    non_semantic_pages = [
        (page_id, url, re.sub('(nav|article|footer|div class="ad")>', "div>", page))
        for page_id, url, page in pages
    ]
    text_by_id = {
        row.page_id: row.text
        for row in page_main_texts(
            spark, write_corpus(tmp_path, pages=non_semantic_pages)
        ).collect()
    }
    assert sum(
        text_by_id[page_id] == extract_article_text(page) for page_id, _, page in pages
    ) > 0.98 * len(pages)


def test_preserves_all_pages_with_host_skew_and_edge_case_rows(spark):
    skewed_rows = [
        (page_id, f"https://Big.example/{page_id}", *generate_page("unnamed", page_id))
        for page_id in range(1, 200)
    ]
    edge_case_rows = [
        (None, None, None, ""),
        (300, "https://big.example/", "", ""),
        *[(301, "no url", "<p>alone", "alone")] * 2,
    ]
    pages_df = spark.createDataFrame(table("pages", skewed_rows + edge_case_rows))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = extract_main_text(
            with_conflicting_columns(pages_df, "text"), cohort_pages=8
        )
        result_rows = result_df.select("page_id", "text").collect()
        assert_conflicting_columns_preserved(result_df)
    assert sorted(map(tuple, result_rows), key=str) == sorted(
        ((row[0], row[3]) for row in skewed_rows + edge_case_rows), key=str
    )
