"""Test wrapper inference and main text extraction on synthetic sites with known articles."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.articles import TemplateContext, extract_article_blocks
from spokehouse.llm.extraction import extract_main_text, infer_wrappers
from spokehouse.llm.html_blocks import parse_page
from spokehouse.llm.wrappers import TemplateNode, from_json, infer_page_wrapper, to_json
from tests.llm.support import prose
from tests.support import sort_rows, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
MENU_TEMPLATE = "<ul><li><a href='/'>Home</a><li><a href='/n'>{teaser}</a></ul>"
LAYOUTS = {
    "semantic": """<title>{title}</title><header><h1>The Site</h1></header><nav>{menu}</nav>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad-slot">{teaser}</div>
        <footer>{teaser}</footer></article><section id="comments">{comments}</section></main>
        <aside><p>{aside}</p></aside><form><p>Sign up</p></form><footer>{teaser}</footer>""",
    "named boxes": """<div class="page has-sidebar"><div class="cookieNotice">{teaser}</div>
        <div class="post post-17"><h1>{title}</h1><div class="entry">{body}
        <p class="x">Share this with your friends</p></div></div>
        <div class="sidebar"><p>{aside}</p></div>
        <div class="comment-list">{comments}</div></div>""",
    "meaningless names": """<div class="qa">{menu}</div><div class="qb">We use cookies.</div>
        <div class="qc"><div class="qd"><p>{aside}</p></div>
        <div class="qe"><h1>{title}</h1>{body}{menu}</div><div class="qf">{comments}</div></div>
        <div class="qg">{teaser}</div>""",
    "no names": """<div>{menu}</div><div><h1>{title}</h1>{body}{comments}</div>
        <div><p>{aside}</p></div><div>{teaser}</div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><p>{aside}
        <tr><td>{teaser}</table></form>""",
}


def build_site_page(layout: str, page_num: int) -> tuple[str, list[str]]:
    """Return a page's HTML and expected blocks. Some articles are shorter than their sidebar or comments."""
    title = prose(f"title {page_num}", 5)
    paragraphs = [
        prose(f"{page_num} {n}", 8 if page_num == 0 else 50)
        for n in range(1 + page_num % 5)
    ]
    comment_template = "<div><h4>Reader {}</h4><p>{}</p></div>"
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>",
        menu=MENU_TEMPLATE.format(teaser=prose(f"link {page_num}", 3)),
        teaser=prose(f"teaser {page_num}", 9),
        aside=prose(f"aside {page_num}", 25),
        comments="".join(
            comment_template.format(n, prose(f"c{page_num} {n}", 40))
            for n in range(page_num % 7)
        ),
    )
    return html, [title, *paragraphs]


def learn_site_wrapper(*pages: str) -> TemplateNode:
    wrapper, *other_wrappers = (infer_page_wrapper(parse_page(page)) for page in pages)
    for other in other_wrappers:
        wrapper.absorb(other)
    return from_json(to_json(wrapper))


def extract_blocks(page: str, *site_pages: str) -> list[str]:
    return extract_article_blocks(
        parse_page(page), TemplateContext(learn_site_wrapper(page, *site_pages))
    )


def test_infers_slots_and_optional_and_repeated_groups_from_mismatches():
    first_page = "<h1>One</h1><p>a<dl><dt>k<dd>v</dl><footer>Same</footer>"
    second_page = "<h1>Two</h1><h2>More</h2><p>b<p>c<dl><dt>l<dd>w<dt>m<dd>x</dl><footer>Same</footer>"
    assert learn_site_wrapper(first_page, second_page).pattern() == (
        "body[h1[#slot] h2[#fixed]? (p[#slot])+ dl[(dt[#slot]? dd[#slot]?)+] footer[#fixed]]"
    )


def test_wrapper_ignores_topic_specific_css_classes():
    pages = [
        f"<article class='tag-{topic} post'>{topic}"
        for topic in ("bikes", "rain", "docks")
    ]
    assert learn_site_wrapper(*pages).pattern() == "body[article.post[#slot]]"


@settings(max_examples=200, deadline=None, derandomize=True)
@given(streams=st.lists(st.text("23456", max_size=7), min_size=1, max_size=5))
def test_wrapper_matches_all_training_pages(streams):
    pages = [
        "".join(f"<h{level}>text</h{level}>" for level in stream) for stream in streams
    ]
    regex = re.sub(r"body\[|\[#\w+\]|[h \]]", "", learn_site_wrapper(*pages).pattern())
    assert all(re.fullmatch(regex, stream) for stream in streams)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a &amp;\n\t&#x41;<b>b</b>&eacute; <p><i>c<br>d<p> ", ["a & Abé", "c d"]),
        (
            '<script>x="</p><p>no"</script><!-- <p>no --><P title="a>b">1 < 2</P>',
            ["1 < 2"],
        ),
        (
            "<article>a<ul><li>b<li>c</ul>d</div><button>no</button></article>",
            [*"abcd"],
        ),
        (
            "<article><p>a <span class='ad'>no</span>b<p hidden>no<article>no</article>",
            ["a b"],
        ),
        (
            "<main><h1>a</h1><section><p>bb</section><section><h2>c</h2></section>",
            ["a", "bb", "c"],
        ),
        (
            "<article><p>same<p>same<table><tr><td>1<td>2</table>",
            ["same", "same", "1", "2"],
        ),
        ("<nav>no</nav><div class=ad>no</div><article></article><footer>no", []),
        ("<td>a<br>b<br> <br>c", ["a b", "c"]),
        (
            "<div><h1>a</h1><div><p>bb</div><div><p>c</div></div><div>no</div>",
            ["a", "bb", "c"],
        ),
        (
            "<div><h1>a</h1><p>short</div><div><ol><li>a longer<li>talk</div>",
            ["a", "short"],
        ),
        ("<article class=tag-social><h1>a</h1><p>b</article><nav>no no no", ["a", "b"]),
        ("<p>a <span hidden>no</span><b style='DISPLAY: none'>no</b>b", ["a b"]),
        (
            "<p>a <span class=ad><span>no</span> no</span><a class=ad href=x>no</a>b",
            ["a b"],
        ),
        ("<p>a <img hidden>b <video>no</video>c<p aria-hidden=true>no", ["a b c"]),
        (
            "<article><p>a <a href=x>b<p>the link ended above",
            ["a b", "the link ended above"],
        ),
        (
            "<div class='main with-sidebar'><h2>a</h2><p>b</div><div class=sidebar>no",
            ["a", "b"],
        ),
        (
            "<div class=sidebar-left><h1>a</h1><p>most text</div><nav>no",
            ["a", "most text"],
        ),
        ("only text", ["only text"]),
        ("<div>" * 5000 + "deep<p>down", ["deep", "down"]),
    ],
)
def test_extracts_blocks_from_single_page(html, blocks):
    assert extract_blocks(html) == blocks


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    pages=st.lists(
        st.lists(
            st.sampled_from(
                "<div> </div> <p> </p> <h1> <article> </article> <section> <li> <td> <nav> <main>"
                " <form> <header> <script> <!-- <a/href> < > &am one two".split()
            )
        ).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_handles_malformed_html(pages):
    assert all(block == block.strip() != "" for block in extract_blocks(*pages))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_articles_from_site(layout):
    pages, articles = zip(
        *(build_site_page(layout, page_num) for page_num in range(14))
    )
    assert [extract_blocks(page, *pages) for page in pages] == list(articles)


@pytest.mark.parametrize(
    ("between", "blocks"),
    [
        ("<h2>Summary</h2><h3>In short</h3>", ["Summary", "In short"]),
        ("<h2><a href='#part'>Part {n}</a></h2>", ["Part 0"]),
        ("<h2 class='section-header'>Part {n}</h2>", ["Part 0"]),
        (
            "<section><header><h2>Part {n}</h2></header><p>Text {n}</section>",
            ["Part 0", "Text 0"],
        ),
        (
            "<table><tr><th>Name<th>Age<tr><td>A{n}<td>{n}</table>",
            ["Name", "Age", "A0", "0"],
        ),
        ("<h2>See also</h2><ul><li><a href='/{n}'>Story {n}</a></ul>", []),
        ("<div><h4>Advertisement</h4><script>show()</script></div>", []),
        ("<form><h3>Subscribe</h3><input></form>", []),
        ("<h3 class='promo'>Offer {n}</h3>", []),
    ],
)
def test_heading_is_kept_or_dropped_with_its_content(between, blocks):
    texts = [
        (prose(f"title {n}", 4), prose(n, 30), prose(f"end {n}", 30)) for n in range(4)
    ]
    pages = [
        f"<article><h1>{title}</h1><p>{first}</p>{between.format(n=n)}<p>{last}</article>"
        for n, (title, first, last) in enumerate(texts)
    ]
    title, first, last = texts[0]
    assert extract_blocks(*pages) == [title, first, *blocks, last]


def test_handles_multiple_hosts_edge_cases_and_repartitioning(cluttered):
    rows, expected_texts = [], []
    for site_index, layout in enumerate(LAYOUTS):
        for page_num in range(12):
            html, blocks = build_site_page(layout, page_num)
            rows.append(
                (
                    len(rows),
                    f"https://user@Site{site_index}.example:80/{page_num}",
                    html,
                )
            )
            expected_texts.append("\n\n".join(blocks))
    long_text = prose("long", 200_000)
    rows += [
        (None, None, None),
        (-1, "no address", ""),
        (-2, "//long", f"<p>{long_text}"),
    ]
    rows += [(-3, "http://copies", "<p>é🚲 again")] * 3
    rows += [
        (-4, None, f"<p>{text}<pre>unrelated pages agree")
        for text in ("x" * 30, "y" * 30)
    ]
    expected_texts += ["", "", long_text, *["é🚲 again"] * 3]
    expected_texts += [f"{letter * 30}\n\nunrelated pages agree" for letter in "xy"]

    pages_df = cluttered(PAGE_SCHEMA, rows).repartition(7)
    expected_rows = sort_rows(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )
    assert collect_sorted_tuples(extract_main_text(pages_df)) == expected_rows
    page_counts = dict(
        collect_sorted_tuples(infer_wrappers(pages_df), "host", "n_pages")
    )
    assert page_counts == {"long": 1, "copies": 3} | {
        f"site{n}.example": 12 for n in range(5)
    }
    assert extract_main_text(pages_df.limit(0)).isEmpty()
