"""Tests for HTML wrapper induction and article extraction, using synthetic pages and comments."""

import json
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygate.llm.articles import extract_blocks, build_extraction_rules
from tallygate.llm.html_text import extract_text, infer_wrappers
from tallygate.llm.markup import parse
from tallygate.llm.wrappers import Pattern
from tallygate.session import create_local_dataframe
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal, rows

LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style>
        <script>var t = "</p><p>code";</script></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav><ul>{links}</ul></nav><!-- <p>old</p> -->
        <div class="cookie-notice">{noise}</div><main><article><header><h1>{title}</h1></header>
        {paragraphs}<div class="ad">{noise}</div><form><p>{noise}</p></form></article>
        <section id="comments"><article><p>{noise} {noise}</p></article></section></main>
        <aside>{noise}</aside><footer>{noise}</footer>""",
    "named": """<div id="topNav">{links}</div><div class="page with-sidebar">
        <div class="story post-{number}"><div class="story-header"><h1>{title}</h1></div>
        <div class="story-body">{paragraphs}</div>
        <div class="share-buttons">{noise}</div></div><div class="sidebar"><p>{noise}</p></div>
        </div><div class="site-footer">{noise}</div>""",
    "opaque": """<div class="a"><ul>{links}</ul></div><div class="b">We remember your visit.</div>
        <div class="c"><div class="d"><h1>{title}</h1>{paragraphs}<div class="e">Tell a friend</div>
        <ul class="k">{links}</ul></div><div class="f">{comments}</div></div>
        <div class="j">{noise}</div>""",
    "nameless": """<form><div><ul>{links}</ul></div><main><div><h1>{title}</h1>{paragraphs}
        {comments}</div></main><div>{noise}</div></form>""",
    "table": """<table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{paragraphs}
        <tr><td>{noise}</table>""",
    "framed": """<form id="page"><div id="topnav">{links} {noise}</div>
        <div class="content-sidebar-wrap"><div class="entry"><h1>{title}</h1>{paragraphs}</div>
        <div class="sidebar"><p>{noise}</p></div></div></form>""",
    "cluttered": """<article><h1 id="social-history">{title}</h1>{paragraphs}
        <div style="color: red; DISPLAY: none">{noise}</div><span hidden>{noise}</span>
        <ins class="adsbygoogle">{noise}</ins><div class="relatedposts">{noise}</div>
        <ol class="commentlist"><li><p>{noise}</ol><div id="disqus_thread">{noise}</div>""",
    "subheaded": """<div class="top"><h1>Site</h1></div><div class="story"><h2>{title}</h2>
        <div class="body">{paragraphs}</div></div>""",
}


def generate_page(rng, layout):
    """Return a random page's HTML and its expected article text."""
    blocks = [generate_text(rng, 5)]
    blocks += [generate_text(rng, rng.randint(8, 40)) for _ in range(rng.randint(1, 6))]
    paragraph_templates = [
        "<p>{}</p>",
        "<P>\n {} ",
        "<p><b>{}<br>",
        '<p title="a > b"><a href=/x></a>{}</p>',
    ]
    comment_template = '<div class="g"><div class="h">{}</div><p>{}</p></div>'
    html = LAYOUTS[layout].format(
        title=blocks[0],
        paragraphs="".join(
            rng.choice(paragraph_templates).format(block) for block in blocks[1:]
        ),
        links="".join(
            f'<li><a href="/">{generate_text(rng, 2)}</a>'
            for _ in range(rng.randint(2, 5))
        ),
        comments="".join(
            comment_template.format(generate_text(rng, 1), generate_text(rng, 30))
            for _ in range(rng.randint(0, 9))
        ),
        noise=generate_text(rng, 20),
        number=rng.randrange(99),
    )
    return html, "\n\n".join(blocks)


def learn_page_wrapper(pages):
    wrapper = Pattern()
    for page in pages:
        wrapper.add_page(page)
    return wrapper


def extract_page_texts(pages):
    rules = json.loads(json.dumps(build_extraction_rules(learn_page_wrapper(pages))))
    return ["\n\n".join(extract_blocks(parse(page), rules)) for page in pages]


def test_mismatches_become_slots_and_optional_or_repeated_groups():
    pages = [f"<h2>Books</h2><ul>{f'<li>title {n}' * n}</ul>" for n in range(1, 5)]
    pages.append("<h2>Books</h2><p>sale</p><ul><li>x</ul><dl><dt>a<dd>b<dt>c<dd>d</dl>")
    assert str(learn_page_wrapper(pages)) == (
        "<h2>#literal</h2> (<p>#slot</p>)? <ul>(<li>#slot</li>)+</ul> "
        "(<dl>((<dt>#slot</dt>)* (<dd>#slot</dd>)*)+</dl>)?"
    )


@given(st.lists(st.text("abcd", max_size=7), min_size=2, max_size=6))
@settings(deadline=None, database=None, max_examples=300)
def test_merged_wrapper_matches_pages_from_all_partitions(sequences):
    pages = [
        "".join(f"<p class={name}></p>" for name in sequence) for sequence in sequences
    ]
    wrapper = learn_page_wrapper(pages[::2])
    wrapper.merge(
        Pattern.from_plain(
            json.loads(json.dumps(learn_page_wrapper(pages[1::2]).to_plain()))
        )
    )
    regex = re.sub(r"<p\.|></p>| ", "", str(wrapper))
    assert all(re.fullmatch(regex, sequence) for sequence in sequences)
    repeated = {
        name for sequence in sequences for name in sequence if sequence.count(name) > 1
    }
    assert {item.label[-1] for item in wrapper.items() if item.repeated} == repeated


@pytest.mark.parametrize("layouts", [*zip(LAYOUTS), ("semantic", "opaque")], ids=str)
def test_extracts_article_without_boilerplate(layouts):
    rng = random.Random(0)
    pages, articles = zip(*(generate_page(rng, layout) for layout in layouts * 20))
    assert extract_page_texts(pages) == list(articles)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just text, 1 < 2", "just text, 1 < 2"),
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x5B57; &amp;amp; &nope;",
            "a&b <i> é字 &amp; &nope;",
        ),
        ("<p>one<br>two <i>th</i>ree</p>loose<hr>end", "one two three\n\nloose\n\nend"),
        (
            "<article><p>a<button>b</button><span class=ad>c</span>d<p>e <a href='",
            "ad\n\ne",
        ),
        (
            "<article><h1>a</h1><ul><li>b<li>c</ul><table><tr><td>d</table>",
            "a\n\nb\n\nc\n\nd",
        ),
        ("<nav>menu</nav><footer>foot</footer><script>never closed <p>x", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("<form><h1>Sign in</h1><p>Your name</p></form>", ""),
        (
            "<div><div id=a><h1>a</div><div id=b>b</div><div id=c>c c c</div>d",
            "a\n\nb\n\nc c c",
        ),
    ],
    ids=range(9),
)
def test_extracts_text_from_single_page(page, text):
    assert extract_page_texts([page]) == [text]


def test_extracts_long_page_with_unique_paragraph_ids():
    names = ["".join(letters) for letters in product("klmnopqrstuv", repeat=4)]
    assert extract_page_texts(["".join(f"<p id=x{name}>{name}" for name in names)]) == [
        "\n\n".join(names)
    ]


def test_article_shared_by_all_pages_is_not_treated_as_boilerplate():
    pages = [
        f"<div class=ad>{n}</div><article><h1>Same</h1><p>again</article>"
        for n in range(9)
    ]
    assert set(extract_page_texts(pages)) == {"Same\n\nagain"}


@given(
    st.lists(
        st.sampled_from("<|>|</|<p|<div|<li>|</div>|<a |<!--|=\"|'|&|x| ".split("|"))
    )
)
@settings(deadline=None, database=None)
def test_handles_malformed_html(fragments):
    (text,) = extract_page_texts(["".join(fragments)])
    assert text == text.strip()


@pytest.fixture(scope="module")
def crawl(spark):
    """Return pages from several hosts plus edge cases, with the article text in `expected`."""
    rng = random.Random(1)
    pages = [
        (
            f"https://user@{name.upper() if n % 2 else name}.example:80/{n}",
            *generate_page(rng, name),
        )
        for name in LAYOUTS
        for n in range(60 if name == "opaque" else 12)
    ]
    long_text = generate_text(rng, 200_000)
    pages += [
        pages[0],
        (None, *generate_page(rng, "semantic")),
        ("not a url", *generate_page(rng, "named")),
    ]
    pages += [(pages[0][0], html, "") for html in (None, "", "<nav>only a menu</nav>")]
    pages += [
        ("//long.example", f"<article><p>{long_text}", long_text),
        (None, None, ""),
    ]
    schema = "url string, html string, expected string, text int, host int, rules int"
    return create_local_dataframe(
        spark, [(*page, 1, 2, None) for page in pages], schema
    ).repartition(5)


def test_merges_wrappers_across_tasks_and_extracts_all_articles(crawl):
    wrappers = infer_wrappers(crawl)
    assert dict(rows(wrappers, "host", "pages"))["opaque.example"] == 60
    extracted = rows(extract_text(crawl, wrappers), "text", "host", "rules")
    assert_rows_equal(extracted, rows(crawl, "expected", "host", "rules"))


def test_host_without_wrapper_falls_back_to_per_page_extraction(crawl):
    pages_df = crawl.filter("url ILIKE '%semantic%'")
    wrappers = infer_wrappers(pages_df.limit(0))
    assert rows(wrappers) == []
    assert all(
        row.text == row.expected for row in rows(extract_text(pages_df, wrappers))
    )


def test_low_max_patterns_preserves_all_host_wrappers(crawl):
    wrappers = infer_wrappers(crawl, max_patterns=5)
    assert_rows_equal(
        rows(wrappers, "host", "pages"), rows(infer_wrappers(crawl), "host", "pages")
    )
    assert all(row.text == row.expected for row in rows(extract_text(crawl, wrappers)))


def assert_extracted_by_compact_wrapper(spark, pages):
    schema = "url string, html string, expected string"
    pages_df = create_local_dataframe(
        spark, [("//one.example", *page) for page in pages], schema
    ).repartition(5)
    wrappers = infer_wrappers(pages_df)
    extracted = rows(extract_text(pages_df, wrappers), "text", "expected")
    assert sum(text == expected for text, expected in extracted) == len(pages)
    ((page_count, expression),) = rows(wrappers, "pages", "expression")
    assert page_count == len(pages)
    assert expression.count("</") < 50


@pytest.mark.parametrize("layout", ["opaque", "nameless"])
def test_oversized_page_does_not_break_host_extraction(spark, layout):
    rng = random.Random(2)
    *pages, (html, article) = (generate_page(rng, layout) for _ in range(41))
    names = ["".join(letters) for letters in product("klmnopqrstuv", repeat=3)]
    html = html.replace(
        "</h1>", "</h1>" + "".join(f"<p id=x{name}>{name}" for name in names)
    )
    title, *blocks = article.split("\n\n")
    oversized_page = html, "\n\n".join([title, *names, *blocks])
    assert_extracted_by_compact_wrapper(spark, [*pages, oversized_page])


def test_per_post_classes_and_ids_do_not_break_host_extraction(spark):
    rng, pages = random.Random(3), []
    for slug in map("".join, product("klmnopq", repeat=3)):
        html, article = generate_page(rng, "opaque")
        post_html = f'<div class="d post-{slug}"><div id="promo-{slug}">{generate_text(rng, 9)}</div>'
        pages.append((html.replace('<div class="d">', post_html), article))
    assert_extracted_by_compact_wrapper(spark, pages)
