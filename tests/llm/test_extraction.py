"""Tests for wrapper induction and article extraction on synthetic sites with malformed HTML."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import sorted_tuples
from tests.llm import invented
from tests.llm.invented import generate_text
from tillsight.llm import markup, wrappers
from tillsight.llm.article import find_article_positions
from tillsight.llm.extraction import extract_main_text, infer_wrappers

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article>{title}{body}"
    "<aside>{ad}</aside><footer>{notice}</footer></article><section id=comments>{comments}"
    "</section></main><form><p>{notice}</p></form><footer>{ad}</footer>",
    "classes": "<div class='page has-sidebar'><div class=topMenu>{menu}</div><div class=cookie-bar>"
    "{notice}</div><div id=post-{n}>{title}{body}<div class=ad_slot>{ad}</div></div>"
    "<div class=sidebar><p>{teaser}</p></div><div class=comments>{comments}</div></div>",
    "opaque": "<div class=q1>{menu}</div><div class=q2><p>{notice}</p></div><div class=q3>{title}"
    "<div class=q4>{body}<div class=q5>{ad}</div></div><div class=q6>{comments}</div></div>"
    "<div class=q7><p>{teaser}</p>{menu}</div>",
    "inset": "<div class=k1>{title}{body}<p class=k2>{notice}</p>{menu}"
    "<div class=k3>{comments}</div></div>",
    "bare": "<div>{menu}</div><div><p>{notice}</p></div><div>{title}{body}</div><div>{ad}</div>",
    "table": "<table><tr><td>{notice}<tr><td>{menu}<td>{title}{body}<td>{ad}"
    "<tr><td>{notice}</table>",
    "form": "<form id=all><div>{menu}</div><div class=t>{title}{body}</div><p>{notice}</p></form>",
}

# Layouts with misleading tags or classes, or with the article split across containers.
MISLEADING_LAYOUTS = {
    "own header": "<article><header>{h1}<p>{user}</header>{body}</article><footer>{teaser}",
    "modifier class": "{h1}<div class='text with-sidebar'>{body}</div><aside><p>{teaser}</aside>",
    "state class": "<article class='post comments-open tag-social'>{h2}{body}</article>",
    "teaser article": "<div class=a>{h1}{body}</div><div class=b><article><p>{teaser}</div>",
    "long comments": "<div class=a>{h1}<div class=b>{body}</div></div><div><ul>{comments}</div>",
    "unnamed advert": "<div class=a>{h1}{opening}<div class=b>{teaser}</div>{closing}</div>",
    "line breaks": "<div class=a>{menu}</div>{h2}<div class=b>{lines}</div><div class=c>{teaser}",
    "table cell": "<table><tr><td>{menu}<td>{title}<br>{lines}<td>{teaser}</table>",
    "lead": "<div class=a>{h1}{opening}<div class=b>{closing}</div></div><div class=c><p>{teaser}",
    "two halves": "<div class=a>{h1}<div class=b>{opening}</div>{menu}<div class=c>{closing}</div>",
    "no container": "{h1}{body}<div class=a><p>{teaser}</p>{menu}</div>",
    "page in a form": "<form><div>{menu}</div><div class=a>{h2}{body}</div></form>",
    "page in a widget": "<div class=widget>{h2}<div>{lines}</div></div><div class=widget>{menu}",
    "unclosed link": "<ul><li><a href=/>one<li><a href=/>two</ul><div>{h1}{body}</div><p>{teaser}",
    "site name": "<div class=a><h1>Site</h1></div><div class=b>{h2}<div class=c>{body}</div></div>",
}


def make_misleading_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML and expected article text for a page with a misleading layout."""
    rng, title = random.Random(seed), f"Title {seed}"
    texts = [generate_text(rng.random(), 40) for _ in range(rng.randint(4, 7))]
    paragraphs = [f"<p>{text}</p>" for text in texts]
    midpoint = len(texts) // 2
    comments = (
        f"<li><b>user{n}</b><p>{generate_text(rng.random(), 90)}"
        for n in range(2 + seed % 9)
    )
    fragments = {
        "title": title,
        "h1": f"<h1>{title}</h1>",
        "h2": f"<h2>{title}</h2>",
        "body": "".join(paragraphs),
        "opening": "".join(paragraphs[:midpoint]),
        "closing": "".join(paragraphs[midpoint:]),
        "lines": "<br><br>".join(texts),
        "menu": "<ul><li><a href=/>one</a><li><a href=/>two</a></ul>",
        "user": f"user{seed}",
        "teaser": generate_text(rng.random(), 15),
        "comments": "".join(comments),
    }
    return MISLEADING_LAYOUTS[layout].format(**fragments), " ".join([title, *texts])


def make_site_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML and expected article text for a page with the given layout."""
    rng = random.Random(seed)
    tags = rng.choices(["p", "p", "p", "h2", "blockquote", "li"], k=rng.randint(0, 7))
    blocks = [
        (tag, generate_text(rng.random(), rng.randint(20, 60))) for tag in ["p", *tags]
    ]
    links = "".join(
        f"<li><a href=/>{generate_text(n, 2)}</a>" for n in range(3 + seed % 4)
    )
    fragments = {
        "n": seed,
        "title": f"<h1>Title {seed}</h1>",
        "body": "\n".join(
            f"<ul><li>{t}</ul>" if tag == "li" else f"<{tag}>{t}</{tag}>"
            for tag, t in blocks
        ),
        "menu": f"<ul>{links}</ul>",
        "notice": generate_text(-1, 150),
        "ad": generate_text(seed % 3, 25),
        "teaser": generate_text(rng.random(), 15),
        "comments": "".join(
            f"<div class=z><div>user{rng.random()}</div>"
            f"<p>{generate_text(rng.random(), 50)}</p></div>"
            for _ in range(seed % 5)
        ),
    }
    return LAYOUTS[layout].format(**fragments), " ".join(
        [f"Title {seed}", *(t for _, t in blocks)]
    )


def layout_of(page: str) -> tuple[wrappers.Term, list]:
    shape, runs = wrappers.extract_shape(markup.parse(page))
    return wrappers.from_shape(shape, map(wrappers.Tally.of, runs)), runs


def induce_wrapper(*pages: str) -> wrappers.Term:
    return wrappers.generalise(layout for layout, _ in map(layout_of, pages))


def extract_article_texts(*pages: str) -> list[str]:
    wrapper = induce_wrapper(*pages)
    return [
        " ".join(
            block.text
            for pos in find_article_positions(wrapper, layout)
            for block in runs[pos]
        )
        for layout, runs in map(layout_of, pages)
    ]


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>b", "<h1>a</h1><p>c"], "<h1>#text</h1><p>#slot</p>"),
        (["<h1>a</h1><p>b", "<p>b"], "(<h1>#text</h1>)?<p>#text</p>"),
        (["<div>a</div>", "<div>a</div><div>b</div>"], "(<div>#slot</div>)+"),
        (["<div>a</div><div>b</div>"] * 2, "<div>#text</div><div>#text</div>"),
        (
            ["<dt>a<dd>b", "<dt>a<dd>c<dt>a<dd>d"],
            "((<dt>#text</dt>)?(<dd>#slot</dd>)?)+",
        ),
    ],
)
def test_mismatches_become_slots_optionals_and_repeats(pages, expression):
    assert induce_wrapper(*pages).expression() == f"<body>{expression}</body>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P>a<b>b</b>\n c<br>d &amp;amp; &#x1F642;&eacute;&nbsp;e",
            "ab c d &amp; 🙂é e",
        ),
        (
            "<p title='a>b'>1 < 2<!-- <p>x --><script>y='</p>'</script><style>z</style> ok",
            "1 < 2 ok",
        ),
        (
            "<article>a<span class=ad>x<span>y</span>z</span>b<p hidden>x</p></div>c<a href='",
            "a b c",
        ),
        ("<title>t</title><nav>menu</nav><article></article><div>other</div>", ""),
        ("<div>" * 5_000 + "deep", "deep"),
        ("no markup", "no markup"),
    ],
)
def test_html_is_parsed_leniently(html, text):
    assert extract_article_texts(html) == [text]


@pytest.mark.parametrize("depth", [47, 60, 5_000])
@pytest.mark.parametrize("frame", ["", "<form>"])
@pytest.mark.parametrize("layout", ["semantic", "classes"])
def test_detects_boilerplate_at_any_depth(layout, frame, depth):
    pages, expected = zip(*(make_site_page(layout, seed) for seed in range(3)))
    assert extract_article_texts(
        *("<div>" * depth + frame + page for page in pages)
    ) == list(expected)


def test_detects_deep_boilerplate_with_deeply_nested_children():
    menu = "<nav>" + "<div>menu" * 200 + "</nav>"
    page = (
        "<div>" * 200
        + f"<p>one</p>{menu}<p>two</p>"
        + "<div class=comment>reply" * 2_000
    )
    root = markup.parse(page)
    assert list(markup.iter_text_blocks(root)) == [
        "one",
        *["menu"] * 200,
        "two",
        *["reply"] * 2_000,
    ]
    assert list(markup.iter_text_blocks(root, with_furniture=False)) == ["one", "two"]
    assert extract_article_texts(page) == ["one two"]


@pytest.mark.parametrize("count", [8, 150])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_separates_articles_from_template(layout, count):
    pages, expected = zip(*(make_site_page(layout, seed) for seed in range(count)))
    assert extract_article_texts(*pages) == list(expected)


@pytest.mark.parametrize("count", [1, 3, 30])
@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_complete_articles_from_misleading_markup(layout, count):
    pages, expected = zip(
        *(make_misleading_page(layout, seed) for seed in range(count))
    )
    assert extract_article_texts(*pages) == list(expected)


@pytest.mark.parametrize("count", [1, 3, 30])
@pytest.mark.parametrize("opening", ["<div>", "<div class=k{}x>"])
def test_merges_individually_wrapped_paragraphs(opening, count):
    pages, expected = [], []
    for seed in range(count):
        lengths = [30, 90, 5, 40, 12, 60][: 4 + seed % 3]
        texts = [
            generate_text(100 * seed + i, n_words) for i, n_words in enumerate(lengths)
        ]
        body = "".join(
            f"{opening.format(i)}<p>{text}</div>" for i, text in enumerate(texts)
        )
        teaser = f"<div class=b><p>{generate_text(-1 - seed, 15)}</div>"
        pages.append(f"<div class=a><h1>Title {seed}</h1>{body}</div>{teaser}")
        expected.append(" ".join([f"Title {seed}", *texts]))
    assert extract_article_texts(*pages) == expected


def test_single_paragraph_article_excludes_short_siblings():
    byline = generate_text(1, 3)
    text = generate_text(2, 200)
    teaser = generate_text(3, 15)
    body = f"<div class=b><p>{byline}</div><div class=c><p>{text}</div><div class=d><p>{teaser}"
    assert extract_article_texts(f"<div class=a><h1>Title</h1>{body}") == [
        f"Title {text}"
    ]


def test_preserves_tables_lists_and_plain_blocks_within_article():
    blocks = [
        "<p>{}</p>" * 2,
        "<div>{}</div>",
        "<div class=wide><table><tr><td>{}<td>{}</table></div>",
        "<ol>" + "<li><b>Step</b><p>{}</p></li>" * 2 + "</ol>",
        "<div class=listing><pre>{}</pre></div>",
    ]
    texts = [generate_text(seed, 60 if seed < 2 else 8) for seed in range(8)]
    page = "<div class=a><h1>Title</h1>" + "".join(blocks).format(*texts)
    assert extract_article_texts(page) == [
        " ".join(markup.iter_text_blocks(markup.parse(page)))
    ]


@pytest.mark.parametrize("layout", ["semantic", "classes"])
@pytest.mark.parametrize("copies", [1, 50])
def test_extracts_from_markup_alone_when_pages_are_identical(layout, copies):
    page, expected = make_site_page(layout, 4)
    assert extract_article_texts(*[page] * copies) == [expected] * copies


def test_supports_multiple_layouts_per_host():
    layouts = ["semantic", "classes", "opaque", "table"]
    pages, expected = zip(
        *(make_site_page(layouts[seed % 4], seed) for seed in range(80))
    )
    assert extract_article_texts(*pages) == list(expected)


def test_wrapper_size_is_bounded_with_page_specific_markup(monkeypatch):
    monkeypatch.setattr(wrappers, "MOST_OPTIONAL_TERMS", 20)
    expected = [generate_text(seed, 30) for seed in range(200)]
    template = "<div class=top><p>{}</div><div class=css{}x><p>{}</div>"
    pages = [
        template.format(generate_text(-1), *indexed_text)
        for indexed_text in enumerate(expected)
    ]
    assert len(list(induce_wrapper(*pages).walk())) < 70
    assert extract_article_texts(*pages) == expected


def test_prefers_paragraphs_with_page_specific_classes_over_teaser(monkeypatch):
    monkeypatch.setattr(wrappers, "MOST_OPTIONAL_TERMS", 20)
    expected = [generate_text(seed, 60) for seed in range(200)]
    template = "<div class=a><p class=css{}x>{}</div><div class=b><p>{}</div>"
    pages = [
        template.format(n, text, generate_text(-1 - n, 15))
        for n, text in enumerate(expected)
    ]
    assert extract_article_texts(*pages) == expected


@pytest.mark.parametrize("parts", [1, 6])
def test_removes_notice_from_rare_template_when_wrapper_is_pruned(spark, parts):
    cases = []
    for seed in range(60):
        text = generate_text(seed, 40)
        empty_divs = "".join(f"<div class=css{seed}x{n}x></div>" for n in range(100))
        cases += [
            (
                f"<div class=main{seed}x><p>{text}</p></div><aside>{empty_divs}</aside>",
                text,
            )
        ] * 4
    for seed in range(3):
        title, text = f"Title {seed}", generate_text(1_000 + seed, 60)
        inner_html = f"<h1>{title}</h1><p>{text}<p class=k2>{generate_text(-1, 30)}<div class=v{seed}x></div>"
        cases.append((f"<div class=minor>{inner_html}</div>", f"{title} {text}"))
    rows = [
        {"page_id": n, "url": "a.org", "html": html}
        for n, (html, _) in enumerate(cases)
    ]
    pages_df = invented.create_df(spark, rows, PAGE_SCHEMA, parts)
    actual = sorted_tuples(extract_main_text(pages_df), "page_id", "text")
    assert actual == [(n, text) for n, (_, text) in enumerate(cases)]
    assert wrappers.is_pruned(
        wrappers.from_json(infer_wrappers(pages_df).first().wrapper)
    )


def test_labels_exclude_page_specific_tokens():
    root = markup.parse(
        "<h2 id=a-b></h2><div id=c8f3></div><div class='post-7 tag-x adBox'></div>"
    )
    assert [child.label for child in root.children] == ["h2", "div c", "div post ad"]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from("<div> </div> <p> <li> <h1> <article> </p> a b".split())
        ),
        min_size=1,
    )
)
def test_alignment_preserves_all_text_and_terms(tokens):
    pages = ["".join(page) for page in tokens]
    wrapper = wrappers.from_json(wrappers.to_json(induce_wrapper(*pages)))
    n_chars = sum(
        len(text)
        for page in pages
        for text in markup.iter_text_blocks(markup.parse(page))
    )
    assert sum(term.tally.characters for term in wrapper.walk()) == n_chars
    layout, runs = layout_of(pages[0])
    aligned = wrappers.apply_wrapper(wrapper, layout)
    assert sorted(pos for term in aligned.walk() for pos in term.places) == list(
        range(len(runs))
    )
    assert len(extract_article_texts(*pages)) == len(pages)


@pytest.mark.parametrize("parts", [1, 6])
def test_handles_multiple_hosts_and_edge_case_rows(spark, parts):
    cases = [
        (f"http://{name}.org/{n}", *make_site_page(name, n))
        for name in LAYOUTS
        for n in range(30)
    ]
    long_text = generate_text(5, 100_000)
    cases += [
        (None, None, ""),
        ("::", "", ""),
        ("a.org", f"<article><p>{long_text}", long_text),
        cases[0],
    ]
    rows = [
        {"page_id": n, "url": url, "html": html}
        for n, (url, html, _) in enumerate(cases)
    ]
    pages_df = invented.with_conflicting_columns(
        invented.create_df(spark, rows, PAGE_SCHEMA, parts)
    )
    actual = sorted_tuples(
        extract_main_text(pages_df), "page_id", "text", "n_chars", "host"
    )
    assert actual == [
        (n, text, len(text), "extra") for n, (_, _, text) in enumerate(cases)
    ]
    page_counts = {
        host: wrappers.from_json(w).tally.count
        for host, w in sorted_tuples(infer_wrappers(pages_df))
    }
    assert sum(page_counts.values()) == len(rows) and page_counts["bare.org"] == 30


def test_empty_input_returns_no_articles(spark):
    assert (
        sorted_tuples(extract_main_text(invented.create_df(spark, [], PAGE_SCHEMA)))
        == []
    )
