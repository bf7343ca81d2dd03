import html
import re

import pytest
from hypothesis import given, settings, strategies

from funnelmill.llm import queries, wrapper
from funnelmill.llm.html_extraction import extract_main_text
from funnelmill.llm.page_tree import parse_page
from funnelmill.llm.wrapper import extract_site_texts

PAGES_SCHEMA = "page_id long, url string, html string, host int, `group` int, text int"
HTML_TEMPLATES = [
    "<p>{}</p>",
    "<div>{}</div>",
    "<div class=box>{}</div>",
    "<div><h2>{}</h2><p>x</p></div>",
]
BLOCKS = [template.format(text) for template in HTML_TEMPLATES for text in "xyz"]


def make_non_semantic_page(number):
    """Build a synthetic page with no semantic markup identifying the article."""
    paragraphs = "".join(
        f"<p>Story {number}, part {part}.</p>" for part in range(1 + number % 3)
    )
    offer = "<h4>Offer of the week</h4>" * (number % 2)
    return (
        f"<div>Welcome to the Gazette</div>{offer}<div><a href=x>Teaser {number}</a></div>"
        f"<div><h2>Title {number}</h2>{paragraphs}<p>Same in all.</p></div><div>All rights reserved</div>"
    )


def article_of(number):
    paragraphs = [f"Story {number}, part {part}." for part in range(1 + number % 3)]
    return "\n\n".join([f"Title {number}", *paragraphs, "Same in all."])


def test_removes_constant_nodes_and_keeps_varying_slots():
    assert extract_site_texts(
        [parse_page(make_non_semantic_page(number)) for number in range(6)]
    ) == list(map(article_of, range(6)))


def test_duplicate_articles_are_not_treated_as_boilerplate():
    pages = [
        f"<div class='ad'>Buy {number}</div><p>The one story.</p>"
        for number in range(5)
    ]
    assert extract_site_texts(list(map(parse_page, pages))) == ["The one story."] * 5


def test_removes_constant_block_inside_article():
    pages = [
        f"<article><p>Story {number}</p><div class=box>Tell a friend</div></article>"
        for number in range(3)
    ]
    assert extract_site_texts(list(map(parse_page, pages))) == [
        "Story 0",
        "Story 1",
        "Story 2",
    ]


@pytest.mark.parametrize("tag", ["main", "div"])
@pytest.mark.parametrize("count", [1, 4])
def test_teaser_in_article_tag_does_not_replace_main_content(tag, count):
    pages = [
        f"<{tag}><p>The whole of story {page}</p></{tag}><article>See {page}</article>"
        for page in range(count)
    ]
    expected = [f"The whole of story {page}\n\nSee {page}" for page in range(count)]
    assert extract_site_texts(list(map(parse_page, pages))) == expected


def test_removes_constant_teaser_next_to_main_content():
    pages = [
        f"<div><p>The whole of story {page}</p></div><article>See also</article>"
        for page in range(4)
    ]
    assert extract_site_texts(list(map(parse_page, pages))) == [
        f"The whole of story {page}" for page in range(4)
    ]


def test_keeps_varying_slot_outside_article():
    pages = [
        f"<div>Gazette</div><h1>Title {page}</h1><article>The whole of story {page}</article>"
        for page in "abc"
    ]
    expected = [f"Title {page}\n\nThe whole of story {page}" for page in "abc"]
    assert extract_site_texts(list(map(parse_page, pages))) == expected


def test_aligns_long_pages_without_truncation():
    pages = [
        "".join(f"<h2>{page} {part}</h2><div>text</div>" for part in range(5000 + page))
        for page in range(2)
    ]
    first_blocks, second_blocks = (
        text.split("\n\n") for text in extract_site_texts(list(map(parse_page, pages)))
    )
    assert first_blocks == [f"0 {part}" for part in range(5000)]
    # The last block has no match on the other page, so it cannot be identified as boilerplate.
    assert second_blocks == [*(f"1 {part}" for part in range(5001)), "text"]


@pytest.mark.parametrize("children", [20, 30, 300])
def test_removes_boilerplate_regardless_of_page_length(children):
    stories = [
        [f"Story {page}, part {part}" for part in range(children // 2)]
        for page in range(4)
    ]
    pages = [
        "".join(
            f"<div>{text}</div><div>Slogan {i}</div>" for i, text in enumerate(story)
        )
        for story in stories
    ]
    assert extract_site_texts(list(map(parse_page, pages))) == [
        "\n\n".join(story) for story in stories
    ]


@settings(max_examples=300, deadline=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(BLOCKS), min_size=1),
        min_size=2,
        max_size=2,
    )
)
def test_numpy_alignment_matches_python_alignment(pages):
    left_slots, right_slots = (
        wrapper.build_slot_tree(parse_page("".join(blocks)), 0).children
        for blocks in pages
    )
    assert wrapper._align_numpy(left_slots, right_slots) == wrapper._align_python(
        left_slots, right_slots
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;amp; <b>b\n c<br>d<p>e&#233;&nbsp;f", "a &amp; b c d\n\neé f"),
        (
            "<script>'</p>x'</script><!-- y --><title>t</title>1 < 2</div><![odd]>",
            "1 < 2",
        ),
        (
            "<header>Site</header><article><header><h1>T</h1></header>b<aside>c</aside></article>x",
            "T\n\nb",
        ),
        (
            "<main><p>Text</p><div id=userComments><article>First!</article></div><form>Name</form></main>",
            "Text",
        ),
        (
            "<form><div class=with-sidebar><h1>Title</h1><div class=sidebar>s</div></div></form>",
            "Title",
        ),
        ("<div><button><div>Press</div> me</div>Text", "Text"),
        (
            "<p hidden>a<p aria-hidden=true>b<p style='color:red; DISPLAY: none'>c<p aria-hidden=false>d",
            "d",
        ),
        (
            "<p style='visibility:hidden'>a<p style='overflow:hidden;backface-visibility:hidden'>b",
            "b",
        ),
        (
            "<p>a <span hidden>b <span>c</span> d</span>e <img aria-hidden=true>f <i hidden>g</p><p>h",
            "a e f\n\nh",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deeply nested"),
    ],
)
def test_single_page_falls_back_to_markup_heuristics(page, text):
    assert extract_site_texts([parse_page(page)]) == [text]


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.lists(
            strategies.sampled_from("<p> </p> <div> </div> <td> <a> x y <! &".split())
        )
    )
)
def test_alignment_handles_arbitrary_markup(pages):
    assert (
        len(
            extract_site_texts([parse_page("".join(tokens)) for tokens in [[], *pages]])
        )
        == len(pages) + 1
    )


def test_splits_large_host_and_keeps_edge_case_rows(spark):
    rows = [
        (number, f"https://Gazette.example:80/{number}", make_non_semantic_page(number))
        for number in range(90)
    ]
    edge_case_rows = [
        (None, None, "<p>No host"),
        (100, "junk", None),
        (101, "//a.example", "w " * 99_999),
    ] * 2
    pages_df = spark.createDataFrame(
        [(*row, 0, 0, 0) for row in rows + edge_case_rows], PAGES_SCHEMA
    )
    result_rows = extract_main_text(pages_df, group_pages=30).collect()
    expected = {number: article_of(number) for number in range(90)}
    assert len(result_rows) == 96
    assert {row.page_id: row.text for row in result_rows} == expected | {
        None: "No host",
        100: "",
        101: "w " * 99_998 + "w",
    }
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_returns_article_text_for_every_page(spark, data_root):
    result_df = queries.main_text(spark, f"{data_root}/sf0.1")
    for row in result_df.join(
        queries.read_table(spark, f"{data_root}/sf0.1", "pages"), "page_id", "right"
    ).collect():
        fragments = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", fragment)).split())
            for fragment in fragments
        )
        assert row.text == "\n\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )
