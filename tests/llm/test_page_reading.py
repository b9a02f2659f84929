"""What counts as a page's frame, and reading broken pages in linear time. All pages are made up for the tests."""

import time

import pytest

from strata.llm.site_style import main_text, read_page

ARTICLE = "<h1>Title</h1><p>Text.</p>"


@pytest.mark.parametrize(
    "page,text",
    [
        (f'<body class="page has-sidebar">{ARTICLE}</body>', "Title\nText."),
        (f'<body><article class="post category-social">{ARTICLE}</article><div class="sidebar">x</div></body>', "Title\nText."),
        (f'<html id="search"><main class="no-menu">{ARTICLE}</main></html>', "Title\nText."),
        ('<article><h2 id="related-work">Related work</h2><p id="search">A.</p><h2 id="search">Search</h2></article>', "Related work\nA.\nSearch"),
        ('<article><p>A.</p><article class="comment"><p>Reader says.</p></article></article>', "A."),
        ('<article><p>A.</p><p class="advert">Buy.</p></article>', "A."),
        ("<div><p>One</p><p>Two</p></div><div cla", "One\nTwo"),
        ("<p>a < b and c<d</p>", "a < b and c"),
        ('<p title="it>One</p><p>Two</p>', "One\nTwo"),
        ("<p>One<!-- no end <p>Two", "One"),
        ("<p>One<select><p>Two", "One\nTwo"),
        ("", ""),
    ],
)
def test_text_of_a_page(page, text):
    assert main_text(read_page(page)) == text


def test_dropped_branches():
    page = read_page("<div><section><p>menu</p></section></div><p>text</p>")
    section = next(e for e in page.elements if e.tag == "section")
    assert main_text(page, frozenset([section.path])) == "text"


@pytest.mark.parametrize("piece", ["<div>x", "<b ", "<b", "<!x ", "<!--", "<li>x", "<i>x<td>", "<select>x", '<a "\'>', "</p>", "<b class=menu>x", "<div><b>x"])
def test_time_grows_with_length(piece):
    def seconds(n):
        start = time.perf_counter()
        main_text(read_page(piece * n))
        return time.perf_counter() - start

    seconds(1000)
    # Quadratic time would take 16 times as long, and minutes at this length.
    assert seconds(80_000) < 8 * max(seconds(20_000), 0.05)
