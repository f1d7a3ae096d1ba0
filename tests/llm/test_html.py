"""HTML extraction on made-up pages with the usual clutter around the article."""

from __future__ import annotations

import pytest

from aerolake.llm.html import extract_pages, main_text

LONG = "The harbour was busy, and the crews, tired from the night, went home before the rain came over the hills."
CLUTTER = (f'<header><h1>Site</h1></header><nav><ul><li><a href="/">Home, news</a></li></ul></nav><div class="cookie-notice"><p>{LONG} We use cookies.</p></div>'
           f'<form><p>{LONG}</p><input></form><script>var x = "<p>no</p>";</script><style>p{{}}</style><!-- <p>no</p> -->')
AFTER = (f'<div id="comments"><p>{LONG} Nice.</p><p>{LONG} I agree, really, yes.</p></div><aside><p>{LONG}</p></aside>'
         f'<div class="related"><a href="/a">{LONG}</a></div><footer><p>(c), all rights, reserved</p></footer>')


@pytest.mark.parametrize("page, expected", [
    (f"<body>{CLUTTER}<article><h1>Ti&amp;tle</h1><p>{LONG}</p><p>Two\n  <b>bold</b>&nbsp;x</p></article>{AFTER}", f"Ti&tle\n{LONG}\nTwo bold x"),
    (f"{CLUTTER}<div id=content><h2>T</h2><div class='text'><p>{LONG}<p>{LONG} B<p>Last</div></div>{AFTER}", f"T\n{LONG}\n{LONG} B\nLast"),
    (f"{CLUTTER}<main><section><h1>A</h1><p>{LONG}</p></section><section><p>Short.</p><ul><li>one<li>two</ul></section></main>{AFTER}", f"A\n{LONG}\nShort.\none\ntwo"),
    (f"<article><header><h1>Kept</h1></header><p>{LONG}<div class=\"ad\">{LONG}</div><p>End", f"Kept\n{LONG}\nEnd"),
    (f"<p>{LONG}</p><a title='a > b' href=x>y</a>", f"{LONG}\ny"),
    ("just text &lt;3", "just text <3"), ("<p>x</p>", "x"), ("", ""), ("<", "<"), ("<div><p></div></p></b>", ""), ("<script>open", ""),
])
def test_main_text(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize("page, expected", [
    (f'{CLUTTER}<div class="content has-sidebar"><p>{LONG}</p><p>{LONG} B</p><p>{LONG} C</p><p>{LONG} D</p></div><div class="related"><p>Other</p></div>',
     "\n".join([LONG, f"{LONG} B", f"{LONG} C", f"{LONG} D"])),
    (f'{CLUTTER}<article class="post category-social"><h1>T</h1><p>{LONG}</p></article>{AFTER}', f"T\n{LONG}"),
    (f'<div class="page no-banner"><main><p>{LONG}</p></main></div>{AFTER}', LONG),
    (f'<article><p>{LONG}</p><p>{LONG}</p><div class="comments"><article class="comment"><p>{LONG}</p></article></div></article>', f"{LONG}\n{LONG}"),
])
def test_names_do_not_cut_the_main_text(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize("page, expected", [
    (f"<body><div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><div><p>Short one.</p><p>Short two.</p></div><div><a href=x>{LONG}</a></div>",
     f"{LONG}\n{LONG}\n{LONG}\nShort one.\nShort two."),
    (f"<article><p>Opening.</p><div><p>{LONG}</p><p>{LONG}</p></div><ul><li><a href=x>{LONG}</a></li><li><a href=y>{LONG}</a></li></ul></article>",
     f"Opening.\n{LONG}\n{LONG}\n{LONG}\n{LONG}"),
])
def test_short_parts_beside_the_best_container_stay(page, expected):
    assert main_text(page) == expected


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + f"<p>{LONG}") == LONG
    assert main_text("<article>" + f"<p>{LONG}</p>" * 5000) == "\n".join([LONG] * 5000)
    assert main_text("<a " + "x='" * 5000) != "never returns"


def test_rows(spark):
    rows = [(1, None, "c"), (None, f"<p>{LONG}", "c"), (1, "", "c"), (1, "", "c")]
    pages = spark.createDataFrame(rows, "page_id long, html string, TEXT string")
    got = extract_pages(pages, drop=("html",))
    assert got.columns == ["page_id", "text", "n_chars"]
    assert sorted((r.text, r.n_chars) for r in got.collect()) == [("", 0)] * 3 + [(LONG, len(LONG))]
    assert extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", ["<a ", "<h1>x", "<pre>x", "<td>x", "<header>", "<a '\">", "<script>x</script ", "<ul><li>x"])
def test_broken_pages_take_time_in_proportion(page):
    """Made-up pages of one tag over and over, which would take minutes if open elements were searched one by one."""
    n = 200_000 // len(page)
    assert main_text(page * n).count("x") <= n


def test_inline_elements_are_not_closed_from_inside_a_block():
    page = "<i><div>" + "<b>" * 50_000 + "</i>" * 50_000 + "text</div></i>"
    assert main_text(page) == "text"
