"""Page text, URL rules and vector search on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from reelstats.llm import html_text, vector_search

# A made-up page: unclosed elements, a comment box, hidden parts and references.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a<b) "</p>";</script></head><body>
<header>Site</header><nav><a href="/">Home</a></nav><main><article><h1>One &amp; two</h1><p><b>First
  line<br>goes &#233;<p>Second<script>x</script> block<ul><li>a<li>b</ul><div class="newsletter">Join</div>
</article><div id="comments"><p>Nice!</div></main><footer>&copy;</footer></body></html>"""


def test_blocks_of_an_article():
    blocks = [b.text for b in html_text.page_blocks(PAGE) if b.article]
    assert blocks == ["One & two", "First line goes é", "Second block", "a", "b"]


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<a href='x>y", "</p></div>", "<!-- open", "<script>"])
def test_broken_pages_do_not_fail(page):
    assert all(b.text for b in html_text.page_blocks(page))


@pytest.mark.parametrize("page, text", [
    ("<div class='layout with-sidebar'><article><p>One</p></article><div class=sidebar>Links</div></div>", "One"),
    ("<body class=no-sidebar><div class=sidebar-layout><main><p>One</p></main></div>", "One"),
    ("<div id=sidebar><article><p>One</p></article></div>", "One"),
    ("<article><div class=text-widget>One</div><div class=share-price>Two</div>"
     "<div id=comments-on-the-law>Three</div></article>", "One\nTwo\nThree"),
    ("<article><p title=it's>One</p><p>Two</p><p title='x'>Three</p></article>", "One\nTwo\nThree"),
    ("<article><p>One <a href=\"x\"\">two</a></p></article>", "One two"),
    ("<main><p>One</p></main><article><p>A teaser that is longer</p></article>", "One"),
    ("<article><p>The story itself</p></article><article><p>Teaser</p></article>", "The story itself"),
    ("<article><p>One</p></article><div id=comments><article class=comment><p>I don't agree at all</p></article></div>",
     "One"),
    ("<article><p>One</p><div class='ad'>Buy</div><section class=\"post-comments\"><p>Nice</p></section></article>",
     "One"),
])
def test_article_of_common_layouts(page, text):
    # Made-up pages.
    assert "\n".join(b.text for b in html_text.article_blocks(page)) == text


def test_cells_are_visited_by_falling_sum():
    left, right = np.array([3.0, 1.0]), np.array([2.0, 0.0, 5.0])
    cells, last = vector_search.cells_to_visit(left, right, np.array([[1, 0, 1], [1, 1, 1]]), 4)
    assert cells == [2, 5, 0, 3] and last == 3.0
