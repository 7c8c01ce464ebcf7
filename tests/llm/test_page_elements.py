"""Which elements of a page are left out by their names, on made-up pages."""

from __future__ import annotations

import pytest

from courtflow.llm.html_text import page_blocks

FILLER = "<p>Words of the article itself, and some more of them.</p>"


@pytest.mark.parametrize(
    ("inside", "kept"),
    [
        ('<section id="discussion"><h2>Discussion</h2><p>We saw it.</p></section>', "Discussion We saw it."),
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ('<pre><span class="token comment"># adds one</span> x + 1</pre>', "# adds one x + 1"),
        ("<header><h1>Headline</h1></header>", "Headline"),
        ('<div class="comments"><p>First!</p></div>', ""),
        ('<div id="comments"><p>First!</p></div>', ""),
        ("<footer>Imprint</footer>", ""),
        ("<aside>See also</aside>", ""),
        ('<div data-class="ad"><p>Data</p></div>', "Data"),
    ],
)
def test_names_within_an_article(inside, kept):
    found = [block.text for block in page_blocks(f"<body><article>{FILLER}{inside}</article></body>")]
    assert " ".join(found[1:]) == kept


def test_names_around_an_article():
    page = f'<body><header>Site</header><div id="sidebar"><p>Links</p></div><article>{FILLER}</article><div id="comments">Hi</div></body>'
    assert len(page_blocks(page)) == 1
