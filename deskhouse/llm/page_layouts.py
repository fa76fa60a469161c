"""Made-up web pages whose main text is known, to train the block labeller.

Pages combine an article with the regions that surround or interrupt it, under
the names that sites commonly give them.  Words are random, so that the labels
follow from structure and context and hold in any language.
"""

from __future__ import annotations

import numpy as np

#: First character of a block's text, telling whether it belongs to the article.
MAIN, OTHER = "\ue000", "\ue001"

ARTICLES = ("article", "main", "main|article", 'div class="content"', 'div class="post-body"', 'div class="entry-content"', 'div id="story"', 'section class="article"', 'div class="text"')
SURROUNDINGS = {
    "list": ("nav", 'div class="menu"', 'ul class="breadcrumbs"', 'div id="navigation"', 'div class="tags"', 'div class="share social"', 'div class="pagination"', 'header|nav'),
    "lines": ("header", "footer", 'div class="footer"', 'div id="header"', "aside", 'div class="sidebar"', 'div class="widget"', 'div class="cookie-notice"', 'div class="notice"', 'div class="alert banner"', 'div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="sponsored"', 'div class="promo"', 'div class="related"', 'div class="newsletter"', 'div role="banner"', 'div class="popup consent"'),
    "form": ("form", 'div class="search"|form', 'form class="login"', 'div class="subscribe"|form'),
    "comments": ('section class="comments"', 'div id="comments"', 'div class="comment-list"', 'div class="reader-comments"', 'div class="replies responses"'),
}
SYLLABLES = "ta re mi lo su ne ka di vo pe ra on est ing al ver ien qu sch ao".split()


def _nested(spec: str, inner: str) -> str:
    for part in reversed(spec.split("|")):
        inner = f"<{part}>{inner}</{part.split()[0]}>"
    return inner


class _Writer:
    def __init__(self, rng: np.random.Generator):
        self.rng = rng

    def pick(self, options):
        return options[self.rng.integers(len(options))]

    def words(self, mark: str, most: int) -> str:
        n = int(self.rng.integers(1, most + 1))
        return mark + " ".join("".join(self.rng.choice(SYLLABLES, self.rng.integers(1, 5))) for _ in range(n)).capitalize() + self.pick((".", ".", "", "!"))

    def region(self) -> str:
        kind = self.pick(("list", "lines", "lines", "lines", "form", "comments"))
        spec, some = self.pick(SURROUNDINGS[kind]), range(int(self.rng.integers(1, 7)))
        if kind == "list":
            inner = "<ul>" + "".join(f'<li><a href="/">{self.words(OTHER, 3)}</a></li>' for _ in some) + "</ul>"
        elif kind == "form":
            inner = "".join(f"<p><label>{self.words(OTHER, 4)}</label></p>" for _ in some) + f"<button>{self.words(OTHER, 2)}</button>"
        elif kind == "comments":
            inner = f"<h3>{self.words(OTHER, 3)}</h3>" + "".join(f'<div class="{self.pick(("comment", "reply", "response"))}"><p>{self.words(OTHER, 40)}</p></div>' for _ in some)
        elif self.rng.random() < 0.5:
            inner = self.words(OTHER, 15)
        else:
            inner = "".join(f"<p>{self.words(OTHER, 30)}</p>" for _ in some)
        return _nested(spec, inner)

    def page(self) -> str:
        title = f"<h1>{self.words(MAIN, 9)}</h1>" if self.rng.random() < 0.9 else ""
        body = [title]
        for _ in range(int(self.rng.integers(1, 14))):
            kind = self.rng.random()
            if kind < 0.75:
                body.append(f"<p>{self.words(MAIN, 60)}</p>")
            elif kind < 0.82:
                body.append(f"<h2>{self.words(MAIN, 6)}</h2>")
            elif kind < 0.88:
                body.append("<ul>" + "".join(f"<li>{self.words(MAIN, 12)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.92:
                body.append(f"<blockquote><p>{self.words(MAIN, 25)}</p></blockquote>")
            elif kind < 0.95:
                body.append(f"<table><tr><td>{self.words(MAIN, 4)}</td><td>{self.words(MAIN, 4)}</td></tr></table>")
            else:
                body.append(self.region())
        before, after = ("".join(self.region() for _ in range(int(self.rng.integers(0, 4)))) for _ in range(2))
        page = before + _nested(self.pick(ARTICLES), "".join(body)) + after
        return f"<html><body>{page if self.rng.random() < 0.7 else _nested(self.pick(('div', 'div class=\"page wrapper\"', 'div id=\"container\"')), page)}</body></html>"


def example_pages(n: int, seed: int) -> list[str]:
    writer = _Writer(np.random.default_rng(seed))
    return [writer.page() for _ in range(n)]
