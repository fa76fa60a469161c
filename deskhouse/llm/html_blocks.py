"""Text blocks of an HTML page, each with the path of tags above it.

A path is a set of hashed names, kept as the bits of one integer: blocks below the
same element share it, so it costs the same however deep a page is nested."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

#: Bits of a path.
PATH_BINS = 256

#: Elements whose text is never shown as part of the page's body.
HIDDEN = frozenset("head title script style noscript template iframe object svg annotation annotation-xml select datalist textarea audio video canvas".split())
#: Elements that flow within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup "
    "mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in a page's head; anything else ends a head without an end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: An open element on the left ends where one on the right begins.
ENDS_BEFORE = {
    "p": frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
}
_NAMES = re.compile(r"[a-z]+|[A-Z][a-z]*")


@lru_cache(maxsize=65536)
def _bit(name: str) -> int:
    return 1 << crc32(name.encode("utf-8", "replace")) % PATH_BINS


class BlockParser(HTMLParser):
    """Collects ``blocks``: (text, path, characters inside links).  The path has a
    bit for every open element's tag, and for each word of its class, id and role
    as ``.word``; elements within a line add none."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        #: open elements: tag, path down to it, and place of the nearest one that isn't inline
        self._open: list[tuple[str, int, int]] = []
        self._count: Counter[str] = Counter()
        self._hidden, self._links = 0, 0
        self._text: list[str] = []
        self._linked = 0
        self._path = 0

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                self.blocks.append((text, self._path, self._linked))
            self._text, self._linked = [], 0

    def _pop(self) -> None:
        tag = self._open.pop()[0]
        self._count[tag] -= 1
        self._hidden -= tag in HIDDEN
        self._links -= tag == "a"

    def _end_head(self) -> None:
        if self._open and self._open[-1][0] == "head":
            self._pop()

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self._end_block()
            above = self._open[-1][2] if self._open else -1
            if above >= 0 and tag in ENDS_BEFORE.get(self._open[above][0], ()):
                while len(self._open) > above:
                    self._pop()
        elif tag == "br":
            self._text.append(" ")
        if tag not in VOID:
            _, path, block = self._open[-1] if self._open else ("", 0, -1)
            if tag not in INLINE:
                block = len(self._open)
                for name in (tag, *("." + w.lower() for k, v in attrs if v and k in ("class", "id", "role") for w in _NAMES.findall(v))):
                    path |= _bit(name)
            self._open.append((tag, path, block))
            self._count[tag] += 1
            self._hidden += tag in HIDDEN
            self._links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        if self._count[tag]:
            while self._open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data):
        if data.strip(" \t\n\r\f"):
            self._end_head()
        if self._hidden:
            return
        if not self._text:
            self._path = self._open[-1][1] if self._open else 0
        self._text.append(data)
        self._linked += self._links > 0 and len(data)


def page_blocks(html: str | None) -> list[tuple[str, int, int]]:
    """Blocks of a page in page order; white space within a block is one space and
    blocks without text are left out."""
    if not html:
        return []
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks
