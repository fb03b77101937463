"""A web page as a tree of its block elements, with the texts that stand in them."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import xxhash

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are closed by another of their kind, and where the search for an open one ends.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
# Elements that never hold a page's own text, whatever the site.
ASIDE = frozenset(
    "aside audio button canvas dialog fieldset footer head iframe menu nav noscript object script select style svg template textarea title video".split()
)
# The same by what a class, id or role says.
ASIDE_NAMES = re.compile(
    r"ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget"
)
# Ids of the element that holds a page's own text.
MAIN_IDS = ("article", "content", "main", "main-content")
NAMES = re.compile(r"[A-Z]?[a-z]+")


def _hash(text: str) -> int:
    """Non-negative 63-bit hash that all machines agree on."""
    return xxhash.xxh64_intdigest(text) >> 1


class PageTree(HTMLParser):
    """Elements as parallel lists, parents before their children, and ``texts`` as (element, text) in page order.

    ``kinds`` names each element by its place in the page: tags, classes and ids
    from the root on, without digits.  Elements within a line of text belong to
    the block around them.  Missing and stray end tags are treated as browsers do.
    """

    def __init__(self, html: str | None):
        super().__init__()
        self.tags, self.parents, self.kinds, self.aside, self.article = [""], [-1], [0], [False], [False]
        self.children: list[list[int]] = [[]]  # kinds of the child elements, without immediate repetitions
        self.texts: list[tuple[int, str]] = []
        self.open, self.line = [0], []
        self.feed(html or "")
        self.close()
        self._end_line()

    def _end_line(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            self.texts.append((self.open[-1], text))
        self.line = []

    def _close(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` comes first."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self._end_line()
                del self.open[depth:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_line()
            elif tag == "br":
                self.line.append(" ")
            return
        known = {name: value or "" for name, value in attrs if name in ("class", "id", "role", "itemprop", "hidden", "aria-hidden", "style")}
        names = " ".join(known.get(name, "") for name in ("class", "id", "role"))
        words = [w.lower() for w in NAMES.findall(names)]
        hidden = "hidden" in known or known.get("aria-hidden") == "true" or "display:none" in known.get("style", "").replace(" ", "")
        named = not {"has", "with", "no"} & set(words) and any(map(ASIDE_NAMES.fullmatch, words))
        marked = tag in ("article", "main") or known.get("role") == "main" or known.get("itemprop") == "articleBody" or known.get("id") in MAIN_IDS
        aside = tag in ASIDE or hidden or (named and tag not in ("html", "body", "main"))
        if tag in INLINE and not aside:
            return
        self._end_line()
        if tag not in INLINE:
            self._close({"p"}, {"td", "th", "li", "div", "article", "section", "body"})
        if tag in SIBLINGS:
            self._close(*SIBLINGS[tag])
        parent = self.open[-1]
        # A form may hold the whole page, but one within an article is no part of it.
        aside = aside or (tag == "form" and self.article[parent])
        kind = _hash(f"{self.kinds[parent]} {tag} {' '.join(words)}")
        if not self.children[parent] or self.children[parent][-1] != kind:
            self.children[parent].append(kind)
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        self.kinds.append(kind)
        self.children.append([])
        self.aside.append(aside or self.aside[parent])
        self.article.append((marked and not self.aside[-1]) or self.article[parent])

    def handle_endtag(self, tag: str) -> None:
        self._close({tag})

    def handle_data(self, data: str) -> None:
        self.line.append(data)

    def site_rows(self) -> set[tuple[int, int, int]]:
        """(kind of element, 0, 0), (kind, 1, its children) and (kind, 2, a text in it), each as a number."""
        rows = {(kind, 0, 0) for kind in self.kinds}
        rows |= {(kind, 1, _hash(str(inner))) for kind, inner in zip(self.kinds, self.children)}
        return rows | {(self.kinds[at], 2, _hash(text)) for at, text in self.texts}

    def identity(self) -> int:
        """Hash of the longest text, equal for copies of one article."""
        return _hash(max((text for _, text in self.texts), key=len, default=""))
