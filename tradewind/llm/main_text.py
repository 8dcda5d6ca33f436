"""Main text of web pages by composite text density.

Every element of the page gets a density, its characters per tag, lowered by
the share of them that are link text.  The element whose children's densities
have the largest sum holds the article; the smallest density on its path to the
body is the threshold that text outside it must reach.  An article tag only adds
text: all of it belongs to the article if the densest element lies in it, and
one elsewhere needs half the threshold.  Elements that say by
their name, role or class that they are not part of an article (menus, footers,
adverts, forms, reader comments and so on) are left out beforehand, unless they
are the page's layout: a form or a marked element around the article or around
most of the page's text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from tradewind.llm.batches import map_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym audio b bdi bdo big button canvas cite code data del dfn em embed font i iframe img input ins kbd "
    "label map mark meter nobr object output picture progress q ruby rb rp rt s samp select small span strike strong "
    "sub sup svg textarea time tt u var video wbr".split()
)
# A paragraph ends where one of these opens.
ENDS_P = frozenset(
    "address article aside blockquote center details dialog dir div dl dt dd fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p pre search section summary table ul".split()
)
HEAD_ONLY = frozenset("base link meta noscript script style template title".split())
# Elements that never hold article text.
NOT_ARTICLE = frozenset(
    "head title script style noscript template nav footer aside button select textarea datalist dialog menu "
    "search svg iframe object audio video canvas".split()
)
ARTICLE = frozenset(["article", "main"])
ARTICLE_ROLES = frozenset(["article", "main"])
OTHER_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split()
)
# Words of class and id values that mark the same kinds of elements.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner promo promotion promoted sponsor sponsored "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice "
    "popup modal overlay newsletter subscribe subscription signup login comment comments disqus replies respond "
    "share sharing social related recommended widget toolbar pagination pager".split()
)
# With marks, these make names such as "comment-list"; with other words an id may come from a heading: "sharing-data".
PLAIN = frozenset(
    "area bar block bottom box button buttons container form group header inner item items left link links list main outer "
    "page panel post posts right section site slot the top unit wrap wrapper".split()
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
COMMENTS = frozenset("comment comments disqus replies respond".split())
# Elements with these marks can hold more text than the article beside them.
WORDY = COMMENTS | frozenset(
    "cookie cookies consent gdpr notice ad ads adv advert adverts advertisement advertising sponsor sponsored".split()
)
# With one of these words a class tells the state of the page around a menu or sidebar: "has-sidebar", "nav-open".
STATES = frozenset("has no with without open opened closed collapsed expanded enabled disabled".split())
# An element of the first kind ends when one of the second kind opens inside it.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
P_SCOPE = frozenset(["table", "td", "th", "caption", "button", "object", "template", "html"])
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _is_other(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element never holds article text, whatever is in it."""
    if tag in ("html", "body"):
        return False
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or HIDDEN.search(attrs.get("style") or ""):
        return True
    if tag in ARTICLE:
        return False
    return tag in NOT_ARTICLE or tag == "header" and not in_article or (attrs.get("role") or "").lower() in OTHER_ROLES


def _marks(tag: str, attrs: dict[str, str | None]) -> set[str]:
    """The words by which an element is marked as something other than article text, if it isn't layout."""
    if tag in ("html", "body"):
        return set()
    found = set()
    ids = [] if tag in HEADINGS else (attrs.get("id") or "").split()
    for name in (attrs.get("class") or "").split() + ids:
        words = {w.lower() for w in WORDS.findall(name)}
        if not words & STATES and (name not in ids or words <= MARKS | PLAIN):
            found |= words & (COMMENTS if tag in ARTICLE else MARKS)
    if tag == "form" or tag not in ARTICLE and (attrs.get("role") or "").lower() == "form":
        found.add("form")
    return found


class _Page(HTMLParser):
    """The page's elements as parallel lists, a parent before its children, and its pieces of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.other = ["html"], [-1], [False]
        self.marks: dict[int, set[str]] = {}
        self.pieces: list[tuple[int, str]] = []
        self.open, self.counts = [0], Counter()

    def _close_from(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.counts[self.tags[node]] -= 1
        del self.open[depth:]

    def _end_implied(self, ends: set[str], scope) -> None:
        if any(self.counts[t] for t in ends):
            for depth in range(len(self.open) - 1, 0, -1):
                tag = self.tags[self.open[depth]]
                if tag in ends:
                    self._close_from(depth)
                    return
                if tag in scope:
                    return

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag not in INLINE:
            if self.counts["head"] and tag not in HEAD_ONLY and tag != "head":
                self._end_implied({"head"}, ())
            if tag in ENDS_P:
                self._end_implied({"p"}, P_SCOPE)
            if tag in ENDED_BY:
                self._end_implied(*ENDED_BY[tag])
            self.pieces.append((self.open[-1], " "))
        if tag in VOID:
            return
        in_article = bool(self.counts["article"] or self.counts["main"])
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        named = dict(attrs)
        self.other.append(_is_other(tag, named, in_article))
        if marks := _marks(tag, named):
            self.marks[len(self.tags) - 1] = marks
        self.open.append(len(self.tags) - 1)
        self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)  # "/>" closes nothing in HTML unless the element is void

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))
        if self.counts[tag] > 0:
            for depth in range(len(self.open) - 1, 0, -1):
                found = self.tags[self.open[depth]]
                if found == tag:
                    self._close_from(depth)
                    return
                if tag in INLINE and found not in INLINE:
                    return  # an inline end tag doesn't end the block around it

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))


def _dropped(page: _Page, body: int) -> list[bool]:
    """Which elements are left out: those that never hold article text, and marked ones that aren't layout."""
    n = len(page.tags)
    dropped, in_link = page.other[:], [False] * n
    for i in range(1, n):
        up = page.parents[i]
        dropped[i] |= dropped[up]
        in_link[i] = in_link[up] or page.tags[i] == "a"
    if not page.marks:
        return dropped
    size, titled = [0] * n, [t == "h1" for t in page.tags]
    for i, text in page.pieces:
        if not dropped[i] and not in_link[i]:
            size[i] += len(text.strip())
    for i in range(n - 1, 0, -1):
        size[page.parents[i]] += size[i]
        titled[page.parents[i]] |= titled[i]
    articles = [i for i in range(n) if page.tags[i] in ARTICLE and size[i] and i not in page.marks]
    around = set()
    if articles:
        i = max(articles, key=lambda i: (size[i], -i))
        while i > 0:
            i = page.parents[i]
            around.add(i)
    for i in range(1, n):
        if i in page.marks and i not in around:
            # A long advert beside a short article has no title of the page in it.
            titled_only = bool(articles or page.marks[i] & WORDY)
            dropped[i] |= 2 * size[i] <= size[body] or titled_only and not titled[i]
        dropped[i] |= dropped[page.parents[i]]
    return dropped


def _densities(page: _Page, dropped: list[bool], body: int) -> tuple[list[float], list[float]]:
    """Each block's composite density, and the sum of its child blocks' densities."""
    n = len(page.tags)
    chars, linked, tags, links = [0] * n, [0] * n, [0] * n, [0] * n
    in_link, block = [False] * n, list(range(n))
    for i in range(1, n):
        up = page.parents[i]
        in_link[i] = in_link[up] or page.tags[i] == "a"
        block[i] = block[up] if page.tags[i] in INLINE else i
    for i, text in page.pieces:
        if not dropped[i]:
            size = len(text.strip())
            chars[i] += size
            linked[i] += size * in_link[i]
    for i in range(n - 1, 0, -1):
        if not dropped[i]:
            up = page.parents[i]
            chars[up] += chars[i]
            linked[up] += linked[i]
            tags[up] += tags[i] + (block[i] == i or page.tags[i] == "a")
            links[up] += links[i] + (page.tags[i] == "a")
    overall = linked[body] / max(chars[body], 1)
    density, sums = [0.0] * n, [0.0] * n
    for i in range(n - 1, -1, -1):
        if dropped[i] or block[i] != i or not chars[i]:
            continue
        c, t, lc, lt = chars[i], max(tags[i], 1), max(linked[i], 1), max(links[i], 1)
        base = math.log(c / max(c - linked[i], 1) * linked[i] + overall * c + math.e)
        density[i] = c / t * max(math.log(c / lc * t / lt), 0.0) / base
        if i:
            sums[block[page.parents[i]]] += density[i]
    return density, sums


def _drop_headings_of_links(page: _Page, keep: list[bool], headings: list[int]) -> None:
    """Leave out those of ``headings`` that are followed by something, up to the next heading, but by nothing kept."""
    for i in headings:
        below = []
        for j in range(i + 1, len(page.tags)):
            if page.parents[j] < page.parents[i] or page.parents[j] == page.parents[i] and page.tags[j] in HEADINGS:
                break
            if page.parents[j] == page.parents[i]:
                below.append(keep[j])
        if below and not any(below):
            keep[i] = False
            inside = {i}
            for j in range(i + 1, len(page.tags)):
                if page.parents[j] not in inside:
                    break
                inside.add(j)
                keep[j] = False


def main_text(html: str) -> str:
    """The article of a page as one line: its blocks in page order, joined by one space.

    A page without markup is all article; a page without text gives "".
    """
    page = _Page()
    page.feed(html)
    page.close()
    n = len(page.tags)
    body = next((i for i, t in enumerate(page.tags) if t == "body"), 0)
    dropped = _dropped(page, body)
    density, sums = _densities(page, dropped, body)
    best = max(range(n), key=lambda i: (sums[i], density[i], -i))
    path = [best]
    while path[-1] not in (body, 0):
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    article = next((i for i in reversed(path) if page.tags[i] in ARTICLE), best)
    on_path = set(path)
    keep = [False] * n
    headings = []
    for i in range(n):
        if not dropped[i]:
            keep[i] = i > 0 and keep[page.parents[i]] or i == article
            if i not in on_path and page.tags[i] not in INLINE:
                # Outside an article tag, a second-level heading is as likely that of a list of other pages.
                heading = page.tags[i] == "h1" or page.tags[i] == "h2" and page.tags[article] not in ARTICLE
                least = threshold / 2 if page.tags[i] in ARTICLE else threshold
                if not keep[i] and heading and density[i] > 0 and page.tags[i] == "h2":
                    headings.append(i)
                keep[i] = keep[i] or density[i] > 0 and (heading or density[i] >= least)
            elif page.parents[i] in on_path and page.tags[i] in INLINE and page.tags[i] != "a":
                keep[i] = True
    _drop_headings_of_links(page, keep, headings)
    for i in path:
        keep[i] = True  # text that stands directly in the elements around the article
    return " ".join("".join(text for i, text in page.pieces if keep[i] or text == " ").split())


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace column ``html`` by ``text`` (its main text) and ``n_chars`` (code points of it).

    A null page gives the empty text.  Pages are independent rows: no shuffle.
    """

    def compute(texts: list[str]) -> tuple[list, list]:
        found = [main_text(t) for t in texts]
        return found, [len(t) for t in found]

    return map_texts(pages, html, compute, "text string, n_chars long")
