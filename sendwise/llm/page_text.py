"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by the share of
links. The element whose children have the largest sum of densities lies in the article.
The smallest density on its way up to the body is the threshold that tells which other
parts of the page belong to the article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
NEVER_TEXT = {"head", "script", "style", "noscript", "template", "nav", "menu", "footer", "aside", "button", "select", "textarea", "iframe", "svg", "canvas", "object", "dialog", "audio", "video"}
SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "menubar"}
# Words in class and id that name the parts around an article; "no-sidebar" and the like describe a layout.
SIDE_NAMES = re.compile(
    r"(?<![a-z])(?<!no-)(?<!has-)(?<!with-)(ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|newsletter|subscribe|popup|modal|sidebar"
    r"|nav|navbar|navigation|menu|breadcrumbs?|footer|share|sharing|social|related)(?![a-z])"
)
COMMENT_NAMES = re.compile(r"(?<![a-z])(?<!no-)(?<!has-)(?<!with-)(comments?|commentlist|disqus|respond|replies)(?![a-z])")
# Names of parts that lead elsewhere if they are mostly links.
LINK_NAMES = re.compile(r"(?<![a-z])(widget|pager|pagination|toc|tags?|taglist|recommend\w*|trending|popular|read-next|see-also|more-from|quick-?links)(?![a-z])")
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "a": {"a"}}
SCOPE = {"ul", "ol", "dl", "table", "tbody", "thead", "div", "section", "article", "body"}
HEADINGS = {"h1", "h2", "h3"}
LISTS = {"ul", "ol", "div", "section", "table"}


class _Page(HTMLParser):
    """Elements in page order, each with its parent, and the text with the element and block it stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.beside, self.inside = ["body"], [-1], [""], [False]
        self.leads_away = [False]
        self.open, self.unclosed = [0], Counter(["body"])
        self.block = 0
        self.texts: list[tuple[int, int, str]] = []

    def _leave(self, tags: set[str], scope: set[str]) -> None:
        """Close the innermost open element of ``tags``, with all inside it, unless one of ``scope`` is nearer."""
        if not any(self.unclosed[t] for t in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self.unclosed.subtract(self.tags[k] for k in self.open[depth:])
                del self.open[depth:]
                return
            if tag in scope:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            self._leave({"head"}, set())
            return
        if tag not in INLINE:
            self.block += 1
            self._leave({"p"}, SCOPE)
        if tag in CLOSES:
            self._leave(CLOSES[tag], SCOPE - {"div"} if tag == "a" else SCOPE)
        parent = self.open[-1]
        if tag == "br":
            self.texts.append((parent, self.block, " "))
        self.tags.append(tag)
        self.parents.append(parent)
        self.beside.append(self._beside(tag, dict(attrs), self.inside[parent]))
        self.leads_away.append(bool(LINK_NAMES.search(self._names(dict(attrs)))))
        self.inside.append(self.inside[parent] or tag in ("article", "main"))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.unclosed[tag] += 1

    @staticmethod
    def _names(attrs: dict[str, str | None]) -> str:
        return f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().replace("_", "-")

    @classmethod
    def _beside(cls, tag: str, attrs: dict[str, str | None], inside: bool) -> str:
        """``never`` for parts that are no article whatever they hold, ``named`` for forms and parts that only their names give away."""
        if tag in NEVER_TEXT or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return "never"
        role = (attrs.get("role") or "").lower()
        if tag == "header" or role in SIDE_ROLES:
            return "never" if not inside or tag != "header" else ""
        if tag == "form" or role == "form":
            return "named"
        if tag == "main" or (tag == "article" and not inside):
            return ""
        names = cls._names(attrs)
        return "never" if COMMENT_NAMES.search(names) else "named" if SIDE_NAMES.search(names) else ""

    def sides(self) -> list[bool]:
        """Which elements stand beside the article: not a named one around every marked article and most of the text outside links."""
        never, linked = [self.beside[0] == "never"], [False]
        for k in range(1, len(self.tags)):
            never.append(never[self.parents[k]] or self.beside[k] == "never")
            linked.append(linked[self.parents[k]] or self.tags[k] == "a")
        plain, marked = [0] * len(self.tags), [int(t in ("article", "main")) for t in self.tags]
        for node, _, text in self.texts:
            if not never[node] and not linked[node]:
                plain[node] += len("".join(text.split()))
        for k in range(len(self.tags) - 1, 0, -1):
            plain[self.parents[k]] += plain[k]
            marked[self.parents[k]] += marked[k]
        side = never[:1]
        for k in range(1, len(self.tags)):
            around = marked[k] == marked[0] and 2 * plain[k] > plain[0]
            side.append(side[self.parents[k]] or never[k] or (self.beside[k] == "named" and not around))
        return side

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag not in ("html", "body"):
            self._leave({tag}, {"td", "th", "article"} - {tag} if tag in INLINE or tag == "p" else set())

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], self.block, data))


def _density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Characters per tag, weighed by how little of them are links; the whole page's share of links tempers it."""
    if not chars:
        return 0.0
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + link_share * chars + math.e)
    return chars / tags * math.log(max((chars + 1) / max(link_chars, 1) * tags / max(link_tags, 1), 1.0)) / math.log(max(base, 1.0) + 1e-3)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one per line, with single spaces; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    tags, parents, side = page.tags, page.parents, page.sides()
    n = len(tags)
    chars, count, link_chars, links = [0] * n, [1] * n, [0] * n, [0] * n
    ends = list(range(1, n + 1))
    for node, _, text in page.texts:
        if not side[node]:
            chars[node] += len("".join(text.split()))
    for k in range(n - 1, -1, -1):  # an element comes after its parent
        if side[k]:
            continue
        if tags[k] == "a":
            link_chars[k], links[k] = chars[k], links[k] + 1
        if k:
            up = parents[k]
            chars[up] += chars[k]
            count[up] += count[k]
            link_chars[up] += link_chars[k]
            links[up] += links[k]
    for k in range(n - 1, 0, -1):
        ends[parents[k]] = max(ends[parents[k]], ends[k])
    if not chars[0]:
        return ""
    share = link_chars[0] / chars[0]
    density = [_density(chars[k], count[k], link_chars[k], links[k], share) for k in range(n)]
    sums = [0.0] * n
    for k in range(1, n):
        sums[parents[k]] += density[k]
    best = max(range(n), key=sums.__getitem__)
    way = [best]
    while way[-1]:
        way.append(parents[way[-1]])
    threshold = min(density[k] for k in way)

    whole = [k for k in way if tags[k] == "article"] or [k for k in way if tags[k] == "main"][:1]
    top = whole[-1] if whole else 0
    if not whole:  # go down while a single part of the page is dense and no heading stands beside it
        parts: dict[int, list[int]] = {k: [] for k in way}
        for k in range(1, n):
            if chars[k] and parents[k] in parts:
                parts[parents[k]].append(k)
        for below in reversed(way[:-1]):
            beside = [k for k in parts[top] if k != below]
            if tags[below] in INLINE or any(tags[k] in HEADINGS or density[k] >= threshold for k in beside):
                break
            top = below

    # Articles inside a main element are its text, or teasers if most of the chosen text stands outside them.
    inner, k = 0, best + 1
    while k < ends[best]:
        if tags[k] == "article":
            inner += chars[k] - link_chars[k]
        k = ends[k] if tags[k] == "article" else k + 1
    apart = chars[best] - link_chars[best] > 2 * inner

    drop = [False] * n
    for k in range(top + 1, ends[top]):
        # Lists of links in a marked article are references and the like, unless their names say otherwise.
        links_only = tags[k] in LISTS and 2 * link_chars[k] > chars[k] and (not whole or page.leads_away[k])
        sparse = not whole and parents[k] == top and tags[k] not in HEADINGS | INLINE and density[k] < threshold
        teaser = tags[top] == "main" and tags[k] == "article" and density[k] < threshold and (apart or not best <= k < ends[best])
        drop[k] = drop[parents[k]] or side[k] or links_only or sparse or teaser
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if top <= node < ends[top] and not drop[node] and not side[node]:
            blocks.setdefault(block, []).append(text)
        elif block in blocks:
            blocks[block].append(" ")
    lines = (" ".join("".join(x).split()) for x in blocks.values())
    return "\n".join(x for x in lines if x)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row, from its whole ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    left out. A null or empty page, and one without an article, has an empty text. Repeated rows
    stay repeated.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    slim = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return slim.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
