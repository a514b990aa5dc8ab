"""Main text of web pages, found by agreement among the pages of a host.

Pages of one site share a template, so their article sits at the same place. Each page's
containers are scored by the text they hold. From the best one the page climbs to the element
that holds the whole article, its title and other sections too, and votes, with that score, for
the element's generalised path (tags and classes without numbers). Spark sums the votes per host,
and every page is read again at its host's winning path. A page that lacks the path falls back
to its own article.

Where no element is marked as the article, menus and footers may lie at the same path. There, text
before and after the article that most pages of the host share is left out.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflux.llm.storage import stored

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = frozenset("head script style noscript template svg math iframe object canvas button select textarea".split())
#: Parts beside an article, and parts that may also be wrapped around one.
_BESIDE, _WRAPPING = frozenset("nav footer aside dialog menu".split()), frozenset("header form".split())
_BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption "
    "table caption thead tbody tfoot tr td th address details summary hr header footer nav aside form fieldset".split()
)
_ARTICLES = ("article", "main")
_CONTAINERS = frozenset("html body main article section div td".split())
#: Start tags that end an open element of the same group, which HTML lets authors leave unclosed.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_INSIDE = frozenset("ul ol dl table tr".split())
#: Words in a class, id or role that mark parts which are not the article.
_BOILERPLATE = re.compile(
    r"(^|[\s_-])(ad|ads|advert\w*|banner|promo\w*|sponsor\w*|menu|nav\w*|breadcrumbs?|header|masthead|footer|sidebar|widgets?|"
    r"cookies?|consent|notice|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommend\w*|"
    r"comments?|respond|replies|disqus|pagination|pager|toolbar|copyright|legal|skip-link|hidden|sr-only)([\s_-]|$)",
    re.IGNORECASE,
)
#: Names of lists below an article, which can be longer than the article itself.
_BELOW = re.compile(r"(^|[\s_-])(related|recommend\w*|comments?|respond|replies|disqus)([\s_-]|$)", re.IGNORECASE)
#: Names that tell what a layout has or lacks, such as has-sidebar.
_LAYOUT = re.compile(r"(?<!\S)(?:has|no|with|without)[_-]\S+", re.IGNORECASE)
#: Names that belong to the content when they stand inside an article, and elements there that only a whole name can hide.
_CONTENT = re.compile(r"(?<![^\s_-])(?:header|masthead|legal|notice|copyright|search)(?![^\s_-])", re.IGNORECASE)
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_ARTICLE = re.compile(r"(^|[\s_-])(article|post|entry|story|content|main|body|text)([\s_-]|$)", re.IGNORECASE)
#: Comments, declarations, elements whose content is not markup, and tags. Unclosed ones reach to the end.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(?:(script|style|noscript|template|textarea|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|/?[a-z][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?![\w-])""", re.IGNORECASE)


@lru_cache(maxsize=4096)
def _reading(tag: str, marks: tuple[tuple[str, ...], ...], inside: bool) -> tuple[str, str, float]:
    """(why it is no part of an article, generalised name, how much its names speak for an article).

    The reason is never, beside or wrapping, or else empty. ``inside`` an article, names count for less.
    """
    names = {name.lower(): unescape(a or b or c) for name, a, b, c in marks}
    text = " ".join(names.get(k, "") for k in ("class", "id", "role"))
    named = "" if tag in ("html", "body", *_ARTICLES) else _LAYOUT.sub(" ", text)
    if inside:
        named = " ".join(n for n in _CONTENT.sub(" ", named).split() if tag not in _PROSE or n.isalnum())
    if tag in _HIDDEN or "hidden" in names:
        reason = "never"
    elif tag in _BESIDE or _BELOW.search(named):
        reason = "beside"
    else:
        reason = "wrapping" if tag in _WRAPPING and not (inside and tag == "header") or _BOILERPLATE.search(named) else ""
    classes = {re.sub(r"[\d/]+", "", c).lower() for c in names.get("class", "").split()} - {""}
    return reason, ".".join([tag, *sorted(classes)]), 2.0 if tag in _ARTICLES else 1.5 if _ARTICLE.search(text) else 1.0


@dataclass(eq=False, slots=True)
class _Element:
    """An element, with the element it stands in, the container around it and the range of its blocks.

    ``unlinked`` counts all text in it; ``text`` and ``linked`` only what no inner container holds.
    """

    tag: str
    kind: str = ""
    outer: _Element | None = None
    container: _Element | None = None
    paragraph: _Element | None = None
    depth: int = 0
    place: int = 0
    reason: str = ""
    hint: float = 0.0
    hidden: bool = False
    never: bool = False
    inside: bool = False
    wrapped: bool = False
    titled: bool = False
    first: int = 0
    last: int = 0
    text: int = 0
    linked: int = 0
    unlinked: int = 0
    #: The longest article in it, and whether it holds a main element with text.
    article: int = 0
    main: bool = False

    def own_container(self) -> _Element:
        return self if self.container is None or self.tag in _CONTAINERS else self.container

    @property
    def path(self) -> str:
        kinds, element = [], self
        while element.container is not None:
            kinds.append(element.kind)
            element = element.container
        return "".join(f"/{kind}" for kind in reversed(kinds))


class _Page:
    """Reads a page into blocks of text, and the containers that the blocks lie in, in time linear in its length.

    ``shown`` has the places of elements that count as parts of the article whatever their names say.
    """

    def __init__(self, html: str, shown: frozenset[int] = frozenset()) -> None:
        self.shown, self.place = shown, 0
        #: Elements that are hidden by their names, and whether an article stands outside all of them.
        self.wrappers: list[_Element] = []
        self.visible = False
        self.open = [_Element("")]
        self.containers = [self.open[0]]
        self.counts: Counter[str] = Counter()
        self.blocks: list[str] = []
        self.parts: list[str] = []
        at = 0
        for m in _MARKUP.finditer(html):
            if m.start() > at:
                self.data(html[at : m.start()])
            at = m.end()
            if tag := m[3]:
                self.end_tag(tag.lower()) if m[2] else self.start_tag(tag.lower(), m[4])
        self.data(html[at:])
        self.end_block()
        self.close_to(1)
        self.open[0].last = len(self.blocks)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.blocks.append(text)

    def close_to(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        closed = self.open[depth:]
        if any(e.tag in _BLOCKS for e in closed):
            self.end_block()
        for e in reversed(closed):
            e.last = len(self.blocks)
            self.counts[e.tag] -= 1
            e.outer.unlinked += e.unlinked
            e.outer.article = max(e.outer.article, e.article, e.unlinked if e.tag in _ARTICLES else 0)
            e.outer.main |= e.main or e.tag == "main" and e.unlinked > 0
        del self.open[depth:]

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
            if self.open[-1].paragraph:
                self.close_to(self.open[-1].paragraph.depth)
        closes = _CLOSES.get(tag, ())
        if any(self.counts[t] for t in closes):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in _INSIDE - closes:
                    break
                if self.open[i].tag in closes:
                    self.close_to(i)
                    break
        if tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        outer = self.open[-1]
        inside = outer.inside or outer.tag in _ARTICLES
        reason, kind, hint = _reading(tag, tuple(_ATTRIBUTE.findall(attributes)) if attributes else (), inside)
        self.place += 1
        named = bool(reason) and self.place not in self.shown
        element = _Element(
            tag, kind, outer, outer.own_container(), None, len(self.open), self.place, reason, hint, hidden=named or outer.hidden,
            never=reason == "never" or outer.never, inside=inside, wrapped=outer.wrapped, first=len(self.blocks),
        )
        element.paragraph = element if tag == "p" else None if tag in _CONTAINERS else outer.paragraph
        if tag in _ARTICLES and not element.never:
            self.visible |= not outer.wrapped
        if named and not element.never:
            element.wrapped = True
            self.wrappers.append(element)
        if tag == "h1" and not element.hidden:
            around = element.container
            while around is not None and not around.titled:
                around.titled = True
                around = around.container
        self.open.append(element)
        self.counts[tag] += 1
        if tag in _CONTAINERS and not element.hidden:
            self.containers.append(element)

    def end_tag(self, tag: str) -> None:
        if not self.counts[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.close_to(i)
                break
            # A stray end tag does not reach out of the container it stands in.
            if self.open[i].tag in _CONTAINERS and tag not in _CONTAINERS:
                break

    def data(self, data: str) -> None:
        element, size = self.open[-1], len(data.strip())
        if element.never:
            return
        linked = self.counts["a"] > 0
        element.unlinked += 0 if linked else size
        if not element.hidden:
            self.parts.append(unescape(data))
            container = element.own_container()
            container.text += size
            container.linked += size if linked else 0

    def around_article(self) -> frozenset[int]:
        """Places of the hidden elements that are wrapped around the article.

        They hold an article or main, or most of the page's text. Beside an article that is
        visible, another one must hold most of the text, as lists of comments and teasers use articles too.
        """
        most = self.open[0].unlinked / 2

        def holds_article(e: _Element) -> bool:
            if e.main or e.reason == "wrapping" and e.article > most:
                return True
            return not self.visible and (e.article > 0 or e.unlinked > most if e.reason == "wrapping" else e.unlinked > 1.8 * most)

        return frozenset(e.place for e in self.wrappers if holds_article(e))

    def best(self) -> tuple[float, _Element]:
        """The container with the most text of its own, less its links, and the score."""
        scored = [(max(0, e.text - 2 * e.linked) * e.hint, -i) for i, e in enumerate(self.containers)]
        score, i = max(scored)
        return score, self.containers[-i]

    def article(self) -> tuple[float, _Element]:
        """The element that holds the whole article around the best container, and that container's score."""
        score, best = self.best()
        whole = {e: [e.text, e.linked] for e in self.containers}
        for e in reversed(self.containers[1:]):
            for k in (0, 1):
                whole[e.container][k] += whole[e][k]

        def adds_text(outer: _Element, inner: _Element) -> bool:
            text, linked = (a - b for a, b in zip(whole[outer], whole[inner]))
            return text > 2 * linked

        around = [best]
        while around[-1].container is not None:
            around.append(around[-1].container)
        top = next((e for e in reversed(around) if e.tag == "article"), None)
        main = next((e for e in reversed(around) if e.tag == "main"), None)
        if main and (top is None or adds_text(main, top)):
            top = main
        if top is None:
            top = next((e for e in around[1:] if adds_text(e, best)), best)
            # A title outside is worth the links that may stand beside it.
            top = next((e for e in around[around.index(top) :] if e.titled), top)
        return score, top

    def at_path(self, path: str) -> list[_Element]:
        """The visible containers at a generalised path that hold text."""
        kinds, reached = path.split("/")[1:], {self.open[0]: 0}
        for e in self.containers[1:]:
            depth = reached.get(e.container, len(kinds))
            if depth < len(kinds) and e.kind == kinds[depth]:
                reached[e] = depth + 1
        return [e for e, depth in reached.items() if depth == len(kinds) and e.last > e.first]

    def blocks_of(self, elements: list[_Element]) -> list[str]:
        return [block for e in elements for block in self.blocks[e.first : e.last]]


def _read(html: str | None) -> _Page:
    page = _Page(html if isinstance(html, str) else "")
    shown = page.around_article()
    return _Page(html, shown) if shown else page


def _mark(block: str) -> int:
    return int.from_bytes(blake2b(block.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _votes(htmls: pd.Series) -> pd.DataFrame:
    """Each page's path and score and, where no element is marked as the article, its longest block and all blocks."""
    out = []
    for html in htmls:
        page = _read(html)
        score, top = page.article()
        blocks = [] if top.tag in _ARTICLES else page.blocks_of([top])
        out.append((top.path, float(score), _mark(max(blocks, key=len, default="")), list({_mark(b) for b in blocks})))
    return pd.DataFrame(out, columns=["path", "score", "longest", "blocks"])


def _without_edges(blocks: list[str], repeated: set[int]) -> list[str]:
    """The blocks from the first to the last one that is not repeated; all of them if there is none."""
    own = [i for i, block in enumerate(blocks) if _mark(block) not in repeated] if repeated else []
    return blocks[own[0] : own[-1] + 1] if own else blocks


def _extract(htmls: pd.Series, paths: pd.Series, repeated: pd.Series) -> pd.Series:
    out = []
    for html, path, marks in zip(htmls, paths, repeated):
        page = _read(html)
        agreed = page.at_path(path) if isinstance(path, str) else []
        blocks = page.blocks_of(agreed or [page.article()[1]])
        out.append(" ".join(_without_edges(blocks, set(marks) if agreed and marks is not None else set())))
    return pd.Series(out, dtype=object)


def host(url: Column) -> Column:
    """The host of a URL in lower case, without port or a leading www; NULL if there is none."""
    return F.nullif(F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1), F.lit(""))


def host_votes(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, path, score, longest, blocks) for each page that has a host and markup."""
    votes = pages.select(host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).where("host IS NOT NULL AND html IS NOT NULL")
    found = F.pandas_udf(_votes, "path string, score double, longest long, blocks array<long>")("html")
    return votes.select("host", found.alias("v")).select("host", "v.*")


def host_paths(votes: DataFrame) -> DataFrame:
    """(host, path): the path with the highest sum of votes on each host; of equal sums, the first in the alphabet."""
    sums = votes.groupBy("host", "path").agg(F.sum(F.log1p("score")).alias("votes"))
    ranked = sums.groupBy("host").agg(F.min(F.struct((-F.round("votes", 6)).alias("order"), "path")).alias("first"))
    return ranked.where("first.order < 0").select("host", "first.path")


def repeated_blocks(votes: DataFrame, least: int = 3) -> DataFrame:
    """(host, path, repeated): blocks that stand on more than half of a host's pages at a path.

    Pages count as one if their longest blocks are equal, so copies of an article repeat nothing. A block
    must stand on ``least`` different pages. No host has more such blocks than two pages have blocks.
    """
    pages = votes.where("size(blocks) > 0")
    places = pages.select("host", "path", "longest").distinct().groupBy("host", "path").agg(F.count("*").alias("pages"))
    blocks = pages.select("host", "path", "longest", F.explode("blocks").alias("block")).distinct()
    common = blocks.groupBy("host", "path", "block").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    return common.join(places, ["host", "path"]).where("2 * n > pages").groupBy("host", "path").agg(F.collect_list("block").alias("repeated"))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", name: str = "main_text") -> DataFrame:
    """All columns of ``pages`` with the main text of each page as column ``name``.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by one space in page order. NULL, empty or textless pages give an empty
    string, and a table without pages an empty table. Pages without a host are judged on their own. A
    column called ``name`` is replaced; all other columns stay, whatever their names.
    """
    votes = stored(host_votes(pages, url_col, html_col), "page-votes")
    agreed = stored(host_paths(votes).join(repeated_blocks(votes), ["host", "path"], "left"), "host-paths")
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page"), host(F.col(url_col)).alias("host"))
    text = F.pandas_udf(_extract, "string")(F.col("page")[html_col], "path", "repeated")
    read = rows.join(agreed, "host", "left").select("page", text.alias("text"))
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c.lower() != name.lower()]
    return read.select(*kept, F.col("text").alias(name))
