"""Main text of web pages, found with the help of the other pages of a host.

Text that nothing marks as surroundings is main text. Lists of links are menus
outside of the container that holds the main text and belong to it inside.
Pages of one host share their layout. Each page scores its containers and votes
on their paths of tags and classes: which one holds the main text, and which
marked ones are surroundings. What most pages of the host say then decides for
those that look different by their text alone.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.llm.common import staged

# Elements that hold no text of the page, or text for its use only.
SKIPPED = frozenset(
    "script style noscript template nav footer aside form button select option textarea iframe object svg annotation "
    "annotation-xml canvas dialog menu head title".split()
)
# Words in classes, ids and roles that mark what surrounds an article.
SURROUNDING = frozenset(
    "ad ads advert advertisement adverts banner sponsor sponsored promo promotion menu nav navbar navigation sidebar "
    "breadcrumb breadcrumbs footer cookie cookies consent gdpr notice notices alert popup modal overlay newsletter "
    "subscribe signup login social share sharing related recommended recommendations comment comments disqus respond "
    "replies toolbar pagination pager widget masthead complementary contentinfo search copyright".split()
)
COMMENTS = frozenset("comment comments disqus respond replies".split())
# Of them, words that an article's own parts can be named by.
TOPICS = frozenset("search related recommended recommendations navigation menu alert social login".split())
# Words beside them that only say where or what kind of box it is.
LAYOUT = frozenset(
    "area articles bar block body bottom box button buttons container content form group holder inner item items js left "
    "link links list main outer page panel posts primary right secondary section site slot stories top unit wrap wrapper".split()
)
# Words of names that tell what a page has, such as "no-comments".
STATES = frozenset("no not with without has have is open closed enabled disabled category tag".split())
# How surely names mark an element as surroundings.
PERHAPS, LIKELY, SURE = 1, 2, 3
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("body main article section div td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag of the key ends an open element of these names.
IMPLIED_END = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
}
# What can stand in a head; anything else ends it, as its end tag may be missing.
IN_HEAD = frozenset("title meta link style script noscript base template".split())
WORD = re.compile(r"[a-z]+")
OPEN_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


def _surrounds(tag: str, attrs: dict[str, str | None], inside_article: bool) -> bool:
    if tag in SKIPPED or (tag == "header" and not inside_article):
        return True
    return "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (attrs.get("style") or "").replace(" ", "")


def _mark(tag: str, attrs: dict[str, str | None], inside_article: bool) -> int:
    """How surely class, role and id mark an element as surroundings, 0 if not at
    all. Ids of sections, and of all elements in an article, name their topic:
    there only those of comments count. Names of inline elements, but for links,
    tell what their words are, such as a comment in a program."""
    if tag in HEADINGS or tag in ("html", "body") or (tag in INLINE and tag != "a"):
        return 0
    names = [(name, False) for key in ("class", "role") for name in (attrs.get(key) or "").lower().split()]
    if attrs.get("id"):
        names.append((attrs["id"].lower(), True))
    mark = 0
    for name, is_id in names:
        words = set(WORD.findall(name))
        topical = tag in ("main", "article") or (is_id and (inside_article or tag == "section"))
        if not inside_article and (name == "site-header" or (is_id and name == "header")):
            mark = SURE
        if not words & (COMMENTS if topical else SURROUNDING) or words & STATES:
            continue
        if inside_article and words & SURROUNDING <= TOPICS:
            mark = max(mark, PERHAPS)
        elif words <= SURROUNDING | LAYOUT:
            mark = max(mark, SURE if len(words) == 1 or words & COMMENTS else LIKELY)
        elif not is_id:
            mark = max(mark, PERHAPS)
    return mark


def _without_open_end(html: str) -> str:
    """``html`` without a comment or tag that never ends."""
    comment = html.rfind("<!--")
    if comment >= 0 and html.find("-->", comment) < 0 and html.lower().find("</script", comment) < 0:
        html = html[:comment]
    return OPEN_TAG.sub("", html)


class Page(HTMLParser):
    """Text of a page by container. Tags may be unclosed or cut off.

    ``layout`` tells by path which marked containers the page's host takes for
    surroundings; the page's own text decides on the others.
    """

    def __init__(self, html: str, layout: dict[int, bool] | None = None):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, its container, whether its text is left out
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.paths = [0]  # a hash of the tags and classes down to each container
        self.parents = [-1]
        self.articles: set[int] = set()  # containers that are article or main elements
        self.marks: dict[int, int] = {}  # how surely a container is surroundings
        self.first: dict[str, int] = {}  # containers of the first article, main and h1
        self.texts: list[tuple[int, str, bool]] = []  # container, text, whether it is a link's and no heading's
        self.feed(_without_open_end(html))
        self.close()
        self._measure(layout or {})

    def _state(self) -> tuple[int, bool]:
        return self.open[-1][1:] if self.open else (0, False)

    def _inside(self, tags: Iterable[str]) -> bool:
        return any(self.places[tag] for tag in tags)

    def _pop(self, names: tuple[str, ...], until: tuple[str, ...]) -> None:
        """Close the innermost open element of these names, if no element of
        ``until`` stands in between."""
        last = max((self.places[tag][-1] for tag in names if self.places[tag]), default=-1)
        if last < 0 or any(self.places[tag] and self.places[tag][-1] > last for tag in until):
            return
        for tag, _, _ in self.open[last:]:
            self.places[tag].pop()
        del self.open[last:]

    def _break(self) -> None:
        self.texts.append((self._state()[0], " ", False))

    def _enter(self, tag: str, classes: str | None, parent: int) -> int:
        named = ".".join([tag, *sorted(re.sub(r"\d+", "0", c) for c in (classes or "").split())])
        self.paths.append(xxhash.xxh64_intdigest(named, self.paths[parent]) >> 1)
        self.parents.append(parent)
        return len(self.paths) - 1

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (tag not in IN_HEAD and self.open and self.open[-1][0] == "head"):
            self._pop(("head",), ())
        if tag not in INLINE:
            self._break()
            if tag != "br":
                self._pop(("p",), ("article", "section", "div", "td", "body", "table", "button"))
        if tag in VOID:
            return
        if tag in IMPLIED_END:
            self._pop(IMPLIED_END[tag], ("ul", "ol", "dl", "table"))
        container, left_out = self._state()
        attrs = dict(attributes)
        inside_article = self._inside(("article", "main"))
        left_out = left_out or _surrounds(tag, attrs, inside_article)
        mark = 0 if left_out or not attrs else _mark(tag, attrs, inside_article)
        if mark or (tag in CONTAINERS and not left_out):
            container = self._enter(tag, attrs.get("class"), container)
            if tag in ("article", "main"):
                self.articles.add(container)
            if mark:
                self.marks[container] = mark
        if tag in ("article", "main", "h1") and not left_out and not mark:
            self.first.setdefault(tag, container)
        self.places[tag].append(len(self.open))
        self.open.append((tag, container, left_out))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._break()
        self._pop((tag,), ())
        if tag not in INLINE:
            self._break()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._pop(("head",), ())
        container, left_out = self._state()
        if not left_out:
            linked = self._inside("a") and not self._inside(HEADINGS)
            self.texts.append((container, data, linked))

    def _summed(self, own: list[int]) -> list[int]:
        held = own.copy()
        for i in range(len(held) - 1, 0, -1):
            held[self.parents[i]] += held[i]
        return held

    def _measure(self, layout: dict[int, bool]) -> None:
        """Tell surroundings from wrappers, and take the length of the text outside
        of links: each container's own, and with that of the containers in it."""
        own, links = [0] * len(self.paths), [0] * len(self.paths)
        for container, text, linked in self.texts:
            if any(map(str.isalnum, text)):
                (links if linked else own)[container] += len(text.strip())
        held = self._summed(own)
        self.gone = [False] * len(self.paths)
        self.surrounds: dict[int, bool] = {}  # by marked container with text
        if self.marks:
            linked, wrappers = self._summed(links), set()
            for i in self.first.values():
                while i >= 0:
                    wrappers.add(i)
                    i = self.parents[i]
            for i in range(1, len(self.paths)):
                mark = 0 if i in wrappers else self.marks.get(i, 0)
                if i in self.marks and self.paths[i] in layout:
                    surrounds = layout[self.paths[i]]
                elif mark == SURE:
                    surrounds = not held[i] or held[i] < held[0]
                else:
                    surrounds = mark > 0 and 2 * held[i] <= held[0] and (mark == LIKELY or linked[i] > held[i])
                if i in self.marks and held[i]:
                    self.surrounds[i] = surrounds
                self.gone[i] = self.gone[self.parents[i]] or surrounds
            own = [0 if gone else n for gone, n in zip(self.gone, own, strict=True)]
            held = self._summed(own)
        self.own, self.held = own, held

    def best(self) -> int:
        """The container of the main text. The way down follows most of the text
        and ends at an article, or where a container has text of its own."""
        best = 0
        for i in range(1, len(self.held)):
            if self.own[best] or best in self.articles:
                break
            if self.parents[i] == best and 2 * self.held[i] > self.held[0]:
                best = i
        return best

    def text(self, path: int) -> str:
        """Text of the page, blocks joined by one space, without what holds only
        links outside of the containers with this path. Empty if there is none."""
        named = [i for i, own in enumerate(self.paths) if own == path]
        if not named:
            return ""
        inside, above = [False] * len(self.paths), [False] * len(self.paths)
        for i in [i for i in named if self.held[i]] or named:
            inside[i] = True
        for i in range(1, len(self.paths)):
            inside[i] |= inside[self.parents[i]]
        for i in range(len(self.paths) - 1, 0, -1):
            above[self.parents[i]] |= (inside[i] or above[i]) and not inside[self.parents[i]]
        kept = inside.copy()
        for i, parent in enumerate(self.parents):
            if above[i]:
                kept[i] = self.own[i] > 0
            elif not inside[i]:
                kept[i] = self.held[i] > 0 if above[parent] else kept[parent]
        return " ".join("".join(text for container, text, _ in self.texts if kept[container] and not self.gone[container]).split())

    def main_text(self, agreed: int | None) -> str:
        """Text by the host's path, if the page has text there. A page whose own
        container of the main text reaches further up keeps that one."""
        best = self.best()
        for i, path in enumerate(self.paths):
            if path == agreed and self.held[i]:
                while i > best:
                    i = self.parents[i]
                return self.text(self.paths[best] if i == best else agreed)
        return self.text(self.paths[best])


MAIN, SURROUNDS, BELONGS = 0, 1, 2


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One vote a page for the path of its main text, and one for each path of
    marked containers; a page that takes some for surroundings and some not
    abstains."""
    for batch in batches:
        votes = []
        for host, html in zip(batch["host"], batch["html"], strict=True):
            page = Page(html or "")
            votes.append((host, page.paths[page.best()], MAIN))
            said = defaultdict(set)
            for i, surrounds in page.surrounds.items():
                said[page.paths[i]].add(SURROUNDS if surrounds else BELONGS)
            votes += [(host, path, *vote) for path, vote in said.items() if len(vote) == 1]
        yield pd.DataFrame(votes, columns=["host", "path", "vote"])


def host_layouts(hosted: DataFrame, least_pages: int = 3) -> DataFrame:
    """What the pages of each ``host`` agree on: the ``path`` of the main text,
    and the paths of marked containers that are ``surroundings`` or ``parts`` of
    the article.

    A path of marked containers is listed if pages differ on it, at least
    ``least_pages`` and 1 % of the host's pages voted, and two thirds of them
    agree. A host's lists are thus no longer than a hundred times the marked
    paths of its average page.
    """
    votes = staged(hosted.mapInPandas(_votes, "host string, path long, vote int").groupBy("host", "path", "vote").count(), "votes")
    main = votes.where(F.col("vote") == MAIN).groupBy("host").agg(
        F.max(F.struct("count", "path"))["path"].alias("path"), F.sum("count").alias("pages")
    )
    said = votes.where(F.col("vote") != MAIN).groupBy("host", F.col("path").alias("marked")).agg(
        F.sum("count").alias("voters"), F.max(F.struct("count", "vote")).alias("most")
    )
    clear = (F.col("most.count") < F.col("voters")) & (3 * F.col("most.count") >= 2 * F.col("voters")) & (F.col("voters") >= least_pages)
    agreed = said.where(clear).join(main.select("host", "pages"), "host").where("100 * voters >= pages")
    lists = agreed.groupBy("host").agg(
        *[F.collect_list(F.when(F.col("most.vote") == vote, F.col("marked"))).alias(name) for name, vote in (("surroundings", SURROUNDS), ("parts", BELONGS))]
    )
    return main.drop("pages").join(lists, "host", "left")


@F.pandas_udf(StringType())
def _main_text(html: pd.Series, path: pd.Series, surroundings: pd.Series, parts: pd.Series) -> pd.Series:
    texts = []
    for source, agreed, around, inside in zip(html, path, surroundings, parts, strict=True):
        layout = {} if around is None else dict.fromkeys(around, True) | dict.fromkeys(inside, False)
        texts.append(Page(source or "", layout).main_text(agreed))
    return pd.Series(texts, dtype="object")


def host_of(url: Column) -> Column:
    """Host name of a URL in lower case, empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with their main text in a column ``text``, which replaces a
    column of that name.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles, comments and markup are left out. An element whose names call it one
    of these is a wrapper, and stays, if it holds the page's first article, main
    or h1 element or most of its text, unless two thirds of the host's pages
    say otherwise. Character references are decoded, white space within a block
    becomes one space, and blocks are joined by one space. Lists of links are
    left out too where they stand outside of the container that the host's pages
    agree on, or of the page's own if that one is wider or the page lacks the
    host's. All other text is kept. Null and empty pages have an empty text;
    pages without a host vote together.
    """
    hosted = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    agreed = staged(host_layouts(hosted), "layouts")
    kept = [pages[c] for c in pages.columns if c != "text"]
    text = _main_text(pages[html_col], agreed["path"], agreed["surroundings"], agreed["parts"]).alias("text")
    return pages.join(agreed, host_of(pages[url_col]) == agreed["host"], "left").select(*kept, text)
