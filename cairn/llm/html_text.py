"""Extract the main text of web pages by scoring their element trees.

Each paragraph gives points for its length and commas to its parent and half
of them to its grandparent. A container's points are discounted by the share
of its text that is links. The article around the best container is kept whole,
its linked titles and reference lists included, with those of its siblings that
score well enough; page furniture never takes part.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^<>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*)>", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_TELLING = re.compile(r"class|id|role|hidden|style", re.I)
#: Elements that hold page furniture, and the words whose names mark other containers as such.
FURNITURE = {"nav", "footer", "aside", "form", "button", "menu", "dialog"}
CONTAINERS = {"article", "details", "div", "dl", "figure", "main", "ol", "p", "section", "span", "table", "ul"}
FURNITURE_NAME = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget")
#: Words that may stand beside them: a related-posts list is furniture, a section on related-work is not.
NEUTRAL_NAME = re.compile(
    r"\d+(?:x\d+)?|area|articles?|bar|block|bottom|box|buttons?|container|content|desktop|form|global|icons?|inner|items?|left|links?|list|media|mobile|outer|"
    r"page|panel|posts?|primary|reader|right|secondary|section|signup|site|slot|sticky|stories|story|thread|top|unit|user|wrap|wrapper")
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu", "nav", "ol",
          "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose end tag may be left out, with the open elements that their start closes.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}}
#: Elements are not nested deeper, as in browsers.
DEEPEST = 512
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Points that a part of an article without an article element has at least: about two paragraphs.
LEAST_PART = 5.0
_WRAPPERS = {"article": 25.0, "main": 25.0}


class _Element:
    __slots__ = ("tag", "parent", "furniture", "score", "chars", "linked", "plain", "depth")

    def __init__(self, tag: str, parent: _Element | None, furniture: bool):
        self.tag, self.parent, self.furniture = tag, parent, furniture
        self.score, self.chars, self.linked, self.plain = _WRAPPERS.get(tag, 0.0), 0, 0, 0
        self.depth = parent.depth + 1 if parent else 0

    @property
    def container(self) -> _Element | None:
        """Where the points of a paragraph go: text that lies in a container directly is a paragraph of that container."""
        return self if self.tag in ("article", "body", "div", "html", "main", "section", "td") else self.parent

    def points(self) -> float:
        return self.score * (1 - self.linked / self.chars) if self.chars else 0.0

    def inside(self, kept: set[_Element]) -> bool:
        at = self
        while at is not None:
            if at in kept:
                return True
            at = at.parent
        return False


def _attributes(text: str) -> dict[str, str]:
    """Names, in lower case, and values of a tag's attributes."""
    return {name.lower(): value.strip("\"'") for name, value in reversed(_ATTRIBUTE.findall(text))}


def _is_hidden(attributes: dict[str, str]) -> bool:
    return ("hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
            or "display:none" in "".join(attributes.get("style", "").lower().split()))


def _named_furniture(attributes: dict[str, str]) -> bool:
    """True where a class name, id or role says furniture as a whole, not just in a part."""
    for name in " ".join(attributes.get(key, "") for key in ("class", "id", "role")).lower().split():
        parts = [part for part in re.split(r"[\W_]+", name) if part]
        marked = [part for part in parts if FURNITURE_NAME.fullmatch(part)]
        if marked and all(part in marked or NEUTRAL_NAME.fullmatch(part) for part in parts):
            return True
    return False


def _outside(named: set[_Element], articles: list[_Element], blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """The blocks outside elements that are furniture by name.

    A name does not count on an element around the page's main element or longest article, or, without these, around most of the text.
    """
    for owner, text, linked in blocks:
        at = owner
        while at is not None:
            at.plain += len(text) - linked
            at = at.parent
    mains = [at for at in articles if at.tag == "main" and at.plain] or sorted(articles, key=lambda at: at.plain)[-1:]
    for at in mains:
        while at is not None:
            named.discard(at)
            at = at.parent
    while True:
        left = [block for block in blocks if not block[0].inside(named)]
        largest = max(named, key=lambda at: at.plain, default=None)
        if mains or largest is None or 4 * sum(len(text) - linked for _, text, linked in left) >= largest.plain:
            return left
        named.discard(largest)


def _blocks(page: str) -> list[tuple[_Element, str, int]]:
    """The page's text blocks outside furniture: nearest block element, text, and characters inside links."""
    at = root = _Element("html", None, False)
    out, text, links, linked, end = [], [], 0, 0, 0
    opened: dict[str, int] = {}
    named: set[_Element] = set()
    articles: list[_Element] = []

    def close() -> None:
        nonlocal text, linked
        if text:
            whole = " ".join(html.unescape("".join(text)).split())
            if whole and not at.furniture:
                owner = at
                while owner.tag not in BLOCKS:
                    owner = owner.parent
                out.append((owner, whole, min(linked, len(whole))))
        text, linked = [], 0

    def leave(tag: str) -> None:
        nonlocal at, links
        while at is not root:
            name, at = at.tag, at.parent
            opened[name] -= 1
            links -= name == "a"
            if name == tag:
                return

    for token in _TOKEN.finditer(page):
        if token.start() > end:
            text.append(piece := page[end : token.start()])
            linked += len(" ".join(html.unescape(piece).split())) if links else 0
        end = token.end()
        if not token[3]:
            continue
        tag, names = token[3].lower(), token[4]
        if tag in BLOCKS:
            close()
        elif tag == "br":
            text.append(" ")
        if token[2]:
            if opened.get(tag):
                leave(tag)
            continue
        if tag in _VOID or at.depth >= DEEPEST:
            continue
        while at.tag in _CLOSES.get(tag, ()) or (tag in _CLOSES and at.tag not in BLOCKS and at is not root and any(opened.get(x) for x in _CLOSES[tag])):
            leave(at.tag)
        # The header of an article holds its title, that of a page its furniture.
        furniture = at.furniture or tag in FURNITURE or tag == "header" and not (opened.get("article") or opened.get("main"))
        own = tag in ("html", "body", "article", "main")
        attributes = _attributes(names) if names and not furniture and _TELLING.search(names) else {}
        if not own:
            furniture = furniture or _is_hidden(attributes)
        at = _Element(tag, at, furniture)
        if not furniture and tag not in ("html", "body"):
            by_name = tag in CONTAINERS and _named_furniture(attributes)
            if by_name and not own:
                named.add(at)
            elif own and not by_name:  # a single comment can be an article too
                articles.append(at)
        opened[tag] = opened.get(tag, 0) + 1
        links += tag == "a"
    text.append(page[end:])
    close()
    return _outside(named, articles, out) if named else out


def _article(best: _Element) -> _Element | None:
    """The article or main element around the best container."""
    at = best
    while at is not None and at.tag not in _WRAPPERS:
        at = at.parent
    return at


def main_text(page: str | None) -> str:
    """The blocks of the article around the best container and of its good siblings, in page order, parted by an empty line."""
    blocks = _blocks(page or "")
    seen: dict[_Element, None] = {}
    for owner, text, linked in blocks:
        points = (1 + text.count(",") + text.count("，") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        at = owner.container
        for share in (1, 0.5):
            if at is not None:
                at.score += share * points
                seen[at] = None
                at = at.parent
        at = owner
        while at is not None:
            at.chars += len(text)
            at.linked += linked
            at = at.parent
    if not seen:
        return ""
    best = max(seen, key=_Element.points)
    article = _article(best)
    if article is not None:
        enough = max(10.0, best.points() / 5)
        kept = {article} | {other for other in seen if other.parent in (best.parent, article.parent) and other.points() >= enough}
        return "\n\n".join(text for owner, text, linked in blocks if owner.inside({article}) or owner.inside(kept) and linked <= len(text) / 2)
    # Without an article element, the highest element below the body with a title or paragraph of its own is the article.
    holders, top, around, at = {owner.container for owner, _, _ in blocks}, best, set(), best.parent
    while at is not None:
        if at.tag in ("body", "html"):
            around.add(at)
        elif at in holders:
            top, around = at, set()
        else:
            around.add(at)
        at = at.parent
    kept = {top} | {other for other in seen if other not in around and other.parent in around and other.points() >= LEAST_PART}
    return "\n\n".join(text for owner, text, linked in blocks if (owner.container in around or owner.inside(kept))
                       and (linked <= len(text) / 2 or owner.tag in HEADINGS))


def extract_main_text(pages: DataFrame, page: str = "html", into: str = "main_text") -> DataFrame:
    """``pages`` with a string column ``into``: the article without menus, adverts, forms, comments and markup.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page, or one without text, gives an empty string. Each row is treated alone.
    An existing column ``into`` is replaced.
    """
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([main_text(value.as_py()) for value in column], pa.string())
    return pages.withColumn(into, F.arrow_udf(texts, "string")(page))


def main_text_report(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each row of pages and its length."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html"), into="text").select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
