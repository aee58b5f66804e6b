"""Main text of web pages by two passes of rules over their blocks.

The first pass decides blocks by the elements around them, by link density, by
length and by the share of stop words. Blocks that it leaves open then take the
label of their nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from he in is it of on or that the this to was with "
    "als auch auf das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von zu "
    "au aux avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "al como con de del el en es esta la las lo los no para por que se su un una y".split()
)
#: A block with this many characters and this share of stop words is running text.
LONG_BLOCK, STOP_SHARE = 70, 0.2
#: A block with more than this share of its characters in links is navigation.
LINK_SHARE = 0.5

#: A comment, an element whose content is no markup, a tag with its attributes, or a declaration. Quotes count only after an equals sign.
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|textarea|title|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^=>]++|=(?:\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*+))?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_NAME_PARTS = re.compile(r"[^\W\d_]+")
_CAMEL_CASE = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: Words in class, id and role names for what isn't the article.
_SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements sponsor sponsored promo promos promotion promotions banner banners sidebar sidebars menu menus "
    "nav navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies consent notice notices alert alerts popup modal newsletter subscribe signup "
    "login comment comments respond responses reply replies disqus share sharing social related recommended widget widgets search complementary contentinfo".split()
)
#: Words that may stand beside them, as in "comment-list" or "site-footer". With any other word a name isn't taken for a mark, as in "related-work".
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form global icons inner item left link links list main media outer page "
    "post posts primary right secondary section site slot stories text thread title top unit wrap wrapper".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SIDE_TAGS = frozenset("nav footer aside form menu dialog head".split())
_ARTICLE_TAGS = frozenset("article main".split())
#: Elements that can stand inside a sentence without being part of it.
_DROPPED_TAGS = frozenset("button noscript object select svg template".split())
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base col embed hr img input link meta source track wbr".split())
#: Elements that end when one of these begins; any other block ends a paragraph.
_ENDED_BY = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"), "tr": ("td", "th", "tr", "p")}


class _Block:
    __slots__ = ("parts", "links", "side", "section")

    def __init__(self, side: bool, section: int):
        self.parts, self.links, self.side, self.section = [], 0, side, section


class _Element:
    """An open element: whether it marks its text as not part of the article, its article element (0 outside any), whether its text is left out."""

    __slots__ = ("name", "side", "section", "dropped", "depth")

    def __init__(self, name: str, side: bool, section: int, dropped: bool):
        self.name, self.side, self.section, self.dropped, self.depth = name, side, section, dropped, 1


def _attributes(text: str) -> tuple[dict[str, str], bool]:
    """The attributes of a tag, and whether a slash closes it at once."""
    found, end = {}, 0
    for a in _ATTRIBUTE.finditer(text):
        found.setdefault(a[1].lower(), a[2] or a[3] or a[4] or "")
        end = a.end()
    return found, text.endswith("/") and end < len(text)


def _is_marked(name: str, attributes: dict[str, str]) -> bool:
    """Whether an element is hidden or has a name for something beside the article. The id of a heading repeats its text, so it doesn't count."""
    if "hidden" in attributes or _NO_DISPLAY.search(attributes.get("style", "")):
        return True
    for key in ("class", "role") if name in _HEADINGS else ("class", "role", "id"):
        for word in attributes.get(key, "").split():
            parts = {p.lower() for p in _NAME_PARTS.findall(_CAMEL_CASE.sub("-", word))}
            if parts & _SIDE_WORDS and parts <= _SIDE_WORDS | _LAYOUT_WORDS:
                return True
    return False


def blocks_of(page: str) -> list[_Block]:
    """The text blocks of a page in order.

    ``side`` tells that an element around the block marks it as not part of the
    article; ``section`` numbers the article element around it, 0 outside any.
    Comments, scripts and marked elements inside a sentence leave no trace in it.
    """
    stack, opened = [_Element("", False, 0, False)], Counter()
    blocks, in_link, sections, at = [_Block(False, 0)], False, 0, 0

    def text(piece: str) -> None:
        if piece and not stack[-1].dropped:
            piece = html.unescape(piece)
            blocks[-1].parts.append(piece)
            if in_link:
                blocks[-1].links += len("".join(piece.split()))

    def close(name: str) -> None:
        last = None
        while last != name:
            last = stack.pop().name
            opened[last] -= 1

    for token in _TOKEN.finditer(page):
        text(page[at : token.start()])
        at = token.end()
        name, top = (token["name"] or "").lower(), stack[-1]
        if name == "br":
            text(" ")
        if not name or name == "br":
            continue
        inline, dropped = name in _INLINE_TAGS, top.dropped
        if token["end"]:
            in_link = in_link and name != "a"
            if inline:
                if top.name == name:
                    top.depth -= 1
                    if not top.depth:
                        close(name)
                continue
            if opened[name]:
                close(name)
            dropped = dropped and stack[-1].dropped
        else:
            attributes, closed = _attributes(token["attributes"])
            if name == "a":
                in_link = "href" in attributes
            if inline and top.name == name:
                top.depth += 1
                continue
            if not inline and name not in _DROPPED_TAGS:
                ended = _ENDED_BY.get(name, ("p",))
                while (around := stack[-2] if stack[-1].name in _INLINE_TAGS else stack[-1]).name in ended:
                    close(around.name)
                dropped = stack[-1].dropped
            if name not in _VOID_TAGS and not closed:
                side, section = stack[-1].side and name != "main", stack[-1].section
                marked = name not in ("html", "body") and _is_marked(name, attributes)
                if inline:
                    if marked and not dropped:
                        stack.append(_Element(name, side, section, True))
                        opened[name] += 1
                    continue
                if name in _ARTICLE_TAGS and not section:
                    sections += 1
                    section = sections
                marked = marked or name in _SIDE_TAGS or (name == "header" and not section)
                stack.append(_Element(name, side or marked, section, dropped or name in _DROPPED_TAGS))
                opened[name] += 1
        if not inline and name not in _DROPPED_TAGS and not dropped:
            in_link = False
            blocks.append(_Block(stack[-1].side, stack[-1].section))
    text(page[at:])
    return blocks


def main_text(page: str | None) -> str:
    """The article of an HTML page: its blocks in page order, one a line, with white space as single spaces."""
    filled = [(block, words) for block in blocks_of(page or "") if (words := "".join(block.parts).split())]
    linked = [0, *(block.section if block.links > LINK_SHARE * sum(map(len, words)) else 0 for block, words in filled), 0]
    found: list[tuple[str, int, bool | None]] = []  # text, section, label
    for i, (block, words) in enumerate(filled, 1):
        text, label = " ".join(words), None
        if block.side:
            label = False
        elif block.links > LINK_SHARE * sum(map(len, words)):
            # One link on its own in an article is a paragraph of it, several in a row are a menu.
            label = None if block.section and block.section not in (linked[i - 1], linked[i + 1]) else False
        elif len(text) >= LONG_BLOCK and sum(w.lower().strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
            label = True
        found.append((text, block.section, label))

    if not any(label or (label is None and section) for _, section, label in found):
        # No article element, and nothing is surely running text, as in short paragraphs or other languages: all that isn't surely something else stays.
        return "\n".join(text for text, _, label in found if label is None)
    kept = []
    before, after = _nearest(found, range(len(found))), _nearest(found, range(len(found) - 1, -1, -1))
    for i, (text, section, label) in enumerate(found):
        if label is None:
            near = [x for x in (before[i], after[i]) if x]
            inside = [x for x in near if x[1] == section and (x[2] or not section)]
            # Inside an article a block stands with the running text around it; one without any such neighbour is the article.
            label = bool(section) if not inside else min(inside, key=lambda x: (abs(x[0] - i), not x[2]))[2]
        if label:
            kept.append(text)
    return "\n".join(kept)


def _nearest(found: list[tuple[str, int, bool | None]], order: range) -> list[tuple[int, int, bool] | None]:
    """For each block the last decided one before it in ``order``, as (position, section, label)."""
    last, result = None, [None] * len(found)
    for i in order:
        result[i] = last
        if found[i][2] is not None:
            last = (i, found[i][1], found[i][2])
    return result


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html); a null or textless page gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
