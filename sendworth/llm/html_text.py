"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The rules follow Pomikalek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first pass
classifies each block by its length, stop-word density and link density. The second reclassifies short and near-good
blocks using the labels of their nearest good or bad neighbours.

Markup hints narrow the candidates: menus, adverts, comments and similar boilerplate are always excluded. If a page
marks its article, only blocks inside it are considered, and the article boundaries count as good neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence, Set
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.llm.frames import encode_utf8

SHORT_CHARS = 70
LONG_CHARS = 200
MAX_LINK_DENSITY = 0.35
MAX_LINK_DENSITY_IN_ARTICLE = 0.75
LOW_STOP_DENSITY = 0.10
HIGH_STOP_DENSITY = 0.20

# The most frequent function words of English, French, German and Spanish, in that order.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as by at be this are from or an not but have has had they we
        you he she
    le la les de des du un une et en est que qui dans pour par sur au aux avec pas ne se ce il elle nous vous
        sont ou mais
    der die das und in den von zu mit ist des sich nicht ein eine auf für im dem auch es an als aus er sie wir wird bei
    el la los las de del un una y en es que por para con no se su al lo como más pero sus le ya o este son
    """.split())

_INVISIBLE_TAGS = frozenset(
    "head title script style noscript template svg canvas iframe object audio video select textarea button".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small span
    strike strong sub sup time tt u var wbr""".split()
)
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag may be omitted before a sibling with the same tag.
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd tr td th option".split())
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar banner footer
    contentinfo copyright sidebar aside complementary widget related recommended share sharing social ad ads advert
    adverts advertisement advertising sponsor sponsored promo notice cookie cookies consent gdpr alert popup modal
    dialog newsletter subscribe signup login search comment comments replies disqus""".split()
)
# Prefixes that indicate a layout or topic rather than boilerplate, as in "has-sidebar" or "tag-social".
_MODIFIER_WORDS = frozenset("has no with without tag category".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"
_PAGE, _MAIN, _ARTICLE = range(3)


class Element(NamedTuple):
    """An open HTML element, including state inherited from its ancestors.

    `box` is the ID of the nearest block-level element. `furniture` is the boilerplate nesting depth, and
    `outer_furniture` is the ID of the outermost boilerplate element.
    """

    tag: str = ""
    box: int = 0
    parent_box: int = 0
    zone: int = _PAGE
    unseen: bool = False
    furniture: int = 0
    outer_furniture: int = 0
    title_area: bool = False
    heading: str = ""
    link: bool = False


class Block(NamedTuple):
    """The text between two block-level tags."""

    text: str
    link_density: float
    element: Element


def extract_text(
    pages_df: DataFrame, stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """Add `text`, the main text of each row's `html`, and `n_chars`, its length in code points.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space. `stop_words` must be
    lowercase. Null or empty HTML, or a page without main text, yields an empty string. Pages are never truncated, and
    malformed markup is tolerated. Rows are processed independently, and empty input yields an empty DataFrame.
    """
    stop_word_set = frozenset(stop_words)

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(html.as_py().decode(errors="replace"), stop_word_set)
                for html in html_batch
            ],
            pa.string(),
        )

    extracted_df = pages_df.withColumn(
        "text", F.arrow_udf(extract_batch, "string")(encode_utf8("html"))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_main_text(html: str, stop_words: Set[str] = STOP_WORDS) -> str:
    """Return the space-joined text of the page's blocks that are classified as good."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    blocks, in_article = _select_candidate_blocks(parser.blocks)
    labels = [classify_block(block, stop_words, in_article) for block in blocks]
    return " ".join(
        block.text
        for block, is_good in zip(
            blocks, reclassify_by_context(blocks, labels, in_article)
        )
        if is_good
    )


def classify_block(block: Block, stop_words: Set[str], in_article: bool = False) -> str:
    """Classify a block independently of its neighbours (first pass).

    Inside an article, lists and tables without stop words are left for the second pass to resolve.
    """
    if block.link_density > (
        MAX_LINK_DENSITY_IN_ARTICLE if in_article else MAX_LINK_DENSITY
    ):
        return SHORT if block.element.heading == "h1" else BAD
    if len(block.text) < SHORT_CHARS:
        return SHORT
    words = block.text.lower().split()
    stop_density = sum(word.strip(".,;:!?()\"'") in stop_words for word in words) / len(
        words
    )
    if stop_density >= HIGH_STOP_DENSITY and (
        in_article or len(block.text) >= LONG_CHARS
    ):
        return GOOD
    return (
        NEAR_GOOD
        if in_article
        or stop_density >= LOW_STOP_DENSITY
        or len(block.text) >= LONG_CHARS
        else BAD
    )


def reclassify_by_context(
    blocks: Sequence[Block], labels: Sequence[str], in_article: bool = False
) -> list[bool]:
    """Resolve undecided blocks from their neighbours' labels and return whether each block is good (second pass).

    Near-good blocks are resolved first, then short ones. A block between a good and a bad neighbour is good if it
    shares the article or a parent element with the good one, or is its heading. If the page has no good block, the
    longest undecided block is labelled good.
    """
    labels = list(labels)
    undecided = [i for i, label in enumerate(labels) if label != BAD]
    if undecided and GOOD not in labels:
        labels[max(undecided, key=lambda i: len(blocks[i].text))] = GOOD
    for pending_label in (NEAR_GOOD, SHORT):
        prev_decided = _nearest_decided(labels, range(len(labels)))
        next_decided = _nearest_decided(labels, reversed(range(len(labels))))
        for i in (i for i, label in enumerate(labels) if label == pending_label):
            good_neighbours = [
                j
                for j in (prev_decided[i], next_decided[i])
                if (in_article if j is None else labels[j] == GOOD)
            ]
            if len(good_neighbours) == 1 and not in_article:
                good_neighbours = [
                    j
                    for j in good_neighbours
                    if _belongs_with(blocks[i], blocks[j], precedes=i < j)
                ]
            labels[i] = GOOD if good_neighbours else BAD
    return [label == GOOD for label in labels]


def _nearest_decided(
    labels: Sequence[str], indices: Iterable[int]
) -> dict[int, int | None]:
    nearest, last_decided = {}, None
    for i in indices:
        nearest[i] = last_decided
        if labels[i] in (GOOD, BAD):
            last_decided = i
    return nearest


def _belongs_with(block: Block, neighbour: Block, precedes: bool) -> bool:
    element, other = block.element, neighbour.element
    shares_container = (
        element.parent_box in (other.parent_box, other.box)
        or element.box == other.parent_box
    )
    return shares_container or (precedes and bool(element.heading))


def _select_candidate_blocks(blocks: Sequence[Block]) -> tuple[list[Block], bool]:
    """Return the candidate content blocks and whether they come from an article or main region.

    Teasers are also marked up as articles, so a region is only used if it contains an h1 or at least a fifth of the
    non-link text.
    """
    wrapper_depth = _count_wrapper_levels([block.element for block in blocks])
    blocks = [block for block in blocks if block.element.furniture <= wrapper_depth]
    blocks = [
        block
        for block in blocks
        if block.element.heading or not block.element.title_area
    ]

    def count_non_link_chars(subset: Sequence[Block]) -> float:
        return sum(len(block.text) * (1 - block.link_density) for block in subset)

    for zone in (_ARTICLE, _MAIN):
        zone_blocks = [block for block in blocks if block.element.zone >= zone]
        if zone_blocks and (
            any(block.element.heading == "h1" for block in zone_blocks)
            or 5 * count_non_link_chars(zone_blocks) >= count_non_link_chars(blocks)
        ):
            return zone_blocks, True
    return blocks, False


def _count_wrapper_levels(elements: Sequence[Element]) -> int:
    """Count the boilerplate nesting levels that are only wrappers around the main content.

    A wrapper encloses either an article with an h1, or an entire page with an h1 (such as a page-wide form).
    """
    titles = [element for element in elements if element.heading == "h1"]
    is_page_wrapped = (
        bool(titles) and len({element.outer_furniture for element in elements}) == 1
    )
    return min(
        (title.furniture for title in titles if title.zone == _ARTICLE),
        default=int(is_page_wrapped),
    )


def _find_boilerplate_markers(attributes: dict[str, str | None]) -> Set[str]:
    words = set()
    for name in " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split():
        parts = [part.lower() for part in _NAME_PARTS.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(parts[:-1]):
            words.update(parts)
    return words & _BOILERPLATE_WORDS


class _BlockParser(HTMLParser):
    """Split a page into text blocks, tolerating missing or unmatched end tags and discarding truncated tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._open_tags = Counter()
        self._boxes = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._owner = self._open[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag not in _HEAD_TAGS:
            self._close("head")
        if tag == "a":
            self._close("a")
        if (
            tag not in _INLINE_TAGS
            and tag not in _INVISIBLE_TAGS
            and not self._open[-1].unseen
        ):
            self._end_block()
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS | {"p"} and self._open[-1].tag == tag:
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._open[-1].unseen:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            self._owner = element
            self._link_chars += len(" ".join(data.split())) if element.link else 0

    def close(self) -> None:
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def _element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        is_inline = tag in _INLINE_TAGS
        is_main = tag == "main" or attributes.get("role") == "main"
        markers = (
            _find_boilerplate_markers(attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        markers |= _BOILERPLATE_TAGS & {tag}
        # Track article headers separately, since they contain the title as well as a byline and dates.
        is_title_area = markers == {"header"} and parent.zone != _PAGE
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        boilerplate_depth = (
            0
            if is_main
            else parent.furniture
            + (bool(markers) and not is_title_area and not is_inline)
        )
        self._boxes += 1
        return Element(
            tag=tag,
            box=parent.box if is_inline else self._boxes,
            parent_box=parent.parent_box if is_inline else parent.box,
            zone=max(
                parent.zone,
                _ARTICLE if tag == "article" else _MAIN if is_main else _PAGE,
            ),
            unseen=parent.unseen
            or is_hidden
            or tag in _INVISIBLE_TAGS
            or is_inline
            and bool(markers)
            and not parent.heading,
            furniture=boilerplate_depth,
            outer_furniture=(
                (parent.outer_furniture or self._boxes) if boilerplate_depth else 0
            ),
            title_area=parent.title_area or is_title_area,
            heading=tag if tag in _HEADINGS else parent.heading if is_inline else "",
            link=parent.link or tag == "a" and "href" in attributes,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(text, self._link_chars / len(text), self._owner))
        self._pieces, self._link_chars = [], 0
