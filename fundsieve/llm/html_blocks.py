"""Parse an HTML page into text blocks annotated with their position in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from typing import NamedTuple

from fundsieve.llm.html_tags import END, START, tokenize_html

# Region types, inferred from the markup enclosing a block.
UNMARKED, MAIN, ARTICLE, WRAPPER, BOILERPLATE = range(5)

# HTML element categories: void, not rendered as text, and inline.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Tag names, roles, and class or ID tokens that identify a page region. An interstitial may itself
# be an <article> element, but page chrome never is. Wrappers are also boilerplate, but some sites
# enclose the whole page in a wrapper or in an element with a page chrome class.
_ADVERT_NAMES = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_STRONG_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    "comment comments disqus gdpr newsletter popup signup subscribe".split()
)
_INTERSTITIAL_NAMES = _STRONG_BOILERPLATE_NAMES | frozenset(
    "alert consent cookie cookies dialog modal notice recommended related replies reply "
    "responses".split()
)
_PAGE_CHROME_NAMES = frozenset(
    "aside banner breadcrumb breadcrumbs complementary contentinfo copyright footer masthead menu "
    "nav navbar navigation pagination search share sharing social".split()
)
_WRAPPER_NAMES = frozenset("form header sidebar widget".split())
_ARTICLE_NAMES = frozenset("article articlebody entry post story".split())
_MAIN_NAMES = frozenset("content main".split())

# Generic label tokens that describe layout components and positions.
_LAYOUT_NAMES = frozenset(
    "area articles bar block bottom box btn button buttons container global icons inner item items "
    "left link links list media mobile module outer overlay page panel posts primary right section "
    "site slot stories text this title tools top wrap wrapper".split()
)
_BOILERPLATE_NAMES = _INTERSTITIAL_NAMES | _PAGE_CHROME_NAMES
_KNOWN_NAMES = (
    _BOILERPLATE_NAMES | _WRAPPER_NAMES | _ARTICLE_NAMES | _MAIN_NAMES | _LAYOUT_NAMES
)

_COMMENTS_HEADING = re.compile(
    r"\d+ (?:comments?|responses?|replies)|(?:reader )?comments(?: \(\d+\))?"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)

# Classes such as "has-sidebar" or "comments-open" say nothing about the element's own content, and
# neither does the "ad" in a generated name such as "4ad2".
_IGNORED_LABEL = re.compile(
    r"\b(?:(?:has|no|with|without|tag|category)[-_]\S+|[a-z]++[-_](?:open|closed|enabled|free)\b"
    r"|(?=[a-f]*+\d++[a-f])[\da-f]++\b)"
)
_NAME = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# An article with a linked heading is a teaser if another has over this many times its non-link text.
_TEASER_RATIO = 3


class Block(NamedTuple):
    """A span of text between block-level tags.

    ``parent`` is the ID of the parent of the block's element, and ``distance`` is the tree distance
    from the previous block. ``wrappers`` is the number of enclosing wrappers, and ``article`` is
    the ID of the outermost enclosing article element, or 0 if there is none. ``is_doubted`` is true
    if an enclosing element, within the block's article if it has one, has an ambiguous label that
    may indicate boilerplate.
    """

    text: str
    link_share: float
    is_heading: bool
    region: int
    parent: int
    distance: int
    wrappers: int
    article: int
    is_doubted: bool

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    Any string is accepted: unclosed elements are allowed, and unmatched end tags are ignored.
    """
    parser = _BlockParser()
    for token_type, value, attributes in tokenize_html(html):
        if token_type == START:
            parser.open(value, attributes)
        elif token_type == END:
            parser.close(value)
        else:
            parser.add_text(value)
    parser.end_block()
    return _mark_teasers_as_boilerplate(_resolve_wrappers(parser.blocks))


class _Element(NamedTuple):
    """An open element on the parser stack.

    ``holder`` is the ID of the nearest block-level element, and ``parent`` is the ID of that
    element's block-level parent.
    """

    tag: str = ""
    region: int = UNMARKED
    unseen: bool = False
    in_link: bool = False
    block_tag: str = ""
    holder: int = 0
    parent: int = 0
    depth: int = 0
    wrappers: int = 0
    article: int = 0
    is_doubted: bool = False


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.stack = [_Element()]
        self.holders: dict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.elements = self.link_chars = self.last_depth = self.least_depth = 0

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        is_inline = tag in _INLINE_TAGS or tag in _IGNORED_TAGS
        if not is_inline:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        enclosing_tag = self.stack[-1].block_tag
        if not is_inline and (
            enclosing_tag == "p" or enclosing_tag == tag and tag in _CLOSED_BY_SIBLING
        ):
            self.close(enclosing_tag)

        parent = self.stack[-1]
        names = _parse_element_names(tag, attributes)
        is_hidden = parent.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if is_inline:
            in_link = parent.in_link or tag == "a" and "href" in attributes
            is_hidden = is_hidden or not names.plain.isdisjoint(_ADVERT_NAMES)
            element = parent._replace(tag=tag, unseen=is_hidden, in_link=in_link)
        else:
            self.elements += 1
            region, wrapper_depth = _classify_region(tag, names, parent)
            is_ambiguous = parent.is_doubted or names.is_doubtful
            is_ambiguous &= names.declared.isdisjoint(("article", "main", "body"))
            article_id = parent.article or (self.elements if tag == "article" else 0)
            position = (
                self.elements,
                parent.holder,
                parent.depth + 1,
                wrapper_depth,
                article_id,
            )
            element = _Element(
                tag, region, is_hidden, parent.in_link, tag, *position, is_ambiguous
            )
        self.stack.append(element)
        self.holders[tag].append(element.holder)

    def close(self, tag: str) -> None:
        if not self.holders[tag]:
            if tag in ("p", "br"):
                self.end_block()
            return
        # A formatting element opened outside the current block cannot close that block.
        if (
            tag in _INLINE_TAGS
            and tag != "a"
            and self.holders[tag][-1] != self.stack[-1].holder
        ):
            return
        while True:
            element = self.stack[-1]
            if element.tag == element.block_tag:
                self.end_block()
            self.stack.pop()
            self.holders[element.tag].pop()
            if element.tag == tag:
                self.least_depth = min(self.least_depth, self.stack[-1].depth)
                return

    def add_text(self, data: str) -> None:
        element = self.stack[-1]
        if not element.unseen:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if element.in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            element = self.stack[-1]
            link_density = min(self.link_chars / len(text), 1.0)
            is_heading = element.block_tag in _HEADING_TAGS
            distance = self.last_depth + element.depth - 2 * self.least_depth
            if (
                is_heading
                and element.block_tag != "h1"
                and _COMMENTS_HEADING.fullmatch(text)
            ):
                self.give_up(element.parent)
            position = (
                self.stack[-1].region,
                element.parent,
                distance,
                element.wrappers,
            )
            metadata = (element.article, element.is_doubted)
            self.blocks.append(
                Block(text, link_density, is_heading, *position, *metadata)
            )
            self.last_depth = self.least_depth = element.depth
        self.pieces, self.link_chars = [], 0

    def give_up(self, element_id: int) -> None:
        """Mark the remaining content of an open element as boilerplate."""
        for index in reversed(range(len(self.stack))):
            if self.stack[index].holder < element_id:
                return
            self.stack[index] = self.stack[index]._replace(region=BOILERPLATE)


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))


class _ElementNames(NamedTuple):
    """The names used to classify an element.

    ``declared`` holds the tag and role, and ``plain`` adds the tokens of unambiguous labels. A
    label such as "share-prices" may name a topic rather than boilerplate, so it is excluded from
    ``plain`` and sets ``is_doubtful``.
    """

    declared: set[str]
    plain: set[str]
    is_doubtful: bool = False


def _parse_element_names(tag: str, attributes: dict[str, str]) -> _ElementNames:
    declared = {tag, attributes.get("role", tag).lower()}
    if not attributes:
        return _ElementNames(declared, declared)
    unambiguous_names = set(declared)
    is_ambiguous = False
    labels = " ".join(attributes.get(key, "") for key in ("class", "id", "itemprop"))
    for label in _IGNORED_LABEL.sub("", labels).split():
        tokens = {*map(str.lower, _NAME.findall(label))}
        if (
            tokens <= _KNOWN_NAMES
            or tokens & _STRONG_BOILERPLATE_NAMES
            or not tokens & _BOILERPLATE_NAMES
        ):
            unambiguous_names |= tokens
        else:
            is_ambiguous = True
    return _ElementNames(declared, unambiguous_names, is_ambiguous)


def _classify_region(
    tag: str, names: _ElementNames, parent: _Element
) -> tuple[int, int]:
    """Return an element's region type and the wrapper depth of its content."""
    if "main" in names.declared:
        return MAIN, 0
    if parent.region == BOILERPLATE or tag in ("html", "body"):
        return parent.region, parent.wrappers
    if names.declared & _PAGE_CHROME_NAMES or names.plain & _INTERSTITIAL_NAMES:
        return BOILERPLATE, parent.wrappers
    wrapper_hints = (
        names.plain - {"header"} if parent.region == ARTICLE else names.plain
    )
    if tag != "article" and (
        wrapper_hints & _WRAPPER_NAMES or wrapper_hints & _PAGE_CHROME_NAMES
    ):
        return WRAPPER, parent.wrappers + 1
    if names.plain & _ARTICLE_NAMES:
        return ARTICLE, parent.wrappers
    is_main = parent.region != ARTICLE and names.plain & _MAIN_NAMES
    return (MAIN if is_main else parent.region), parent.wrappers


def _resolve_wrappers(blocks: list[Block]) -> list[Block]:
    """Distinguish wrappers that enclose the whole page from those that hold boilerplate.

    The content depth is the minimum wrapper depth of the highest-ranked content region. If
    shallower blocks have more non-link text, their minimum depth is used instead. Blocks nested
    deeper than the content are treated as boilerplate.
    """
    candidates = [block for block in blocks if block.region < WRAPPER]
    best_region = max((block.region for block in candidates), default=UNMARKED)
    depth = min(
        (block.wrappers for block in candidates if block.region == best_region),
        default=0,
    )
    outer_blocks = [block for block in candidates if block.wrappers < depth]
    inner_blocks = [block for block in candidates if block.wrappers == depth]
    if sum(block.prose for block in outer_blocks) > sum(
        block.prose for block in inner_blocks
    ):
        depth = min(block.wrappers for block in outer_blocks)
    return [
        (
            block._replace(region=max(block.region, WRAPPER))
            if block.wrappers > depth
            else block
        )
        for block in blocks
    ]


def _mark_teasers_as_boilerplate(blocks: list[Block]) -> list[Block]:
    lengths, linked_articles = Counter(), set()
    for block in blocks:
        if block.region == ARTICLE:
            lengths[block.article] += block.prose
            if block.article and block.is_heading and block.link_share > 0.5:
                linked_articles.add(block.article)
    max_len = max(lengths.values(), default=0)
    teasers = {
        article
        for article in linked_articles
        if lengths[article] * _TEASER_RATIO < max_len
    }
    return [
        block._replace(region=BOILERPLATE) if block.article in teasers else block
        for block in blocks
    ]
