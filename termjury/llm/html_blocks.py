"""Parse a web page into a flat list of text blocks with numeric features.

The shallow features follow Kohlschütter et al. (2010): the word count and link density of
a block and its two neighbours. These cannot distinguish a one-word paragraph from a one-line ad,
so each block also gets structural features derived from its enclosing elements.
"""

import html
import itertools
import re
from collections import Counter
from dataclasses import dataclass

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "in_header",
    "content_mark",
    "under_headline",
    "leads_in",
    "in_densest",
)

_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (script|style|title|textarea|noscript|noframes|iframe) (?=[\s>]) [^>]*+ (?<!/) >
             .*? (?: </\1 (?=[\s/>]) [^>]*+ >? | \Z )
           | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )? )*+) >?
           | [!?/] [^>]*+ >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "sharebar" or "adslot" join a keyword and a layout suffix without a separator.
_LAYOUT_SUFFIX = re.compile(r"(?:area|bar|block|box|list|slot|unit|wrap|wrapper)$")
# Names such as "has-sidebar" or "tag-social" describe a page's state or topic, not the element.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|is|tag|category)[-_]\S+")

# HTML tags grouped by how they affect text flow.
_FORMATTING_TAGS = frozenset(
    "abbr acronym b bdi bdo big cite code data del dfn em font i img input kbd link mark meta "
    "nobr picture q rp rt ruby s samp small source strike strong sub sup time tt u var wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist map object select svg template video".split()
)
_INLINE_TAGS = _NON_TEXT_TAGS | {"a", "ins", "label", "span"}
_VOID_TAGS = frozenset("area base col embed hr param track".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_OPTIONAL_END_TAGS = frozenset("dd dt li p td th".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)

# Tags, ARIA roles and class or id keywords that identify page sections.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form label menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle adv advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright crumbs dialog disclaimer discussion disqus foot footer gdpr legal login "
    "masthead menu meta modal nav navbar navigation newsletter notice pager pagination popup promo "
    "rail recommended related replies reply respond search share sharing side sidebar signup skip "
    "social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_MAIN_NAMES = frozenset("content main".split())
# Names containing one of these, such as "post-title", refer to metadata, not the content container.
_METADATA_NAMES = frozenset(
    "caption date heading headline info subtitle time title".split()
)


@dataclass(slots=True)
class _Element:
    """An HTML element with its block range ``first:last`` and innermost enclosing ``article``."""

    tag: str
    role: str | None
    container: "_Element | None"
    first: int
    last: int = 0
    is_link: bool = False
    is_hidden: bool = False
    heading: str | None = None
    article: int | None = None
    prose: float = 0.0


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element


def extract_block_features(page: str) -> tuple[list[str], list[tuple]]:
    """Return the block texts and their ``FEATURES`` rows, in page order."""
    blocks, elements = _BlockParser().read(page)
    unlinked_words = [block.words * (1 - block.link_density) for block in blocks]
    role_masks = _flag_blocks_by_role(blocks, elements, unlinked_words)
    in_boilerplate = role_masks["furniture"]
    in_header = role_masks["header"]
    unlinked_words = [
        0 if b or h else count
        for count, b, h in zip(unlinked_words, in_boilerplate, in_header, strict=True)
    ]
    counts = [0, *(block.words for block in blocks), 0]
    densities = [0, *(block.link_density for block in blocks), 0]
    headline_idx = _find_headline(blocks, role_masks)
    columns = (
        *(
            counts[1:-1],
            densities[1:-1],
            counts[:-2],
            densities[:-2],
            counts[2:],
            densities[2:],
        ),
        [block.element.heading is not None for block in blocks],
        in_header,
        _compute_content_scores(role_masks, unlinked_words),
        _mark_headline_scope(blocks, headline_idx, unlinked_words),
        _flag_lead_in_blocks(blocks, headline_idx, role_masks, unlinked_words),
        _flag_densest_element_blocks(blocks, elements, unlinked_words),
    )
    return [block.text for block in blocks], list(zip(*columns, strict=True))


class _BlockParser:
    """Single-pass HTML parser that tolerates unclosed and unmatched tags, as browsers do."""

    def __init__(self) -> None:
        self.open = [_Element("", None, None, 0)]
        self.open_tags = Counter()
        self.elements = list(self.open)
        self.blocks = []
        self.pieces = []
        self.linked = 0

    def read(self, page: str) -> tuple[list[_Block], list[_Element]]:
        after_break = False
        parts = [
            *_MARKUP.split(page.removeprefix("\N{BYTE ORDER MARK}")),
            None,
            None,
            None,
            None,
        ]
        for text, _, closing_slash, tag, attributes in itertools.batched(parts, 5):
            if text and not self.open[-1].is_hidden:
                self.pieces.append(text := _unescape(text))
                self.linked += len(text.split()) if self.open[-1].is_link else 0
                after_break = after_break and text.isspace()
            if tag is None or (tag := tag.lower()) in _FORMATTING_TAGS:
                continue
            if tag == "br":
                # A single <br> counts as whitespace; two in a row end the block.
                self.pieces.append(" ")
                if after_break:
                    self._end_block()
                after_break = True
                continue
            if tag not in _INLINE_TAGS and not self.open[-1].is_hidden:
                self._end_block()
            if closing_slash:
                self._close(tag)
            elif tag not in _VOID_TAGS and not (
                attributes.endswith("/") and tag != "a"
            ):
                self._start(tag, attributes)
        self._end_block()
        for element in self.open:
            element.last = len(self.blocks)
        return self.blocks, self.elements

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS and self.open[-1].tag == "p":
            self._close("p")
        if tag == "a" or tag in _OPTIONAL_END_TAGS and self.open[-1].tag == tag:
            self._close(tag)
        parent = self.open[-1]
        role = _classify_element(tag, attributes)
        element = _Element(
            tag,
            role,
            (
                parent.container
                if parent.tag in _PROSE_TAGS or parent.tag in _INLINE_TAGS
                else parent
            ),
            len(self.blocks),
            is_link=parent.is_link
            or (tag == "a" and "href" in attributes.lower())
            or (tag in _INLINE_TAGS and role == "furniture"),
            is_hidden=parent.is_hidden or role == "hidden",
            heading=tag if tag in _HEADING_TAGS else parent.heading,
            article=len(self.elements) if tag == "article" else parent.article,
        )
        self.open.append(element)
        self.open_tags[tag] += 1
        if tag not in _INLINE_TAGS:
            self.elements.append(element)

    def _close(self, tag: str) -> None:
        while self.open_tags.get(tag):
            element = self.open.pop()
            element.last = len(self.blocks)
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self.pieces and (words := "".join(self.pieces).split()):
            density = min(self.linked / len(words), 1.0)
            self.blocks.append(
                _Block(" ".join(words), len(words), density, self.open[-1])
            )
        self.pieces, self.linked = [], 0


def _unescape(text: str) -> str:
    if "&#" in text:
        text = _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
    return html.unescape(text)


def _classify_element(tag: str, attributes: str) -> str | None:
    """Return an element's role: hidden, furniture (boilerplate), header, article, main or None."""
    names = frozenset()
    if attributes:
        values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        if "hidden" in values or _INVISIBLE_STYLE.search(values.get("style", "")):
            return "hidden"
        raw_names = [
            values[key] for key in ("class", "id", "role", "itemprop") if key in values
        ]
        # A multi-word aria-label is a title and doesn't indicate the element's role.
        if len(label := values.get("aria-label", "").split()) == 1:
            raw_names += label
        if raw_names and tag not in ("html", "body", "main"):
            names = set(
                map(
                    str.lower,
                    _NAME_PART.findall(_MODIFIER_CLASS.sub("", " ".join(raw_names))),
                )
            )
            names |= {
                _LAYOUT_SUFFIX.sub("", name) for name in names
            } & _BOILERPLATE_NAMES
    if tag in _NON_TEXT_TAGS:
        return "hidden"
    # Ignore boilerplate keywords on headings, since their ids are derived from the heading text.
    if (
        tag in _BOILERPLATE_TAGS
        or names & _BOILERPLATE_NAMES
        and tag not in _HEADING_TAGS
    ):
        return "furniture"
    if tag == "header" or "header" in names:
        return "header"
    if tag in _PROSE_TAGS or names & _METADATA_NAMES:
        names = frozenset()
    if tag == "article" or names & _ARTICLE_NAMES:
        return "article"
    return "main" if tag == "main" or names & _MAIN_NAMES else None


def _flag_enclosed_blocks(num_blocks: int, elements: list[_Element]) -> list[bool]:
    """Return a mask of the blocks enclosed by at least one of ``elements``."""
    depth_deltas = [0] * (num_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.last] -= 1
    return [depth > 0 for depth in itertools.accumulate(depth_deltas[:-1])]


def _flag_blocks_by_role(
    blocks: list[_Block], elements: list[_Element], unlinked_words: list[float]
) -> dict[str, list[bool]]:
    """Return a block mask for each role.

    A boilerplate or header element that contains the headline and most of the unlinked words is
    treated as a page wrapper and ignored, unless it is an actual ``<header>`` tag.
    """
    prefix_sums = [0, *itertools.accumulate(unlinked_words)]
    headline_idx = next(
        (i for i, block in enumerate(blocks) if block.element.heading == "h1"), -1
    )
    by_role = {"furniture": [], "header": [], "article": [], "main": []}
    for element in elements:
        if element.role in by_role and not (
            element.role in ("furniture", "header")
            and element.tag != "header"
            and element.first <= headline_idx < element.last
            and prefix_sums[element.last] - prefix_sums[element.first]
            > prefix_sums[-1] / 2
        ):
            by_role[element.role].append(element)
    in_boilerplate = _flag_enclosed_blocks(len(blocks), by_role["furniture"])
    by_role["furniture"] += _find_secondary_articles(
        blocks, by_role["article"], in_boilerplate
    )
    return {
        role: _flag_enclosed_blocks(len(blocks), group)
        for role, group in by_role.items()
    }


def _find_secondary_articles(
    blocks: list[_Block], articles: list[_Element], in_boilerplate: list[bool]
) -> list[_Element]:
    """Return articles without a headline (comments, teasers) if another has a headline and text."""
    content = [
        b.element
        for b, excluded in zip(blocks, in_boilerplate)
        if not excluded and b.link_density < 1
    ]
    h1_articles = {
        element.article for element in content if element.heading == "h1"
    } - {None}
    if not any(
        element.article in h1_articles and not element.heading for element in content
    ):
        return []
    prefix_sums = [
        0,
        *itertools.accumulate(block.element.heading == "h1" for block in blocks),
    ]
    return [
        a
        for a in articles
        if a.tag == "article" and prefix_sums[a.first] == prefix_sums[a.last]
    ]


def _compute_content_scores(
    role_masks: dict[str, list[bool]], unlinked_words: list[float]
) -> list[int]:
    """Score each block: 2 in an article, 1 in a main section, -1 outside and -2 in boilerplate.

    Main sections only count if no article has text. If the page has no content markup, all
    non-boilerplate blocks score 0.
    """
    scores = [0] * len(unlinked_words)
    for score, role in enumerate(("main", "article"), 1):
        if any(itertools.compress(unlinked_words, role_masks[role])):
            scores = [score if inside else -1 for inside in role_masks[role]]
    return [
        -2 if in_boilerplate else score
        for score, in_boilerplate in zip(scores, role_masks["furniture"])
    ]


def _find_headline(
    blocks: list[_Block], role_masks: dict[str, list[bool]]
) -> int | None:
    """Return the index of the ``<h1>`` block least likely to be the site name, or None."""
    candidates = [
        (not role_masks["article"][i], block.link_density, role_masks["header"][i], i)
        for i, block in enumerate(blocks)
        if block.element.heading == "h1" and not role_masks["furniture"][i]
    ]
    return min(candidates)[-1] if candidates else None


def _mark_headline_scope(
    blocks: list[_Block], headline_idx: int | None, unlinked_words: list[float]
) -> list[int]:
    """Return 1 for blocks in the headline's scope and -1 otherwise, or all 0 without a headline.

    The scope runs from the headline to the end of the container it shares with its body text.
    """
    if headline_idx is None:
        return [0] * len(blocks)
    body_idx = next(
        (i for i in range(headline_idx + 1, len(blocks)) if unlinked_words[i]),
        headline_idx,
    )
    container = blocks[headline_idx].element
    while container.last <= body_idx:
        container = container.container
    return [1 if headline_idx <= i < container.last else -1 for i in range(len(blocks))]


def _flag_lead_in_blocks(
    blocks: list[_Block],
    headline_idx: int | None,
    role_masks: dict[str, list[bool]],
    unlinked_words: list[float],
) -> list[bool]:
    """Flag a headline that precedes the article element, and any text blocks between the two."""
    if headline_idx is None or not unlinked_words[headline_idx]:
        return [False] * len(blocks)
    stop = next(
        (
            i
            for i in range(headline_idx, len(blocks))
            if role_masks["article"][i] and unlinked_words[i]
        ),
        headline_idx,
    )
    return [
        headline_idx <= i < stop and unlinked_words[i] > 0 for i in range(len(blocks))
    ]


def _flag_densest_element_blocks(
    blocks: list[_Block], elements: list[_Element], unlinked_words: list[float]
) -> list[bool]:
    """Flag blocks in the element with the most unlinked words in itself or its direct children."""
    for block, count in zip(blocks, unlinked_words, strict=True):
        container = block.element
        if container.tag in _PROSE_TAGS or container.tag in _INLINE_TAGS:
            container = container.container
            parent_weight = 0.5
        else:
            parent_weight = 1.0
        container.prose += count
        if container.container:
            container.container.prose += count * parent_weight
    return _flag_enclosed_blocks(
        len(blocks), [max(reversed(elements), key=lambda element: element.prose)]
    )
