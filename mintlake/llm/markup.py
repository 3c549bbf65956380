"""Split an HTML page into text blocks and select the main content by markup and repetition.

Semantic tags such as ``nav`` determine an element's role. Class and id keywords are only hints:
they never cause a wrapper of the main content to be dropped, and within the main content they
usually need further evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

# Inline elements do not break a text block; void elements have no content.
_INLINE_TAGS = frozenset("""
    a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small
    span strike strong sub sup time tt u var wbr
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose end tag may be omitted before a sibling with the same tag.
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements and roles that are never part of the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav noscript select svg template".split()
)
_REGION_TAGS = _BOILERPLATE_TAGS.union(["article", "form", "header", "main"])
_BOILERPLATE_ROLES = frozenset(
    "banner complementary contentinfo dialog navigation search".split()
)
# Class and id keywords for ads and comments, site boilerplate, and generic layout.
_AD_AND_COMMENT_WORDS = frozenset(
    "ad ads advert adverts advertisement comment comments sponsored".split()
)
_BOILERPLATE_WORDS = _AD_AND_COMMENT_WORDS.union("""
    banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu nav navbar navigation
    newsletter notice popup promo related share sidebar sponsor
    """.split())
_LAYOUT_WORDS = frozenset("""
    area bar block bottom box container inner item left links list outer panel reader right section
    site slot top user widget wrap wrapper
    """.split())
# Class names such as ``has-sidebar`` describe an element's surroundings, not the element itself.
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")

# Every alternative can match to the end of the page, so unclosed markup is scanned only once.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
        | [!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HINT_ATTRIBUTES = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_WORD = re.compile(r"\w")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# A block's repetition level within its host: none, on another page, on several, on nearly all.
UNIQUE, SHARED, COMMON, EVERYWHERE = range(4)

# Region kinds. The last three come from a class or id: an explicit ad or comment label, an
# explicit boilerplate label, or a boilerplate keyword mixed with other words.
_PAGE, _MAIN, _ARTICLE, _FURNITURE, _HEADER, _FORM, _FOREIGN, _NAMED, _HINTED = range(9)
# Block types: plain text, mostly links, only links, or the page title.
_TEXT, _LINKED, _LINKS, _TITLE = range(4)
# A form with fewer words is never treated as a content wrapper, even if the page has no other text.
_WRAPPED_WORDS = 20


class Page(NamedTuple):
    """A parsed page: its text blocks and the regions defined by its classified elements.

    The first three lists have one entry per block, and the last two have one per region. Region 0
    is the whole page, and every region comes after its parent.
    """

    texts: list[str]
    looks: list[int]
    regions: list[int]
    parents: list[int]
    kinds: list[int]

    @property
    def blocks(self) -> list[str]:
        """The main content blocks, selected by markup alone."""
        return self.main_blocks([UNIQUE] * len(self.texts))

    def declared(self) -> list[bool]:
        """Return whether each block is inside an article or main element."""
        containers = self._containers()
        return [containers[region] > 0 for region in self.regions]

    def plain_words(self) -> list[int]:
        """Return each block's word count, or zero if its markup clearly indicates boilerplate."""
        containers = self._containers()
        has_boilerplate_label = [False]
        for parent, kind in zip(self.parents[1:], self.kinds[1:]):
            has_boilerplate_label.append(
                kind > _ARTICLE
                and (has_boilerplate_label[parent] or kind in (_FOREIGN, _NAMED))
            )
        return [
            (
                0
                if containers[region] < 0
                or has_boilerplate_label[region]
                or block_type == _LINKS
                else text.count(" ") + 1
            )
            for text, block_type, region in zip(self.texts, self.looks, self.regions)
        ]

    def main_blocks(self, repetition_levels: Iterable[int]) -> list[str]:
        """Return the main content blocks, given each block's repetition level.

        The main container is the article or main element with the most unique text, falling back to
        the whole page. Within an article or main element, only forms, comments, ads and
        :data:`EVERYWHERE` blocks are dropped, plus blocks with a boilerplate hint that are also
        repeated or mostly links. For a whole page, link-only blocks and blocks that are at least
        :data:`COMMON` are dropped, as is every element with a boilerplate hint, unless it wraps
        most of the text.
        """
        repetition_levels, containers = list(repetition_levels), self._containers()
        weights = [
            n / 10 if level >= COMMON else n
            for n, level in zip(self.plain_words(), repetition_levels)
        ]
        subtree_weights = [0.0] * len(self.kinds)
        for region, weight in zip(self.regions, weights):
            subtree_weights[region] += weight
        for region in range(len(subtree_weights) - 1, 0, -1):
            subtree_weights[self.parents[region]] += subtree_weights[region] * (
                containers[region] != region
            )
        main = self._main_container(containers, subtree_weights)

        hints_by_region = {main: frozenset()}
        for region in range(main + 1, len(subtree_weights)):
            if containers[region] == main:
                kind = self.kinds[region]
                may_be_wrapper = (
                    kind == _HINTED
                    or kind == _FORM
                    and subtree_weights[region] >= _WRAPPED_WORDS
                )
                own_hints = (
                    ()
                    if may_be_wrapper
                    and 2 * subtree_weights[region] > subtree_weights[main]
                    else [kind]
                )
                hints_by_region[region] = hints_by_region[self.parents[region]].union(
                    own_hints
                )

        def should_drop(block_type: int, level: int, hints: frozenset[int]) -> bool:
            if main == 0:
                return bool(hints) or block_type == _LINKS or level >= COMMON
            is_confirmed = bool(hints) and (
                level >= SHARED or block_type in (_LINKED, _LINKS)
            )
            return (
                is_confirmed or level == EVERYWHERE or bool(hints & {_FORM, _FOREIGN})
            )

        return [
            text
            for text, block_type, region, level in zip(
                self.texts, self.looks, self.regions, repetition_levels
            )
            if region in hints_by_region
            and not should_drop(block_type, level, hints_by_region[region])
        ]

    def _containers(self) -> list[int]:
        """Return each region's innermost article, main or page container, or -1 in boilerplate."""
        containers = [0]
        for region, (parent, kind) in enumerate(
            zip(self.parents[1:], self.kinds[1:]), 1
        ):
            outer = containers[parent]
            if kind == _MAIN and (outer < 0 or self.kinds[outer] != _ARTICLE):
                containers.append(region)
            elif outer < 0 or kind == _FURNITURE or kind == _HEADER and outer == 0:
                containers.append(-1)
            else:
                containers.append(region if kind == _ARTICLE else outer)
        return containers

    def _main_container(self, containers: list[int], weights: list[float]) -> int:
        """Return the region most likely to hold the main content.

        Teasers and comments are also marked up as articles, so the score considers a candidate's
        title, position and class or id as well as its text weight.
        """
        with_title = {
            containers[r]
            for r, block_type in zip(self.regions, self.looks)
            if block_type == _TITLE
        }
        with_text = {containers[region] for region in self.regions} - {-1, 0}
        articles_with_text = {
            region for region in with_text if self.kinds[region] == _ARTICLE
        }
        candidates = sorted(
            r
            for r in with_text
            if containers[self.parents[r]] not in articles_with_text
        )
        articles = [region for region in candidates if self.kinds[region] == _ARTICLE]
        article_parents = {containers[self.parents[region]] for region in articles}
        is_boilerplate = [False]
        for parent, kind in zip(self.parents[1:], self.kinds[1:]):
            is_boilerplate.append(is_boilerplate[parent] or kind in (_FOREIGN, _NAMED))

        def score_region(region: int) -> float:
            is_secondary = (
                region in article_parents
                if self.kinds[region] == _MAIN
                else region != articles[0]
            )
            evidence = (
                2 * (region in with_title) - is_secondary - 2 * is_boilerplate[region]
            )
            return weights[region] * 4**evidence

        best = max(candidates, key=score_region, default=0)
        return 0 if is_boilerplate[best] and weights[0] > score_region(best) else best


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks in document order, decoding entities and collapsing whitespace.

    Scripts, styles and hidden inline elements are skipped. Unmatched and missing end tags are
    tolerated.
    """
    page = Page([], [], [], [0], [_PAGE])
    stack, n_open = [("", 0)], Counter()
    fragments: list[str] = []
    non_link_fragments: list[str] = []
    block_region = 0

    def add_text(raw_text: str) -> None:
        nonlocal block_region
        if (region := stack[-1][1]) is not None:
            block_region = region
            fragments.append(unescape(raw_text))
            if not n_open["a"]:
                non_link_fragments.append(fragments[-1])

    def flush_block() -> None:
        if words := "".join(fragments).split():
            page.texts.append(" ".join(words))
            page.looks.append(
                _classify_by_link_density(fragments, non_link_fragments)
                or (_TITLE if n_open["h1"] else _TEXT)
            )
            page.regions.append(block_region)
        fragments.clear()
        non_link_fragments.clear()

    def open_element(tag: str, attributes: str) -> None:
        region = stack[-1][1]
        kinds = _classify_element(tag, attributes)
        if kinds and tag in _INLINE_TAGS:
            region = None
        for kind in () if region is None else kinds:
            page.parents.append(region)
            page.kinds.append(kind)
            region = len(page.kinds) - 1
        stack.append((tag, region))
        n_open[tag] += 1

    def close_element(tag: str) -> None:
        n_remaining = n_open[tag] - 1
        while n_open[tag] > n_remaining >= 0:
            n_open[stack.pop()[0]] -= 1

    position = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            add_text(html[position : markup.start()])
        position = markup.end()
        if not markup[3]:
            continue
        is_end_tag, tag, attributes = markup[2], markup[3].lower(), markup[4]
        if fragments and tag not in _INLINE_TAGS:
            flush_block()
        if is_end_tag:
            close_element(tag)
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            if n_open["p"] and tag not in _INLINE_TAGS:
                close_element("p")
            if tag in _OPTIONAL_END_TAGS and stack[-1][0] == tag:
                close_element(tag)
            open_element(tag, attributes)
    add_text(html[position:])
    flush_block()
    return page


def _classify_by_link_density(
    fragments: list[str], non_link_fragments: list[str]
) -> int:
    if len(non_link_fragments) == len(fragments):
        return _TEXT
    if not any(map(_WORD.search, non_link_fragments)):
        return _LINKS
    return (
        _LINKED
        if 2 * sum(map(len, non_link_fragments)) < sum(map(len, fragments))
        else _TEXT
    )


def _classify_element(tag: str, attributes: str) -> tuple[int, ...]:
    """Return the kinds of the regions that an element opens, outermost first."""
    if tag in ("html", "body") or not (
        tag in _REGION_TAGS or _HINT_ATTRIBUTES.search(attributes)
    ):
        return ()
    values = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return (_FURNITURE,)
    if tag in _INLINE_TAGS or tag in _HEADING_TAGS:
        return ()
    role = values.get("role", tag)
    if "main" in (tag, role):
        return (_MAIN,)
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return (_FURNITURE,)
    labels = _LAYOUT_MODIFIER.sub(
        "", f"{values.get('class', '')} {values.get('id', '')}"
    )
    label_kind = min(filter(None, map(_classify_label, labels.split())), default=None)
    tag_kind = {"article": _ARTICLE, "header": _HEADER, "form": _FORM}.get(tag)
    return tuple(filter(None, (label_kind, tag_kind)))


def _classify_label(label: str) -> int | None:
    words = set(re.findall("[a-z]+", label)) - _LAYOUT_WORDS
    if words.isdisjoint(_BOILERPLATE_WORDS):
        return None
    if not words <= _BOILERPLATE_WORDS:
        return _HINTED
    return _NAMED if words.isdisjoint(_AD_AND_COMMENT_WORDS) else _FOREIGN
