"""Locate the article region of a page using the slots (text blocks) of its host's wrapper.

The wrapper classifies each slot as template, links or prose, based on how it varies across pages.

1. The headline is a top-level heading that is not template text.
2. Repeated records after the headline's prose are reader comments and mark the end of the article.
3. The body is the prose slot before the comments with the most text per page.
4. The region is the ``article`` or ``main`` element enclosing the body. If there is none, it is the
   body's container plus any neighbouring elements with paragraphs similar to the body's.
"""

import re
from collections.abc import Iterator
from itertools import filterfalse

from goalsheet.llm.markup import ARTICLE, HEADER, HEADINGS, MAIN, Element
from goalsheet.llm.wrappers import (
    MAX_LINK_DENSITY,
    PROSE,
    TEMPLATE,
    Pattern,
    match_wrapper,
)

# Tags used for text content, as opposed to page layout.
_TEXT_TAGS = HEADINGS | frozenset(
    "#text blockquote dd dl figcaption figure li ol p pre section table ul".split()
)
# Text in these tags can repeat across pages and still be content, e.g. the heading "Ingredients".
_TITLE_TAGS = HEADINGS | {"caption", "dt", "th"}
_RECORD_TAGS = frozenset("article div li section".split())
# Short text in these tags is article content, never a comment byline (author or date).
_NO_BYLINE_TAGS = frozenset("caption figcaption figure pre td th".split())
_PAGE_TAGS = ("html", "body")
# Matches the names of containers that hold tag, topic or category links.
_TAXONOMY_LINK_PATTERN = re.compile(
    "(?<![a-z])(tags?|taglist|topics|categories)(?![a-z])", re.IGNORECASE
)
# Matches the start or end of a copyright notice.
_COPYRIGHT = re.compile(
    r"^(©|copyright (©|\(c\)|\d{4})|\(c\) \d{4})|\. all rights reserved\.?$",
    re.IGNORECASE,
)

# Score multiplier applied for each signal that a slot is the article body.
_BODY_BONUS = 4
# In characters: maximum byline length, maximum lead length and minimum article text length.
_SIGNATURE_CHARS = 40
_LEAD_CHARS = 300
_STORY_CHARS = 60
# Slots with at least this mean length count as paragraphs, even if the body's are much longer.
_PARAGRAPH_CHARS = 120


def _find_enclosing_article(element: Element) -> Element | None:
    """Return the outermost enclosing ``article`` element, falling back to ``main``."""
    by_role = {node.label.role: node for node in (element, *element.ancestors())}
    return by_role.get(ARTICLE) or by_role.get(MAIN)


def _lowest_common_ancestor(element: Element, other: Element) -> Element:
    return next(node for node in (element, *element.ancestors()) if node.holds(other))


def _is_copyright_notice(slot: Element) -> bool:
    return slot.chars <= _PARAGRAPH_CHARS and bool(_COPYRIGHT.search(slot.text))


class _ArticleLocator:
    def __init__(self, wrapper: Pattern | None, root: Element):
        self._root = root
        self._pattern_of = match_wrapper(wrapper, root)
        self._slots = root.slots()
        self._prose = list(filter(self._is_prose, self._slots))
        self._headline = self._find_headline()
        self._start = self._headline.start if self._headline else 0
        self._end = self._start_of_comments()

    def _is_template(self, slot: Element) -> bool:
        return self._pattern_of[slot].kind == TEMPLATE

    def _is_prose(self, slot: Element) -> bool:
        return slot.label.tag not in HEADINGS and self._pattern_of[slot].kind == PROSE

    def _has_varied(self, slot: Element) -> bool:
        return self._pattern_of[slot].constant is None

    def _find_headline(self) -> Element | None:
        """Pick an ``h1``, preferring those in ``article`` or ``main``, then by following prose length."""
        prose_chars, candidate = {}, None
        for slot in self._slots:
            if slot.label.tag == "h1" and not self._is_template(slot):
                may_be_site_name = any(
                    node.label.role == HEADER for node in slot.ancestors()
                )
                if (
                    self._has_varied(slot)
                    or _find_enclosing_article(slot)
                    or not may_be_site_name
                ):
                    prose_chars[candidate := slot] = 0
            elif candidate and self._is_prose(slot):
                prose_chars[candidate] += slot.chars
        scores = {
            node: (bool(_find_enclosing_article(node)), chars)
            for node, chars in prose_chars.items()
        }
        return max(scores, key=scores.get, default=None)

    def _is_comment(self, element: Element, content: Element) -> bool:
        """Return whether an element starts a run of records that do not continue the article."""
        pattern = self._pattern_of[element]
        tag = element.label.tag
        if not pattern.repeated or tag not in _RECORD_TAGS:
            return False
        fields = [node for node in pattern.walk() if node.chars]
        content_pattern = self._pattern_of[content]
        if content_pattern in fields or fields[0].label.tag in ("h1", "h2", "h3"):
            return False
        enclosing = _find_enclosing_article(content)
        in_article = (
            enclosing and enclosing.label.role == ARTICLE and enclosing.holds(element)
        )
        if in_article and tag != "article" and fields[0].label.tag in HEADINGS:
            return False
        max_byline_chars = min(
            _SIGNATURE_CHARS, max(field.mean_chars for field in fields) / 2
        )
        edge_fields = (
            field
            for field in (fields[0], fields[-1])
            if field.label.tag not in _NO_BYLINE_TAGS
        )
        has_byline = any(field.mean_chars <= max_byline_chars for field in edge_fields)
        if in_article or content.parent.holds(element):
            later_prose = (slot for slot in self._prose if slot.start > element.start)
            return (
                has_byline
                and tag != "li"
                and content_pattern not in map(self._pattern_of.get, later_prose)
            )
        if has_byline or tag == "section":
            return has_byline
        is_lead = (
            content_pattern.label.name
            and not content_pattern.repeated
            and content_pattern.mean_chars <= _LEAD_CHARS
        )
        is_continuation = element.parent is content.parent.parent and fields[0].repeated
        return not (is_lead or is_continuation or (element.is_slot and tag == "li"))

    def _start_of_comments(self) -> int:
        """Return where comments start, or the page end. Comments must follow a title and prose."""
        headings = (slot for slot in self._slots if slot.label.tag in HEADINGS)
        title = self._headline or next(filterfalse(self._is_template, headings), None)
        content, content_start = None, title.start if title else self._root.end
        for element in self._root.walk(lambda node: not node.is_slot):
            if content and self._is_comment(element, content):
                containers = [
                    node for node in element.ancestors() if not node.holds(content)
                ]
                return [element, *containers][-1].start
            if (
                element.is_slot
                and element.start > content_start
                and self._is_prose(element)
            ):
                pattern = self._pattern_of[element]
                content = (
                    element
                    if content or pattern.chars >= _STORY_CHARS * pattern.pages
                    else None
                )
        return self._root.end

    def _body_weight(self, slot: Element) -> float:
        pattern = self._pattern_of[slot]
        signals = [
            slot.label.tag in _TEXT_TAGS or pattern.repeated,
            slot.start > self._start,
            self._headline and self._headline.parent is slot.parent,
            _find_enclosing_article(slot),
        ]
        chars_per_page = (pattern.chars - pattern.link_chars) / pattern.pages
        return chars_per_page * _BODY_BONUS ** sum(map(bool, signals))

    def _has_paragraphs_like(self, body: Element, container: Element) -> bool:
        slots = container.slots()
        min_chars = min(self._pattern_of[body].mean_chars / 2, _PARAGRAPH_CHARS)
        return not self._is_template(slots[0]) and any(
            self._is_prose(slot) and self._pattern_of[slot].mean_chars >= min_chars
            for slot in slots
            if slot.label.tag in _TEXT_TAGS or slot.label == body.label
        )

    def _grown_around(self, body: Element) -> Iterator[Element]:
        """Yield the body's container and its related neighbours in document order."""
        is_paragraph = body.label.tag in _TEXT_TAGS or self._pattern_of[body].repeated
        container = (
            body.parent
            if is_paragraph and body.parent.label.tag not in _PAGE_TAGS
            else body
        )
        headline = (
            self._headline if self._headline and self._start < body.start else container
        )
        common_ancestor = _lowest_common_ancestor(container.parent, headline)
        # The siblings of a complete article at the top level of the page are boilerplate.
        is_standalone = (
            container is not body
            and container.holds(headline)
            and common_ancestor.label.tag in _PAGE_TAGS
        )
        is_standalone &= container.label.tag not in _TEXT_TAGS
        container_patterns = {
            self._pattern_of[node] for node in (container, *container.ancestors())
        }

        def should_descend(element: Element) -> bool:
            is_enclosing = element.holds(container) or element.holds(headline)
            return is_enclosing and element not in (container, headline)

        for part in common_ancestor.walk(should_descend):
            if part in (container, headline):
                yield part
            elif should_descend(part) or (
                headline is not container and part.start < headline.start
            ):
                continue
            elif self._pattern_of[part] in container_patterns:
                yield part
            elif not is_standalone:
                if part.label.tag in _TEXT_TAGS or self._has_paragraphs_like(
                    body, part
                ):
                    yield part

    def _region(self) -> list[Element]:
        headline = [self._headline] if self._headline else []
        scope = _find_enclosing_article(self._headline) if headline else None
        prose = [
            slot
            for slot in self._prose
            if slot.start < self._end and (scope or slot).holds(slot)
        ]
        first_by_pattern = {self._pattern_of[slot]: slot for slot in reversed(prose)}
        body = max(
            reversed(first_by_pattern.values()), key=self._body_weight, default=None
        )
        enclosing = _find_enclosing_article(body) if body else scope
        if not enclosing:
            return list(self._grown_around(body)) if body else headline
        if not headline or self._start >= enclosing.start:
            return [enclosing]
        # If the region already has a title, add the headline only if it varies across pages.
        has_title = enclosing.slots()[0].label.tag in HEADINGS
        return (
            [enclosing]
            if has_title and not self._has_varied(*headline)
            else [*headline, enclosing]
        )

    def _is_navigation(self, element: Element) -> bool:
        """Detect navigation blocks. Link lists and paragraphs within the article count as content."""
        if not element.link_chars or element.label.tag in HEADINGS:
            return False
        if (
            element.label.role in (ARTICLE, MAIN)
            or element.start <= self._start < element.end
        ):
            return False
        first = element if element.is_slot else element.children[0]
        title_chars = (
            first.chars - first.link_chars if first.label.tag in HEADINGS else 0
        )
        if element.link_chars <= MAX_LINK_DENSITY * (element.chars - title_chars):
            return False
        if element.start < self._start or _TAXONOMY_LINK_PATTERN.search(
            element.label.name
        ):
            return True
        if _find_enclosing_article(element):
            return (
                element.label.tag == "div"
                and first.is_slot
                and self._is_template(first)
            )
        is_within_prose = (
            self._prose and self._prose[0].start < element.start < self._prose[-1].start
        )
        is_page_level = element.parent.label.tag in _PAGE_TAGS and not is_within_prose
        return element.label.tag == "div" or is_page_level

    def article(self) -> list[Element]:
        slots = [
            node
            for part in self._region()
            for node in part.walk(
                lambda node: not (node.is_slot or self._is_navigation(node))
            )
            if node.is_slot and node.start < self._end and not self._is_navigation(node)
        ]
        content_slots = [slot for slot in slots if not self._is_template(slot)]
        if (
            content_slots
            and _is_copyright_notice(content_slots[-1])
            and not _find_enclosing_article(content_slots[-1])
        ):
            content_slots.pop()
        while (
            self._end < self._root.end
            and content_slots
            and content_slots[-1].label.tag in HEADINGS
        ):
            content_slots.pop()

        def should_keep(slot: Element) -> bool:
            if not self._is_template(slot):
                return True
            is_inside = slot.start > content_slots[0].start or _find_enclosing_article(
                slot
            )
            return slot.label.tag in _TITLE_TAGS and bool(is_inside)

        end = content_slots[-1].end if content_slots else 0
        return [slot for slot in slots if slot.start < end and should_keep(slot)]


def extract_article_blocks(wrapper: Pattern | None, page: Element) -> list[str]:
    """Return the article's text blocks. Explicitly marked boilerplate must already be removed."""
    return [
        text
        for slot in _ArticleLocator(wrapper, page).article()
        for text in slot.texts()
    ]
