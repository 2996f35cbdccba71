"""Parse an HTML page into a well-nested tree of block elements and text blocks.

Scripts, styles, embedded media and comments are skipped, inline markup is flattened into the
surrounding text, and unclosed tags are closed implicitly, so any string yields a tree. Depth is
unlimited because all traversals are iterative.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import dropwhile, filterfalse
from typing import NamedTuple

# Element roles inferred from markup. FURNITURE is boilerplate; SUSPECT is possible boilerplate.
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
SUSPECT = "suspect"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML elements that start a new text block.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# HTML elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, besides paragraphs and headings.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and words in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies dialog footer masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply respond responses share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Words that describe an element's position or shape rather than its content.
_LAYOUT_WORDS = frozenset(
    """area article articles author bar block body bottom box btn button buttons card col column
    container content cta entry form global header holder icons inline inner item items left link
    links list main media message meta mobile outer page panel post posts primary reader right row
    secondary section side site slot sticky stories text thread title tools top unit user wrap
    wrapper zone""".split()
)
# Generic containers, whose purpose can only be inferred from their class, id or role.
_CONTAINER_TAGS = frozenset("div ol section ul".split())
# An article inside one of these tags is a teaser for another page.
_NON_WRAPPER_TAGS = frozenset("aside footer nav".split())
# Minimum non-link characters for a SUSPECT element to count as prose.
_MIN_PROSE_CHARS = 200
# Minimum non-link characters for text in an article header to count as a lead, not a byline.
_LEAD_CHARS = 100
# A container with at least this link density is a single slot, regardless of its child count.
_MENU_LINK_DENSITY = 0.95

_TOKEN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (audio|canvas|iframe|noscript|object|script|style|svg|template|textarea|title|video)
        (?![^\s/>])
        (?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ROLE_ATTRIBUTE_HINT = re.compile("class|id|role|style", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# In "post-with-sidebar" or "tag-cookies", the suffix names a neighbour or topic, not a role.
_MODIFIER = re.compile(
    "(?:(?:^|[-_])(?:has|no|with|without)|^category|^tag)[-_].*", re.IGNORECASE
)
_HASH_LIKE = re.compile("[0-9][a-z]", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    r"[\d ]*((reader|user|leave a) )?(comments?|repl(y|ies)|responses?)[\d ():]*",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    r"ad|advert(isement)?s?|sponsored( content| links)?", re.IGNORECASE
)
_HIDING_STYLE = re.compile(
    r"(?<![\w-])(display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{12,};?")


class Label(NamedTuple):
    """Key for matching elements that are the same part of a page layout."""

    tag: str
    name: str = ""
    role: str = ""


@dataclass(slots=True, eq=False)
class Element:
    """A block with either ``text`` or ``children``. ``link_chars`` of its ``chars`` are in links.

    A slot is treated as a single unit: a text block, a heading, or a container of mostly links. The
    element and its descendants have the pre-order indices in the range [``start``, ``end``).
    """

    label: Label
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    children: list["Element"] = field(default_factory=list)
    parent: "Element | None" = field(default=None, repr=False)
    is_slot: bool = True
    start: int = 0
    end: int = 0

    def walk(
        self, should_descend: Callable[["Element"], bool] = bool
    ) -> Iterator["Element"]:
        """Traverse this subtree in pre-order, descending only where ``should_descend`` is true."""
        stack = [self]
        while stack:
            yield (element := stack.pop())
            if element.children and should_descend(element):
                stack += reversed(element.children)

    def slots(self) -> list["Element"]:
        return [
            node for node in self.walk(lambda node: not node.is_slot) if node.is_slot
        ]

    def texts(self) -> list[str]:
        return (
            [node.text for node in self.walk() if node.text]
            if self.children
            else [self.text]
        )

    def ancestors(self) -> Iterator["Element"]:
        element = self
        while element := element.parent:
            yield element

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start < self.end


def _infer_role_from_name(name: str, is_id: bool) -> str:
    """Infer a role from a class or id: "ad-slot" and "google-ad" are ads, "share-price" is not."""
    parts = filterfalse(_HASH_LIKE.search, re.split("[-_]", _MODIFIER.sub("", name)))
    words = [word.lower() for part in parts for word in _NAME_WORD.findall(part)]
    matches = [
        word in _BOILERPLATE_WORDS for word in words if word not in _LAYOUT_WORDS
    ]
    if not any(matches):
        return HEADER if "header" in words else ""
    # An id is often an anchor generated from a title, such as "immune-responses".
    return FURNITURE if all(matches) or (matches[-1] and not is_id) else SUSPECT


@lru_cache(maxsize=4096)
def _build_label(tag: str, attributes: str) -> Label:
    if tag == "body":
        return Label(tag)
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    attr_keys = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    names = [
        (name, key == "id") for key in attr_keys for name in attrs.get(key, "").split()
    ]
    roles = {_infer_role_from_name(*name) for name in names}
    # Content behind an open dialog is also aria-hidden, so this alone must not remove prose.
    if attrs.get("aria-hidden") == "true":
        roles.add(SUSPECT)
    is_hidden = "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", ""))
    role = ""
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or FURNITURE in roles
        or attrs.get("role") == "search"
    ):
        role = FURNITURE
    elif tag == "header" or (HEADER in roles and tag in _CONTAINER_TAGS):
        role = HEADER
    elif ARTICLE in (tag, attrs.get("role")) or attrs.get("itemprop") == "articleBody":
        role = ARTICLE
    elif MAIN in (tag, attrs.get("role")):
        role = MAIN
    elif (
        SUSPECT in roles
        and tag in _CONTAINER_TAGS
        and (tag != "section" or "class" in attrs)
    ):
        role = SUSPECT
    return Label(tag, re.sub("[0-9]{3,}", "", names[0][0])[:40] if names else "", role)


_TEXT_LABEL = Label("#text")


class _TreeBuilder:
    def __init__(self):
        self.open = [Element(Label("html"))]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0
        self._in_link = False
        # The inline tag whose content is being skipped, and its nesting depth.
        self._muted_by, self._muted_depth = None, 0

    def add_text(self, text: str) -> None:
        if self._muted_by:
            return
        if "&" in text:
            text = unescape(
                _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._parts.append(text)
        self._link_chars += len(text) if self._in_link else 0

    def inline_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        if tag == "br":
            self._parts.append(" ")
        elif tag == self._muted_by:
            self._muted_depth += -1 if is_end else 1
            self._muted_by = tag if self._muted_depth else None
        elif not (is_end or self._muted_by or tag in _VOID_TAGS or tag == "html"):
            # In a code block, a class such as "comment" is only for syntax highlighting.
            use_attrs = (
                _ROLE_ATTRIBUTE_HINT.search(attributes)
                and self.open[-1].label.tag != "pre"
            )
            if _build_label(tag, attributes if use_attrs else "").role == FURNITURE:
                self._muted_by, self._muted_depth = tag, 1

    def block_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        self.end_text()
        if is_end:
            self._end_element(tag)
            return
        to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
        while (
            (top := self.open[-1].label.tag) == "p"
            or top in HEADINGS
            or top in to_close
        ):
            self.close()
        if tag not in _VOID_TAGS:
            self.open.append(Element(_build_label(tag, attributes)))
            self._open_tags[tag] += 1

    def _end_element(self, tag: str) -> None:
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self.close()

    def end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = Element(
                _TEXT_LABEL, text, len(text), min(self._link_chars, len(text))
            )
            self.open[-1].children.append(block)
        self._parts, self._link_chars, self._muted_by = [], 0, None

    def close(self) -> None:
        """Close the innermost open element, dropping it if it contains no text."""
        element = self.open.pop()
        self._in_link, label = False, element.label
        self._open_tags[label.tag] -= 1
        if not element.children:
            return
        first = element.children[0]
        if len(element.children) == 1 and first.label is _TEXT_LABEL:
            first.label, element = label, first
        elif label.tag in _CONTAINER_TAGS and self._announces_comments(first):
            element.label = label._replace(role=FURNITURE)
        elif (
            label.tag in _CONTAINER_TAGS
            and not label.role
            and _ADVERT_LABEL.fullmatch(first.text)
        ):
            element.label = label._replace(role=SUSPECT)
        elif not label.name and label.tag in ("div", "td"):
            # Distinguish unnamed containers by the tag of their first child.
            element.label = label._replace(name=f">{first.label.tag}")
        self.open[-1].children.append(element)

    def _announces_comments(self, block: Element) -> bool:
        """Return whether ``block`` is the heading of a comments section.

        Inside an article it must include a count, since a section may just be about comments.
        """
        if block.label.tag not in HEADINGS - {"h1"} or not _COMMENTS_HEADING.fullmatch(
            block.text
        ):
            return False
        return not self._open_tags["article"] or any(map(str.isdigit, block.text))


def _compute_tree_stats(page: Element) -> Element:
    """Populate the derived fields of every element in place and return the root."""
    elements, h1_ancestors = list(page.walk()), set()
    for index in reversed(range(len(elements))):
        element = elements[index]
        element.start, element.end = index, index + 1
        if children := element.children:
            element.chars = element.link_chars = 0
            for child in children:
                child.parent = element
                element.chars += child.chars
                element.link_chars += child.link_chars
                if child.label.tag == "h1" or child in h1_ancestors:
                    h1_ancestors.add(element)
            is_menu = element.link_chars >= _MENU_LINK_DENSITY * element.chars
            is_menu &= element not in h1_ancestors
            element.is_slot = is_menu or element.label.tag in HEADINGS
            element.end = children[-1].end
    page.is_slot = False
    return page


def parse_page(html: str | None) -> Element:
    """Parse HTML into a tree of blocks. Null input yields an empty tree."""
    html = html or ""
    builder = _TreeBuilder()
    position = 0
    for token in _TOKEN.finditer(html):
        start, end = token.span()
        if position < start:
            builder.add_text(html[position:start])
        position = end
        _, slash, tag, attributes = token.groups()
        if tag:
            tag = tag.lower()
            (builder.block_tag if tag in _BLOCK_TAGS else builder.inline_tag)(
                tag, bool(slash), attributes
            )
    builder.add_text(html[position:])
    builder.end_text()
    while len(builder.open) > 1:
        builder.close()
    return _compute_tree_stats(builder.open[0])


def _is_boilerplate_or_header(element: Element) -> bool:
    if element.label.role == SUSPECT:
        return element.chars - element.link_chars < _MIN_PROSE_CHARS
    return element.label.role in (FURNITURE, HEADER)


def _find_main_text_ancestors(page: Element, headings: list[Element]) -> set[Element]:
    """Return ancestors of ``headings`` whose other non-link text is over half the page's text."""
    return {
        node
        for heading in headings
        for node in heading.ancestors()
        if node.chars - node.link_chars - heading.chars > page.chars / 2
    }


def _may_wrap_page(element: Element) -> bool:
    """Check for a form or a container named after its sidebar; some sites wrap the page in one."""
    sidebars = (node for node in element.walk() if "sidebar" in node.label.name.lower())
    return element.label.tag == "form" or (
        next(sidebars, None) is element and any(sidebars)
    )


def _find_article_containers(page: Element) -> set[Element]:
    """Return the elements that wrap the article and must be kept regardless of their role.

    These contain the main element, the headline plus most of the text, or an article with the
    page's only headline or only text. If no prose would remain, lower-level headings count too.
    """
    elements = list(page.walk())
    headings = [node for node in elements if node.label.tag in HEADINGS]
    headlines = [node for node in headings if node.label.tag == "h1"]
    containers = _find_main_text_ancestors(page, headlines)
    for main in (node for node in elements if node.label.role == MAIN):
        containers.update(
            node for node in main.ancestors() if node.label.tag not in _NON_WRAPPER_TAGS
        )

    def is_retained(element: Element) -> bool:
        return element in containers or not _is_boilerplate_or_header(element)

    retained = list(filter(is_retained, page.walk(is_retained)))
    text_blocks = [
        node for node in retained if node.text and node.label.tag not in HEADINGS
    ]
    has_prose = (
        sum(node.chars - node.link_chars for node in text_blocks) >= _MIN_PROSE_CHARS
    )
    if not has_prose and not (text_blocks and set(headings).intersection(retained)):
        candidates = filter(
            _is_boilerplate_or_header, _find_main_text_ancestors(page, headings)
        )
        containers.update(filter(_may_wrap_page, candidates))
    if text_blocks:
        headings = headlines if len(headlines) == 1 else []
    for heading in headings:
        path = list(
            dropwhile(lambda node: node.label.role != ARTICLE, heading.ancestors())
        )
        if path and not any(node.label.tag in _NON_WRAPPER_TAGS for node in path):
            return containers.union(path)
    return containers


def _extract_headings_and_lead(header: Element) -> list[Element]:
    """Return a header's headings, plus its lead paragraphs if it belongs to an article."""
    in_article = any(node.label.role in (ARTICLE, MAIN) for node in header.ancestors())
    nodes = header.walk(
        lambda node: node.label.role == HEADER or not _is_boilerplate_or_header(node)
    )
    nodes = filterfalse(_is_boilerplate_or_header, nodes if in_article else ())
    leads = {
        node
        for node in nodes
        if node.text and node.chars - node.link_chars >= _LEAD_CHARS
    }
    return [
        node for node in header.slots() if node.label.tag in HEADINGS or node in leads
    ]


def remove_boilerplate(page: Element) -> Element:
    """Remove, in place, the elements whose markup identifies them as boilerplate."""
    containers = _find_article_containers(page)
    for element in reversed(
        list(
            page.walk(
                lambda node: node in containers or not _is_boilerplate_or_header(node)
            )
        )
    ):
        if not _is_boilerplate_or_header(element):
            retained = element.children
        elif element in containers:
            retained, element.label = element.children, element.label._replace(role="")
        else:
            retained = (
                _extract_headings_and_lead(element)
                if element.label.role == HEADER
                else []
            )
            element.text = ""
        element.children = [child for child in retained if child.text or child.children]
    return _compute_tree_stats(page)
