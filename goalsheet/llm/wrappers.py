"""Wrapper induction: infer a union-free regular expression that matches all pages of a host.

Each page starts as a wrapper that matches only itself. As in RoadRunner (Crescenzi, Mecca and
Merialdo, 2001), aligning two wrappers and resolving their mismatches produces a wrapper that
matches the pages of both:

- different texts at the same position become a text slot,
- a consecutively repeated tag sequence becomes a repeated group,
- tags present on only one side become optional,
- a long sequence becomes a repeated group of optional parts, ``(a? b? ...)+``.

Merging accepts wrappers built from any number of pages, so it can run as a tree reduction across
tasks. It only ever generalises: a wrapper matches every page it was inferred from.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, fields
from difflib import SequenceMatcher
from operator import attrgetter

from goalsheet.llm.markup import Element, Label

GROUP_TAG, ANY_NAME = "#group", "*"
# Slot content types, inferred from how a slot varies across pages.
TEMPLATE = "template"
LINKS = "links"
PROSE = "prose"

# Text is classified as template if it never varies and occurs with this many distinct articles.
TEMPLATE_MIN_SUPPORT = 3
# Text with more than this fraction of its characters in links is classified as navigation.
MAX_LINK_DENSITY = 0.7

_MAX_GROUP_LENGTH = 4
# Sequences longer than this are treated as unordered.
_LONG_SEQUENCE_THRESHOLD = 64


@dataclass(slots=True, eq=False)
class Pattern:
    """An element or group of consecutive elements, with statistics aggregated over its instances.

    ``constant`` is the checksum of a slot's text if it is identical on all pages, otherwise None.
    ``elements`` holds the matched instances and is only retained within a single page.
    """

    label: Label
    children: list["Pattern"]
    optional: bool = False
    repeated: bool = False
    unordered: bool = False
    pages: int = 1
    instances: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    witnesses: tuple[int, ...] = ()
    elements: list[Element] = field(default_factory=list)

    @property
    def kind(self) -> str:
        if self.constant is not None and len(self.witnesses) >= TEMPLATE_MIN_SUPPORT:
            return TEMPLATE
        return LINKS if self.link_chars > MAX_LINK_DENSITY * self.chars else PROSE

    @property
    def mean_chars(self) -> float:
        return self.chars / self.instances

    def walk(self) -> Iterator["Pattern"]:
        stack = [self]
        while stack:
            yield (pattern := stack.pop())
            stack += reversed(pattern.children)

    def merge(self, other: "Pattern", same_page: bool = False) -> None:
        """Generalise this pattern in place to also match ``other``, which must not be reused."""
        stack = [(self, other)]
        while stack:
            pattern, other = stack.pop()
            pattern._add_totals(other, same_page)
            if pattern.children or other.children:
                stack += pattern._take_children(other)

    def _add_totals(self, other: "Pattern", same_page: bool) -> None:
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.pages += 0 if same_page else other.pages
        self.instances += other.instances
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.elements += other.elements
        if same_page and self.chars:
            self.constant = ((self.constant or 0) + (other.constant or 0)) % 2**32
            self.witnesses = self.witnesses or other.witnesses
        elif self.constant is None or self.constant != other.constant:
            self.constant, self.witnesses = None, ()
        else:
            self.witnesses = tuple(
                sorted({*self.witnesses, *other.witnesses})[:TEMPLATE_MIN_SUPPORT]
            )

    def _take_children(self, other: "Pattern") -> list[tuple["Pattern", "Pattern"]]:
        """Add the children of ``other`` to this pattern and return the pairs still to be merged."""
        if self.unordered or other.unordered:
            self.children += other.children
            return self.give_up_order()
        pairs = align(self.children, other.children)
        self.children = [left or right for left, right in pairs]
        for child, pair in zip(self.children, pairs):
            child.optional |= None in pair
        is_long = len(self.children) > _LONG_SEQUENCE_THRESHOLD
        return (self.give_up_order() if is_long else []) + [
            pair for pair in pairs if None not in pair
        ]

    def give_up_order(self) -> list[tuple["Pattern", "Pattern"]]:
        """Mark the children unordered, deduplicate them by label and return the pairs to merge.

        When there are many distinct labels, children that occur on few pages get a wildcard name.
        This stops the wrapper from growing with every page on hosts that number their elements.
        """
        has_many_labels = (
            len({child.label for child in self.children}) > _LONG_SEQUENCE_THRESHOLD
        )
        by_label, pairs = {}, []
        for child in self.children:
            if has_many_labels and child.pages * _LONG_SEQUENCE_THRESHOLD < self.pages:
                child.label = child.label._replace(name=ANY_NAME)
            if by_label.setdefault(child.label, child) is not child:
                pairs.append((by_label[child.label], child))
        self.children, self.unordered = list(by_label.values()), True
        return pairs

    def expression(self) -> str:
        """Render the pattern as a human-readable regular expression."""
        rendered = {}
        for pattern in reversed(list(self.walk())):
            (tag, name, _), parts = pattern.label, map(rendered.pop, pattern.children)
            body = f"(({')?('.join(parts)})?)+" if pattern.unordered else "".join(parts)
            if tag != GROUP_TAG:
                text = (
                    ""
                    if not pattern.chars
                    else "#SLOT" if pattern.constant is None else "#CONSTANT"
                )
                body = f"<{f'{tag} {name}'.strip()}>{text}{body}</{tag}>"
            quantifier = (("", "+"), ("?", "*"))[pattern.optional][pattern.repeated]
            rendered[pattern] = f"({body}){quantifier}" if quantifier else body
        return rendered[self]

    def to_json(self) -> str:
        rows = [
            [pattern.label, len(pattern.children), *_get_serialised_fields(pattern)]
            for pattern in self.walk()
        ]
        return json.dumps(rows, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Pattern":
        stack = []
        for label, num_children, *values in reversed(json.loads(text)):
            stack.append(
                cls(Label(*label), [stack.pop() for _ in range(num_children)], *values)
            )
        return stack[0]


_get_serialised_fields = attrgetter(*(f.name for f in fields(Pattern)[2:-1]))


def _get_labels(patterns: list[Pattern]) -> list[Label]:
    return [pattern.label for pattern in patterns]


def _make_group(members: list[Pattern]) -> Pattern:
    name = format(zlib.crc32(repr(_get_labels(members)).encode()), "x")
    return Pattern(
        Label(GROUP_TAG, name), members, pages=max(member.pages for member in members)
    )


def _collapse_runs(patterns: list[Pattern]) -> list[Pattern]:
    collapsed = patterns[:1]
    for pattern in patterns[1:]:
        if pattern.label == collapsed[-1].label:
            collapsed[-1].merge(pattern, same_page=True)
            collapsed[-1].repeated = True
        else:
            collapsed.append(pattern)
    return collapsed


def _group_matching_sequences(
    patterns: list[Pattern], label_sequences: set[tuple[Label, ...]]
) -> list[Pattern]:
    """Group consecutive patterns whose labels match one of ``label_sequences``."""
    labels, grouped, start = tuple(_get_labels(patterns)), [], 0
    lengths = sorted({len(sequence) for sequence in label_sequences} - {0, 1})
    while start < len(patterns):
        length = next(
            (n for n in lengths if labels[start : start + n] in label_sequences), 1
        )
        members = patterns[start : start + length]
        grouped.append(_make_group(members) if length > 1 else members[0])
        start += length
    return grouped


def _collapse_tandem_repeats(patterns: list[Pattern]) -> list[Pattern]:
    """Collapse each consecutively repeated sequence into a single repeated pattern."""
    patterns = _collapse_runs(patterns)
    for length in range(2, min(_MAX_GROUP_LENGTH, len(patterns) // 2) + 1):
        labels = tuple(_get_labels(patterns))
        windows = [
            labels[start : start + length] for start in range(len(labels) - length + 1)
        ]
        repeats = {
            window
            for window, next_window in zip(windows, windows[length:])
            if window == next_window
        }
        if repeats:
            patterns = _collapse_runs(_group_matching_sequences(patterns, repeats))
    return patterns


def align(
    left: list[Pattern], right: list[Pattern]
) -> list[tuple[Pattern | None, Pattern | None]]:
    """Align two pattern sequences by label, pairing unmatched patterns with None."""
    if _get_labels(left) == _get_labels(right):
        return list(zip(left, right))
    # A sequence that occurs only once can only be recognised as a group from the other side.
    label_sequences = {
        tuple(_get_labels(p.children)) for p in left + right if p.label.tag == GROUP_TAG
    }
    left, right = _group_matching_sequences(
        left, label_sequences
    ), _group_matching_sequences(right, label_sequences)
    pairs = []
    for opcode, i1, i2, j1, j2 in SequenceMatcher(
        None, _get_labels(left), _get_labels(right)
    ).get_opcodes():
        if opcode == "equal":
            pairs += zip(left[i1:i2], right[j1:j2])
        else:
            pairs += [(p, None) for p in left[i1:i2]] + [
                (None, p) for p in right[j1:j2]
            ]
    return pairs


def build_page_wrapper(
    page: Element, article_key: int = 0, keep_elements: bool = False
) -> Pattern:
    """Build the wrapper for a single page. ``article_key`` identifies the page's article."""
    stack = []
    for element in reversed(list(page.walk(lambda node: not node.is_slot))):
        pattern = Pattern(
            element.label, [], elements=[element] if keep_elements else []
        )
        if element.is_slot:
            pattern.chars, pattern.link_chars = element.chars, element.link_chars
            pattern.constant = zlib.crc32("\n".join(element.texts()).encode())
            pattern.witnesses = (article_key,)
        else:
            pattern.children = _collapse_tandem_repeats(
                [stack.pop() for _ in element.children]
            )
        if len(pattern.children) > _LONG_SEQUENCE_THRESHOLD:
            for child, duplicate in pattern.give_up_order():
                child.merge(duplicate, same_page=True)
        stack.append(pattern)
    return stack[0]


def match_wrapper(wrapper: Pattern | None, page: Element) -> dict[Element, Pattern]:
    """Map each slot and container of a page to its matching pattern in ``wrapper``.

    Unmatched elements fall back to a pattern inferred from this page alone.
    """
    matches = {}
    stack = [(wrapper, build_page_wrapper(page, keep_elements=True))]
    while stack:
        wrapper_pattern, page_pattern = stack.pop()
        matches.update(
            dict.fromkeys(page_pattern.elements, wrapper_pattern or page_pattern)
        )
        if wrapper_pattern and wrapper_pattern.unordered:
            by_label = dict(
                zip(_get_labels(wrapper_pattern.children), wrapper_pattern.children)
            )
            stack += [
                (by_label.get(child.label), child) for child in page_pattern.children
            ]
        elif page_pattern.children:
            pairs = align(
                wrapper_pattern.children if wrapper_pattern else [],
                page_pattern.children,
            )
            stack += [pair for pair in pairs if pair[1]]
    return matches
