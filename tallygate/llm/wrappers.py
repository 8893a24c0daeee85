"""Infer the template of a set of pages as a union-free regular expression.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (VLDB 2001). A wrapper is initialised from one
page and aligned with each subsequent page, element by element. Tag mismatches become repeated or
optional groups, and text mismatches become slots. Two wrappers align the same way as a wrapper and
a page, so a host's pages can be processed in any partition and in any order.
"""

import functools
import itertools
from collections import deque
from collections.abc import Set
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from tallygate.llm.markup import PAGE, TEXT, Node, parse, tag_of

# Minimum number of distinct pages on which a text must be identical to count as template text.
TEMPLATE_PAGES = 5


class Item(NamedTuple):
    """A child in the expression for an element's children: `x`, `x?`, `x+` or `x*`."""

    label: str
    optional: bool = False
    repeated: bool = False


# A term with multiple items is a repeated group. A label occurs in at most one term per expression.
Term = tuple[Item, ...]
Expression = tuple[Term, ...]


@functools.lru_cache(maxsize=2**10)
def align(left: Expression, right: Expression) -> Expression:
    """Return an expression that matches everything either input matches.

    Terms that share a label are merged. On a mismatch, the term that doesn't appear later on the
    other side is made optional and skipped. If both appear later on the other side, skipping
    produces a duplicate label, which `collapse_repeated_terms` resolves.
    """
    aligned = []
    left_terms = deque(left)
    right_terms = deque(right)
    remaining_labels = _labels(*left)
    while left_terms or right_terms:
        if right_terms and remaining_labels.isdisjoint(_labels(right_terms[0])):
            aligned.append(_make_optional(right_terms.popleft()))
            continue
        term = left_terms.popleft()
        remaining_labels -= _labels(term)
        if right_terms and _labels(term) & _labels(right_terms[0]):
            aligned.append(_merge_terms(term, right_terms.popleft()))
        else:
            aligned.append(_make_optional(term))
    return collapse_repeated_terms(aligned, in_one_page=False)


def collapse_repeated_terms(terms: list[Term], in_one_page: bool) -> Expression:
    """Collapse the terms from a recurring label's first to last occurrence into a repeated group."""
    last_index = {
        item.label: index for index, term in enumerate(terms) for item in term
    }
    collapsed, start, end = [], 0, 0
    for index, term in enumerate(terms):
        end = max(end, *(last_index[item.label] for item in term))
        if index == end:
            collapsed.append(
                term
                if start == end
                else _make_repeated_group(terms[start : end + 1], in_one_page)
            )
            start = end + 1
    return tuple(collapsed)


def _labels(*terms: Term) -> set[str]:
    return {item.label for term in terms for item in term}


def _make_optional(term: Term) -> Term:
    return term if term[0].optional else (term[0]._replace(optional=True),)


def _merge_terms(left: Term, right: Term) -> Term:
    if len(left) > 1 or len(right) > 1:
        return _make_repeated_group([left, right], in_one_page=False)
    (lhs,), (rhs,) = left, right
    return (
        Item(lhs.label, lhs.optional or rhs.optional, lhs.repeated or rhs.repeated),
    )


def _make_repeated_group(terms: list[Term], in_one_page: bool) -> Term:
    """Build a group `(a? b? c?)+`, which matches its items in any order without a union."""
    repeated: dict[str, bool] = {}
    for item in itertools.chain(*terms):
        recurs = item.label in repeated and (in_one_page or repeated[item.label])
        repeated[item.label] = item.repeated or recurs
    return tuple(
        Item(label, True, is_repeated) for label, is_repeated in repeated.items()
    )


@functools.lru_cache(maxsize=2**10)
def _build_expression(runs: tuple[tuple[str, bool], ...]) -> Expression:
    return collapse_repeated_terms(
        [(Item(label, False, repeated),) for label, repeated in runs], in_one_page=True
    )


@dataclass(slots=True)
class Pattern:
    """A wrapper node for one element or text node, with its match statistics."""

    label: str = PAGE
    expression: Expression = ()
    children: dict[str, "Pattern"] = field(default_factory=dict)
    pages: int = 0
    matches: int = 0
    characters: int = 0
    linked: int = 0
    # Hashes of the matched texts and their source pages, capped at what `is_template_text` needs.
    texts: set[int] = field(default_factory=set)
    sources: set[int] = field(default_factory=set)
    last_page: int = -1

    @property
    def is_template_text(self) -> bool:
        """Whether this is a template literal rather than a slot."""
        return len(self.texts) == 1 and len(self.sources) >= TEMPLATE_PAGES

    def items(self) -> list[Item]:
        """Return the child items in expression order."""
        return list(itertools.chain(*self.expression))

    def size(self) -> int:
        """Return the number of patterns in this subtree, including this one."""
        return 1 + sum(child.size() for child in self.children.values())

    def add_page(self, page: str, names: Set[str] | None = None) -> None:
        """Generalise the wrapper to match a page. If `names` is given, labels use only those."""
        self._add(parse(page, names), xxh3_64_intdigest(page.encode()), self.pages)

    def merge(self, other: "Pattern") -> None:
        """Generalise the wrapper to match everything `other` matches. This consumes `other`."""
        self._align(other.expression)
        self.pages += other.pages
        self.matches += other.matches
        self.characters += other.characters
        self.linked += other.linked
        self.texts = set(sorted(self.texts | other.texts)[:2])
        self.sources = set(sorted(self.sources | other.sources)[:TEMPLATE_PAGES])
        for label, child in other.children.items():
            self._child(label).merge(child)

    def to_plain(self) -> list:
        """Convert the pattern to a JSON-serializable list."""
        counts = [self.pages, self.matches, self.characters, self.linked]
        children = [child.to_plain() for child in self.children.values()]
        return [
            self.label,
            self.expression,
            children,
            counts,
            list(self.texts),
            list(self.sources),
        ]

    @classmethod
    def from_plain(cls, serialized: list) -> "Pattern":
        """Rebuild a pattern from the output of `to_plain`."""
        label, terms, children, counts, texts, sources = serialized
        expression = tuple(tuple(Item(*item) for item in term) for term in terms)
        by_label = {child.label: child for child in map(cls.from_plain, children)}
        return cls(label, expression, by_label, *counts, set(texts), set(sources))

    def __str__(self) -> str:
        if self.label == TEXT:
            return "#literal" if self.is_template_text else "#slot"
        inner = " ".join(map(self._term_text, self.expression))
        name = self.label.partition(">")[0]
        return inner if self.label == PAGE else f"<{name}>{inner}</{tag_of(name)}>"

    def _term_text(self, term: Term) -> str:
        texts = []
        for label, optional, repeated in term:
            quantifier = ("", "+", "?", "*")[2 * optional + repeated]
            texts.append(
                f"({self.children[label]}){quantifier}"
                if quantifier
                else str(self.children[label])
            )
        return texts[0] if len(term) == 1 else f"({' '.join(texts)})+"

    def _align(self, expression: Expression) -> None:
        self.expression = (
            align(self.expression, expression) if self.matches else expression
        )

    def _child(self, label: str) -> "Pattern":
        if label not in self.children:
            self.children[label] = Pattern(label)
        return self.children[label]

    def _add(self, node: Node, page_hash: int, page_number: int) -> None:
        if node.label == TEXT:
            self.characters += len(node.text)
            self.linked += node.linked
            if len(self.texts) < 2:
                self.texts.add(xxh3_64_intdigest(node.text.encode()))
                if len(self.sources) < TEMPLATE_PAGES:
                    self.sources.add(page_hash)
        else:
            runs: list[tuple[str, bool]] = []
            for child in node.children:
                if runs and runs[-1][0] == child.label:
                    runs[-1] = (child.label, True)
                else:
                    runs.append((child.label, False))
                self._child(child.label)._add(child, page_hash, page_number)
            self._align(_build_expression(tuple(runs)))
        self.matches += 1
        self.pages += page_number != self.last_page
        self.last_page = page_number
