"""Derive article extraction rules from a wrapper (a site template) and apply them to pages."""

from collections.abc import Iterator
from typing import NamedTuple

from tallygate.llm.markup import HEADINGS, PAGE, TEXT, Node, furniture_marks, tag_of
from tallygate.llm.wrappers import Pattern

KEEP, DROP, SEARCH = "keep", "drop", "search"

# Elements that define page layout, as opposed to those that are part of the text flow.
_CONTAINER_TAGS = frozenset(
    [PAGE, *"article center div form main section table td tr".split()]
)
# Boilerplate markers that can also appear on a page-wide container enclosing the article.
_LAYOUT_MARKERS = frozenset(["form", "sidebar", "widget"])
_MAX_LINK_DENSITY = 0.8
_HEADLINE_BONUS = 3


class Rule(NamedTuple):
    """Extraction rule for an element: keep its text, drop its subtree, or search its children.

    `below` maps child labels to their rules. A child that is not in the wrapper inherits its
    parent's action, unless its label marks it as boilerplate.
    """

    action: str
    below: dict[str, "Rule"]


def build_extraction_rules(wrapper: Pattern) -> Rule:
    """Build the extraction rule tree for a whole page."""
    return _ArticleLocator(wrapper).rule(wrapper, inside=False)


def extract_blocks(node: Node, rule: Rule) -> Iterator[str]:
    """Yield the text blocks selected by a rule, in document order."""
    action, child_rules = rule
    if node.text and action == KEEP:
        yield node.text
    for child in node.children if action != DROP else ():
        default_rule = Rule(DROP if furniture_marks(child.label) else action, {})
        yield from extract_blocks(child, child_rules.get(child.label, default_rule))


def _iter_descendants(pattern: Pattern) -> Iterator[Pattern]:
    yield pattern
    for child in pattern.children.values():
        yield from _iter_descendants(child)


def _contains_tag(pattern: Pattern, *tags: str) -> bool:
    return any(tag_of(node.label) in tags for node in _iter_descendants(pattern))


def _has_variable_text(pattern: Pattern) -> bool:
    """Return whether the subtree has any text not known to be constant across multiple pages."""
    return any(
        len(slot.texts) > 1 or slot.pages == 1 for slot in _iter_descendants(pattern)
    )


def _has_variable_headline(pattern: Pattern) -> bool:
    return any(
        tag_of(node.label) == "h1" and _has_variable_text(node)
        for node in _iter_descendants(pattern)
    )


def _count_non_link_chars(pattern: Pattern) -> int:
    return sum(slot.characters - slot.linked for slot in _iter_descendants(pattern))


def _is_container(pattern: Pattern) -> bool:
    return tag_of(pattern.label) in _CONTAINER_TAGS or "-" in tag_of(pattern.label)


class _ArticleLocator:
    """Locates the article in a wrapper: the container with the most variable non-link text."""

    def __init__(self, wrapper: Pattern):
        self._pages = wrapper.pages
        self._page_prose = _count_non_link_chars(wrapper)
        self._parents: dict[int, Pattern] = {}
        self._content = {
            id(pattern): pattern for pattern in self._walk(wrapper, in_article=False)
        }
        self._roots: set[int] = set()
        self._bodies: set[int] = set()

        # A host may use several layouts, whose article bodies never appear on the same page.
        remaining_pages = self._pages
        for container in sorted(
            filter(_is_container, self._content.values()), key=self._rank, reverse=True
        ):
            if self._prose(container) and container.pages <= remaining_pages:
                remaining_pages -= container.pages
                self._bodies.update(map(id, self._lineage(container)))
                root = self._root_around(container)
                self._roots.update(map(id, [*self._lead_in(root), root]))

    def rule(self, pattern: Pattern, inside: bool) -> Rule:
        """Build the rule for a pattern. `inside` indicates whether it is within an article."""
        if id(pattern) not in self._content or inside and self._is_listing(pattern):
            return Rule(DROP, {})
        is_headline = tag_of(pattern.label) == "h1" and not self._has_headline()
        inside = inside or is_headline or id(pattern) in self._roots
        child_rules = {
            label: self.rule(child, inside) for label, child in pattern.children.items()
        }
        if not inside and all(rule.action == DROP for rule in child_rules.values()):
            return Rule(DROP, {})
        return Rule(KEEP if inside else SEARCH, child_rules)

    def _walk(self, pattern: Pattern, in_article: bool) -> Iterator[Pattern]:
        """Yield content patterns, skipping boilerplate elements and static template text."""
        yield pattern
        in_article |= tag_of(pattern.label) == "article"
        for child in pattern.children.values():
            self._parents[id(child)] = pattern
            if not self._is_furniture(child, in_article) and not self._is_boilerplate(
                child
            ):
                yield from self._walk(child, in_article)

    def _is_furniture(self, pattern: Pattern, in_article: bool) -> bool:
        markers = furniture_marks(pattern.label)
        if (
            not markers
            or markers == {"header"}
            and (in_article or _has_variable_headline(pattern))
        ):
            return False
        if markers <= _LAYOUT_MARKERS and self._is_frame(pattern):
            return False
        return not any(
            tag_of(node.label) == "main"
            or tag_of(node.label) == "article"
            and _contains_tag(node, "h1")
            for node in _iter_descendants(pattern)
        )

    def _is_frame(self, pattern: Pattern) -> bool:
        """Return whether a pattern holds most non-link text and a container with the headline."""
        containers = filter(_is_container, pattern.children.values())
        return 2 * _count_non_link_chars(pattern) > self._page_prose and any(
            map(_has_variable_headline, containers)
        )

    def _is_boilerplate(self, pattern: Pattern) -> bool:
        """Return whether a pattern is static template text found on at least half of the pages.

        An article's own headline and paragraphs are exempt, since they repeat on duplicate pages.
        """
        if not pattern.is_template_text or 2 * pattern.pages < self._pages:
            return False
        tags = [tag_of(ancestor.label) for ancestor in self._lineage(pattern)]
        return tags[1:3] not in (["h1", "article"], ["p", "article"])

    def _is_listing(self, pattern: Pattern) -> bool:
        """Return whether a pattern is a link menu or a repeated composite record, e.g. comments."""
        if id(pattern) in self._bodies or tag_of(pattern.label) in {
            TEXT,
            "p",
            "li",
            *HEADINGS,
        }:
            return False
        slots = [node for node in _iter_descendants(pattern) if node.label == TEXT]
        if sum(slot.linked - _MAX_LINK_DENSITY * slot.characters for slot in slots) > 0:
            return tag_of(pattern.label) in ("div", "ol", "ul") and not _contains_tag(
                pattern, "h1"
            )
        repeated_labels = {
            item.label for item in self._parents[id(pattern)].items() if item.repeated
        }
        return (
            tag_of(pattern.label) in ("article", "div")
            and pattern.label in repeated_labels
            and len(pattern.children) > 1
            and not _contains_tag(pattern, "figure", "pre", "table", *HEADINGS)
        )

    def _lineage(self, pattern: Pattern) -> list[Pattern]:
        path_to_root = [pattern]
        while id(path_to_root[-1]) in self._parents:
            path_to_root.append(self._parents[id(path_to_root[-1])])
        return path_to_root

    def _flow(self, container: Pattern) -> Iterator[Pattern]:
        """Yield a container's content descendants, skipping nested containers."""
        for child in container.children.values():
            if id(child) in self._content and not _is_container(child):
                yield child
                yield from self._flow(child)

    def _prose(self, container: Pattern) -> int:
        return sum(slot.characters - slot.linked for slot in self._flow(container))

    def _is_headed(self, container: Pattern) -> bool:
        return any(tag_of(pattern.label) == "h1" for pattern in self._flow(container))

    def _has_headline(self) -> bool:
        return any(
            _contains_tag(self._content[root_id], "h1") for root_id in self._roots
        )

    def _rank(self, container: Pattern) -> tuple:
        """Rank a container by enclosing `main` and `article` tags, then non-link text per match."""
        labels = [pattern.label for pattern in self._lineage(container)]
        tags = set(map(tag_of, labels))
        text_score = self._prose(container) * container.pages / container.matches
        bonus = _HEADLINE_BONUS if self._is_headed(container) else 1
        return "main" in tags, "article" in tags, text_score * bonus, labels

    def _root_around(self, body: Pattern) -> Pattern:
        """Return the enclosing `article`, else the container with the headline, else the body."""
        path_to_root = self._lineage(body)
        articles = [
            pattern for pattern in path_to_root if tag_of(pattern.label) == "article"
        ]
        headline_containers = [
            node
            for node in path_to_root[:2]
            if node.label != PAGE and self._is_headed(node)
        ]
        return [*articles, *headline_containers, body][0]

    def _lead_in(self, root: Pattern) -> list[Pattern]:
        """For a root with no headline, return its preceding siblings from the nearest heading."""
        parent = self._parents.get(id(root), root)
        if parent.label == PAGE or _contains_tag(root, "article", "h1"):
            return []
        labels = [item.label for item in parent.items()]
        preceding = [
            parent.children[label] for label in labels[: labels.index(root.label)]
        ]
        preceding = [sibling for sibling in preceding if id(sibling) in self._content]
        for index, sibling in reversed(list(enumerate(preceding))):
            if (
                _has_variable_headline(sibling)
                or tag_of(sibling.label) in HEADINGS
                and _has_variable_text(sibling)
            ):
                return preceding[index:]
        return []
