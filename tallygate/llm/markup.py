"""A lenient HTML parser that turns any string into a tree of block elements and text nodes."""

import functools
import html
import re
from collections.abc import Set
from dataclasses import dataclass, field

TEXT = "#text"
PAGE = "#page"

# HTML tag categories. Any tag that isn't a block or custom element is treated as inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table td th tr ul""".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, and words in classes, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = """
    ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer header hidden
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sidebar social sponsor sponsored subscribe widget""".split()
# These words may have a position prefix or a container suffix, as in `topnav` and `commentlist`.
_BOILERPLATE_WORD_PATTERN = re.compile(
    rf"(?:bottom|left|main|right|site|top)?({'|'.join(_BOILERPLATE_WORDS)})"
    r"(?:area|bar|box|container|links|list|posts|slot|wrap|wrapper)?"
)
_MODIFIER_WORDS = frozenset("category has no open show tag with without".split())

# Elements nested deeper than this are flattened into their parent to bound recursion.
_MAX_DEPTH = 100

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<({"|".join(_RAW_TEXT_TAGS)})(?![^\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?
    |<[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+|\d{3,}")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_MARKER_ATTRIBUTE_PATTERN = re.compile("class|hidden|style")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z\d]+|[A-Z]+")


@dataclass(slots=True)
class Node:
    """A block element, or a text node (label `TEXT`) with a count of its characters inside links.

    An element's label is its tag followed by its class, id and role names, as in `div.story`.
    """

    label: str
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked: int = 0


def tag_of(label: str) -> str:
    """Extract the tag name from a label."""
    return label.partition(".")[0].partition(">")[0]


@functools.lru_cache(maxsize=2**14)
def furniture_marks(label: str) -> frozenset[str]:
    """Return the tag and words in a label that mark its element as boilerplate."""
    tag, *names = label.split(".")
    markers = _BOILERPLATE_TAGS & {tag}
    for name in names:
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if words.isdisjoint(_MODIFIER_WORDS):
            markers |= {
                match[1]
                for match in map(_BOILERPLATE_WORD_PATTERN.fullmatch, words)
                if match
            }
    return markers


def names_in(node: Node) -> set[str]:
    """Collect the names in the labels of a node and its descendants."""
    return set(node.label.split(".")[1:]).union(*map(names_in, node.children))


def parse(page: str, allowed_names: Set[str] | None = None) -> Node:
    """Parse a page into a block tree. Missing end tags are inferred and unmatched ones ignored.

    If `allowed_names` is given, any other name in a label is reduced to its boilerplate markers.
    """
    builder = _TreeBuilder(allowed_names)
    parts = _TOKEN_PATTERN.split(page)
    builder.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        *(parts[offset::5] for offset in range(2, 6))
    ):
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


@functools.lru_cache(maxsize=2**12)
def _label(tag: str, attributes: str) -> str:
    # Ignore ids on headings and their anchors: they repeat the heading text, not its role.
    name_attributes = (
        ("class", "role")
        if tag in {"a", "span", *HEADINGS}
        else ("class", "id", "role")
    )
    names = set()
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in name_attributes:
            names.update(_SERIAL_NUMBER_PATTERN.sub("", value).split())
        elif (
            name == "hidden" or name == "style" and _DISPLAY_NONE_PATTERN.search(value)
        ):
            names.add("hidden")
    return ".".join([tag, *sorted(names)])


def _normalize_label(label: str, allowed_names: Set[str]) -> str:
    tag, *names = label.split(".")
    parts = (
        {name} if name in allowed_names else furniture_marks(f".{name}")
        for name in names
    )
    return ".".join([tag, *sorted(set().union(*parts))])


class _TreeBuilder:
    """Builds the tree, tracking the stack of open elements and the current block's text."""

    def __init__(self, allowed_names: Set[str] | None) -> None:
        self._names = allowed_names
        self._nodes, self._tags = [Node(PAGE)], [PAGE]
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        # The inline tag whose text is being skipped, with one entry per nesting level.
        self._muted: list[str] = []
        self._muted_depth = 0

    def add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(html.unescape(text))
            self._linked += len(self._pieces[-1]) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or "-" in tag:
            self._open_block(tag, _label(tag, attributes))
        elif tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._end_text()
        elif tag in self._muted:
            self._muted.append(tag)
        elif not self._muted and tag not in _VOID_TAGS and not attributes.endswith("/"):
            may_have_markers = _MARKER_ATTRIBUTE_PATTERN.search(
                attributes
            ) and tag not in ("body", "html")
            if (
                tag in _NON_TEXT_TAGS
                or may_have_markers
                and furniture_marks(_label(tag, attributes))
            ):
                self._muted, self._muted_depth = [tag], len(self._tags)
        self._in_link |= tag == "a"

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in self._muted:
            self._muted.pop()
        elif tag in _BLOCK_TAGS or "-" in tag:
            self._end_text()
            self._close_nearest(HEADINGS if tag in HEADINGS else {tag}, ())

    def finish(self) -> Node:
        self._end_text()
        self._close_from(1)
        return self._nodes[0]

    def _open_block(self, tag: str, label: str) -> None:
        self._end_text()
        if self._tags[-1] == "p" or self._tags[-1] in HEADINGS and tag != "div":
            self._close_from(len(self._tags) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        if len(self._tags) < _MAX_DEPTH:
            node = Node(
                label if self._names is None else _normalize_label(label, self._names)
            )
            self._nodes[-1].children.append(node)
            self._nodes.append(node)
            self._tags.append(tag)

    def _close_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(self._tags) - 1, 0, -1):
            if self._tags[depth] in tags:
                self._close_from(depth)
                break
            if self._tags[depth] in boundary_tags:
                break

    def _close_from(self, depth: int) -> None:
        while len(self._tags) > depth:
            self._tags.pop()
            node = self._nodes.pop()
            # Distinguish unnamed containers by the tag of their first child.
            if node.label in ("div", "td") and node.children:
                node.label += ">" + tag_of(node.children[0].label)
        if depth < self._muted_depth:
            self._muted, self._muted_depth = [], 0

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._nodes[-1].children.append(
                    Node(TEXT, [], text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0
