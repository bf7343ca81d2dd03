"""Parse a web page into a tree of block-level elements with text nodes as leaves."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_TAG = "#text"

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b code em font i ins label small span strong sub sup time u".split()
)
_IMPLICIT_CLOSE_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICIT_CLOSE_TAGS |= {"tr": {"tr"}, "p": _BLOCK_TAGS}

# Attribute names and the value patterns that mark an element as hidden.
_HIDDEN_ATTR_PATTERNS = {
    "hidden": re.compile(""),
    "aria-hidden": re.compile("true", re.IGNORECASE),
    "style": re.compile(
        r"(?<![\w-])(display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
    ),
}

# Elements nested deeper than this are flattened into their ancestor at this depth, keeping all their text.
_MAX_DEPTH = 100


@dataclass(slots=True, eq=False)
class Node:
    """An element or text node. ``names`` holds its class, id and role tokens. Sizes count characters in its subtree."""

    tag: str
    names: frozenset[str] = frozenset()
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    size: int = 0
    linked_size: int = 0


def parse_page(html: str) -> Node:
    """Parse any string into a tree, inferring missing end tags, ignoring unmatched ones and dropping elements without text."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.close_down_to(1)
    return builder.open[0]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("body")]
        self._pending = []
        self._linked_size = 0
        self._in_link = False
        self._unseen = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_nested = self._unseen and (tag in _BLOCK_TAGS or tag == self._unseen[0])
        if (
            tag in _NON_CONTENT_TAGS
            or is_nested
            or tag in _INLINE_TAGS
            and _is_hidden(attrs)
        ):
            self._unseen.append(tag)
        elif self._unseen:
            return
        elif tag in _BLOCK_TAGS:
            self._end_text()
            while tag in _IMPLICIT_CLOSE_TAGS.get(self.open[-1].tag, ()):
                self.close_down_to(len(self.open) - 1)
            if len(self.open) < _MAX_DEPTH:
                self.open.append(Node(tag, _extract_attr_tokens(attrs)))
        elif tag == "a":
            self._in_link = True
        elif tag == "br":
            self._pending.append(" ")
        elif tag == "hr":
            self._end_text()

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            matching_depths = (
                depth
                for depth in range(len(self.open) - 1, 0, -1)
                if self.open[depth].tag == tag
            )
            if depth := next(matching_depths, None):
                self._unseen.clear()
            self.close_down_to(depth or len(self.open))

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pending.append(data)
            self._linked_size += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close_down_to(self, depth: int) -> None:
        """Close the innermost elements until only ``depth`` remain open."""
        self._end_text()
        while len(self.open) > depth:
            self._attach(self.open.pop())

    def _end_text(self) -> None:
        if self._pending:
            text = " ".join("".join(self._pending).split())
            self._attach(
                Node(
                    TEXT_TAG,
                    text=text,
                    size=len(text),
                    linked_size=min(self._linked_size, len(text)),
                )
            )
            self._pending, self._linked_size = [], 0

    def _attach(self, node: Node) -> None:
        if node.size:
            parent = self.open[-1]
            parent.children.append(node)
            parent.size += node.size
            parent.linked_size += node.linked_size


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name in _HIDDEN_ATTR_PATTERNS
        and _HIDDEN_ATTR_PATTERNS[name].search(value or "")
        for name, value in attrs
    )


def _extract_attr_tokens(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """Tokenize class, id and role values. Digits are dropped because they usually identify the page, not its sections."""
    values = [
        value for name, value in attrs if value and name in ("class", "id", "role")
    ]
    values += ["hidden"] * _is_hidden(attrs)
    return frozenset(
        token.lower()
        for value in values
        for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", value)
    )
