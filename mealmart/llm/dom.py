"""Parse HTML into a tree of blocks, flattening inline markup into the enclosing block's text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"
PROSE = "prose"

# Tags grouped by role: void elements, raw text to skip, prose, containers, and the boilerplate
# around an article.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = {"script", "style", "textarea", "title"}
_PROSE_TAGS = set("blockquote dl figure h2 h3 h4 h5 h6 ol p pre table ul".split())
_CONTAINER_TAGS = set(
    "address article caption center dd details div dt fieldset figcaption h1 header hgroup li main"
    " section summary td th tr".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button dialog footer form iframe menu nav noscript object select svg template"
    " video".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
# Keywords in class, id and role attributes that usually indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter"
    " notice popup promo related share sidebar social sponsor sponsored subscribe widget".split()
)
# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Text in more deeply nested elements is attached to the block at this depth.
_MAX_DEPTH = 100
_ATTRIBUTE_WORD_PATTERN = re.compile(r"(?<![a-z0-9])[a-z]+(?=\d*(?![a-z0-9]))")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Node:
    """A block element or a text node inside one.

    Attributes:
        label: Alignment key. Nodes from two pages can only be aligned if their labels match.
        furniture: Whether the markup identifies this node as boilerplate.
        n_linked: Number of text characters inside links.
    """

    tag: str
    label: str
    furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    n_linked: int = 0


def parse_html(html: str) -> Node:
    """Parse `html` and return the root node, tolerating malformed markup."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    builder.end_text()
    return builder.blocks[0]


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks = [Node("body", "body")]
        # Stack of open elements, each with the number of blocks that were open before it.
        self.elements: list[tuple[str, int]] = []
        self.n_open: Counter[str] = Counter()
        self.unreadable: str | None = None
        self.pieces: list[str] = []
        self.n_linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unreadable or tag in ("html", "head", "body"):
            return
        if tag in _RAW_TEXT_TAGS:
            self.unreadable = tag
        elif tag in ("br", "hr"):
            self.pieces.append(" ")
        elif tag not in _VOID_TAGS:
            in_article = bool(self.n_open["article"] or self.n_open["main"])
            self._open(tag, _create_element_node(tag, dict(attrs), in_article))

    def handle_endtag(self, tag: str) -> None:
        if self.unreadable:
            self.unreadable = None if tag == self.unreadable else self.unreadable
        elif self.n_open[tag] and (
            tag in _BLOCK_TAGS or self.elements[-1][0] not in _BLOCK_TAGS
        ):
            self._close(tag)
        elif tag in _BLOCK_TAGS:
            self.end_text()

    def handle_data(self, data: str) -> None:
        if not self.unreadable:
            self.pieces.append(data)
            self.n_linked += len(data.strip()) if self.n_open["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def end_text(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            text_node = Node(
                TEXT, TEXT, text=text, n_linked=min(self.n_linked, len(text))
            )
            self.blocks[-1].children.append(text_node)
        self.pieces, self.n_linked = [], 0

    def _open(self, tag: str, block: Node | None) -> None:
        if tag in _BLOCK_TAGS:
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.blocks[-1].tag == implied_end_tag:
                    self._close(implied_end_tag)
        self.elements.append((tag, len(self.blocks)))
        self.n_open[tag] += 1
        if block:
            self.end_text()
            if len(self.blocks) < _MAX_DEPTH:
                self.blocks[-1].children.append(block)
                self.blocks.append(block)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, depth = self.elements.pop()
            self.n_open[closed_tag] -= 1
        if tag in _BLOCK_TAGS or depth < len(self.blocks):
            self.end_text()
            del self.blocks[depth:]


def _create_element_node(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> Node | None:
    """Create the node for an element, or return None for plain inline markup."""
    attr_text = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or (tag == "header" and not in_article)
        or not _BOILERPLATE_KEYWORDS.isdisjoint(
            _ATTRIBUTE_WORD_PATTERN.findall(attr_text.lower())
        )
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
    if not is_boilerplate and tag not in _BLOCK_TAGS:
        return None
    if tag in _PROSE_TAGS and not is_boilerplate and not attributes.get("class"):
        return Node(tag, PROSE)
    # Strip digits from the label: they are usually post IDs, which would prevent page alignment.
    return Node(
        tag, " ".join([tag, *re.sub(r"\d+", "", attr_text).split()[:1]]), is_boilerplate
    )
