"""Parse real-world HTML into a tree of visible elements and text."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

from orderloom.llm.html_style import StyleSheet
from orderloom.llm.html_tokens import EndTag, StartTag, tokenize


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard's parsing and rendering rules.
VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
UNRENDERED_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template "
    "title video"
)
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
PREFORMATTED_TAGS = _tag_set("listing plaintext pre xmp")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS | PREFORMATTED_TAGS) | _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li main nav p section summary table"
)
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption col colgroup tr")
FOREIGN_TAGS = _tag_set("math svg")
SCOPE_TAGS = CELL_TAGS | _tag_set("button caption object table template")
TABLE_SCOPE_TAGS = _tag_set("table template")

# Container tags for list items, table rows and cells.
CONTAINERS_BY_TAG = {
    "li": LIST_TAGS,
    "tr": _tag_set("table"),
    **dict.fromkeys(CELL_TAGS, _tag_set("tr")),
}
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_ENDS = {
    "a": (_tag_set("a"), SCOPE_TAGS | BLOCK_TAGS),
    "li": (_tag_set("li"), SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), SCOPE_TAGS | _tag_set("dl"))),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), SCOPE_TAGS | _tag_set("ruby"))),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS)),
    "option": (_tag_set("option"), SCOPE_TAGS | _tag_set("datalist select")),
    "optgroup": (_tag_set("optgroup option"), SCOPE_TAGS | _tag_set("select")),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | _tag_set("caption colgroup"), TABLE_SCOPE_TAGS)
    ),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS, TABLE_SCOPE_TAGS),
    **dict.fromkeys(ROW_GROUP_TAGS, (TABLE_PART_TAGS, TABLE_SCOPE_TAGS)),
}


@dataclass(slots=True)
class Element:
    """A tree node. ``hidden`` removes its subtree from the layout; the other flags are inherited.

    ``parts`` holds a list's items, a table's rows or a row's cells, ignoring wrapper elements.
    Cells never appear in ``children``, so a table's children hold only content outside its cells.
    """

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    display: str | None = None
    hidden: bool = False
    visible: bool = True
    preformatted: bool = False
    parts: list["Element"] = field(default_factory=list)


def parse(html: str) -> tuple[Element, str]:
    """Return the root element of a page's visible content and the page title."""
    tokens = list(tokenize(html))
    builder = _TreeBuilder(StyleSheet(tokens))
    for token in tokens:
        if isinstance(token, StartTag):
            builder.start_tag(*token)
        elif isinstance(token, EndTag):
            builder.end_tag(token.tag)
        else:
            builder.text(token)
    return builder.open[0], " ".join("".join(builder.title).split())


class _TreeBuilder:
    """Build the element tree, inferring omitted tags and dropping content a browser would hide.

    Open elements are indexed by tag, so the cost per tag is independent of nesting depth.
    """

    def __init__(self, sheet: StyleSheet) -> None:
        self.sheet = sheet
        # Stack of open elements. None marks one that closed while a nested block was still open.
        self.open: list[Element | None] = [Element("body")]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.inline_depths: list[int] = []
        self.title: list[str] = []

    def start_tag(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in TABLE_PART_TAGS and not self.depths["table"]:
            return
        if tag in BLOCK_TAGS:
            self._end(("p",), SCOPE_TAGS)
        if tag in IMPLIED_ENDS:
            while self._end(*IMPLIED_ENDS[tag]):
                pass
        if tag in CELL_TAGS and self._innermost(("tr",), TABLE_SCOPE_TAGS) is None:
            self.start_tag("tr", {})

        element = _create_styled_element(
            tag, attributes, self.sheet.style_of(tag, attributes), self.open[-1]
        )
        if not element.hidden:
            if tag not in CELL_TAGS:
                self.open[-1].children.append(element)
            if tag in CONTAINERS_BY_TAG and (
                container_depth := self._innermost(CONTAINERS_BY_TAG[tag], ())
            ):
                self.open[container_depth].parts.append(element)
        is_empty = self_closing and (
            tag in UNRENDERED_TAGS | FOREIGN_TAGS or self._innermost(FOREIGN_TAGS, ())
        )
        if tag not in VOID_TAGS and not is_empty:
            self.depths[tag].append(len(self.open))
            if tag not in BLOCK_TAGS:
                self.inline_depths.append(len(self.open))
            self.open.append(element)

    def end_tag(self, tag: str) -> None:
        if tag == "table" or tag in TABLE_PART_TAGS:
            self._end((tag,), TABLE_SCOPE_TAGS)
        elif tag in UNRENDERED_TAGS:
            self._end((tag,), ())
        elif tag in BLOCK_TAGS or tag == "br":
            is_unmatched = not self._end(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,), SCOPE_TAGS
            )
            if is_unmatched and tag in ("br", "p"):
                self.open[-1].children.append(Element(tag))
        elif depth := self._innermost((tag,), SCOPE_TAGS):
            # Closing an inline element leaves any nested blocks open.
            while self.inline_depths and self.inline_depths[-1] >= depth:
                self._close(self.inline_depths[-1])

    def text(self, data: str) -> None:
        parent = self.open[-1]
        if parent.tag == "title" and len(self.open) == 2:
            self.title.append(data)
        elif parent.visible and not parent.hidden and not _is_collapsed(parent):
            parent.children.append(data)

    def _innermost(self, tags: Iterable[str], scope: Iterable[str]) -> int | None:
        depth = self._deepest(tags)
        is_in_scope = depth and (
            depth == len(self.open) - 1 or depth >= self._deepest(scope)
        )
        return depth if is_in_scope else None

    def _deepest(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for depths in map(self.depths.get, tags) if depths], default=0
        )

    def _end(self, tags: Iterable[str], scope: Iterable[str]) -> bool:
        depth = self._innermost(tags, scope)
        while depth and len(self.open) > depth:
            self._close(len(self.open) - 1)
        return depth is not None

    def _close(self, depth: int) -> None:
        """Close the element at ``depth``, which must be the innermost or innermost inline one."""
        tag, self.open[depth] = self.open[depth].tag, None
        self.depths[tag].pop()
        if tag not in BLOCK_TAGS:
            self.inline_depths.pop()
        while self.open[-1] is None:
            self.open.pop()


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


def _create_styled_element(
    tag: str, attributes: dict[str, str], style: dict[str, str], parent: Element
) -> Element:
    hidden = (
        parent.hidden
        or tag in UNRENDERED_TAGS
        or style.get("display", "none" if "hidden" in attributes else "") == "none"
        or (tag == "dialog" and "open" not in attributes)
        or (tag != "summary" and _is_collapsed(parent))
    )
    visible = {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), parent.visible
    )
    white_space = (
        "pre"
        if parent.preformatted or tag in PREFORMATTED_TAGS or tag == "textarea"
        else "normal"
    )
    preformatted = style.get("white-space", white_space).startswith("pre")
    return Element(
        tag, attributes, [], style.get("display"), hidden, visible, preformatted
    )
