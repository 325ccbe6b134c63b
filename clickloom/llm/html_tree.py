"""Build an element tree from real-world HTML, tolerating missing, unclosed and misnested tags.

Implements the parts of the HTML standard's tree construction algorithm that determine text placement. Runs in linear
time in the size of the page.
"""

import html
import re
from collections.abc import Collection
from dataclasses import dataclass, field

# As in browsers, elements nested beyond this depth become siblings of their parent. No text is lost.
MAX_DEPTH = 128


def tags(names: str) -> frozenset[str]:
    """Build a set from space-separated tag names."""
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID = tags("area base br col embed hr img input link meta param source track wbr")
RAW_TEXT = tags("iframe noembed noframes noscript script style textarea title xmp")
METADATA = tags("base link meta noscript script style template title")
HEADINGS = tags("h1 h2 h3 h4 h5 h6")
CELLS = tags("td th")
ROW_GROUPS = tags("thead tbody tfoot")
TABLE_PARTS = CELLS | ROW_GROUPS | tags("caption tr")
BLOCKS = HEADINGS | tags(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp"
)
_SCOPES = CELLS | tags("button caption object table template")
_ITEM_SCOPES = _SCOPES | BLOCKS - tags("address div p")

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_ENDS = {
    "li": (tags("li"), _ITEM_SCOPES),
    "a": (tags("a"), _SCOPES | BLOCKS),
    "button": (tags("button"), _SCOPES),
    "option": (tags("option"), tags("select")),
    "optgroup": (tags("optgroup option"), tags("select")),
    "tr": (CELLS | tags("caption tr"), tags("table template")),
    **dict.fromkeys(("dd", "dt"), (tags("dd dt"), _ITEM_SCOPES)),
    **dict.fromkeys(("rp", "rt"), (tags("rp rt"), tags("ruby"))),
    **dict.fromkeys(CELLS, (CELLS | tags("caption"), tags("table template"))),
    **dict.fromkeys(
        ROW_GROUPS | tags("caption"), (TABLE_PARTS, tags("table template"))
    ),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<name>[A-Za-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE) for name in RAW_TEXT
}
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{20,};?")


@dataclass(eq=False)
class Element:
    """An HTML element with its attributes and its child text nodes and elements in document order."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse(page: str) -> tuple[Element, str]:
    """Parse a page and return its root element and concatenated style sheets."""
    builder, styles, position = _TreeBuilder(), [], 0
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while markup := _MARKUP.search(page, position):
        builder.text(_unescape(page[position : markup.start()]))
        name = (markup["name"] or "").lower()
        position = markup.end()
        if markup["closing"]:
            builder.end(name)
        elif name:
            attribute_matches = reversed(_ATTRIBUTE.findall(markup["attributes"]))
            attributes = {
                key.lower(): _unescape("".join(values))
                for key, *values in attribute_matches
            }
            if (
                builder.start(name, attributes, markup["attributes"].endswith("/"))
                and name in RAW_TEXT
            ):
                content = page[
                    position : (
                        position := _RAW_ENDS[name].search(page, position).start()
                    )
                ]
                builder.text(
                    _unescape(content) if name in ("textarea", "title") else content
                )
                if name == "style" and attributes.get("media", "all") in (
                    "all",
                    "screen",
                ):
                    styles.append(content)
            elif name == "pre" and page.startswith("\n", position):
                position += 1
    builder.text(_unescape(page[position:]))
    return builder.root, "\n".join(styles)


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body")
        self._open = [self.root]

    def text(self, text: str) -> None:
        if text.strip(" \t\n\f"):
            self._leave_head()
            self._attach(text)
        elif text:
            self._open[-1].children.append(text)

    def start(
        self, name: str, attributes: dict[str, str], self_closing: bool = False
    ) -> bool:
        """Insert an element after handling implied end and start tags. Return whether it remains open."""
        if name not in METADATA:
            self._leave_head()
        if (
            name in ("html", "body", "colgroup")
            or name in TABLE_PARTS
            and not self._inside("table")
        ):
            return False
        if name in _IMPLIED_ENDS:
            while self._close(*_IMPLIED_ENDS[name]):
                pass
        if name in BLOCKS:
            self._close(("p",), _SCOPES)
        if name in HEADINGS and self._open[-1].tag in HEADINGS:
            self._open.pop()
        if name in TABLE_PARTS:
            while not self._between_cells():
                self._open.pop()
            if name in CELLS and self._open[-1].tag != "tr":
                self.start("tr", {})
        element = Element(name, attributes)
        self._attach(element)
        is_empty = (
            name in VOID
            or self_closing
            and (name in ("svg", "math") or self._inside("svg", "math"))
        )
        if is_empty or len(self._open) >= MAX_DEPTH and name not in RAW_TEXT:
            return False
        self._open.append(element)
        return True

    def end(self, name: str) -> None:
        """Close the innermost matching element. Unmatched end tags are ignored, but ``p`` and ``br`` add a break."""
        if name == "table" or name in TABLE_PARTS:
            self._close((name,), ("table", "template"))
        elif name in BLOCKS or name in _SCOPES:
            boundaries = (
                ()
                if name == "template"
                else _SCOPES | tags("ol ul") if name == "li" else _SCOPES
            )
            if (
                not self._close(HEADINGS if name in HEADINGS else (name,), boundaries)
                and name == "p"
            ):
                self._attach(Element("p"))
        elif name == "br":
            self._attach(Element("br"))
        elif (depth := self._find((name,), _SCOPES)) is not None:
            # Block elements opened inside an inline element remain open after it closes.
            self._open[depth:] = [
                element for element in self._open[depth:] if element.tag in BLOCKS
            ]

    def _attach(self, node: Element | str) -> None:
        """Append a node. Content misplaced between cells is attached to the table itself and rendered before it."""
        if self._between_cells() and (
            isinstance(node, str) or node.tag not in TABLE_PARTS
        ):
            depth = self._find(("table",), ())
            self._open[depth].children.append(node)
        else:
            self._open[-1].children.append(node)

    def _between_cells(self) -> bool:
        return self._open[-1].tag in ROW_GROUPS or self._open[-1].tag in ("table", "tr")

    def _leave_head(self) -> None:
        if self._open[-1].tag == "head":
            self._open.pop()

    def _inside(self, *names: str) -> bool:
        return self._find(names, ()) is not None

    def _close(self, names: Collection[str], boundaries: Collection[str]) -> bool:
        depth = self._find(names, boundaries)
        if depth is not None:
            del self._open[depth:]
        return depth is not None

    def _find(self, names: Collection[str], boundaries: Collection[str]) -> int | None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in names:
                return depth
            if self._open[depth].tag in boundaries:
                break
        return None
