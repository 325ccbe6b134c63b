"""CSS cascade resolution for the few properties that control text visibility and layout."""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from clickloom.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*+:\s*+([a-z-]++)[^;!]*+(!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_NAME = re.compile(r"[.#]?[\w-]++")


class _Declaration(NamedTuple):
    """A CSS declaration. Instances sort by cascade precedence, so the greatest applicable one wins."""

    important: bool
    inline: bool
    specificity: tuple[int, ...]
    order: tuple[int, int]
    name: str
    value: str


class StyleSheet:
    """A page's CSS rules with selectors made up of a tag, classes and an id, such as ``div.menu.closed``.

    Selectors with combinators or pseudo-classes are ignored, as are conditional rules inside at-rules.
    """

    def __init__(self, css: str):
        by_selector: dict[frozenset[str], dict[str, _Declaration]] = defaultdict(dict)
        for rule_index, (selectors, body) in enumerate(_parse_rules(css)):
            declarations = _parse_declarations(body, rule_index)
            for selector in map(
                str.strip, selectors.split(",") if declarations else ()
            ):
                names = _NAME.findall(selector)
                if names and "".join(names) == selector:
                    by_property = by_selector[
                        frozenset(
                            name if name[0] in ".#" else name.lower() for name in names
                        )
                    ]
                    for decl in declarations:
                        candidate = decl._replace(
                            specificity=(
                                selector.count("#"),
                                selector.count("."),
                                len(names),
                            )
                        )
                        by_property[candidate.name] = max(
                            candidate, by_property.get(candidate.name, candidate)
                        )

        # Index each selector by its most specific name: ids sort before classes, and classes before tags.
        self._by_name: dict[str, list[tuple[frozenset[str], _Declaration]]] = (
            defaultdict(list)
        )
        for required, by_property in by_selector.items():
            self._by_name[min(required)].extend(
                (required, decl) for decl in by_property.values()
            )

    def style_of(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property set by the stylesheet or the element's ``style`` attribute."""
        attributes = element.attributes
        matched = (
            _parse_declarations(_COMMENT.sub("", attributes["style"]), inline=True)
            if "style" in attributes
            else []
        )
        if self._by_name:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            names = {element.tag, *classes, f"#{attributes.get('id', '')}"}
            for name in names:
                matched.extend(
                    decl
                    for required, decl in self._by_name.get(name, ())
                    if required <= names
                )
        return {decl.name: decl.value for decl in sorted(matched)}


def _parse_declarations(
    body: str, rule_index: int = 0, inline: bool = False
) -> list[_Declaration]:
    """Parse a declaration block and return the highest-precedence declaration for each property."""
    declarations = (
        _Declaration(bool(important), inline, (), (rule_index, position), name, value)
        for position, (name, value, important) in enumerate(
            _DECLARATION.findall(body.lower())
        )
    )
    return list({decl.name: decl for decl in sorted(declarations)}.values())


def _parse_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and the body of every top-level rule."""
    depth, selectors = 0, ""
    tokens = re.split("([{}])", _COMMENT.sub("", css))
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        elif brace == "}" and depth == 1:
            yield selectors, text
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
