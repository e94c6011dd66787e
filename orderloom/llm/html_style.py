"""Determine which elements are hidden by a page's embedded style sheets.

Matching is conservative, so text is kept in ambiguous cases. A rule hides an element only if it is
unconditional and its selector contains just a tag, classes and an id. Any other rule can only
unhide elements, and is assumed to apply to every element matching the last part of its selector.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from orderloom.llm.html_tokens import EndTag, StartTag, Token

# CSS properties mapped to the values that hide an element.
HIDDEN_STYLE_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}

_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)\s*(!\s*important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*)([{}]?)")
_BRACKETED = re.compile(r"\[[^\]]*\]?|\([^)]*\)?")
_COMBINATOR = re.compile(r"[\s>+~]")
_NAME = re.compile(r"[.#]?(?:[\w-]|\\.)+")


class _Rule(NamedTuple):
    """A single declaration for a single selector. Rules sort in ascending order of precedence."""

    is_doubtful: bool
    is_important: bool
    specificity: tuple[int, int, int]
    position: int
    names: frozenset[str]
    property: str
    value: str


class StyleSheet:
    """Visibility rules parsed from a page's ``style`` elements."""

    def __init__(self, tokens: Sequence[Token]) -> None:
        # Index each rule by its most specific name: id, then class, then tag.
        self._rules: dict[str, list[_Rule]] = defaultdict(list)
        for position, (selector, body, is_conditional) in enumerate(
            _iter_rule_blocks(tokens)
        ):
            subject = _COMBINATOR.split(selector)[-1]
            raw_names = _NAME.findall(re.split(r"(?<!\\):", subject)[0])
            is_ambiguous = (
                is_conditional or not raw_names or "".join(raw_names) != selector
            )
            names = frozenset(
                n.replace("\\", "") if n[0] in ".#" else n.lower() for n in raw_names
            )
            n_ids, n_classes = (
                sum(name[0] == prefix for name in raw_names) for prefix in "#."
            )
            for name, value, important in _DECLARATION.findall(body.lower()):
                if name in HIDDEN_STYLE_VALUES and not (
                    is_ambiguous and value in HIDDEN_STYLE_VALUES[name]
                ):
                    rank = (
                        is_ambiguous,
                        bool(important),
                        (n_ids, n_classes, len(raw_names)),
                        position,
                    )
                    self._rules[min(names, default="*")].append(
                        _Rule(*rank, names, name, value)
                    )

    def style_of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return an element's style sheet visibility properties, overridden by its inline style."""
        inline = _DECLARATION.findall(attributes.get("style", "").lower())
        style = self._visibility(tag, attributes) if self._rules else {}
        return style | {name: value for name, value, _ in inline}

    def _visibility(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        classes = [f".{name}" for name in attributes.get("class", "").split()]
        names = {"*", tag, f"#{attributes.get('id', '')}", *classes}
        candidates = [rule for name in names for rule in self._rules.get(name, ())]
        style = {
            rule.property: rule.value
            for rule in sorted(candidates)
            if rule.names <= names
        }
        if style.get("display") != "none":
            # Margins are ignored, so applying a style sheet's inline display would merge words.
            style.pop("display", None)
        return style


def _iter_stylesheets(tokens: Sequence[Token]) -> Iterator[tuple[str, bool]]:
    """Yield each style sheet's CSS and whether it is media-specific or inside a template."""
    template_depth = 0
    for token, next_token in pairwise(tokens):
        match token:
            case StartTag("template"):
                template_depth += 1
            case EndTag("template"):
                template_depth = max(template_depth - 1, 0)
            case StartTag("style", attributes, False):
                media = attributes.get("media", "").strip().lower()
                yield next_token, template_depth > 0 or media not in (
                    "",
                    "all",
                    "screen",
                )


def _iter_rule_blocks(tokens: Sequence[Token]) -> Iterator[tuple[str, str, bool]]:
    """Yield each selector, its declarations, and whether the rule is conditional.

    Bracketed parts of a selector are replaced with a colon to mark an unevaluated condition.
    """
    for css, is_conditional in _iter_stylesheets(tokens):
        preludes = []
        for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", css)):
            if brace == "{":
                preludes.append(text.rpartition(";")[2])
            elif preludes:
                for selector in _BRACKETED.sub(":", preludes.pop()).split(","):
                    yield selector.strip(), text, is_conditional or bool(preludes)
