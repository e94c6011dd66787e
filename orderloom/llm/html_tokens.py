"""Tokenize HTML into tags and text, following the HTML standard's tokenization rules.

Any string is accepted. Unclosed markup extends to the end of the page, so no input is rescanned
and tokenization takes linear time even on malformed pages.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Elements whose content is always parsed as text. Only escapable ones decode character references.
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "plaintext",
    "script",
    "style",
    "xmp",
)
ESCAPABLE_TEXT_TAGS = ("textarea", "title")

_NAME = r"[^\s/>][^\s/>=]*+"
_VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTE = re.compile(rf"({_NAME})(?:\s*+=\s*+({_VALUE}))?", re.ASCII)
_MARKUP = re.compile(
    rf"""<(?:
        (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?: [\s/]*+ {_NAME} (?:\s*+=\s*+{_VALUE})? )*+)
        (?P<ending>[\s/]*+>?)
      | !-- (?: -?> | .*? (?:--!?>|\Z) )    # a comment
      | (?: [!?] | /(?!\Z) ) [^>]*+ >?      # a doctype, or something else that is skipped
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_END_TAGS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in (*RAW_TEXT_TAGS, *ESCAPABLE_TEXT_TAGS)
}
_SCRIPT_MARK = re.compile(r"<!(?=--)|-->|</?script(?=[\s/>])", re.ASCII | re.IGNORECASE)
# These are not valid code points, and Python rejects integer strings with thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{99,};?")


class StartTag(NamedTuple):
    """A start tag with lowercase names. Duplicate attributes keep their first value."""

    tag: str
    attributes: dict[str, str]
    self_closing: bool = False


class EndTag(NamedTuple):
    """An end tag with a lowercase name."""

    tag: str


Token = StartTag | EndTag | str


def tokenize(html: str) -> Iterator[Token]:
    """Yield a page's tags and text, dropping comments and truncated tags."""
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    pos = 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            yield _decode_entities(html[pos : markup.start()])
        pos = markup.end()
        slash, tag, attributes, ending = markup.groups()
        if not tag or not ending.endswith(">"):
            continue
        tag = tag.lower()
        self_closing = ending.endswith("/>")
        if slash:
            yield EndTag(tag)
            continue
        yield StartTag(tag, _parse_attributes(attributes), self_closing)
        if tag in _END_TAGS and not self_closing:
            start = pos
            pos = _find_raw_text_end(html, pos, tag)
            yield (
                html[start:pos]
                if tag in RAW_TEXT_TAGS
                else _decode_entities(html[start:pos])
            )
    if pos < len(html):
        yield _decode_entities(html[pos:])


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _decode_entities(
            value[1:-1] if value.startswith(("'", '"')) else value
        )
        for name, value in reversed(_ATTRIBUTE.findall(source))
    }


def _find_raw_text_end(html: str, start: int, tag: str) -> int:
    if tag == "script":
        return _find_script_end(html, start)
    end_tag = tag != "plaintext" and _END_TAGS[tag].search(html, start)
    return end_tag.start() if end_tag else len(html)


def _find_script_end(html: str, start: int) -> int:
    """Return the script's end offset, skipping end tags of scripts nested inside ``<!--``."""
    in_comment = in_nested_script = False
    for marker in _SCRIPT_MARK.finditer(html, start):
        match marker[0].lower():
            case "<!":
                in_comment = True
            case "-->":
                in_comment = in_nested_script = False
            case "<script":
                in_nested_script = in_comment
            case _ if in_nested_script:
                in_nested_script = False
            case _:
                return marker.start()
    return len(html)
