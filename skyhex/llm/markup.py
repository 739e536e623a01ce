"""Single-pass HTML tokenizer that tolerates malformed markup.

An unclosed tag, comment or quoted value extends to the end of the page, as in a browser. As a
result, no pattern can fail once it has started matching, and no input is scanned twice.
"""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = range(3)

_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_MARKUP = re.compile(
    rf"<(/)?([A-Za-z][^\s/>]*+)((?:[^>=/]++|/(?!>)|=\s*+{_ATTRIBUTE_VALUE})*+)(/)?(?:>|\Z)"
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.ASCII | re.DOTALL,
)
_ATTRIBUTE = re.compile(rf"([^\s/=]++)(?:\s*+=\s*+({_ATTRIBUTE_VALUE}))?+", re.ASCII)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Raw text elements: the only tag recognized inside one is its own end tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}


def tokenize_html(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield each token's type, its lowercase tag name or decoded text, and any start tag attributes.

    A self-closing tag yields both a start and an end token. Comments, declarations and the content
    of ``script``, ``style``, ``textarea`` and ``title`` elements are skipped.
    """
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield TEXT, _decode_entities(html[pos : match.start()]), ""
        pos = match.end()
        is_end_tag, tag, attributes, is_self_closing = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if not is_end_tag:
            yield START, tag, attributes
        if is_end_tag or is_self_closing:
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    if pos < len(html):
        yield TEXT, _decode_entities(html[pos:]), ""


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse start tag attributes into a dict by lowercase name, keeping the first of duplicates."""
    matches = reversed(_ATTRIBUTE.findall(attributes))
    return {name.lower(): value.strip("\"'") for name, value in matches}


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
