"""A lenient, linear-time HTML tokeniser."""

import re
from collections.abc import Iterator
from html import unescape

# Raw text elements: their content is neither parsed as markup nor rendered as text.
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Void elements, which have no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
TOKEN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(?:[!?]|/(?![a-z]))[^>]*>?"
    rf"|({'|'.join(RAW_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>?(.*?)(?:</\1(?=[\s/>])[^>]*>?|\Z))"
    rf"|(/?[a-z][^\s/>]*)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
OVERLONG_NUMBER = re.compile(r"&#[0-9]{64,};?")


def tokenise_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(preceding text, tag name, unparsed attributes)`` for each tag. Closing tag names start with ``/``.

    A raw text element is emitted as a single token with its content in place of the attributes. Comments,
    declarations and the end of the input have an empty tag name.
    """
    parts = TOKEN.split(html)
    for text, raw_tag, content, tag, raw_attributes in zip(
        *[iter(parts)] * (TOKEN.groups + 1)
    ):
        yield text, (tag or raw_tag or "").lower(), raw_attributes or content or ""
    yield parts[-1], "", ""


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Return a tag's attributes keyed by lower-case name, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): decode_entities("".join(value))
        for name, *value in reversed(ATTRIBUTE.findall(raw_attributes))
    }


def decode_entities(text: str) -> str:
    """Decode named and numeric HTML character references."""
    return (
        unescape(OVERLONG_NUMBER.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def collapse_white_space(parts: list[str]) -> str:
    """Concatenate text fragments, collapse each run of whitespace to a single space and trim both ends."""
    return " ".join("".join(parts).split())
