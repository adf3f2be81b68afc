"""Detects PII and secrets in a text using regexes, checksums and a list of given names."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from quotewatch.llm.pii.names import (
    ENGLISH_STREETS,
    FRENCH_STREETS,
    GENDER_ENDINGS,
    GERMAN_STREETS,
    GIVEN_NAMES,
    SPANISH_STREETS,
    STREET_PARTICLES,
    TITLES,
)


class Mention(NamedTuple):
    """A character span to replace. Mentions with the same normalised ``value`` refer to the same entity."""

    start: int
    end: int
    kind: str
    value: str


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum of a card number, which is 0 if the number is valid."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(written: str) -> str:
    return re.sub("[^0-9]", "", written)


def _normalise_card(written: str) -> str | None:
    """Accept any 16-digit number to allow for typos; other lengths must pass the Luhn check."""
    digits = _extract_digits(written)
    return digits if len(digits) == 16 or not luhn_sum(digits) else None


def _normalise_iban(written: str) -> str | None:
    iban = written.replace(" ", "")
    return iban if iban_remainder(iban) == 1 else None


def _normalise_ipv4(written: str) -> str | None:
    octets = [int(octet) for octet in written.split(".")]
    return ".".join(map(str, octets)) if max(octets) < 256 else None


def _normalise_ipv6(written: str) -> str | None:
    try:
        address = ipaddress.IPv6Address(written)
    except ValueError:
        return None
    return None if address.is_unspecified else address.compressed


def _normalise_secret(written: str) -> str | None:
    """Require a digit: without one, text after a keyword such as ``password:`` is more likely to be prose."""
    return written if _extract_digits(written) else None


SECRET_CUE = (
    r"""(?i:token|secret|password|passwd|(?:api|access|secret)[_-]?key)["']? ?[=:] ?"""
)
PHONE_CUE = r"\b(?i:fax|mobile?|phone|t[eé]l(?:efon|éfono|ephone|éphone)?)\.?:? ?"

HOUSE_NUMBER = "[1-9][0-9]{0,4}[A-Za-z]?"
STREET_NAME = (
    rf"(?:(?: (?:{'|'.join(STREET_PARTICLES)})){{0,2}} [A-ZÀ-Þ][a-zß-ÿ]{{1,30}}){{1,3}}"
)
ADDRESS = "|".join(
    [
        rf"{HOUSE_NUMBER}{STREET_NAME} (?:{'|'.join(ENGLISH_STREETS)})",
        rf"{HOUSE_NUMBER},? (?i:{'|'.join(FRENCH_STREETS)}){STREET_NAME}",
        rf"(?:{'|'.join(SPANISH_STREETS)}){STREET_NAME},? {HOUSE_NUMBER}",
        rf"[A-ZÄÖÜ][a-zäöüß]{{2,30}}(?:{'|'.join(GERMAN_STREETS)})(?:(?<=str)\.)? {HOUSE_NUMBER}",
    ]
)

# Entries are (kind, regex, normaliser); a normaliser returns None to reject a match. Earlier entries win on overlap.
# Only the capture group is replaced, which preserves country codes and the issuer prefixes of keys.
PATTERNS: tuple[tuple[str, str, Callable[[str], str | None]], ...] = (
    (
        "private_key",
        r"(?s)-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----((?:(?!-----).)++)-----END",
        _normalise_secret,
    ),
    ("secret", r"://[^\s/:@\0]{0,64}:([^\W_][^\s/@\0]{0,127})@", str),
    ("secret", r"(?a)eyJ(?<![\w-]eyJ)([\w-]{8,}+\.[\w-]{8,}+\.[\w-]*)", str),
    (
        "email",
        r"(?<!\w)(\w[\w.+%'-]{0,63}+@(?:\w[\w-]{0,62}\.){1,8}[^\W\d_]{2,24})",
        str.lower,
    ),
    (
        "secret",
        r"\b(?:AKIA|ASIA|gh[opsu]_|GH[OPSU]_|sk_live_|xox[abps]-)([0-9A-Za-z-]{16,})",
        str,
    ),
    ("secret", SECRET_CUE + r"""["']([^\s"'\0]{8,}+)["']""", _normalise_secret),
    (
        "secret",
        SECRET_CUE + r"""["']?(?a:((?:(?!&\w+=)[\w+/!#$%&*?@^~-]){7,}[\w+/-]))""",
        _normalise_secret,
    ),
    ("secret", r"(?a)Bearer ([\w+/.~-]{15,}[\w+/-])", _normalise_secret),
    (
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        _normalise_iban,
    ),
    (
        "ipv4",
        r"(?<![0-9A-Za-z])(?<![0-9]\.)((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\.?[0-9])",
        _normalise_ipv4,
    ),
    (
        "ipv6",
        r"(?<![\w:])([0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?![\w:])",
        _normalise_ipv6,
    ),
    (
        "national_id",
        r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        _extract_digits,
    ),
    (
        "phone",
        r"(?<![\w+])(?:\+?1[ .-]?)?((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![0-9])",
        _extract_digits,
    ),
    (
        "card",
        r"(?<![\w+])(?<![0-9]\.)([0-9]{13,19}|[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5}))\b",
        _normalise_card,
    ),
    (
        "phone",
        r"(?<![\w+])\+(?:[0-9]{1,3}(?=[ .(-])|[17]|[0-9]{2})((?:[ .-]?\(?[0-9]\)?){6,13}[0-9])\b",
        _extract_digits,
    ),
    ("phone", PHONE_CUE + r"(\(?[0-9](?:\)?[ ./-]?[0-9]){6,13})\b", _extract_digits),
    ("mac", r"(?<![\w:])((?:[0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2})(?!:?\w)", str.lower),
    ("address", rf"(?<![\w.,])({ADDRESS})\b", str.lower),
)
DETECTORS = [
    (kind, re.compile(pattern), normalise) for kind, pattern, normalise in PATTERNS
]

ALL_GIVEN_NAMES = frozenset(name for names in GIVEN_NAMES.values() for name in names)
ANY_GIVEN_NAME = "|".join(sorted(ALL_GIVEN_NAMES))
ANY_TITLE = "|".join(TITLES)
CAPITAL = "[A-ZÀ-ÖØ-ÞČŁŠŽΆ-ΩЁА-Я]"
NAME_WORD = re.compile(
    rf"(?<!\w)(?:[A-Z]['’])?{CAPITAL}[^\W\d_]{{1,40}}(?:-{CAPITAL}[^\W\d_]{{1,40}})?(?!\w)"
)
FULL_NAME = re.compile(
    rf"(?<!\w)(?:(?:{ANY_TITLE})\.? ){{1,3}}((?:(?:{ANY_GIVEN_NAME}) ){{0,3}}{NAME_WORD.pattern})"
    rf"|(?<!\w)((?:(?:{ANY_GIVEN_NAME}) ){{1,3}}(?:{CAPITAL}\. )?{NAME_WORD.pattern})"
)
STEM = re.compile(rf"(.{{2,}}?)(?:{'|'.join(GENDER_ENDINGS)})?", re.IGNORECASE)

# Prefilters for Arrow's linear-time regex engine; a text that matches neither contains no mentions.
IDENTIFIER_PREFILTER = (
    r"[0-9@]|AKIA|ASIA|(?i:gh[opsu]_)|sk_live_|xox[abps]-|eyJ|[A-Fa-f]::?[A-Fa-f]"
)
NAME_PREFILTER = rf"(?:{ANY_GIVEN_NAME}|(?:{ANY_TITLE})\.?) {CAPITAL}"


def find_mentions(text: str, detect_names: bool = True) -> list[Mention]:
    """Return the non-overlapping mentions in a text, sorted by position."""
    mentions: list[Mention] = []
    for kind, pattern, normalise in DETECTORS:

        def record_and_mask(match: re.Match) -> str:
            if (value := normalise(match[1])) is None:
                return match[0]
            mentions.append(Mention(*match.span(1), kind, value))
            return "\0" * len(match[0])

        text = pattern.sub(record_and_mask, text)
    return sorted([*mentions, *(_find_name_mentions(text) if detect_names else ())])


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Find full or titled names, then yield every mention of their parts in the same text."""
    parts = {
        _parse_name_part(word)
        for match in FULL_NAME.finditer(text)
        for word in NAME_WORD.findall(match[1] or match[2])
    }
    for word in NAME_WORD.finditer(text) if parts else ():
        kind, value, length = part = _parse_name_part(word[0])
        if part in parts:
            yield Mention(word.start(), word.start() + length, kind, value)


def _parse_name_part(word: str) -> tuple[str, str, int]:
    """Return the kind, normalised value and span length for one word of a name."""
    if word.title() in ALL_GIVEN_NAMES:
        return "given_name", word.title(), len(word)
    stem = STEM.fullmatch(word)[1]
    return "family_name", stem.lower(), len(stem)
