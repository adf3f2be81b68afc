"""Generates surrogates for entities from a secret key and formats them to match each mention."""

import hmac
import re
import string
from random import Random

from quotewatch.llm.pii.detection import iban_remainder, luhn_sum
from quotewatch.llm.pii.names import (
    GERMAN_STREETS,
    GIVEN_NAMES,
    SCRIPTS,
    STREET_WORDS,
    get_unicode_script,
)

# A surrogate grows by one character after this many collisions, so that small value spaces are not exhausted.
ATTEMPTS_PER_LENGTH = 4

OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
GROUPED_KINDS = ("card", "iban", "national_id", "phone")


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Return an entity's surrogate in normalised form. The result depends only on the arguments."""
    if kind == "given_name":
        return _next_given_name(key, value)
    rng = _keyed_random(key, kind, value, str(attempt))
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    match kind:
        case "family_name":
            return _generate_family_name(rng, value, extra_length)
        case "email":
            local_part, _, domain = value.rpartition("@")
            name, _, tld = domain.rpartition(".")
            host = _randomize_characters(_keyed_random(key, "domain", domain), name)
            return f"{_randomize_characters(rng, local_part + '0' * extra_length)}@{host}.{tld}"
        case "ipv4":
            octet_ranges = [
                range(256) if extra_length else OCTETS_BY_LENGTH[len(octet)]
                for octet in value.split(".")
            ]
            return ".".join(str(rng.choice(octets)) for octets in octet_ranges)
        case "ipv6":
            template = re.sub(r"\w+", "0000", value) if extra_length else value
            return re.sub(r"\w", lambda _: rng.choice("123456789abcdef"), template)
        case "mac":
            return rng.randbytes(6).hex(":")
        case "address":
            return re.sub(
                r"\w+", lambda m: _generate_address_word(rng, m[0], extra_length), value
            )
        case "private_key":
            # A letter after a backslash is an escaped line break, so preserve it.
            return re.sub(
                r"(?<!\\)\w+",
                lambda m: _randomize_characters(rng, m[0]),
                value + "0" * extra_length,
            )
        case "iban":
            account = _randomize_characters(rng, value[4:] + "0" * extra_length)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        case "card":
            payload = value[0] + _randomize_characters(
                rng, value[1:-1] + "0" * extra_length
            )
            return payload + str((luhn_sum(value) - luhn_sum(payload + "0")) % 10)
        case "secret" if re.fullmatch("[0-9a-f]+|[0-9A-F]+", value):
            hex_letters = (
                "abcdef" if value.islower() else "ABCDEF" if value.isupper() else ""
            )
            return "".join(
                rng.choices(string.digits + hex_letters, k=len(value) + extra_length)
            )
        case _:
            return _randomize_characters(rng, value + "0" * extra_length)


def match_mention_format(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the separators and letter case of the mention it replaces."""
    if kind in ("private_key", "secret"):
        return surrogate
    if kind in GROUPED_KINDS:
        chars = iter(surrogate)
        return re.sub("[0-9A-Z]", lambda _: next(chars), original) + "".join(chars)
    if original.isupper():
        return surrogate.upper()
    if kind == "given_name":
        return surrogate
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(original.ljust(len(surrogate)), surrogate)
    )


def _keyed_random(key: bytes, *parts: str) -> Random:
    return Random(hmac.digest(key, "\0".join(parts).encode(), "sha256"))


def _next_given_name(key: bytes, name: str) -> str:
    """Map a name to another of the same script and gender using a keyed cyclic permutation, which is one-to-one."""
    (script, gender), names = next(
        entry for entry in GIVEN_NAMES.items() if name in entry[1]
    )
    cycle = _keyed_random(key, script, gender).sample(names, len(names))
    return cycle[cycle.index(name) - 1]


def _generate_family_name(rng: Random, name: str, extra_length: int) -> str:
    """Generate a pronounceable, consonant-final stem in the script of ``name``, longer by ``extra_length``."""
    letters = SCRIPTS.get(get_unicode_script(name[0]), SCRIPTS["LATIN"])

    def generate_word(match: re.Match) -> str:
        return "".join(rng.choice(letters[i % 2]) for i in range(len(match[0])))[::-1]

    return re.sub(r"\w+", generate_word, name + "x" * extra_length)


def _generate_address_word(rng: Random, word: str, extra_length: int) -> str:
    """Generate a replacement house number or street name, preserving street-type words and suffixes."""
    if word in STREET_WORDS:
        return word
    if word[0].isdigit():
        return rng.choice(string.digits[1:]) + _randomize_characters(
            rng, "0" * extra_length + word[1:]
        )
    suffix = next(filter(word.endswith, GERMAN_STREETS), "")
    return _generate_family_name(rng, word.removesuffix(suffix), extra_length) + suffix


def _randomize_characters(rng: Random, text: str) -> str:
    """Randomise digits and letters, preserving script and case. Other characters are unchanged."""
    return "".join(rng.choice(_same_script_letters(char)) for char in text)


def _same_script_letters(char: str) -> str:
    if char.isdigit():
        return string.digits
    if not char.isalpha():
        return char
    if (script := get_unicode_script(char)) in SCRIPTS:
        letters = "".join(SCRIPTS[script])
        return letters.upper() if char.isupper() else letters
    nearby_chars = map(chr, range(ord(char) & ~63, (ord(char) | 63) + 1))
    return "".join(
        other
        for other in nearby_chars
        if other.isalpha() and get_unicode_script(other) == script
    )
