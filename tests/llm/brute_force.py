"""Brute-force reference implementations of the operators."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WHITESPACE_DELIMITED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").translate(ASCII_LOWER)


def word_ngrams(words, n: int) -> list[tuple]:
    return (
        [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
        if n
        else []
    )


def contamination(
    texts: list, items: list[tuple], ngram_size: int = 13
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, contaminated word count and matched item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = ALPHANUMERIC_WORD.findall(ascii_lowercase(text))
        for ngram in word_ngrams(words, min(ngram_size, len(words))):
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for text in texts:
        words, matched_positions, matched_ids = (
            ALPHANUMERIC_WORD.findall(ascii_lowercase(text)),
            set(),
            set(),
        )
        for size in sizes:
            for start, ngram in enumerate(word_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                len(words),
                len(matched_positions),
                sorted(str(item) for item in matched_ids - {None}),
            )
        )
    return results


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = WHITESPACE_DELIMITED_WORD.findall(text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if WHITESPACE_DELIMITED_WORD.search(line)
    ]
    counts = Counter(ngrams := word_ngrams(words, 5))
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_repeated_spans(
    texts: list, min_bytes: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's repeated byte spans and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + min_bytes]
        for data in encoded
        for start in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if counts[data[start : start + min_bytes]] > 1:
                mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, is_repeated in zip(data, mask) if not is_repeated),
            )
        )
    return results


def find_shared_spans(texts: list, ngram_size: int) -> list[list[tuple[int, int]]]:
    """Return each text's byte spans covered by word n-grams that also occur in another text."""
    words = [
        list(
            re.finditer(
                WHITESPACE_DELIMITED_WORD.pattern.encode(), (text or "").encode()
            )
        )
        for text in texts
    ]
    ngrams = [
        word_ngrams([word[0] for word in doc_words], ngram_size) for doc_words in words
    ]
    doc_frequency = Counter(ngram for doc_ngrams in ngrams for ngram in set(doc_ngrams))
    results = []
    for text, doc_words, doc_ngrams in zip(texts, words, ngrams):
        mask = bytearray(len((text or "").encode()))
        for i, ngram in enumerate(doc_ngrams):
            if doc_frequency[ngram] > 1:
                start = doc_words[i].start()
                end = doc_words[i + ngram_size - 1].end()
                mask[start:end] = b"\1" * (end - start)
        results.append([match.span() for match in re.finditer(b"\1+", mask)])
    return results


def near_duplicates(
    texts: list, shingle_size: int, min_jaccard_percent: int
) -> list[tuple[int, int]]:
    """Return each text's distinct shingle count and the lowest text index in its connected component."""
    words = [WHITESPACE_DELIMITED_WORD.findall(ascii_lowercase(text)) for text in texts]
    shingle_sets = [
        set(word_ngrams(doc_words, min(shingle_size, len(doc_words))))
        for doc_words in words
    ]
    components = list(range(len(texts)))
    for left, right in combinations(
        [i for i, shingles in enumerate(shingle_sets) if shingles], 2
    ):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if 100 * n_shared >= min_jaccard_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            low, high = sorted((components[left], components[right]))
            components = (
                [low if root == high else root for root in components]
                if low < high
                else components
            )
    return [(len(shingles), root) for shingles, root in zip(shingle_sets, components)]


def classify_url(
    url: str | None, rules: list[tuple], blocklist: list[str]
) -> tuple[str, str, str | None, str]:
    """Return a URL's host, path, longest matching rule and verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lowercase(host), slash + path

    def matches_host(domain: str) -> bool:
        return host == domain or host.endswith("." + domain)

    matches = [
        (len(h + p), verdict, h + p)
        for verdict, h, p in rules
        if matches_host(h) and path.startswith(p)
    ]
    _, verdict, rule = max(
        matches,
        default=(0, "block" if any(map(matches_host, blocklist)) else "allow", None),
    )
    return host, path, rule, verdict
