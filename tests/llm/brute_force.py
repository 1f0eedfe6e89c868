"""Brute-force reference implementations of the operators, sharing no code with the library."""

import re
from collections import Counter, defaultdict
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width=5):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def links(texts, threshold_pct=75, width=5):
    """Return the Jaccard similarity of every id pair at or above the threshold."""
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    similarities = {}
    candidates = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    for left, right in candidates:
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if 100 * intersection_size >= threshold_pct * union_size:
            similarities[left, right] = intersection_size / union_size
    return similarities


def components(nodes, edges):
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def groups(texts, threshold_pct=75, width=5):
    """Map each document id to its shingle count, connected component and degree."""
    edges = links(texts, threshold_pct, width)
    labels = components(texts, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (len(shingles(text, width)), labels[doc_id], degrees[doc_id])
        for doc_id, text in texts.items()
    }


def remove_duplicate_spans(texts, length):
    """Map each document id to its removed spans and remaining bytes."""
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        hash(content[start : start + length])
        for content in contents.values()
        for start in range(len(content) - length + 1)
    )
    results = {}
    for doc_id, content in contents.items():
        mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if counts[hash(content[start : start + length])] > 1:
                mask[start : start + length] = b"\1" * length
        remaining = b"".join(
            content[slice(*gap.span())] for gap in re.finditer(b"\0+", mask)
        )
        results[doc_id] = [run.span() for run in re.finditer(b"\1+", mask)], remaining
    return results


def base_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def seed_spans(text):
    """Return the spans of well-formed PII in the text, formatted as ``kind:start:end``."""

    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_card_number(value):
        luhn_terms = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        ]
        return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    def is_ip_address(value):
        return all(float(octet) <= 255 for octet in value.split("."))

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip_address),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
