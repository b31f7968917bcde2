"""Unoptimized pure-Python reference implementations of the corpus operators."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width=5):
    tokens = words((text or "").translate(_LOWER))
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def components(ids, edges):
    component_ids = {key: key for key in ids}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def near_duplicates(texts, threshold):
    """Cluster ``texts`` (keyed by id) by Jaccard similarity; return (id, shingle count, component, kept) rows."""
    sets = {key: shingles(text) for key, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return [
        (key, len(sets[key]), root, key == root)
        for key, root in components(sets, edges).items()
    ]


def contamination(text, items, window=10):
    """Return the word count, the contaminated word positions and the sorted ids of the matched benchmark items."""

    def tokenize(raw):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw or "").translate(_LOWER)
            )
        )

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_tokens in ((item_id, tokenize(raw)) for item_id, raw in items):
        length = min(window, len(item_tokens))
        ngrams = {
            item_tokens[start : start + length]
            for start in range(len(item_tokens) - length + 1)
        } - {()}
        for start in range(len(tokens)):
            if tokens[start : start + length] in ngrams:
                matched_positions |= set(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(tokens),
        sorted(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


def base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    allocations = {source: 0 for source in sizes if not weights.get(source)}
    while pending := [source for source in sizes if source not in allocations]:
        scale = Fraction(budget - sum(allocations.values())) / Fraction(
            sum(weights[source] for source in pending)
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in pending
            if scale * weights[s] > max_epochs * sizes[s]
        }
        allocations |= capped or {source: scale * weights[source] for source in pending}
    return {source: float(target) for source, target in allocations.items()}


def base_secrets(text):
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])
