"""Brute-force reference implementations of the operators."""

import re
from fractions import Fraction
from itertools import combinations


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, size=5):
    words = spaced_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def classes(ids, sets, threshold):
    """Cluster by pairwise Jaccard similarity and return ``(doc_id, size, component's min ID, kept)`` per row."""
    components = list(range(len(ids)))
    valid_indices = [i for i, items in enumerate(sets) if items and ids[i] is not None]
    for a, b in combinations(valid_indices, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and Fraction(
            overlap, len(sets[a]) + len(sets[b]) - overlap
        ) >= Fraction(str(threshold)):
            components = [
                components[a] if label == components[b] else label
                for label in components
            ]
    min_ids = [
        min(ids[i] for i, label in enumerate(components) if label == component)
        for component in components
    ]
    return [
        (doc_id, len(items), min_id, doc_id == min_id)
        for doc_id, items, min_id in zip(ids, sets, min_ids)
    ]


def find_repeated_word_positions(texts, window_size):
    """Return, for each text in corpus order, the word positions covered by a previously seen n-gram."""
    seen, repeated_positions = set(), []
    for words in map(spaced_words, texts):
        repeated_positions.append(set())
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                repeated_positions[-1].update(range(start, start + window_size))
            seen.add(ngram)
    return repeated_positions


def has_overlap(text, item, window_size=13, max_substitutions=2, min_fuzzy_words=8):
    """Return whether any n-gram of ``text`` matches one of ``item`` within the allowed word substitutions."""
    text_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    width, max_mismatches = (
        (window_size, max_substitutions)
        if len(item_words) >= window_size
        else (len(item_words), len(item_words) >= min_fuzzy_words)
    )
    return bool(item_words) and any(
        sum(
            a != b for a, b in zip(text_words[i : i + width], item_words[j : j + width])
        )
        <= max_mismatches
        for i in range(len(text_words) - width + 1)
        for j in range(len(item_words) - width + 1)
    )
