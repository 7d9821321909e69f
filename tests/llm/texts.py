"""Synthetic text generation and brute-force reference implementations for text comparison."""

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

CLASHING_NAMES = (
    "score",
    "size",
    "node",
    "row",
    "cut",
    "hashes",
    "n_words",
    "ids",
    "copies",
    "draw",
    "threshold",
)


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a reproducible text of randomly sampled words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    """Return all word n-grams of the given size."""
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def reference_components(
    texts: dict[int, str | None], ngram_size: int, threshold: str
) -> list[tuple[int, int, int, int]]:
    """Return (doc_id, shingle set size, smallest ID in component, degree) per document, using all-pairs Jaccard similarity."""
    shingle_sets, neighbours, (numerator, denominator) = (
        {},
        defaultdict(set),
        Fraction(threshold).as_integer_ratio(),
    )
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in words_of(text)]
        shingle_sets[doc_id] = (
            set(word_ngrams(words, min(ngram_size, len(words)))) if words else set()
        )
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if (
            left
            and min(len(left), len(right)) * denominator
            >= max(len(left), len(right)) * numerator
        ):
            overlap = len(left & right)
            if overlap * denominator >= (len(left) + len(right) - overlap) * numerator:
                neighbours[left_id].add(right_id)
                neighbours[right_id].add(left_id)
    roots = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], len(neighbours[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]
