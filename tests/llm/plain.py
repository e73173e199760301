"""Pure-Python reference implementations of the text operators, favouring clarity over speed."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def ngrams(items: list, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def text_statistics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = ngrams(tokens, 3)
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = lower_words(text)
    return set(ngrams(tokens, min(size, len(tokens)))) if tokens else set()


def jaccard_pairs(
    sets: dict[int, set], threshold_pct: int
) -> dict[tuple[int, int], float]:
    pairs = {}
    for (left_id, left), (right_id, right) in combinations(sorted(sets.items()), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                pairs[left_id, right_id] = overlap / (len(left) + len(right) - overlap)
    return pairs


def components(nodes, edges) -> dict[int, int]:
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def remove_repeated_spans(
    texts: dict, min_lines: int, min_words: int
) -> dict[int, str | None]:
    """Remove duplicate line spans by checking every span of any length against all earlier ones."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_indices = (text or "").split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if words(line)]
        for start in range(len(nonblank_indices)):
            span_hash, n_words = 0, 0
            for n_lines, index in enumerate(nonblank_indices[start:], 1):
                span_hash = hash((span_hash, lines[index].strip(" \t\x0b\x0c\r")))
                n_words += len(words(lines[index]))
                if span_hash in seen and (n_lines >= min_lines or n_words >= min_words):
                    duplicate_indices.update(range(nonblank_indices[start], index + 1))
                seen.add(span_hash)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in duplicate_indices
        ]
        deduplicated[doc_id] = text and "\n".join(remaining_lines)
    return deduplicated


def unigram_scores(
    training_texts: list, texts: dict
) -> dict[int, tuple[int, int, float]]:
    """Return each text's token count, in-vocabulary token count and log10 probability.

    ``None`` is the end-of-text token.
    """
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    scores = {}
    for doc_id, text in texts.items():
        frequencies = [counts[token] for token in [*lower_words(text), None]]
        score = sum(math.log10((count + 0.5) / total) for count in frequencies)
        scores[doc_id] = (
            len(frequencies),
            sum(count > 0 for count in frequencies),
            score,
        )
    return scores
