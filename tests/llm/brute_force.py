"""Plain Python reference implementations of the LLM data operators."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict

import regex
import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").translate(_LOWER))


def windows(items, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def repeated_positions(word_lists: list[list[str]], length: int) -> list[set[int]]:
    """Return the positions in each list covered by windows that occur more than once across all lists."""
    counts = Counter(
        window for words in word_lists for window in windows(words, length)
    )
    return [
        {
            start + i
            for start, window in enumerate(windows(words, length))
            if counts[window] > 1
            for i in range(length)
        }
        for words in word_lists
    ]


def repetition_metrics(text: str | None) -> dict[str, int]:
    words = words_of(text)
    line_counts = Counter(line for line in (text or "").split("\n") if words_of(line))
    repeated = {n: repeated_positions([words], n)[0] for n in range(5, 11)}
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_lines": line_counts.total(),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "dup_line_chars": sum(
            (count - 1) * len("".join(words_of(line)))
            for line, count in line_counts.items()
        ),
        "n_repeat_words": len(repeated[8]),
        **{
            f"dup_{n}gram_chars": sum(len(words[i]) for i in positions)
            for n, positions in repeated.items()
        },
    }


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    """Return the token count, in-vocabulary token count and log10 probability of each text."""
    counts = Counter(
        token for text in train_texts for token in [*lowercase_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    token_counts = [
        [counts[token] for token in [*lowercase_words(text), None]] for text in texts
    ]
    return [
        (len(row), sum(map(bool, row)), sum(math.log10((c + 0.5) / total) for c in row))
        for row in token_counts
    ]


class Ppm:
    """Prediction by partial matching (PPM) with escape method C and an explicit set of excluded symbols."""

    def __init__(self, train_texts: list[str | None], order: int):
        self.order = order
        self.trie = defaultdict(Counter)
        for ngram, count in Counter(
            ngram for text in train_texts for ngram in self._grams(text)
        ).items():
            for start in range(order + 1):
                self.trie[ngram[start:-1]][ngram[-1]] += count

    def _grams(self, text: str | None) -> list[tuple]:
        return windows(
            ["start"] * self.order
            + list(" ".join(lowercase_words(text)).encode())
            + ["end"],
            self.order + 1,
        )

    def probability(self, context: tuple, symbol) -> float:
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.trie.get(context[start:]):
                total = sum(
                    count
                    for candidate, count in counts.items()
                    if candidate not in excluded
                ) + len(counts)
                if symbol in counts:
                    return probability * counts[symbol] / total
                probability *= len(counts) / total
                excluded |= set(counts)
        return probability / (254 - len(excluded))

    def score(self, text: str | None) -> float:
        ngrams = Counter(self._grams(text))
        return sum(
            count * math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram, count in ngrams.items()
        )


def simhash(text: str | None) -> int:
    words = lowercase_words(text)
    shingles = windows(words, min(3, len(words))) if words else []
    hashes = Counter(
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(set(nodes)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def simhash_components(hashes: dict[int, int], max_distance: int = 3) -> dict[int, int]:
    edges = (
        (a, b)
        for a in hashes
        for b in hashes
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    )
    return components(hashes, edges)


def shingle_set(text: str | None, length: int = 5) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return set(windows(words, min(length, len(words)))) if words else set()


def containment_scores(
    docs: dict, items: dict, threshold: float = 0.8
) -> dict[tuple, float]:
    shingles_by_item = {
        item_id: shingles
        for item_id, text in items.items()
        if (shingles := shingle_set(text))
    }
    scores = {
        (doc_id, item_id): len(shingles & doc_shingles) / len(shingles)
        for doc_id, doc_shingles in (
            (doc_id, shingle_set(text)) for doc_id, text in docs.items()
        )
        for item_id, shingles in shingles_by_item.items()
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}
