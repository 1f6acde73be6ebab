"""Brute-force reference implementations that compute expected results for the operators."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from math import log10

from tests.llm.corpora import (
    ascii_lowercase,
    plain_words,
    word_ngrams,
    split_on_whitespace,
)

_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def contamination(texts, benchmark, window=13):
    """Yield the word count, matched word positions and matched benchmark item ids for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        if words := plain_words(text):
            for ngram in word_ngrams(words, min(window, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for words in map(plain_words, texts):
        matches = [
            (start, ngram)
            for n in ngram_sizes
            for start, ngram in enumerate(word_ngrams(words, n))
            if ngram in item_ids_by_ngram
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        yield len(words), hit_positions, {
            item_id for _, ngram in matches for item_id in item_ids_by_ngram[ngram]
        } - {None}


def find_near_duplicate_groups(rows, shingle_size, threshold_percent):
    """Return the id, shingle count, smallest id in the connected component and degree for each (doc_id, text)."""
    tokenized_docs = [split_on_whitespace(ascii_lowercase(row[1])) for row in rows]
    shingle_sets = [
        set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized_docs
    ]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update((a, b))
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return [
        (
            row[0],
            len(shingle_sets[i]),
            min({rows[member][0] for member in components[i]} - {None}, default=None),
            degrees[i],
        )
        for i, row in enumerate(rows)
    ]


def find_secret_spans(text):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            _SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def quality_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigram_counts = Counter(word_ngrams(words, 3))
    repeated_positions = {
        start + i
        for start, trigram in enumerate(word_ngrams(words, 3))
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def tokens(text):
    return [*split_on_whitespace(ascii_lowercase(text)), " end"]


def kneser_ney(training_texts, order):
    """Fit a modified Kneser-Ney model using the textbook recursion.

    Return two functions: the conditional probability of an n-gram's last token, and the log10 probability of a text.
    """

    def get_ngrams(text):
        return word_ngrams([" start"] * (order - 1) + tokens(text), order)

    counts = {
        order: Counter(ngram for text in training_texts for ngram in get_ngrams(text))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for n, ngram_counts in counts.items():
        count_of_counts = Counter(ngram_counts.values())
        discounts[n] = [0, 0.5, 1, 1.5]
        if all(count_of_counts[k] for k in (1, 2, 3, 4)):
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimated_discounts = [
                k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            discounts[n] = (
                [0, *estimated_discounts]
                if min(estimated_discounts) > 0
                else discounts[n]
            )
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    @cache
    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        context_counts = counts_by_context[ngram[:-1]]
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability, lambda text: sum(
        log10(probability(ngram)) for ngram in get_ngrams(text)
    )
