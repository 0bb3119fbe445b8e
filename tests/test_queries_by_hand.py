"""Compare queries with plain Python reference implementations on a corpus with many ties and edge cases."""

import math
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests import brute_force
from tests.awkward_library import BOOKS, SAVED_TERMS, SAVED_TOPICS, STOP_WORDS
from tests.brute_force import Corpus, language
from tests.helpers import assert_same_rows
from themeloom.queries import corpus, features, keywords, saved_topics, weighting

STOP_WORD_SET = {entry for entry in STOP_WORDS if None not in entry}
TOKEN_COUNTS = {path: Counter((text or "").lower().split()) for path, text, _ in BOOKS}
TOPICS = {
    (run, topic): (indices or [], weights or [])
    for run, topic, indices, weights in SAVED_TOPICS
}


@pytest.fixture
def check(spark, awkward_dir):
    def assert_query_returns(query, expected) -> None:
        assert expected
        assert_same_rows(query(spark, awkward_dir), expected)

    return assert_query_returns


@pytest.fixture
def books(awkward_dir):
    return brute_force.books(awkward_dir)


@pytest.fixture
def model(awkward_dir):
    """Return a term-to-probability mapping for each saved topic."""
    terms, probabilities = brute_force.saved_topics(awkward_dir)
    return [dict(zip(terms, topic.tolist(), strict=True)) for topic in probabilities]


def group_by_language(books: Corpus) -> dict[str | None, Corpus]:
    langs = set(map(language, books.counts))
    return {
        lang: Corpus(
            {
                path: counts
                for path, counts in books.counts.items()
                if language(path) == lang
            }
        )
        for lang in langs
    }


def occurrences(books: Corpus) -> Counter:
    return sum(books.counts.values(), Counter())


def weights(books: Corpus, term_counts: Counter) -> dict[str, float]:
    return {
        term: tf * books.idf[term]
        for term, tf in term_counts.items()
        if term in books.idf
    }


def cosine(a: dict, b: dict) -> float:
    dot_product = sum(weight * b.get(key, 0) for key, weight in a.items())
    return dot_product and dot_product / math.hypot(*a.values()) / math.hypot(
        *b.values()
    )


def rank_top_n(scores: dict, decimals: int = 6, n: int = 10) -> list[tuple]:
    """Return (rank, key, score) for the top ``n`` scores, breaking ties by ascending key."""
    top_keys = sorted(scores, key=lambda key: (-round(scores[key], decimals), key))[:n]
    return [(rank, key, scores[key]) for rank, key in enumerate(top_keys, start=1)]


def expected_keyword_rows(books: Corpus) -> list[tuple]:
    return [
        (doc_id, *row)
        for doc_id, counts in books.counts.items()
        for row in rank_top_n(weights(books, counts))
    ]


def test_describe_topics(check, model):
    rankings = [
        rank_top_n(dict(enumerate(topic.values())), decimals=15) for topic in model
    ]
    assert any(
        first[2] == second[2]
        for ranking in rankings
        for first, second in combinations(ranking, 2)
    )
    expected = [
        (n, rank, index, SAVED_TERMS[index], p)
        for n, ranking in enumerate(rankings)
        for rank, index, p in ranking
    ]
    check(saved_topics.describe_topics, expected)


def test_encode_terms(check, books):
    in_vocab_rows = [row for row in books.weights() if row[1] in SAVED_TERMS]
    check(
        features.encode_terms,
        [
            (path, SAVED_TERMS.index(term), tfidf)
            for path, term, *_, tfidf in in_vocab_rows
        ],
    )


def test_stopword_usage(check):
    usage = {
        ("English", "the"): (7, 4),
        ("English", "and"): (4, 4),
        ("English", "of"): (4, 4),
    }
    usage |= {("German", "die"): (1, 1), ("German", "und"): (1, 1)}
    check(
        corpus.stopword_usage,
        [(*entry, *usage.get(entry, (0, 0))) for entry in STOP_WORD_SET],
    )


def test_stopword_leaks(check):
    assert {unicodedata.category(char)[0] for char in "«»,"} == {"P"}
    check(
        corpus.stopword_leaks,
        [("English", "«the»", "the", 3, 3), ("English", "the,", "the", 3, 3)],
    )


def test_stopword_candidates(check):
    counts = [("и", 140, 280), ("кот", 140, 140), ("море", 105, 210)]
    check(
        corpus.stopword_candidates,
        [("Russian", term, df, 140, total) for term, df, total in counts],
    )


def test_language_profile(check, books):
    expected = []
    for lang, lang_books in group_by_language(books).items():
        doc_lengths = [counts.total() for counts in lang_books.counts.values()]
        n_tokens = sum(TOKEN_COUNTS[path].total() for path in lang_books.ids)
        n_single_doc_terms = list(lang_books.df.values()).count(1)
        expected.append(
            (
                lang,
                len(doc_lengths),
                doc_lengths.count(0),
                n_tokens,
                sum(doc_lengths),
                len(lang_books.df),
                n_single_doc_terms,
                max(doc_lengths),
            )
        )
    check(corpus.language_profile, expected)


def test_vocabulary_coverage(check):
    english_row = ("English", 4, 9, 5, 4, 5 / 9)
    mute_row = ("Mute", 1, 0, 0, 0, None)
    check(
        corpus.vocabulary_coverage,
        [english_row, mute_row, ("Russian", 1, 3, 0, 0, 0.0), (None, 1, 4, 0, 0, 0.0)],
    )


def test_tf_idf_per_language(check, books):
    rows = [
        (path, lang, *rest)
        for lang, lang_books in group_by_language(books).items()
        for path, *rest in lang_books.weights()
    ]
    check(weighting.tf_idf_per_language, rows)


def test_pruned_vocabulary(check, books):
    vocabulary = [
        term for term in books.terms if 2 <= books.df[term] <= len(BOOKS) / 10
    ]
    check(
        features.pruned_vocabulary,
        [
            (term, n, books.df[term], books.idf[term])
            for n, term in enumerate(vocabulary)
        ],
    )


def test_book_keywords(check, books):
    check(keywords.book_keywords, expected_keyword_rows(books))


def test_author_keywords(check, books):
    counts_by_author = defaultdict(Counter)
    for path, _, author in BOOKS:
        counts_by_author[author].update(books.counts[path])
    authors = Corpus(
        {author: counts for author, counts in counts_by_author.items() if author}
    )
    rows = [
        (name, rank, term, counts_by_author[name][term], authors.df[term], w)
        for name, rank, term, w in expected_keyword_rows(authors)
    ]
    check(keywords.author_keywords, rows)


def test_language_keywords(check, books):
    expected = [
        (lang, rank, term, lang_books.df[term], total)
        for lang, lang_books in group_by_language(books).items()
        for rank, term, total in rank_top_n(
            weights(books, occurrences(lang_books)), n=20
        )
    ]
    check(keywords.language_keywords, expected)


def test_documents_keywords(check, awkward_dir):
    rows = brute_force.rows_of(awkward_dir, "documents")
    tokenized = [
        (row["doc_id"], row["lang"], (row["text"] or "").lower().split())
        for row in rows
    ]
    docs_per_lang = Counter(row["lang"] for row in rows)
    doc_freqs = Counter(
        (lang, token) for _, lang, words in tokenized if lang for token in set(words)
    )
    term_counts = {
        doc_id: Counter(
            w for w in words if 2 * doc_freqs[lang, w] <= docs_per_lang[lang]
        )
        for doc_id, lang, words in tokenized
    }
    check(keywords.documents_keywords, expected_keyword_rows(Corpus(term_counts)))


def test_match_topics(check, model):
    expected = []
    for key, (indices, values) in TOPICS.items():
        vector = Counter()
        for index, value in zip(indices, values, strict=True):
            vector.update(
                {SAVED_TERMS[index]: value} if 0 <= index < len(SAVED_TERMS) else {}
            )
        _, best_topic, similarity = rank_top_n(
            {n: cosine(vector, topic) for n, topic in enumerate(model)}, decimals=9
        )[0]
        expected.append(
            (*key, best_topic, similarity) if similarity else (*key, None, None)
        )
    check(saved_topics.match_topics, expected)


def test_topic_coherence(check, books):
    inverted_index = {
        n: {path for path in books.ids if term in books.counts[path]}
        for n, term in enumerate(SAVED_TERMS)
    }
    expected = []
    for key, (indices, _) in TOPICS.items():
        postings = [
            inverted_index[index]
            for index in dict.fromkeys(indices[:10])
            if inverted_index.get(index)
        ]
        scores = [
            math.log((len(first & second) + 1) / len(first))
            for first, second in combinations(postings, 2)
        ]
        expected.append((*key, len(postings), np.mean(scores) if scores else None))
    check(saved_topics.topic_coherence, expected)


def test_topic_prevalence(check, books, model):
    def get_most_likely_topic(term_counts: Counter) -> int:
        in_vocab_terms = [
            term for term in term_counts.elements() if term in SAVED_TERMS
        ]
        scores = {
            n: sum(math.log(topic[term]) for term in in_vocab_terms)
            for n, topic in enumerate(model)
        }
        return rank_top_n(scores)[0][1] if in_vocab_terms else -1

    expected = [
        (lang, topic, count, count / len(lang_books.ids))
        for lang, lang_books in group_by_language(books).items()
        for topic, count in Counter(
            map(get_most_likely_topic, lang_books.counts.values())
        ).items()
    ]
    check(saved_topics.topic_prevalence, expected)


def test_topic_top_books(check, books, model):
    non_empty_books = [
        (path, counts) for path, counts in books.counts.items() if counts
    ]
    expected = []
    for n, topic in enumerate(model):
        means = {
            path: np.mean([topic.get(term, 0.0) for term in counts.elements()])
            for path, counts in non_empty_books
        }
        expected += [
            (n, rank, path, books.counts[path].total(), p)
            for rank, path, p in rank_top_n(means, 12)
            if p > 0
        ]
    check(saved_topics.topic_top_books, expected)


def test_distinctive_topic_terms(check, books, model):
    counts, expected = occurrences(books), []
    for n, topic in enumerate(model):
        lifts = {
            term: p * counts.total() / counts[term]
            for term, p in topic.items()
            if term in counts
        }
        relevance = {
            term: 0.6 * math.log(topic[term]) + 0.4 * math.log(lift)
            for term, lift in lifts.items()
        }
        expected += [(n, *row) for row in rank_top_n(relevance)]
    check(saved_topics.distinctive_topic_terms, expected)
