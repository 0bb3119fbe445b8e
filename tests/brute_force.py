"""Reference implementations in plain Python and dense NumPy, for checking results on small inputs."""

import math
from collections import Counter
from functools import cache, cached_property
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq


def rows_of(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def language(path: str) -> str | None:
    return path.rsplit("/", 2)[-2] if "/" in path else None


class Corpus:
    """Term counts per document id, with the derived TF-IDF statistics."""

    def __init__(self, counts: dict[object, Counter]):
        self.counts = counts
        self.ids = sorted(counts)
        self.df = Counter(
            term for term_counts in counts.values() for term in term_counts
        )
        self.terms = sorted(self.df)
        self.idf = {
            term: math.log(len(counts) / doc_freq) for term, doc_freq in self.df.items()
        }

    @classmethod
    def of_texts(cls, texts: dict[str, str | None], data_dir: str) -> "Corpus":
        stop_words = {
            (row["lang"], row["word"])
            for row in rows_of(data_dir, "stop_words")
            if row["lang"]
        }
        counts = {
            path: Counter((text or "").lower().split()) for path, text in texts.items()
        }
        for path, term_counts in counts.items():
            for token in [
                token for token in term_counts if (language(path), token) in stop_words
            ]:
                del term_counts[token]
        return cls(counts)

    def weights(self) -> list[tuple]:
        """Return ``(id, term, tf, df, tfidf)`` rows."""
        return [
            (doc_id, term, tf, self.df[term], tf * self.idf[term])
            for doc_id, term_counts in self.counts.items()
            for term, tf in term_counts.items()
        ]

    def count_matrix(self, terms: list[str]) -> np.ndarray:
        columns = {term: column for column, term in enumerate(terms)}
        matrix = np.zeros((len(self.ids), len(terms)))
        for row, doc_id in enumerate(self.ids):
            for term in self.counts[doc_id].keys() & columns.keys():
                matrix[row, columns[term]] = self.counts[doc_id][term]
        return matrix

    @cached_property
    def tfidf(self) -> np.ndarray:
        return self.count_matrix(self.terms) * [self.idf[term] for term in self.terms]

    def unit_vectors(self) -> tuple[list, np.ndarray]:
        norms = np.linalg.norm(self.tfidf, axis=1)
        nonzero_rows = np.flatnonzero(norms)
        return [self.ids[row] for row in nonzero_rows], self.tfidf[
            nonzero_rows
        ] / norms[nonzero_rows, None]


@cache
def books(data_dir: str, table: str = "books") -> Corpus:
    return Corpus.of_texts(
        {row["file_path"]: row["text"] for row in rows_of(data_dir, table)}, data_dir
    )


def expected_texts(files: list[tuple[str, bytes]]) -> dict[str, str]:
    """Return the decoded files that a scan of ``texts/*/*.txt`` should find, keyed by path."""
    texts = {}
    for path, content in files:
        *folders, name = path.split("/")
        if (
            len(folders) == 2
            and folders[0] == "texts"
            and name.endswith(".txt")
            and name[0] not in "_."
        ):
            texts[path] = content.decode(errors="replace")
    return texts


def saved_topics(data_dir: str) -> tuple[list[str], np.ndarray]:
    """Return the saved model's vocabulary and its topic-term probability matrix."""
    rows = rows_of(data_dir, "saved_model")
    weights = np.array([row["topic_weights"] for row in rows]).T
    return [row["term"] for row in rows], weights / weights.sum(axis=1, keepdims=True)


def infer_topic_distributions(
    matrix: np.ndarray, topics: np.ndarray, iterations: int
) -> np.ndarray:
    doc_topics = np.full((len(matrix), len(topics)), 1 / len(topics))
    for _ in range(iterations):
        doc_topics = (
            doc_topics
            * ((matrix / (doc_topics @ topics)) @ topics.T)
            / matrix.sum(axis=1, keepdims=True)
        )
    return doc_topics


def refine_topics(
    matrix: np.ndarray, topics: np.ndarray, iterations: int
) -> np.ndarray:
    doc_topics = np.full((len(matrix), len(topics)), 1 / len(topics))
    for _ in range(iterations):
        ratios = matrix / (doc_topics @ topics)
        smoothed_counts = topics * (doc_topics.T @ ratios) + 0.1
        doc_topics = (
            doc_topics * (ratios @ topics.T) / matrix.sum(axis=1, keepdims=True)
        )
        topics = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    return topics


def likelihood_gain(matrix: np.ndarray, topics: np.ndarray) -> float:
    """Return the log-likelihood gain per unit weight of the inferred topic mixtures over a unigram baseline."""
    matrix = matrix[matrix.sum(axis=1) > 0]
    baseline = np.maximum(matrix.sum(axis=0), 1e-300) / matrix.sum()
    return (
        matrix
        * (
            np.log(infer_topic_distributions(matrix, topics, 20) @ topics)
            - np.log(baseline)
        )
    ).sum() / matrix.sum()


def cooccurrence_rates(
    corpus: Corpus, term_lists: list[list[str]]
) -> tuple[float, float]:
    """Return the fractions of within-list term pairs and of random term pairs that co-occur in a document."""
    postings = {term: set() for term in corpus.terms}
    for doc_id, term_counts in corpus.counts.items():
        for term in term_counts:
            postings[term].add(doc_id)
    list_pairs = [pair for terms in term_lists for pair in combinations(terms, 2)]
    sampled_indices = np.random.default_rng(0).integers(
        len(corpus.terms), size=(3000, 2)
    )
    random_pairs = [(corpus.terms[i], corpus.terms[j]) for i, j in sampled_indices]
    return tuple(
        np.mean([bool(postings[a] & postings[b]) for a, b in pairs])
        for pairs in (list_pairs, random_pairs)
    )


def parse_csv_line(line: str) -> list[str] | None:
    """Parse a CSV line into fields with a state machine. Return ``None`` for a misplaced or unclosed quote."""
    fields = [""]
    state = "start"
    characters = iter(line)
    for char in characters:
        if state == "quoted" and char == "\\":
            escaped = next(characters, "")
            fields[-1] += escaped if escaped in ('"', "\\") else char + escaped
        elif state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted":
            fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def parse_report_records(
    files: list[tuple[str, str, str]],
) -> tuple[list[tuple], list[tuple]]:
    """Return the valid ``(folder, name, topic, words, weights)`` and malformed ``(folder, name, line)`` records."""
    valid, malformed = [], []
    for folder, name, text in files:
        if not (name.startswith("part-") and name.endswith(".csv")):
            continue
        header, *lines = text.replace("\r\n", "\n").split("\n")
        for line in filter(None, lines):
            columns = parse_csv_line(header)
            fields = parse_csv_line(line)
            record = (
                dict(zip(columns, fields, strict=True))
                if fields and len(fields) == len(columns)
                else {}
            )
            topic = record.get("topic", "")
            if topic.lstrip("+-").isdigit() and -(2**31) <= int(topic) < 2**31:
                values = (
                    record.get("termWordsStr") or None,
                    record.get("termWeightsStr") or None,
                )
                valid.append((folder, name, int(topic), *values))
            else:
                malformed.append((folder, name, line))
    return valid, malformed
