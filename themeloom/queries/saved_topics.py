"""Queries that describe, evaluate and apply the saved model and the topics saved by other runs."""

from pyspark.sql import DataFrame, SparkSession

from themeloom.models import plsa
from themeloom.operators import coherence, descriptions, segments, topic_usage
from themeloom.plans.modelling import load_model, save_model
from themeloom.queries.inputs import SAVED_TOPIC_KEYS, InputTables, select_book_columns
from themeloom.queries.sql import (
    PROBABILITIES_CTE,
    WITH_TERMS,
    WITH_WEIGHTS,
    assignments_sql,
)
from themeloom.sources import reports
from themeloom.sources.tables import write_table

_TOPIC_SLOTS_CTE = """
topics AS (SELECT DISTINCT * FROM saved_topics),
slots AS (
    SELECT run_id, topic, unnest(term_indices) AS term_index, unnest(term_weights) AS weight,
        generate_subscripts(term_indices, 1) AS place
    FROM topics
)"""


def describe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms and their probabilities for each topic in the saved model."""
    return InputTables(spark, data_dir).saved_model.top_terms(10)


DESCRIBE_TOPICS_SQL = f"""WITH {PROBABILITIES_CTE}
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY raw DESC, term_index)::INT AS rank,
    term_index, term, p AS weight
FROM probabilities QUALIFY rank <= 10"""


def decode_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the saved topics' term indices with the corresponding vocabulary terms."""
    inputs = InputTables(spark, data_dir)
    return descriptions.decode_descriptions(
        inputs.saved_topics, inputs.table("saved_model"), SAVED_TOPIC_KEYS
    )


DECODE_TOPIC_TERMS_SQL = f"""WITH {_TOPIC_SLOTS_CTE},
decoded AS (
    SELECT run_id, topic, list(coalesce(term, '<unk_' || term_index || '>') ORDER BY place) AS words
    FROM slots LEFT JOIN saved_model USING (term_index) GROUP BY ALL
)
SELECT run_id, topic, if(term_indices IS NULL, NULL, coalesce(words, [])) AS term_words, term_weights
FROM topics LEFT JOIN decoded USING (run_id, topic)"""


def write_topic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved topics as a CSV report and read it back."""
    report = reports.format_report(
        decode_topic_terms(spark, data_dir), SAVED_TOPIC_KEYS
    )
    output_dir = InputTables(spark, data_dir).output_folder("report")
    reports.write_report(report, output_dir)
    return reports.read_report(spark, output_dir, report.schema)


def match_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each saved topic to the most similar model topic, since topic IDs are not comparable across runs."""
    inputs = InputTables(spark, data_dir)
    return descriptions.match_descriptions(
        inputs.saved_topics, inputs.saved_model, SAVED_TOPIC_KEYS
    )


MATCH_TOPICS_SQL = f"""WITH {_TOPIC_SLOTS_CTE}, {PROBABILITIES_CTE},
entries AS (SELECT run_id, topic, term_index, sum(weight) AS weight FROM slots GROUP BY ALL),
directions AS (
    SELECT topic AS model_topic, term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY topic)) AS direction
    FROM raw_weights
),
closest AS (
    SELECT run_id, topic, model_topic, sum(weight * direction) / sqrt(sum(weight * weight)) AS cosine
    FROM entries JOIN directions USING (term_index) WHERE weight <> 0 GROUP BY run_id, topic, model_topic
    QUALIFY row_number() OVER (PARTITION BY run_id, topic ORDER BY round(cosine, 9) DESC, model_topic) = 1
)
SELECT run_id, topic, model_topic, cosine FROM topics LEFT JOIN closest USING (run_id, topic)"""


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the UMass coherence of each saved topic over the corpus."""
    inputs = InputTables(spark, data_dir)
    vocabulary = inputs.saved_model.vocabulary
    return coherence.topic_coherence(
        inputs.saved_topics, vocabulary, inputs.book_terms, SAVED_TOPIC_KEYS
    )


TOPIC_COHERENCE_SQL = f"""{WITH_WEIGHTS}, {_TOPIC_SLOTS_CTE},
listed AS (
    SELECT run_id, topic, term, df, min(place) AS place
    FROM slots JOIN saved_model USING (term_index) JOIN frequencies USING (term) WHERE place <= 10 GROUP BY ALL
),
postings AS (SELECT term, list(file_path) AS paths FROM counts GROUP BY term),
scores AS (
    SELECT a.run_id, a.topic, avg(ln((len(list_intersect(pa.paths, pb.paths)) + 1) / a.df)) AS coherence
    FROM listed a
    JOIN listed b ON a.run_id = b.run_id AND a.topic = b.topic AND a.place < b.place
    JOIN postings pa ON pa.term = a.term
    JOIN postings pb ON pb.term = b.term
    GROUP BY ALL
)
SELECT run_id, topic, count(term)::INT AS n_terms, coherence
FROM topics LEFT JOIN listed USING (run_id, topic) LEFT JOIN scores USING (run_id, topic)
GROUP BY ALL"""


def topic_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each book's topic assignment, then compute each saved topic's share of books per language."""
    inputs = InputTables(spark, data_dir)
    assignments = topic_usage.assign_topics(inputs.book_terms, inputs.saved_model)
    shares = topic_usage.topic_shares(
        write_table(assignments, inputs.output_folder("book-topics"))
    )
    return select_book_columns(shares, "lang", "topic", "n_books", "share")


TOPIC_PREVALENCE_SQL = f"""{WITH_TERMS}, {PROBABILITIES_CTE}, {assignments_sql()}
SELECT lang, topic, count(*) AS n_books, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM assignments GROUP BY lang, topic"""


def topic_top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most representative books per saved topic, to help label the topics."""
    inputs = InputTables(spark, data_dir)
    top_books = topic_usage.top_documents_per_topic(
        inputs.book_terms, inputs.saved_model
    )
    return select_book_columns(
        top_books, "topic", "rank", "file_path", "n_terms", "score"
    )


TOPIC_TOP_BOOKS_SQL = f"""{WITH_TERMS}, {PROBABILITIES_CTE},
scores AS (
    SELECT topic, file_path, n_terms, sum(tf * p) / n_terms AS score
    FROM (SELECT *, sum(tf) OVER (PARTITION BY file_path)::BIGINT AS n_terms FROM counts)
    JOIN probabilities USING (term) GROUP BY topic, file_path, n_terms
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(score, 12) DESC, file_path)::INT AS rank,
    file_path, n_terms, score
FROM scores QUALIFY rank <= 10"""


def distinctive_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant terms per saved topic, penalizing terms that are common across the corpus."""
    inputs = InputTables(spark, data_dir)
    return topic_usage.distinctive_terms(inputs.book_terms, inputs.saved_model)


DISTINCTIVE_TOPIC_TERMS_SQL = f"""{WITH_TERMS}, {PROBABILITIES_CTE},
shares AS (SELECT term, count(*) / (SELECT count(*) FROM terms) AS c FROM terms GROUP BY term),
scores AS (SELECT topic, term, 0.6 * ln(p) + 0.4 * ln(p / c) AS relevance FROM probabilities JOIN shares USING (term))
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(relevance, 6) DESC, term)::INT AS rank,
    term, relevance
FROM scores QUALIFY rank <= 10"""


def infer_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each new book's topic distribution without updating the saved model."""
    inputs = InputTables(spark, data_dir)
    mixtures = plsa.fold_in(inputs.new_book_terms, inputs.saved_model, iterations=20)
    return select_book_columns(mixtures, "file_path", "topic", "share")


def refine_saved_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved topics on the corpus and save them as a new model, preserving topic IDs."""
    inputs = InputTables(spark, data_dir)
    refined_model = plsa.refine(
        inputs.book_terms, inputs.saved_model, iterations=10, smoothing=0.1
    )
    output_dir = inputs.output_folder("refined-model")
    save_model(refined_model, output_dir)
    return load_model(spark, output_dir).matrix().select("topic", "term", "probability")


def topic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each book into contiguous single-topic segments using the saved model."""
    inputs = InputTables(spark, data_dir)
    book_segments = segments.segment_by_topic(inputs.book_terms, inputs.saved_model)
    return select_book_columns(
        book_segments,
        "file_path",
        "segment",
        "topic",
        "first_position",
        "last_position",
        "n_known",
        "score",
    )
