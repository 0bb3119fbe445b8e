"""The main pipeline: remove stop words from a corpus, compute TF-IDF, train LDA and write a topic report.

Each run writes to its output folder:

- ``topics/``: the report as CSV part files, overwriting those of any previous run;
- ``duration.txt``: the time taken to compute the topics;
- ``combined/``: for `topics_from_table`, the report merged into one file.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from themeloom.models.lda import Lda, LdaRun
from themeloom.operators.descriptions import aggregate_descriptions
from themeloom.operators.stop_lists import StopLists
from themeloom.operators.terms import limit_documents, preprocess
from themeloom.operators.vectors import tf_idf_features
from themeloom.plans.reports import merge_reports
from themeloom.sources.filesystem import Location
from themeloom.sources.reports import format_report, write_report
from themeloom.sources.scratch import materialize, materialize_steps
from themeloom.sources.tables import checked_corpus
from themeloom.sources.text_tree import DEFAULT_PATTERN, read_text_tree

FULL_RUN_LDA = Lda(n_topics=10, iterations=10, seed=42)
TRIAL_RUN_LDA = Lda(n_topics=10, iterations=3, seed=42)

REPORT_FOLDER = "topics"
# Format of the single line in duration.txt.
DURATION_FORMAT = "Pipeline duration: {:.2f} seconds\n"


@dataclass(frozen=True)
class TopicRun:
    """The result of a pipeline run. ``top_terms`` has columns ``topic, rank, term_index, term, weight``."""

    top_terms: DataFrame
    report_folder: str
    n_docs: int
    vocabulary_size: int
    seconds: float
    merged_file: str | None = None


def topics_from_files(
    spark: SparkSession,
    root: str,
    stop_lists: StopLists,
    output: str,
    pattern: str = DEFAULT_PATTERN,
    lda: Lda = FULL_RUN_LDA,
    n_terms: int = 10,
) -> TopicRun:
    """Extract topics from the text files under ``root`` that match ``pattern``. Each file is read once."""

    def load_corpus() -> DataFrame:
        return materialize(read_text_tree(spark, root, pattern), "corpus")

    return _run_pipeline(spark, load_corpus, stop_lists, output, lda, n_terms)


def topics_from_table(
    table: DataFrame,
    stop_lists: StopLists,
    output: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    lda: Lda = FULL_RUN_LDA,
    n_terms: int = 10,
) -> TopicRun:
    """Extract topics from a table with unique ID, text and language columns, and merge the report into one file."""
    spark = table.sparkSession
    load_corpus = partial(checked_corpus, table, id_column, text_column, lang_column)
    run = _run_pipeline(spark, load_corpus, stop_lists, output, lda, n_terms)
    merged = merge_reports(spark, output, f"{output}/combined", REPORT_FOLDER)
    return replace(run, merged_file=merged.files.first().path)


def trial_run(
    corpus: DataFrame,
    stop_lists: StopLists,
    output: str,
    n_docs: int | None = 50,
    lda: Lda = TRIAL_RUN_LDA,
    n_terms: int = 10,
) -> TopicRun:
    """Run the pipeline on the first ``n_docs`` documents; zero or ``None`` means no limit.

    Results are written to a subfolder named after the trial's size, so they never overwrite a full run's output.
    """

    def load_corpus() -> DataFrame:
        return (
            materialize(limit_documents(corpus, n_docs), "subset") if n_docs else corpus
        )

    trial_folder = (
        f"{output}/trial-{n_docs or 'all'}-documents-{lda.iterations}-iterations"
    )
    return _run_pipeline(
        corpus.sparkSession, load_corpus, stop_lists, trial_folder, lda, n_terms
    )


def _run_pipeline(
    spark: SparkSession,
    load_corpus: Callable[[], DataFrame],
    stop_lists: StopLists,
    output: str,
    lda: Lda,
    n_terms: int,
) -> TopicRun:
    """Run the pipeline and clean up its scratch tables, including the loaded corpus, keeping only the top terms."""
    start_time, corpus_stats = time.monotonic(), {}

    def extract_topics() -> DataFrame:
        corpus = load_corpus()
        features = tf_idf_features(preprocess(corpus, stop_lists))
        corpus_stats.update(
            n_docs=corpus.count(), vocabulary_size=features.vocabulary.size
        )
        # Materialize the vectors: building and packing them in one task would need a second Python worker per core.
        features = replace(features, rows=materialize(features.rows, "vectors"))
        return LdaRun.on(features, [lda]).top_terms(features.vocabulary, n_terms)

    top_terms = materialize_steps(spark, extract_topics, "top-terms")
    elapsed_seconds = time.monotonic() - start_time

    report_folder = f"{output}/{REPORT_FOLDER}"
    write_report(
        format_report(aggregate_descriptions(top_terms)).sortWithinPartitions("topic"),
        report_folder,
    )
    Location(spark, f"{output}/duration.txt").write_text(
        DURATION_FORMAT.format(elapsed_seconds)
    )
    return TopicRun(top_terms, report_folder, seconds=elapsed_seconds, **corpus_stats)
