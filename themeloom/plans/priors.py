"""Topic modelling job with a learned document-topic prior, which reflects each topic's prevalence.

Each run writes to its output folder:

- ``topic_parts/part-<n>.csv``: report part files with each topic's top terms;
- ``topics_combined.csv``: the part files merged into one file.

File names are fixed, so a rerun overwrites the same files and consumers can rely on stable paths.
"""

from dataclasses import replace
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.functions.numbers import array_sum
from themeloom.models.lda import Lda, LdaRun
from themeloom.operators.descriptions import aggregate_descriptions
from themeloom.operators.vectors import has_weight, tf_idf_features
from themeloom.plans.reports import merge_reports
from themeloom.sources.filesystem import Location
from themeloom.sources.reports import (
    PART_FILE_GLOB,
    SUCCESS_MARKER,
    format_report,
    write_report,
)
from themeloom.sources.scratch import materialize, materialize_steps, new_scratch_path

PRIOR_LEARNING_LDA = Lda(
    n_topics=10,
    iterations=10,
    seed=42,
    doc_prior=0.1,
    term_prior=0.1,
    learn_doc_prior=True,
)

PARTS_FOLDER = "topic_parts"
COMBINED_FILE = "topics_combined.csv"

# Every model has at least this many topics, so each run overwrites all part files and leaves no stale ones.
_N_PARTS = 2


def topics_with_priors(
    documents: DataFrame, output: str, lda: Lda = PRIOR_LEARNING_LDA, n_terms: int = 10
) -> DataFrame:
    """Train on the TF-IDF of ``terms``, write the report, and return ``doc_id, topic, total_tfidf, prior, share``.

    ``prior`` is the topic's Dirichlet parameter and ``share`` its inferred proportion in the document. Documents
    with zero total weight carry no topic information and are excluded.
    """

    def train() -> DataFrame:
        features = tf_idf_features(documents)
        vectors = materialize(features.rows, "vectors")
        run = LdaRun.on(replace(features, rows=vectors), [lda])
        _publish_report(
            format_report(
                aggregate_descriptions(run.top_terms(features.vocabulary, n_terms))
            ),
            output,
        )

        # Training stores weights in single precision, so compute the totals from the original vectors.
        totals = vectors.filter(has_weight()).select(
            "doc_id", array_sum(F.col("weights")).alias("total_tfidf")
        )
        shares = (
            run.scores()
            .join(totals, "doc_id")
            .select("*", F.posexplode("shares").alias("topic", "share"))
        )
        prior = F.lit(list(run.doc_priors))[F.col("topic")]
        return shares.select(
            "doc_id", "topic", "total_tfidf", prior.alias("prior"), "share"
        )

    return materialize_steps(documents.sparkSession, train, "topic-shares")


def _publish_report(report: DataFrame, output: str) -> None:
    """Stage and merge the part files in scratch, then copy the results (one line per topic) to their final paths."""
    spark = report.sparkSession
    staging_path = new_scratch_path(spark, "report")
    partitioned = (
        materialize(report, "report-rows")
        .repartitionByRange(_N_PARTS, "topic")
        .sortWithinPartitions("topic")
    )
    write_report(partitioned, f"{staging_path}/{PARTS_FOLDER}")
    merged = merge_reports(
        spark, staging_path, new_scratch_path(spark, "merged"), PARTS_FOLDER
    )

    staged_files = sorted(
        Location(spark, f"{staging_path}/{PARTS_FOLDER}").entry_names()
    )
    for part_index, name in enumerate(
        name for name in staged_files if fnmatchcase(name, PART_FILE_GLOB)
    ):
        text = Location(spark, f"{staging_path}/{PARTS_FOLDER}/{name}").read_text()
        Location(spark, f"{output}/{PARTS_FOLDER}/part-{part_index:05}.csv").write_text(
            text
        )
    Location(spark, f"{output}/{PARTS_FOLDER}/{SUCCESS_MARKER}").write_text("")
    Location(spark, f"{output}/{COMBINED_FILE}").write_text(
        Location(spark, merged.files.first().path).read_text()
    )
