"""Command-line interface for the jobs. Run with ``python -m themeloom`` or ``spark-submit``."""

import argparse
from collections.abc import Callable, Sequence
from importlib import import_module
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from themeloom.models.lda import Lda
from themeloom.operators.stop_lists import StopLists
from themeloom.plans import audits, features, reports, topics
from themeloom.queries.inputs import outputs_in
from themeloom.sources.filesystem import Location
from themeloom.sources.tables import checked_corpus, write_table
from themeloom.sources.text_tree import DEFAULT_PATTERN, read_text_tree
from themeloom.streaming.intake import FileIngestor, ReportCollector


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code: 0 on success, or 1 if some input could not be processed."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"themeloom {options.command}").getOrCreate()
    return options.run(spark, options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="themeloom", description="Multilingual TF-IDF and topic modelling."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, source_help: str, *option_groups) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("source", help=source_help)
        subparser.add_argument("output", help="folder for the results")
        for add_options in option_groups:
            add_options(subparser)

    tree_help = "folder that holds the text tree"
    results_help = "folder that holds the result folders"
    add_command(
        "topics", _topics, tree_help, _tree_options, _stop_list_options, _model_options
    )
    add_command(
        "table-topics",
        _table_topics,
        "Parquet table",
        _table_options,
        _stop_list_options,
        _model_options,
    )
    add_command("weights", _weights, tree_help, _tree_options, _stop_list_options)
    add_command("merge", _merge, results_help, _result_options)
    add_command(
        "audit-texts", _audit_texts, tree_help, _tree_options, _stop_list_options
    )
    add_command("audit-reports", _audit_reports, results_help, _result_options)
    add_command(
        "watch-texts",
        _watch_texts,
        tree_help,
        _tree_options,
        _stop_list_options,
        _stream_options,
    )
    add_command(
        "watch-reports", _watch_reports, results_help, _result_options, _stream_options
    )
    add_command(
        "analyse", _analyse, "folder that holds the book tables", _analysis_options
    )
    return parser


def _tree_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--pattern",
        default=DEFAULT_PATTERN,
        help="files below the source (%(default)s)",
    )


def _result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--folders", default="*", help="result folders below the source (%(default)s)"
    )


def _table_options(parser: argparse.ArgumentParser) -> None:
    for role, default in (("id", "doc_id"), ("text", "text"), ("lang", "lang")):
        parser.add_argument(f"--{role}-column", default=default, help="(%(default)s)")


def _stop_list_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--stop-words",
        help="Parquet table of lang, word (Spark's lists for six languages)",
    )


def _model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topics", type=int, default=topics.FULL_RUN_LDA.n_topics, help="(%(default)s)"
    )
    parser.add_argument(
        "--iterations",
        type=int,
        default=topics.FULL_RUN_LDA.iterations,
        help="(%(default)s)",
    )
    parser.add_argument(
        "--seed", type=int, default=topics.FULL_RUN_LDA.seed, help="(%(default)s)"
    )
    parser.add_argument(
        "--terms", type=int, default=10, help="terms to report per topic (%(default)s)"
    )
    parser.add_argument(
        "--trial", type=int, metavar="N", help="use only the first N documents"
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        help="keep looking this often, such as '1 minute'; else catch up and end",
    )


def _analysis_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "analysis",
        type=_analysis,
        help="a function of themeloom.queries, such as weighting.tf_idf",
    )


def _analysis(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"themeloom.queries.{module_name}"), function_name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no analysis {name}") from error


def _stop_lists(spark: SparkSession, options: argparse.Namespace) -> StopLists:
    return (
        StopLists(spark.read.parquet(options.stop_words))
        if options.stop_words
        else StopLists.builtin(spark)
    )


def _build_topic_kwargs(spark: SparkSession, options: argparse.Namespace) -> dict:
    return {
        "stop_lists": _stop_lists(spark, options),
        "output": options.output,
        "lda": Lda(options.topics, options.iterations, options.seed),
        "n_terms": options.terms,
    }


def _print_run_summary(run: topics.TopicRun) -> None:
    print(
        f"{run.n_docs} documents, {run.vocabulary_size} terms, {run.seconds:.1f} s: {run.report_folder}"
    )


def _topics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find the topics of a tree of text files."""
    kwargs = _build_topic_kwargs(spark, options)
    if options.trial:
        corpus = read_text_tree(
            spark, options.source, options.pattern, first=options.trial
        )
        _print_run_summary(topics.trial_run(corpus, n_docs=options.trial, **kwargs))
    else:
        _print_run_summary(
            topics.topics_from_files(
                spark, options.source, pattern=options.pattern, **kwargs
            )
        )


def _table_topics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find the topics of a table with an id, a text and a language."""
    table = spark.read.parquet(options.source)
    kwargs = _build_topic_kwargs(spark, options)
    columns = {
        name: getattr(options, name)
        for name in ("id_column", "text_column", "lang_column")
    }
    if options.trial:
        _print_run_summary(
            topics.trial_run(
                checked_corpus(table, **columns), n_docs=options.trial, **kwargs
            )
        )
    else:
        _print_run_summary(topics.topics_from_table(table, **columns, **kwargs))


def _weights(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the IDF and TF-IDF tables of a tree of text files."""
    features.tf_idf_from_files(
        spark,
        options.source,
        _stop_lists(spark, options),
        options.output,
        options.pattern,
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge the CSV parts of each result folder into one file."""
    merge_result = reports.merge_reports(
        spark, options.source, options.output, options.folders
    )
    return 0 if merge_result.errors.isEmpty() else 1


def _audit_texts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check which files of a tree a run would skip or misread."""
    audit = audits.audit_text_tree(
        spark, options.source, _stop_lists(spark, options), options.pattern
    )
    write_table(audit, f"{options.output}/text_audit", replace=True).groupBy(
        "status"
    ).count().show()


def _audit_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check result folders for lost parts, repeated topics and broken records."""
    audit = audits.audit_result_folders(spark, options.source, options.folders)
    write_table(audit, f"{options.output}/report_audit", replace=True)


def _watch_texts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the term counts of every new text file to a table."""
    ingestor = FileIngestor(spark, options.output, _stop_lists(spark, options))
    ingestor.start(options.source, options.pattern, options.interval).awaitTermination()


def _watch_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the records of every new report part to a table."""
    collector = ReportCollector(spark, options.output)
    collector.start(
        options.source, options.folders, options.interval
    ).awaitTermination()


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made analysis into a table named after it. Its models and reports go to a numbered folder."""
    table_path = f"{options.output}/{options.analysis.__name__}"
    run_folders = (f"{table_path}-files/run-{run_number}" for run_number in count(1))
    with outputs_in(
        next(folder for folder in run_folders if not Location(spark, folder).exists())
    ):
        write_table(options.analysis(spark, options.source), table_path, replace=True)
