"""Inverted index construction and TF-IDF document search."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themeloom.functions.numbers import COSINE_DECIMALS, rounded_sort_key
from themeloom.operators.lookup import lookup_join
from themeloom.operators.ranking import number_rows, top_k
from themeloom.operators.terms import (
    explode_distinct_terms,
    materialize_bags,
    term_counts,
    explode_bags,
)
from themeloom.operators.weights import (
    document_frequency_from_bags,
    inverse_document_frequency,
)
from themeloom.sources.scratch import materialize


def inverted_index(
    documents: DataFrame, block_size: int = 128, max_task_df: int = 1_000_000
) -> DataFrame:
    """Return ``term, block, df, doc_ids, counts``: posting lists sorted by document id, in blocks of ``block_size``.

    A term in up to ``max_task_df`` documents is processed by a single task, so its postings are shuffled only once.
    A more frequent term is split across as many tasks as needed.
    """
    bags, n_docs = materialize_bags(documents.select("doc_id", "terms"))
    counts = explode_bags(bags)
    if n_docs <= max_task_df:
        return _build_posting_blocks(_number_postings_by_window(counts), block_size)
    common_terms = (
        document_frequency_from_bags(bags)
        .filter(F.col("df") > max_task_df)
        .select("term")
    )
    common_terms = F.broadcast(materialize(common_terms, "common-terms"))
    rare = _number_postings_by_window(counts.join(common_terms, "term", "left_anti"))
    common = _number_postings_by_global_sort(
        counts.join(common_terms, "term", "left_semi")
    )
    return _build_posting_blocks(rare, block_size).unionByName(
        _build_posting_blocks(common, block_size)
    )


def _number_postings_by_window(counts: DataFrame) -> DataFrame:
    """Add ``place``, the 0-based position in the term's posting list, and the term's ``df``."""
    term_window = Window.partitionBy("term").orderBy("doc_id")
    full_window = term_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "place": F.row_number().over(term_window) - 1,
            "df": F.count("*").over(full_window),
        }
    )


def _number_postings_by_global_sort(counts: DataFrame) -> DataFrame:
    """Like `_number_postings_by_window`, but compute ``place`` as the global row number minus the term's minimum."""
    postings, _ = number_rows(counts, ["term", "doc_id"], "number")
    term_ranges = postings.groupBy("term").agg(
        F.min("number").alias("first"), F.count("*").alias("df")
    )
    joined = lookup_join(
        postings, materialize(term_ranges, "term-extents"), ["term"], hits="df"
    )
    return joined.withColumn("place", F.col("number") - F.col("first"))


def _build_posting_blocks(postings: DataFrame, block_size: int) -> DataFrame:
    block = F.floor(F.col("place") / block_size).cast("int").alias("block")
    blocks = postings.groupBy("term", block, "df").agg(
        F.sort_array(F.collect_list(F.struct("place", "doc_id", "tf"))).alias(
            "postings"
        )
    )
    return blocks.select(
        "term",
        "block",
        "df",
        F.col("postings.doc_id").alias("doc_ids"),
        F.col("postings.tf").alias("counts"),
    )


def search(documents: DataFrame, queries: DataFrame, n: int = 10) -> DataFrame:
    """Return ``search_id, rank, doc_id, score``: each query's top ``n`` documents by positive TF-IDF cosine similarity.

    :param queries: ``search_id, terms``, weighted by the documents' IDF. Out-of-vocabulary terms are dropped.
    """
    queries = queries.select("search_id", "terms")
    query_terms = (
        explode_distinct_terms(queries)
        .select("term", F.lit(True).alias("wanted"))
        .distinct()
    )
    idf = materialize(
        inverse_document_frequency(documents).join(query_terms, "term", "left"), "idf"
    )
    weight = F.col("tf") * F.col("idf")

    query_idf = idf.filter(F.col("wanted") & (F.col("idf") > 0)).select("term", "idf")
    query_norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("search_id")))
    query_weights = lookup_join(term_counts(queries), query_idf, ["term"]).select(
        "term", "search_id", (weight / query_norm).alias("search_weight")
    )

    # In a single pass, compute each document's L2 norm over all its terms and collect only the query terms.
    entries = lookup_join(
        term_counts(documents.select("doc_id", "terms")), idf, ["term"], hits="df"
    )
    matches = entries.groupBy("doc_id").agg(
        F.sqrt(F.sum(weight * weight)).alias("norm"),
        F.collect_list(
            F.when(F.col("wanted"), F.struct("term", weight.alias("weight")))
        ).alias("wanted"),
    )
    weight_pairs = lookup_join(
        matches.select("doc_id", "norm", F.inline("wanted")),
        materialize(query_weights, "searches"),
        ["term"],
    )
    scores = weight_pairs.groupBy("doc_id", "search_id").agg(
        F.sum(F.col("search_weight") * F.col("weight") / F.col("norm")).alias("score")
    )
    top_docs = top_k(
        scores,
        ["search_id"],
        [rounded_sort_key(F.col("score"), COSINE_DECIMALS).desc(), "doc_id"],
        n,
    )
    return top_docs.select("search_id", "rank", "doc_id", "score")
