"""Topic descriptions: rows with a topic's top ``term_indices`` and their ``term_weights``.

``keys`` are the columns that identify a description, such as ``run_id, topic``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.functions.numbers import COSINE_DECIMALS, array_argmax, vector_sum
from themeloom.models.topic_model import TopicModel
from themeloom.operators.lookup import lookup_join

# Placeholder for an out-of-vocabulary term index.
UNKNOWN_TERM_FORMAT = "<unk_%d>"


def aggregate_descriptions(
    top_terms: DataFrame, keys: Sequence[str] = ("topic",)
) -> DataFrame:
    """Aggregate ranked top terms into ``term_indices, term_words, term_weights`` arrays, highest weight first."""
    ranked = F.sort_array(
        F.collect_list(F.struct("rank", "term_index", "term", "weight"))
    )
    return top_terms.groupBy(*keys).agg(
        ranked["term_index"].alias("term_indices"),
        ranked["term"].alias("term_words"),
        ranked["weight"].alias("term_weights"),
    )


def decode_descriptions(
    descriptions: DataFrame, indexed_terms: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Map term indices to terms, preserving their order. Returns ``<keys>, term_words, term_weights``.

    Rows with empty or null arrays are kept, and their arrays remain empty or null.
    """
    exploded = descriptions.select(
        *keys,
        F.struct("term_weights", F.isnotnull("term_indices").alias("has_list")).alias(
            "rest"
        ),
        F.posexplode_outer(F.col("term_indices").cast("array<bigint>")).alias(
            "position", "term_index"
        ),
    )
    exploded = exploded.withColumn(
        "rest", F.when(F.coalesce("position", F.lit(0)) == 0, F.col("rest"))
    )
    decoded = lookup_join(
        exploded, indexed_terms.select("term_index", "term"), ["term_index"], "left"
    )
    word = F.coalesce("term", F.format_string(UNKNOWN_TERM_FORMAT, "term_index")).alias(
        "word"
    )
    aggregated = decoded.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.when(F.isnotnull("position"), F.struct("position", word)))
        ).alias("slots"),
        F.first("rest", ignorenulls=True).alias("rest"),
    )
    words = F.when(F.col("rest.has_list"), F.col("slots.word"))
    return aggregated.select(*keys, words.alias("term_words"), "rest.term_weights")


def match_descriptions(
    descriptions: DataFrame, model: TopicModel, keys: Sequence[str]
) -> DataFrame:
    """Match each description to the closest model topic by cosine similarity. Returns ``<keys>, model_topic, cosine``.

    Out-of-vocabulary indices are dropped and the weights of duplicate indices are summed. Both result columns
    are null if no nonzero weight remains.
    """
    raw_weights = F.col("topic_weights")
    norms = model.terms.agg(
        *[F.sqrt(F.sum(raw_weights[topic] ** 2)) for topic in range(model.n_topics)]
    ).first()
    normalized_weights = F.array(
        *[raw_weights[topic] / norm for topic, norm in enumerate(norms)]
    ).alias("directions")

    indices = F.col("term_indices").cast("array<bigint>").alias("term_index")
    exploded = descriptions.select(
        *keys, F.inline_outer(F.arrays_zip(indices, "term_weights"))
    )
    entries = exploded.groupBy(*keys, "term_index").agg(
        F.sum("term_weights").alias("weight")
    )
    joined = lookup_join(
        entries,
        model.terms.select("term_index", normalized_weights),
        ["term_index"],
        "left",
    )
    dot_products = joined.groupBy(*keys).agg(
        vector_sum(F.col("directions"), model.n_topics, F.col("weight")).alias(
            "products"
        ),
        F.sqrt(F.sum(F.when(F.isnotnull("directions"), F.col("weight") ** 2))).alias(
            "norm"
        ),
    )
    cosines = F.when(
        F.col("norm") > 0,
        F.transform("products", lambda product: product / F.col("norm")),
    )
    matched = dot_products.withColumn("cosines", cosines)
    matched = matched.withColumn(
        "model_topic", array_argmax(F.col("cosines"), COSINE_DECIMALS)
    )
    return matched.select(
        *keys, "model_topic", F.col("cosines")[F.col("model_topic")].alias("cosine")
    )
