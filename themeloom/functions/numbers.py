"""Numeric expressions for scores, short score arrays and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places used to compare each type of score when ranking.
WEIGHT_DECIMALS = 6
LOG_DECIMALS = 6
COSINE_DECIMALS = 9
PROBABILITY_DECIMALS = 12

SECONDS_PER_DAY = 86_400


def compute_idf(doc_freq: Column, n_docs: Column | int) -> Column:
    """Compute unsmoothed IDF, ``ln(n_docs / doc_freq)``, which is zero for a term in every document."""
    return F.log(n_docs / doc_freq)


def rounded_sort_key(score: Column, decimals: int) -> Column:
    """Return a sort key that compares scores to ``decimals`` places, so summation order cannot break ties."""
    return F.rint(score * 10.0**decimals)


def array_argmax(scores: Column, decimals: int | None = None) -> Column:
    """Return the zero-based index of the maximum element, or the lowest such index on ties."""
    if decimals is not None:
        scores = F.transform(scores, lambda score: rounded_sort_key(score, decimals))
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def vector_sum(vector: Column, length: int, weight: Column | float = 1.0) -> Column:
    """Sum ``weight * vector`` element-wise, using plain sums to allow partial aggregation before a shuffle."""
    return F.array(*[F.sum(vector[index] * weight) for index in range(length)])


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Sum an array's elements as the SQL type ``data_type``."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def euclidean_norm(values: Column) -> Column:
    """Compute the L2 norm of an array."""
    return F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
