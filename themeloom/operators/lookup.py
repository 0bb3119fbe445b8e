"""Skew-aware joins between a large DataFrame and a lookup table of unknown size.

Word frequencies follow Zipf's law: a vocabulary can grow too large to broadcast, and a plain shuffle join sends
every occurrence of the most frequent word to one task. `lookup_join` avoids both problems.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from themeloom.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.themeloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20

_ROW_OVERHEAD_BYTES = 24
_SLOT_BYTES = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hits: str | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df``, keeping broadcasts bounded and hot keys out of the shuffle.

    The lookup table's size is estimated first, so it should be cheap to scan. It is broadcast if it fits the byte
    budget in ``spark.themeloom.broadcastBytes``, either in full or after filtering to the keys in ``df``.
    Otherwise only the entries for hot keys are broadcast, and only the rows with cold keys are shuffled.

    :param how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    :param hits: a lookup table column with the row count for each key, such as document frequency. It avoids a
        counting pass, and requires one lookup row for each key in ``df``.
    :param key_source: a DataFrame with the same keys as ``df`` that is cheaper to scan, used to count the keys.
    """
    keys = list(keys)
    if any(dict(df.dtypes)[name] != dict(lookup_df.dtypes)[name] for name in keys):
        raise TypeError(
            f"the keys {keys} must have the same types on both sides, because they are hashed"
        )
    budget = get_broadcast_budget(df.sparkSession)
    if _fits_budget(lookup_df, budget):
        return df.join(F.broadcast(lookup_df), keys, how)

    key_hash = F.xxhash64(*keys).alias("key_hash")
    if hits:
        key_stats = lookup_df.select(
            key_hash,
            F.col(hits).alias("hits"),
            _estimate_row_bytes(lookup_df).alias("size"),
        )
    else:
        keys_df = df if key_source is None else key_source
        key_counts = materialize(
            keys_df.groupBy(key_hash).agg(F.count("*").alias("hits")), "wanted-keys"
        )
        if _fits_budget(key_counts, budget):
            lookup_df = materialize(
                _filter_by_key_hash(lookup_df, keys, key_counts, "left_semi"),
                "wanted-entries",
            )
            if _fits_budget(lookup_df, budget):
                return df.join(F.broadcast(lookup_df), keys, how)
        key_sizes = lookup_df.groupBy(key_hash).agg(
            F.sum(_estimate_row_bytes(lookup_df)).alias("size")
        )
        key_stats = materialize(
            key_counts.join(key_sizes, "key_hash", "left"), "key-demand"
        )

    hot_keys = select_hot_keys(key_stats, budget)
    hot_entries = F.broadcast(
        _filter_by_key_hash(lookup_df, keys, hot_keys, "left_semi")
    )
    hot_joined = _filter_by_key_hash(df, keys, hot_keys, "left_semi").join(
        hot_entries, keys, how
    )
    cold_joined = _filter_by_key_hash(df, keys, hot_keys, "left_anti").join(
        lookup_df.hint("merge"), keys, how
    )
    return hot_joined.unionByName(cold_joined)


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the per-join broadcast limit in bytes. Building a broadcast uses several times its size in heap memory."""
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return int(
        spark.conf.get(
            BROADCAST_BYTES_SETTING,
            str(min(DEFAULT_BROADCAST_BYTES, max_heap_bytes // 24)),
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the limit from `get_broadcast_budget`."""
    return _fits_budget(df, get_broadcast_budget(df.sparkSession))


def select_hot_keys(key_stats: DataFrame, budget: int) -> DataFrame:
    """From ``key_hash, hits, size`` rows, select keys whose share of all hits is at least their share of the budget.

    Hit shares sum to one, so the selected entries total at most ``budget`` bytes. Every other key accounts for
    less than ``size / budget`` of the rows: under a millionth for a word at the default budget.
    """
    total_hits = key_stats.agg(F.sum("hits")).first()[0] or 1
    size = F.coalesce("size", F.lit(_ROW_OVERHEAD_BYTES))
    return key_stats.filter(F.col("hits") / total_hits * budget >= size).select(
        "key_hash"
    )


def _filter_by_key_hash(
    df: DataFrame, keys: list[str], key_hashes: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join ``df`` on its key hash. Null keys are hashed too, and collisions only add a little work."""
    return df.join(F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("key_hash"), how)


def _fits_budget(df: DataFrame, budget: int) -> bool:
    return (df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0) <= budget


def _estimate_row_bytes(df: DataFrame) -> Column:
    sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return sum(sizes, F.lit(_ROW_OVERHEAD_BYTES).cast("bigint"))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(0),
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(value) * _SLOT_BYTES
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("bigint")
        payload_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        payload_bytes = _estimate_value_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        payload_bytes += _estimate_value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    else:
        return _SLOT_BYTES
    return F.coalesce(payload_bytes, F.lit(0)) + _SLOT_BYTES
