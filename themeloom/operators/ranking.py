"""Per-group and global row ranking that avoids shuffling an entire group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themeloom.sources.scratch import materialize

# monotonically_increasing_id() stores the row position in this many low bits and the partition id in the high bits.
_POSITION_BITS = 33


def top_k(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit to each input partition before the shuffle, so a group of any size contributes
    at most ``k`` rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def number_rows(
    rows: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers in ``order_by`` order and return the numbered rows and their count.

    The rows are range-partitioned, sorted and materialized with their position in the partition, which keeps
    the numbers stable across task retries. Only one count per partition is collected to compute the offsets.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_rows.withColumn(output_col, F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    position = F.col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)

    row_counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )
    return numbered.withColumn(output_col, offset_array[partition_id] + position), sum(
        row_counts.values()
    )
