"""Keys: dense consecutive ids in a total order, and the next free key of a table.

``assign_dense_ids`` never moves a whole table into one task. It range-partitions the
rows on the order key (one shuffle), numbers rows inside each sorted partition, counts
rows per partition, and adds each partition's offset. The offset table has one row per
partition, so its size is bounded by the partition count and it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def next_key(df: DataFrame, col: str) -> DataFrame:
    """One row: the largest value of ``col`` plus one, or 0 when the table is empty."""
    return df.agg(F.coalesce(F.max(col) + 1, F.lit(0)).cast("bigint").alias("next_id"))


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    start: int | Column = 0,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Give every row an id ``start, start + 1, ...`` following ``order_by``, with no gaps.

    ``order_by`` should be a total order; rows that tie get consecutive ids in an
    unspecified order. ``partitions`` fixes the number of ranges; by default Spark
    chooses it. The numbered rows are checkpointed once so that partition
    positions stay fixed between counting and numbering, which also survives the loss
    of an executor.
    """
    checkpoint_dir(df.sparkSession)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # Without an explicit count, adaptive execution may merge adjacent range partitions,
    # which keeps them in order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    positioned = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_qpos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_qpos"), 33)
    sizes = positioned.groupBy(part.alias("_qpart")).agg(F.count(F.lit(1)).alias("_qrows"))
    offsets = sizes.withColumn(
        "_qoffset",
        F.coalesce(
            F.sum("_qrows").over(
                Window.orderBy("_qpart").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_qpart", "_qoffset")
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = positioned.join(F.broadcast(offsets), part == F.col("_qpart"), "inner")
    return numbered.withColumn(
        id_col,
        (base + F.col("_qoffset") + F.col("_qpos").bitwiseAND(F.lit(_LOW_BITS))).cast("bigint"),
    ).drop("_qpos", "_qpart", "_qoffset")
