"""Global, gapless row numbers in a key order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned on the order keys (Spark samples the
keys, so a file holding a third of all lines is still cut into many ranges),
sorted inside each partition, and tagged with their position in the partition.
A table with one row per partition (its size is bounded by the partition count,
not by the data) gives each partition's starting offset; it is broadcast and
added to the positions.

The tagged rows are materialised (checkpointed to the shared checkpoint folder)
before they are counted and numbered: the counts and the numbering must see the
same range bounds, and Spark may draw a different key sample each time a range
exchange is planned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanlake.session import materialize, shuffle_partitions

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str = "id",
    num_partitions: int | None = None,
    dedupe: bool = False,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``id_col``: the 1-based rank of each row in ``order_by`` order.

    The keys in ``order_by`` must be unique; ties would make ranks depend on
    arrival order.  With ``dedupe`` rows repeating a key are first reduced to
    one (use it only when such rows are copies).  That happens before the
    range exchange, as an aggregation with a map-side partial step, so even a
    key copied into a third of all rows leaves each task as a single row and
    cannot pile up in one range partition.  ``prepare`` may add
    columns (it must keep every row, in place) before the rows are
    materialised, so costly derived fields are computed once.  Ranks do not
    depend on how ``df`` is partitioned.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    keys = [F.col(c) for c in order_by]
    if dedupe:
        df = df.dropDuplicates(list(order_by))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_row_tag", F.monotonically_increasing_id())
    if prepare is not None:
        tagged = prepare(tagged)
    tagged = materialize(tagged)
    tagged = tagged.withColumn("_part", F.shiftright("_row_tag", _POSITION_BITS)).withColumn(
        "_pos", F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a window over it stays small however large the data is.
    offsets = per_part.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")
    )
    return numbered.drop("_row_tag", "_part", "_pos", "_offset")
