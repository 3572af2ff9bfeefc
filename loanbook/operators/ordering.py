"""Positions within groups that stay parallel when one group holds a large share of the rows.

A `row_number()` window sends every row of a group to one task, which then sorts it alone. Here
each group is cut into slices that follow the requested order: the start day, then blocks of
`block` consecutive ids. Rows are ranked inside their slice, slice sizes are counted with a
partial aggregation, and running sums of the sizes give each slice its offset: the rows of the
group's earlier days, plus those of the same day's earlier id blocks. Position = offset + rank
inside the slice.

Every slice is a function of the row's own values, so a recomputed task (after a lost executor)
assigns the same slices, and both uses of the ranked rows agree without materialising them. A
slice holds at most `block` distinct ids; the day-level offset window sees one small row per day
of a group, the block-level one a row per id block of one group's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Start days sort before this value; a missing day takes it and so sorts last.
_MISSING_DAY = 2**31 - 1
BLOCK = 4096


def position_by_day_and_id(df: DataFrame, keys: list[str], day: str, ident: str, name: str = "position",
                           block: int = BLOCK) -> DataFrame:
    """Adds `name`: 1-based position within `keys`, ordered by `day` (missing last), then `ident`.

    Rows equal in keys, day and id (copies) take consecutive positions, as a window would give.
    """
    day_no = F.coalesce(F.unix_date(F.col(day)), F.lit(_MISSING_DAY))
    sliced = df.withColumn("_day_no", day_no).withColumn(
        "_block", F.floor(F.col(ident) / F.lit(block)).cast(T.LongType())
    )
    day_key = [*keys, "_day_no"]
    slice_key = [*day_key, "_block"]
    ranked = sliced.withColumn("_in_slice", F.row_number().over(Window.partitionBy(*slice_key).orderBy(ident)))
    sizes = sliced.groupBy(*slice_key).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.unboundedPreceding, -1
    # Offsets in two levels, so no window sees more than the days of one group (bounded by the
    # calendar) or the id blocks of one group's day.
    day_sizes = sizes.groupBy(*day_key).agg(F.sum("_size").alias("_day_size"))
    day_offsets = day_sizes.select(
        *day_key,
        F.coalesce(F.sum("_day_size").over(Window.partitionBy(*keys).orderBy("_day_no").rowsBetween(*before)),
                   F.lit(0)).alias("_day_offset"),
    )
    block_offsets = sizes.select(
        *slice_key,
        F.coalesce(F.sum("_size").over(Window.partitionBy(*day_key).orderBy("_block").rowsBetween(*before)),
                   F.lit(0)).alias("_block_offset"),
    )
    offsets = block_offsets.join(day_offsets, day_key, "inner")
    return ranked.join(offsets, slice_key, "inner").select(
        *df.columns,
        (F.col("_day_offset") + F.col("_block_offset") + F.col("_in_slice")).cast(T.IntegerType()).alias(name),
    )
