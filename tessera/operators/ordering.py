"""Work that follows a total order, for groups of any size.

Rows are sorted as ranges that separate tasks hold; what crosses from one
range to the next is passed on through a table with one row per range and
group. So a group that holds a large share of all rows is shared out as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from tessera.session import cut_lineage


def sorted_ranges(df: DataFrame, order: list[str | Column]) -> DataFrame:
    """``df`` stored in sorted ranges: ``place_range`` numbers them, ``place`` ascends in ``order`` over all rows.

    Rows that are equal in all of ``order`` lie in one range: end the order
    with a column that tells many equal rows apart. Spark samples the input to
    find the ranges, so an input that is costly to compute is better stored first.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ranged.select("*", F.spark_partition_id().alias("place_range"), F.monotonically_increasing_id().alias("place"))
    return cut_lineage(numbered, "sorted-ranges")


def numbered_in_group(df: DataFrame, group: str, order: list[str | Column], position: str = "position",
                      size: str = "group_size") -> DataFrame:
    """Add each row's ``position`` in its group, from 0 in the given order, and the group's ``size``.

    Null is a group of its own.
    """
    placed = sorted_ranges(df, [group, *order])
    parts = placed.groupBy(F.col(group).alias("_group"), F.col("place_range").alias("_range")).agg(
        F.min("place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_group", "_range", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                         F.sum("_rows").over(whole).alias(size))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("place_range") == F.col("_range"))
    return (placed.join(parts, same)
            .withColumn(position, F.col("place") - F.col("_first") + F.col("_before"))
            .drop("place", "place_range", "_group", "_range", "_first", "_before"))


def with_running(placed: DataFrame, group: str, value: Column, total: Callable[[Column], Column], into: str,
                 with_own: bool = True) -> DataFrame:
    """Add the sum or maximum of ``value`` over the group's rows up to each row, itself included or not.

    ``placed`` comes from ``sorted_ranges``, ordered by ``group`` first;
    ``total`` is ``F.sum`` or ``F.max``. Only the first group of a range can
    have begun in an earlier one, so what ranges pass on has at most one row
    each. Null where there is no row before.
    """
    valued = placed.withColumn("_value", value)
    rows = Window.partitionBy(group, "place_range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    brought = (valued.groupBy(F.col(group).alias("_group"), F.col("place_range").alias("_part")).agg(total(F.col("_value")).alias("_part_total"))
               .select("_group", "_part", total(F.col("_part_total")).over(earlier).alias("_brought"))
               .where(F.col("_brought").isNotNull()))
    own, before = total(F.col("_value")).over(rows), F.col("_brought")
    both = F.greatest("_own", before) if total is F.max else F.coalesce(F.col("_own") + before, F.col("_own"), before)
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("place_range") == F.col("_part"))
    return (valued.withColumn("_own", own).join(F.broadcast(brought), same, "left").withColumn(into, both)
            .drop("_value", "_own", "_group", "_part", "_brought"))


def with_next(df: DataFrame, order: list[str | Column], columns: list[str], into: str = "next") -> DataFrame:
    """Add the struct ``into`` with ``columns`` of the row that follows in ``order``; null for the very last row.

    One shuffle puts the rows into sorted ranges. Tasks pair neighbours as the
    rows stream by, and the last row of a range is paired with the first of
    the next one.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).select(*df.columns, F.spark_partition_id().alias("_range"))
    following = StructType([df.schema[c] for c in columns])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, True

        def paired(rows: pa.Table, after: pa.Table) -> Iterator[pa.RecordBatch]:
            """``rows`` with the struct of the rows after them, of which the last may be missing."""
            nonlocal first
            rows, after = rows.combine_chunks(), after.combine_chunks()
            values = [pa.concat_arrays([*after.column(c).chunks, pa.nulls(len(rows) - len(after), after.schema.field(c).type)])
                      for c in columns]
            missing = pa.array([False] * len(after) + [True] * (len(rows) - len(after)))
            rows = rows.append_column(into, pa.StructArray.from_arrays(values, columns, mask=missing))
            rows = rows.append_column("_first", pa.array([first] + [False] * (len(rows) - 1)))
            first = False
            yield from rows.to_batches()

        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if len(rows) > 1:
                yield from paired(rows.slice(0, len(rows) - 1), rows.slice(1))
            held = rows.slice(len(rows) - 1) if len(rows) else None
        if held is not None:
            yield from paired(held, held.slice(1))

    schema = StructType([*df.schema, StructField("_range", IntegerType()), StructField(into, following), StructField("_first", BooleanType())])
    stored = cut_lineage(ranged.mapInArrow(pair, schema), "neighbours")
    firsts = stored.where("_first").select("_range", F.struct(*columns).alias("_start"))  # one row a range
    starts = firsts.select(F.col("_range").alias("_before"), F.lead("_start").over(Window.orderBy("_range")).alias("_start"))
    joined = stored.join(F.broadcast(starts), F.col(into).isNull() & (F.col("_range") == F.col("_before")), "left")
    return joined.withColumn(into, F.coalesce(F.col(into), F.col("_start"))).select(*df.columns, into)
