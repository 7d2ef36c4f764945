"""Which records of a topic were read already, kept as ranges of offsets.

A topic partition is read in offset order, so all its records ever seen are a
few unbroken ranges: their number grows with the gaps between records, not
with the records. Ranges are rows (topic, partition, first, last), both ends
included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import COORDINATES
from . import ingest

RANGES_SCHEMA = "topic string, partition int, first bigint, last bigint"
FEW_RANGES = 200_000
_SPAN_BITS = 14


def _span(offset: Column) -> Column:
    return F.shiftright(offset, _SPAN_BITS)


def _runs(records: DataFrame) -> DataFrame:
    """The unbroken runs of offsets as the records lie, cut into short spans. Offsets that repeat in a batch form runs of their own."""

    def runs(names: pa.Array, topic: np.ndarray, partition: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
        span = offset >> _SPAN_BITS
        ends = (topic[1:] != topic[:-1]) | (partition[1:] != partition[:-1]) | (offset[1:] != offset[:-1] + 1) | (span[1:] != span[:-1])
        first, last = np.flatnonzero(np.append(True, ends)), np.flatnonzero(np.append(ends, True))
        columns = [names.take(pa.array(topic[first])), pa.array(partition[first]), pa.array(offset[first]), pa.array(offset[last])]
        return pa.RecordBatch.from_arrays(columns, ["topic", "partition", "first", "last"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                names = batch.column("topic").dictionary_encode()
                rows = np.stack([names.indices.to_numpy().astype(np.int64), batch.column("partition").to_numpy(), batch.column("offset").to_numpy()])
                rows = rows[:, np.lexsort(rows[::-1])]
                again = np.append(False, (rows[:, 1:] == rows[:, :-1]).all(axis=0))
                for part in (rows[:, ~again], np.unique(rows[:, again], axis=1)):
                    if part.size:
                        yield runs(names.dictionary, part[0], part[1].astype(np.int32), part[2])

    return records.select(*COORDINATES).mapInArrow(find, RANGES_SCHEMA).withColumn("_span", _span(F.col("first")))


def ranges_of(records: DataFrame) -> DataFrame:
    """The ranges that the records' offsets form. They are first joined up where they lie and in short spans, so no task orders a whole partition."""
    return joined_up(joined_up(_runs(records), "_span"))


def repeated(records: DataFrame) -> DataFrame:
    """The ranges of offsets that more than one record has."""
    earlier = Window.partitionBy("topic", "partition", "_span").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    runs = _runs(records).withColumn("_reached", F.max("last").over(earlier)).filter(F.col("first") <= F.col("_reached"))
    return runs.select("topic", "partition", "first", F.least("last", "_reached").alias("last"))


def once(records: DataFrame) -> DataFrame:
    """Each record once. Only those whose offset repeats are shuffled, unless the records lie in too few partitions anyway."""
    wide = ingest.spread(records)
    if wide is not records:
        return wide.dropDuplicates(COORDINATES)
    ranges = _at_hand(repeated(records))
    if ranges is None:
        return records
    return _join(records, ranges, "left_anti").unionByName(_join(records, ranges, "left_semi").dropDuplicates(COORDINATES))


def joined_up(ranges: DataFrame, *within: str) -> DataFrame:
    """Overlapping and adjacent ranges made one, only those alike in the columns ``within`` if given."""
    place = ["topic", "partition", *within]
    earlier = Window.partitionBy(*place).orderBy("first", "last")
    reached = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    numbered = ranges.select(*place, "first", "last", begins.alias("_begins")).withColumn("_run", F.sum("_begins").over(earlier))
    joined = numbered.groupBy(*place, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return joined.select("topic", "partition", "first", "last")


def extent(records: DataFrame) -> DataFrame:
    """One range per topic partition, from the records' first offset to their last."""
    return records.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))


def outside(records: DataFrame, ranges: DataFrame, own: DataFrame) -> DataFrame:
    """The records in none of the ``ranges``; ``own`` are ranges that cover the records.

    Only ranges that reach into the offsets at hand are looked at, cut into the
    same short spans, so a record meets the few ranges of its span. Usually
    there are none or few, and the records stay where they are.
    """
    bounds = own.groupBy(F.col("topic").alias("_t"), F.col("partition").alias("_p")).agg(F.min("first").alias("_low"), F.max("last").alias("_high"))
    same = (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p"))
    near = ranges.join(F.broadcast(bounds), same & (F.col("last") >= F.col("_low")) & (F.col("first") <= F.col("_high")))
    near = near.select("topic", "partition", F.greatest("first", "_low").alias("first"), F.least("last", "_high").alias("last"))
    ranges = _at_hand(near)
    return records if ranges is None else _join(records, ranges, "left_anti")


def _at_hand(ranges: DataFrame) -> DataFrame | None:
    """The ranges by short span, sent to every task if they are few; None if there are none."""
    cut = ranges.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), F.col("first").alias("_first"), F.col("last").alias("_last"))
    cut = cut.select("*", F.explode(F.sequence(_span(F.col("_first")), _span(F.col("_last")))).alias("_s"))
    found = cut.limit(FEW_RANGES + 1).toArrow()
    if not len(found):
        return None
    return F.broadcast(ranges.sparkSession.createDataFrame(found)) if len(found) <= FEW_RANGES else cut


def _join(records: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    same = (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")) & (_span(F.col("offset")) == F.col("_s"))
    return records.join(ranges, same & F.col("offset").between(F.col("_first"), F.col("_last")), how)
