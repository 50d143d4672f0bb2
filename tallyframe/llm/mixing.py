"""Mix document sources to target weights along a curriculum.

Every source has a weight that changes during training. The integral of its schedule fixes
how many words the source contributes; the running integral says how many it has contributed
at any time. Reading a document's place in its source's running word count backwards through
that curve gives the time at which training needs it, and sorting by time gives the order.

Sizes are words: runs of characters other than space and the controls 9 to 13.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.session import materialize, read_table

_SEED = 20


@dataclass(frozen=True)
class Schedule:
    """A weight over training time 0..1, linear between ``start`` and ``end``."""

    start: float
    end: float

    @property
    def weight(self) -> float:
        """The integral over the whole training."""
        return (self.start + self.end) / 2

    def time_of(self, share: Column) -> Column:
        """When the running integral reaches ``share`` (0..1) of the whole."""
        if self.start == self.end:
            return share.cast("double")
        slope = self.end - self.start
        under_root = F.lit(self.start**2) + share * (2 * slope * self.weight)
        return (F.sqrt(F.greatest(under_root, F.lit(0.0))) - self.start) / slope


#: Dealt out to the sources in name order: steady, growing and fading ones, weights 3, 1 and 2.
CURRICULUM = (Schedule(3.0, 3.0), Schedule(0.5, 1.5), Schedule(3.0, 1.0))


def _word_count(text: str) -> Column:
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.split()) if t else 0 for t in texts.to_pylist()], pa.int64())

    return count(F.col(text).cast("binary"))


def source_targets(sizes: DataFrame, schedules: tuple[Schedule, ...], share: float, max_passes: float) -> DataFrame:
    """(source, source_size, plan, target): words to take from each source.

    The sources share ``share`` times all words by weight; a source stops at ``max_passes``
    times its size and the others share what it leaves. Sources fill up in order of size per
    weight, so one sorted pass finds the common level. One row per source is sorted here,
    not one per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(s.weight) for s in schedules]), F.col("plan") + 1)
    plans = sizes.withColumn("plan", ((F.row_number().over(by_name) - 1) % len(schedules)).cast("int"))
    plans = plans.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_passes))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    levels = plans.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level))
    common = F.first("level", ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, 0))
    target = F.coalesce(F.least(F.col("most"), common * F.col("weight")), F.col("most"))
    return levels.select("source", "source_size", "plan", target.alias("target"))


def _with_word_offset(keyed: DataFrame) -> DataFrame:
    """Adds ``offset``: words of the same source before each row in (order, row_key) order.

    Rows are cut into ranges; totals of the ranges give each range its start, so a source
    that holds most rows is summed by many tasks.
    """
    spark = keyed.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["order", "row_key", "size"]
    cut = materialize(
        keyed.repartitionByRange(parts, "source", *order).withColumn("part", F.spark_partition_id()), spark, "mix_ranges"
    )
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy("source", "part")
        .agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("_s"), F.col("part").alias("_p"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("part", "source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, (F.col("part") == F.col("_p")) & F.col("source").eqNullSafe(F.col("_s")))
        .select(*keyed.columns, (F.col("start") + F.col("inside")).alias("offset"))
    )


def plan_mix(
    docs: DataFrame, schedules: tuple[Schedule, ...] = CURRICULUM, share: float = 1.5, max_passes: int = 2
) -> DataFrame:
    """(doc_id, row_key, size, source_size, target, positions) for every row of ``docs``.

    ``positions`` has one training time in 0..1 for each time the document is used; it is
    empty for documents that the mix leaves out. Within a source, documents come in seeded
    random order, pass after pass, and one is used while its middle word lies below the
    target, so the words taken miss the target by half a document at most. A NULL source is
    a source; a NULL text has size 0.
    """
    sized = docs.select(
        "doc_id",
        "source",
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.xxhash64(F.lit(_SEED), "doc_id").alias("order"),
        _word_count("text").alias("size"),
    )
    placed = _with_word_offset(materialize(sized, docs.sparkSession, "mix_sizes"))
    totals = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, schedules, share, max_passes).withColumnRenamed("source", "_s")
    rows = placed.join(targets, F.col("source").eqNullSafe(F.col("_s")))

    def position(turn: int) -> Column:
        middle = F.col("source_size") * turn + F.col("offset") + F.col("size") / 2
        at = F.coalesce(F.try_divide(middle, F.col("target")), F.lit(0.0))
        time = F.coalesce(*[F.when(F.col("plan") == i, s.time_of(at)) for i, s in enumerate(schedules)])
        return F.when(middle <= F.col("target"), time)

    positions = F.array_compact(F.array(*[position(turn) for turn in range(max_passes)]))
    return rows.select("doc_id", "row_key", "size", "source_size", "target", positions.alias("positions"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` in training order, each as often as the mix uses
    it, with all their columns and ``position`` (which replaces a column of that name). Texts are
    joined to the plan once."""
    turns = (
        plan_mix(docs, **settings)
        .where(F.size("positions") > 0)
        .groupBy("row_key")
        .agg(F.array_sort(F.collect_list("positions")).alias("_turns"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")))
    used = rows.join(turns, "row_key").where(F.size("_turns") >= F.col("copy"))
    position = F.explode(F.element_at("_turns", F.col("copy"))).alias("position")
    return used.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "position"], position).orderBy("position")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes and when, in training order."""
    plan = plan_mix(read_table(spark, tables_dir, "documents"))
    taken = F.col("size") * F.size("positions")
    first = F.get("positions", F.lit(0))
    return plan.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), first.alias("position")
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")
