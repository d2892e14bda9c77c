"""Mix corpus sources to target weights by entropy balancing.

Every source has a target number of words. Of all document rates that meet it,
entropy balancing takes those closest to one copy each: exp(multiplier * size),
up to a cap. The multipliers solve the convex dual by Newton steps; each step is
one distributed sum over documents, first gathered by equal size. The rates are
then rounded to whole copies so that rounding errors cancel within a source.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.common import read_table, row_key, saved

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source and no document is taken more often than this.
CAP = 3
#: Newton steps at most, and the relative error that ends them.
STEPS, TOLERANCE = 40, 1e-4
#: Documents whose copies are rounded together.
BLOCK_DOCUMENTS = 5_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = CAP) -> DataFrame:
    """Share the words of all ``sizes`` (source, size) among the sources by weight.

    A target stops at ``cap`` times the source's size; the excess is shared again
    until none is above. Returns source, documents, source_size and target.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = saved(sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
                    .withColumn("weight", weight.cast("double")), "sources")
    total, level = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:
        full = F.col("weight") * level >= cap * F.col("source_size")
        rest = sources.agg(F.sum(F.when(full, cap * F.col("source_size"))).alias("held"),
                           F.sum(F.when(~full, F.col("weight"))).alias("free")).first()
        share = (total - (rest.held or 0)) / rest.free if rest.free else level
        if share <= level * (1 + 1e-12):
            break
        level = share
    return sources.select("source", "documents", "source_size", F.least(
        F.col("weight") * level, F.lit(cap) * F.col("source_size")).cast("double").alias("target"))


def balance(sizes: DataFrame, targets: DataFrame, cap: int = CAP) -> DataFrame:
    """The multiplier of each source at which its capped, tilted rates meet its target: source, unit, tilt."""
    cells = saved(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    # Sizes are measured in the source's mean, so multipliers of all sources are alike.
    state = saved(targets.select("source", "target", (F.col("source_size") / F.col("documents")).alias("unit"),
                                 F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high")),
                  "multipliers")
    for _ in range(STEPS):
        joined = cells.join(state.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        power = F.col("tilt") * F.col("size") / F.col("unit")
        rate = F.when(power >= F.log(F.lit(float(cap))), float(cap)).otherwise(F.exp(power))
        words = F.col("n") * F.col("size")
        slope = F.when(rate < cap, words * rate * F.col("size") / F.col("unit")).otherwise(0.0)
        sums = joined.groupBy("source", "target", "unit", "tilt", "low", "high").agg(
            F.sum(words * rate).alias("taken"), F.sum(slope).alias("slope"))
        over = F.col("taken") > F.col("target")
        moved = sums.withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high"))).withColumn(
            "low", F.when(over, F.col("low")).otherwise(F.col("tilt")))
        newton = F.col("tilt") + (F.col("target") - F.col("taken")) / F.nullif("slope", F.lit(0.0))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        near = F.abs(F.col("taken") - F.col("target")) <= TOLERANCE * F.col("target")
        step = F.when(near, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = saved(moved.select("source", "target", "unit", step.alias("tilt"), "low", "high",
                                   near.alias("near")), "multipliers")
        if not state.where("not near").take(1):
            break
        state = state.drop("near")
    return state.select("source", "unit", "tilt")


def round_copies(rated: DataFrame) -> DataFrame:
    """Add copies to ``rated`` (source, block, size, rate, order_ and more): the rate rounded up or down.

    Within a block, large documents come first and each passes its rounding error on.
    What is left in the end is about half the smallest document.
    """
    columns = rated.columns

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, error = None, 0.0
        for batch in batches:
            copies = []
            for source, block, size, rate in zip(*(batch.column(c).to_pylist()
                                                   for c in ("source", "block", "size", "rate"))):
                if (source, block) != now:
                    now, error = (source, block), 0.0
                whole = int(rate)
                error += (rate - whole) * size
                if rate > whole and 2 * error >= size:
                    whole, error = whole + 1, error - size
                copies.append(whole)
            yield pa.record_batch([*batch.columns, pa.array(copies, pa.int64())], [*columns, "copies"])

    return (rated.repartition("source", "block")
            .sortWithinPartitions("source", "block", F.desc("size"), "order_")
            .mapInArrow(carry, rated.schema.add("copies", "long")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = CAP) -> DataFrame:
    """Choose how many copies of each of ``docs`` (doc_id, source, text) a mix takes.

    Returns doc_id, size (words), source_size, target, taken (copies * size), source,
    copies and key_ (of the row). A null source is a source of its own and comes last.
    A null or empty text has size 0 and counts as taken once. Equal rows are rounded
    one by one. The same table always gives the same mix.
    """
    sizes = saved(docs.select(row_key("doc_id", "source", "text").alias("key_"), "doc_id", "source",
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                  "sizes")
    targets = saved(source_targets(sizes, weights, cap), "targets")
    tilts = balance(sizes, targets, cap)
    named = targets.join(tilts.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")),
                         "left").drop("name").withColumnRenamed("source", "name")
    rate = F.least(F.lit(float(cap)), F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("size") / F.col("unit"))))
    rated = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
        "key_", "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, rate).otherwise(1.0).alias("rate"),
        F.pmod(F.xxhash64("key_"), F.ceil(F.col("documents") / BLOCK_DOCUMENTS)).alias("block"),
        F.xxhash64("key_", F.lit(1)).alias("order_"))
    return round_copies(rated).select("doc_id", "size", "source_size", "target",
                                      (F.col("copies") * F.col("size")).alias("taken"), "source", "copies", "key_")


def mixed_rows(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = CAP) -> DataFrame:
    """``docs`` (doc_id, source, text and any other columns) with each row as often as the mix takes it."""
    # Equal rows share a key: together they are taken as often as their copies say.
    copies = mix_sources(docs, weights, cap).groupBy(F.col("key_").alias("k_")).agg(F.sum("copies").alias("copies_"))
    rows = (docs.select(F.struct("*").alias("row_"), row_key("doc_id", "source", "text").alias("k_"))
            .dropDuplicates(["k_"]).join(copies.where("copies_ > 0"), "k_"))
    return rows.select("row_", F.explode(F.sequence(F.lit(1).cast("long"), "copies_"))).select("row_.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix that weighs the sources 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("key_")
