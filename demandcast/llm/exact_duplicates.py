"""Groups of equal texts by distributed radix partitioning, most significant bytes first.

Documents are split by their first bytes, and every group by the bytes that follow, until a
group is a single document or all of its texts have ended. Texts that end in one group are
equal byte by byte, so no digest decides. The digits grow eightfold from step to step: most
documents are alone after the first, and a text of a megabyte needs six. Only documents that
still share all their bytes with another go on. Groups are counted with partial sums and named
by their least row, so a text that a third of all documents hold is never gathered in a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_table, saved
from demandcast.session import scratch_dir

#: Bytes of the successive digits of a text; together they exceed the 2 GB that a value can hold.
DIGITS = [*(64 * 8 ** k for k in range(9)), 1 << 30]


def _digits(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Each text cut into digits: row (its number), doc_id, text_sha256, level and digit.

    The last digit of a text is shorter than its level's width, and may be empty. Written as
    a table by level, so that row numbers stay the same and each level is read on its own.
    """
    spark, data = docs.sparkSession, F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    starts = [sum(widths[:k]) for k in range(len(widths))]
    cut = F.array(*(F.when(F.octet_length("data") >= start, F.substring("data", start + 1, width))
                    for start, width in zip(starts, widths)))
    path = scratch_dir(spark, "digits")
    (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", data.alias("data"))
     .withColumn("text_sha256", F.sha2("data", 256))
     .select("row", "doc_id", "text_sha256", F.posexplode(cut).alias("level", "digit"))
     .where("digit is not null")
     .select("row", "digit", "level", *(F.when(F.col("level") == 0, F.col(c)).alias(c) for c in ("doc_id", "text_sha256")))
     .write.partitionBy("level").option("compression", "zstd").parquet(path))
    schema = docs.select("doc_id").schema.add("row", "long").add("digit", "binary").add("text_sha256", "string")
    return spark.read.schema(schema.add("level", "integer")).parquet(path)


def equal_texts(docs: DataFrame, widths: list[int] | None = None) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with the group of texts equal to its own.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size, kept and text_sha256
    (a checksum for the reader; groups don't rest on it). One row of each group is kept: the one
    with the largest doc_id, any of them if that row is repeated. A null text counts as empty,
    and a null doc_id as the smallest. An empty table gives an empty result; other columns
    are not read. ``widths`` are the bytes that each step splits by; their sum must exceed the
    longest text.
    """
    widths = widths or DIGITS
    digits = _digits(docs, widths)
    level = lambda k: digits.where(F.col("level") == k)
    live = level(0).select("row", "doc_id", F.lit(0).cast("long").alias("group_"), "digit")
    ended = []
    for k, width in enumerate(widths):
        # Written first, so that Spark can split the rows of a large group among tasks when they look up theirs.
        groups = saved(live.groupBy("group_", "digit").agg(
            F.min("row").alias("label"), F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"),
            F.max_by("row", "doc_id").alias("keep_row")).where("group_size > 1"), "groups")
        shared = saved(live.join(groups, ["group_", "digit"]).select(
            "row", "doc_id", "label", "group_size", "keep_id", F.coalesce("keep_row", "label").alias("keep_row"),
            (F.octet_length("digit") < width).alias("ended")), "shared")
        ended.append(shared.where("ended").select("row", "group_size", "keep_id", "keep_row"))
        going = shared.where("not ended")
        if not going.take(1):
            break
        # Both sides are sorted whatever their size, so what a run needs grows evenly with the corpus.
        live = saved(going.select("row", "doc_id", F.col("label").alias("group_")).join(
            level(k + 1).select("row", "digit").hint("merge"), "row"), "live")
    else:
        raise ValueError(f"a text is longer than the {sum(widths) - 1} bytes that the digits cover")
    return (level(0).select("row", "doc_id", "text_sha256").join(reduce(DataFrame.union, ended), "row", "left").select(
        "doc_id", F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"), "text_sha256"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the group of equal texts they belong to and which one of it stays."""
    return equal_texts(read_table(spark, data_dir, "documents"))
