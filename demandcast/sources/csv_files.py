"""CSV folders: headed tables bound by name and headerless stream part files.

A headed CSV file is read with every column as text and then selected and cast
by header name, so a file whose columns come in another order reads the same.
Stream sinks write headerless part files whose columns follow the writer's
schema; they are read back by position with exactly that schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_mode(overwrite: bool) -> str:
    """Save mode for an output path: replace it only when asked, else refuse to touch it."""
    return "overwrite" if overwrite else "errorifexists"


def write_headed_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a headed CSV folder; times as yyyy-MM-dd HH:mm:ss.  With ``overwrite``
    what is at ``path`` is replaced, otherwise an existing path is an error."""
    (df.write.mode(write_mode(overwrite)).option("header", True)
     .option("timestampNTZFormat", TIME_FORMAT).option("timestampFormat", TIME_FORMAT)
     .csv(path))


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder, binding columns by header name and casting to ``schema``.

    Every column is read as text first; a value that does not cast is null.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("enforceSchema", False).csv(path))
    cols = []
    for f in schema.fields:
        if f.name in raw.columns:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_numbered_lines(spark: SparkSession, source: str | list[str], staged: str, overwrite: bool = False) -> DataFrame:
    """(file_name, line_number, line) of the text files in a folder or list of paths, by way of a copy at ``staged``.

    ``file_name`` is the whole path, since files in different sub-folders may share a name.
    Large files are read in blocks. Rows of a block are numbered where they are read, and
    the line counts of a file's earlier blocks (one row per block) are added afterwards.
    """
    rows = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(source).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"))
    rows.write.mode(write_mode(overwrite)).parquet(staged)
    rows = spark.read.parquet(staged)
    blocks = rows.groupBy("file_name", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "block", (
        F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return rows.join(offsets, ["file_name", "block"]).select(
        "file_name", (F.col("id") + F.col("shift")).alias("line_number"), "line")


def read_part_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All headerless ``part-*`` CSV files under ``path`` bound by position to ``schema``.

    Empty part files add nothing; checkpoint and marker files are skipped; a
    folder without part files gives an empty table.
    """
    reader = (spark.read.schema(schema).option("header", False)
              .option("pathGlobFilter", "part-*").option("recursiveFileLookup", True)
              .option("timestampNTZFormat", TIME_FORMAT))
    try:
        return reader.csv(path)
    except Exception as exc:  # a missing or empty folder
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
