"""Parquet tables of a data folder and the fixed grid dimension.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``.  ``grid_spec`` is a small dimension table of fixed grids
that does not grow with the data; one of its rows is read to the driver so the
grid's box becomes literal filters that reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_single_file(spark: SparkSession, path: str, schema: StructType) -> bool:
    """True when ``path`` names one Parquet file rather than a folder of them."""
    files = spark.read.schema(schema).parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as a stream: the rows that it holds, and those of files added to it later.

    The source watches folders, so a table of a single file is read from its folder by name.
    """
    path, schema = table_path(data_dir, name), read_table(spark, data_dir, name).schema
    if is_single_file(spark, path, schema):
        folder, file = path.rsplit("/", 1)
        return spark.readStream.schema(schema).option("pathGlobFilter", file).parquet(folder)
    return spark.readStream.schema(schema).parquet(path)


@dataclass(frozen=True)
class Grid:
    """A fixed spatial grid: a latitude/longitude box and bin counts per axis."""

    grid_id: int
    grid_name: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float
    lat_bins: int
    lon_bins: int


def load_grid(spark: SparkSession, data_dir: str, grid_id: int = 1) -> Grid:
    """Read one row of the data folder's ``grid_spec`` table."""
    return load_grid_at(spark, table_path(data_dir, "grid_spec"), grid_id)


def load_grid_at(spark: SparkSession, path: str, grid_id: int = 1) -> Grid:
    """Read one row of a ``grid_spec`` table; grid ids are unique, so at most one row moves."""
    rows = (spark.read.parquet(path)
            .where(F.col("grid_id") == grid_id).limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"grid_spec has {len(rows)} rows with grid_id={grid_id}")
    r = rows[0]
    return Grid(int(r.grid_id), r.grid_name, float(r.lat_min), float(r.lat_max),
                float(r.lon_min), float(r.lon_max), int(r.lat_bins), int(r.lon_bins))
