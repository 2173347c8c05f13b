"""Reading the input tables with their declared schemas.

Tables are stored as ``<base_dir>/<name>.parquet`` (the default) or as
JSON lines ``<base_dir>/<name>.json``. A record that does not fit the
declared schema fails the read (``FAILFAST`` for JSON; a Parquet column of
another type fails the scan). Nothing is repaired, deduplicated or dropped
at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.schemas import TABLES


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def load(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared schema."""
    schema = TABLES[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(base_dir, name, fmt))
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(table_path(base_dir, name, fmt))
    raise ValueError(f"unsupported format {fmt!r}")


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).ratings`` and so on."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return load(self.spark, self.base_dir, name, self.fmt)


def as_tables(spark: SparkSession, source) -> "Tables":
    """``source`` as a tables object: a folder path, or anything with table attributes."""
    return Tables(spark, source) if isinstance(source, str) else source
