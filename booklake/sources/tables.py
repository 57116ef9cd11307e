"""Reading source tables with declared schemas.

A source root is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``, a file or a folder). Reads are lazy; filters and
column selections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from booklake.sources.schemas import SOURCES


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table under ``root`` with its declared schema.

    Columns absent from the files come back as NULL, which is how an optional
    column such as ``trades.deleted`` is handled.
    """
    schema = SOURCES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy accessor for the source tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]


def distinct_values(spark: SparkSession, root: str, table: str, column: str, conditions: dict | None = None) -> DataFrame:
    """Distinct values (as text) of ``column`` in a source table under AND-ed equalities.

    NULL never satisfies a condition but is returned once as a value when
    present. An unknown table or column gives an empty result, not an error.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    empty = spark.createDataFrame([], T.StructType([T.StructField("value", T.StringType())]))
    schema = SOURCES.get(table)
    if schema is None:
        return empty
    names = set(schema.fieldNames())
    conditions = dict(conditions or {})
    if column not in names or any(c not in names for c in conditions):
        return empty
    df = read_source(spark, root, table)
    cond = F.lit(True)
    for c, v in conditions.items():
        cond = cond & F.coalesce(F.col(c) == F.lit(v), F.lit(False))
    return df.where(cond).select(F.col(column).cast("string").alias("value")).distinct()


# DuckDB statement stating what distinct_values returns for the regular run:
# the trading states carried by STATUS events, as text.
DISTINCT_STATUS_SQL = "SELECT DISTINCT CAST(status AS VARCHAR) AS value FROM incrementals WHERE event_type = 'STATUS'"
