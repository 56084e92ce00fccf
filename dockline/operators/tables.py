"""Table files: create, truncate, append, and versioned rewrites.

A versioned table keeps each complete rewrite in its own folder
``v=<n>``; a version counts once its write has committed (Spark's
``_SUCCESS`` marker). Readers always take the newest committed version, so
a rewrite in progress is never seen half-done: they read the old files or
the new ones, never a mix.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockline.streaming.refresh import _fs, latest_version


def create_empty(spark: SparkSession, path: str, ddl: str) -> None:
    """Create or replace the table at ``path`` as empty, with schema ``ddl``."""
    spark.createDataFrame([], ddl).coalesce(1).write.mode("overwrite").parquet(path)


def truncate(spark: SparkSession, path: str) -> None:
    """Remove every row of the table at ``path``, keeping its schema."""
    schema = spark.read.parquet(path).schema
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(path)


class ColumnMismatch(ValueError):
    """The offered columns don't fit the table's."""


# Types whose every value a wider type can hold.
_WIDER = {
    "tinyint": ("smallint", "int", "bigint"), "smallint": ("int", "bigint"), "int": ("bigint", "double"),
    "float": ("double",), "void": None,
}


def fitted(df: DataFrame, target: StructType) -> DataFrame:
    """``df`` under the names and types of ``target``, matched by column position.

    Raises ColumnMismatch unless there are as many columns and every type is the
    target's or a narrower one; text, for example, fits only text. Names don't
    matter. A column of untyped NULLs fits any type.
    """
    if len(df.columns) != len(target):
        raise ColumnMismatch(f"{len(df.columns)} columns offered, the table has {len(target)}")
    for offered, own in zip(df.schema, target, strict=True):
        kind, needed = offered.dataType.simpleString(), own.dataType.simpleString()
        wider = _WIDER.get(kind, ())
        if kind != needed and wider is not None and needed not in wider:
            raise ColumnMismatch(f"{offered.name} ({kind}) doesn't fit column {own.name} ({needed})")
    renamed = df.toDF(*(f"c{i}" for i in range(len(target))))
    return renamed.select(*(F.col(f"c{i}").cast(c.dataType).alias(c.name) for i, c in enumerate(target)))


def append(df: DataFrame, path: str) -> None:
    """Append all rows of ``df`` to the table at ``path``, columns by position.

    Columns that don't fit raise ColumnMismatch before anything is written.
    """
    fitted(df, df.sparkSession.read.parquet(path).schema).write.mode("append").parquet(path)


def replace(df: DataFrame, path: str) -> None:
    """Store a query result at ``path``, replacing the table there.

    ``df`` must not read ``path`` itself; write to a new version with
    ``write_version`` for tables that are read while being replaced.
    """
    df.write.mode("overwrite").parquet(path)


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    v = version if version is not None else latest_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root}/v={v}")


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/v={version}")


def file_count(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getFileCount())


def table_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def compact(spark: SparkSession, root: str, target_bytes: int = 128 << 20) -> int:
    """Rewrite the newest version of a versioned table into files of about
    ``target_bytes``, as the next version; returns that version.

    The row multiset does not change. Earlier versions stay in place for
    readers that started before the swap.
    """
    v = latest_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"no committed version under {root}")
    src = f"{root}/v={v}"
    files = max(1, math.ceil(table_bytes(spark, src) / target_bytes))
    write_version(spark.read.parquet(src).repartition(files), root, v + 1)
    return v + 1


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row check that two tables hold the same multiset of rows."""
    cols = a.columns
    diff = a.select(*cols).exceptAll(b.select(*cols)).unionByName(
        b.select(*cols).exceptAll(a.select(*cols)))
    return diff.agg((F.count(F.lit(1)) == 0).alias("same_rows"))
