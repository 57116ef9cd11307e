"""File listings of a lake folder as a table.

The driver lists only the root's own entries; executors list each
first-level folder and then walk every second-level folder in its own task,
so a lake with millions of files is listed in parallel and no file list
passes through the driver. Hidden folders (names starting with '.') are walked too, which
Spark's own file index would skip. File contents are never opened: only
names, sizes and modification times are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("directory", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified", T.TimestampType()),
    ]
)

# Executors receive the walker by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def _filesystem(uri: str):
    from pyarrow import fs

    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri


def _row(info, prefix: str) -> dict:
    path = prefix + info.path
    cut = path.rfind("/")
    mtime = info.mtime
    if mtime is not None and mtime.tzinfo is None:
        mtime = mtime.replace(tzinfo=dt.timezone.utc)
    return {
        "path": path,
        "directory": path[:cut],
        "file": path[cut + 1 :],
        "length": int(info.size),
        "modified": pd.Timestamp(mtime).tz_convert("UTC") if mtime is not None else None,
    }


def _walker(uri_prefix: str, recursive: bool):
    """Per-partition lister: each input row names one folder.

    Non-recursive listing emits the folder's files and, with ``is_dir``
    set, its sub-folders; recursive listing emits every file below it.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem = None
        columns = [f.name for f in LISTING.fields] + ["is_dir"]
        for batch in batches:
            rows = []
            for folder in batch["folder"]:
                if filesystem is None:
                    filesystem = _filesystem(uri_prefix + folder)[0] if uri_prefix else fs.LocalFileSystem()
                selector = fs.FileSelector(folder, recursive=recursive, allow_not_found=True)
                for info in filesystem.get_file_info(selector):
                    if info.type == fs.FileType.File and info.size:
                        rows.append({**_row(info, uri_prefix), "is_dir": False})
                    elif info.type == fs.FileType.Directory and not recursive:
                        rows.append({"path": info.path, "directory": None, "file": None, "length": None, "modified": None, "is_dir": True})
            yield pd.DataFrame(rows, columns=columns)

    return walk


_WALKED = T.StructType([*LISTING.fields, T.StructField("is_dir", T.BooleanType())])


def scan_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every regular non-empty file under ``root``: path, directory, file, length, modified.

    Hidden folders are included. ``root`` is a local path or a URI that
    PyArrow's file systems understand (``hdfs://``, ``s3://``, ...); paths
    come back in the same form. The driver lists only the root's own
    entries; executors list the first-level folders (files and sub-folders),
    then walk every second-level folder recursively, one task per folder.
    """
    from pyarrow import fs

    filesystem, base = _filesystem(root)
    prefix = root[: len(root) - len(base)] if "://" in root and root.endswith(base) else ""
    top = filesystem.get_file_info(fs.FileSelector(base.rstrip("/") or "/", recursive=False))
    files = [_row(i, prefix) for i in top if i.type == fs.FileType.File and i.size]
    folders = [i.path for i in top if i.type == fs.FileType.Directory]
    listed = spark.createDataFrame(pd.DataFrame(files, columns=[f.name for f in LISTING.fields]), LISTING) if files else spark.createDataFrame([], LISTING)
    if folders:
        first = (
            spark.createDataFrame([(f,) for f in folders], "folder string")
            .repartition(len(folders), "folder")
            .mapInPandas(_walker(prefix, recursive=False), _WALKED)
        )
        subfolders = first.where(F.col("is_dir")).select(F.col("path").alias("folder"))
        parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        deeper = subfolders.repartition(parts, "folder").mapInPandas(_walker(prefix, recursive=True), _WALKED)
        shallow = first.where(~F.col("is_dir"))
        listed = listed.unionByName(shallow.drop("is_dir")).unionByName(deeper.drop("is_dir"))
    return listed.select(*[F.col(f.name).cast(f.dataType) for f in LISTING.fields])
