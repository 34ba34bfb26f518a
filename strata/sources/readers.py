"""Readers for raw text sources: CSV (including multi-row headers), nested JSON,
tabular JSON payloads and recursive file listings.

All of them return distributed DataFrames; only header rows are read on the
driver, to build a schema.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None,
             encoding: str = "UTF-8", multiline: bool = False) -> DataFrame:
    """CSV with a header row; explicit schema by default, inference only when none is given."""
    reader = spark.read.option("header", True).option("encoding", encoding).option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def flat_header(levels: list[list[str]], sep: str = "_") -> list[str]:
    """Column names from stacked header rows: non-empty parts joined with ``sep``.

    An empty cell in an upper row continues the group named to its left, as in
    spreadsheet exports with merged header cells; the last row is taken as is.
    """
    filled = []
    for depth, row in enumerate(levels):
        last, out = "", []
        for cell in row:
            text = cell.strip() if cell else ""
            last = text if text or depth == len(levels) - 1 else last
            out.append(last)
        filled.append(out)
    names = []
    for col in zip(*filled):
        parts = [p for p in col if p]
        names.append(sep.join(dict.fromkeys(parts)) if parts else "")
    return names


def read_multiheader_csv(spark: SparkSession, path: str, levels: int, types: dict[str, str] | None = None,
                         sep: str = "_") -> DataFrame:
    """CSV whose first ``levels`` rows form the header; other rows are data.

    The header rows are read once to name the columns; the data rows are then
    read as a distributed CSV scan of one file. The header rows sit at the start
    of the file's first split, which is the only partition whose generated ids
    start at zero, so they are dropped by id without a shuffle.
    """
    head = spark.read.option("header", False).csv(path).limit(levels).collect()
    names = flat_header([[c if c is not None else "" for c in r] for r in head], sep)
    names = [n or f"_c{i}" for i, n in enumerate(names)]
    raw = spark.read.option("header", False).csv(path)
    body = raw.withColumn("_line", F.monotonically_increasing_id()).where(F.col("_line") >= levels)
    body = body.select(*[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)])
    if types:
        body = body.select(*[F.col(n).try_cast(types[n]).alias(n) if n in types else F.col(n) for n in names])
    return body


def read_json(spark: SparkSession, path: str, schema: str | T.StructType, multiline: bool = True,
              records_field: str | None = None) -> DataFrame:
    """Nested JSON documents with an explicit schema.

    ``multiline`` reads files holding one array or object; with ``records_field``
    the file is one object whose field holds the array of records, which is
    exploded into rows. JSON Lines (``multiline=False``) splits best at scale.
    """
    df = spark.read.schema(schema).option("multiLine", multiline).json(path)
    if records_field:
        df = df.select(F.explode(records_field).alias("_r")).select("_r.*")
    return df


def parse_tabular_payload(payload: Column, value_type: str = "string") -> Column:
    """Rows of a {'column_names': [...], 'data': [[...], ...]} payload as an array of maps."""
    parsed = F.from_json(payload, f"struct<column_names:array<string>, data:array<array<{value_type}>>>")
    names = parsed["column_names"]
    return F.transform(parsed["data"], lambda row: F.map_from_arrays(
        F.slice(names, 1, F.least(F.size(names), F.size(row))),
        F.slice(row, 1, F.least(F.size(names), F.size(row)))))


def scan_files(spark: SparkSession, root: str, extension: str) -> DataFrame:
    """Files under ``root`` (recursively) with the given extension: path, id, length.

    The id is the file name without its extension, which is how per-item files
    (one audio file per track, say) are tied back to their table rows.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", f"*.{extension}").load(root))
    name = F.element_at(F.split("path", "/"), -1)
    return files.select("path", F.regexp_replace(name, rf"\.{extension}$", "").alias("id"), "length")


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet table (never replacing an existing one)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def file_name(path: str) -> str:
    return os.path.splitext(os.path.basename(path))[0]
