"""Read a folder of claim CSV files whose headers drift.

Files differ in column order, header case and extra columns. Reading them
in one CSV scan would align values by position and silently swap them, so
the scan first learns each file's header in one Spark job (collecting only
a file-to-header map, one row per file), groups files by layout, reads
each layout with a schema in that layout's own order, and aligns the
groups by name. A file without line breaks inside its values can be read by several tasks.
"""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.conform import union_by_name
from ..sinks.csv_export import CSV_OPTIONS, breaks_value

#: Output columns of a claim file, in order.
CLAIM_COLUMNS = ("ClaimID", "PatientID", "EncounterID", "ProviderID", "ProcedureCode",
                 "ClaimDate", "AmountClaimed", "AmountApproved", "ClaimStatus",
                 "InsuranceCompany", "PayorID")

#: Header spellings, lower-cased, that name an output column.
HEADER_ALIASES = {c.lower(): c for c in CLAIM_COLUMNS} | {"claim_date": "ClaimDate"}


def file_headers(spark: SparkSession, folder: str) -> dict[str, tuple[str, bool]]:
    """The first line of every ``*.csv`` file directly in ``folder``, and whether a value of
    the file holds a line break.

    Empty files have no first line and are left out.
    """
    lines = (spark.read.text(f"{folder.rstrip('/')}/*.csv")
             .select("value", F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("pos")))
    first = F.min(F.when(F.col("start") == 0, F.struct("pos", "value"))).alias("first")
    files = lines.groupBy("path").agg(first, F.max(breaks_value(F.col("value"))).alias("broken"))
    return {unquote(r["path"]): (r["first"]["value"], r["broken"]) for r in files.collect()}


def _split_header(header: str) -> tuple[str, ...]:
    return tuple(h.strip().strip('"') for h in header.lstrip("﻿").split(","))


def _file_name(path_col: F.Column) -> F.Column:
    """The base name of a file as written, percent-escapes decoded."""
    name = F.regexp_extract(path_col, r"([^/]+)$", 1)
    return F.url_decode(F.regexp_replace(name, r"\+", "%2B"))


def scan_claims_dir(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim row of the folder's CSV files, aligned by column name.

    All columns are text; unknown columns (such as ``Notes``) are dropped
    and ``source_file`` is the row's file name. No readable file is an error.
    """
    headers = file_headers(spark, folder)
    if not headers:
        raise FileNotFoundError(f"no readable claim file in {folder}")
    layouts: dict[tuple[tuple[str, ...], bool], list[str]] = defaultdict(list)
    for path, (header, broken) in headers.items():
        layouts[_split_header(header), broken].append(path)
    frames = []
    for (columns, broken), paths in sorted(layouts.items()):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        df = (spark.read.options(**CSV_OPTIONS, multiLine=str(broken).lower()).option("enforceSchema", "false")
              .schema(schema).csv(sorted(paths)))
        known = {c: HEADER_ALIASES[c.lower()] for c in columns if c.lower() in HEADER_ALIASES}
        frames.append(df.select(*[F.col(f"`{c}`").alias(out) for c, out in known.items()],
                                _file_name(F.col("_metadata.file_path")).alias("source_file")))
    out = union_by_name(frames)
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c)
                        for c in CLAIM_COLUMNS], "source_file")
