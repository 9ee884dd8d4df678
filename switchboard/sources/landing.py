"""Checks on landed extract files before a load reads them."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Path, name, size, modification time and first line of every landed file.

    File contents are read by a ``binaryFile`` scan (one task per file group);
    only the header line of each file is decoded and kept. A header that is not
    UTF-8 is taken as Latin-1, whose letters code page 1252 shares.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", True).load(folder)
    line = F.substring_index(F.col("content").cast("string"), "\n", 1)
    text = F.when(F.is_valid_utf8(line), line).otherwise(F.decode(line.cast("binary"), "ISO-8859-1"))
    header = F.regexp_replace(text, "^\ufeff|\r$", "")
    found = files.select("path", F.col("length").alias("size"),
                         F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), header.alias("header"))
    # Scans leave out empty files; the listing has them.
    listed = [(re.sub("^([a-z0-9]+):///", r"\1:/", unquote(path)),) for path in files.inputFiles()]
    return spark.createDataFrame(listed, "path string").join(found, "path", "left").select(
        "path", F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.coalesce("size", F.lit(0)).alias("size"), "modified_at", "header")


def landing_report(expected: DataFrame, files: DataFrame, now: Column, max_age_minutes: int) -> DataFrame:
    """One row per expected file: MISSING, EMPTY, STALE or OK.

    ``expected`` holds (extract, file_name); an extract may list several
    copies. A second pass flags extracts whose copies have different headers
    (HEADER_MISMATCH).
    """
    j = expected.join(files, "file_name", "left")
    age = F.timestamp_diff("MINUTE", F.col("modified_at"), now)
    status = (F.when(F.col("size").isNull(), F.lit("MISSING"))
               .when(F.col("size") == 0, F.lit("EMPTY"))
               .when(age > max_age_minutes, F.lit("STALE"))
               .otherwise(F.lit("OK")))
    per_file = j.select("extract", "file_name", "size", "modified_at", "header", status.alias("status"))
    headers = per_file.filter(F.col("header").isNotNull()).groupBy("extract") \
        .agg(F.countDistinct("header").alias("__n_headers"))
    out = per_file.join(headers, "extract", "left")
    return out.select("extract", "file_name", "size", "modified_at",
                      F.when((F.col("status") == "OK") & (F.col("__n_headers") > 1), F.lit("HEADER_MISMATCH"))
                      .otherwise(F.col("status")).alias("status"))
