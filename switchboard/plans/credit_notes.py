"""Credit-note report exports: trim report footers, type the rows, drop
invalid ones, unify agent names and replace the month in the target.

An export is a ';'-separated text report per month whose last lines are a
footer (blank lines, totals and a note of the filters applied). Files are read
whole, one row per file, and split into numbered lines, so footer detection
knows each line's position in its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.time import yyyymm
from switchboard.operators.loads import replace_periods

REPORT_COLUMNS = ("RUT", "RAZON_SOCIAL", "FOLIO_NC", "FECHA_NC", "EJECUTIVO")
FOOTER_PATTERN = r"^\s*(;*\s*)$|^\s*(Total|TOTAL|Filtros|FILTROS)"


def report_lines(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Every line of every report file with its file name and line number."""
    files = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True) \
        .text(folder, wholetext=True) \
        .select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("source_file"), "value")
    return files.select("source_file", F.posexplode(F.split("value", "\r?\n")).alias("line_no", "line"))


def trim_footer(lines: DataFrame) -> DataFrame:
    """Drop each file's trailing run of blank, total and filter-note lines."""
    footer = F.col("line").rlike(FOOTER_PATTERN)
    ends = lines.groupBy("source_file").agg(F.max(F.when(~footer, F.col("line_no"))).alias("__last_body"))
    return lines.join(ends, "source_file").filter("line_no <= __last_body").drop("__last_body")


def split_report(lines: DataFrame, columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """Body lines split into the report columns, matched by the file's header."""
    header = lines.filter(F.col("line_no") == 0).select(
        "source_file", F.split(F.regexp_replace("line", "^\ufeff", ""), ";").alias("__header"))
    body = lines.filter(F.col("line_no") > 0).join(header, "source_file") \
        .withColumn("__cells", F.split("line", ";"))
    cells = []
    for c in columns:
        pos = F.array_position(F.transform("__header", lambda h: F.upper(F.trim(h))), F.lit(c))
        cells.append(F.when(pos > 0, F.trim(F.element_at("__cells", pos.cast("int")))).alias(c))
    return body.select("source_file", "line_no", *cells)


def unify_names(col: Column, aliases: DataFrame | None = None) -> Column:
    """Agent name trimmed, upper-cased and with single spaces."""
    return F.upper(F.regexp_replace(F.trim(col), r"\s+", " "))


def typed_notes(rows: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Typed credit notes; rows without a tax id, a readable folio or a date
    are invalid and dropped. ``aliases`` (name, canonical) maps agent names to
    one spelling; unmatched names keep their cleaned form."""
    typed = rows.select(
        F.col("RUT").alias("rut"), F.col("RAZON_SOCIAL").alias("customer_name"),
        F.when(F.col("FOLIO_NC").rlike(r"^[0-9]{1,18}$"), F.col("FOLIO_NC").cast("bigint")).alias("folio"),
        F.to_date(F.try_to_timestamp(F.col("FECHA_NC"), F.lit("dd/MM/yyyy"))).alias("note_date"),
        unify_names(F.col("EJECUTIVO")).alias("agent"), "source_file")
    if aliases is not None:
        a = aliases.select(unify_names(F.col("name")).alias("agent"), F.col("canonical").alias("__canon")) \
            .dropDuplicates(["agent"])
        typed = typed.join(F.broadcast(a), "agent", "left") \
            .withColumn("agent", F.coalesce("__canon", "agent")).drop("__canon")
    valid = F.col("rut").isNotNull() & (F.col("rut") != "") & F.col("folio").isNotNull() & F.col("note_date").isNotNull()
    return typed.filter(valid).withColumn("period", yyyymm("note_date").cast("int")) \
        .select("rut", "customer_name", "folio", "note_date", "agent", "period", "source_file")


def read_credit_notes(spark: SparkSession, folder: str, aliases: DataFrame | None = None) -> DataFrame:
    """Credit notes from the report exports under ``folder``."""
    return typed_notes(split_report(trim_footer(report_lines(spark, folder))), aliases)


def load_credit_notes(notes: DataFrame, target_root: str) -> str:
    """Replace the months present in the batch (exact period match)."""
    return replace_periods(notes, target_root, "period")
