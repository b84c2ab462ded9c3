"""Ad reports that landed as CSV files: typed rows, and every malformed line with its text.

Files are read as lines, so that a malformed one is kept unchanged, and columns are
found by the names in each file's first line. A large file is split over tasks: a
line's number is its place in its block plus the lines of the blocks before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuppa.functions.exprs import iso_date
from cuppa.sources import files

#: Typed columns in order; those that a file lacks are null.
COLUMNS = {"date": "date", "campaign_id": "string", "campaign_name": "string", "ad_group_id": "string",
           "ad_group_name": "string", "keyword": "string", "impressions": "bigint", "clicks": "bigint", "ctr": "double",
           "cost_micros": "bigint", "avg_cpc": "double", "conversions": "double", "conversion_value": "double"}
SCHEMA = "path string, line_number int, " + ", ".join(f"{c} {t}" for c, t in COLUMNS.items()) + ", bad_line string"

# A field is quoted, with inner quotes doubled, or starts without a quote and holds no comma. Where a
# quote stays open, neither fits. Possessive groups keep long lines from exhausting the stack.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_FIELD = rf'(?:{_QUOTED.replace("(", "(?:", 1)}[^,]*+|[^",][^,]*+|)'
_LINE = f"^{_FIELD}(?:,{_FIELD})*+$"
_NUMBERS = {"bigint": r"^[+-]?\d+$", "double": r"^[+-]?(\d+(\.\d*)?|\.\d+)$"}


def _fields(line: Column) -> Column:
    """The fields of a well-formed line, without their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), F.lit(1))
    return F.transform(found, lambda f: F.when(
        f.startswith('"'), F.replace(F.regexp_replace(f, f"^{_QUOTED}", "$1"), F.lit('""'), F.lit('"'))).otherwise(f))


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` (below ``folder``), ``line_number`` from 1 and ``line`` of all CSV files in a folder and those within."""
    text = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder)
    root = files.plain_path(spark, folder).rstrip("/") + "/"
    name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    rows = text.select(F.substring(name, F.locate(root, name) + len(root), F.length(name)).alias("path"),
                       F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("n"),
                       F.regexp_replace("value", "\r$", "").alias("line"))
    # One task reads a block's lines in order, so their ids are consecutive.
    blocks = rows.groupBy("path", "block").agg(F.min("n").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return rows.join(starts, ["path", "block"]).select("path", (F.col("n") + F.col("shift")).cast("int").alias("line_number"), "line")


def ad_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line below the first of every CSV file: typed columns, or the text of a malformed line.

    A line is malformed if a quote stays open, its fields are not as many as the
    columns, its date is not a real yyyy-MM-dd date, its campaign id is blank, or a
    measure is not a plain number. Empty lines are skipped. A folder that does not
    exist gives an empty table.
    """
    if not files.exists(spark, folder):
        return spark.createDataFrame([], SCHEMA)
    lines = numbered_lines(spark, folder)
    names = lines.where("line_number = 1").select("path", _fields(F.regexp_replace("line", "^﻿", "")).alias("names"))
    rows = lines.where("line_number > 1 AND line != ''").join(names, "path").withColumn("fields", _fields(F.col("line")))
    texts = rows.select("path", "line_number", "line", (F.size("fields") == F.size("names")).alias("complete"), *(
        F.nullif(F.get("fields", (F.array_position("names", c) - 1).cast("int")), F.lit("")).alias(c) for c in COLUMNS))
    typed = {c: iso_date(c) if t == "date" else F.col(c).try_cast(t) for c, t in COLUMNS.items()}
    good = F.col("line").rlike(_LINE) & F.col("complete") & F.col("date").rlike(r"^\d{4}-\d\d-\d\d$") \
        & typed["date"].isNotNull() & F.col("campaign_id").rlike(r"[^\s\p{Z}]")
    for c, t in COLUMNS.items():
        if t in _NUMBERS:
            good = good & (F.col(c).isNull() | (F.col(c).rlike(_NUMBERS[t]) & typed[c].isNotNull()))
    judged = texts.withColumn("good", F.coalesce(good, F.lit(False)))
    return judged.select("path", "line_number", *(F.when(F.col("good"), value).alias(c) for c, value in typed.items()),
                         F.when(~F.col("good"), F.col("line")).alias("bad_line"))
