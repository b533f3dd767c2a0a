"""Scrape requests from a folder of seed CSV files, each with a header of its own.

A file is cut into lines and cells by column expressions, so one job reads any
number of files whatever their columns are. Header names are matched once for each
file; its rows then only pick cells by position. A file that can't be used gives
no rows, is reported with the reason, and stops no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import fields as FD
from reviewlake.functions import text as TX
from reviewlake.operators.seeds import fid_review_url

# A cell in quotes, where two stand for one, or else without commas and line ends.
_PLAIN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_CELL = rf'(?:"[^"]*+(?:""[^"]*+)*+"|{_PLAIN})'
_LINE = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"


def csv_lines(text: Column) -> Column:
    """Lines of a CSV text without their ends; line breaks in quotes end none."""
    return F.regexp_extract_all(text, F.lit(_LINE), F.lit(1))


def csv_cells(line: Column) -> Column:
    """Cells of a CSV line without their quotes."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CELL})"), F.lit(1))

    def unquoted(cell: Column) -> Column:
        inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.when(cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1), inner).otherwise(cell)

    return F.transform(cells, unquoted)


def _last(names: Column, name: str) -> Column:
    """Position of the last of ``names`` equal to ``name``, from 1; 0 if there is none."""
    back = F.array_position(F.reverse(names), name)
    return F.when(back > 0, F.size(names) - back + 1).otherwise(0).cast("int")


def _columns_of(aliases: list[str]) -> Column:
    """Columns to look into for a value, in order: for each alias its own, then the last that differs only in case."""
    folded = F.transform("names", F.lower)
    return F.array(*[position for a in aliases for position in (_last(F.col("names"), a), _last(folded, a.lower()))])


def read_seed_files(files: DataFrame) -> DataFrame:
    """Each file's header and lines, or why it has none: ``path, names, lines, reason``.

    Files are UTF-8 with an optional byte-order mark; their first line is the header.
    """
    lines = csv_lines(TX.utf8_text(F.col("content")))
    read = files.select("path", lines.alias("lines")).withColumn("names", csv_cells(F.get("lines", F.lit(0))))
    reason = (F.when(F.col("lines").isNull(), "not_utf8")
              .when(F.coalesce(F.get("lines", F.lit(0)), F.lit("")) == "", "missing_header")
              .when(~F.array_contains("names", FD.SEED_FLAG_COLUMN), "missing_skip_column"))
    return read.select("path", "names", F.filter(F.slice("lines", F.lit(2), F.size("lines")), lambda x: x != "").alias("lines"),
                       reason.alias("reason"))


def seed_file_requests(files: DataFrame, days_back: int = FD.DEFAULT_DAYS_BACK) -> DataFrame:
    """Review requests of all seed files: ``path, row_number, url, days_limit, facility_id, fid``.

    A row becomes a request if its ``web`` cell isn't blank and it has a URL, or a
    place FID to build one from. ``row_number`` counts a file's data rows from 1.
    """
    if days_back < 1:
        raise ValueError("days_back must be at least 1")
    aliases = {"url": FD.SEED_URL_ALIASES, "facility_id": FD.SEED_FACILITY_ID_ALIASES, "fid": FD.SEED_FID_ALIASES}
    rows = read_seed_files(files).filter("reason is null").select(
        "path", F.size("names").alias("width"), _last(F.col("names"), FD.SEED_FLAG_COLUMN).alias("_flag"),
        *[_columns_of(names).alias(f"_{name}") for name, names in aliases.items()],
        F.posexplode("lines").alias("at", "line"),
    ).withColumn("cells", F.slice(csv_cells(F.col("line")), F.lit(1), F.col("width")))

    def cell(position: Column) -> Column:
        return F.when(position > 0, F.get("cells", position - 1))

    def found(name: str) -> Column:
        filled = F.filter(F.transform(f"_{name}", cell), lambda x: x != "")
        return F.coalesce(TX.utrim(F.get(filled, F.lit(0))), F.lit(""))

    any_fid = F.get(F.filter(F.transform("cells", TX.utrim), lambda x: x.rlike(FD.FID_PATTERN)), F.lit(0))
    rows = rows.filter(~TX.is_blank(cell(F.col("_flag")))).select(
        "path", (F.col("at") + 1).cast("long").alias("row_number"), found("url").alias("url"),
        F.nullif(found("facility_id"), F.lit("")).alias("facility_id"),
        F.coalesce(F.nullif(found("fid"), F.lit("")), any_fid).alias("fid"))
    return rows.select(
        "path", "row_number", fid_review_url(F.col("url"), F.col("fid")).alias("url"),
        F.lit(days_back).alias("days_limit"), "facility_id", "fid").filter("url != ''")


def files_without_requests(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Files that give no request, and why: ``path, reason``."""
    read = read_seed_files(files)
    reason = F.coalesce("reason", F.when(F.size("lines") == 0, "no_rows").otherwise("no_requests"))
    return read.select("path", reason.alias("reason")).join(requests.select("path").distinct(), "path", "left_anti")
