"""From stored monthly history pages to a typed daily weather series.

All steps after the HTML parse are DataFrame operations.  The usable page of
each (area, month) is chosen with a window partitioned by area and month; the
header names of each table are attached with a window on the same
partitioning, and the per-row pivot groups by keys that include it, so the
whole ingest needs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covary.functions.dates import compose_date as compose_date_expr
from covary.schemas import PAGE_MEASURES, SERIES_B_COLUMNS
from covary.sources.html_tables import STATUS_OK, page_cells, page_status, parse_pages

WIDE_COLUMNS = ["time"] + SERIES_B_COLUMNS


def extract_html_tables(parsed: DataFrame) -> DataFrame:
    """Every td cell of every table inside the marked element, one row each.

    ``parsed`` is the output of :func:`covary.sources.html_tables.parse_pages`.
    Row 0 of a table is its header; data rows count from 1.
    """
    return page_cells(parsed).select("page_id", "table_idx", "row_idx", "col_idx", "value")


def rejected_pages(parsed: DataFrame) -> DataFrame:
    """Pages that cannot be used: null html or no marked element."""
    return page_status(parsed).where(F.col("status") != STATUS_OK).select(
        "page_id", "area_id", "month", "fetched_at", "status"
    )


def _header_tokens(value: Column) -> Column:
    """Sub-header names of one header cell: its text split on white space."""
    return F.filter(F.split(F.trim(value), r"(?U)\s+"), lambda t: t != "")


def _measure(table_idx: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(m) for m in PAGE_MEASURES]), table_idx + 1)


def _column_name(measure: Column, sub: Column) -> Column:
    joined = F.concat(measure, F.lit("_"), sub)
    return F.lower(F.regexp_replace(joined, r"^[ _]+|[ _]+$", ""))


def _named_data_cells(cells: DataFrame, page_keys: list[str]) -> DataFrame:
    """Data cells (row_idx >= 1) with the column name their position maps to.

    Table 0 holds the day number (``time``); in the others the header row's
    texts, split on white space and read in cell order, name the data cells
    by position.  The header list is gathered with a window per page and
    table, so no join is needed.
    """
    w = Window.partitionBy(*page_keys, "table_idx")
    header = F.when(F.col("row_idx") == 0, F.struct(F.col("col_idx"), _header_tokens(F.col("value")).alias("tokens")))
    subs = F.flatten(F.transform(F.array_sort(F.collect_list(header).over(w)), lambda s: s["tokens"]))
    named = cells.withColumn("_subs", subs).where(F.col("row_idx") >= 1)
    name = (
        F.when((F.col("table_idx") == 0) & (F.col("col_idx") == 0), F.lit("time"))
        .when(F.col("table_idx") > 0, _column_name(_measure(F.col("table_idx")), F.try_element_at(F.col("_subs"), F.col("col_idx") + 1)))
    )
    return named.withColumn("name", name).drop("_subs").where(F.col("name").isNotNull())


def _zip(named: DataFrame, keys: list[str]) -> DataFrame:
    return named.groupBy(*keys, "row_idx").agg(
        *[F.max(F.when(F.col("name") == c, F.col("value"))).alias(c) for c in WIDE_COLUMNS]
    )


def zip_by_position(parsed: DataFrame) -> DataFrame:
    """A page's tables side by side by data-row position, as untrimmed text.

    A table without a data row at some position gives NULL there.
    """
    named = _named_data_cells(page_cells(parsed), ["page_id"])
    return _zip(named, ["page_id"]).select("page_id", "row_idx", *WIDE_COLUMNS)


def flatten_headers(parsed: DataFrame) -> DataFrame:
    """The flattened column name of every sub-column of a page, by position.

    Table 0 contributes ``time``; every other header token gives
    ``measure_token`` stripped of outer spaces and underscores, lower-cased.
    ``col_pos`` counts sub-columns from 0 across the tables in order.
    """
    headers = page_cells(parsed).where((F.col("row_idx") == 0) & (F.col("table_idx") < len(PAGE_MEASURES)))
    tokens = (
        headers.select("page_id", "table_idx", "col_idx", F.posexplode(_header_tokens(F.col("value"))).alias("tok_pos", "tok"))
        .where(F.col("table_idx") > 0)
    )
    per_table = tokens.withColumn(
        "sub_idx", F.row_number().over(Window.partitionBy("page_id", "table_idx").orderBy("col_idx", "tok_pos")) - 1
    ).withColumn("name", _column_name(_measure(F.col("table_idx")), F.col("tok")))
    time_col = headers.where(F.col("table_idx") == 0).select("page_id").distinct().select(
        "page_id", F.lit(0).alias("table_idx"), F.lit(0).alias("sub_idx"), F.lit("time").alias("name")
    )
    subcols = per_table.select("page_id", "table_idx", "sub_idx", "name").unionByName(time_col)
    # pages without a table 0 header still start counting at 0
    ordered = Window.partitionBy("page_id").orderBy("table_idx", "sub_idx")
    return subcols.select(
        "page_id", (F.row_number().over(ordered) - 1).cast("int").alias("col_pos"), "name"
    )


def compose_dates(parsed: DataFrame) -> DataFrame:
    """The date of every data cell of table 0: page month, '-', day cell, spaces removed."""
    return (
        page_cells(parsed)
        .where((F.col("table_idx") == 0) & (F.col("row_idx") >= 1) & (F.col("col_idx") == 0))
        .select("page_id", "row_idx", compose_date_expr("month", "value").alias("date"))
    )


def weather_page_audit(parsed: DataFrame) -> DataFrame:
    """Status of every stored page, whether its tables are ragged, and whether a later page replaces it."""
    status = page_status(parsed)
    ok = F.col("status") == STATUS_OK
    latest_ok = F.max(F.when(ok, F.struct("fetched_at", "page_id"))).over(Window.partitionBy("area_id", "month"))
    return status.select(
        "page_id",
        "status",
        F.when(ok, F.col("tables")).cast("int").alias("tables"),
        F.when(ok, F.col("ragged")).alias("ragged"),
        F.coalesce(latest_ok > F.struct("fetched_at", "page_id"), F.lit(False)).alias("superseded"),
    )


def ingest_monthly_pages(parsed: DataFrame) -> DataFrame:
    """One typed daily weather row per position of each (area, month)'s usable page.

    The usable page is the latest-fetched page with the marked element (ties:
    greatest page_id).  ``date`` comes from the page's month and the day cell;
    values are trimmed cell text read as double, empty text NULL.
    """
    w = Window.partitionBy("area_id", "month")
    best = F.max(F.when((F.col("table_idx").isNull()) & (F.col("status") == STATUS_OK), F.struct("fetched_at", "page_id"))).over(w)
    chosen = parsed.withColumn("_best", best["page_id"]).where(
        F.col("table_idx").isNotNull() & (F.col("page_id") == F.col("_best"))
    ).drop("_best", "status", "tables", "ragged")
    named = _named_data_cells(chosen, ["area_id", "month", "page_id"])
    wide = _zip(named, ["area_id", "month", "page_id"])
    return wide.select(
        "area_id",
        "page_id",
        compose_date_expr("month", "time").alias("date"),
        *[F.expr(f"try_cast(trim({c}) as double)").alias(c) for c in SERIES_B_COLUMNS],
    )


def load_series_b(pages: DataFrame) -> DataFrame:
    """Parse stored pages and ingest them into the daily series (convenience wrapper)."""
    return ingest_monthly_pages(parse_pages(pages))
