"""Weather page parsing and ingest on small pages written for the test."""

import datetime as dt

import pyarrow as pa
import pyarrow.compute as pc

from covary.sources import html_tables as H
from covary.sources import weather_pages as W
from covary.sources.html_tables import STATUS_NO_MARKER, STATUS_NULL, STATUS_OK, parse_marked_tables, parse_pages

MEASURES = ["temp", "dew_point", "humidity", "wind_speed", "pressure", "precipitation"]


def page(days, drop_last_humidity=False, extra_table=False, marker='aria-labelledby="History days"'):
    """A monthly page in the expected layout (invented values)."""
    def table(header, rows):
        cells = "".join(f"<td> {h} </td>" for h in header)
        body = "".join("<tr>" + "".join(f"<td> {v} </td>" for v in r) + "</tr>" for r in rows)
        return f"<td><table><tr>{cells}</tr>{body}</table></td>"

    parts = [table(["Mar"], [[d] for d in days])]
    for m in MEASURES:
        header = ["Total"] if m == "precipitation" else ["Max", "Avg", "Min"]
        rows = [[str(60 + d) if h != "Avg" else f"{50 + d}.5" for h in header] for d in days]
        if m == "humidity" and drop_last_humidity:
            rows = rows[:-1]
        parts.append(table(header, rows))
    if extra_table:
        parts.append(table(["Odd"], [["x"]]))
    return (f"<html><body><p>a &amp; b<br></p><table {marker}><tr>" + "".join(parts)
            + "</tr></table><footer>&copy; x</footer></body></html>")


def test_parse_marked_tables():
    status, tables = parse_marked_tables(page([1, 2]))
    assert status == STATUS_OK and len(tables) == 7
    assert tables[0] == [[" Mar "], [" 1 "], [" 2 "]]
    assert tables[1][0] == [" Max ", " Avg ", " Min "]
    assert parse_marked_tables(None)[0] == STATUS_NULL
    assert parse_marked_tables("<html><h1>Access denied</h1></html>")[0] == STATUS_NO_MARKER
    # the attribute must match exactly
    assert parse_marked_tables(page([1], marker='aria-labelledby="history days"'))[0] == STATUS_NO_MARKER
    # entities are decoded and outer spaces kept
    st, t = parse_marked_tables('<div aria-labelledby="History days"><table><tr><td> a&amp;b </td></tr></table></div>')
    assert t == [[[" a&b "]]]


def test_ingest_and_audit(spark):
    rows = [
        (1, 1, "2020-03", "u", dt.datetime(2021, 1, 1), page([1, 2, 3])),
        (2, 1, "2020-03", "u", dt.datetime(2021, 1, 2), page([1, 2], drop_last_humidity=True)),
        (3, 1, "2020-04", "u", dt.datetime(2021, 1, 3), None),
        (4, 1, "2020-04", "u", dt.datetime(2021, 1, 4), "<html>denied</html>"),
        (5, 2, "2020-04", "u", dt.datetime(2021, 1, 4), page([1], extra_table=True)),
    ]
    pages = spark.createDataFrame(rows, "page_id long, area_id long, month string, url string, fetched_at timestamp_ntz, html string")
    parsed = parse_pages(pages)
    series = {(r.area_id, r.date): r for r in W.ingest_monthly_pages(parsed).collect()}
    # the later page of 2020-03 wins; its humidity table is one row short
    assert set(series) == {(1, dt.date(2020, 3, 1)), (1, dt.date(2020, 3, 2)), (2, dt.date(2020, 4, 1))}
    r = series[(1, dt.date(2020, 3, 2))]
    assert r.temp_avg == 52.5 and r.temp_max == 62.0 and r.humidity_max is None and r.precipitation_total == 62.0
    audit = {r.page_id: r for r in W.weather_page_audit(parsed).collect()}
    assert audit[1].status == "ok" and audit[1].superseded and not audit[1].ragged
    assert audit[2].ragged and not audit[2].superseded
    assert audit[3].status == "null" and audit[3].tables is None
    assert audit[4].status == "no_marker"
    assert audit[5].tables == 8
    names = [r.name for r in W.flatten_headers(parsed).where("page_id = 1").orderBy("col_pos").collect()]
    assert names[:4] == ["time", "temp_max", "temp_avg", "temp_min"] and names[-1] == "precipitation_total" and len(names) == 17
    zipped = {r.row_idx: r for r in W.zip_by_position(parsed).where("page_id = 2").collect()}
    assert set(zipped) == {1, 2} and zipped[2].humidity_avg is None and zipped[2].time == " 2 "
    rejected = {r.page_id for r in W.rejected_pages(parsed).collect()}
    assert rejected == {3, 4}


def test_parsed_rows_leave_a_task_in_bounded_batches():
    """However many pages come at once, the rows held together don't grow with them."""
    html = [page(range(1, 31)), None] * 100
    n = len(html)
    times = pa.array([dt.datetime(2021, 1, 1)] * n, pa.timestamp("us"))
    pages = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([7] * n), pa.array(["2020-03"] * n), times, pa.array(html)], [*H.PAGE_COLUMNS, "html"])
    cells = 31 + 5 * 31 * 3 + 31
    found = list(H._parse_partition([pages]))
    assert max(b.num_rows for b in found) <= H.ROWS_PER_BATCH + cells + 7
    rows = pa.Table.from_batches(found)
    marked = rows.filter(pc.equal(rows["status"], STATUS_OK))
    per_page = marked.group_by("page_id").aggregate([("value", "count")]).sort_by("page_id")
    assert per_page.to_pydict() == {"page_id": list(range(0, n, 2)), "value_count": [cells] * (n // 2)}
    assert rows.num_rows == marked.num_rows + n // 2
