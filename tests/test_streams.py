"""Each stream, run to completion, equals its batch job; a rerun from the checkpoint changes nothing."""

import os
import tempfile

from covary.operators import panel as P
from covary.sources.tables import load
from covary.streaming import incremental as INC


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_older_version_in_a_later_batch_never_wins(spark):
    import datetime as dt

    cols = "row_id long, incident_id long, area_id long, incident_datetime timestamp_ntz, incident_code string, " \
           "incident_category string, resolution string, data_as_of timestamp_ntz"
    # report versions made up for the test
    t = dt.datetime(2020, 1, 1)
    newer = [(1, 10, 1, t, "06244", "Theft", "Closed", dt.datetime(2021, 3, 1)),
             (1, 10, 1, t, "06244", "Theft", "Open", dt.datetime(2021, 2, 1)),
             (2, 20, 1, t, "06244", "Theft", "Open", dt.datetime(2021, 2, 1))]
    older = [(1, 10, 1, t, "06244", "Theft", "Open", dt.datetime(2021, 1, 1)),
             (3, 30, 2, t, "06244", None, "Open", dt.datetime(2021, 1, 1))]
    table = tempfile.mkdtemp(prefix="current-") + "/current_incidents"
    write = INC._latest_per_batch(table)
    write(spark.createDataFrame(newer, cols), 0)
    write(spark.createDataFrame(older, cols), 1)
    write(spark.createDataFrame(older, cols), 1)  # a replayed batch replaces its own folder
    got = {r.row_id: r.resolution for r in INC.read_current_incidents(spark, table).collect()}
    assert got == {1: "Closed", 2: "Open", 3: "Open"}


def test_stream_of_part_files_over_a_restart(spark, data_dir):
    """A table of several part files is read whole, and a restart takes in files that came later."""
    incidents = load(spark, os.path.join(data_dir, "sf0.001"), "incident_reports")
    base, root = tempfile.mkdtemp(prefix="parts-"), tempfile.mkdtemp(prefix="streams-")
    for mode in ("overwrite", "append"):
        incidents.repartition(3).write.mode(mode).parquet(f"{base}/incident_reports.parquet")
        whole = load(spark, base, "incident_reports")
        assert rows(INC.stream_daily_counts(spark, base, root)) == rows(P.daily_counts(whole))
