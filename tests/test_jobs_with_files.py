"""Jobs that write: the processor poll, summary appends, report exports and backups."""

from __future__ import annotations

import os

from meteoflux.operators import reports, stats
from meteoflux.sources.summary_files import append_summary_csv, read_summary_text
from meteoflux.sources.tables import read_table
from tests.frames import assert_same_rows, data_dir, spark_rows


def test_append_keeps_earlier_files(spark, tmp_path):
    landed = read_table(spark, data_dir("sf0.01"), "landed_readings")
    rows = stats.monthly_statistics(landed)
    folder = str(tmp_path / "csv")
    append_summary_csv(rows, folder)
    files = set(os.listdir(folder))
    append_summary_csv(rows, folder)
    assert files <= set(os.listdir(folder))
    text = read_summary_text(spark, folder)
    assert text.count() == 2 * rows.count()
    # Every statistic reads back to exactly its value.
    assert_same_rows(spark_rows(reports.typed_summary(read_summary_text(spark, folder))), spark_rows(rows.unionAll(rows)))
