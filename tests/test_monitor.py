"""Tests for the mart change log."""

from pathlib import Path

import pytest

from gapatlas.errors import GapAtlasError
from gapatlas.plans.models import MARTS
from gapatlas.plans.monitor import log_mart_changes
from gapatlas.sources.warehouse import Warehouse
from tests.samples import day
from tests.support import make_df, collect_rows


def test_change_log_reads_only_rewritten_marts_and_is_idempotent(spark, tmp_path):
    def write_mart(name: str, *source_urls: str | None) -> None:
        Warehouse(spark, str(tmp_path)).replace(
            name, make_df(spark, "source_url string", zip(source_urls))
        )

    def run_monitor(run_day: int):
        return log_mart_changes(Warehouse(spark, str(tmp_path)), day(run_day))

    for name in MARTS:
        write_mart(name, "link", " ", None)
    run_monitor(1)
    # Corrupt the Parquet files so that any attempt to read these marts fails.
    for file in Path(tmp_path).glob("*/v*/*.parquet"):
        file.write_text("unreadable")
    run_monitor(2)
    write_mart("franchisee_leads", "link", " ", None)
    run_monitor(3)
    write_mart("franchisee_leads")
    log_df = run_monitor(5)

    assert sorted(
        collect_rows(
            log_df.filter("table_name = 'franchisee_leads'").drop("table_name")
        )
    ) == [
        (day(1), "MEASURED", day(1), 3, 2, None),
        (day(2), "UNCHANGED", day(1), 3, 2, 0),
        (day(3), "MEASURED", day(3), 3, 2, 0),
        (day(5), "MEASURED", day(5), 0, 0, -3),
    ]
    assert collect_rows(
        log_df.filter("table_name != 'franchisee_leads'"), "measured_at", "row_count"
    ) == {(day(1), 3): 8}
    write_mart("franchisee_leads", "link")
    assert (
        collect_rows(run_monitor(5))
        == collect_rows(run_monitor(2))
        == collect_rows(log_df)
    )
    with pytest.raises(GapAtlasError, match="already holds"):
        run_monitor(4)
