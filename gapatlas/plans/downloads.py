"""Export the dashboard's CSV downloads from the stored marts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last

from gapatlas.operators import dashboard
from gapatlas.operators.dashboard import View
from gapatlas.plans.marts import StoredMarts
from gapatlas.sources.concurrency import run_concurrently
from gapatlas.sources.csv_files import read_csv, write_csv
from gapatlas.sources.warehouse import Warehouse


def export_downloads(
    marts: StoredMarts, downloads: Warehouse, view: View
) -> dict[str, DataFrame]:
    """Write the four sorted CSV exports for a view and return DataFrames read back from the files."""
    coverage, whitespace, leads = marts.together()
    exports = {
        "coverage": dashboard.filter_coverage(coverage, view).orderBy(
            desc("country_whitespace_count"), "merchant"
        ),
        "whitespace": dashboard.filter_gaps(whitespace, coverage, view).orderBy(
            desc_nulls_last("scenario_value"), "merchant", "country"
        ),
        "leads": dashboard.filter_leads(leads, coverage, view).orderBy("priority_rank"),
        "source_catalog": dashboard.source_catalog(coverage, whitespace).orderBy(
            "position"
        ),
    }

    def export_csv(name: str, df: DataFrame) -> DataFrame:
        return read_csv(
            downloads.spark,
            downloads.save_files(name, partial(write_csv, df)),
            df.schema,
        )

    return run_concurrently(downloads.spark, exports, export_csv)
