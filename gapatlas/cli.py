"""Command-line interface with one subcommand per job, for use with a scheduler or ``spark-submit``.

Exits with status 0 on success, or 1 if the data fails a quality check or is rejected.
"""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gapatlas.errors import GapAtlasError, QualityError
from gapatlas.operators.candidates import EVIDENCE_KINDS
from gapatlas.operators.dashboard import View
from gapatlas.operators.markets import CAPTURE_SCENARIOS, GAP_KINDS
from gapatlas.operators.text_model import TextModel
from gapatlas.plans import downloads, evidence_refresh, monitor
from gapatlas.plans.marts import StoredMarts
from gapatlas.plans.models import Models
from gapatlas.queries import crosssell, evidence, locators, marts, revenue
from gapatlas.queries.catalog import all_queries
from gapatlas.session import build_session
from gapatlas.settings import Settings
from gapatlas.sources import seeds
from gapatlas.sources.inputs import Inputs
from gapatlas.sources.registry import get_source_enabled_flags, read_registry
from gapatlas.sources.warehouse import Warehouse
from gapatlas.streaming.evidence_refresh import EvidenceRefreshStream
from gapatlas.streaming.internal_footprint import InternalFootprintStream
from gapatlas.streaming.load_monitor import LoadMonitorStream
from gapatlas.streaming.outlet_status import OutletStatusStream
from gapatlas.streaming.store_directory import StoreDirectoryStream
from gapatlas.streaming.value_benchmark import ValueBenchmarkStream

STREAMS = {
    "evidence-refresh": EvidenceRefreshStream,
    "internal-footprint": InternalFootprintStream,
    "load-monitor": LoadMonitorStream,
    "outlet-status": OutletStatusStream,
    "store-directory": StoreDirectoryStream,
    "value-benchmark": ValueBenchmarkStream,
}

MAX_DISPLAY_ROWS = 40


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _load_settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    settings = (
        Settings.from_json(options.settings.read_text(encoding="utf-8"))
        if options.settings
        else Settings()
    )
    if options.seeds:
        settings = replace(settings, seed_dir=options.seeds)
    if options.registry:
        settings = replace(
            settings,
            source_registry=get_source_enabled_flags(
                read_registry(spark, options.registry)
            ),
        )
    if options.text_model:
        model = TextModel(
            options.text_model,
            pkgutil.resolve_name(options.text_model),
            options.model_tasks,
        )
        settings = replace(settings, briefing_model=model, extraction_model=model)
    return settings


def _run_weekly_build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild and test every table, and extend the coverage history."""
    settings = _load_settings(spark, options)
    _show(
        marts.weekly_build(
            spark,
            options.input,
            options.output,
            options.run_time,
            options.strict,
            settings,
        )
    )


def _build_intelligence_report(
    spark: SparkSession, options: argparse.Namespace
) -> None:
    """Build the report of unserved locations and unused products."""
    window = options.as_of, options.lookback_months
    _show(
        crosssell.intelligence_report(
            spark,
            options.input,
            options.output,
            *window,
            _load_settings(spark, options),
        )
    )


def _load_seeds(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the CSV seeds from the input folder into typed tables."""
    seeds.load_seeds(
        options.input, Warehouse(spark, options.output), options.seed or seeds.SEEDS
    )


def _fail_on_issues(issues: DataFrame) -> None:
    if not issues.isEmpty():
        _show(issues.orderBy("candidate_id", "issue"))
        raise QualityError("Batches with these issues are rejected.")


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate evidence candidates without merging them."""
    _fail_on_issues(evidence.validate_candidates(spark, options.input, options.output))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge accepted candidates into an evidence table, in place if the input and output folders are the same."""
    inputs = Inputs(spark, options.input)
    warehouse = Warehouse(spark, options.output)
    kind = EVIDENCE_KINDS[options.kind]
    if options.file:
        candidates = evidence_refresh.read_candidate_file(spark, options.file, kind)
    else:
        candidates = evidence_refresh.get_submitted_candidates(inputs)
    _show(
        evidence_refresh.refresh_seeds(inputs, warehouse, candidates, [kind]).orderBy(
            "batch_id"
        )
    )
    (_fail_on_issues if options.file else _show)(
        warehouse.read(evidence_refresh.REJECTIONS_TABLE)
    )


def _refresh_all(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge CSV files of numbered candidates into all three evidence tables, and report on each batch."""
    report = evidence.evidence_refresh(
        spark, options.input, options.output, options.file, options.numbered_per_file
    )
    _show(report.orderBy("batch_id", "kind"))
    _show(Warehouse(spark, options.output).read(evidence_refresh.REJECTIONS_TABLE))


def _edit_seeds(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge accepted candidates into the three seed files and show a cell-level diff."""
    directories = options.input, options.output, options.edited
    diff = evidence.seed_file_review(
        spark, *directories, options.file, Settings(seed_dir=options.seeds)
    )
    _show(diff.orderBy("seed", "record_no", "column_name"))


def _discover_stores(spark: SparkSession, options: argparse.Namespace) -> None:
    """Combine parsed stores with those extracted by a text model. Reruns send only unanswered prompts."""
    _show(
        locators.store_discovery(
            spark, options.input, options.output, _load_settings(spark, options)
        )
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the dashboard's CSV downloads from the marts stored in the input folder."""
    view = View(
        merchants=tuple(options.merchant),
        regions=tuple(options.region),
        gap_kinds=tuple(options.gap_kind),
        warm_only=options.warm_only,
        capture_pct=options.capture,
    )
    downloads.export_downloads(
        StoredMarts(Warehouse(spark, options.input)),
        Warehouse(spark, options.output),
        view,
    )


def _monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute metrics for the marts in the input folder and add them to the monitoring log."""
    warehouse = Warehouse(spark, options.input)
    if options.changed_only:
        _show(
            monitor.log_mart_changes(warehouse, options.run_time).orderBy(
                "run_at", ascending=False
            )
        )
    else:
        _show(monitor.monitor_marts(warehouse, options.run_time))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the benchmark history, for every month or just the given ones."""
    _show(
        revenue.benchmark_backfill(spark, options.input, options.output, options.month)
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream Parquet files from a folder, either at an interval or until all available files are processed."""
    job = STREAMS[options.job](
        Models.over(
            spark, options.input, options.output, _load_settings(spark, options)
        )
    )
    job.start(
        options.arrivals, options.every, options.files_per_batch
    ).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query by name and write the result if an output folder is given."""
    query = all_queries()[options.name]
    settings = _load_settings(spark, options)
    available_kwargs = {
        "output_dir": options.output,
        "warehouse_dir": options.warehouse,
        "registry_file": options.registry,
        "settings": replace(settings, run_time=settings.run_time or options.run_time),
    }
    kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    if (
        options.settings or options.text_model or options.registry or options.seeds
    ) and "settings" not in kwargs:
        raise GapAtlasError(f"The query {options.name} takes no settings.")
    if options.warehouse and "warehouse_dir" not in kwargs:
        raise GapAtlasError(
            f"The query {options.name} does not answer from stored marts."
        )
    result = query(spark, options.input, **kwargs)
    if options.output and "output_dir" not in kwargs:
        result = Warehouse(spark, options.output).replace(options.name, result)
    _show(result)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="gapatlas", description="Market coverage analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    now = datetime.now(UTC).replace(microsecond=0)

    def add_command(
        name: str, handler, output: bool = True, settings: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument("--input", required=True, help="folder to read from")
        if output:
            sub.add_argument("--output", required=True, help="folder to write to")
        if settings:
            sub.add_argument(
                "--settings",
                type=Path,
                help="JSON file with fields of Settings to override",
            )
            sub.add_argument(
                "--seeds",
                help="folder of hand-kept CSV files; default: the input folder",
            )
            sub.add_argument(
                "--registry", help="CSV seed of the sources that are licensed"
            )
            sub.add_argument(
                "--text-model",
                metavar="MODULE:FUNCTION",
                help="function from prompt to reply",
            )
            sub.add_argument(
                "--model-tasks",
                type=int,
                default=8,
                help="how many tasks call it at once",
            )
        return sub

    sub = add_command("weekly-build", _run_weekly_build, settings=True)
    sub.add_argument(
        "--run-time", type=datetime.fromisoformat, default=now, help="default: now"
    )
    sub.add_argument(
        "--strict",
        action="store_true",
        help="stop what depends on a table that fails a test",
    )

    sub = add_command("intelligence-report", _build_intelligence_report, settings=True)
    sub.add_argument(
        "--as-of", type=date.fromisoformat, default=now.date(), help="default: today"
    )
    sub.add_argument("--lookback-months", type=int)

    sub = add_command("load-seeds", _load_seeds)
    sub.add_argument(
        "--seed",
        action="append",
        choices=seeds.LOADABLE_SEEDS,
        help="default: all but the country lookup",
    )

    add_command("validate", _validate)

    sub = add_command("refresh", _refresh)
    sub.add_argument("kind", choices=EVIDENCE_KINDS)
    sub.add_argument(
        "--file", help="one CSV file of candidates, instead of the candidates table"
    )

    sub = add_command("refresh-all", _refresh_all)
    sub.add_argument(
        "--file",
        action="append",
        default=[],
        help="default: the CSV files in <input>/candidates",
    )
    sub.add_argument(
        "--numbered-per-file",
        action="store_true",
        help="each file has its own ids; they apply in turn",
    )

    sub = add_command("edit-seeds", _edit_seeds)
    sub.add_argument("--seeds", required=True, help="folder of the seed files")
    sub.add_argument(
        "--edited",
        help="folder for the edited files, which may be the same; without it, a preview",
    )
    sub.add_argument(
        "--file",
        action="append",
        default=[],
        help="CSV file of candidates, instead of their table",
    )

    add_command("discover-stores", _discover_stores, settings=True)

    sub = add_command("export", _export)
    sub.add_argument("--merchant", action="append", default=[])
    sub.add_argument("--region", action="append", default=[])
    sub.add_argument("--gap-kind", action="append", default=[], choices=GAP_KINDS)
    sub.add_argument("--warm-only", action="store_true")
    sub.add_argument("--capture", type=int, default=25, choices=CAPTURE_SCENARIOS)

    sub = add_command("monitor", _monitor, output=False)
    sub.add_argument(
        "--changed-only",
        action="store_true",
        help="measure only the marts rewritten since the last run",
    )
    sub.add_argument(
        "--run-time", type=datetime.fromisoformat, default=now, help="default: now"
    )

    sub = add_command("backfill", _backfill)
    sub.add_argument(
        "--month",
        type=date.fromisoformat,
        action="append",
        default=[],
        help="any day of the month",
    )

    sub = add_command("stream", _run_stream, settings=True)
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument(
        "--arrivals", required=True, help="folder in which the files arrive"
    )
    sub.add_argument(
        "--every", help="interval such as '10 minutes'; without it, stop once caught up"
    )
    sub.add_argument("--files-per-batch", type=int)

    sub = add_command("query", _run_query, output=False, settings=True)
    sub.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    sub.add_argument("--output", help="folder to store the answer in")
    sub.add_argument(
        "--warehouse", help="answer a dashboard query from the marts stored there"
    )
    sub.add_argument(
        "--run-time", type=datetime.fromisoformat, default=now, help="default: now"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gapatlas").setLevel(logging.INFO)
    try:
        options.run(build_session(options.master), options)
    except GapAtlasError as error:
        print(f"gapatlas: {error}", file=sys.stderr)
        return 1
    return 0
