"""Weekly build: rebuild every table, run data quality tests, and update the coverage history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gapatlas.errors import QualityError
from gapatlas.operators.joins import union_all
from gapatlas.plans import checks
from gapatlas.plans.models import Models
from gapatlas.sources.concurrency import run_concurrently

log = logging.getLogger(__name__)

INPUT_TABLES = (
    "outlets",
    "outlet_revenue",
    "franchisees",
    "brand_rules",
    "country_regions",
    "country_units",
    "brand_totals",
)

# Tables to build or test, mapped to their upstream dependencies. Tables within a stage are independent.
BUILD_STAGES = (
    {
        "brand_rules": (),
        "brand_totals": (),
        "staged_outlets": (),
        "franchisee_evidence": (),
    },
    {"brand_resolution": ("staged_outlets", "brand_rules"), "external_footprint": ()},
    {
        "internal_footprint": ("brand_resolution",),
        "value_benchmark": ("brand_resolution",),
    },
    {
        "merchant_coverage": (
            "brand_totals",
            "internal_footprint",
            "external_footprint",
        ),
        "country_whitespace": (
            "internal_footprint",
            "value_benchmark",
            "external_footprint",
        ),
    },
    {
        "franchisee_leads": ("franchisee_evidence", "country_whitespace"),
        "coverage_history": ("merchant_coverage",),
    },
    {"merchant_briefings": ("merchant_coverage", "franchisee_leads")},
)
TEST_ONLY_TABLES = BUILD_STAGES[0]


def run_weekly_build(models: Models, strict: bool = False) -> DataFrame:
    """Build and test all tables, and return a report with one row per table and one per test.

    Violations are written to a table named after each test. In strict mode, each table is tested as
    soon as it is written; if it fails, downstream tables keep their previous version and the run
    ends with a ``QualityError``. An interrupted run is safe to restart.
    """
    models.inputs.require(*INPUT_TABLES)
    log.info("Building %s as of %s", models.warehouse.folder, models.run_time)
    checks.warn_on_rule_problems(models.publish("rule_problems"))
    tests = checks.weekly_build_checks()
    built: list[str] = []
    failed: list[str] = []
    skipped: list[str] = []

    for stage in BUILD_STAGES:
        skipped += [
            name
            for name, dependencies in stage.items()
            if set(dependencies) & {*failed, *skipped}
        ]
        ready = [name for name in stage if name not in skipped]
        if ready and stage is not TEST_ONLY_TABLES:
            models.publish(*ready)
            built += ready
        if strict:
            failed += [
                name for name in ready if not checks.passes_checks(models, name, tests)
            ]

    def run_test(name: str, test: list[checks.Check]) -> DataFrame:
        return models.warehouse.replace(name, checks.offences(models, test))

    runnable_tests = {
        name: [check for check in test if check.table not in skipped]
        for name, test in tests.items()
    }
    violation_dfs = run_concurrently(
        models.inputs.spark,
        {name: test for name, test in runnable_tests.items() if test},
        run_test,
    )
    if failed:
        raise QualityError(
            f"Tests failed on {failed}; not rebuilt: {skipped}. See {models.warehouse.folder}."
        )
    return _build_report({name: models.table(name) for name in built}, violation_dfs)


def _build_report(
    table_dfs: dict[str, DataFrame], violation_dfs: dict[str, DataFrame]
) -> DataFrame:
    row_count_dfs = (
        df.selectExpr(f"'{step}' AS step", f"'{kind}' AS kind", "count(*) AS row_count")
        for kind, steps in (("table", table_dfs), ("test", violation_dfs))
        for step, df in steps.items()
    )
    return union_all(row_count_dfs).withColumn(
        "status", expr("if(kind = 'table', 'OK', if(row_count = 0, 'PASS', 'FAIL'))")
    )
