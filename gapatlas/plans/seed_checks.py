"""Data quality tests for the manually maintained seeds, before and after the pending refresh."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from gapatlas.operators import quality
from gapatlas.operators.joins import union_all
from gapatlas.plans.evidence_refresh import preview_refreshed_seeds
from gapatlas.sources.concurrency import run_concurrently
from gapatlas.sources.inputs import Inputs
from gapatlas.sources.scratch import materialize
from gapatlas.sources.warehouse import Warehouse

VIOLATIONS_TABLE = "seed_offences"

# Seed name -> test name -> columns to test.
SeedTests = Mapping[str, Mapping[str, Sequence[str]]]

SEED_TESTS: SeedTests = {
    "brand_rules": {"not_null": ("merchant", "pattern")},
    "brand_totals": {
        "not_null": ("merchant", "source_url", "as_of_period"),
        "unique": ("merchant",),
    },
    "country_units": {
        "not_null": (
            "merchant",
            "country",
            "external_units",
            "source_url",
            "as_of_period",
        )
    },
    "franchisees": {"not_null": ("merchant", "country", "operator_name", "source_url")},
    "country_regions": {"not_null": ("country", "region"), "unique": ("country",)},
}


def check_seeds(
    inputs: Inputs, warehouse: Warehouse, tests: SeedTests = SEED_TESTS
) -> DataFrame:
    """Write the test violations and return one result per stage, seed, column and test. Seeds are not modified."""
    refreshed_dfs = {
        name: seed_df
        for name, seed_df in preview_refreshed_seeds(inputs).items()
        if name in tests
    }
    seeds_by_stage = {
        "current": {name: inputs.as_stored(name) for name in tests},
        "refreshed": run_concurrently(
            inputs.spark, refreshed_dfs, lambda _, seed_df: materialize(seed_df)
        ),
    }

    def apply_to_all_seeds(operator: Callable[..., DataFrame]) -> DataFrame:
        return union_all(
            operator(
                seed_df,
                [
                    (column, test)
                    for test, columns in tests[name].items()
                    for column in columns
                ],
            ).selectExpr(f"'{stage}' AS stage", f"'{name}' AS table_name", "*")
            for stage, seed_dfs in seeds_by_stage.items()
            for name, seed_df in seed_dfs.items()
        )

    warehouse.replace(VIOLATIONS_TABLE, apply_to_all_seeds(quality.seed_offences))
    return apply_to_all_seeds(quality.seed_test_results)
