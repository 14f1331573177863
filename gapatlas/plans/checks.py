"""Data quality tests for the weekly build and the tables they apply to."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from gapatlas.operators import quality
from gapatlas.operators.candidates import SOURCE_TIERS
from gapatlas.operators.joins import union_all
from gapatlas.operators.leads import GAP_STATUSES, OPPORTUNITY_TYPES
from gapatlas.operators.markets import GAP_KINDS
from gapatlas.operators.matching import MATCH_MODES
from gapatlas.operators.resolution import RESOLUTION_METHODS, RULE_TYPES
from gapatlas.operators.rule_audit import find_exclusion_violations
from gapatlas.plans.models import Models

log = logging.getLogger(__name__)

# Either a list of accepted values or a function that returns them as a single-column DataFrame.
AcceptedValues = Sequence[str] | Callable[[Models], DataFrame]


def _get_merchants_with_totals(models: Models) -> DataFrame:
    wildcard_merchant = models.inputs.spark.sql("SELECT '*' AS merchant")
    return (
        models.inputs["brand_totals"].select("merchant").unionByName(wildcard_merchant)
    )


REQUIRED_COLUMNS = {
    "staged_outlets": ("data_source",),
    "brand_resolution": ("merchant", "is_shared_location", "is_decommissioned"),
    "internal_footprint": ("merchant", "country"),
    "value_benchmark": ("merchant", "country"),
    "external_footprint": ("merchant", "country", "source_url"),
    "country_whitespace": ("merchant", "country", "source_url"),
    "merchant_coverage": ("merchant", "source_url"),
    "franchisee_leads": ("merchant", "operator_name", "source_url", "priority_rank"),
    "merchant_briefings": ("merchant",),
}

UNIQUE_KEYS = (
    ("external_footprint", ("merchant", "country")),
    ("country_whitespace", ("merchant", "country")),
    ("merchant_coverage", ("merchant",)),
    ("franchisee_leads", ("priority_rank",)),
    ("franchisee_leads", ("merchant", "country", "operator_name")),
)

ACCEPTED_VALUES: Mapping[tuple[str, str], AcceptedValues] = {
    ("brand_rules", "rule_type"): RULE_TYPES,
    ("brand_rules", "match_mode"): MATCH_MODES,
    ("brand_rules", "merchant"): _get_merchants_with_totals,
    ("brand_totals", "source_tier"): SOURCE_TIERS,
    ("external_footprint", "source_tier"): SOURCE_TIERS,
    ("brand_resolution", "resolution_method"): RESOLUTION_METHODS,
    ("country_whitespace", "gap_kind"): GAP_KINDS,
    ("franchisee_leads", "gap_status"): GAP_STATUSES,
    ("franchisee_leads", "opportunity_type"): OPPORTUNITY_TYPES,
}


@dataclass(frozen=True)
class Check:
    """A data quality check on a single table. A test consists of one or more checks."""

    table: str
    offences: Callable[[Models], DataFrame]


def _make_table_check(operator: Callable[..., DataFrame], table: str, *args) -> Check:
    return Check(table, lambda models: operator(models.table(table), *args))


def not_null(
    required_columns: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> list[Check]:
    """Build checks that required columns contain no nulls."""
    return [
        _make_table_check(quality.null_counts, table, table, columns)
        for table, columns in required_columns.items()
    ]


def unique_key_checks(
    keys: Sequence[tuple[str, Sequence[str]]] = UNIQUE_KEYS,
) -> list[Check]:
    """Build checks that each key is unique within its table."""
    return [
        _make_table_check(quality.repeated_keys, table, table, key)
        for table, key in keys
    ]


def accepted_values_checks(
    accepted_values: Mapping[tuple[str, str], AcceptedValues] = ACCEPTED_VALUES,
) -> list[Check]:
    """Build checks that each column contains only its accepted values."""

    def find_violations(
        table: str, column: str, accepted: AcceptedValues, models: Models
    ) -> DataFrame:
        values = accepted(models) if callable(accepted) else accepted
        return quality.find_unaccepted_values(
            models.table(table), table, column, values
        )

    return [
        Check(table, partial(find_violations, table, column, values))
        for (table, column), values in accepted_values.items()
    ]


def provenance_checks() -> list[Check]:
    """Build checks that every published figure and franchisee row has a source and a date."""
    return [
        _make_table_check(
            quality.missing_provenance,
            "external_footprint",
            "external_footprint_missing_provenance",
        ),
        _make_table_check(
            quality.missing_provenance,
            "franchisee_evidence",
            "operator_map_missing_provenance",
        ),
    ]


def whitespace_valuation_checks() -> list[Check]:
    """Build checks that every gap satisfies the valuation invariants."""
    return [_make_table_check(quality.whitespace_violations, "country_whitespace")]


def exclusion_checks() -> list[Check]:
    """Build checks that no resolved outlet matches an exclude rule that should have removed it."""

    def find_violations(models: Models) -> DataFrame:
        violations = find_exclusion_violations(
            models.brand_resolution, models.inputs["brand_rules"]
        )
        return violations.selectExpr("'rules' AS matcher", "*")

    return [Check("brand_resolution", find_violations)]


def weekly_build_checks() -> dict[str, list[Check]]:
    """Return the weekly build's tests, keyed by the name of the table that stores their violations."""
    return {
        "check_not_null": not_null(),
        "check_unique": unique_key_checks(),
        "check_accepted_values": accepted_values_checks(),
        "check_provenance": provenance_checks(),
        "check_whitespace_invariants": whitespace_valuation_checks(),
        "check_exclusions": exclusion_checks(),
    }


def offences(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Union the violations from all checks in a test."""
    return union_all(check.offences(models) for check in checks)


def passes_checks(
    models: Models, table: str, tests: Mapping[str, Sequence[Check]]
) -> bool:
    """Return whether a table passes all checks that apply to it."""
    return all(
        check.offences(models).isEmpty()
        for checks in tests.values()
        for check in checks
        if check.table == table
    )


def warn_on_rule_problems(problems: DataFrame) -> None:
    """Log a warning if resolution ignored rules or found conflicting verticals for a merchant."""
    example = problems.first()
    if example:
        log.warning(
            "Some brand rules are faulty, such as %s. See the table rule_problems.",
            example.asDict(),
        )
