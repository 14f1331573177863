"""Aggregate business metrics by any dimension reachable from their mart.

Each lead belongs to one market, and each market to one merchant. A metric is summed on its own mart and
inherits dimensions only through these many-to-one relationships, so joins never double-count a value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapatlas.operators.joins import lookup_join, union_all

# The dimensions owned by each mart, from coarsest to finest grain.
DIMENSIONS = {
    "merchant_coverage": ("merchant", "vertical", "operating_model"),
    "country_whitespace": ("country", "region", "is_whitespace", "source_tier"),
    "franchisee_leads": (
        "operator_name",
        "operator_role",
        "opportunity_type",
        "existing_relationship",
    ),
}

# Each metric is the sum of one column of one mart.
METRICS = {
    "total_served_stores": ("merchant_coverage", "served_stores"),
    "total_gap_units": ("country_whitespace", "gap_units"),
    "total_value_25": ("country_whitespace", "value_25pct"),
    "total_value_full": ("country_whitespace", "value_full"),
    "lead_value_25": ("franchisee_leads", "est_gap_value_25pct"),
}

# Maps each mart to its parent (the next coarser grain) and the join key.
_PARENT_MARTS = {
    "country_whitespace": ("merchant_coverage", ("merchant",)),
    "franchisee_leads": ("country_whitespace", ("merchant", "country")),
}


def get_reachable_dimensions(mart: str) -> tuple[str, ...]:
    """Return the dimensions that a mart's metrics can be grouped by."""
    inherited = (
        get_reachable_dimensions(_PARENT_MARTS[mart][0])
        if mart in _PARENT_MARTS
        else ()
    )
    return inherited + DIMENSIONS[mart]


def _with_dimensions(
    marts: Mapping[str, DataFrame], mart: str, select_exprs: Sequence[str]
) -> DataFrame:
    """Select ``select_exprs`` from a mart, along with its own dimensions and those joined from its parent marts."""
    if mart not in _PARENT_MARTS:
        return marts[mart].selectExpr(*DIMENSIONS[mart], *select_exprs)
    parent, parent_key = _PARENT_MARTS[mart]
    join_keys = [f"{parent}_{column}" for column in parent_key]
    join_key_exprs = [
        f"{column} AS {alias}" for column, alias in zip(parent_key, join_keys)
    ]
    selected = marts[mart].selectExpr(*DIMENSIONS[mart], *select_exprs, *join_key_exprs)
    return lookup_join(
        selected, _with_dimensions(marts, parent, join_key_exprs), join_keys
    ).drop(*join_keys)


def _group_metrics_by_mart(metrics: Sequence[str]) -> dict[str, dict[str, str]]:
    """Group the requested metrics by mart, mapping each metric to its select expression."""
    measures: dict[str, dict[str, str]] = {}
    for metric in metrics:
        if metric not in METRICS:
            raise ValueError(f"Unknown metric {metric}; choose from {list(METRICS)}.")
        mart, column = METRICS[metric]
        measures.setdefault(mart, {})[metric] = f"{column} AS {metric}"
    if not measures:
        raise ValueError("Ask for at least one metric.")
    return measures


def aggregate_metrics(
    marts: Mapping[str, DataFrame], metrics: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Sum ``metrics`` by ``dimensions``, returning one row per group and one column per metric."""
    facts = []
    for mart, measures in _group_metrics_by_mart(metrics).items():
        unreachable = [
            name for name in dimensions if name not in get_reachable_dimensions(mart)
        ]
        if unreachable:
            raise ValueError(
                f"{list(measures)} cannot be split by {unreachable} without counting twice."
            )
        facts.append(
            _with_dimensions(marts, mart, list(measures.values())).select(
                *dimensions, *measures
            )
        )
    return (
        union_all(facts)
        .groupBy(*dimensions)
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
    )


def aggregate_metrics_per_dimension(
    marts: Mapping[str, DataFrame], metrics: Sequence[str] = tuple(METRICS)
) -> DataFrame:
    """Sum each metric by each reachable dimension separately, in long format, using one pass per mart."""
    aggregates = []
    for mart, measures in _group_metrics_by_mart(metrics).items():
        dimensions = get_reachable_dimensions(mart)
        stack_args = ", ".join(f"'{name}', string({name})" for name in dimensions)
        aggregates.append(
            _with_dimensions(marts, mart, list(measures.values()))
            .selectExpr(
                *measures,
                f"stack({len(dimensions)}, {stack_args}) AS (dimension, dimension_value)",
            )
            .groupBy("dimension", "dimension_value")
            .agg(*(F.sum(metric).alias(metric) for metric in measures))
            .unpivot(
                ["dimension", "dimension_value"],
                list(measures),
                "metric",
                "metric_value",
            )
        )
    return union_all(aggregates).select(
        "metric", "dimension", "dimension_value", "metric_value"
    )
