"""The provider's internal footprint: outlet, city and account counts per merchant and country."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MARKET = ("merchant", "vertical", "country")

# Maps each metric name to (column to count distinct values of, filter condition).
COUNTS = {
    "internal_stores": ("uid", "NOT is_decommissioned"),
    "former_stores": ("uid", "is_decommissioned"),
    "internal_cities": ("city", "NOT is_decommissioned"),
    "internal_accounts": ("account_id", "NOT is_decommissioned"),
    "gateway_stores": ("uid", "NOT is_decommissioned AND data_source = 'gateway'"),
    "acquiring_stores": ("uid", "NOT is_decommissioned AND data_source = 'acquiring'"),
    "taxfree_stores": ("uid", "NOT is_decommissioned AND data_source = 'taxfree'"),
    "stores_in_open_opportunity": (
        "uid",
        "NOT is_decommissioned AND opportunity_id IS NOT NULL",
    ),
    "shared_location_stores": ("uid", "NOT is_decommissioned AND is_shared_location"),
}
COUNT_BITS = {name: 1 << index for index, name in enumerate(COUNTS)}


def build_market_members(resolved: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot each record's outlet, city and account into ``member`` rows with a ``counts`` bitmask.

    ``counts`` has one bit per metric, as defined in ``COUNT_BITS``. The three columns use disjoint bits,
    so a city name that equals an outlet ID does not affect the counts. Null values are not counted.
    """
    bit_exprs_by_column: dict[str, list[str]] = {}
    for name, (column, condition) in COUNTS.items():
        bit_exprs_by_column.setdefault(column, []).append(
            f"if({condition}, {COUNT_BITS[name]}, 0)"
        )
    stack_args = ", ".join(
        f"coalesce({column}, ''), if({column} IS NULL, 0, {' + '.join(bit_exprs)})"
        for column, bit_exprs in bit_exprs_by_column.items()
    )
    return resolved.filter("country IS NOT NULL").selectExpr(
        *MARKET,
        *passthrough_columns,
        f"stack({len(bit_exprs_by_column)}, {stack_args}) AS (member, counts)",
    )


def internal_footprint(resolved: DataFrame) -> DataFrame:
    """Compute nine distinct counts per merchant and country. A shared outlet counts for each merchant.

    Nine ``count(DISTINCT ...)`` aggregates would expand every record nine times before the shuffle.
    Instead, each record produces three narrow rows, and the first shuffle key includes the member,
    so a skewed market is distributed across all partitions.
    """
    return (
        build_market_members(resolved)
        .groupBy(*MARKET, "member")
        .agg(expr("bit_or(counts) AS counts"))
        .groupBy(*MARKET)
        .agg(
            *(
                expr(f"count_if(counts & {bit} != 0) AS {name}")
                for name, bit in COUNT_BITS.items()
            )
        )
    )
