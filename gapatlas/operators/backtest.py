"""How the capture scenarios held up: the gaps of an earlier build against the stores won since."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gapatlas.functions.money import AMOUNT_TYPE
from gapatlas.operators.markets import CAPTURE_SCENARIOS, MARKET


def compute_store_movements(
    previous: DataFrame, current: DataFrame, outlet_revenue: DataFrame
) -> DataFrame:
    """Count active outlets won and lost per market between two resolved snapshots, and sum the revenue won."""

    def select_active_stores(resolved: DataFrame, is_current: bool) -> DataFrame:
        stores = resolved.filter("NOT is_decommissioned AND uid IS NOT NULL")
        return stores.select(*MARKET, "uid", lit(is_current).alias("is_current"))

    return (
        select_active_stores(previous, False)
        .union(select_active_stores(current, True))
        .groupBy(*MARKET, "uid")
        .agg(
            expr("bool_and(is_current) AS is_won"),
            expr("NOT bool_or(is_current) AS is_lost"),
        )
        .filter("is_won OR is_lost")
        .join(outlet_revenue, "uid", "left")
        .groupBy(*MARKET)
        .agg(
            expr("count_if(is_won) AS won_stores"),
            expr("count_if(is_lost) AS lost_stores"),
            expr("sum(if(is_won, revenue, NULL)) AS won_revenue"),
        )
    )


def backtest_gap_capture(
    previous_whitespace: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return each earlier gap with its net capture rate and the highest capture scenario reached."""
    scenario_cases = " ".join(
        f"WHEN 100 * (won_stores - lost_stores) >= {percent}BD * gap_units THEN {percent}"
        for percent in sorted(CAPTURE_SCENARIOS, reverse=True)
    )
    return (
        previous_whitespace.filter("gap_units > 0")
        .join(movements, MARKET, "left")
        .fillna(0, ["won_stores", "lost_stores"])
        .selectExpr(
            *MARKET,
            "gap_kind",
            "gap_units",
            "value_25pct",
            "won_stores",
            "lost_stores",
            "(won_stores - lost_stores) / gap_units AS capture_rate",
            f"CASE {scenario_cases} ELSE 0 END AS scenario_reached",
            f"CAST(coalesce(won_revenue, 0) AS {AMOUNT_TYPE}) AS won_revenue",
        )
    )
