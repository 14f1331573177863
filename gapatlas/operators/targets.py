"""Report fetch results for a manually maintained list of locator targets, including those never fetched."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gapatlas.operators.joins import lookup_join, union_all
from gapatlas.operators.locators import Hosts, classify_fetches
from gapatlas.operators.skew import skew_join
from gapatlas.operators.store_lists import count_stores
from gapatlas.sources.scratch import materialize

TARGET_KEY = ("merchant", "url", "scrape_method")


def get_latest_target_fetches(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one fetch log row per distinct target, with its URL's latest fetch (if any) and fetch count.

    The merchant and method come from the target, even if the URL was fetched for another merchant.
    The latest fetches are found without reading ``body``, so at most the required bodies are shuffled.
    """
    latest_by_url = pages.groupBy("url").agg(
        expr("count(*) AS fetches"),
        expr("max(struct(fetched_at, capture_id)) AS latest"),
    )
    distinct_targets = targets.selectExpr(
        *(f"nullif({column}, '') AS {column}" for column in TARGET_KEY)
    ).distinct()
    target_fetches = materialize(
        lookup_join(distinct_targets, latest_by_url, "url")
        .select(*TARGET_KEY, "fetches", "latest.*")
        .fillna({"fetches": 0})
    )
    responses = pages.select("capture_id", "http_status", "body")
    return union_all(
        [
            skew_join(responses, [target_fetches], "capture_id", "inner"),
            target_fetches.filter("capture_id IS NULL"),
        ]
    )


def classify_target_status(fetches: DataFrame, allowed_hosts: Hosts) -> DataFrame:
    """Assign a status to each row of ``get_latest_target_fetches``.

    The status is MARKER, RAW, STORE (with a store count), or the reason no page is available.
    """
    return count_stores(classify_fetches(fetches, allowed_hosts), "stores").selectExpr(
        *TARGET_KEY,
        "if(row_kind = 'ERROR', outcome, row_kind) AS status",
        "fetches",
        "capture_id",
        "fetched_at",
        "if(row_kind = 'STORE', stores, NULL) AS stores",
    )
