"""Parse the store-locator fetch log into pages, stores and store changes.

This module makes no network calls: the crawler fetches the pages, and its log is an input table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
)

from gapatlas.functions.text import composite_key, truncate_text
from gapatlas.operators.joins import union_all
from gapatlas.operators.ordering import with_previous_values
from gapatlas.operators.store_lists import (
    STORE_FIELDS,
    count_stores,
    explode_store_lists,
    parse_payloads,
)

_URL_HOST_PATTERN = r"(?i)\Ahttps?://(?:[^/?#]*@)?([^/?#:@\s]+)(?::[0-9]*)?(?:[/?#]|\z)"
_PAGE_COLUMNS = ("merchant", "url", "fetched_at", "source_tier", "source_id")

# Fetches that have no page by design and are not failures: the merchant's stores must come from a model.
HAS_NO_PAGE = "coalesce(url, '') = '' OR scrape_method = 'MODEL_ONLY'"

# Host allowlist, or None to allow all hosts.
Hosts = Sequence[str] | None


@dataclass(frozen=True)
class PageLimits:
    """Per-fetch size limits. None (the default) means unlimited; ``find_truncated_fetches`` reports the data lost."""

    # Longer bodies are truncated before parsing, which usually makes them unparseable.
    page_chars: int | None = None
    stores_per_list: int | None = None
    # Maximum lengths in the harvest table of an unparsed page and of the URL in an error message.
    raw_chars: int | None = None
    error_url_chars: int | None = None


UNLIMITED = PageLimits()


def _truncate_page_body(limits: PageLimits) -> Column:
    return truncate_text(coalesce("body", lit("")), limits.page_chars)


def _format_fetch_error(limits: PageLimits) -> Column:
    return concat(
        lit("ERROR: "),
        "outcome",
        lit(": "),
        truncate_text(col("url"), limits.error_url_chars),
    )


def is_allowed_url(allowed_hosts: Hosts) -> Column:
    """Check whether ``url`` is an HTTP(S) URL on an allowed host. Entries like ``.example`` match as suffixes."""
    host = lower(regexp_extract("url", _URL_HOST_PATTERN, 1))
    if allowed_hosts is None:
        return host != ""
    is_allowed = lit(False)
    for entry in map(str.lower, allowed_hosts):
        is_allowed |= host.endswith(entry) if entry.startswith(".") else host == entry
    return is_allowed


def get_fetch_outcome(allowed_hosts: Hosts) -> Column:
    """Return the outcome of a fetch log row: ``OK`` or the first applicable failure reason."""
    logged_outcome = expr("""CASE WHEN capture_id IS NULL THEN 'NotCaptured'
                WHEN http_status IS NULL THEN 'NoResponse'
                WHEN http_status >= 400 THEN 'HTTPError'
                ELSE 'OK' END""")
    return when(is_allowed_url(allowed_hosts), logged_outcome).otherwise(
        "HostNotAllowed"
    )


def get_latest_pages(
    requested_urls: DataFrame,
    pages: DataFrame,
    allowed_hosts: Hosts,
    limits: PageLimits = UNLIMITED,
) -> DataFrame:
    """Return the latest page, or an error message, for every requested or fetched ``url``."""
    fetches = pages.withColumn(
        "body",
        when(get_fetch_outcome(allowed_hosts) == "OK", _truncate_page_body(limits)),
    )
    latest_expr = (
        "max_by(struct(capture_id, http_status, body), struct(fetched_at, capture_id))"
    )
    return (
        union_all([fetches, requested_urls.select("url")])
        .filter("url != ''")
        .groupBy("url")
        .agg(expr(f"{latest_expr} AS fetch"))
        .select("url", "fetch.*")
        .withColumn("outcome", get_fetch_outcome(allowed_hosts))
        .withColumn(
            "content",
            when(col("outcome") == "OK", col("body")).otherwise(
                _format_fetch_error(limits)
            ),
        )
        .select("url", "outcome", "content")
    )


def classify_fetches(
    pages: DataFrame, allowed_hosts: Hosts, limits: PageLimits = UNLIMITED
) -> DataFrame:
    """Parse each fetch and add its ``row_kind``: MARKER (no page by design), ERROR, STORE or RAW."""
    is_api_page = expr("outcome = 'OK' AND scrape_method = 'API'")
    fetches = pages.withColumn("outcome", get_fetch_outcome(allowed_hosts))
    return parse_payloads(
        fetches.withColumn("payload", when(is_api_page, _truncate_page_body(limits)))
    ).selectExpr(
        "*",
        f"""CASE WHEN {HAS_NO_PAGE} THEN 'MARKER'
                WHEN outcome != 'OK' THEN 'ERROR'
                WHEN is_json THEN 'STORE'
                ELSE 'RAW' END AS row_kind""",
    )


def route_fetches(
    pages: DataFrame, allowed_hosts: Hosts, limits: PageLimits = UNLIMITED
) -> DataFrame:
    """Convert each fetch to one MARKER, ERROR or RAW row, or one STORE row per store, in a single scan."""
    row_kind = col("row_kind")
    content = (
        when(row_kind == "MARKER", expr("'MODEL_REQUIRED:' || merchant"))
        .when(row_kind == "ERROR", _format_fetch_error(limits))
        .when(
            row_kind == "RAW",
            truncate_text(_truncate_page_body(limits), limits.raw_chars),
        )
    )
    classified = (
        classify_fetches(pages, allowed_hosts, limits)
        .withColumn("raw_content", content)
        .drop("body")
    )
    return explode_store_lists(classified, limits.stores_per_list).filter(
        "row_kind != 'STORE' OR position IS NOT NULL"
    )


def build_harvest_table(
    pages: DataFrame, allowed_hosts: Hosts, limits: PageLimits = UNLIMITED
) -> DataFrame:
    """Build the harvest table of fetch results, recording bad pages as rows instead of failing the job."""
    return route_fetches(pages, allowed_hosts, limits).selectExpr(
        "capture_id",
        "position",
        "row_kind",
        "merchant",
        *STORE_FIELDS,
        "if(row_kind = 'MARKER', NULL, url) AS source_url",
        "raw_content",
    )


def locator_stores(
    pages: DataFrame, allowed_hosts: Hosts, limits: PageLimits = UNLIMITED
) -> DataFrame:
    """Extract the stores from successful API fetches, along with their fetch metadata."""
    payloads = (
        pages.filter("scrape_method = 'API' AND http_status < 400")
        .filter(is_allowed_url(allowed_hosts))
        .select(
            "capture_id", *_PAGE_COLUMNS, _truncate_page_body(limits).alias("payload")
        )
    )
    return (
        explode_store_lists(parse_payloads(payloads), limits.stores_per_list)
        .filter("position IS NOT NULL")
        .selectExpr("capture_id", "position", *_PAGE_COLUMNS, *STORE_FIELDS)
    )


def find_truncated_fetches(
    pages: DataFrame, allowed_hosts: Hosts, limits: PageLimits
) -> DataFrame:
    """Return the truncated fetches, with flags for the limits exceeded and counts of stores listed, kept and lost."""

    def exceeds_limit(column: str, limit: int | None) -> Column:
        return lit(False) if limit is None else col(column) > limit

    classified = count_stores(
        classify_fetches(pages, allowed_hosts, limits), "stores_found"
    )
    with_sizes = classified.withColumn(
        "body_chars", length(_truncate_page_body(UNLIMITED)).cast("bigint")
    )
    with_sizes = with_sizes.withColumn(
        "body_cut", exceeds_limit("body_chars", limits.page_chars)
    )
    full_payloads = with_sizes.withColumn(
        "payload", expr("if(body_cut AND scrape_method = 'API', body, NULL)")
    )
    with_counts = count_stores(
        parse_payloads(full_payloads), "stores_in_whole"
    ).withColumn("stores_listed", expr("if(body_cut, stores_in_whole, stores_found)"))
    flags = struct(
        exceeds_limit("stores_listed", limits.stores_per_list).alias("list_cut"),
        (
            (col("row_kind") == "RAW") & exceeds_limit("body_chars", limits.raw_chars)
        ).alias("raw_cut"),
    )
    has_page = col("row_kind").isin("STORE", "RAW")
    # Use a generator instead of a row filter: predicate pushdown would duplicate the parsing expressions.
    flags_if_truncated = F.filter(
        array(flags),
        lambda x: has_page & (col("body_cut") | x["list_cut"] | x["raw_cut"]),
    )
    return (
        with_counts.select(
            *pages.columns,
            "body_chars",
            "body_cut",
            inline(flags_if_truncated),
            "stores_listed",
            "stores_found",
        )
        .withColumn("stores_kept", least("stores_found", lit(limits.stores_per_list)))
        .selectExpr(
            "* EXCEPT (stores_found)",
            "greatest(stores_listed - stores_kept, 0) AS stores_lost",
        )
    )


def lost_stores(truncated_fetches: DataFrame) -> DataFrame:
    """Return the stores dropped from ``find_truncated_fetches`` rows, as ``locator_stores`` would without limits."""
    payloads = truncated_fetches.filter("stores_lost > 0").selectExpr(
        "capture_id", *_PAGE_COLUMNS, "stores_kept", "body AS payload"
    )
    stores = explode_store_lists(parse_payloads(payloads))
    return stores.filter("position > stores_kept").select(
        "capture_id", "position", *_PAGE_COLUMNS, *STORE_FIELDS
    )


def detect_locator_changes(stores: DataFrame) -> DataFrame:
    """Detect stores added or removed between consecutive captures of a locator.

    Fetches with no stores are ignored, so an outage is not reported as closures. The set of locations
    collected per capture is bounded by the size of one store list.
    """
    location_expr = "struct(lower(trim(coalesce(city, ''))) AS city, lower(trim(address)) AS address)"
    captures = (
        stores.groupBy("capture_id", "merchant", "url", "fetched_at")
        .agg(
            expr(
                f"collect_set(if(trim(address) != '', {location_expr}, NULL)) AS places"
            )
        )
        .withColumn("locator", composite_key("merchant", "url"))
    )
    changes_expr = """stack(2,
        'OPENED', array_except(places, previous_places),
        'CLOSED', array_except(previous_places, places)) AS (change, changed)"""
    return (
        with_previous_values(
            captures, "locator", ["fetched_at", "capture_id"], ["places"]
        )
        .selectExpr("capture_id", "merchant", "url", "fetched_at", changes_expr)
        .selectExpr(
            "capture_id", "merchant", "url", "fetched_at", "inline(changed)", "change"
        )
    )
