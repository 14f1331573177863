"""Business parameters for a run. Override them with ``dataclasses.replace`` or ``Settings(...)``."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date, datetime

from gapatlas.errors import GapAtlasError
from gapatlas.operators.locators import PageLimits
from gapatlas.operators.model_extraction import STUB_EXTRACTION_MODEL
from gapatlas.operators.products import Eligibility
from gapatlas.operators.text_model import STUB_BRIEFING_MODEL, TextModel

SOURCE_REGISTRY = {
    "filings": True,
    "registers": True,
    "directories": True,
    "places": False,
    "poi_market": False,
    "scraping": False,
}
FEED_TIERS = {"places": "B", "poi_market": "C"}

PRODUCT_FAMILIES = {
    "gateway": "Gateway",
    "gateway_web": "Gateway",
    "acquiring": "Acquiring",
    "taxfree": "Tax Free",
    "taxfree_legacy": "Tax Free",
    "pms": "PMS",
}

# Eligibility rationale for each product family. Property management (PMS) applies only to hotels.
_PRODUCT_NEEDS = {
    "Gateway": "takes card payments",
    "Acquiring": "needs an acquirer",
    "DCC": "serves foreign cardholders",
    "Tax Free": "sells to tourists",
    "PMS": "manages rooms",
}
PRODUCT_ELIGIBILITY = tuple(
    (
        Eligibility(vertical, family, True, f"{vertical}: {rationale}")
        if family != "PMS" or vertical == "Hospitality"
        else Eligibility(vertical, family, False, f"{vertical}: has no rooms")
    )
    for vertical in ("F&B", "Hospitality", "Retail")
    for family, rationale in _PRODUCT_NEEDS.items()
)

# Keywords in a terminal type name that identify its sales channel.
ONLINE_KEYWORDS = ("ecom", "e-com", "online", "web", "internet", "virtual", "moto")
IN_STORE_KEYWORDS = (
    "pos",
    "terminal",
    "chip",
    "contactless",
    "countertop",
    "portable",
    "mobile",
    "unattended",
)


@dataclass(frozen=True)
class Settings:
    """Run configuration. Jobs use no system clock or hidden constants, so inputs and settings determine the output."""

    # Timestamp written to briefings and new coverage history versions. Optional only for dry runs.
    run_time: datetime | None = None

    # The payment volume lookback window starts this many months before the as-of date.
    as_of: date = date(2026, 7, 1)
    lookback_months: int = 12

    # Evidence is accepted only if its source is enabled and, for location feeds, its tier is also enabled.
    source_registry: Mapping[str, bool] = field(default_factory=SOURCE_REGISTRY.copy)
    feed_tiers: Mapping[str, str] = field(default_factory=FEED_TIERS.copy)
    enabled_tiers: tuple[str, ...] = ("A",)

    # Host allowlist for pages. A leading dot matches all subdomains; None allows every host.
    allowed_hosts: tuple[str, ...] | None = None

    # Size limits for page parsing and for a briefing's location list. None means unlimited.
    page_limits: PageLimits = PageLimits()
    location_list_chars: int | None = None

    # Number of state store partitions, fixed when a stream first starts. None uses the session's shuffle
    # partitions, capped at the core count on a single machine because each partition adds a commit per micro-batch.
    state_partitions: int | None = None

    # Match statuses that classify a discovered store as unserved.
    gap_statuses: tuple[str, ...] = ("UNMATCHED",)

    # Warehouse directory of a store discovery run. If set, location matching uses its list, not just parsed stores.
    discovery_dir: str | None = None

    product_families: Mapping[str, str] = field(default_factory=PRODUCT_FAMILIES.copy)

    # Directory of manually maintained CSV seeds; defaults to the input directory. Its eligibility.csv, channels.csv
    # and corrections.csv override the four settings below, as do tables loaded from such files.
    seed_dir: str | None = None
    product_eligibility: tuple[Eligibility, ...] = PRODUCT_ELIGIBILITY
    online_keywords: tuple[str, ...] = ONLINE_KEYWORDS
    in_store_keywords: tuple[str, ...] = IN_STORE_KEYWORDS
    brand_corrections: Mapping[str, str] = field(default_factory=dict)

    briefing_model: TextModel = STUB_BRIEFING_MODEL
    extraction_model: TextModel = STUB_EXTRACTION_MODEL

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Build settings from a JSON object of overrides to the defaults. Dates and timestamps use ISO 8601."""
        overrides = json.loads(text)
        unsupported_keys = set(overrides) - {
            setting.name for setting in fields(cls) if setting.type is not TextModel
        }
        if unsupported_keys:
            raise GapAtlasError(
                f"These settings cannot be set from a file: {sorted(unsupported_keys)}."
            )
        parsers = {
            "run_time": datetime.fromisoformat,
            "as_of": date.fromisoformat,
            "page_limits": lambda limits: PageLimits(**limits),
            "product_eligibility": lambda rows: tuple(
                Eligibility(**row) for row in rows
            ),
        }
        return cls(
            **{
                name: parsers[name](value) if name in parsers else value
                for name, value in overrides.items()
            }
        )


DEFAULTS = Settings()

# Business rules for the fictional provider in the example tables. No query uses them by default;
# ``queries.example_provider`` applies them.
EXAMPLE_PROVIDER = Settings(
    allowed_hosts=(".example",),
    page_limits=PageLimits(
        page_chars=500_000, stores_per_list=500, raw_chars=100_000, error_url_chars=200
    ),
    location_list_chars=500,
    brand_corrections={
        "Brevano Coffee": "Brelvano Coffee",
        "Brellvano Coffee": "Brelvano Coffee",
        "Brelvano Coffee": "Brelvano Coffee",
        "Ostilwane Hotels": "Ostrilwane Hotels",
        "Kazmmarel Optics": "Kazmarel Optics",
    },
)
