"""Input row factories and sample data for tests. All names, locations and URLs are fictional."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

LOADED_AT = datetime(2026, 1, 1, tzinfo=UTC)
CITATION_FIELDS = {
    "source_url": "https://ir.acme.example/report",
    "as_of_period": "2026",
}

REGIONS = [
    {
        "country": "NORLAND",
        "iso2": "NL",
        "region": "WEST",
        "tax_refund": True,
        "aliases": ["NL", "N.L."],
    },
    {
        "country": "SUDIA",
        "iso2": "SU",
        "region": "EAST",
        "tax_refund": False,
        "aliases": ["NL", "N/A"],
    },
    {"country": "ISLA", "iso2": "IS", "region": "ISLANDS"},
]


def day(day_of_month: int) -> datetime:
    return datetime(2026, 1, day_of_month, tzinfo=UTC)


def make_rule(merchant, pattern, rule_type="include", match_mode="ilike", **overrides):
    fields = {
        "merchant": merchant,
        "pattern": pattern,
        "rule_type": rule_type,
        "match_mode": match_mode,
    }
    return {"vertical": "Retail", **fields, **overrides}


def make_outlet(uid, brand, country="Norland", **overrides):
    return {
        "uid": uid,
        "brand": brand,
        "country": country,
        "data_source": "gateway",
        "loaded_at": LOADED_AT,
        **overrides,
    }


def make_revenue_row(uid, month, amount, country="Norland", **overrides):
    return {
        "uid": uid,
        "datemonth": month and date.fromisoformat(f"{month}-01"[:10]),
        "total_revenue": None if amount is None else Decimal(str(amount)),
        "country": country,
        "loaded_at": LOADED_AT,
        **overrides,
    }


def make_country_units(entry_id, merchant, country, unit_count, **overrides):
    fields = {
        "entry_id": entry_id,
        "merchant": merchant,
        "country": country,
        "external_units": unit_count,
    }
    return {
        **fields,
        "granularity": "country",
        "source_id": "filings",
        "source_tier": "A",
        **CITATION_FIELDS,
        **overrides,
    }


def make_brand_totals(merchant, unit_count, country_count, **overrides):
    fields = {
        "merchant": merchant,
        "brand_total_units": unit_count,
        "brand_total_countries": country_count,
    }
    return {**fields, "source_tier": "A", **CITATION_FIELDS, **overrides}


def make_franchisee(entry_id, merchant, country, name, is_client=False, **overrides):
    fields = {
        "entry_id": entry_id,
        "merchant": merchant,
        "country": country,
        "operator_name": name,
    }
    return {
        **fields,
        "existing_relationship": is_client,
        **CITATION_FIELDS,
        **overrides,
    }


def make_candidate(candidate_id, kind, batch_id=None, **overrides):
    fields = {
        "candidate_id": candidate_id,
        "batch_id": batch_id or candidate_id,
        "kind": kind,
    }
    return {
        **fields,
        "submitted_at": LOADED_AT,
        "merchant": "Acme",
        **CITATION_FIELDS,
        **overrides,
    }


def make_fetch(capture_id, body, **overrides):
    return {
        "capture_id": capture_id,
        "merchant": "Acme",
        "url": "https://stores.acme.example/all",
        "scrape_method": "API",
        "http_status": 200,
        "fetched_at": LOADED_AT,
        "body": (
            body
            if body is None or isinstance(body, str)
            else json.dumps(body, ensure_ascii=False)
        ),
        **overrides,
    }


# Valid sample data that passes all data quality tests.
SAMPLE_TABLES = {
    "country_regions": REGIONS,
    "brand_rules": [
        make_rule("Acme", "%acme%"),
        make_rule("Bolt", "bolt", match_mode="word"),
    ],
    "outlets": [
        make_outlet("a1", "Acme"),
        make_outlet("a2", "Acme", loaded_at=day(10)),
        make_outlet("a3", "Acme", "Sudia", customer_name="Acme CLOSED"),
        make_outlet("b1", "Bolt", "Sudia"),
    ],
    "outlet_revenue": [
        make_revenue_row("a1", "2026-06", 100),
        make_revenue_row("a2", "2026-05", 300),
        make_revenue_row("b1", "2026-06", 40, "Sudia"),
    ],
    "country_units": [
        make_country_units(1, "Acme", "Norland", 12),
        make_country_units(2, "Acme", "Sudia", 8),
        make_country_units(3, "Bolt", "Isla", 20),
    ],
    "brand_totals": [
        make_brand_totals("Acme", 20, 2),
        make_brand_totals("Bolt", 21, 4),
    ],
    "franchisees": [
        make_franchisee(1, "Acme", "Norland", "North Co", True),
        make_franchisee(2, "Bolt", "Isla", "Reef Ltd"),
        make_franchisee(3, "Bolt", "Norland", "North Co"),
    ],
}

_EDGE_CASE_BASE_ID = 9_000_000_000_000

# Edge-case rows to append to the generated tables.
EDGE_CASE_ROWS = {
    "country_regions": REGIONS,
    "brand_rules": [
        *[make_rule("Acme", "%ACME%")] * 2,
        make_rule("Acme", "a.c", "subbrand", "word", vertical="F&B"),
        make_rule("Acme", "%acme\\ x%", "exclude"),
        make_rule(
            "Bolt",
            "bolt",
            match_mode="leading",
            vertical=None,
            country_scope="norland|Sudia",
        ),
        make_rule("Bolt", "%b_lt%", "maybe"),
        make_rule("Bolt", "bolt", match_mode="regex", vertical=None),
        make_rule("*", "", "exclude", "ilike"),
    ],
    "outlets": [
        *[
            make_outlet(
                "x1",
                "Acme",
                city="Oslé",
                account_id="X",
                store="S-1",
                opportunity_id="",
            )
        ]
        * 3,
        make_outlet(
            "x1",
            "Other",
            city="Oslé",
            account_id="X",
            store="S-1",
            customer_name="test1",
        ),
        make_outlet(
            "x2",
            None,
            " nl (old) ",
            customer_name="bolt a.c",
            account_id="X",
            store="s1",
            city="",
        ),
        make_outlet("x3", "acme\\ x", account_id="Y"),
        make_outlet("x4", "Bolt\nbar", "Sudia", account_name=" North Co ", city="𝔘lm"),
        make_outlet(
            "'x'5", "Acme", "n/a", data_source="acquiring", account_name="north co"
        ),
        make_outlet("", "Acme", "Isla", data_source=None, account_id=""),
        make_outlet(None, "Acme", "Sudia", city="Bern"),
        make_outlet("x6", None, account_id="Z"),
    ],
    "outlet_revenue": [
        *[make_revenue_row("x1", "2026-06", "0.01")] * 2,
        make_revenue_row("x1", "2025-06-02", 7, "NL"),
        make_revenue_row("x2", "2026-01", "-5.55"),
        make_revenue_row("x2", None, 3),
        make_revenue_row("x3", "2026-02", 11, None),
        make_revenue_row("x4", "2026-03", None, "Sudia"),
        make_revenue_row("", "2026-03", 0, "Isla"),
        make_revenue_row(None, "2031-01", 1),
    ],
    "payment_volumes": [
        *(
            {
                "feed": "gateway",
                "location_no": "x1",
                "transaction_month": month,
                "amount": Decimal(10),
            }
            | {"terminal_type_name": "web pos terminal", "is_dcc": True}
            for month in (
                "202506",
                "202507",
                "202513",
                "202601\n",
                "２０２６０１",
                "999912",
                None,
            )
        ),
        {
            "feed": "gateway",
            "location_no": "x2",
            "transaction_month": "202601",
            "is_dcc_eligible": True,
        },
        {
            "feed": "acquiring",
            "merchant_id": "x5",
            "transaction_date": date(2025, 7, 1),
            "dcc_amount": Decimal(4),
        },
        {
            "feed": "other",
            "location_no": "x1",
            "transaction_month": "202601",
            "amount": Decimal(1),
        },
    ],
    "store_master": [
        *[{"feed": "gateway", "store_ref": "x1"}] * 2,
        *(
            {"feed": "taxfree", "store_ref": ref}
            for ref in ("-TRSx1-TRS", "x1-trs", "x1-T-TRSRS", "-TRS", None)
        ),
    ],
    "crm_accounts": [
        {
            "account_id": "X",
            "website_domain": " ODD.example",
            "opportunities": [None, {}],
        },
        {"account_id": "Y", "website_domain": "odd.example ", "opportunities": []},
        {"account_id": "Z", "website_domain": " "},
    ],
    "country_units": [
        make_country_units(
            _EDGE_CASE_BASE_ID + 1, "Acme", "NL", 5, source_name='Say "hi",\nplease'
        ),
        make_country_units(
            _EDGE_CASE_BASE_ID + 2,
            "Acme",
            "norland",
            6,
            source_url=" ",
            source_tier=None,
        ),
        make_country_units(
            _EDGE_CASE_BASE_ID + 3, "Acme", "norland", 0, source_id=None
        ),
        make_country_units(
            _EDGE_CASE_BASE_ID + 4, "Bolt", "Norland", 3, as_of_period=""
        ),
        make_country_units(_EDGE_CASE_BASE_ID + 5, "Bolt", "Global", 9),
        make_country_units(_EDGE_CASE_BASE_ID + 6, "Nobody", "Sudia", 9),
        make_country_units(
            _EDGE_CASE_BASE_ID + 7, "Acme", "Sudia", 2, source_name="", source_tier="a"
        ),
    ],
    "brand_totals": [
        make_brand_totals("Acme", 16, 0),
        make_brand_totals(" acme", None, None),
        make_brand_totals("Bolt", 0, 3, source_url=""),
    ],
    "franchisees": [
        make_franchisee(_EDGE_CASE_BASE_ID + 1, "Acme", "GLOBAL", "North Co", True),
        make_franchisee(_EDGE_CASE_BASE_ID + 2, "Bolt", "global", "North Co", None),
        make_franchisee(_EDGE_CASE_BASE_ID + 3, "Bolt", "Sudia", "north co "),
        make_franchisee(_EDGE_CASE_BASE_ID + 4, "Bolt", "various", "", True),
        make_franchisee(_EDGE_CASE_BASE_ID + 5, "Bolt", "Norland", ""),
        make_franchisee(_EDGE_CASE_BASE_ID + 6, "Nobody", "Sudia", "North Co"),
    ],
    "evidence_candidates": [
        make_candidate(
            _EDGE_CASE_BASE_ID + 1,
            "country_units",
            country="NORLAND\t",
            external_units="\xa07",
            source_tier="B",
        ),
        make_candidate(
            _EDGE_CASE_BASE_ID + 2,
            "country_units",
            country="Sudia",
            external_units="9" * 30,
            source_tier="B",
        ),
        make_candidate(
            _EDGE_CASE_BASE_ID + 3,
            "brand_totals",
            brand_total_units="many",
            source_tier=" C",
        ),
        *(
            make_candidate(
                _EDGE_CASE_BASE_ID + offset,
                "franchisees",
                country="",
                operator_name=None,
            )
            for offset in (4, 5)
        ),
        make_candidate(
            _EDGE_CASE_BASE_ID + 6,
            "franchisees",
            country="Isla",
            operator_name="Spoilt",
        ),
        make_candidate(
            _EDGE_CASE_BASE_ID + 7,
            "gossip",
            batch_id=_EDGE_CASE_BASE_ID + 6,
            merchant="*",
        ),
    ],
    "locator_pages": [
        make_fetch(
            _EDGE_CASE_BASE_ID + 1,
            [
                {
                    "country": "NL",
                    "city": "OSLE",
                    "address": "Quay",
                    "lat": 1,
                    "lng": 179.9999,
                },
                7,
                None,
            ],
        ),
        make_fetch(
            _EDGE_CASE_BASE_ID + 2,
            {
                "data": [
                    {
                        "country": "nl",
                        "street": {"z": 1, "a": [2]},
                        "lat": "1",
                        "lng": -179.9999,
                    }
                ]
            },
        ),
        make_fetch(
            _EDGE_CASE_BASE_ID + 3,
            [{"country": "Sudia", "town": "Berne"}],
            url="HTTP://U@X.EXAMPLE:80",
            source_id="places",
        ),
        make_fetch(
            _EDGE_CASE_BASE_ID + 4,
            [{"country": "Sudia", "town": "𝔘lms"}],
            merchant="Bolt",
        ),
        make_fetch(_EDGE_CASE_BASE_ID + 5, '{"stores": [{}]} and more'),
        make_fetch(_EDGE_CASE_BASE_ID + 6, "null"),
        make_fetch(_EDGE_CASE_BASE_ID + 7, [{}], url="https://evil.test/.example"),
        make_fetch(_EDGE_CASE_BASE_ID + 8, None, url="https://blank.example"),
    ],
}
