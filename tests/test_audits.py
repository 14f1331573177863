"""Revenue, rule and evidence audits on small synthetic datasets with hand-computed expected results."""

import csv
import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from gapatlas.errors import QualityError, SchemaError
from gapatlas.queries import crosssell, evidence, marts, outlets, quality, revenue
from gapatlas.settings import Settings
from gapatlas.sources.inputs import Inputs
from gapatlas.sources.registry import read_registry
from gapatlas.sources.warehouse import Warehouse
from tests.samples import (
    REGIONS,
    SAMPLE_TABLES,
    make_candidate,
    day,
    make_revenue_row,
    make_fetch,
    make_franchisee,
    make_outlet,
    make_rule,
    make_brand_totals,
    make_country_units,
)
from tests.support import collect_rows, write_inputs

REGISTRY_HEADER = "source_id,acquisition_tier,enabled,licence_required,approval_ref\n"


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    """Write the audit inputs. Amounts are powers of two, so each sum identifies the rows it includes."""
    return write_inputs(
        tmp_path_factory.mktemp("ledger"),
        country_regions=REGIONS,
        brand_rules=[
            *[make_rule("Acme", "%acme%")] * 2,
            make_rule("Bolt", "bolt", match_mode="word"),
            make_rule("*", "%valet%", "exclude"),
            make_rule("Acme", "%idle%", "exclude"),
        ],
        outlets=[
            *[make_outlet("own", "ACME")] * 2,
            make_outlet("shared", "Mall", customer_name="Acme & Bolt"),
            make_outlet("valet", "Acme Valet"),
            make_outlet("own", "Acme Valet", store="garage"),
            make_outlet("idle", "Bolt"),
            make_outlet("shut", "Bolt closed"),
            make_outlet("other", " Corner Shop "),
            make_outlet("other", "Kiosk"),
        ],
        outlet_revenue=[
            make_revenue_row("own", "2026-06", 1, product="Gateway"),
            make_revenue_row("own", "2025-07", 2, None),
            make_revenue_row("shared", "2026-03", 4, "Sudia", product="Gateway"),
            make_revenue_row("shared", "2026-05", 0, "Sudia", product="Gateway"),
            make_revenue_row("own", "2025-06", 8),
            make_revenue_row("valet", "2026-01", 16),
            make_revenue_row("other", "2026-01", 32),
            make_revenue_row("unknown", "2026-01", 64),
            make_revenue_row(None, "2027-01", 128),
            make_revenue_row("idle", "2026-01", None),
        ],
    )


def test_reconciliation_assigns_each_row_to_first_matching_bucket(spark, ledger):
    assert set(collect_rows(revenue.revenue_reconciliation(spark, ledger))) == {
        ("NO_UID", 1, 128, 0),
        ("OUTSIDE_WINDOW", 1, 8, 0),
        ("NO_AMOUNT", 1, 0, 0),
        ("UNKNOWN_OUTLET", 1, 64, 0),
        ("UNRESOLVED", 2, 48, 0),
        ("NO_COUNTRY", 1, 2, 0),
        ("SHARED", 2, 4, 8),
        ("SINGLE", 1, 1, 1),
    }


def test_null_country_rows_count_in_share_of_wallet_but_not_blended_benchmark(
    spark, ledger
):
    assert set(collect_rows(revenue.share_of_wallet(spark, ledger))) == {
        ("Acme", "Gateway", 5, 2, 5 / 7, 1.0),
        ("Acme", None, 2, 1, 2 / 7, 0.5),
        ("Bolt", "Gateway", 4, 1, 1.0, 1.0),
    }
    assert set(collect_rows(revenue.blended_benchmark(spark, ledger))) == {
        ("Acme", 5, 2, 2.5),
        ("Bolt", 4, 1, 4.0),
    }


def test_dormancy_threshold_is_inclusive_and_ignores_zero_revenue(spark, ledger):
    assert set(collect_rows(revenue.dormant_outlets(spark, ledger))) == {
        *(
            (merchant, "shared", "DORMANT", date(2026, 3, 1), 4)
            for merchant in ("Acme", "Bolt")
        ),
        ("Bolt", "idle", "NEVER_EARNED", None, 0),
    }
    assert collect_rows(
        revenue.dormant_outlets(spark, ledger, idle_months=4), "uid"
    ) == {"idle": 1}


def test_excluded_outlet_is_lost_only_if_no_other_pool_matches(spark, ledger):
    assert collect_rows(outlets.veto_impact(spark, ledger)) == {
        ("*", "ilike", "%valet%", None, "Acme", 2, 2, 1, 16): 1
    }


def test_pattern_tagging_ignores_exclusions_and_non_brand_names(spark, ledger):
    assert collect_rows(outlets.pattern_tagging(spark, ledger), "uid", "merchant") == {
        ("own", "Acme"): 3,
        ("valet", "Acme"): 1,
    }
    assert set(collect_rows(outlets.matcher_comparison(spark, ledger))) == {
        ("Acme", 1, 1, 1, 3, 4, 16),
        ("Bolt", 0, 3, 0, 0, 4, 0),
    }


def test_rule_audit_deduplicates_rules_and_includes_unused_rules(spark, ledger):
    assert collect_rows(
        outlets.rule_match_audit(spark, ledger), "pattern", "hit_records", "hit_outlets"
    ) == Counter(
        [("%acme%", 5, 3), ("bolt", 3, 3), ("%valet%", 2, 2), ("%idle%", 0, 0)]
    )


def test_unmatched_outlet_revenue_is_attributed_in_full_to_each_brand(spark, ledger):
    actual = collect_rows(outlets.unmatched_brand_revenue(spark, ledger))
    assert sorted(actual) == [
        (1, "corner shop", 1, 32),
        (2, "kiosk", 1, 32),
        (3, "acme valet", 1, 16),
    ]


def test_brand_corrections_require_exact_match_and_do_not_chain(spark, ledger):
    settings = Settings(
        brand_corrections={
            "Mall": "Kiosk",
            "Kiosk": "Stall",
            "Acme": "Never",
            "Bolt": "Bolt",
        }
    )
    corrected = outlets.brand_corrections(spark, ledger, settings).filter(
        "is_corrected"
    )
    assert set(collect_rows(corrected, "raw_brand", "brand")) == {
        ("Mall", "Kiosk"),
        ("Kiosk", "Stall"),
    }


def test_relationship_audit_checks_flags_against_active_outlets(spark, tmp_path):
    cases = [
        (make_franchisee(1, "Acme", "NL", "North Co", True), 1, 2, "CONFIRMED"),
        (make_franchisee(2, "Acme", "Isla", "North Co", True), 0, 2, "UNSUPPORTED"),
        (
            make_franchisee(3, "Acme", "GLOBAL", "north co", None),
            2,
            2,
            "UNFLAGGED_CLIENT",
        ),
        (make_franchisee(4, "Bolt", "Norland", "North Co"), 0, 2, "CLIENT_ELSEWHERE"),
        (make_franchisee(5, "Acme", "Norland", " "), 0, 0, "NO_RELATIONSHIP"),
    ]
    outlet_rows = [
        *[make_outlet("1", "Acme", account_name=" NORTH CO ")] * 2,
        make_outlet("2", "Acme", None, account_name="North Co"),
        make_outlet("3", "Acme closed", "Isla", account_name="North Co"),
        make_outlet("4", "Acme", account_name=""),
    ]
    data_dir = write_inputs(
        tmp_path,
        **{
            **SAMPLE_TABLES,
            "outlets": outlet_rows,
            "franchisees": [row[0] for row in cases],
        },
    )
    actual = collect_rows(
        marts.relationship_audit(spark, data_dir),
        "entry_id",
        "outlets_in_market",
        "outlets_anywhere",
        "finding",
    )
    assert sorted(actual) == [(row["entry_id"], *expected) for row, *expected in cases]


def test_research_backlog_lists_reasons_and_refresh_impact_previews_changes(
    spark, tmp_path
):
    country_units = [
        make_country_units(
            1, "Acme", "Norland", 12, source_tier=None, as_of_period="2024-12"
        ),
        make_country_units(2, "Acme", "Sudia", 8, source_tier="B", as_of_period="2025"),
        make_country_units(3, "Bolt", "Isla", 20, source_tier="C"),
    ]
    common_fields = {"kind": "country_units", "source_tier": "A"}
    candidates = [
        make_candidate(1, **common_fields, country="norland", external_units=" 22 "),
        make_candidate(
            2,
            **common_fields,
            country="Sudia",
            external_units="8",
            source_id="scraping",
        ),
        make_candidate(
            3,
            **common_fields,
            country="Isla",
            external_units="4",
            source_id="filings",
            granularity="country",
        ),
        make_candidate(
            4, **common_fields, merchant="Bolt", country="Isla", external_units="many"
        ),
    ]
    data_dir = write_inputs(
        tmp_path,
        **{**SAMPLE_TABLES, "country_units": country_units},
        evidence_candidates=candidates,
    )
    assert set(collect_rows(evidence.research_backlog(spark, data_dir))) == {
        ("Acme", "NORLAND", "WEAK_SOURCE", 1, 1, 500),
        ("Acme", "NORLAND", "STALE", 1, 1, 500),
        ("Bolt", "ISLA", "WEAK_SOURCE", 1, 0, 200),
        ("Bolt", "NORLAND", "UNSIZED", 1, 1, None),
    }
    assert set(collect_rows(evidence.refresh_impact(spark, data_dir))) == {
        ("Acme", "NORLAND", "CHANGED", 12, 22, 10, 20, 500, 1000),
        ("Acme", "SUDIA", "REMOVED", 8, None, 8, None, 400, None),
        ("Acme", "ISLA", "ADDED", None, 4, None, 4, None, 200),
    }


def test_groups_accounts_by_shared_terminals_and_non_blank_domains(spark, tmp_path):
    outlet_rows = [
        make_outlet(uid, None, account_id=account)
        for uid, account in (
            ("1", "b"),
            ("1", "c"),
            ("2", "c"),
            (None, "d"),
            (None, "e"),
        )
    ]
    domains = {"a": " X.example", "b": "x.EXAMPLE ", "d": " ", "e": ""}
    accounts = [
        {"account_id": account, "website_domain": domain}
        for account, domain in domains.items()
    ]
    actual = collect_rows(
        crosssell.account_groups(
            spark, write_inputs(tmp_path, outlets=outlet_rows, crm_accounts=accounts)
        )
    )
    assert sorted(actual) == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "a", 3, 2),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
    ]


def test_groups_terminals_into_sites_by_address_or_account_and_store(spark, tmp_path):
    outlet_rows = [
        make_outlet("1", "Acme", city="Oslé", address="1 Quay St."),
        make_outlet(
            "2", "Acme", city="OSLÉ", address="1, quay st", account_id="A", store="S-1"
        ),
        make_outlet("3", "Acme", account_id="A", store="s1"),
        make_outlet("4", "Acme", account_id="B", store="s1", address="1 Quay St."),
        make_outlet("5", "Acme", "Sudia", city="Oslé", address="1 Quay St."),
        make_outlet("0", "Acme closed", city="Oslé", address="1 Quay St."),
    ]
    sites = outlets.physical_sites(
        spark, write_inputs(tmp_path, **{**SAMPLE_TABLES, "outlets": outlet_rows})
    )
    actual = collect_rows(sites, "uid", "site_id", "site_terminals")
    assert sorted(actual) == [
        ("1", "1", 3),
        ("2", "1", 3),
        ("3", "1", 3),
        ("4", "4", 1),
        ("5", "5", 1),
    ]


def test_backtest_compares_net_wins_with_historical_gap(spark, tmp_path):
    later_load = {"loaded_at": day(5)}
    tables = {
        **SAMPLE_TABLES,
        "brand_rules": [
            *SAMPLE_TABLES["brand_rules"],
            make_rule("*", "%valet%", "exclude"),
        ],
        "outlets": [
            make_outlet("a1", "Acme"),
            make_outlet("a1", "Valet", **later_load),
            *(
                make_outlet(uid, "Acme", "Sudia", **later_load)
                for uid in ("s1", "s1", "s2")
            ),
        ],
        "outlet_revenue": [
            make_revenue_row("a1", "2025-12", 100),
            make_revenue_row("s1", "2026-01", 7, "Isla", **later_load),
        ],
    }
    assert set(
        collect_rows(
            marts.capture_backtest(spark, write_inputs(tmp_path, **tables), day(5))
        )
    ) == {
        ("Acme", "NORLAND", "DEPTH", 11, 275, 0, 1, -1 / 11, 0, 0),
        ("Acme", "SUDIA", "NEW_COUNTRY", 8, 200, 2, 0, 0.25, 25, 7),
        ("Bolt", "ISLA", "NEW_COUNTRY", 20, None, 0, 0, 0.0, 0, 0),
    }


def test_seed_checks_count_blanks_and_duplicate_keys_and_store_failing_rows(
    spark, tmp_path
):
    seeds = {
        **SAMPLE_TABLES,
        "country_units": [
            make_country_units(1, "Acme", "Norland", None, source_url=" "),
            make_country_units(2, "Acme", "Isla", 1, source_url=""),
        ],
        "country_regions": [REGIONS[0]] * 3,
        "franchisees": [],
    }
    candidates = [
        make_candidate(
            1, "country_units", country="Norland", external_units="3", source_tier="A"
        )
    ]
    results = quality.check_seeds(
        spark,
        write_inputs(tmp_path, **seeds, evidence_candidates=candidates),
        tmp_path / "out",
    )
    actual = collect_rows(results)
    assert actual.total() == 31
    assert {row[:-1] for row in actual if row[-1] == "FAIL"} == {
        ("current", "country_units", "external_units", "not_null", 2, 1),
        ("current", "country_units", "source_url", "not_null", 2, 1),
        ("refreshed", "country_units", "source_url", "not_null", 2, 1),
        ("current", "country_regions", "country", "unique", 3, 1),
    }
    violations = collect_rows(
        Warehouse(spark, tmp_path / "out").read("seed_offences"), "offending_row"
    )
    assert Counter(json.loads(row)["country"] for row in violations.elements()) == {
        "Norland": 1,
        "Isla": 2,
        "NORLAND": 3,
    }


def test_licence_audit_reports_source_status_from_registry_seed(spark, tmp_path):
    country_units = [
        make_country_units(1, "Acme", "Norland", 5, source_id="places"),
        *(
            make_country_units(2, "Acme", country, 1)
            for country in ("NL", "Isla", "isla", "n/a")
        ),
        make_country_units(3, "Acme", "Sudia", 7, source_id=None, granularity="region"),
    ]
    candidates = [
        make_candidate(1, "country_units", source_id="hearsay"),
        make_candidate(2, "franchisees", source_id="unseen"),
    ]
    tables = {
        "country_units": country_units,
        "evidence_candidates": candidates,
        "locator_pages": [make_fetch(1, "", source_id="places")],
    }
    (tmp_path / "source_registry.csv").write_text(
        f"{REGISTRY_HEADER}places,E,true,none,ok\nfilings,A,false,,\n"
    )
    assert set(
        collect_rows(
            evidence.source_licence_audit(
                spark, write_inputs(tmp_path, **{**SAMPLE_TABLES, **tables})
            )
        )
    ) == {
        ("places", "E", True, "none", "ok", "ADMITTED", 1, 5, 0, 0, 1),
        ("filings", "A", False, None, None, "BLOCKED", 4, 4, 1, 0, 0),
        (None, None, None, None, None, "UNREGISTERED", 1, 7, 0, 0, 0),
        ("hearsay", None, None, None, None, "UNREGISTERED", 0, 0, 0, 1, 0),
    }


@pytest.mark.parametrize(
    "rows",
    [",A,true,,", "a,A,true,,\na,B,false,,", "a,A,,,", "a,F,true,,", "a,,true,,"],
)
def test_rejects_invalid_registry(spark, tmp_path, rows):
    (tmp_path / "registry.csv").write_text(f"{REGISTRY_HEADER}{rows}\n")
    with pytest.raises(QualityError):
        read_registry(spark, tmp_path / "registry.csv")


def test_file_refresh_reports_each_batch_and_writes_seeds_and_changes(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        **{**SAMPLE_TABLES, "brand_totals": [make_brand_totals("Acme", 20, 2)]},
    )
    header = "candidate_id,batch_id,kind,merchant,unit_type,source_url,as_of_period,source_tier"
    rows = [
        "5,1,brand_totals,Acme,shops",
        "4,4,brand_totals,Bolt,",
        "3,3,brand_totals,Bolt,",
        "1,1,brand_totals,Acme,shops",
    ]
    candidates_dir = tmp_path / "candidates"
    candidates_dir.mkdir()

    def write_candidates(
        filename: str, columns: str, lines: list[str], suffix: str = ""
    ) -> None:
        (candidates_dir / filename).write_text(
            "\n".join(
                [
                    columns,
                    *(
                        f"{line},https://ir.acme.example/report,2026,A{suffix}"
                        for line in lines
                    ),
                ]
            )
        )

    write_candidates("other.csv", header, ["2,3,rumours,Acme,"])
    write_candidates("totals.csv", f"{header},country", rows, ",Isla")
    with pytest.raises(SchemaError, match="country"):
        evidence.evidence_refresh(spark, data_dir, data_dir)

    write_candidates("totals.csv", header, rows)
    assert set(collect_rows(evidence.evidence_refresh(spark, data_dir, data_dir))) == {
        ("brand_totals", 1, "MERGED", 2, 0, 0, 1, 1, 2),
        ("brand_totals", 3, "REJECTED", 1, 0, 0, 0, 0, 1),
        ("brand_totals", 4, "MERGED", 1, 0, 1, 0, 0, 2),
        ("rumours", 3, "REJECTED", 1, 1, 0, 0, 0, None),
    }
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.read("brand_totals_changes").selectExpr(
        "change", "before.merchant", "after.unit_type"
    )
    assert set(collect_rows(changes)) == {
        ("UPDATED", "Acme", "shops"),
        ("ADDED", None, None),
    }
    assert Inputs(spark, data_dir)["brand_totals"].count() == 2
    part_files = sorted(Path(warehouse.location("brand_totals_csv")).glob("*.csv"))
    assert [
        row["merchant"]
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ] == ["Acme", "Bolt"]
