"""Test suggested brand corrections against brute-force scoring of all unmatched and known name pairs."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from gapatlas.functions.similarity import jaro_winkler_score
from gapatlas.operators.corrections import suggest_corrections
from gapatlas.operators.staging import correct_brands
from gapatlas.queries.outlets import suggested_corrections
from gapatlas.sources.csv_files import write_csv
from gapatlas.sources.lookups import CORRECTIONS
from tests.samples import make_outlet, make_rule
from tests.support import collect_rows, table
from tests.test_resolution import reference_rule_matches

RULES = [
    make_rule("Acme", "%acme coffee%", country_scope="Norland"),
    make_rule("Bolt", "%bolt hotel%"),
    make_rule("*", "%acme coffer%", "exclude"),
]


def reference_suggestions(
    brands: list[str | None], rules: list[dict], min_score: int
) -> Counter:
    spellings = defaultdict(Counter)
    for brand in brands:
        if name := (brand or "").strip(" ").lower():
            spellings[name][brand] += 1
    known, unmatched = [], []
    for name, counts in spellings.items():
        matched_rules = [
            rule
            for rule in rules
            if reference_rule_matches(
                name, None, rule["match_mode"], rule["pattern"], None
            )
        ]
        excluded = {
            rule["merchant"] for rule in matched_rules if rule["rule_type"] == "exclude"
        }
        merchants = {rule["merchant"] for rule in matched_rules} - excluded
        if not matched_rules:
            unmatched.append(name)
        elif len(merchants) == 1 and "*" not in excluded:
            known.append(
                (
                    name,
                    -counts.total(),
                    min(counts, key=lambda spelling: (-counts[spelling], spelling)),
                    *merchants,
                )
            )
    suggestions = Counter()
    for name in unmatched:
        neg_score, _, brand, merchant = min(
            (-jaro_winkler_score(name, known_name), *tiebreakers)
            for known_name, *tiebreakers in known
        )
        if -neg_score >= min_score:
            suggestions.update(
                (raw, brand, merchant, -neg_score, count)
                for raw, count in spellings[name].items()
            )
    return suggestions


@pytest.mark.parametrize("min_score", [95, 80])
def test_suggestions_match_brute_force_reference(spark, sample_tables, min_score):
    data_dir = sample_tables / "sf0.01"
    brands = pq.read_table(data_dir / "outlets.parquet")["brand"].to_pylist()
    expected = reference_suggestions(
        brands, pq.read_table(data_dir / "brand_rules.parquet").to_pylist(), min_score
    )
    assert len(expected) > 10
    assert (
        collect_rows(suggested_corrections(spark, str(data_dir), min_score)) == expected
    )


def test_accepted_suggestions_load_as_corrections_and_are_not_suggested_again(
    spark, tmp_path
):
    known = [
        "Acme Coffee",
        "Acme Coffee",
        "ACME COFFEE ",
        "Bolt Hotel A",
        "Bolt Hotel B",
        "Bolt Hotel B",
    ]
    ignored = [
        "Acme Coffer",
        "Acme Coffee Bolt Hotel",
        "Acme Cofee Bolt Hotl",
        "Corner shop",
        " ",
        None,
    ]
    misspelt = ["Acme Cofee", "Acme Cofee", " acme cofee", "Bolt Hotle C"]
    outlets = table(
        spark,
        "outlets",
        [make_outlet("1", brand) for brand in (*known, *ignored, *misspelt)],
    )
    rules = table(spark, "brand_rules", RULES)
    suggestions = suggest_corrections(
        outlets, rules, CORRECTIONS.of_rows(spark, []), 92
    )
    assert set(collect_rows(suggestions.drop("similarity"))) == {
        ("Acme Cofee", "Acme Coffee", "Acme", 2),
        (" acme cofee", "Acme Coffee", "Acme", 1),
        ("Bolt Hotle C", "Bolt Hotel B", "Bolt", 1),
    }

    write_csv(suggestions.select("raw_brand", "brand"), f"{tmp_path}/corrections.csv")
    accepted = CORRECTIONS.read(spark, f"{tmp_path}/corrections.csv")
    assert collect_rows(
        correct_brands(outlets, accepted).filter("is_corrected"), "raw_brand"
    ) == Counter(misspelt)
    assert suggest_corrections(outlets, rules, accepted, 92).isEmpty()


def test_no_suggestions_without_known_brands(spark):
    outlets = table(spark, "outlets", [make_outlet("1", "Acme")])
    no_corrections = CORRECTIONS.of_rows(spark, [])
    assert suggest_corrections(
        outlets, table(spark, "brand_rules"), no_corrections
    ).isEmpty()
