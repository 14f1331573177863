"""Test sketches against exact results and evaluate trained models on held-out rows."""

import math
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from gapatlas.learning import (
    logistic,
    merchant_classifier,
    opportunity_wins,
    product_propensity,
    store_revenue,
)
from gapatlas.operators import sketches
from gapatlas.queries import predictions, revenue
from gapatlas.queries.statements import load_statement
from gapatlas.settings import PRODUCT_FAMILIES
from gapatlas.sources.inputs import Inputs
from gapatlas.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
    table,
    write_inputs,
)


@pytest.fixture(scope="module")
def data_dir(sample_tables):
    return str(sample_tables / "sf0.1")


def test_sketches_estimate_earning_stores_within_five_percent(spark, data_dir):
    expected = {
        row[:2]: row[2:]
        for row in run_sql(data_dir, load_statement("exact_earning_stores")).fetchall()
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(revenue.approx_earning_stores(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    assert all(
        actual[key] == pytest.approx(counts, rel=0.05, abs=2)
        for key, counts in expected.items()
    )


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark):
    markets = {
        str(size): sorted(
            Decimal((i * 7919) % 100_003 - 5000) / 100 for i in range(size)
        )
        for size in (1, 2, 10, 99, 30_000)
    }
    markets["beyond doubles"] = [
        Decimal("9999999999990000.97") + 1000 * step for step in range(3)
    ]
    rows = [
        ("Acme", country, amount)
        for country, amounts in markets.items()
        for amount in amounts
    ]
    stores = make_df(
        spark, "merchant string, country string, revenue decimal(38,2)", rows
    )
    actual = collect_rows(sketches.compute_store_revenue_quantiles(stores))
    assert len(actual) == len(markets)
    for _, country, size, *quantiles in actual:
        assert size == len(markets[country])
        assert quantiles == sorted(quantiles)
        for decile, amount in zip((1, 5, 9), quantiles):
            assert abs(
                markets[country].index(amount) + 1 - math.ceil(decile * size / 10)
            ) <= math.ceil(size / 100)


def test_classifier_is_accurate_and_saved_model_handles_misspellings(
    spark, data_dir, tmp_path
):
    scored = predictions.merchant_classifier(spark, data_dir, tmp_path)
    labels = run_sql(data_dir, load_statement("match_text_labels")).fetchall()
    assert_same_rows(collect_rows(scored, "match_text", "label").elements(), labels)
    rows = scored.toPandas()
    held_out = rows[rows.held_out]
    accuracy = (held_out.label == held_out.predicted_merchant).mean()
    assert 0.15 <= len(held_out) / rows.label.count() <= 0.25
    assert accuracy >= 0.9
    assert (
        rows.confidence.between(0, 1).all()
        and rows.predicted_merchant.isin(rows.label.dropna()).all()
    )

    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.read(
        "merchant_suggestions_quality"
    ).first().accuracy == pytest.approx(accuracy)
    misspelt = make_df(spark, "match_text string", [("brelvanno |  | ",)])
    predicted = merchant_classifier.predict_merchants(
        misspelt, warehouse.read("merchant_votes")
    )
    assert collect_rows(predicted, "predicted_merchant") == {"Brelvano Coffee": 1}


def test_win_model_meets_auc_threshold_on_held_out_opportunities(
    spark, data_dir, tmp_path
):
    scored = predictions.opportunity_win_model(spark, data_dir, tmp_path)
    rows = scored.toPandas()
    assert rows.win_probability.between(0, 1).all()
    assert (rows.groupby("account_id").held_out.nunique() == 1).all()
    labelled = rows.dropna(subset="label")
    assert 0.1 <= labelled.held_out.mean() <= 0.3
    held_out = labelled[labelled.held_out]
    won, lost = (
        held_out[held_out.label == label].win_probability.to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(won[:, None] - lost[None, :]).mean() + 1) / 2
    assert auc >= 0.68

    warehouse = Warehouse(spark, tmp_path)
    inputs = Inputs(spark, data_dir)
    assert warehouse.read(
        "win_probabilities_quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.001)
    rescored = opportunity_wins.predict_wins(
        opportunity_wins.build_opportunity_labels(inputs["crm_accounts"]),
        opportunity_wins.build_account_features(
            inputs["crm_accounts"], inputs["outlets"]
        ),
        logistic.load_model(warehouse, "win_model"),
    )
    assert collect_rows(rescored) == collect_rows(scored)


def test_account_train_test_split_is_stable_as_table_grows(spark):
    def get_held_out_ids(count: int) -> set[str]:
        accounts = [
            {"account_id": str(i), "opportunities": [{"opportunity_id": "o"}]}
            for i in range(count)
        ]
        features = opportunity_wins.build_account_features(
            table(spark, "crm_accounts", accounts), table(spark, "outlets")
        )
        return set(
            collect_rows(
                features.where("held_out AND int(account_id) < 30"), "account_id"
            )
        )

    assert get_held_out_ids(30) == get_held_out_ids(300) != set()


def test_propensity_model_outperforms_product_family_base_rates(
    spark, data_dir, tmp_path
):
    rows = predictions.product_propensity(spark, data_dir, tmp_path).toPandas()
    held_out = rows[rows.held_out]
    base_rates = held_out.product_family.map(
        rows[~rows.held_out].groupby("product_family").currently_uses.mean()
    )
    error, baseline = (
        ((predicted - held_out.currently_uses) ** 2).mean()
        for predicted in (held_out.propensity, base_rates)
    )
    assert 0.1 <= rows.held_out.mean() <= 0.3
    assert error <= 0.9 * baseline
    reported = Warehouse(spark, tmp_path).read("product_propensity_quality").first()
    assert tuple(reported) == pytest.approx((len(held_out), error, baseline))


def test_features_exclude_records_of_target_product_family(spark):
    records = [
        ("with", "gateway"),
        ("with", "gateway_web"),
        ("with", "pms"),
        ("without", "pms"),
    ]
    accounts = make_df(spark, "account_id string, data_source string", records)
    terminals = accounts.selectExpr(
        "*", "'Acme' AS merchant", "'Retail' AS vertical", "1 AS records"
    )
    features = product_propensity.build_account_product_features(
        terminals, PRODUCT_FAMILIES
    ).where("product_family = 'Gateway'")
    assert set(collect_rows(features, "account_id", "currently_uses")) == {
        ("with", True),
        ("without", False),
    }
    assert list(
        collect_rows(features.drop("account_id", "currently_uses", "held_out")).values()
    ) == [2]


def test_store_revenue_model_outperforms_median_baseline(spark, data_dir, tmp_path):
    rows = predictions.store_revenue_model(spark, data_dir, tmp_path).toPandas()
    assert np.isfinite(np.log(rows.predicted_per_store)).all()
    eval_rows = rows[(rows.revenue_stores >= 5) & (rows.observed_per_store > 0)]
    estimates = eval_rows.predicted_per_store, eval_rows.observed_per_store.median()
    error, baseline = (
        np.abs(np.log(estimate / eval_rows.observed_per_store)).mean()
        for estimate in estimates
    )
    assert error <= 0.8 * baseline
    reported = (
        Warehouse(spark, tmp_path).read("store_revenue_estimates_quality").first()
    )
    assert tuple(reported) == pytest.approx((len(eval_rows), error, baseline))


def test_market_revenue_does_not_leak_into_its_own_estimate(spark):
    def estimate(target_revenue: float):
        markets = product(range(1, 5), repeat=2)
        rows = [
            (f"m{a}", f"c{b}", 9, target_revenue if a == b == 1 else float(a * b))
            for a, b in markets
        ]
        benchmark = make_df(
            spark,
            "merchant string, country string, revenue_stores long, revenue_per_store double",
            rows,
        )
        published = make_df(spark, "merchant string, country string", [("m1", "c1")])
        return collect_rows(
            store_revenue.predict_store_revenue(published, benchmark),
            "predicted_per_store",
        )

    assert estimate(1.0) == estimate(1e9)


@pytest.mark.parametrize("outcome", [None, True])
def test_win_model_handles_missing_or_all_positive_labels(spark, tmp_path, outcome):
    opportunity = {"opportunity_id": "o", "is_closed": True, "is_won": outcome}
    accounts = [
        {"account_id": str(i), "opportunities": [opportunity, opportunity]}
        for i in range(5)
    ]
    scored = predictions.opportunity_win_model(
        spark, write_inputs(tmp_path, crm_accounts=accounts)
    )
    assert scored.where("win_probability BETWEEN 0 AND 1").count() == 5
