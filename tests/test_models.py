"""Tests for the models on held-out dates and sales, and with insufficient training data."""

import json
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from stagebook import Tables, open_tables
from stagebook.models import attendance, loss_risk, queries
from stagebook.models.effects import AdditiveEffects
from tests.messy import generate_messy_tables
from tests.support import bag, run_sql, get_reference_sql, write_source


def get_expected_rows(source_dir, query_name):
    return run_sql(
        source_dir, get_reference_sql(queries.attendance_forecast, query_name)
    )[1]


def metrics(target, model_name):
    return json.loads((target / model_name / "_metrics.json").read_text())


def test_additive_effects_recover_additive_function(spark):
    train_df = spark.range(60).selectExpr(
        "id % 3 AS a", "id % 4 AS b", "10.0d * (id % 3) + id % 4 AS y"
    )
    model = AdditiveEffects.fit(train_df, "y", [("a",), ("b",)], shrinkage=0.0)
    assert all(
        row.guess == pytest.approx(row.y, abs=1e-9)
        for row in model.predict(train_df, "guess").collect()
    )
    assert (
        model.predict(spark.sql("SELECT 9L AS a, 9L AS b"), "guess").first().guess
        == 11.5
    )


def test_forecast_outperforms_baseline(spark, sample_dir, tmp_path):
    forecast = queries.attendance_forecast(
        spark, sample_dir, target=str(tmp_path)
    ).collect()
    seats_sold = {
        row[:5]: row[5] for row in get_expected_rows(sample_dir, "performance_outcomes")
    }
    train_keys = [key for key in seats_sold if key[0].year < 2021]
    load_factor = sum(seats_sold[key] for key in train_keys) / sum(
        key[4] for key in train_keys
    )
    ((mean_price,),) = run_sql(
        sample_dir, "SELECT avg(price_ticket) FROM ticket_show WHERE year(dat) < 2021"
    )[1]
    assert sorted(row[:5] for row in forecast) == sorted(seats_sold.keys() - train_keys)
    for row in forecast:
        assert 0 <= row.predicted_seats <= row.hall_capacity
        assert row.expected_revenue == pytest.approx(
            row.predicted_seats * mean_price, rel=1e-12
        )
    holdout = [row for row in forecast if row.dat.year == 2021]
    model_error = np.mean(
        [abs(row.predicted_seats - seats_sold[row[:5]]) for row in holdout]
    )
    baseline_error = np.mean(
        [abs(row.hall_capacity * load_factor - seats_sold[row[:5]]) for row in holdout]
    )
    assert model_error < 0.7 * baseline_error
    expected = {
        "performances": len(holdout),
        "model_error": model_error,
        "baseline_error": baseline_error,
    }
    assert metrics(tmp_path, "attendance_forecast") == pytest.approx(expected)


def test_loss_probabilities_have_high_auc_and_are_calibrated(
    spark, sample_dir, tmp_path
):
    predictions = queries.host_loss_risk(
        spark, sample_dir, target=str(tmp_path)
    ).collect()
    outcomes = get_expected_rows(sample_dir, "performance_outcomes")
    labels = {
        row[:5]: row[6] for row in outcomes if row[2] != row[3] and row[6] is not None
    }
    assert sorted(row[:5] for row in predictions) == sorted(
        key for key in labels if key[0].year >= 2021
    )
    assert all(0 <= row.loss_probability <= 1 for row in predictions)
    holdout = [
        (row.loss_probability, labels[row[:5]])
        for row in predictions
        if row.dat.year == 2021
    ]
    auc = np.mean(
        [
            (p > q) + (p == q) / 2
            for p, p_label in holdout
            if p_label
            for q, q_label in holdout
            if not q_label
        ]
    )
    assert auc > 0.85
    assert abs(np.mean([probability - label for probability, label in holdout])) < 0.1
    assert metrics(tmp_path, "host_loss_risk")["area_under_roc"] == pytest.approx(auc)


@pytest.mark.parametrize(
    "model", [attendance.attendance_forecast, loss_risk.host_loss_risk]
)
def test_no_data_leakage_from_seats_on_or_after_cutoff(spark, messy_dir, model):
    tables = open_tables(spark, messy_dir)
    cutoff = date(2021, 1, 1)
    truncated_tables = Tables.of(
        representation=tables.representation,
        ticket_show=tables.ticket_show.where("year(dat) < 2021"),
    )
    full_preds, truncated_preds = (
        {row[:5]: row[5] for row in model(inputs, cutoff).collect()}
        for inputs in (tables, truncated_tables)
    )
    assert full_preds and full_preds == pytest.approx(truncated_preds)


def test_models_return_defaults_without_training_data(spark, tmp_path):
    performances = [
        ("2021-05-01", 1, 1, 2, capacity, None, None, price)
        for capacity, price in [(50, 100), (0, 0), (-3, 5)]
    ]
    source = write_source(tmp_path, representation=performances)
    assert [
        row.predicted_seats
        for row in queries.attendance_forecast(spark, source).collect()
    ] == [0, 0, 0]
    assert [
        row.loss_probability for row in queries.host_loss_risk(spark, source).collect()
    ] == [0.5, 0.5, 0.5]


def test_recommendations_outperform_popularity_baseline(spark, sample_dir, tmp_path):
    recommendations = queries.show_recommendations(
        spark, sample_dir, target=str(tmp_path)
    ).collect()
    holdout = set(
        run_sql(
            sample_dir,
            "SELECT id_customer, id_show, id_theater_company FROM ticket_feed",
        )[1]
    )
    baseline = get_expected_rows(sample_dir, "most_popular_unseen_shows")
    hits = len(
        holdout
        & {
            (row.id_customer, row.id_show, row.id_theater_company)
            for row in recommendations
        }
    )
    baseline_hits = len(holdout & set(baseline))
    assert len(recommendations) == len(baseline)
    assert hits > 2 * baseline_hits
    assert metrics(tmp_path, "show_recommendations") == {
        "model_hits": hits,
        "baseline_hits": baseline_hits,
    }


def test_top_k_candidate_pruning_matches_exhaustive_scoring(
    spark, tmp_path, as_if_huge
):
    tables = generate_messy_tables(seed=4)
    season = [row for row in tables["representation"] if row["dat"].year == 2022]
    candidates = {(row["id_show"], row["id_theater_company"]) for row in season}
    all_but_one_show = [
        {"id_show": show, "id_theater": company}
        for show, company in sorted(candidates)[1:]
    ]
    tables["tickets"] += [
        show | {"id_ticket": 999, "price_ticket": 1, "id_customer": 500}
        for show in all_but_one_show
    ]
    source = write_source(tmp_path, **tables)

    seen_shows = defaultdict(set)
    total_capacity = Counter()
    for ticket in tables["tickets"]:
        seen_shows[ticket["id_customer"]].add((ticket["id_show"], ticket["id_theater"]))
    for row in season:
        total_capacity[
            row["id_theater_hall"], (row["id_show"], row["id_theater_company"])
        ] += max(row["hall_capacity"], 0)
    popularity_ranking = sorted(
        candidates,
        key=lambda show: (-sum(show in shows for shows in seen_shows.values()), show),
    )
    shares = get_expected_rows(source, "hall_shares")

    def score(customer, show):
        hall_shares = {
            hall: share
            for customer_id, hall, share in shares
            if customer_id == customer
        }
        hall_scores = [
            share * total_capacity[hall, show]
            for hall, share in hall_shares.items()
            if (hall, show) in total_capacity
        ]
        return max(hall_scores, default=-1 - popularity_ranking.index(show))

    expected = [
        (customer, rank, *show)
        for customer, shows in seen_shows.items()
        for rank, show in enumerate(
            sorted(candidates - shows, key=lambda show: (-score(customer, show), show))[
                :2
            ],
            1,
        )
    ]
    assert bag(queries.show_recommendations(spark, source, k=2)) == bag(expected)


def test_segments_converge_with_low_within_cluster_variance(spark, sample_dir):
    rows = queries.audience_segments(spark, sample_dir).collect()
    assert bag(row[:4] for row in rows) == bag(
        get_expected_rows(sample_dir, "customer_profiles")
    )
    features = np.array(
        [
            (np.log(row.n_tickets), row.mean_price, np.log(row.n_companies))
            for row in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((features - features[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() > 0.98
    assert distances[segments, np.arange(len(rows))].sum() < 0.35 * (features**2).sum()


@pytest.mark.parametrize(
    "prices",
    [[], [25, 25], [10, 10, 20], ["10", "10.01", "10.02", "10.03", "9000", "9000"]],
)
def test_small_input_gets_one_segment_per_distinct_profile(spark, tmp_path, prices):
    source = write_source(
        tmp_path, tickets=[(n, None, price, 1, 1, n) for n, price in enumerate(prices)]
    )
    rows = queries.audience_segments(spark, source).collect()
    assert len(rows) == len(prices)
    assert {row.segment for row in rows} == set(range(len(set(prices))))
    assert len({(row.mean_price, row.segment) for row in rows}) == len(set(prices))
