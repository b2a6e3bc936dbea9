"""Test predictions against group-rate baselines on held-out rows, plus sponsor segmentation and abuse ranking."""

from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from tests.extracts import CAMPAIGN, Extract, at
from tests.support import assert_same_rows, index_by, rows, run_sql
from tierline.analytics import predictions
from tierline.analytics.abuse import rank_sponsors_by_abuse
from tierline.analytics.segments import PROFILES_TABLE, publish_segments
from tierline.plans.standings import Standings
from tierline.queries import models
from tierline.queries.bonus_sql import (
    BONUS_AWARDS,
    CANDIDATE_ORDERS,
    CYCLES,
    ORDER_RENEWALS,
)
from tierline.session import configured
from tierline.sources.store import Snapshot
from tierline.sources.tables import Sources

# Each query returns, per example: a training-set flag, whether it is old enough to evaluate, the grouping
# key for the baseline rate, and the model's output columns before the probability, ending with the label.
RENEWALS_SQL = f"""
SELECT order_ts < DATE '2026-05-01', order_ts < DATE '2026-08-15', concat(product_code, promo_coupon IS TRUE),
       order_id, has_renewal
FROM member_orders JOIN ({ORDER_RENEWALS}) USING (order_id) WHERE order_ts IS NOT NULL
"""
SECOND_TIERS_SQL = f"""
SELECT cycle_start < DATE '2026-05-01', cycle_start < DATE '2026-09-10', least(early, 3), sponsor_id, early,
       sponsor_id IN (SELECT sponsor_id FROM ({BONUS_AWARDS}) WHERE award_tier = 'TIER2')
FROM (SELECT sponsor_id, cycle_start,
             count(DISTINCT candidate_key) FILTER (order_ts <= cycle_start + INTERVAL 72 HOUR) AS early
      FROM ({CYCLES}) LEFT JOIN ({CANDIDATE_ORDERS}) USING (sponsor_id, cycle_start) GROUP BY ALL)
"""
DECLINES_SQL = """
SELECT DISTINCT created_ts < DATE '2026-07-01', true, gateway, transaction_id, NOT success
FROM card_transactions WHERE amount > 0 AND success IS NOT NULL
"""


@pytest.mark.parametrize(
    ("query", "statement", "allowed_ratio"),
    [
        pytest.param(models.renewal_propensity, RENEWALS_SQL, 1.02, id="renewals"),
        pytest.param(
            models.tier_attainment_model, SECOND_TIERS_SQL, 1.05, id="second tiers"
        ),
        pytest.param(models.charge_decline_model, DECLINES_SQL, 1.02, id="declines"),
    ],
)
def test_held_out_error_is_within_tolerance_of_baseline(
    spark, sample_extracts, query, statement, allowed_ratio
):
    extract = str(sample_extracts / "sf0.01")
    _, examples = run_sql(extract, statement)
    labels_by_group = defaultdict(list)
    for is_training, _, group, *_, label in examples:
        if is_training:
            labels_by_group[group].append(label)
    group_rates = {group: fmean(labels) for group, labels in labels_by_group.items()}
    overall_rate = fmean(
        label for labels in labels_by_group.values() for label in labels
    )

    predicted = query(spark, extract).collect()
    assert_same_rows(
        (row[:-1] for row in predicted),
        (example[3:] for example in examples if not example[0]),
    )
    probabilities = {row[0]: row.probability for row in predicted}
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    eval_rows = [example[2:] for example in examples if example[1] and not example[0]]
    model_mse = fmean(
        (probabilities[row_id] - label) ** 2 for _, row_id, *_, label in eval_rows
    )
    baseline_mse = fmean(
        (group_rates.get(group, overall_rate) - label) ** 2
        for group, *_, label in eval_rows
    )
    assert model_mse <= allowed_ratio * baseline_mse


def test_probability_defaults_to_half_without_training_data(
    spark, sources_of, location
):
    extract = Extract()
    sponsor = extract.sponsor()
    predictions_df = predictions.predict_tier_attainment(
        Standings(sources_of(extract), CAMPAIGN), location, cutoff=at(-1)
    )
    assert rows(predictions_df) == {(sponsor, 0, False, 0.5): 1}
    metadata = Snapshot(spark, location).notes
    assert (metadata["held_out_rows"], metadata["mean_squared_error"]) == (1, 0.25)


def test_predictions_do_not_leak_current_or_future_labels(sources_of, location):
    extract = Extract()
    for order in range(40):
        for day in range(4):
            extract.charge("Fee", at(day), 10, order_id=order, success=order % 2 == 0)
    approved = extract.charge(None, at(9), 10, order_id=101, gateway="new")
    declined = extract.charge(
        None, at(9), 10, order_id=100, success=False, gateway="new"
    )
    after_decline = extract.charge(
        None, at(10), 10, order_id=100, success=False, gateway="new"
    )
    predicted = index_by(
        predictions.predict_charge_declines(
            sources_of(extract).transactions, location, at(5)
        ),
        "transaction_id",
    )
    assert (
        predicted[approved].probability
        == predicted[declined].probability
        < predicted[after_decline].probability
    )


def test_segments_are_compact_deterministic_and_match_profiles(
    spark, sample_extracts, location
):
    extract = str(sample_extracts / "sf0.01")
    sponsors = sorted(
        publish_segments(Sources.from_folder(spark, extract), location).collect()
    )
    _, expected_features = run_sql(
        extract,
        """FROM (SELECT promoter_id,
            (SELECT count(*) FROM promoters r WHERE r.sponsor_id = p.promoter_id
             AND r.promoter_id <> p.promoter_id) AS n,
            (SELECT count(*) FROM customer_accounts a WHERE sponsor_user_id = p.user_id
             AND a.user_id <> p.user_id) AS m,
            (SELECT coalesce(sum(amount), 0) FROM commission_ledger l WHERE l.promoter_id = p.promoter_id
             AND amount > 0)
        FROM promoters p) WHERE n + m > 0""",
    )
    assert_same_rows((row[:-1] for row in sponsors), expected_features)

    log_features = np.log1p(np.array([row[1:4] for row in sponsors], dtype=float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = np.array([row.segment for row in sponsors])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.98
    quintiles = np.array_split(points[np.argsort(points.sum(axis=1), kind="stable")], 5)
    assert ((points - centroids[segments]) ** 2).sum() <= sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in quintiles
    )

    profiles = sorted(Snapshot(spark, location).table(PROFILES_TABLE).collect())
    assert [row.sponsors for row in profiles] == np.bincount(segments).tolist()
    assert np.allclose([row.mean_point for row in profiles], centroids)
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"},
    ):
        assert sorted(models.sponsor_segments(spark, extract).collect()) == sponsors


@pytest.mark.parametrize("sponsors", [0, 3])
def test_identical_sponsors_share_a_segment(sources_of, location, sponsors):
    extract = Extract()
    for _ in range(sponsors):
        extract.promoter(extract.promoter())
    assert [
        row.segment for row in publish_segments(sources_of(extract), location).collect()
    ] == [0] * sponsors


def test_synthetic_abusers_rank_above_large_legitimate_sponsor(sources_of):
    # The shared email address is fictitious.
    extract = Extract()

    def add_sponsor_with_orders(num_orders, hours_apart=30, **overrides):
        sponsor = extract.sponsor()
        return sponsor, [
            extract.customer_order(sponsor, at(hours=n * hours_apart), **overrides)
            for n in range(num_orders)
        ]

    for _ in range(20):
        add_sponsor_with_orders(5)
    large_sponsor, orders = add_sponsor_with_orders(100)
    for order in orders[:3]:
        extract.charge("Refund", at(1), -99, order_id=order)
    burst_sponsor, _ = add_sponsor_with_orders(6, hours_apart=0.1)
    churn_sponsor, _ = add_sponsor_with_orders(6, status="Cancelled", status_ts=at(20))
    refund_sponsor, orders = add_sponsor_with_orders(6)
    for order in orders[1:]:
        extract.charge("Refund", at(20), -99, order_id=order)
    billed_promoter = extract.promoter(
        user_id=extract[extract[orders[0]]["customer_id"]]["user_id"]
    )
    extract.charge("Refund", at(20), -99, promoter_id=billed_promoter)
    linked_sponsor, orders = add_sponsor_with_orders(6)
    for user in [
        extract[linked_sponsor]["user_id"],
        *(extract[extract[order]["customer_id"]]["user_id"] for order in orders),
    ]:
        extract[user]["email"] = "myself@mail.example"

    ranking = index_by(rank_sponsors_by_abuse(sources_of(extract)), "sponsor_id")
    assert {
        sponsor: row.main_signal
        for sponsor, row in ranking.items()
        if row.review_rank <= 4
    } == {
        burst_sponsor: "burst_signups",
        churn_sponsor: "early_cancellations",
        refund_sponsor: "refunded_members",
        linked_sponsor: "linked_logins",
    }
    assert (
        len(ranking),
        ranking[large_sponsor].score,
        ranking[linked_sponsor].linked_logins,
    ) == (25, 0, 6)
    assert ranking[refund_sponsor].refunded_members == 6
    for row in ranking.values():
        assert row.review_rank == 1 + sum(
            other.score > row.score for other in ranking.values()
        )
