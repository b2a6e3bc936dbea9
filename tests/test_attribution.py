"""Attribution tests with manually derived expectations. Each case uses a separate member."""

import re
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.awkward import PRODUCT_CHOICES, START_DATE, EdgeCaseExtract
from tests.extracts import APP, BASIC, ELITE, KIT, PRO, Extract, at
from tests.support import (
    assert_same_rows,
    index_by,
    ids,
    get_physical_plan,
    recorded_plans,
    rows,
    run_sql,
)
from tests.work import measured
from tierline.functions.times import timestamp_ntz_lit
from tierline.operators.attribution import attribute_transactions
from tierline.operators.fees import RENEWAL, get_net_fees
from tierline.plans.attribution import (
    ATTRIBUTED_TABLE,
    build_attributed_transactions,
    publish_attribution,
)
from tierline.queries.attribution import link_enrollment_charges
from tierline.queries.attribution_sql import LINKED_ENROLLMENT_CHARGES
from tierline.session import configured
from tierline.sources.scratch import materialize
from tierline.sources.store import Snapshot

CASES = []


def case(function):
    """Register a case that sets up a member and returns a transaction ID and its expected published values."""
    CASES.append(function)
    return function


class Member:
    """A promoter with one customer account."""

    def __init__(self, extract: Extract):
        self.extract = extract
        self.promoter = extract.promoter()
        self.account = extract.account(extract[self.promoter]["user_id"])

    def order(self, product, day=0, **overrides):
        return self.extract.order(
            self.account,
            at(day),
            **{"product_code": product, "is_elite": False} | overrides,
        )

    def charge(self, type_name, time=at(5), amount=50, **overrides):
        return self.extract.charge(
            type_name, time, amount, promoter_id=self.promoter, **overrides
        )


@case
def flagged_pro_order_is_elite(m):
    order = m.order(PRO, is_elite=True, promo_price=True)
    return m.charge("Monthly Fee", order_id=order), {
        "service": "Membership Elite",
        "promo_price": True,
    }


@case
def charge_before_a_change_has_the_earlier_product(m):
    m.extract.change(order := m.order(ELITE), at(5, milliseconds=501), BASIC, ELITE)
    return m.charge("Monthly Fee", order_id=order), {"service": "Membership Basic"}


@case
def change_recorded_half_a_second_late_counts(m):
    m.extract.change(order := m.order(ELITE), at(5, milliseconds=500), BASIC, ELITE)
    return m.charge("Monthly Fee", order_id=order), {"service": "Membership Elite"}


@case
def enrolment_takes_the_highest_membership_in_time_and_pro_becomes_elite(m):
    orders = [m.order(BASIC), m.order(PRO, day=1), m.order(BASIC, day=9)]
    return m.charge("Member Enrollment"), {
        "order_id": orders[1],
        "service": "Membership Elite",
    }


@case
def terms_follow_the_enrolment_made_with_them(m):
    order, _ = m.order(PRO), m.order(BASIC, day=1)
    m.charge("Enrollment Elite", amount=99, order_id=order)
    return m.charge("Terms Accepted"), {
        "order_id": order,
        "service": "Membership Elite",
        "free_commission": True,
    }


@case
def app_fee_takes_the_lowest_app_order(m):
    orders = [m.order(PRO), m.order(APP), m.order(APP, day=1)]
    return m.charge("BUSINESS CENTRE FEE "), {
        "order_id": orders[1],
        "service": "App Subscription",
    }


@case
def type_named_like_a_product_needs_no_order(m):
    return m.charge("Membership™ Basic"), {
        "order_id": None,
        "service": "Membership Basic",
        "turbo": None,
    }


@case
def only_membership_takes_what_is_left(m):
    order, _ = m.order(BASIC), m.order(APP, day=1)
    return m.charge(None), {"order_id": order, "service": "Membership Basic"}


@case
def otherwise_the_latest_subscription_in_time_does(m):
    orders = [m.order(BASIC, day=2), m.order(PRO, day=1), m.order(ELITE, day=9)]
    return m.charge("Monthly Fee"), {"order_id": orders[0]}


@case
def changed_membership_overrides_the_charged_order(m):
    m.extract.change(changed_order := m.order(ELITE), at(1), PRO, ELITE)
    return m.charge("Monthly Fee", order_id=m.order(APP)), {
        "order_id": changed_order,
        "service": "Membership Elite",
    }


@case
def purchase_moves_to_the_subscription_with_the_greatest_name(m):
    order, _ = m.order(PRO), m.order(BASIC, day=1)
    return m.charge("Shop Purchase", order_id=m.order(KIT)), {
        "order_id": order,
        "service": "Membership Pro",
    }


@case
def entry_level_price_names_the_product(m):
    return m.charge("Member Enrollment", amount="19.97", order_id=m.order(PRO)), {
        "service": "Membership Basic"
    }


@case
def coupon_ending_in_99_waives_commission(m):
    charge = m.charge("Monthly Fee", order_id=m.order(PRO, coupon_code="hello99 "))
    return charge, {
        "free_commission": True,
        "coupon_used": "HELLO99",
        "coupon_type": "Welcome",
    }


@case
def token_is_named_after_its_campaign(m):
    charge = m.charge("Token Purchase", external_id="TOKEN: t0000001")
    return charge, {"token": "t0000001", "token_type": "Gift", "guest_pass": None}


@case
def member_without_orders_is_kept_unattributed(m):
    charge = m.charge("Monthly Fee", order_id=404, external_id="Guest - CODE: 1")
    return charge, {"order_id": None, "service": None, "guest_pass": "Guest - CODE: 1"}


@pytest.fixture(scope="module")
def published(sources_of, tmp_path_factory):
    # The voucher codes are synthetic.
    extract = Extract()
    extract.campaign("WELCOME", promo_type="COUPON", voucher_codes=["HELLO99"])
    extract.campaign("GIFT", promo_type="TOKEN", voucher_codes=["T0000001"])
    expectations = {case_fn: case_fn(Member(extract)) for case_fn in CASES}
    for charge, _ in expectations.values():
        extract.redeliver("card_transactions", charge)
    sources = sources_of(extract)
    location = tmp_path_factory.mktemp("attribution")
    for _ in range(2):
        publish_attribution(sources, location)
    return (
        index_by(
            Snapshot(sources.spark, location).table(ATTRIBUTED_TABLE), "transaction_id"
        ),
        expectations,
    )


@pytest.mark.parametrize("each", CASES, ids=lambda case_fn: case_fn.__name__)
def test_published_row_has_expected_values(published, each):
    rows_by_id, expectations = published
    charge, expected = expectations[each]
    assert {column: rows_by_id[charge][column] for column in expected} == expected


def test_matches_reference_sql_with_skewed_customer_and_order(spark, tmp_path):
    extract = EdgeCaseExtract(seed=2)
    member = Member(extract)
    order = member.order(PRO)
    for row in extract.rows["member_orders"][::3]:
        row["customer_id"] = member.account
    for row in extract.rows["card_transactions"][::3]:
        row.update(order_id=extract.one_of(order, None), promoter_id=member.promoter)
    for _ in range(192):
        extract.change(
            order,
            extract.near(START_DATE, *range(100)),
            *extract.random.sample(PRODUCT_CHOICES, 2),
        )
    extract_dir = extract.write(tmp_path)
    assert_same_rows(
        link_enrollment_charges(spark, extract_dir).collect(),
        run_sql(extract_dir, LINKED_ENROLLMENT_CHARGES)[1],
    )


def test_user_filter_excludes_charges_on_another_members_order(spark, sources_of):
    extract = Extract()
    target_member = Member(extract)
    other_member = Member(extract)
    orders_by_name = {
        "own": target_member.order(PRO),
        "unknown": 1,
        "none": None,
        "foreign": other_member.order(PRO),
    }
    for name, order in orders_by_name.items():
        extract.charge(
            name, at(1), 5, order_id=order, promoter_id=target_member.promoter
        )
    attributed_df = attribute_transactions(
        sources_of(extract),
        users=ids(spark, "user_id", extract[target_member.promoter]["user_id"]),
    )
    assert rows(attributed_df, "type_name") == {
        ("own",): 1,
        ("unknown",): 1,
        ("none",): 1,
    }


def test_lookups_and_sign_ups_share_one_transaction_scan_and_shuffle(sources_of):
    with recorded_plans() as plans:
        plans.append(
            get_physical_plan(build_attributed_transactions(sources_of(Extract())))
        )
    assert (
        len(
            re.findall(
                r"FileScan parquet \[transaction_id[^]]*success", "\n".join(plans)
            )
        )
        == 1
    )
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(user_id#\w+, time_slice", plans[-1])
        )
        == 1
    )


def test_fee_type_is_lowercased_once_after_user_filter(spark, sources_of):
    extract = Extract()
    member = Member(extract)
    fee = extract.charge("MEMBERSHIP™ ELITE ", at(1), 150, order_id=member.order(PRO))
    with recorded_plans() as plans:
        fees_df = get_net_fees(
            sources_of(extract),
            users=ids(spark, "user_id", extract[member.promoter]["user_id"]),
        )
    assert rows(fees_df, "transaction_id", "fee_kind") == {(fee, RENEWAL): 1}
    (scan_plan,) = (
        plan
        for plan in plans
        if re.search(r"FileScan parquet \[transaction_id[^]]*success", plan)
    )
    assert scan_plan.count("lower(type_name") == 1
    assert re.search(
        r"Filter .*success.*xxhash64", scan_plan.partition("lower(type_name")[2]
    )


def make_sources_with_many_charges(
    spark, sources_of, num_members, num_charges, member_index_expr, offset_seconds_expr
):
    """Build sources with one order per member, deriving each charge's member and time from SQL expressions on its ID."""
    extract = Extract()
    members = [Member(extract) for _ in range(num_members)]
    orders = [member.order(PRO) for member in members]
    extract.change(orders[0], at(5, hours=12), PRO, ELITE)
    sources = sources_of(extract)
    charges_df = spark.range(num_charges, numPartitions=4).select(
        F.col("id").alias("transaction_id"),
        F.lit(orders)[F.expr(member_index_expr).cast("int")].alias("order_id"),
        (
            timestamp_ntz_lit(at(0))
            + F.make_dt_interval(secs=F.expr(offset_seconds_expr))
        ).alias("created_ts"),
        F.lit(True).alias("success"),
    )
    transactions_df = materialize(
        sources.transactions.unionByName(charges_df, allowMissingColumns=True)
    )
    return (
        sources.replacing(card_transactions=transactions_df),
        extract[members[0].promoter]["user_id"],
    )


def test_charges_skewed_to_one_user_and_day_are_balanced_across_tasks(
    spark, sources_of
):
    member_index_expr = "if(id % 3 = 0, 0, 1 + id % 599)"
    offset_seconds_expr = "if(id % 3 = 0, 5 * 86400 + id, id * 97)"
    sources, user_id = make_sources_with_many_charges(
        spark, sources_of, 600, 86_400, member_index_expr, offset_seconds_expr
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, spark_conf), measured(spark) as metrics:
        service_counts = rows(
            attribute_transactions(sources, steps=()).select(
                F.col("user_id") == user_id, "service"
            )
        )
    assert (
        service_counts[True, None] == service_counts[True, "Membership Elite"] == 14_400
    )
    large_stages = [
        reads for reads in metrics.task_reads.values() if sum(reads) > 50_000
    ]
    assert len(large_stages) == 2 and all(
        max(reads) < 1.5 * median(reads) for reads in large_stages
    )


def test_single_user_shuffle_size_is_independent_of_table_size(spark, sources_of):
    def count_shuffled_rows(num_members, num_charges):
        sources, user_id = make_sources_with_many_charges(
            spark, sources_of, num_members, num_charges, f"id % {num_members}", "id"
        )
        with configured(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), measured(spark) as metrics:
            assert (
                attribute_transactions(
                    sources, users=ids(spark, "user_id", user_id)
                ).count()
                == num_charges // num_members
            )
        return metrics.shuffled_by()

    assert count_shuffled_rows(1000, 50_000) == count_shuffled_rows(20, 1000) < 400
