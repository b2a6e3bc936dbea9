"""DuckDB SQL queries for the audit report, status screen and support view."""

from tierline.queries.bonus_sql import (
    CANDIDATE_ORDERS,
    ORDER_RENEWALS,
    PAYMENT_LINKS,
    REFERRED_ORDERS,
    TIER_CLASSIFICATION,
    with_renewal_sql,
)
from tierline.queries.sql import as_of_sql, with_ctes
from tierline.queries.state_sql import (
    AWARD_HISTORY,
    BONUS_REFRESH,
    EXPECTED_TRACKINGS,
    stored_evidence_sql,
)

_PAYMENT_COLUMNS = """first_payment_id, first_payment_ts, first_payment_days,
second_payment_id, second_payment_ts, second_payment_days"""
_RENEWAL_COLUMNS = (
    "renewal_payment_id, renewal_ts, renewal_source, renewal_days, has_renewal"
)
_WINDOW_COLUMNS = (
    "tier1_end, ext_start, ext_end, tier2_start, tier2_end, tier3_start, tier3_end"
)


def _award_id_sql(half_expr: str) -> str:
    return f"left(sha256(concat_ws('|', promotion_id, sponsor_id, cycle_start, award_tier, {half_expr})), 32)"


COMMISSION_AUDIT_REPORT = with_ctes(
    f"""
    SELECT {_award_id_sql("half")} AS commission_id, promotion_id, sponsor_id, cycle_start, award_tier, half, tracking_id,
           candidate_key, customer_id, user_id, candidate_type, order_id, order_ts, tier, tier1_end, ext_end,
           tier2_start, tier2_end, tier3_start, tier3_end, {_PAYMENT_COLUMNS}, {_RENEWAL_COLUMNS},
           if(half = 'SECOND', renewal_ts, NULL) AS granted_ts,
           CASE WHEN half = 'FIRST' THEN 'USED_FOR_FIRST_HALF' WHEN has_renewal THEN 'USED_FOR_SECOND_HALF'
                ELSE 'SECOND_HALF_DETAIL_WITHOUT_VALID_RENEWAL' END AS audit_status
    FROM judged
    """,
    history=AWARD_HISTORY,
    kept=BONUS_REFRESH,
    evidence="""
    SELECT kept.*, award_tier, half, order_ts
    FROM kept JOIN history USING (sponsor_id, candidate_key, order_id, tier) JOIN member_orders USING (order_id)
    """,
    judged=as_of_sql("2026-10-01", with_renewal_sql("FROM evidence")),
)

RENEWED_FIRST_TIER = f"""
SELECT user_name AS sponsor_user_name, r.sponsor_id, cycle_start, candidate_key, order_id, order_ts,
       renewal_payment_id, renewal_ts, renewal_source, renewal_days
FROM ({COMMISSION_AUDIT_REPORT}) r JOIN promoters p ON p.promoter_id = r.sponsor_id
JOIN user_profiles u ON u.user_id = p.user_id WHERE half = 'FIRST' AND tier = 'TIER1' AND has_renewal
"""

DISPLAYED_ROWS = with_ctes(
    """
    SELECT s.* REPLACE (
               coalesce(tier2_start, tier1_end) AS tier2_start,
               coalesce(tier2_end, coalesce(tier2_start, tier1_end) + INTERVAL 7 DAY) AS tier2_end,
               coalesce(tier3_start, s.cycle_start + INTERVAL 14 DAY) AS tier3_start,
               coalesce(tier3_end, tier3_start + INTERVAL 7 DAY, s.cycle_start + INTERVAL 21 DAY) AS tier3_end),
           tier1_end AS ext_start, f.award_tier,
           EXISTS (FROM evidence e WHERE e.half = 'SECOND' AND e.sponsor_id = s.sponsor_id
                   AND e.award_tier = f.award_tier) AS has_second_award,
           EXISTS (FROM evidence e WHERE e.half = 'SECOND' AND e.sponsor_id = s.sponsor_id
                   AND e.award_tier = f.award_tier AND e.candidate_key = s.candidate_key) AS second_half_paid
    FROM ranked s LEFT JOIN evidence f
        ON f.half = 'FIRST' AND f.sponsor_id = s.sponsor_id AND f.candidate_key = s.candidate_key
    WHERE display_rank <= 2
    """,
    kept=as_of_sql("2026-09-21", EXPECTED_TRACKINGS),
    evidence=stored_evidence_sql(("2026-09-21",)),
    billing="SELECT order_id, unnest(schedules) AS entry FROM member_orders",
    ranked="""
    SELECT kept.*, order_ts, status, product_code, is_elite, entry.next_payment_ts, entry.payment_count,
           row_number() OVER (PARTITION BY sponsor_id, tier ORDER BY order_ts, order_id, candidate_key,
               entry.next_payment_ts NULLS FIRST, entry.payment_count NULLS FIRST)::INT AS display_rank
    FROM kept JOIN member_orders USING (order_id) LEFT JOIN billing USING (order_id)
    """,
)

TRACKING_SCREEN_ROWS = f"""
SELECT sponsor_id, cycle_start, tier, display_rank, candidate_key, candidate_type, order_id, order_ts, next_payment_ts,
       payment_count, award_tier, second_half_paid, {_WINDOW_COLUMNS}
FROM ({DISPLAYED_ROWS})
"""

STATUS_SCREEN = with_ctes(
    """
    SELECT j.*, coalesce(totals.good_payments, 0) AS good_payments, last_good_ts, user_name,
           CASE WHEN lower(rtrim(status)) IS DISTINCT FROM 'active' THEN 'MEMBERSHIP_CANCELLED'
                WHEN last_good_ts IS NULL THEN CASE
                    WHEN next_payment_ts < TIMESTAMP '2026-10-01' THEN 'RENEWAL_OVERDUE'
                    WHEN next_payment_ts IS NOT NULL THEN 'ENROLLMENT_ONLY_PENDING_RENEWAL'
                    ELSE 'RENEWAL_DATE_NOT_FOUND' END
                WHEN NOT has_renewal THEN 'RENEWAL_PAID_OUTSIDE_ALLOWED_DATES'
                WHEN second_half_paid THEN 'SECOND_HALF_GRANTED' ELSE 'VALID_RENEWAL_PAID' END AS status_text,
           CASE WHEN status_text IN ('SECOND_HALF_GRANTED', 'VALID_RENEWAL_PAID') THEN 1
                WHEN status_text = 'ENROLLMENT_ONLY_PENDING_RENEWAL' THEN 2 ELSE 0 END AS status_code,
           ['RED', 'GREEN', 'YELLOW'][status_code + 1] AS status_color,
           coalesce(nullif(trim(concat(first_name, ' ', last_name), ' '), ''), user_name, abs(candidate_key)::VARCHAR)
               AS display_name,
           if(j.product_code = 20 AND is_elite, 'Membership Elite', coalesce(products.name, j.product_code::VARCHAR))
               AS product_label,
           if(candidate_type = 'PROMOTER', p.enroll_ts, order_ts) AS joined_ts,
           coalesce(last_good_ts, joined_ts) AS last_payment_ts,
           if(last_good_ts IS NULL, next_payment_ts, joined_ts + INTERVAL 1 MONTH) AS renewal_due_ts
    FROM judged j LEFT JOIN totals USING (order_id) LEFT JOIN user_profiles USING (user_id)
    LEFT JOIN products USING (product_code) LEFT JOIN promoters p ON p.promoter_id = candidate_key
    """,
    judged=with_renewal_sql(DISPLAYED_ROWS),
    totals=PAYMENT_LINKS,
)

MEMBERSHIP_STATUS = f"""
SELECT sponsor_id, tier, display_rank, order_id, good_payments, has_renewal, renewal_payment_id,
       status_text, status_color, status_code
FROM ({STATUS_SCREEN})
"""

TRACKING_REPORT_COMPACT = f"""
SELECT sponsor_id, cycle_start, tier, display_rank, {_WINDOW_COLUMNS}, display_name, order_ts, product_label, last_payment_ts,
       renewal_due_ts, payment_count, status_color, status_code, status_text, order_id, candidate_type, award_tier,
       has_renewal, renewal_payment_id, second_half_paid, user_name
FROM ({STATUS_SCREEN})
"""

TRACKING_REPORT_FULL = f"""
SELECT promotion_id, sponsor_id, cycle_start, tier, display_rank, {_WINDOW_COLUMNS}, award_tier,
       tier = 'TIER1_EXT' AS is_extension, tracking_id, candidate_type, candidate_key, customer_id, user_id,
       display_name, joined_ts AS enroll_ts, order_id, order_ts, status AS order_status, product_code, product_label,
       {_PAYMENT_COLUMNS}, last_good_ts, good_payments, next_payment_ts, payment_count, last_payment_ts, renewal_due_ts,
       {_RENEWAL_COLUMNS},
       if(award_tier IS NOT NULL, {_award_id_sql("'FIRST'")}, NULL) AS first_award_id,
       if(award_tier IS NOT NULL, TIMESTAMP '2026-09-21', NULL) AS first_award_at,
       if(has_second_award, {_award_id_sql("'SECOND'")}, NULL) AS second_award_id,
       if(has_second_award, TIMESTAMP '2026-09-21', NULL) AS second_award_at,
       second_half_paid, if(second_half_paid, renewal_ts, NULL) AS granted_ts,
       status_color, status_code, status_text, user_name
FROM ({STATUS_SCREEN})
"""

SPONSOR_DRILLDOWN = with_ctes(
    """
    SELECT sponsor_id, candidate_key, r.candidate_type, order_id, r.order_ts, user_name,
           found.cycle_start IS NOT NULL AS in_cycle, tier, good_payments, has_renewal
    FROM reached r LEFT JOIN found USING (sponsor_id, candidate_key, order_id)
    LEFT JOIN labelled USING (sponsor_id, candidate_key, order_id) JOIN renewals USING (order_id)
    JOIN user_profiles u ON u.user_id = r.user_id
    WHERE lower(rtrim(status)) = 'active' AND r.product_code NOT IN (4, 19, 22)
      AND (r.candidate_type = 'PROMOTER' OR lower(rtrim(tenant)) = 'main')
    """,
    reached=REFERRED_ORDERS,
    found=CANDIDATE_ORDERS,
    labelled=TIER_CLASSIFICATION,
    renewals=ORDER_RENEWALS,
)
