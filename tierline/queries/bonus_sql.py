"""DuckDB SQL for bonus cycles, candidates, tiers, renewals and awards."""

from tierline.queries.sql import with_ctes

CYCLES = """
SELECT promoter_id AS sponsor_id, tier1_start AS cycle_start
FROM promoters WHERE tier1_start IS NOT NULL AND tier1_end IS NOT NULL
"""

CYCLE_CAMPAIGNS = with_ctes(
    """
    SELECT sponsor_id, cycle_start, cycle_start + INTERVAL 21 DAY AS cycle_end, promotion_id, code,
           count(promotion_id) OVER (PARTITION BY sponsor_id) AS campaigns_in_force
    FROM cycles LEFT JOIN promotions ON lower(rtrim(promo_type)) = 'bonus' AND cycle_start BETWEEN start_ts AND end_ts
    QUALIFY row_number() OVER (PARTITION BY sponsor_id ORDER BY start_ts DESC, promotion_id DESC) = 1
    """,
    cycles=CYCLES,
)

REFERRED_ORDERS = """
SELECT s.promoter_id AS sponsor_id, r.promoter_id AS candidate_key, 'PROMOTER' AS candidate_type, a.user_id,
       r.active, r.free_type, r.rank_level, r.enroll_ts, u.special_code, o.*
FROM promoters s JOIN promoters r ON r.sponsor_id = s.promoter_id JOIN user_profiles u ON u.user_id = r.user_id
JOIN customer_accounts a ON a.user_id = r.user_id JOIN member_orders o ON o.customer_id = a.customer_id
UNION ALL
SELECT s.promoter_id, -a.customer_id, 'CUSTOMER', a.user_id, NULL, NULL, NULL, NULL, NULL, o.*
FROM promoters s JOIN customer_accounts a ON a.sponsor_user_id = s.user_id AND a.user_id <> s.user_id
JOIN member_orders o ON o.customer_id = a.customer_id
"""

EXCLUDED_PRODUCTS = """
SELECT setting.product_code FROM (SELECT unnest(product_settings) AS setting FROM promotions WHERE code = 'LAUNCH_26')
WHERE setting.is_excluded
"""


def evaluated_candidates_sql(window_days: int) -> str:
    """Build SQL that evaluates the eligibility of candidate orders for the given tier window length."""
    return with_ctes(
        """
        SELECT *, reason IS NULL AS is_eligible,
               reason IS NULL AND row_number() OVER (
                   PARTITION BY sponsor_id, candidate_key, reason ORDER BY order_ts, order_id) = 1 AS is_first
        FROM reasons
        """,
        cycles=CYCLES,
        referred=REFERRED_ORDERS,
        denied=EXCLUDED_PRODUCTS,
        reasons=f"""
        SELECT *, CASE WHEN candidate_type = 'PROMOTER' THEN CASE
                WHEN active <> 1 THEN 'PROMOTER_INACTIVE'
                WHEN free_type <> 0 THEN 'PROMOTER_FREETYPE'
                WHEN special_code IS NOT NULL THEN 'PROMOTER_SPECIALCODE'
                WHEN lower(rtrim(status)) IS DISTINCT FROM 'active' THEN 'ORDER_STATUS'
                WHEN product_code IN (FROM denied) THEN 'EXCLUDED_PRODUCT'
                WHEN product_code NOT IN (20, 23, 25, 26, 27, 28) THEN 'PROMOTER_PRODUCT'
                WHEN free_commission THEN 'FREE_COMMISSION'
                WHEN dag_customer THEN 'DAG_CUSTOMER'
                WHEN promo_price THEN 'PROMO_PRICE' END
            ELSE CASE
                WHEN lower(rtrim(status)) IS DISTINCT FROM 'active' THEN 'ORDER_STATUS'
                WHEN product_code IN (FROM denied) THEN 'EXCLUDED_PRODUCT'
                WHEN product_code <> 20 THEN 'CUSTOMER_PRODUCT'
                WHEN is_elite IS NOT TRUE THEN 'NOT_ELITE'
                WHEN promo_coupon THEN 'PROMO_COUPON'
                WHEN permanent_promo_coupon THEN 'PERMANENT_PROMO_COUPON'
                WHEN free_commission THEN 'FREE_COMMISSION'
                WHEN dag_customer THEN 'DAG_CUSTOMER'
                WHEN promo_price THEN 'PROMO_PRICE' END END AS reason
        FROM referred JOIN cycles USING (sponsor_id)
        WHERE order_ts BETWEEN cycle_start AND cycle_start + INTERVAL {3 * window_days} DAY
        """,
    )


def participants(window_days: int) -> str:
    """Build SQL that selects each participant's first qualifying order."""
    return f"""
    SELECT sponsor_id, cycle_start, candidate_key, candidate_type, customer_id, user_id, order_id, order_ts
    FROM ({evaluated_candidates_sql(window_days)}) WHERE is_first
    """


def tiers(participants_sql: str, window_days: int) -> str:
    """Build SQL that assigns tiers sequentially, starting each window after the order that completed the prior tier."""
    sort_keys = "p.order_ts, p.order_id, p.candidate_key DESC"
    row_number_expr = (
        f"row_number() OVER (PARTITION BY p.sponsor_id ORDER BY {sort_keys}) AS n"
    )

    def build_next_window_sql(previous_cte: str) -> str:
        return f"""
        SELECT p.*, {row_number_expr} FROM people p JOIN {previous_cte} c ON c.sponsor_id = p.sponsor_id AND c.n = 2
        WHERE (p.order_ts > c.order_ts OR p.order_ts = c.order_ts AND p.order_id > c.order_id)
          AND p.order_ts <= c.order_ts + INTERVAL {window_days} DAY
        """

    return with_ctes(
        f"""
        SELECT p.*, CASE
            WHEN p.sponsor_id NOT IN (SELECT sponsor_id FROM window1 WHERE n = 2)
                THEN if(p.order_ts <= p.cycle_start + INTERVAL {2 * window_days} DAY, 'TIER1_EXT', 'NO_TIER')
            WHEN window1.n <= 2 THEN 'TIER1' WHEN window2.n <= 2 THEN 'TIER2' WHEN window3.n > 0 THEN 'TIER3'
            ELSE 'NO_TIER' END AS tier
        FROM people p LEFT JOIN window1 USING (sponsor_id, candidate_key)
        LEFT JOIN window2 USING (sponsor_id, candidate_key) LEFT JOIN window3 USING (sponsor_id, candidate_key)
        """,
        people=participants_sql,
        window1=f"SELECT *, {row_number_expr} FROM people p WHERE order_ts <= cycle_start + INTERVAL {window_days} DAY",
        window2=build_next_window_sql("window1"),
        window3=build_next_window_sql("window2"),
    )


EVALUATED_CANDIDATES = evaluated_candidates_sql(7)

CANDIDATE_ORDERS = f"""
SELECT sponsor_id, cycle_start, candidate_key, candidate_type, customer_id, user_id, order_id, order_ts, product_code
FROM ({EVALUATED_CANDIDATES})
"""

CANDIDATE_ELIGIBILITY = f"""
SELECT sponsor_id, candidate_key, candidate_type, order_id, reason, is_eligible, is_first FROM ({EVALUATED_CANDIDATES})
"""

TIER_CLASSIFICATION = tiers(participants(7), 7)

SUCCESSFUL_PAYMENTS = """
SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_ts, payment_id) AS n
FROM (SELECT DISTINCT payment_id, order_id, created_ts FROM recurring_payments
      WHERE lower(rtrim(status)) = 'success' AND reverted IS NOT TRUE)
"""

PAYMENT_LINKS = f"""
SELECT order_id, max(payment_id) FILTER (n = 1) AS first_payment_id,
       max(payment_id) FILTER (n = 2) AS second_payment_id,
       count(*) AS good_payments, max(created_ts) AS last_good_ts
FROM ({SUCCESSFUL_PAYMENTS}) GROUP BY order_id
"""


def with_renewal_sql(source_sql: str) -> str:
    """Add payment timestamps, day offsets and renewal columns to a query with `order_ts` and both payment IDs."""
    return with_ctes(
        """
        SELECT *, renewal_source IS NOT NULL AS has_renewal,
            CASE renewal_source WHEN 'FIRST' THEN first_payment_id WHEN 'SECOND' THEN second_payment_id END
                AS renewal_payment_id,
            CASE renewal_source WHEN 'FIRST' THEN first_payment_ts WHEN 'SECOND' THEN second_payment_ts END
                AS renewal_ts,
            CASE renewal_source WHEN 'FIRST' THEN first_payment_days WHEN 'SECOND' THEN second_payment_days END
                AS renewal_days
        FROM timed
        """,
        linked=source_sql,
        good=SUCCESSFUL_PAYMENTS,
        timed="""
        SELECT l.*, a.created_ts AS first_payment_ts, b.created_ts AS second_payment_ts,
               (a.created_ts::DATE - order_ts::DATE)::INT AS first_payment_days,
               (b.created_ts::DATE - order_ts::DATE)::INT AS second_payment_days,
               CASE WHEN first_payment_days BETWEEN 1 AND 44 THEN 'FIRST'
                    WHEN second_payment_days BETWEEN 1 AND 44 THEN 'SECOND' END AS renewal_source
        FROM linked l LEFT JOIN good a ON a.payment_id = first_payment_id
        LEFT JOIN good b ON b.payment_id = second_payment_id
        """,
    )


ORDER_RENEWALS = with_ctes(
    """
    SELECT order_id, first_payment_id, first_payment_ts, first_payment_days, second_payment_id, second_payment_ts,
           second_payment_days, renewal_payment_id, renewal_ts, renewal_source, renewal_days, has_renewal,
           coalesce(good_payments, 0) AS good_payments, last_good_ts
    FROM judged
    """,
    judged=with_renewal_sql(
        f"FROM member_orders LEFT JOIN ({PAYMENT_LINKS}) USING (order_id)"
    ),
)


def awards(tiers_sql: str) -> str:
    """Build SQL that computes sponsor awards from participants classified by tier."""
    return with_ctes(
        """
        SELECT sponsor_id, cycle_start, award_tier, half, participants, renewed, via_extension
        FROM teams t, (VALUES ('FIRST'), ('SECOND')) halves(half)
        WHERE participants >= 2 AND (half = 'FIRST' OR NOT EXISTS (
            FROM teams l WHERE l.sponsor_id = t.sponsor_id AND l.award_tier <= t.award_tier AND l.renewed < 2))
        """,
        placed=tiers_sql,
        renewals=ORDER_RENEWALS,
        teams="""
        SELECT sponsor_id, cycle_start, left(tier, 5) AS award_tier, count(*) AS participants,
               count(*) FILTER (has_renewal) AS renewed, bool_or(tier = 'TIER1_EXT') AS via_extension
        FROM placed JOIN renewals USING (order_id) WHERE tier <> 'NO_TIER' GROUP BY ALL
        """,
    )


BONUS_AWARDS = awards(TIER_CLASSIFICATION)
