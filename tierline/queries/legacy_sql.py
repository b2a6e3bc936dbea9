"""DuckDB SQL for the two legacy rule sets."""

from tierline.queries.bonus_sql import REFERRED_ORDERS
from tierline.queries.sql import with_ctes

STATIC_TRACKINGS = with_ctes(
    """
    SELECT sponsor_id, cycle_start, promoter_id, order_id, tier,
           (SELECT payment_id FROM paid WHERE paid.order_id = t.order_id ORDER BY created_ts, payment_id LIMIT 1)
               AS first_payment_id,
           (SELECT payment_id FROM paid WHERE paid.order_id = t.order_id
            AND created_ts::DATE - t.order_ts::DATE BETWEEN 30 AND 44 ORDER BY created_ts, payment_id LIMIT 1)
               AS second_payment_id
    FROM labelled t WHERE tier IS NOT NULL
    """,
    paid="FROM recurring_payments WHERE lower(rtrim(status)) = 'success'",
    labelled=f"""
    SELECT r.sponsor_id, tier1_start AS cycle_start, candidate_key AS promoter_id, order_id, order_ts, CASE
        WHEN order_ts >= tier1_start AND order_ts < tier1_end + INTERVAL 1 DAY THEN 'TIER1'
        WHEN order_ts > tier1_end AND order_ts < tier1_start + INTERVAL 15 DAY THEN 'TIER1_EXT'
        WHEN order_ts >= tier2_start AND order_ts < tier2_end + INTERVAL 1 DAY THEN 'TIER2'
        WHEN order_ts >= tier3_start AND order_ts < tier3_end + INTERVAL 1 DAY THEN 'TIER3' END AS tier
    FROM ({REFERRED_ORDERS}) r JOIN promoters s ON s.promoter_id = r.sponsor_id
    WHERE candidate_type = 'PROMOTER' AND tier1_start IS NOT NULL AND tier1_end IS NOT NULL
      AND lower(rtrim(status)) = 'active' AND product_code NOT IN (4, 22)
    """,
)

QUALIFYING_ORDERS = f"""
FROM ({REFERRED_ORDERS})
WHERE lower(rtrim(status)) = 'active' AND (free_commission OR dag_customer OR promo_price) IS NOT TRUE
  AND if(candidate_type = 'PROMOTER',
         coalesce(free_type, 0) = 0 AND special_code IS NULL AND product_code IN (20, 23, 25, 26, 27, 28),
         product_code = 20 AND is_elite AND (promo_coupon OR permanent_promo_coupon) IS NOT TRUE)
"""

_QUALIFY_FIRST_TWO = "QUALIFY row_number() OVER (PARTITION BY sponsor_id, window_name ORDER BY enroll_ts, candidate_key) <= 2"

LEGACY_WINDOW_COUNTS = with_ctes(
    """
    SELECT sponsor_id, window_name, active_promoters, elite_orders,
           if(elite_orders + elite_picks >= 2, 'Elite', 'Mixed') AS plan
    FROM (SELECT *,
        (SELECT count(*) FROM picks p WHERE p.sponsor_id = w.sponsor_id AND p.window_name = w.window_name
         AND active = 1) AS active_promoters,
        (SELECT count(*) FROM picks p WHERE p.sponsor_id = w.sponsor_id AND p.window_name = w.window_name
         AND is_elite) AS elite_picks,
        (SELECT count(*) FROM good_orders o WHERE o.sponsor_id = w.sponsor_id AND candidate_type = 'CUSTOMER'
         AND order_ts >= w.opens AND order_ts < w.closes) AS elite_orders
        FROM windows w)
    """,
    good_orders=QUALIFYING_ORDERS,
    windows="""
    FROM (SELECT promoter_id AS sponsor_id, unnest(['TIER1', 'TIER1_EXT', 'TIER2', 'TIER3']) AS window_name,
                 unnest([tier1_start, tier1_start, tier2_start, tier3_start]) AS opens,
                 unnest([tier1_end, tier1_start + INTERVAL 14 DAY, tier2_end, tier3_end]) AS closes
          FROM promoters)
    WHERE opens IS NOT NULL AND closes IS NOT NULL
    """,
    recruits="""
    SELECT sponsor_id, window_name, candidate_key, enroll_ts, active,
           bool_or(rank_level = 3 AND (promo_coupon OR permanent_promo_coupon) IS NOT TRUE) AS is_elite
    FROM good_orders JOIN windows USING (sponsor_id)
    WHERE candidate_type = 'PROMOTER' AND enroll_ts BETWEEN opens AND closes GROUP BY ALL
    """,
    picks1=f"FROM recruits WHERE window_name = 'TIER1' {_QUALIFY_FIRST_TWO}",
    picks2=f"FROM recruits ANTI JOIN picks1 USING (sponsor_id, candidate_key) WHERE window_name = 'TIER2' {_QUALIFY_FIRST_TWO}",
    picks3=f"""
    FROM recruits ANTI JOIN picks1 USING (sponsor_id, candidate_key) ANTI JOIN picks2 USING (sponsor_id, candidate_key)
    WHERE window_name = 'TIER3' {_QUALIFY_FIRST_TWO}
    """,
    picks=f"""
    FROM picks1 UNION ALL FROM picks2 UNION ALL FROM picks3
    UNION ALL FROM recruits WHERE window_name = 'TIER1_EXT' {_QUALIFY_FIRST_TWO}
    """,
)

LEGACY_FIRST_HALF_AWARDS = with_ctes(
    """
    SELECT promoter_id, type_code, window_name, amount, TIMESTAMP '2026-10-01' AS earned_ts,
           TIMESTAMP '2026-10-05' AS payment_ts, 'First Half' AS description
    FROM (FROM added1 UNION ALL FROM added2 UNION ALL FROM added3)
    """,
    met=f"""
    SELECT sponsor_id AS promoter_id, window_name, active_promoters, plan,
           (CASE window_name WHEN 'TIER2' THEN 107 WHEN 'TIER3' THEN 109 ELSE 105 END)::BIGINT AS type_code
    FROM ({LEGACY_WINDOW_COUNTS}) WHERE active_promoters + elite_orders = 2
    """,
    entered="""
    SELECT l.* FROM commission_ledger l JOIN promoters USING (promoter_id)
    WHERE created_ts >= CASE type_code WHEN 105 THEN tier1_start WHEN 107 THEN tier2_start WHEN 109 THEN tier3_start END
    """,
    unposted="""
    SELECT met.*, if(plan = 'Elite', elite_amount, mixed_amount) AS amount
    FROM met LEFT JOIN ledger_types USING (type_code) ANTI JOIN entered USING (promoter_id, type_code)
    """,
    added1="""
    FROM unposted WHERE window_name = 'TIER1' AND amount > 0 OR window_name = 'TIER1_EXT'
    QUALIFY row_number() OVER (PARTITION BY promoter_id ORDER BY window_name) = 1
    """,
    added2="""
    FROM unposted WHERE type_code = 107 AND promoter_id IN (
        SELECT promoter_id FROM entered WHERE type_code = 105 GROUP BY ALL
        HAVING count(*) = 1 AND max(created_ts) < TIMESTAMP '2026-09-30 23:58:00')
    """,
    added3="""
    FROM unposted WHERE type_code = 109 AND active_promoters = 2 AND promoter_id IN (
        SELECT promoter_id FROM entered WHERE type_code = 107
        UNION SELECT promoter_id FROM added2 JOIN promoters USING (promoter_id) WHERE tier2_start <= DATE '2026-10-01')
    """,
)

LEGACY_WINDOW_ADVANCE = with_ctes(
    """
    SELECT promoter_id,
           CASE WHEN list_contains(names, 'TIER1') THEN TIMESTAMP '2026-10-01'
                WHEN list_contains(names, 'TIER1_EXT') THEN TIMESTAMP '2026-07-03' ELSE tier2_start END AS tier2_start,
           CASE WHEN list_contains(names, 'TIER2') THEN TIMESTAMP '2026-10-01'
                WHEN list_contains(names, 'TIER1_EXT') THEN TIMESTAMP '2026-07-03' ELSE tier3_start END AS tier3_start,
           coalesce(names <> ['TIER3'], false) AS advanced
    FROM promoters LEFT JOIN awarded USING (promoter_id)
    """,
    awarded=f"SELECT promoter_id, list(window_name) AS names FROM ({LEGACY_FIRST_HALF_AWARDS}) GROUP BY ALL",
)
