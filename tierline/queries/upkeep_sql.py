"""DuckDB SQL for ingestion counts, the campaign configuration and legacy tracking repairs."""

from tierline.queries.bonus_sql import with_renewal_sql
from tierline.queries.sql import with_ctes

_NOT_IN_USERS = "NOT IN (SELECT user_id FROM user_profiles)"
_NOT_IN_PROMOTERS = "NOT IN (SELECT promoter_id FROM promoters)"
_NOT_IN_ORDERS = "NOT IN (SELECT order_id FROM member_orders)"
_NOT_IN_PRODUCTS = "NOT IN (SELECT product_code FROM products)"
_ORPHAN_CONDITIONS = {
    "user_profiles": "false",
    "promoters": f"user_id {_NOT_IN_USERS} OR sponsor_id {_NOT_IN_PROMOTERS} OR previous_sponsor_id {_NOT_IN_PROMOTERS}",
    "customer_accounts": f"user_id {_NOT_IN_USERS} OR sponsor_user_id {_NOT_IN_USERS}",
    "member_orders": f"customer_id NOT IN (SELECT customer_id FROM customer_accounts) OR product_code {_NOT_IN_PRODUCTS}",
    "recurring_payments": f"order_id {_NOT_IN_ORDERS}",
    "product_changes": f"order_id {_NOT_IN_ORDERS} OR previous_product_code {_NOT_IN_PRODUCTS} OR new_product_code {_NOT_IN_PRODUCTS}",
    "card_transactions": f"order_id {_NOT_IN_ORDERS} OR promoter_id {_NOT_IN_PROMOTERS}",
    "commission_ledger": f"type_code NOT IN (SELECT type_code FROM ledger_types) OR promoter_id {_NOT_IN_PROMOTERS}",
    "products": "false",
    "ledger_types": "false",
}

INGEST_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read, count(*) AS rows_written,
           count(*) FILTER ({is_orphan}) AS orphan_rows
    FROM (SELECT DISTINCT * FROM {table})
    """ for table, is_orphan in _ORPHAN_CONDITIONS.items())

CAMPAIGN_CONFIGURATION = with_ctes(
    """
    SELECT c.*, product_code, is_excluded
    FROM campaigns c LEFT JOIN (
        FROM settings UNION ALL FROM exclusions ANTI JOIN settings USING (promotion_id, product_code)
    ) USING (promotion_id)
    """,
    campaigns="""
    SELECT promotion_id, code, promo_type, start_ts, end_ts FROM promotions
    UNION ALL
    SELECT (SELECT coalesce(max(promotion_id), 0) FROM promotions) + row_number() OVER (ORDER BY code), code, 'BONUS',
           TIMESTAMP '2027-02-01', TIMESTAMP '2027-12-31 23:59:59'
    FROM (VALUES ('LAUNCH_25B'), ('LAUNCH_27')) wanted(code)
    WHERE code NOT IN (SELECT upper(rtrim(code)) FROM promotions)
    """,
    settings="""
    SELECT promotion_id, s.product_code, bool_or(s.is_excluded IS TRUE) AS is_excluded
    FROM (SELECT promotion_id, unnest(product_settings) AS s FROM promotions)
    WHERE s.product_code IS NOT NULL GROUP BY ALL
    """,
    exclusions="""
    SELECT promotion_id, unnest([4, 19, 22]) AS product_code, true AS is_excluded
    FROM campaigns WHERE upper(rtrim(code)) IN ('LAUNCH_25B', 'LAUNCH_27')
    """,
)

OLD_TRACKINGS = """
SELECT *, coalesce(promoter_id, -customer_id) AS participant, upper(rtrim(tier)) AS label,
       dense_rank() OVER (ORDER BY promotion_id, sponsor_id, cycle_start) AS cycle_number
FROM stored_trackings
"""

GENERATED_COMMISSIONS = with_ctes(
    """
    SELECT promotion_id, sponsor_id, cycle_start, award_tier, 'FIRST' AS half, tracking_id FROM firsts
    UNION ALL
    SELECT promotion_id, sponsor_id, cycle_start, e.award_tier, 'SECOND', tracking_id
    FROM earned e JOIN judged j ON j.cycle_number = e.cycle_number AND j.award_tier <= e.award_tier WHERE has_renewal
    """,
    live=f"FROM ({OLD_TRACKINGS}) WHERE is_current IS NOT FALSE",
    sizes="""
    SELECT cycle_number, count(*) FILTER (label = 'TIER1') AS regular_rows,
           count(DISTINCT participant) FILTER (label = 'TIER1') AS n1,
           count(DISTINCT participant) FILTER (label = 'TIER1_EXT') AS nx,
           count(DISTINCT participant) FILTER (label = 'TIER2') AS n2,
           count(DISTINCT participant) FILTER (label = 'TIER3') AS n3
    FROM live GROUP BY ALL
    """,
    firsts="""
    SELECT live.*, left(label, 5) AS award_tier FROM live JOIN sizes USING (cycle_number)
    WHERE CASE label WHEN 'TIER1' THEN n1 >= 2 OR nx >= 2 WHEN 'TIER1_EXT' THEN nx >= 2 AND regular_rows = 0
                     WHEN 'TIER2' THEN least(n1, n2) >= 2 WHEN 'TIER3' THEN least(n1, n2, n3) >= 2 END
    """,
    judged=with_renewal_sql(
        "SELECT firsts.*, order_ts FROM firsts JOIN member_orders USING (order_id)"
    ),
    earned="""
    FROM (SELECT cycle_number, award_tier FROM judged WHERE has_renewal
          GROUP BY ALL HAVING count(DISTINCT participant) >= 2)
    QUALIFY award_tier = 'TIER' || row_number() OVER (PARTITION BY cycle_number ORDER BY award_tier)
    """,
)

UPGRADED_TRACKINGS = with_ctes(
    """
    SELECT tracking_id, coalesce(t.customer_id, o.customer_id) AS customer_id,
           coalesce(t.user_id, o.user_id) AS user_id,
           coalesce(candidate_type, if(o.user_id IS NOT NULL, 'PROMOTER', NULL)) AS candidate_type,
           is_current IS NOT FALSE AS is_current, coalesce(first_seen_at, created_at) AS first_seen_at,
           coalesce(last_seen_at, created_at) AS last_seen_at,
           t.is_current IS NULL OR t.first_seen_at IS NULL OR t.last_seen_at IS NULL OR o.user_id IS NOT NULL
               AND (t.customer_id IS NULL OR t.user_id IS NULL OR t.candidate_type IS NULL) AS changed
    FROM stored_trackings t LEFT JOIN owners o USING (promoter_id)
    """,
    owners="""
    SELECT promoter_id, user_id, min(customer_id) AS customer_id
    FROM promoters JOIN customer_accounts USING (user_id) GROUP BY ALL
    """,
)

BACKFILLED_TRANSITIONS = with_ctes(
    """
    SELECT r.tracking_id AS previous_tracking_id, max(c.tracking_id) AS replacement_tracking_id,
           if(count(c.tracking_id) > 0, 'REPLACED', 'INACTIVATED') AS change_type,
           any_value(coalesce(r.inactivated_at, r.last_seen_at, r.created_at)) AS created_at
    FROM trackings r LEFT JOIN trackings c ON c.is_current IS NOT FALSE AND c.cycle_number = r.cycle_number
        AND c.participant = r.participant AND c.order_id = r.order_id
    WHERE NOT r.is_current AND r.transition_logged_at IS NULL GROUP BY r.tracking_id
    """,
    trackings=OLD_TRACKINGS,
)

CONSTRAINT_VIOLATIONS = with_ctes(
    """
    SELECT tracking_id, 'NOT_NULL' AS violation, 'customer_id' AS column_name FROM trackings WHERE customer_id IS NULL
    UNION ALL SELECT tracking_id, 'NOT_NULL', 'user_id' FROM trackings WHERE user_id IS NULL
    UNION ALL SELECT tracking_id, 'NOT_NULL', 'candidate_type' FROM trackings WHERE candidate_type IS NULL
    UNION ALL SELECT tracking_id, 'NOT_NULL', 'is_current' FROM trackings WHERE is_current IS NULL
    UNION ALL SELECT tracking_id, 'ALLOWED_VALUE', 'tier' FROM trackings
              WHERE label NOT IN ('TIER1', 'TIER1_EXT', 'TIER2', 'TIER3', 'NO_TIER')
    UNION ALL SELECT tracking_id, 'ALLOWED_VALUE', 'candidate_type' FROM trackings
              WHERE upper(rtrim(candidate_type)) NOT IN ('PROMOTER', 'CUSTOMER')
    UNION ALL SELECT tracking_id, 'FOREIGN_KEY', 'promotion_id' FROM trackings ANTI JOIN promotions USING (promotion_id)
    UNION ALL SELECT tracking_id, 'UNIQUE', 'natural_key' FROM trackings
              QUALIFY count(*) OVER (PARTITION BY cycle_number, participant, order_id, label) > 1
    """,
    trackings=OLD_TRACKINGS,
)
