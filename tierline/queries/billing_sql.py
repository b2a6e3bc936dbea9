"""DuckDB SQL for undetected renewals, payment retries, charge reconciliation, product history and survival analysis."""

from tierline.queries.bonus_sql import SUCCESSFUL_PAYMENTS, ORDER_RENEWALS
from tierline.queries.payouts_sql import UNREFUNDED_FEES
from tierline.queries.sql import with_ctes

HIDDEN_RENEWALS = f"""
SELECT order_id, payment_id, n::INT AS payment_number, p.created_ts AS payment_ts,
       (p.created_ts::DATE - order_ts::DATE)::INT AS days
FROM ({SUCCESSFUL_PAYMENTS}) p JOIN member_orders USING (order_id) WHERE days BETWEEN 1 AND 44
QUALIFY n = min(n) OVER (PARTITION BY order_id) AND n > 2
"""

PAYMENT_RETRY_EPISODES = with_ctes(
    """
    SELECT e.order_id, first_payment_id, started_ts, failures, s.created_ts AS recovered_ts,
           (started_ts::DATE - order_ts::DATE BETWEEN 1 AND 44
            AND (recovered_ts IS NULL OR recovered_ts::DATE - order_ts::DATE > 44)) IS TRUE AS missed_renewal
    FROM episodes e LEFT JOIN counted s ON s.order_id = e.order_id AND s.went_through AND s.successes = e.successes + 1
    LEFT JOIN member_orders o ON o.order_id = e.order_id
    """,
    counted="""
    SELECT *, sum(went_through::INT) OVER (PARTITION BY order_id ORDER BY created_ts, payment_id) AS successes
    FROM (SELECT DISTINCT *, (lower(rtrim(status)) = 'success') IS TRUE AS went_through FROM recurring_payments)
    """,
    episodes="""
    SELECT order_id, successes, first(payment_id ORDER BY created_ts, payment_id) AS first_payment_id,
           min(created_ts) AS started_ts, count(*) AS failures
    FROM counted WHERE NOT went_through GROUP BY ALL
    """,
)

PAYMENT_CHARGE_RECONCILIATION = with_ctes(
    """
    SELECT payment_id, p.order_id, count(transaction_id) OVER (PARTITION BY payment_id) AS possible_charges,
           transaction_id, amount
    FROM good p LEFT JOIN charges c ON c.order_id = p.order_id
        AND c.created_ts >= p.created_ts - INTERVAL 60 SECOND AND c.created_ts <= p.created_ts + INTERVAL 60 SECOND
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY abs(epoch_us(c.created_ts) - epoch_us(p.created_ts)), transaction_id) = 1
    """,
    good=SUCCESSFUL_PAYMENTS,
    charges="SELECT DISTINCT * FROM card_transactions WHERE success AND amount > 0",
)

RENEWAL_DISAGREEMENTS = with_ctes(
    """
    SELECT order_id, order_ts, fee_ts, 'PAYMENTS' AS renewed_by, renewal_ts
    FROM compared WHERE has_renewal AND by_fees IS NULL
    UNION ALL
    SELECT order_id, order_ts, fee_ts, 'FEES', by_fees FROM compared WHERE by_fees IS NOT NULL AND NOT has_renewal
    """,
    fees=UNREFUNDED_FEES,
    joined="""
    SELECT e.order_id, min(e.created_ts) AS fee_ts, min(r.created_ts) AS by_fees
    FROM fees e LEFT JOIN fees r ON r.order_id = e.order_id AND r.fee_kind = 'RENEWAL'
        AND r.created_ts < e.created_ts::DATE + INTERVAL 1 MONTH + INTERVAL 15 DAY
    WHERE e.fee_kind = 'ENROLLMENT' GROUP BY e.order_id
    """,
    compared=f"FROM joined JOIN member_orders USING (order_id) JOIN ({ORDER_RENEWALS}) USING (order_id)",
)

ORDER_PRODUCT_PERIODS = with_ctes(
    """
    SELECT order_id, (row_number() OVER in_time)::INT AS period_number, product_code, valid_from,
           lead(valid_from) OVER in_time AS valid_to
    FROM (FROM points QUALIFY product_code IS DISTINCT FROM
          lag(product_code) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST))
    WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
    """,
    points="""
    SELECT order_id, coalesce(previous_product_code, product_code) AS product_code, NULL::TIMESTAMP AS valid_from
    FROM member_orders LEFT JOIN product_changes c USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY c.created_ts, change_id) = 1
    UNION ALL
    SELECT order_id, new_product_code, c.created_ts FROM member_orders JOIN product_changes c USING (order_id)
    QUALIFY change_id = max(change_id) OVER (PARTITION BY order_id, c.created_ts)
    """,
)

MEMBERSHIP_SURVIVAL = with_ctes(
    """
    SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY product_code ORDER BY days) AS survival
    FROM (SELECT product_code, days,
                 (SELECT count(*) FROM lives l WHERE l.product_code = e.product_code AND l.days >= e.days) AS at_risk,
                 count(*) AS ended
          FROM lives e WHERE NOT is_running GROUP BY product_code, days)
    """,
    lives="""
    SELECT product_code, (lower(rtrim(status)) = 'active') IS TRUE AS is_running,
           (if(is_running, DATE '2026-10-01', status_ts::DATE) - order_ts::DATE)::INT AS days
    FROM member_orders
    WHERE order_ts < TIMESTAMP '2026-10-01' AND (is_running OR status_ts BETWEEN order_ts AND TIMESTAMP '2026-10-01')
    """,
)
