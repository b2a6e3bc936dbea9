"""DuckDB SQL for the expected final results of the streaming jobs, computed in batch over the full feeds."""

from tierline.queries.bonus_sql import ORDER_RENEWALS
from tierline.queries.payouts_sql import EVALUATED_BONUSES
from tierline.queries.state_sql import EXPECTED_TRACKINGS

CURRENT_TRACKINGS = f"""
SELECT sponsor_id, cycle_start, candidate_key, order_id, tier, tier1_end, ext_end, tier2_start, tier2_end,
       tier3_start, tier3_end, first_payment_id, second_payment_id
FROM ({EXPECTED_TRACKINGS})
"""

PAID_ORDER_RENEWALS = f"""
SELECT order_id, good_payments, first_payment_id, second_payment_id, renewal_payment_id
FROM ({ORDER_RENEWALS}) WHERE good_payments > 0
"""

USER_NET_BONUSES = f"""
SELECT user_id,
       count(*) FILTER (NOT is_reversed) AS standing_entries, sum(if(is_reversed, 0, amount)) AS standing_amount,
       count(*) FILTER (is_reversed) AS reversed_entries, sum(if(is_reversed, amount, 0)) AS reversed_amount
FROM ({EVALUATED_BONUSES}) GROUP BY user_id
"""

REFUND_MATCHES = """
SELECT DISTINCT c.transaction_id AS charge_id, r.transaction_id AS refund_id, order_id, c.created_ts AS charge_ts,
       r.created_ts AS refund_ts, c.amount
FROM card_transactions c JOIN card_transactions r USING (order_id)
WHERE c.success AND r.success AND c.amount > 100 AND r.amount < -100 AND c.amount + r.amount <= 0
  AND r.created_ts BETWEEN c.created_ts AND c.created_ts + INTERVAL 1 MONTH
"""

DAILY_TAKINGS = """
SELECT created_ts::DATE AS charge_date, coalesce(lower(rtrim(gateway)), 'unknown') AS gateway, count(*) AS attempts,
       count(*) FILTER (NOT success) AS declined, sum(if(success AND amount > 0, amount, 0)) AS charged,
       sum(if(success AND amount < 0, -amount, 0)) AS refunded
FROM (SELECT DISTINCT * FROM card_transactions) GROUP BY 1, 2
"""
