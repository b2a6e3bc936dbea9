"""DuckDB SQL for earnings, revenue and cost forecasts."""

from tierline.queries.attribution_sql import (
    MEMBER_TRANSACTIONS,
    TRANSACTION_ATTRIBUTION,
)
from tierline.queries.bonus_sql import CANDIDATE_ORDERS, CYCLES
from tierline.queries.payouts_sql import LEDGER_NET_BONUSES, PENDING_SECOND_HALVES
from tierline.queries.sql import with_ctes

SPONSOR_LEADERBOARD = with_ctes(
    """
    SELECT earned_month, row_number() OVER (PARTITION BY earned_month ORDER BY amount DESC, user_id)::INT AS place,
           user_id, user_name, entries, amount, sum(amount) OVER (PARTITION BY earned_month) AS month_amount
    FROM earners JOIN user_profiles USING (user_id) QUALIFY place <= 10
    """,
    earners=f"""
    SELECT date_trunc('month', earned_ts)::DATE AS earned_month, user_id, count(*) AS entries, sum(amount) AS amount
    FROM ({LEDGER_NET_BONUSES}) GROUP BY ALL
    """,
)

SERVICE_REVENUE = f"""
SELECT date_trunc('month', created_ts)::DATE AS charge_month,
       coalesce(lower(rtrim(service)), 'unattributed') AS service,
       count(*) FILTER (amount > 0) AS charges, sum(greatest(amount, 0)) AS charged,
       count(*) FILTER (amount < 0) AS refunds, sum(greatest(-amount, 0)) AS refunded, charged - refunded AS net,
       count(DISTINCT user_id) FILTER (amount > 0) AS payers
FROM ({TRANSACTION_ATTRIBUTION}) GROUP BY 1, 2
"""

PROMOTER_STATEMENTS = """
SELECT *, sum(credited - debited - paid_out) OVER (PARTITION BY promoter_id ORDER BY earned_month) AS balance
FROM (SELECT promoter_id, date_trunc('month', earned_ts)::DATE AS earned_month, count(*) AS entries,
             sum(greatest(amount, 0)) AS credited, sum(greatest(-amount, 0)) AS debited,
             sum(if(paid, amount, 0)) AS paid_out
      FROM commission_ledger GROUP BY ALL)
"""

BONUS_COST_FORECAST = with_ctes(
    """
    SELECT tier, DATE '2025-04-07' + 7 * n::INT AS week_start, slope, greatest(intercept + slope * n, 0) AS forecast
    FROM (SELECT tier, regr_slope(spent, n) AS slope, regr_intercept(spent, n) AS intercept FROM weekly GROUP BY tier),
         range(77, 85) weeks(n)
    """,
    bonuses=f"SELECT *, date_trunc('week', earned_ts)::DATE AS monday FROM ({LEDGER_NET_BONUSES})",
    grid="SELECT *, DATE '2025-04-07' + 7 * n::INT AS monday FROM (VALUES (1), (2), (3)) t(tier), range(77) weeks(n)",
    weekly="""
    SELECT tier, n, coalesce(sum(amount), 0) AS spent FROM grid LEFT JOIN bonuses USING (tier, monday) GROUP BY tier, n
    """,
)

BONUS_PAYBACK = with_ctes(
    """
    SELECT *, sum(takings - bonus_cost) OVER (PARTITION BY cycle_month, top_tier ORDER BY activity_month) AS balance
    FROM (SELECT date_trunc('month', cycle_start)::DATE AS cycle_month, top_tier,
                 date_trunc('month', ts)::DATE AS activity_month, count(DISTINCT user_id) FILTER (taken > 0) AS payers,
                 coalesce(sum(taken), 0) AS takings, coalesce(sum(spent), 0) AS bonus_cost
          FROM (FROM costs UNION ALL BY NAME FROM charges) JOIN cohorts USING (sponsor_id) GROUP BY 1, 2, 3)
    """,
    starts=CYCLES,
    costs=f"""
    SELECT sponsor_id, tier, earned_ts AS ts, amount AS spent
    FROM ({LEDGER_NET_BONUSES}) JOIN starts ON promoter_id = sponsor_id AND earned_ts >= cycle_start
    """,
    cohorts="""
    SELECT sponsor_id, cycle_start, coalesce(max(tier), 0) AS top_tier FROM starts LEFT JOIN costs USING (sponsor_id)
    GROUP BY ALL
    """,
    owners=f"""
    FROM ({CANDIDATE_ORDERS}) QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY cycle_start, sponsor_id) = 1
    """,
    charges=f"""
    SELECT sponsor_id, user_id, t.created_ts AS ts, amount AS taken
    FROM ({MEMBER_TRANSACTIONS}) t JOIN owners USING (user_id) WHERE t.created_ts >= cycle_start
    """,
)

PAYOUT_BALANCES = with_ctes(
    """
    SELECT d.promoter_id, count(*) AS entries, count(*) FILTER (is_new) AS second_halves, sum(amount) AS amount,
           CASE WHEN p.promoter_id IS NULL THEN 'UNKNOWN_PROMOTER' WHEN agent_status IS DISTINCT FROM 1 THEN 'INACTIVE'
                WHEN sum(amount) <= 0 THEN 'CARRIED' ELSE 'PAID' END AS outcome
    FROM due d LEFT JOIN promoters p ON p.promoter_id = d.promoter_id
    GROUP BY d.promoter_id, p.promoter_id, agent_status
    """,
    due=f"""
    SELECT promoter_id, amount, false AS is_new FROM commission_ledger
    WHERE paid IS NOT TRUE AND coalesce(payment_ts, earned_ts + INTERVAL 4 DAY) <= TIMESTAMP '2026-10-01'
    UNION ALL
    SELECT promoter_id, owed.amount, true FROM ({PENDING_SECOND_HALVES}) owed JOIN commission_ledger USING (entry_id)
    WHERE payout_type IS NOT NULL
    """,
)
