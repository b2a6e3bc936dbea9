"""DuckDB SQL queries for programme analytics and audits."""

from tierline.queries.attribution_sql import (
    CHARGES_LINKED_BY_HISTORY,
    MEMBER_TRANSACTIONS,
)
from tierline.queries.bonus_sql import (
    BONUS_AWARDS,
    CYCLES,
    EVALUATED_CANDIDATES,
    ORDER_RENEWALS,
    TIER_CLASSIFICATION,
    awards,
    participants,
    tiers,
)
from tierline.queries.legacy_sql import LEGACY_WINDOW_COUNTS, STATIC_TRACKINGS
from tierline.queries.payouts_sql import EVALUATED_BONUSES, REVERSAL_ENTRIES
from tierline.queries.sql import with_ctes

_AWARD_COUNT_COLUMNS = ", ".join(
    f"""count(*) FILTER (sponsor_id IN (
            SELECT sponsor_id FROM granted WHERE half = '{half}' AND award_tier = 'TIER{n}'))
        AS {half.lower()}_half_{n}""" for half in ("FIRST", "SECOND") for n in (1, 2, 3)
)

BONUS_FUNNEL = with_ctes(
    f"""
    SELECT date_trunc('month', cycle_start)::DATE AS cycle_month, count(*) AS cycles,
           count(*) FILTER (sponsor_id IN (SELECT sponsor_id FROM judged)) AS with_candidates,
           count(*) FILTER (sponsor_id IN (SELECT sponsor_id FROM judged WHERE is_eligible)) AS with_eligible,
           {_AWARD_COUNT_COLUMNS},
           count(*) FILTER (sponsor_id IN (SELECT sponsor_id FROM granted WHERE via_extension)) AS by_extension
    FROM ({CYCLES}) GROUP BY cycle_month
    """,
    judged=EVALUATED_CANDIDATES,
    granted=BONUS_AWARDS,
)

REJECTION_REASONS = f"""
SELECT candidate_type, reason, product_code, count(*) AS candidates, count(DISTINCT order_id) AS orders,
       count(DISTINCT sponsor_id) AS sponsors
FROM ({EVALUATED_CANDIDATES}) WHERE NOT is_eligible
GROUP BY ROLLUP (candidate_type, reason, product_code) HAVING count(*) > 0
"""

SPONSORS_NEAR_NEXT_TIER = with_ctes(
    """
    SELECT g.sponsor_id, next_tier, (2 - count(tier))::INT AS needed, deadline_ts
    FROM goals g LEFT JOIN labelled l
        ON l.sponsor_id = g.sponsor_id AND tier = if(next_tier = 'TIER1', 'TIER1_EXT', next_tier)
    WHERE deadline_ts >= TIMESTAMP '2026-10-01' GROUP BY g.sponsor_id, next_tier, deadline_ts HAVING count(tier) < 2
    """,
    labelled=TIER_CLASSIFICATION,
    progress=f"""
    SELECT sponsor_id, cycle_start, max(order_ts) FILTER (tier = 'TIER1') AS closed1,
           max(order_ts) FILTER (tier = 'TIER2') AS closed2, count(*) FILTER (tier = 'TIER2') AS n2
    FROM ({CYCLES}) LEFT JOIN labelled USING (sponsor_id, cycle_start)
    WHERE cycle_start <= TIMESTAMP '2026-10-01' GROUP BY ALL
    """,
    goals="""
    SELECT sponsor_id, CASE WHEN n2 = 2 THEN 'TIER3' WHEN closed1 IS NOT NULL THEN 'TIER2'
                            WHEN cycle_start < TIMESTAMP '2026-09-24' THEN 'TIER1_EXT' ELSE 'TIER1' END AS next_tier,
           INTERVAL 7 DAY + CASE next_tier WHEN 'TIER3' THEN closed2 WHEN 'TIER2' THEN closed1
               WHEN 'TIER1' THEN cycle_start ELSE cycle_start + INTERVAL 7 DAY END AS deadline_ts
    FROM progress
    """,
)

RENEWALS_TO_CHASE = with_ctes(
    """
    SELECT sponsor_id, award_tier, candidate_key, order_id, last_day, renewals_needed FROM placed p
    WHERE can_renew AND renewals_needed > 0 AND NOT EXISTS (
        FROM placed q WHERE q.sponsor_id = p.sponsor_id AND q.award_tier <= p.award_tier AND q.hopeful < 2)
    """,
    placed=f"""
    SELECT sponsor_id, left(tier, 5) AS award_tier, candidate_key, order_id, order_ts::DATE + 44 AS last_day,
           NOT has_renewal AND good_payments < 2 AND last_day >= DATE '2026-10-01' AS can_renew,
           2 - count(renewal_ts) OVER team AS renewals_needed,
           count(*) FILTER (has_renewal OR can_renew) OVER team AS hopeful
    FROM ({TIER_CLASSIFICATION}) JOIN ({ORDER_RENEWALS}) USING (order_id) WHERE tier <> 'NO_TIER'
    WINDOW team AS (PARTITION BY sponsor_id, tier)
    """,
)

WINDOW_LENGTH_SENSITIVITY = with_ctes(
    """
    SELECT window_days, award_tier, half, count(*) FILTER (list_contains(lengths, window_days)) AS awards,
           count(*) FILTER (list_contains(lengths, window_days) AND NOT list_contains(lengths, 7)) AS gained,
           count(*) FILTER (list_contains(lengths, 7) AND NOT list_contains(lengths, window_days)) AS lost
    FROM grid LEFT JOIN (SELECT sponsor_id, award_tier, half, list(days) AS lengths FROM scenarios GROUP BY ALL)
        USING (award_tier, half)
    GROUP BY window_days, award_tier, half
    """,
    grid="""
    FROM (VALUES (5), (7), (10), (14)) w(window_days), (VALUES ('TIER1'), ('TIER2'), ('TIER3')) t(award_tier),
         (VALUES ('FIRST'), ('SECOND')) h(half)
    """,
    scenarios=" UNION ALL ".join(
        f"SELECT {days} AS days, * FROM ({awards(tiers(participants(days), days))})"
        for days in (5, 7, 10, 14)
    ),
)

RULE_SET_COMPARISON = with_ctes(
    f"""
    SELECT *, current_tiers = static_tiers AND static_tiers = legacy_tiers AS all_agree
    FROM (SELECT sponsor_id,
        (SELECT count(*) FROM granted g WHERE g.sponsor_id = c.sponsor_id AND half = 'FIRST')::INT AS current_tiers,
        coalesce((SELECT n FROM earned e WHERE e.sponsor_id = c.sponsor_id AND rules = 'static'), 0) AS static_tiers,
        coalesce((SELECT n FROM earned e WHERE e.sponsor_id = c.sponsor_id AND rules = 'legacy'), 0) AS legacy_tiers
        FROM ({CYCLES}) c)
    """,
    granted=BONUS_AWARDS,
    met=f"""
    SELECT 'static' AS rules, sponsor_id, tier FROM ({STATIC_TRACKINGS})
    GROUP BY ALL HAVING count(DISTINCT promoter_id) >= 2
    UNION ALL
    SELECT 'legacy', sponsor_id, window_name FROM ({LEGACY_WINDOW_COUNTS}) WHERE active_promoters + elite_orders = 2
    """,
    earned="""
    SELECT rules, sponsor_id, CASE WHEN list_has_all(list(tier), ['TIER1', 'TIER2', 'TIER3']) THEN 3
                                   WHEN list_has_all(list(tier), ['TIER1', 'TIER2']) THEN 2
                                   WHEN list_has_any(list(tier), ['TIER1', 'TIER1_EXT']) THEN 1 END AS n
    FROM met GROUP BY rules, sponsor_id
    """,
)

AWARD_LEDGER_RECONCILIATION = with_ctes(
    """
    SELECT sponsor_id, tier, half, coalesce(n, 0) AS entries, coalesce(total, 0) AS amount,
           CASE WHEN n IS NULL THEN 'NOT_POSTED' WHEN award_tier IS NULL THEN 'POSTED_WITHOUT_AWARD'
                WHEN n = 1 THEN 'MATCHED' ELSE 'POSTED_REPEATEDLY' END AS outcome
    FROM granted FULL JOIN posted USING (sponsor_id, tier, half)
    """,
    granted=f"SELECT *, right(award_tier, 1)::INT AS tier FROM ({BONUS_AWARDS})",
    posted=f"""
    SELECT promoter_id AS sponsor_id, tier, if(is_second, 'SECOND', 'FIRST') AS half,
           count(*) AS n, sum(amount) AS total
    FROM ({EVALUATED_BONUSES}) WHERE NOT is_reversed AND tier IS NOT NULL GROUP BY ALL
    """,
)

DOUBLE_COUNTED_AWARDS = with_ctes(
    """
    SELECT sponsor_id, award_tier, half, if(recounted.cycle_start IS NULL, 'LOST', 'GAINED') AS effect, surplus_rows
    FROM stated FULL JOIN recounted USING (sponsor_id, award_tier, half) JOIN surplus USING (sponsor_id)
    WHERE stated.cycle_start IS NULL OR recounted.cycle_start IS NULL
    """,
    everyone=participants(7),
    surplus="SELECT sponsor_id, count(*) - count(DISTINCT user_id) AS surplus_rows FROM everyone GROUP BY sponsor_id",
    persons="""
    FROM everyone
    QUALIFY row_number() OVER (PARTITION BY sponsor_id, user_id ORDER BY order_ts, order_id, candidate_key DESC) = 1
    """,
    stated=BONUS_AWARDS,
    recounted=awards(tiers("FROM persons", 7)),
)

AWARD_AUDIT_SAMPLE = f"""
SELECT sponsor_id, award_tier, half, count(*) OVER (PARTITION BY award_tier, half) AS stratum_size,
       row_number() OVER (PARTITION BY award_tier, half ORDER BY ticket)::INT AS draw_number, ticket
FROM (SELECT *, sha256(sponsor_id || '|' || award_tier || '|' || half) AS ticket FROM ({BONUS_AWARDS}))
QUALIFY draw_number <= ceil(stratum_size / 20)
"""

SWEEPING_REVERSALS = with_ctes(
    """
    SELECT user_id, reversals, taken_back, count(entry_id) AS voided_entries, coalesce(sum(amount), 0) AS voided_amount,
           voided_amount - taken_back AS excess
    FROM taken LEFT JOIN voided USING (user_id) GROUP BY user_id, reversals, taken_back HAVING excess > 0
    """,
    undoing=REVERSAL_ENTRIES,
    taken="""
    SELECT user_id, count(*) AS reversals, -sum(amount) AS taken_back FROM undoing WHERE reverses_id = 0 GROUP BY ALL
    """,
    voided=f"FROM ({EVALUATED_BONUSES}) b ANTI JOIN undoing u ON u.reverses_id = b.entry_id WHERE is_reversed",
)

MOVED_CHARGES = f"""
SELECT transaction_id, user_id, created_ts, amount, m.order_id AS charged_order_id, l.order_id, service
FROM ({MEMBER_TRANSACTIONS}) m JOIN ({CHARGES_LINKED_BY_HISTORY}) l USING (transaction_id)
WHERE m.order_id <> l.order_id
"""
