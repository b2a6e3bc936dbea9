"""DuckDB SQL queries for net bonuses, membership fees, member pairs, claims and pending payouts."""

from tierline.queries.attribution_sql import LINKED_TRANSACTIONS
from tierline.queries.sql import with_ctes

USER_LEDGER_ENTRIES = """
SELECT l.* EXCLUDE (kind), user_id, type_name, t.kind, t.active AND type_name ILIKE '%launch bonus%' AS is_bonus_type
FROM commission_ledger l JOIN ledger_types t USING (type_code) JOIN promoters USING (promoter_id)
JOIN user_profiles USING (user_id)
"""

REVERSAL_ENTRIES = f"""
FROM ({USER_LEDGER_ENTRIES}) WHERE is_bonus_type AND kind = 1 OR type_name ILIKE '%admin%' AND amount < 0
    AND regexp_matches(lower(description), 'launch|lnb') AND description NOT ILIKE '%token%'
"""

EVALUATED_BONUSES = with_ctes(
    """
    SELECT *,
           CASE WHEN type_name ILIKE '%launch bonus 1%' THEN 1 WHEN type_name ILIKE '%launch bonus 2%' THEN 2
                WHEN type_name ILIKE '%launch bonus 3%' THEN 3 END AS tier,
           (type_name ILIKE '%2nd half%' OR regexp_matches(lower(description), 'econd|2nd|part 2')) IS TRUE
               AS is_second,
           EXISTS (FROM reversals r WHERE r.reverses_id = b.entry_id) OR EXISTS (
               FROM reversals r WHERE r.reverses_id = 0 AND r.user_id = b.user_id AND r.earned_ts >= b.earned_ts
           ) AS is_reversed
    FROM entries b WHERE is_bonus_type AND kind = 0
    """,
    entries=USER_LEDGER_ENTRIES,
    reversals=REVERSAL_ENTRIES,
)

LEDGER_NET_BONUSES = f"""
SELECT entry_id, user_id, promoter_id, type_code, tier, amount, earned_ts FROM ({EVALUATED_BONUSES}) WHERE NOT is_reversed
"""

OPEN_FIRST_HALVES = with_ctes(
    """
    SELECT entry_id, f.user_id, promoter_id, tier, amount, earned_ts,
           earned_ts::DATE <= enroll_ts::DATE + 21 AS is_standard,
           if(is_standard, NULL, earned_ts::DATE - 7) AS promo_start,
           if(is_standard, NULL, earned_ts::DATE) AS promo_end
    FROM standing f JOIN promoters USING (promoter_id)
    WHERE tier IS NOT NULL AND type_name NOT ILIKE '%2nd half%'
      AND earned_ts BETWEEN TIMESTAMP '2026-01-01' AND TIMESTAMP '2026-09-01'
      AND NOT EXISTS (
          FROM standing s WHERE s.user_id = f.user_id AND s.earned_ts > f.earned_ts AND s.is_second
          AND (contains(lower(s.type_name), 'launch bonus ' || f.tier)
               OR contains(lower(s.description), 'launch bonus ' || f.tier)
               OR contains(lower(s.description), 'lnb' || f.tier)))
    """,
    standing=f"FROM ({EVALUATED_BONUSES}) WHERE NOT is_reversed",
)

_ENROLLMENT_CTES = {
    "halves": OPEN_FIRST_HALVES,
    "referrals": """
    SELECT entry_id, customer_id, a.user_id, p.enroll_ts
    FROM halves h JOIN promoters p ON p.sponsor_id = h.promoter_id JOIN customer_accounts a ON a.user_id = p.user_id
    UNION ALL
    SELECT entry_id, customer_id, a.user_id, a.enroll_ts
    FROM halves h JOIN customer_accounts a ON a.sponsor_user_id = h.user_id
    WHERE a.user_id NOT IN (SELECT user_id FROM promoters)
    """,
    "enrollments": """
    SELECT entry_id, order_id, r.user_id AS member_user_id, min(r.enroll_ts) AS enroll_ts,
           if(lower(rtrim(name)) = 'membership pro' AND is_elite, 'Membership Elite', name) AS service
    FROM referrals r JOIN user_profiles USING (user_id) JOIN member_orders USING (customer_id)
    JOIN products USING (product_code) JOIN halves USING (entry_id) JOIN promoters s USING (promoter_id)
    WHERE lower(rtrim(tenant)) = 'main' AND name ILIKE '%membership%'
      AND if(is_standard, r.enroll_ts BETWEEN s.enroll_ts AND s.enroll_ts + INTERVAL 21 DAY,
             r.enroll_ts::DATE BETWEEN promo_start AND promo_end)
    GROUP BY ALL
    """,
}

DIRECT_ENROLLMENTS = with_ctes("FROM enrollments", **_ENROLLMENT_CTES)

UNREFUNDED_FEES = with_ctes(
    """
    SELECT *, CASE
        WHEN amount > 200 AND (contains(kind, 'enrollment elite') OR description ILIKE '%to elite%') THEN 'ENROLLMENT'
        WHEN amount > 100 AND amount < 200 AND contains(kind, 'membership™ elite') THEN 'RENEWAL' END AS fee_kind
    FROM charges f
    WHERE fee_kind IS NOT NULL AND kind NOT IN ('token purchase', 'travel credits', 'business centre fee')
      AND NOT EXISTS (
          FROM charges r WHERE r.user_id = f.user_id AND r.order_id = f.order_id AND r.amount < -100
          AND f.amount + r.amount <= 0 AND r.created_ts BETWEEN f.created_ts AND f.created_ts + INTERVAL 1 MONTH)
    """,
    charges=LINKED_TRANSACTIONS,
)

NET_MEMBERSHIP_FEES = f"SELECT transaction_id, user_id, order_id, fee_kind, created_ts, amount FROM ({UNREFUNDED_FEES})"

_MEMBER_CTES = _ENROLLMENT_CTES | {
    "fees": UNREFUNDED_FEES,
    "joining_fees": """
    SELECT user_id AS member_user_id, order_id, min(transaction_id) AS transaction_id, created_ts AS fee_ts,
           created_ts::DATE + INTERVAL 1 MONTH + INTERVAL 15 DAY AS deadline_ts
    FROM fees WHERE fee_kind = 'ENROLLMENT'
    GROUP BY user_id, order_id, created_ts, amount, kind, lower(rtrim(description))
    """,
    "payers": """
    SELECT entry_id,
           row_number() OVER (PARTITION BY entry_id ORDER BY fee_ts, member_user_id, order_id, transaction_id)::INT
               AS member_seq,
           member_user_id, order_id, service, transaction_id, fee_ts, deadline_ts,
           (SELECT min(created_ts) FROM fees r WHERE fee_kind = 'RENEWAL' AND r.user_id = f.member_user_id
            AND r.order_id = f.order_id AND r.created_ts < f.deadline_ts) AS renewal_ts
    FROM enrollments JOIN joining_fees f USING (member_user_id, order_id)
    """,
}

ENROLLMENT_FEE_RENEWALS = with_ctes("FROM payers", **_MEMBER_CTES)

_PAIR_CTES = _MEMBER_CTES | {
    "named": "SELECT payers.*, user_name FROM payers JOIN user_profiles ON user_id = member_user_id",
    "pairs": """
    SELECT a.entry_id, if(is_standard, (a.member_seq + 1) // 2, tier) AS pair_tier,
           1 + (b.entry_id IS NOT NULL)::INT AS members,
           (a.renewal_ts IS NOT NULL)::INT + (b.renewal_ts IS NOT NULL)::INT AS renewed_members,
           a.member_user_id AS member1_user_id, a.user_name AS member1_user_name, a.order_id AS member1_order_id,
           a.service AS member1_service, a.fee_ts AS member1_fee_ts, a.renewal_ts AS member1_renewal_ts,
           b.member_user_id AS member2_user_id, b.user_name AS member2_user_name, b.order_id AS member2_order_id,
           b.service AS member2_service, b.fee_ts AS member2_fee_ts, b.renewal_ts AS member2_renewal_ts
    FROM named a JOIN halves USING (entry_id)
    LEFT JOIN named b ON b.entry_id = a.entry_id AND b.member_seq = a.member_seq + 1
    WHERE a.member_seq = 1 OR is_standard AND a.member_seq IN (3, 5)
    """,
}

MEMBER_PAIRS = with_ctes("FROM pairs", **_PAIR_CTES)

_CLAIM_CTES = _PAIR_CTES | {
    "renewed": """
    SELECT entry_id, h.user_id, tier, amount, earned_ts AS first_half_ts,
           greatest(member1_renewal_ts, member2_renewal_ts)::DATE AS renewal_date,
           greatest(renewal_date, earned_ts::DATE + 20) AS earned_date,
           type_code AS payout_type_code, type_name AS payout_type,
           if(agent_status = 1, 'Active', 'Inactive') AS standing,
           CASE coalesce(p.active, 0) WHEN 0 THEN 'Unqualified' WHEN 1 THEN 'Qualified' WHEN 2 THEN 'Cancelled' END
               AS qualification
    FROM halves h JOIN pairs USING (entry_id) JOIN promoters p USING (promoter_id)
    LEFT JOIN ledger_types t ON t.active AND kind = 0 AND type_name ILIKE '%2nd half%'
        AND contains(lower(type_name), 'launch bonus ' || tier)
    WHERE pair_tier = tier AND renewed_members = 2
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY type_code) = 1
    """,
    "claims": """
    SELECT *, count(*) OVER (PARTITION BY user_id, tier) AS claim_count,
           row_number() OVER (PARTITION BY user_id, tier ORDER BY earned_date, first_half_ts, entry_id)::INT
               AS claim_seq
    FROM renewed
    """,
}

SECOND_HALF_CLAIMS = with_ctes("FROM claims", **_CLAIM_CTES)

DUPLICATE_CLAIMS = with_ctes(
    """
    SELECT user_id, tier, user_name, count(*) AS claims, sum(amount) AS claimed_amount,
           arg_min(entry_id, claim_seq) AS first_entry_id, arg_max(entry_id, claim_seq) AS last_entry_id
    FROM claims JOIN user_profiles USING (user_id) WHERE standing = 'Active' GROUP BY ALL HAVING count(*) > 1
    """,
    **_CLAIM_CTES,
)

_PAYABLE_CTES = _CLAIM_CTES | {
    "payable": """
    FROM claims c
    WHERE standing = 'Active' AND renewal_date::TIMESTAMP > first_half_ts + INTERVAL 25 DAY
      AND NOT EXISTS (FROM claims o WHERE o.standing = 'Active' AND o.user_id = c.user_id AND o.tier = c.tier
                      AND o.entry_id <> c.entry_id)
      AND NOT EXISTS (FROM commission_ledger l JOIN promoters p USING (promoter_id)
                      WHERE p.user_id = c.user_id AND type_code = payout_type_code AND l.amount = c.amount
                      AND l.earned_ts::DATE - first_half_ts::DATE BETWEEN 30 AND 50)
    """,
}

PENDING_SECOND_HALVES = with_ctes(
    """
    SELECT entry_id, c.user_id, concat(first_name, ' ', last_name) AS sponsor_name, user_name, payout_type, earned_date,
           strftime(earned_date, '%m/%d/%Y') AS earned_text, c.amount, 'Second Half' AS description, claim_count,
           claim_seq, if(is_standard, 'Normal', 'Promotion / Outside 21 days') AS bonus_rule, promo_start, promo_end
    FROM payable c JOIN user_profiles USING (user_id) JOIN halves USING (entry_id)
    """,
    **_PAYABLE_CTES,
)

SECOND_HALF_LIABILITY = with_ctes(
    """
    SELECT tier, stage,
           CASE WHEN days <= 60 THEN 'up to 60' WHEN days <= 90 THEN '61-90' WHEN days <= 180 THEN '91-180'
                ELSE 'over 180' END AS age_band,
           count(*) AS entries, count(DISTINCT user_id) AS sponsors, sum(amount) AS amount
    FROM (SELECT *, DATE '2026-10-01' - earned_ts::DATE AS days, CASE
              WHEN entry_id IN (SELECT entry_id FROM payable) THEN 'PAYABLE'
              WHEN entry_id IN (SELECT entry_id FROM claims) THEN 'HELD'
              WHEN EXISTS (FROM pairs p WHERE p.entry_id = h.entry_id AND pair_tier = tier AND members = 2)
                  THEN 'NOT_RENEWED' ELSE 'NO_PAIR' END AS stage
          FROM halves h)
    GROUP BY ALL
    """,
    **_PAYABLE_CTES,
)

HELD_SECOND_HALVES = with_ctes(
    """
    SELECT entry_id, user_id, user_name, tier, amount,
           CASE WHEN standing = 'Inactive' THEN 'SPONSOR_INACTIVE'
                WHEN count(*) FILTER (standing = 'Active') OVER (PARTITION BY user_id, tier) > 1 THEN 'DUPLICATE_CLAIM'
                WHEN renewal_date <= first_half_ts::DATE + 25 THEN 'RENEWED_TOO_SOON'
                ELSE 'ALREADY_PAID' END AS hold_reason,
           concat('/payments/', user_name) AS payment_link
    FROM claims ANTI JOIN payable USING (entry_id) JOIN user_profiles USING (user_id)
    """,
    **_PAYABLE_CTES,
)
