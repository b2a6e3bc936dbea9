"""DuckDB SQL for the expected state after one or more loads, derived from per-run snapshots rather than merges."""

from tierline.queries.bonus_sql import (
    BONUS_AWARDS,
    EVALUATED_CANDIDATES,
    PAYMENT_LINKS,
    TIER_CLASSIFICATION,
)
from tierline.queries.sql import as_of_sql, with_ctes

_MONTHLY_RUNS = ("2026-08-01", "2026-09-01", "2026-10-01")
_TRACKING_KEY = "sponsor_id, candidate_key, order_id, tier"

EXPECTED_TRACKINGS = with_ctes(
    """
    SELECT left(sha256(concat_ws('|', promotion_id, sponsor_id, cycle_start, candidate_key, order_id, tier)), 32)
               AS tracking_id,
           promotion_id, sponsor_id, cycle_start, candidate_key, candidate_type, customer_id, user_id, order_id, tier,
           coalesce(if(tier = 'TIER1_EXT', cx, c1), cycle_start + INTERVAL 7 DAY) AS tier1_end,
           cycle_start + INTERVAL 14 DAY AS ext_end, c1 AS tier2_start, c2 AS tier2_end, c2 AS tier3_start,
           c3 AS tier3_end, first_payment_id, second_payment_id
    FROM labelled LEFT JOIN closes USING (sponsor_id) LEFT JOIN links USING (order_id)
    JOIN promotions ON code = 'LAUNCH_26'
    """,
    labelled=TIER_CLASSIFICATION,
    links=PAYMENT_LINKS,
    closes="""
    SELECT sponsor_id, max(order_ts) FILTER (tier = 'TIER1') AS c1, max(order_ts) FILTER (tier = 'TIER1_EXT') AS cx,
           max(order_ts) FILTER (tier = 'TIER2') AS c2, max(order_ts) FILTER (tier = 'TIER3') AS c3
    FROM (FROM labelled QUALIFY row_number() OVER (PARTITION BY sponsor_id, tier ORDER BY order_ts) = 2) GROUP BY ALL
    """,
)


def _runs(run_times: tuple[str, ...]) -> str:
    return " UNION ALL ".join(f"SELECT TIMESTAMP '{time}' AS run" for time in run_times)


def _union_snapshots_sql(found: str, run_times: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT *, TIMESTAMP '{time}' AS seen FROM ({as_of_sql(time, found)})"
        for time in run_times
    )


def stored_rows_sql(found: str, key: str, run_times: tuple[str, ...]) -> str:
    """Build SQL that evaluates the `found` query at each run and keeps the latest row per key, with audit columns."""
    return with_ctes(
        f"""
        SELECT * EXCLUDE (seen), seen = (SELECT max(run) FROM runs) AS is_current,
               min(seen) OVER (PARTITION BY {key}) AS first_seen_at, seen AS last_seen_at,
               (SELECT min(run) FROM runs WHERE run > seen) AS inactivated_at
        FROM sightings QUALIFY seen = max(seen) OVER (PARTITION BY {key})
        """,
        runs=_runs(run_times),
        sightings=_union_snapshots_sql(found, run_times),
    )


def stored_evidence_sql(run_times: tuple[str, ...]) -> str:
    """Build SQL for each award and its supporting trackings across runs, with the run at which each first appeared."""
    return with_ctes(
        """
        SELECT sponsor_id, cycle_start, award_tier, half, candidate_key, order_id, tier,
               min(min(run)) OVER (PARTITION BY sponsor_id, award_tier, half) AS award_created_at,
               min(run) AS detail_created_at
        FROM (SELECT *, 'FIRST' AS half, seen AS run FROM firsts
              UNION ALL BY NAME
              SELECT r.* REPLACE (e.award_tier AS award_tier), 'SECOND' AS half
              FROM earned e JOIN renewed r ON r.run = e.run AND r.sponsor_id = e.sponsor_id
              WHERE r.award_tier <= e.award_tier)
        GROUP BY sponsor_id, cycle_start, award_tier, half, candidate_key, order_id, tier
        """,
        runs=_runs(run_times),
        sightings=_union_snapshots_sql(EXPECTED_TRACKINGS, run_times),
        firsts="""
        SELECT *, left(tier, 5) AS award_tier FROM sightings WHERE tier <> 'NO_TIER'
        QUALIFY count(*) OVER (PARTITION BY seen, sponsor_id, left(tier, 5)) >= 2
        """,
        supporters="""
        SELECT run, s.*, left(tier, 5) AS award_tier FROM runs JOIN sightings s ON seen <= run
        WHERE EXISTS (FROM firsts f WHERE f.tracking_id = s.tracking_id AND f.seen <= run)
        QUALIFY seen = max(seen) OVER (PARTITION BY run, tracking_id)
        """,
        renewed="""
        SELECT DISTINCT s.* EXCLUDE (payment_id)
        FROM (SELECT *, unnest([first_payment_id, second_payment_id]) AS payment_id FROM supporters) s
        JOIN recurring_payments p USING (payment_id) JOIN member_orders o ON o.order_id = s.order_id
        WHERE (reverted IS NOT TRUE OR reverted_ts > run) AND p.created_ts::DATE - order_ts::DATE BETWEEN 1 AND 44
        """,
        earned="""
        FROM (SELECT run, sponsor_id, award_tier FROM renewed GROUP BY ALL HAVING count(DISTINCT candidate_key) >= 2)
        QUALIFY award_tier = 'TIER' || row_number() OVER (PARTITION BY run, sponsor_id ORDER BY award_tier)
        """,
    )


BONUS_LOAD = f"""
SELECT *, true AS is_current, TIMESTAMP '2026-10-01' AS first_seen_at, TIMESTAMP '2026-10-01' AS last_seen_at,
       NULL::TIMESTAMP AS inactivated_at
FROM ({EXPECTED_TRACKINGS})
"""

BONUS_REFRESH = stored_rows_sql(EXPECTED_TRACKINGS, _TRACKING_KEY, _MONTHLY_RUNS)

BONUS_REFRESH_CHANGED_SPONSORS = with_ctes(
    """
    FROM after_both WHERE sponsor_id IN (FROM changed)
    UNION ALL FROM after_first ANTI JOIN changed USING (sponsor_id)
    """,
    after_first=stored_rows_sql(EXPECTED_TRACKINGS, _TRACKING_KEY, ("2026-09-24",)),
    after_both=stored_rows_sql(
        EXPECTED_TRACKINGS, _TRACKING_KEY, ("2026-09-24", "2026-10-01")
    ),
    visible=as_of_sql("2026-10-01", EVALUATED_CANDIDATES),
    changed="""
    SELECT sponsor_id FROM (
        SELECT unnest([sponsor_id, previous_sponsor_id]) AS sponsor_id, moved_ts AS ts FROM promoters
        UNION ALL SELECT sponsor_id, unnest([created_ts, status_ts]) FROM visible
        UNION ALL SELECT sponsor_id, unnest([received_ts, reverted_ts])
                  FROM visible JOIN recurring_payments USING (order_id) WHERE received_ts <= TIMESTAMP '2026-10-01')
    WHERE ts > TIMESTAMP '2026-09-24' AND ts <= TIMESTAMP '2026-10-01'
    """,
)

CANDIDATE_HISTORY = f"""
SELECT sponsor_id, candidate_key, order_id, candidate_type, coalesce(status, '') AS order_status, reason, is_eligible,
       is_current, first_seen_at, last_seen_at, inactivated_at
FROM ({stored_rows_sql(EVALUATED_CANDIDATES, "sponsor_id, candidate_key, order_id", _MONTHLY_RUNS)})
"""

TRACKING_TRANSITIONS = with_ctes(
    """
    SELECT a.seen + INTERVAL 1 MONTH AS created_at, a.sponsor_id, a.candidate_key, a.order_id, a.tier AS previous_tier,
           b.tier AS replacement_tier, if(b.tier IS NULL, 'INACTIVATED', 'REPLACED') AS change_type
    FROM sightings a LEFT JOIN sightings b ON b.seen = a.seen + INTERVAL 1 MONTH AND b.sponsor_id = a.sponsor_id
        AND b.candidate_key = a.candidate_key AND b.order_id = a.order_id
    WHERE a.seen < TIMESTAMP '2026-10-01' AND a.tier IS DISTINCT FROM b.tier
    """,
    sightings=_union_snapshots_sql(TIER_CLASSIFICATION, _MONTHLY_RUNS),
)

AWARD_HISTORY = stored_evidence_sql(_MONTHLY_RUNS)

TOP_SPONSOR_CASE = with_ctes(
    f"""
    SELECT sponsor_id, t.cycle_start, candidate_key, order_id, tier, is_current, first_seen_at, last_seen_at,
           inactivated_at, first_payment_id, second_payment_id, award_tier, half, award_created_at
    FROM tracked t LEFT JOIN evidence USING ({_TRACKING_KEY}) WHERE sponsor_id IN (FROM caller)
    """,
    tracked=stored_rows_sql(EXPECTED_TRACKINGS, _TRACKING_KEY, _MONTHLY_RUNS[1:]),
    evidence=stored_evidence_sql(_MONTHLY_RUNS[1:]),
    caller="""
    SELECT sponsor_id FROM evidence WHERE half = 'FIRST' AND award_created_at = TIMESTAMP '2026-09-01'
    GROUP BY sponsor_id, cycle_start ORDER BY count(DISTINCT award_tier) DESC, cycle_start DESC, sponsor_id LIMIT 1
    """,
)

UNSUPPORTED_AWARDS = with_ctes(
    f"""
    SELECT sponsor_id, award_tier, half, award_created_at, count(*) AS details,
           count(*) FILTER (NOT is_current) AS retired_details,
           if(EXISTS (FROM granted g WHERE g.sponsor_id = h.sponsor_id AND g.award_tier = h.award_tier),
              'RENEWALS_LOST', 'TIER_LOST') AS cause
    FROM (FROM history ANTI JOIN granted USING (sponsor_id, award_tier, half) JOIN kept USING ({_TRACKING_KEY})) h
    GROUP BY sponsor_id, award_tier, half, award_created_at
    """,
    history=AWARD_HISTORY,
    kept=BONUS_REFRESH,
    granted=BONUS_AWARDS,
)

_PAYLOAD_COLUMNS = """customer_id user_id candidate_type tier1_end ext_end tier2_start tier2_end tier3_start tier3_end
first_payment_id second_payment_id""".split()
_COLUMN_DIFF_EXPRS = ", ".join(
    f"CASE WHEN e.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in _PAYLOAD_COLUMNS
)
_COMPARISON_CTES = {
    "expected_candidates": EVALUATED_CANDIDATES,
    "expected_trackings": EXPECTED_TRACKINGS,
    "kept_candidates": as_of_sql("2026-09-01", EVALUATED_CANDIDATES),
    "kept_trackings": as_of_sql("2026-09-01", EXPECTED_TRACKINGS),
}

LOAD_VALIDATION = with_ctes(
    f"""
    SELECT 'TRACKING_PAYLOAD_MISMATCH' AS finding, {_TRACKING_KEY}, concat_ws(',', {_COLUMN_DIFF_EXPRS}) AS differing_columns
    FROM expected_trackings e JOIN kept_trackings s USING ({_TRACKING_KEY}) WHERE differing_columns <> ''
    UNION ALL SELECT 'MISSING_TRACKING', {_TRACKING_KEY}, NULL
    FROM expected_trackings ANTI JOIN kept_trackings USING ({_TRACKING_KEY})
    UNION ALL SELECT 'EXTRA_TRACKING', {_TRACKING_KEY}, NULL
    FROM kept_trackings ANTI JOIN expected_trackings USING ({_TRACKING_KEY})
    UNION ALL SELECT 'MISSING_CANDIDATE', sponsor_id, candidate_key, order_id, NULL, NULL
    FROM expected_candidates ANTI JOIN kept_candidates USING (sponsor_id, candidate_key, order_id)
    UNION ALL SELECT 'EXTRA_CANDIDATE', sponsor_id, candidate_key, order_id, NULL, NULL
    FROM kept_candidates ANTI JOIN expected_candidates USING (sponsor_id, candidate_key, order_id)
    """,
    **_COMPARISON_CTES,
)

LOAD_VALIDATION_SUMMARY = with_ctes(
    """
    SELECT subject, candidate_type, category, count(*) FILTER (NOT is_kept) AS expected_rows,
           count(*) FILTER (is_kept) AS stored_rows, expected_rows = stored_rows AS agrees
    FROM (SELECT 'TRACKINGS' AS subject, candidate_type, tier AS category, false AS is_kept FROM expected_trackings
          UNION ALL SELECT 'TRACKINGS', candidate_type, tier, true FROM kept_trackings
          UNION ALL SELECT 'CANDIDATES', candidate_type, if(is_eligible, 'ELIGIBLE', 'REJECTED'), false
                    FROM expected_candidates
          UNION ALL SELECT 'CANDIDATES', candidate_type, if(is_eligible, 'ELIGIBLE', 'REJECTED'), true
                    FROM kept_candidates)
    GROUP BY subject, candidate_type, category
    """,
    **_COMPARISON_CTES,
)
