"""DuckDB SQL for the sponsor hierarchy and linked accounts, using recursive CTEs that traverse one hop at a time."""

from tierline.queries.sql import with_ctes

UPLINES = """
WITH RECURSIVE walk AS (
    SELECT promoter_id, promoter_id AS upline_id, sponsor_id AS next_id, 0 AS steps, [promoter_id] AS visited
    FROM promoters
    UNION ALL
    SELECT w.promoter_id, p.promoter_id, p.sponsor_id, steps + 1, list_append(visited, p.promoter_id)
    FROM walk w JOIN promoters p ON p.promoter_id = next_id WHERE NOT list_contains(visited, next_id))
FROM walk
"""

SPONSOR_TREE = f"""
SELECT promoter_id, if(reentry IS NULL, upline_id, list_min(visited[reentry:])) AS root_id,
       coalesce(reentry - 1, steps)::INT AS depth,
       CASE WHEN reentry = 1 THEN 'IN_LOOP' WHEN reentry > 1 THEN 'BELOW_LOOP'
            WHEN next_id IS NULL THEN 'ROOTED' ELSE 'ORPHANED' END AS link_state
FROM (SELECT *, list_position(visited, next_id) AS reentry FROM ({UPLINES})
      QUALIFY steps = max(steps) OVER (PARTITION BY promoter_id))
"""

DOWNLINE_TOTALS = with_ctes(
    """
    SELECT p.promoter_id, count(*) FILTER (steps = 1) AS direct_recruits, count(steps) AS downline_size,
           count(*) FILTER (m.active = 1) AS qualified_members, coalesce(max(steps), 0) AS downline_depth,
           coalesce(sum(earned), 0) AS downline_earnings
    FROM promoters p LEFT JOIN below m ON m.upline_id = p.promoter_id GROUP BY p.promoter_id
    """,
    earnings="SELECT promoter_id, sum(amount) AS earned FROM commission_ledger GROUP BY promoter_id",
    below=f"""
    SELECT upline_id, steps, active, earned
    FROM ({UPLINES}) JOIN promoters USING (promoter_id) LEFT JOIN earnings USING (promoter_id) WHERE steps > 0
    """,
)

NEAREST_QUALIFIED_UPLINE = with_ctes(
    """
    SELECT promoter_id, arg_min(upline_id, steps) AS upline_id, min(steps) AS steps
    FROM promoters LEFT JOIN above USING (promoter_id) GROUP BY promoter_id
    """,
    above=f"""
    FROM ({UPLINES})
    WHERE steps > 0 AND upline_id IN (SELECT promoter_id FROM promoters WHERE active = 1 AND agent_status = 1)
    """,
)

LINKED_ACCOUNT_GROUPS = with_ctes(
    """
    SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
           (SELECT count(*) FROM positions a JOIN positions b ON b.promoter_id = a.sponsor_id
            WHERE a.group_id = g.group_id AND b.group_id = g.group_id) AS inner_sponsorships
    FROM grouped g QUALIFY group_size > 1
    """,
    marks="""
    SELECT user_id, field, translate(trim(raw, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mark
    FROM (SELECT user_id, unnest(['email', 'user_name']) AS field, unnest([email, user_name]) AS raw FROM user_profiles)
    WHERE mark <> '' QUALIFY count(*) OVER (PARTITION BY field, mark) <= 50
    """,
    links="SELECT DISTINCT a.user_id, b.user_id AS other FROM marks a JOIN marks b USING (field, mark)",
    grouped="""
    WITH RECURSIVE reach AS (
        FROM links UNION SELECT r.user_id, l.other FROM reach r JOIN links l ON l.user_id = r.other)
    SELECT user_id, min(other) AS group_id FROM reach GROUP BY user_id
    """,
    positions="FROM promoters JOIN grouped USING (user_id)",
)
