"""Helpers for composing the SQL statements of the predefined queries."""


def with_ctes(statement: str, **tables: str) -> str:
    """Wrap a statement in a WITH clause that defines each keyword argument as a materialized CTE."""
    ctes = ",\n".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in tables.items())
    return f"WITH {ctes}\nSELECT * FROM ({statement})"


def as_of_sql(as_of_time: str, statement: str) -> str:
    """Wrap a statement so that it reads promoters, orders and recurring payments as of the given time."""
    cutoff = f"TIMESTAMP '{as_of_time}'"
    as_of_query = with_ctes(
        statement,
        promoters=f"SELECT * REPLACE (if(moved_ts > {cutoff}, previous_sponsor_id, sponsor_id) AS sponsor_id) FROM p0",
        member_orders=f"""
            SELECT * REPLACE (if(status_ts > {cutoff}, 'Active', status) AS status) FROM o0 WHERE created_ts <= {cutoff}""",
        recurring_payments=f"""
            SELECT * REPLACE (if(reverted_ts > {cutoff}, false, reverted) AS reverted)
            FROM r0 WHERE received_ts <= {cutoff}""",
    )
    return with_ctes(
        as_of_query,
        p0="FROM promoters",
        o0="FROM member_orders",
        r0="FROM recurring_payments",
    )
