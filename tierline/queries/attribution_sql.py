"""Reference DuckDB SQL for transaction attribution. Rules run in sequence, joining each transaction to all possible matches."""

from tierline.queries.sql import with_ctes

MEMBER_TRANSACTIONS = with_ctes(
    "FROM subscribed UNION ALL FROM billed WHERE transaction_id NOT IN (SELECT transaction_id FROM subscribed)",
    settled="SELECT DISTINCT * FROM card_transactions WHERE success",
    accounts="""
    SELECT a.* FROM customer_accounts a JOIN user_profiles USING (user_id) WHERE lower(rtrim(tenant)) = 'main'
    """,
    subscribed="""
    SELECT transaction_id, 'SUBSCRIPTION' AS link_path, a.user_id, a.customer_id,
           (SELECT min(promoter_id) FROM promoters p WHERE p.user_id = a.user_id) AS promoter_id,
           order_id, type_name, t.created_ts, amount, description
    FROM settled t JOIN member_orders USING (order_id) JOIN accounts a USING (customer_id)
    """,
    billed="""
    SELECT transaction_id, 'BILLING', user_id, customer_id, promoter_id, NULL,
           type_name, created_ts, amount, description
    FROM settled JOIN promoters USING (promoter_id) JOIN accounts USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY customer_id) = 1
    """,
)


def _best_match_sql(
    source_cte: str, select_exprs: str, join_clause: str, order_by: str
) -> str:
    """Build SQL that sets order and service in `source_cte` from the top-ranked match for each transaction `t`, if any."""
    return f"""
    SELECT r.* REPLACE (if(m.id IS NULL, r.order_id, m.order_id) AS order_id,
                        if(m.id IS NULL, r.service, m.service) AS service)
    FROM {source_cte} r LEFT JOIN (
        SELECT t.transaction_id, {select_exprs} FROM {source_cte} t JOIN {join_clause}
        QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY {order_by}) = 1
    ) m(id, order_id, service) ON m.id = r.transaction_id
    """


_IN_PREMIUM_PRODUCTS = "IN ('membership pro', 'membership elite')"
_CUSTOMER_ORDERS_JOIN = "book o ON o.customer_id = t.customer_id"
_PRODUCT_CHANGES_JOIN = "log c ON c.customer_id = t.customer_id AND old_name IS NOT NULL AND new_name IS NOT NULL"
_CHANGE_LOG_COLUMNS = """c.order_id, CASE WHEN c.created_ts > in_time THEN old_name
    WHEN c.plain = 'membership pro' AND c.is_elite THEN 'Membership Elite' ELSE new_label END"""

_CHARGE_TIME_CTES = {
    "book": """
    SELECT o.*, name, lower(rtrim(name)) AS plain, contains(plain, 'membership') AS is_membership,
           is_membership OR contains(plain, 'app subscription') AS in_family,
           if(plain = 'membership pro' AND is_elite, 'Membership Elite', name) AS label,
           order_id IN (SELECT order_id FROM product_changes) AS changed
    FROM member_orders o LEFT JOIN products USING (product_code)
    """,
    "log": """
    SELECT c.*, customer_id, plain, is_membership, in_family, is_elite, n.product_code IS NOT NULL AS new_is_known,
           n.name AS new_name, p.name AS old_name,
           if(lower(rtrim(n.name)) = 'membership pro' AND is_elite_upgrade, 'Membership Elite', n.name) AS new_label
    FROM product_changes c JOIN book USING (order_id) LEFT JOIN products n ON n.product_code = new_product_code
    LEFT JOIN products p ON p.product_code = previous_product_code
    """,
    "at_charge_time": f"""
    SELECT t.*, lower(rtrim(type_name)) AS kind, t.created_ts + INTERVAL 500 MILLISECOND AS in_time,
           if(NOT changed, label, (
               SELECT new_label FROM log c WHERE c.order_id = t.order_id AND new_is_known
               AND c.created_ts <= t.created_ts ORDER BY c.created_ts DESC, change_id DESC LIMIT 1)) AS service
    FROM ({MEMBER_TRANSACTIONS}) t LEFT JOIN book USING (order_id)
    """,
}
_ENROLLMENT_CTES = _CHARGE_TIME_CTES | {
    "enrolled": _best_match_sql(
        "at_charge_time",
        """o.order_id, if(lower(rtrim(coalesce(new_name, o.name))) = 'membership pro', 'Membership Elite',
                          coalesce(new_name, o.name))""",
        f"""{_CUSTOMER_ORDERS_JOIN} LEFT JOIN log c ON c.order_id = o.order_id
        WHERE contains(kind, 'enrollment') AND t.order_id IS NULL AND o.is_membership
          AND coalesce(c.created_ts, o.created_ts) <= in_time""",
        "c.created_ts DESC NULLS LAST, change_id DESC, o.order_id DESC",
    ),
    "elite": _best_match_sql(
        "enrolled",
        "o.order_id, 'Membership Elite'",
        f"""{_CUSTOMER_ORDERS_JOIN} LEFT JOIN log c ON c.order_id = o.order_id
        WHERE kind = 'enrollment elite' AND service IS NULL AND (
            NOT changed AND o.created_ts <= in_time AND o.plain {_IN_PREMIUM_PRODUCTS}
            OR c.created_ts <= in_time AND lower(rtrim(new_name)) {_IN_PREMIUM_PRODUCTS}
            OR c.created_ts > in_time AND lower(rtrim(old_name)) {_IN_PREMIUM_PRODUCTS})""",
        "o.order_id DESC",
    ),
    "by_enrollment": _best_match_sql(
        "elite",
        "e.order_id, e.service",
        """elite e ON e.user_id = t.user_id AND e.created_ts = t.created_ts
        WHERE t.kind = 'terms accepted' AND t.service IS NULL
          AND contains(e.kind, 'enrollment') AND e.service IS NOT NULL""",
        "e.transaction_id",
    ),
}
_TYPE_CTES = _ENROLLMENT_CTES | {
    "app_fees": _best_match_sql(
        "by_enrollment",
        "o.order_id, name",
        f"{_CUSTOMER_ORDERS_JOIN} WHERE service IS NULL AND kind = 'business centre fee' AND contains(plain, 'app subscription')",
        "o.order_id",
    ),
    "namesakes": _best_match_sql(
        "app_fees",
        "coalesce(t.order_id, o.order_id), p.name",
        f"""products p ON lower(rtrim(p.name)) = rtrim(replace(kind, '™', ''))
        LEFT JOIN {_CUSTOMER_ORDERS_JOIN} WHERE service IS NULL""",
        "p.product_code, o.order_id",
    ),
    "by_type": _best_match_sql(
        "namesakes",
        "o.order_id, label",
        """(FROM book WHERE is_membership AND NOT changed QUALIFY count(*) OVER (PARTITION BY customer_id) = 1) o
        ON o.customer_id = t.customer_id WHERE service IS NULL""",
        "o.order_id",
    ),
}
_HISTORY_CTES = _TYPE_CTES | {
    "overridden": _best_match_sql(
        "by_type",
        _CHANGE_LOG_COLUMNS,
        f"{_PRODUCT_CHANGES_JOIN} WHERE service IS NOT NULL AND is_membership",
        "c.created_ts DESC, change_id DESC",
    ),
    "by_change": _best_match_sql(
        "overridden",
        _CHANGE_LOG_COLUMNS,
        f"{_PRODUCT_CHANGES_JOIN} WHERE service IS NULL AND in_family",
        "c.order_id IS DISTINCT FROM t.order_id, c.created_ts DESC, change_id DESC",
    ),
    "by_order": _best_match_sql(
        "by_change",
        "o.order_id, label",
        f"{_CUSTOMER_ORDERS_JOIN} WHERE service IS NULL AND in_family",
        "o.created_ts > in_time, order_ts DESC NULLS LAST, o.order_id DESC",
    ),
    "by_history": _best_match_sql(
        "by_order",
        "o.order_id, label",
        f"{_CUSTOMER_ORDERS_JOIN} WHERE in_family AND NOT regexp_matches(lower(service), 'membership|app subscription')",
        "plain DESC, o.created_ts DESC, o.order_id DESC",
    ),
}

SERVICE_AT_CHARGE_TIME = with_ctes(
    "SELECT transaction_id, order_id, service FROM at_charge_time", **_CHARGE_TIME_CTES
)
LINKED_ENROLLMENT_CHARGES = with_ctes(
    "SELECT transaction_id, order_id, service FROM by_enrollment", **_ENROLLMENT_CTES
)
CHARGES_LINKED_BY_TYPE = with_ctes(
    "SELECT transaction_id, order_id, service FROM by_type", **_TYPE_CTES
)
LINKED_TRANSACTIONS = with_ctes("FROM by_history", **_HISTORY_CTES)
CHARGES_LINKED_BY_HISTORY = (
    f"SELECT transaction_id, order_id, service FROM ({LINKED_TRANSACTIONS})"
)

TRANSACTION_ATTRIBUTION = with_ctes(
    """
    SELECT transaction_id, t.user_id, created_ts, amount, order_id,
           if(lower(rtrim(service)) = 'membership pro' AND is_elite, 'Membership Elite', service) AS service,
           turbo, promo_coupon, permanent_promo_coupon, promo_price,
           if(rtrim(coupon_code) LIKE '%99' AND created_ts >= enroll_ts, true, free_commission) AS free_commission
    FROM boosted t LEFT JOIN promoters USING (promoter_id)
    UNION ALL BY NAME
    SELECT transaction_id, user_id, created_ts, amount, service FROM by_history WHERE order_id IS NULL
    """,
    **_HISTORY_CTES,
    priced="""
    SELECT t.* REPLACE (CASE
               WHEN kind = 'enrollment elite' THEN 'Membership Elite'
               WHEN contains(kind, 'enrollment') AND amount = 19.97 THEN coalesce((
                   SELECT arg_min(name, product_code) FROM products WHERE price = 19.97 AND name ILIKE '%membership%'
               ), service) ELSE service END AS service),
           if(kind = 'enrollment elite', amount = 99, free_commission) AS free_commission,
           turbo, promo_coupon, permanent_promo_coupon, promo_price, is_elite, label, coupon_code
    FROM by_history t JOIN book USING (order_id)
    """,
    synced="""
    SELECT t.* REPLACE (if(e.kind IS NULL, t.service, e.service) AS service,
                        if(e.kind IS NULL, t.free_commission, e.free_commission) AS free_commission)
    FROM priced t LEFT JOIN (
        SELECT t.transaction_id AS taker, e.* FROM priced t JOIN priced e USING (user_id, order_id)
        WHERE contains(t.kind, 'terms accepted') AND contains(e.kind, 'enrollment')
          AND date_trunc('second', e.created_ts) = date_trunc('second', t.created_ts)
        QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY e.transaction_id) = 1
    ) e ON taker = t.transaction_id
    """,
    named="""
    SELECT * REPLACE (if(rtrim(replace(kind, '™', '')) = 'membership elite' AND service IS NOT NULL,
                         'Membership Elite', service) AS service)
    FROM synced
    """,
    boosted="SELECT * REPLACE (if(contains(kind, 'turbo') AND turbo, label, service) AS service) FROM named",
)

PAYMENT_VOUCHERS = with_ctes(
    """
    SELECT transaction_id, guest_pass, token, t.name AS token_type, coalesce(c.spelling, coupon_code) AS coupon_used,
           c.name AS coupon_type
    FROM parsed LEFT JOIN member_orders USING (order_id)
    LEFT JOIN listings t ON t.kind = 'token' AND t.plain = lower(rtrim(token))
    LEFT JOIN listings c ON c.kind = 'coupon' AND c.plain = lower(rtrim(coupon_code))
    """,
    parsed="""
    SELECT DISTINCT transaction_id, order_id, if(external_id ILIKE '% - CODE: %', external_id, NULL) AS guest_pass,
           if(external_id ILIKE '%Token: %' OR length(rtrim(external_id, ' ')) = 7,
              regexp_replace(external_id, 'Token: ', '', 'gi'), NULL) AS token
    FROM card_transactions
    """,
    listings="""
    SELECT *, lower(rtrim(spelling)) AS plain
    FROM (SELECT promotion_id, name, lower(rtrim(promo_type)) AS kind, unnest(voucher_codes) AS spelling,
                 generate_subscripts(voucher_codes, 1) AS n FROM promotions)
    QUALIFY row_number() OVER (PARTITION BY kind, plain ORDER BY promotion_id, n) = 1
    """,
)
