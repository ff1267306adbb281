"""Independent DuckDB reference queries used by the tests to verify the shop queries."""

_ITEMS = """
items AS (
    SELECT o.*, u.* EXCLUDE (id), u.id AS known_user, i.* EXCLUDE (id), (sale_price - cost)::DECIMAL(19, 2) AS margin
    FROM order_items o
    LEFT JOIN shop_users u ON u.id = o.user_id
    LEFT JOIN inventory_items i ON i.id = o.inventory_item_id
),
permitted AS (FROM items WHERE sale_price >= 20 AND state = 'California' AND traffic_source = 'Search'),
by_default AS (FROM permitted WHERE status = 'Shipped' AND year(shipped_date) = 2018)"""

_MONEY_TYPE = "DECIMAL(28, 2)"
_MEAN_ABOVE_THRESHOLD = "sum(sale_price) > 60 * count(sale_price)"

_SESSIONS = """
sessions AS (
    SELECT
        user_id || '-' || strftime(ts, '%Y%m%d') AS session_id, user_id,
        min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
        min(ts) FILTER (event_type = 'view') AS first_view,
        min(ts) FILTER (event_type = 'click') AS first_click,
        min(ts) FILTER (event_type = 'signup') AS first_signup,
        min(ts) FILTER (event_type = 'purchase') AS first_purchase
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
)"""

GOVERNED_REVENUE = f"""
WITH {_ITEMS}
SELECT
    product_category, count(*) AS item_count, sum(sale_price)::{_MONEY_TYPE} AS total_revenue,
    avg(sale_price)::DOUBLE AS average_sale_price
FROM by_default GROUP BY 1 HAVING {_MEAN_ABOVE_THRESHOLD}"""

COMPLETED_SALES = f"""
WITH {_ITEMS}
SELECT
    year(shipped_date)::INTEGER AS shipped_year, product_category, count(*) AS item_count,
    sum(sale_price)::{_MONEY_TYPE} AS sales_from_complete_search_users, sum(margin)::{_MONEY_TYPE} AS total_gross_margin
FROM permitted WHERE status = 'Complete' GROUP BY 1, 2 HAVING {_MEAN_ABOVE_THRESHOLD}"""

FULFILLED_SALES_BY_CENTER = f"""
WITH {_ITEMS},
cells AS (
    SELECT
        distribution_center_name, year(shipped_date)::INTEGER AS shipped_year,
        sum(sale_price)::{_MONEY_TYPE} AS total_revenue, count(DISTINCT known_user) AS user_count,
        list(inventory_item_id) AS units, list(order_id) AS baskets
    FROM permitted WHERE status IN ('Complete', 'Shipped') AND age >= 18 GROUP BY 1, 2 HAVING {_MEAN_ABOVE_THRESHOLD}
)
SELECT
    * EXCLUDE (units, baskets),
    (SELECT sum(cost) FROM inventory_items WHERE list_contains(units, id))::{_MONEY_TYPE} AS total_cost,
    (SELECT sum(sale_price) FROM order_items WHERE list_contains(baskets, order_id))::{_MONEY_TYPE} AS basket_revenue
FROM cells"""

ITEMS_OF_BEST_CATEGORY = f"""
WITH {_ITEMS},
best AS (
    SELECT product_category AS category FROM by_default GROUP BY 1 HAVING {_MEAN_ABOVE_THRESHOLD}
    ORDER BY sum(sale_price) DESC, category NULLS LAST LIMIT 1
)
SELECT id AS order_item_id, product_category, sale_price
FROM by_default JOIN best ON product_category IS NOT DISTINCT FROM category"""

ORDER_ITEM_VIEW = f"""
WITH {_ITEMS}
SELECT
    id AS order_item_id, order_id, status, sale_price, state, product_id, product_brand, distribution_center_name,
    coalesce(traffic_source = 'Search', false) AS is_search_source, margin AS gross_margin,
    (delivered_date - returned_date)::INTEGER AS return_days
FROM items"""

SEARCH_USER_SALES = f"""
WITH {_ITEMS}
SELECT
    state, date_trunc('month', make_timestamp(epoch_us(created_at)))::DATE AS order_month, count(*) AS item_count,
    sum(sale_price)::{_MONEY_TYPE} AS total_revenue, avg(sale_price)::DOUBLE AS average_sale_price,
    (sum(sale_price) FILTER (status = 'Complete' AND traffic_source = 'Search'))::{_MONEY_TYPE}
        AS sales_from_complete_search_users
FROM items GROUP BY 1, 2"""

GROSS_MARGIN_BY_CENTER = f"""
WITH {_ITEMS}
SELECT
    distribution_center_id, distribution_center_name, product_brand, count(*) AS item_count,
    count(margin) AS costed_items, sum(sale_price)::{_MONEY_TYPE} AS total_revenue,
    sum(margin)::{_MONEY_TYPE} AS total_gross_margin
FROM items GROUP BY 1, 2, 3"""

RETURN_DAYS_DISTRIBUTION = f"""
WITH {_ITEMS}
SELECT
    product_category, (delivered_date - returned_date)::INTEGER AS return_days, count(*) AS item_count,
    sum(sale_price)::{_MONEY_TYPE} AS returned_revenue
FROM items WHERE delivered_date IS NOT NULL AND returned_date IS NOT NULL GROUP BY 1, 2"""

REVENUE_PER_ORDER = f"""
WITH {_ITEMS},
totals AS (
    SELECT
        order_id, user_id, age, city, state, sum(sale_price)::{_MONEY_TYPE} AS amount, (abs(amount) * 100)::BIGINT AS cents
    FROM items GROUP BY 1, 2, 3, 4, 5
)
SELECT
    order_id, user_id, amount AS total_revenue,
    if(amount < 0, '-$', '$') || printf('%,d.%02d', cents // 100, cents % 100) AS total_revenue_text, age, city, state
FROM totals"""

MERGED_REVENUE_PER_ORDER = f"""
WITH {_ITEMS}
SELECT
    order_id, user_id, count(*) AS item_count, max(id) AS last_item_id, sum(sale_price)::{_MONEY_TYPE} AS total_revenue,
    age, city, state
FROM items GROUP BY ALL"""

BUYER_TOTALS = f"""
WITH {_ITEMS},
buyers AS (SELECT user_id, count(DISTINCT order_id) AS details, sum(sale_price) AS spent FROM order_items GROUP BY 1),
reaching AS (SELECT status, state, user_id, count(*) AS items, sum(sale_price) AS revenue FROM items GROUP BY ALL)
SELECT
    status, state, sum(items)::BIGINT AS item_count, sum(revenue)::{_MONEY_TYPE} AS item_revenue,
    coalesce(sum(details), 0)::BIGINT AS detail_count, sum(spent)::{_MONEY_TYPE} AS detail_revenue
FROM reaching LEFT JOIN buyers USING (user_id) GROUP BY 1, 2"""

BASKET_TOTALS = f"""
WITH {_ITEMS},
reached AS (
    SELECT category, items.*, category IS NOT DISTINCT FROM product_category AS is_own
    FROM (SELECT DISTINCT product_category AS category, order_id FROM items) JOIN items USING (order_id)
)
SELECT
    category AS product_category, count(*) FILTER (is_own) AS item_count,
    (sum(sale_price) FILTER (is_own))::{_MONEY_TYPE} AS item_revenue, count(DISTINCT order_id) AS order_count,
    count(*) AS basket_items, sum(sale_price)::{_MONEY_TYPE} AS basket_revenue, sum(margin)::{_MONEY_TYPE} AS basket_gross_margin
FROM reached GROUP BY 1"""

JOIN_AUDIT = """
WITH matched AS (
    SELECT
        unnest(['users', 'inventory_items', 'user_details', 'same_order']) AS join_name,
        unnest([
            (SELECT count(*) FROM shop_users WHERE id = o.user_id),
            (SELECT count(*) FROM inventory_items WHERE id = o.inventory_item_id),
            (SELECT count(DISTINCT order_id) FROM order_items WHERE user_id = o.user_id),
            (SELECT count(*) FROM order_items WHERE order_id = o.order_id)
        ]) AS matches
    FROM order_items o
)
SELECT
    join_name, count(*) AS item_rows, count(*) FILTER (matches = 0) AS unmatched_rows,
    sum(greatest(matches, 1))::BIGINT AS joined_rows, max(matches) AS max_matches, max(matches) <= 1 AS is_many_to_one
FROM matched GROUP BY 1"""

SESSION_FACTS_AND_FUNNEL = f"WITH {_SESSIONS} FROM sessions"

EVENTS_BY_SEGMENT = f"""
WITH {_SESSIONS},
visits AS (
    SELECT
        c_mktsegment AS segment, event_type, user_id, user_id || '-' || strftime(ts, '%Y%m%d') AS session_id,
        count(*) AS events
    FROM events LEFT JOIN customer ON c_custkey = user_id GROUP BY ALL
)
SELECT
    segment, event_type, sum(events)::BIGINT AS event_count, count(DISTINCT visits.user_id) AS user_count,
    count(session_id) AS session_count, count(first_purchase) AS purchasing_sessions,
    avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS avg_session_seconds
FROM visits LEFT JOIN sessions USING (session_id) GROUP BY 1, 2"""

SALES_BY_BASKET_CATEGORY = f"""
WITH {_ITEMS},
shares AS (SELECT order_id, product_category, count(*) AS items, sum(sale_price) AS revenue FROM items GROUP BY 1, 2)
SELECT
    a.product_category, b.product_category AS basket_category, sum(a.items)::BIGINT AS item_count,
    sum(a.revenue)::{_MONEY_TYPE} AS item_revenue, count(*) AS order_count, sum(b.items)::BIGINT AS basket_items,
    sum(b.revenue)::{_MONEY_TYPE} AS basket_revenue
FROM shares a JOIN shares b USING (order_id) GROUP BY 1, 2"""
