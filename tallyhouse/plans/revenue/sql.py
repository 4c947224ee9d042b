"""DuckDB SQL equivalents of the revenue queries, over a view named ``revenue_charges``."""

_RECURRING_CTE = """
recurring AS (
    SELECT *, timezone('America/Los_Angeles', timezone('UTC', charge_date))::DATE AS revenue_date
    FROM revenue_charges
    WHERE charge_type = 'type1' AND charge_date IS NOT NULL
)"""

_CALENDAR_CTE = f"""{_RECURRING_CTE},
calendar AS (
    SELECT revenue_date, count(charge_id) AS orders, coalesce(sum(revenue), 0)::DECIMAL(20,2) AS revenue
    FROM (
        SELECT unnest(generate_series(min(revenue_date), max(revenue_date), INTERVAL 1 DAY))::DATE AS revenue_date
        FROM recurring
    )
    LEFT JOIN recurring USING (revenue_date)
    GROUP BY revenue_date
)"""

DAILY_LOCAL = f"""
WITH {_RECURRING_CTE}
SELECT revenue_date, dayname(revenue_date) AS day_of_week, round(sum(revenue))::BIGINT AS revenue,
       count(charge_id) AS "count"
FROM recurring
GROUP BY revenue_date
"""

ALERT_BACKFILL = f"""
SELECT *, concat_ws(chr(10),
    '', '<*@here*>',
    printf('*%s* *%s* *Recurring* *Revenue* *updates*:', day_of_week, revenue_date::VARCHAR),
    printf('        *Actual* *$%,d* *vs* *Expected* *$%,d*', revenue, expected),
    printf('        *Count:* *%d*', "count"),
    ' *Goal:*',
    '   *Expect* *daily* *recurring* *revenue:* *$550,000* *(no big retry)* *$1,100,000* '
        || '*(with big retry, 3 times a month)*',
    '') AS message
FROM (
    SELECT revenue_date, day_of_week, coalesce(revenue, 0) AS revenue, "count",
           if("count" >= 5000, 1000000, 500000)::BIGINT AS expected
    FROM ({DAILY_LOCAL})
)
"""

ALERT_MESSAGE = (
    f"SELECT * FROM ({ALERT_BACKFILL}) WHERE revenue_date = DATE '2024-11-03'"
)

EXPECTATION_CALENDAR = f"""
WITH {_CALENDAR_CTE},
levels AS (SELECT *, if(orders >= 5000, 1000000, 500000)::BIGINT AS expected FROM calendar)
SELECT *, (revenue - expected)::DECIMAL(20,2) AS variance,
       (sum(revenue) OVER so_far)::DECIMAL(20,2) AS month_revenue,
       (sum(revenue - expected) OVER so_far)::DECIMAL(20,2) AS month_variance
FROM levels
WINDOW so_far AS (PARTITION BY date_trunc('month', revenue_date) ORDER BY revenue_date)
"""

WEEKDAY_ANOMALIES = f"""
WITH {_CALENDAR_CTE},
compared AS (
    SELECT today.revenue_date, today.revenue, (sum(earlier.revenue) * 0.25)::DECIMAL(22,4) AS baseline
    FROM calendar today
    JOIN calendar earlier ON today.revenue_date - earlier.revenue_date IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT *, CASE WHEN baseline <= 0 THEN 'no_baseline' WHEN revenue * 2 < baseline THEN 'low'
               WHEN revenue * 2 > baseline * 3 THEN 'high' ELSE 'normal' END AS flag
FROM compared
"""

LATE_RESTATEMENT = f"""
WITH {_RECURRING_CTE},
checked AS (SELECT *, loaded_at <= revenue_date + INTERVAL 40 HOUR AS seen FROM recurring)
SELECT revenue_date,
       count(charge_id) FILTER (seen) AS reported_orders,
       coalesce(sum(revenue) FILTER (seen), 0)::DECIMAL(20,2) AS reported_revenue,
       count(charge_id) AS final_orders,
       coalesce(sum(revenue), 0)::DECIMAL(20,2) AS final_revenue,
       coalesce(sum(revenue) FILTER (NOT seen), 0)::DECIMAL(20,2) AS late_revenue,
       max(loaded_at) AS complete_at
FROM checked
GROUP BY revenue_date
"""

DUPLICATE_CHARGES = """
SELECT charge_id, count(*) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       max(revenue) FILTER (copy_no = 1) AS kept_revenue,
       coalesce(sum(revenue) FILTER (copy_no > 1), 0)::DECIMAL(20,2) AS excess_revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY charge_id ORDER BY loaded_at, revenue DESC NULLS LAST) AS copy_no
    FROM revenue_charges
    WHERE charge_id IS NOT NULL
)
GROUP BY charge_id
HAVING count(*) > 1
"""

TOP_CUSTOMERS = f"""
WITH {_RECURRING_CTE},
monthly AS (
    SELECT date_trunc('month', revenue_date)::DATE AS revenue_month, customer_id, count(charge_id) AS orders,
           coalesce(sum(revenue), 0)::DECIMAL(20,2) AS revenue
    FROM recurring
    GROUP BY ALL
),
shares AS (
    SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY revenue_month), 0)::DOUBLE AS share
    FROM monthly
)
SELECT revenue_month, (row_number() OVER (PARTITION BY revenue_month ORDER BY revenue DESC, customer_id))::INT AS place,
       customer_id, orders, revenue, share
FROM shares
WHERE customer_id IS NOT NULL
QUALIFY place <= 10
"""

CUSTOMER_RUNNING_TOTAL = """
SELECT customer_id, charge_id, charge_date, revenue,
       (sum(coalesce(revenue, 0)) OVER so_far)::DECIMAL(20,2) AS running_revenue,
       count(*) OVER so_far AS running_charges
FROM revenue_charges
WHERE customer_id IS NOT NULL AND charge_date IS NOT NULL
WINDOW so_far AS (PARTITION BY customer_id ORDER BY charge_date)
"""
