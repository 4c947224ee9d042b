"""DuckDB SQL equivalents of the invoice queries, over views named after the source tables."""

_IS_COUPON = "entity_id IS NOT NULL AND entity_type = 'document_level_coupon'"


def _epoch_to_timestamp(epoch: str) -> str:
    return f"CASE WHEN {epoch} BETWEEN -62135596800 AND 253402300799 THEN make_timestamp({epoch} * 1000000) END"


def _cents_to_units(cents: str) -> str:
    return f"round(({cents})::DECIMAL(30,6) * 0.01, 2)::DECIMAL(20,2)"


_ACTIVE_INVOICES_CTE = f"""
live AS (
    SELECT *, date_trunc('month', {_epoch_to_timestamp("invoice_date")})::DATE AS billing_month
    FROM invoices
    WHERE deleted IS NOT TRUE AND _fivetran_deleted IS NOT TRUE AND status IS DISTINCT FROM 'voided'
)"""

SOURCE_ROWS = f"""
WITH coupons AS (
    SELECT invoice_id, entity_id, entity_type, discount_type, amount FROM invoice_discounts WHERE {_IS_COUPON}
)
SELECT * EXCLUDE (_fivetran_synced, _fivetran_deleted) FROM invoices LEFT JOIN coupons ON invoice_id = id
"""

MODEL_TABLE = f"""
SELECT id, {_epoch_to_timestamp("invoice_date")} AS created_date, {_epoch_to_timestamp("generated_at")} AS generated_at_date,
       {_epoch_to_timestamp("due_date")} AS due_date, {_epoch_to_timestamp("paid_at")} AS paid_at_date, {_epoch_to_timestamp("updated_at")} AS updated_date,
       customer_id, status, {_cents_to_units("amount_due")} AS amount_due, {_cents_to_units("amount_to_collect")} AS amount_to_collect,
       {_cents_to_units("amount_adjusted")} AS amount_adjusted, {_cents_to_units("sub_total")} AS subtotal,
       {_cents_to_units("amount")} AS discount, {_cents_to_units("credits_applied")} AS credits_applied, {_cents_to_units("total")} AS total,
       {_cents_to_units("amount_paid")} AS amount_paid, discount_type, {_cents_to_units("new_sales_amount")} AS new_sales_amount,
       first_invoice, recurring, channel, currency_code, deleted, exchange_rate, has_advance_charges, is_gifted,
       net_term_days, subscription_id, term_finalized, write_off_amount, {_epoch_to_timestamp("resource_version")} AS resource_version
FROM ({SOURCE_ROWS})
"""

MODEL_REFRESH = f"""
SELECT id, customer_id, status, {_cents_to_units("total")} AS total, {_cents_to_units("amount")} AS discount,
       max(greatest(i._fivetran_synced, d._fivetran_synced)) OVER (PARTITION BY id) >= '2024-10-01' AS refreshed
FROM invoices i
LEFT JOIN (FROM invoice_discounts WHERE {_IS_COUPON}) d ON invoice_id = id
"""

QUALITY_CHECKS = f"""
SELECT invoice_id, check_name, observed::BIGINT AS observed
FROM (
    SELECT invoice_id, 'coupon_fan_out' AS check_name, count(*) AS observed
    FROM invoice_discounts SEMI JOIN invoices ON invoice_id = id
    WHERE {_IS_COUPON} GROUP BY invoice_id HAVING count(*) > 1
    UNION ALL
    SELECT invoice_id, 'orphan_discount', count(*)
    FROM invoice_discounts ANTI JOIN invoices ON invoice_id = id GROUP BY invoice_id
    UNION ALL
    SELECT id, 'balance_mismatch', coalesce(total, 0)
           - list_sum([0, credits_applied, amount_adjusted, amount_paid, write_off_amount, amount_due])
    FROM invoices
    UNION ALL
    SELECT id, 'paid_before_issue', invoice_date - paid_at FROM invoices WHERE paid_at < invoice_date
    UNION ALL
    SELECT id, 'missing_value', 4 - count(customer_id) - count(currency_code) - count(invoice_date) - count(total)
    FROM invoices GROUP BY id
)
WHERE observed <> 0
"""

CHARGE_RECONCILIATION = f"""
WITH compared AS (
    SELECT coalesce(id, c.invoice_id) AS invoice_id, id, amount_paid,
           {_cents_to_units("amount_paid * exchange_rate")} AS paid,
           coalesce(sum(revenue), 0)::DECIMAL(20,2) AS charged, count(c.invoice_id) AS charges
    FROM invoices FULL JOIN (FROM revenue_charges WHERE invoice_id IS NOT NULL) c ON c.invoice_id = id
    GROUP BY ALL
)
SELECT invoice_id,
       CASE WHEN id IS NULL THEN 'unknown_invoice'
            WHEN charges > 0 AND paid IS NULL THEN 'unpriced'
            WHEN charges = 0 AND amount_paid > 0 THEN 'no_charge'
            WHEN charges > 0 AND charged > paid + 0.01 THEN 'overcharged'
            WHEN charges > 0 AND charged < paid - 0.01 THEN 'undercharged' END AS finding,
       paid, charged, charges
FROM compared
WHERE finding IS NOT NULL
"""

COUPON_PERFORMANCE = f"""
WITH {_ACTIVE_INVOICES_CTE},
uses AS (
    SELECT entity_id, coalesce(currency_code, 'unknown') AS currency_code, id, customer_id, amount, total,
           row_number() OVER (PARTITION BY entity_id, id) AS use_no
    FROM live JOIN invoice_discounts d ON invoice_id = id
    WHERE {_IS_COUPON} AND d._fivetran_deleted IS NOT TRUE
)
SELECT entity_id, currency_code, count(*) AS redemptions, count(DISTINCT id) AS invoices,
       count(DISTINCT customer_id) AS customers, {_cents_to_units("coalesce(sum(amount), 0)")} AS discount,
       {_cents_to_units("coalesce(sum(total) FILTER (use_no = 1), 0)")} AS billed
FROM uses
GROUP BY ALL
"""

MONTHLY_BILLING = f"""
WITH {_ACTIVE_INVOICES_CTE}
SELECT CASE grouping(billing_month, channel) WHEN 0 THEN 'channel' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       billing_month, channel, count(*) AS invoices, count(DISTINCT customer_id) AS customers,
       count(*) - count(exchange_rate) AS unconverted,
       {_cents_to_units("coalesce(sum(total * exchange_rate), 0)")} AS billed,
       {_cents_to_units("coalesce(sum(amount_paid * exchange_rate), 0)")} AS paid,
       {_cents_to_units("coalesce(sum(write_off_amount * exchange_rate), 0)")} AS written_off
FROM (SELECT * REPLACE (coalesce(channel, 'unknown') AS channel) FROM live WHERE billing_month IS NOT NULL)
GROUP BY ROLLUP (billing_month, channel)
"""

RECEIVABLES_AGING = f"""
WITH {_ACTIVE_INVOICES_CTE},
owed AS (
    SELECT coalesce(customer_id, 'unknown') AS customer_id, coalesce(currency_code, 'unknown') AS currency_code,
           amount_due, coalesce(DATE '2025-01-01' - ({_epoch_to_timestamp("due_date")})::DATE, 0) AS overdue
    FROM live
    WHERE amount_due > 0
)
SELECT customer_id, currency_code, count(*) AS invoices, {_cents_to_units("sum(amount_due)")} AS total_due,
       {_cents_to_units("sum(if(overdue <= 0, amount_due, 0))")} AS not_due,
       {_cents_to_units("sum(if(overdue BETWEEN 1 AND 30, amount_due, 0))")} AS days_1_30,
       {_cents_to_units("sum(if(overdue BETWEEN 31 AND 60, amount_due, 0))")} AS days_31_60,
       {_cents_to_units("sum(if(overdue BETWEEN 61 AND 90, amount_due, 0))")} AS days_61_90,
       {_cents_to_units("sum(if(overdue > 90, amount_due, 0))")} AS days_over_90
FROM owed
GROUP BY ALL
"""

RECURRING_MOVEMENTS = f"""
WITH {_ACTIVE_INVOICES_CTE},
amounts AS (
    SELECT subscription_id, currency_code, billing_month, sum(sub_total) AS amount,
           min(billing_month) OVER (PARTITION BY subscription_id, currency_code) AS first_month
    FROM live
    WHERE recurring AND sub_total > 0
      AND subscription_id IS NOT NULL AND currency_code IS NOT NULL AND billing_month IS NOT NULL
    GROUP BY subscription_id, currency_code, billing_month
),
shifted AS (
    SELECT subscription_id, currency_code, (billing_month + INTERVAL 1 MONTH)::DATE AS billing_month, amount AS earlier
    FROM amounts
)
SELECT billing_month, currency_code,
       CASE WHEN amount IS NULL THEN 'churn' WHEN billing_month = first_month THEN 'new'
            WHEN earlier IS NULL THEN 'reactivation' WHEN amount > earlier THEN 'expansion'
            WHEN amount < earlier THEN 'contraction' ELSE 'unchanged' END AS movement,
       count(*) AS subscriptions, {_cents_to_units("sum(coalesce(amount, 0) - coalesce(earlier, 0))")} AS amount_change
FROM amounts FULL JOIN shifted USING (subscription_id, currency_code, billing_month)
WHERE billing_month <= (SELECT max(billing_month) FROM amounts)
GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH {_ACTIVE_INVOICES_CTE},
activity AS (
    SELECT customer_id, billing_month, min(billing_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM live
    WHERE recurring AND customer_id IS NOT NULL AND billing_month IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM activity GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, billing_month)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""
