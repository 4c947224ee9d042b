"""DuckDB SQL equivalents of the rental queries that can be expressed in SQL, over views named after the source tables."""

_RUN_TIME = "TIMESTAMP '2024-12-31 23:00:00'"

_HAS_OPEN_RENTAL = """EXISTS (
    FROM rentals held WHERE held.member_id = a.member_id AND held.dvd_id = a.dvd_id AND rental_returned_date IS NULL
)"""

CLASSIFIED_ACTIONS = f"""
SELECT *, CASE WHEN NOT is_held THEN 'not_held'
               WHEN count(*) FILTER (action_code = 0) OVER earlier > 0 THEN 'already_returned'
               WHEN action_code = 0 THEN 'returned' WHEN action_code = 1 THEN 'lost' ELSE 'no_posting' END AS outcome
FROM (SELECT DISTINCT *, {_HAS_OPEN_RENTAL} AS is_held FROM rental_actions a)
WINDOW earlier AS (
    PARTITION BY member_id, dvd_id ORDER BY received_at, action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""

ACTION_VALIDATION = f"SELECT action_id, member_id, dvd_id, action_code, outcome FROM ({CLASSIFIED_ACTIONS})"

NEXT_IN_STOCK = """
SELECT member_id, dvd_id, queue_position
FROM members
LEFT JOIN (FROM rental_queue JOIN dvds USING (dvd_id) WHERE dvd_quantity_on_hand >= 1) USING (member_id)
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY queue_position NULLS FIRST, dvd_id) = 1
"""

REMAINING_ALLOWANCE = """
WITH usage AS (
    SELECT member_id, membership_limit_per_month AS per_month, dvd_at_time, count(rental_id) AS ever,
           count(dvd_id) FILTER (rental_shipped_date > '2024-11-30' AND rental_shipped_date < '2024-12-31')
               AS rented_this_month,
           CASE WHEN count(rental_id) > count(rental_returned_date)
                THEN count(dvd_id) FILTER (rental_returned_date IS NULL) END AS out_now
    FROM members LEFT JOIN memberships USING (membership_id) LEFT JOIN rentals USING (member_id)
    GROUP BY ALL
)
SELECT member_id, rented_this_month, out_now,
       CASE WHEN ever = 0 THEN dvd_at_time
            WHEN per_month - rented_this_month <> dvd_at_time - out_now
            THEN least(per_month - rented_this_month, dvd_at_time - out_now) END::INT AS allowance
FROM usage
"""

RENTED_REPORT = f"""
SELECT member_id, (row_number() OVER (PARTITION BY member_id ORDER BY rental_id DESC))::INT AS line_no, rental_id,
       dvd_title AS dvd_rented, {_RUN_TIME} AS rental_request_date
FROM rentals JOIN dvds USING (dvd_id) JOIN ({REMAINING_ALLOWANCE}) USING (member_id)
QUALIFY line_no <= allowance
"""

POSTED_RETURNS = f"""
SELECT * REPLACE (if(changed, {_RUN_TIME}, rental_returned_date) AS rental_returned_date)
FROM (
    SELECT rentals.*, returned.member_id IS NOT NULL AS changed
    FROM rentals
    LEFT JOIN (SELECT DISTINCT member_id, dvd_id FROM rental_actions a WHERE action_code = 0 AND {_HAS_OPEN_RENTAL}) returned
        ON returned.member_id = rentals.member_id AND returned.dvd_id = rentals.dvd_id
)
"""

LOSS_HISTORY = f"""
SELECT action_id, row_number() OVER (ORDER BY received_at, action_id) AS lost_dvd_record_id, member_id, dvd_id,
       lost_dvd_price AS charge_for_dvd
FROM ({CLASSIFIED_ACTIONS}) LEFT JOIN members USING (member_id) LEFT JOIN memberships USING (membership_id)
WHERE outcome = 'lost'
"""

STOCK_COUNTERS = f"""
SELECT dvd_id, returned, lost, dvd_quantity_on_hand + returned AS dvd_quantity_on_hand,
       dvd_quantity_on_rent::BIGINT AS dvd_quantity_on_rent, dvd_lost_quantity + lost AS dvd_lost_quantity
FROM (
    SELECT dvds.*, count(*) FILTER (outcome = 'returned') AS returned, count(*) FILTER (outcome = 'lost') AS lost
    FROM dvds LEFT JOIN ({CLASSIFIED_ACTIONS}) USING (dvd_id)
    GROUP BY ALL
)
"""

QUEUE_REMOVAL = f"""
SELECT member_id, dvd_id,
       (row_number() OVER (PARTITION BY member_id ORDER BY old_position NULLS FIRST, dvd_id))::INT AS queue_position,
       old_position
FROM (
    SELECT member_id, dvd_id, first(queue_position ORDER BY queue_position NULLS FIRST) AS old_position
    FROM rental_queue a
    WHERE NOT {_HAS_OPEN_RENTAL}
    GROUP BY ALL
)
"""

PLAN_USAGE = """
WITH shipped AS (
    SELECT *, date_trunc('month', rental_shipped_date)::DATE AS ship_month,
           count(*) OVER (PARTITION BY member_id, date_trunc('month', rental_shipped_date)) AS discs
    FROM rentals JOIN members USING (member_id) JOIN memberships USING (membership_id)
    WHERE dvd_id IS NOT NULL AND rental_shipped_date IS NOT NULL
)
SELECT membership_id, ship_month, count(*) AS shipments, count(DISTINCT member_id) AS active_members,
       count(DISTINCT member_id) FILTER (discs = membership_limit_per_month) AS at_limit,
       count(DISTINCT member_id) FILTER (discs > membership_limit_per_month) AS over_limit,
       avg((epoch_us(rental_returned_date) - epoch_us(rental_shipped_date)) / 86400e6)
           FILTER (rental_returned_date >= rental_shipped_date) AS mean_days_out
FROM shipped
GROUP BY ALL
"""

STOCK_AUDIT = """
SELECT dvd_id,
       CASE WHEN dvds.dvd_id IS NULL THEN 'unknown_dvd'
            WHEN coalesce(dvd_quantity_on_hand, -1) < 0 OR coalesce(dvd_quantity_on_rent, -1) < 0 THEN 'bad_counter'
            WHEN dvd_quantity_on_rent > coalesce(really_out, 0) THEN 'overstated'
            WHEN dvd_quantity_on_rent < really_out THEN 'understated' END AS finding,
       coalesce(really_out, 0) AS open_rentals, dvd_quantity_on_rent AS on_rent, on_rent - open_rentals AS drift
FROM dvds
FULL JOIN (
    SELECT dvd_id, count(*) AS really_out FROM rentals
    WHERE rental_returned_date IS NULL AND dvd_id IS NOT NULL GROUP BY dvd_id
) USING (dvd_id)
WHERE finding IS NOT NULL
"""

UNMET_DEMAND = """
SELECT *, first_choice - on_hand AS shortfall
FROM (
    SELECT dvd_id, dvd_title, count(DISTINCT member_id) AS waiting, count(*) FILTER (choice = 1) AS first_choice,
           greatest(dvd_quantity_on_hand, 0) AS on_hand
    FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY queue_position NULLS FIRST, dvd_id) AS choice
        FROM rental_queue JOIN dvds USING (dvd_id)
    )
    GROUP BY dvd_id, dvd_title, dvd_quantity_on_hand
)
WHERE first_choice > on_hand
"""

PEAK_COPIES_OUT = """
WITH spells AS (
    FROM rentals
    WHERE dvd_id IS NOT NULL AND rental_shipped_date < coalesce(rental_returned_date, 'infinity')
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY dvd_id ORDER BY instant) AS copies_out
    FROM (
        SELECT dvd_id, rental_shipped_date AS instant, 1 AS change FROM spells
        UNION ALL
        SELECT dvd_id, rental_returned_date, -1 FROM spells WHERE rental_returned_date IS NOT NULL
    )
)
SELECT dvd_id, count(*) FILTER (change = 1) AS rentals, max(copies_out)::BIGINT AS peak_out,
       first(instant ORDER BY copies_out DESC, instant) AS peak_at
FROM levels
GROUP BY dvd_id
"""

HEAVY_TITLES = """
SELECT dvd_id, count(*) AS requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM (SELECT dvd_id FROM rentals WHERE dvd_id IS NOT NULL UNION ALL SELECT dvd_id FROM rental_queue)
GROUP BY dvd_id
QUALIFY requests * 200 >= total_requests
"""
