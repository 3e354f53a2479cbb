SELECT *, first_after - last_before - 1 AS months_missing, months_missing >= 6 AS was_churned
FROM (
    SELECT customer_id, time_index AS last_before,
        lead(time_index) OVER (PARTITION BY customer_id ORDER BY time_index) AS first_after
    FROM @customer_month_totals)
WHERE months_missing > 0
