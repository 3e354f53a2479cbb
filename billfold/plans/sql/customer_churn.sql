WITH dated AS @dated_invoices
SELECT customer_id, max(time_index) AS last_seen_time,
    any_value(end_time) - last_seen_time AS months_since_last_seen,
    coalesce(months_since_last_seen >= 6, false) AS is_churned,
    CASE WHEN months_since_last_seen > 6 THEN 1 ELSE months_since_last_seen / 6 END
        AS churn_confidence
FROM (SELECT *, max(time_index) OVER () AS end_time FROM dated)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
