WITH months AS (
    SELECT unnest(range(min(time_index), max(time_index) + 1))::INT AS as_of FROM @dated_invoices),
silences AS (
    SELECT as_of, customer_id, min(time_index) AS first_time, as_of - max(time_index) AS silence,
        as_of - 1 - max(time_index) FILTER (time_index < as_of) AS silence_before
    FROM months LEFT JOIN @customer_month_totals ON time_index <= as_of
    GROUP BY as_of, customer_id)
SELECT as_of AS time_index, count(customer_id) AS n_known,
    count(*) FILTER (first_time = as_of) AS n_new,
    count(*) FILTER (silence >= 6) AS n_churned,
    count(*) FILTER (silence = 6) AS n_newly_churned,
    count(*) FILTER (silence = 0 AND silence_before >= 6) AS n_won_back,
    n_newly_churned / nullif(count(*) FILTER (silence_before < 6), 0) AS churn_rate
FROM silences
GROUP BY as_of
