WITH present AS (SELECT *, coalesce(billed, 0) AS amount FROM @customer_month_totals),
months AS (
    SELECT unnest(range(min(time_index), max(time_index) + 1))::INT AS time_index FROM present),
pairs AS (
    SELECT coalesce(b.time_index, a.time_index + 1) AS time_index,
        a.amount AS earlier, b.amount AS later, b.first_time
    FROM present a FULL JOIN present b
        ON a.customer_id = b.customer_id AND a.time_index + 1 = b.time_index),
sums AS (
    SELECT time_index, sum(earlier) AS opening,
        sum(later) FILTER (first_time = time_index) AS new_revenue,
        sum(later) FILTER (first_time < time_index AND earlier IS NULL) AS returning_revenue,
        sum(later - earlier) FILTER (later > earlier) AS expansion,
        sum(earlier - later) FILTER (later < earlier) AS contraction,
        sum(earlier) FILTER (later IS NULL) AS lost_revenue,
        sum(later) AS closing
    FROM months LEFT JOIN pairs USING (time_index)
    GROUP BY time_index)
SELECT time_index, coalesce(COLUMNS(* EXCLUDE time_index), 0)::DECIMAL(28, 2) FROM sums
