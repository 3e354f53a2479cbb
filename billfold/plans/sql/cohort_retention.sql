WITH present AS @customer_month_totals,
ages AS (
    SELECT first_time AS cohort, count(DISTINCT customer_id) AS cohort_size,
        unnest(range((SELECT max(time_index) FROM present) - first_time + 1))::INT AS age
    FROM present
    GROUP BY first_time),
totals AS (
    SELECT cohort, age, cohort_size, count(customer_id) AS n_billed,
        n_billed / cohort_size AS retention, coalesce(sum(billed), 0)::DECIMAL(28, 2) AS revenue
    FROM ages LEFT JOIN present ON first_time = cohort AND time_index = cohort + age
    GROUP BY cohort, age, cohort_size)
SELECT *,
    (sum(revenue) OVER (PARTITION BY cohort ORDER BY age))::DOUBLE / cohort_size
        AS value_per_customer
FROM totals
