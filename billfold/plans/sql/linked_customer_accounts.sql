WITH RECURSIVE identities AS (
    SELECT DISTINCT customer_id, list_transform([customer_name, city], lambda text: translate(
        trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS identity
    FROM invoices
    WHERE customer_id IS NOT NULL AND trim(customer_name, ' ') <> '' AND trim(city, ' ') <> ''),
totals AS @customer_revenue,
reached AS (
    SELECT customer_id, customer_id AS other FROM totals
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached JOIN identities a ON a.customer_id = other JOIN identities b USING (identity)),
grouped AS (SELECT customer_id, min(other) AS group_id FROM reached GROUP BY customer_id)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_accounts,
    (sum(total_paid) OVER (PARTITION BY group_id))::DECIMAL(28, 2) AS group_paid
FROM grouped JOIN totals USING (customer_id)
