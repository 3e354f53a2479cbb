WITH entities AS (
    SELECT unnest(['city', 'customer']) AS kind, unnest([city, customer_id]) AS entity_key, *
    FROM invoices),
figures AS (
    SELECT kind, entity_key, count(DISTINCT customer_id) AS users, count(bill_due) AS n,
        coalesce(sum(bill_due), 0) AS total, (total * 100)::HUGEINT AS cents,
        sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)) AS mean_cents,
        coalesce((mean_cents::DECIMAL(30, 0) * 0.01)::VARCHAR, 'nan') AS mean,
        coalesce(max(bill_due)::VARCHAR, 'nan') AS largest,
        coalesce(min(bill_due)::VARCHAR, 'nan') AS smallest
    FROM entities
    WHERE entity_key IS NOT NULL
    GROUP BY kind, entity_key)
SELECT kind || ':' || entity_key AS doc_id, kind, entity_key,
    CASE kind
        WHEN 'city' THEN printf(
            'City %s has %d users, generated total revenue %s, with an average bill of %s.',
            entity_key, users, total::VARCHAR, mean)
        ELSE printf(
            'Customer with ID %s paid a total of %s, had an average monthly bill of %s, '
            || 'was active for %d months, with a max bill of %s and min bill of %s.',
            entity_key, total::VARCHAR, mean, n, largest, smallest)
    END AS text
FROM figures
