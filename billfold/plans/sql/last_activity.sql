SELECT customer_id, last_seen_time FROM @customer_churn
