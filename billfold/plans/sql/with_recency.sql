SELECT customer_id, last_seen_time, months_since_last_seen FROM @customer_churn
