SELECT customer_id, is_churned, churn_confidence FROM @customer_churn
