FROM @customer_revenue
