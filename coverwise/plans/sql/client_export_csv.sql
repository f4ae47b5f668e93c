SELECT client_key, customer_key, title, email_opt_in, created_at FROM policyholders
