SELECT metrics.* EXCLUDE (tenure, high_value_customer), country, tenure, high_value_customer
FROM $customer_metrics metrics LEFT JOIN $customer_country USING (customer_id)
