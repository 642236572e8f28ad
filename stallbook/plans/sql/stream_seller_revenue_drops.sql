SELECT seller_id, order_date, value, expected_value, threshold FROM $judged_sale_days WHERE is_anomaly
