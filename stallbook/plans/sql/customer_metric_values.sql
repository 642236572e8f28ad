-- One row per customer and non-null numeric metric.
UNPIVOT (
    SELECT customer_id, high_value_customer,
           COLUMNS(* EXCLUDE (customer_id, email, city, signup_date, high_value_customer))::DOUBLE
    FROM $customer_metrics
) ON COLUMNS(* EXCLUDE (customer_id, high_value_customer)) INTO NAME metric VALUE value
