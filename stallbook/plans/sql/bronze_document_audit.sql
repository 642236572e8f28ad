WITH days AS (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM bronze_documents)
SELECT days.dt,
       count(landed.doc_id) AS n_documents,
       count(landed.doc_id) - count(doc) AS n_unreadable,
       count(doc) - count(DISTINCT readable.body) AS n_repeated,
       count(doc) FILTER ((doc ->> 'date') IS DISTINCT FROM days.dt::VARCHAR) AS n_wrong_date,
       coalesce(sum(json_array_length(doc, 'orders')), 0)::BIGINT AS n_orders,
       coalesce(sum(json_array_length(doc, 'sellers')), 0)::BIGINT AS n_sellers,
       coalesce(sum(json_array_length(doc, 'products')), 0)::BIGINT AS n_products,
       coalesce(sum(json_array_length(doc, 'customers')), 0)::BIGINT AS n_customers
FROM days
LEFT JOIN bronze_documents landed ON landed.dt = days.dt
LEFT JOIN $readable_documents readable ON readable.doc_id = landed.doc_id
GROUP BY days.dt
