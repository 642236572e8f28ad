SELECT *
FROM $orders_clean
WHERE seller_id IN (SELECT seller_id FROM $sellers_clean)
  AND product_id IN (SELECT product_id FROM $products_clean)
  AND customer_id IN (SELECT customer_id FROM $customers_clean)
