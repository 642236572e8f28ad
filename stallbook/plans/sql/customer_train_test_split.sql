SELECT customer_id,
       if(row_number() OVER (ORDER BY md5('42:' || customer_id), customer_id) <= 7 * count(*) OVER () // 10,
          'train', 'test') AS subset
FROM silver_customers
