SELECT transactionid AS transaction_id, customerid AS customer_id, delivery_date,
       CASE WHEN c.customer_id IS NULL THEN 'unknown_customer'
            WHEN f.birth_date <> c.birth_date THEN 'birth_date_differs'
            WHEN custlocation <> location THEN 'location_differs' END AS finding,
       location AS stored_location
FROM @feed_read f LEFT JOIN dw_customers c ON c.customer_id = customerid
WHERE customerid IS NOT NULL AND finding IS NOT NULL
