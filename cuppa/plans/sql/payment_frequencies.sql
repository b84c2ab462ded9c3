SELECT 'status' AS dimension, status AS value, count(*) AS payments FROM payment_amounts GROUP BY 2
UNION ALL
SELECT 'method', payment_method, count(*) FROM payment_amounts GROUP BY 2
