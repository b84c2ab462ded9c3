SELECT trim(nfc_normalize(product_title)) AS product_title,
       CAST(round_even(coalesce(sum(quantity * price), 0), 0) AS DECIMAL(18,0)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(product_id) AS lines_with_product
FROM sale_lines GROUP BY 1
