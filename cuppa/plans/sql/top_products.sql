SELECT CAST(rank AS INTEGER) AS rank, product_title, revenue, quantity,
       CAST(sum(revenue) OVER () AS DECIMAL(18,0)) AS top_k_revenue,
       first_value(product_title) OVER (ORDER BY rank) AS leader_title
FROM (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, product_title ASC NULLS LAST) AS rank
  FROM (SELECT trim(nfc_normalize(product_title)) AS product_title,
               CAST(round_even(coalesce(sum(quantity * price), 0), 0) AS DECIMAL(18,0)) AS revenue,
               CAST(sum(quantity) AS BIGINT) AS quantity
        FROM sale_lines GROUP BY 1))
WHERE rank <= 10
