SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, title) AS INTEGER) AS rank, title, quantity, revenue
  FROM (SELECT coalesce(li.title, 'Unknown') AS title, CAST(sum(coalesce(li.quantity, 0)) AS BIGINT) AS quantity,
               CAST(sum(coalesce(li.quantity, 0) * coalesce(TRY_CAST(li.price AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS revenue
        FROM (SELECT unnest(line_items) AS li FROM orders_cur) GROUP BY 1))
WHERE rank <= 5
