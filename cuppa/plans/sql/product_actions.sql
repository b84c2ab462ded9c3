SELECT rank, product_title, action, detail FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_title ASC NULLS LAST) AS INTEGER) AS rank, product_title
  FROM (SELECT trim(nfc_normalize(product_title)) AS product_title,
               round_even(coalesce(sum(quantity * price), 0), 0) AS revenue
        FROM sale_lines GROUP BY 1)) t,
  LATERAL (SELECT * FROM (VALUES ('main_keyword', product_title),
                                  ('long_tail_keyword', product_title || ' おすすめ'),
                                  ('long_tail_keyword', product_title || ' レビュー'),
                                  ('long_tail_keyword', product_title || ' 比較'),
                                  ('related_keyword', product_title || ' 類似商品'),
                                  ('related_keyword', product_title || ' 代替品'),
                                  ('page_review', NULL), ('budget_increase', '20%'), ('add_keywords', NULL)) v(action, detail)) a
WHERE rank <= 5 AND (action NOT IN ('page_review', 'budget_increase', 'add_keywords')
                     OR (action = 'page_review' AND rank <= 3) OR (action = 'budget_increase' AND rank = 1)
                     OR (action = 'add_keywords' AND rank = 2))
