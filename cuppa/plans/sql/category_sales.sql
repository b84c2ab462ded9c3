SELECT category, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue * 100 AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share_pct
FROM (
  SELECT CASE WHEN contains(t, 'ニカラグア') THEN 'ニカラグア' WHEN contains(t, 'グアテマラ') THEN 'グアテマラ'
              WHEN contains(t, 'ボタリズム') THEN 'ボタリズム' WHEN contains(t, 'デカフェ') THEN 'デカフェ'
              WHEN contains(t, 'ケニア') THEN 'ケニア' WHEN contains(t, 'インドネシア') THEN 'インドネシア'
              WHEN contains(t, 'ブラジル') THEN 'ブラジル' WHEN contains(t, 'コロンビア') THEN 'コロンビア'
              WHEN contains(t, 'エチオピア') THEN 'エチオピア' ELSE 'その他' END AS category,
         coalesce(sum(quantity * price), 0) AS revenue
  FROM (SELECT nfc_normalize(product_title) AS t, quantity, price FROM sale_lines) GROUP BY 1)
