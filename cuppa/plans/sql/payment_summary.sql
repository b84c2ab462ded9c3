SELECT count(*) AS payment_count, CAST(coalesce(sum(amount_money_amount), 0) AS BIGINT) AS total_amount,
       CAST(sum(amount_money_amount) AS DOUBLE) / nullif(count(*), 0) AS mean_amount,
       (SELECT amount_money_currency FROM payment_amounts WHERE amount_money_currency IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS currency,
       (SELECT card_brand FROM payment_amounts WHERE card_brand IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_card_brand
FROM payment_amounts
