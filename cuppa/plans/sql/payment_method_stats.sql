SELECT payment_method, CAST(sum(amount_money_amount) AS BIGINT) AS total,
       round_even(CAST(sum(amount_money_amount) AS DOUBLE) / count(*), 0) AS mean, count(*) AS payments
FROM payment_amounts GROUP BY 1
