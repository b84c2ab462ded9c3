SELECT business_date AS date, CAST(sum(amount_money_amount) AS BIGINT) AS amount,
       CAST(coalesce(sum(refunded_money_amount), 0) AS BIGINT) AS refunded, count(*) AS payments
FROM payment_amounts WHERE business_date IS NOT NULL GROUP BY 1
