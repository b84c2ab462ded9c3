SELECT * FROM daily_payments_v
