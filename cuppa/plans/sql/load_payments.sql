SELECT id, TRY_CAST(created_at AS TIMESTAMPTZ) AS created_at, TRY_CAST(updated_at AS TIMESTAMPTZ) AS updated_at,
       CAST(timezone('Asia/Tokyo', TRY_CAST(created_at AS TIMESTAMPTZ)) AS DATE) AS business_date,
       amount_money.amount AS amount_money_amount, amount_money.currency AS amount_money_currency, status,
       receipt_number, order_id, reference_id, source_type AS payment_method, location_id, merchant_id, customer_id,
       total_money.amount AS total_money_amount, total_money.currency AS total_money_currency,
       approved_money.amount AS approved_money_amount, approved_money.currency AS approved_money_currency,
       processing_fee.amount AS processing_fee_amount, processing_fee.currency AS processing_fee_currency,
       refunded_money.amount AS refunded_money_amount, refunded_money.currency AS refunded_money_currency,
       tip_money.amount AS tip_money_amount, tip_money.currency AS tip_money_currency,
       card_details.card.card_brand AS card_brand, card_details.card.last_4 AS card_last_4,
       card_details.card.exp_month AS card_exp_month, card_details.card.exp_year AS card_exp_year,
       card_details.card.card_type AS card_type, card_details.entry_method AS entry_method, receipt_url, note
FROM payments_cur
