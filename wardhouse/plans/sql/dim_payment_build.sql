-- The payment dimension of the raw export; the id is the first 15 hex digits of
-- the business key read as an integer.
SELECT CAST(('0x' || substr(payment_key, 1, 15)) AS BIGINT) AS payment_id, payment_typology, payer_category, payment_key
FROM wh_payment
