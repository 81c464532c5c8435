SELECT order_id, payment_sequential AS payment_seq, payment_type, payment_installments, payment_value
FROM distinct_payments
