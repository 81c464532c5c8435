WITH parts AS (
    SELECT order_id, payment_sequential, payment_installments AS n,
           (payment_value::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
           unnest(generate_series(1, payment_installments))::INT AS installment_no
    FROM distinct_payments
)
SELECT order_id, payment_sequential, installment_no,
       (if(installment_no < n, cents // n, cents - (n - 1) * (cents // n))::DECIMAL(28, 0) * 0.01)::DECIMAL(18, 2)
           AS installment_value
FROM parts
