WITH compared AS (
    SELECT order_id, coalesce(b.amount, 0)::DECIMAL(28, 2) AS billed, coalesce(p.paid, 0)::DECIMAL(28, 2) AS paid,
           (coalesce(p.paid, 0) - coalesce(b.amount, 0))::DECIMAL(28, 2) AS difference,
           CASE WHEN b.amount IS NULL THEN 'no_items' WHEN p.paid IS NULL THEN 'no_payments'
                WHEN p.paid < b.amount THEN 'underpaid' WHEN p.paid > b.amount THEN 'overpaid' END AS outcome
    FROM (SELECT order_id, sum(price) + sum(freight_value) AS amount FROM typed_items GROUP BY order_id) b
    FULL JOIN order_payments p USING (order_id)
)
SELECT * FROM compared WHERE outcome IS NOT NULL
