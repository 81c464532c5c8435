WITH billed AS (
    SELECT *, ((price::DECIMAL(28, 2) + freight_value) * 100)::HUGEINT AS cents, (paid * 100)::HUGEINT AS paid_cents
    FROM typed_items JOIN order_payments USING (order_id)
),
weighted AS (SELECT *, if(sum(cents) OVER (PARTITION BY order_id) = 0, 1, cents) AS weight FROM billed),
summed AS (SELECT *, sum(weight) OVER (PARTITION BY order_id) AS weights FROM weighted),
shared AS (
    SELECT *, sign(paid_cents * weight) * sign(weights)
              * ((2 * abs(paid_cents * weight) + abs(weights)) // (2 * abs(weights))) AS share
    FROM summed
)
SELECT order_id, order_item_id, product_id, seller_id,
       (if(order_item_id = max(order_item_id) OVER lines, paid_cents - sum(share) OVER lines + share, share)
           ::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS allocated
FROM shared
WINDOW lines AS (PARTITION BY order_id)
