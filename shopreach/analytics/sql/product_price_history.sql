WITH closing AS (
    SELECT product_id, CAST(event_time AS DATE) AS valid_from, price
    FROM event_rows
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY event_time DESC, row_ord DESC) = 1
)
SELECT product_id, min(valid_from) AS valid_from, valid_until, price
FROM (
    SELECT *, (
        SELECT min(later.valid_from)
        FROM closing later
        WHERE later.product_id = own.product_id AND later.valid_from > own.valid_from AND later.price <> own.price
    ) AS valid_until
    FROM closing own
)
GROUP BY product_id, valid_until, price
