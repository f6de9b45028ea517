-- The offers from which the price model learns.
SELECT kept_offers.*, avg_price, price_ratio
FROM kept_offers JOIN relative_price_targets USING (row_id)
WHERE price_ratio IS NOT NULL
