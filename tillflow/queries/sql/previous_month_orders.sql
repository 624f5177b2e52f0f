WITH
-- include _recent_orders
SELECT * FROM recent
