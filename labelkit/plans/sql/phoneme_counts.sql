-- Rows and inventories per phoneme.
SELECT phoneme, count(*)::BIGINT AS rows, count(DISTINCT inventory_id)::BIGINT AS inventories
FROM segments WHERE phoneme IS NOT NULL GROUP BY phoneme
