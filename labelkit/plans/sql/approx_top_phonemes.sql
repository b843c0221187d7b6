-- The 20 most frequent phonemes (exact counts, ties by text).
SELECT phoneme, rows FROM (SELECT phoneme, count(*)::BIGINT AS rows FROM segments WHERE phoneme IS NOT NULL GROUP BY 1)
ORDER BY rows DESC, phoneme LIMIT 20
