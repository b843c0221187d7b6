-- Rows before, removed and after each cleaning step.
WITH keys AS (SELECT DISTINCT glottocode FROM languoids WHERE glottocode IS NOT NULL AND family_glottocode IS NOT NULL),
c AS (SELECT (SELECT count(*) FROM segments) AS c0,
  (SELECT count(*) FROM segments WHERE glottocode IS NOT NULL) AS c1,
  (SELECT count(*) FROM segments WHERE glottocode IN (SELECT glottocode FROM keys)) AS c2)
SELECT 1 AS step, 'drop_null_key' AS name, c0::BIGINT AS rows_before, (c0 - c1)::BIGINT AS removed, c1::BIGINT AS rows_after FROM c
UNION ALL SELECT 2, 'restrict_common_keys', c1, c1 - c2, c2 FROM c
UNION ALL SELECT 3, 'lookup_label', c2, 0, c2 FROM c
