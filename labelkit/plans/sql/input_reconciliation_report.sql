-- Rows, null keys, distinct, shared and one-sided keys, unlabelled rows per table.
WITH a AS (SELECT DISTINCT glottocode AS k FROM segments WHERE glottocode IS NOT NULL),
b AS (SELECT DISTINCT glottocode AS k FROM languoids WHERE glottocode IS NOT NULL)
SELECT 'segments' AS table_name, (SELECT count(*) FROM segments)::BIGINT AS rows,
  (SELECT count(*) FROM segments WHERE glottocode IS NULL)::BIGINT AS null_keys,
  (SELECT count(*) FROM a)::BIGINT AS distinct_keys, (SELECT count(*) FROM a JOIN b USING (k))::BIGINT AS shared_keys,
  (SELECT count(*) FROM a WHERE k NOT IN (SELECT k FROM b))::BIGINT AS only_here,
  (SELECT count(*) FROM segments WHERE glottocode IS NULL OR glottocode NOT IN (SELECT k FROM b))::BIGINT AS null_labels
UNION ALL
SELECT 'languoids', (SELECT count(*) FROM languoids), (SELECT count(*) FROM languoids WHERE glottocode IS NULL),
  (SELECT count(*) FROM b), (SELECT count(*) FROM a JOIN b USING (k)), (SELECT count(*) FROM b WHERE k NOT IN (SELECT k FROM a)),
  (SELECT count(*) FROM languoids WHERE family_glottocode IS NULL)
