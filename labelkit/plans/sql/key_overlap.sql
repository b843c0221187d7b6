-- Distinct keys per side, shared keys and subset flags.
WITH a AS (SELECT DISTINCT glottocode AS k FROM segments WHERE glottocode IS NOT NULL),
b AS (SELECT DISTINCT glottocode AS k FROM languoids WHERE glottocode IS NOT NULL)
SELECT (SELECT count(*) FROM a)::BIGINT AS left_keys, (SELECT count(*) FROM b)::BIGINT AS right_keys,
  (SELECT count(*) FROM a JOIN b USING (k))::BIGINT AS shared_keys,
  NOT EXISTS (SELECT 1 FROM a WHERE k NOT IN (SELECT k FROM b)) AS left_in_right,
  NOT EXISTS (SELECT 1 FROM b WHERE k NOT IN (SELECT k FROM a)) AS right_in_left
