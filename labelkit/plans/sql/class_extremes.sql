-- Five largest and five smallest families with their shares.
WITH lookup AS (
  SELECT glottocode, arg_max(family_glottocode, line_no) AS family_glottocode
  FROM languoids WHERE glottocode IS NOT NULL AND family_glottocode IS NOT NULL GROUP BY glottocode
), t AS (SELECT s.*, l.family_glottocode FROM segments s JOIN lookup l ON s.glottocode = l.glottocode), c AS (SELECT family_glottocode, count(*) AS n FROM t GROUP BY 1)
SELECT * FROM (SELECT 'largest' AS side, row_number() OVER (ORDER BY n DESC, family_glottocode)::INTEGER AS rank, family_glottocode, n::BIGINT AS rows, 100.0 * n / (SELECT count(*) FROM t) AS percent FROM c) WHERE rank <= 5
UNION ALL SELECT * FROM (SELECT 'smallest', row_number() OVER (ORDER BY n, family_glottocode)::INTEGER AS rank, family_glottocode, n::BIGINT, 100.0 * n / (SELECT count(*) FROM t) FROM c) WHERE rank <= 5
