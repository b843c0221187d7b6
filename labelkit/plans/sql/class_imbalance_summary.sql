-- Class balance of the labelled rows with a verdict.
WITH lookup AS (
  SELECT glottocode, arg_max(family_glottocode, line_no) AS family_glottocode
  FROM languoids WHERE glottocode IS NOT NULL AND family_glottocode IS NOT NULL GROUP BY glottocode
), t AS (SELECT s.*, l.family_glottocode FROM segments s JOIN lookup l ON s.glottocode = l.glottocode), c AS (SELECT family_glottocode, count(*) AS n FROM t GROUP BY 1)
SELECT count(*)::BIGINT AS classes, sum(n)::BIGINT AS rows, count(*) FILTER (WHERE n = 1)::BIGINT AS singleton_classes,
  min(n)::BIGINT AS smallest, max(n)::BIGINT AS largest, max(n)::DOUBLE / min(n) AS ratio,
  CASE WHEN max(n)::DOUBLE / min(n) > 10 THEN 'significant' WHEN max(n)::DOUBLE / min(n) > 3 THEN 'moderate' ELSE 'balanced' END AS verdict
FROM c
