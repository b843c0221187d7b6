-- Top 10 languages by rows, top 15 families by languages and by rows.
WITH lookup AS (
  SELECT glottocode, arg_max(family_glottocode, line_no) AS family_glottocode
  FROM languoids WHERE glottocode IS NOT NULL AND family_glottocode IS NOT NULL GROUP BY glottocode
), t AS (SELECT s.*, l.family_glottocode FROM segments s JOIN lookup l ON s.glottocode = l.glottocode),
a AS (SELECT glottocode AS g, count(*) AS n FROM t GROUP BY 1),
b AS (SELECT family_glottocode AS g, count(DISTINCT glottocode) AS n FROM t GROUP BY 1),
c AS (SELECT family_glottocode AS g, count(*) AS n FROM t GROUP BY 1)
SELECT * FROM (SELECT 'languages_by_rows' AS ranking, row_number() OVER (ORDER BY n DESC, g)::INTEGER AS rank, g AS group_key, n::BIGINT AS count FROM a) WHERE rank <= 10
UNION ALL SELECT * FROM (SELECT 'families_by_languages', row_number() OVER (ORDER BY n DESC, g)::INTEGER AS rank, g, n::BIGINT FROM b) WHERE rank <= 15
UNION ALL SELECT * FROM (SELECT 'families_by_rows', row_number() OVER (ORDER BY n DESC, g)::INTEGER AS rank, g, n::BIGINT FROM c) WHERE rank <= 15
