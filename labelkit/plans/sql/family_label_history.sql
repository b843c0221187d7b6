-- Lines at which a language's family changes, until when each holds, and the sounds it labels.
WITH lines AS (
  SELECT *, lag(family_glottocode) OVER (PARTITION BY glottocode ORDER BY line_no) AS previous_family
  FROM languoids WHERE glottocode IS NOT NULL AND family_glottocode IS NOT NULL)
SELECT glottocode, line_no AS valid_from, lead(line_no) OVER (PARTITION BY glottocode ORDER BY line_no) AS valid_to,
  family_glottocode, previous_family,
  (SELECT count(*) FROM segments s WHERE s.glottocode = c.glottocode) AS sounds
FROM lines c WHERE previous_family IS DISTINCT FROM family_glottocode
