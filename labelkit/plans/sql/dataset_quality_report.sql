-- One-row health report of the labelled rows.
WITH lookup AS (
  SELECT glottocode, arg_max(family_glottocode, line_no) AS family_glottocode
  FROM languoids WHERE glottocode IS NOT NULL AND family_glottocode IS NOT NULL GROUP BY glottocode
), t AS (SELECT s.*, l.family_glottocode FROM segments s JOIN lookup l ON s.glottocode = l.glottocode), c AS (SELECT family_glottocode, count(*) AS n FROM t GROUP BY 1),
cells AS (SELECT * FROM (SELECT "tone", "stress", "syllabic", "short", "long", "consonantal", "sonorant", "continuant", "delayedRelease", "approximant", "tap", "trill", "nasal", "lateral", "labial", "round", "labiodental", "coronal", "anterior", "distributed", "strident", "dorsal", "high", "low", "front", "back", "tense", "retractedTongueRoot", "advancedTongueRoot", "periodicGlottalSource", "epilaryngealSource", "spreadGlottis", "constrictedGlottis", "fortis", "raisedLarynxEjective", "loweredLarynxImplosive", "click" FROM t) UNPIVOT INCLUDE NULLS (v FOR feature IN ("tone", "stress", "syllabic", "short", "long", "consonantal", "sonorant", "continuant", "delayedRelease", "approximant", "tap", "trill", "nasal", "lateral", "labial", "round", "labiodental", "coronal", "anterior", "distributed", "strident", "dorsal", "high", "low", "front", "back", "tense", "retractedTongueRoot", "advancedTongueRoot", "periodicGlottalSource", "epilaryngealSource", "spreadGlottis", "constrictedGlottis", "fortis", "raisedLarynxEjective", "loweredLarynxImplosive", "click")))
SELECT (SELECT count(*) FROM segments)::BIGINT AS segments_rows, (SELECT count(*) FROM t)::BIGINT AS labelled_rows,
  (SELECT count(DISTINCT glottocode) FROM t)::BIGINT AS languages, (SELECT count(*) FROM c)::BIGINT AS classes,
  (SELECT count(*) FROM c WHERE n = 1)::BIGINT AS singleton_classes,
  (SELECT CASE WHEN max(n)::DOUBLE / min(n) > 10 THEN 'significant' WHEN max(n)::DOUBLE / min(n) > 3 THEN 'moderate' ELSE 'balanced' END FROM c) AS verdict,
  (SELECT count(*) FROM cells WHERE v IS NULL OR v = '')::BIGINT AS missing_cells,
  (SELECT count(*) FROM cells WHERE v IS NOT NULL AND v NOT IN ('+', '-', '0'))::BIGINT AS irregular_cells
