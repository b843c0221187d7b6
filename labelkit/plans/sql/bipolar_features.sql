-- The labelled table's features as -1/+1.
WITH lookup AS (
  SELECT glottocode, arg_max(family_glottocode, line_no) AS family_glottocode
  FROM languoids WHERE glottocode IS NOT NULL AND family_glottocode IS NOT NULL GROUP BY glottocode
)
SELECT s.row_id, CASE WHEN starts_with("tone", '+') THEN 1.0 ELSE -1.0 END AS "tone", CASE WHEN starts_with("stress", '+') THEN 1.0 ELSE -1.0 END AS "stress", CASE WHEN starts_with("syllabic", '+') THEN 1.0 ELSE -1.0 END AS "syllabic", CASE WHEN starts_with("short", '+') THEN 1.0 ELSE -1.0 END AS "short", CASE WHEN starts_with("long", '+') THEN 1.0 ELSE -1.0 END AS "long", CASE WHEN starts_with("consonantal", '+') THEN 1.0 ELSE -1.0 END AS "consonantal", CASE WHEN starts_with("sonorant", '+') THEN 1.0 ELSE -1.0 END AS "sonorant", CASE WHEN starts_with("continuant", '+') THEN 1.0 ELSE -1.0 END AS "continuant", CASE WHEN starts_with("delayedRelease", '+') THEN 1.0 ELSE -1.0 END AS "delayedRelease", CASE WHEN starts_with("approximant", '+') THEN 1.0 ELSE -1.0 END AS "approximant", CASE WHEN starts_with("tap", '+') THEN 1.0 ELSE -1.0 END AS "tap", CASE WHEN starts_with("trill", '+') THEN 1.0 ELSE -1.0 END AS "trill", CASE WHEN starts_with("nasal", '+') THEN 1.0 ELSE -1.0 END AS "nasal", CASE WHEN starts_with("lateral", '+') THEN 1.0 ELSE -1.0 END AS "lateral", CASE WHEN starts_with("labial", '+') THEN 1.0 ELSE -1.0 END AS "labial", CASE WHEN starts_with("round", '+') THEN 1.0 ELSE -1.0 END AS "round", CASE WHEN starts_with("labiodental", '+') THEN 1.0 ELSE -1.0 END AS "labiodental", CASE WHEN starts_with("coronal", '+') THEN 1.0 ELSE -1.0 END AS "coronal", CASE WHEN starts_with("anterior", '+') THEN 1.0 ELSE -1.0 END AS "anterior", CASE WHEN starts_with("distributed", '+') THEN 1.0 ELSE -1.0 END AS "distributed", CASE WHEN starts_with("strident", '+') THEN 1.0 ELSE -1.0 END AS "strident", CASE WHEN starts_with("dorsal", '+') THEN 1.0 ELSE -1.0 END AS "dorsal", CASE WHEN starts_with("high", '+') THEN 1.0 ELSE -1.0 END AS "high", CASE WHEN starts_with("low", '+') THEN 1.0 ELSE -1.0 END AS "low", CASE WHEN starts_with("front", '+') THEN 1.0 ELSE -1.0 END AS "front", CASE WHEN starts_with("back", '+') THEN 1.0 ELSE -1.0 END AS "back", CASE WHEN starts_with("tense", '+') THEN 1.0 ELSE -1.0 END AS "tense", CASE WHEN starts_with("retractedTongueRoot", '+') THEN 1.0 ELSE -1.0 END AS "retractedTongueRoot", CASE WHEN starts_with("advancedTongueRoot", '+') THEN 1.0 ELSE -1.0 END AS "advancedTongueRoot", CASE WHEN starts_with("periodicGlottalSource", '+') THEN 1.0 ELSE -1.0 END AS "periodicGlottalSource", CASE WHEN starts_with("epilaryngealSource", '+') THEN 1.0 ELSE -1.0 END AS "epilaryngealSource", CASE WHEN starts_with("spreadGlottis", '+') THEN 1.0 ELSE -1.0 END AS "spreadGlottis", CASE WHEN starts_with("constrictedGlottis", '+') THEN 1.0 ELSE -1.0 END AS "constrictedGlottis", CASE WHEN starts_with("fortis", '+') THEN 1.0 ELSE -1.0 END AS "fortis", CASE WHEN starts_with("raisedLarynxEjective", '+') THEN 1.0 ELSE -1.0 END AS "raisedLarynxEjective", CASE WHEN starts_with("loweredLarynxImplosive", '+') THEN 1.0 ELSE -1.0 END AS "loweredLarynxImplosive", CASE WHEN starts_with("click", '+') THEN 1.0 ELSE -1.0 END AS "click"
FROM segments s JOIN lookup l ON s.glottocode = l.glottocode
