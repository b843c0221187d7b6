-- Per family of the strict export: rows, share and feature means.
WITH joined AS (
  SELECT s.row_id, l.line_no, CASE WHEN "tone" IN ('+', '1') THEN 1.0 WHEN "tone" IN ('-', '0') THEN 0.0 END AS "tone", CASE WHEN "stress" IN ('+', '1') THEN 1.0 WHEN "stress" IN ('-', '0') THEN 0.0 END AS "stress", CASE WHEN "syllabic" IN ('+', '1') THEN 1.0 WHEN "syllabic" IN ('-', '0') THEN 0.0 END AS "syllabic", CASE WHEN "short" IN ('+', '1') THEN 1.0 WHEN "short" IN ('-', '0') THEN 0.0 END AS "short", CASE WHEN "long" IN ('+', '1') THEN 1.0 WHEN "long" IN ('-', '0') THEN 0.0 END AS "long", CASE WHEN "consonantal" IN ('+', '1') THEN 1.0 WHEN "consonantal" IN ('-', '0') THEN 0.0 END AS "consonantal", CASE WHEN "sonorant" IN ('+', '1') THEN 1.0 WHEN "sonorant" IN ('-', '0') THEN 0.0 END AS "sonorant", CASE WHEN "continuant" IN ('+', '1') THEN 1.0 WHEN "continuant" IN ('-', '0') THEN 0.0 END AS "continuant", CASE WHEN "delayedRelease" IN ('+', '1') THEN 1.0 WHEN "delayedRelease" IN ('-', '0') THEN 0.0 END AS "delayedRelease", CASE WHEN "approximant" IN ('+', '1') THEN 1.0 WHEN "approximant" IN ('-', '0') THEN 0.0 END AS "approximant", CASE WHEN "tap" IN ('+', '1') THEN 1.0 WHEN "tap" IN ('-', '0') THEN 0.0 END AS "tap", CASE WHEN "trill" IN ('+', '1') THEN 1.0 WHEN "trill" IN ('-', '0') THEN 0.0 END AS "trill", CASE WHEN "nasal" IN ('+', '1') THEN 1.0 WHEN "nasal" IN ('-', '0') THEN 0.0 END AS "nasal", CASE WHEN "lateral" IN ('+', '1') THEN 1.0 WHEN "lateral" IN ('-', '0') THEN 0.0 END AS "lateral", CASE WHEN "labial" IN ('+', '1') THEN 1.0 WHEN "labial" IN ('-', '0') THEN 0.0 END AS "labial", CASE WHEN "round" IN ('+', '1') THEN 1.0 WHEN "round" IN ('-', '0') THEN 0.0 END AS "round", CASE WHEN "labiodental" IN ('+', '1') THEN 1.0 WHEN "labiodental" IN ('-', '0') THEN 0.0 END AS "labiodental", CASE WHEN "coronal" IN ('+', '1') THEN 1.0 WHEN "coronal" IN ('-', '0') THEN 0.0 END AS "coronal", CASE WHEN "anterior" IN ('+', '1') THEN 1.0 WHEN "anterior" IN ('-', '0') THEN 0.0 END AS "anterior", CASE WHEN "distributed" IN ('+', '1') THEN 1.0 WHEN "distributed" IN ('-', '0') THEN 0.0 END AS "distributed", CASE WHEN "strident" IN ('+', '1') THEN 1.0 WHEN "strident" IN ('-', '0') THEN 0.0 END AS "strident", CASE WHEN "dorsal" IN ('+', '1') THEN 1.0 WHEN "dorsal" IN ('-', '0') THEN 0.0 END AS "dorsal", CASE WHEN "high" IN ('+', '1') THEN 1.0 WHEN "high" IN ('-', '0') THEN 0.0 END AS "high", CASE WHEN "low" IN ('+', '1') THEN 1.0 WHEN "low" IN ('-', '0') THEN 0.0 END AS "low", CASE WHEN "front" IN ('+', '1') THEN 1.0 WHEN "front" IN ('-', '0') THEN 0.0 END AS "front", CASE WHEN "back" IN ('+', '1') THEN 1.0 WHEN "back" IN ('-', '0') THEN 0.0 END AS "back", CASE WHEN "tense" IN ('+', '1') THEN 1.0 WHEN "tense" IN ('-', '0') THEN 0.0 END AS "tense", CASE WHEN "retractedTongueRoot" IN ('+', '1') THEN 1.0 WHEN "retractedTongueRoot" IN ('-', '0') THEN 0.0 END AS "retractedTongueRoot", CASE WHEN "advancedTongueRoot" IN ('+', '1') THEN 1.0 WHEN "advancedTongueRoot" IN ('-', '0') THEN 0.0 END AS "advancedTongueRoot", CASE WHEN "periodicGlottalSource" IN ('+', '1') THEN 1.0 WHEN "periodicGlottalSource" IN ('-', '0') THEN 0.0 END AS "periodicGlottalSource", CASE WHEN "epilaryngealSource" IN ('+', '1') THEN 1.0 WHEN "epilaryngealSource" IN ('-', '0') THEN 0.0 END AS "epilaryngealSource", CASE WHEN "spreadGlottis" IN ('+', '1') THEN 1.0 WHEN "spreadGlottis" IN ('-', '0') THEN 0.0 END AS "spreadGlottis", CASE WHEN "constrictedGlottis" IN ('+', '1') THEN 1.0 WHEN "constrictedGlottis" IN ('-', '0') THEN 0.0 END AS "constrictedGlottis", CASE WHEN "fortis" IN ('+', '1') THEN 1.0 WHEN "fortis" IN ('-', '0') THEN 0.0 END AS "fortis", CASE WHEN "raisedLarynxEjective" IN ('+', '1') THEN 1.0 WHEN "raisedLarynxEjective" IN ('-', '0') THEN 0.0 END AS "raisedLarynxEjective", CASE WHEN "loweredLarynxImplosive" IN ('+', '1') THEN 1.0 WHEN "loweredLarynxImplosive" IN ('-', '0') THEN 0.0 END AS "loweredLarynxImplosive", CASE WHEN "click" IN ('+', '1') THEN 1.0 WHEN "click" IN ('-', '0') THEN 0.0 END AS "click", l.family_glottocode
  FROM segments s JOIN languoids l ON s.glottocode = l.glottocode
  WHERE s.glottocode IS NOT NULL AND l.glottocode IS NOT NULL
), kept AS (
  SELECT * FROM joined WHERE "tone" IS NOT NULL AND "stress" IS NOT NULL AND "syllabic" IS NOT NULL AND "short" IS NOT NULL AND "long" IS NOT NULL AND "consonantal" IS NOT NULL AND "sonorant" IS NOT NULL AND "continuant" IS NOT NULL AND "delayedRelease" IS NOT NULL AND "approximant" IS NOT NULL AND "tap" IS NOT NULL AND "trill" IS NOT NULL AND "nasal" IS NOT NULL AND "lateral" IS NOT NULL AND "labial" IS NOT NULL AND "round" IS NOT NULL AND "labiodental" IS NOT NULL AND "coronal" IS NOT NULL AND "anterior" IS NOT NULL AND "distributed" IS NOT NULL AND "strident" IS NOT NULL AND "dorsal" IS NOT NULL AND "high" IS NOT NULL AND "low" IS NOT NULL AND "front" IS NOT NULL AND "back" IS NOT NULL AND "tense" IS NOT NULL AND "retractedTongueRoot" IS NOT NULL AND "advancedTongueRoot" IS NOT NULL AND "periodicGlottalSource" IS NOT NULL AND "epilaryngealSource" IS NOT NULL AND "spreadGlottis" IS NOT NULL AND "constrictedGlottis" IS NOT NULL AND "fortis" IS NOT NULL AND "raisedLarynxEjective" IS NOT NULL AND "loweredLarynxImplosive" IS NOT NULL AND "click" IS NOT NULL AND family_glottocode IS NOT NULL
)
SELECT family_glottocode, count(*)::BIGINT AS rows, 100.0 * count(*) / (SELECT count(*) FROM kept) AS percent,
  avg("tone") AS "tone", avg("stress") AS "stress", avg("syllabic") AS "syllabic", avg("short") AS "short", avg("long") AS "long", avg("consonantal") AS "consonantal", avg("sonorant") AS "sonorant", avg("continuant") AS "continuant", avg("delayedRelease") AS "delayedRelease", avg("approximant") AS "approximant", avg("tap") AS "tap", avg("trill") AS "trill", avg("nasal") AS "nasal", avg("lateral") AS "lateral", avg("labial") AS "labial", avg("round") AS "round", avg("labiodental") AS "labiodental", avg("coronal") AS "coronal", avg("anterior") AS "anterior", avg("distributed") AS "distributed", avg("strident") AS "strident", avg("dorsal") AS "dorsal", avg("high") AS "high", avg("low") AS "low", avg("front") AS "front", avg("back") AS "back", avg("tense") AS "tense", avg("retractedTongueRoot") AS "retractedTongueRoot", avg("advancedTongueRoot") AS "advancedTongueRoot", avg("periodicGlottalSource") AS "periodicGlottalSource", avg("epilaryngealSource") AS "epilaryngealSource", avg("spreadGlottis") AS "spreadGlottis", avg("constrictedGlottis") AS "constrictedGlottis", avg("fortis") AS "fortis", avg("raisedLarynxEjective") AS "raisedLarynxEjective", avg("loweredLarynxImplosive") AS "loweredLarynxImplosive", avg("click") AS "click"
FROM kept GROUP BY family_glottocode
