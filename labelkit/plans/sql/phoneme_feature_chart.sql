-- Most frequent non-empty value per phoneme and feature, and the rows that agree, conflict or have none.
WITH cells AS (
  SELECT * FROM (SELECT trim(phoneme, ' ') AS phoneme, "tone", "stress", "syllabic", "short", "long", "consonantal", "sonorant", "continuant", "delayedRelease", "approximant", "tap", "trill", "nasal", "lateral", "labial", "round", "labiodental", "coronal", "anterior", "distributed", "strident", "dorsal", "high", "low", "front", "back", "tense", "retractedTongueRoot", "advancedTongueRoot", "periodicGlottalSource", "epilaryngealSource", "spreadGlottis", "constrictedGlottis", "fortis", "raisedLarynxEjective", "loweredLarynxImplosive", "click" FROM segments) UNPIVOT INCLUDE NULLS (raw_value FOR feature IN ("tone", "stress", "syllabic", "short", "long", "consonantal", "sonorant", "continuant", "delayedRelease", "approximant", "tap", "trill", "nasal", "lateral", "labial", "round", "labiodental", "coronal", "anterior", "distributed", "strident", "dorsal", "high", "low", "front", "back", "tense", "retractedTongueRoot", "advancedTongueRoot", "periodicGlottalSource", "epilaryngealSource", "spreadGlottis", "constrictedGlottis", "fortis", "raisedLarynxEjective", "loweredLarynxImplosive", "click"))
), counted AS (
  SELECT phoneme, feature, nullif(raw_value, '') AS value, count(*) AS n FROM cells GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY phoneme, feature ORDER BY value IS NULL, n DESC, value) AS place FROM counted
)
SELECT phoneme, feature, max(value) FILTER (WHERE place = 1) AS value, sum(n)::BIGINT AS rows,
  coalesce(sum(n) FILTER (WHERE place = 1 AND value IS NOT NULL), 0)::BIGINT AS agreeing,
  coalesce(sum(n) FILTER (WHERE place > 1 AND value IS NOT NULL), 0)::BIGINT AS conflicting,
  coalesce(sum(n) FILTER (WHERE value IS NULL), 0)::BIGINT AS missing
FROM ranked GROUP BY phoneme, feature
