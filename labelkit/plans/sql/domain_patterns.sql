-- Value sets shared by two or more features.
WITH cells AS (
  SELECT * FROM (SELECT "tone", "stress", "syllabic", "short", "long", "consonantal", "sonorant", "continuant", "delayedRelease", "approximant", "tap", "trill", "nasal", "lateral", "labial", "round", "labiodental", "coronal", "anterior", "distributed", "strident", "dorsal", "high", "low", "front", "back", "tense", "retractedTongueRoot", "advancedTongueRoot", "periodicGlottalSource", "epilaryngealSource", "spreadGlottis", "constrictedGlottis", "fortis", "raisedLarynxEjective", "loweredLarynxImplosive", "click" FROM segments) UNPIVOT INCLUDE NULLS (raw_value FOR feature IN ("tone", "stress", "syllabic", "short", "long", "consonantal", "sonorant", "continuant", "delayedRelease", "approximant", "tap", "trill", "nasal", "lateral", "labial", "round", "labiodental", "coronal", "anterior", "distributed", "strident", "dorsal", "high", "low", "front", "back", "tense", "retractedTongueRoot", "advancedTongueRoot", "periodicGlottalSource", "epilaryngealSource", "spreadGlottis", "constrictedGlottis", "fortis", "raisedLarynxEjective", "loweredLarynxImplosive", "click"))
), sets AS (
  SELECT feature, coalesce(string_agg(DISTINCT raw_value, '|' ORDER BY raw_value), '') AS value_set
  FROM cells GROUP BY feature
)
SELECT value_set, count(*)::INTEGER AS features, string_agg(feature, ',' ORDER BY feature) AS feature_names
FROM sets GROUP BY value_set HAVING count(*) >= 2
