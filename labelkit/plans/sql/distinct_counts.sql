-- Exact distinct non-null values per segments column.
SELECT 'row_id' AS column_name, count(DISTINCT "row_id")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'inventory_id' AS column_name, count(DISTINCT "inventory_id")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'glottocode' AS column_name, count(DISTINCT "glottocode")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'iso639p3code' AS column_name, count(DISTINCT "iso639p3code")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'language_name' AS column_name, count(DISTINCT "language_name")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'specific_dialect' AS column_name, count(DISTINCT "specific_dialect")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'glyph_id' AS column_name, count(DISTINCT "glyph_id")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'phoneme' AS column_name, count(DISTINCT "phoneme")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'allophones' AS column_name, count(DISTINCT "allophones")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'marginal' AS column_name, count(DISTINCT "marginal")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'segment_class' AS column_name, count(DISTINCT "segment_class")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'source' AS column_name, count(DISTINCT "source")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'tone' AS column_name, count(DISTINCT "tone")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'stress' AS column_name, count(DISTINCT "stress")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'syllabic' AS column_name, count(DISTINCT "syllabic")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'short' AS column_name, count(DISTINCT "short")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'long' AS column_name, count(DISTINCT "long")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'consonantal' AS column_name, count(DISTINCT "consonantal")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'sonorant' AS column_name, count(DISTINCT "sonorant")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'continuant' AS column_name, count(DISTINCT "continuant")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'delayedRelease' AS column_name, count(DISTINCT "delayedRelease")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'approximant' AS column_name, count(DISTINCT "approximant")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'tap' AS column_name, count(DISTINCT "tap")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'trill' AS column_name, count(DISTINCT "trill")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'nasal' AS column_name, count(DISTINCT "nasal")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'lateral' AS column_name, count(DISTINCT "lateral")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'labial' AS column_name, count(DISTINCT "labial")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'round' AS column_name, count(DISTINCT "round")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'labiodental' AS column_name, count(DISTINCT "labiodental")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'coronal' AS column_name, count(DISTINCT "coronal")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'anterior' AS column_name, count(DISTINCT "anterior")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'distributed' AS column_name, count(DISTINCT "distributed")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'strident' AS column_name, count(DISTINCT "strident")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'dorsal' AS column_name, count(DISTINCT "dorsal")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'high' AS column_name, count(DISTINCT "high")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'low' AS column_name, count(DISTINCT "low")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'front' AS column_name, count(DISTINCT "front")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'back' AS column_name, count(DISTINCT "back")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'tense' AS column_name, count(DISTINCT "tense")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'retractedTongueRoot' AS column_name, count(DISTINCT "retractedTongueRoot")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'advancedTongueRoot' AS column_name, count(DISTINCT "advancedTongueRoot")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'periodicGlottalSource' AS column_name, count(DISTINCT "periodicGlottalSource")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'epilaryngealSource' AS column_name, count(DISTINCT "epilaryngealSource")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'spreadGlottis' AS column_name, count(DISTINCT "spreadGlottis")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'constrictedGlottis' AS column_name, count(DISTINCT "constrictedGlottis")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'fortis' AS column_name, count(DISTINCT "fortis")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'raisedLarynxEjective' AS column_name, count(DISTINCT "raisedLarynxEjective")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'loweredLarynxImplosive' AS column_name, count(DISTINCT "loweredLarynxImplosive")::BIGINT AS distinct_values FROM segments UNION ALL
SELECT 'click' AS column_name, count(DISTINCT "click")::BIGINT AS distinct_values FROM segments
