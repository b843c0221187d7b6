-- Keys on one side only.
WITH a AS (SELECT DISTINCT glottocode AS k FROM segments WHERE glottocode IS NOT NULL),
b AS (SELECT DISTINCT glottocode AS k FROM languoids WHERE glottocode IS NOT NULL)
SELECT k AS glottocode, 'segments_only' AS side FROM a WHERE k NOT IN (SELECT k FROM b)
UNION ALL SELECT k, 'languoids_only' FROM b WHERE k NOT IN (SELECT k FROM a)
