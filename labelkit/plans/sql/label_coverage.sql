-- Plain inner join: rows, rows without a family, share, empty flag.
WITH j AS (SELECT l.family_glottocode FROM segments s JOIN languoids l ON s.glottocode = l.glottocode)
SELECT count(*)::BIGINT AS joined_rows, count(*) FILTER (WHERE family_glottocode IS NULL)::BIGINT AS unlabelled_rows,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE family_glottocode IS NULL) / count(*) ELSE 0.0 END AS unlabelled_percent,
  count(*) = 0 AS empty_join
FROM j
