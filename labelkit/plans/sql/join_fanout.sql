-- Fan-out of the plain and null-matching joins.
WITH m AS (SELECT glottocode, count(*) AS m FROM languoids GROUP BY glottocode),
plain AS (SELECT s.row_id, coalesce(m.m, 0) AS m FROM segments s LEFT JOIN m ON s.glottocode = m.glottocode),
safe AS (SELECT s.row_id, coalesce(m.m, 0) AS m FROM segments s LEFT JOIN m ON s.glottocode IS NOT DISTINCT FROM m.glottocode),
rk AS (SELECT 'plain' AS variant, count(DISTINCT s.glottocode) AS r FROM segments s JOIN m ON s.glottocode = m.glottocode WHERE m.m > 1
  UNION ALL SELECT 'null_safe', count(DISTINCT coalesce(s.glottocode, chr(0))) FROM segments s JOIN m ON s.glottocode IS NOT DISTINCT FROM m.glottocode WHERE m.m > 1)
SELECT v.variant, (SELECT count(*) FROM segments)::BIGINT AS segments_rows, v.joined_rows, v.matched_rows, v.multiplied_rows, rk.r::BIGINT AS repeated_keys
FROM (SELECT 'plain' AS variant, sum(m)::BIGINT AS joined_rows, count(*) FILTER (WHERE m > 0)::BIGINT AS matched_rows, count(*) FILTER (WHERE m > 1)::BIGINT AS multiplied_rows FROM plain
  UNION ALL SELECT 'null_safe', sum(m)::BIGINT, count(*) FILTER (WHERE m > 0)::BIGINT, count(*) FILTER (WHERE m > 1)::BIGINT FROM safe) v
JOIN rk USING (variant)
