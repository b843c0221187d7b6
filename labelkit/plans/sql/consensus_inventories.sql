-- Surveys of each language that list a phoneme, and whether most of them do.
WITH listed AS (SELECT DISTINCT glottocode, inventory_id, trim(phoneme, ' ') AS phoneme FROM segments WHERE glottocode IS NOT NULL),
surveys AS (SELECT glottocode, count(DISTINCT inventory_id) AS surveys FROM listed GROUP BY 1)
SELECT glottocode, phoneme, surveys, count(*) AS listed_in, count(*) / surveys AS share, count(*) > surveys / 2 AS agreed
FROM listed JOIN surveys USING (glottocode) GROUP BY glottocode, phoneme, surveys
