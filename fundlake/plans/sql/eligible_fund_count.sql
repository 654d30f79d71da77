-- Sanity bound used with the fund-month model: distinct funds reporting on
-- six or more distinct months among valid, first-member lines of the
-- expected archives (the model's history threshold).
WITH listing AS (
    SELECT path, list_filter(members, lambda x: lower(x) LIKE '%.csv')[1] AS first_member
    FROM archive_listing
),
ok AS (
    SELECT nullif(trim(r.cnpj_fundo, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS k,
           CASE WHEN length(r.dt_comptc) = 10 THEN try_strptime(r.dt_comptc, '%Y-%m-%d') END AS d
    FROM fund_daily_reports r JOIN listing l ON r.source_file = l.path AND r.member = l.first_member
)
SELECT count(*) AS fundos_com_dados
FROM (
    SELECT k FROM ok WHERE k IS NOT NULL AND d IS NOT NULL
    GROUP BY k HAVING count(DISTINCT date_trunc('month', d)) >= 6
) f
