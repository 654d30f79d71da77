-- Discarded report lines by reason per landed file and member.
-- Key: stripped of surrounding white space (space, tab, CR, LF, no-break space);
-- date: a valid yyyy-MM-dd calendar date.
WITH lines AS (
    SELECT DISTINCT ON (source_file, member, line_no)
           source_file, member, line_no, cnpj_fundo, dt_comptc
    FROM fund_daily_reports
),
classified AS (
    SELECT source_file, member,
           nullif(trim(cnpj_fundo, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS k,
           CASE WHEN length(dt_comptc) = 10 THEN try_strptime(dt_comptc, '%Y-%m-%d') END AS d
    FROM lines
)
SELECT source_file, member,
       count(*) AS lines,
       count(*) FILTER (WHERE k IS NULL) AS bad_key,
       count(*) FILTER (WHERE k IS NOT NULL AND d IS NULL) AS bad_date,
       count(*) FILTER (WHERE k IS NOT NULL AND d IS NOT NULL) AS kept
FROM classified
GROUP BY source_file, member
