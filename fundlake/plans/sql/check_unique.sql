-- Registry keys (stripped, non-blank) on two or more lines of one snapshot.
SELECT snapshot_date, k AS cnpj_fundo, count(DISTINCT line_no) AS n_lines
FROM (
    SELECT snapshot_date, line_no,
           nullif(trim(cnpj_fundo, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') AS k
    FROM registry_snapshots
) t
WHERE k IS NOT NULL
GROUP BY snapshot_date, k
HAVING count(DISTINCT line_no) >= 2
