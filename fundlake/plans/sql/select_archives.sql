-- Archives the 2019-2025 period needs as of 2026-01-10: annual files up to
-- 2020, then one file per complete month; flagged when landed.
WITH expected AS (
    SELECT printf('landing/cvm/HIST/inf_diario_fi_%d.zip', y) AS archive_path,
           make_date(y, 1, 1) AS period_start, 'year' AS granularity
    FROM range(2019, 2021) t(y)
    UNION ALL
    SELECT printf('landing/cvm/inf_diario_fi_%d%02d.zip', y, m),
           make_date(y, m, 1), 'month'
    FROM range(2021, 2026) a(y), range(1, 13) b(m)
    WHERE make_date(y, m, 1) < DATE '2026-01-01'
)
SELECT e.archive_path, e.period_start, e.granularity,
       EXISTS (SELECT 1 FROM archive_listing l WHERE l.path = e.archive_path) AS present
FROM expected e
