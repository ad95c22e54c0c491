-- Invalid lines with their first fault.
WITH split AS (
  SELECT *, coalesce(string_split(rtrim(line, ','), ','), []) AS f FROM report_lines
), faults AS (
  SELECT line_no, file_name, line, n::INT AS field_no,
         CASE WHEN NOT regexp_full_match(f[n], '[+-]?[0-9]+') THEN 'not_integer'
              WHEN try_cast(f[n] AS INT) IS NULL THEN 'out_of_range' END AS reason
  FROM (SELECT *, unnest(range(1, 9)) AS n FROM split WHERE len(f) >= 8)
)
SELECT line_no, file_name, line, arg_min(reason, field_no) AS reason, min(field_no) AS field_no
FROM faults WHERE faults.reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT line_no, file_name, line, 'short', NULL FROM split WHERE len(f) < 8
