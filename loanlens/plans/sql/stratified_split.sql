-- Seeded 80/20 split keeping each class's share: ceil(0.2 n) test rows, floor shares first, the
-- rest to the largest remainders (ties to the smaller TARGET); within a class the rows with the
-- smallest md5('42:' || SK_ID_CURR) prefix (15 hex digits), then key, are taken.
WITH a AS (SELECT SK_ID_CURR, TARGET FROM applicants WHERE SK_ID_CURR IN (
  SELECT SK_ID_CURR FROM applicants WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR HAVING count(*) = 1)
  AND TARGET IN (0, 1)),
n AS (SELECT count(*) AS n, (count(*) + 4) // 5 AS t FROM a),
c AS (SELECT TARGET, count(*) AS nc FROM a GROUP BY TARGET),
q AS (SELECT c.TARGET, (n.t * c.nc) // n.n AS base, (n.t * c.nc) % n.n AS rem, n.t FROM c, n),
left_over AS (SELECT t - sum(base) AS k FROM q GROUP BY t),
quota AS (SELECT q.TARGET,
                 q.base + CASE WHEN row_number() OVER (ORDER BY q.rem DESC, q.TARGET) <= l.k THEN 1 ELSE 0 END AS quota
          FROM q, left_over l),
ranked AS (SELECT a.SK_ID_CURR, a.TARGET,
                  row_number() OVER (PARTITION BY a.TARGET
                                     ORDER BY substr(md5('42:' || CAST(a.SK_ID_CURR AS VARCHAR)), 1, 15), a.SK_ID_CURR)
                    AS rn
           FROM a)
SELECT r.SK_ID_CURR, r.TARGET, r.rn <= q.quota AS is_test FROM ranked r JOIN quota q USING (TARGET)
