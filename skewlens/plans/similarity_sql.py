"""Reference SQL for the site-similarity queries, written for DuckDB over the input tables.

The divergence statements use the *dense* form: every site of a snapshot is
given every title of the snapshot, with 0 where it has no row, and the
textbook sums are taken over that grid.  They therefore check the sparse
identities used by the Spark operators instead of repeating them.
"""

_SHARE_CTES = """
kept AS (
  SELECT DISTINCT region_code, country_dateint, title_id FROM region_title_playtime
  WHERE rank_by_playtime_minutes_steered <= 10000),
site_rows AS (
  SELECT s.steering_site_name, s.title_id, s.playtime_minutes_steered, s.rank_by_playtime_minutes_steered,
         s.country_iso_code, s.country_dateint
  FROM site_title_playtime s
  WHERE s.steering_site_name IS NOT NULL AND EXISTS (
    SELECT 1 FROM kept k WHERE k.region_code = s.country_iso_code
      AND k.country_dateint = s.country_dateint AND k.title_id = s.title_id)),
site_tot AS (
  SELECT steering_site_name, country_iso_code, country_dateint,
         SUM(playtime_minutes_steered) AS total_minutes, COUNT(*) AS n_rows
  FROM site_rows GROUP BY steering_site_name, country_iso_code, country_dateint),
site_shares AS (
  SELECT r.steering_site_name, r.title_id,
         CASE WHEN t.total_minutes = 0 THEN NULL
              ELSE CAST(r.playtime_minutes_steered AS DOUBLE) / CAST(t.total_minutes AS DOUBLE) END
           AS playtime_minutes_share,
         r.rank_by_playtime_minutes_steered, r.country_iso_code, r.country_dateint
  FROM site_rows r JOIN site_tot t
    ON r.steering_site_name = t.steering_site_name AND r.country_iso_code = t.country_iso_code
   AND r.country_dateint = t.country_dateint),
region_kept AS (
  SELECT * FROM region_title_playtime WHERE rank_by_playtime_minutes_steered <= 10000),
region_tot AS (
  SELECT region_code, country_dateint, SUM(playtime_minutes_steered) AS total
  FROM region_kept GROUP BY region_code, country_dateint),
bench_shares AS (
  SELECT 'benchmark' AS steering_site_name, k.title_id,
         CASE WHEN t.total = 0 THEN NULL
              ELSE CAST(k.playtime_minutes_steered AS DOUBLE) / CAST(t.total AS DOUBLE) END
           AS playtime_minutes_share,
         k.rank_by_playtime_minutes_steered, k.region_code AS country_iso_code, k.country_dateint
  FROM region_kept k JOIN region_tot t ON k.region_code = t.region_code AND k.country_dateint = t.country_dateint),
share_table AS (
  SELECT * FROM site_shares UNION SELECT * FROM bench_shares),
ts AS (
  SELECT country_iso_code, country_dateint, steering_site_name AS site, title_id,
         CASE WHEN COUNT(*) FILTER (WHERE playtime_minutes_share IS NULL) > 0 THEN NULL
              ELSE SUM(playtime_minutes_share) END AS share
  FROM share_table GROUP BY country_iso_code, country_dateint, steering_site_name, title_id),
snap_sites AS (SELECT DISTINCT country_iso_code, country_dateint, site FROM ts),
snap_titles AS (SELECT DISTINCT country_iso_code, country_dateint, title_id FROM ts),
dense AS (
  SELECT s.country_iso_code, s.country_dateint, s.site, t.title_id,
         CASE WHEN x.site IS NULL THEN 0.0 ELSE x.share END AS share
  FROM snap_sites s JOIN snap_titles t
    ON s.country_iso_code = t.country_iso_code AND s.country_dateint = t.country_dateint
  LEFT JOIN ts x ON x.country_iso_code = s.country_iso_code AND x.country_dateint = s.country_dateint
   AND x.site = s.site AND x.title_id = t.title_id),
dense_pairs AS (
  SELECT p.country_iso_code, p.country_dateint, p.site AS site_p, q.site AS site_q, p.title_id,
         p.share AS p, q.share AS q
  FROM dense p JOIN dense q
    ON p.country_iso_code = q.country_iso_code AND p.country_dateint = q.country_dateint
   AND p.title_id = q.title_id),
skew_dense AS (
  SELECT country_iso_code, country_dateint, site_p, site_q,
         CASE WHEN bool_or(p IS NULL OR q IS NULL) THEN NULL
              ELSE SUM(CASE WHEN q > 0 THEN q * ln(q / (0.99 * p + 0.01 * q)) ELSE 0.0 END) END AS skew
  FROM dense_pairs GROUP BY country_iso_code, country_dateint, site_p, site_q),
ratios AS (
  SELECT *, CASE WHEN p IS NULL OR q IS NULL THEN NULL WHEN q = 0 THEN 0.0 ELSE p / q END AS r
  FROM dense_pairs WHERE (p IS NULL OR p <> 0) OR (q IS NULL OR q <> 0)),
floors AS (
  SELECT country_iso_code, country_dateint, site_p, site_q,
         MIN(r) FILTER (WHERE r <> 0) AS floor_r, bool_or(r IS NULL) AS any_null
  FROM ratios GROUP BY country_iso_code, country_dateint, site_p, site_q),
kl_dense AS (
  SELECT f.country_iso_code, f.country_dateint, f.site_p, f.site_q,
         CASE WHEN f.any_null OR f.floor_r IS NULL THEN NULL
              ELSE SUM(CASE WHEN x.p > 0 THEN x.p * ln(CASE WHEN x.r = 0 THEN f.floor_r ELSE x.r END) ELSE 0.0 END)
         END AS kl
  FROM floors f JOIN ratios x
    ON f.country_iso_code = x.country_iso_code AND f.country_dateint = x.country_dateint
   AND f.site_p = x.site_p AND f.site_q = x.site_q
  GROUP BY f.country_iso_code, f.country_dateint, f.site_p, f.site_q, f.any_null, f.floor_r)
"""


def _with(body: str) -> str:
    return "WITH" + _SHARE_CTES + body


SHARE_TABLE_SQL = _with("SELECT * FROM share_table")

SITE_KEPT_TOTALS_SQL = _with(
    "SELECT steering_site_name, country_iso_code, country_dateint, "
    "CAST(total_minutes AS BIGINT) AS total_minutes, n_rows FROM site_tot")

ALL_SNAPSHOT_SHARES_SQL = _with(
    "SELECT country_iso_code, country_dateint, site AS steering_site_name, title_id, share FROM ts")

PAIRWISE_SKEW_SQL = _with("SELECT * FROM skew_dense")

PAIRWISE_KL_SQL = _with("SELECT * FROM kl_dense")

PAIRWISE_KL_STRICT_SQL = _with("""
SELECT country_iso_code, country_dateint, site_p, site_q,
       CASE WHEN bool_or(p IS NULL OR q IS NULL) THEN NULL
            WHEN bool_or(p > 0 AND q = 0) THEN CAST('Infinity' AS DOUBLE)
            ELSE SUM(CASE WHEN p > 0 THEN p * ln(p / q) ELSE 0.0 END) END AS kl
FROM dense_pairs GROUP BY country_iso_code, country_dateint, site_p, site_q""")

PAIRWISE_DIVERGENCE_SQL = _with("""
SELECT s.country_iso_code, s.country_dateint, s.site_p, s.site_q, k.kl, s.skew
FROM skew_dense s JOIN kl_dense k
  ON s.country_iso_code = k.country_iso_code AND s.country_dateint = k.country_dateint
 AND s.site_p = k.site_p AND s.site_q = k.site_q""")

RANK_AGAINST_BENCHMARK_SQL = _with("""
SELECT country_iso_code, country_dateint, site_q, skew,
       CAST(row_number() OVER (PARTITION BY country_iso_code, country_dateint
            ORDER BY round(skew, 9) DESC NULLS LAST, site_q) - 1 AS INT) AS position
FROM skew_dense WHERE site_p = 'benchmark'""")

SITE_INDEX_SQL = _with("""
SELECT country_iso_code, country_dateint, site AS steering_site_name,
       CAST(row_number() OVER (PARTITION BY country_iso_code, country_dateint ORDER BY site DESC) AS INT)
         AS site_index
FROM snap_sites""")

DISTINCT_SITES_SQL = _with("""
SELECT country_iso_code, country_dateint, COUNT(DISTINCT steering_site_name) AS n_sites
FROM share_table GROUP BY country_iso_code, country_dateint""")

BENCHMARK_PLAYTIME_SHARES_SQL = _with("SELECT DISTINCT * FROM bench_shares")

SITE_PLAYTIME_SHARES_SQL = _with("SELECT DISTINCT * FROM site_shares")
