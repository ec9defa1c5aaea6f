"""Reference SQL for the delivery-validation queries, for DuckDB over the input tables."""

TABLE_PROFILE_SQL = """
SELECT 'site_title_playtime' AS table_name, COUNT(*) AS n_rows, 7 AS n_columns FROM site_title_playtime
UNION ALL SELECT 'region_title_playtime', COUNT(*), 5 FROM region_title_playtime
UNION ALL SELECT 'title_features', COUNT(*), 23 FROM title_features
UNION ALL SELECT 'steering_sites', COUNT(*), 7 FROM steering_sites"""

DUPLICATE_ROW_AUDIT_SQL = """
WITH s AS (SELECT steering_site_name, title_id, country_iso_code, country_dateint, COUNT(*) AS n
           FROM (SELECT DISTINCT * FROM site_title_playtime) GROUP BY ALL),
r AS (SELECT region_code, country_dateint, title_id, COUNT(*) AS n
      FROM (SELECT DISTINCT * FROM region_title_playtime) GROUP BY ALL),
f AS (SELECT title_id, steering_site_name, country_iso_code, country_dateint, COUNT(*) AS n
      FROM (SELECT DISTINCT * FROM title_features) GROUP BY ALL)
SELECT 'site_title_playtime' AS table_name, (SELECT COUNT(*) FROM site_title_playtime) AS n_rows,
       (SELECT COUNT(*) FROM site_title_playtime) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM site_title_playtime))
         AS n_repeated_rows,
       (SELECT COUNT(*) FROM s WHERE n >= 2) AS n_conflicting_keys
UNION ALL
SELECT 'region_title_playtime', (SELECT COUNT(*) FROM region_title_playtime),
       (SELECT COUNT(*) FROM region_title_playtime) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM region_title_playtime)),
       (SELECT COUNT(*) FROM r WHERE n >= 2)
UNION ALL
SELECT 'title_features', (SELECT COUNT(*) FROM title_features),
       (SELECT COUNT(*) FROM title_features) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM title_features)),
       (SELECT COUNT(*) FROM f WHERE n >= 2)"""

LATE_DELIVERY_PROFILE_SQL = """
SELECT country_dateint,
       CAST(floor((epoch(ingested_at) - epoch(CAST(strptime(CAST(country_dateint AS VARCHAR), '%Y%m%d') AS DATE)))
                  / 86400) - 1 AS INTEGER) AS days_after,
       COUNT(*) AS n_rows, CAST(SUM(playtime_minutes_steered) AS BIGINT) AS minutes
FROM site_title_playtime GROUP BY ALL"""

REGION_SITE_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT region_code, country_dateint, title_id, playtime_minutes_steered AS region_minutes
           FROM region_title_playtime),
s AS (SELECT country_iso_code, country_dateint, title_id, SUM(playtime_minutes_steered) AS m,
             COUNT(DISTINCT steering_site_name) AS n
      FROM site_title_playtime GROUP BY ALL)
SELECT r.region_code, r.country_dateint, r.title_id, r.region_minutes,
       CAST(COALESCE(s.m, 0) AS BIGINT) AS site_minutes, CAST(COALESCE(s.n, 0) AS BIGINT) AS n_sites
FROM r LEFT JOIN s ON s.country_iso_code = r.region_code AND s.country_dateint = r.country_dateint
 AND s.title_id = r.title_id"""

SITES_MISSING_METADATA_SQL = """
SELECT steering_site_name, COUNT(*) AS n_rows, MIN(country_dateint) AS first_dateint,
       MAX(country_dateint) AS last_dateint
FROM site_title_playtime
WHERE steering_site_name IS NOT NULL
  AND steering_site_name NOT IN (SELECT steering_site_name FROM steering_sites)
GROUP BY steering_site_name"""

RESTATED_KEYS_REPORT_SQL = """
WITH k AS (
  SELECT steering_site_name, title_id, country_iso_code, country_dateint,
         COUNT(DISTINCT playtime_minutes_steered) AS n_versions,
         arg_min(playtime_minutes_steered, (epoch_us(ingested_at), -COALESCE(playtime_minutes_steered, -9e18)))
           AS first_minutes,
         arg_max(playtime_minutes_steered, (epoch_us(ingested_at), COALESCE(playtime_minutes_steered, -9e18)))
           AS last_minutes,
         MIN(ingested_at) AS first_at, MAX(ingested_at) AS last_at
  FROM site_title_playtime WHERE steering_site_name IS NOT NULL GROUP BY ALL)
SELECT * FROM k WHERE n_versions >= 2"""

CURATED_PLAYTIME_UPSERT_SQL = """
SELECT steering_site_name, title_id, playtime_minutes_steered, rank_by_playtime_minutes_steered,
       country_iso_code, country_dateint, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY steering_site_name, title_id, country_iso_code, country_dateint
                ORDER BY ingested_at DESC, playtime_minutes_steered DESC NULLS LAST,
                         rank_by_playtime_minutes_steered DESC) AS rn
      FROM site_title_playtime WHERE steering_site_name IS NOT NULL)
WHERE rn = 1"""

RANK_CONSISTENCY_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM site_title_playtime
           WHERE steering_site_name IS NOT NULL AND playtime_minutes_steered IS NOT NULL),
g AS (SELECT steering_site_name, country_iso_code, country_dateint, COUNT(DISTINCT title_id) AS n_titles,
             MAX(rank_by_playtime_minutes_steered) AS max_rank FROM d GROUP BY ALL),
inv AS (SELECT a.steering_site_name, a.country_iso_code, a.country_dateint, COUNT(*) AS n
        FROM d a JOIN d b ON a.steering_site_name = b.steering_site_name AND a.country_iso_code = b.country_iso_code
         AND a.country_dateint = b.country_dateint
        WHERE a.rank_by_playtime_minutes_steered < b.rank_by_playtime_minutes_steered
          AND a.playtime_minutes_steered < b.playtime_minutes_steered GROUP BY ALL),
rep AS (SELECT steering_site_name, country_iso_code, country_dateint, COUNT(*) AS n
        FROM (SELECT steering_site_name, country_iso_code, country_dateint, rank_by_playtime_minutes_steered
              FROM d GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY ALL)
SELECT g.steering_site_name, g.country_iso_code, g.country_dateint, g.n_titles,
       CAST(COALESCE(inv.n, 0) AS BIGINT) AS n_inversions, g.max_rank,
       CAST(COALESCE(rep.n, 0) AS BIGINT) AS n_rank_repeats
FROM g LEFT JOIN inv USING (steering_site_name, country_iso_code, country_dateint)
LEFT JOIN rep USING (steering_site_name, country_iso_code, country_dateint)"""

STREAMING_SITE_TOTALS_SQL = """
SELECT steering_site_name, country_iso_code, country_dateint,
       CAST(SUM(playtime_minutes_steered) AS BIGINT) AS total_minutes, COUNT(*) AS n_rows
FROM site_title_playtime WHERE steering_site_name IS NOT NULL
GROUP BY steering_site_name, country_iso_code, country_dateint"""

SHARE_SNAPSHOT_INGEST_SQL = """
SELECT * FROM site_title_playtime
WHERE steering_site_name IS NOT NULL AND trim(steering_site_name) <> ''
  AND playtime_minutes_steered >= 0 AND rank_by_playtime_minutes_steered >= 1
  AND regexp_full_match(country_iso_code, '[A-Z]{2}') AND country_dateint IS NOT NULL"""
