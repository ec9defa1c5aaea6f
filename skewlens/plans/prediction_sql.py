"""Reference SQL for the feature queries, for DuckDB over the input tables.

Ratings are rounded from their decimal text, which is how Spark rounds a
double: 3.145 becomes 3.15, half away from zero.
"""

from skewlens.operators.features import CORRELATION_COLUMNS

_LOADED = """
loaded AS (
  SELECT title_id, season_title_id, show_title_id, is_season_finale, is_kids, is_original,
         site_country_iso_code, bytes_steered, steering_site_name, cluster_index, days_since_launch_date, genre,
         mylist_add_7d,
         COALESCE(CAST(round(CAST(CAST(imdb_user_rating_avg AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE), 0.0)
           AS imdb_user_rating_avg,
         COALESCE(imdb_user_rating_cnt, 0) AS imdb_user_rating_cnt,
         COALESCE(imdb_user_review_cnt, 0) AS imdb_user_review_cnt,
         COALESCE(imdb_critic_review_cnt, 0) AS imdb_critic_review_cnt,
         CASE WHEN title_type = 'SERIES CHILD' THEN 0 ELSE 1 END AS title_type,
         original_language, runtime_minutes, playtime_minutes_steered, country_iso_code, country_dateint
  FROM title_features)"""

PREDICTION_FEATURES_LOAD_SQL = "WITH" + _LOADED + " SELECT * FROM loaded"

LOG_PLAYTIME_TARGET_SQL = "WITH" + _LOADED + """
SELECT DISTINCT title_id, steering_site_name, country_iso_code, country_dateint,
       CASE WHEN playtime_minutes_steered = 0 THEN 0.0
            WHEN playtime_minutes_steered > 0 THEN ln(playtime_minutes_steered) END AS label
FROM loaded"""


def _corr_select(a: str, b: str) -> str:
    xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({xb}, {xa}) >= 2 "
            f"AND MIN({xa}) FILTER (WHERE {both}) < MAX({xa}) FILTER (WHERE {both}) "
            f"AND MIN({xb}) FILTER (WHERE {both}) < MAX({xb}) FILTER (WHERE {both}) "
            f"THEN regr_sxy({xb}, {xa}) / sqrt(regr_sxx({xb}, {xa}) * regr_syy({xb}, {xa})) END AS corr FROM flags")


FEATURE_CORRELATION_SQL = ("WITH" + _LOADED + """,
flags AS (SELECT * REPLACE (CAST(is_season_finale AS INT) AS is_season_finale, CAST(is_kids AS INT) AS is_kids,
                            CAST(is_original AS INT) AS is_original) FROM loaded)
""" + "\nUNION ALL\n".join(_corr_select(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS))
