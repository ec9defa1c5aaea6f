"""Reference SQL for the deterministic clusterings, for DuckDB over the input tables.

The 20 Lloyd steps are unrolled as CTEs: each assigns every point to its
nearest centre (ties to the lower cluster) and moves each non-empty cluster
to its members' mean rounded to 9 decimals.
"""

from skewlens.plans.similarity_sql import _SHARE_CTES

GROUP = ["country_iso_code", "country_dateint"]


def _fixed_kmeans(points: str, ids: list[str], dims: int, k: int, steps: int, out_cols: str) -> str:
    g = ", ".join(GROUP)
    xs = [f"x{i}" for i in range(dims)]
    gjoin = " AND ".join(f"p.{c} = c.{c}" for c in GROUP)
    dist = " + ".join(f"(p.x{i} - c.c{i}) * (p.x{i} - c.c{i})" for i in range(dims))
    parts = [f"pts AS ({points})",
             f"dv AS (SELECT DISTINCT {g}, {', '.join(xs)} FROM pts)",
             f"rk AS (SELECT *, row_number() OVER (PARTITION BY {g} ORDER BY {', '.join(xs)}) - 1 AS r, "
             f"COUNT(*) OVER (PARTITION BY {g}) AS m FROM dv)",
             f"c0 AS (SELECT {g}, CAST(t.j AS INTEGER) AS cluster, {', '.join(f'x{i} AS c{i}' for i in range(dims))} "
             f"FROM rk, range({k}) t(j) WHERE (m > {k} AND r = (t.j * (m - 1)) // {k - 1}) OR (m <= {k} AND r = t.j))"]
    pid = ", ".join(f"p.{c}" for c in [*GROUP, *ids])
    for s in range(1, steps + 1):
        parts.append(
            f"a{s} AS (SELECT * FROM (SELECT p.*, c.cluster, row_number() OVER (PARTITION BY {pid} "
            f"ORDER BY {dist}, c.cluster) AS rn FROM pts p JOIN c{s - 1} c ON {gjoin}) WHERE rn = 1)")
        means = ", ".join(f"round(AVG(x{i}), 9) AS m{i}" for i in range(dims))
        parts.append(
            f"c{s} AS (SELECT c.{', c.'.join(GROUP)}, c.cluster, "
            + ", ".join(f"COALESCE(n.m{i}, c.c{i}) AS c{i}" for i in range(dims))
            + f" FROM c{s - 1} c LEFT JOIN (SELECT {g}, cluster, {means} FROM a{s} GROUP BY {g}, cluster) n "
            f"ON " + " AND ".join(f"n.{c} = c.{c}" for c in [*GROUP, "cluster"]) + ")")
    return "WITH" + _SHARE_CTES + ",\n" + ",\n".join(parts) + f"\nSELECT {out_cols} FROM a{steps}"


_BENCHMARK_POINTS = ("SELECT country_iso_code, country_dateint, site_q, round(skew, 9) AS x0 "
                     "FROM skew_dense WHERE site_p = 'benchmark' AND skew IS NOT NULL")

_PAIR_POINTS = """
SELECT s.country_iso_code, s.country_dateint, s.site_p, s.site_q,
       CAST(ip.site_index AS DOUBLE) AS x0, CAST(iq.site_index AS DOUBLE) AS x1, round(s.skew, 9) AS x2
FROM skew_dense s
JOIN (SELECT country_iso_code, country_dateint, site,
             row_number() OVER (PARTITION BY country_iso_code, country_dateint ORDER BY site DESC) AS site_index
      FROM snap_sites) ip
  ON ip.country_iso_code = s.country_iso_code AND ip.country_dateint = s.country_dateint AND ip.site = s.site_p
JOIN (SELECT country_iso_code, country_dateint, site,
             row_number() OVER (PARTITION BY country_iso_code, country_dateint ORDER BY site DESC) AS site_index
      FROM snap_sites) iq
  ON iq.country_iso_code = s.country_iso_code AND iq.country_dateint = s.country_dateint AND iq.site = s.site_q
WHERE s.skew IS NOT NULL"""

FIXED_BENCHMARK_SKEW_CLUSTERS_SQL = _fixed_kmeans(
    _BENCHMARK_POINTS, ["site_q"], 1, 5, 20,
    "country_iso_code, country_dateint, site_q, x0 AS skew, cluster")

FIXED_PAIR_CLUSTERS_SQL = _fixed_kmeans(
    _PAIR_POINTS, ["site_p", "site_q"], 3, 10, 20,
    "country_iso_code, country_dateint, site_p, site_q, cluster")
