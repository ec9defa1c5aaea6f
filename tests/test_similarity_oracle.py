"""Site-similarity queries against dense DuckDB statements over the same tables."""

import pytest

from skewlens.plans import similarity as sim
from skewlens.plans import similarity_sql as ref
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    (sim.share_table, ref.SHARE_TABLE_SQL),
    (sim.site_playtime_shares, ref.SITE_PLAYTIME_SHARES_SQL),
    (sim.benchmark_playtime_shares, ref.BENCHMARK_PLAYTIME_SHARES_SQL),
    (sim.site_kept_totals, ref.SITE_KEPT_TOTALS_SQL),
    (sim.all_snapshot_shares, ref.ALL_SNAPSHOT_SHARES_SQL),
    (sim.pairwise_skew, ref.PAIRWISE_SKEW_SQL),
    (sim.pairwise_kl, ref.PAIRWISE_KL_SQL),
    (sim.pairwise_kl_strict, ref.PAIRWISE_KL_STRICT_SQL),
    (sim.pairwise_divergence, ref.PAIRWISE_DIVERGENCE_SQL),
    (sim.rank_against_benchmark, ref.RANK_AGAINST_BENCHMARK_SQL),
    (sim.site_index, ref.SITE_INDEX_SQL),
    (sim.distinct_sites, ref.DISTINCT_SITES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_dense_reference(spark, data_root, query, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(query(spark, base), duckdb_result(base, sql))
