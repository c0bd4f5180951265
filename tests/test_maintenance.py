"""Writing jobs: raw landing, warehouse refresh, report bundle, incremental facts, clusters."""

from __future__ import annotations

import pytest

from chartwell.jobs import identity, maintenance
from tests.compare import assert_same, duck

CASES = [
    (maintenance.raw_landing, maintenance.RAW_LANDING_SQL, ["source", "load_id", "rows_landed"]),
    (maintenance.warehouse_refresh, maintenance.WAREHOUSE_REFRESH_SQL, ["asset", "status", "row_count"]),
    (maintenance.report_metrics_build, maintenance.REPORT_METRICS_BUILD_SQL, ["frame", "row_count"]),
    (maintenance.incremental_author_appearances, maintenance.INCREMENTAL_AUTHOR_APPEARANCES_SQL,
     ["author", "bestseller_appearances", "distinct_books", "first_year", "last_year"]),
    (identity.author_identity_clusters, identity.AUTHOR_IDENTITY_CLUSTERS_SQL,
     ["author", "cluster_id", "cluster_size"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, columns, scale):
    tables_dir = f"{data_root}/{scale}"
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, columns)
