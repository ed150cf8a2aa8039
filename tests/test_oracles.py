"""Each query against an independent DuckDB statement over the same tables."""

import duckdb
import pytest

from aisle import jobs
from aisle.operators import audit, history, listings, paging, records, responses
from conftest import normalise_rows

TABLES = ("page_responses", "listing_responses", "run_log", "manifest_files")

CASES = [
    ("next_run_id", jobs.next_run_id, audit.NEXT_RUN_ID_SQL),
    ("audit_run_summary", jobs.audit_run_summary, audit.AUDIT_RUN_SUMMARY_SQL),
    ("run_id_conflicts", jobs.run_id_conflicts, audit.RUN_ID_CONFLICTS_SQL),
    ("exclude_categories", jobs.exclude_categories, listings.EXCLUDE_CATEGORIES_SQL),
    ("category_ordinal", jobs.category_ordinal, listings.CATEGORY_ORDINAL_SQL),
    ("categories_nested", jobs.categories_nested, listings.W_CATEGORIES_SQL),
    ("categories_flat", jobs.categories_flat, listings.C_CATEGORIES_SQL),
    ("response_status_gate", jobs.response_status_gate, responses.STATUS_GATE_SQL),
    ("quarantine_rejected_responses", jobs.quarantine_rejected_responses, responses.REJECTED_RESPONSES_SQL),
    ("retry_outcomes", jobs.retry_outcomes, responses.RETRY_OUTCOMES_SQL),
    ("keep_product_tiles", jobs.keep_product_tiles, records.KEEP_PRODUCT_TILES_SQL),
    ("nan_to_null", jobs.nan_to_null, records.NAN_TO_NULL_SQL),
    ("first_image", jobs.first_image, records.FIRST_IMAGE_SQL),
    ("load_row_counts", jobs.load_row_counts, history.LOAD_ROW_COUNTS_SQL),
    ("duplicate_products_in_snapshot", jobs.duplicate_products_in_snapshot, history.DUPLICATE_PRODUCTS_SQL),
    ("product_id", jobs.product_id, records.PRODUCT_ID_SQL),
    ("cup_price", jobs.cup_price, records.CUP_PRICE_SQL),
    ("remap_category", jobs.remap_category, records.REMAP_CATEGORY_SQL),
    ("capitalize_brand", jobs.capitalize_brand, records.CAPITALIZE_BRAND_SQL),
    ("table_name", jobs.table_name, history.TABLE_NAME_SQL),
    ("category_name", jobs.category_name, history.CATEGORY_NAME_SQL),
    ("snapshot_diff_between_runs", jobs.snapshot_diff_between_runs, history.SNAPSHOT_DIFF_SQL),
    ("stale_categories", jobs.stale_categories, history.STALE_CATEGORIES_SQL),
    ("category_size_trend", jobs.category_size_trend, history.CATEGORY_SIZE_TREND_SQL),
    ("page_count", jobs.page_count, paging.PAGE_COUNT_SQL),
    ("page_plan", jobs.page_plan, paging.PAGE_PLAN_SQL),
    ("page_completeness", jobs.page_completeness, paging.PAGE_COMPLETENESS_SQL),
    ("strict_page_check", jobs.strict_page_check, paging.STRICT_PAGE_CHECK_SQL),
    ("request_count_estimate", jobs.request_count_estimate, paging.REQUEST_COUNT_ESTIMATE_SQL),
]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_dir, scale, name, job, sql):
    folder = f"{data_dir}/{scale}"
    got = normalise_rows(job(spark, folder).collect())
    want = normalise_rows(duck(folder, sql))
    assert len(got) == len(want)
    assert got == want
