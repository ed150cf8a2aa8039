"""Named jobs: each reads the landed tables under ``root`` and returns a DataFrame.

``root`` is a folder holding ``page_responses.parquet``,
``listing_responses.parquet``, ``run_log.parquet`` and ``manifest_files.parquet``.
Jobs that write (loads, exports, audit rows, quarantine) put their output in a
fresh folder under the session's shared work folder (see
:func:`aisle.sinks.storage.work_folder`) and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.functions import json as J
from aisle.operators import audit, flatten, history, listings, matching, paging, prices, records, responses
from aisle.sources import tables as T

log = logging.getLogger(__name__)


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return T.page_responses(spark, root)


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return T.listing_responses(spark, root)


# Listings -----------------------------------------------------------------

def categories_nested(spark: SparkSession, root: str) -> DataFrame:
    cats = listings.listed_categories(_listings(spark, root).where(F.col("feed") == "W"), require_array=False)
    return cats.select("run_id", "category_pos", "node_id", "slug", "description")


def categories_flat(spark: SparkSession, root: str) -> DataFrame:
    cats = listings.listed_categories(_listings(spark, root).where(F.col("feed") == "C"), require_array=False)
    return cats.select("run_id", "category_pos", "slug", "name")


def exclude_categories(spark: SparkSession, root: str) -> DataFrame:
    return listings.kept_categories(_listings(spark, root)).select("feed", "run_id", "category_pos", "slug")


def category_ordinal(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import Window

    kept = listings.kept_categories(_listings(spark, root))
    # One row per listed category: a per-run window is small.
    w = Window.partitionBy("feed", "run_id").orderBy("category_pos")
    return kept.select("feed", "run_id", "category_pos", "slug",
                       F.row_number().over(w).cast("int").alias("ordinal"))


def category_name(spark: SparkSession, root: str) -> DataFrame:
    return paging.category_name_table(_listings(spark, root))


def table_name(spark: SparkSession, root: str) -> DataFrame:
    from aisle.functions.names import table_name as tname

    return paging.category_names(_listings(spark, root)).select("feed", "slug", tname(F.col("slug")).alias("table_name"))


def listing_drift(spark: SparkSession, root: str) -> DataFrame:
    return history.listing_drift(_listings(spark, root))


# Landed responses -----------------------------------------------------------

def final_page_responses(spark: SparkSession, root: str) -> DataFrame:
    return responses.final_pages(_pages(spark, root))


def response_status_gate(spark: SparkSession, root: str) -> DataFrame:
    """Accepted or rejected by status; rejected responses are logged to a table.

    The rejection log is a Parquet table in shared storage rather than driver
    log lines, since rejected responses grow with the landed traffic.
    """
    from aisle.sinks.storage import work_folder

    gate = responses.status_gate(_pages(spark, root))
    path = f"{work_folder(spark, 'rejections')}/rejected"
    gate.where(~F.col("accepted")).write.mode("append").parquet(path)
    log.info("logged rejected responses to %s", path)
    return gate


def quarantine_rejected_responses(spark: SparkSession, root: str) -> DataFrame:
    """Write rejected responses to a quarantine table and return them; accepted ones are left alone."""
    from aisle.sinks.storage import work_folder
    from aisle.sinks.tables import read_partitioned, write_quarantine

    rejected = responses.rejected_responses(_pages(spark, root))
    path = work_folder(spark, "quarantine")
    write_quarantine(rejected, path)
    return read_partitioned(spark, path, rejected.schema).select(*rejected.columns)


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return history.retry_outcomes(_pages(spark, root))


# Records ------------------------------------------------------------------------

def products_bundled(spark: SparkSession, root: str) -> DataFrame:
    return records.products_bundled(_pages(spark, root))


def products_results(spark: SparkSession, root: str) -> DataFrame:
    return records.products_results(_pages(spark, root))


def keep_product_tiles(spark: SparkSession, root: str) -> DataFrame:
    return records.keep_product_tiles(_pages(spark, root))


def bundles_raw(spark: SparkSession, root: str) -> DataFrame:
    return records.bundles_raw(_pages(spark, root))


def nan_to_null(spark: SparkSession, root: str) -> DataFrame:
    return records.nan_to_null(_pages(spark, root))


def product_id(spark: SparkSession, root: str) -> DataFrame:
    return records.product_id(_pages(spark, root))


def capitalize_brand(spark: SparkSession, root: str) -> DataFrame:
    return records.capitalize_brand(_pages(spark, root))


def barcode_array(spark: SparkSession, root: str) -> DataFrame:
    return records.barcode_array(_pages(spark, root))


def cup_price(spark: SparkSession, root: str) -> DataFrame:
    return records.cup_price(_pages(spark, root))


def remap_category(spark: SparkSession, root: str) -> DataFrame:
    return records.remap_category(_pages(spark, root))


def first_image(spark: SparkSession, root: str) -> DataFrame:
    return records.first_image(_pages(spark, root))


def canonical_product(spark: SparkSession, root: str) -> DataFrame:
    return records.canonical_product(_pages(spark, root))


# Flattening and schemas ------------------------------------------------------------

def flatten_records(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_records(_pages(spark, root))


def shorten_columns(spark: SparkSession, root: str) -> DataFrame:
    return flatten.shorten_columns(_pages(spark, root))


def column_collision_check(spark: SparkSession, root: str) -> DataFrame:
    return flatten.column_collisions(_pages(spark, root))


def product_schema_by_category(spark: SparkSession, root: str) -> DataFrame:
    return flatten.product_schema_by_category(_pages(spark, root))


def infer_table_schema_jdbc(spark: SparkSession, root: str) -> DataFrame:
    return flatten.infer_table_schema(_pages(spark, root))


def union_pages(spark: SparkSession, root: str) -> DataFrame:
    return flatten.union_pages(_pages(spark, root))


# Page planning -------------------------------------------------------------------------

def page_count(spark: SparkSession, root: str) -> DataFrame:
    return paging.page_count(_listings(spark, root), _pages(spark, root))


def page_plan(spark: SparkSession, root: str) -> DataFrame:
    return paging.page_plan(_listings(spark, root), _pages(spark, root))


def request_payloads(spark: SparkSession, root: str) -> DataFrame:
    return paging.request_payloads(_listings(spark, root), _pages(spark, root))


def _product_urls(spark: SparkSession, root: str) -> DataFrame:
    """Product URL in the configuration of each run's earliest ``Started`` row: feed, run_id, base."""
    first = T.run_log(spark, root).where(F.col("run_status") == audit.STARTED).groupBy("namespace", "run_id").agg(
        F.min_by("run_config", "run_timestamp").alias("run_config"))
    return first.select(
        audit.feed_of(F.col("namespace")).alias("feed"), "run_id", F.get_json_object("run_config", "$.extract.product_url").alias("base")
    ).where("feed is not null and base is not null")


def request_urls(spark: SparkSession, root: str) -> DataFrame:
    """Feed C URLs, each run using the product URL prefix of its own configuration."""
    bases = _product_urls(spark, root).where("feed = 'C'").select("run_id", "base")
    return paging.request_urls(_listings(spark, root), _pages(spark, root), bases)


def request_count_estimate(spark: SparkSession, root: str) -> DataFrame:
    return paging.request_count_estimate(_listings(spark, root), _pages(spark, root))


def page_completeness(spark: SparkSession, root: str) -> DataFrame:
    return paging.page_completeness(_listings(spark, root), _pages(spark, root))


def strict_page_check(spark: SparkSession, root: str) -> DataFrame:
    return paging.strict_page_check(_listings(spark, root), _pages(spark, root))


def drop_empty_categories(spark: SparkSession, root: str) -> DataFrame:
    """Kept categories with their record counts; each empty one is logged.

    The category list is small (categories per run), so the empty ones are
    logged from the driver.
    """
    from aisle.operators.history import materialize

    counts = materialize(history.category_record_counts(_listings(spark, root), _pages(spark, root)))
    for r in counts.where(~F.col("loaded")).collect():
        log.info("run %s of feed %s: category %s is empty and is not loaded", r["run_id"], r["feed"], r["slug"])
    return counts


# Run log -----------------------------------------------------------------------------

def next_run_id(spark: SparkSession, root: str) -> DataFrame:
    return audit.next_run_id(T.run_log(spark, root))


def audit_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_run_summary(T.run_log(spark, root))


def run_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audit.run_id_conflicts(T.run_log(spark, root))


def redact_run_config(spark: SparkSession, root: str) -> DataFrame:
    return audit.redact_run_config(T.run_log(spark, root))


# History and metrics -------------------------------------------------------------------

def catalog_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-category targets that replaying completed runs leaves, and read them back."""
    from aisle.plans.replay import write_current_state
    from aisle.sinks.storage import work_folder

    target = f"{work_folder(spark, 'current_state')}/targets"
    state = write_current_state(_pages(spark, root), T.run_log(spark, root), target)
    return state.select("feed", "category_pos", "slug", "page", "bundle_pos", "record_pos",
                        "product_id", "name", "price", "source_run_id")


def stale_categories(spark: SparkSession, root: str) -> DataFrame:
    return history.stale_categories(_pages(spark, root), T.run_log(spark, root))


def snapshot_diff_between_runs(spark: SparkSession, root: str) -> DataFrame:
    return history.snapshot_diff(_pages(spark, root), T.run_log(spark, root))


def price_changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    return history.price_changes(_pages(spark, root), T.run_log(spark, root))


def category_size_trend(spark: SparkSession, root: str) -> DataFrame:
    return history.category_size_trend(_pages(spark, root))


def duplicate_products_in_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return history.duplicate_products(_pages(spark, root))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return history.approx_distinct_products(_pages(spark, root))


def brand_directory(spark: SparkSession, root: str) -> DataFrame:
    return history.brand_directory(_pages(spark, root))


def top_discounts_per_category(spark: SparkSession, root: str) -> DataFrame:
    return history.top_discounts(_pages(spark, root))


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.load_row_counts(_pages(spark, root))


# Prices ----------------------------------------------------------------------------------

def special_offer_periods(spark: SparkSession, root: str) -> DataFrame:
    return prices.special_offer_periods(_pages(spark, root), T.run_log(spark, root))


def was_price_audit(spark: SparkSession, root: str) -> DataFrame:
    return prices.was_price_audit(_pages(spark, root), T.run_log(spark, root))


def category_price_index(spark: SparkSession, root: str) -> DataFrame:
    return prices.category_price_index(_pages(spark, root), T.run_log(spark, root))


def unit_price_ranking(spark: SparkSession, root: str) -> DataFrame:
    return prices.unit_price_ranking(_pages(spark, root))


def store_prices_over_time(spark: SparkSession, root: str) -> DataFrame:
    return prices.store_prices_over_time(_pages(spark, root), T.run_log(spark, root))


def compare_store_prices(spark: SparkSession, root: str) -> DataFrame:
    return matching.compare_store_prices(_pages(spark, root), T.run_log(spark, root))


def brand_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return matching.brand_spelling_variants(_pages(spark, root))


# Manifests -------------------------------------------------------------------------------

def request_manifest(spark: SparkSession, root: str) -> DataFrame:
    from aisle.sources.manifests import manifest_entries

    return manifest_entries(T.manifest_files(spark, root))


def first_n_categories(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    from aisle.sources.manifests import first_n_entries

    return first_n_entries(T.manifest_files(spark, root), n)


def slug_from_url(spark: SparkSession, root: str) -> DataFrame:
    from aisle.sources.manifests import manifest_slugs

    return manifest_slugs(T.manifest_files(spark, root))


# Fetching ------------------------------------------------------------------------------------

def land_responses(
    spark: SparkSession, root: str, transport=None, headers: dict[str, str] | None = None, partitions: int = 8
) -> DataFrame:
    """Request every planned page of every run and land the responses once, before any parsing.

    The default transport is a standard-library HTTP client with a short timeout;
    failures land as rows with a null status and the error text.  Headers and payloads
    aren't landed, since headers may hold keys.
    """
    from aisle.sinks.storage import work_folder
    from aisle.sources.fetch import fetch, http_transport, land

    requests = paging.page_requests(_listings(spark, root), _pages(spark, root), _product_urls(spark, root), headers or {})
    fetched = fetch(requests, transport or http_transport(timeout=5.0), partitions=partitions)
    return land(fetched.drop("headers", "payload"), work_folder(spark, "landed_pages"))


# Loads, exports and audited runs ---------------------------------------------------------

def _run_ids(pages: DataFrame, feed: str) -> list[int]:
    """Landed runs of a feed by time; one entry per run reaches the driver."""
    from aisle.operators.history import run_times

    rows = run_times(pages.where(F.col("feed") == feed)).orderBy("run_time", "run_id").collect()
    return [r["run_id"] for r in rows]


def run_log_append(spark: SparkSession, root: str) -> DataFrame:
    """Open the next run of every namespace in a copy of the run log.

    The copy is created in shared storage from the given log; each namespace
    gets a ``Started`` row under its next run id, one second after its latest
    row, with its latest configuration (secrets masked).  Returns the log.
    """
    from aisle.sinks.storage import work_folder
    from aisle.sinks.tables import append_run_log, read_run_log

    path = f"{work_folder(spark, 'run_log')}/run_log"
    given = T.run_log(spark, root)
    append_run_log(spark, path, given)
    stored = read_run_log(spark, path)
    latest = stored.groupBy("namespace").agg(
        F.max("run_id").alias("m"),
        F.max_by("run_config", "run_timestamp").alias("run_config"),
        F.max("run_timestamp").alias("ts"),
    )
    rows = latest.select(
        (F.col("ts") + F.expr("INTERVAL 1 SECOND")).alias("run_timestamp"), "namespace",
        (F.col("m") + 1).alias("run_id"), F.lit(audit.STARTED).alias("run_status"), "run_config",
        F.lit("").alias("run_log"),
    )
    append_run_log(spark, path, audit.redact_run_config(rows))
    return read_run_log(spark, path)


def load_overwrite(spark: SparkSession, root: str, load_method: str = "overwrite") -> DataFrame:
    """Replace one catalogue table per feed W run and category with its products, and return the tables read back."""
    from aisle.plans.tables import load_category_tables
    from aisle.sinks.storage import work_folder

    return load_category_tables(_pages(spark, root), f"{work_folder(spark, 'load_overwrite')}/tables", load_method)


def load_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Load every run of both feeds in time order into per-(feed, slug) targets."""
    from aisle.plans.replay import load_latest
    from aisle.sinks.storage import work_folder

    targets = load_latest(_pages(spark, root), f"{work_folder(spark, 'load_per_category')}/targets")
    return targets.select("feed", "slug", "source_run_id", "category_pos", "page", "bundle_pos", "record_pos", "product_id")


def product_price_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge all completed runs into the price history kept in ``store`` (a fresh one by default) and return it."""
    from aisle.plans.replay import price_history
    from aisle.sinks.storage import work_folder

    return price_history(_pages(spark, root), T.run_log(spark, root), store or work_folder(spark, "price_history"))


def product_versions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge all completed runs into the product versions kept in ``store`` (a fresh one by default) and return them."""
    from aisle.plans.versions import product_versions as merged
    from aisle.sinks.storage import work_folder

    return merged(_pages(spark, root), T.run_log(spark, root), store or work_folder(spark, "product_versions"))


def products_seen_over_months(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Products that each store offered over every span of months, from the summaries kept in ``store``."""
    from aisle.plans.versions import add_month_summaries, products_in_spans
    from aisle.sinks.storage import work_folder

    store = store or work_folder(spark, "month_summaries")
    return products_in_spans(add_month_summaries(_pages(spark, root), store))


def export_json_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Export every feed W run's bundles, one ``products1_<slug>.json`` per run and slug."""
    from aisle.plans.exports import export_runs
    from aisle.sinks.storage import work_folder

    return export_runs(_pages(spark, root), work_folder(spark, "export"))


def export_bundles_by_manifest(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Export, for every feed W run, the bundles of the categories that the manifests name."""
    from aisle.plans.exports import export_by_manifest
    from aisle.sinks.storage import work_folder

    return export_by_manifest(T.manifest_files(spark, root), _pages(spark, root), work_folder(spark, "manifest_export"), n)


def _ingest_all(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Ingest every landed run of a feed; returns the loaded records with their ``leaves``."""
    from aisle.plans.ingest import Warehouse, ingest_runs
    from aisle.sinks.storage import work_folder
    from aisle.sinks.tables import append_run_log

    pages, lists = _pages(spark, root), _listings(spark, root)
    warehouse = Warehouse(work_folder(spark, f"ingest_{feed}"))
    append_run_log(spark, warehouse.audit_log, T.run_log(spark, root))  # new ids follow those already given
    run_ids = _run_ids(pages, feed)
    configs = {r: {"extract": {"feed": feed, "landed_run_id": r}, "load": {"load_method": "overwrite"}}
               for r in run_ids}
    _, records = ingest_runs(spark, pages, lists, feed, run_ids, warehouse, configs)
    if records is None:
        return spark.createDataFrame([], "table_name string, run_id bigint, slug string, category_pos int, page int, "
                                         "bundle_pos int, record_pos int, leaves array<struct<path: string, value: variant>>")
    return records


def ingest_catalog_w(spark: SparkSession, root: str) -> DataFrame:
    """Audited ingest of every landed feed W run, in time order; returns what each run loaded."""
    return _ingest_all(spark, root, "W").select(
        "table_name", "run_id", "slug", "category_pos", "page", "bundle_pos", "record_pos",
        J.long_at(flatten.leaf_at("Stockcode"), "$").alias("stockcode"), J.string_at(flatten.leaf_at("Name"), "$").alias("name"))


def ingest_catalog_c(spark: SparkSession, root: str) -> DataFrame:
    """Audited ingest of every landed feed C run, in time order; returns what each run loaded."""
    return _ingest_all(spark, root, "C").select(
        "table_name", "run_id", "slug", "category_pos", "page", "record_pos", J.long_at(flatten.leaf_at("id"), "$").alias("product_id"),
        J.string_at(flatten.leaf_at("name"), "$").alias("name"), J.double_at(flatten.leaf_at("pricing.now"), "$").alias("price_now"))


def resume_stopped_run(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Page requests still needed by every run that has no Completed row.

    Landed accepted pages are reused, not refetched; each resumed run gets a new
    ``Started`` row in a copy of the run log, ``run_log`` in the folder ``work``.
    """
    from aisle.sinks.storage import work_folder
    from aisle.sinks.tables import append_run_log

    log = T.run_log(spark, root)
    runs = audit.unfinished_runs(log)
    needed = paging.pages_to_resume(_listings(spark, root), _pages(spark, root), runs)
    path = f"{work or work_folder(spark, 'resume')}/run_log"
    append_run_log(spark, path, audit.redact_run_config(log))
    restarted = log.join(
        runs.select(F.when(F.col("feed") == "W", "shop_w").otherwise("shop_c").alias("namespace"), "run_id"),
        ["namespace", "run_id"], "left_semi",
    ).groupBy("namespace", "run_id").agg(
        F.max("run_timestamp").alias("ts"), F.max_by("run_config", "run_timestamp").alias("run_config"))
    append_run_log(spark, path, audit.redact_run_config(restarted.select(
        (F.col("ts") + F.expr("INTERVAL 1 SECOND")).alias("run_timestamp"), "namespace", "run_id",
        F.lit(audit.STARTED).alias("run_status"), "run_config", F.lit("").alias("run_log"))))
    return needed


def stream_ingest_pages(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Products of all landed pages, read as a stream; a second call with the same ``work`` folder goes on from the first."""
    from aisle.sinks.storage import work_folder
    from aisle.sources.tables import PAGE_RESPONSES, table_path
    from aisle.streaming.pages import ingest_stream

    return ingest_stream(spark, table_path(root, PAGE_RESPONSES), work or work_folder(spark, "stream_pages"))


def stream_run_monitor(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """State of every run, read as a stream; a second call with the same ``work`` folder goes on from the first."""
    from aisle.sinks.storage import work_folder
    from aisle.sources.tables import RUN_LOG, table_path
    from aisle.streaming.runs import monitor_runs

    work = work or work_folder(spark, "run_monitor")
    return monitor_runs(spark, table_path(root, RUN_LOG), f"{work}/states", f"{work}/_checkpoint")


def stalled_runs(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Silences of runs that hadn't ended; a second call with the same ``work`` folder goes on from the first."""
    from aisle.sinks.storage import work_folder
    from aisle.sources.tables import PAGE_RESPONSES, RUN_LOG, table_path
    from aisle.streaming.stalls import follow_signs, stalls

    work = work or work_folder(spark, "stalled_runs")
    return stalls(follow_signs(spark, table_path(root, PAGE_RESPONSES), table_path(root, RUN_LOG), work))


def canonical_products_both_feeds(spark: SparkSession, root: str) -> DataFrame:
    return records.canonical_both_feeds(_pages(spark, root), audit.completed_runs(T.run_log(spark, root)))
