"""The audited ingest: landed runs in, one raw table per category out.

Any number of landed runs of a feed is ingested together, as if one came after the other:

1. append a ``Started`` audit row for each run, under the namespace's next run ids;
2. set rejected responses apart in the quarantine table;
3. parse every body once and stage the counted records of kept categories in shared
   storage (this cuts the lineage);
4. find every table's columns over all its records: nested fields get dotted names, NaN
   becomes null, feed W's names are shortened;
5. refuse runs without an accepted category listing, with clashing names or, in strict
   mode, with a planned page that never arrived;
6. replace each category's table by the records of the last run that has any; other tables
   stay untouched;
7. append ``Completed``, or ``Error`` with the log text, for each run.

A table is written once however many runs hold it.  Only schemas, names and counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.feeds import FEEDS, Feed
from aisle.functions import json as J
from aisle.functions.names import category_name, shorten_name, table_name
from aisle.operators.audit import COMPLETED, ERROR, STARTED, next_run_id, redact_run_config
from aisle.operators.flatten import infer_column_types, leaf_struct, leaves
from aisle.operators.listings import counted_listings, deny_filter, kept_categories
from aisle.operators.paging import strict_page_check
from aisle.operators.responses import counted_records, rejected_responses
from aisle.sinks.tables import append_run_log, load_overwrite, read_run_log, write_quarantine

log = logging.getLogger("aisle.ingest")

LINEAGE = ["run_id", "slug", "category_pos", "page", "bundle_pos", "record_pos"]
#: Pages of one table that are staged in one file.
PAGES_IN_FILE = 256


class LoadError(RuntimeError):
    """A run that must not load (clashing names, missing pages)."""


@dataclass
class Warehouse:
    """Where an ingest writes: catalog tables, audit log and quarantine."""

    root: str

    @property
    def audit_log(self) -> str:
        return f"{self.root}/run_log"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def staging(self, namespace: str, audit_run_id: int) -> str:
        return f"{self.root}/_staging/{namespace}/{audit_run_id}"

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"


@dataclass
class RunReport:
    """How the ingest of one landed run went; ``tables`` maps the names of its tables to their slugs."""

    audit_run_id: int
    feed: str
    run_id: int
    config: dict
    tables: dict[str, str] = field(default_factory=dict)
    status: str | None = None
    problem: str | None = None
    lines: list[str] = field(default_factory=list)

    def note(self, level: int, text: str) -> None:
        """Log a line and keep it for the run's closing audit row."""
        log.log(level, text)
        self.lines.append(f"{logging.getLevelName(level)} {text}")

    def fail(self, problem: str) -> None:
        self.status, self.problem, self.tables = ERROR, problem, {}
        self.note(logging.ERROR, problem)


def _append_audit(spark: SparkSession, warehouse: Warehouse, namespace: str, reports: list[RunReport], at: dt.datetime) -> None:
    """One audit row for each report: its status with its log lines, or ``Started`` while it has none."""
    rows = [(at, namespace, r.audit_run_id, r.status or STARTED, json.dumps(r.config), "\n".join(r.lines)) for r in reports]
    append_run_log(spark, warehouse.audit_log, redact_run_config(spark.createDataFrame(
        rows, "run_timestamp timestamp, namespace string, run_id bigint, run_status string, run_config string, run_log string")))


def typed_value(value: Column, spark_type: str) -> Column:
    if spark_type == "bigint":
        return F.try_variant_get(value, "$", "bigint")
    if spark_type == "double":
        marked = F.try_variant_get(value, "$", "string")
        as_double = F.when(F.startswith(marked, F.lit(J.NUMBER_MARK)), F.lit(None).cast("double")).otherwise(
            F.try_variant_get(value, "$", "double"))
        return F.nanvl(as_double, F.lit(None).cast("double"))
    if spark_type == "boolean":
        return F.try_variant_get(value, "$", "boolean")
    if spark_type == "string":
        return J.string_at(value, "$")
    return F.when(~J.is_null(value) & ~J.is_non_finite(value), J.to_json(value))


def landed_name(column: str) -> str:
    """Name under which a table keeps where its record was landed, apart from product fields like ``page`` or ``slug``."""
    return f"_{column}"


def column_plan(paths: list[tuple[str, str]], shorten: bool) -> list[tuple[str, str, str]]:
    """(path, type, column name) per leaf path.

    Shortened names that clash, ignoring case, raise.  Names that are kept whole never stop a load:
    of fields that differ in case only, the lower-case one keeps its name and the others get a number.
    """
    seen: dict[str, str] = {landed_name(name): name for name in LINEAGE}
    plan = []
    for path, spark_type in sorted(paths, key=lambda p: (p[0].lower(), p[0].swapcase())):
        name = own = shorten_name(path) if shorten else path
        number = 2
        while name.lower() in seen:
            if shorten:
                raise LoadError(f"column {name!r} from {path!r} clashes with {seen[name.lower()]!r}")
            name, number = f"{own}{number}", number + 1
        seen[name.lower()] = path
        plan.append((path, spark_type, name))
    return plan


def _check_table_names(pairs: list[tuple[str, str]]) -> dict[str, str]:
    """slug -> table name; raises when two slugs give one name, ignoring case."""
    owners: dict[str, str] = {}
    for slug, table in pairs:
        other = owners.get(table.lower())
        if other is not None and other != slug:
            raise LoadError(f"slugs {other!r} and {slug!r} both map to table {table!r}")
        owners[table.lower()] = slug
    return dict(pairs)


@dataclass
class StagedRuns:
    """Records of one or more runs of a feed, staged once, with what is known of them.

    ``tables[run]`` lists slugs with their table names; ``columns[(run, table)]`` lists
    (path, type); ``rows[(run, table)]`` counts records; ``empty[run]`` names kept
    categories without records; ``listed`` holds the runs with an accepted category listing.
    """

    records: DataFrame
    tables: dict
    columns: dict
    rows: dict
    empty: dict
    listed: set


def stage_runs(pages: DataFrame, listings: DataFrame, feed: Feed, warehouse: Warehouse, path: str) -> StagedRuns:
    """Parse, quarantine and stage a feed's landed pages in one pass each.

    Bodies are parsed once: counted records of kept categories are written to ``path`` with
    their leaf paths, partitioned by (run, table), and rejected responses go to
    the quarantine table.  Column types, table names, row counts and empty
    categories of every run are then read from the staged table.
    """
    write_quarantine(rejected_responses(pages), warehouse.quarantine)

    def project(rec):
        keep = F.lit(True) if feed.code == "W" else (J.string_at(rec, "$._type") == "PRODUCT")
        return [keep.alias("_keep"), leaves(rec).alias("leaves")]

    found = counted_records(pages, feed.code, project).where(F.col("_keep") & deny_filter()).select(
        *LINEAGE, table_name(F.col("slug")).alias("table_name"), "leaves")
    # Files grow with the data: a small table has one for each run, and the pages of a large one are spread over many tasks.
    found.repartition("run_id", "table_name", F.floor(F.col("page") / PAGES_IN_FILE)).write.partitionBy("run_id", "table_name").parquet(path)
    staged = pages.sparkSession.read.schema(found.schema).parquet(path)

    leaf_rows = staged.select("run_id", "table_name", F.explode("leaves").alias("l")).select(
        "run_id", "table_name", F.col("l.path").alias("path"), F.col("l.value").alias("value"))
    columns: dict = {}
    for r in infer_column_types(leaf_rows, ["run_id", "table_name"]).collect():
        columns.setdefault((r["run_id"], r["table_name"]), []).append((r["path"], r["spark_type"]))
    tables: dict = {}
    rows: dict = {}
    for r in staged.groupBy("run_id", "slug", "table_name").count().collect():
        tables.setdefault(r["run_id"], []).append((r["slug"], r["table_name"]))
        rows[(r["run_id"], r["table_name"])] = rows.get((r["run_id"], r["table_name"]), 0) + r["count"]
    kept = kept_categories(listings).select("run_id", "category_pos", category_name(F.col("slug")).alias("name"))
    empty: dict = {}
    for r in kept.join(staged.select("run_id", "category_pos").distinct(), ["run_id", "category_pos"], "left_anti").collect():
        empty.setdefault(r["run_id"], []).append(r["name"])
    listed = {r["run_id"] for r in counted_listings(listings).select("run_id").collect()}
    return StagedRuns(staged, tables, columns, rows, empty, listed)


def _plan_run(staged: StagedRuns, feed: Feed, report: RunReport) -> dict[str, list[tuple[str, str, str]]]:
    """Column plan of each table that a run loads; raises ``LoadError`` when names clash."""
    names = _check_table_names(staged.tables.get(report.run_id, []))
    plans = {t: column_plan(staged.columns.get((report.run_id, t), []), shorten=feed.code == "W") for t in names.values()}
    report.tables = {table: slug for slug, table in names.items()}
    for name in sorted(staged.empty.get(report.run_id, [])):
        report.note(logging.INFO, f"category {name} has no records and is not loaded")
    return plans


def _write_tables(staged: StagedRuns, feed: Feed, last: dict, warehouse: Warehouse, parallel_loads: int) -> None:
    """Replace every table in ``last`` by the records of the run named there."""

    def write_table(table: str) -> None:
        run_id, plan = last[table]
        part = staged.records.where((F.col("run_id") == run_id) & (F.col("table_name") == table)).select(leaf_struct([path for path, _, _ in plan]).alias("fields"), *LINEAGE)
        load_overwrite(part.select(
            *[F.col(c).alias(landed_name(c)) for c in LINEAGE],
            *[typed_value(F.col(f"fields.f{k}"), spark_type).alias(name) for k, (_, spark_type, name) in enumerate(plan)],
        ), feed.namespace, table, warehouse.tables)

    # Category tables are independent: their writes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, parallel_loads)) as pool:
        list(pool.map(write_table, sorted(last)))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ingest_runs(
    spark: SparkSession,
    pages: DataFrame,
    listings: DataFrame,
    feed_code: str,
    run_ids: list[int],
    warehouse: Warehouse,
    configs: dict | None = None,
    strict: bool = False,
    clock=None,
    parallel_loads: int = 8,
) -> tuple[list[RunReport], DataFrame | None]:
    """Ingest landed runs of a feed as if one came after the other, in the given order.

    Later runs replace the tables of earlier ones, so only the last version of a table is
    written.  A run that must not load ends as ``Error`` and touches no table; the others go
    on.  Any other failure ends all runs that have not failed yet as ``Error`` and is raised.
    With ``strict``, a run that misses a planned page must not load.

    Returns a report for each run, and the records that the runs loaded (None without runs):
    ``table_name``, where each was landed, and its ``leaves``.  They include those of tables
    that a later run replaced.
    """
    if not run_ids:
        return [], None
    feed, clock = FEEDS[feed_code], clock or _now
    first = next_run_id(read_run_log(spark, warehouse.audit_log), [feed.namespace]).first()["next_run_id"]
    reports = [RunReport(first + k, feed.code, run_id, (configs or {}).get(run_id, {})) for k, run_id in enumerate(run_ids)]
    _append_audit(spark, warehouse, feed.namespace, reports, clock())
    try:
        runs = spark.createDataFrame([(r,) for r in run_ids], "run_id bigint")
        pages, listings = (t.where(F.col("feed") == feed.code).join(F.broadcast(runs), "run_id", "left_semi") for t in (pages, listings))
        whole = {r["run_id"] for r in strict_page_check(listings, pages).where("ok").collect()} if strict else set(run_ids)
        staged = stage_runs(pages, listings, feed, warehouse, warehouse.staging(feed.namespace, first))
        last: dict = {}
        for report in reports:
            if report.run_id not in staged.listed:
                report.fail(f"run {report.run_id} of feed {feed.code} has no accepted category listing; nothing loads")
            elif report.run_id not in whole:
                report.fail(f"strict mode: run {report.run_id} of feed {feed.code} misses planned pages")
            else:
                try:
                    plans = _plan_run(staged, feed, report)
                except LoadError as problem:
                    report.fail(f"run failed: {problem}")
                else:
                    last |= {table: (report.run_id, plan) for table, plan in plans.items()}
        _write_tables(staged, feed, last, warehouse, parallel_loads)
    except Exception as problem:
        for report in reports:
            if report.status is None:
                report.fail(f"run failed: {problem}")
        _append_audit(spark, warehouse, feed.namespace, reports, clock())
        raise
    for report in reports:
        for table, slug in sorted(report.tables.items()):
            by = last[table][0]
            end = "" if by == report.run_id else f", replaced by run {by}"
            report.note(logging.INFO, f"loaded {staged.rows[report.run_id, table]} rows of category {slug} into {feed.namespace}.{table}{end}")
        report.status = report.status or COMPLETED
    _append_audit(spark, warehouse, feed.namespace, reports, clock())
    loaded = spark.createDataFrame([(r.run_id,) for r in reports if r.tables], "run_id bigint")
    return reports, staged.records.join(F.broadcast(loaded), "run_id", "left_semi")


def ingest_run(
    spark: SparkSession, pages: DataFrame, listings: DataFrame, feed_code: str, run_id: int, warehouse: Warehouse,
    config: dict | None = None, strict: bool = False, clock=None, parallel_loads: int = 8,
) -> RunReport:
    """Ingest one landed run and return its report; a run that must not load raises ``LoadError``."""
    (report,), _ = ingest_runs(spark, pages, listings, feed_code, [run_id], warehouse, {run_id: config or {}}, strict, clock, parallel_loads)
    if report.problem:
        raise LoadError(report.problem)
    return report
