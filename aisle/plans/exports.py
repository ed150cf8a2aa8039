"""Raw bundle exports: every category, or the categories that manifests name."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.functions import json as J
from aisle.operators.responses import w_bundles
from aisle.sinks.export import export_bundles, read_exports
from aisle.sources.manifests import first_n_entries, manifest_slugs

log = logging.getLogger(__name__)


def run_bundles(pages: DataFrame) -> DataFrame:
    """Whole bundles of counted feed W pages with their run, slug and place."""
    b = w_bundles(pages, lambda v: [J.to_json(v).alias("bundle_json")])
    return b.select("run_id", "slug", "category_pos", "page", "bundle_pos", "bundle_json").where("slug is not null")


def export_runs(pages: DataFrame, root: str) -> DataFrame:
    """Export every feed W run in ``pages``: one ``products1_<slug>.json`` per run and slug."""
    export_bundles(run_bundles(pages), root)
    return read_exports(pages.sparkSession, root)


def export_by_manifest(manifests: DataFrame, pages: DataFrame, root: str, n: int | None = None) -> DataFrame:
    """Export the bundles of the categories that manifest entries name, for every
    feed W run.  ``n`` keeps only the first entries of each manifest.  Deny lists
    do not apply, and a slug named twice is exported once."""
    started = time.perf_counter()
    entries = manifest_slugs(manifests) if n is None else first_n_entries(manifests, n)
    slugs = entries.select("slug").where("slug is not null").distinct()
    export_bundles(run_bundles(pages).join(slugs, "slug", "left_semi"), root)
    log.info("exported the named categories in %.1f s", time.perf_counter() - started)
    return read_exports(pages.sparkSession, root)
