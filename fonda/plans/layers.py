"""The lake's layers on storage: raw snapshots, silver and golden tables, CSV.

Layout under a lake folder ``out``::

    raw/<snapshot>/v.../        listing snapshots and the review sample
    events/<topic>/             landed message logs (streaming file sinks)
    silver/<table>/v.../        restaurants, searches (by date), registrations
    golden/<kpi>/v.../          the five KPI tables, each sorted
    csv/<dataset>.csv/          headed CSV export of silver and golden

Every table is written as a new version and then made current (see
``fonda.sinks.tables``), so a job never overwrites a path it reads and a
reader never sees half a refresh.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fonda.operators import audit, register
from fonda.operators import registrations as reg_ops
from fonda.operators import restaurants as rest_ops
from fonda.operators import reviews as review_ops
from fonda.operators import searches as search_ops
from fonda.operators.guide import restaurant_guide
from fonda.operators.register import REGISTER_ALL
from fonda.schemas import RESTAURANT
from fonda.session import scratch_path
from fonda.sinks.csv import read_csv_dataset, write_csv_dataset
from fonda.sinks.documents import DocumentStore
from fonda.sinks.tables import current_paths, publish_files, publish_table, read_current, set_current, write_version
from fonda.sources import listings
from fonda.sources.archive import read_search_archive
from fonda.sources.damage import damaged_files
from fonda.sources.messages import SEARCH_LOG_COLUMNS, quarantine, repaired_searches, valid_registrations, valid_searches
from fonda.sources.register_file import read_register
from fonda.sources.tables import read_table

log = logging.getLogger(__name__)

REPORT = "step STRING, dataset STRING, path STRING, rows BIGINT, status STRING, error STRING"

# The five golden KPIs: how each is computed from the silver tables and the
# order its rows are written in.
GOLDEN_KPIS: dict[str, tuple[Callable[[dict[str, DataFrame]], DataFrame], Callable[[], list]]] = {
    "kpi_cuisine_stats": (
        lambda s: rest_ops.kpi_cuisine_stats(rest_ops.restaurant_cuisines(s["restaurants"])),
        lambda: [F.desc("restaurant_count"), F.asc("type")],
    ),
    "kpi_top_per_cuisine": (
        lambda s: rest_ops.kpi_top_per_cuisine(rest_ops.restaurant_cuisines(s["restaurants"])),
        lambda: [F.asc("type"), F.desc_nulls_last("rating"), F.asc("restaurant_id")],
    ),
    "kpi_top_overall": (
        lambda s: rest_ops.kpi_top_overall(rest_ops.restaurant_cuisines(s["restaurants"])),
        lambda: [F.desc_nulls_last("rating"), F.asc("restaurant_id"), F.asc("type")],
    ),
    "kpi_searches_by_user_theme": (
        lambda s: search_ops.kpi_searches_by_user_theme(s["searches"]),
        lambda: [F.asc("search_theme"), F.asc("user_id")],
    ),
    "kpi_daily_registrations": (
        lambda s: reg_ops.kpi_daily_registrations(s["registrations"]),
        lambda: [F.asc("register_date")],
    ),
}


def _report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT)


def _with_retries(step: Callable[[], tuple], retries: int, name: str) -> tuple:
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
            log.warning("step %s failed (attempt %d), retrying", name, attempt + 1, exc_info=True)
            time.sleep(min(60, 2 ** attempt))
    raise AssertionError("unreachable")


# ---- raw snapshots ----------------------------------------------------------


def readable_sources(readers: dict[str, Callable[[], DataFrame]]) -> tuple[dict[str, DataFrame], list[tuple]]:
    """Open each listing source, skipping and reporting those that cannot be read.

    Raises when none can. Opening resolves the schema (a missing path or a
    broken file fails here), not the data.
    """
    ok, report = {}, []
    for name, open_source in readers.items():
        try:
            df = open_source()
            df.schema
            ok[name] = df
        except (PySparkException, Py4JJavaError, OSError) as e:
            log.error("listing source %s skipped: %s", name, e)
            report.append(("silver", name, None, None, "skipped", str(e)))
    if not ok:
        raise RuntimeError("no listing source could be read")
    return ok, report


def ingest_listing_snapshots(spark: SparkSession, root: str, out: str, force: bool = False) -> list[tuple]:
    """Land the three listing sources as raw snapshots (Parquet, new version each)."""
    steps = {
        "yelp_listings": lambda: listings.yelp_listings(
            read_table(spark, root, "yelp_responses"), read_table(spark, root, "yelp_details")
        ),
        "foursquare_listings": lambda: listings.foursquare_listings(read_table(spark, root, "foursquare_responses")),
        "open_data_listings": lambda: listings.open_data_listings(read_table(spark, root, "city_listings")),
    }
    report = []
    for name, make in steps.items():
        path, rows = publish_files(make(), f"{out}/raw/{name}", force=force)
        report.append(("raw", name, path, rows, "ok", None))
    return report


def ingest_register_file(spark: SparkSession, path: str, out: str, encoding: str = "UTF-8", force: bool = False) -> list[tuple]:
    """Land the city register from its published CSV file as the third listing snapshot."""
    rows = listings.open_data_listings(read_register(spark, path, encoding))
    landed, n = publish_files(rows, f"{out}/raw/open_data_listings", force=force)
    return [("raw", "open_data_listings", landed, n, "ok", None)]


def merge_register(spark: SparkSession, rows: DataFrame, base: str) -> int:
    """Add the versions of places that a new register file brings to those stored at
    ``base``; returns how many are new. Stored versions stay in their files."""
    version = F.md5(F.to_json(F.struct(*REGISTER_ALL), {"ignoreNullFields": "false"})).alias("version")
    found = rows.select(*REGISTER_ALL, version).dropDuplicates(["version"])
    paths = [p for p in current_paths(spark, base) if p]
    if paths:
        found = found.join(spark.read.parquet(*paths).select("version"), "version", "left_anti")
    path, new = write_version(found, base, force=True)
    if new or not paths:
        set_current(spark, base, *paths, path)
    return new


def write_review_samples(sample: DataFrame, path: str) -> None:
    """One JSON record per (restaurant, day), in one folder per day; a rerun
    replaces only the days it writes (dynamic partition overwrite)."""
    (
        sample.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .json(path)
    )


def ingest_review_sample(spark: SparkSession, root: str, out: str) -> list[tuple]:
    sample = review_ops.sample_reviews(read_table(spark, root, "review_requests"), read_table(spark, root, "review_corpus"))
    path = f"{out}/raw/review_samples"
    write_review_samples(sample, path)
    return [("raw", "review_samples", path, None, "ok", None)]


def set_aside_damage(spark: SparkSession, base: str) -> dict[str, str]:
    """Take files that can't be read to their end out of the current version of a
    snapshot; returns them with what is wrong. Sound files stay as they are."""
    paths = current_paths(spark, base)
    damage = damaged_files(spark, paths)
    if damage:
        files = spark.read.schema("name STRING").parquet(*paths).inputFiles()
        set_current(spark, base, *sorted(set(files) - set(damage)))
        for file, reason in damage.items():
            log.error("damaged file set aside: %s: %s", file, reason)
    return damage


def open_data_register_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The register's change history, after merging the current register into it."""
    base = f"{out or new_lake(spark)}/raw/register_versions"
    merge_register(spark, read_table(spark, root, "city_listings"), base)
    return register.open_data_register_history(read_current(spark, base))


def repair_listing_snapshot(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Restore the Yelp listings that damaged snapshot files held, from the provider's
    responses; returns the damaged files with what was wrong.

    Until the restored listings are written, readers get the sound files. Repeated
    listings are restored as often as they are missing. Without damage nothing is
    written.
    """
    base = f"{out}/raw/yelp_listings"
    all_rows = listings.yelp_listings(read_table(spark, root, "yelp_responses"), read_table(spark, root, "yelp_details"))
    damage = set_aside_damage(spark, base)
    if damage:
        sound = [p for p in current_paths(spark, base) if p]
        held = spark.read.schema(all_rows.schema).parquet(*sound) if sound else spark.createDataFrame([], all_rows.schema)
        restored, _ = write_version(all_rows.exceptAll(held), base, force=True)
        set_current(spark, base, *sound, restored)
    return damage


# ---- silver -------------------------------------------------------------------


def build_silver_restaurants(spark: SparkSession, out: str) -> list[tuple]:
    """Merge the landed listing snapshots into the silver restaurants table.

    A source that can't be opened is skipped, and so is a damaged file of one that
    can; the report names both.
    """
    names = {"Foursquare": "foursquare_listings", "Yelp": "yelp_listings", "OpenData": "open_data_listings"}

    def merge() -> list[tuple]:
        sources, report = readable_sources({source: lambda n=n: read_current(spark, f"{out}/raw/{n}") for source, n in names.items()})
        path, rows = publish_files(rest_ops.merge_listings(sources), f"{out}/silver/restaurants")
        return report + [("silver", "restaurants", path, rows, "ok", None)]

    report, error = [], None
    try:
        report = merge()
    except (PySparkException, Py4JJavaError) as e:
        error = e
    if error is None and not any(status == "skipped" for *_, status, _ in report):
        return report
    # Only now is a search for damaged files worth a second read.
    damage = []
    for name in names.values():
        try:
            found = set_aside_damage(spark, f"{out}/raw/{name}")
        except (PySparkException, Py4JJavaError, OSError):
            continue  # not there at all, as the report says
        damage += [("silver", name, file, None, "damaged", why) for file, why in found.items()]
    if damage:
        return damage + merge()
    if error:
        raise error
    return report


def build_silver_events(spark: SparkSession, out: str, registration_log: DataFrame, search_log: DataFrame) -> list[tuple]:
    """Resolve the landed logs into silver searches (by date) and registrations."""
    report = []
    searches = search_ops.silver_searches(search_log)
    path, rows = publish_files(searches, f"{out}/silver/searches", partition_by=["date"], force=True)
    report.append(("silver", "searches", path, rows, "ok", None))
    regs = reg_ops.silver_registrations(registration_log)
    path, rows = publish_files(regs, f"{out}/silver/registrations", force=True)
    report.append(("silver", "registrations", path, rows, "ok", None))
    return report


def rebuild_silver_events(spark: SparkSession, searches: str, registrations: DocumentStore, out: str) -> list[tuple]:
    """Replace silver searches and registrations by what an archive of raw JSON
    holds: searches in date folders, and one registration document per user."""
    tables = {
        "searches": (read_search_archive(spark, searches), ["date"]),
        "registrations": (reg_ops.type_registrations(registrations.read()), None),
    }
    report = []
    for name, (rows, partition_by) in tables.items():
        path, n = publish_files(rows, f"{out}/silver/{name}", force=True, partition_by=partition_by)
        report.append(("silver", name, path, n, "ok", None))
    return report


def silver_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    return {name: read_current(spark, f"{out}/silver/{name}") for name in ("restaurants", "searches", "registrations")}


# ---- golden -------------------------------------------------------------------


def build_golden(spark: SparkSession, out: str) -> list[tuple]:
    """Rebuild the five KPI tables from the current silver tables, each sorted.

    A global sort range-partitions the rows, so the files of a version hold
    them in order without funnelling them through one task.
    """
    silver = silver_tables(spark, out)
    report = []
    for name, (compute, order) in GOLDEN_KPIS.items():
        path, rows = publish_files(compute(silver).orderBy(*order()), f"{out}/golden/{name}", force=True)
        report.append(("golden", name, path, rows, "ok", None))
    return report


# ---- CSV export -----------------------------------------------------------------


def export_csv(spark: SparkSession, out: str) -> list[tuple]:
    """Export every silver and golden dataset as headed CSV, skipping failures."""
    datasets = [("silver", n) for n in ("restaurants", "searches", "registrations")]
    datasets += [("golden", n) for n in GOLDEN_KPIS]
    report = []
    for layer, name in datasets:
        target = f"{out}/csv/{name}.csv"
        try:
            df = read_current(spark, f"{out}/{layer}/{name}")
            write_csv_dataset(df, target)
            report.append(("csv", name, target, None, "ok", None))
        except Exception as e:
            log.error("CSV export of %s failed: %s", name, e)
            report.append(("csv", name, target, None, "failed", str(e)))
    return report


def reload_restaurants_csv(spark: SparkSession, out: str) -> DataFrame:
    """The silver restaurants read back from their CSV export."""
    return read_csv_dataset(spark, f"{out}/csv/restaurants.csv", RESTAURANT)


# ---- whole runs -----------------------------------------------------------------


def new_lake(spark: SparkSession, name: str = "lake") -> str:
    import uuid

    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def refresh(spark: SparkSession, root: str, out: str, retries: int = 2, stream_run: str | None = None) -> list[tuple]:
    """One full refresh of the lake at ``out`` from the raw tables at ``root``.

    Listings and reviews are landed, the topics consumed into their logs
    (resuming from the logs' checkpoints), then silver, golden and CSV are
    rebuilt. Each step is retried ``retries`` times; scheduling (hourly) is
    left to the workflow system that calls this.
    """
    from fonda.plans import streams

    events = stream_run or f"{out}/events"
    report: list[tuple] = []
    report += _with_retries(lambda: ingest_listing_snapshots(spark, root, out), retries, "listings")
    report += _with_retries(lambda: ingest_review_sample(spark, root, out), retries, "reviews")
    reg_path = _with_retries(lambda: (streams.run_registration_log(spark, root, f"{events}/registrations"),),
                             retries, "registrations")[0]
    search_path = _with_retries(lambda: (streams.run_search_log(spark, root, f"{events}/searches"),),
                                retries, "searches")[0]
    report.append(("events", "registrations", reg_path, None, "ok", None))
    report.append(("events", "searches", search_path, None, "ok", None))
    reg_log = spark.read.schema(streams.REGISTRATION_LOG).parquet(reg_path)
    search_log = spark.read.schema(streams.SEARCH_LOG).parquet(search_path)
    report += _with_retries(lambda: build_silver_restaurants(spark, out), retries, "silver restaurants")
    report += _with_retries(lambda: build_silver_events(spark, out, reg_log, search_log), retries, "silver events")
    report += _with_retries(lambda: build_golden(spark, out), retries, "golden")
    report += export_csv(spark, out)
    return report


def audit_layers(spark: SparkSession, root: str, out: str, events: str) -> DataFrame:
    """What became of every raw record, counted in the layers as they are stored:
    snapshots and silver tables of the lake ``out``, topic logs under ``events``."""
    def elements(table: str, column: str, source: str) -> DataFrame:
        return audit.rows(read_table(spark, root, table), "received", source, F.sum(F.greatest(F.size(column), F.lit(0))))

    topics = {"search": ("searches", "search_messages"), "registration": ("registrations", "registration_messages")}
    snapshots = {"Foursquare": "foursquare_listings", "Yelp": "yelp_listings", "OpenData": "open_data_listings"}
    counts = [
        elements("foursquare_responses", "results", "Foursquare"),
        elements("yelp_responses", "businesses", "Yelp"),
        audit.rows(read_table(spark, root, "city_listings"), "received", "OpenData"),
        *[audit.rows(read_current(spark, f"{out}/raw/{name}"), "landed", source) for source, name in snapshots.items()],
        audit.silver_rows(read_current(spark, f"{out}/silver/restaurants"), "restaurants", F.col("source")),
    ]
    for source, (name, raw) in topics.items():
        counts += [
            audit.rows(read_table(spark, root, raw), "received", source),
            audit.rows(spark.read.schema("topic STRING").parquet(f"{events}/{name}/quarantine"), "rejected", source),
            audit.rows(spark.read.schema("user_id STRING").parquet(f"{events}/{name}/log"), "landed", source),
            audit.silver_rows(read_current(spark, f"{out}/silver/{name}"), name, source),
        ]
    report = audit.layer_balance(counts)
    for row in report.where(~F.col("balanced")).collect():
        log.error("records of %s don't add up: %s", row.source, row.asDict())
    return report


def lake_layer_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land all sources and build silver, then account for every raw record."""
    from fonda.plans import streams

    lake = out or new_lake(spark)
    ingest_listing_snapshots(spark, root, lake, force=True)
    registrations = streams.run_registration_log(spark, root, f"{lake}/events/registrations")
    searches = streams.run_search_log(spark, root, f"{lake}/events/searches")
    build_silver_restaurants(spark, lake)
    build_silver_events(
        spark, lake, spark.read.schema(streams.REGISTRATION_LOG).parquet(registrations), spark.read.schema(streams.SEARCH_LOG).parquet(searches)
    )
    return audit_layers(spark, root, lake, f"{lake}/events")


def golden_kpis_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build silver from the raw tables, then the five golden KPI tables; the report."""
    lake = out or new_lake(spark)
    report = ingest_listing_snapshots(spark, root, lake)
    report += build_silver_restaurants(spark, lake)
    report += build_silver_events(
        spark, lake,
        valid_registrations(read_table(spark, root, "registration_messages")),
        valid_searches(read_table(spark, root, "search_messages"), with_arrival=True),
    )
    report += build_golden(spark, lake)
    return _report(spark, report)


def layer_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build silver and golden, then export them all as CSV; the report."""
    lake = out or new_lake(spark)
    report = golden_kpis_build(spark, root, lake).collect()
    return _report(spark, [tuple(r) for r in report] + export_csv(spark, lake))


def restaurants_csv_reload(spark: SparkSession, root: str) -> DataFrame:
    """Silver restaurants exported to CSV and read back."""
    lake = new_lake(spark)
    ingest_listing_snapshots(spark, root, lake)
    build_silver_restaurants(spark, lake)
    write_csv_dataset(read_current(spark, f"{lake}/silver/restaurants"), f"{lake}/csv/restaurants.csv")
    return reload_restaurants_csv(spark, lake)


def listing_catalog_publish(spark: SparkSession, root: str, table: str = "raw_yelp_listings",
                            out: str | None = None) -> DataFrame:
    """Publish the Yelp listing snapshot as the catalog table ``table``."""
    lake = out or new_lake(spark)
    rows = listings.yelp_listings(read_table(spark, root, "yelp_responses"), read_table(spark, root, "yelp_details"))
    publish_table(rows, table, f"{lake}/catalog/{table}")
    return spark.table(table)


def restaurant_master_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the table of real restaurants as a new version and return it."""
    from fonda.plans.jobs import restaurant_master

    base = f"{out or new_lake(spark)}/golden/restaurant_master"
    publish_files(restaurant_master(spark, root), base, force=True)
    return read_current(spark, base)


def restaurant_guide_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rank the restaurants of each cuisine, from the table of real restaurants, which
    is built first. The guide is written by cuisine and rank as a new version."""
    lake = out or new_lake(spark)
    guide = restaurant_guide(restaurant_master_build(spark, root, lake))
    publish_files(guide.orderBy("cuisine", "place_rank", "place_id"), f"{lake}/golden/restaurant_guide", force=True)
    return read_current(spark, f"{lake}/golden/restaurant_guide")


def search_theme_canonical_map(spark: SparkSession, root: str, table: str = "search_theme_canonical_map",
                               out: str | None = None) -> DataFrame:
    """Publish the folded theme of each spelling as the catalog table ``table``."""
    themes = search_ops.canonical_themes(valid_searches(read_table(spark, root, "search_messages")))
    publish_table(themes, table, f"{out or new_lake(spark)}/catalog/{table}", force=True)
    return spark.table(table)


def replay_quarantine(spark: SparkSession, log_base: str, quarantine_base: str) -> None:
    """Move repairable searches from the quarantine to the search log.

    Both are published datasets. The log gets a message only if it doesn't hold
    its position yet, and is switched first, so a run that breaks off between
    the two can be repeated.
    """
    position = ["partition", "offset"]
    held, landed = read_current(spark, quarantine_base), read_current(spark, log_base)
    searches = held.where(F.col("topic") == "search").withColumn("timestamp", F.lit(None).cast("timestamp"))
    repaired = repaired_searches(searches)
    publish_files(landed.unionByName(repaired.join(landed, position, "left_anti")), log_base, force=True)
    back = repaired.select(F.lit("search").alias("topic"), *position)
    publish_files(held.join(back, ["topic", *position], "left_anti"), quarantine_base, force=True)


def quarantine_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the search topic, repair its quarantine, and return what came back to the log."""
    lake = out or new_lake(spark)
    log_base, held_base = f"{lake}/events/search_log", f"{lake}/events/search_quarantine"
    messages = read_table(spark, root, "search_messages")
    publish_files(valid_searches(messages), log_base, force=True)
    before, _ = publish_files(quarantine(None, messages), held_base, force=True)
    replay_quarantine(spark, log_base, held_base)
    rejected = spark.read.parquet(before).select("partition", "offset")
    return read_current(spark, log_base).join(rejected, ["partition", "offset"], "left_semi").select(*SEARCH_LOG_COLUMNS)


def lake_refresh_cycle(spark: SparkSession, root: str, out: str | None = None, retries: int = 2) -> DataFrame:
    """One full refresh into a lake folder; the report of its steps."""
    return _report(spark, refresh(spark, root, out or new_lake(spark), retries=retries))
