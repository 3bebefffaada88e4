"""Batch jobs over a folder of tables.

Every job takes the session and the folder holding the ``<table>.parquet``
inputs, and returns a DataFrame.  Jobs with side outputs (message folders,
reject logs, appended loads) write them below ``out_dir``, by default a fresh
folder under the session's checkpoint root.  Loads and crawls add to what
earlier runs left in the same ``out_dir``; other jobs replace their output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel import schemas
from kavel.operators import clean, discover, extract, health, load, profile, reports
from kavel.plans import common as C
from kavel.session import new_work_dir
from kavel.sources import messages as M
from kavel.sources import tables
from kavel.sources.messages import (
    encode_link_messages, encode_record_messages, write_text_messages,
)


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, name)


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps reuse it and lineage is cut."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- sources
def read_captures(spark, base, out_dir=None):
    """Captures with an ``ok`` flag; rows that are not ok go to a quarantine folder."""
    out = _out(spark, "read_captures", out_dir)
    return tables.read_captures(C.session(spark), base, quarantine_dir=f"{out}/quarantine")


def read_listings(spark, base):
    return C.listings(spark, base)


def decode_link_messages(spark, base):
    return C.decoded_links(spark, base)


def decode_record_messages(spark, base, out_dir=None):
    """Decoded record maps; undecodable messages are written to the reject log."""
    out = _out(spark, "decode_record_messages", out_dir)
    decoded = C.decoded_records(spark, base)
    undecodable = decoded.where(F.col("record").isNull()).select(
        "msg_id", F.lit("decode").alias("stage"),
        F.lit("value is not a JSON object").alias("reason"), "value")
    undecodable.write.mode("overwrite").parquet(f"{out}/rejects")
    return decoded.select("msg_id", "enqueued_at", "worker", "record")


# ---------------------------------------------------------------- cleaning
def _typed(spark, base):
    return C.typed_records(spark, base)


def map_record_fields(spark, base):
    return clean.map_record_fields(_typed(spark, base))


def parse_amounts(spark, base):
    return clean.parse_amounts(_typed(spark, base))


def parse_rooms(spark, base):
    return clean.parse_rooms(_typed(spark, base))


def parse_dutch_dates(spark, base):
    return clean.parse_dutch_dates(_typed(spark, base))


def split_postcode_city(spark, base):
    return clean.split_postcode_city(_typed(spark, base))


def parse_building_year(spark, base):
    return clean.parse_building_year(_typed(spark, base))


def sell_duration(spark, base):
    return clean.sell_duration(_typed(spark, base))


def parse_scraped_at(spark, base):
    return clean.parse_scraped_at(_typed(spark, base))


def collect_misc_data(spark, base):
    return clean.collect_misc_data(_typed(spark, base))


def check_required_input(spark, base):
    return clean.check_required_input(_typed(spark, base))


def check_typed_output(spark, base):
    return clean.check_typed_output(_typed(spark, base))


def clean_records(spark, base, out_dir=None):
    """Typed rows of the valid messages; every other message goes to the reject log.

    The typed messages are written once below ``out_dir`` and both outputs
    are read from that copy, so each message is decoded and parsed once.
    """
    out = _out(spark, "clean_records", out_dir)
    staged = _stage(_typed(spark, base).select(*clean.STAGED_COLUMNS), f"{out}/typed")
    clean.reject_log(staged).write.mode("overwrite").parquet(f"{out}/rejects")
    return clean.valid_records(staged)


def reject_log(spark, base, out_dir=None):
    """Rejected messages, also written as a table beside the loaded listings."""
    out = _out(spark, "reject_log", out_dir)
    return _stage(clean.reject_log(_typed(spark, base)), f"{out}/rejects")


def reject_reasons_summary(spark, base):
    return clean.reject_reasons_summary(_typed(spark, base))


# ---------------------------------------------------------------- reports
def market_base(spark, base):
    return reports.market_base(C.stored_listings(spark, base))


def market_periods(spark, base):
    return C.periods(spark, base)


def city_filter(spark, base, city="den"):
    return reports.city_filter(C.periods(spark, base), city)


def price_trend(spark, base, city=reports.ALL_CITIES):
    return reports.price_trend(reports.city_filter(C.periods(spark, base), city))


def duration_trend(spark, base, city=reports.ALL_CITIES):
    return reports.duration_trend(reports.city_filter(C.periods(spark, base), city))


def monthly_sales(spark, base, city=reports.ALL_CITIES):
    return reports.monthly_sales(reports.city_filter(C.periods(spark, base), city))


def city_month_summary(spark, base):
    return reports.city_month_summary(C.periods(spark, base))


def price_by_city(spark, base):
    return reports.price_by_city(C.periods(spark, base))


def price_vs_area(spark, base, city=reports.ALL_CITIES):
    return reports.price_vs_area(reports.city_filter(C.periods(spark, base), city))


def price_vs_duration(spark, base, city=reports.ALL_CITIES):
    return reports.price_vs_duration(reports.city_filter(C.periods(spark, base), city))


def duration_histogram(spark, base, city=reports.ALL_CITIES, bins=200):
    return reports.duration_histogram(reports.city_filter(C.periods(spark, base), city), bins)


def energy_label_distribution(spark, base, city=reports.ALL_CITIES):
    return reports.energy_label_distribution(reports.city_filter(C.periods(spark, base), city))


def energy_label_price(spark, base):
    return reports.energy_label_price(C.periods(spark, base))


def price_by_type(spark, base, city="Amsterdam"):
    return reports.price_by_type(reports.city_filter(C.periods(spark, base), city))


def price_by_type_per_city(spark, base):
    return reports.price_by_type_per_city(C.periods(spark, base))


def listing_type_mix_by_city(spark, base):
    return reports.listing_type_mix_by_city(C.periods(spark, base))


def price_by_neighborhood(spark, base, city="Amsterdam"):
    return reports.price_by_neighborhood(reports.city_filter(C.periods(spark, base), city))


def price_by_neighborhood_per_city(spark, base):
    return reports.price_by_neighborhood_per_city(C.periods(spark, base))


def trend_axis_ceiling(spark, base):
    return reports.trend_axis_ceiling(C.periods(spark, base))


def price_per_m2_by_city_month(spark, base):
    return reports.price_per_m2_by_city_month(C.periods(spark, base))


def price_by_building_decade(spark, base):
    return reports.price_by_building_decade(C.stored_listings(spark, base))


def approx_median_price(spark, base):
    return reports.approx_median_price(C.periods(spark, base))


def approx_duration_quantiles(spark, base):
    return reports.approx_duration_quantiles(C.periods(spark, base))


def export_market_base(spark, base, out_dir=None):
    """Write the report base partitioned by city and sale month; return the rows written."""
    out = _out(spark, "export_market_base", out_dir)
    periods = C.periods(spark, base)
    path = f"{out}/market_base"
    # Range partitioning on (city, month, id) gives every task a contiguous
    # run of partition values, so each folder gets few files, and splits a
    # city that holds a large share of the rows over several tasks.
    periods.repartitionByRange("city", "sell_month", "funda_id").write.mode("overwrite") \
        .partitionBy("city", "sell_month").parquet(path)
    back = spark.read.schema(periods.schema).parquet(path)
    return back.select(*periods.columns)


DASHBOARD_VIEWS = {
    "price_trend": lambda p, sel: reports.price_trend(sel),
    "duration_trend": lambda p, sel: reports.duration_trend(sel),
    "price_by_city": lambda p, sel: reports.price_by_city(p),
    "price_vs_area": lambda p, sel: reports.price_vs_area(sel),
    "duration_histogram": lambda p, sel: reports.duration_histogram(sel),
    "energy_label_distribution": lambda p, sel: reports.energy_label_distribution(sel),
    "price_vs_duration": lambda p, sel: reports.price_vs_duration(sel),
    "monthly_sales": lambda p, sel: reports.monthly_sales(sel),
    "price_by_type": lambda p, sel: reports.price_by_type(sel),
    "price_by_neighborhood": lambda p, sel: reports.price_by_neighborhood(sel),
}


# Views that exist only for a single-city choice.
SINGLE_CITY_VIEWS = ("price_by_type", "price_by_neighborhood")


def dashboard_views(spark, base, city="Amsterdam", out_dir=None):
    """Refresh the ten dashboard views for one city choice.

    With the choice ``Alle`` the two single-city views (types and
    neighbourhoods) are not refreshed, as the dashboard does not show them.

    The report base is written once and every view is computed from that
    copy and written beside it.  Returns one row per view with its folder and
    row count.
    """
    out = _out(spark, "dashboard_views", out_dir)
    periods = _stage(C.periods(spark, base), f"{out}/market_periods")
    selected = reports.city_filter(periods, city)
    rows = []
    for name, view in DASHBOARD_VIEWS.items():
        if name in SINGLE_CITY_VIEWS and (city is None or city == reports.ALL_CITIES):
            continue
        path = f"{out}/{name}"
        view(periods, selected).write.mode("overwrite").parquet(path)
        rows.append((name, city, path))
    listing = spark.createDataFrame(rows, "view string, city string, path string")
    counts = [spark.read.parquet(p).select(F.lit(n).alias("view"), F.count(F.lit(1)).alias("n_rows"))
              for n, _, p in rows]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return listing.join(total, "view")


# ---------------------------------------------------------------- profiles
def rescrape_duplicates(spark, base):
    return profile.rescrape_duplicates(C.decoded_records(spark, base))


def capture_record_reconcile(spark, base):
    return profile.capture_record_reconcile(C.captures(spark, base), C.decoded_records(spark, base))


def frontier_backlog(spark, base):
    return profile.frontier_backlog(C.decoded_links(spark, base), C.captures(spark, base),
                                    C.stored_listings(spark, base))


def misc_feature_keys(spark, base):
    return profile.misc_feature_keys(C.listings(spark, base))


def conflicting_rescrapes(spark, base):
    return profile.conflicting_rescrapes(C.stored_listings(spark, base),
                                         C.valid_records(spark, base, ()))


def record_label_fill_rates(spark, base):
    return profile.record_label_fill_rates(C.decoded_records(spark, base))


def late_record_counts(spark, base):
    return profile.late_record_counts(_typed(spark, base))


def price_history(spark, base):
    out = new_work_dir(spark, "price_history")
    return profile.price_history(C.valid_records(spark, base), stage=lambda steps: _stage(steps, f"{out}/steps"))


def scrape_lag(spark, base):
    return profile.scrape_lag(C.decoded_links(spark, base), C.captures(spark, base))


def lost_blocked_urls(spark, base):
    return profile.lost_blocked_urls(C.flagged_captures(spark, base),
                                     C.stored_listings(spark, base),
                                     C.valid_records(spark, base, ()))


def approx_distinct_listings_daily(spark, base):
    return profile.approx_distinct_listings_daily(C.decoded_records(spark, base))


def approx_top_rescraped(spark, base):
    return profile.approx_top_rescraped(C.decoded_records(spark, base))


# ---------------------------------------------------------------- health
def flag_blocked_pages(spark, base):
    caps = C.captures(spark, base).select("capture_id", "kind", "html")
    return extract.flag_blocked_pages(caps).select("capture_id", "title", "is_captcha", "is_outage")


def status_code_counts(spark, base):
    return health.status_code_counts(C.captures(spark, base))


def page_counts(spark, base):
    return health.page_counts(C.flagged_captures(spark, base))


def load_batch_counts(spark, base):
    return health.load_batch_counts(tables.read_table(C.session(spark), base, "writer_batches"))


def worker_health(spark, base):
    batches = tables.read_table(C.session(spark), base, "writer_batches")
    return health.worker_health(C.flagged_captures(spark, base), batches)


def blocked_page_rate_daily(spark, base):
    return health.blocked_page_rate_daily(C.flagged_captures(spark, base))


# ---------------------------------------------------------------- discovery
def search_page_urls(spark, base, n=discover.SEARCH_PAGES):
    return discover.search_page_urls(tables.read_table(C.session(spark), base, "search_areas"), n)


def extract_result_links(spark, base):
    return extract.extract_result_links(C.captures(spark, base).select("capture_id", "kind", "html"))


def detail_links(spark, base):
    caps = C.captures(spark, base).select("capture_id", "kind", "html")
    return extract.page_detail_links(caps)


def drop_stored_links(spark, base):
    caps = C.captures(spark, base).select("capture_id", "kind", "html")
    return discover.drop_stored_links(extract.page_detail_links(caps), C.stored_listings(spark, base))


def _seen(spark, base, out):
    seen = tables.read_table(C.session(spark), base, "seen_links")
    appended = f"{out}/seen_appended"
    if load._exists(spark, appended):
        seen = seen.unionByName(spark.read.schema("url string, run long").parquet(appended).select("url"))
    return seen


def _run(spark, out):
    """The number of this crawl; one that broke off before its urls were marked as seen is repeated."""
    return load.next_number(C.session(spark), f"{out}/seen_appended", "run")


def drop_seen_links(spark, base, out_dir=None):
    """First page of every new detail link; the emitted hrefs extend the seen set."""
    out = _out(spark, "drop_seen_links", out_dir)
    run = _run(spark, out)
    caps = C.captures(spark, base).select("capture_id", "kind", "fetched_at", "html")
    links = discover.drop_stored_links(
        extract.page_detail_links(caps, keep=("capture_id", "fetched_at")),
        C.stored_listings(spark, base))
    emitted = _stage(discover.drop_seen_links(links, _seen(spark, base, out)), f"{out}/emitted/run={run}")
    emitted.select(F.col("href").alias("url")).write.mode("overwrite").parquet(f"{out}/seen_appended/run={run}")
    return emitted


def crawl_frontier(spark, base, out_dir=None):
    """The crawler job: new link messages, an extended seen set, discovery counts.

    Side outputs below ``out_dir``: ``messages`` (JSON link messages, one per
    line), ``seen_appended`` (the new urls), ``discovery_counts``; each run adds a
    ``run=<n>`` folder to them.  The urls are marked as seen last, so a run that
    broke off is repeated whole.
    """
    out = _out(spark, "crawl_frontier", out_dir)
    run = _run(spark, out)
    rows = discover.frontier(C.search_links(spark, base), C.stored_listings(spark, base),
                             _seen(spark, base, out))
    emitted = _stage(rows, f"{out}/frontier/run={run}")
    write_text_messages(encode_link_messages(emitted), f"{out}/messages/run={run}")
    health.discovery_counts(emitted).write.mode("overwrite").parquet(f"{out}/discovery_counts/run={run}")
    emitted.select("url").write.mode("overwrite").parquet(f"{out}/seen_appended/run={run}")
    return emitted


def encode_link_messages_job(spark, base, out_dir=None):
    """Link messages of the crawler job, written as text files."""
    out = _out(spark, "encode_link_messages", out_dir)
    rows = discover.frontier(C.search_links(spark, base), C.stored_listings(spark, base),
                             _seen(spark, base, out))
    messages = _stage(encode_link_messages(rows), f"{out}/encoded")
    write_text_messages(messages, f"{out}/messages")
    return messages


def discovery_counts(spark, base):
    rows = discover.frontier(C.search_links(spark, base), C.stored_listings(spark, base),
                             tables.read_table(C.session(spark), base, "seen_links"))
    return health.discovery_counts(rows)


# ---------------------------------------------------------------- extraction
def identify_listings(spark, base):
    return extract.identify_listings(C.captures(spark, base))


def extract_about_box(spark, base):
    return extract.extract_about_box(C.captures(spark, base))


def extract_sale_history(spark, base):
    return extract.extract_sale_history(C.captures(spark, base))


def extract_features(spark, base):
    return extract.extract_features(C.captures(spark, base))


def assemble_records(spark, base):
    return extract.assemble_records(C.captures(spark, base))


def scrape_records(spark, base, out_dir=None):
    """The scraper job: one raw record per detail page, also written as JSON lines."""
    out = _out(spark, "scrape_records", out_dir)
    records = _stage(extract.scrape_records(C.captures(spark, base)), f"{out}/records")
    write_text_messages(encode_record_messages(records), f"{out}/messages")
    return records


def encode_record_messages_job(spark, base, out_dir=None):
    out = _out(spark, "encode_record_messages", out_dir)
    messages = _stage(encode_record_messages(extract.scrape_records(C.captures(spark, base))),
                      f"{out}/encoded")
    write_text_messages(messages, f"{out}/messages")
    return messages


# ---------------------------------------------------------------- loading
def _load(spark, typed: DataFrame, table: load.ListingsTable, out: str, batch_id: int,
          worker: str, order, rank=None) -> dict:
    """Clean, reject-log and insert one batch of typed messages into ``table``.

    ``rank`` is an expression that ``order`` may name as ``rank``.
    """
    staged = _stage(typed.select(*clean.STAGED_COLUMNS), f"{out}/typed/batch_id={batch_id}")
    clean.reject_log(staged).write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
    clean.quarantine(staged).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
    valid = clean.valid_records(staged, ("value", "worker"))
    if rank is not None:
        valid = valid.withColumn("rank", rank)
    stored = table.read_stored(before_batch=batch_id)
    new = load.insert_new_listings(valid, stored, order)
    log_path = f"{out}/load_log/batch_id={batch_id}"
    try:
        n_rows = table.append(new, batch_id)
    except Exception:
        load.batch_log_line(spark, batch_id, worker, "failure", 0) \
            .write.mode("overwrite").parquet(log_path)
        raise
    load.batch_log_line(spark, batch_id, worker, "success", n_rows) \
        .write.mode("overwrite").parquet(log_path)
    return {"outcome": "success", "n_rows": n_rows}


def write_listings(spark, base, out_dir=None, batch_id=None, worker="Writer-batch", messages=None):
    """The writer job over the whole record queue; returns the table after the load.

    ``messages`` names a folder of record messages, as the scraper job writes
    them, to load instead of the queue table.  Side outputs below ``out_dir``:
    ``table`` (appended loads), ``rejects``, ``quarantine`` (undecodable
    messages as received), ``load_log``.  Every run adds a load of its own with
    the ids that are not stored yet; an explicit ``batch_id`` replaces that load.
    """
    out = _out(spark, "write_listings", out_dir)
    table = load.ListingsTable(C.session(spark), tables.table_path(base, "listings"), f"{out}/table")
    batch_id = table.next_batch() if batch_id is None else batch_id
    typed = _typed(spark, base) if messages is None else clean.typed_records(
        M.decode_record_messages(M.read_record_messages(C.session(spark), messages, worker)))
    _load(spark, typed, table, out, batch_id, worker, load.FIRST_WINS_ORDER)
    return table.read()


def insert_new_listings(spark, base, out_dir=None, batch_id=None, worker="Writer-batch"):
    """Only the rows one load appends (the first valid record of each new id)."""
    out = _out(spark, "insert_new_listings", out_dir)
    table = load.ListingsTable(C.session(spark), tables.table_path(base, "listings"), f"{out}/table")
    batch_id = table.next_batch() if batch_id is None else batch_id
    _load(spark, _typed(spark, base), table, out, batch_id, worker, load.FIRST_WINS_ORDER)
    appended = spark.read.schema(table.read_stored().schema) \
        .parquet(f"{out}/table/batch_id={batch_id}")
    return load.to_exposed(appended)


def assign_listing_ids(spark, base):
    valid = C.valid_records(spark, base)
    new = load.insert_new_listings(valid, C.stored_listings(spark, base))
    return new.select("funda_id", "id")


def pages_to_listings(spark, base, out_dir=None, batch_id=None, worker="Writer-pages"):
    """From stored detail pages straight to the loaded listings table.

    Each scraped record is treated as a message whose value is its JSON text
    and whose id is the capture id.
    """
    out = _out(spark, "pages_to_listings", out_dir)
    records = extract.scrape_records(C.captures(spark, base))
    messages = records.select(
        F.col("capture_id").alias("msg_id"),
        F.lit(None).cast("timestamp_ntz").alias("enqueued_at"),
        F.lit(worker).alias("worker"),
        F.to_json("record", {"ignoreNullFields": "false"}).alias("value"),
        "record")
    typed = clean.typed_records(messages)
    table = load.ListingsTable(C.session(spark), tables.table_path(base, "listings"), f"{out}/table")
    batch_id = table.next_batch() if batch_id is None else batch_id
    _load(spark, typed, table, out, batch_id, worker, ("scraped_at", "url", "msg_id"))
    return table.read()


# ---------------------------------------------------------------- homes and model
def relist_chains(spark, base):
    from kavel.operators.homes import relist_chains as chains
    return chains(C.stored_listings(spark, base))


def price_model(spark, base):
    """Predicted asking price of every sale from 2024 on, learnt from earlier sales."""
    from kavel.operators.model import price_model as fit_and_predict
    from kavel.operators.reports import qualifies
    return fit_and_predict(qualifies(C.stored_listings(spark, base)))


def loaded_price_trend(spark, base):
    """Mean asking price per sale month and city after loading the record queue.

    The whole path in one plan, with nothing written: decode and clean the
    queue, keep the first valid record of each id that is not stored yet,
    add those rows to the stored listings, then build the report base and
    the price trend.
    """
    stored = C.stored_listings(spark, base)
    new = load.insert_new_listings(C.valid_records(spark, base), stored)
    merged = stored.unionByName(load.to_stored(new))
    return reports.price_trend(reports.market_periods(merged))


def market_stock_monthly(spark, base):
    return reports.market_stock_monthly(C.periods(spark, base))


def price_index_by_city_quarter(spark, base):
    from kavel.operators.price_index import price_index
    return price_index(C.periods(spark, base))


def requeue_lost_links(spark, base, out_dir=None):
    """Known links that never became a valid record, also written as link messages below ``out_dir``."""
    out = _out(spark, "requeue_lost_links", out_dir)
    lost = _stage(profile.lost_links(
        tables.read_table(C.session(spark), base, "seen_links"), C.decoded_links(spark, base),
        C.captures(spark, base), _typed(spark, base), C.stored_listings(spark, base)), f"{out}/lost_links")
    area = F.try_element_at(F.split("url", "/"), F.lit(4))
    write_text_messages(encode_link_messages(
        lost.select("url", F.lit("Requeue").alias("sender"), area.alias("area"))), f"{out}/messages")
    return lost


def full_refresh(spark, base, out_dir=None, worker="Writer-refresh", scraper="Scraper-refresh"):
    """Crawl, scrape and load everything pending once, then summarise the market of the table that results.

    Only detail pages that a link message names are scraped.  Below ``out_dir``:
    ``crawl`` (see ``crawl_frontier``), ``record_messages``, and the load with its
    logs (see ``write_listings``).  Equally early records of one listing go by
    queue messages first, by their text, then scraped pages by capture id.
    """
    out = _out(spark, "full_refresh", out_dir)
    crawl_frontier(spark, base, out_dir=f"{out}/crawl")
    found = M.decode_link_messages(M.read_link_messages(spark, f"{out}/crawl/messages"))
    links = C.decoded_links(spark, base).unionByName(found).where("valid")
    pages = C.captures(spark, base).join(
        links.select(discover.absolute("url").alias("url")).distinct(), "url", "left_semi")
    scraped = _stage(encode_record_messages(extract.scrape_records(pages)), f"{out}/record_messages").select(
        F.col("capture_id").alias("msg_id"), F.localtimestamp().alias("enqueued_at"),
        F.lit(scraper).alias("worker"), "value")
    typed = _typed(spark, base).select(*clean.STAGED_COLUMNS).unionByName(
        clean.typed_records(M.decode_record_messages(scraped)).select(*clean.STAGED_COLUMNS))
    table = load.ListingsTable(C.session(spark), tables.table_path(base, "listings"), f"{out}/table")
    own = F.col("worker") == scraper
    rank = F.struct(own, F.when(~own, F.col("value")), F.when(own, F.col("msg_id")))
    _load(spark, typed, table, out, table.next_batch(), worker, ("scraped_at", "url", "rank"), rank)
    return reports.city_month_summary(reports.market_periods(table.read_stored()))


def days_on_market_by_type(spark, base):
    return reports.days_on_market_by_type(C.periods(spark, base))


def rescrape_price_drift(spark, base):
    return profile.rescrape_price_drift(C.valid_records(spark, base))


def queue_throughput_hourly(spark, base):
    return profile.queue_throughput_hourly(_typed(spark, base))


def agent_listing_counts(spark, base):
    """Listings and search pages per estate agent and city slug."""
    caps = C.captures(spark, base).select("capture_id", "kind", "html")
    return discover.agent_listing_counts(extract.extract_result_links(caps))


def comparable_sales(spark, base, k=5):
    """The ``k`` earlier sales of its neighbourhood that are closest in area to each home."""
    from kavel.operators.comparables import comparable_sales as closest
    return closest(C.periods(spark, base), k)


def blocking_episodes(spark, base, gap_minutes=10):
    """When, how long and how completely the site blocked each worker."""
    from kavel.operators.timeline import blocking_episodes as episodes
    return episodes(C.flagged_captures(spark, base), gap_minutes)


def known_at_sighting(spark, base):
    """For every link on a search page, the version of its listing that was known then, and its age."""
    from kavel.operators.timeline import known_at_sighting as known
    return known(C.search_links(spark, base), C.valid_records(spark, base), C.stored_listings(spark, base))


def sales_level_shifts(spark, base):
    """Periods of steady monthly sales per city."""
    from kavel.operators.levels import sales_level_shifts as shifts
    return shifts(reports.monthly_sales(C.periods(spark, base)))


def missing_label_sets(spark, base):
    """Page labels that go missing together, and how often."""
    from kavel.operators.label_sets import missing_label_sets as sets
    return sets(clean.decoded_ok(_typed(spark, base)).where("input_passed"))


def current_listings(spark, base, out_dir=None):
    """The newest usable value of every column of each listing, also written to ``<out_dir>/table``."""
    from kavel.operators.current import current_listings as newest
    out = _out(spark, "current_listings", out_dir)
    stored = load.to_exposed(C.stored_listings(spark, base))
    return _stage(newest(_typed(spark, base), stored), f"{out}/table")


def sales_forecast(spark, base):
    """Expected sales and mean asking price per city for the next six months."""
    from kavel.operators.forecast import sales_forecast as forecast
    return forecast(C.periods(spark, base))


def incremental_reports(spark, base, out_dir=None, worker="Writer-monthly"):
    """Load the record queue month by month and keep the report totals current with each load.

    Below ``out_dir``: the load with its logs (see ``write_listings``) and
    ``totals``, the report totals after each load.  A load adds those of its new
    listings to the totals before it.
    """
    from kavel.operators import totals
    out = _out(spark, "incremental_reports", out_dir)
    table = load.ListingsTable(C.session(spark), tables.table_path(base, "listings"), f"{out}/table")
    month = F.date_format("enqueued_at", "yyyy-MM")
    queue = _stage(tables.read_table(spark, base, "record_queue").withColumn("month", month), f"{out}/queue")
    batch_id = table.next_batch()
    current = _stage(totals.report_totals(reports.market_periods(table.read_stored())), f"{out}/totals/load={batch_id}")
    for row in queue.select("month").distinct().orderBy("month").collect():
        messages = queue.where(F.col("month") == row["month"]).drop("month")
        typed = clean.typed_records(M.decode_record_messages(messages))
        _load(spark, typed, table, out, batch_id, worker, load.FIRST_WINS_ORDER)
        new = spark.read.schema(schemas.LISTINGS).parquet(f"{table.appends_path}/batch_id={batch_id}")
        batch_id += 1
        current = _stage(totals.added(current, totals.report_totals(reports.market_periods(new))), f"{out}/totals/load={batch_id}")
    return totals.means(current)
