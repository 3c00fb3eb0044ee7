"""Named queries of the directory listing: cleansing, key findings, history, current state,
country-by-type reports and upsert metrics.

History, current state and the latest report are the tables the load job writes when it catches
up on every landed date in one run (the same tables the daily job reaches date by date); the
other queries compute their result in one plan over all dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlake.functions.dates import fill_zero, load_date_from_path
from freshlake.operators import directory as d
from freshlake.operators.linkage import similar_names
from freshlake.operators.metrics import upsert_metrics
from freshlake.operators.reports import category_report, count_by, order_by_total
from freshlake.operators.running import running_aggregate
from freshlake.plans.extraction import Extraction
from freshlake.plans.jobs import Warehouse, read_periods, run_directory_load
from freshlake.plans.pipelines import listing_pipeline
from freshlake.session import read_input, scratch_path, stored
from freshlake.sources.sinks import read_daily_partitions, read_latest
from freshlake.specs import DIRECTORY_COLUMNS, DIRECTORY_SCHEMA

LISTING = "listing_landed"


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, LISTING)


def directory_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed listing record, cleansed and typed, with its load date."""
    return d.cleanse_directory(_listing(spark, tables_dir))


def duplicate_id_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date, ids held by more than one landed record, with their counts."""
    return d.duplicate_ids(_listing(spark, tables_dir))


def loaded_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """Run the directory load over every landed record, as one catch-up run, into a new
    warehouse folder: key check per date, history partitions, current-state upsert, report,
    run log."""
    warehouse = Warehouse(scratch_path(spark, "directory-load"))
    run_directory_load(spark, _listing(spark, tables_dir), warehouse)
    return warehouse


def directory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily history after all load dates, as the load job writes it: every accepted
    date's cleansed listing (``directory.directory_history_rows`` computes it without writing)."""
    warehouse = loaded_warehouse(spark, tables_dir)
    return read_daily_partitions(spark, warehouse.path("silver", "brewery_daily"), DIRECTORY_SCHEMA).select(
        *DIRECTORY_COLUMNS)


def directory_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state after upserting every accepted load in date order, as the load job leaves
    it (``directory.latest_per_id`` over ``accepted_records`` computes it without writing)."""
    warehouse = loaded_warehouse(spark, tables_dir)
    current = read_latest(spark, warehouse.path("silver", "brewery"), DIRECTORY_SCHEMA)
    if current is None:
        return spark.createDataFrame([], DIRECTORY_SCHEMA)
    return current.select(*DIRECTORY_COLUMNS)


def directory_type_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country by type crosstab of the latest accepted load date, as the load job replaces it."""
    warehouse = loaded_warehouse(spark, tables_dir)
    report = read_latest(spark, warehouse.path("gold", "country_type_report"))
    if report is None:
        return type_report_rows(spark, tables_dir)
    types = [c for c in report.columns if c not in ("country", "Total", "dat_ref_carga")]
    return order_by_total(report.select("country", "Total", *map(quoted, types), F.col("dat_ref_carga").cast("date")))


def quoted(name: str) -> str:
    """A column name as it must be written where dots would mean nested fields."""
    return "`" + name.replace("`", "``") + "`"


def directory_validity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods during which each listing stood unchanged, as the load job keeps them."""
    warehouse = Warehouse(scratch_path(spark, "directory-load"))
    run_directory_load(spark, _listing(spark, tables_dir), warehouse, keep_periods=True)
    periods = read_periods(spark, warehouse)
    return d.validity_periods(spark.createDataFrame([], DIRECTORY_SCHEMA)) if periods is None else periods


def load_outcomes(spark: SparkSession, runs: DataFrame, found: Extraction, warehouse: Warehouse) -> DataFrame:
    """How each day's directory run ended: regions asked and failed, records landed, and what the load made of them."""
    day = F.col("run_date")
    regions = lambda rows, name: rows.groupBy("run_date").agg(F.countDistinct("region").alias(name))
    landed = count_by(found.records.select(load_date_from_path("source_file").alias("run_date")), ["run_date"], "records")
    history = read_daily_partitions(spark, warehouse.path("silver", "brewery_daily"), DIRECTORY_SCHEMA)
    history = d.shape_columns(history, keep=["id", "country", d.LOAD_DATE], rename={d.LOAD_DATE: "run_date"})
    report = count_by(history.select("run_date", "country").distinct(), ["run_date"], "report_rows")
    first_seen = history.where("id IS NOT NULL").groupBy("id").agg(F.min("run_date").alias("run_date"))
    new = count_by(first_seen, ["run_date"], "new_listings")
    days = regions(runs, "regions")
    for part in (regions(runs.where("http_status = 200"), "answered"), regions(found.failures, "incomplete"), landed, report, new):
        days = days.join(part, "run_date", "left")
    days = stored(fill_zero(days, days.columns[1:]), "directory-days")
    days = days.join(running_aggregate(days, "run_date", "new_listings", F.trunc(day, "month"), "sum", "listings"), "run_date")
    status = F.when(F.col("records") == 0, "empty").when(F.col("report_rows") == 0, "rejected").otherwise("loaded")
    return days.select("run_date", "regions", (F.col("regions") - F.col("answered") + F.col("incomplete")).alias("failed_regions"),
                       "records", status.alias("status"), "new_listings", "listings", "report_rows")


def directory_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily directory run for every day the source was asked, from its page replies to the tables, with the
    outcome of each day."""
    runs, replies = (read_input(spark, tables_dir, t) for t in ("listing_runs", "listing_replies"))
    root = scratch_path(spark, "directory-refresh")
    found = listing_pipeline(spark, runs, replies, f"{root}/landing", f"{root}/tables")
    return load_outcomes(spark, runs, found, Warehouse(f"{root}/tables"))


def type_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest accepted load's crosstab computed in one plan, without writing."""
    rows = d.latest_load_rows(d.accepted_records(_listing(spark, tables_dir)))
    return category_report(rows, "country", "brewery_type", F.max(d.LOAD_DATE))


def country_type_crosstab_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country by type crosstab over the whole history (a listing counts once per accepted date),
    stamped with the latest accepted load date."""
    rows = d.accepted_records(_listing(spark, tables_dir)).select("country", "brewery_type", d.LOAD_DATE)
    latest = rows.agg(F.max(d.LOAD_DATE)).first()[0]
    return category_report(rows, "country", "brewery_type", latest)


def directory_upsert_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted load date: ids the current-state upsert updated, inserted and left untouched."""
    rows = d.accepted_records(_listing(spark, tables_dir)).select("id", d.LOAD_DATE)
    loads = rows.select(d.LOAD_DATE).distinct()
    out = upsert_metrics(rows, "id", d.LOAD_DATE, loads, F.trunc(F.col(d.LOAD_DATE), "month"))
    return out.select(d.LOAD_DATE, "updated", "inserted", "untouched")


def duplicate_candidates(records: DataFrame, least: float = 0.6) -> DataFrame:
    """Pairs of ids that are probably one place, from accepted ``records``: equal country and state, and names at
    least ``least`` similar. ``relisted`` tells whether the second id only appeared after the first was gone."""
    row = F.max_by(F.struct("name", "country", "state"), F.col(d.LOAD_DATE))
    seen = records.where("id IS NOT NULL").groupBy("id").agg(row.alias("r"), F.min(d.LOAD_DATE).alias("since"), F.max(d.LOAD_DATE).alias("until"))
    listings = stored(seen.select("id", "r.*", "since", "until"), "listings")
    side = lambda s: listings.select(*[F.col(c).alias(f"{c}_{s}") for c in ("id", "name", "since", "until")])
    pairs = similar_names(listings, ["country", "state"], least).join(side("a"), "id_a").join(side("b"), "id_b")
    one, other = ([F.col(f"{c}_{s}").alias(c) for c in ("id", "name", "since", "until")] for s in "ab")
    in_order = F.col("since_a") <= F.col("since_b")  # id_a is the lower id
    first, second = F.when(in_order, F.struct(*one)).otherwise(F.struct(*other)), F.when(in_order, F.struct(*other)).otherwise(F.struct(*one))
    pairs = pairs.select(first.alias("first"), second.alias("second"), "similarity")
    return pairs.select(F.col("first.id").alias("first_id"), F.col("second.id").alias("second_id"), F.col("first.name").alias("first_name"),
                        F.col("second.name").alias("second_name"), "similarity", (F.col("first.until") < F.col("second.since")).alias("relisted"))


def listing_duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that are probably one place under two ids, for review."""
    return duplicate_candidates(d.accepted_records(_listing(spark, tables_dir)))


def region_report(records: DataFrame) -> DataFrame:
    """Listings by country, state and city, with subtotals for each level and a grand total. ``level`` tells a
    subtotal from a missing value; ``located`` counts listings with a position, ``types`` the different types."""
    located = F.count(F.when((F.col("latitude") != 0) & (F.col("longitude") != 0), 1))
    totals = records.rollup("country", "state", "city").agg(
        F.grouping_id().alias("g"), F.count("*").alias("listings"), located.alias("located"), F.countDistinct("brewery_type").alias("types"))
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "city", 1, "state", 3, "country", 7, "all")]), F.col("g").cast("int"))
    return totals.where("listings > 0").select(level.alias("level"), "country", "state", "city", "listings", "located", "types")


def directory_region_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of the latest accepted load by region."""
    return region_report(d.latest_load_rows(d.accepted_records(_listing(spark, tables_dir))))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landed tables registered as views), used by the tests.
# ---------------------------------------------------------------------------------------------

# Title case: each space-separated word gets an upper first letter and lower rest; then spaces
# are trimmed and runs of spaces collapse.
_TITLE = (
    "regexp_replace(trim(list_aggregate(list_transform(string_split({c}, ' '), "
    "lambda w: upper(left(w, 1)) || lower(substr(w, 2))), 'string_agg', ' ')), ' +', ' ', 'g')"
)
_COORD = (
    "CASE WHEN TRY_CAST(replace({c}, ',', '.') AS DOUBLE) BETWEEN {lo} AND {hi} "
    "THEN TRY_CAST(replace({c}, ',', '.') AS DOUBLE) "
    "WHEN TRY_CAST(replace({c}, ',', '.') AS DOUBLE) IS NULL THEN NULL ELSE 0.0 END"
)
_LOAD_DATE = "CAST(try_strptime(regexp_extract(source_file, '_AT_([0-9]{4}_[0-9]{2}_[0-9]{2})', 1), '%Y_%m_%d') AS DATE)"

CLEANSED_LISTING_SQL = f"""
SELECT lower(trim(brewery_type)) AS brewery_type,
       {_TITLE.format(c='city')} AS city,
       {_TITLE.format(c='country')} AS country,
       id,
       {_COORD.format(c='latitude', lo=-90, hi=90)} AS latitude,
       {_COORD.format(c='longitude', lo=-180, hi=180)} AS longitude,
       {_TITLE.format(c='name')} AS name,
       phone, postal_code,
       {_TITLE.format(c='state')} AS state,
       {_TITLE.format(c='street')} AS street,
       website_url,
       concat_ws(' | ', address_1, address_2, address_3) AS address,
       {_LOAD_DATE} AS date_ref_carga
FROM listing_landed
"""

DIRECTORY_CLEANSE_SQL = CLEANSED_LISTING_SQL

DUPLICATE_ID_FINDINGS_SQL = f"""
SELECT {_LOAD_DATE} AS date_ref_carga, id, count(*) AS count
FROM listing_landed GROUP BY 1, 2 HAVING count(*) > 1
"""

ACCEPTED_LISTING_SQL = f"""
WITH cleansed AS ({CLEANSED_LISTING_SQL}),
rejected AS (SELECT DISTINCT date_ref_carga FROM ({DUPLICATE_ID_FINDINGS_SQL}))
SELECT * FROM cleansed
WHERE date_ref_carga IS NOT NULL
  AND date_ref_carga NOT IN (SELECT date_ref_carga FROM rejected WHERE date_ref_carga IS NOT NULL)
"""

DIRECTORY_HISTORY_SQL = ACCEPTED_LISTING_SQL

DIRECTORY_CURRENT_SQL = f"""
WITH accepted AS ({ACCEPTED_LISTING_SQL})
SELECT * FROM accepted WHERE id IS NOT NULL
QUALIFY date_ref_carga = max(date_ref_carga) OVER (PARTITION BY id)
UNION ALL
SELECT * FROM accepted WHERE id IS NULL
"""

DIRECTORY_UPSERT_METRICS_SQL = f"""
WITH accepted AS ({ACCEPTED_LISTING_SQL}),
loads AS (SELECT DISTINCT date_ref_carga FROM accepted),
ids AS (SELECT DISTINCT id, date_ref_carga FROM accepted WHERE id IS NOT NULL)
SELECT l.date_ref_carga,
       count(*) FILTER (WHERE s.id IS NOT NULL AND EXISTS (
           SELECT 1 FROM ids t WHERE t.id = s.id AND t.date_ref_carga < l.date_ref_carga)) AS updated,
       count(*) FILTER (WHERE s.id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM ids t WHERE t.id = s.id AND t.date_ref_carga < l.date_ref_carga)) AS inserted,
       (SELECT count(DISTINCT t.id) FROM ids t WHERE t.date_ref_carga < l.date_ref_carga
          AND t.id NOT IN (SELECT id FROM ids x WHERE x.date_ref_carga = l.date_ref_carga)) AS untouched
FROM loads l LEFT JOIN ids s ON s.date_ref_carga = l.date_ref_carga
GROUP BY l.date_ref_carga
"""

LISTING_TYPE_CHANGES_SQL = f"""
WITH accepted AS ({ACCEPTED_LISTING_SQL}),
prev AS (
  SELECT id, date_ref_carga, lag(date_ref_carga) OVER w AS previous_date,
         lag(brewery_type) OVER w AS old_type, brewery_type AS new_type,
         lag(name) OVER w AS old_name, name AS new_name
  FROM accepted WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY date_ref_carga))
SELECT * FROM prev
WHERE previous_date IS NOT NULL AND (old_type IS DISTINCT FROM new_type OR old_name IS DISTINCT FROM new_name)
"""

LISTING_DUPLICATE_CANDIDATES_SQL = f"""
WITH accepted AS (SELECT * FROM ({ACCEPTED_LISTING_SQL}) WHERE id IS NOT NULL),
seen AS (SELECT id, max_by({{'name': name, 'country': country, 'state': state}}, date_ref_carga) AS r,
                min(date_ref_carga) AS since, max(date_ref_carga) AS until FROM accepted GROUP BY id),
plain AS (SELECT id, r.name AS name, r.country AS country, r.state AS state, since, until,
                 trim(regexp_replace(lower(r.name), '[ \t]+', ' ', 'g')) AS p FROM seen),
named AS (SELECT *, list_distinct(list_transform(range(1, length(p) - 1), lambda i: p[i:i+2])) AS pieces
          FROM plain WHERE length(p) >= 3 AND country IS NOT NULL AND state IS NOT NULL),
pairs AS (SELECT a.id AS first_id, b.id AS second_id, a.name AS first_name, b.name AS second_name,
                 len(list_intersect(a.pieces, b.pieces)) AS shared, len(a.pieces) + len(b.pieces) AS pieces, a.until < b.since AS relisted
          FROM named a JOIN named b ON a.country = b.country AND a.state = b.state AND a.id <> b.id
           AND (a.since < b.since OR a.since = b.since AND a.id < b.id))
SELECT first_id, second_id, first_name, second_name, shared / (pieces - shared) AS similarity, relisted
FROM pairs WHERE shared / (pieces - shared) >= 0.6
"""

DIRECTORY_REGION_REPORT_SQL = f"""
WITH accepted AS ({ACCEPTED_LISTING_SQL}),
latest AS (SELECT * FROM accepted WHERE date_ref_carga = (SELECT max(date_ref_carga) FROM accepted))
SELECT CASE GROUPING(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       country, state, city, count(*) AS listings,
       count(*) FILTER (WHERE latitude <> 0 AND longitude <> 0) AS located, count(DISTINCT brewery_type) AS types
FROM latest GROUP BY ROLLUP (country, state, city) HAVING count(*) > 0
"""
