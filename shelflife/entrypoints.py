"""Ready-to-run jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding
``discarded_items.parquet`` (raw rows as landed), ``landing_files.parquet``
(the delivered files, as a binary-file listing) and ``published_items.parquet``
(the warehouse table as it stands), runs one job over the whole tables and
returns its result as a DataFrame.  Jobs that write keep their outputs in a
fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.operators import association as A
from shelflife.operators import baskets as B
from shelflife.operators import classify as CL
from shelflife.operators import cleaning as C
from shelflife.operators import dependencies as DP
from shelflife.operators import drift as DR
from shelflife.operators import history as H
from shelflife.operators import hot_spots as HS
from shelflife.operators import profiling as P
from shelflife.operators import quality as Q
from shelflife.operators import reports as R
from shelflife.operators import sketches as K
from shelflife.operators import spelling as SP
from shelflife.plans import dashboard as D
from shelflife.plans import dashboard_model as DM
from shelflife.plans import jobs as J
from shelflife.plans import refresh as RF
from shelflife.plans import summaries as SM
from shelflife.session import run_folder, unique_name
from shelflife.sources import clustered as CS
from shelflife.sources import landing as L
from shelflife.sources import tables as T
from shelflife.sources import versions as V
from shelflife.streaming import closing as CD
from shelflife.streaming import jobs as ST

RAW = "discarded_items"
LANDING = "landing_files"
PUBLISHED = "published_items"


def raw_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows as landed (``discarded_items``)."""
    return T.read_table(spark, data_dir, RAW)


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered files as a binary-file listing (``landing_files``)."""
    return T.read_table(spark, data_dir, LANDING)


def published_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table as it stands (``published_items``)."""
    return T.read_table(spark, data_dir, PUBLISHED)


def cleaned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows after the cleaning transform."""
    return C.clean_items(raw_items(spark, data_dir))


def profiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the categorical profiles look at: those passing the trimmed date check."""
    return C.filter_date_length_trimmed(raw_items(spark, data_dir))


# --- cleaning steps -------------------------------------------------------------


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without the columns the cleaning job does not carry (id, image_id, label_explanation)."""
    return C.drop_columns(raw_items(spark, data_dir))


def filter_date_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows passing the cleaning job's date check: both date strings exactly ten characters, untrimmed."""
    return C.filter_date_length(raw_items(spark, data_dir))


def filter_date_length_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows passing the profiles' date check: both dates ten characters once white space is stripped."""
    return profiled_rows(spark, data_dir)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows in the twelve declared fields and types; dates that are not real yyyy-MM-dd days are NULL."""
    return C.conform_schema(raw_items(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's id and both dates parsed, invalid values NULL, so date formats can be inspected."""
    return C.parse_dates(raw_items(spark, data_dir)).select(S.ID, *S.DATE_COLUMNS)


def parse_dates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict parse of the profiled rows: fails naming the first column holding an invalid date."""
    return C.parse_dates_strict(profiled_rows(spark, data_dir)).select(S.ID, *S.DATE_COLUMNS)


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's id with retailer type, food type and product title-cased as the cleaning job does it."""
    return C.title_case_columns(raw_items(spark, data_dir)).select(S.ID, *S.TITLE_CASED_COLUMNS)


def days_until_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row passing the date check: id, both dates and the days from collection to the label date."""
    raw = raw_items(spark, data_dir)
    parsed = C.parse_dates(C.filter_date_length(raw))
    return C.add_days_until_expiry(parsed).select(S.ID, *S.DATE_COLUMNS, S.DAYS_TO_EXPIRY)


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table: the rows the date check keeps, with parsed dates, title case and days to expiry."""
    return cleaned_items(spark, data_dir)


def rejection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows enter the date check, how many it keeps and how many it removes."""
    return C.rejection_audit(raw_items(spark, data_dir))


def date_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why date values fail, per date column: missing, wrong length, unparseable, or valid."""
    return C.date_rejection_reasons(raw_items(spark, data_dir))


def malformed_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw date value that does not parse, per column, with how often it occurs."""
    return C.malformed_date_values(raw_items(spark, data_dir))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets aside rows failing the date check with the reason, and cleans the rest."""
    root = run_folder(spark, "quarantine")
    J.quarantine_and_clean(raw_items(spark, data_dir), f"{root}/quarantine", f"{root}/processed")
    return spark.read.parquet(f"{root}/quarantine")


def process_raw_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job: writes the processed folder from the raw rows and returns it."""
    root = run_folder(spark, "process")
    processed, _ = J.process_raw_items(spark, f"{data_dir.rstrip('/')}/{RAW}.parquet", f"{root}/processed")
    return processed


def top_products_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most wasted products, cleaned straight from the raw rows."""
    return R.top_wasted_products(cleaned_items(spark, data_dir))


def harmonize_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table with one spelling per kind of store, kind of food and product."""
    return SP.harmonize_spellings(cleaned_items(spark, data_dir))


def dedupe_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows without those delivered again unchanged."""
    return C.drop_repeated_rows(raw_items(spark, data_dir))


# --- profiling ------------------------------------------------------------------


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and column types of the raw table and of the cleaned table."""
    raw = raw_items(spark, data_dir)
    return P.table_profile(raw, C.clean_items(raw))


def distinct_label_dates_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw label_date value, to see which date formats arrive."""
    return P.distinct_values(raw_items(spark, data_dir), S.LABEL_DATE)


def distinct_retailer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct store name among the profiled rows."""
    return P.distinct_values(profiled_rows(spark, data_dir), S.RETAILER_DETAIL)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per categorical column of the profiled rows."""
    return P.category_cardinality(profiled_rows(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with an id per value of each categorical column, ranked."""
    return P.category_counts(profiled_rows(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per value of each categorical column, ranked."""
    return P.category_shares(profiled_rows(spark, data_dir))


def share_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-plot labels 'count (pct%)' per value of each categorical column."""
    return P.share_labels(profiled_rows(spark, data_dir))


def profile_raw_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole categorical profile (cardinality, id counts, rows, shares, labels) in one pass."""
    return P.profile_categories(profiled_rows(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw rows by id, for a quick look at the landed data."""
    return P.preview(raw_items(spark, data_dir))


def food_detail_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products spelt in several ways that title-casing merges into one."""
    return P.case_variants(raw_items(spark, data_dir))


# --- dashboard reports on the warehouse table --------------------------------------


def top_wasted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most discarded items in the warehouse table."""
    return R.top_wasted_products(published_items(spark, data_dir))


def top_wasted_products_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products whose discarded items add up to the most dollars."""
    return R.top_wasted_products_by_value(published_items(spark, data_dir))


def waste_by_food_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and share per food type: which kind of food is wasted most."""
    return R.waste_by_food_type(published_items(spark, data_dir))


def waste_by_retailer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, share and dollar value per kind of store."""
    return R.waste_by_retailer_type(published_items(spark, data_dir))


def average_item_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average dollar value of a wasted item."""
    return R.average_item_value(published_items(spark, data_dir))


def value_by_food_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and average dollar value per food type, with how many items carry a value."""
    return R.value_by_food_type(published_items(spark, data_dir))


def expiry_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items thrown out before, on or after their label date (or unknown), with shares."""
    return R.expiry_timing(published_items(spark, data_dir))


def expiry_timing_by_food_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expiry timing broken down by food type."""
    return R.expiry_timing_by_food_type(published_items(spark, data_dir))


def expiry_timing_by_label_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expiry timing per label wording, with each wording's mean days to expiry."""
    return R.expiry_timing_by_label_type(published_items(spark, data_dir))


def expiry_timing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expiry timing per collection month."""
    return R.expiry_timing_by_month(published_items(spark, data_dir))


def expiry_timing_by_retailer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expiry timing per kind of store."""
    return R.expiry_timing_by_retailer_type(published_items(spark, data_dir))


def days_to_expiry_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per whole-day difference between collection and label date."""
    return R.days_to_expiry_histogram(published_items(spark, data_dir))


def mean_days_to_expiry_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: mean, smallest and largest days to expiry."""
    return R.mean_days_to_expiry_by_product(published_items(spark, data_dir))


def daily_collected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and dollar value per collection day, i.e. the size of each day partition."""
    return R.daily_collected_counts(published_items(spark, data_dir))


def monthly_waste_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and dollar value per collection month and food type."""
    return R.monthly_waste_trend(published_items(spark, data_dir))


def top_products_per_retailer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most wasted products within each kind of store."""
    return R.top_products_per_retailer_type(published_items(spark, data_dir))


def published_date_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per food type, items, value and mean days to expiry for the first quarter of 2024."""
    return R.published_date_range_summary(published_items(spark, data_dir))


def store_waste_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked by discarded items, with share and dollar value."""
    return R.store_waste_ranking(published_items(spark, data_dir))


def reconcile_published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection day, warehouse rows against rows the cleaning job makes: checks a load."""
    return R.reconcile_counts(published_items(spark, data_dir), cleaned_items(spark, data_dir))


# --- landing, publishing and merging ---------------------------------------------


def land_raw_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands every delivered zip archive's CSV rows as the raw zone and returns them."""
    raw_uri = f"{run_folder(spark, 'land-archives')}/raw"
    J.land_raw(landing_listing(spark, data_dir), raw_uri, kinds=(L.KIND_ZIP,))
    return T.read_raw(spark, raw_uri)


def land_raw_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands every delivered plain CSV file's rows as the raw zone and returns them."""
    raw_uri = f"{run_folder(spark, 'land-csv')}/raw"
    J.land_raw(landing_listing(spark, data_dir), raw_uri, kinds=(L.KIND_CSV,))
    return T.read_raw(spark, raw_uri)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: kind, CSV and other members, data records and header gaps."""
    return L.landing_file_audit(landing_listing(spark, data_dir))


def publish_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposes the stored processed rows in place as an external table and publishes them by day."""
    root = run_folder(spark, "publish")
    table = unique_name("food_waste")
    processed_uri = f"{data_dir.rstrip('/')}/{PUBLISHED}.parquet"
    return J.publish(spark, processed_uri, table, f"{root}/warehouse/{table}")


def publish_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the warehouse table by the cleaned raw rows in one step; returns both versions."""
    table = unique_name("food_waste")
    root = f"{run_folder(spark, 'publish-versions')}/{table}"
    numbers = [
        V.publish_version(spark, rows, table, root)
        for rows in (published_items(spark, data_dir), cleaned_items(spark, data_dir))
    ]
    old, new = [
        V.read_version(spark, table, n).select(F.lit(n).alias("version"), "*") for n in numbers
    ]
    return old.union(new)


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files to the published day-partitioned table, through every zone."""
    table = unique_name("food_waste")
    layout = J.Layout.under(run_folder(spark, "end-to-end"), table)
    published, _, _ = J.run_end_to_end(spark, landing_listing(spark, data_dir), layout)
    return published


def republish_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the stored warehouse rows, then replaces only the days a new cleaned batch touches."""
    root = run_folder(spark, "republish")
    table = unique_name("food_waste")
    T.publish_partitioned(spark, published_items(spark, data_dir), table, f"{root}/warehouse/{table}")
    return T.republish_days(spark, cleaned_items(spark, data_dir), table)


def upsert_raw_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the delivered rows into the raw table by id, newest delivery winning."""
    root = run_folder(spark, "upsert")
    return J.upsert_raw(
        spark,
        raw_items(spark, data_dir),
        landing_listing(spark, data_dir),
        f"{root}/delivered",
        f"{root}/raw",
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the delivered files into the raw table and updates only the warehouse days they change."""
    store = RF.Store(run_folder(spark, "refresh"), unique_name("food_waste"))
    RF.start_store(raw_items(spark, data_dir), store)
    return RF.refresh_warehouse(spark, landing_listing(spark, data_dir), store)


def refresh_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the delivered files and updates the stored summaries of the days they change."""
    root = run_folder(spark, "summaries")
    store = RF.Store(f"{root}/store", unique_name("food_waste"))
    RF.start_store(raw_items(spark, data_dir), store)
    SM.start_summaries(spark, store, f"{root}/summaries")
    return SM.refresh_summaries(spark, landing_listing(spark, data_dir), store, f"{root}/summaries")


def cluster_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the warehouse rows so that a lookup by store, product or day reads few files."""
    uri = run_folder(spark, "clustered")
    return CS.write_clustered(published_items(spark, data_dir), uri)


def raw_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each item across deliveries, with the time it was valid."""
    staging = f"{run_folder(spark, 'history')}/delivered"
    L.landed_records(landing_listing(spark, data_dir)).write.parquet(staging)
    return H.item_history(raw_items(spark, data_dir), spark.read.parquet(staging))


# --- approximate profiles -------------------------------------------------------------


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct values per categorical column."""
    return K.approx_category_cardinality(profiled_rows(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of an item's dollar value."""
    return K.approx_value_quantiles(published_items(spark, data_dir))


def approx_days_to_expiry_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to expiry per food type."""
    return K.approx_days_to_expiry_quantiles(published_items(spark, data_dir))


def approx_distinct_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products thrown out by each store."""
    return K.approx_distinct_products_per_store(published_items(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least one percent of items, found with bounded memory per task."""
    return K.approx_top_products(published_items(spark, data_dir))


# --- streaming ----------------------------------------------------------------------


def _stream_path(data_dir: str, table: str) -> str:
    """The path of a stored table, one file or a folder of files, for a stream to read.

    Streams take a plain path for a folder.  A pattern may also match a single file.
    """
    return f"{data_dir}/{table}.parque[t]"


def stream_land_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands delivered files as a restartable stream and returns the raw rows landed."""
    root = run_folder(spark, "stream-land")
    listing = ST.read_listing_stream(spark, _stream_path(data_dir, LANDING))
    ST.land_stream(listing, f"{root}/raw", f"{root}/checkpoint")
    return T.read_raw(spark, f"{root}/raw")


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table's files read as a stream of appended rows."""
    return ST.read_raw_stream(spark, _stream_path(data_dir, RAW))


def stream_clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans raw rows as a restartable stream into the processed folder and returns it."""
    root = run_folder(spark, "stream-clean")
    ST.clean_stream(_raw_stream(spark, data_dir), f"{root}/processed", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/processed").select(*S.PROCESSED_COLUMNS)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running items and value per day and food type, from a restartable stream."""
    root = run_folder(spark, "stream-daily")
    ST.daily_counts_stream(_raw_stream(spark, data_dir), f"{root}/result", f"{root}/checkpoint")
    return ST.read_latest(spark, f"{root}/result", ST.DAILY_SCHEMA)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current top ten products, kept by a restartable stream."""
    root = run_folder(spark, "stream-top")
    ST.top_products_stream(_raw_stream(spark, data_dir), f"{root}/result", f"{root}/checkpoint")
    return ST.read_latest(spark, f"{root}/result", ST.TOP_SCHEMA)


def stream_rejection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rows in, kept and rejected by the date check, from a restartable stream."""
    root = run_folder(spark, "stream-audit")
    ST.rejection_audit_stream(_raw_stream(spark, data_dir), f"{root}/result", f"{root}/checkpoint")
    return ST.read_latest(spark, f"{root}/result", ST.AUDIT_SCHEMA)


def stream_close_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals from a restartable stream that closes days after 30 days; later rows are set aside."""
    root = run_folder(spark, "stream-close")
    listing = ST.read_listing_stream(spark, _stream_path(data_dir, LANDING))
    CD.close_days_stream(listing, f"{root}/result", f"{root}/checkpoint")
    return CD.daily_totals(spark, f"{root}/result")


# --- dashboard, product families and food-type prediction -----------------------------


def reproduce_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the waste dashboard, recomputed in one pass over the warehouse table."""
    return D.reproduce_dashboard(published_items(spark, data_dir))


def build_dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the warehouse table as items with store, product and label dimensions, and joins them back."""
    uri = run_folder(spark, "dashboard-model")
    DM.build_dashboard_model(published_items(spark, data_dir), uri)
    return DM.read_dashboard_model(spark, uri)


def label_timing_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly labels, food type and store type relate to when items are thrown out."""
    return A.label_timing_association(published_items(spark, data_dir))


def product_family_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product families (all yogurts, all milks) ranked by items wasted."""
    return R.product_family_ranking(published_items(spark, data_dir))


def predict_food_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """A food type for every product, learnt from product names."""
    return CL.predict_food_type(cleaned_items(spark, data_dir))


# --- data quality --------------------------------------------------------------------


def delivery_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, how late it arrived relative to its rows' collection days."""
    return Q.delivery_lag_by_file(L.landed_records(landing_listing(spark, data_dir)))


def late_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection day, delivered rows that arrived more than 30 days late: days to reopen."""
    return Q.late_rows_by_day(L.landed_records(landing_listing(spark, data_dir)))


def repeated_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on several raw rows: exact re-deliveries versus ids reused by other items."""
    return Q.repeated_raw_rows(raw_items(spark, data_dir))


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered column's type as its values in all files show it."""
    return Q.infer_schema(L.delivered_values(landing_listing(spark, data_dir)))


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose pickup coordinates are missing, zero, swapped or fine."""
    return Q.coordinate_quality(raw_items(spark, data_dir))


def dollar_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose dollar value is missing, zero, negative, very high or fine."""
    return Q.dollar_value_quality(raw_items(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file and category column, whether its mix differs from all earlier deliveries."""
    return DR.delivery_drift(L.landed_records(landing_listing(spark, data_dir)))


# --- patterns in the warehouse table ----------------------------------------------------


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest sets of columns that identify a row or decide another column."""
    return DP.column_dependencies(published_items(spark, data_dir))


def products_wasted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that stores throw out together on the same day, against chance."""
    return B.products_wasted_together(published_items(spark, data_dir))


def pickup_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where discarded items pile up."""
    return HS.pickup_hot_spots(published_items(spark, data_dir))
