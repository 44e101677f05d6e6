"""Runnable jobs: each reads the tables it needs from a folder of tables and
returns the result as a DataFrame.

``data_dir`` holds one table per ``<name>.parquet`` (a file or a folder):
``weather_raw``, ``pollution_raw``, ``incidents_raw``, ``incident_messages``
and ``city_areas``. Jobs that export files, keep checkpoints or keep state
write below the session's shared folder (``spark.checkpoint.dir``), each run in
a new sub-folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityfeeds.operators.dedup import incident_survivors
from cityfeeds.plans import incidents as inc
from cityfeeds.plans import messages as msg
from cityfeeds.plans import incident_time, pollution_time, quality, reports
from cityfeeds.plans.board import situation_board
from cityfeeds.plans.city_config import city_config_check
from cityfeeds.plans.correlation import hourly_correlation
from cityfeeds.plans.durations import estimated_durations
from cityfeeds.plans.feeds import prepare_incidents, prepare_pollution, prepare_weather
from cityfeeds.plans.history import history_days, store_feeds
from cityfeeds.plans.hotspots import incident_hotspots
from cityfeeds.plans.pollution_model import pm25_weather_model
from cityfeeds.plans.recent import recent_incidents, recent_pollution, recent_traffic, recent_weather
from cityfeeds.plans.roads import road_delays
from cityfeeds.plans.screening import impossible_readings, without_impossible
from cityfeeds.plans.state import merge_incident_state
from cityfeeds.schemas import INCIDENT_KNOWN, struct_of
from cityfeeds.session import fresh_dir
from cityfeeds.sources import cities as city_files
from cityfeeds.sources import feeds, landing, sinks
from cityfeeds.streaming import incidents as st_incidents
from cityfeeds.streaming import join as st_join
from cityfeeds.streaming import pollution as st_pollution
from cityfeeds.streaming import recent as st_recent
from cityfeeds.streaming import sources as streaming_sources

# Arguments of the analyst scenario: one city, a two-day hourly window and a
# day range whose bounds are instants.
SCENARIO_CITIES = ["Halvarden"]
SCENARIO_HOURLY_START = "2025-10-01 18:30:00"
SCENARIO_HOURLY_END = "2025-10-03 00:00:00"
SCENARIO_DATE_CUTOFF_SQL = (
    "SELECT city, time, temperature_2m, rain, pm2_5, co, o3 FROM WeatherAndPollutionData "
    "WHERE unix_seconds(time) <= 86400L * unix_date(CAST('2025-10-02 11:30:00' AS DATE))"
)
SCENARIO_INCIDENT_START = "2025-10-01 00:00:00"
SCENARIO_INCIDENT_END = "2025-10-15 00:00:00"
SCENARIO_DAY_START = "2025-10-01 08:30:00"
SCENARIO_DAY_END = "2025-10-04 00:00:00"
SCENARIO_WEATHER_MEASURES = ["temperature_2m", "soil_moisture_0_1cm"]
SCENARIO_POLLUTION_MEASURES = ["pm10", "pm2_5", "co", "aqi"]
RECENT_AS_OF = "2025-11-30 12:00:00"

# Weather measures that are meaningful to add up over a day (directions and
# weather codes are not).
WEATHER_SUM_MEASURES = [
    "temperature_2m", "relative_humidity_2m", "rain", "snowfall", "wind_speed_10m", "soil_moisture_0_1cm",
]


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_weather(spark, feeds.table_path(data_dir, "weather_raw"))


def _pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_pollution(spark, feeds.table_path(data_dir, "pollution_raw"))


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_incidents(spark, feeds.table_path(data_dir, "incidents_raw"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_messages(spark, feeds.table_path(data_dir, "incident_messages"))


def _cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_city_areas(spark, feeds.table_path(data_dir, "city_areas"))


def _publish_and_export(spark: SparkSession, df: DataFrame, view: str, name: str) -> DataFrame:
    """Register the report as a view and export it as a CSV folder.

    For small reports only: the result is persisted, so the export and the
    caller's read share one computation.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    sinks.publish_view(df, view)
    sinks.export_csv(df, fresh_dir(spark, f"exports/{name}"))
    return df


# ---- loaders ---------------------------------------------------------------

def load_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather with declared types, metadata dropped, slot time and day derived."""
    return prepare_weather(_weather(spark, data_dir))


def load_pollution_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollution with declared types, sample time, half-past anchor and UTC day."""
    return prepare_pollution(_pollution(spark, data_dir)).drop("lon", "lat")


def load_incident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident records with declared types and their category label."""
    return prepare_incidents(_incidents(spark, data_dir))


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured city centres and boxes, with a centre-inside-box check."""
    return quality.city_dimension(_cities(spark, data_dir))


# ---- weather and pollution by hour ----------------------------------------------

def weather_pollution_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """All weather-pollution pairs by city and hour; published and exported."""
    df = reports.weather_pollution_hourly(_weather(spark, data_dir), _pollution(spark, data_dir))
    sinks.export_csv(df, fresh_dir(spark, "exports/weather_pollution_hourly"))
    return sinks.publish_view(df, reports.VIEW_WEATHER_POLLUTION)


def weather_pollution_hourly_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly pairs of the scenario's city and window; published as a view."""
    df = reports.weather_pollution_hourly(
        _weather(spark, data_dir), _pollution(spark, data_dir),
        cities=SCENARIO_CITIES, start=SCENARIO_HOURLY_START, end=SCENARIO_HOURLY_END,
    )
    return sinks.publish_view(df, reports.VIEW_WEATHER_POLLUTION)


def weather_pollution_date_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst SQL over the filtered hourly view, up to a date cut from a timestamp text."""
    weather_pollution_hourly_filtered(spark, data_dir)
    return spark.sql(SCENARIO_DATE_CUTOFF_SQL)


def weather_pollution_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty hourly pairs in a total order (city, time, timestamp, then the rest)."""
    df = reports.weather_pollution_hourly(_weather(spark, data_dir), _pollution(spark, data_dir))
    order = ["city", "time", "timestamp"] + [c for c in df.columns if c not in ("city", "time", "timestamp")]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(20)


def weather_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each weather measure with each pollution measure, per city."""
    return hourly_correlation(_weather(spark, data_dir), _pollution(spark, data_dir))


def pm25_from_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, a linear model of PM2.5 by the weather of the hour, with its error on held-out days."""
    return pm25_weather_model(_weather(spark, data_dir), _pollution(spark, data_dir))


# ---- incident category counts ----------------------------------------------

def incident_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct incidents per city and category over all reports; published and exported."""
    df = reports.incident_category_counts(_incidents(spark, data_dir))
    return _publish_and_export(spark, df, reports.VIEW_INCIDENT_COUNTS, "incident_category_counts")


def incident_category_counts_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct incidents per city and category for the scenario's city and start range."""
    df = reports.incident_category_counts(
        _incidents(spark, data_dir), cities=SCENARIO_CITIES,
        start=SCENARIO_INCIDENT_START, end=SCENARIO_INCIDENT_END,
    )
    return _publish_and_export(spark, df, reports.VIEW_INCIDENT_COUNTS, "incident_category_counts_filtered")


def incident_first_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving report of every incident id."""
    return incident_survivors(_incidents(spark, data_dir))


def incident_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per raw category code with the strict label lookup."""
    return inc.category_lookup_report(_incidents(spark, data_dir))


# ---- daily aggregates ---------------------------------------------------------

def _daily_weather(spark, data_dir, how, measures=None):
    df = reports.daily_weather(_weather(spark, data_dir), measures, how=how)
    return _publish_and_export(spark, df, reports.VIEW_DAILY_WEATHER, f"daily_weather_{how}")


def _daily_pollution(spark, data_dir, how):
    df = reports.daily_pollution(_pollution(spark, data_dir), how=how)
    return _publish_and_export(spark, df, reports.VIEW_DAILY_POLLUTION, f"daily_pollution_{how}")


def daily_weather_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sums of the additive weather measures; published and exported."""
    return _daily_weather(spark, data_dir, "sum", WEATHER_SUM_MEASURES)


def daily_weather_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of the weather measures; published and exported."""
    return _daily_weather(spark, data_dir, "mean")


def daily_weather_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maxima of the weather measures; published and exported."""
    return _daily_weather(spark, data_dir, "max")


def daily_pollution_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of the pollution measures; published and exported."""
    return _daily_pollution(spark, data_dir, "mean")


def daily_pollution_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sums of the pollution measures; published and exported."""
    return _daily_pollution(spark, data_dir, "sum")


def daily_pollution_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maxima of the pollution measures; published and exported."""
    return _daily_pollution(spark, data_dir, "max")


def daily_weather_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows with their day, rounded, unaggregated."""
    return reports.daily_weather(_weather(spark, data_dir), how=None)


def daily_pollution_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollution rows with their day, rounded, unaggregated."""
    return reports.daily_pollution(_pollution(spark, data_dir), how=None)


def daily_weather_mean_ranged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather means of the scenario's measures over its instant-bounded day range."""
    return reports.daily_weather(
        _weather(spark, data_dir), SCENARIO_WEATHER_MEASURES,
        start=SCENARIO_DAY_START, end=SCENARIO_DAY_END, how="mean",
    )


def daily_pollution_mean_ranged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pollution means of the scenario's measures and city over its day range."""
    return reports.daily_pollution(
        _pollution(spark, data_dir), SCENARIO_POLLUTION_MEASURES, cities=SCENARIO_CITIES,
        start=SCENARIO_DAY_START, end=SCENARIO_DAY_END, how="mean",
    )


def daily_weather_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather and pollution side by side per city and day."""
    return reports.daily_weather_pollution(_weather(spark, data_dir), _pollution(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of time in which a city's PM2.5 stayed above the health guideline."""
    return pollution_time.pollution_episodes(_pollution(spark, data_dir))


def pollution_rolling_24h_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pollution of each city over the 24 hours before every sample."""
    return pollution_time.rolling_means(_pollution(spark, data_dir))


# ---- incident analytics --------------------------------------------------------

def incidents_daily_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct incidents per city, start day and category."""
    return inc.daily_by_category(_incidents(spark, data_dir))


def hourly_incident_starts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct incidents starting in each UTC hour per city."""
    return inc.hourly_starts(_incidents(spark, data_dir))


def incident_durations_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident durations (start to expected end) per category."""
    return inc.durations_by_category(_incidents(spark, data_dir))


def incidents_with_start_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident with its city's weather at half past its start hour."""
    return inc.with_start_weather(_incidents(spark, data_dir), _weather(spark, data_dir))


def incident_last_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident with the last weather its city reported before it started."""
    return incident_time.with_last_weather(_incidents(spark, data_dir), _weather(spark, data_dir))


def running_incidents_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents running at once in each city, at every moment at which that changes."""
    return incident_time.running_incidents(_incidents(spark, data_dir))


def incident_rates_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of each category per observed hour of each weather code."""
    return inc.rates_by_weather(_incidents(spark, data_dir), _weather(spark, data_dir))


def pollution_by_incident_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pollution of a city's hours by how many incidents start in them."""
    return inc.pollution_by_load(_incidents(spark, data_dir), _pollution(spark, data_dir))


def incident_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to eight places per city around which incidents gather."""
    return incident_hotspots(_incidents(spark, data_dir))


def incident_duration_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known and estimated duration of each incident."""
    return estimated_durations(_incidents(spark, data_dir))


def road_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and their delays per city and road."""
    return road_delays(_messages(spark, data_dir))


def incidents_in_city_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident points paired with every city box containing them."""
    return inc.in_city_boxes(_incidents(spark, data_dir), _cities(spark, data_dir))


def incident_box_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tagged city, reports whose point lies outside the city's own box."""
    return inc.box_mismatch(_incidents(spark, data_dir), _cities(spark, data_dir))


def approx_distinct_incidents_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct incidents per city."""
    return inc.approx_distinct_by_city(_incidents(spark, data_dir))


def approx_daily_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile of PM2.5 per city."""
    return reports.daily_quantiles(_pollution(spark, data_dir), "pm2_5")


# ---- feed health ---------------------------------------------------------------

def feed_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in each landed feed."""
    return quality.repeat_counts({
        "weather_raw": _weather(spark, data_dir),
        "pollution_raw": _pollution(spark, data_dir),
        "incidents_raw": _incidents(spark, data_dir),
        "incident_messages": _messages(spark, data_dir),
    })


def screen_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible readings of both measured feeds, which are also written without them."""
    weather, pollution = _weather(spark, data_dir), _pollution(spark, data_dir)
    root = fresh_dir(spark, "screened")
    without_impossible(weather).write.parquet(feeds.table_path(root, "weather_raw"))
    without_impossible(pollution).write.parquet(feeds.table_path(root, "pollution_raw"))
    return impossible_readings(weather, pollution)


def check_city_files(spark: SparkSession, data_dir: str, centres_file: str, boxes_file: str) -> DataFrame:
    """Cities of the two JSON city files and the three feeds, with how often each occurs where."""
    return city_config_check(
        city_files.read_city_centres(spark, centres_file), city_files.read_city_boxes(spark, boxes_file),
        _weather(spark, data_dir), _pollution(spark, data_dir), _incidents(spark, data_dir),
    )


def weather_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather coverage per configured city."""
    return quality.weather_coverage(_cities(spark, data_dir), _weather(spark, data_dir))


def store_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed feeds by day in a new history; returns its rows and cities per day."""
    root = fresh_dir(spark, "tables/feed_history")
    store_feeds(spark, root, data_dir, _weather(spark, data_dir), _pollution(spark, data_dir), _incidents(spark, data_dir))
    return history_days(spark, root)


# ---- incident messages ---------------------------------------------------------

def normalize_incident_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted incident messages as records.

    Both kinds are written below ``accepted=true`` and ``accepted=false``; only
    rejects keep their payload.
    """
    messages = _messages(spark, data_dir)
    accepted = F.col("reason").isNull()
    payload = F.when(~accepted, F.col("payload"))
    classified = msg.classify_messages(messages).withColumns({"payload": payload, "accepted": accepted})
    out = fresh_dir(spark, "incident_messages")
    classified.write.partitionBy("accepted").parquet(out)
    return spark.read.schema(classified.schema).parquet(out).where("accepted").select("msg_seq", *msg.RECORD_COLUMNS)


def incident_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident messages that cannot be normalised, with the reason."""
    return msg.rejected_messages(_messages(spark, data_dir))


def land_message_files(spark: SparkSession, landing_path: str, feed_dir: str, *, whole_files: bool = False) -> DataFrame:
    """Append the messages of new text files to the incident feed of ``feed_dir``.

    Run it again whenever files have arrived: a checkpoint in ``feed_dir`` knows the
    files taken in before. Rejected lines go to ``incident_rejects`` with their text.
    Returns the whole feed.
    """
    lines = landing.message_file_stream(spark, landing_path, whole_files=whole_files)
    feed = feeds.table_path(feed_dir, "incidents_raw")
    st_incidents.start_normalize(lines, feed, f"{feed_dir}/incident_rejects", f"{feed_dir}/checkpoints").await_all()
    return feeds.read_incidents(spark, feed)


def export_incident_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised records written as JSON lines (nulls kept) and read back."""
    records = msg.normalize_messages(_messages(spark, data_dir), keep=())
    out = fresh_dir(spark, "exports/incident_records_json")
    sinks.export_json_lines(records, out)
    return spark.read.schema(struct_of(INCIDENT_KNOWN)).json(out)


def incident_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, how long after an incident's start its messages arrive."""
    return msg.delivery_lag(_messages(spark, data_dir))


def incident_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident's report history from its messages."""
    return msg.report_history(_messages(spark, data_dir))


def incident_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report that changed its incident's category or magnitude."""
    recs = msg.normalize_messages(_messages(spark, data_dir), keep=("msg_seq", "received_at"))
    out = fresh_dir(spark, "incident_reports")  # written once, so that messages are parsed once
    recs.write.parquet(out)
    return inc.state_changes(spark.read.schema(recs.schema).parquet(out))


# ---- recent-data window --------------------------------------------------------

def recent_weather_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows of the last day before the reference instant."""
    return recent_weather(_weather(spark, data_dir), RECENT_AS_OF)


def recent_pollution_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollution samples of the last day before the reference instant."""
    return recent_pollution(_pollution(spark, data_dir), RECENT_AS_OF)


def recent_incidents_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident reports that started in the last day before the reference instant."""
    return recent_incidents(_incidents(spark, data_dir), RECENT_AS_OF)


def recent_traffic_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last day of all three feeds as one sparse table."""
    return recent_traffic(
        _weather(spark, data_dir), _pollution(spark, data_dir), _incidents(spark, data_dir), RECENT_AS_OF
    )


def city_situation_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per configured city with its newest weather, air quality and running incidents."""
    return situation_board(
        _cities(spark, data_dir), _weather(spark, data_dir), _pollution(spark, data_dir), _incidents(spark, data_dir), RECENT_AS_OF
    )


# ---- streams -----------------------------------------------------------------
# Each stream job runs its query over everything landed so far (available-now
# trigger) with a fresh checkpoint, then returns the sink's contents. Run the
# ``cityfeeds.streaming`` starters directly to keep a query alive or to resume
# from an existing checkpoint.

def _landing(data_dir: str, name: str) -> str:
    """A pattern that only this table matches; a stream takes a single file only by pattern."""
    path = feeds.table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_normalize_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident messages normalised by a stream into exactly-once file sinks."""
    root = fresh_dir(spark, "streams/normalize_incidents")
    src = streaming_sources.message_stream(spark, _landing(data_dir, "incident_messages"))
    st_incidents.start_normalize(src, f"{root}/accepted", f"{root}/rejected", f"{root}/checkpoints").await_all()
    return spark.read.parquet(f"{root}/accepted")


def stream_incident_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-incident counts per city and category over all messages that a stream took in."""
    root = fresh_dir(spark, "streams/incident_category_counts")
    src = streaming_sources.message_stream(spark, _landing(data_dir, "incident_messages"))
    st_incidents.start_category_counts(src, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    counts = st_incidents.current_category_counts(spark, f"{root}/table")
    return _publish_and_export(spark, counts, "CurrentIncidentCounts", "stream_incident_category_counts")


def stream_daily_pollution_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pollution means maintained by a stream, late samples included."""
    root = fresh_dir(spark, "streams/daily_pollution_mean")
    src = streaming_sources.pollution_stream(spark, _landing(data_dir, "pollution_raw"))
    st_pollution.start_daily_mean(src, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return st_pollution.current_daily_mean(spark, f"{root}/table")


def stream_weather_pollution_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-pollution hourly pairs joined as both feeds arrive."""
    root = fresh_dir(spark, "streams/weather_pollution_join")
    w = streaming_sources.weather_stream(spark, _landing(data_dir, "weather_raw"))
    p = streaming_sources.pollution_stream(spark, _landing(data_dir, "pollution_raw"))
    st_join.start_hourly_join(w, p, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return st_join.read_pairs(spark, f"{root}/table")


def stream_recent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-feed recent-data table fed by a stream; the last day before the newest row."""
    root = fresh_dir(spark, "streams/recent_traffic")
    w = streaming_sources.weather_stream(spark, _landing(data_dir, "weather_raw"))
    p = streaming_sources.pollution_stream(spark, _landing(data_dir, "pollution_raw"))
    i = streaming_sources.incident_stream(spark, _landing(data_dir, "incidents_raw"))
    st_recent.start_recent_store(w, p, i, f"{root}/store", f"{root}/checkpoint").awaitTermination()
    return st_recent.read_recent(spark, f"{root}/store")


# ---- publication ---------------------------------------------------------------

def publish_result_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four reports as session views; returns each view's row count."""
    w, p, i = _weather(spark, data_dir), _pollution(spark, data_dir), _incidents(spark, data_dir)
    sinks.publish_view(reports.weather_pollution_hourly(w, p), reports.VIEW_WEATHER_POLLUTION)
    sinks.publish_view(reports.incident_category_counts(i), reports.VIEW_INCIDENT_COUNTS)
    sinks.publish_view(reports.daily_weather(w), reports.VIEW_DAILY_WEATHER)
    sinks.publish_view(reports.daily_pollution(p), reports.VIEW_DAILY_POLLUTION)
    views = [reports.VIEW_WEATHER_POLLUTION, reports.VIEW_INCIDENT_COUNTS, reports.VIEW_DAILY_WEATHER,
             reports.VIEW_DAILY_POLLUTION]
    return spark.sql(" UNION ALL ".join(f"SELECT '{v}' AS view, count(*) AS rows FROM {v}" for v in views))


def demo_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four reports with the scenario's arguments, query each through SQL,
    show it, and export it as a CSV folder. Returns one row per report with the
    SQL result's row count and export folder."""
    w, p, i = _weather(spark, data_dir), _pollution(spark, data_dir), _incidents(spark, data_dir)
    sinks.publish_view(reports.weather_pollution_hourly(
        w, p, cities=SCENARIO_CITIES, start=SCENARIO_HOURLY_START, end=SCENARIO_HOURLY_END),
        reports.VIEW_WEATHER_POLLUTION)
    sinks.publish_view(reports.incident_category_counts(i, cities=SCENARIO_CITIES), reports.VIEW_INCIDENT_COUNTS)
    sinks.publish_view(reports.daily_weather(
        w, SCENARIO_WEATHER_MEASURES, start=SCENARIO_DAY_START, end=SCENARIO_DAY_END, how="mean"),
        reports.VIEW_DAILY_WEATHER)
    sinks.publish_view(reports.daily_pollution(
        p, SCENARIO_POLLUTION_MEASURES, cities=SCENARIO_CITIES, start=SCENARIO_DAY_START, end=SCENARIO_DAY_END),
        reports.VIEW_DAILY_POLLUTION)
    city_list = ", ".join(f"'{c}'" for c in SCENARIO_CITIES)
    statements = {
        reports.VIEW_WEATHER_POLLUTION: SCENARIO_DATE_CUTOFF_SQL,
        reports.VIEW_INCIDENT_COUNTS: f"SELECT * FROM {reports.VIEW_INCIDENT_COUNTS}",
        reports.VIEW_DAILY_WEATHER: f"SELECT * FROM {reports.VIEW_DAILY_WEATHER} WHERE city IN ({city_list})",
        reports.VIEW_DAILY_POLLUTION: f"SELECT * FROM {reports.VIEW_DAILY_POLLUTION}",
    }
    root = fresh_dir(spark, "exports/demo")
    summary = []
    for view, sql in statements.items():
        result = spark.sql(sql)
        result.show()
        folder = f"{root}/{view}"
        sinks.export_csv(spark.table(view), folder)
        summary.append(result.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(view).alias("report"), F.lit(folder).alias("export"), "rows"))
    return reduce(DataFrame.unionByName, summary)


def upsert_incident_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all incident messages into a fresh incident state table keyed by id."""
    root = fresh_dir(spark, "tables/incident_state")
    return merge_incident_state(spark, _messages(spark, data_dir), root)


def weather_pollution_pairs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the hourly weather-pollution join per city and day, from pre-aggregated counts."""
    return reports.hourly_pairs_by_day(_weather(spark, data_dir), _pollution(spark, data_dir))
