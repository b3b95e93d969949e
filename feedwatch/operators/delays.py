"""Delay statistics of stop-time updates per route or stop, and latest estimates.

All statistics are combinable aggregates (count, sum, max, sketches), so
Spark computes them partially on the map side before the shuffle: a route
holding a tenth of all rows costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import percent, round_ratio
from ..functions.text import is_space_blank, not_space_blank
from ..functions.times import wall_clock_micros
from ..functions.windows import latest_before, split_window

LATE_SECONDS = 300
MIN_SAMPLE = 10


def _late(c: str, limit: int) -> F.Column:
    return F.count_if(F.col(c) > F.lit(limit))


def delay_sums(updates: DataFrame, key: str, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per non-blank key: counts, exact sums and maxima of the delays."""
    return (updates.filter(not_space_blank(F.col(key)))
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("stop_update_count"),
                 F.count("arrival_delay_seconds").alias("_n_arr"),
                 F.sum("arrival_delay_seconds").alias("_sum_arr"),
                 F.count("departure_delay_seconds").alias("_n_dep"),
                 F.sum("departure_delay_seconds").alias("_sum_dep"),
                 F.max("arrival_delay_seconds").alias("max_arrival_delay_seconds"),
                 F.max("departure_delay_seconds").alias("max_departure_delay_seconds"),
                 _late("arrival_delay_seconds", late_seconds).alias("arrivals_over_5_mins_late"),
                 _late("departure_delay_seconds", late_seconds)
                 .alias("departures_over_5_mins_late")))


def _mean(sum_col: str, n_col: str) -> F.Column:
    return F.when(F.col(n_col) > 0, F.col(sum_col).cast("double") / F.col(n_col))


def delay_stats(sums: DataFrame, key: str, count_name: str = "stop_update_count") -> DataFrame:
    return sums.select(
        key, F.col("stop_update_count").alias(count_name),
        _mean("_sum_arr", "_n_arr").alias("avg_arrival_delay_seconds"),
        _mean("_sum_dep", "_n_dep").alias("avg_departure_delay_seconds"),
        "max_arrival_delay_seconds", "max_departure_delay_seconds",
        "arrivals_over_5_mins_late", "departures_over_5_mins_late")


def delay_by_route(updates: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per route over all polls: update count, mean and maximum delays, late counts."""
    return delay_stats(delay_sums(updates, "route_id", late_seconds), "route_id")


def delay_by_stop(updates: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per stop over all polls: the same figures as delay_by_route."""
    return delay_stats(delay_sums(updates, "stop_id", late_seconds), "stop_id")


def _delay_rank(sums: DataFrame, key: str, min_sample: int) -> DataFrame:
    n_arr, n_dep = F.col("_n_arr"), F.col("_n_dep")
    return (sums.filter(F.col("stop_update_count") >= min_sample)
            .select(key, "stop_update_count",
                    round_ratio(F.col("_sum_arr"), n_arr).alias("avg_arrival_delay_seconds"),
                    round_ratio(F.col("_sum_arr"), n_arr * 60).alias("avg_arrival_delay_minutes"),
                    round_ratio(F.col("_sum_dep"), n_dep).alias("avg_departure_delay_seconds"),
                    round_ratio(F.col("_sum_dep"), n_dep * 60)
                    .alias("avg_departure_delay_minutes"),
                    "max_arrival_delay_seconds", "max_departure_delay_seconds",
                    "arrivals_over_5_mins_late", "departures_over_5_mins_late"))


def route_delay_rank(updates: DataFrame, min_sample: int = MIN_SAMPLE,
                     late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Routes with at least ``min_sample`` updates; means exactly rounded in seconds and minutes."""
    return _delay_rank(delay_sums(updates, "route_id", late_seconds), "route_id", min_sample)


def stop_delay_rank(updates: DataFrame, min_sample: int = MIN_SAMPLE,
                    late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Stops with at least ``min_sample`` updates; means exactly rounded."""
    return _delay_rank(delay_sums(updates, "stop_id", late_seconds), "stop_id", min_sample)


def trip_quality_flags(updates: DataFrame) -> DataFrame:
    """Per poll with rows: updates missing trip, route or stop ids, and the missing-trip percent."""
    def flagged(c: str) -> F.Column:
        return F.count_if(is_space_blank(F.col(c)))
    return (updates.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("total_trip_update_rows"),
                 flagged("trip_id").alias("missing_trip_id_rows"),
                 flagged("route_id").alias("missing_route_id_rows"),
                 flagged("stop_id").alias("missing_stop_id_rows"))
            .withColumn("missing_trip_id_percent",
                        percent(F.col("missing_trip_id_rows"), F.col("total_trip_update_rows"))))


def route_delay_percentiles(updates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per route (rank error 1/accuracy)."""
    pct = F.percentile_approx("arrival_delay_seconds", [0.5, 0.9], accuracy)
    return (updates.filter(not_space_blank(F.col("route_id")))
            .groupBy("route_id")
            .agg(F.count("arrival_delay_seconds").alias("n_arrivals"), pct.alias("_p"))
            .select("route_id", "n_arrivals",
                    F.col("_p")[0].cast("int").alias("p50_arrival_delay_seconds"),
                    F.col("_p")[1].cast("int").alias("p90_arrival_delay_seconds")))


def approx_distinct_trips_per_route(updates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (route, service date): exact update count and a HyperLogLog++ count of distinct trips."""
    return (updates.filter(not_space_blank(F.col("route_id")) & not_space_blank(F.col("trip_id")))
            .groupBy("route_id", "start_date")
            .agg(F.count(F.lit(1)).alias("stop_updates"),
                 F.approx_count_distinct("trip_id", rsd).alias("distinct_trips")))


# Latest estimate per (trip, service date, stop).  The state row keeps the
# most recent poll's values; ordering is by (batch_time, batch_id,
# trip_update_id), so merging polls in any order gives the same state.
ESTIMATE_KEY = ["trip_id", "start_date", "stop_id"]
ESTIMATE_ORDER = ["batch_time", "batch_id", "trip_update_id"]
ESTIMATE_VALUES = ["route_id", "stop_sequence", "arrival_delay_seconds", "arrival_time_utc",
                   "departure_delay_seconds", "departure_time_utc"]
ESTIMATE_COLUMNS = ESTIMATE_KEY + ESTIMATE_VALUES + ["batch_id", "batch_time",
                                                     "trip_update_id", "polls_seen"]


def estimate_rows(updates: DataFrame) -> DataFrame:
    """Stop-time updates as one-poll estimate rows (polls_seen 1), blank trips and stops left out."""
    return (updates.filter(not_space_blank(F.col("trip_id")) & not_space_blank(F.col("stop_id")))
            .select(*ESTIMATE_KEY, *ESTIMATE_VALUES, "batch_id", "batch_time", "trip_update_id",
                    F.lit(1).cast("bigint").alias("polls_seen")))


def merge_estimates(*states: DataFrame) -> DataFrame:
    """Combine estimate rows keyed by trip, date and stop: latest row wins, polls_seen adds up.

    ``max`` over a struct ordered (batch_time, batch_id, trip_update_id) is a
    combinable aggregate, so the merge is order-independent and partial.
    """
    rows = states[0]
    for s in states[1:]:
        rows = rows.unionByName(s)
    latest = F.max(F.struct(*ESTIMATE_ORDER, *ESTIMATE_VALUES)).alias("_latest")
    return (rows.groupBy(*ESTIMATE_KEY)
            .agg(latest, F.sum("polls_seen").alias("polls_seen"))
            .select(*ESTIMATE_KEY, *[F.col("_latest")[c].alias(c) for c in ESTIMATE_VALUES],
                    *[F.col("_latest")[c].alias(c) for c in ESTIMATE_ORDER], "polls_seen")
            .select(*ESTIMATE_COLUMNS))


def latest_stop_estimates(updates: DataFrame) -> DataFrame:
    """One row per (trip, service date, stop): the update of the most recent poll reporting it."""
    return merge_estimates(estimate_rows(updates))


def route_delay_latest_estimates(updates: DataFrame,
                                 late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Route delay figures counting each trip stop once, at its latest estimate."""
    return delay_stats(delay_sums(latest_stop_estimates(updates), "route_id", late_seconds),
                        "route_id", count_name="stop_count")


def route_delay_by_hour(updates: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per route and local hour of the poll: update count, mean delays and late counts.

    Separates peak-hour lateness from off-peak; like delay_by_route, every
    poll's report of a stop counts.
    """
    hourly = updates.withColumn("poll_hour", F.hour("batch_time"))
    sums = (hourly.filter(not_space_blank(F.col("route_id")))
            .groupBy("route_id", "poll_hour")
            .agg(F.count(F.lit(1)).alias("stop_update_count"),
                 F.avg("arrival_delay_seconds").alias("avg_arrival_delay_seconds"),
                 F.avg("departure_delay_seconds").alias("avg_departure_delay_seconds"),
                 _late("arrival_delay_seconds", late_seconds).alias("arrivals_over_5_mins_late"),
                 _late("departure_delay_seconds", late_seconds)
                 .alias("departures_over_5_mins_late")))
    return sums


def _predictions(updates: DataFrame) -> DataFrame:
    """Updates that predict an arrival: with trip, route, stop, poll time and arrival time."""
    return updates.where(not_space_blank(F.col("trip_id")) & not_space_blank(F.col("route_id"))
                         & not_space_blank(F.col("stop_id")) & F.col("batch_time").isNotNull()
                         & (F.col("arrival_time_utc") > 0))


def _poll_seconds(batch_time: F.Column) -> F.Column:
    return F.floor(wall_clock_micros(batch_time) / 1_000_000)


def past_arrivals(updates: DataFrame) -> DataFrame:
    """One row per trip, service date and stop: its final estimate, if that lies before the latest poll."""
    order = ["batch_time", "batch_id", "trip_update_id"]
    kept = ["route_id", "arrival_time_utc", "arrival_delay_seconds", "stop_sequence"]
    latest = updates.agg(_poll_seconds(F.max("batch_time")).alias("latest"))
    return (_predictions(updates).groupBy("trip_id", "start_date", "stop_id")
            .agg(F.max(F.struct(*order, *kept)).alias("final"))
            .join(F.broadcast(latest), F.col("final.arrival_time_utc") <= F.col("latest"))
            .select("trip_id", "start_date", "stop_id", "final.trip_update_id", *(f"final.{c}" for c in kept)))


def headway_regularity(updates: DataFrame) -> DataFrame:
    """Per route, service date and stop: how evenly vehicles arrived, and how long riders waited.

    Riders who come at any moment meet long gaps more often than short ones, so
    the mean wait is the sum of squared headways over twice their sum.
    """
    stop = ["route_id", "start_date", "stop_id"]
    earlier = F.lag("arrival_time_utc").over(Window.partitionBy(*stop).orderBy("arrival_time_utc"))
    gaps = past_arrivals(updates).withColumn("headway", F.col("arrival_time_utc") - earlier)
    squares = F.sum(F.col("headway") * F.col("headway"))
    return (gaps.groupBy(*stop)
            .agg(F.count("*").alias("arrivals"), F.avg("headway").alias("mean_headway_seconds"),
                 F.max("headway").alias("max_headway_seconds"),
                 F.when(F.sum("headway") > 0, squares / (2 * F.sum("headway"))).alias("mean_wait_seconds"))
            .where("arrivals >= 2"))


def delay_gain_by_segment(updates: DataFrame) -> DataFrame:
    """Per route and pair of successive stops: how much delay vehicles gained on the way, and their travel time."""
    trip = ["route_id", "trip_id", "start_date"]
    row = F.struct("trip_update_id", "stop_id", "arrival_time_utc", "arrival_delay_seconds")
    stops = (past_arrivals(updates).where("arrival_delay_seconds is not null and stop_sequence <> 0")
             .groupBy(*trip, "stop_sequence").agg(F.max(row).alias("there")))
    passages = stops.withColumn("before", F.lag("there").over(Window.partitionBy(*trip).orderBy("stop_sequence")))
    gain = F.col("there.arrival_delay_seconds").cast("bigint") - F.col("before.arrival_delay_seconds")
    travel = F.col("there.arrival_time_utc") - F.col("before.arrival_time_utc")
    return (passages.where("before is not null")
            .groupBy("route_id", F.col("before.stop_id").alias("from_stop_id"),
                     F.col("there.stop_id").alias("to_stop_id"))
            .agg(F.count("*").alias("passages"), F.avg(gain).alias("mean_delay_gain_seconds"),
                 F.max(gain).alias("max_delay_gain_seconds"), F.avg(travel).alias("mean_travel_seconds")))


def feed_content_changes(updates: DataFrame) -> DataFrame:
    """Per poll: how many estimates are new, gone, changed or the same since the poll before.

    A feed is frozen if nothing changed at all.  The first poll has nothing to be compared with.
    """
    key = ["trip_id", "start_date", "stop_id"]
    told = F.struct("trip_update_id", "arrival_time_utc", "arrival_delay_seconds", "departure_time_utc",
                    "departure_delay_seconds")
    rows = (updates.where(F.col("batch_time").isNotNull() & not_space_blank(F.col("trip_id"))
                          & not_space_blank(F.col("stop_id")))
            .groupBy("batch_time", *key).agg(F.max(told).dropFields("trip_update_id").alias("told")))
    times = rows.select("batch_time").distinct().withColumn("feed", F.lit(1))
    polls = split_window(times, ["feed"], ["batch_time"], 1, F.to_date("batch_time"),
                         lambda df, w: df.withColumn("earlier", F.lag("batch_time").over(w))).drop("feed")
    # Each estimate counts in its own poll and, as the earlier one, in the next.
    before = (rows.join(polls.select(F.col("batch_time").alias("next"), F.col("earlier").alias("batch_time")),
                        "batch_time").select(F.col("next").alias("batch_time"), *key, F.col("told").alias("was")))
    both = (rows.unionByName(before, allowMissingColumns=True).groupBy("batch_time", *key)
            .agg(F.max("told").alias("told"), F.max("was").alias("was")))
    now, was = F.col("told").isNotNull(), F.col("was").isNotNull()
    counts = both.groupBy("batch_time").agg(
        F.count_if(now).alias("estimates"), F.count_if(now & ~was).alias("added"),
        F.count_if(~now & was).alias("removed"),
        F.count_if(now & was & (F.col("told") != F.col("was"))).alias("changed"),
        F.count_if(now & was & (F.col("told") == F.col("was"))).alias("unchanged"))
    frozen = (F.col("added") + F.col("removed") + F.col("changed") == 0).cast("int")
    compared = F.col("earlier").isNotNull()
    return counts.withColumn("frozen", frozen).join(polls, "batch_time").select(
        "batch_time", "estimates",
        *(F.when(compared, F.col(c)).alias(c) for c in ("added", "removed", "changed", "unchanged", "frozen")))


def trip_cancellations(trips: DataFrame) -> DataFrame:
    """Per route and service date: trips, and those added or cancelled by their final report.

    ``trips`` has a row for each trip update of each poll, also without stops, as
    ``gtfs_realtime.trip_reports`` gives them.
    """
    final = (trips.where(not_space_blank(F.col("trip_id"))).groupBy("trip_id", "start_date")
             .agg(F.max(F.struct("batch_time", "entity_position", "route_id", "schedule_relationship")).alias("final")))
    state = F.col("final.schedule_relationship")
    return (final.groupBy(F.col("final.route_id").alias("route_id"), "start_date")
            .agg(F.count("*").alias("trips"), F.count_if(state == "1").alias("added_trips"),
                 F.count_if(state == "3").alias("cancelled_trips")))


def arrival_prediction_error(updates: DataFrame, late_seconds: int = LATE_SECONDS, step_minutes: int = 5) -> DataFrame:
    """Per route, how far arrival predictions were from the final one, by the time left until arrival.

    Rows of the same trip, service date and stop predict one arrival; the final
    estimate is that of the latest poll.  Rows without a usable id, time or
    prediction are left out, and so are those made after the arrival.
    """
    arrival = ["trip_id", "start_date", "stop_id"]
    rows = _predictions(updates)
    final = rows.groupBy(*arrival).agg(
        F.max(F.struct("batch_time", "batch_id", "trip_update_id", "arrival_time_utc")).alias("final"))
    same = [rows[c].eqNullSafe(final[c]) for c in arrival]
    lead = F.col("final.arrival_time_utc") - _poll_seconds(F.col("batch_time"))
    off = F.abs(F.col("arrival_time_utc") - F.col("final.arrival_time_utc"))
    revised = F.col("batch_time") < F.col("final.batch_time")
    step = 60 * step_minutes
    return (rows.join(final, same).select("route_id", lead.alias("lead"), off.alias("off"), revised.alias("revised"))
            .where("lead >= 0")
            .groupBy("route_id", (F.floor(F.col("lead") / step) * step_minutes).alias("lead_minutes"))
            .agg(F.count("*").alias("estimates"), F.count_if("revised").alias("revised"),
                 F.sum(F.when(F.col("revised"), F.col("off"))).alias("_off"),
                 F.count_if(F.col("revised") & (F.col("off") > late_seconds)).alias("over_5_mins_off"))
            .select("route_id", "lead_minutes", "estimates", "revised",
                    _mean("_off", "revised").alias("mean_absolute_error_seconds"), "over_5_mins_off"))


def train_lateness(trains: DataFrame) -> DataFrame:
    """Per train and date: its snapshots, last status and how late its public messages say it ran.

    The latest lateness is that of the last snapshot that states one, not
    necessarily of the last snapshot.  Early trains count negative minutes.
    """
    order = ["batch_time", "snapshot_id"]
    late = F.nullif(F.regexp_extract("public_message", r"\((-?[0-9]{1,4}) mins late\)", 1), F.lit("")).cast("int")
    rows = trains.where(not_space_blank(F.col("train_code")) & not_space_blank(F.col("train_date")))
    stated = F.when(F.col("late").isNotNull(), F.struct(*order, "late"))
    return (rows.withColumn("late", late).groupBy("train_code", "train_date")
            .agg(F.count("*").alias("snapshots"), F.min("batch_time").alias("first_seen"),
                 F.max("batch_time").alias("last_seen"),
                 F.max(F.struct(*order, "train_status"))["train_status"].alias("last_status"),
                 F.max(stated)["late"].alias("latest_minutes_late"), F.max("late").alias("max_minutes_late")))


def route_delay_under_alert(updates: DataFrame, polls: DataFrame, alerts: DataFrame,
                            late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per route, arrival delays while a service alert concerns the stop or route, and at other times.

    ``polls`` has the ``batch_time`` of each readable alert poll and ``alerts`` its
    rows, as ``gtfs_realtime.alert_rows`` gives them.  For an update, the latest
    alert poll up to its own time counts; one without alerts ends all earlier ones.
    """
    # Updates of one poll, route and stop share their alerts, so they are added up first.
    key = ["batch_time", "route_id", "stop_id"]
    sums = (updates.where(F.col("batch_time").isNotNull() & not_space_blank(F.col("route_id"))).groupBy(*key)
            .agg(F.count("*").alias("n"), F.sum("arrival_delay_seconds").alias("total"),
                 F.count("arrival_delay_seconds").alias("stated"),
                 _late("arrival_delay_seconds", late_seconds).alias("late")))
    shown = latest_before(updates.select("batch_time").distinct(), polls.select("batch_time").distinct())
    now = _poll_seconds(F.col("batch_time"))
    start, end = F.col("active_start_utc"), F.col("active_end_utc")
    in_force = start.isNull() | (((start == 0) | (start <= now)) & ((end == 0) | (now < end)))
    concerned = (shown.join(alerts.withColumnRenamed("batch_time", "shown_at"), "shown_at")
                 .where(in_force & ~F.col("names_trip") & ((F.col("route_id") != "") | (F.col("stop_id") != "")))
                 .select(*key).distinct())
    flags = []
    for flag, names in (("_route", ["route_id"]), ("_stop", ["stop_id"]), ("_both", ["route_id", "stop_id"])):
        others = [c for c in ("route_id", "stop_id") if c not in names]
        own = concerned.where(" and ".join([f"{c} <> ''" for c in names] + [f"{c} = ''" for c in others]))
        sums = sums.join(own.select("batch_time", *names, F.lit(True).alias(flag)), ["batch_time", *names], "left")
        flags.append(F.col(flag))
    return (sums.groupBy("route_id", F.coalesce(*flags, F.lit(False)).alias("under_alert"))
            .agg(F.sum("n").alias("stop_update_count"), F.sum("total").alias("_total"),
                 F.sum("stated").alias("_stated"),
                 F.sum("late").alias("arrivals_over_5_mins_late"))
            .select("route_id", "under_alert", "stop_update_count",
                    _mean("_total", "_stated").alias("avg_arrival_delay_seconds"), "arrivals_over_5_mins_late"))
