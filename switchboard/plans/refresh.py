"""BI dataset refresh-run analytics: run history, local times, overlaps,
concurrency by hour, duration profiles, failures and per-dataset summaries.

Runs arrive in daily API extracts and a run is extracted again while it is
running, so every job first keeps the newest extraction of each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions.time import fixed_moment
from switchboard.operators.dedup import latest_per_key
from switchboard.operators.intervals import overlap_counts
from switchboard.operators.loads import replace_by_key, require_unique
from switchboard.operators.quantiles import exact_quantiles
from switchboard.sources.tables import read_table

RUN_KEY = ["dataset_id", "request_id", "refresh_id"]
REPORT_ZONE = "America/Santiago"
OVERLAP_BUCKET_MINUTES = 15

RUNS_CTE = """runs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset_id, request_id, refresh_id ORDER BY
            extracted_at DESC NULLS LAST, workspace DESC NULLS LAST, dataset_name DESC NULLS LAST,
            refresh_type DESC NULLS LAST, status DESC NULLS LAST, start_utc DESC NULLS LAST,
            end_utc DESC NULLS LAST, service_exception_json DESC NULLS LAST) AS rn
        FROM refresh_runs) WHERE rn = 1)"""


def latest_runs(runs: DataFrame) -> DataFrame:
    """One row per run (dataset, request, refresh id): its newest extraction."""
    return latest_per_key(runs, RUN_KEY, ["extracted_at"])


def to_local(col: Column | str, zone: str = REPORT_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a UTC timestamp (daylight saving followed)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), c)


def duration_minutes(start: Column, end: Column) -> Column:
    """Minutes between two timestamps as a double; NULL when either is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 60000000.0


def run_history_rows(runs: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Runs flattened: attempt count, error code and detail from the embedded
    JSON (raw text when it is not valid JSON), duration and local times."""
    r = latest_runs(runs)
    text = F.col("service_exception_json")
    # Each of these readers stops at the end of a first value; inside brackets of two kinds nothing may follow it.
    valid = (F.try_parse_json(text).isNotNull() & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & F.get_json_object(F.concat(F.lit('{"a":'), text, F.lit("}")), "$").isNotNull())
    return r.select(
        "refresh_id", "dataset_id", "request_id", "status", "start_utc", "end_utc",
        to_local("start_utc", zone).alias("start_local"), to_local("end_utc", zone).alias("end_local"),
        duration_minutes(F.col("start_utc"), F.col("end_utc")).alias("duration_min"),
        F.when(F.col("attempts").isNotNull(), F.size("attempts")).cast("int").alias("attempts"),
        F.when(valid, F.get_json_object(text, "$.errorCode")).alias("error_code"),
        F.when(valid, F.get_json_object(text, "$.errorDescription")).otherwise(text).alias("error_detail"))


def refresh_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Run history with one row per run."""
    return run_history_rows(read_table(spark, root, "refresh_runs"))


def merge_run_history(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of flattened runs: matching runs are replaced, others inserted.
    The batch must hold each run once."""
    require_unique(batch, RUN_KEY, "run")
    return replace_by_key(target, batch, RUN_KEY)


LOCAL_SQL = "timezone('America/Santiago', timezone('UTC', {c}))"

REFRESH_RUN_HISTORY_SQL = f"""
WITH {RUNS_CTE}
SELECT refresh_id, dataset_id, request_id, status, start_utc, end_utc,
       {LOCAL_SQL.format(c="start_utc")} AS start_local, {LOCAL_SQL.format(c="end_utc")} AS end_local,
       date_diff('microsecond', start_utc, end_utc) / 60000000.0 AS duration_min,
       CAST(len(attempts) AS INTEGER) AS attempts,
       CASE WHEN json_valid(service_exception_json) THEN json_extract_string(service_exception_json, '$.errorCode') END
           AS error_code,
       CASE WHEN json_valid(service_exception_json) THEN json_extract_string(service_exception_json, '$.errorDescription')
            ELSE service_exception_json END AS error_detail
FROM runs
"""


def localized_runs(runs: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Local start time, ISO weekday and UTC offset in whole hours of every run."""
    r = latest_runs(runs).withColumn("start_local", to_local("start_utc", zone))
    return r.select("refresh_id", "dataset_id", "start_local",
                    ((F.dayofweek("start_local") + 5) % 7 + 1).cast("int").alias("local_weekday"),
                    F.timestamp_diff("HOUR", F.col("start_utc"), F.col("start_local")).cast("int")
                    .alias("utc_offset_h"))


def localize_times(spark: SparkSession, root: str) -> DataFrame:
    """Local times of every run in the reporting zone."""
    return localized_runs(read_table(spark, root, "refresh_runs"))


LOCALIZE_TIMES_SQL = f"""
WITH {RUNS_CTE},
l AS (SELECT refresh_id, dataset_id, start_utc, {LOCAL_SQL.format(c="start_utc")} AS start_local FROM runs)
SELECT refresh_id, dataset_id, start_local, CAST(isodow(start_local) AS INTEGER) AS local_weekday,
       CAST(trunc(date_diff('second', start_utc, start_local) / 3600) AS INTEGER) AS utc_offset_h
FROM l
"""


def run_overlaps(runs: DataFrame, bucket_minutes: int = OVERLAP_BUCKET_MINUTES) -> DataFrame:
    """For each run with a start before its end: how many other runs strictly
    overlap it, and their sorted refresh ids.

    Runs are spread over the fixed time buckets they touch and joined on the
    bucket, so only runs sharing a bucket are compared (no nested-loop join).
    A pair meeting in several buckets is kept in the first bucket both touch.
    """
    r = latest_runs(runs).filter(F.col("start_utc").isNotNull() & F.col("end_utc").isNotNull()
                                 & (F.col("start_utc") < F.col("end_utc")))
    secs = bucket_minutes * 60
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    first_b = F.floor(F.timestamp_diff("SECOND", epoch, F.col("start_utc")) / secs)
    last_b = F.floor((F.timestamp_diff("MICROSECOND", epoch, F.col("end_utc")) - 1) / (secs * 1000000))
    spread = r.select(*RUN_KEY, "start_utc", "end_utc", first_b.alias("__b0"),
                      F.explode(F.sequence(first_b, last_b)).alias("__b"))
    a = spread.select(*[F.col(k).alias(f"a_{k}") for k in RUN_KEY + ["start_utc", "end_utc", "__b0"]], "__b")
    b = spread.select(*[F.col(k).alias(f"b_{k}") for k in RUN_KEY + ["start_utc", "end_utc", "__b0"]], "__b")
    same = F.lit(True)
    for k in RUN_KEY:
        same = same & F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}"))
    pairs = a.join(b, "__b").filter(
        ~same & (F.col("a_start_utc") < F.col("b_end_utc")) & (F.col("b_start_utc") < F.col("a_end_utc"))
        & (F.col("__b") == F.greatest("a___b0", "b___b0")))
    per_run = pairs.groupBy(*[F.col(f"a_{k}").alias(k) for k in RUN_KEY]).agg(
        F.count(F.lit(1)).alias("n_overlaps"),
        F.array_sort(F.collect_list("b_refresh_id")).alias("overlapping"))
    out = r.select(*RUN_KEY).join(per_run, RUN_KEY, "left")
    return out.select("refresh_id", "dataset_id", "request_id",
                      F.coalesce("n_overlaps", F.lit(0)).cast("bigint").alias("n_overlaps"),
                      F.coalesce("overlapping", F.array().cast("array<bigint>")).alias("overlapping"))


def interval_overlap_join(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping runs of every run."""
    return run_overlaps(read_table(spark, root, "refresh_runs")).drop("request_id")


INTERVAL_OVERLAP_JOIN_SQL = f"""
WITH {RUNS_CTE},
v AS (SELECT * FROM runs WHERE start_utc IS NOT NULL AND end_utc IS NOT NULL AND start_utc < end_utc),
p AS (SELECT a.refresh_id, a.dataset_id, a.request_id, b.refresh_id AS other
      FROM v a JOIN v b ON a.start_utc < b.end_utc AND b.start_utc < a.end_utc
       AND NOT (a.dataset_id = b.dataset_id AND a.request_id = b.request_id AND a.refresh_id = b.refresh_id))
SELECT v.refresh_id, v.dataset_id, CAST(count(p.other) AS BIGINT) AS n_overlaps,
       coalesce(list_sort(list(p.other) FILTER (WHERE p.other IS NOT NULL)), []::BIGINT[]) AS overlapping
FROM v LEFT JOIN p ON v.refresh_id = p.refresh_id AND v.dataset_id = p.dataset_id AND v.request_id = p.request_id
GROUP BY v.refresh_id, v.dataset_id, v.request_id
"""


def concurrency_by_hour(runs: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Per local start hour: runs, failures, mean and max concurrency and the
    median duration (mean of the two middle values for an even count)."""
    r = latest_runs(runs)
    conc = overlap_counts(r.filter(F.col("start_utc") < F.col("end_utc")), RUN_KEY, "start_utc", "end_utc", "n_overlaps")
    rows = r.join(conc, RUN_KEY, "left").select(
        F.hour(to_local("start_utc", zone)).alias("local_hour"), "status",
        F.coalesce("n_overlaps", F.lit(0)).alias("conc"),
        duration_minutes(F.col("start_utc"), F.col("end_utc")).alias("duration_min"))
    rows = rows.filter(F.col("local_hour").isNotNull())
    agg = rows.groupBy("local_hour").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "Failed").alias("failures"),
        F.avg("conc").alias("mean_conc"),
        F.max("conc").cast("bigint").alias("max_conc"))
    medians = exact_quantiles(rows, ["local_hour"], "duration_min", {"median_min": 0.5})
    return agg.join(medians, "local_hour", "left").select(
        F.col("local_hour").cast("int"), "runs", "failures", "mean_conc", "max_conc", "median_min")


def hourly_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Refresh concurrency and duration by local start hour."""
    return concurrency_by_hour(read_table(spark, root, "refresh_runs"))


HOURLY_CONCURRENCY_SQL = f"""
WITH {RUNS_CTE},
v AS (SELECT * FROM runs WHERE start_utc IS NOT NULL AND end_utc IS NOT NULL AND start_utc < end_utc),
p AS (SELECT a.dataset_id, a.request_id, a.refresh_id, count(*) AS n
      FROM v a JOIN v b ON a.start_utc < b.end_utc AND b.start_utc < a.end_utc
       AND NOT (a.dataset_id = b.dataset_id AND a.request_id = b.request_id AND a.refresh_id = b.refresh_id)
      GROUP BY ALL),
r AS (SELECT CAST(hour({LOCAL_SQL.format(c="start_utc")}) AS INTEGER) AS local_hour, status,
             coalesce(p.n, 0) AS conc, date_diff('microsecond', start_utc, end_utc) / 60000000.0 AS duration_min
      FROM runs LEFT JOIN p USING (dataset_id, request_id, refresh_id))
SELECT local_hour, count(*) AS runs, count_if(status = 'Failed') AS failures, avg(conc) AS mean_conc,
       CAST(max(conc) AS BIGINT) AS max_conc, median(duration_min) AS median_min
FROM r WHERE local_hour IS NOT NULL GROUP BY local_hour
"""


def duration_profiles(runs: DataFrame) -> DataFrame:
    """Per dataset: median, 90th percentile (linear interpolation) and maximum
    duration of completed runs, failure rate and the estimated duration."""
    r = latest_runs(runs).withColumn("__d", duration_minutes(F.col("start_utc"), F.col("end_utc")))
    done = F.when((F.col("status") == "Completed") & F.col("__d").isNotNull(), F.col("__d"))
    agg = r.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(done).alias("max_min"),
        (F.count_if(F.col("status") == "Failed") / F.count(F.lit(1))).alias("failure_rate"))
    q = exact_quantiles(r.withColumn("__done", done), ["dataset_id"], "__done", {"median_min": 0.5, "p90_min": 0.9})
    out = agg.join(q, "dataset_id", "left").select("dataset_id", "runs", "median_min", "p90_min", "max_min",
                                                   "failure_rate")
    return out.withColumn("est_minutes", F.coalesce("median_min", F.lit(5.0)))


def duration_profile(spark: SparkSession, root: str) -> DataFrame:
    """Refresh duration profile of every dataset."""
    return duration_profiles(read_table(spark, root, "refresh_runs"))


DURATION_PROFILE_SQL = f"""
WITH {RUNS_CTE},
r AS (SELECT *, CASE WHEN status = 'Completed' THEN date_diff('microsecond', start_utc, end_utc) / 60000000.0 END AS d
      FROM runs)
SELECT dataset_id, count(*) AS runs, median(d) AS median_min, quantile_cont(d, 0.9) AS p90_min, max(d) AS max_min,
       count_if(status = 'Failed') / count(*) AS failure_rate, coalesce(median(d), 5.0) AS est_minutes
FROM r GROUP BY dataset_id
"""


def failure_report(runs: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """Failed runs started in the ``days`` before ``as_of``, newest first."""
    h = run_history_rows(runs)
    window = (F.col("start_utc") >= as_of - F.make_dt_interval(F.lit(days))) & (F.col("start_utc") <= as_of)
    return h.filter((F.col("status") == "Failed") & window).select(
        "start_utc", "dataset_id", "refresh_id", "error_code").orderBy(
        F.col("start_utc").desc(), F.col("dataset_id").asc_nulls_last(), F.col("refresh_id").asc_nulls_last(),
        F.col("error_code").asc_nulls_last())


def sorted_failure_report(spark: SparkSession, root: str, as_of: str | None = None, days: int = 7) -> DataFrame:
    """Failed runs of the trailing days; ``as_of`` defaults to the start of the
    newest failed run."""
    runs = read_table(spark, root, "refresh_runs")
    if as_of is None:
        stamp = runs.filter(F.col("status") == "Failed").agg(F.max("start_utc")).first()[0]
    else:
        stamp = as_of
    return failure_report(runs, fixed_moment(stamp), days)


SORTED_FAILURE_REPORT_SQL = f"""
WITH {RUNS_CTE},
p AS (SELECT max(start_utc) AS as_of FROM refresh_runs WHERE status = 'Failed')
SELECT start_utc, dataset_id, refresh_id,
       CASE WHEN json_valid(service_exception_json) THEN json_extract_string(service_exception_json, '$.errorCode') END
           AS error_code
FROM runs, p
WHERE status = 'Failed' AND start_utc >= p.as_of - INTERVAL 7 DAY AND start_utc <= p.as_of
ORDER BY start_utc DESC, dataset_id, refresh_id
"""


def dataset_summary(runs: DataFrame) -> DataFrame:
    """Per dataset: names of its latest run, latest start and status, latest
    successful start and the number of runs."""
    r = latest_runs(runs)
    agg = r.groupBy("dataset_id").agg(
        F.max(F.struct("start_utc", "refresh_id", "status", "workspace", "dataset_name")).alias("__l"),
        F.max(F.when(F.col("status") == "Completed", F.col("start_utc"))).alias("last_ok_start"),
        F.count(F.lit(1)).alias("n_runs"))
    return agg.select("dataset_id", F.col("__l.workspace").alias("workspace"),
                      F.col("__l.dataset_name").alias("dataset_name"),
                      F.col("__l.start_utc").alias("last_start"), F.col("__l.status").alias("last_status"),
                      "last_ok_start", "n_runs")


def workspace_summary(runs: DataFrame) -> DataFrame:
    """Per workspace: number of distinct datasets."""
    return latest_runs(runs).groupBy("workspace").agg(F.countDistinct("dataset_id").alias("n_datasets"))


def entity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Latest run, status and counts of every dataset."""
    return dataset_summary(read_table(spark, root, "refresh_runs"))


ENTITY_SUMMARY_SQL = f"""
WITH {RUNS_CTE}
SELECT dataset_id,
       arg_max(workspace, (start_utc, refresh_id, status, workspace, dataset_name)) AS workspace,
       arg_max(dataset_name, (start_utc, refresh_id, status, workspace, dataset_name)) AS dataset_name,
       max(start_utc) AS last_start,
       arg_max(status, (start_utc, refresh_id, status, workspace, dataset_name)) AS last_status,
       max(CASE WHEN status = 'Completed' THEN start_utc END) AS last_ok_start,
       count(*) AS n_runs
FROM runs GROUP BY dataset_id
"""


# ---------------------------------------------------------------------------
# weekly schedule: slots, matching, occupancy and collisions
# ---------------------------------------------------------------------------

WEEK_MINUTES = 7 * 1440
QUARTERS = WEEK_MINUTES // 15
EARLY_TOLERANCE = 5
LATE_TOLERANCE = 15
DEFAULT_MINUTES = 5.0


def _week_minute(local: Column) -> Column:
    """Minutes since Monday 00:00 of a local timestamp."""
    weekday = (F.dayofweek(local) + 5) % 7
    return weekday * 1440 + F.hour(local) * 60 + F.minute(local)


def schedule_zones(runs: DataFrame, zones) -> DataFrame:
    """The zone each dataset is scheduled in: the one where its scheduled runs start on the fewest slots of the week.

    In any other zone with other clock changes the same schedule moves during the year. Ties go to the first zone.
    """
    r = latest_runs(runs).filter(F.col("refresh_type") == "Scheduled").select("dataset_id", "start_utc").distinct()
    each = r.select("dataset_id", "start_utc", F.posexplode(F.array(*[F.lit(z) for z in zones])).alias("__n", "zone"))
    slots = each.select("dataset_id", "__n", "zone", _slot(to_local("start_utc", F.col("zone"))).alias("__slot")).distinct()
    counted = slots.groupBy("dataset_id", "__n", "zone").agg(F.count("*").alias("__slots"))
    return counted.groupBy("dataset_id").agg(F.min(F.struct("__slots", "__n", "zone")).alias("__z")).select("dataset_id", F.col("__z.zone").alias("zone"))


def _slot(local: Column) -> Column:
    return (F.floor(_week_minute(local) / 15) * 15).cast("int")


def derive_schedule(runs: DataFrame, zones=(REPORT_ZONE,), min_runs: int = 1) -> DataFrame:
    """Weekly slots of each dataset as its scheduled runs show them: the quarter-hour of the week, in the dataset's own
    zone, that a scheduled run starts in, kept when at least ``min_runs`` runs used it. One row per (dataset, slot)."""
    r = latest_runs(runs).filter(F.col("refresh_type") == "Scheduled").join(schedule_zones(runs, zones), "dataset_id")
    return r.groupBy("dataset_id", "zone", _slot(to_local("start_utc", F.col("zone"))).alias("slot_minute")) \
        .agg(F.count(F.lit(1)).alias("n_runs")).filter(F.col("n_runs") >= min_runs)


def match_to_slots(runs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each scheduled run with the nearest slot of its dataset's schedule and its delay in (-5, +15] minutes.

    The week is a circle, read in the schedule's own zone (``schedule``: ``dataset_id``, ``zone``, ``slot_minute``). Runs
    look only at slots of the quarter-hours around their start; runs without a slot near enough keep NULLs.
    """
    r = latest_runs(runs).filter(F.col("refresh_type") == "Scheduled")
    zoned = r.join(schedule.select("dataset_id", "zone").distinct(), "dataset_id")
    local = to_local("start_utc", F.col("zone"))
    near = zoned.select(*RUN_KEY, "zone", (_week_minute(local) + F.second(local) / 60.0).alias("__m")) \
        .withColumn("__q", F.explode(F.array(*[F.pmod(F.floor(F.col("__m") / 15) + k, F.lit(QUARTERS)) for k in (-1, 0, 1)])))
    slots = schedule.select("dataset_id", "zone", "slot_minute", F.floor(F.col("slot_minute") / 15).alias("__q"))
    half = WEEK_MINUTES / 2
    delay = F.pmod(F.col("__m") - F.col("slot_minute") + half, F.lit(float(WEEK_MINUTES))) - half
    cand = near.join(slots, ["dataset_id", "zone", "__q"]).withColumn("delay_min", delay).filter(
        (F.col("delay_min") > -EARLY_TOLERANCE) & (F.col("delay_min") <= LATE_TOLERANCE))
    best = cand.groupBy(*RUN_KEY).agg(F.min(F.struct(F.abs("delay_min").alias("off"), "zone", "slot_minute", "delay_min")).alias("__b"))
    return r.join(best, RUN_KEY, "left").select(*RUN_KEY, "status", "start_utc", "end_utc", F.col("__b.zone").alias("zone"),
                                                F.col("__b.slot_minute").alias("slot_minute"), F.col("__b.delay_min").alias("delay_min"))


def slot_profiles(matched: DataFrame) -> DataFrame:
    """Per dataset and slot: runs, median / p90 / max duration of completed
    runs, failure rate and median delay; the estimated duration falls back
    from the slot to the dataset to 5 minutes."""
    d = duration_minutes(F.col("start_utc"), F.col("end_utc"))
    done = F.when((F.col("status") == "Completed") & d.isNotNull(), d)
    slotted = matched.filter(F.col("slot_minute").isNotNull()).withColumn("__done", done)
    per_slot = slotted.groupBy("dataset_id", "zone", "slot_minute").agg(
        F.count(F.lit(1)).alias("runs"), F.max("__done").alias("max_min"),
        (F.count_if(F.col("status") == "Failed") / F.count(F.lit(1))).alias("failure_rate"))
    keys = ["dataset_id", "zone", "slot_minute"]
    per_slot = per_slot.join(exact_quantiles(slotted, keys, "__done", {"median_min": 0.5, "p90_min": 0.9}),
                             keys, "left") \
        .join(exact_quantiles(slotted, keys, "delay_min", {"median_delay_min": 0.5}), keys, "left")
    per_dataset = exact_quantiles(matched.withColumn("__done", done), ["dataset_id"], "__done",
                                  {"__ds_median": 0.5}).withColumnRenamed("dataset_id", "__d")
    out = per_slot.join(per_dataset, F.col("dataset_id") == F.col("__d"), "left")
    est = F.coalesce("median_min", "__ds_median", F.lit(DEFAULT_MINUTES))
    start = F.col("slot_minute") + F.coalesce("median_delay_min", F.lit(0.0))
    return out.select("dataset_id", "zone", "slot_minute", "runs", "median_min", "p90_min", "max_min", "failure_rate",
                      "median_delay_min", est.alias("est_minutes"), start.alias("est_start_minute"),
                      (start + est).alias("est_end_minute"))


def occupancy(profiles: DataFrame) -> DataFrame:
    """The 672 quarter-hours of the week with the datasets whose estimated run covers each one.

    A run begins at its slot plus the slot's median delay, if it is late, and may go on into the next week.
    ``start_delay_min`` is the mean of these delays over the slots of a quarter-hour. Where two or more datasets meet,
    ``collision_days`` lists all weekdays on which the same ones meet at that time.
    """
    begin = F.col("slot_minute") + F.greatest(F.coalesce("median_delay_min", F.lit(0.0)), F.lit(0.0))
    first = F.floor(begin / 15).cast("int")
    last = F.greatest(F.ceil((begin + F.col("est_minutes")) / 15).cast("int") - 1, first)
    # Nothing covers more than the whole week.
    spread = profiles.select("dataset_id", F.explode(F.sequence(first, F.least(last, first + QUARTERS - 1))).alias("__q")) \
        .select("dataset_id", F.pmod("__q", F.lit(QUARTERS)).alias("block"))
    per_block = spread.groupBy("block").agg(F.array_sort(F.collect_set("dataset_id")).alias("datasets"))
    delays = profiles.groupBy(F.floor(F.col("slot_minute") / 15).cast("int").alias("block")).agg(F.avg("median_delay_min").alias("start_delay_min"))
    grid = profiles.sparkSession.range(QUARTERS).select(F.col("id").cast("int").alias("block"))
    minute = F.col("block") * 15 % 1440
    out = grid.join(per_block, "block", "left").join(delays, "block", "left").select(
        (F.floor(F.col("block") / 96) + 1).cast("int").alias("weekday"),
        F.format_string("%02d:%02d", (minute / 60).cast("int"), minute % 60).alias("block_start"),
        "block", F.coalesce("datasets", F.array().cast("array<string>")).alias("datasets"), "start_delay_min")
    n = F.size("datasets")
    days = F.array_sort(F.collect_set("weekday").over(Window.partitionBy("block_start", "datasets")))
    return out.select("weekday", "block_start", "block", n.cast("bigint").alias("n_jobs"), "datasets", (n >= 2).alias("collision"),
                      F.when(n >= 2, days).alias("collision_days"), "start_delay_min")


def schedule_report(runs: DataFrame, zone: str = REPORT_ZONE, min_runs: int = 1) -> DataFrame:
    """Occupancy grid of the week in ``zone``, from each dataset's schedule and the runs matched to it.

    Slots are placed as the clocks stand in the week of the newest run.
    """
    zones = [zone, *(z for z in dict.fromkeys(WINDOWS_ZONES.values()) if z != zone)]
    profiles = slot_profiles(match_to_slots(runs, derive_schedule(runs, zones, min_runs)))
    newest = runs.agg(F.date_sub(F.next_day(F.to_date(F.max("start_utc")), "MON"), 7)).first()[0]
    minute = F.col("slot_minute")
    weekday, of_day = shift_weekly_slot((F.floor(minute / 1440) + 1).cast("int"), minute % 1440, F.col("zone"), F.lit(zone), F.lit(newest).cast("date"))
    return occupancy(profiles.withColumn("slot_minute", (weekday - 1) * 1440 + of_day))


def refresh_schedule_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly occupancy heat map of dataset refreshes, with collisions flagged."""
    return schedule_report(read_table(spark, root, "refresh_runs"))


# Windows time-zone names found in BI schedules and their IANA zones (CLDR mapping).
WINDOWS_ZONES = {
    "UTC": "UTC",
    "Pacific SA Standard Time": "America/Santiago",
    "SA Pacific Standard Time": "America/Bogota",
    "SA Western Standard Time": "America/La_Paz",
    "Argentina Standard Time": "America/Buenos_Aires",
    "E. South America Standard Time": "America/Sao_Paulo",
    "Eastern Standard Time": "America/New_York",
    "Central Standard Time": "America/Chicago",
    "Pacific Standard Time": "America/Los_Angeles",
    "GMT Standard Time": "Europe/London",
    "Romance Standard Time": "Europe/Paris",
}


def zone_of(name: Column) -> Column:
    """IANA zone of a Windows zone name; IANA names pass through."""
    mapping = F.create_map(*[F.lit(x) for kv in WINDOWS_ZONES.items() for x in kv])
    return F.coalesce(F.element_at(mapping, name), name)


def shift_weekly_slot(weekday: Column, minute: Column, from_zone: Column, to_zone: Column,
                      week_of: Column) -> tuple[Column, Column]:
    """A weekly slot (ISO weekday, minute of day) in ``from_zone`` expressed in
    ``to_zone`` for the week starting on date ``week_of``; the weekday changes
    when the shift crosses midnight."""
    start = F.make_timestamp_ntz(F.year(week_of), F.month(week_of), F.dayofmonth(week_of), F.lit(0), F.lit(0),
                                 F.lit(0))
    local = start + F.make_dt_interval(weekday - 1, F.lit(0), minute)
    moved = F.convert_timezone(zone_of(from_zone), zone_of(to_zone), local)
    return ((F.dayofweek(moved) + 5) % 7 + 1).cast("int"), (F.hour(moved) * 60 + F.minute(moved)).cast("int")
