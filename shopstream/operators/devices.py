"""Active device metrics: first daily launches, acquisition, retention and churn.

Launches are validated rows with `log_date` and `log_hour`. "Active devices" are the output of
`get_first_daily_launches`: one row per device and day, so rows per device are bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopstream.functions.clock import SECOND_US, arrival_us, utc_date
from shopstream.functions.numbers import floor_to_multiple, percentage
from shopstream.functions.values import or_unknown
from shopstream.operators.logs import with_log_time
from shopstream.operators.relational.joins import join_dimension
from shopstream.operators.relational.ranking import first_per_key

ACTIVE_DEVICE_COLUMNS = (
    "log_date",
    "mid",
    "uid",
    "appid",
    "area",
    "os",
    "ch",
    "log_type",
    "vs",
    "log_hour",
    "ts",
)
SEGMENT_COLUMNS = ("os", "ch", "area")
ROLLING_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def get_first_daily_launches(launches: DataFrame) -> DataFrame:
    """Return the full record of each device's earliest launch per day."""
    return first_per_key(launches, ["mid", "log_date"], ["ts", "seq"]).select(
        *ACTIVE_DEVICE_COLUMNS, "seq"
    )


def get_device_days(launches: DataFrame) -> DataFrame:
    """Return active devices with only `mid`, `log_date` and the first `log_hour`, avoiding a sort."""
    first_launches = launches.groupBy("mid", utc_date("ts")).agg(
        F.min("ts").alias("ts")
    )
    return with_log_time(first_launches).select("mid", "log_date", "log_hour")


def exclude_seen_devices(launches: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop launches whose device and date are already in `seen`."""
    return join_dimension(
        launches, seen.select("mid", "log_date"), ["mid", "log_date"], "left_anti"
    )


def exclude_superseded_launches(
    first_launches: DataFrame, seen: DataFrame
) -> DataFrame:
    """Drop first daily launches for which `seen` has the same or an earlier launch for that device and date."""
    join_keys = ["mid", "log_date"]
    sort_key = F.struct("ts", "seq")
    existing_launches = join_dimension(
        seen, first_launches.select(*join_keys, sort_key.alias("_new")), join_keys
    )
    return exclude_seen_devices(
        first_launches, existing_launches.filter(sort_key <= F.col("_new"))
    )


def device_register(launches: DataFrame) -> DataFrame:
    """Return each device's first and latest launch. Also supports streaming input."""
    launch_bounds = launches.groupBy("mid").agg(
        F.min(F.struct("ts", "seq", "ch", "area")).alias("first"),
        F.max(F.struct("ts", "seq", "vs")).alias("last"),
    )
    return launch_bounds.select(
        "mid",
        utc_date("first.ts").alias("first_date"),
        *(
            F.col(f"first.{name}").alias(f"first_{name}")
            for name in ("ts", "ch", "area")
        ),
        *(F.col(f"last.{name}").alias(f"last_{name}") for name in ("ts", "vs")),
    )


def compute_dedup_counts(launches: DataFrame, batch_s: int) -> DataFrame:
    """Count all launches, launches from devices not yet seen that day, and added devices per arrival-time batch."""
    batch_start = F.timestamp_micros(
        floor_to_multiple(arrival_us(), batch_s * SECOND_US)
    )
    first_batch = F.min("batch_start").over(Window.partitionBy("mid", "log_date"))
    return (
        launches.groupBy("mid", "log_date", batch_start.alias("batch_start"))
        .count()
        .withColumn("added", F.col("batch_start") == first_batch)
        .groupBy("batch_start")
        .agg(
            F.sum("count").alias("rows_before"),
            F.sum(F.when(F.col("added"), F.col("count")).otherwise(0)).alias(
                "rows_after"
            ),
            F.count_if("added").alias("devices_added"),
        )
    )


def _with_report_date(active_devices: DataFrame) -> DataFrame:
    return active_devices.withColumn("report_date", F.col("log_date").cast("date"))


def _history() -> WindowSpec:
    return Window.partitionBy("mid").orderBy("report_date")


def _days_since_active(offset: int = 1) -> Column:
    """Return the days since the device's active date `offset` rows earlier, or null if there is none."""
    return F.datediff("report_date", F.lag("report_date", offset).over(_history()))


def with_new_device_flag(active_devices: DataFrame) -> DataFrame:
    """Add `report_date` and an `is_new` flag that marks each device's first active date."""
    return _with_report_date(active_devices).withColumn(
        "is_new", _days_since_active().isNull()
    )


def count_devices_by_segment(active_devices: DataFrame) -> DataFrame:
    """Count daily active and new devices over a cube of OS, channel and area; null means all values."""
    segment_counts = (
        with_new_device_flag(active_devices)
        .groupBy(
            "report_date", *(or_unknown(name).alias(name) for name in SEGMENT_COLUMNS)
        )
        .agg(F.count("*").alias("devices"), F.count_if("is_new").alias("new_devices"))
    )
    totals = [F.sum(name).alias(name) for name in ("devices", "new_devices")]
    return (
        segment_counts.cube("report_date", *SEGMENT_COLUMNS)
        .agg(*totals)
        .filter(F.isnotnull("report_date"))
    )


def rolling_active_devices(active_devices: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU / MAU) for every date with activity.

    Each device is counted once per window, by its latest active date. Only the number of days that a date
    remains the latest matters, so devices are pre-aggregated by that duration before exploding to later dates.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS.values())
    days_until_next = F.datediff(F.lead("report_date").over(_history()), "report_date")
    counts = [
        F.sum(F.when(F.col("age") < days, F.col("count"))).alias(name)
        for name, days in ROLLING_WINDOW_DAYS.items()
    ]
    return (
        _with_report_date(active_devices)
        .withColumn("latest_for", F.least(days_until_next, F.lit(max_window_days)))
        .groupBy("report_date", "latest_for")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1)))
        .groupBy(F.date_add("report_date", F.col("age")).alias("report_date"))
        .agg(*counts)
        .filter(F.isnotnull("dau"))
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def compute_device_retention(active_devices: DataFrame) -> DataFrame:
    """Compute day-N retention for device cohorts defined by first active date and acquisition channel."""
    cohort_keys = ["cohort_date", "ch"]
    first_seen = {
        "cohort_date": F.first("report_date").over(_history()),
        "ch": F.first(or_unknown("ch")).over(_history()),
    }
    # Every device in a cohort is active on day 0, so the maximum count is the cohort size.
    cohort_size = F.max("retained").over(Window.partitionBy(*cohort_keys))
    return (
        _with_report_date(active_devices)
        .withColumns(first_seen)
        .groupBy(
            *cohort_keys, F.datediff("report_date", "cohort_date").alias("day_offset")
        )
        .agg(F.count("*").alias("retained"))
        .select(
            *cohort_keys, "day_offset", cohort_size.alias("cohort_size"), "retained"
        )
        .withColumn("rate", F.col("retained") / F.col("cohort_size"))
    )


def compute_device_lifecycle(active_devices: DataFrame) -> DataFrame:
    """Count new, continuing, reactivated and lapsed devices per date, plus those on a three-day streak."""
    gap = F.col("gap")
    categories = ("new_devices", "continuing", "revived", "streak_3")
    daily = (
        _with_report_date(active_devices)
        .withColumns({"gap": _days_since_active(), "gap_of_two": _days_since_active(2)})
        .groupBy("report_date")
        .agg(
            F.count("*").alias("devices"),
            F.count_if(gap.isNull()).alias("new_devices"),
            F.count_if(gap == 1).alias("continuing"),
            F.count_if(gap > 1).alias("revived"),
            F.count_if(F.col("gap_of_two") == 2).alias("streak_3"),
        )
    )
    is_current_day = F.col("days_later") == 0
    is_previous_day = F.col("days_later") == 1
    return (
        daily.withColumn("days_later", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("report_date", F.col("days_later")).alias("report_date"))
        .agg(
            *(
                F.sum(F.when(is_current_day, F.col(category))).alias(category)
                for category in categories
            ),
            F.sum(
                F.when(is_previous_day, F.col("devices")).otherwise(
                    -F.col("continuing")
                )
            ).alias("lapsed"),
        )
        .filter(F.isnotnull("continuing"))
        .select(
            "report_date", "new_devices", "continuing", "revived", "lapsed", "streak_3"
        )
    )


def compute_version_adoption(active_devices: DataFrame) -> DataFrame:
    """Count devices and version switches per day, app and version, with each version's share of the app's devices."""
    app_devices = F.sum("devices").over(Window.partitionBy("report_date", "appid"))
    return (
        _with_report_date(active_devices)
        .withColumns({"appid": or_unknown("appid"), "vs": or_unknown("vs")})
        .withColumn("switches", F.col("vs") != F.lag("vs").over(_history()))
        .groupBy("report_date", "appid", "vs")
        .agg(F.count("*").alias("devices"), F.count_if("switches").alias("switched"))
        .withColumn("share", percentage("devices", app_devices))
    )
