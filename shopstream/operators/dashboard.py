"""Dashboard metrics computed from the active device and order tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.clock import HOUR_MS, HOURS, arrival_ms, utc_date, format_hour
from shopstream.functions.numbers import floor_to_multiple, percentage
from shopstream.functions.payloads import KEEP_NULLS
from shopstream.functions.values import non_empty, or_unknown
from shopstream.operators.devices import with_new_device_flag
from shopstream.operators.relational.joins import union_by_name
from shopstream.session import materialize

HOURLY_METRICS = ("dau", "order_amount")
KPI_LABELS = {
    "dau": "Active devices",
    "new_mid": "New devices",
    "order_amount": "Order revenue",
}


def resolve_report_date(day: date | None) -> date:
    """Return the requested date, defaulting to today in UTC."""
    return day or datetime.now(UTC).date()


def get_comparison_dates(day: date) -> list[str]:
    """Return the previous date and the given date for a day-over-day comparison."""
    return [str(day - timedelta(days=1)), str(day)]


def _build_placeholder_day(df: DataFrame, day: date) -> DataFrame:
    """Build a placeholder row so the requested date appears in a report even if it has no data."""
    return df.sparkSession.range(1).select(F.lit(day).alias("report_date"))


def dau_hourly(active_devices: DataFrame) -> DataFrame:
    """Count devices by the hour of their first daily launch, so hourly counts sum to the daily total."""
    return active_devices.groupBy("log_date", "log_hour").agg(
        F.count("*").alias("devices")
    )


def compute_hourly_revenue(orders: DataFrame) -> DataFrame:
    """Compute order count and revenue per hour, regardless of order status."""
    return orders.groupBy("create_date", "create_hour").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("order_amount")
    )


def compute_daily_dau(active_devices: DataFrame) -> DataFrame:
    """Count active devices (`dau`) and new devices (`new_mid`) per day."""
    return (
        with_new_device_flag(active_devices)
        .groupBy("report_date")
        .agg(F.count("*").alias("dau"), F.count_if("is_new").alias("new_mid"))
    )


def _compute_dau_for_day(device_days: DataFrame, day: date) -> DataFrame:
    """Count one day's active and new devices from their first and last dates up to that day; allows duplicates."""
    active_date = F.col("log_date").cast("date")
    return (
        device_days.filter(F.col("log_date") <= str(day))
        .groupBy("mid")
        .agg(
            (F.max(active_date) == day).alias("active"),
            (F.min(active_date) == day).alias("new"),
        )
        .agg(
            F.lit(day).alias("report_date"),
            F.count_if("active").alias("dau"),
            F.count_if("new").alias("new_mid"),
        )
    )


def compute_daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute revenue per day, regardless of order status."""
    report_date = F.col("create_date").cast("date").alias("report_date")
    return orders.groupBy(report_date).agg(F.sum("total_amount").alias("order_amount"))


def with_cumulative_revenue(hourly: DataFrame) -> DataFrame:
    """Add each day's running revenue total to the output of `compute_hourly_revenue`."""
    cumulative_window = Window.partitionBy("create_date").orderBy("create_hour")
    return hourly.withColumn(
        "running_amount", F.sum("order_amount").over(cumulative_window)
    )


def compute_daily_totals(
    active_devices: DataFrame, orders: DataFrame, report_date: date | None = None
) -> DataFrame:
    """Compute the three KPIs for one date or every date with data. Revenue is null on days without orders."""
    if report_date is None:
        kpis = union_by_name(
            compute_daily_dau(active_devices), compute_daily_revenue(orders)
        )
    else:
        day_orders = orders.filter(F.col("create_date") == str(report_date))
        kpis = union_by_name(
            _compute_dau_for_day(active_devices, report_date),
            compute_daily_revenue(day_orders),
        )
    return _unpivot_kpis(kpis)


def compute_totals_for_day(
    active_devices: DataFrame, new_devices: DataFrame, orders: DataFrame, day: date
) -> DataFrame:
    """Compute the same KPIs as `compute_daily_totals` from inputs already filtered to one day."""
    kpis = union_by_name(
        active_devices.agg(F.count("*").alias("dau")),
        new_devices.agg(F.count("*").alias("new_mid")),
        orders.agg(F.sum("total_amount").alias("order_amount")),
    )
    return _unpivot_kpis(kpis.withColumn("report_date", F.lit(day)))


def _unpivot_kpis(kpis: DataFrame) -> DataFrame:
    daily = kpis.groupBy("report_date").agg(
        *(F.sum(name).cast("double").alias(name) for name in KPI_LABELS)
    )
    kpi_structs = [
        F.struct(
            F.lit(name).alias("id"),
            F.lit(position).alias("position"),
            F.lit(label).alias("name"),
            F.col(name).alias("value"),
        )
        for position, (name, label) in enumerate(KPI_LABELS.items(), start=1)
    ]
    return daily.fillna(0, ["dau", "new_mid"]).select(
        "report_date", F.inline(F.array(*kpi_structs))
    )


def build_hourly_series(
    active_devices: DataFrame,
    orders: DataFrame,
    metrics: Sequence[str] = HOURLY_METRICS,
) -> DataFrame:
    """Build a sparse series per metric as (`report_date`, `id`, `report_hour`, `value`) with exact values."""
    series_by_metric = {
        "dau": dau_hourly(active_devices),
        "order_amount": compute_hourly_revenue(orders).drop("orders"),
    }
    if not metrics or not set(metrics) <= set(series_by_metric):
        raise ValueError(
            f"unknown metric among {list(metrics)}; choose from {', '.join(series_by_metric)}"
        )
    series = union_by_name(
        *(
            series_by_metric[metric]
            .toDF("day", "report_hour", "value")
            .withColumn("id", F.lit(metric))
            for metric in metrics
        )
    )
    return series.select(
        F.col("day").cast("date").alias("report_date"), "id", "report_hour", "value"
    )


def fill_missing_hours(
    hourly: DataFrame, key_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures per key and `report_hour`, zero-filling gaps so every key has all 24 hours."""
    matches_hour = F.col("report_hour") == F.col("hour")
    return (
        hourly.withColumn("hour", F.explode(F.lit(list(HOURS))))
        .groupBy(*key_cols, "hour")
        .agg(
            *(
                F.zeroifnull(F.sum(F.when(matches_hour, F.col(name)))).alias(name)
                for name in measures
            )
        )
        .withColumnRenamed("hour", "report_hour")
    )


def hourly_comparison(
    active_devices: DataFrame,
    orders: DataFrame,
    metrics: Sequence[str] = HOURLY_METRICS,
    report_date: date | None = None,
) -> DataFrame:
    """Compare each metric's 24 hourly values with the previous day's, for one date or every date with data."""
    if report_date is None:
        series = build_hourly_series(active_devices, orders, metrics)
        is_report_date = F.bool_or(F.col("days_later") == 0).over(
            Window.partitionBy("report_date")
        )
    else:
        days = get_comparison_dates(report_date)
        series = build_hourly_series(
            active_devices.filter(F.col("log_date").isin(days)),
            orders.filter(F.col("create_date").isin(days)),
            metrics,
        )
        series = union_by_name(series, _build_placeholder_day(orders, report_date))
        is_report_date = F.col("report_date") == report_date

    def get_lagged_value(lag_days: int) -> Column:
        return F.when(
            (F.col("days_later") == lag_days) & (F.col("curve") == F.col("id")),
            F.col("value"),
        )

    comparison = (
        series.withColumnRenamed("id", "curve")
        .withColumn("days_later", F.explode(F.lit([0, 1])))
        .withColumn("report_date", F.date_add("report_date", F.col("days_later")))
        .withColumn("reported", is_report_date)
        .filter("reported")
        .withColumn("id", F.explode(F.lit(list(metrics))))
        .withColumns({"today": get_lagged_value(0), "yesterday": get_lagged_value(1)})
    )
    filled = fill_missing_hours(
        comparison, ["report_date", "id"], ["today", "yesterday"]
    )
    return filled.withColumns(
        {name: F.col(name).cast("double") for name in ("today", "yesterday")}
    )


def serialize_totals(totals: DataFrame) -> DataFrame:
    """Serialize `compute_daily_totals` output to one `response` per day: a JSON array of KPIs in display order."""
    sorted_kpis = F.sort_array(
        F.collect_list(
            F.struct("position", F.struct("id", "name", "value").alias("figure"))
        )
    )
    return totals.groupBy("report_date").agg(
        F.to_json(sorted_kpis["figure"], KEEP_NULLS).alias("response")
    )


def serialize_comparison(comparison: DataFrame) -> DataFrame:
    """Serialize `hourly_comparison` output to one `response` per day and metric: two hour-to-value JSON maps."""
    hourly_maps = [
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("report_hour", name)))
        ).alias(name)
        for name in ("today", "yesterday")
    ]
    return comparison.groupBy("report_date", "id").agg(
        F.to_json(F.struct(*hourly_maps)).alias("response")
    )


def with_previous_day(daily: DataFrame, measure: str) -> DataFrame:
    """Add `previous_date`, the calendar day before `report_date`, and that day's measure (null if missing)."""
    previous_day = daily.select(
        F.col("report_date").alias("previous_date"),
        F.col(measure).alias(f"previous_{measure}"),
    )
    current_day = daily.withColumn("previous_date", F.date_sub("report_date", 1))
    return current_day.join(previous_day, "previous_date", "left").select(
        *daily.columns, *previous_day.columns
    )


def compute_payment_shares(orders: DataFrame) -> DataFrame:
    """Count orders per day and payment method, with each method's `share` of the daily total."""
    daily_order_count = F.sum("orders").over(Window.partitionBy("create_date"))
    return (
        orders.groupBy("create_date", or_unknown("payment_way").alias("payment_way"))
        .agg(F.count("*").alias("orders"))
        .withColumn("share", percentage("orders", daily_order_count))
    )


def build_hourly_maps(active_devices: DataFrame, orders: DataFrame) -> DataFrame:
    """Build an hour-to-value JSON object per day and metric. Amounts have exactly two decimal places."""
    formatted_dau = F.when(
        F.col("id") == "dau", F.col("value").cast("bigint").cast("string")
    )
    json_entry = F.format_string(
        '"%s":%s', "report_hour", formatted_dau.otherwise(F.col("value").cast("string"))
    )
    json_entries = F.array_join(F.sort_array(F.collect_list(json_entry)), ",")
    return (
        build_hourly_series(active_devices, orders)
        .groupBy("report_date", "id")
        .agg(
            F.count("*").cast("int").alias("hours"),
            F.format_string("{%s}", json_entries).alias("series"),
        )
    )


def hourly_activity_tiles(launches: DataFrame, users: DataFrame) -> DataFrame:
    """Count launches, devices, accounts, cumulative DAU and new accounts for every hour of each day with a launch."""
    launches = launches.withColumn("hour_ms", floor_to_multiple("ts", HOUR_MS))
    device_hours = launches.select("hour_ms", "mid").distinct()
    metric_inputs = {
        "launches": launches.select("hour_ms", "seq").distinct(),
        "active_devices": device_hours,
        "active_accounts": launches.filter(non_empty("uid"))
        .select("hour_ms", "uid")
        .distinct(),
        "running_dau": device_hours.groupBy(utc_date("hour_ms"), "mid").agg(
            F.min("hour_ms").alias("hour_ms")
        ),
        "new_accounts": users.groupBy("id").agg(
            floor_to_multiple(F.min(arrival_ms()), HOUR_MS).alias("hour_ms")
        ),
    }
    hourly = union_by_name(
        *(
            df.groupBy("hour_ms").agg(F.count("*").alias(name))
            for name, df in metric_inputs.items()
        )
    )
    hourly = hourly.withColumns(
        {"report_date": utc_date("hour_ms"), "report_hour": format_hour("hour_ms")}
    )
    day_window = Window.partitionBy("report_date")
    return (
        fill_missing_hours(hourly, ["report_date"], list(metric_inputs))
        .withColumn(
            "running_dau", F.sum("running_dau").over(day_window.orderBy("report_hour"))
        )
        .withColumn("day_launches", F.sum("launches").over(day_window))
        .filter(F.col("day_launches") > 0)
        .drop("day_launches")
    )


def sales_by_province(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Aggregate orders and revenue for every province on each day with orders; unknown provinces group under null."""
    measures = ("orders", "order_amount")
    daily_sales = materialize(
        orders.groupBy(
            "create_date", F.col("province_id").alias("stated_province")
        ).agg(F.count("*").alias("orders"), F.sum("total_amount").alias("order_amount"))
    )
    order_dates = daily_sales.select(F.collect_set("create_date")).scalar()
    return (
        union_by_name(
            daily_sales.join(
                provinces, F.col("stated_province") == F.col("province_id"), "left"
            ),
            provinces.withColumn("days", order_dates).withColumn(
                "create_date", F.explode("days")
            ),
        )
        .groupBy("create_date", "province_id", "province_name")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in measures))
    )
