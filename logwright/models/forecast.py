"""Forecast each endpoint's hourly requests for a week, as level x time of day x day of week."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from logwright.functions.clock import HOUR

HOURS_PER_WEEK = 168

# Request count at which an endpoint's seasonality has the same weight as site-wide seasonality.
ENDPOINT_SEASONALITY_REQUESTS = 2_000


def forecast_week(
    metrics: DataFrame, start: datetime, half_life_days: float = 21
) -> DataFrame:
    """Return forecast and actual requests per endpoint for the 168 hours from ``start``.

    ``start`` must be on an hour boundary. The model is fitted on earlier rows only, with
    exponentially decaying daily weights. A day with no rows for any endpoint is treated as missing
    data rather than zero traffic.
    """
    start_seconds = unix_seconds(lit(start))
    offset = floor((unix_seconds("window_start") - start_seconds) / HOUR)
    decay_sql = f"greatest(pow(2, floor(offset / 24) / {half_life_days}D), 1E-9)"
    weighted = metrics.select(
        "endpoint", "request_count", offset.alias("offset")
    ).selectExpr(
        "*",
        f"INT(pmod(offset, {HOURS_PER_WEEK})) AS slot",
        f"IF(offset < 0, {decay_sql}, 0) AS weight",
    )
    exposure, site_load = _build_site_history_sql(weighted.filter("offset < 0"))

    slot_totals = (
        weighted.filter(f"offset < {HOURS_PER_WEEK}")
        .groupBy("endpoint", "slot")
        .agg(
            expr("sum(request_count * weight) AS load"),
            expr("sum(IF(offset < 0, request_count, NULL)) AS history"),
            expr("sum(IF(offset < 0, 0, request_count)) AS actual"),
        )
    )
    weekly_profiles = slot_totals.groupBy("endpoint").agg(
        expr("sum(history) AS history"),
        expr(
            "map_from_entries(collect_list(struct(slot, struct(load, actual)))) AS cells"
        ),
    )
    grid = (
        weekly_profiles.filter("history IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot")
        .selectExpr(
            "endpoint",
            "slot",
            "coalesce(cells[slot].actual, 0) AS actual_requests",
            f"abs(history) / (abs(history) + {ENDPOINT_SEASONALITY_REQUESTS}) AS trust",
            f"try_divide(coalesce(cells[slot].load, 0), {exposure}[slot DIV 24]) AS own",
            f"try_divide({site_load}[slot], {exposure}[slot DIV 24]) AS site",
        )
    )
    keys_by_grain = {
        "week": (),
        "hour": (expr("slot % 24"),),
        "day": (expr("slot DIV 24"),),
    }
    means = grid.withColumns(
        {
            f"{series}_{grain}": avg(series).over(Window.partitionBy("endpoint", *keys))
            for grain, keys in keys_by_grain.items()
            for series in ("own", "site")
        }
    )
    hour_factor, day_factor = (
        f"""coalesce(trust * try_divide(own_{grain}, own_week)
                     + (1 - trust) * try_divide(site_{grain}, site_week), 1)"""
        for grain in ("hour", "day")
    )
    return means.select(
        "endpoint",
        timestamp_seconds(start_seconds + col("slot") * HOUR).alias("hour_start"),
        "actual_requests",
        expr(
            f"greatest(own_week * {hour_factor} * {day_factor}, 0) AS forecast_requests"
        ),
    )


def _build_site_history_sql(history: DataFrame) -> tuple[str, str]:
    """Return two SQL arrays: total observed-day weight per weekday, weighted requests per slot."""
    hourly_sums = (
        expr(f"sum(IF(slot % 24 = {h}, request_count * weight, 0))") for h in range(24)
    )
    daily_totals = history.groupBy(expr("floor(offset / 24) AS day")).agg(
        array(F.max("weight"), *hourly_sums).alias("sums")
    )
    weekday_totals = daily_totals.groupBy(expr("pmod(day, 7)")).agg(
        expr(f"array({', '.join(f'sum(sums[{i}])' for i in range(25))})")
    )
    sums_by_weekday = dict(weekday_totals.collect())
    week = [sums_by_weekday.get(weekday, [0.0] * 25) for weekday in range(7)]
    exposure = [day[0] for day in week]
    load = [hour for day in week for hour in day[1:]]
    return tuple(
        f"array({', '.join(f'{x!r}D' for x in values)})" for values in (exposure, load)
    )
