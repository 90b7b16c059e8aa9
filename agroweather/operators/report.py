"""Presentation of the weekly summary: display labels, column dictionary,
chronological order and the long-form data behind the report's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG, ReportConfig
from agroweather.operators.rolling import by

# Display label of each weekly summary column, in the report's column order
# (the published workbook's Spanish headers).
DISPLAY_LABELS = {
    "week_start": "Semana",
    "cycle": "Ciclo",
    "temp_mean_c": "Temperatura media (°C)",
    "temp_min_c": "Temperatura mínima (°C)",
    "temp_max_c": "Temperatura máxima (°C)",
    "humidity_mean_pct": "Humedad media (%)",
    "wind_mean_kmh": "Viento promedio (km/h)",
    "rain_daily_max_mm": "Precipitación máx. diaria (mm)",
    "solar_mean_wm2": "Radiación solar promedio (W/m²)",
    "rain_mm": "Precipitación estimada (mm)",
    "rain_60d_mm": "Precipitación estimada acumulada últimos 60 días (mm)",
    "energy_whm2": "Radiación estimada (Wh/m²)",
    "energy_60d_whm2": "Radiación estimada acumulada últimos 60 días (Wh/m²)",
    "thermal_ch": "Grados-día calefacción (HDD)",
    "thermal_8w_ch": "HDD acumulado últimos 60 días",
    "frost_days": "Días con heladas (< 4 °C)",
    "sunny_days": "Días soleados (Solar > 0 W/m²)",
}


def describe_columns(config: ReportConfig = DEFAULT_CONFIG) -> dict[str, str]:
    """What each weekly column holds, worded for the options in force."""
    frame = ("the last 60 days with readings, this one included" if config.frame == "rows"
             else "the 60 calendar days ending on that day")
    if config.thermal == "signed":
        thermal = f"sum of (T - {config.base_temp_c:g}) * {config.interval_hours:g} per reading (degree-hours, signed)"
    elif config.thermal == "heating":
        thermal = f"sum of ({config.base_temp_c:g} - T) * {config.interval_hours:g} over readings below {config.base_temp_c:g} °C"
    else:
        thermal = f"sum of ({config.base_temp_c:g} - T) * {config.interval_hours:g} per reading, unclipped"
    return {
        "station_id": "Station (logger) id",
        "week_start": "Monday that starts the week",
        "cycle": "Agricultural cycle number: rank of its start year among the station's years with readings",
        "temp_mean_c": "Mean temperature over the week's readings, °C",
        "temp_min_c": "Lowest temperature of the week, °C",
        "temp_max_c": "Highest temperature of the week, °C",
        "humidity_mean_pct": "Mean relative humidity, %",
        "wind_mean_kmh": "Mean wind speed, km/h",
        "rain_daily_max_mm": "Highest value of the rain gauge's daily running total in the week, mm",
        "solar_mean_wm2": "Mean irradiance over all readings, night zeros included, W/m²",
        "rain_mm": f"Estimated rain: sum of rate * {config.interval_hours:g} h, mm",
        "rain_60d_mm": f"Estimated rain over {frame}, on the week's last observed day, mm",
        "energy_whm2": f"Estimated solar energy: sum of irradiance * {config.interval_hours:g} h, Wh/m²",
        "energy_60d_whm2": f"Estimated solar energy over {frame}, on the week's last observed day, Wh/m²",
        "thermal_ch": f"Degree-hours: {thermal}",
        "thermal_8w_ch": f"Degree-hours over the last {config.rolling_weeks} weeks with readings",
        "frost_days": f"Days whose lowest temperature is below {config.frost_below_c:g} °C",
        "sunny_days": f"Days whose highest irradiance is above {config.sunny_above_wm2:g} W/m²",
    }


def with_descriptions(summary: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attach each column's description as schema metadata, so it travels
    with the table by name."""
    text = describe_columns(config)
    return summary.select(*[
        F.col(c).alias(c, metadata={"comment": text[c]}) if c in text else F.col(c)
        for c in summary.columns
    ])


def data_dictionary(spark: SparkSession, summary: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Two-column table pairing each summary column with its description,
    matched by name (labels are applied when present)."""
    text = describe_columns(config)
    label_of = {v: k for k, v in DISPLAY_LABELS.items()}
    rows = [(c, text.get(label_of.get(c, c))) for c in summary.columns]
    return spark.createDataFrame(rows, "column_name string, description string")


def label_columns(table: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Rename columns to display labels; absent columns are skipped."""
    mapping = DISPLAY_LABELS if mapping is None else mapping
    return table.withColumnsRenamed({k: v for k, v in mapping.items() if k in table.columns})


def order_columns(table: DataFrame, names) -> DataFrame:
    """Keep the listed columns that exist, in the listed order."""
    present = set(table.columns)
    return table.select(*[F.col(f"`{n}`") for n in names if n in present])


def published(summary: DataFrame, keys=("station_id",)) -> DataFrame:
    """The summary as growers read it: display labels in report order, after
    the key columns."""
    return order_columns(label_columns(summary), [*keys, *DISPLAY_LABELS.values()])


def chronological(table: DataFrame, keys=("station_id",), time_col: str = "week_start") -> DataFrame:
    """Number each key's rows from 1 in ascending time and sort by key and
    time (the position survives writers and readers that lose row order)."""
    keys = list(keys)
    return (table.withColumn("position", F.row_number().over(by(keys, time_col)).cast("long"))
            .orderBy(*keys, time_col))


# Chart series of the report: chart name and the weekly columns drawn in it.
BAR_CHARTS = (
    ("climate", ("temp_mean_c", "humidity_mean_pct", "wind_mean_kmh")),
    ("solar", ("solar_mean_wm2",)),
    ("frost", ("frost_days",)),
)
LINE_CHARTS = (("rain", "rain_60d_mm"), ("energy", "energy_60d_whm2"), ("thermal", "thermal_8w_ch"))


def series_weekly(summary: DataFrame, keys=("station_id",)) -> DataFrame:
    """Long form of the three weekly bar charts: one row per week and metric."""
    keys = list(keys)
    stacked = [
        F.struct(F.lit(chart).alias("chart"), F.lit(metric).alias("metric"),
                 F.col(metric).cast("double").alias("value"))
        for chart, metrics in BAR_CHARTS for metric in metrics
    ]
    return (summary.select(*keys, "week_start", F.explode(F.array(*stacked)).alias("s"))
            .select(*keys, "week_start", F.date_format("week_start", "yyyy-MM-dd").alias("week_label"),
                    "s.chart", "s.metric", "s.value"))


def series_accumulated(summary: DataFrame, keys=("station_id",)) -> DataFrame:
    """Long form of the three trailing-total line charts."""
    keys = list(keys)
    renamed = summary.select(*keys, "week_start",
                             *[F.col(col).cast("double").alias(name) for name, col in LINE_CHARTS])
    return renamed.unpivot([*keys, "week_start"], [name for name, _ in LINE_CHARTS], "metric", "value")


def series_comparison(summary: DataFrame, keys=("station_id",)) -> DataFrame:
    """The three trailing totals side by side per week, unscaled."""
    return summary.select(*keys, "week_start", *[col for _, col in LINE_CHARTS])
