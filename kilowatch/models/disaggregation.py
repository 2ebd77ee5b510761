"""Disaggregate high-usage windows by appliance using the logger's power curve.

Appliances switch on and off, so the curve moves between a few steady levels. Each step between
adjacent levels is a layer: a single load that was running whenever the curve reached that level.
Each layer is assigned to the appliance kind most likely to draw that power at that hour of the day.

A kind's signature describes its power draw and has two sources. Appliance messages cover many kinds
but have no unit; their values are assumed to be kWh per window. Circuit clamps measure a few
high-power kinds in kW. Kinds with similar power draw are distinguished mainly by their priors,
which is reflected in an estimate's ``confidence``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.numbers import round_half_up
from kilowatch.functions.times import HOUR, HOURS_PER_DAY, slot_of_day
from kilowatch.operators.joins import KeyLookup
from kilowatch.operators.usage import is_over_limit
from kilowatch.reports.power import SECONDS_PER_HOUR, compute_hold_durations
from kilowatch.rules import DEFAULT_RULES, UsageRules
from kilowatch.schemas import WINDOW_KEY
from kilowatch.workspace import materialize

# Labels for the household's base load and for layers that match no known kind. Kinds are
# lowercase, so they cannot collide with these labels.
ALWAYS_ON = "ALWAYS_ON"
UNKNOWN = "UNKNOWN"

# A new level starts at a jump of this many kW plus this share of power, as noise scales with power.
_LEVEL_JUMP_KW, _LEVEL_JUMP_SHARE = 0.15, 0.04
# Minimum relative spread of signatures fitted from messages and from clamps, respectively.
_MESSAGE_SPREAD, _CLAMP_SPREAD = 0.1, 0.04
_IQR_PER_SIGMA = 1.349
# Layers are joined to kinds on 2%-wide power bands. A kind covers this many spreads on each side.
_BANDS_PER_LOG_UNIT, _REACH_SPREADS = 50, 3.5
# Weight of the unknown class in the confidence: roughly that of a common kind at its range limit.
_UNKNOWN_WEIGHT = 5e-4


def fit_appliance_signatures(
    records: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Fit signatures from appliance records, grouping devices such as ``oven-000012`` by kind."""
    kind = F.regexp_replace(F.lower(F.trim("appliance")), r"-\d+\z", "")
    power = F.col("consumption") * (HOUR / rules.window)
    return _fit_signatures(
        records.where(power > 0).select(kind, "event_time", power), _MESSAGE_SPREAD
    )


def fit_circuit_signatures(samples: DataFrame) -> DataFrame:
    """Fit signatures from clamp samples, excluding standby power too small to form a layer."""
    active_samples = samples.where(F.col("power_kw") > _LEVEL_JUMP_KW)
    observations = active_samples.select(F.lower("appliance"), "sampled_at", "power_kw")
    return _fit_signatures(observations, _CLAMP_SPREAD)


def compute_power_layers(
    samples: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Split each over-limit window into layers with ``layer_kw`` and ``energy_kwh``.

    ``is_standing`` marks the bottom layer, or base load: the household's minimum observed power.
    A window's layer energies sum to its total.
    """
    power = F.col("power_kw")
    seconds = F.col("seconds")
    by_power = Window.partitionBy(*WINDOW_KEY).orderBy(power)
    is_new_level = power - F.lag(power).over(
        by_power
    ) > _LEVEL_JUMP_KW + _LEVEL_JUMP_SHARE * F.abs(power)
    mean_power = F.sum(power * seconds) / F.sum(seconds)
    levels = materialize(
        compute_hold_durations(samples, rules)
        .withColumn("jumps", is_new_level)
        .withColumn("level", F.count_if("jumps").over(by_power))
        .groupBy(*WINDOW_KEY, "level")
        .agg(mean_power.alias("power_kw"), F.sum(seconds).alias("seconds"))
    )
    base_loads = levels.groupBy("household_id").agg(
        F.greatest(F.min(power), F.lit(0.0)).alias("standing_kw")
    )

    window_kwh = (
        F.sum(power * seconds).over(Window.partitionBy(*WINDOW_KEY)) / SECONDS_PER_HOUR
    )
    at_or_above = by_power.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level_stats = levels.withColumns(
        {
            "window_kwh": window_kwh,
            "below_kw": F.lag(power).over(by_power),
            "hours": F.sum(seconds).over(at_or_above) / SECONDS_PER_HOUR,
        }
    )
    base_kw = F.when(F.isnull("below_kw"), F.least("standing_kw", power))
    layer_map = F.create_map(
        F.lit(True), base_kw, F.lit(False), power - F.coalesce("below_kw", base_kw)
    )
    layers = F.explode(layer_map).alias("is_standing", "layer_kw")
    return (
        level_stats.where(
            is_over_limit(rules, round_half_up(F.col("window_kwh"), rules.decimals))
        )
        .join(base_loads, "household_id")
        .select(*WINDOW_KEY, "window_kwh", "hours", layers)
        .where(F.col("layer_kw") != 0)
        .withColumn("energy_kwh", F.col("layer_kw") * F.col("hours"))
    )


def disaggregate(
    samples: DataFrame, signatures: DataFrame, rules: UsageRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate energy, share and confidence per high-usage window and predicted appliance."""
    join_keys = {
        "band": _power_band(F.log("layer_kw")),
        "hour": slot_of_day("window_start", HOUR),
    }
    layers = materialize(compute_power_layers(samples, rules).withColumns(join_keys))
    predictions = _predict_appliance_kinds(
        layers.groupBy(*join_keys).count(), signatures
    )

    is_base_load = F.col("is_standing")
    energy = F.col("energy_kwh")
    appliance = F.when(is_base_load, ALWAYS_ON).otherwise(
        F.coalesce("kind", F.lit(UNKNOWN))
    )
    probability = F.coalesce(F.when(~is_base_load, F.col("chance")), F.lit(1.0))
    return (
        KeyLookup(predictions, list(join_keys), "count")
        .attach(layers, "left")
        .groupBy(*WINDOW_KEY, appliance.alias("appliance"))
        .agg(
            F.sum(energy).alias("energy_kwh"),
            F.try_divide(F.sum(energy), F.max("window_kwh")).alias("share"),
            F.try_divide(
                F.sum(probability * F.abs(energy)), F.sum(F.abs(energy))
            ).alias("confidence"),
        )
    )


def _fit_signatures(observations: DataFrame, min_spread: float) -> DataFrame:
    """Estimate the log operating power in kW, its spread and the hourly priors for each ``kind``.

    Rare kinds are not filtered out; they just get a small prior.
    """
    hourly_counts_sql = ", ".join(
        f"count_if(hour = {hour})" for hour in range(HOURS_PER_DAY)
    )
    kind_stats = materialize(
        observations.toDF("kind", "time", "kw")
        .withColumn("hour", slot_of_day("time", HOUR))
        .groupBy("kind")
        .agg(
            F.count("*").alias("records"),
            F.percentile_approx(F.log("kw"), [0.25, 0.5, 0.75]).alias("quartiles"),
            F.expr(f"array({hourly_counts_sql})").alias("hours"),
        )
    )
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    total_records = F.col("all_records")
    spread = F.greatest((q3 - q1) / _IQR_PER_SIGMA, F.lit(min_spread))
    prior = F.transform(
        "hours", lambda count: (count + 1) * HOURS_PER_DAY / total_records
    )
    return kind_stats.withColumn(
        "all_records", kind_stats.agg(F.sum("records")).scalar()
    ).select(
        "kind", median.alias("log_kw"), spread.alias("spread"), prior.alias("prior")
    )


def _power_band(log_kw: Column) -> Column:
    """Bucket log power into a band. A null logarithm gets a sentinel band that matches no kind."""
    return F.coalesce(F.floor(log_kw * _BANDS_PER_LOG_UNIT), F.lit(-(1 << 62)))


def _predict_appliance_kinds(buckets: DataFrame, signatures: DataFrame) -> DataFrame:
    """Predict the most likely ``kind`` and its probability per matched ``band`` and ``hour``.

    A kind's weight is its prior for the hour times its log-normal density at the band's midpoint.
    """
    log_kw, spread = F.col("log_kw"), F.col("spread")
    bands = F.sequence(
        *(_power_band(log_kw + sign * _REACH_SPREADS * spread) for sign in (-1, 1))
    )
    z_score = ((F.col("band") + 0.5) / _BANDS_PER_LOG_UNIT - log_kw) / spread
    weight = F.get("prior", "hour") * F.exp(-z_score * z_score / 2) / spread
    return (
        buckets.join(signatures.withColumn("band", F.explode(bands)), "band")
        .groupBy(buckets.columns)
        .agg(
            F.max(F.struct(weight, "kind"))["kind"].alias("kind"),
            (F.max(weight) / (F.sum(weight) + _UNKNOWN_WEIGHT)).alias("chance"),
        )
    )
