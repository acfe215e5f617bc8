"""Detect holding patterns in flight tracks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywx.functions.geo import bearing_deg, point, angle_difference_deg
from skywx.operators.tracks import (
    LEG_KEY,
    aggregate_leg_chunks,
    get_track_points,
    with_step_metrics,
)
from skywx.sources.tables import read_table

# Shorter steps have no reliable course, and longer ones are caused by position outliers.
VALID_STEP_RANGE_KM = (0.5, 30)
HOLDING_TURN_RANGE_DEG = 330


def compute_turn_range(positions: DataFrame) -> DataFrame:
    """Compute ``swing_deg`` per leg: the range of the cumulative turn angle between airborne steps.

    Turns are first accumulated within each ten-minute chunk of a leg, then combined across chunks in order.
    """
    is_valid_step = (
        F.col("step_km").between(*VALID_STEP_RANGE_KM) & F.col("climb_fpm").isNotNull()
    )
    step = F.struct(
        "aviation_time", bearing_deg(point("previous"), point()).alias("course")
    )
    chunks = aggregate_leg_chunks(
        with_step_metrics(get_track_points(positions)).withColumn(
            "step", F.when(is_valid_step, step)
        ),
        F.count("step").alias("counted_steps"),
        F.max_by("ciudad", "aviation_time").alias("last_city"),
        F.min("step").course.alias("first_course"),
        _accumulate_turns(F.sort_array(F.collect_list("step")).course).alias("turns"),
    )
    leg_window = Window.partitionBy(*LEG_KEY).orderBy("piece")
    previous_course = F.last("turns.course", True).over(
        leg_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    turn_range = F.max(F.col("offset") + F.col("turns.high")) - F.min(
        F.col("offset") + F.col("turns.low")
    )
    return (
        chunks.withColumn("course_before", previous_course)
        .withColumn(
            "turn_in",
            F.coalesce(
                angle_difference_deg(F.col("course_before"), F.col("first_course")),
                F.lit(0.0),
            ),
        )
        .withColumn(
            "offset",
            F.sum(F.col("turn_in") + F.col("turns.total")).over(leg_window)
            - F.col("turns.total"),
        )
        .groupBy(*LEG_KEY)
        .agg(
            F.max_by("last_city", "piece").alias("last_city"),
            F.sum("counted_steps").alias("counted_steps"),
            turn_range.alias("swing_deg"),
        )
    )


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the archived legs that turned through nearly a full circle or more, suggesting a holding pattern."""
    turn_ranges = compute_turn_range(read_table(spark, data_dir, "aircraft_positions"))
    return turn_ranges.where(F.col("swing_deg") >= HOLDING_TURN_RANGE_DEG)


def _accumulate_turns(courses: Column) -> Column:
    """Reduce ordered courses to the last ``course``, the cumulative turn ``total``, and its ``low`` and ``high``."""

    def build_state(
        course: Column, total: Column, min_total: Column, max_total: Column
    ) -> Column:
        return F.struct(
            course.alias("course"),
            total.alias("total"),
            min_total.alias("low"),
            max_total.alias("high"),
        )

    def update_state(acc: Column, course: Column) -> Column:
        total = acc.total + F.coalesce(
            angle_difference_deg(acc.course, course), F.lit(0.0)
        )
        return build_state(
            course, total, F.least(acc.low, total), F.greatest(acc.high, total)
        )

    zero = F.lit(0.0)
    return F.aggregate(
        courses, build_state(F.lit(None).cast("double"), zero, zero, zero), update_state
    )
