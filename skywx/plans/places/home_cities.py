"""Infer destinations for aircraft records that include precomputed distances to the home airports."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.cities import closest_city, home_airport_distances, preferred_city
from skywx.functions.geo import Point
from skywx.rules import HOME_AIRPORTS
from skywx.sources.sinks import write_to_sink
from skywx.sources.tables import read_table
from skywx.sources.workspace import create_scratch_folder


def assign_cities(aircraft: DataFrame) -> DataFrame:
    """Add ``ciudad`` in order of preference: Barcelona if closer than at least one other airport, then Girona."""
    return aircraft.withColumn("ciudad", preferred_city(_given_distances()))


def deliver_cities(aircraft: DataFrame, target: str) -> None:
    """Write every aircraft record, with its assumed destination, to a sink."""
    write_to_sink(assign_cities(aircraft), target)


def city_from_given_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign destinations from the supplied distances, write the rows to a scratch folder and read them back."""
    target = f"{create_scratch_folder(spark, 'cities')}/tagged"
    deliver_cities(read_table(spark, data_dir, "aircraft_distances"), target)
    return spark.read.parquet(target)


def compare_city_rules(aircraft: DataFrame) -> DataFrame:
    """Count rows by the city each rule assigns: by preference, by minimum supplied distance and by coordinates."""
    distances = _given_distances()
    location = Point(F.col("latitud"), F.col("longitud"))
    assignment_counts = aircraft.groupBy(
        preferred_city(distances).alias("rule_city"),
        F.when(_all_not_null(*distances.values()), closest_city(distances)).alias(
            "smallest_city"
        ),
        F.when(
            _all_not_null(*location), closest_city(home_airport_distances(location))
        ).alias("position_city"),
    ).agg(F.count("*").alias("aircraft_rows"))
    # collect_list is safe here: three cities plus null give at most 48 combinations.
    return (
        assignment_counts.agg(
            F.collect_list(F.struct("*")).alias("choices"),
            F.sum("aircraft_rows").alias("total"),
        )
        .select(F.inline("choices"), "total")
        .select(
            *assignment_counts.columns,
            (F.col("aircraft_rows") / F.col("total")).alias("share"),
        )
    )


def city_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the three city assignment rules disagree."""
    return compare_city_rules(read_table(spark, data_dir, "aircraft_distances"))


def _given_distances() -> dict[str, Column]:
    return {city: F.col(f"{city.lower()}_distance") for city in HOME_AIRPORTS}


def _all_not_null(*columns: Column) -> Column:
    return reduce(operator.and_, [column.isNotNull() for column in columns])
