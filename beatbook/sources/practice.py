"""Synthetic incidents with known arrest probabilities, for running jobs without the real export."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.draws import DEFAULT_SEED, uniform, uniform_int, weighted_choice


@dataclass(frozen=True)
class SyntheticProfile:
    """Distribution parameters for synthetic incidents. Types, districts and hours are uniformly distributed.

    The arrest probability is the type's base rate, increased for domestic incidents, decreased during
    the early-morning ``small_hours``, and clamped to ``chance_range``.
    """

    type_rates: Mapping[str, float]
    location_weights: Mapping[str, float]
    year_weights: Mapping[int, float]
    districts: int = 25
    domestic_share: float = 0.15
    domestic_effect: float = 0.20
    small_hours: tuple[int, int] = (2, 5)
    small_hours_effect: float = -0.10
    chance_range: tuple[float, float] = (0.01, 0.99)


# Default synthetic dataset: base arrest rate per type, and relative frequencies of locations and years.
DEFAULT_PROFILE = SyntheticProfile(
    type_rates={
        "NARCOTICS": 0.85,
        "PROSTITUTION": 0.80,
        "WEAPONS VIOLATION": 0.60,
        "BATTERY": 0.30,
        "ASSAULT": 0.25,
        "ROBBERY": 0.15,
        "THEFT": 0.10,
        "BURGLARY": 0.08,
        "MOTOR VEHICLE THEFT": 0.06,
        "CRIMINAL DAMAGE": 0.05,
    },
    location_weights={
        "STREET": 0.31,
        "RESIDENCE": 0.17,
        "APARTMENT": 0.08,
        "SIDEWALK": 0.06,
        "OTHER": 0.04,
        "PARKING LOT/GARAGE(NON.RESID.)": 0.03,
        "SCHOOL": 0.03,
        "ALLEY": 0.025,
        "RESIDENCE-GARAGE": 0.02,
        "SMALL RETAIL STORE": 0.018,
        "RESTAURANT": 0.015,
        "DEPARTMENT STORE": 0.012,
    },
    year_weights={
        2020: 0.05,
        2021: 0.06,
        2022: 0.10,
        2023: 0.40,
        2024: 0.25,
        2025: 0.14,
    },
)
DEFAULT_SIZE = 10_000


def generate_incidents(
    spark: SparkSession,
    n_rows: int = DEFAULT_SIZE,
    profile: SyntheticProfile = DEFAULT_PROFILE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``n_rows`` incidents on the executors. Each depends only on its id, the profile and the seed."""
    draw_names = ("type", "district", "location", "year", "hour", "domestic", "arrest")
    draws_df = spark.range(n_rows).select(
        "id", *(uniform("id", name, seed).alias(f"{name}_draw") for name in draw_names)
    )
    type_index = uniform_int(F.col("type_draw"), len(profile.type_rates))
    features_df = draws_df.select(
        F.col("id").alias("incident_id"),
        (uniform_int(F.col("district_draw"), profile.districts) + 1).alias("district"),
        F.get(F.lit(list(profile.type_rates)), type_index).alias("primary_type"),
        weighted_choice(F.col("location_draw"), profile.location_weights).alias(
            "location_description"
        ),
        weighted_choice(F.col("year_draw"), profile.year_weights).alias(
            "incident_year"
        ),
        uniform_int(F.col("hour_draw"), 24).alias("hour_of_day"),
        (F.col("domestic_draw") < profile.domestic_share).alias("domestic"),
        F.get(F.lit(list(profile.type_rates.values())), type_index).alias("type_rate"),
        "arrest_draw",
    )
    arrest_prob = (
        F.col("type_rate")
        + F.col("domestic").cast("int") * profile.domestic_effect
        + F.col("hour_of_day").between(*profile.small_hours).cast("int")
        * profile.small_hours_effect
    )
    min_prob, max_prob = map(F.lit, profile.chance_range)
    is_arrest = F.col("arrest_draw") < F.greatest(
        min_prob, F.least(max_prob, arrest_prob)
    )
    return features_df.withColumn("arrest", is_arrest).drop("type_rate", "arrest_draw")
