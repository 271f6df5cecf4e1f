"""Flower measurements: load a headerless sample file with given names into a new
table, then store one species as a second table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.sinks import create_table, read_back
from quarry.sources import read_table, scan_csv_named
from quarry.workspace import run_folder

# Column names of the sample file, by position.
FLOWER_COLUMNS = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm", "species"]
SPECIES = ("Iris-setosa", "Iris-versicolor", "Iris-virginica")
# Keeps a species with equal measurements from ruling out all others (cm squared).
LEAST_VARIANCE = 0.001
# Species stored as the subset table, compared exactly.
SUBSET_SPECIES = "Iris-setosa"


def name_columns(raw: DataFrame) -> DataFrame:
    return raw.toDF(*FLOWER_COLUMNS)


def load_samples(samples: DataFrame, folder: str) -> DataFrame:
    """Create the samples table; fails without changes if it already exists."""
    create_table(name_columns(samples), f"{folder}/samples")
    return read_back(samples.sparkSession, f"{folder}/samples")


def load_sample_file(spark: SparkSession, path: str, folder: str) -> DataFrame:
    return load_samples(scan_csv_named(spark, path, [f"_c{i}" for i in range(5)]), folder)


def store_subset(samples: DataFrame, folder: str, species: str = SUBSET_SPECIES) -> DataFrame:
    create_table(samples.where(F.col("species") == species), f"{folder}/{species.lower()}")
    return read_back(samples.sparkSession, f"{folder}/{species.lower()}")


def load_flower_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_samples(read_table(spark, data_dir, "flower_samples"), run_folder(spark, "flowers"))


def flower_setosa_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "flowers")
    return store_subset(load_samples(read_table(spark, data_dir, "flower_samples"), folder), folder)


def fill_species(samples: DataFrame) -> DataFrame:
    """Add ``predicted``, the likeliest species by the measurements.

    Every species has a normal distribution per measurement, learned from the samples that
    name it exactly. Missing measurements say nothing; without any, the commonest species is
    predicted. Only the distributions' parameters, one row per species, leave the cluster.
    """
    measures = FLOWER_COLUMNS[:4]
    given = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in measures}
    learned = samples.where(F.col("species").isin(*SPECIES)).groupBy("species").agg(
        F.count("*").alias("n"), *[F.avg(x).alias(f"mean_{c}") for c, x in given.items()],
        *[F.var_pop(x).alias(f"var_{c}") for c, x in given.items()],
    ).collect()

    def likelihood(row: Row) -> Column:
        total = F.lit(math.log(row["n"]))
        for c, x in given.items():
            if row[f"mean_{c}"] is not None:
                spread = max(row[f"var_{c}"], LEAST_VARIANCE)
                total = total - F.coalesce((x - row[f"mean_{c}"]) ** 2 / (2 * spread) + math.log(spread) / 2, F.lit(0.0))
        return total

    ranked = [F.struct(likelihood(r).alias("likelihood"), F.lit(r["species"]).alias("species")) for r in learned]
    best = F.array_max(F.array(*ranked))["species"] if ranked else F.lit(SPECIES[0])
    return samples.withColumn("predicted", best)


def fill_species_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless sample file and predict the species of every sample."""
    samples = scan_csv_named(spark, path, FLOWER_COLUMNS, multiLine=True, escape='"')
    return fill_species(samples.select(*[F.col(c).cast("double") for c in FLOWER_COLUMNS[:4]], F.col("species").cast("string")))


LOAD_FLOWER_SAMPLES_SQL = """
SELECT _c0 AS sepal_length_cm, _c1 AS sepal_width_cm, _c2 AS petal_length_cm, _c3 AS petal_width_cm,
       _c4 AS species FROM flower_samples
"""
FLOWER_SETOSA_SUBSET_SQL = f"SELECT * FROM ({LOAD_FLOWER_SAMPLES_SQL}) WHERE species = 'Iris-setosa'"
