"""Jobs over the cleaned outlet directory: load, headline numbers, rankings, facets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirsift.operators import listings, profile
from dirsift.operators.similarity import similar_pairs
from dirsift.plans.common import cleaned_directory, store_table
from dirsift.plans.exports import load_office_exports
from dirsift.session import run_dir
from dirsift.sources.versions import current_version, publish


def load_outlet_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the outlets table and store it; returns the stored table."""
    return store_table(cleaned_directory(spark, base_dir), spark, "load_outlet_directory", "outlets")


def merge_repeated_outlets(spark: SparkSession, base_dir: str) -> DataFrame:
    """List every outlet once; the merged directory and a map of all row ids to those kept are stored."""
    directory, out = cleaned_directory(spark, base_dir), run_dir(spark, "merge_repeated_outlets")
    listings.repeated_listings(directory).write.parquet(f"{out}/kept_rows")
    listings.merge_listings(directory, spark.read.parquet(f"{out}/kept_rows")).write.parquet(f"{out}/outlets")
    return spark.read.parquet(f"{out}/outlets")


def add_delivered_outlets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the outlets in the offices' files that the directory lacks; returns the stored new directory.

    The directory is cleaned and written once; new outlets are told from the stored rows and written beside them.
    """
    out = f"{run_dir(spark, 'add_delivered_outlets')}/outlets"
    cleaned_directory(spark, base_dir).withColumn("file", F.lit(None).cast("string")).write.parquet(out)
    directory = spark.read.parquet(out)
    new = listings.new_listings(directory, load_office_exports(spark, base_dir))
    directory.limit(0).unionByName(new, allowMissingColumns=True).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def standardize_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the directory with one spelling per state, district and bank, and missing states filled in."""
    return store_table(listings.unify_places(cleaned_directory(spark, base_dir)), spark, "standardize_directory", "outlets")


def refresh_directory(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take the offices' files into the directory and publish it as the new version of the table ``outlets`` in ``out_dir``.

    Later runs go on from the version published last; the first starts from the
    outlets table.  Without ``out_dir`` a new folder below the checkpoint folder is used.
    """
    root = out_dir or run_dir(spark, "refresh_directory")
    before = current_version(spark, root)
    directory = spark.read.parquet(f"{before}/outlets") if before else cleaned_directory(spark, base_dir)
    refreshed = listings.refresh_listings(directory, load_office_exports(spark, base_dir))
    return spark.read.parquet(f"{publish(spark, root, lambda folder: refreshed.write.parquet(f'{folder}/outlets'))}/outlets")


def similar_outlets(spark: SparkSession, base_dir: str, threshold: float = 0.75) -> DataFrame:
    """Pairs of outlets that are probably one outlet listed with small differences, for a person to check."""
    columns = [c for c in listings.SAME_LISTING if c != "bank"]
    return similar_pairs(merge_repeated_outlets(spark, base_dir), columns, threshold)


def overview_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlets, and exact distinct states, districts and banks."""
    return profile.overview_metrics(cleaned_directory(spark, base_dir))


def overview_metrics_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlets, with distinct counts estimated by mergeable sketches."""
    return profile.overview_metrics_approx(cleaned_directory(spark, base_dir))


def top_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten states with the most outlets."""
    return profile.top_k_categories(cleaned_directory(spark, base_dir), "state", 10)


def top_state_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """'<state>: <n> outlets' for the five largest states."""
    top = profile.top_k_categories(cleaned_directory(spark, base_dir), "state", 5)
    return profile.count_labels(top, "state")


def top_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten districts with the most outlets across all states."""
    return profile.top_k_categories(cleaned_directory(spark, base_dir), "district", 10)


def bank_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlets per bank and each bank's share of outlets naming a bank."""
    return profile.category_share(cleaned_directory(spark, base_dir), "bank")


def bank_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlets per (state, bank) and the bank's share within the state."""
    return profile.category_share_within(cleaned_directory(spark, base_dir), "state", "bank")


def district_counts_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: outlets, distinct districts and distinct banks."""
    return profile.counts_by_group(cleaned_directory(spark, base_dir), "state", ("district", "bank"))


def top_districts_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three districts with the most outlets in every state."""
    return profile.top_k_within(cleaned_directory(spark, base_dir), "state", "district", 3)


def facet_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sorted state, district and bank choices of the search form."""
    return profile.facet_lists(cleaned_directory(spark, base_dir))


def dependent_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every state, the sorted districts offered once it is chosen."""
    return profile.dependent_facet_values(cleaned_directory(spark, base_dir), "state", "district")


def term_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """District and state terms with their first spelling and position."""
    return profile.term_dictionary(cleaned_directory(spark, base_dir))


def facet_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dropdown choice: its exact count and the rows a search for it returns."""
    return profile.facet_hit_counts(cleaned_directory(spark, base_dir))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names that appear in several spellings differing only in case."""
    return profile.spelling_variants(cleaned_directory(spark, base_dir))


def shared_district_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """District names used under more than one state."""
    return profile.shared_district_names(cleaned_directory(spark, base_dir))


def analytics_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every number of the analytics page, stored as one panel table."""
    panels = profile.analytics_panels(cleaned_directory(spark, base_dir))
    return store_table(panels, spark, "analytics_dashboard", "panels")
