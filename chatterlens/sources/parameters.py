"""Loaders for manually maintained job parameter tables, which may be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.sources.tables import read_table


def load_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated search terms. A null ``case_sensitive`` defaults to true."""
    terms = read_table(spark, data_dir, "search_terms").dropna(subset=["term"])
    return terms.fillna({"case_sensitive": True}).distinct()


def load_cohort_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct markers for each non-null ``cohort``. Null and empty markers match nothing."""
    return (
        read_table(spark, data_dir, "cohort_markers")
        .dropna(subset=["cohort"])
        .distinct()
    )
