"""Tweet lines grouped by the author's home location: top locations and per-location bins.

All lines from a handle with a home location are counted, including blank and short lines.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat, count, lit

from chatterlens.functions.text import sanitise
from chatterlens.functions.values import concat_in_order
from chatterlens.operators.joins import lookup_join
from chatterlens.operators.ordering import with_position
from chatterlens.operators.ranking import TieStrategy, top_scores
from chatterlens.sources.handles import with_handle
from chatterlens.sources.profiles import homes, parse_profiles, profile_faults
from chatterlens.sources.tables import Paths, read_lines, tweet_and_profile_paths
from chatterlens.sources.text_files import with_stable_ids
from chatterlens.storage.reports import Report, ReportWriter
from chatterlens.storage.scratch import Scratch, new_scratch_path, materialise

TOP_LOCATIONS = 5
LINES_PER_CHUNK = 1_000

# The names of the two outputs.
RANKING_OUTPUT, BINS_OUTPUT = "Top5", "bins"


def count_by_location(tweets: DataFrame, home_locations: DataFrame) -> DataFrame:
    """Return ``n_tweets`` per ``location``. Only per-handle counts are shuffled for the join."""
    joined = tweets.groupBy("handle").count().join(home_locations, "handle")
    return joined.groupBy("location").agg(F.sum("count").alias("n_tweets"))


def rank_locations(
    tweets: DataFrame,
    profiles: DataFrame,
    k: int = TOP_LOCATIONS,
    ties: TieStrategy = "collapse",
) -> DataFrame:
    """Return the top ``k`` locations by ``n_tweets``; ties go to the name that sorts last."""
    return _top_locations(count_by_location(tweets, homes(profiles)), k, ties)


def bin_lines(tweets: DataFrame, home_locations: DataFrame) -> DataFrame:
    """Return ``line_id``, ``location`` and the sanitised ``text`` of each full line."""
    lines = tweets.select("line_id", "handle", sanitise("line").alias("text"))
    joined = lookup_join(lines, home_locations, ["handle"], spread_by=["line_id"])
    return joined.select("line_id", "location", "text")


def assign_chunks(
    binned: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Materialise each line's ``location`` and chunk number (``piece``), without using its text."""
    with Scratch(binned.sparkSession) as scratch:
        numbered = with_position(
            binned.drop("text"), ["line_id"], ["location"], scratch
        )
        chunk_number = (
            ceil(col("position") / lines_per_chunk).cast("int").alias("piece")
        )
        return materialise(numbered.select("line_id", "location", chunk_number))


def concatenate_bins(tweets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Concatenate each chunk from :func:`assign_chunks` as ``:line:line...``.

    A whole bin would not fit in one string, so lines are collected per chunk. A single shuffle
    both groups the lines and orders the result by location and chunk number.
    """
    texts = tweets.select("line_id", concat(lit(":"), sanitise("line")).alias("text"))
    return (
        assignments.join(texts, "line_id")
        .repartitionByRange("location", "piece")
        .groupBy("location", "piece")
        .agg(
            count("*").cast("int").alias("n_lines"),
            concat_in_order("text", "line_id").alias("bin_text"),
        )
        .sortWithinPartitions("location", "piece")
    )


def run_top_locations(
    spark: SparkSession, tweets: Paths, profiles: Paths, output: str
) -> Report:
    """Write ``location<TAB>n_tweets`` to the ``Top5`` output, lowest count first."""
    job = _LocationJob(spark, "top_locations", tweets, profiles, output)
    return job.report.publish(
        job.write_ranking(count_by_location(job.tweets, job.homes))
    )


def run_location_bins(
    spark: SparkSession, tweets: Paths, profiles: Paths, output: str
) -> Report:
    """Write ``location<TAB>text`` per line to the ``bins`` output, counting one record per bin."""
    job = _LocationJob(spark, "location_bins", tweets, profiles, output)
    return job.report.publish(
        job.write_lines(count_by_location(job.tweets, job.stored_homes))
    )


def run_locations(
    spark: SparkSession, tweets: Paths, profiles: Paths, output: str
) -> Report:
    """Write the ``Top5`` and ``bins`` outputs, reusing the same home locations and totals.

    The returned report's rows contain the ranking.
    """
    job = _LocationJob(spark, "locations", tweets, profiles, output)
    with Scratch(spark) as scratch:
        totals = scratch.save(count_by_location(job.tweets, job.stored_homes))
        job.write_lines(totals)
        return job.report.publish(job.write_ranking(totals))


def run_location_bin_texts(
    spark: SparkSession, tweets: Paths, profiles: Paths, output: str
) -> Report:
    """Write ``location<TAB>bin_text`` and two blank lines per chunk to the ``bins`` output."""
    job = _LocationJob(spark, "location_bin_texts", tweets, profiles, output)
    chunks, _ = job.write_pieces()
    return job.report.publish(chunks)


def run_location_report(
    spark: SparkSession, tweets: Paths, profiles: Paths, output: str
) -> Report:
    """Write the chunked bins and the ranking.

    The returned report's rows are the union of both, labelled by the ``output`` column.
    """
    job = _LocationJob(spark, "location_report", tweets, profiles, output)
    chunks, totals = job.write_pieces()
    n_tweets = col("n_lines").cast("bigint").alias("n_tweets")
    bins_label = lit(BINS_OUTPUT).alias("output")
    bins = chunks.select(bins_label, "location", "piece", n_tweets, "bin_text")
    ranking_columns = {"output": lit(RANKING_OUTPUT), "piece": lit(1)}
    ranking = job.write_ranking(totals).withColumns(ranking_columns)
    return job.report.publish(bins.unionByName(ranking, allowMissingColumns=True))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five locations with the most tweets."""
    output = new_scratch_path(spark, "top_locations")
    return run_top_locations(spark, *tweet_and_profile_paths(data_dir), output).rows


def location_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin sanitised tweet lines by their author's location."""
    output = new_scratch_path(spark, "location_bins")
    return run_location_bins(spark, *tweet_and_profile_paths(data_dir), output).rows


def location_bin_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each location's sanitised tweet lines in chunks of 1,000."""
    output = new_scratch_path(spark, "location_bin_texts")
    return run_location_bin_texts(
        spark, *tweet_and_profile_paths(data_dir), output
    ).rows


def location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location bins and the top five locations in one job."""
    output = new_scratch_path(spark, "location_report")
    return run_location_report(spark, *tweet_and_profile_paths(data_dir), output).rows


class _LocationJob:
    """Shared inputs and output writers for the location reports."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        tweets: Paths,
        profiles: Paths,
        output: str,
    ) -> None:
        self.report = ReportWriter(
            spark, name, output, tweets=tweets, profiles=profiles
        )
        self.tweets = with_handle(read_lines(spark, tweets))
        parsed = parse_profiles(read_lines(spark, profiles))
        self.homes = homes(self.report.count_faults(parsed, profile_faults()))

    @cached_property
    def stored_homes(self) -> DataFrame:
        return materialise(self.homes)

    def write_ranking(self, totals: DataFrame) -> DataFrame:
        ranking = materialise(_top_locations(totals))
        self.report.write(
            ranking, ["location", "n_tweets"], ["n_tweets"], RANKING_OUTPUT
        )
        return ranking

    def write_lines(self, totals: DataFrame) -> DataFrame:
        """Write the binned lines with a single sort and no intermediate copy of the text."""
        binned = bin_lines(self.tweets, self.stored_homes)
        order = ["location", "line_id"]
        self.report.write(
            binned, ["location", "text"], order, BINS_OUTPUT, totals.count()
        )
        return binned

    def write_pieces(self) -> tuple[DataFrame, DataFrame]:
        """Write the chunks and return them with the per-location totals.

        The totals come from the chunk assignments, which avoids rescanning the exports.
        """
        tweets = with_stable_ids(self.tweets)
        assignments = assign_chunks(bin_lines(tweets, self.homes))
        chunks = concatenate_bins(tweets, assignments)
        fields = ["location", concat("bin_text", lit("\n\n"))]
        self.report.write(chunks, fields, output=BINS_OUTPUT)
        return chunks, assignments.groupBy("location").agg(count("*").alias("n_tweets"))


def _top_locations(
    totals: DataFrame, k: int = TOP_LOCATIONS, ties: TieStrategy = "collapse"
) -> DataFrame:
    return top_scores(totals, "n_tweets", "location", k, ties).select(
        "location", "n_tweets"
    )
