"""Mention graph analyses: edges, influence, communities and reachability."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from chatterlens.functions.text import mentions
from chatterlens.operators.graph.communities import find_communities
from chatterlens.operators.graph.components import connected_components
from chatterlens.operators.graph.edges import to_undirected_links
from chatterlens.operators.graph.pagerank import pagerank
from chatterlens.operators.graph.triangles import triangle_counts
from chatterlens.operators.graph.waves import (
    most_common_label,
    smallest_label,
    propagate_labels,
)
from chatterlens.operators.joins import lookup_join
from chatterlens.sources.handles import load_handles
from chatterlens.sources.profiles import (
    homes,
    in_cohort,
    load_profiles,
    profile_handles,
)
from chatterlens.sources.tweets import load_tweets, real_tweets
from chatterlens.storage.scratch import Scratch, new_scratch_path, materialise
from chatterlens.storage.tables import write_table_metadata, write_table

EDGES_SCHEMA = (
    "author string, mentioned string, n_tweets bigint, first_at timestamp, last_at timestamp, "
    "has_profile boolean, mutual boolean"
)
MEMBERS_SCHEMA = "handle string, degree bigint, community string"


def extract_mentions(tweets: DataFrame) -> DataFrame:
    """Return ``author``, ``mentioned`` and ``created`` for each distinct mention in a tweet.

    Self-mentions are excluded.
    """
    mentioned = explode(array_distinct(mentions("text"))).alias("mentioned")
    exploded = real_tweets(tweets).select(
        col("handle").alias("author"), mentioned, "created"
    )
    return exploded.filter(col("author") != col("mentioned"))


def aggregate_mention_edges(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate mentions into directed edges with a tweet count, time range and ``mutual`` flag.

    The window is partitioned by unordered pair, so it holds at most an edge and its reverse.
    """
    edge_keys = ("author", "mentioned")
    edges = (
        extract_mentions(tweets)
        .groupBy(*edge_keys)
        .agg(
            count("*").alias("n_tweets"),
            F.min("created").alias("first_at"),
            F.max("created").alias("last_at"),
        )
    )
    lookup = (
        profile_handles(profiles).toDF("mentioned").withColumn("has_profile", lit(True))
    )
    pair_window = Window.partitionBy(least(*edge_keys), greatest(*edge_keys))
    return (
        lookup_join(edges, lookup, ["mentioned"], ["author"], "left")
        .fillna({"has_profile": False})
        .withColumn("mutual", count("*").over(pair_window) == 2)
    )


class MentionGraph:
    """Graph of mentions among a set of distinct ``handles``; other handles are ignored.

    Handles are mapped to order-preserving numeric node IDs, which are much cheaper to shuffle and
    compare in each iteration. The graph's tables are materialised in ``scratch``.
    """

    def __init__(self, tweets: DataFrame, handles: DataFrame, scratch: Scratch) -> None:
        self._tweets = tweets
        self.scratch = scratch
        ordered = handles.select("handle").orderBy("handle")
        self._numbers = scratch.save(
            ordered.withColumn("node", monotonically_increasing_id())
        )
        self.nodes = self._numbers.select("node")

    def edges(self) -> DataFrame:
        """Materialise one directed edge from each author to each handle they mention."""
        return self.scratch.save(self._edges(self._tweets))

    def links(self, condition: Column | None = None) -> DataFrame:
        """Materialise the undirected edges, optionally filtering the tweets by ``condition``."""
        tweets = self._tweets if condition is None else self._tweets.filter(condition)
        return self.scratch.save(to_undirected_links(self._edges(tweets)))

    def to_nodes(self, df: DataFrame) -> DataFrame:
        """Replace the unique key ``handle`` with ``node``, dropping handles not in the graph."""
        return self._numbers.join(df, "handle").drop("handle")

    def to_handles(self, df: DataFrame, *label_columns: str) -> DataFrame:
        """Map the unique key ``node``, and the node IDs in ``label_columns``, back to handles."""
        columns = df.drop("node").columns
        for label in label_columns:
            joined = lookup_join(
                df, self._numbers.toDF("name", label), [label], ["node"], "left"
            )
            df = joined.drop(label).withColumnRenamed("name", label)
        return df.join(self._numbers, "node").select("handle", *columns)

    def _edges(self, tweets: DataFrame) -> DataFrame:
        pairs = extract_mentions(tweets).drop("created").distinct()
        src_ids = self._numbers.toDF("author", "src")
        dst_ids = self._numbers.toDF("mentioned", "dst")
        pairs = lookup_join(pairs, src_ids, ["author"], ["mentioned"])
        pairs = lookup_join(pairs.drop("author"), dst_ids, ["mentioned"], ["src"])
        return pairs.select("src", "dst")


def write_communities(graph: MentionGraph, path: str) -> DataFrame:
    """Write each linked handle's community; modularity is logged and saved as table metadata."""
    result = find_communities(graph.links(), graph.scratch)
    members = write_table(
        graph.to_handles(result.members, "community"), path, MEMBERS_SCHEMA
    )
    metadata = {"modularity": result.modularity, "converged": result.converged}
    write_table_metadata(members.sparkSession, path, metadata)
    return members


def compute_cohort_distances(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each handle's distance in ``hops`` from the Georgia cohort, and the nearest member."""
    with Scratch(tweets.sparkSession) as scratch:
        graph = MentionGraph(tweets, profile_handles(profiles), scratch)
        members = graph.to_nodes(profile_handles(profiles.filter(in_cohort())))
        seeds = members.withColumn("label", col("node"))
        reached = propagate_labels(seeds, graph.edges(), smallest_label, scratch)
        paths = graph.nodes.join(reached, "node", "left").select(
            "node", col("wave").alias("hops"), col("label").alias("origin")
        )
        return materialise(graph.to_handles(paths, "origin"))


def infer_locations(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Infer missing author locations by propagating the most common neighbouring location."""
    with Scratch(tweets.sparkSession) as scratch:
        graph = MentionGraph(
            tweets, real_tweets(tweets).select("handle").distinct(), scratch
        )
        known_locations = graph.to_nodes(homes(profiles).filter(col("location") != ""))
        seeds = known_locations.withColumnRenamed("location", "label")
        labelled = propagate_labels(seeds, graph.links(), most_common_label, scratch)
        inferred = (
            graph.nodes.join(labelled, "node", "left")
            .filter(~col("wave").eqNullSafe(0))
            .select(
                "node",
                col("label").alias("location"),
                col("wave").alias("round"),
                "votes",
            )
        )
        return materialise(graph.to_handles(inferred))


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the mention edge table."""
    profiles = load_handles(spark, data_dir, "profile_lines")
    edges = aggregate_mention_edges(load_tweets(spark, data_dir), profiles)
    return write_table(edges, new_scratch_path(spark, "mention_edges"), EDGES_SCHEMA)


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each handle's PageRank in the mention graph, accurate to within 1%."""
    with _open_profile_graph(spark, data_dir) as graph:
        return materialise(
            graph.to_handles(pagerank(graph.nodes, graph.edges(), graph.scratch))
        )


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the undirected mention graph."""
    with _open_profile_graph(spark, data_dir) as graph:
        components = connected_components(graph.nodes, graph.links(), graph.scratch)
        return materialise(graph.to_handles(components, "component"))


def mention_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per handle to measure local clustering."""
    with _open_profile_graph(spark, data_dir) as graph:
        counts = triangle_counts(graph.nodes, graph.links(), graph.scratch)
        return materialise(graph.to_handles(counts))


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of handles that mention each other more than they mention outsiders."""
    with _open_profile_graph(spark, data_dir) as graph:
        return write_communities(graph, new_scratch_path(spark, "communities"))


def cohort_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance from the Georgia cohort to each handle."""
    profiles = load_handles(spark, data_dir, "profile_lines")
    return compute_cohort_distances(load_tweets(spark, data_dir), profiles)


def location_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer locations from the mention graph for authors without a valid home location."""
    return infer_locations(load_tweets(spark, data_dir), load_profiles(spark, data_dir))


@contextmanager
def _open_profile_graph(spark: SparkSession, data_dir: str) -> Iterator[MentionGraph]:
    handles = profile_handles(load_handles(spark, data_dir, "profile_lines"))
    with Scratch(spark) as scratch:
        yield MentionGraph(load_tweets(spark, data_dir), handles, scratch)
