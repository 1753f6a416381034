"""Contact recommendations by link prediction on the mention graph.

New links come from triadic closure or preferential attachment. A candidate is a node not yet linked
to the source, scored by a weighted sum of its two-hop random walk probability and its share of the
total degree. The exact top ``k`` are found with the threshold algorithm (Fagin et al., 2003): each
node scans its two-hop neighbours by descending degree, stopping once no unscanned candidate can
beat its ``k``-th score. Of the candidates that no walk reaches, only the ``k`` with the highest
degree can qualify.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    min_by,
    nth_value,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from chatterlens.functions.values import total
from chatterlens.operators.graph.edges import with_endpoint_values
from chatterlens.operators.joins import lookup_join
from chatterlens.operators.ordering import explode_positions, with_position
from chatterlens.operators.ranking import top_per_group
from chatterlens.plans.models.fitting import (
    FIRST_TEST_LOAD,
    TrainingResult,
    ModelFolder,
)
from chatterlens.plans.network.mentions import MentionGraph
from chatterlens.sources.handles import load_handles
from chatterlens.sources.profiles import profile_handles
from chatterlens.sources.tweets import load_tweets
from chatterlens.storage.scratch import Scratch, new_scratch_path, shuffles_released
from chatterlens.storage.tables import write_table

SUGGESTIONS_SCHEMA = "handle string, rank int, suggested string, score double"

WALK_SHARE = 0.25

# Initial scan depth for long adjacency lists, its growth factor, and the page and partition sizes.
# These only affect performance, not results.
_FIRST_DEPTH, _DEPTH_GROWTH = 8, 8
_PLACES_PER_PAGE, _WALKS_PER_PART = 64, 1_000_000

# Probabilities are fixed-point integers in units of 1 / _PROBABILITY_SCALE, so that sums and ties
# do not depend on row order.
_PROBABILITY_SCALE = 1 << 62

_PAIR_KEYS = ["node", "suggested"]


def train_contact_recommender(
    tweets: DataFrame,
    profiles: DataFrame,
    folder: str,
    test_from: date = FIRST_TEST_LOAD,
    k: int = 5,
) -> TrainingResult:
    """Recommend ``k`` new contacts for each handle with a link in the loads before ``test_from``.

    Recommendations are written to ``<folder>/suggestions``. Hits are counted on the remaining loads
    and reported alongside a popularity baseline that recommends the highest-degree candidates.
    """
    spark = tweets.sparkSession
    model_folder = ModelFolder(spark, folder)
    with Scratch(spark) as scratch, shuffles_released(spark):
        graph = MentionGraph(tweets, profile_handles(profiles), scratch)
        is_train = col("load_date") < test_from
        train_links = graph.links(is_train)
        test_links = graph.links(~is_train)
        degrees = train_links.groupBy(col("src").alias("node")).agg(
            count("*").alias("degree")
        )
        degrees, stats = scratch.save_measured(degrees, volume=total("degree"))
        baseline = _recommend_by_degree(train_links, degrees, k, scratch)
        recommendations = _TopKContactSearch(
            train_links, degrees, stats["volume"], k, scratch
        ).best_strangers(baseline)
        metrics = {
            name: predictions.join(
                test_links.toDF(*_PAIR_KEYS).hint("merge"), _PAIR_KEYS
            ).count()
            for name, predictions in (
                ("hits", recommendations),
                ("baseline_hits", baseline),
            )
        }
        with_handles = graph.to_handles(recommendations, "suggested")
        saved = write_table(with_handles, f"{folder}/suggestions", SUGGESTIONS_SCHEMA)
    return model_folder.report(saved, metrics)


def contact_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five most likely new contacts for each handle."""
    tweets = load_tweets(spark, data_dir)
    profiles = load_handles(spark, data_dir, "profile_lines")
    return train_contact_recommender(
        tweets, profiles, new_scratch_path(spark, "contact_model")
    ).rows


def _recommend_by_degree(
    links: DataFrame, degrees: DataFrame, k: int, scratch: Scratch
) -> DataFrame:
    """Return each node's ``k`` highest-degree non-neighbours.

    A node of degree ``d`` only needs the top ``d + k + 1`` entries of the degree ranking.
    """
    ranking = with_position(degrees, [desc("degree"), "node"], scratch=scratch)
    ranking = ranking.withColumnsRenamed({"node": "suggested", "degree": "its_degree"})
    positions = explode_positions(degrees, col("degree") + k + 1).drop("degree")
    candidates = _filter_unlinked_pairs(
        lookup_join(positions, ranking, ["position"], ["node"]), links
    )
    top_k = top_per_group(candidates, ["node"], ["position"], k)
    return scratch.save(top_k.select(*_PAIR_KEYS, "its_degree"))


class _TopKContactSearch:
    """Search for each node's top ``k`` non-neighbours in a graph with total degree ``volume``.

    A *step* is the first hop from ``node`` to a neighbour ``via``; its ``chance`` is the probability
    of each two-hop walk that starts with it. The *ranking* of ``via`` is its adjacency list, sorted
    by descending degree. Each iteration scans short lists in full and the first ``depth`` entries
    of long ones.
    """

    def __init__(
        self,
        links: DataFrame,
        degrees: DataFrame,
        volume: int,
        k: int,
        scratch: Scratch,
    ) -> None:
        self._volume = max(volume, 1)
        self._k = k
        self._scratch = scratch
        links_with_degrees = scratch.save(
            with_endpoint_values(links, degrees, "degree")
        )
        self._steps = links_with_degrees.selectExpr(
            "src AS node",
            "dst AS via",
            "src_degree AS degree",
            "dst_degree AS length",
            f"{_PROBABILITY_SCALE} DIV src_degree DIV dst_degree AS chance",
        )
        second_hops = links_with_degrees.selectExpr(
            "src AS via",
            "src_degree AS length",
            "dst AS suggested",
            "dst_degree AS its_degree",
        )
        order = [desc("its_degree"), "suggested"]
        self._rankings = scratch.save(
            with_position(second_hops, order, ["via"], scratch)
        )

    def best_strangers(self, baseline: DataFrame) -> DataFrame:
        """Return ``node``, ``rank``, ``suggested`` and ``score`` for each node's top ``k``.

        ``baseline`` seeds the search with each node's highest-degree non-neighbours.
        """
        scratch = self._scratch
        steps = self._steps
        depth = _FIRST_DEPTH
        resolved = []
        previous_top_k = baseline.withColumn(
            "score", self._score(lit(0), col("its_degree"))
        )
        while True:
            bounds = scratch.save(self._limits(steps, previous_top_k, depth))
            candidates = scratch.save(
                self._contenders(steps, previous_top_k, bounds, depth)
            )
            deferred_nodes = scratch.save(_find_nodes_to_scan(candidates, bounds))
            top_k = scratch.save(self._best(candidates, deferred_nodes, steps, depth))
            active_nodes, stats = scratch.save_measured(
                self._unsettled(top_k, bounds).union(deferred_nodes).distinct(),
                n=count("*"),
            )
            scratch.release(bounds, candidates, deferred_nodes)
            if not stats["n"]:
                return reduce(DataFrame.unionByName, resolved, top_k).drop("its_degree")
            resolved.append(top_k.join(active_nodes, "node", "left_anti"))
            previous_top_k = top_k.join(active_nodes, "node", "left_semi")
            steps = scratch.save(
                lookup_join(steps, active_nodes, ["node"], ["via"], "left_semi")
            )
            depth *= _DEPTH_GROWTH

    def _limits(
        self, steps: DataFrame, previous_top_k: DataFrame, depth: int
    ) -> DataFrame:
        """Compute each node's minimum top-k score (``floor``) and bounds on unscanned entries."""
        next_entries = self._rankings.filter(
            _should_truncate(depth) & (col("position") == depth + 1)
        )
        first_unscanned = min_by("suggested", struct(-col("its_degree"), "suggested"))
        unscanned_bounds = (
            lookup_join(
                steps.filter(_should_truncate(depth)),
                next_entries,
                ["via"],
                ["node"],
                "left",
            )
            .groupBy("node")
            .agg(
                count("*").alias("n_long"),
                total("chance").alias("unread_chance"),
                F.max("chance").alias("best_chance"),
                F.max("its_degree").alias("unread_degree"),
                first_unscanned.alias("first_unread"),
            )
        )
        scan_counts = steps.groupBy("node", "degree").agg(
            F.sum(_scan_length(depth)).alias("n_read")
        )
        lower_bounds = previous_top_k.groupBy("node").agg(F.min("score").alias("floor"))
        return scan_counts.join(lower_bounds.hint("merge"), "node").join(
            unscanned_bounds.hint("merge"), "node", "left"
        )

    def _walks(self, steps: DataFrame, depth: int) -> DataFrame:
        """Return the two-hop walks scanned at this depth.

        Steps are joined to adjacency list pages before exploding, so the join shuffles no walks.
        """
        page_number = ceil(col("position") / _PLACES_PER_PAGE).alias("position")
        pages = (
            self._rankings.filter(col("position") <= _scan_length(depth))
            .groupBy("via", page_number)
            .agg(collect_list(struct("suggested", "its_degree")).alias("places"))
        )
        page_requests = explode_positions(
            steps, ceil(_scan_length(depth) / _PLACES_PER_PAGE)
        )
        joined = lookup_join(
            page_requests, pages.hint("merge"), ["via", "position"], ["node"]
        )
        return joined.select("node", "degree", "chance", inline("places"))

    def _contenders(
        self, steps: DataFrame, previous_top_k: DataFrame, bounds: DataFrame, depth: int
    ) -> DataFrame:
        """Prune previous and newly scanned candidates to those that can still reach the top ``k``.

        ``chance`` sums the scanned walks only. Walks are shuffled once, by node and the salt
        ``part``, which spreads nodes with many walks across partitions.
        """
        n_salts = ceil(col("degree") * depth * _DEPTH_GROWTH / _WALKS_PER_PART)
        salted_bounds = bounds.withColumn(
            "part", explode(sequence(lit(0), n_salts - 1))
        )
        node_degrees = bounds.select("node", "degree").hint("merge")
        previous_pairs = previous_top_k.join(node_degrees, "node").selectExpr(
            *_PAIR_KEYS, "degree", "its_degree", "0L AS chance"
        )
        # A link's penalty outweighs all walks between its endpoints, so only unlinked pairs have
        # a non-negative sum.
        link_penalties = steps.selectExpr(
            "node",
            "degree",
            "via AS suggested",
            "length AS its_degree",
            f"-{_PROBABILITY_SCALE} AS chance",
        )
        scanned_pairs = (
            reduce(
                DataFrame.unionByName,
                [self._walks(steps, depth), previous_pairs, link_penalties],
            )
            .filter("node != suggested")
            .select(
                *_PAIR_KEYS,
                "its_degree",
                "chance",
                pmod("suggested", n_salts).alias("part"),
            )
            .repartition("node", "part")
            .groupBy(*_PAIR_KEYS, "part", "its_degree")
            .agg(F.sum("chance").alias("chance"))
            .filter("chance >= 0")
        )
        probability = col("chance")
        candidate_degree = col("its_degree")
        upper_bound = self._score(
            probability + _unscanned_score_bound(candidate_degree), candidate_degree
        ).alias("at_most")
        score_window = Window.partitionBy("node", "part").orderBy(desc("score"))
        running_window = score_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            scanned_pairs.join(salted_bounds.hint("shuffle_hash"), ["node", "part"])
            .filter(upper_bound >= col("floor"))
            .select(
                *scanned_pairs.columns,
                upper_bound,
                self._score(probability, candidate_degree).alias("score"),
            )
            .withColumn("last", nth_value("score", self._k).over(running_window))
            .filter("last IS NULL OR at_most >= last")
            .select(*_PAIR_KEYS, "its_degree", "chance")
        )

    def _best(
        self,
        candidates: DataFrame,
        deferred_nodes: DataFrame,
        steps: DataFrame,
        depth: int,
    ) -> DataFrame:
        """Return the top ``k``, looking up unscanned walks except for ``deferred_nodes``."""
        lookup_pairs = candidates.select(*_PAIR_KEYS).join(
            deferred_nodes, "node", "left_anti"
        )
        truncated_steps = steps.filter(_should_truncate(depth)).hint("merge")
        possible_walks = lookup_join(truncated_steps, lookup_pairs, ["node"], ["via"])
        unscanned_entries = self._rankings.filter(
            col("position") > _scan_length(depth)
        ).hint("merge")
        unscanned_walks = lookup_join(
            possible_walks, unscanned_entries, ["via", "suggested"], ["node"]
        )
        scored = (
            candidates.unionByName(unscanned_walks.select(*candidates.columns))
            .groupBy(*_PAIR_KEYS, "its_degree")
            .agg(self._score(total("chance"), col("its_degree")).alias("score"))
        )
        return top_per_group(scored, ["node"], [desc("score"), "suggested"], self._k)

    def _unsettled(self, top_k: DataFrame, bounds: DataFrame) -> DataFrame:
        """Return nodes where an unscanned candidate could beat the ``k``-th on score or tie-break.

        A node with fewer than ``k`` results already has all its non-neighbours from the baseline.
        """
        upper_bound = self._score(
            _unscanned_score_bound(col("unread_degree")), col("unread_degree")
        )
        wins_tie = (upper_bound == col("score")) & (
            col("first_unread") < col("suggested")
        )
        kth_results = top_k.filter(col("rank") == self._k).join(
            bounds.hint("merge"), "node"
        )
        return kth_results.filter((upper_bound > col("score")) | wins_tie).select(
            "node"
        )

    def _score(self, probability: Column, degree: Column) -> Column:
        return WALK_SHARE * (probability / _PROBABILITY_SCALE) + (1 - WALK_SHARE) * (
            degree / self._volume
        )


def _should_truncate(depth: int) -> Column:
    return col("length") > depth * _DEPTH_GROWTH


def _scan_length(depth: int) -> Column:
    return when(_should_truncate(depth), depth).otherwise(col("length"))


def _unscanned_score_bound(degree: Column) -> Column:
    """Return an upper bound on the probability that unscanned walks add to a candidate.

    Each walk must reach the candidate through a different one of its links.
    """
    degree_bound = least(degree, "n_long") * col("best_chance")
    return zeroifnull(least("unread_chance", degree_bound))


def _find_nodes_to_scan(candidates: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return nodes where scanning deeper is cheaper than looking up each candidate in each list."""
    counts = candidates.groupBy("node").count().join(bounds.hint("merge"), "node")
    n_lookups = col("count") * col("n_long")
    return counts.filter(n_lookups > col("n_read") * _DEPTH_GROWTH).select("node")


def _filter_unlinked_pairs(pairs: DataFrame, links: DataFrame) -> DataFrame:
    existing_links = links.toDF(*_PAIR_KEYS).hint("merge")
    return pairs.filter("node != suggested").join(
        existing_links, _PAIR_KEYS, "left_anti"
    )
