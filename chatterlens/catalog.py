"""Registry of the analyses that can be run by name against a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatterlens.plans.estimates import audiences, texts
from chatterlens.plans.incremental import post_merges, profile_merges, tweet_merges
from chatterlens.plans.ingest import audits, quarantine, text_folders, typed_tables
from chatterlens.plans.models import (
    classifiers,
    contacts,
    popularity,
    recommendations,
    related_words,
    returning,
    segments,
    tag_suggestions,
    topics,
)
from chatterlens.plans.network import conversations, mentions
from chatterlens.plans.posts import threads, users
from chatterlens.plans.reports import (
    buckets,
    cohort,
    favourites,
    keyword,
    locations,
    post_summary,
    post_types,
    runner,
    user_words,
)
from chatterlens.plans.search import occurrences, term_lists, vocabulary
from chatterlens.plans.tweets import authors, cohorts, hashtags, places
from chatterlens.streaming import activity, boards, counts, landing, replies

Analysis = Callable[[SparkSession, str], DataFrame]

_ANALYSES = (
    keyword.keyword_count,
    user_words.user_word_count,
    post_types.post_type_counts,
    post_summary.user_post_summary,
    cohort.cohort_activity,
    buckets.activity_buckets,
    favourites.top_favourited,
    locations.top_locations,
    locations.location_bins,
    runner.all_reports_run,
    post_summary.user_post_report,
    locations.location_bin_texts,
    locations.location_report,
    text_folders.text_folder_scan,
    typed_tables.ingest_tweets,
    typed_tables.ingest_profiles,
    typed_tables.ingest_post_history,
    quarantine.rejected_lines,
    audits.post_attribute_census,
    typed_tables.clean_post_texts,
    audits.profile_coverage_audit,
    audits.handle_repairs,
    audits.tweet_load_audit,
    profile_merges.profile_upsert,
    profile_merges.profile_location_history,
    tweet_merges.tweet_upsert,
    post_merges.user_post_summary_merge,
    tweet_merges.daily_activity_backfill,
    term_lists.keyword_list_counts,
    term_lists.keyword_top_documents,
    vocabulary.word_frequencies,
    vocabulary.word_index,
    term_lists.keyword_trends_by_location,
    occurrences.handle_occurrences,
    authors.activity_bucket_changes,
    places.location_distinctive_words,
    hashtags.trending_hashtags,
    hashtags.frequent_hashtag_sets,
    authors.handle_scorecard,
    authors.follower_growth,
    authors.top_favourited_with_authors,
    places.location_leaderboard,
    places.top_tweets_per_location,
    cohorts.cohort_comparison,
    cohorts.cohort_rule_comparison,
    places.location_bucket_totals,
    places.location_counts_as_of,
    authors.activity_distribution,
    places.favourite_percentiles,
    threads.thread_current_state,
    users.monthly_post_activity,
    users.user_post_length_spread,
    threads.question_response_times,
    users.user_retention,
    threads.tag_top_responders,
    threads.tag_answer_rates,
    mentions.mention_edges,
    mentions.mention_influence,
    mentions.mention_components,
    mentions.mention_triangles,
    mentions.mention_communities,
    mentions.cohort_reach,
    mentions.location_inference,
    conversations.reply_threads,
    conversations.conversation_summaries,
    audiences.approx_location_totals,
    audiences.approx_rolling_active_handles,
    texts.approx_post_length_quantiles,
    texts.approx_frequent_words,
    audiences.approx_hashtag_audience_overlap,
    classifiers.cohort_classifier,
    classifiers.post_type_classifier,
    popularity.favourites_model,
    segments.handle_segments,
    recommendations.hashtag_recommendations,
    returning.user_return_model,
    topics.tweet_topics,
    related_words.related_search_words,
    contacts.contact_suggestions,
    tag_suggestions.question_tag_suggestions,
    landing.stream_tweet_ingest,
    counts.stream_keyword_windows,
    counts.stream_post_type_counts,
    counts.stream_user_post_summary,
    boards.stream_cohort_activity,
    boards.stream_top_locations,
    boards.stream_top_favourited,
    activity.stream_activity_alerts,
    activity.stream_tweet_sessions,
    replies.stream_quick_replies,
)

ANALYSES: dict[str, Analysis] = {analysis.__name__: analysis for analysis in _ANALYSES}
