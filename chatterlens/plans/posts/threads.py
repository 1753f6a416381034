"""Q&A thread analyses over the event history, ordered by timestamp and then input order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    unix_millis,
    when,
)

from chatterlens.functions.values import first_matching_label
from chatterlens.operators.joins import lookup_join
from chatterlens.operators.quantiles import describe
from chatterlens.operators.ranking import first_per_key, last_per_key, top_per_group
from chatterlens.sources.posts import (
    CLOSED,
    DELETED,
    QUESTION,
    QUESTION_EDIT,
    REOPENED,
    RESPONSE,
    RESPONSE_EDIT,
    TAGS,
    TAGS_EDIT,
    is_type,
    extract_tags,
    load_posts,
    extract_thread_events,
)
from chatterlens.storage.scratch import new_scratch_path, materialise
from chatterlens.storage.tables import write_table

STATE_SCHEMA = (
    "post_id bigint, asker string, question_text string, tags_text string, n_responses bigint, "
    "n_edits bigint, status string, last_activity timestamp"
)

_ORDER_COLUMNS = ["created", "line_id"]


def get_thread_state(posts: DataFrame) -> DataFrame:
    """Return each thread's asker, latest question and tags, counts, status and last activity.

    Every column is an aggregate, which avoids collecting and sorting a thread's events.
    """
    text = col("text")
    sets_question = is_type(QUESTION, QUESTION_EDIT)
    sets_tags = is_type(TAGS, TAGS_EDIT)
    events = extract_thread_events(
        posts, when(sets_question | sets_tags, text).alias("text")
    )
    status = first_matching_label(
        {
            "deleted": bool_or(is_type(DELETED)),
            "closed": max_by("type_id", _sort_key_if(is_type(CLOSED, REOPENED)))
            == CLOSED,
            "open": lit(True),
        }
    )
    return (
        events.dropna(subset=["type_id"])
        .groupBy("post_id")
        .agg(
            min_by("user_id", _sort_key_if(is_type(QUESTION))).alias("asker"),
            max_by(text, _sort_key_if(sets_question & text.isNotNull())).alias(
                "question_text"
            ),
            max_by(text, _sort_key_if(sets_tags & text.isNotNull())).alias("tags_text"),
            count_if(is_type(RESPONSE)).alias("n_responses"),
            count_if(is_type(QUESTION_EDIT, RESPONSE_EDIT, TAGS_EDIT)).alias("n_edits"),
            status.alias("status"),
            F.max("created").alias("last_activity"),
        )
    )


def compute_response_times(posts: DataFrame) -> DataFrame:
    """Return the response count and time to first response for each thread's first question.

    Responses from the asker are excluded.
    """
    return _first_response_delays(
        materialise(extract_thread_events(posts.filter(is_type(QUESTION, RESPONSE))))
    )


def top_responders(posts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` users by response count per tag, using each thread's latest tags."""
    events = _materialise_events_with_tags(posts, RESPONSE)
    responses = events.filter(is_type(RESPONSE)).dropna(subset=["user_id"]).drop("tags")
    counts = materialise(
        lookup_join(responses, _latest_tags(events), ["post_id"], ["line_id"])
        .select(explode("tags").alias("tag"), "user_id")
        .groupBy("tag", "user_id")
        .agg(count("*").alias("n_responses"))
    )
    totals = counts.groupBy("tag").agg(F.sum("n_responses").alias("tag_responses"))
    top = top_per_group(counts, ["tag"], [desc("n_responses"), "user_id"], k)
    return top.join(totals, "tag").select(
        "tag", "rank", "user_id", "n_responses", "tag_responses"
    )


def compute_answer_rates(posts: DataFrame) -> DataFrame:
    """Return question counts, answer rate and exact median time to first response per tag.

    Responses from the asker are excluded.
    """
    events = _materialise_events_with_tags(posts, QUESTION, RESPONSE)
    tagged = _first_response_delays(events).join(_latest_tags(events), "post_id")
    delays = materialise(tagged.select(explode("tags").alias("tag"), "wait_ms"))
    counts = delays.groupBy("tag").agg(
        count("*").alias("n_questions"),
        count("wait_ms").alias("n_answered"),
        (count("wait_ms") / count("*")).alias("answered_share"),
    )
    medians = describe(delays, ["tag"], "wait_ms").select("tag", "median")
    return counts.join(
        medians.withColumnRenamed("median", "median_wait_ms"), "tag", "left"
    )


def thread_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each thread's current state from the post history and write it to a table."""
    state = get_thread_state(load_posts(spark, data_dir))
    return write_table(state, new_scratch_path(spark, "threads"), STATE_SCHEMA)


def question_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each question to its first response from another user."""
    return compute_response_times(load_posts(spark, data_dir))


def tag_top_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five users with the most responses for each tag."""
    return top_responders(load_posts(spark, data_dir))


def tag_answer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the answer rate and median time to first response for each tag."""
    return compute_answer_rates(load_posts(spark, data_dir))


def _first_response_delays(events: DataFrame) -> DataFrame:
    question_events = events.filter(is_type(QUESTION)).select(
        "post_id", "user_id", *_ORDER_COLUMNS
    )
    questions = first_per_key(question_events, ["post_id"], _ORDER_COLUMNS).select(
        "post_id", col("user_id").alias("asker"), col("created").alias("asked_at")
    )
    is_self_response = coalesce(col("user_id") == col("asker"), lit(False))
    response_stats = (
        lookup_join(
            events.filter(is_type(RESPONSE)), questions, ["post_id"], ["line_id"]
        )
        .filter((col("created") >= col("asked_at")) & ~is_self_response)
        .groupBy("post_id")
        .agg(
            count("*").alias("n_responses"),
            min_by("user_id", struct(*_ORDER_COLUMNS)).alias("first_responder"),
            F.min(unix_millis("created") - unix_millis("asked_at")).alias("wait_ms"),
        )
    )
    return questions.join(response_stats, "post_id", "left").fillna({"n_responses": 0})


def _materialise_events_with_tags(posts: DataFrame, *type_ids: str) -> DataFrame:
    """Materialise events of the given types, plus the events that set a thread's ``tags``."""
    sets_tags = is_type(TAGS, TAGS_EDIT)
    filtered = posts.filter(sets_tags | is_type(*type_ids))
    return materialise(
        extract_thread_events(filtered, when(sets_tags, extract_tags()).alias("tags"))
    )


def _latest_tags(events: DataFrame) -> DataFrame:
    tag_events = events.dropna(subset=["tags"]).select(
        "post_id", *_ORDER_COLUMNS, "tags"
    )
    return last_per_key(tag_events, ["post_id"], _ORDER_COLUMNS).drop(*_ORDER_COLUMNS)


def _sort_key_if(condition: Column) -> Column:
    """Return the sort key if ``condition`` holds, else null, which ``min_by``/``max_by`` ignore."""
    return when(condition, struct(*_ORDER_COLUMNS))
