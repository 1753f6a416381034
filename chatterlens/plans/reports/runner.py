"""Entry point for all report jobs, with support for resuming an interrupted run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chatterlens.plans.reports import (
    buckets,
    cohort,
    favourites,
    keyword,
    locations,
    post_summary,
    post_types,
    user_words,
)
from chatterlens.sources.tables import Paths, check_input, table_path
from chatterlens.storage.files import SharedPath
from chatterlens.storage.reports import Manifest, Report, read_manifest
from chatterlens.storage.scratch import new_scratch_path

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportArguments:
    """Input paths and parameters for a run. Only those used by the selected jobs are required."""

    text: Paths | None = None
    tweets: Paths | None = None
    profiles: Paths | None = None
    posts: Paths | None = None
    word: str | None = None
    handle: str | None = None
    case_sensitive: bool = True


@dataclass(frozen=True)
class ReportJob:
    """A ``run_*`` function and the names of its inputs and parameters."""

    run: Callable[..., Report]
    inputs: tuple[str, ...]
    parameters: tuple[str, ...] = ()

    def select(self, arguments: ReportArguments) -> dict[str, object]:
        """Return the keyword arguments for this job."""
        return {
            name: getattr(arguments, name) for name in self.inputs + self.parameters
        }


_EXPORT_INPUTS = ("tweets", "profiles")

JOBS = {
    "keyword_count": ReportJob(
        keyword.run_keyword_count, ("text",), ("word", "case_sensitive")
    ),
    "user_word_count": ReportJob(
        user_words.run_user_word_count, ("tweets",), ("handle",)
    ),
    "post_type_counts": ReportJob(post_types.run_post_type_counts, ("posts",)),
    "user_post_summary": ReportJob(post_summary.run_user_post_summary, ("posts",)),
    "cohort_activity": ReportJob(cohort.run_cohort_activity, _EXPORT_INPUTS),
    "activity_buckets": ReportJob(buckets.run_activity_buckets, _EXPORT_INPUTS),
    "top_favourited": ReportJob(favourites.run_top_favourited, _EXPORT_INPUTS),
    "locations": ReportJob(locations.run_locations, _EXPORT_INPUTS),
    "top_locations": ReportJob(locations.run_top_locations, _EXPORT_INPUTS),
    "location_bins": ReportJob(locations.run_location_bins, _EXPORT_INPUTS),
    "location_bin_texts": ReportJob(locations.run_location_bin_texts, _EXPORT_INPUTS),
    "location_report": ReportJob(locations.run_location_report, _EXPORT_INPUTS),
}

# A default run has one location job. Its individual outputs and alternative layout are opt-in.
_OPTIONAL_JOBS = (
    "top_locations",
    "location_bins",
    "location_bin_texts",
    "location_report",
)
DEFAULT_JOBS = tuple(name for name in JOBS if name not in _OPTIONAL_JOBS)

_RUN_SUMMARY_SCHEMA = pa.schema([("output", pa.string()), ("n_records", pa.int64())])


def run_reports(
    spark: SparkSession,
    arguments: ReportArguments,
    output: str,
    jobs: Sequence[str] = DEFAULT_JOBS,
    resume: bool = False,
    max_workers: int = 4,
) -> DataFrame:
    """Run ``jobs``, writing each to ``<output>/<job>``, and return ``n_records`` per output.

    The arguments and inputs of all jobs are validated before anything is written. An existing
    report is an error unless ``resume`` is set. On resume, reports completed with the same
    arguments are skipped and their counts read from their manifests; incomplete ones are rerun.
    Up to ``max_workers`` jobs run concurrently to keep the cluster busy during small final stages.
    """
    for name in jobs:
        _validate_job(spark, name, arguments)
    manifests = {
        name: read_manifest(spark, f"{output}/{name}") if resume else None
        for name in jobs
    }
    pending = [name for name, manifest in manifests.items() if manifest is None]
    for name in pending:
        SharedPath(spark, f"{output}/{name}").require_absent()
    for name, manifest in manifests.items():
        if manifest and _normalise_arguments(
            manifest.arguments
        ) != _normalise_arguments(JOBS[name].select(arguments)):
            raise ValueError(
                f"{output}/{name} was made with other arguments: {manifest.arguments}"
            )
    _log.info("%d of %d reports are still to be written", len(pending), len(manifests))

    def run_job(name: str) -> Manifest:
        job = JOBS[name]
        return job.run(
            spark, output=f"{output}/{name}", **job.select(arguments)
        ).receipt

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in pending
        ]
    manifests.update(zip(pending, (future.result() for future in futures), strict=True))
    summary_rows = [
        {"output": name, "n_records": n_records}
        for manifest in manifests.values()
        for name, n_records in manifest.records.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(summary_rows, _RUN_SUMMARY_SCHEMA)
    )


def all_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all default report jobs and return the record count of each output."""
    arguments = ReportArguments(
        text=table_path(data_dir, "text_lines"),
        tweets=table_path(data_dir, "tweet_lines"),
        profiles=table_path(data_dir, "profile_lines"),
        posts=table_path(data_dir, "post_lines"),
        word=keyword.DEFAULT_WORD,
        handle=user_words.DEFAULT_HANDLE,
    )
    return run_reports(spark, arguments, new_scratch_path(spark, "reports"))


def _normalise_arguments(arguments: Mapping[str, object]) -> dict[str, list]:
    """Convert values to lists so that a single path compares equal to a list of just that path."""
    return {
        name: list(value) if isinstance(value, list | tuple) else [value]
        for name, value in arguments.items()
    }


def _validate_job(spark: SparkSession, name: str, arguments: ReportArguments) -> None:
    if name not in JOBS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(JOBS)}")
    job = JOBS[name]
    missing = [field for field, value in job.select(arguments).items() if value is None]
    if missing:
        raise ValueError(f"{name} needs {' and '.join(missing)}")
    for field in job.inputs:
        check_input(spark, getattr(arguments, field))
