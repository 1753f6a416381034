"""End-to-end tests comparing the text output of report jobs with hand-computed results."""

from __future__ import annotations

from dataclasses import replace

import pytest

from chatterlens.plans.reports import (
    buckets,
    cohort,
    favourites,
    keyword,
    locations,
    user_words,
)
from chatterlens.plans.reports.runner import JOBS, ReportArguments, run_reports
from chatterlens.sources.profiles import homes, parse_profiles
from chatterlens.sources.tables import read_lines
from chatterlens.sources.tweets import parse_tweets
from chatterlens.storage.reports import ReportWriter, read_manifest
from tests.support import read_report_text, collect_sorted_rows

# These exports, including the malformed lines, are synthetic test data.
EXPORTS = {
    "tweets": """\
Handle,Tweet,Created,Favs,Id,ReplyTo
ann,I can't wait,x,5,x,x
ann,"hello, big world",x,9,x,x
anna,snake_case is 42 ok,x,9,x,x
bob,at 10:30 sharp!,x,7,x,x
"ann",quoted handle,x,1,x,x
cy,,x,8,x,x
ghost,no profile,x,3,x,x
ann,short,row
eve,nowhere,x,many,x,x
""",
    "profiles": """\
Handle,Name,Location,Followers,Following
ann,Ann,"Atlanta, GA",x,x
anna,Anna,"Macon, Georgia",x,x
bob,MEGA Bob,"St. Louis, MO",x,x
cy,Cy,London,x,x
dee,Dee,"Athens, GA",x,x
eve,short
eve,Eve,"1, 2",x,x
""",
    "posts": """\
<?xml version="1.0" encoding="utf-8"?>
<posthistory>
 <row PostHistoryTypeId="1" UserId="7" CreationDate="2010-07-19T19:12:12.510" Text="A &amp; b's" />
 <row PostHistoryTypeId="2" UserId="7" CreationDate="2010-07-05T08:00:00.000" Text="&lt;p&gt;" />
 <row PostHistoryTypeId="2" UserId="8" CreationDate="yesterday" Text="bad date" />
 <row PostHistoryTypeId="01" UserId="10" Text="" CreationDate="2011-01-01T00:00:00.000" />
 <row PostHistoryTypeId="3" UserId="9" CreationDate="2011-01-01T00:00:00.000" Text="" />
 <row PostHistoryTypeId="1" OwnerUserId="7" Text="cut o
</posthistory>
""",
    "text": "the theme of The other\n\nthethe THE\n",
}

OUTPUTS = {
    "keyword_count": "the\t4\n",
    "user_word_count": "ann\t8\n",
    "post_type_counts": "Question\t2\nResponse\t2\n",
    "user_post_summary": (
        "User 10\t has posted 1 times, first post : Sat Jan 01 00:00:00 UTC 2011, "
        "last post :  Sat Jan 01 00:00:00 UTC 2011, average length : 0\n"
        "User 7\t has posted 2 times, first post : Mon Jul 05 08:00:00 UTC 2010, "
        "last post :  Mon Jul 19 19:12:12 UTC 2010, average length : 4\n"
    ),
    "cohort_activity": "\tUsers from Georgia have tweeted an average of 1 tweets and 2 words\n",
    "activity_buckets/abovetentweets": "",
    "activity_buckets/belowtentweets": (
        '"ann"\tDetails  Count 1\n'
        'ann\tDetails ann,Ann,"Atlanta, GA",x,x Count 2\n'
        'anna\tDetails anna,Anna,"Macon, Georgia",x,x Count 1\n'
        'bob\tDetails bob,MEGA Bob,"St. Louis, MO",x,x Count 1\n'
        "cy\tDetails cy,Cy,London,x,x Count 0\n"
        'dee\tDetails dee,Dee,"Athens, GA",x,x Count 0\n'
        'eve\tDetails eve,shorteve,Eve,"1, 2",x,x Count 1\n'
        "ghost\tDetails  Count 1\n"
    ),
    "top_favourited": (
        'ann,Ann,"Atlanta, GA",x,x\tanna,snake_case is 42 ok,x,9,x,x\n'
        'ann,Ann,"Atlanta, GA",x,x\tann,I can\'t wait,x,5,x,x\n'
        'ann,Ann,"Atlanta, GA",x,x\t"ann",quoted handle,x,1,x,x\n'
        'anna,Anna,"Macon, Georgia",x,x\tanna,snake_case is 42 ok,x,9,x,x\n'
        'bob,MEGA Bob,"St. Louis, MO",x,x\tbob,at 10:30 sharp!,x,7,x,x\n'
    ),
    "top_locations/Top5": "St__Louis_MO\t1\nAtlanta_GA\t3\n",
    "location_bins/bins": (
        "\teve,nowhere,x,many,x,x\n"
        "Atlanta_GA\tann,I cant wait,x,5,x,x\n"
        "Atlanta_GA\tann,hello, big world,x,9,x,x\n"
        "Atlanta_GA\tann,short,row\n"
        "CyLondon\tcy,,x,8,x,x\n"
        "Macon_Georgia\tanna,snakecase is 42 ok,x,9,x,x\n"
        "St__Louis_MO\tbob,at 1030 sharp,x,7,x,x\n"
    ),
    "location_bin_texts/bins": (
        "\t:eve,nowhere,x,many,x,x\n\n\n"
        "Atlanta_GA\t:ann,I cant wait,x,5,x,x:ann,hello, big world,x,9,x,x:ann,short,row\n\n\n"
        "CyLondon\t:cy,,x,8,x,x\n\n\n"
        "Macon_Georgia\t:anna,snakecase is 42 ok,x,9,x,x\n\n\n"
        "St__Louis_MO\t:bob,at 1030 sharp,x,7,x,x\n\n\n"
    ),
}
OUTPUTS |= {
    "locations/Top5": OUTPUTS["top_locations/Top5"],
    "locations/bins": OUTPUTS["location_bins/bins"],
    "location_report/Top5": OUTPUTS["top_locations/Top5"],
    "location_report/bins": OUTPUTS["location_bin_texts/bins"],
}


@pytest.fixture(scope="module")
def arguments(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("exports")
    for name, content in EXPORTS.items():
        (input_dir / name).write_text(content)
    paths = {name: str(input_dir / name) for name in EXPORTS}
    return ReportArguments(**paths, word="the", handle="ann")


@pytest.fixture(scope="module")
def published(spark, arguments, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("published")
    run_reports(spark, arguments, str(output_dir), list(JOBS))
    return output_dir


@pytest.fixture
def tweets(spark, arguments):
    return parse_tweets(read_lines(spark, arguments.tweets))


@pytest.fixture
def profiles(spark, arguments):
    return parse_profiles(read_lines(spark, arguments.profiles))


@pytest.mark.parametrize("output", OUTPUTS)
def test_output_text(published, output):
    assert read_report_text(published / output) == OUTPUTS[output]


def test_only_complete_reports_and_no_empty_default_output_remain(published):
    assert sorted(path.name for path in published.iterdir()) == sorted(JOBS)
    assert not list((published / "location_bins").glob("part-*"))


def test_manifests_contain_record_and_error_counts(spark, published):
    manifests = {name: read_manifest(spark, str(published / name)) for name in JOBS}
    assert manifests["activity_buckets"].records == {
        "abovetentweets": 0,
        "belowtentweets": 8,
    }
    assert manifests["location_bins"].records == {"bins": 5}
    assert manifests["locations"].records == {"bins": 5, "Top5": 2}
    counters = {
        name: {counter: n for counter, n in manifest.counters.items() if n}
        for name, manifest in manifests.items()
    }
    assert counters["keyword_count"] == {"matching_tokens": 4}
    assert counters["post_type_counts"] == {"cut_off": 1, "bad_date": 1}
    assert counters["user_post_summary"] == {"cut_off": 1, "bad_date": 1}
    assert counters["top_favourited"] == {"too_few_fields": 1, "bad_favs": 1}
    assert (
        counters["top_locations"]
        == counters["location_bin_texts"]
        == {"too_few_fields": 1}
    )


@pytest.mark.parametrize("name", JOBS)
def test_existing_output_directory_is_rejected(spark, arguments, tmp_path, name):
    with pytest.raises(FileExistsError):
        JOBS[name].run(spark, output=str(tmp_path), **JOBS[name].select(arguments))


@pytest.mark.parametrize(
    ("changes", "error"),
    [({"handle": None}, ValueError), ({"posts": "/no/such/dump"}, FileNotFoundError)],
)
def test_invalid_arguments_are_rejected_before_writing(
    spark, arguments, tmp_path, changes, error
):
    with pytest.raises(error):
        run_reports(spark, replace(arguments, **changes), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_interrupted_run_can_be_resumed(spark, arguments, tmp_path, monkeypatch):
    jobs = ["keyword_count", "activity_buckets"]
    original_write = ReportWriter.write

    def fail_on_second_bucket(self, rows, fields, order=(), output=None):
        if output == buckets.BELOW:
            raise InterruptedError
        original_write(self, rows, fields, order, output)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(ReportWriter, "write", fail_on_second_bucket)
        run_reports(spark, arguments, str(tmp_path), jobs)
    completed_files = sorted((tmp_path / "keyword_count").iterdir())
    assert not (tmp_path / "activity_buckets").exists()

    with pytest.raises(FileExistsError):
        run_reports(spark, arguments, str(tmp_path), jobs)
    record_counts = dict(
        collect_sorted_rows(
            run_reports(spark, arguments, str(tmp_path), jobs, resume=True)
        )
    )
    assert record_counts == {
        "keyword_count": 1,
        "abovetentweets": 0,
        "belowtentweets": 8,
    }
    assert sorted((tmp_path / "keyword_count").iterdir()) == completed_files
    below_output = "activity_buckets/belowtentweets"
    assert read_report_text(tmp_path / below_output) == OUTPUTS[below_output]


def test_resume_requires_matching_arguments(spark, arguments, published):
    equivalent_args = replace(arguments, tweets=(arguments.tweets,))
    assert (
        run_reports(
            spark, equivalent_args, str(published), list(JOBS), resume=True
        ).count()
        == 15
    )
    for changes in (
        {"word": "cat"},
        {"case_sensitive": False},
        {"profiles": arguments.tweets},
    ):
        with pytest.raises(ValueError, match="other arguments"):
            run_reports(
                spark, replace(arguments, **changes), str(published), resume=True
            )


@pytest.mark.parametrize(
    ("word", "case_sensitive", "expected"),
    [
        ("the", False, [("the", 6)]),
        ("The", False, []),
        ("", True, [("", 7)]),
        ("of T", True, []),
    ],
)
def test_keyword_options(spark, arguments, word, case_sensitive, expected):
    lines = read_lines(spark, arguments.text)
    assert (
        collect_sorted_rows(keyword.count_keyword(lines, word, case_sensitive))
        == expected
    )


def test_word_count_distinguishes_zero_words_from_missing_handle(tweets):
    assert collect_sorted_rows(user_words.count_user_words(tweets, "cy")) == [("cy", 0)]
    assert collect_sorted_rows(user_words.count_user_words(tweets, "dee")) == []


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, (3, 10, 28, 3, 2)),
        ({"distinct": True}, (3, 5, 14, 1, 2)),
        ({"distinct": True, "column": "location_raw"}, (2, 4, 10, 2, 2)),
        ({"markers": ["Athens"]}, (0, 0, 0, None, None)),
    ],
)
def test_cohort_options_with_duplicate_profiles(tweets, profiles, options, expected):
    members = cohort.find_cohort_members(profiles.union(profiles), **options)
    assert collect_sorted_rows(cohort.summarise_cohort(tweets, members)) == [expected]


def test_count_equal_to_threshold_is_dropped_unless_keep_equal(tweets, profiles):
    bucketed = buckets.bucket_handles(tweets, profiles, threshold=1).select(
        "handle", "bucket"
    )
    expected = {"ann": buckets.ABOVE, "cy": buckets.BELOW, "dee": buckets.BELOW}
    assert dict(collect_sorted_rows(bucketed)) == expected
    assert (
        buckets.bucket_handles(tweets, profiles, threshold=1, keep_equal=True).count()
        == 8
    )


def test_ranking_with_ties_and_author_matching(tweets, profiles):
    top_tweets = favourites.rank_by_favourites(tweets, k=2, ties="keep")
    joined = favourites.join_with_profiles(top_tweets, profiles, match="author")
    assert collect_sorted_rows(joined.select("user_handle", "favs")) == [
        ("ann", 9),
        ("anna", 9),
    ]
    ranked = locations.rank_locations(tweets, profiles, k=3, ties="keep")
    assert collect_sorted_rows(ranked) == [
        ("Atlanta_GA", 3),
        ("Macon_Georgia", 1),
        ("St__Louis_MO", 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_large_bin_is_split_into_chunks(tweets, profiles):
    assignments = locations.assign_chunks(
        locations.bin_lines(tweets, homes(profiles)), 2
    )
    chunks = locations.concatenate_bins(tweets, assignments)
    assert collect_sorted_rows(
        chunks.filter("location = 'Atlanta_GA'").drop("location")
    ) == [
        (1, 2, ":ann,I cant wait,x,5,x,x:ann,hello, big world,x,9,x,x"),
        (2, 1, ":ann,short,row"),
    ]
