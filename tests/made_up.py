"""Generators for small test tables with ties, duplicates, hot keys and malformed lines.

All lines, including the deliberately corrupted ones, are synthetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from random import Random

HANDLES = "ann anna Ann bob cy dee e ghost x_9".split() + [f"u{n}" for n in range(24)]
EDGE_CASE_HANDLES = [
    '"ann"',
    " ann",
    "",
    "Handle",
    "handle",
    "é🙂",
    "a b",
    '"quillovar_wire"',
    "a.]^\\",
]
WORDS = (
    "the The other thethe of can't ' a_b 42 x[0] c++ a.b axb café CAFÉ \u212aelvin 🙂 one,two "
    '"q" the\x0bend the\xa0end tab\tthe feed\x0cthe 10:30 \\E \uff5e https://x.example/1'
).split(" ")
HASHTAGS = ["#a", "#A", "#b", "#c", "#d_1", "#e#f", "##g", "#", "#é"]
LOCATIONS = [
    '"Atlanta, GA"',
    '"Macon, Georgia"',
    '"St. Louis, MO"',
    '"Paris, FR"',
    "London",
    '"1, 2"',
]
EDGE_CASE_LOCATIONS = [
    "",
    '"Caf\\u00e9 Town, \\u0047A"',
    '"Up\\town, X"',
    '"Bad\\u00g9, X"',
    '"Cut, X\\u00',
    '"A\\\\u12, \\ud83c\\udf33B"',
    '"A\\\\\\uzzzz, B"',
    '"\\"Q\\"\\/, \\u0022x\\ud83cy"',
    '"End, X\\',
]
TEXTS = [
    "how why",
    "Can't &amp; won't",
    "&lt;p&gt;It&#39;s&#xA;",
    "&amp;lt; &apos; &amp &zorp;",
    "&#65;&#X62;&#0000067;&#x1F642;&#65535;&#65536;&#;&#x;&#1a;",
    "&Eacute;&AMP;&&lt;",
    "İx 🙂",
    "",
    "ends with UserId=",
    "&#99999999999999999999;&#-5;",
]
TAG_LISTS = [
    "&lt;sql&gt;&lt;c++&gt;",
    "&lt;sql&gt;&lt;sql&gt;&lt;SQL&gt;",
    "&lt;&gt;&lt;a&amp;b&gt;",
]
TERMS_BY_CASE_SETTING = {
    True: ["the", "", "a.b", "of the", "\\E", "nowhere", "\x0b"],
    False: ["the", "The", None, "c++", "café"],
    None: ["the", "🙂", "can't"],
}
MARKERS_BY_COHORT = {
    "georgia": ["GA", "GA", "Georgia"],
    "saints": ["St. "],
    "towns": ["Atlanta", ""],
    "draft": [None],
    "nobody": ["Qx"],
    None: ["Paris"],
}


def generate_edge_case_tables(seed: int) -> dict[str, Sequence[tuple]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    rng = Random(seed)
    load_dates = [
        date(2024, 3, 9),
        date(2024, 3, 10),
        date(2024, 4, 1),
        date(2024, 4, 15),
    ]
    dump_dates = [
        date(2023, 4, 1),
        date(2023, 7, 1),
        date(2023, 10, 1),
        date(2024, 1, 1),
    ]
    files = ["a.txt", "b c+%41.txt", "_hidden", "x.gz", "", "é/[1]"]
    texts = [_random_text(rng) for _ in range(60)] + [
        "one\rtwo\r\nthree\n",
        "cr\r",
        *["\ufeffmark"] * 20,
    ]
    return {
        "tweet_lines": _make_line_table(rng, _tweets(rng), load_dates, ["tweets.csv"]),
        "profile_lines": _make_line_table(
            rng, _make_profile_lines(rng), load_dates, ["profiles.csv"]
        ),
        "post_lines": _make_line_table(
            rng, _make_post_lines(rng), dump_dates, ["history.xml"]
        ),
        "text_lines": _make_line_table(rng, texts, load_dates, files),
        "documents": [*enumerate(texts), (-1, None)],
        "search_terms": [
            (t, case) for case, terms in TERMS_BY_CASE_SETTING.items() for t in terms
        ],
        "cohort_markers": [
            (cohort, m)
            for cohort, markers in MARKERS_BY_COHORT.items()
            for m in markers
        ],
    }


def _sample_with_edge_cases(
    rng: Random, default: object, edge_cases: Sequence[object]
) -> object:
    return default if rng.random() < 0.88 else rng.choice(edge_cases)


def _sample_with_hot_key(
    rng: Random, hot_key: object, other_keys: Sequence[object]
) -> object:
    return rng.choice([hot_key, *rng.sample(other_keys, 2)])


def _make_line_table(
    rng: Random, lines: list[str], load_dates: Sequence[date], files: Sequence[str]
) -> list[tuple]:
    """Build rows with duplicate lines and uncorrelated IDs, load dates and row order."""
    all_lines = [
        *lines,
        *rng.choices(lines, k=len(lines) // 6),
        *[lines[0]] * 12,
        None,
        None,
        "",
    ]
    ids = rng.sample(range(-100_000, 900_000), len(all_lines))
    return [
        (line_id, rng.choice(files), rng.choice(load_dates), line)
        for line_id, line in zip(ids, all_lines, strict=True)
    ]


def _random_text(rng: Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randrange(7)))


def _tweets(rng: Random) -> list[str]:
    lines = []
    start_times = [datetime(2024, 3, 9, 22), datetime(2024, 3, 31, 22)]
    for _ in range(420):
        handle = _sample_with_edge_cases(
            rng, _sample_with_hot_key(rng, "quillovar_wire", HANDLES), EDGE_CASE_HANDLES
        )
        mentions = [
            f"@{name}"
            for name in rng.sample([*HANDLES, "nobody"], rng.choice([0, 0, 0, 1]))
        ]
        text = " ".join(
            [_random_text(rng), *mentions * 2, *rng.sample(HASHTAGS, rng.randrange(4))]
        )
        delay = timedelta(minutes=30 * rng.randrange(16), seconds=rng.randrange(2))
        created = rng.choice(start_times) + delay
        invalid_timestamps = [
            "",
            "2024-02-30 10:00:00",
            "2024-03-09 24:00:00",
            f"{created} ",
        ]
        fields = [
            handle,
            _sample_with_edge_cases(rng, text, ["", "Tweet", ",", " "]),
            _sample_with_edge_cases(rng, created, invalid_timestamps),
            _sample_with_edge_cases(
                rng, rng.randrange(14), ["", "+7", "007", "-1", " 5", "2147483648", "٣"]
            ),
            _sample_with_edge_cases(
                rng, rng.randrange(150) * 10**13, ["", "x", "1" * 19, "-4", "9" * 18]
            ),
            rng.choice(["", 10**13, rng.randrange(150) * 10**13]),
        ]
        lines.append(",".join(map(str, fields)))
    periodic_tweets = [
        f"ten,on the dot,2024-03-10 08:0{minute}:00,1,," for minute in range(10)
    ]
    non_tweet_lines = [
        "Handle,Tweet,Created,Favs,Id,ReplyTo",
        "ann,short,row",
        "bob",
        ",,,,,",
    ]
    return [*lines, *periodic_tweets, *non_tweet_lines, "cy,a fraction,,1.0,,"]


def _make_profile_lines(rng: Random) -> list[str]:
    handles = sorted(
        {*HANDLES, *EDGE_CASE_HANDLES, "quillovar_wire", "silent"} - {"ghost", " ann"}
    )
    locations = LOCATIONS * 4 + EDGE_CASE_LOCATIONS
    lines = [
        f"{handle},{_sample_with_edge_cases(rng, 'Name', ['MEGA', 'Last, First', ''])},{rng.choice(locations)},"
        f"{_sample_with_edge_cases(rng, rng.randrange(500), ['2.1K', '', ' 15', '-3'])},{rng.randrange(50)}"
        for handle in [*handles, *rng.choices(handles, k=40)]
    ]
    return [
        *lines,
        "Handle,Name,Location,Followers,Following",
        "cy,short GA",
        "the other of",
        "4",
    ]


def _make_post_lines(rng: Random) -> list[str]:
    lines = []
    for row_id in range(240):
        type_id = _sample_with_edge_cases(
            rng, rng.choice("1 1 2 2 2 2 3 4 5 6 10 11".split()), ["01", "", "12"]
        )
        timestamp = datetime(2023, 1, 1, 0, 30) + timedelta(days=rng.randrange(14) * 30)
        created = f"{timestamp:%Y-%m-%dT%H:%M:%S}"
        attributes = {
            "Id": _sample_with_edge_cases(rng, row_id, ["x"]),
            "PostHistoryTypeId": type_id,
            "PostId": _sample_with_edge_cases(
                rng, _sample_with_hot_key(rng, 1, range(2, 20)), ["", " 1"]
            ),
            "CreationDate": _sample_with_edge_cases(
                rng,
                f"{created}.{rng.choice(['5', '05', '500', '999'])}",
                [
                    "",
                    "yesterday",
                    created,
                    f"{created}.1234",
                    "2023-13-01T00:00:00.000",
                ],
            ),
            "UserId": _sample_with_edge_cases(
                rng, _sample_with_hot_key(rng, -1, range(5, 25)), ["07", "", "%s"]
            ),
            "Text": rng.choice(TAG_LISTS if type_id in ("3", "6") else TEXTS),
        }
        pairs = [pair for pair in attributes.items() if rng.random() < 0.95]
        pairs += _sample_with_edge_cases(
            rng, [], [[("OwnerUserId", 7)], [("UserId", 9)], [("Text", "")]]
        )
        rng.shuffle(pairs)
        row = "  <row " + " ".join(f'{name}="{value}"' for name, value in pairs)
        lines.append(
            _sample_with_edge_cases(
                rng, f"{row} />", [row[:-9], f"{row}/>\t", f"{row}  />"]
            )
        )
    return [
        *lines,
        '<?xml version="1.0" encoding="utf-8"?>',
        "<posthistory>",
        "</posthistory>",
    ]
