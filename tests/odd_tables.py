"""Small edge-case tables for tests. All data, including the malformed files, is synthetic."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from presslake.schemas import MODELS, SPLITS, TABLE_SCHEMAS

ARROW_TYPES = {
    "array<float>": pa.list_(pa.float32()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
}
BOM = b"\xef\xbb\xbf"
HEADER = b"title,text,subject,date\n"
NAN = float("nan")


def make_timestamp(hour, microsecond=0):
    return datetime.datetime(2018, 3, 11, hour, 30, 0, microsecond)


def write_table(path, table_name, rows):
    """Write `rows` to the Parquet file `path` with the schema of the input table `table_name`."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_all_tables(output_dir, rows_by_table):
    """Write every input table to `output_dir`. Tables missing from `rows_by_table` are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            f"{output_dir}/{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def _random_vector(seed):
    rng = random.Random(seed)
    return [rng.uniform(-1, 1) for _ in range(384)]


def _random_edge_score(*seed):
    edge_values = [
        0.0,
        -0.0,
        0.07,
        0.2,
        0.29,
        0.4,
        0.5,
        0.57,
        0.6,
        0.8,
        1.0,
        1e-12,
        1 - 1e-12,
        None,
        NAN,
        1.5,
        -0.1,
    ]
    return random.Random(repr(seed)).choice(edge_values)


SAMPLE_ARTICLE = (
    "Shock! Moon is cheese",
    'They said "the moon, it\'s cheese"!!! Read more\\less.\nCafé über alles.',
)

TABLES = {
    "fake_articles": [
        *(
            (article_id, *SAMPLE_ARTICLE, "politics", "Mar 5, 2017")
            for article_id in range(100, 130)
        ),
        (7, *SAMPLE_ARTICLE, "left-news", "Mar 5, 2017"),
        (8, *SAMPLE_ARTICLE, "politics", " MARCH 5, 2017 "),
        (9, *SAMPLE_ARTICLE, "", "2/3/2017"),
        (10, None, None, None, None),
        (11, None, None, None, None),
        (12, "", "", "", ""),
        (13, None, "", None, "February 30, 2017"),
        (14, "", None, None, "February 30, 2017"),
        (15, "ab", "c", "News", "5-mar-17"),
        (16, "a", "bc", "News", "5-mar-17"),
        (17, " padded ", " ", " News", "12-31-2015"),
        (
            18,
            "😱" * 120,
            "no break\tspace 新闻 новости é 𝐀abc snake_case 4ever",
            "worldnews",
            "3/25/2012",
        ),
        (
            19,
            "#comment",
            "line\r\nbreaks\rand a trailing backslash\\",
            "null",
            "2017-3-5",
        ),
        *(
            (
                200 + n,
                f"Title {n % 3}",
                "word " * (n * 100),
                f"topic {n % 2}",
                f"2018-01-{n + 1}",
            )
            for n in range(24)
        ),
    ],
    "true_articles": [
        (7, *SAMPLE_ARTICLE, "politicsNews", "Mar 5, 2017"),
        (8, None, "Officials said the budget was approved.", "worldnews", "29/02/2016"),
        (
            9,
            "x" * 50,
            "The report, said officials; was late.",
            "worldnews",
            "29/02/2015",
        ),
        (10, "x" * 100, '"', None, "Mar 2017"),
        (
            11,
            "x" * 101,
            "$5 & 6% * @home #1 ^ ~ ` | [a] (b): why?",
            "US_News",
            "https://example.org/story",
        ),
        *(
            (200 + n, f"Report {n}", "said the " * (n * 7), None, f"Jan {n + 1}, 2018")
            for n in range(16)
        ),
    ],
    "subject_map": [
        ("politics", "Politics"),
        ("left-news", "Politics"),
        ("politicsNews", "Politics"),
        ("worldnews", "World"),
        ("News", "politics"),
    ],
    "stop_words": [("the",), ("was",), ("it's",)],
    "token_vectors": [
        *(
            (token, _random_vector(token))
            for token in (
                "a",
                "the",
                "said",
                "moon",
                "café",
                "新闻",
                "snake_case",
                "Read",
            )
        ),
        ("cheese", [1.0] * 383),
        ("word", [NAN] * 384),
        ("officials", [None] + [1.0] * 383),
        ("report", [float("inf")] * 384),
    ],
    "landing_files": [
        ("Fake.csv", make_timestamp(1), 1, "e1", HEADER + b"old,old,old,old\n"),
        (
            "Fake.csv",
            make_timestamp(2, 120),
            2,
            "e2",
            HEADER + b'ab,c,News,5-mar-17\n"new, ""one""","two\nlines",,""\n,,,\n',
        ),
        (
            "Fake.csv",
            make_timestamp(2, 120),
            2,
            "e2",
            HEADER + b'ab,c,News,5-mar-17\n"new, ""one""","two\nlines",,""\n,,,\n',
        ),
        (
            "a b/é/True.csv",
            make_timestamp(3),
            3,
            "e3",
            BOM + b"date,subject,text,title\r\n\r\n2/3/2017,News, t ,x\r\n1,2\r\n",
        ),
        (
            "again/Fake.csv",
            make_timestamp(4),
            4,
            "e4",
            HEADER + b'"new, ""one""","two\nlines","",\n1,2,3,4,5\nlast,no,line,end',
        ),
        ("cut/Fake.csv", make_timestamp(5), 5, "e5", HEADER + b'a,b,c,d\ne,"cut off'),
        ("latin/True.csv", make_timestamp(6), 6, "e6", HEADER + b"caf\xe9,b,c,d\n"),
        (
            "header/True.csv",
            make_timestamp(7),
            7,
            "e7",
            b"headline,body,subject,date\na,b,c,d\n",
        ),
        ("only-header/True.csv", make_timestamp(7), 7, "e8", HEADER),
        ("empty/True.csv", make_timestamp(8), 0, "e9", b""),
        ("lost/True.csv", make_timestamp(1), 9, "e10", HEADER + b"a,b,c,d\n"),
        ("lost/True.csv", make_timestamp(9), 9, "e11", None),
        ("fake.csv", make_timestamp(10), 10, "e12", HEADER + b"a,b,c,d\n"),
        ("NotFake.csv", make_timestamp(10), 10, "e13", HEADER + b"a,b,c,d\n"),
        ("../cover", make_timestamp(11), 11, "e14", bytes(range(256))),
    ],
    "processed_files": [("fake.csv",), ("removed/True.csv",), ("cut/fake.csv",)],
    "check_requests": [
        (1, make_timestamp(1), SAMPLE_ARTICLE[1]),
        (1, make_timestamp(1), SAMPLE_ARTICLE[1]),
        (2, make_timestamp(2), None),
        (3, make_timestamp(3), ""),
        (4, make_timestamp(4), " \t"),
        (5, make_timestamp(5), "?!"),
        (6, make_timestamp(0), SAMPLE_ARTICLE[1]),
    ],
    "probe_cases": [
        (1, SAMPLE_ARTICLE[1], "fake"),
        (2, None, "real"),
        (3, "", None),
        (4, SAMPLE_ARTICLE[1], "neutral"),
    ],
    "case_scores": [
        *(
            (
                case,
                model,
                ("fake", "real", "neutral", None, "Fake")[case % 5],
                _random_edge_score(case, model),
            )
            for case in [*range(40), *range(5)]
            for model in MODELS
        ),
        (99, "retired", "borderline", 0.9),
    ],
    "eval_scores": [
        *(
            (
                sample,
                model,
                SPLITS[sample % 3],
                sample % 2,
                _random_edge_score(sample, model),
            )
            for sample in [*range(150), *range(20)]
            for model in MODELS
        ),
        (1, "only_real", "validation", 1, 0.3),
        (2, "only_fake", "validation", 0, 0.0),
        (900, "svm", "test", 2, 0.5),
    ],
}
