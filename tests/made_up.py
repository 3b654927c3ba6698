"""Input tables for the tests. All users, texts and malformed lines are synthetic."""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from kinlist.plans.inputs import Inputs
from kinlist.runtime import create_literal_df
from kinlist.sources.tables import SCHEMAS

BAD_IDS = (
    *(
        None,
        "",
        "guest",
        "N/A",
        "0",
        "007",
        "-5",
        "+5",
        " 12",
        "12 ",
        "12\n",
        "1e3",
        "1.0",
        "12L",
    ),
    *("１２", "9" * 17 + " ", "1" + "0" * 18, "9" * 300),
)
SCORES = (
    "100",
    "85",
    "70",
    "69.99",
    "12",
    " 90 ",
    "-1",
    "140",
    None,
    "",
    "N/A",
    "85%",
    "72,5",
)
EDGE_CASE_PERIODS = (None, "", "2025-03-01", "00000000")
MEMOS = (
    *(
        None,
        "",
        "plain",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        '\\"',
        "tab\there",
    ),
    *(
        "two\nlines",
        "return\rhere",
        "both\r\nhere",
        "#hash",
        "한글 😀",
        "null",
        "x" * 30_000,
    ),
)

HOT_USER_ID = "500"
HOT_ITEM_ID = "7"
LOG_START = datetime(2024, 7, 1)
LOG_END = datetime(2025, 6, 30, 23)

# Users per segment. '1000' is the largest, '1900' has no profiles and '1950' has no usage.
SEGMENT_USERS = {
    **{"1000": 30, "1101": 24, "007": 6, "1 a/b=%": 4, "1900": 3, "1950": 3},
    **{"7": 4, "2000": 3, "NEW": 3, "": 1, None: 2},
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def make_inputs(spark: SparkSession, **tables: Sequence[tuple]) -> Inputs:
    """Build Inputs from raw rows. Omitted tables are empty and omitted columns are null."""

    def load_table(table: str):
        n_columns = len(SCHEMAS[table].split(", "))
        rows = [
            (*row, *[None] * (n_columns - len(row))) for row in tables.get(table, [])
        ]
        return create_literal_df(spark, rows, SCHEMAS[table])

    return Inputs(load_table)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table as a Parquet file in ``output_dir``. Omitted tables are written empty."""
    for table, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate input tables with edge cases and skewed keys.

    One user accounts for a third of both logs, and a third of the users share the same latest item.
    """
    rng = Random(5)
    items = [str(i if i % 9 else 2**40 + i) for i in range(1, 401)]
    topics = [f"T{i:02}" for i in range(64)]
    user_ids = (str(i if i % 7 else 10**17 + i) for i in range(1, 200))
    members = [
        (next(user_ids), segment)
        for segment, n in SEGMENT_USERS.items()
        for _ in range(n)
    ]
    members += [(HOT_USER_ID, "1101"), (members[0][0], "1101"), (members[31][0], "007")]
    users = sorted(
        {user for user, segment in members if segment != "1950"} | {"901", "902"}
    )
    usage_log = _make_usage_log(rng, users, items)
    return {
        "usage_log": usage_log,
        "taken_log": _make_taken_log(rng, users, topics, has_taken_all=members[32][0]),
        "segment_map": [*members, *members[::9], *((user, "1101") for user in BAD_IDS)],
        "user_profile": _make_user_profile(rng, members),
        "topic_catalog": _make_topic_catalog(rng, topics),
        "item_topic": _make_item_topic(rng, items, topics),
        "usage_lines": _make_usage_lines(rng, usage_log),
        "item_vectors": [
            *_vectors(rng, "1101", [*items[:380], "999", *BAD_IDS[1:]]),
            *_vectors(rng, "1000", items[:50]),
            *_vectors(rng, "007", items[:60]),
            *_vectors(rng, "7", items[:30]),
            *_vectors(rng, "1 a/b=%", items[:120]),
            *_vectors(rng, "1950", items[:1]),
        ],
        "user_vectors": [
            row
            for segment in ("1000", "1101", "007", "7")
            for row in _vectors(
                rng, segment, [u for u, s in members[2:] if s == segment][1:]
            )
        ],
        "embeddings": _make_embeddings(rng),
        "earlier_topic_catalog": _make_topic_catalog(rng, topics),
    }


def _random_timestamp(rng: Random) -> datetime:
    """Return a random timestamp in the logged year, biased toward its last month and last day."""
    hours = rng.choice([20, 30 * 24, *[364 * 24] * 18])
    return LOG_END - timedelta(hours=rng.randrange(hours))


def _make_usage_log(rng: Random, users: list[str], items: list[str]) -> list[tuple]:
    def make_row(user: str | None, item: str | None) -> tuple:
        logged_at = _random_timestamp(rng)
        day = max(logged_at - timedelta(days=rng.choice([0, 0, 0, 1, 50])), LOG_START)
        period = (
            rng.choice(EDGE_CASE_PERIODS) if rng.random() < 0.05 else f"{day:%Y%m%d}"
        )
        return user, item, period, rng.choice(SCORES), logged_at

    rows = [
        make_row(user, rng.choice(items[:390])) for user in users for _ in range(30)
    ]
    rows += [
        make_row(HOT_USER_ID, rng.choice([*items, "888"]))
        for _ in range(len(rows) // 2)
    ]
    rows += [
        (user, HOT_ITEM_ID, "99991231", "50", _random_timestamp(rng))
        for user in users[::3]
    ]
    rows += [(user, item, period, "75", ts) for user, item, period, _, ts in rows[::11]]
    rows += [make_row(id_, "3") for id_ in BAD_IDS] + [
        make_row(users[1], id_) for id_ in BAD_IDS
    ]
    rows += [
        ("903", "3", None, "80", LOG_START),
        ("904", "3", "20250630", "80", LOG_END),
    ]
    return rows + rows[::25]


def _make_taken_log(
    rng: Random, users: list[str], topics: list[str], has_taken_all: str
) -> list:
    choices = [*topics[:40], None, "", "t01", "T01 ", "T99"]
    pairs = [
        (user, rng.choice(choices))
        for user in [*users[::2], *BAD_IDS]
        for _ in range(8)
    ]
    pairs += [(has_taken_all, topic) for topic in topics]
    pairs += [(HOT_USER_ID, rng.choice(choices)) for _ in range(len(pairs) // 2)]
    return [(*pair, _random_timestamp(rng)) for pair in pairs]


def _make_user_profile(rng: Random, members: list[tuple]) -> list[tuple]:
    grades = ("1", "1", "2", "2", "3", None, "", "7", "01", " 1", "２")
    users = [user for user, segment in members[:-5] if segment != "1900"]
    users += [*users[::8], "905", *BAD_IDS]
    return [
        (user, rng.choice(grades), MEMOS[i % len(MEMOS)])
        for i, user in enumerate(users)
    ]


def _make_topic_catalog(rng: Random, topics: list[str]) -> list[tuple]:
    groups = (
        "algebra",
        "algebra",
        "geometry",
        "reading",
        "Reading",
        "reading ",
        "art",
        None,
        "",
    )
    codes = [f"{code:04}" for code in (0, 2, 3, 4, 6, 7, 8, 10, 11, 12, 14, 15)] * 3
    codes += ["2", None]
    rows = [
        (topic, rng.choice(groups), rng.choice(MEMOS[:-1]), rng.choice(codes))
        for topic in [*topics[:60], *topics[:5], None, ""]
    ]
    return rows + rows[10:13]


def _make_item_topic(rng: Random, items: list[str], topics: list[str]) -> list[tuple]:
    choices = [*topics, None, "", "t01", "T01 "]
    mapped_items = [*items[:385], "777", *BAD_IDS]
    rows = [
        (item, rng.choice(choices))
        for item in mapped_items
        for _ in range(rng.randint(1, 3))
    ]
    return rows + rows[::40] + [("11", topics[10])] * 90


def _make_usage_lines(rng: Random, usage_log: list[tuple]) -> list[tuple]:
    header = "user_id,item_id,period,score_rate"
    edge_cases = [
        *(
            "",
            " ",
            ",,,",
            "1,2",
            "1,2,3,4,5",
            "1,2,20250101,",
            '"1","2","",""',
            '1,2,3,"72,5"',
        ),
        *(
            '1,2,3,"a""b"',
            '1,2,3,"open',
            '1,2"x,3,4',
            '1,"2"x,3,4',
            '1,2,3,4,"',
            "1,2,a\\,4",
        ),
        header,
        *(
            "guest,2,20250101,80",
            "1,007,20250101,80",
            '1,2,3,"' + 'long ""' * 5_000 + '"',
        ),
    ]
    redelivered = [
        row for row in usage_log if row[0] not in BAD_IDS and row[1] not in BAD_IDS
    ][:60]
    rows = []
    for path in (
        f"2025070{day}/usage_2025070{day}_{i}.csv" for day in (1, 2, 3) for i in (1, 2)
    ):
        lines = [
            f"{user},{item},{period or ''},{rng.choice(['', '5', '95'])}"
            for user, item, period, *_ in rng.choices(redelivered, k=25)
        ]
        rows += [
            (path, i, line) for i, line in enumerate([header, *lines, *edge_cases], 1)
        ]
    return rows


def _vectors(rng: Random, segment: str, ids: Sequence[str]) -> list[tuple]:
    """Generate mostly similar vectors. A third are identical and some are invalid for serving."""
    ones = [1.0] * 10
    invalid = [[0.0] * 10, [], ones[1:]]
    invalid += [[bad_value, *ones[1:]] for bad_value in (math.nan, math.inf, None)]
    overrides = dict(enumerate([*invalid, [1.0] + [0.0] * 9, [0.0] * 9 + [1.0]], 10))
    defaults = [
        [rng.gauss(0.7, 1) for _ in ones] if i % 3 else ones for i in range(len(ids))
    ]
    return [(segment, id_, overrides.get(i, defaults[i])) for i, id_ in enumerate(ids)]


def _make_embeddings(rng: Random) -> list[tuple]:
    vectors = [
        [rng.gauss(0, 1) for _ in range(dim)] for dim in [24] * 150 + [3] * 20 + [5]
    ]
    vectors += [None, [], [0.0] * 3, [1.0, None, 1.0], [math.nan] * 3, vectors[0]]
    return list(enumerate(vectors, -1))
