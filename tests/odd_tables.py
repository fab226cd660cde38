"""Small test tables covering dirty data, hot keys and boundary timestamps.

All rows, including the malformed CSV lines, are synthetic.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
LINES = {"file_name": TEXT, "line_no": LONG, "line_text": TEXT}
HISTORY = pa.list_(pa.struct({"artist_id": LONG, "scrobbles": LONG}))
COLUMNS = {
    "user_scrobbles": {"user_id": LONG, "artist_id": LONG, "scrobbles": LONG},
    "artist_catalog": {"artist_id": LONG, "artist_name": TEXT},
    "scrobble_lines": LINES,
    "artist_lines": LINES,
    "plays": {
        "play_id": LONG,
        "user_id": LONG,
        "artist_id": LONG,
        "played_at": TIME,
        "received_at": TIME,
    },
    "score_requests": {
        "request_id": LONG,
        "user_id": LONG,
        "artist_id": LONG,
        "requested_at": TIME,
    },
    "imported_histories": {"import_id": LONG, "user_id": LONG, "history": HISTORY},
    "artist_changes": {
        "change_id": LONG,
        "artist_id": LONG,
        "change_type": TEXT,
        "artist_name": TEXT,
        "changed_at": TIME,
    },
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
    "orders": {"o_orderkey": LONG, "o_custkey": LONG},
    "lineitem": {"l_orderkey": LONG, "l_partkey": LONG, "l_quantity": pa.float64()},
    "part": {"p_partkey": LONG, "p_name": TEXT},
}

USERS = [-(2**63), -5, 0, 2**63 - 1, 2**40, *range(1, 36)]
ARTISTS = [-(2**63), -7, 0, 2**63 - 1, 2**33, *range(1, 56)]
NAMES = [
    None,
    "",
    " ",
    "null",
    "Alpha",
    "alpha",
    "Alpha ",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f3b7",
]
START = datetime(2024, 3, 4, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)

MALFORMED_COUNT_LINES = [
    "user_id,artist_id,scrobbles",
    "",
    " ",
    ",,",
    '"","",""',
    "1,2",
    "1,2,3,",
    "1;2;3",
    "1, 2,3",
    "1,2,3\r",
    '"1,2,3',
    '1,"2"",3',
    '""1"",2,3',
    '"1","+2","0003"',
    "1,2,-0",
    "1,2,+",
    "1,2,3.0",
    "1,2,\u0663",
    "1,,0",
    "1,2,",
    f"{-(2**63)},{2**63 - 1},5",
    f"1,{2**63},5",
    "1,2," + "0" * 50_000 + "7",
]
MALFORMED_CATALOG_LINES = [
    "artist_id,artist_name",
    "",
    "7",
    ",",
    ",Nameless",
    '8,""',
    '9,""""',
    '10,"',
    '11,"Open',
    '12,"A"B"',
    '13,"A" ',
    '14,12" Mix',
    '15,Bare""Quotes',
    '"16","Comma, and ""quotes"""',
    "17,Extra,Field",
    '18,"Back\\"',
    "19, padded\t",
    "20,null",
    "21,007",
    "22,Line\u2028Separator\u0085",
    f"{2**63},Too Large",
    '23,"' + 'long""' * 20_000 + '"',
]


def write(output_dir, tables):
    """Write every table to ``output_dir`` as Parquet; tables missing from ``tables`` are written empty."""
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def rows():
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    choice = rng.choice
    users = [*USERS, None, 900, 901, *[1] * 15]
    artists = [*ARTISTS, None, 800, *[17] * 20]

    def random_timestamp():
        return (
            START
            + timedelta(hours=6 * rng.randrange(44))
            + choice([-ONE_MICROSECOND, 0 * ONE_MICROSECOND, 0 * ONE_MICROSECOND])
        )

    counts = [
        (choice(USERS), choice(ARTISTS[:-5]), choice([1, 2, 3, 50, 0, -1, None]))
        for _ in range(700)
    ]
    counts += [(user, artist, 2) for user in (1, 2, 3, 4) for artist in ARTISTS[:-8]]
    counts += [(user, 17, n) for user in USERS for n in (1, 4)]
    counts += [(5, 5, 5)] * 300 + [
        (None, 3, 1),
        (3, None, 1),
        (None, None, None),
        (700, 700, 9),
    ]

    delays = [
        0 * ONE_MICROSECOND,
        ONE_MICROSECOND,
        -ONE_MICROSECOND,
        timedelta(hours=48),
        timedelta(hours=48) + ONE_MICROSECOND,
        timedelta(hours=3),
    ]
    plays = []
    for play_id in range(900):
        played_at = random_timestamp()
        reported_played_at = choice(
            [played_at] * 8 + [None, datetime(1970, 1, 1, tzinfo=UTC)]
        )
        plays.append(
            (
                play_id,
                choice(users),
                choice(artists),
                reported_played_at,
                played_at + choice(delays),
            )
        )
    plays += rng.sample(plays, 100) + [plays[3]] * 300
    rng.shuffle(plays)

    change_types = ["upsert", "upsert", "delete", "DELETE", None]
    changes = [
        (
            n,
            choice(artists),
            choice(change_types),
            choice(NAMES),
            START + choice(delays),
        )
        for n in range(90)
    ]
    entries = [
        {"artist_id": choice(artists), "scrobbles": choice([None, 0, 1, 8])}
        for _ in range(60)
    ] + [None]
    histories = [
        (n, choice([900, 901, 902, 1, None]), rng.sample(entries, 12)) for n in range(9)
    ]
    edge_case_vectors = [
        None,
        [],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0] * 7,
    ]
    vectors = [
        [float(choice([-1, 0, 0, 1, 2])) for _ in range(choice([2, 3]))]
        for _ in range(150)
    ]
    quantities = [1.0, 2.5, 0.0, -1.0, None, float("nan"), float("inf")]
    valid_lines = [
        f"{user},{artist},{n}" for user, artist, n in counts[:900] if n is not None
    ]
    return {
        "user_scrobbles": counts,
        "artist_catalog": [(choice(artists), choice(NAMES)) for _ in range(130)]
        + [(801, "Unplayed")],
        "scrobble_lines": _files(
            "user_id,artist_id,scrobbles", valid_lines, MALFORMED_COUNT_LINES
        ),
        "artist_lines": _files(
            "artist_id,artist_name",
            [f"{a},Act {a}" for a in ARTISTS[:45]],
            MALFORMED_CATALOG_LINES,
        ),
        "plays": plays,
        "score_requests": [
            (n, choice(users), choice(artists), random_timestamp()) for n in range(900)
        ],
        "imported_histories": [
            *histories,
            (20, 903, None),
            (21, 903, []),
            (22, 904, [None]),
        ],
        "artist_changes": changes + changes[:20],
        "embeddings": list(enumerate(edge_case_vectors + vectors, start=-20)),
        "orders": [(n, choice([1, 2, 3, 2**40, None])) for n in range(20)],
        "lineitem": [
            (rng.randrange(23), choice([*range(14), None]), choice(quantities))
            for _ in range(400)
        ],
        "part": [(n, choice(NAMES)) for n in range(12)],
    }


def _files(header, valid_lines, malformed_lines):
    files = {
        "good.csv": [header, *valid_lines],
        "broken.csv": [header, *malformed_lines],
        "_header only+100%.csv.gz": [header],
        "no/header \u00e9.csv": valid_lines[:3],
        "001": ["", header, valid_lines[0]],
        "": [header, valid_lines[0], "broken"],
        "\u043c\u0430\u0440\u0442" * 50: [header, valid_lines[2], "broken"],
        "marked.csv": ["\ufeff" + header, valid_lines[1]],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return lines + [
        ("gaps.csv", 2, header),
        ("gaps.csv", 3, valid_lines[2]),
        ("gaps.csv", 9, "broken"),
    ]
