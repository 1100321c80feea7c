"""Small synthetic test tables with many edge cases: ties, nulls, duplicates and adversarial strings."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tallyboard.schemas import EDIT_SCHEMA, FILE_SCHEMA, RECORD_SCHEMA, USAGE_SCHEMA
from tests.sheets import HEADER, workbook, yearly_path
from tests.support import make_arrow_table

ARTICLE_SCHEMA = (
    "article_code string, article_group string, article_name string, replaced_by string"
)
REQUEST_SCHEMA = (
    "request_id bigint, report_kind string, year_text string, n_text string"
)

LONG_GROUP_PREFIX = "Spare parts for conveyor systems and "
GROUPS = [
    "Tools",
    "tools",
    "tools~2",
    "Tools ",
    "a/b",
    "a:b",
    "",
    "007",
    "7",
    "'q'",
    '<&"\t>',
    LONG_GROUP_PREFIX + "1",
    LONG_GROUP_PREFIX + "2",
]
CODES = [
    "007",
    "7",
    "",
    " A",
    "A",
    "a",
    "Ä",
    "🔧",
    "ｚ",
    "=1+1",
    "_x0041_",
    "a.b`c",
    *[f"C{k}" for k in range(14)],
]
NOTES = [
    None,
    None,
    "",
    " padded ",
    "a\r\nb",
    "<b>&amp;",
    "\x01_x0041\x02",
    "=SUM(A1)",
    "🔧" * 33_000,
]


def _generate_usage_row(rng, year):
    return (
        year,
        rng.choice([*range(1, 13), 1, 2, 12, 12, 0, 13, None]),
        rng.choice([*GROUPS, None, *["Tools"] * 14]),
        rng.choice([*CODES, None]),
        rng.choice(
            [
                -2,
                0,
                1,
                1,
                1,
                2,
                2,
                3,
                5,
                8,
                40,
                300,
                None if year in (2019, 2021) else 4,
            ]
        ),
        rng.choices(NOTES, [20] * 8 + [1])[0],
    )


def _generate_usage_counts(rng):
    rows = [
        _generate_usage_row(rng, year)
        for year in (1999, 2018, 2019, 2021, 2022, 2023)
        for _ in range(330)
    ]
    # Edge-case years: nothing to rank (2016), unique month/code pairs (2020), no codes (2025), out of range (2101).
    rows += [
        (2016, None, "Tools", "A", 1, None),
        (2025, 3, "Tools", None, 2, None),
        (2101, 1, "Tools", "A", 1, None),
    ]
    for month in (0, 1, 2, 5, 12, 13):
        rows += [
            (2020, month, "Tools", code, rng.randint(-1, 3), None)
            for code in rng.sample([*CODES, None], 14)
        ]
    row_ids = rng.sample(range(1, 3 * len(rows)), len(rows))
    return [(row_id, *row) for row_id, row in zip(row_ids, rows)]


def _generate_articles(rng):
    codes = [*CODES[:-2], *[f"chain{k}" for k in range(70)]]
    successors = {f"chain{k}": f"chain{k + 1}" for k in range(69)}
    successors |= {
        "C0": "chain0",
        "C1": "C1",
        "C2": "C3",
        "C3": "C4",
        "C4": "C2",
        "C5": "C2",
        "C6": "gone",
        "7": "",
    }
    names = [None, "", "Hex  BOLT", "hex nut", "Öl"]
    return [
        (code, rng.choice([*GROUPS[:7], None]), rng.choice(names), successors.get(code))
        for code in codes
    ]


def _generate_usage_records(rng):
    rows = []
    for record_id in range(2500):
        used_at = datetime(2024, 10, 1) + timedelta(
            days=rng.choice([*range(100), *range(265, 410)])
        )
        received_at = used_at + timedelta(
            days=rng.choice([0, 0, 0, 7, 8, 40, -1]), microseconds=rng.choice([0, -1])
        )
        used_at = rng.choices(
            [used_at, None, datetime(1970, 1, 1), datetime(2106, 2, 7)], [60, 1, 1, 1]
        )[0]
        codes = (
            [*CODES, None] if used_at and used_at < datetime(2024, 11, 1) else CODES[3:]
        )
        rows.append(
            (
                record_id,
                rng.choice([1, 1, 2, -5]),
                rng.choice(codes),
                used_at,
                received_at,
                None,
            )
        )
    rows += rng.choices(rows, k=300) + [rows[0]] * 900
    return rng.sample(rows, len(rows))


def _generate_count_edits(rng, usage_rows):
    target_ids = [row[0] for row in rng.sample(usage_rows, 150)] + [
        100_001,
        100_002,
        100_003,
    ]
    rows = [
        (
            edit_id,
            datetime(2024, 1, rng.randint(1, 4)),
            rng.random() < 0.3,
            rng.choice(target_ids),
        )
        + _generate_usage_row(rng, rng.choice([2017, 2022, 2023]))
        for edit_id in range(400)
    ]
    only_row_in_year = next(row for row in usage_rows if row[1] == 2101)
    rows.append((400, datetime(2024, 2, 1), True, *only_row_in_year))
    return rows + rng.choices(rows, k=30)


def _generate_usage_workbooks(rng):
    def generate_workbook(header, counts):
        rows = []
        for month in rng.sample([*range(1, 14), 1.5, "May", None], 6):
            for code in rng.sample(
                ["007", "7", 7.0, 2.5, " A", "A", "B", "C", "D", "E", None],
                rng.randint(1, 8),
            ):
                values = [
                    month,
                    rng.choice(["Tools", "Tools", "tools", 7, None]),
                    code,
                    rng.choice(counts),
                ]
                rows.append(
                    [
                        dict(zip(HEADER, values)).get(name, rng.choice([None, "x", 3]))
                        for name in header
                    ]
                )
        return workbook(header, *rows[:5], [], *rows[5:])

    def generate_content():
        header = rng.choice(
            [HEADER, HEADER[::-1], ["Remark", *HEADER], [HEADER[0], *HEADER[2:]]]
        )
        valid_bytes = generate_workbook(
            header,
            rng.choice([[1, 2, 2, 0.1, 0.2, -1, 0], [1, 2, 3], [1, "many", None]]),
        )
        return rng.choice(
            [
                *[valid_bytes] * 7,
                b"",
                valid_bytes[:-40],
                b"plain text",
                workbook(HEADER),
                generate_workbook(HEADER[:3], [1]),
            ]
        )

    paths = [yearly_path(year) for year in (2018, 2020, 2023)] * 4
    paths += [
        yearly_path(1999),
        yearly_path(2020) + "\n",
        yearly_path(2020).replace("2020", "2021", 1),
        "notes.xlsx",
    ]
    site_ids = [1, 2, 3, 4, 5000, -7]
    return [
        (
            file_id,
            rng.choice(site_ids),
            rng.choice(paths),
            datetime(2024, 1, rng.randint(1, 3)),
            generate_content(),
        )
        for file_id in range(60)
    ] + [
        (60, 99, "notes.xlsx", datetime(2024, 1, 1), b""),
        (61, 98, yearly_path(2020), datetime(2024, 1, 1), b""),
    ]


def _generate_report_requests(rng):
    years = [
        "2018",
        " 2020\t",
        "+2020",
        "2021",
        "02022",
        "2016",
        "2050",
        "1999",
        "2020.0",
        "٢٠٢٠",
        "",
        None,
    ]
    sizes = [
        "1",
        "2",
        "003",
        "5",
        "200",
        "201",
        "1000",
        "0",
        "-5",
        "1_0",
        "9" * 24,
        None,
    ]
    kinds = ["group"] * 4 + ["monthly"] * 4 + ["Group", None]
    return [
        (request_id, rng.choice(kinds), rng.choice(years), rng.choice(sizes))
        for request_id in range(150)
    ]


def write_tables(folder, seed=1):
    rng = random.Random(seed)
    usage_rows = _generate_usage_counts(rng)
    ship_dates = [None, datetime(1995, 12, 31, 23, 59), datetime(1996, 1, 1)]
    lineitem_rows = [
        (rng.choice([*range(5, 25), None]), rng.choice(ship_dates)) for _ in range(150)
    ]
    part_rows = [(key, rng.choice(["X", "X", "X", "", None])) for key in range(22)]
    tables = {
        "usage_counts": (usage_rows, USAGE_SCHEMA),
        "articles": (_generate_articles(rng), ARTICLE_SCHEMA),
        "usage_records": (_generate_usage_records(rng), RECORD_SCHEMA),
        "count_edits": (_generate_count_edits(rng, usage_rows), EDIT_SCHEMA),
        "usage_workbooks": (_generate_usage_workbooks(rng), FILE_SCHEMA),
        "report_requests": (_generate_report_requests(rng), REQUEST_SCHEMA),
        "lineitem": (lineitem_rows, "l_partkey bigint, l_shipdate timestamp_ntz"),
        "part": (part_rows, "p_partkey bigint, p_type string"),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), f"{folder}/{name}.parquet")
