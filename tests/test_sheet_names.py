import random
from itertools import chain, count

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyboard.operators.sheet_names import SheetNamer, build_sheet_index
from tests.support import assert_same_rows, make_usage_df

NAME_FRAGMENTS = [
    "a",
    "A",
    "~",
    "~2",
    "~10",
    "'",
    "/",
    "_",
    "Σ",
    "İ",
    "x" * 21,
    "X" * 27,
    "x" * 29,
]


def reference_sheet_names(groups):
    names = []
    for group in groups:
        chars = ["_" if char in "\\/?*[]:" else char for char in group[:31]] or ["_"]
        for index in (0, -1):
            chars[index] = chars[index].replace("'", "_")
        base = "".join(chars)
        used_names = {name.lower() for name in names}
        candidates = chain(
            [base], (base[: 31 - len(f"~{k}")] + f"~{k}" for k in count(2))
        )
        names.append(
            next(name for name in candidates if name.lower() not in used_names)
        )
    return names


def test_sheet_names_are_sanitized_and_unique():
    namer = SheetNamer()
    groups = [
        "",
        "'it's'",
        "Tools",
        "a/b",
        "a:b",
        "tools",
        "tools~2",
        "x" * 31 + "1",
        "x" * 31 + "2",
    ]
    expected = [
        "_",
        "_it's_",
        "Tools",
        "a_b",
        "a_b~2",
        "tools~2",
        "tools~2~2",
        "x" * 31,
        "x" * 29 + "~2",
    ]
    assert [namer.take(group) for group in groups] == expected


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(NAME_FRAGMENTS), max_size=4).map("".join), max_size=60
    )
)
def test_namer_uses_smallest_available_suffix(groups):
    namer = SheetNamer()
    assert [namer.take(group) for group in groups] == reference_sheet_names(groups)


def test_namer_scales_to_many_collisions():
    namer = SheetNamer()
    assert [namer.take("x" * 40) for _ in range(100_000)][-1] == "x" * 24 + "~100000"


def test_parallel_naming_matches_sequential_reference(spark):
    rng = random.Random(5)
    groups = sorted(
        {"".join(rng.choices(NAME_FRAGMENTS, k=rng.randint(0, 4))) for _ in range(2500)}
    )
    rows = [(1, group, "A", 1) for group in groups]
    expected_sheets = list(zip(groups, count(1), reference_sheet_names(groups)))
    sheet_index_df = build_sheet_index(make_usage_df(spark, {2023: rows, 2024: rows}))
    assert_same_rows(
        sheet_index_df,
        [(year, *sheet) for year in (2023, 2024) for sheet in expected_sheets],
    )
