import pytest

from tallyboard.cli import main, get_builtin_queries
from tests.sheets import HEADER, read_workbook, workbook, yearly_path
from tests.support import BASIC_ROWS


def run(command, **paths):
    return main([arg.format(**paths) for arg in command.split()])


def test_group_and_monthly_reports_run_on_single_archive_directory(
    spark, tmp_path, capsys
):
    source = tmp_path / "archive" / yearly_path(2024)
    source.parent.mkdir(parents=True)
    source.write_bytes(workbook(HEADER, *BASIC_ROWS))
    for report in ("group-report", "monthly-report"):
        assert (
            run(
                report
                + " --archives {at}/archive --years 2024 --top-n 2 --output {at}/out",
                at=tmp_path,
            )
            == 0
        )
        assert "ok" in capsys.readouterr().out
    assert list(
        read_workbook(tmp_path / "out/site_0/Check_Top2_AllGroups_2024.xlsx")
    ) == ["Parts", "Tools"]
    assert len(list(tmp_path.glob("out/site_0/*/*.png"))) == 3


@pytest.mark.parametrize(
    ("commands", "expected"),
    [
        ("validate --usage {d}/usage_counts.parquet --output {out}", "verdict=clean"),
        ("ingest --workbooks {d}/usage_workbooks.parquet --output {out}", "usage"),
        (
            "resume-report --usage {d}/usage_counts.parquet --top-n 1 --years 2021 --output {out}",
            "leaderboard",
        ),
        (
            "merge-records --records {d}/usage_records.parquet --end 2024-03-01 --store {out}",
            "counts",
        ),
        ("query --name duplicate_cells --data-dir {d} --output {out}", "_SUCCESS"),
        (
            "create-store --usage {d}/usage_counts.parquet --top-n 3 --store {out};"
            "stream-edits --edits {d}/count_edits.parquet --store {out}",
            "applied_edits",
        ),
    ],
)
def test_commands_write_their_outputs(spark, small_dir, tmp_path, commands, expected):
    for command in commands.split(";"):
        assert run(command, d=small_dir, out=tmp_path / "out") == 0
    assert (tmp_path / "out" / expected).exists()


def test_invalid_input_prints_one_line_error_and_exits_with_code_2(
    spark, small_dir, tmp_path, capsys
):
    command = "group-report --usage {d}/usage_counts.parquet --top-n 201 --output {out}"
    assert run(command, d=small_dir, out=tmp_path) == 2
    assert (
        capsys.readouterr().err == "tallyboard: N must be between 1 and 200, not 201\n"
    )


@pytest.mark.parametrize(
    "command",
    ["ingest --archives {typo} --output x", "stream-edits --edits {typo} --store x"],
)
def test_rejects_nonexistent_input_path(spark, tmp_path, capsys, command):
    assert run(command, typo=tmp_path / "typo") == 2
    assert "typo" in capsys.readouterr().err


def test_every_builtin_query_has_docstring():
    assert "group_leaderboard" in get_builtin_queries()
    assert all(query.__doc__ for query in get_builtin_queries().values())
