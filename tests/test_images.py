"""Decode the rendered images and compare them with their source data."""

import struct
import zlib
from pathlib import Path

import numpy as np
import pytest

from tallyboard.charts.canvas import Canvas, axis_ticks, get_text_mask
from tallyboard.charts.heatmap import SHADE_COLOURS, draw_heatmaps, paint_heatmap
from tallyboard.operators.leaderboards import monthly_leaderboard
from tallyboard.operators.standings import group_leaders
from tallyboard.queries import archives, charts, exports
from tests.support import assert_same_rows, collect_tuples, make_usage_df


def decode(png):
    """Decode a PNG and return its pixels as hex colours, along with its title."""
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(png):
        (length,) = struct.unpack_from(">I", png, offset)
        body = png[offset + 4 : offset + 8 + length]
        assert struct.unpack_from(">I", png, offset + 8 + length) == (zlib.crc32(body),)
        chunks[body[:4]] = body[4:]
        offset += length + 12
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    palette = np.array(chunks[b"PLTE"].hex(" ", 3).split())
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )
    assert not scanlines[:, 0].any()
    return palette[scanlines[:, 1:]], chunks[b"iTXt"].split(b"\0")[-1].decode()


def centre_of(pixels, colour):
    ys, xs = np.nonzero(pixels == colour)
    return np.median(xs), np.median(ys)


def test_heatmap_cell_colours_and_positions_match_data(spark, tmp_path):
    usage = make_usage_df(
        spark,
        [(2, "Öl/Fett", "A", 100), (2, "Öl/Fett", "B", 25), (9, "Öl/Fett", "B", 50)],
    )
    (image,) = draw_heatmaps(group_leaders(usage, 2), 2, tmp_path).collect()
    assert image.image == "Plots_top_2_je_Gruppe_2024/heatmap_top2_Öl_Fett.png"
    png = (tmp_path / image.image).read_bytes()
    pixels, title = decode(png)
    assert title == "Heatmap – Top 2 Artikel pro Monat – Gruppe: Öl/Fett"
    assert (*pixels.shape, len(png)) == (image.height, image.width, image.size_bytes)

    full, quarter, half = (
        centre_of(pixels, SHADE_COLOURS[shade]) for shade in (200, 50, 100)
    )
    assert abs(full[0] - quarter[0]) < 5 and full[1] < quarter[1]
    assert abs(half[1] - quarter[1]) < 5 and abs(half[0] - quarter[0] - 7 * 64) < 5


def test_group_names_map_to_unique_files_inside_output_directory(spark, tmp_path):
    groups = ["../../up", "", "a", "A", "a\0", "line\nbreak", "🔧" * 400, "100% #1?"]
    rows = [
        (month, group, "é" * 500, count)
        for group in groups
        for month, count in ((1, -(2**62)), (13, 2**62))
    ]
    constant_rows = [(month, "flat", "", 4) for month in range(1, 13)]
    images = draw_heatmaps(
        group_leaders(make_usage_df(spark, rows + constant_rows), 1), 1, tmp_path
    )
    output_paths = list((tmp_path / "Plots_top_1_je_Gruppe_2024").iterdir())
    assert len(output_paths) == images.count() == len(groups) + 1
    assert all(decode(path.read_bytes())[0].size for path in output_paths)


DENSE_CHART = {
    "title": "Übersicht",
    "codes": [f"A-{i}" for i in range(50)],
    "months": list(range(1, 13)),
    "usages": [[month * i % 9 for i in range(50)] for month in range(12)],
    "labels": [str(i % 9) for i in range(600)],
    "shades": [i % 9 * 25 for i in range(600)],
    "lowest": 0,
    "highest": 8,
}


@pytest.mark.parametrize(("paint", "checksum"), [(paint_heatmap, 2856096549)])
def test_repeated_cells_and_markers_are_not_rendered_individually(
    paint, checksum, monkeypatch
):
    original_stamp, calls = Canvas.stamp, []
    monkeypatch.setattr(
        Canvas,
        "stamp",
        lambda *args, **kwargs: calls.append(original_stamp(*args, **kwargs)),
    )
    assert zlib.crc32(paint(DENSE_CHART).pixels.tobytes()) == checksum
    assert len(calls) < 150


def test_only_short_text_masks_are_cached():
    assert (
        get_text_mask("Monat") is get_text_mask("Monat")
        and not get_text_mask("Monat").flags.writeable
    )
    assert get_text_mask("x" * 500) is not get_text_mask("x" * 500)


def test_axis_ticks_are_evenly_spaced_and_cover_range():
    assert axis_ticks(0, 42) == [0, 10, 20, 30, 40, 50]
    assert axis_ticks(-3, 7) == [-4, -2, 0, 2, 4, 6, 8]
    assert axis_ticks(0, 0) == [0, 1]


def test_code_and_title_characters_have_distinct_glyphs():
    characters = [*map(chr, range(32, 127)), *"äöüÄÖÜßµé–"]
    assert len({get_text_mask(character).tobytes() for character in characters}) == len(
        characters
    )


def test_heatmap_names_and_titles_match_artifact_listing(spark, small_dir):
    expected_df = (
        exports.artifact_names(spark, small_dir)
        .filter("kind = 'heatmap'")
        .select("name", "title")
    )
    rendered_df = charts.render_heatmap_images(spark, small_dir).filter("year >= 2000")
    assert_same_rows(rendered_df.select("image", "title"), expected_df)


def test_renders_trend_chart_for_every_site_and_year_with_data(spark, awkward_dir):
    points = archives.archive_monthly_report(spark, awkward_dir)
    line_counts = (
        points.select("site_id", "year", "article_code")
        .distinct()
        .groupBy("site_id", "year")
        .count()
    )
    rendered_df = charts.render_trend_charts(spark, awkward_dir)
    assert_same_rows(
        rendered_df.filter("status = 'ok'").select("site_id", "year", "lines"),
        line_counts,
    )
    assert set(collect_tuples(rendered_df.filter("status <> 'ok'"), "image")) == {
        (None,)
    }
    audit_df = archives.audit_workbooks(spark, awkward_dir).filter(
        "status NOT IN ('other_name', 'bad_year')"
    )
    assert_same_rows(
        rendered_df.select("site_id", "year"),
        audit_df.select("site_id", "year").distinct(),
    )
    images = collect_tuples(rendered_df.filter("status = 'ok'"), "folder", "image")
    assert all(
        Path(folder.removeprefix("file:"), image).is_file() for folder, image in images
    )
