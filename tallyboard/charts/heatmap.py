"""Annotated heatmaps with a group's top articles as rows and months as columns."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.charts.canvas import (
    BASE_COLOURS,
    INK,
    LINE_HEIGHT,
    MARGIN,
    MUTED,
    PAPER,
    Canvas,
    axis_ticks,
    get_text_mask,
    clip_to_plot_range,
)
from tallyboard.charts.sink import invalidate_stale_images, write_images
from tallyboard.functions import names
from tallyboard.operators.heatmaps import heatmap_cells
from tallyboard.operators.leaderboards import BY_YEAR
from tallyboard.operators.sheet_names import with_sheet_names
from tallyboard.sources.scratch import checkpoint

# ColorBrewer yellow-orange-red (YlOrRd) colour ramp.
_COLOUR_RAMP = (
    "ffffcc",
    "ffeda0",
    "fed976",
    "feb24c",
    "fd8d3c",
    "fc4e2a",
    "e31a1c",
    "bd0026",
    "800026",
)
_NUM_SHADES = 201
_FIRST_SHADE = len(BASE_COLOURS)
# At or above this shade, white labels are easier to read than black ones.
_DARK_SHADE = 138

_ROW_PADDING = 8
_MIN_PLOT_HEIGHT = 168
_GAP = 2
_BAR_WIDTH = 20


def _interpolate_colour_ramp() -> list[str]:
    stops = np.array([list(bytes.fromhex(colour)) for colour in _COLOUR_RAMP])
    positions = np.linspace(0, len(stops) - 1, _NUM_SHADES)
    channels = [np.interp(positions, range(len(stops)), channel) for channel in stops.T]
    return [bytes(shade).hex() for shade in np.rint(channels).astype(np.uint8).T]


SHADE_COLOURS = _interpolate_colour_ramp()


def draw_heatmaps(
    top_n_df: DataFrame, n: int, output_dir: str, scope: Sequence[str] = BY_YEAR
) -> DataFrame:
    """Write a PNG for each report and group from its top ``n`` rows per month, and return one row per image.

    Groups whose top rows all have a null article code are skipped.
    """
    top_n_df = checkpoint(top_n_df)
    chart_keys = [*scope, "article_group"]
    shade = F.expr(f"int(rint(nanvl(intensity, 0D) * {_NUM_SHADES - 1})) AS shade")
    heatmaps_df = (
        heatmap_cells(top_n_df, scope)
        .groupBy(*chart_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("article_code", "month", "label", shade))
            ).alias("cells"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    # NUL is invalid in file names. Sheet names never contain brackets, so replacing it with one keeps names unique.
    file_names_df = with_sheet_names(
        top_n_df.select(*chart_keys).distinct(), scope
    ).withColumn("sheet_name", F.translate("sheet_name", "\0", "["))
    charts_df = heatmaps_df.join(file_names_df, chart_keys).select(
        *chart_keys,
        names.relative_path(names.HEATMAP_IMAGE, scope, n).alias("image"),
        names.render_template(names.HEATMAP_TITLE, n).alias("title"),
        F.size(F.array_distinct("cells.article_code")).alias("articles"),
        F.array_distinct("cells.article_code").alias("codes"),
        F.array_distinct("cells.month").alias("months"),
        F.col("cells.label").alias("labels"),
        F.col("cells.shade").alias("shades"),
        "lowest",
        "highest",
    )
    return write_images(
        charts_df,
        output_dir,
        paint_heatmap,
        [*chart_keys, "image", "title", "articles", "lowest", "highest"],
    )


def invalidate_stale_heatmaps(
    reports_df: DataFrame,
    written_df: DataFrame | None,
    n: int,
    output_dir: str,
    scope: Sequence[str],
) -> None:
    """Replace the reports' heatmaps that are not in ``written_df`` (e.g. for a removed group) with placeholders."""
    prefix, suffix = names.HEATMAP_IMAGE.split("{sheet_name}")
    invalidate_stale_images(
        reports_df,
        output_dir,
        names.relative_path(prefix, scope, n),
        suffix,
        written_df,
    )


def paint_heatmap(chart: dict) -> Canvas:
    """Render one heatmap. ``labels`` and ``shades`` are in row-major order (``codes`` by ``months``)."""
    title_mask = get_text_mask(chart["title"])
    code_masks = [get_text_mask(str(code)) for code in chart["codes"]]
    month_masks = [get_text_mask(str(month)) for month in chart["months"]]
    label_masks = {label: get_text_mask(label) for label in set(chart["labels"])}
    min_value, max_value = clip_to_plot_range([chart["lowest"], chart["highest"]])
    tick_masks = {
        tick: get_text_mask(f"{tick:.10g}")
        for tick in axis_ticks(min_value, max_value)
        if min_value <= tick <= max_value
    }

    cell_width = max(
        64, *(mask.shape[1] + 12 for mask in [*label_masks.values(), *month_masks])
    )
    row_heights = [
        max(len(code_mask) + _ROW_PADDING, _MIN_PLOT_HEIGHT // len(code_masks))
        for code_mask in code_masks
    ]
    left = 2 * MARGIN + LINE_HEIGHT + max(mask.shape[1] for mask in code_masks)
    top = 2 * MARGIN + len(title_mask)
    *row_tops, bottom = accumulate(row_heights, initial=top)
    right = left + cell_width * len(month_masks)
    bar_end = (
        right
        + MARGIN
        + _BAR_WIDTH
        + 8
        + max((mask.shape[1] for mask in tick_masks.values()), default=0)
    )
    width = max(bar_end + LINE_HEIGHT + 2 * MARGIN, title_mask.shape[1] + 2 * MARGIN)
    canvas = Canvas(width, bottom + 2 * LINE_HEIGHT + 2 * MARGIN, SHADE_COLOURS)

    canvas.stamp(title_mask, width / 2, MARGIN + len(title_mask) / 2)
    # Cache rendered cells: most are repeats, and copying is much cheaper than redrawing.
    cell_cache = {}
    for cell_idx, (label, shade) in enumerate(zip(chart["labels"], chart["shades"])):
        row, column = divmod(cell_idx, len(month_masks))
        x = left + column * cell_width
        y = row_tops[row]
        cell_height = row_heights[row]
        cell = canvas.pixels[y : y + cell_height, x : x + cell_width]
        if (
            cached_cell := cell_cache.setdefault((label, shade, cell_height), cell)
        ) is not cell:
            cell[:] = cached_cell
            continue
        canvas.box(x, y, cell_width - _GAP, cell_height - _GAP, _FIRST_SHADE + shade)
        canvas.stamp(
            label_masks[label],
            x + cell_width / 2,
            y + cell_height / 2 - 2,
            PAPER if shade >= _DARK_SHADE else INK,
        )
    for row, code_mask in enumerate(code_masks):
        canvas.stamp(
            code_mask, left - 8, row_tops[row] + row_heights[row] / 2 - 2, align=1
        )
    for column, month_mask in enumerate(month_masks):
        canvas.stamp(
            month_mask, left + (column + 0.5) * cell_width, bottom + LINE_HEIGHT * 0.7
        )
    canvas.stamp(
        get_text_mask(names.MONTH_AXIS_LABEL),
        (left + right) / 2,
        bottom + 2.2 * LINE_HEIGHT,
        MUTED,
    )
    canvas.stamp(
        np.rot90(get_text_mask(names.ARTICLE_AXIS_LABEL)),
        MARGIN,
        (top + bottom) / 2,
        MUTED,
        align=0,
    )

    bar_height = bottom - _GAP - top
    gradient = np.linspace(_FIRST_SHADE + _NUM_SHADES - 1, _FIRST_SHADE, bar_height)[
        :, None
    ]
    canvas.box(right + MARGIN, top, _BAR_WIDTH, bar_height, gradient)
    for tick, mask in tick_masks.items():
        fraction = (tick - min_value) / ((max_value - min_value) or 1)
        canvas.stamp(
            mask,
            right + MARGIN + _BAR_WIDTH + 8,
            top + bar_height * (1 - fraction),
            align=0,
        )
    canvas.stamp(
        np.rot90(get_text_mask(names.COLOUR_AXIS_LABEL)),
        bar_end + MARGIN / 2,
        (top + bottom) / 2,
        MUTED,
        align=0,
    )
    return canvas
