"""Minimal NumPy rasteriser for the two chart types, so executors do not need a plotting library."""

import math
import struct
import unicodedata
import zlib
from collections.abc import Sequence
from importlib import resources

import numpy as np

# Every image's palette starts with these colours.
PAPER, INK, MUTED, GRID = range(4)
BASE_COLOURS = ("ffffff", "1a1a1a", "595959", "e0e0e0")

LINE_HEIGHT = 20
MARGIN = 20

# Longer text wraps onto additional lines.
_MAX_LINE_CHARS = 120

# Titles, months, counts and codes repeat across charts, so each task caches the masks of short strings.
_MAX_CACHED_MASKS = 1024
_mask_cache: dict[str, np.ndarray] = {}

# Accents are drawn as a single row of pixels above the letter.
_ACCENTS = {
    "\N{COMBINING DIAERESIS}": [1, 3],
    "\N{COMBINING ACUTE ACCENT}": [3],
    "\N{COMBINING GRAVE ACCENT}": [1],
}


def _load_font() -> dict[str, np.ndarray]:
    glyphs = {" ": np.zeros((10, 6), bool)}
    for block in (
        resources.files(__package__)
        .joinpath("font.txt")
        .read_text("utf-8")
        .split("\n\n")
    ):
        for char, *rows in zip(*map(str.split, block.splitlines()), strict=True):
            glyphs[char] = np.pad(
                np.array([list(row) for row in rows]) == "#", ((2, 0), (0, 1))
            )
    return glyphs


def _upscale_glyph(glyph: np.ndarray) -> np.ndarray:
    return glyph.repeat(2, axis=0).repeat(2, axis=1)


_GLYPHS = _load_font()
_LARGE_GLYPHS = {char: _upscale_glyph(glyph) for char, glyph in _GLYPHS.items()}


def _render_code_point(char: str) -> np.ndarray:
    """Render a character's hex code point in inverted colours to distinguish it from regular text."""
    digits = np.concatenate([_GLYPHS[digit] for digit in f"{ord(char):02X}"], axis=1)
    return np.pad(~np.pad(digits, ((0, 0), (1, 0))), ((0, 0), (0, 1)))


def _get_glyph(char: str) -> np.ndarray:
    if char in _GLYPHS:
        return _GLYPHS[char]
    letter, *accents = unicodedata.normalize("NFD", char)
    if letter not in "aeouyAEIOUY" or "".join(accents) not in _ACCENTS:
        return _render_code_point(char)
    glyph = _GLYPHS[letter].copy()
    glyph[2 if letter.islower() else 0, _ACCENTS[accents[0]]] = True
    return glyph


def _rasterize_text(text: str) -> np.ndarray:
    glyphs = [
        (
            _LARGE_GLYPHS[char]
            if char in _LARGE_GLYPHS
            else _upscale_glyph(_get_glyph(char))
        )
        for char in text or " "
    ]
    for edge_idx in (0, -1):
        if text and text[edge_idx] == " ":
            glyphs[edge_idx] = _upscale_glyph(_render_code_point(" "))
    lines = [
        np.concatenate(glyphs[i : i + _MAX_LINE_CHARS], 1)
        for i in range(0, len(glyphs), _MAX_LINE_CHARS)
    ]
    mask = np.zeros(
        (len(lines) * LINE_HEIGHT, max(line.shape[1] for line in lines)), bool
    )
    for line_idx, line in enumerate(lines):
        mask[line_idx * LINE_HEIGHT : (line_idx + 1) * LINE_HEIGHT, : line.shape[1]] = (
            line
        )
    mask.flags.writeable = False
    return mask


def get_text_mask(text: str) -> np.ndarray:
    """Return a read-only text mask. Unsupported characters and a leading or trailing space render as code points."""
    if (mask := _mask_cache.get(text)) is None:
        mask = _rasterize_text(text)
        if len(_mask_cache) >= _MAX_CACHED_MASKS:
            _mask_cache.clear()
        if len(text) <= _MAX_LINE_CHARS:
            _mask_cache[text] = mask
    return mask


def render_placeholder_png(text: str) -> bytes:
    """Render a PNG containing only the given text."""
    mask = get_text_mask(text)
    height, width = np.add(mask.shape, 2 * MARGIN)
    canvas = Canvas(width, height, ())
    canvas.stamp(mask, width / 2, height / 2)
    return canvas.to_png(text)


def clip_to_plot_range(values: Sequence) -> np.ndarray:
    """Clip values to a range an axis can span without overflow, so an extreme outlier cannot fail the job."""
    return np.clip(np.nan_to_num(np.array(values, float)), -1e300, 1e300)


def axis_ticks(
    min_value: float, max_value: float, target_count: int = 6
) -> list[float]:
    """Return evenly spaced, round tick values that cover the given range."""
    raw_step = (max_value / target_count - min_value / target_count) or max(
        abs(max_value), 1.0
    )
    magnitude = 10.0 ** max(math.floor(math.log10(raw_step)), -6)
    step = next(
        factor * magnitude for factor in (1, 2, 5, 10) if factor * magnitude >= raw_step
    )
    start_idx = math.floor(min_value / step)
    return [
        i * step
        for i in range(start_idx, max(math.ceil(max_value / step), start_idx + 1) + 1)
    ]


class Canvas:
    """An indexed-colour image whose palette is ``BASE_COLOURS`` followed by the chart's own ``colours``."""

    def __init__(self, width: int, height: int, colours: Sequence[str]):
        # Each PNG scanline starts with a filter-type byte (0 means no filter).
        self._lines = np.full((height, width + 1), PAPER, np.uint8)
        self._lines[:, 0] = 0
        self.pixels = self._lines[:, 1:]
        self._palette = bytes.fromhex("".join([*BASE_COLOURS, *colours]))

    def box(
        self, x: int, y: int, width: int, height: int, colour: int | np.ndarray
    ) -> None:
        """Fill a rectangle whose top-left corner is at ``(x, y)``."""
        self.pixels[y : y + height, x : x + width] = colour

    def stamp(
        self,
        mask: np.ndarray,
        x: float,
        y: float,
        colour: int = INK,
        align: float = 0.5,
    ) -> None:
        """Draw a mask vertically centred on ``y``. ``align`` 0 left-aligns it at ``x``, and 1 right-aligns it."""
        height, width = mask.shape
        left = int(x - width * align)
        top = int(y - height / 2)
        self.pixels[top : top + height, left : left + width][mask] = colour

    def stamp_all(
        self, mask: np.ndarray, xs: np.ndarray, ys: np.ndarray, colour: int
    ) -> None:
        """Draw a mask centred on each of the given points."""
        (height, width), (mask_rows, mask_cols), stride = (
            mask.shape,
            mask.nonzero(),
            self._lines.shape[1],
        )
        lefts = (xs - width / 2).astype(int)
        tops = (ys - height / 2).astype(int)
        self._lines.reshape(-1)[
            np.add.outer(tops * stride + lefts + 1, mask_rows * stride + mask_cols)
        ] = colour

    def line(self, xs: np.ndarray, ys: np.ndarray, colour: int, dash: int = 0) -> None:
        """Draw a two-pixel-wide polyline. ``dash`` is the dash length, or 0 for a solid line."""
        arc_lengths = np.concatenate(
            [[0], np.hypot(xs[1:] - xs[:-1], ys[1:] - ys[:-1]).cumsum()]
        )
        distances = np.arange(int(arc_lengths[-1]) + 1, dtype=float)
        if dash:
            dashes = np.add.outer(distances[:: dash + 6], distances[:dash])
            distances = dashes[dashes <= arc_lengths[-1]]
        x, y = (
            np.interp(distances, arc_lengths, coords).astype(int) for coords in (xs, ys)
        )
        stride = self._lines.shape[1]
        flat_pixels = self._lines.reshape(-1)
        corners = (y - 1) * stride + x
        for offset in (0, 1, stride, stride + 1):
            flat_pixels[offset:][corners] = colour

    def to_png(self, title: str) -> bytes:
        """Encode the image as a PNG with ``title`` in its text metadata."""
        height, width = self.pixels.shape
        chunks = {
            b"IHDR": struct.pack(">IIBBBBB", width, height, 8, 3, 0, 0, 0),
            b"PLTE": self._palette,
            b"iTXt": b"Title\0\0\0\0\0" + title.replace("\0", " ").encode(),
            b"IDAT": zlib.compress(self._lines, 3),
            b"IEND": b"",
        }
        return b"\x89PNG\r\n\x1a\n" + b"".join(
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
            for chunk_type, data in chunks.items()
        )
