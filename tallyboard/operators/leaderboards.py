"""Group and monthly leaderboards, and the validation rules for their reports.

A report covers one *scope*: a year of the central usage table, or a site and year of an archive. All scopes are
ranked in one pass, and a validation failure in one never affects another.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.joins import join_per_group, salted_join
from tallyboard.operators.ranking import drop_null_keys, top_n
from tallyboard.schemas import require_columns
from tallyboard.sources.scratch import checkpoint

BY_YEAR = ("year",)
BY_SITE_AND_YEAR = ("site_id", "year")

PREVIEW_COLUMNS = ("month", "rank", "article_code", "usages")


@dataclass(frozen=True)
class Leaderboard:
    """The top ``n`` rows and validation statuses for a set of reports.

    Evaluation is lazy: no job runs until one of its DataFrames is used. ``statuses`` has one row per report, with
    the scope columns and ``status``, which is either ``ok`` or a rejection reason:

    - ``empty``: no row has all the keys required for ranking;
    - ``null_usages``: a row with a null count reached the top ``n``;
    - ``duplicate_cell``: an article is ranked more than once in a month, but the chart needs a single value.
    """

    n: int
    scope: tuple[str, ...]
    _keys: tuple[str, ...]
    _candidates: DataFrame
    _judge: Callable[[DataFrame], DataFrame]
    _settled_rows: DataFrame | None = None

    @property
    def statuses(self) -> DataFrame:
        """The validation ``status`` of every report."""
        return self._judge(self._candidates)

    @property
    def refused(self) -> DataFrame:
        """The rejected reports, which produce no rows, with the rejection reason in ``status``."""
        return self.statuses.filter("status <> 'ok'")

    @property
    def rows(self) -> DataFrame:
        """The ranked rows of the reports that passed validation."""
        return (
            self._accepted(salted_join)
            if self._settled_rows is None
            else self._settled_rows
        )

    def _accepted(self, join_fn: Callable[..., DataFrame]) -> DataFrame:
        ranked_df = drop_null_keys(self._candidates, self._keys)
        rejected_scopes = self.refused.select(*self.scope)
        salt_columns = ", ".join([*self._keys, "rank"])
        return join_fn(
            ranked_df, rejected_scopes, self.scope, "left_anti", spread_by=salt_columns
        ).to(ranked_df.schema)

    def of_group(self, article_group: str) -> DataFrame:
        """Return the ranked rows whose group exactly matches ``article_group``."""
        return self.rows.filter(F.col("article_group") == article_group)

    def refusing(self, condition: Column, reason: str) -> "Leaderboard":
        """Add a rule that rejects reports whose scope matches ``condition``. ``reason`` overrides any other status."""
        status = F.when(condition, reason).otherwise(F.col("status"))
        return self.with_statuses(
            lambda statuses: statuses.withColumn("status", status)
        )

    def with_statuses(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> "Leaderboard":
        """Return a copy with the same ranking and ``transform`` applied to its statuses."""
        return replace(
            self,
            _judge=lambda candidates: transform(self._judge(candidates)),
            _settled_rows=None,
        )

    def settled(self) -> "Leaderboard":
        """Checkpoint the ranking and statuses, so that multiple outputs share a single read of the source."""
        if self._settled_rows is not None:
            return self
        candidates = checkpoint(self._candidates)
        statuses = checkpoint(self._judge(candidates))
        checkpointed = replace(self, _candidates=candidates, _judge=lambda _: statuses)
        return replace(
            checkpointed, _settled_rows=checkpointed._accepted(join_per_group)
        )


def select_preview_columns(
    leaders: DataFrame, scope: Sequence[str] = BY_YEAR
) -> DataFrame:
    """Select the scope columns, ``article_group`` and the four columns shown on a group's sheet."""
    return leaders.select(*scope, "article_group", *PREVIEW_COLUMNS)


def group_leaderboard(
    usage: DataFrame,
    n: int,
    *,
    scope: Sequence[str] = BY_YEAR,
    tie_break: Sequence[str] | None = None,
) -> Leaderboard:
    """Rank the top ``n`` rows by usage per group and month. Rows with a null group or month are excluded."""
    require_columns(usage, *scope, "month", "article_group", "article_code", "usages")
    keys = [*scope, "article_group", "month"]
    candidates = select_preview_columns(
        top_n(usage, keys, n, tie_break=tie_break), scope
    )
    return _build_leaderboard(candidates, n, scope, keys, unique_cells=False)


def monthly_leaderboard(
    usage: DataFrame,
    n: int,
    *,
    scope: Sequence[str] = BY_YEAR,
    tie_break: Sequence[str] | None = None,
    unique_cells: bool = False,
) -> Leaderboard:
    """Rank the top ``n`` rows by usage per month across all groups, keeping every column.

    A line chart needs one value per month and article, which ``unique_cells`` enforces.
    """
    require_columns(usage, *scope, "month", "article_code", "usages")
    keys = [*scope, "month"]
    return _build_leaderboard(
        top_n(usage, keys, n, tie_break=tie_break), n, scope, keys, unique_cells
    )


def _build_leaderboard(
    candidates: DataFrame,
    n: int,
    scope: Sequence[str],
    keys: list[str],
    unique_cells: bool,
) -> Leaderboard:
    # Rows with null keys are dropped only after the top-N filter, so that a report containing only such rows
    # still appears, with status "empty".
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    ranked_count = F.expr(f"count_if({keys_not_null})")
    status = F.when(ranked_count == 0, "empty").when(
        F.expr(f"bool_or({keys_not_null} AND usages IS NULL)"), "null_usages"
    )
    if unique_cells:
        distinct_cell_count = F.expr(
            f"count(DISTINCT if({keys_not_null}, struct(month, article_code), NULL))"
        )
        status = status.when(distinct_cell_count < ranked_count, "duplicate_cell")

    def compute_statuses(ranked_df: DataFrame) -> DataFrame:
        return drop_null_keys(
            ranked_df.groupBy(*scope).agg(status.otherwise("ok").alias("status")), scope
        )

    return Leaderboard(n, tuple(scope), tuple(keys), candidates, compute_statuses)
