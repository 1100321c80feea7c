"""Generate valid Excel sheet names that are unique within a workbook, so that no group overwrites another."""

import re
from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyboard.operators.leaderboards import BY_YEAR
from tallyboard.operators.ranking import drop_null_keys, with_running_totals
from tallyboard.sources.scratch import checkpoint

MAX_NAME_LENGTH = 31

_ILLEGAL_CHARS_PATTERN = re.compile(r"[\\/?*\[\]:]|\A'|'\Z")

# Number of leading characters preserved when a name is truncated to fit a suffix of up to seven digits.
_STABLE_PREFIX_LENGTH = MAX_NAME_LENGTH - len("~1234567")


class SheetNamer:
    """Assigns unique sheet names for one workbook in call order. Names are case-insensitive, as in Excel."""

    def __init__(self):
        self._taken = set()
        self._next_number = {}

    def take(self, group: str) -> str:
        """Reserve and return the sanitized name, adding the lowest unused suffix (``~2``, ``~3``...) on collision."""
        base_name = _ILLEGAL_CHARS_PATTERN.sub("_", group[:MAX_NAME_LENGTH]) or "_"
        name = next(
            candidate
            for candidate in self._candidates(base_name)
            if candidate.lower() not in self._taken
        )
        self._taken.add(name.lower())
        return name

    def _candidates(self, base_name: str) -> Iterator[str]:
        yield base_name
        for num_digits in count(1):
            prefix = base_name[: MAX_NAME_LENGTH - 1 - num_digits]
            counter_key = (prefix.lower(), num_digits)
            # Names are never released, so each counter resumes after the last suffix it tried.
            for number in range(
                self._next_number.get(counter_key, max(2, 10 ** (num_digits - 1))),
                10**num_digits,
            ):
                self._next_number[counter_key] = number + 1
                yield f"{prefix}~{number}"


def with_sheet_names(groups: DataFrame, scope: Sequence[str] = BY_YEAR) -> DataFrame:
    """Add ``sheet_name`` to a table that has one row per workbook (``scope``) and ``article_group``.

    A name depends only on earlier names it could collide with: those sharing the case-insensitive prefix that no
    suffix can change. Rows are partitioned on a hash of that prefix, so names can be assigned in parallel.
    """
    stable_prefix = F.substring_index(
        F.substring(
            F.lower(F.col("article_group").cast("string")), 1, _STABLE_PREFIX_LENGTH
        ),
        "~",
        1,
    )
    # Normalize apostrophes and sigmas: their replacement and lowercase form depend on where the name is truncated.
    collision_key = F.xxhash64(*scope, F.translate(stable_prefix, "ς\\/?*[]:'_", "σ"))

    def assign_sheet_names(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, namer = None, None
        for batch in batches:
            names = []
            batch_keys = zip(*[batch[key].to_pylist() for key in ("_family", *scope)])
            for key, group in zip(batch_keys, batch["article_group"].to_pylist()):
                if key != current_key:
                    current_key, namer = key, SheetNamer()
                names.append(namer.take(str(group)))
            yield batch.drop_columns("_family").append_column(
                "sheet_name", pa.array(names, pa.string())
            )

    return (
        groups.withColumn("_family", collision_key)
        .repartition("_family")
        .sortWithinPartitions("_family", *scope, "article_group")
        .mapInArrow(
            assign_sheet_names,
            StructType([*groups.schema, StructField("sheet_name", StringType())]),
        )
    )


def build_sheet_index(usage: DataFrame, scope: Sequence[str] = BY_YEAR) -> DataFrame:
    """Return one row per workbook and ``article_group``, with a 1-based ``sheet_index`` and a ``sheet_name``."""
    valid_df = drop_null_keys(usage, [*scope, "article_group", "month"])
    groups = checkpoint(valid_df.select(*scope, "article_group").distinct())
    indexed_df = with_running_totals(
        groups, scope, ["article_group"], {"sheet_index": F.lit(1)}
    )
    return with_sheet_names(
        indexed_df.withColumn("sheet_index", F.col("sheet_index").cast("int")), scope
    )
