"""Resolve replaced articles to their current codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.ranking import YEAR_MONTH, drop_null_keys, top_n
from tallyboard.schemas import require_columns
from tallyboard.sources.scratch import stage

JUMPS_PER_PASS = 3


def _resolve_chains(articles: DataFrame) -> DataFrame:
    """Return each replaced article's ``target``, the ``hops`` to it, and whether its chain ``ended`` there.

    Uses pointer jumping: each iteration follows the previous iteration's targets, quadrupling the path length, so a
    chain of a thousand links takes five iterations. Each iteration resolves at least one terminating chain while any
    remain; the chains left after that run into cycles. Iterations are staged as tables, so a lost executor costs
    only one iteration and Spark can split skewed targets.
    """
    require_columns(articles, "article_code", "replaced_by")
    unresolved = articles.filter("replaced_by IS NOT NULL").selectExpr(
        "article_code", "replaced_by AS target", "1L AS hops", "false AS ended"
    )
    resolved = unresolved.limit(0)
    while True:
        next_paths = resolved.union(unresolved)
        for _ in range(JUMPS_PER_PASS):
            unresolved = _extend_paths(unresolved, next_paths)
        extended = stage(unresolved)
        resolved = resolved.union(extended.filter("ended"))
        unresolved = extended.filter("NOT ended")
        if not extended.selectExpr("bool_or(ended) AND NOT bool_and(ended)").first()[0]:
            return resolved.union(unresolved)


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each path with its target's path, or mark it as ended if the target has none."""
    return paths.join(
        next_paths.toDF("target", "next_target", "next_hops", "next_ended"),
        "target",
        "left",
    ).selectExpr(
        "article_code",
        "coalesce(next_target, target) AS target",
        "hops + coalesce(next_hops, 0) AS hops",
        "coalesce(next_ended, true) AS ended",
    )


def resolve_successors(articles: DataFrame) -> DataFrame:
    """Return each article's ``final_code``, the ``hops`` to it, and a ``status``.

    The status is ``current`` if there is no successor, ``replaced`` if the chain ends at a code in the article
    master, ``unlisted`` if it ends at a code missing from the master, and ``loop`` if it runs into a cycle.
    """
    master_codes = articles.selectExpr("article_code AS target", "true AS listed")
    current_articles = articles.filter("replaced_by IS NULL").selectExpr(
        "article_code", "'current' AS status", "article_code AS final_code", "0 AS hops"
    )
    replaced_articles = (
        _resolve_chains(articles)
        .join(master_codes, "target", "left")
        .selectExpr(
            "article_code",
            "CASE WHEN NOT ended THEN 'loop' WHEN listed THEN 'replaced' ELSE 'unlisted' END AS status",
            "if(ended, target, NULL) AS final_code",
            "int(if(ended, hops, NULL)) AS hops",
        )
    )
    return current_articles.unionByName(replaced_articles)


def successor_leaderboard(usage: DataFrame, articles: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` articles per month, including the usage of all ``codes`` that each has replaced.

    Articles whose chain runs into a cycle keep their own code.
    """
    final_codes = (
        _resolve_chains(articles).filter("ended").select("article_code", "target")
    )
    totals = (
        drop_null_keys(usage, ["month", "article_code", "usages"])
        .groupBy(*YEAR_MONTH, "article_code")
        .agg(F.sum("usages").alias("usages"))
        .join(final_codes, "article_code", "left")
        .groupBy(*YEAR_MONTH, F.coalesce("target", "article_code").alias("final_code"))
        .agg(F.sum("usages").alias("usages"), F.count("*").alias("codes"))
    )
    leaders = top_n(totals, YEAR_MONTH, n, tie_break=["final_code"])
    return leaders.select(*YEAR_MONTH, "rank", "final_code", "usages", "codes")
