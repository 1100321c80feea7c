"""SQL fragments shared by the ``*_SQL`` constants in the query modules."""


def ranked_subquery(
    keys: str,
    where: str = "true",
    source: str = "usage_counts",
    tie_break: str = "src_row",
) -> str:
    """Build a subquery that drops rows with null ``keys`` and adds a usage ``rank`` partitioned by those keys."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY usages DESC NULLS LAST, {tie_break})::INTEGER AS rank
    FROM {source} WHERE {keys_not_null} AND {where})"""


def top_n_subquery(
    n: int,
    keys: str,
    where: str = "true",
    source: str = "usage_counts",
    tie_break: str = "src_row",
) -> str:
    """Build a subquery that filters ``ranked_subquery`` to the top ``n`` rows per partition."""
    return f"(SELECT * FROM {ranked_subquery(keys, where, source, tie_break)} WHERE rank <= {n})"


PER_MONTH = "year, month"
PER_GROUP = "year, article_group, month"

GROUP_SELECTION = top_n_subquery(5, PER_GROUP)
MONTHLY_SELECTION = top_n_subquery(10, PER_MONTH)

QUALIFY_NO_NULL_USAGES = "QUALIFY bool_and(usages IS NOT NULL) OVER (PARTITION BY year)"
GROUP_LEADERS = f"(SELECT * FROM {GROUP_SELECTION} {QUALIFY_NO_NULL_USAGES})"
MONTHLY_LEADERS = f"(SELECT * FROM {MONTHLY_SELECTION} {QUALIFY_NO_NULL_USAGES})"

RECORDS = """(
    SELECT DISTINCT record_id, site_id, article_code, used_at, received_at,
           year(used_at)::INTEGER AS year, month(used_at)::INTEGER AS month
    FROM usage_records WHERE used_at IS NOT NULL AND article_code IS NOT NULL)"""

RECORD_COUNTS = f"""(
    SELECT year, month, article_group, article_code, count(*) AS usages, max(received_at) AS last_received_at
    FROM {RECORDS} LEFT JOIN articles USING (article_code) GROUP BY ALL)"""

EDITED_COUNTS = """(
    SELECT src_row, year, month, article_group, article_code, usages, note, edit_id FROM count_edits
    QUALIFY row_number() OVER (PARTITION BY src_row ORDER BY edited_at DESC, edit_id DESC) = 1 AND NOT deleted
    UNION ALL
    SELECT src_row, year, month, article_group, article_code, usages, note, NULL
    FROM usage_counts ANTI JOIN count_edits USING (src_row))"""
