"""DuckDB SQL fragments shared by queries across data sources."""

WEEKDAYS = """(VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
    (5, 'Saturday'), (6, 'Sunday')) AS week(weekday, weekday_name)"""


def money(column: str) -> str:
    """Build an expression that casts a monetary amount from double to decimal."""
    return f"CAST({column} AS DECIMAL(18, 4))"


def z_score(column: str) -> str:
    """Build an expression for a column's z-score over all rows, or 0 if the column is constant."""
    value = f"{column}::DOUBLE"
    return f"""CASE WHEN min({value}) OVER () = max({value}) OVER () THEN 0.0
        ELSE ({value} - avg({value}) OVER ()) / stddev_pop({value}) OVER () END"""


def histogram(query: str, bins: int, count_name: str, by: str | None = None) -> str:
    """Build SQL for an equal-width histogram of column `v` in `query`; groups share bin edges."""
    groups_subquery = f"(SELECT DISTINCT {by} FROM observed) g," if by else ""
    group_column, group_filter = (
        (f"g.{by},", f"o.{by} = g.{by} AND") if by else ("", "")
    )
    return f"""
    SELECT * FROM (
        WITH observed AS (SELECT * FROM ({query}) WHERE v IS NOT NULL),
        span AS (SELECT min(v) AS lo, max(v) AS hi FROM observed HAVING count(*) > 0)
        SELECT {group_column} bin::INT AS bin,
            lo::DOUBLE + (hi - lo)::DOUBLE * (bin - 1) / {bins} AS lower_edge,
            CASE bin WHEN {bins} THEN hi::DOUBLE
                ELSE lo::DOUBLE + (hi - lo)::DOUBLE * bin / {bins} END AS upper_edge,
            (SELECT count(*) FROM observed o
             WHERE {group_filter} CASE WHEN lo = hi THEN bin = 1
                ELSE (v - lo) * {bins} >= (hi - lo) * (bin - 1)
                    AND ((v - lo) * {bins} < (hi - lo) * bin OR bin = {bins}) END) AS {count_name}
        FROM {groups_subquery} span, range(1, {bins} + 1) AS bins(bin))"""


def box_stats(query: str, count_name: str, by: str | None = None) -> str:
    """Build SQL for the quartiles, whiskers and outlier count of column `v` in `query`."""
    group_column, partition_clause, group_by_clause = (
        (f"{by},", f"PARTITION BY {by}", f"GROUP BY {by}") if by else [""] * 3
    )
    return f"""
    SELECT {group_column} count(*) AS {count_name}, max(q1) AS q1, max(q2) AS median, max(q3) AS q3,
        min(v) FILTER (inside) AS lower_whisker, max(v) FILTER (inside) AS upper_whisker,
        count(*) FILTER (NOT inside) AS outlier_count
    FROM (
        SELECT *, quantile_cont(v, 0.25) OVER w AS q1, quantile_cont(v, 0.5) OVER w AS q2,
            quantile_cont(v, 0.75) OVER w AS q3,
            v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM ({query}) WHERE v IS NOT NULL
        WINDOW w AS ({partition_clause}))
    {group_by_clause}"""


def frequent_itemsets(items_query: str, percent: int) -> str:
    """Build the `basket_total` and `frequent` CTEs for level-wise frequent itemset mining.

    `items_query` must return `basket` and `item` columns. `percent` is the minimum support.
    """
    min_support_condition = f">= {percent} * (SELECT baskets FROM basket_total)"
    return f"""
    WITH RECURSIVE items AS (SELECT DISTINCT basket, item FROM ({items_query}) WHERE item IS NOT NULL),
    basket_total AS (SELECT count(DISTINCT basket) AS baskets FROM items),
    common AS (SELECT * FROM items QUALIFY 100 * count(*) OVER (PARTITION BY item) {min_support_condition}),
    held(basket, members) AS (
        SELECT basket, [item] FROM common
        UNION ALL
        SELECT basket, list_append(members, item)
        FROM held JOIN common USING (basket) WHERE item > members[-1]
        QUALIFY 100 * count(*) OVER (PARTITION BY members, item) {min_support_condition}),
    frequent AS (SELECT members, count(*) AS n FROM held GROUP BY members)"""


def association_rules(items_query: str, percent: int, separator: str) -> str:
    """Build SQL for association rules with a single consequent and a minimum confidence of 0.5."""
    return f"""{frequent_itemsets(items_query, percent)}
    SELECT array_to_string(a.members, '{separator}') AS antecedent, c.members[1] AS consequent,
        s.n AS basket_count, s.n / baskets AS support, s.n / a.n AS confidence,
        (s.n / a.n) / (c.n / baskets) AS lift
    FROM frequent a, frequent c, frequent s, basket_total
    WHERE len(c.members) = 1 AND s.members = list_sort(a.members || c.members)
        AND 2 * s.n >= a.n"""
