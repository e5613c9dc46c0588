"""Profiles of many small tables at once, such as all uploaded files, each cleaned on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.functions.dates import DATE_FORMATS, parse_with
from tablelens.functions.numbers import to_double
from tablelens.operators.cleaning import CleanedGroups, clean_groups
from tablelens.operators.profiling import QUARTILE_NAMES, count_outliers
from tablelens.operators.quantiles import exact_quantiles, pivot_quantiles, quantile_of_sorted
from tablelens.sources.tables import stored


# Groups whose decisions are sent to every task at most; they take about 100 bytes each in memory.
MAX_BROADCAST_GROUPS = 2_000_000
# Numbers of one column of one group that are put in order in one place at most.
MAX_COLLECTED = 50_000


def _plans(cleaned: CleanedGroups, group: str) -> DataFrame:
    """Per group one character a column: its date format's place in the list, 'n' for numbers, 't' for text, '-' if dropped."""
    date = F.array_position(F.array(*[F.lit(f.name) for f in DATE_FORMATS]), F.col("date_format")) - 1
    kind = F.coalesce(date.cast("string"), F.when(F.col("target_type").isNotNull(), "n").otherwise("t"))
    kinds = F.map_from_entries(F.collect_list(F.struct("position", kind)))
    places = F.array(*[F.lit(i) for i in range(len(cleaned.columns))])
    in_order = F.transform(places, lambda i: F.coalesce(F.try_element_at("_kinds", i), F.lit("-")))
    return cleaned.decisions.groupBy(group).agg(kinds.alias("_kinds")).select(group, F.array_join(in_order, "").alias("_plan"))


def cleaned_cells(df: DataFrame, group: str, order: list[str], max_broadcast: int = MAX_BROADCAST_GROUPS) -> DataFrame:
    """Every cell of every group's cleaned table: (group, column_name, role, text, number, time), stored.

    ``role`` is 'date', 'numeric' or 'categorical'; the value stands in the field of
    its role, NULL if it is missing or failed its column's conversion.  A group's
    decisions travel as one short text, so that those of up to ``max_broadcast``
    groups can be sent to the rows, which then stay where they are.
    """
    cleaned = clean_groups(df, group, order)
    plans = stored(_plans(cleaned, group), "group_plans")
    if plans.count() <= max_broadcast:
        plans = F.broadcast(plans)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.substring("_plan", i + 1, 1).alias("kind"), col(c).cast("string").alias("value"))
        for i, c in enumerate(cleaned.columns)
    ])
    kept = cleaned.rows.join(plans, group).select(group, F.inline(cells)).where("kind != '-'")
    kind, value = F.col("kind"), F.col("value")
    time = F.coalesce(*[F.when(kind == str(i), parse_with(f, value)) for i, f in enumerate(DATE_FORMATS)])
    return stored(kept.select(
        group, "column_name", F.when(kind == "n", "numeric").when(kind == "t", "categorical").otherwise("date").alias("role"),
        F.when(kind == "t", value).alias("text"), F.when(kind == "n", to_double(value)).alias("number"), time.alias("time"),
    ), "group_cells")


def quartiles_and_outliers(numbers: DataFrame, keys: list[str], max_collected: int = MAX_COLLECTED) -> DataFrame:
    """Per group of ``keys``: exact p25, p50 and p75 of ``value``, and outlier_count beyond the 1.5-IQR fences.

    The numbers of a group meet once, which answers both.  Groups of more than
    ``max_collected`` numbers are left in parts (see ``exact_quantiles``).
    """
    names = list(QUARTILE_NAMES.values())
    reach = 1.5 * (F.col("p75") - F.col("p25"))
    fences = {"lower_fence": F.col("p25") - reach, "upper_fence": F.col("p75") + reach}
    large = stored(numbers.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > max_collected).select(*keys), "large_groups")
    lists = numbers.join(large, keys, "left_anti").repartition(*keys).groupBy(*keys).agg(F.sort_array(F.collect_list("value")).alias("_sorted"))
    found = lists.select("*", *[quantile_of_sorted(F.col("_sorted"), p).alias(name) for p, name in QUARTILE_NAMES.items()]).withColumns(fences)
    outside = F.filter("_sorted", lambda v: (v < F.col("lower_fence")) | (v > F.col("upper_fence")))
    found = found.select(*keys, *names, F.size(outside).cast("bigint").alias("outlier_count"))
    if large.isEmpty():
        return found
    rest = numbers.join(large, keys, "left_semi")
    quartiles = pivot_quantiles(exact_quantiles(rest, keys, "value"), keys, QUARTILE_NAMES)
    outliers = count_outliers(rest, quartiles.withColumns(fences), keys)
    return found.unionByName(quartiles.join(outliers, keys).select(*keys, *names, "outlier_count"))


def profile_groups(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Clean each group alone and profile every column it keeps, one row per group and column.

    Numbers: mean, sample deviation (NULL for one value), minimum, exact
    interpolated quartiles, maximum, and how many lie outside the 1.5-IQR fences
    (NULL under 4 values).  Text: distinct values and the most frequent one, ties
    to the smallest in binary order.  Figures of another role are NULL.
    """
    cells, keys = cleaned_cells(df, group, order), [group, "column_name"]
    present = F.coalesce(F.col("text").isNotNull() | F.col("number").isNotNull() | F.col("time").isNotNull(), F.lit(False))
    basic = cells.groupBy(*keys, "role").agg(
        F.count_if(present).alias("n"), F.count_if(~present).alias("missing_count"), F.avg("number").alias("mean"),
        F.stddev_samp("number").alias("std"), F.min("number").alias("min"), F.max("number").alias("max"),
    )
    numbers = cells.where(F.col("number").isNotNull()).select(*keys, F.col("number").alias("value"))
    quartiles = quartiles_and_outliers(numbers, keys)
    counts = cells.where(F.col("text").isNotNull()).groupBy(*keys, "text").agg(F.count("*").alias("rows"))
    texts = counts.groupBy(*keys).agg(F.count("*").alias("distinct"), F.min(F.struct(-F.col("rows"), "text")).alias("most"))
    joined = basic.join(quartiles, keys, "left").join(texts, keys, "left")
    return joined.select(
        *keys, "role", "n", "missing_count", "mean", "std", "min", "p25", "p50", "p75", "max",
        F.when(F.col("n") >= 4, F.col("outlier_count")).alias("outlier_count"),
        F.when(F.col("role") == "categorical", F.coalesce("distinct", F.lit(0))).cast("bigint").alias("n_unique"),
        F.col("most.text").alias("top"), (-F.col("most.col1")).alias("freq"),
    )
