"""Automatic cleaning of text tables: empty rows and columns, white space,
duplicates, and dates or numbers stored as text.

The rules, in the order they apply:

1. drop rows whose data cells are all missing;
2. drop data columns that are missing in every row;
3. trim white space from text cells; a trimmed 'nan' becomes missing,
   '' stays (so a blank cell survives step 1 as '');
4. drop rows equal to an earlier row in every data column (missing
   equals missing), keeping the row with the smallest key;
5. a text column becomes a timestamp when more than 80% of its first
   20 non-missing values (in key order) parse under one candidate
   format; the format with most hits wins, ties by list order, and
   values that fail become missing;
6. a remaining text column becomes numeric when more than 90% of *all*
   rows hold a plain decimal number; bigint when every hit is an
   integer literal that fits 64 bits, else double.

The output schema depends on the data, so cleaning runs a fixed number
of small eager aggregates (never per column) before returning a plan:
one over the raw rows (row and column counts) and, after the
deduplicated rows are materialised once, one for number hits and one
for the date samples.  Grouped variants apply the same rules to each
group (e.g. each uploaded file) in the same number of jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import col, unique_names
from tablelens.functions.dates import DATE_FORMATS, DateFormat, FORMATS_BY_NAME, looks_like_date, parse_with
from tablelens.functions.numbers import is_integer_literal, is_number, to_bigint, to_double
from tablelens.functions.text import clean_cell
from tablelens.sources.tables import stored

DATE_SAMPLE_SIZE = 20
# Hashes sent to every task at most; they take 100 to 200 bytes each in memory.
MAX_BROADCAST_HASHES = 5_000_000


def data_columns(df: DataFrame, keys: list[str]) -> list[str]:
    return [c for c in df.columns if c not in keys]


def text_columns(df: DataFrame, columns: list[str]) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in columns if isinstance(types[c], T.StringType)]


def any_present(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [col(c).isNotNull() for c in columns], F.lit(False))


def drop_empty_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with at least one non-missing cell among ``columns``; '' counts as present."""
    return df.where(any_present(columns))


def column_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column (in order): position, column_name, non_null count, dropped flag."""
    agg = df.agg(*[F.count(col(c)).alias(f"n{i}") for i, c in enumerate(columns)])
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("non_null"))
        for i, c in enumerate(columns)
    ])
    return agg.select(F.inline(entries)).withColumn("dropped", F.col("non_null") == 0)


def trim_cells(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim every text cell of ``columns`` (default: all text columns); 'nan' becomes NULL."""
    cols = set(text_columns(df, columns if columns is not None else df.columns))
    return df.select(*[clean_cell(col(c)).alias(c) if c in cols else col(c) for c in df.columns])


def split_repeats(df: DataFrame, columns: list[str], max_broadcast: int = MAX_BROADCAST_HASHES) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows that certainly equal no other row in ``columns``, and rows that may.

    Rows with a hash of their own are unlike all others, so that only the hashes of
    the table are shuffled, and whole rows need comparing only where a hash recurs.
    With more than ``max_broadcast`` recurring hashes all rows are in the second part.
    """
    if not columns:
        return df.where(F.lit(False)), df
    row_hash = F.xxhash64(*[col(c) for c in columns])
    recurring = stored(df.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"), "row_hashes")
    if recurring.count() > max_broadcast:
        return df.where(F.lit(False)), df
    return tuple(df.join(F.broadcast(recurring), row_hash == F.col("_hash"), how) for how in ("left_anti", "left_semi"))


def _row_hashes(columns: list[str]) -> dict[str, Column]:
    """Two hashes of the cells in ``columns``, 128 bits in all; rows that agree in both are taken as equal.

    A hash passes over missing cells, so the second one also takes in which cells are missing.
    """
    cells = [col(c) for c in columns]
    return {"_hash": F.xxhash64(F.lit(0), *cells), "_hash2": F.xxhash64(F.lit(1), *[x for c in cells for x in (c.isNull(), c)])}


def count_duplicates(df: DataFrame, columns: list[str]) -> DataFrame:
    """n_rows, n_distinct tuples of ``columns`` and duplicates = n_rows - n_distinct.

    Rows are counted by their hashes (see ``_row_hashes``), so that no text is
    shuffled; a hot repeated row costs one row per partition.
    """
    groups = df.groupBy(*[h.alias(n) for n, h in _row_hashes(columns).items()]).agg(F.count(F.lit(1)).alias("_cnt"))
    return groups.agg(
        F.coalesce(F.sum("_cnt"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    ).withColumn("duplicates", F.col("n_rows") - F.col("n_distinct"))


def key_ranges(df: DataFrame, keys: list[str]) -> dict[str, tuple]:
    """(min, max) of each key column, in one small aggregate."""
    r = df.agg(*[x for k in keys for x in (F.min(col(k)), F.max(col(k)))]).first()
    return {k: (r[2 * i], r[2 * i + 1]) for i, k in enumerate(keys)}


def _packed_key(df: DataFrame, keys: list[str], ranges: dict[str, tuple] | None) -> Column | None:
    """Two integer keys packed into one decimal that sorts like (key1, key2), when their ranges allow.

    A minimum over one decimal runs as a hash aggregate; a minimum over a
    struct falls back to sorting every row.
    """
    if ranges is None or len(keys) != 2:
        return None
    types = {f.name: f.dataType for f in df.schema.fields}
    if not all(isinstance(types[k], (T.LongType, T.IntegerType, T.ShortType)) for k in keys):
        return None
    (lo1, hi1), (lo2, hi2) = ranges[keys[0]], ranges[keys[1]]
    if None in (lo1, hi1, lo2, hi2) or hi1 - lo1 >= 10**19 or hi2 - lo2 >= 10**19:
        return None
    dec = "decimal(38,0)"
    first = (col(keys[0]).cast(dec) - F.lit(lo1).cast(dec)) * F.lit(str(10**19)).cast(dec)
    return first + (col(keys[1]).cast(dec) - F.lit(lo2).cast(dec))


def drop_duplicates(
    df: DataFrame, columns: list[str], keys: list[str], ranges: dict[str, tuple] | None = None,
    extra: dict[str, tuple[Callable, Column]] | None = None, max_broadcast: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """One row per distinct tuple of ``columns``: the one with the smallest ``keys``.

    Exact repeats of that row collapse to one.  Column order is kept.
    ``extra`` maps output names to an aggregate function and its column,
    evaluated over each set of equal rows; they follow the original columns.
    For a row of its own the function must give the column's value.

    Equal rows are found by their hashes (see ``_row_hashes``) and each set's
    smallest key is sent to the rows, so that later copies are dropped where
    they are, however often a file was sent.  With more than ``max_broadcast``
    sets of equal rows, whole rows are shuffled instead.
    """
    extra = extra or {}
    aggregates = {n: function(c) for n, (function, c) in extra.items()}
    rest = [k for k in keys if k not in columns]
    if not columns or not rest:
        return _first_of_equal_rows(df, columns, keys, ranges, aggregates)
    packed = _packed_key(df, rest, ranges)
    key = packed if packed is not None else col(rest[0]) if len(rest) == 1 else F.struct(*[col(k) for k in rest])
    hashes = _row_hashes(columns)
    sets = df.groupBy(*[h.alias(n) for n, h in hashes.items()]).agg(
        F.count(F.lit(1)).alias("_n"), F.min(key).alias("_first"), *[a.alias(n) for n, a in aggregates.items()])
    sets = stored(sets.where("_n > 1").drop("_n"), "equal_rows")
    if sets.count() > max_broadcast:
        return _first_of_equal_rows(df, columns, keys, ranges, aggregates)
    equal = reduce(lambda a, b: a & b, [h == F.col(n) for n, h in hashes.items()])
    order = [col(c) for c in df.columns if c in columns or c in keys]
    alone = df.join(F.broadcast(sets), equal, "left_anti").select(*order, *[c.alias(n) for n, (_, c) in extra.items()])
    firsts = df.join(F.broadcast(sets), equal & key.eqNullSafe(F.col("_first"))).select(*order, *[F.col(n) for n in extra])
    # Dealt out first: the files that hold most firsts are read by a few tasks.
    return alone.unionAll(firsts.repartition(*[col(k) for k in rest]).distinct())


def _first_of_equal_rows(
    df: DataFrame, columns: list[str], keys: list[str], ranges: dict[str, tuple] | None, extra: dict[str, Column]
) -> DataFrame:
    """``drop_duplicates`` by comparing whole rows.

    With the key ranges known (see ``key_ranges``) two integer keys are packed
    into one number so that the aggregate stays hash based.
    """
    extras = [e.alias(n) for n, e in extra.items()]
    order = [col(c) for c in df.columns if c in columns or c in keys] + [F.col(n) for n in extra]
    rest = [k for k in keys if k not in columns]
    group = [col(c) for c in columns]
    packed = _packed_key(df, rest, ranges)
    if packed is not None:
        (lo1, _), (lo2, _) = ranges[rest[0]], ranges[rest[1]]
        out = df.groupBy(*group).agg(F.min(packed).alias("_first"), *extras)
        base = F.lit(str(10**19)).cast("decimal(38,0)")
        k1 = (F.floor(F.col("_first") / base) + F.lit(lo1)).cast("bigint")
        k2 = (F.col("_first") % base + F.lit(lo2)).cast("bigint")
        types = {f.name: f.dataType for f in df.schema.fields}
        out = out.select(k1.cast(types[rest[0]]).alias(rest[0]), k2.cast(types[rest[1]]).alias(rest[1]),
                         *group, *[F.col(n) for n in extra])
        return out.select(*order)
    if len(rest) == 1:
        out = df.groupBy(*group).agg(F.min(col(rest[0])).alias(rest[0]), *extras)
        return out.select(*order)
    out = df.groupBy(*group).agg(F.min(F.struct(*[col(k) for k in rest])).alias("_first"), *extras)
    return out.select(*[F.col(f"_first.{k}").alias(k) for k in rest], *group, *[F.col(n) for n in extra]).select(*order)


# ---------------------------------------------------------------- dates


def first_values(
    df: DataFrame, columns: list[str], order: list[str], n: int = DATE_SAMPLE_SIZE, groups: list[str] = (),
    head_rows: int = 2000,
) -> DataFrame:
    """The first n non-missing values of each column in ``order``: (groups..., column_name, value).

    Without groups, one top-``head_rows`` selection (a bounded heap per
    partition, no sort of the table) holds the first n values of every
    column that is filled often enough; only columns with fewer than n
    values among those rows get a top-n selection of their own.  With
    groups the per-group limit is applied on the map side before the
    shuffle (Spark's window group limit), so at most n rows per group and
    partition are exchanged.
    """
    groups = list(groups)
    if not groups:
        head = df.select(*[col(o) for o in order], *[col(c) for c in columns]).orderBy(*[col(o) for o in order])
        head = head.limit(head_rows).checkpoint()
        counts = head.agg(*[F.count(col(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
        sparse = [c for i, c in enumerate(columns) if counts[f"n{i}"] < n]
        dense = [c for c in columns if c not in sparse]
        parts = []
        if dense:
            parts.append(_window_first(head, dense, order, n))
        parts += [
            df.where(col(c).isNotNull()).orderBy(*[col(o) for o in order]).limit(n)
            .select(F.lit(c).alias("column_name"), col(c).cast("string").alias("value"))
            for c in sparse
        ]
        if not parts:
            return df.sparkSession.createDataFrame([], "column_name string, value string")
        return reduce(DataFrame.unionByName, parts)
    return _window_first(df, columns, order, n, groups)


def _window_first(df: DataFrame, columns: list[str], order: list[str], n: int, groups: list[str] = ()) -> DataFrame:
    groups = list(groups)
    long = df.select(
        *[col(g) for g in groups], *[col(o) for o in order if o not in groups],
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in columns])),
    ).where(F.col("value").isNotNull())
    w = Window.partitionBy(*groups, "column_name").orderBy(*[col(o) for o in order])
    return long.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).select(*groups, "column_name", "value")


def score_date_formats(
    samples: DataFrame, groups: list[str] = (), formats: tuple[DateFormat, ...] = DATE_FORMATS
) -> DataFrame:
    """Per (groups..., column_name): sample_size, best_format, hits, is_date.

    best_format has the most hits, ties by list order; NULL with no hit.
    is_date means hits are more than 80% of the sample.
    """
    groups = list(groups)
    v = F.col("value")
    agg = samples.groupBy(*groups, "column_name").agg(
        F.count(F.lit(1)).cast("int").alias("sample_size"),
        *[F.count_if(parse_with(f, v).isNotNull()).cast("int").alias(f"h{i}") for i, f in enumerate(formats)],
    )
    best = F.greatest(*[
        F.struct(F.col(f"h{i}").alias("hits"), F.lit(-i).alias("rank"), F.lit(f.name).alias("name"))
        for i, f in enumerate(formats)
    ])
    return agg.select(*groups, "column_name", "sample_size", best.alias("_b")).select(
        *groups, "column_name", "sample_size",
        F.when(F.col("_b.hits") > 0, F.col("_b.name")).alias("best_format"),
        F.col("_b.hits").alias("hits"),
        (F.col("_b.hits") * 5 > F.col("sample_size") * 4).alias("is_date"),
    )


def parse_dates(df: DataFrame, column: str, fmt: str = "yyyy-MM-dd", output: str | None = None) -> DataFrame:
    """Parse trimmed text with one format, whole-value match; failures become NULL."""
    return df.withColumn(output or column, parse_with(fmt, clean_cell(col(column))))


# ---------------------------------------------------------------- numbers


def score_numbers(df: DataFrame, columns: list[str], groups: list[str] = ()) -> DataFrame:
    """Per (groups..., column_name): n_rows, position, non_null, hits, integer hits, in one pass.

    Cells are turned into (column, value) pairs inside the scan stage and
    the four counts are aggregated per column, so the generated code holds
    one copy of the number test however many columns there are.
    """
    groups = list(groups)
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), col(c).alias("_v"))
                      for i, c in enumerate(columns)])
    v = F.col("_v")
    counts = df.select(*[col(g) for g in groups], F.inline(cells)).groupBy(*groups, "position", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("non_null"),
        F.count_if(is_number(v)).alias("hits"), F.count_if(is_integer_literal(v)).alias("int_hits"),
    )
    return counts.select(*groups, "n_rows", "position", "column_name", "non_null", "hits", "int_hits")


def numeric_decision(scores: DataFrame) -> DataFrame:
    """Adds converted (hits over 90% of all rows) and target_type to ``score_numbers`` output."""
    converted = (F.col("hits") * 10 > F.col("n_rows") * 9) & (F.col("non_null") > 0)
    target = F.when(converted & (F.col("int_hits") == F.col("hits")), F.lit("bigint")).when(converted, F.lit("double"))
    return scores.withColumn("converted", converted).withColumn("target_type", target)


def to_number(c: Column, target_type: str) -> Column:
    return to_bigint(c) if target_type == "bigint" else to_double(c)


# ---------------------------------------------------------------- whole table


@dataclass
class CleanedTable:
    """The cleaned rows and what cleaning did.

    ``table`` has the key columns and the kept data columns, converted.
    ``quarantine`` lists (keys..., column_name, raw_value) of non-missing
    trimmed cells that a conversion turned into NULL.  ``audit`` is the
    ordered log (seq, step, message).
    """

    table: DataFrame
    quarantine: DataFrame
    audit: DataFrame
    rows_before: int
    cols_before: int
    rows_after: int
    kept_columns: list[str]
    duplicates_removed: int
    date_columns: dict[str, str] = field(default_factory=dict)
    numeric_columns: dict[str, str] = field(default_factory=dict)


def audit_lines(shape: tuple[int, int, int, int], duplicates: int, dates: list[str], numbers: list[str]) -> list[tuple]:
    r, c, r2, c2 = shape
    lines = [("shape", f"Original shape: {r} rows x {c} cols -> Cleaned shape: {r2} rows x {c2} cols")]
    if duplicates > 0:
        lines.append(("duplicates", f"Removed {duplicates} duplicate row(s)."))
    if dates:
        lines.append(("dates", f"Auto-detected date column(s): {', '.join(dates)}"))
    lines += [("numeric", f"Converted column '{n}' to numeric.") for n in numbers]
    return [(i + 1, step, msg) for i, (step, msg) in enumerate(lines)]


def clean_column_names(df: DataFrame, keys: list[str] = ()) -> DataFrame:
    """Data column names without surrounding white space, made unique.

    A later name equal to an earlier one ignoring case gets '_2', '_3', ...
    (Spark resolves names case-insensitively).  Key columns keep their names.
    """
    names = [c if c in keys else (c.strip() or c) for c in df.columns]
    fixed = [c for c in df.columns if c in keys]
    renamed = unique_names([n for n, c in zip(names, df.columns) if c not in keys], taken=fixed)
    it = iter(renamed)
    final = [c if c in keys else next(it) for c in df.columns]
    return df.toDF(*final)


def clean_table(df: DataFrame, keys: list[str], materialize=None) -> CleanedTable:
    """Apply the cleaning rules to ``df``; ``keys`` give row order and identity.

    Column names are cleaned first (see ``clean_column_names``).
    ``materialize`` stores the deduplicated rows once and returns them
    read back (for example a write to the shared folder); by default the
    frame is checkpointed.  Later passes read that copy, not the source.
    """
    spark = df.sparkSession
    df = clean_column_names(df, keys)
    cols = data_columns(df, keys)
    # Pass 1 reads only the key columns: the row count and the key ranges.
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[x for i, k in enumerate(keys) for x in (F.min(col(k)).alias(f"lo{i}"), F.max(col(k)).alias(f"hi{i}"))],
    ).first()
    rows_before = stats["_rows"]
    ranges = {k: (stats[f"lo{i}"], stats[f"hi{i}"]) for i, k in enumerate(keys)}

    # The one full read: drop empty rows, trim, deduplicate.  Each distinct
    # row carries how many rows it stands for and a bit mask of which raw
    # cells were present (a column of only 'nan' is not an empty column).
    masks = {}
    for j in range(0, len(cols), 62):
        bits = [F.when(col(c).isNotNull(), F.lit(1 << (i - j))).otherwise(F.lit(0)) for i, c in enumerate(cols[j:j + 62], j)]
        masks[f"_mask{j // 62}"] = reduce(lambda a, b: a.bitwiseOR(b), bits).cast("bigint")
    marked = drop_empty_rows(df, cols).select(*[col(c) for c in keys + cols],
                                              *[m.alias(f"_raw{n}") for n, m in masks.items()])
    trimmed = trim_cells(marked, text_columns(df, cols))
    extra = {"_copies": (F.sum, F.lit(1).cast("bigint")), **{n: (F.bit_or, F.col(f"_raw{n}")) for n in masks}}
    deduped = drop_duplicates(trimmed, cols, keys, ranges, extra)
    deduped = materialize(deduped) if materialize else deduped.checkpoint()

    # Pass 2 reads the deduplicated rows: shape, kept columns, numbers, date samples.
    shape = deduped.agg(F.count(F.lit(1)).alias("_rows"), F.sum("_copies").alias("_nonempty"),
                        *[F.bit_or(n).alias(n) for n in masks]).first()
    rows_after, nonempty = shape["_rows"], shape["_nonempty"] or 0
    present = [c for i, c in enumerate(cols) if (shape[f"_mask{i // 62}"] or 0) >> (i % 62) & 1]
    kept = present if nonempty else list(cols)
    texts = text_columns(df, kept)
    scores = numeric_decision(score_numbers(deduped, texts)).collect() if texts and rows_after else []
    dates: dict[str, str] = {}
    if texts and rows_after:
        samples = first_values(deduped, texts, keys)
        for r in score_date_formats(samples).collect():
            if r["is_date"]:
                dates[r["column_name"]] = r["best_format"]
    numbers = {r["column_name"]: r["target_type"] for r in scores if r["converted"] and r["column_name"] not in dates}

    def converted(c: str) -> Column:
        if c in dates:
            return parse_with(FORMATS_BY_NAME[dates[c]], col(c))
        return to_number(col(c), numbers[c])

    changed = [c for c in kept if c in dates or c in numbers]
    table = deduped.select(*[converted(c).alias(c) if c in changed else col(c) for c in keys + kept])
    if changed:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("raw_value"),
                                   converted(c).isNull().alias("_failed")) for c in changed])
        quarantine = deduped.select(*[col(k) for k in keys], F.inline(cells)).where(
            F.col("raw_value").isNotNull() & F.col("_failed")
        ).drop("_failed")
    else:
        quarantine = spark.createDataFrame([], deduped.select(*[col(k) for k in keys]).schema.add("column_name", "string")
                                           .add("raw_value", "string"))
    duplicates = nonempty - rows_after
    date_list = [c for c in kept if c in dates]
    number_list = [c for c in kept if c in numbers]
    log = audit_lines((rows_before, len(cols), rows_after, len(kept)), duplicates, date_list, number_list)
    audit = spark.createDataFrame(log, "seq int, step string, message string")
    return CleanedTable(table, quarantine, audit, rows_before, len(cols), rows_after, kept, duplicates, dates, numbers)


# ---------------------------------------------------------------- per group


@dataclass
class CleanedGroups:
    """Groups cleaned each on its own, before conversion.

    ``rows`` are trimmed and deduplicated, with the keys and all data ``columns``
    as text.  ``shapes`` has rows_before, rows_after, cols_after and
    duplicates_removed per group, and ``decisions`` a row per group and column left
    in it: position, column_name, date_format (NULL unless it became a date) and
    target_type (NULL unless it became numeric).
    """

    rows: DataFrame
    columns: list[str]
    shapes: DataFrame
    decisions: DataFrame


def clean_groups(df: DataFrame, group: str, order: list[str]) -> CleanedGroups:
    """Apply the cleaning rules to each group (e.g. each uploaded file) alone.

    All groups are handled together: per-group counts are grouped
    aggregates, and the date samples use a per-group limit applied before
    the shuffle.  Groups without rows left have no decisions.
    """
    keys = [group] + [o for o in order if o != group]
    cols = data_columns(df, keys)
    texts = text_columns(df, cols)
    # Only the group column is read for the raw row counts; everything else
    # comes from the one full read that trims and deduplicates, where each
    # distinct row carries its row count and which raw cells were present.
    before = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows_before"))
    masks = {}
    for j in range(0, len(cols), 62):
        bits = [F.when(col(c).isNotNull(), F.lit(1 << (i - j))).otherwise(F.lit(0)) for i, c in enumerate(cols[j:j + 62], j)]
        masks[f"_mask{j // 62}"] = reduce(lambda a, b: a.bitwiseOR(b), bits).cast("bigint")
    marked = drop_empty_rows(df, cols).select(*[col(c) for c in keys + cols],
                                              *[m.alias(f"_raw{n}") for n, m in masks.items()])
    trimmed = trim_cells(marked, texts)
    extra = {"_copies": (F.sum, F.lit(1).cast("bigint")), **{n: (F.bit_or, F.col(f"_raw{n}")) for n in masks}}
    # Both the number counts and the date samples read the deduplicated rows:
    # store them once instead of shuffling twice.
    deduped = stored(drop_duplicates(trimmed, [group] + cols, keys, extra=extra), "group_rows")
    kept = deduped.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows_after"), F.sum("_copies").alias("_nonempty"), *[F.bit_or(n).alias(n) for n in masks],
    )
    rows_after = F.coalesce("rows_after", F.lit(0))
    present = reduce(lambda a, b: a + b, [F.bit_count(n) for n in masks]).cast("int")
    shapes = before.join(kept, group, "left").select(
        group, "rows_before", rows_after.alias("rows_after"), F.coalesce(present, F.lit(0)).alias("cols_after"),
        (F.coalesce("_nonempty", F.lit(0)) - rows_after).alias("duplicates_removed"),
    )
    numbers = numeric_decision(score_numbers(deduped, texts, [group]))
    # Only columns that hold a date somewhere can be date columns, so only their values are put in order.
    found = deduped.agg(*[F.max(looks_like_date(col(c))) for c in texts]).first()
    dated = [c for c, some in zip(texts, found) if some] or texts[:1]
    dates = score_date_formats(first_values(deduped, dated, keys, groups=[group]), [group]).where("is_date")
    bit = F.coalesce(*[F.when(F.col("_index").between(j, j + 61), F.getbit(f"_mask{j // 62}", F.col("_index") - j)) for j in range(0, len(cols), 62)])
    listed = F.posexplode(F.array(*map(F.lit, cols))).alias("_index", "column_name")
    decisions = (
        kept.select(group, *masks, listed).where(bit == 1)
        .join(numbers.select(group, "column_name", "target_type"), [group, "column_name"], "left")
        .join(dates.select(group, "column_name", F.col("best_format").alias("date_format")), [group, "column_name"], "left")
    )
    return CleanedGroups(deduped.select(*[col(c) for c in keys + cols]), cols, shapes, decisions.select(
        group, F.col("_index").alias("position"), "column_name", "date_format",
        F.when(F.col("date_format").isNull(), F.col("target_type")).alias("target_type"),
    ))


def audit_by_group(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Clean each group (e.g. each uploaded file) on its own and report what changed.

    One row per group: rows_before, cols_before, rows_after, cols_after,
    duplicates_removed, date_columns and numeric_columns (in column
    order).
    """
    cleaned = clean_groups(df, group, order)

    def names(flag: Column) -> Column:
        picked = F.collect_list(F.when(flag, F.struct("position", "column_name")))
        return F.transform(F.array_sort(picked), lambda x: x["column_name"])

    per_group = cleaned.decisions.groupBy(group).agg(
        names(F.col("date_format").isNotNull()).alias("date_columns"), names(F.col("target_type").isNotNull()).alias("numeric_columns"),
    )
    empty = F.array().cast("array<string>")
    return cleaned.shapes.join(per_group, group, "left").select(
        group, F.col("rows_before").cast("bigint").alias("rows_before"), F.lit(len(cleaned.columns)).cast("int").alias("cols_before"),
        F.col("rows_after").cast("bigint").alias("rows_after"), "cols_after", F.col("duplicates_removed").cast("bigint").alias("duplicates_removed"),
        F.coalesce("date_columns", empty).alias("date_columns"), F.coalesce("numeric_columns", empty).alias("numeric_columns"),
    )
