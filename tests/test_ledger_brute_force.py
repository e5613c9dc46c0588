"""The whole ledger cleaning compared with a plain-Python restatement of its rules."""

import datetime as dt
import math
import os
import re

import pandas as pd

from tablelens.plans import ledger

MONTHS = {m: i + 1 for i, m in enumerate(["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"])}


def _date(fmt, s):
    pats = {
        "yyyy-MM-dd": (r"(\d{4})-(\d{2})-(\d{2})", (1, 2, 3)),
        "yyyy/M/d": (r"(\d{4})/(\d{1,2})/(\d{1,2})", (1, 2, 3)),
        "M/d/yyyy": (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 1, 2)),
        "d/M/yyyy": (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 2, 1)),
        "M-d-yyyy": (r"(\d{1,2})-(\d{1,2})-(\d{4})", (3, 1, 2)),
        "d-M-yyyy": (r"(\d{1,2})-(\d{1,2})-(\d{4})", (3, 2, 1)),
        "MMM d, yyyy": (r"([A-Za-z]{3}) (\d{1,2}), (\d{4})", (3, 1, 2)),
        "d MMM yyyy": (r"(\d{1,2}) ([A-Za-z]{3}) (\d{4})", (3, 2, 1)),
    }
    if fmt == "yyyy-MM-dd HH:mm:ss":
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?", s, re.ASCII)
        if not m:
            return None
        try:
            frac = int((m.group(7) or "0").ljust(6, "0")[:6])
            return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)), int(m.group(4)), int(m.group(5)),
                               int(m.group(6) or 0), frac)
        except ValueError:
            return None
    pat, (yi, mi, di) = pats[fmt]
    m = re.fullmatch(pat, s, re.ASCII)
    if not m:
        return None
    month = MONTHS.get(m.group(mi).lower()) if fmt.startswith(("MMM", "d MMM")) else int(m.group(mi))
    try:
        return dt.datetime(int(m.group(yi)), month, int(m.group(di)))
    except (TypeError, ValueError):
        return None


FORMATS = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy/M/d", "M/d/yyyy", "d/M/yyyy", "M-d-yyyy", "d-M-yyyy",
           "MMM d, yyyy", "d MMM yyyy"]
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
INF = re.compile(r"(?i)[+-]?(inf|infinity)")


def brute_force_clean(pdf: pd.DataFrame):
    keys = ["upload_id", "line_no"]
    data = [c for c in pdf.columns if c not in keys]
    rows = [tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in r)
            for r in pdf[keys + data].itertuples(index=False)]
    rows = [r for r in rows if any(v is not None for v in r[2:])]
    kept = [c for i, c in enumerate(data) if any(r[2 + i] is not None for r in rows)]
    idx = [2 + data.index(c) for c in kept]

    def trim(v):
        if v is None:
            return None
        t = v.strip()
        return None if t == "nan" else t
    rows = [(r[0], r[1], *[trim(r[i]) for i in idx]) for r in rows]
    first = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        first.setdefault(r[2:], r)
    rows = sorted(first.values(), key=lambda r: (r[0], r[1]))
    types = {}
    for j, c in enumerate(kept):
        sample = [r[2 + j] for r in rows if r[2 + j] is not None][:20]
        if not sample:
            continue
        hits = [(sum(_date(f, s) is not None for s in sample), -i, f) for i, f in enumerate(FORMATS)]
        best = max(hits)
        if best[0] * 5 > len(sample) * 4:
            types[c] = ("date", best[2])
    for j, c in enumerate(kept):
        if c in types:
            continue
        vals = [r[2 + j] for r in rows]
        hits = [v for v in vals if v is not None and (NUMBER.fullmatch(v) or INF.fullmatch(v))]
        if hits and len(hits) * 10 > len(vals) * 9:
            ints = all(re.fullmatch(r"[+-]?\d+", v, re.ASCII) and -2**63 <= int(v) < 2**63 for v in hits)
            types[c] = ("bigint" if ints else "double", None)
    out = []
    for r in rows:
        new = [r[0], r[1]]
        for j, c in enumerate(kept):
            v = r[2 + j]
            kind = types.get(c)
            if kind and kind[0] == "date":
                v = _date(kind[1], v) if v is not None else None
            elif kind and v is not None:
                if NUMBER.fullmatch(v):
                    v = int(v) if kind[0] == "bigint" else float(v)
                elif INF.fullmatch(v):
                    v = float("-inf") if v.startswith("-") else float("inf")
                else:
                    v = None
            new.append(v)
        out.append(tuple(new))
    return kept, types, out


def test_clean_ledger_matches_brute_force(spark, tables_root):
    sf = os.path.join(tables_root, "sf0.001")
    pdf = pd.read_parquet(os.path.join(sf, "ledger_rows.parquet"))
    kept, types, expected = brute_force_clean(pdf)
    got = ledger.clean_ledger(spark, sf)
    assert got.columns == ["upload_id", "line_no"] + kept
    audit = [r["message"] for r in ledger.cleaning_audit(spark, sf).collect()]
    dates = [c for c in kept if types.get(c, ("",))[0] == "date"]
    assert audit[2 if audit[1].startswith("Removed") else 1] == "Auto-detected date column(s): " + ", ".join(dates)

    def norm(r):
        return tuple(round(v, 9) if isinstance(v, float) and not math.isinf(v) else v for v in r)
    mine = sorted((norm(tuple(r)) for r in got.collect()), key=lambda r: (r[0], r[1]))
    assert len(mine) == len(expected)
    assert mine == [norm(r) for r in expected]


def _sf(tables_root):
    return os.path.join(tables_root, "sf0.001")


def test_audit_each_upload_matches_brute_force(spark, tables_root):
    pdf = pd.read_parquet(os.path.join(_sf(tables_root), "ledger_rows.parquet"))
    got = {r["upload_id"]: r for r in ledger.audit_each_upload(spark, _sf(tables_root)).collect()}
    assert set(got) == set(pdf["upload_id"])
    for uid, part in pdf.groupby("upload_id"):
        kept, types, rows = brute_force_clean(part.reset_index(drop=True))
        nonempty = sum(1 for r in part.drop(columns=["upload_id", "line_no"]).itertuples(index=False)
                       if any(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in r))
        g = got[uid]
        assert (g["rows_before"], g["rows_after"], g["cols_after"]) == (len(part), len(rows), len(kept) if rows else 0), uid
        assert g["duplicates_removed"] == nonempty - len(rows), uid
        assert g["date_columns"] == [c for c in kept if types.get(c, ("",))[0] == "date"], uid
        assert g["numeric_columns"] == [c for c in kept if types.get(c, ("",))[0] in ("bigint", "double")], uid


def test_quarantine_counts_are_new_nulls(spark, tables_root):
    from pyspark.sql import functions as F
    sf = _sf(tables_root)
    cleaned = ledger.clean_ledger(spark, sf)
    q = {r["column_name"]: r["count"] for r in ledger.quarantine_unparsed_cells(spark, sf).groupBy("column_name").count().collect()}
    deduped = spark.read.parquet(ledger.clean_ledger_tables(spark, sf)["deduplicated"])
    for c in ("order_date", "units", "unit_price", "revenue"):
        after = cleaned.where(F.col(c).isNull()).count()
        before = deduped.where(F.col(c).isNull()).count()
        assert q.get(c, 0) == after - before, c


def test_questions_over_cleaned_ledger_match_brute_force(spark, tables_root):
    sf = _sf(tables_root)
    pdf = pd.read_parquet(os.path.join(sf, "ledger_rows.parquet"))
    kept, _, rows = brute_force_clean(pdf)
    cleaned = pd.DataFrame(rows, columns=["upload_id", "line_no"] + kept)
    rev = cleaned.assign(revenue=cleaned["revenue"].astype(float))
    by_region = rev.dropna(subset=["region"]).groupby("region")["revenue"].sum(min_count=0).fillna(0.0)
    top = sorted(by_region.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["category"], r["value"]) for r in ledger.best_region(spark, sf).collect()]
    assert [c for c, _ in got] == [c for c, _ in top] and all(abs(a[1] - b[1]) < 1e-6 for a, b in zip(got, top))
    cust = rev.dropna(subset=["customer"]).groupby("customer").agg(revenue=("revenue", "sum"), n_rows=("revenue", "size"))
    exp = sorted(((k, v.revenue, v.n_rows) for k, v in cust.iterrows()), key=lambda t: (-t[1], t[0]))[:10]
    got = [tuple(r) for r in ledger.top_customers(spark, sf).collect()]
    assert [(a[0], a[2]) for a in got] == [(b[0], b[2]) for b in exp]
    monthly = rev.dropna(subset=["order_date", "revenue"])
    sums = monthly.groupby(monthly["order_date"].dt.to_period("M"))["revenue"].sum()
    periods = pd.period_range(sums.index.min(), sums.index.max(), freq="M")
    values = [float(sums.get(p, 0.0)) for p in periods]
    got = sorted((r["period"], r["value"], r["series"]) for r in ledger.forecast_monthly_revenue(spark, sf).collect())
    actual = [(p, v) for p, v, s in got if s == "Actual"]
    assert [p for p, _ in actual] == [p.end_time.date() for p in periods]
    assert all(abs(a - b) < 1e-6 for (_, a), b in zip(actual, values))
    import numpy as np
    slope, icpt = np.polyfit(np.arange(len(values)), values, 1)
    (fp, fv, _), = [g for g in got if g[2] == "Forecast"]
    assert abs(fv - max(icpt + slope * len(values), 0.0)) < 1e-6 * max(1.0, abs(fv))


def test_latest_upload_per_file_matches_brute_force(spark, tables_root):
    sf = _sf(tables_root)
    ups = pd.read_parquet(os.path.join(sf, "uploads.parquet"))
    rows = pd.read_parquet(os.path.join(sf, "ledger_rows.parquet"))
    ups["file"] = ups["file_name"].str.strip()
    current = set(ups.sort_values(["received_at", "upload_id"]).groupby(["uploader", "file"]).tail(1)["upload_id"])
    exp = sorted(rows[rows["upload_id"].isin(current)][["upload_id", "line_no"]].itertuples(index=False, name=None))
    from tablelens.plans import uploads as upload_jobs
    got = sorted((r["upload_id"], r["line_no"]) for r in upload_jobs.latest_upload_per_file(spark, sf).collect())
    assert got == exp
