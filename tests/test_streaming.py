import datetime as dt
import os
from tablelens.streaming import reports as report_stream


def _land(spark, rows, schema, folder, name):
    """Write one batch as a single Parquet file that appears in ``folder`` at once."""
    staging = os.path.join(os.path.dirname(folder), "staging", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def _reports(n, day0=dt.date(2024, 1, 1)):
    out = []
    for i in range(n):
        day = day0 + dt.timedelta(days=i % 5)
        gross = None if i % 7 == 0 else (float("nan") if i % 11 == 0 else float(i))
        out.append((i, i % 3, day, "R1", dt.datetime(2024, 2, 1) + dt.timedelta(hours=i), 1, 1, 1.0, gross,
                    None, None, None, None, i % 2 == 0))
    return out


def test_reports_streams_survive_restart(spark, scratch):
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    trend_out, trend_ck = os.path.join(scratch, "tout"), os.path.join(scratch, "tck")
    rows = _reports(40)
    late = rows[:3]  # repeats of early reports, plus one late report for an old day
    late_new = [(100, 1, dt.date(2024, 1, 1), "R9", dt.datetime(2024, 3, 1), 1, 1, 1.0, 50.0, None, None, None, None, True)]
    batches = [rows[:15], rows[15:30] + rows[:2], rows[30:] + late + late_new]
    schema = report_stream.REGISTER_SCHEMA
    for i, b in enumerate(batches):
        _land(spark, b, schema, src, f"part{i}")
        q = report_stream.start_dedup_reports(report_stream.read_reports(spark, src, max_files_per_trigger=1), out, ck)
        q.awaitTermination()
        t = report_stream.start_trend_day(report_stream.read_reports(spark, src, max_files_per_trigger=1), trend_out, trend_ck)
        t.awaitTermination()
    everything = rows + late_new
    delivered = report_stream.read_reports_table(spark, out)
    assert delivered.count() == len(everything)
    assert sorted(r[0] for r in delivered.select("report_id").collect()) == sorted(r[0] for r in everything)
    expected = {}
    for r in everything:
        v = r[8] if r[8] is not None and r[8] == r[8] else 0.0
        tot, n = expected.get(r[2], (0.0, 0))
        expected[r[2]] = (tot + v, n + 1)
    got = {r["business_day"]: (r["value"], r["n_reports"]) for r in report_stream.read_day_totals(spark, trend_out).collect()}
    assert got.keys() == expected.keys()
    for d, (v, n) in expected.items():
        assert abs(got[d][0] - v) < 1e-9 and got[d][1] == n
