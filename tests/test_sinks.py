"""Writers: retry-safe appends, backfill merges and the report export."""

import datetime as dt
import os

from pyspark.sql import functions as F

from guildlens.operators import report
from guildlens.sources import export

T = dt.datetime(2024, 1, 1, 0, 0)


def _rows():
    rows = []
    for t in range(6):
        ts = T + dt.timedelta(hours=9 * t)
        rows += [(ts, u, 1, "ch", 10) for u in range(3)]
    return rows + rows[:2]


def test_export_numbers_follow_values_not_their_text(spark, tmp_path):
    path = str(tmp_path / "export")
    export.write_export(spark.range(12).withColumnRenamed("id", "n"), [F.desc("n")], path, "now")
    back = export.read_export(spark, path, ["n"]).orderBy("row_no").collect()
    assert [r.n for r in back] == [str(n) for n in range(11, -1, -1)]


def test_export_round_trip_keeps_text_exactly(spark, tmp_path):
    # made-up report rows with awkward text
    cols = list(report.REPORT_COLUMNS)
    base = {c: None for c in cols}
    rows = []
    for i, name in enumerate(["u1\nOne, Uno", '  quoted "x", y  ', "Зоя 🎧\n ", "", None]):
        r = dict(base, user_name=name, user_id=1234567890123456789 + i, server2_server_id=9 - i,
                 count_common_server=5 - i, datetime_s2_role=dt.date(2024, 3, 10),
                 voice_last_7_days_utc="2024-03-05: Raid\n2024-03-09: Lobby" if i == 0 else None)
        rows.append(tuple(r[c] for c in cols))
    schema = ("user_name string, datetime_s2_role date, server1_roles string, server2_roles string, "
              "server2_name string, server1_joined_at date, server2_joined_at date, "
              "voice_yesterday_hour_utc string, voice_last_7_days_utc string, faction string, "
              "min_date_info_server2_at date, clan_name string, server_language string, user_id long, "
              "server2_server_id long, last_voice date, count_common_server long, avatar string")
    df = spark.createDataFrame(rows, schema).repartition(3)
    path = str(tmp_path / "export")
    export.write_export(df, report.report_order(), path, "2024-03-10T03:00:00+00:00")
    export.write_export(df.limit(2), report.report_order(), path, "2024-03-11T03:00:00+00:00")
    export.write_export(df, report.report_order(), path, "2024-03-12T03:00:00+00:00")
    back = export.read_export(spark, path, cols).orderBy("row_no").collect()
    want = [tuple(None if v is None else str(v) for v in r) for r in df.orderBy(*report.report_order()).collect()]
    assert [r.row_no for r in back] == list(range(1, 6))
    assert [tuple(r)[1:] for r in back] == want
    assert export.export_label(spark, path) == "2024-03-12T03:00:00+00:00"
    assert [tuple(r)[1:] for r in export.read_export(spark, path, cols).collect()] == want
    header = open([os.path.join(path, "rows", f) for f in sorted(os.listdir(os.path.join(path, "rows")))
                   if f.endswith(".csv")][0], encoding="utf-8").readline().strip()
    assert header == ",".join(cols)
