import datetime as dt

from shelfwise.operators.history import weekly_sku_sales
from shelfwise.sources.tables import struct_of
from shelfwise.streaming import sales_streams as ss


def line(sold, posted, qty=1):
    return (1, 1, sold, 201720, dt.datetime.combine(posted, dt.time(3)), 1, 1, 7, 5, 5001, 41, "S", "A", "S", "R", qty,
            1.0, 1.0, 1.0, 0.1, 0.0, 0.0)


def test_lines_posted_after_their_week_has_closed_still_count(spark, tmp_path):
    june, december = dt.date(2017, 6, 1), dt.date(2017, 12, 1)
    day = dt.timedelta(days=1)
    arrivals = [[line(june, june + day), line(december, december + day)],
                [line(december, december + 2 * day)],
                [line(june, december + 3 * day, 5), line(dt.date(2017, 12, 30), december)],
                [line(june, december + 4 * day, 7), line(december, december + 5 * day)]]
    source, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for rows in arrivals:
        spark.createDataFrame(rows, struct_of("transactions")).coalesce(1).write.mode("append").parquet(source)
        ss.run_to_updates(ss.weekly_sku_sales_stream(ss.till_line_stream(spark, source)), out)
    want = weekly_sku_sales(spark.read.parquet(source)).collect()
    got = ss.weekly_sku_sales_result(spark, out).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want] and want[0]["sold_qty"] == 17
