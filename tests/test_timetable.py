"""Timetable CSV loading: by header name, text kept exactly, validation
before replacing a table."""

import os

from headway.plans import jobs
from headway.plans.warehouse import Warehouse


def _write(folder, name, text, bom=False, crlf=False):
    if crlf:
        text = text.replace("\n", "\r\n")
    with open(os.path.join(folder, name), "wb") as out:
        out.write((b"\xef\xbb\xbf" if bom else b"") + text.encode("utf-8"))


def test_loads_by_header_with_text_kept(spark, scratch):
    gtfs = os.path.join(scratch, "gtfs")
    os.makedirs(gtfs)
    # Made-up timetable rows exercising quoting, zeros, order and extras.
    _write(gtfs, "routes.txt", 'route_type,extra,route_long_name,route_id,route_short_name\n'
           '3,x,"A ""B"", C",001, 7 \n', bom=True, crlf=True)
    _write(gtfs, "stop_times.txt", "trip_id,arrival_time,departure_time,stop_id,stop_sequence\n"
           "t1,25:10:00,,0042,0\n")
    _write(gtfs, "calendar.txt", "service_id,monday,tuesday,wednesday,thursday,friday,saturday,"
           "sunday,start_date,end_date\nS,1,0,x,,1,1,1,20240101,20241231\n")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    report, skipped = jobs.load_timetable(wh, gtfs)
    assert dict(report.collect()) == {"gtfs_routes": 1, "gtfs_stop_times": 1, "gtfs_calendar": 1}
    assert skipped["gtfs_stops"] == "file missing"
    route = wh.table("gtfs_routes").first()
    assert (route.route_id, route.route_long_name, route.route_short_name, route.route_type) == \
        ("001", 'A "B", C', " 7 ", 3)
    st = wh.table("gtfs_stop_times").first()
    assert (st.stop_id, st.arrival_time, st.departure_time, st.stop_sequence) == ("0042", "25:10:00", None, 0)
    cal = wh.table("gtfs_calendar").first()
    assert (cal.monday, cal.tuesday, cal.wednesday, cal.thursday) == (True, False, False, None)


def test_invalid_file_keeps_old_table(spark, scratch):
    gtfs = os.path.join(scratch, "gtfs")
    os.makedirs(gtfs)
    _write(gtfs, "routes.txt", "route_id,route_short_name,route_long_name,route_type\nR,a,b,3\n")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.load_timetable(wh, gtfs)
    for bad in ("route_id,route_short_name,route_long_name,route_type\nR,a,b,three\n",
                "route_id,route_short_name,route_long_name,route_type\nR,a,b,3\nR,c,d,3\n",
                "route_id,route_short_name,route_type\nR,a,3\n"):
        _write(gtfs, "routes.txt", bad)
        report, skipped = jobs.load_timetable(wh, gtfs)
        assert report.count() == 0 and "gtfs_routes" in skipped
        assert [tuple(r) for r in wh.table("gtfs_routes").collect()] == [("R", "a", "b", 3)]
