"""The message and hashtag parsers against plain-Python versions on generated input."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from feedworks.plans import meters

CTL = "".join(chr(i) for i in range(33))


def py_parse(value):
    parts = value.split(",")
    f = [p.strip(CTL) for p in parts]
    customer = f[0] if f and f[0] != "" else None
    ts = None
    if len(f) > 1:
        t = re.sub(r" (AM|PM)$", "", f[1])
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", t)
        if m:
            d, mo, y, h, mi = map(int, m.groups())
            try:
                ts = dt.datetime(y, mo, d, h, mi)
            except ValueError:
                ts = None
    kwh = None
    if len(f) > 2 and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", f[2]):
        kwh = float(f[2])
    return customer, ts, kwh


field = st.one_of(
    st.sampled_from(["C1", " C2 ", "", "\tC3\r", "n/a", "junk"]),
    st.builds(
        lambda d, m, y, h, mi, s, pad: f"{pad}{d}/{m}/{y} {h}:{mi:02d}{s}{pad}",
        st.integers(0, 32), st.integers(0, 13), st.sampled_from([2025, 2026, 999, 12026]), st.integers(0, 25),
        st.integers(0, 61), st.sampled_from(["", " AM", " PM", "PM"]), st.sampled_from(["", " ", "\r"]),
    ),
    st.builds(lambda a, b: f"{a}.{b}", st.integers(0, 999), st.integers(0, 999)),
    st.text(alphabet="0123456789.,-+ e", max_size=6),
    st.text(alphabet="0123456789/: abAPM", max_size=20),
)
message = st.lists(field, min_size=0, max_size=5).map(",".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(message, min_size=1, max_size=30))
def test_message_parser_matches_python(spark, values):
    rows = [(i, 0, i, dt.datetime(2026, 1, 1), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_id bigint, partition int, offset bigint, arrival_ts timestamp, value string")
    got = {r.msg_id: (r.customer_id, r.reading_ts, r.kwh) for r in meters.parse_readings(df).collect()}
    for i, v in enumerate(values):
        want = py_parse(v)
        c, t, k = got[i]
        assert (c, t, k) == want, (v, got[i], want)


word = st.text(alphabet="abcXYZé日_1#!. ", min_size=0, max_size=12)
