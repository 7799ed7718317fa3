"""Reconciliation and side-file rules against plain-Python versions on generated data."""

from hypothesis import given, settings
from hypothesis import strategies as st

from feedworks.operators.reconcile import Rule, reconcile
from feedworks.plans import feeds

side = st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(-3, 3))), max_size=15)


def py_recon(left, right, tol):
    out = {}
    keys = {k for k, _ in left} | {k for k, _ in right}
    for k in keys:
        lv = [v for kk, v in left if kk == k]
        rv = [v for kk, v in right if kk == k]
        if len(lv) > 1 or len(rv) > 1:
            out[k] = ("duplicate", None, None)
        elif not rv:
            out[k] = ("left_only", lv[0], None)
        elif not lv:
            out[k] = ("right_only", None, rv[0])
        else:
            a, b = lv[0], rv[0]
            same = (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= tol)
            out[k] = ("match" if same else "break", a, b)
    return out


@settings(max_examples=20, deadline=None)
@given(side, side, st.integers(0, 2))
def test_reconcile_matches_python(spark, left, right, tol):
    l = spark.createDataFrame(left, "k int, amount int")
    r = spark.createDataFrame(right, "k int, amount int")
    rule = Rule.from_config({"matchingKey": "k", "reconKey": "amount", "tolerance": {"amount": tol}})
    got = {row.k: (row.status, row.left_amount, row.right_amount) for row in reconcile(l, r, rule).collect()}
    assert got == py_recon(left, right, tol)


line = st.one_of(
    st.builds(lambda k, v: f"{k}={v}", st.sampled_from(["date", "Date", "LOCATION", "location", "filetype", "x", ""]),
              st.text(alphabet="ab=1 ", max_size=4)),
    st.sampled_from(["", "no equals", "=", "=="]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a.zip", "b.zip"]), st.sampled_from(["env.txt", "envelope/r.txt", "data.txt"]),
                          line), max_size=25))
def test_side_file_rules_match_python(spark, rows):
    numbered = [(f, e, i + 1, l) for i, (f, e, l) in enumerate(rows)]
    df = spark.createDataFrame(numbered or [("a.zip", "x", 1, "")], "file string, entry string, line_no int, line string")
    got = {(r.file, r.key): r.value for r in feeds.properties_scan(df).collect()}
    want = {}
    for f, e, n, l in numbered:
        if e == "env.txt" and "=" in l:
            k, v = l.split("=", 1)
            if k.lower() in ("date", "location", "filetype"):
                want[(f, k.lower())] = v
    assert got == want
    kv = {r.key: (r.joined, r.n, list(r["values"])) for r in feeds.env_key_values(df).collect()}
    expect = {}
    for f, e, n, l in sorted(numbered, key=lambda x: (x[0], x[1], x[2])):
        if e.startswith("env") and "=" in l:
            k, v = l.split("=", 1)
            j, c, vals = expect.get(k, ("", 0, set()))
            expect[k] = (j + v, c + 1, vals | {v})
    assert kv == {k: (j, c, sorted(vals)) for k, (j, c, vals) in expect.items()}
