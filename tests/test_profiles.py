import json

import pytest

from feedworks.functions.json_check import SchemaError, check_schema
from feedworks.plans import profiles


def _validate(spark, docs):
    df = spark.createDataFrame(list(enumerate(docs)), "customer_id bigint, profile string").selectExpr(
        "customer_id", "profile", "'x' as location"
    )
    return {r.customer_id: (r.is_valid, list(r.errors)) for r in profiles.profile_json_validation(df).collect()}


def test_profile_shapes(spark):
    docs = [
        '{"address":{"city":"Łódź","streetAddress":"1 Mill Lane"},"age":28}',
        '{"age":28.5,"geo":[1,2]}',
        '"just text"',
        "{}",
        '{"age":"28"}',
        '{"age":null}',
        '{"address":{"city":12}}',
        "[1,2]",
        '{"address":{"city":"a"}',
        '{"a":1,"a":2}',
        "{} x",
        None,
        "null",
        '{"address":"street"}',
        ' {"age": 1} ',
        '{"x":{"a":1,"a":2}}',
    ]
    got = _validate(spark, docs)
    valid = {i for i, (ok, errs) in got.items() if ok}
    assert valid == {0, 1, 2, 3, 14}
    for i, (ok, errs) in got.items():
        assert ok == (len(errs) == 0)


def test_unsupported_keywords_and_references_are_rejected():
    with pytest.raises(SchemaError):
        check_schema({"type": "object", "minimum": 3})
    with pytest.raises(SchemaError):
        check_schema({"properties": {"a": {"$ref": "http://example.com/remote.json"}}})
    with pytest.raises(SchemaError):
        check_schema({"$ref": "a"}, {"a": {"properties": {"x": {"$ref": "a"}}}})
    check_schema({"properties": {"a": {"$ref": "local"}}}, {"local": {"type": "string"}})


def test_references_resolve_from_the_given_map(spark):
    schema = {"type": "object", "properties": {"address": {"$ref": "addr"}}, "required": ["address"]}
    refs = {"addr": {"type": "object", "properties": {"city": {"type": "string"}}}}
    df = spark.createDataFrame(
        [(1, '{"address":{"city":"x"}}'), (2, '{"address":{"city":1}}'), (3, "{}")], "customer_id bigint, profile string"
    )
    got = {r.customer_id: r.is_valid for r in profiles.profile_json_validation(df, schema, refs).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_items_apply_to_every_element(spark):
    schema = {"type": "array", "items": {"type": "integer"}}
    df = spark.createDataFrame([(1, "[1,2,3]"), (2, '[1,"2"]'), (3, "[]")], "customer_id bigint, profile string")
    got = {r.customer_id: r.is_valid for r in profiles.profile_json_validation(df, schema).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_fields_agree_with_python_json(spark, odd_dir):
    from feedworks.sources import tables

    shoppers = tables.load(spark, odd_dir, "shoppers")
    got = {r.customer_id: r for r in profiles.run_shopper_profile_fields(spark, odd_dir).collect()}
    valid = {r.customer_id: r.is_valid for r in profiles.run_profile_json_validation(spark, odd_dir).collect()}
    assert len(valid) == shoppers.count()

    def py_valid(s):
        if s is None:
            return None

        def hook(pairs):
            keys = [k for k, _ in pairs]
            if len(keys) != len(set(keys)):
                raise ValueError
            return dict(pairs)

        try:
            d = json.loads(s, object_pairs_hook=hook)
        except ValueError:
            return None
        if isinstance(d, str):
            return ("str", d)
        if not isinstance(d, dict):
            return None
        a = d.get("address", {}) if "address" in d else {}
        if "address" in d and not isinstance(a, dict):
            return None
        for k in ("city", "streetAddress"):
            if k in a and not isinstance(a[k], str):
                return None
        if "age" in d and (isinstance(d["age"], bool) or not isinstance(d["age"], (int, float))):
            return None
        return ("obj", d)

    for r in shoppers.collect():
        want = py_valid(r.profile)
        assert valid[r.customer_id] == (want is not None), (r.customer_id, r.profile)
        if want is not None and want[0] == "obj":
            d = want[1]
            row = got[r.customer_id]
            assert row.city == d.get("address", {}).get("city")
            assert (row.age is None and "age" not in d) or row.age == pytest.approx(float(d["age"]))
        else:
            assert r.customer_id not in got
