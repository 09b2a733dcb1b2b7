"""Lines that are almost JSON objects, made up for the test, and keys at any depth."""

import json
from collections import Counter

from ravelin.plans import shop, wine
from ravelin.plans.monitor import parse_monitor_lines
from ravelin.session import read_table
from ravelin.sources.json_records import key_census, parse_objects
from ravelin.streaming.edits import diff_id

ALMOST = ['{"id":1} trailing', '{"id":2}{"id":3}', '{"id":4},{"id":5}', '{"id":6}] x', "[1]", "7", "", '{"id":8', '{"a":NaN}']


def test_only_single_objects_count(spark):
    good = ['{"id":9}', ' {"id":1,"id":9}\t', '{}']
    parsed = parse_objects(spark.createDataFrame([(x,) for x in ALMOST + good], "line string"))
    assert [r.line for r in parsed.where("_v is not null").select("line").collect()] == good
    assert parsed.selectExpr("max(variant_get(_v, '$.id', 'int'))").first()[0] == 9


def test_monitor_lines_hold_one_object(spark):
    bodies = ALMOST[:4] + ['{"topic":"t","offset":1}', '{"topic":"t","offset":"x","partition":2}']
    lines = spark.createDataFrame([("2025-01-01 00:00:00,000\tINFO\ta\tb\t" + b,) for b in bodies], "line string")
    assert [(r.topic, r.partition, r.offset) for r in parse_monitor_lines(lines).collect()] == [("t", None, 1), ("t", 2, None)]


def test_diff_ids_end_where_the_digits_end(spark):
    urls = spark.createDataFrame([("x?diff=12",), ("x?diff=12\n",), ("x?diff=12&a",)], "url string")
    assert [r[0] for r in urls.select(diff_id(urls.url)).collect()] == [12, None, 12]


def plain_census(lines):
    def walk(path, value, found):
        for key, inner in value.items() if isinstance(value, dict) else ((None, v) for v in value):
            own = f"{path}[]" if key is None else f"{path}.{key}" if path else key
            kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(inner), "number")
            found.add((own, kind))
            if kind in ("object", "array"):
                walk(own, inner, found)
        return found

    counts = Counter()
    for line in lines:
        try:
            value = json.loads(line)
        except json.JSONDecodeError:
            continue
        if isinstance(value, dict):
            counts.update(walk("", value, set()))
    return sorted((*k, n) for k, n in counts.items())


def test_key_census_equals_a_plain_walk(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        lines = [r.line for r in read_table(spark, folder, "wine_reviews_raw").collect() if r.line is not None]
        assert sorted(map(tuple, wine.wine_json_key_census(spark, folder).collect())) == plain_census(lines)
    deep = ['{"a":{"b":[{"c":1},{"c":null},[true,1.5]],"b.c":{}},"a.b":"x"}', '{"a":{"b":[]}}', '{"a":{"b":[[]],"b":"last"}}', "{}", '{"\\u0061":1e3}']
    found = key_census(spark.createDataFrame([(x,) for x in deep], "line string"))
    assert sorted(map(tuple, found.collect())) == plain_census(deep)


def test_sample_does_not_depend_on_file_splits(spark, sf_dir):
    first = sorted(map(tuple, shop.order_line_sample(spark, sf_dir, 0.5).collect()), key=str)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        again = sorted(map(tuple, shop.order_line_sample(spark, sf_dir, 0.5).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = read_table(spark, sf_dir, "purchases").count()
    copies = Counter(Counter(first).values())
    assert first == again and abs(len(first) - 0.5 * rows) < 5 * (0.5 * rows) ** 0.5 and copies[2] > 0.05 * rows
