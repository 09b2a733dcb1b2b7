import pytest

from ravelin.plans import wine
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("job,sql", [(wine.wine_review_records, wine.WINE_REVIEW_RECORDS_SQL),
                                     (wine.wine_review_render, wine.WINE_REVIEW_RENDER_SQL)])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, d), sql, d)


def test_decode_edge_cases(spark):
    # Invented review lines: quoted price, non-numeric points, nested id, cut-off and empty lines.
    lines = [
        '{"id": 1, "points": 85, "price": "38.5", "country": "Ros\\u00e9", "taster": {"id": 9}}',
        '  {"id": 2, "points": "n/a", "price": 1250.5, "title": 7}\t',
        '{"id": 3.5, "points": 80.0, "price": "cheap"}',
        '{"id": 4, "price": 10',
        '',
        '[1, 2]',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    recs, rejects = wine.decode_reviews(df)
    got = [tuple(r) for r in recs.collect()]
    assert got == [
        (1, 85, 38.5, "Rosé", None, None, None),
        (2, None, 1250.5, None, None, None, None),
        (None, None, None, None, None, None, None),
    ]
    assert rejects.count() == 3
    text = [r["line"] for r in wine.render_reviews(recs).collect()]
    assert text[0] == "WinePosition(1,85,38.5,Rosé,None,None,None)"
    assert text[1] == "WinePosition(2,None,1250.5,None,None,None,None)"


def test_text_files_with_reject_output(spark, odd_dir, tmp_path):
    from ravelin.session import read_table
    from ravelin.sources.nested_text import read_lines, write_lines

    write_lines(read_table(spark, odd_dir, "wine_reviews_raw"), "line", str(tmp_path / "in"))
    records = wine.load_review_files(spark, str(tmp_path / "in"), str(tmp_path / "rejects"))
    assert_same_rows(records, wine.WINE_REVIEW_RECORDS_SQL, odd_dir)
    rejects = read_lines(spark, str(tmp_path / "rejects"))
    assert rejects.count() + records.count() == read_table(spark, odd_dir, "wine_reviews_raw").count()


def test_decode_against_python_json(spark):
    import json
    import random
    import re

    rnd = random.Random(11)
    values = [None, 0, 7, -3, 2 ** 40, 2 ** 70, 1.5, 38.0, "12.25", "n/a", "", "Rosé", True, [1], {"id": 3}]
    lines = []
    for _ in range(500):
        obj = {k: rnd.choice(values) for k in ["id", "points", "price", "country", "variety", "title", "winery"]
               if rnd.random() < 0.8}
        text = json.dumps(obj, ensure_ascii=rnd.random() < 0.5)
        r = rnd.random()
        lines.append(text[: len(text) // 2] if r < 0.05 else ("  " + text + "\t" if r < 0.1 else text))
    lines += ["", "[1, 2]", "null", "\"text\""]

    def expect(line):
        try:
            obj = json.loads(line.strip())
        except ValueError:
            return None
        if not isinstance(obj, dict):
            return None

        def integral(v, bits):
            return v if isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

        def price(v):
            if isinstance(v, bool):
                return None
            if isinstance(v, (int, float)):
                return float(v)
            if isinstance(v, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
                return float(v)
            return None

        def text(v):
            return v if isinstance(v, str) else None

        return (integral(obj.get("id"), 64), integral(obj.get("points"), 32), price(obj.get("price")),
                text(obj.get("country")), text(obj.get("variety")), text(obj.get("title")), text(obj.get("winery")))

    expected = sorted((e for e in map(expect, lines) if e is not None), key=repr)
    records, rejects = wine.decode_reviews(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = sorted((tuple(r) for r in records.collect()), key=repr)
    assert got == expected
    assert rejects.count() == len(lines) - len(expected)
