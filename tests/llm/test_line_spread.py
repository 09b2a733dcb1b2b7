"""Boilerplate lines against plain sets of sites."""

from collections import defaultdict

from pyspark.sql import functions as F

from ravelin.llm.line_spread import ADDED, drop_boilerplate_lines, lines_on_many_sites
from tests.llm.helpers import by_id, documents

LINES = [f"line on {n} sites" for n in (1, 8, 9, 10, 11, 12, 40)]


def test_lines_go_by_number_of_sites(spark):
    texts, sources = [], []
    for site in range(40):
        own = [line for line in LINES if site < int(line.split()[2])]
        texts.append("\n".join([f"own {site}", *own, "", f"  {own[-1]} ", own[0]]))
        sources.append(f"s{site}" if site else None)
    texts += ["\n".join(LINES[:2]) + "\n", None, ""]  # many documents of one site are one site
    sources += ["s39"] * 3
    sites = defaultdict(set)
    for text, source in zip(texts, sources):
        for line in (text or "").split("\n"):
            sites[line.strip()].add(source)
    got = by_id(drop_boilerplate_lines(documents(spark, texts, sources)))
    for i, text in enumerate(texts, 1):
        lines = (text or "").split("\n")
        kept = [x for x in lines if not x.strip() or len(sites[x.strip()]) < 10]
        assert got[i].text == (None if text is None else "\n".join(kept))
        assert (got[i].n_lines, got[i].n_removed) == (sum(bool(x.strip()) for x in lines), len(lines) - len(kept))


def test_limit_is_exact_for_many_sites(spark):
    rows = spark.range(1000).selectExpr("explode(sequence(1, 200)) as key", "id as site").where("site < 900 + key")
    got = {r.key for r in lines_on_many_sites(rows.selectExpr("cast(key as long) key", "site"), 1000).collect()}
    assert got == set(range(100, 201))


def test_repeated_rows_clashing_columns_and_no_rows(spark):
    docs = documents(spark, ["same"] * 10, [str(i) for i in range(10)]).withColumns({"boilerplate": F.lit("own"), "n_lines": F.lit("own")})
    out = drop_boilerplate_lines(docs.union(docs))
    assert out.columns == [*[c for c in docs.columns if c != "n_lines"], *ADDED]
    assert {(r.text, r.n_removed, r.boilerplate) for r in out.collect()} == {("", 1, "own")} and out.count() == 20
    assert drop_boilerplate_lines(docs.limit(0)).count() == 0
