from ravelin.plans.source_profile import SHOP_EXTRACTS, inferred_types, profile_extracts


def test_extracts_with_quotes_line_breaks_and_empty_text(spark, tmp_path):
    for name, columns in SHOP_EXTRACTS.items():
        (tmp_path / name).mkdir()
        header = ",".join(c.split()[0] for c in columns.split(", "))
        rows = {"categories": '1,,"say ""hi"", twice",0\n1,2," padded ",\n2,2,"two\nlines",0\n3,2,"",5\n4,2,,5\n4,2," padded ",5\n', "shop_orders": "1,2025-01-01T10:00:00.000001,0.0\n1,2025-01-01T10:00:00.000002,-0.0\n"}
        (tmp_path / name / "part-1.csv").write_text(f"{header}\n{rows.get(name, '')}")
    found = {(r.source, r.column_name): tuple(r)[2:] for r in profile_extracts(spark, str(tmp_path)).collect()}
    assert found["categories", "name"] == (6, 1, 4) and found["categories", "parent_id"] == (6, 1, 1)
    assert found["shop_orders", "created"] == (2, 0, 2) and found["shop_orders", "total_price"] == (2, 0, 1)
    assert found["products", "name"] == (0, 0, 0) and len(found) == 25


def test_types_that_the_values_suggest(spark, tmp_path):
    for name, columns in SHOP_EXTRACTS.items():
        (tmp_path / name).mkdir()
        header = ",".join(c.split()[0] for c in columns.split(", "))
        (tmp_path / name / "part-1.csv").write_text(header + "\n" + ("1,x,Tools,0.5\n2,3,Toys,7\n" if name == "categories" else ""))
    found = {r.column_name: (r.declared_type, r.inferred_type) for r in inferred_types(spark, str(tmp_path)).where("source = 'categories'").collect()}
    assert found == {"id": ("bigint", "int"), "parent_id": ("bigint", "string"), "name": ("string", "string"), "position_id": ("bigint", "double")}
