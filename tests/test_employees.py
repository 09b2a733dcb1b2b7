from ravelin.plans import employees as emp
from tests.helpers import normalized

# Invented lines in the nested layout, including a repeated map key, a bad age and score,
# an empty collection, a short row, a literal '^D' and a real 0x04 delimiter.
LINES = [
    "Ann|100|Toronto,Ottawa|Female,30|Python:80,SQL:70,Python:90|Product:Lead\x04Manager,HR:Intern",
    " Bob |x||Male,abc|SQL:zz|Product:A^DB",
    "Cid|102|Montreal",
    "Dee|103|a,,b|Female,41|:5|Sales",
    "Eve|104||Female,22||",
]


def frame(spark):
    return spark.createDataFrame([(x,) for x in LINES], "line string")


def test_parse(spark):
    rows = emp.parse_employee_lines(frame(spark)).collect()
    ann, bob, cid, dee, eve = rows
    assert ann["skills_score"] == {"Python": 90, "SQL": 70}
    assert ann["depart_title"]["Product"] == ["Lead", "Manager"]
    assert bob["name"] == " Bob " and bob["employee_id"] is None and bob["work_place"] == []
    assert bob["gender_age"]["gender"] == "Male" and bob["gender_age"]["age"] is None
    assert bob["skills_score"] == {"SQL": None} and bob["depart_title"] == {"Product": ["A^DB"]}
    assert cid["gender_age"] is None and cid["skills_score"] is None and cid["depart_title"] is None
    assert dee["work_place"] == ["a", "", "b"] and dee["skills_score"] == {"": 5}
    assert dee["depart_title"] == {"Sales": None}
    assert eve["skills_score"] == {} and eve["depart_title"] == {}


def test_round_trip(spark, tmp_path):
    parsed = emp.parse_employee_lines(frame(spark))
    back = emp.parse_employee_lines(emp.render_employee_lines(parsed))
    assert normalized(back.collect()) == normalized(parsed.collect())


def test_round_trip_on_table(spark, sf_dir):
    a = emp.employees(spark, sf_dir)
    b = emp.employee_nested_export(spark, sf_dir)
    assert normalized(b.collect()) == normalized(a.collect())


def test_lookup_and_sets(spark, sf_dir):
    look = emp.employee_nested_lookup(spark, sf_dir)
    assert look.columns == ["name", "employee_id", "wp0", "wp3", "gender", "age", "python", "sql",
                            "product_title0", "in_toronto"]
    assert look.count() == emp.employees(spark, sf_dir).count()
    sets = emp.employee_workplace_sets(spark, sf_dir).collect()
    females = emp.employees(spark, sf_dir).where("gender_age.gender = 'Female' AND work_place IS NOT NULL").count()
    assert sum(r["employees"] for r in sets) == females


def test_load_overwrites_table(spark, sf_dir):
    t = emp.employee_nested_load(spark, sf_dir)
    assert t.count() == emp.employees(spark, sf_dir).count()


def test_round_trip_on_generated_rows(spark):
    import random

    rnd = random.Random(7)
    alphabet = "abcXYZ é-_.09 "

    def word(n=6):
        return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, n)))

    rows = []
    for i in range(400):
        wp = None if rnd.random() < 0.1 else [word() for _ in range(rnd.randint(0, 4))]
        ga = None if wp is None or rnd.random() < 0.1 else (word(), rnd.choice([None, rnd.randint(0, 99)]))
        skills = None if ga is None else {word(4): rnd.choice([None, rnd.randint(-5, 100)]) for _ in range(rnd.randint(0, 4))}
        depts = None if skills is None else {
            word(4): rnd.choice([None, [word() for _ in range(rnd.randint(1, 3))]]) for _ in range(rnd.randint(0, 3))}
        rows.append((word(8), rnd.choice([None, i]), wp, ga, skills, depts))
    schema = ("name string, employee_id bigint, work_place array<string>, gender_age struct<gender:string,age:int>, "
              "skills_score map<string,int>, depart_title map<string,array<string>>")
    df = spark.createDataFrame(rows, schema)
    # An empty array written as '' reads back as an empty array; ['' ] cannot be told apart.
    df = df.where("work_place IS NULL OR NOT (size(work_place) = 1 AND work_place[0] = '')")
    back = emp.parse_employee_lines(emp.render_employee_lines(df))
    assert normalized(back.collect()) == normalized(df.collect())


def test_round_trip_on_odd_table(spark, odd_dir):
    a = emp.employees(spark, odd_dir)
    b = emp.employee_nested_export(spark, odd_dir)
    assert normalized(b.collect()) == normalized(a.collect())
    assert emp.employee_nested_lookup(spark, odd_dir).count() == a.count()
