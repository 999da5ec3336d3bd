from __future__ import annotations

from panelkit.plans import profiles, profiles_sql
from tests.oracle import assert_same_rows


def test_friends_by_age_matches_reference_sql(spark, odd):
    assert_same_rows(profiles.friends_by_age(spark, odd), profiles_sql.FRIENDS_BY_AGE_SQL, odd)


def test_friends_worked_case(spark, tmp_path):
    # Made-up people for the worked case; person 4 is listed twice.
    rows = [(1, "a", 33, 5), (2, "b", 33, 2), (3, "c", 40, 10), (4, "d", 40, None), (4, "d", 40, None),
            (5, "e", None, 7)]
    df = spark.createDataFrame(rows, "person_id bigint, name string, age int, num_friends int")
    df.write.parquet(str(tmp_path / "profiles.parquet"))
    got = {r.age: (r.total_friends, r.people, r.mean_friends)
           for r in profiles.friends_by_age(spark, str(tmp_path)).collect()}
    assert got == {33: (7, 2, 3.5), 40: (10, 1, 10.0)}


def test_friends_from_a_text_file(spark, tmp_path):
    # Made-up friend records, one listed twice, one without an age.
    lines = ["1,Ann,33,5", "2,Bo,33,2", "3,Cy,40,10", "4,Di,40,", "4,Di,40,", "5,Ed,,7"]
    (tmp_path / "friends.csv").write_text("\n".join(lines) + "\n")
    got = {r.age: (r.total_friends, r.people, r.mean_friends)
           for r in profiles.friends_by_age_from_file(spark, str(tmp_path / "friends.csv")).collect()}
    assert got == {33: (7, 2, 3.5), 40: (10, 1, 10.0)}
