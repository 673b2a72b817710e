"""Properties: counting laws and independence from input partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.operators import access_log as al
from logtally.operators import counts as ct
from logtally.operators import ordering as od
from logtally.operators.corpus import word_count
from test_fields import java_split

alphabet = st.sampled_from(["a", "b", "B", " ", "\t", "\x0b", "é", ",", " "])
line_lists = st.lists(st.text(alphabet=alphabet, max_size=10), min_size=1, max_size=30)


@settings(max_examples=25, deadline=None)
@given(line_lists, st.integers(min_value=1, max_value=5))
def test_word_count_law_and_partitioning(spark, lines, parts):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    one = {(r.word, r.cnt) for r in word_count(df.coalesce(1)).collect()}
    many = {(r.word, r.cnt) for r in word_count(df.repartition(parts)).collect()}
    assert one == many
    assert sum(c for _, c in one) == sum(len(java_split(s)) for s in lines)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["al", "bo", "", "Al"]),
                          st.sampled_from(["login", "Login", "view"])), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=4))
def test_leaderboard_is_a_sorted_permutation_of_counts(spark, pairs, parts):
    lines = [f"{u}\t{a}" for u, a in pairs]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    counts = ct.action_counts(al.project_fields(df.repartition(parts), on_malformed="skip"))
    ranked = sorted(od.attach_positions(od.sort_counts_desc(counts)).collect(), key=lambda r: r.pos)
    want = {}
    for u, a in pairs:
        if a == "login":
            want[u] = want.get(u, 0) + 1
    assert {(r.user_name, r.cnt) for r in ranked} == set(want.items())
    keys = [(-r.cnt, r.user_name.encode()) for r in ranked]
    assert keys == sorted(keys)
    assert [r.pos for r in ranked] == list(range(1, len(ranked) + 1))
