"""Operators on small hand-built tables, checked against brute-force answers."""

import math
import random

from pyspark.sql import functions as F

from hirescope.functions.terms import find_skills
from hirescope.operators.distribution import histogram
from hirescope.operators.ranking import sorted_codes, top_k_per_group
from hirescope.operators.text_mining import (gram_docs, gram_vocabulary, pair_counts, skill_docs, skill_docs_by_join,
                                             tfidf_term_scores, top_pairs)
from hirescope.operators.trend import linear_forecast, trailing_mean

TAXONOMY = {"python": "Python", "c++": "C++", "c#": "C#", "r": "R", "nosql": "NoSQL", "sql": "SQL",
            "power bi": "Power BI", "java": "Java", "javascript": "JavaScript", "node.js": "Node.js"}


def skills_of(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(find_skills(F.col("t"), TAXONOMY)).collect()]


def test_skill_matching_rules(spark):
    got = skills_of(spark, [
        "Python, C++ dev; c++11; R&D; nosql",
        "",
        None,
        "JavaScript and Java; node.js; power  bi; power bi",
        "pythonic sqlite c#8",
        "PYTHON",
    ])
    assert got == [
        ["C++", "NoSQL", "Python", "R"],
        [],
        [],
        ["Java", "JavaScript", "Node.js", "Power BI"],
        ["C#"],
        ["Python"],
    ]


def test_skill_matching_equals_term_by_term_search(spark):
    import re
    word = r"[^\W]"
    rng = random.Random(7)
    pieces = ["python", "c++", "c#", "r", "sql", "nosql", "java", "javascript", "node.js", "power bi", "x", "_",
              "11", " ", ",", ".", "-", "é"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(300)]

    def brute(text):
        found = set()
        low = text.lower()
        for term, skill in TAXONOMY.items():
            before = rf"(?<!{word})" if re.match(word, term[0]) else rf"(?<={word})"
            after = rf"(?!{word})" if re.match(word, term[-1]) else rf"(?={word})"
            if re.search(before + re.escape(term) + after, low):
                found.add(skill)
        return sorted(found)

    assert skills_of(spark, texts) == [brute(t) for t in texts]


def test_pairs_count_documents(spark):
    docs = spark.createDataFrame([(1, ["A", "B", "C"]), (2, ["A", "B"]), (3, ["C"])], "id int, skills array<string>")
    got = {(r.skill_a, r.skill_b): r["count"] for r in pair_counts(docs).collect()}
    assert got == {("A", "B"): 2, ("A", "C"): 1, ("B", "C"): 1}


def test_tfidf_hand_computed(spark):
    docs = spark.createDataFrame([("1", "python sql"), ("2", "python")], "id string, text string")
    grams = gram_docs(docs, "id", "text", ["the"])
    got = {r.skill: (r.tfidf_score, r.mentions) for r in tfidf_term_scores(grams, "id", {"python": "Python", "sql": "SQL"}).collect()}
    assert got == {"Python": (0.789869, 2), "SQL": (0.407401, 1)}


def test_grams_drop_stop_words_before_pairs(spark):
    docs = spark.createDataFrame([("1", "Machine and Learning, a b c++")], "id string, text string")
    grams = gram_docs(docs, "id", "text", ["and"]).first().grams
    assert grams == ["machine", "learning", "machine learning"]


def test_vocabulary_counts_plain_grams(spark):
    docs = spark.createDataFrame([("1", "sql sql java"), ("2", "java"), ("3", None)], "id string, text string")
    found = gram_vocabulary(gram_docs(docs, "id", "text", []), 3)
    assert [(r.term, r.total, r.df) for r in found.collect()] == [("java", 2, 2), ("sql", 2, 1), ("sql java", 1, 1)]
    # No gram is wrapped in a struct of its own, which took longer than all the rest.
    assert "transform(" not in found._jdf.queryExecution().toString()


def test_forecast_and_rolling(spark):
    monthly = spark.createDataFrame([("2024-01", 1), ("2024-02", 3), ("2024-04", 4)], "month string, count bigint")
    rows = {(r.kind, r.step): (r.month, r.value) for r in linear_forecast(monthly, 12, 3).collect()}
    assert rows[("forecast", 3)] == ("2024-05", 5)
    assert rows[("forecast", 4)] == ("2024-06", 7)
    assert rows[("forecast", 5)] == ("2024-07", 8)
    series = spark.createDataFrame([("2024-01", 3), ("2024-02", 6), ("2024-03", 9), ("2024-05", 12)],
                                   "month string, count bigint")
    rolled = [r.rolling for r in trailing_mean(series).orderBy("month").collect()]
    assert rolled == [3.0, 4.5, 6.0, 9.0]


def test_forecast_needs_two_months(spark):
    monthly = spark.createDataFrame([("2024-01", 5)], "month string, count bigint")
    values = [r.value for r in linear_forecast(monthly).filter("kind = 'forecast'").collect()]
    assert values == [None, None, None]


def test_histogram_edges(spark):
    values = spark.createDataFrame([(0.0,), (2.0,), (4.0,), (10.0,)], "v double")
    counts = [r["count"] for r in histogram(values, "v", 5).orderBy("bin").collect()]
    assert counts == [1, 1, 1, 0, 1]
    same = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    rows = histogram(same, "v", 50).filter("count > 0").collect()
    assert [(r.bin, r["count"]) for r in rows] == [(25, 2)]


def test_top_k_per_group_with_a_dominant_group(spark):
    rng = random.Random(3)
    rows = [("big", f"c{i:04d}", rng.randint(1, 50)) for i in range(3000)]
    rows += [("small", f"s{i}", rng.randint(1, 5)) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, item string, n bigint")
    got = top_k_per_group(df, ["g"], "item", [F.desc("n"), F.asc("item")], 10, buckets=16)
    result = {(r.g, r["rank"]): (r.item, r.n) for r in got.collect()}
    for group in ("big", "small"):
        expect = sorted([r for r in rows if r[0] == group], key=lambda r: (-r[2], r[1]))[:10]
        assert [result[(group, i + 1)] for i in range(len(expect))] == [(r[1], r[2]) for r in expect]
    assert len(result) == 17


def test_skill_docs_keeps_columns(spark):
    df = spark.createDataFrame([("1", "python", 10.0)], "id string, d string, pay double")
    row = skill_docs(df, "id", "d", TAXONOMY, keep=["pay"]).first()
    assert (row.skills, row.pay) == (["Python"], 10.0)
    assert math.isclose(row.pay, 10.0)


def test_json_records_scrub_non_finite(spark):
    from hirescope.sources.sinks import json_records
    df = spark.createDataFrame([(1, float("nan"), 2.5), (2, float("inf"), None)], "id int, a double, b double")
    got = [r.json for r in json_records(df).orderBy("json").collect()]
    assert got == ['{"id":1,"b":2.5}', '{"id":2}']


def test_join_matcher_equals_pattern_matcher(spark, sf001):
    from hirescope.operators.text_mining import skill_docs_by_join
    from hirescope.plans.silver import postings
    from hirescope.sources.feed import read_table
    from hirescope.sources.lookups import skill_map
    p = postings(spark, sf001).select("job_id", "description")
    table = read_table(spark, sf001, "skill_terms")
    by_pattern = skill_docs(p, "job_id", "description", skill_map(table))
    by_join = skill_docs_by_join(p, "job_id", "description", table)
    assert by_pattern.exceptAll(by_join).count() == 0 and by_join.exceptAll(by_pattern).count() == 0


def test_join_matcher_on_awkward_text(spark):
    from hirescope.operators.text_mining import skill_docs_by_join
    table = spark.createDataFrame(list(TAXONOMY.items()), "term string, skill string")
    texts = ["Python, C++ dev; c++11; R&D; nosql", "", None, "JavaScript and Java; node.js; power  bi; power bi",
             "pythonic sqlite c#8", "c+++x c++ 11"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.skills for r in skill_docs_by_join(df, "i", "t", table).orderBy("i").collect()]
    assert got == skills_of(spark, texts)


def test_tfidf_join_path_equals_mapping_path(spark, sf001):
    from hirescope.plans.silver import postings
    from hirescope.sources.feed import read_table
    from hirescope.sources.lookups import read_stop_words, skill_map
    table = read_table(spark, sf001, "skill_terms")
    docs = gram_docs(postings(spark, sf001), "job_id", "description", read_stop_words(spark, sf001))
    a = tfidf_term_scores(docs, "job_id", skill_map(table))
    b = tfidf_term_scores(docs, "job_id", table)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    small = spark.createDataFrame([("1", "python sql"), ("2", "python")], "id string, text string")
    terms = spark.createDataFrame([("python", "Python"), ("sql", "SQL")], "term string, skill string")
    got = {r.skill: (r.tfidf_score, r.mentions)
           for r in tfidf_term_scores(gram_docs(small, "id", "text", ["the"]), "id", terms).collect()}
    assert got == {"Python": (0.789869, 2), "SQL": (0.407401, 1)}


def test_dedup_combines_before_the_shuffle(spark, sf0001, capsys):
    from hirescope.operators.dedup import dedup_postings
    from hirescope.sources.feed import postings_raw
    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "-1")  # as for tables too large to broadcast
    try:
        survivors, _ = dedup_postings(postings_raw(spark, sf0001))
        survivors.explain("formatted")
    finally:
        spark.conf.unset(limit)
    plan = capsys.readouterr().out
    nodes = [node for node in plan.split("\n\n") if "Input [" in node]
    exchanges = [node for node in nodes if ") Exchange" in node]
    # Each keep-first step aggregates on both sides of its exchange and uses no window.
    assert sum(") SortAggregate" in node or ") HashAggregate" in node for node in nodes) >= 4
    assert not any(") Window" in node for node in nodes)
    # Two exchanges for the keys, one for the chosen places, and a single one for the whole rows.
    assert len(exchanges) == 4
    assert sum("description" in node for node in exchanges) == 1


def test_shorter_terms_count_where_a_longer_one_is_found(spark):
    terms = {"machine": "Machines", "machine learning": "ML", "learning": "Learning", "c": "C", "c++": "C++", "mach": "M"}
    texts = [("machine learning role",), ("a machine",), ("machinery",), ("c++x and c",), (None,)]
    docs = spark.createDataFrame([(i, t) for i, (t,) in enumerate(texts)], "id int, text string")
    want = {0: ["Learning", "ML", "Machines"], 1: ["Machines"], 2: [], 3: ["C", "C++"], 4: []}
    found = docs.select("id", find_skills(F.col("text"), terms).alias("skills"))
    assert {r.id: r.skills for r in found.collect()} == want
    table = spark.createDataFrame(list(terms.items()), "term string, skill string")
    joined = skill_docs_by_join(docs, "id", "text", table).select("id", "skills")
    assert {r.id: r.skills or [] for r in joined.collect()} == want


def test_codes_have_no_gaps_when_exchanges_are_not_reused(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(200_000).select(F.lit("a").alias("g"), F.hex(F.xxhash64("id")).alias("v"))
        codes = sorted_codes(rows, "g", "v").agg(F.min("code"), F.max("code"), F.count_distinct("code")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert tuple(codes) == (0, 199_999, 200_000)


def test_pruned_pairs_hold_the_most_frequent_ones(spark):
    docs = spark.range(3_000).selectExpr(
        "id", "array_sort(array_distinct(transform(sequence(1, 6), i -> 's' || cast(pow(pmod(xxhash64(id, i), 1000) / 1000, 3) * 300 as int)))) skills")
    order = [F.desc("count"), F.asc("skill_a"), F.asc("skill_b")]
    want = pair_counts(docs).orderBy(*order).limit(10).collect()
    for first in (5, 40, 1_000):
        assert top_pairs(docs, 10, first).orderBy(*order).limit(10).collect() == want
    assert top_pairs(docs, 10, 40).count() < pair_counts(docs).count() / 10
