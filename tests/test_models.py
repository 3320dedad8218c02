"""Graph, sketch, fuzzy-match, ordering and model queries against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitlog.operators import graph as G
from visitlog.operators import ordering as O
from visitlog.operators import sketches as K
from visitlog.operators import stats as S
from visitlog.operators import xref as X
from visitlog.operators.forecast import forecast_monthly_tour_visits, monthly_tour_series
from visitlog.operators.graph import pagerank
from visitlog.operators.topics import description_topic_clusters
from visitlog.plans import queries


@pytest.fixture(scope="module")
def visits(spark, sf0001):
    return queries.archive_visits(spark, sf0001)


@pytest.fixture(scope="module")
def pairs(visits):
    rows = visits.select("visitor_last", "visitor_first", "visitee_last", "visitee_first").collect()
    return [(f"[{a}, {b}]", f"[{c}, {d}]") for a, b, c, d in rows]


def _brute_components(pairs):
    nodes = {u for u, _ in pairs} | {v for _, v in pairs if v != "[, ]"}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in pairs:
        if v != "[, ]":
            parent[find(u)] = find(v)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(visits, pairs):
    got = {r.person: (r.component, r.size) for r in G.visit_graph_components(visits).collect()}
    assert got == _brute_components(pairs)


def test_pagerank_matches_dense_solution(visits, pairs):
    nodes = sorted({u for u, _ in pairs} | {v for _, v in pairs if v != "[, ]"})
    index = {n: i for i, n in enumerate(nodes)}
    n, d = len(nodes), 0.85
    w = np.zeros((n, n))
    for u, v in pairs:
        if v != "[, ]":
            w[index[u], index[v]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for u in range(n):
        m[:, u] = w[u] / out[u] if out[u] > 0 else 1.0 / n
    exact = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    got = {r.person: r.rank for r in G.visitee_influence_rank(visits).collect()}
    assert set(got) == set(nodes)
    for name, i in index.items():
        assert abs(got[name] - exact[i]) <= 1e-3 * exact[i]


def test_sketches_within_bounds(spark, sf001):
    visits = queries.archive_visits(spark, sf001)
    exact = visits.select(F.concat("visitor_last", F.lit(", "), "visitor_first")).distinct().count()
    est = K.approx_distinct_visitors(visits).first().visitors_est
    assert abs(est - exact) <= 0.02 * exact
    by_month = {r.year_month: r.visits for r in S.distinct_visitors_by_year_month(visits).collect()}
    by_month_exact = {r.year_month: r.visitors for r in S.distinct_visitors_by_year_month(visits).collect()}
    estimates = {r.year_month: r.visitors_est for r in K.approx_distinct_visitors_by_year_month(visits).collect()}
    assert set(estimates) == set(by_month)
    for key, value in by_month_exact.items():
        assert abs(estimates[key] - value) <= 0.05 * value
    top = K.approx_top_visitees(visits).collect()
    counts = sorted((r.n for r in S.freq_visitee(visits).collect()), reverse=True)
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert len(top) == min(20, len(counts))
    assert min(r.n_est for r in top) >= counts[min(19, len(counts) - 1)]


def _edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_matches_equal_all_pairs_check(spark, sf001):
    lines = queries.contact_lines(spark, sf001)
    visits = queries.archive_visits(spark, sf001)
    contacts = {(r.last, r.first) for r in X.contact_names(lines, ()).where("kept").collect()}
    counts = {}
    for r in visits.select("visitor_last", "visitor_first").collect():
        counts[(r[0], r[1])] = counts.get((r[0], r[1]), 0) + 1
    expected = {
        (f"[{cl}, {cf}]", f"[{vl}, {vf}]", n)
        for cl, cf in contacts
        for (vl, vf), n in counts.items()
        if cl == vl and _edit_distance(cf, vf) == 1
    }
    got = {tuple(r) for r in X.fuzzy_contact_matches(lines, visits).collect()}
    assert got == expected


def test_positions_follow_order_across_partitions(spark):
    # Made-up keys with ties in the count, spread over many partitions.
    rows = [(f"k{i % 97:03d}-{i}", i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "person string, n long").repartition(13)
    got = [(r.pos, r.person, r.n) for r in O.sort_by_count(df, "person").orderBy("pos").collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0].encode("utf-8")))
    assert got == [(i + 1, p, n) for i, (p, n) in enumerate(expected)]


def test_sort_uses_code_points(spark):
    df = spark.createDataFrame([("[smith, ann]",), ("[de, al]",), ("[smith, ann marie]",), ("[de la cruz, al]",)], "person string")
    got = [r.person for r in O.sort_matches(df).orderBy("pos").collect()]
    assert got == ["[de la cruz, al]", "[de, al]", "[smith, ann marie]", "[smith, ann]"]


def test_forecast_covers_next_months(spark, sf001):
    visits = queries.archive_visits(spark, sf001)
    rows = forecast_monthly_tour_visits(visits, horizon=12).orderBy("year_month").collect()
    assert len(rows) == 12
    assert all(r.forecast >= 0 for r in rows)
    months = [r.year_month for r in rows]
    assert len(set(months)) == 12
    last_seen = max(
        r.year_month
        for r in S.freq_tour_by_year_month(visits).collect()
        if r.year_month[:4].isdigit() and r.year_month[5:].isdigit() and 1 <= int(r.year_month[5:]) <= 12
        and 1900 <= int(r.year_month[:4]) < 2200
    )
    assert months[0] > last_seen


def test_topics_cover_every_description(spark, sf001):
    visits = queries.archive_visits(spark, sf001)
    topics = description_topic_clusters(visits, k=4).collect()
    described = visits.where(F.col("description") != "")
    assert sum(r.visits for r in topics) == described.count()
    assert len(topics) == described.select("description").distinct().count()
    assert {r.topic for r in topics} - {None} == {1, 2, 3, 4}


def test_topics_of_known_descriptions(spark):
    # Made-up descriptions: "tour" leads, then "lunch"; the rest form the third topic.
    texts = ["group tour", "school tour", "staff lunch"] * 3 + ["lunch tour", "budget talk", "--", ""]
    visits = spark.createDataFrame([(t,) for t in texts], "description string")
    rows = {r.description: (r.visits, r.topic, r.topic_words) for r in description_topic_clusters(visits, k=3).collect()}
    assert rows == {
        "group tour": (3, 1, ["tour", "group", "school"]),
        "school tour": (3, 1, ["tour", "group", "school"]),
        "lunch tour": (1, 1, ["tour", "group", "school"]),
        "staff lunch": (3, 2, ["lunch", "staff"]),
        "budget talk": (1, 3, ["budget", "talk"]),
        "--": (1, None, None),
    }


def test_stray_date_leaves_forecast_months_alone(spark, sf001):
    visits = queries.archive_visits(spark, sf001)
    stray = visits.where(F.col("description").contains("tour")).limit(1).withColumn("visit_date", F.lit("01/02/2099"))
    months = [r.year_month for r in forecast_monthly_tour_visits(visits).orderBy("year_month").collect()]
    assert months == [r.year_month for r in forecast_monthly_tour_visits(visits.unionByName(stray)).orderBy("year_month").collect()]


def test_unsettled_ranks_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("a", "c", 2)], "src string, dst string, w int")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    with pytest.raises(RuntimeError):
        pagerank(nodes, edges, max_iterations=1)


def test_forecast_beats_recent_average_on_held_out_months(spark, data_root):
    visits = queries.archive_visits(spark, os.path.join(data_root, "sf0.1"))
    series = {r.t: r.n for r in monthly_tour_series(visits).collect()}
    last = max(series)
    cut = last - 12
    held_out = {f"{t // 12:04d}_{t % 12 + 1:02d}": series.get(t, 0) for t in range(cut + 1, last + 1)}
    forecast = {
        r.year_month: r.forecast
        for r in forecast_monthly_tour_visits(visits, 12, until=f"{cut // 12:04d}_{cut % 12 + 1:02d}").collect()
    }
    assert set(forecast) == set(held_out)
    recent = sum(series.get(t, 0) for t in range(cut - 11, cut + 1)) / 12
    model_error = sum(abs(forecast[k] - v) for k, v in held_out.items())
    baseline_error = sum(abs(recent - v) for v in held_out.values())
    assert model_error < baseline_error
