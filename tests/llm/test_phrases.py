"""Phrase mining against brute force, on texts made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from visitlog import runtime
from visitlog.llm import phrases


def _texts() -> list[tuple[str | None, str | None]]:
    pick = random.Random(4)
    words = ["New", "york", "city", "of", "the", "é", "a\x85b", "x", "in", "at"]
    found = []
    for i in range(300):
        text = [pick.choice(words) for _ in range(pick.randint(0, 40))]
        if i % 3 == 0:
            text += ["new", "York", "city", "hall", "steps", "down"]
        found.append((pick.choice(["en", "en", "fr", None]), "".join(w + pick.choice([" ", " ", "\t", "  ", ", ", ".", "\n"]) for w in text)))
    return [*found, ("en", None), ("de", ""), ("de", "alone"), ("en", "new york " * 3_000)]


def _mined(rows: list[tuple[str | None, str | None]], least: int, best: int) -> set[tuple]:
    counts, sizes = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    chosen = [p for p, a in counts.items() if len(p) > 2 and a >= least]
    absorbed = {(p[0], *p[i:j]) for p in chosen for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and counts[p] >= counts[(p[0], *p[i:j])]}
    found = collections.defaultdict(list)
    for phrase in set(chosen) - absorbed:
        lang, a, n = phrase[0], counts[phrase], sizes[phrase[0]]
        parts = [(counts[phrase[: k + 1]], counts[(lang, *phrase[k + 1 :])]) for k in range(1, len(phrase) - 1)]
        score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
        found[lang].append((-score, -a, " ".join(phrase[1:]).encode(), left, right, n))
    return {(lang, rank, text.decode(), -a, x, y, n, -score) for lang, rows in found.items() for rank, (score, a, text, x, y, n) in enumerate(sorted(rows)[:best], 1)}


@pytest.mark.parametrize("shards", [1, 3])
def test_phrases_match_brute_force(spark, monkeypatch, shards):
    rows = _texts()
    table = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(4)
    monkeypatch.setattr(phrases.frequent_phrases, "__defaults__", (5, shards))
    found = {tuple(r) for r in phrases.mine_phrases(table, least=20, best=50).collect()}
    assert found == _mined(rows, 20, 50)
    assert {lang for lang, *_ in found} == {"en", "fr", "und"}


def test_scans_after_the_first_round_read_all_shards(spark, monkeypatch):
    # Made-up texts: no shard alone has enough of any word, so each length waits for the one before.
    table = spark.createDataFrame([("en", f"a b c d e f. {i}") for i in range(40)], "lang string, text string")
    scans, read = [], phrases.read_bitmap
    monkeypatch.setattr(phrases, "read_bitmap", lambda counts: scans.append(1) or read(counts))
    found = {r.phrase: r.n for r in phrases.frequent_phrases(table, least=40, longest=4, shards=3).where("size = 4").collect()}
    assert found == {"a b c d": 40, "b c d e": 40, "c d e f": 40}
    assert len(scans) <= 3 + 4 - 1


def test_rare_phrases_are_never_spelled_out(spark, monkeypatch):
    # Made-up texts: every word is frequent, nearly every pair of words is rare.
    pick = random.Random(8)
    rows = [("en", " ".join(f"w{pick.randrange(60)}" for _ in range(60)) + ". often met") for _ in range(60)]
    kinds, read = [], phrases.read_bitmap
    monkeypatch.setattr(phrases, "read_bitmap", lambda counts: kinds.append({kind for _, kind in counts.dtypes}) or read(counts))
    found = phrases.frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), least=20)
    assert [r.phrase for r in found.where("size > 1").collect()] == ["often met"]
    assert kinds and all(kind == {"bigint"} for kind in kinds)


def test_counts_of_rare_phrases_are_not_kept(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(runtime, "run_folder", lambda _, name: str(tmp_path / name))
    table = spark.createDataFrame(_texts(), "lang string, text string")
    assert phrases.frequent_phrases(table.na.fill("und", ["lang"]).na.fill("", ["text"]), least=20, shards=2).count()
    assert spark.read.parquet(str(tmp_path / "phrases" / "marks*")).agg(F.min("n")).first()[0] >= 10


def test_no_texts_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
