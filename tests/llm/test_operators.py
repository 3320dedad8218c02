"""Each text operator against brute force, on small texts made up for the tests."""

from __future__ import annotations

import collections
import functools
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitlog import runtime
from visitlog.llm import (
    decontamination,
    katz_model,
    packing,
    page_text,
    quality_rules,
    rule_classifier,
    similar_documents,
    substring_dedup,
    suffix_dedup,
    token_counts,
)
from visitlog.llm.queries import read_vocabulary, text_quality_rules

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages, and odd rows."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(400)]
    prose = [[pick.choice(words) for _ in range(pick.randint(30, 250))] for _ in range(30)]
    shared = [pick.choice(words) for _ in range(40)]
    for text in prose[:12]:
        at = pick.randrange(len(text))
        text[at:at] = shared
    near = list(prose[20])
    near[5] = "changed"
    texts: list[str | None] = [" ".join(t) for t in [*prose, prose[3], prose[3], near]]
    odd = [None, "", " \n\t", "one", "Two  words", "<|endoftext|> a<|endoftext|>", "a b " * 60, "x" * 300, "Tab\tand\x0bmore   space\n\n\nend "]
    return texts + odd


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    return list(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # A column that clashes with computed names must do no harm.
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string").repartition(3).cache()


def _empty(docs):
    return docs.where("doc_id < 0")


def test_token_counts_and_packing_match_the_tokenizer(docs, rows):
    vocabulary = read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    counted = token_counts.count_tokens(docs, vocabulary, limit=100).collect()
    assert {r.doc_id: (r.n_tokens, r.over_limit) for r in counted} == {i: (len(x), len(x) > 100) for i, x in ids.items()}
    pieces = packing.pack_documents(docs, vocabulary, capacity=64).collect()
    found = {i: np.full(len(x) + 1, -1) for i, x in ids.items()}
    sequences = collections.defaultdict(list)
    for p in pieces:
        found[p.doc_id][p.start : p.start + p.length] = np.frombuffer(p.ids, dtype="<u4")
        sequences[p.sequence_id].append((p.offset, p.length))
    assert all(found[i].tolist() == [*x, 0] for i, x in ids.items())
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(_empty(docs), vocabulary).count() == 0


def test_repeated_word_windows_are_cut(docs, rows):
    seen, expected = set(), {}
    for i, text in rows:
        words = (text or "").encode().split()
        cut = set()
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            if window in seen:
                cut |= set(range(j, j + 20))
            seen.add(window)
        expected[i] = (len(words), len(cut), [w for j, w in enumerate(words) if j not in cut])
    found = substring_dedup.remove_repeated_passages(docs, min_words=20).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").encode().split()) for r in found} == expected
    assert next(r.text for r in found if rows[r.doc_id][1] is None) is None
    assert substring_dedup.remove_repeated_passages(_empty(docs)).count() == 0


def test_repeated_strings_are_cut(docs, rows):
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        cut = np.zeros(len(data), dtype=bool)
        for j in range(len(data) - 99):
            if data[j : j + 100] in seen:
                cut[j : j + 100] = True
            seen.add(data[j : j + 100])
        expected[i] = (int(cut.sum()), bytes(np.frombuffer(data, np.uint8)[~cut]))
    found = suffix_dedup.remove_repeated_bytes(docs, width=100).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in found} == expected
    assert suffix_dedup.remove_repeated_bytes(_empty(docs)).count() == 0


@pytest.mark.parametrize("width, percent, sampled", [(3, 90, None), (5, 80, None), (5, 80, 16)])
def test_similar_documents_are_grouped(docs, rows, width, percent, sampled):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().translate(LOWER).split()
        sets[i] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = similar_documents.group_similar(docs, width, percent, sampled).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similar_documents.group_similar(_empty(docs)).count() == 0


@pytest.mark.parametrize("block_documents", [1, 4])
def test_groups_larger_than_a_block_stay_whole(spark, monkeypatch, block_documents):
    # Made-up chains: each text shares most words with the next one, far ends share few; plus copies and a text apart.
    monkeypatch.setattr(similar_documents, "BLOCK_DOCUMENTS", block_documents)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[3 * i : 3 * i + 100])) for i in range(20)]
    rows += [(100 + i, rows[0][1] + f" end{i}") for i in range(12)] + [(200, " ".join(words[300:]))]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.component_id for r in similar_documents.group_similar(table, 3, 90).collect()}
    assert found == {i: 200 if i == 200 else 0 for i, _ in rows}


def test_only_common_signatures_make_candidates(spark, rows):
    # Two pairs of copies, each pair in a partition of its own, have nothing in common.
    parts = [spark.createDataFrame([(2 * i, rows[i][1]), (2 * i + 1, rows[i][1])], "id long, text string").coalesce(1) for i in (20, 21)]
    links = similar_documents.candidate_links(parts[0].unionAll(parts[1]), 3, 90).collect()
    assert {(r.src, r.dst) for r in links} == {(41, 40), (43, 42)}


def test_benchmark_items_are_found(spark, docs, rows):
    items = [(1, " ".join(rows[2][1].split()[10:40])), (2, "nowhere to be found in any of these texts"), (3, None), (4, "two WORDS")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, table).collect()}
    two_words = next(i for i, t in rows if t == "Two  words")
    assert {(2, 1), (two_words, 4)} <= found
    assert all(item in (1, 4) for _, item in found)
    assert decontamination.find_items(docs, table, items_per_pass=1).count() == len(found)
    assert decontamination.find_items(docs, table.where("item_id > 9")).count() == 0


def test_rule_statistics_match_brute_force(spark, docs, rows):
    def statistics(text: str) -> tuple[int, int]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        return len(words), len(repeated)

    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    judged = quality_rules.judge_documents(docs, trusted, buckets=512).collect()
    assert {r.doc_id: (r.n_words, r.n_repeat_words) for r in judged} == {i: statistics(t or "") for i, t in rows}
    assert not any(r.kept for r in judged if r.base_failed)
    assert quality_rules.judge_documents(_empty(docs), trusted, buckets=512).count() == 0


def test_every_good_document_counts_as_trusted(spark, tmp_path):
    made = spark.range(20_500).select(F.col("id").alias("doc_id"), F.concat(F.lit("some text number "), "id").alias("text"), F.lit(1).alias("quality"))
    made.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    made.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    # If all documents are trusted, target and corpus have the same counts, so no n-gram speaks for either.
    scores = text_quality_rules(spark, str(tmp_path)).agg(F.count("*"), F.min("score"), F.max("score")).first()
    assert tuple(scores) == (20_500, 0.0, 0.0)


def test_classifier_tells_held_out_documents_apart(spark):
    pick = random.Random(5)
    texts = []
    for i in range(300):
        words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(60)]
        texts.append((i, " ".join(w + "***" if i % 3 == 0 else w for w in words), int(i % 3 != 0)))
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    scored = rule_classifier.score_quality(table.select("doc_id", "text"), table.where("doc_id < 200").select("doc_id", "quality"))
    right = scored.join(table.select("doc_id", "quality"), "doc_id").where("doc_id >= 200 AND (score >= 0.5) = (quality = 1)")
    assert right.count() >= 98
    unlabelled = rule_classifier.score_quality(table.select("doc_id", "text"), table.where("doc_id < 0"))
    assert {r.score for r in unlabelled.select("score").distinct().collect()} == {0.5}


@pytest.mark.parametrize("bits", [1, 1 << 26])
def test_only_texts_that_may_be_trusted_are_shuffled(spark, monkeypatch, bits):
    # With a filter of one bit every document may be trusted, and the join alone decides.
    monkeypatch.setattr(quality_rules, "FILTER_BITS", bits)
    rows = [(i % 50, f"text {i}") for i in range(60)] + [(None, "no id"), (7, None)]
    ids = [*range(0, 40, 2), 4, 4, 7, 999, None]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marked = quality_rules.mark_trusted(docs, spark.createDataFrame([(i,) for i in ids], "doc_id int"))
    expected = [(1 if i is not None and i in ids else None, text) for i, text in rows]
    assert collections.Counter(map(tuple, marked.collect())) == collections.Counter(expected)
    plan = marked._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"SortMergeJoin[^\n]*\n[^\n]*Project[^\n]*\n[^\n]*Filter[^\n]*getbit", plan)


@pytest.mark.parametrize("order", [2, 3])
def test_backoff_model_matches_brute_force(docs, rows, order):
    tokens = {i: [*(t or "").encode().translate(LOWER).split(), None] for i, t in rows}
    grams = {i: [tuple([*[None] * order, *x][j + 1 : j + order + 1]) for j in range(len(x))] for i, x in tokens.items()}
    counts = [collections.Counter(g[order - k :] for i in range(30) for g in grams[i]) for k in range(1, order + 1)]
    factors = [katz_model.good_turing_discounts(collections.Counter(c.values())) for c in counts]
    followers = collections.defaultdict(list)
    for gram in (g for c in counts[1:] for g in c):
        followers[gram[:-1]].append(gram)
    total = sum(counts[0].values()) + 0.1 * (len(counts[0]) + 1)

    @functools.cache
    def weights(history):
        seen, k = followers[history], len(history)
        size = sum(counts[k][g] for g in seen) + 1
        shares = {g: counts[k][g] * (factors[k][counts[k][g] - 1] if counts[k][g] <= 5 else 1) / size for g in seen}
        return shares, (1 - sum(shares.values())) / (1 - sum(chance(g[1:]) for g in seen))

    @functools.cache
    def chance(gram):
        if len(gram) == 1:
            return (counts[0][gram] + 0.1) / total
        shares, backoff = weights(gram[:-1])
        return shares[gram] if gram in shares else backoff * chance(gram[1:])

    for history in {g[:-1] for g in [*grams[3][:5], *grams[33][:5]]}:
        assert sum(chance((*history, *word)) for word in [*counts[0], ("unseen word",)]) == pytest.approx(1)
    found = katz_model.score_texts(docs, docs.where("doc_id < 30"), order).collect()
    assert {r.doc_id: r.score for r in found} == pytest.approx({i: sum(math.log10(chance(g)) for g in x) for i, x in grams.items()})


def test_word_baseline_matches_brute_force(docs, rows):
    tokens = {i: [*(t or "").encode().translate(LOWER).split(), None] for i, t in rows}
    counts = collections.Counter(w for i in range(30) for w in tokens[i])
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for r in katz_model.score_texts(docs, docs.where("doc_id < 30")).collect():
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / total) for w in words))
        assert r.score < 0


def test_backoff_model_takes_a_condition_and_any_number_of_turns(spark, docs, monkeypatch):
    expected = katz_model.score_texts(docs, docs.where("doc_id < 30")).collect()
    monkeypatch.setattr(katz_model, "RANGE_TOKENS", 100)
    found = {r.doc_id: r for r in katz_model.score_texts(docs, F.col("doc_id") < 30).collect()}
    assert {r.doc_id: tuple(r) for r in expected} == {i: pytest.approx(tuple(r)) for i, r in found.items()}
    assert katz_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_one_block_adds_an_ngram_to_its_history():
    # Three blocks hold the n-grams 5 and 9; training has 5 in the last two, 9 in none.
    keys = np.array([5, 9], dtype=np.uint64).tobytes()
    sent = [katz_model._pack(np.array(c)) for c in ([0, 1], [2 * 3, 0], [2 * 4, 0])]
    rows = pa.table({"size": [2] * 3, "bucket": [0] * 3, "block": [0, 1, 2], "part": [0] * 3, "keys": [keys] * 3, "counts": sent})
    answers = np.array([katz_model._unpack(c) for c in katz_model.reply_counts(rows).column("counts").to_pylist()])
    assert (answers >> 2).tolist() == [[7, 0]] * 3
    assert (answers & 1).tolist() == [[0, 1]] * 3
    assert (answers >> 1 & 1)[0].tolist() == [0, 0]
    assert (answers >> 1 & 1).sum(axis=0).tolist() == [1, 0]


def test_scores_do_not_depend_on_how_texts_are_dealt(spark):
    # Made-up texts that share phrases, with repeated rows, a null id and texts without words.
    rows = [(i % 40, f"a b {'c' * (i % 3 + 1)} d e{i % 7} a b f{i % 5}") for i in range(60)] + [(None, "a b x"), (70, None), (71, ""), (70, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    learned = F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False))
    one, many = (sorted(map(tuple, katz_model.score_texts(texts.repartition(n), learned).collect()), key=str) for n in (1, 9))
    assert len(one) == len(rows)
    assert [r[:4] for r in many] == [r[:4] for r in one]
    assert [x for r in many for x in r[4:]] == pytest.approx([x for r in one for x in r[4:]])


def test_backoff_model_leaves_few_bytes_on_disk(spark, tmp_path, monkeypatch):
    # Made-up texts of random words: nearly every pair and triple of words is new.
    texts = spark.range(2_000).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 500), i -> hex(pmod(xxhash64(id, i), 50000))), ' ') AS text")
    texts.write.parquet(str(tmp_path / "texts"))
    monkeypatch.setattr(runtime, "run_folder", lambda _, name: str(tmp_path / name))
    assert katz_model.score_texts(spark.read.parquet(str(tmp_path / "texts")), F.col("doc_id") % 10 != 0).count() == 2_000
    size = {name: sum(p.stat().st_size for p in (tmp_path / name).rglob("*.parquet")) for name in ("texts", "katz-model")}
    assert size["katz-model"] < size["texts"]


def test_page_template_is_left_out(spark):
    # Made-up pages: one host marks its articles, the other has only plain elements and a constant notice.
    marked = (
        "<html><head><title>T{0}</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav><article><h1>Head {0}</h1>"
        "<p>Some &amp; more <b>te</b>xt {0}<p>Second\n line {0}</article><div class='user comments'>Nice {0}</div><footer>f</footer>"
    )
    plain = "<body><div>All rights reserved</div><p>Text {0}</p><form>Search {0}</form></body>"
    pages = [(i, f"http://a.example/{i}", marked.format(i)) for i in range(8)]
    pages += [(i, f"http://b.example/{i}", plain.format(i)) for i in range(10, 18)] + [(8, None, None), (9, "http://c.example/", "<p>Only")]
    found = page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    expected = {i: f"Head {i}\nSome & more text {i}\nSecond line {i}" for i in range(8)} | {i: f"Text {i}" for i in range(10, 18)}
    assert {r.page_id: r.text for r in found} == expected | {8: "", 9: "Only"}


def test_page_template_is_left_out_of_articles(spark):
    # Made-up pages: each article repeats two notices without a telling name; one page is empty, one odd, and one lacks the notices.
    notices = "<p>Read us daily</p>", f"<p>{'All prices include taxes. ' * 12}</p>"
    page = "<body><article><h1>Head {0}</h1>{1}<p>Text {0}</p>{2}</article><div>More {0}</div></body>"
    sources = [page.format(i, *notices) for i in range(30)] + ["", "<p>Gone", page.format(32, "", "")]
    table = spark.createDataFrame([(i, f"http://a.example/{i}", x) for i, x in enumerate(sources)], "page_id long, url string, html string")
    expected = {i: f"Head {i}\nText {i}\nMore {i}" for i in [*range(30), 32]} | {30: "", 31: "Gone"}
    assert {r.page_id: r.text for r in page_text.extract_pages(table).collect()} == expected


def test_articles_are_not_taken_for_page_parts(spark):
    # Made-up pages: one article on six pages of a host, and names that only look like page parts.
    shared = "<body><article><h1>Same</h1><p>Everywhere</p></article></body>"
    named = (
        "<body><article><header class='entry-header'><h1>Title</h1></header><section class='market-share'>Shares</section>"
        "<p id='related-work'>Work <svg/>here</p><div class='related-posts'>More</div></article><div id='site-footer'>End</div></body>"
    )
    pages = [(i, f"http://a.example/{i}", shared) for i in range(6)] + [(9, "http://b.example/", named)] + [(10, "http://c.example/", shared)] * 6
    found = page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == 13
    assert {r.text for r in found if r.page_id != 9} == {"Same\nEverywhere"}
    assert next(r.text for r in found if r.page_id == 9) == "Title\nShares\nWork here"
    assert page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_documents_that_fit_are_packed_whole():
    pick = random.Random(8)
    sizes = [pick.randint(1, 900) for _ in range(3_000)] + [5_000] * 200
    pick.shuffle(sizes)
    bins = packing.HarmonicBins(1024, 0)
    rows = [row for i, size in enumerate(sizes) for row in bins.add(i, bytes(4 * size))] + list(bins.finish())
    pieces = collections.Counter(row[0] for row in rows)
    assert sum(row[2] for row in rows) == sum(sizes)
    assert sum(pieces[i] == 1 for i, size in enumerate(sizes) if size <= 1024) > 0.9 * 3_000


def test_kept_text_digest_is_stable(docs):
    first, second = (
        substring_dedup.remove_repeated_passages(docs.repartition(n)).agg(F.sort_array(F.collect_list("text"))).first()[0] for n in (1, 5)
    )
    assert hashlib.sha256("".join(first).encode()).digest() == hashlib.sha256("".join(second).encode()).digest()
