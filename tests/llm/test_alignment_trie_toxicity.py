"""Token alignment, conversation trie, toxicity and the pipeline against brute force and
held-out labels, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from cohortkit.llm import token_alignment, toxic_neighbours, turn_trie
from cohortkit.llm.token_encoder import _byte_letters
from cohortkit.llm.token_records import read_tokenizer
from cohortkit.session import work_path

TEXTS = ["One text, two tokenizers.", "", None, " ", "two  spaces and a tab\t", "<|endoftext|> and <s> are text here", "naïve — 中文 ²½ ▁",
         "\n\n", "café " * 50, "a" * 20_000, "One text, two tokenizers.", "ＦＵＬＬ width", "the cat sat on the mat " * 900, "🙂🙂 ok"]


def aligned_by_hand(texts):
    """Groups and links of each text from the libraries' own output."""
    a, b = Tokenizer.from_str(read_tokenizer()), SentencePieceProcessor(model_proto=token_alignment.read_piece_model())
    a.encode_special_tokens = True
    byte_of = {letter: i for i, letter in enumerate(_byte_letters())}
    out = []
    for text in texts:
        groups, whole = [], (" " + (text or "")).encode()
        left, right = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelled = [[bytes(byte_of[c] for c in a.id_to_token(i)) for i in left],
                   [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in right]]
        if all(b"".join(s) == whole for s in spelled):
            ends = [np.cumsum([len(x) for x in s]).tolist() for s in spelled]
            i = j = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                to = [e.index(end) + 1 for e in ends]
                groups.append((left[i : to[0]], right[j : to[1]]))
                i, j = to
        out.append(groups)
    return out


def test_alignment_equals_brute_force(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in token_alignment.alignment_report(spark, str(tmp_path)).collect()}
    groups = aligned_by_hand(TEXTS)
    links = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    assert len(got) == len(TEXTS) and sum(bool(g) for g in groups) >= 9
    for i, g in enumerate(groups):
        own = [(a[-1], b[-1]) for a, b in g]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        assert tuple(got[i])[1:] == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(links[x] == most[x[1]] for x in own),
            sum(links[x] for x in own), hashlib.sha256(written.encode()).hexdigest() if g else "")


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1000])
def test_common_ends_for_any_piece_size(work):
    r = np.random.default_rng(work)
    for _ in range(50):
        a, b = (np.unique(r.integers(1, 60, r.integers(0, 40))) for _ in range(2))
        i, j = token_alignment.common_ends(a, b, work)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_trie_equals_brute_force(spark):
    r = random.Random(4)
    talks = {c: [(r.choice(["user", None]), r.choice(["hi", "why", "", None, "été"])) for _ in range(r.randint(1, 6))] for c in range(300)}
    talks |= {c: [("user", "same")] * 3 for c in range(300, 9000, 29)}
    rows = [(c, None if t == 0 else t, role, text, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    talks |= {-7: [], 9001: []}  # without turns
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    members, ends = {}, {}
    for c, t in talks.items():
        path = tuple((role or "", text or "") for role, text in t)
        ends.setdefault(path, []).append(c)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = leaves[p] or 1
        saved[p] += (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        if p:
            leaves[p[:-1]] += leaves[p]
            saved[p[:-1]] += saved[p]
    digest = lambda p: hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest()
    expected = {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in members.items()}
    got = [tuple(x) for x in turn_trie.prefix_trie(turns, ids).collect()]
    assert len(got) == len(members) and set(got) == expected
    assert turn_trie.prefix_trie(turns.limit(0)).count() == 0


def test_queue_spills_and_keeps_order():
    r, queue, held = random.Random(1), turn_trie.SpillingQueue(limit=7), []
    for _ in range(300):
        item = (r.randrange(40), r.randrange(9))
        queue.push(item)
        held.append(item)
    for key in range(40):
        assert sorted(queue.take(key)) == sorted(x for x in held if x[0] == key)


def test_block_search_is_exact():
    r = np.random.default_rng(3)
    rows = r.random((700, 30)) * (r.random((700, 30)) < 0.15)
    rows /= np.maximum(np.linalg.norm(rows, axis=1), 1e-12)[:, None]
    example, term = np.nonzero(rows)
    index = toxic_neighbours.BlockMaxIndex(example, term, rows[example, term], 700, 30)
    for query in rows[:80]:
        terms = np.flatnonzero(query)
        if len(terms):
            found, cosines = index.search(terms, query[terms], 9)
            exact = rows @ query
            kth = np.sort(exact)[-9]
            assert set(found) == set(np.flatnonzero((exact >= kth - 1e-9) & (exact > 0)))
            assert np.allclose(cosines, exact[found])


def test_toxicity_on_held_out_texts(spark):
    """Made-up insults mark toxic texts; a word that begins like one appears in clean texts."""
    r = random.Random(2)
    word = lambda: "".join(r.choice("aeinorst") for _ in range(r.randint(2, 8)))
    rows = []
    for i in range(1200):
        words = [word() for _ in range(r.randint(5, 60))] + (["grumble"] if i % 5 == 1 else [])
        if i % 10 == 0:
            words[r.randrange(len(words))] = r.choice(["grumpfish", "Slugbrain!", "slugbrains"])
        rows.append((i, " ".join(words), int(i % 10 == 0)))
    docs = spark.createDataFrame([*[(i, t) for i, t, _ in rows], (5000, None), (5001, "")], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([*[(i, y) for i, _, y in rows if i % 4], (3, None), (None, 1), (99_999, 1)], "doc_id long, toxic int")
    model = toxic_neighbours.fit_toxicity(docs, labels)
    got = {x["doc_id"]: x["found"] for x in docs.select("doc_id", toxic_neighbours.toxicity(F.col("text"), model).alias("found")).collect()}
    held_out = [(got[i]["score"] >= toxic_neighbours.THRESHOLD, y) for i, _, y in rows if i % 4 == 0]
    assert sum(a == y for a, y in held_out) >= 0.98 * len(held_out)
    assert got[5000]["score"] == got[5001]["score"] < 0.1 and got[5000]["evidence"] == []
    assert all(e["toxic"] for e in got[0]["evidence"]) and got[0]["evidence"]
    nothing = toxic_neighbours.fit_toxicity(docs.limit(0), labels)
    assert docs.limit(0).select(toxic_neighbours.toxicity(F.col("text"), nothing)).count() == 0
    clean = toxic_neighbours.fit_toxicity(docs, labels.filter("toxic = 0"))
    assert docs.select(toxic_neighbours.toxicity(F.col("text"), clean).alias("found")).select("found.score").distinct().count() == 1


def test_pipeline_stages_keep_extra_columns(spark, data_root):
    data_dir = f"{data_root}/odd"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns({c: F.lit(c) for c in ("size", "copies", "target", "node")})
    docs = docs.withColumnRenamed("node", "a.b")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, data_dir)
        path = work_path(spark, "stage")
        out.write.parquet(path)
        after = spark.read.parquet(path)
        assert after.count() > 0
        if name != "packing":
            assert after.columns == docs.columns
            assert after.select("size", "copies", "target", "`a.b`").distinct().collect() == [("size", "copies", "target", "node")]
            docs = after
