"""Corpus operators against brute force and round trips, on small rows made up here."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import (
    exact_dedup,
    lm_score,
    near_dedup,
    nn_descent,
    nnls_packing,
    passage_dedup,
    ppm_model,
    quality_pu,
    rendezvous,
    source_mix,
    token_encoder,
    token_records,
)
from cohortkit.session import work_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_rows(seed: int = 5, n: int = 120) -> list[tuple]:
    """Invented prose with exact copies, edited copies, shared passages and odd rows."""
    r = random.Random(seed)
    words = ["".join(r.choice("aeinorst") for _ in range(r.randint(1, 7))) for _ in range(300)]
    line = lambda: " ".join(r.choice(words) for _ in range(r.randint(4, 12)))
    passage = "\n".join(line() for _ in range(5))
    texts = []
    for i in range(n):
        text = "\n".join(line() for _ in range(r.randint(1, 9)))
        if i % 7 == 3:
            text = texts[-1]
        elif i % 7 == 5:
            edited = texts[-2].split(" ")
            edited[len(edited) // 2] = "changed"
            text = " ".join(edited)
        elif i % 11 == 6:
            text += "\n" + passage
        texts.append(text)
    rows = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in enumerate(texts)]
    odd = ["", None, " \n\t ", "One", "ONE", "  spaced  out \n text ", "naïve — ²½ 中文 <|endoftext|>", "x" * 300_000, "a b " * 20_000]
    return rows + [(1000 + i, t, None, None, None) for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in made_up_rows()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, texts, empty):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t, []).append(i)
    marked = exact_dedup.mark_copies(docs.withColumn("Kept", F.lit("clash"))).collect()
    assert len(marked) == len(texts)
    for r in marked:
        group = groups[texts[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(max, groups.values()))
    assert exact_dedup.mark_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def shingles(text: str, width: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def expected_components(texts: dict, width: int) -> dict:
    sets = {i: shingles(t, width) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, texts, width):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(docs, width).collect()}
    assert found == expected_components(texts, width)


def test_near_duplicates_across_many_blocks(spark, monkeypatch):
    """A chain of edits: neighbours are alike, the ends are not, and blocks hold few of them."""
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(40):
        words[(i * 7) % 60] = f"new{i}"
        rows.append((i, " ".join(words)))
    rows.append((None, rows[0][1]))
    marked = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    expected = expected_components(dict(rows[:-1]), 2)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in marked if r["doc_id"] is not None} == expected
    assert [r["kept"] for r in marked if r["doc_id"] is None] == [True]


def test_near_duplicates_of_nothing(empty):
    assert near_dedup.near_duplicates(empty).count() == near_dedup.drop_near_duplicates(empty).count() == 0


def test_collision_corrected_estimate():
    r = np.random.default_rng(3)
    both, a, b = (r.integers(0, 1 << 63, n, dtype=np.uint64) for n in (8000, 1000, 1000))
    packed = [near_dedup.pack_low_bits(near_dedup.minima(np.concatenate([both, x]))) for x in (a, b)]
    signed = near_dedup._signatures(packed)
    assert abs(near_dedup.estimate(signed[:1], signed[1:])[0, 0] - 0.8) < 0.12


def test_encoder_equals_library():
    encoder = token_encoder.TokenEncoder(token_records.read_tokenizer())
    r = random.Random(2)
    letters = "ab Z9'sdt.,_-\n  éß²½ª\t —中<|endoftext|>!"
    made_up = ["".join(r.choice(letters) for _ in range(r.randint(0, 12))) for _ in range(4000)]
    for text, ids in zip(made_up, encoder.encode_all(pa.array(made_up), 0)):
        assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0], text


def test_token_records_round_trip(spark, docs, texts, empty):
    tokenizer = token_records.read_tokenizer()
    folder = work_path(spark, "records-test")
    index = token_records.write_records(docs, folder, tokenizer)
    read = token_records.read_records(index, folder).join(token_records.file_offsets(index), "file").orderBy("doc_id").collect()
    encode, before = token_encoder.TokenEncoder(tokenizer).tokenizer.encode, 0
    assert [r["doc_id"] for r in read] == sorted(texts)
    for r in read:
        ids = np.array([*encode(texts[r["doc_id"]], add_special_tokens=False).ids, 0], "<u4")
        assert (r["n_read"], r["ids_crc32"], r["file_offset"] + r["file_start"]) == (len(ids), zlib.crc32(ids.tobytes()), before)
        before += len(ids)
    assert token_records.write_records(empty, work_path(spark, "no-records"), tokenizer).count() == 0


def test_damaged_record_is_refused():
    record = token_records.frame(b"\x02\x01\x00")
    assert token_records.unframe(record) == b"\x02\x01\x00"
    for at in range(len(record)):
        damaged = bytearray(record)
        damaged[at] ^= 4
        with pytest.raises(ValueError):
            token_records.unframe(bytes(damaged))


def test_packing_holds_every_token_once(docs, texts, empty):
    tokenizer = token_records.read_tokenizer()
    pieces = nnls_packing.pack_documents(docs, tokenizer, window=64).toPandas()
    encode = token_encoder.TokenEncoder(tokenizer).tokenizer.encode
    for doc, own in pieces.groupby("doc_id"):
        ids, own = np.array([*encode(texts[doc], add_special_tokens=False).ids, 0], "<u4"), own.sort_values("start")
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() == len(ids)
        for start, length, check in zip(own["start"], own["length"], own["ids_crc32"]):
            assert zlib.crc32(ids[start : start + length].tobytes()) == check
    assert set(pieces["doc_id"]) == set(texts)
    for _, row in pieces.groupby("sequence_id"):
        row, size = row.sort_values("offset"), int(row["length"].sum())
        assert row["offset"].tolist() == (row["length"].cumsum() - row["length"]).tolist()
        assert size <= 64 and size & (size - 1) == 0  # nothing to pad
    assert nnls_packing.pack_documents(empty, tokenizer).count() == 0


def test_least_squares_repeats_are_optimal():
    a = nnls_packing.combinations(12)
    wanted = np.random.default_rng(1).integers(0, 9, a.shape[1]).astype(float)
    x = nnls_packing.solve_nnls(a, a @ wanted)
    assert x.min() >= 0 and np.abs(a @ x - a @ wanted).max() < 1e-6


def test_quality_on_held_out_texts(spark):
    """Invented good prose against invented symbol noise."""
    r = random.Random(8)
    word = lambda: "".join(r.choice("aeinorst") for _ in range(r.randint(2, 8)))
    good = [" ".join(word() for _ in range(60)) + "." for _ in range(300)]
    bad = [" ".join(word() + r.choice(["!!", "###", " |"]) for _ in range(60)) for _ in range(100)]
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + bad)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_pu.fit_quality(table.drop("quality"), table.filter("doc_id % 2 = 0").select("doc_id", "quality"))
    scored = table.filter("doc_id % 2 = 1").withColumn("score", quality_pu.quality_score(F.col("text"), model)).collect()
    assert all((x["score"] >= quality_pu.THRESHOLD) == (x["quality"] == 1) for x in scored)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    a, b = [x["s"] for x in odd.select(quality_pu.quality_score(F.col("text"), model).alias("s")).collect()]
    assert a == b and 0 <= a <= 1
    none = quality_pu.fit_quality(table, table.select("doc_id", "quality").limit(0))
    assert none.score(np.zeros((1, len(none.center))))[0] == 0.5


def test_mixture_meets_targets(docs, texts, empty):
    mixed = source_mix.mix_sources(docs, source_mix.cycled_weights, 1.5, size=source_mix.count_words(F.col("text")))
    rows = mixed.collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    taken, sizes, targets = {}, {}, {}
    for r in rows:
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        sizes[r["source"]], targets[r["source"]] = r["source_size"], r["target"]
        assert 0 <= r["copies"] <= 2
    assert all(targets[s] <= 2 * sizes[s] for s in sizes)
    assert all(abs(taken[s] - targets[s]) <= 0.05 * targets[s] for s in sizes if s is not None)
    assert sorted(mixed.select("doc_id", "copies").collect()) == sorted(mixed.select("doc_id", "copies").collect())
    assert source_mix.repeat_documents(mixed).count() == sum(r["copies"] for r in rows)
    assert source_mix.mix_sources(empty, source_mix.cycled_weights, 1.5).count() == 0


def test_budget_beyond_a_cap_is_shared_again():
    assert source_mix.share_budget({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 200, 2.0) == {
        "a": 20.0, "b": 60.0, "c": 120.0}


def test_neighbours_of_equal_and_odd_vectors(spark):
    r = np.random.default_rng(4)
    vectors = r.normal(size=(400, 12)).astype(np.float32)
    vectors[300:340] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")
    found = {}
    for x in nn_descent.nearest_neighbours(table, F.col("id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(x["query_id"], []).append((x["vec_id"], x["score"]))
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    assert sorted(found) == list(range(0, 400, 10))
    for q, own in found.items():
        scores = unit @ unit[q]
        assert all(abs(scores[i] - s) < 1e-9 for i, s in own) and q not in [i for i, _ in own] and len(own) == 5
        scores[q] = -2
        hits += len({i for i, _ in own} & set(np.lexsort((np.arange(400), -scores.round(9)))[:5].tolist()))
    assert hits / (5 * len(found)) >= 0.9
    assert [i for i, _ in found[310]] == [7, 300, 301, 302, 303]
    assert nn_descent.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_among_nearly_equal_vectors(spark):
    r = np.random.default_rng(9)
    vectors = (r.normal(size=16) * (1 + 3e-5 * r.normal(size=(200, 16)))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {}
    for x in nn_descent.nearest_neighbours(table, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(x["query_id"], []).append(x["vec_id"])
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 200, 20):
        scores = unit @ unit[q]
        scores[q] = -2
        hits += len(set(found[q]) & set(np.argsort(-scores)[:5].tolist()))
    assert hits >= 45


def test_repeated_passages(docs, texts, empty):
    first, cut = set(), {}
    for i in sorted(texts):
        lines, own = texts[i].split("\n"), set()
        for at in range(len(lines) - 2):
            window = tuple(lines[at : at + 3])
            if window in first:
                own |= {at, at + 1, at + 2}
            first.add(window)
        cut[i] = ("\n".join(x for at, x in enumerate(lines) if at not in own), len(own))
    found = {r["doc_id"]: (r["text"] or "", r["removed_lines"]) for r in passage_dedup.drop_repeated_passages(docs).collect()}
    assert found == cut and any(n for _, n in cut.values())
    assert passage_dedup.drop_repeated_passages(empty).count() == 0


def test_passages_inside_lines(spark, tmp_path):
    """A shared passage of 50 words is found in texts of one line, and wrapped otherwise."""
    r = random.Random(8)
    prose = lambda n: [f"w{r.randrange(10**6)}" for _ in range(n)]
    shared = [prose(50) for _ in range(40)]
    rows, parts = [], {}
    for k, passage in enumerate(shared):
        for copy, glue in enumerate((" ", "\n" if k % 2 else " ")):
            before, after = prose(r.randrange(40)), prose(r.randrange(1, 40))
            parts[2 * k + copy] = (before, passage, after)
            rows.append((2 * k + copy, " ".join([*before, glue.join(passage), *after])))
    rows += [(1000, None), (1001, " " * 500), (1002, " ".join(prose(25)))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {x["doc_id"]: x["text"] for x in passage_dedup.passage_report(spark, str(tmp_path)).collect()}
    for i, text in rows:
        if i >= 1000 or i % 2 == 0:
            assert found[i] == text
        else:
            before, passage, after = parts[i]
            left = found[i].split()
            kept = left[len(before) : len(left) - len(after)]
            assert left[: len(before)] == before and left[len(left) - len(after) :] == after
            assert len(kept) <= 24 and set(kept) <= set(passage)


def test_byte_model_is_a_distribution():
    r = random.Random(6)
    lines = [ppm_model.normal_text(" ".join(r.choice(["the", "then", "other", "ten"]) for _ in range(30)).encode()) for _ in range(50)]
    model = ppm_model.compile_model(*ppm_model.count_contexts(ppm_model.context_keys(lines)[0]))
    for start in (b"", b"th", b"the othe", b"zz"):
        before = model.score(*ppm_model.context_keys([start]))[0] if start else 0
        after = model.score(*ppm_model.context_keys([start + bytes([b]) for b in range(256)]))
        assert abs((10 ** (after - before)).sum() - 1) < 1e-3


def test_scores_use_exact_word_counts(docs, texts, empty, monkeypatch):
    monkeypatch.setattr(lm_score, "FREQUENT_WORDS", 20)  # most words take the join
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)), "\n"] for i, t in texts.items()}
    counts = {}
    for i in tokens:
        for w in tokens[i] if i % 2 else []:
            counts[w] = counts.get(w, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    learned = lm_score.learn(docs.filter("doc_id % 2 = 1"))
    for r in lm_score.score_texts(docs, learned).collect():
        own = tokens[r["doc_id"]]
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert abs(r["base_score"] - base) < 1e-6 * max(1, abs(base)) and r["score"] < 0
    nothing = lm_score.learn(empty)
    assert lm_score.score_texts(empty, nothing).count() == 0
    assert lm_score.score_texts(docs, nothing).filter("n_known = 0 AND score < 0").count() == len(texts)


def test_scores_use_every_ngram(docs, monkeypatch):
    """Scores don't depend on how many n-grams a task holds, and those seen once count."""
    training = docs.filter("doc_id % 2 = 1 AND doc_id < 1007")
    score = lambda: {r["doc_id"]: r["score"] for r in lm_score.score_texts(docs, lm_score.learn(training)).collect()}
    whole = score()
    texts = [lm_score.normal_text((r["text"] or "").encode()) for r in training.collect()]
    local = ppm_model.compile_model(*ppm_model.count_contexts(ppm_model.context_keys(texts)[0]))
    for most in (0, 200):
        monkeypatch.setattr(lm_score, "MODEL_NGRAMS", most)
        found = score()
        for r in docs.collect():
            own = local.score(*ppm_model.context_keys([lm_score.normal_text((r["text"] or "").encode())]))[0]
            assert whole[r["doc_id"]] == pytest.approx(own, rel=1e-5) and found[r["doc_id"]] == pytest.approx(own, rel=1e-5)


def test_shards_move_only_to_a_new_one(spark):
    table = spark.range(5000).withColumnRenamed("id", "doc_id").union(spark.createDataFrame([(None,), (None,)], "doc_id long"))
    wide = rendezvous.assign_shards(table, "doc_id", [1, 1, 2, 0]).withColumn(
        "grown", rendezvous.rendezvous_shard(F.col("doc_id"), [1, 1, 2, 0, 1])).toPandas()
    sizes = wide.groupby("shard").size()
    assert sorted(sizes.index) == [0, 1, 2] and 0.45 < sizes[2] / len(wide) < 0.55
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in wide.groupby("shard"))
    assert ((wide["grown"] == wide["shard"]) | (wide["grown"] == 4)).all() and (wide["grown"] == 4).any()


def test_a_process_keeps_one_large_object():
    from cohortkit.llm.process_memory import free_kept, kept

    first = kept("a", lambda: [1])
    assert kept("a", lambda: [2]) is first
    assert kept("b", lambda: [3]) == [3]
    assert kept("a", lambda: [4]) == [4]
    free_kept()
    assert kept("a", lambda: [5]) == [5]
    free_kept()


def test_short_passages_equal_a_plain_search(spark, docs, texts, empty):
    """Lines, windows and cuts of the short-line search, word by word in plain Python."""
    first, cut = set(), {}
    words = {w.decode() for x in texts.values() for w in re.findall(rb"[^\x20\x09-\x0D]+", x.encode())}
    hashed = spark.createDataFrame([(w,) for w in words], "w string").select("w", F.xxhash64("w").alias("h"))
    hash_of = {r["w"].encode(): r["h"] for r in hashed.collect()}
    for i in sorted(texts):
        raw = texts[i].encode()
        spans = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", raw)]
        hashes = [hash_of[raw[a:b]] for a, b in spans]
        reach = passage_dedup.REACH
        opens = {0} if spans else set()
        for at in range(len(spans) - reach + 1):
            opens.add(min(range(at, at + reach), key=lambda k: (hashes[k], k)))
        opens = [*sorted(opens), len(spans)]
        own = set()
        for k in range(len(opens) - 3):
            window = tuple(raw[a:b] for a, b in spans[opens[k] : opens[k + 3]])
            if window in first:
                own |= {k, k + 1, k + 2}
            first.add(window)
        edges = [0, *(spans[k][0] for k in opens[1:-1]), len(raw)]
        kept = b"".join(raw[edges[k] : edges[k + 1]] for k in range(len(edges) - 1) if k not in own)
        cut[i] = (kept.decode(), len(own))
    found = {r["doc_id"]: (r["text"] or "", r["removed_lines"]) for r in passage_dedup.drop_short_passages(docs).collect()}
    assert found == cut and any(n for _, n in cut.values())
    assert passage_dedup.drop_short_passages(empty).count() == 0


def test_short_passages_need_no_python_workers(spark):
    """Passages are found and cut by DataFrame functions alone, also next to odd spaces."""
    passage = " ".join(f"p{k}" for k in range(60))
    rows = [(1, passage), (2, f" \n{passage}  "), (3, f"\t{passage}\nend  "), (4, " \n ")]
    found = passage_dedup.drop_short_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    plans = [found, passage_dedup.short_line_windows(spark.range(1).selectExpr("id AS doc_id", "'a b' AS text"))]
    assert not any(re.search("Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()) for df in plans)
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    assert texts[1] == passage and texts[2] == "" and texts[4] == " \n "
    assert texts[3].endswith("end  ") and len(texts[3].split()) <= passage_dedup.REACH + 1
