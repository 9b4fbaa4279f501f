"""Text operators on small made-up rows: nulls, empty and long texts, ties, repeats and empty tables."""

import gc
import hashlib
import os
import random
import re
import tracemalloc
import weakref
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spectraflow.llm import (
    bpe,
    exact_duplicates,
    language_model,
    near_duplicates,
    packing,
    page_text,
    quality_classifier,
    quality_rules,
    token_files,
    toxicity,
    worker_cache,
)
from spectraflow.llm.encoding import ChunkEncoder, vocabulary_path
from spectraflow.llm.storage import Workspace
from spectraflow.session import job_folder

SCHEMA = "doc_id long, text string, lang string, score double, kept boolean"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


def odd_rows():
    """Invented documents; two columns share the names of results."""
    base = prose(1, 300)
    texts = [base, base.replace(" ", "  "), base + " tail", None, "", " \t\n", "one", "one two", prose(2, 3000),
             "x" * 5000, prose(3, 50) + "\n" + prose(3, 50), "De " * 60, "<|endoftext|> Ünï\x1c\x85 cödé"]
    rows = [(i, t, "en", 0.5, True) for i, t in enumerate(texts)]
    return rows + [rows[0], (None, base, None, None, None), (2, "same id, other text", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoders_match_the_library(name):
    path = vocabulary_path(name)
    library, own, cached = Tokenizer.from_file(path), bpe.PairEncoder(path), ChunkEncoder(path, max_chunks=50)
    letters, r = "ab THE  \n\t\x1c\x85éΣσİ½٣42's!.中한😀 _-", random.Random(4)
    texts = [r[1] or "" for r in odd_rows()] + ["".join(r.choices(letters, k=30)) for _ in range(500)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert own.encode_and_decode(text) == (len(ids), " ".join(map(str, ids)), decoded)
        assert own.decode(ids) == decoded
        assert cached.encode(text) == np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_go_straight_to_the_model(name, monkeypatch):
    path = vocabulary_path(name)
    library, own = Tokenizer.from_file(path), ChunkEncoder(path)
    text = " ".join(re.sub("[0-9]", "", prose(5, 40)).split()) + " Unseen, wording. Padding"
    want, own._library = library.encode(text, add_special_tokens=False).ids, None
    monkeypatch.setattr(own, "_chunk", lambda chunk, chunk_ids=own._chunk: (
        np.array(library.encode(chunk).ids, "<u4").tobytes() if chunk in ",." else chunk_ids(chunk)))
    assert own.encode(text) == np.array(want, "<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_accented_words_go_straight_to_the_model(name):
    path = vocabulary_path(name)
    library, own = Tokenizer.from_file(path), ChunkEncoder(path, max_chunks=6)
    text = "Größe déjà ÉTÉ straße Ñandú ÿ þing Größe Øre " + " ".join(f"x{chr(c)}y" for c in range(0xC0, 0x100) if chr(c) not in "×÷")
    want, own._library = library.encode(text, add_special_tokens=False).ids, None
    assert own.encode(text) == np.array(want, "<u4").tobytes()


def test_packed_pieces_cover_every_document(docs, empty):
    path = vocabulary_path("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, end_id=2, capacity=64).collect()
    library = Tokenizer.from_file(path)
    want = sum(len(library.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in odd_rows())
    assert sum(r.length for r in rows) == want
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert packing.pack_documents(empty, path).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    r = np.random.default_rng(0)
    for _ in range(50):
        lengths = np.sort(r.integers(1, 100, 60))[::-1]
        _, _, room = packing.best_fit_decreasing(lengths, 100)
        assert -(-lengths.sum() // 100) <= packing.lower_bound(lengths, 100) <= len(room)


def test_token_files_read_back(spark, docs, empty):
    path, vocabulary = job_folder(spark, "test-tokens"), vocabulary_path("word_bpe_49k.json")
    token_files.write_token_files(docs, path, vocabulary, end_id=2)
    rows = token_files.with_checksums(token_files.read_token_files(spark, path)).orderBy("start").collect()
    library = Tokenizer.from_file(vocabulary)
    encoded = Counter((r[0], zlib.crc32(np.array(
        library.encode(r[1] or "", add_special_tokens=False).ids + [2], "<u4").tobytes())) for r in odd_rows())
    assert Counter((r.doc_id, r.ids_crc32) for r in rows) == encoded
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids)
    path = job_folder(spark, "test-tokens")
    token_files.write_token_files(empty, path, vocabulary, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, lambda text: exact_duplicates.sha256(text).substr(1, 1)])
def test_exact_groups(docs, empty, digest):
    """A digest of one letter makes different texts collide; groups must not change."""
    rows = exact_duplicates.group_exact_duplicates(docs, digest).collect()
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for doc_id, text, *_ in odd_rows():
        groups.setdefault(plain(text), []).append(doc_id)
    assert len(rows) == len(odd_rows())
    for r in rows:
        ids = groups[plain(r.text)]
        assert (r.keep_id, r.group_size) == (min(i for i in ids if i is not None), len(ids))
        assert r.text_sha256 == hashlib.sha256(plain(r.text).encode()).hexdigest()
    assert sum(r.kept for r in rows) == len(groups)
    assert exact_duplicates.group_exact_duplicates(empty, digest).count() == 0


def test_rule_counts_match_plain_python(docs, empty):
    for r in quality_rules.measure(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.m.n_words, r.m.word_chars, r.m.n_dup_lines, r.m.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    assert quality_rules.measure(empty).count() == 0


def test_few_hundred_good_documents_prove_a_cutoff(spark):
    """Length strata with 450 clean good documents, 450 of which one in 30 is full of symbols, and 300 clean ones."""
    rows = [(i, (n, 1000, symbols, 30, 10, 0, 0)) for i, (n, symbols) in enumerate(
        [(50, 0)] * 450 + [(200, 800 * (k % 30 == 0)) for k in range(450)] + [(900, 0)] * 300)]
    measured = spark.createDataFrame(rows, "doc_id long, m struct<n_words: long, word_chars: long, n_symbols: long, "
                                           "n_capitals: long, n_lines: long, n_dup_lines: long, n_repeat_words: long>")
    labels = measured.selectExpr("doc_id", "1 as quality")
    found = {r.stratum: r for r in quality_rules.choose_cutoffs(measured, labels).collect()}
    assert (found[0].most_symbols, found[0].most_capitals, found[0].most_repeated_words) == (0.02, 0.05, 0.05)
    assert found[1].most_symbols is None and found[2].most_symbols is None


def test_binomial_bound_admits_only_proven_cutoffs(spark):
    from math import comb

    cases = [(0, 300), (2, 900), (9, 1000), (30, 1000)]
    frame = spark.createDataFrame(cases, "k long, n long")
    got = {(r.k, r.n): r.p for r in frame.select(
        "k", "n", quality_rules.chance_of_at_most(frame.k, frame.n, 0.01).alias("p")).collect()}
    for k, n in cases:
        exact = sum(comb(n, i) * 0.01 ** i * 0.99 ** (n - i) for i in range(k + 1))
        assert got[k, n] == pytest.approx(exact if k < 0.01 * n else 1.0)


def test_near_duplicate_groups_match_all_pairs(spark, empty):
    r, rows = random.Random(5), []
    for group in range(6):
        words = prose(100 + group, 120).split()
        for copy in range(8):
            changed = list(words)
            for _ in range(r.randrange(6)):
                changed[r.randrange(len(changed))] = f"new{r.random()}"
            rows.append((len(rows), " ".join(changed), "en", None, None))
    rows += [(100, None, None, None, None), (101, "", None, None, None), (102, "A b", None, None, None),
             (103, "a  B", None, None, None), rows[3]]
    sets = [(i, near_duplicates.shingle_set(t, 3)) for i, t, *_ in rows]
    top = {i: i for i, _ in sets}
    for _ in range(len(sets)):
        for a, x in sets:
            for b, y in sets:
                both = len(np.intersect1d(x, y))
                if len(x) and 100 * both >= 85 * (len(x) + len(y) - both) and len(y):
                    top[a] = top[b] = min(top[a], top[b])
        if all(top[top[i]] == top[i] for i in top):
            break
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 85).collect()
    assert len(got) == len(rows) and {r.doc_id: r.component_id for r in got} == top
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_recurrent_gradients_and_probabilities():
    model = language_model.GatedModel()
    states = np.random.default_rng(1).standard_normal((1, language_model.HIDDEN)).astype("f4")
    every = np.arange(language_model.CLASSES * language_model.CLASS_SIZE)
    chances = np.exp(model.log_probability(np.repeat(states, len(every), 0), every))
    assert chances.sum() == pytest.approx(1, abs=1e-4)
    long, short = np.arange(150) % 9, np.array([1, 2, 3])
    together = model.score([short, long, short])
    assert together == pytest.approx([model.score([d])[0] for d in (short, long, short)], rel=1e-4)
    model.train([np.tile(long, 2_000)])
    assert model.score([long])[0] > 0.2 * together[1]


def test_language_model_handles_odd_rows(docs, empty):
    from pyspark.sql import functions as F

    rows = language_model.score_documents(docs, F.lit(True), listed=20).collect()
    assert len(rows) == len(odd_rows()) and all(r.score < 0 and r.n_known == r.n_tokens for r in rows)
    assert language_model.score_documents(empty, F.lit(True)).count() == 0


def test_language_model_splits_texts_twice_and_counts_as_plain_python_does(spark, docs):
    """Once to count words and once to place them, however many passes the training takes."""
    reads = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    seen = docs.select("doc_id", "text").mapInArrow(watched, "doc_id long, text string")
    rows = language_model.score_documents(seen, F.col("doc_id") % 3 != 0, listed=20).collect()
    assert reads.value == 2 * len(odd_rows())

    def tokens(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]

    counts = Counter(t for i, text, *_ in odd_rows() if i is not None and i % 3 for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((len(found), sum(t in counts for t in found), n,
                       sum(np.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in found))
                      for found in (tokens(row[1]) for row in odd_rows()))
    got = sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows)
    assert [x[:3] for x in got] == [x[:3] for x in expected]
    assert [x[3] for x in got] == pytest.approx([x[3] for x in expected])


def test_language_model_learns_from_every_document(spark):
    """Only the 300 texts with the largest hashes say "left right"; the model must know what follows all the same."""
    from pyspark.sql import functions as F

    def texts(first, text, order, n):
        ids = spark.range(first, first + 20_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
        return ids.orderBy(order(F.xxhash64("doc_id", "text"))).limit(n)

    corpus = texts(0, "up down " * 10, F.asc, 3_000).union(texts(20_000, "left right " * 100, F.desc, 300))
    rows = language_model.score_documents(corpus, F.lit(True)).filter("n_tokens > 100")
    assert all(r.score > 0.5 * r.base_score for r in rows.collect())


def test_classifiers_learn_and_handle_odd_rows(spark, docs, empty):
    # Made-up labels: odd documents hold an insult and symbols.
    rows = [(i, prose(i, 60) + (" scoundrel ### scoundrels" if i % 2 else ""), "en", None, None) for i in range(200)]
    labels = spark.createDataFrame([(i, 1 - i % 2, i % 2) for i in range(150)], "doc_id long, quality int, toxic int")
    corpus = spark.createDataFrame(rows, SCHEMA)
    model, weights = toxicity.train(corpus, labels), quality_classifier.train(corpus, labels)
    for frame in (corpus, docs, empty):
        scored = frame.select("doc_id", toxicity.score(frame.text, model).alias("toxic"),
                              quality_classifier.score(frame.text, weights).alias("good")).collect()
        assert all(0 <= r.toxic <= 1 and 0 <= r.good <= 1 for r in scored)
        if frame is corpus:
            held = [r for r in scored if r.doc_id >= 150]
            assert all((r.toxic > 0.5) == bool(r.doc_id % 2) == (r.good < 0.5) for r in held)
    assert quality_classifier.train(empty, labels).sum() == 0
    assert toxicity.train(empty, labels).odds == {}


def test_segments_are_maximal():
    found = toxicity.segments(np.array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]))
    assert found == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


@pytest.mark.parametrize("percent", [80, 85])
def test_estimate_hardly_ever_loses_a_pair_at_the_threshold(percent):
    from math import comb

    n, equal = near_duplicates.HASHES, 1 / 16 + 15 / 16 * percent / 100
    lost = sum(comb(n, k) * equal ** k * (1 - equal) ** (n - k) for k in range(n + 1)
               if (k / n - 1 / 16) / (15 / 16) < near_duplicates.least_estimate(percent))
    assert lost < 1e-6


def test_exploded_band_keys_are_not_broadcast(spark):
    classes = spark.range(200).select(F.col("id").alias("node"), F.array("id", F.col("id") % 50).alias("bands"),
                                      F.lit(b"s").alias("signature"), F.lit(9).alias("n_shingles"))
    plan = near_duplicates._buckets(classes)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan


def test_learning_holds_features_once():
    """Learning takes far less memory than a second copy of all features."""
    rows = [(np.arange(k, 10_000 + k, dtype="i4"), np.full(10_000, 0.01, "f4"), k % 2) for k in range(500)]
    tracemalloc.start()
    weights = quality_classifier.fit(rows, epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights.any() and peak < sum(b.nbytes + v.nbytes for b, v, _ in rows) / 2


def test_near_duplicates_broadcast_only_bitmaps(spark, docs, monkeypatch):
    """Tables that grow with the documents would fill the memory of Spark's driver."""
    joins, store = [], Workspace.store

    def watch(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        joins.extend(line for line in plan.splitlines() if "Join" in line)

    monkeypatch.setattr(Workspace, "store", lambda self, df, name: watch(df) or store(self, df, name))
    watch(near_duplicates.drop_near_duplicates(docs))
    broadcast = [line for line in joins if "SortMergeJoin" not in line]
    assert len(joins) > 10 and broadcast and all("shiftright(" in line for line in broadcast)


def test_large_buckets_are_cut_into_bounded_chunks(spark, monkeypatch):
    """One bucket of 600 unlinked documents and one with a group of 500 among 600."""
    monkeypatch.setattr(near_duplicates, "CHUNK", 100)
    group = {i: i if i < 600 or i >= 1_100 else 600 for i in range(1_200)}
    buckets = spark.createDataFrame([(i // 600, i, b"", 7) for i in group],
                                    "key long, node long, signature binary, n_shingles long")
    rows = near_duplicates._split(buckets, spark.createDataFrame([*group.items()], "node long, group long")).collect()
    chunks = {}
    for r in rows:
        chunks.setdefault((r.key, r.chunk), []).append(r.node)
    assert max(map(len, chunks.values())) < 150  # blocks are dealt by hash
    met = {(a, b) for nodes in chunks.values() for a in nodes for b in nodes}
    assert all((a, b) in met for a in group for b in group if a // 600 == b // 600 and group[a] != group[b])


def test_long_texts_make_smaller_chunks(spark, monkeypatch):
    """A bucket of 200 unlinked documents, one of them longer than a chunk should be."""
    monkeypatch.setattr(near_duplicates, "CHUNK_SHINGLES", 10_000)
    size = {i: 20_000 if i == 9 else 500 for i in range(200)}
    buckets = spark.createDataFrame([(1, i, b"", n) for i, n in size.items()],
                                    "key long, node long, signature binary, n_shingles long")
    chunks = {}
    for r in near_duplicates._split(buckets, spark.createDataFrame([(i, i) for i in size], "node long, group long")).collect():
        chunks.setdefault(r.chunk, []).append(r.node)
    assert max(sum(size[i] for i in nodes if i != 9) for nodes in chunks.values()) < 20_000  # blocks are dealt by hash
    assert {(a, b) for nodes in chunks.values() for a in nodes for b in nodes} == {(a, b) for a in size for b in size}


def test_a_worker_keeps_one_cache():
    made = []
    for key in ("a", "a", "b", "a"):
        worker_cache.cached((key,), lambda: made.append(key))
    assert made == ["a", "b", "a"] and len(worker_cache._KEPT) == 1


def test_a_replaced_encoder_is_freed_at_once():
    path = vocabulary_path("byte_bpe_50k.json")
    old = weakref.ref(worker_cache.cached(("old",), lambda: ChunkEncoder(path)))
    gc.disable()  # a collection by chance would hide one that is kept
    try:
        worker_cache.cached(("new",), list)
        assert old() is None
    finally:
        gc.enable()


def test_page_text(spark):
    # Invented pages of one site with a template line, comments and broken markup.
    page = ("<title>t</title><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>Head {0}</h1><p>a &amp; <b>b</b>"
            "  c{0}<p>d<div class='tool'>Tell a friend</div><script>var x='</p>'</script>"
            "<section class='comments'><p>First!</p></section></article><footer>end</footer>")
    rows = [(i, "http://h.example/x", page.format(i), 7) for i in range(12)]
    rows += [(20, None, None, 7), (21, "http://h.example/", "", 7), (22, "x", "plain < text <b", 7)]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")).collect()}
    assert got[3] == "Head 3 a & b c3 d" and (got[20], got[21]) == ("", "") and got[22] == "plain < text <b"


def test_paragraphs_that_recur_on_a_host_are_left_out(spark):
    """Invented pages with a notice and a footer in plain paragraphs; a heading on half of them stays."""
    page = "<body><p>We use cookies.</p>{}<p>Text {} of the day</p><p>All rights reserved.</p></body>"
    rows = [(i, "http://h.example/x", page.format("<h2>News</h2>" * (i % 2), i)) for i in range(12)]
    rows += [(20, "http://other.example/", page.format("", 20))]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (got[3], got[4]) == ("News Text 3 of the day", "Text 4 of the day")
    assert got[20] == "We use cookies. Text 20 of the day All rights reserved."


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><p>the text</p></body>',
    '<body><article class="post comments-open menu"><p>the text</p></article></body>',
    '<body><main id="search-results"><p>the text</p><div class="wide sidebar">links</div></main></body>',
    '<body><div class="research-share-price"><p>the text</p></div></body>'])
def test_names_of_wrappers_do_not_drop_the_page(page):
    assert [text for *_, text in page_text.article_blocks(page)] == ["the text"]


def test_bitmaps_pass_every_searched_node(spark):
    """No searched document is lost, and few others pass."""
    docs = spark.range(20_000).select(F.xxhash64("id").alias("node"), "id").unionByName(
        spark.createDataFrame([(2 ** 63 - 1, -1), (-2 ** 63, -2), (0, -3), (None, -4)], "node long, id long"))
    searched = docs.filter("id < 2000")
    passed = {r.id for r in near_duplicates._possibly_among(docs, searched.select("node").dropna()).collect()}
    assert set(range(-3, 2_000)) <= passed and len(passed) < 4_000
