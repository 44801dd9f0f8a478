"""The text operators on small odd tables, compared with plain Python."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retainlens.llm import bpe, fingerprints, language_model, licenses, lines, packing, quality, search, similar, urls
from retainlens.llm.graph import components
from retainlens.llm.words import hashed_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BODY = " ".join(f"word{k}" for k in range(60))
#: Texts made up for these tests: null, empty, long, repeated and oddly spaced ones.
TEXTS = {
    1: BODY, 2: BODY, 3: BODY.replace("word7 ", "other "), 4: BODY.upper() + "\n", 5: None, 6: "", 7: " \t\n", 8: "one two",
    9: "ONE\u000btwo", 10: "Menu\nÉté  naïve\n\nmenu ", 11: "a" * 30_000, 12: "漢字 🎉 'tis  1234\r\n", 13: " ".join(BODY.split()[:20]),
    **{k: f"Menu\nline {k}\nfoot\u0085er" for k in range(20, 33)},
}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(doc_id, text, "x", 0.5) for doc_id, text in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n_lines double").repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def in_folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_similar_documents_form_groups(documents):
    def grams(text):
        own = words(text)
        return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()

    sets = {doc_id: grams(text) for doc_id, text in TEXTS.items()}
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    for block, exact in ((similar.BLOCK_GRAMS, False), (60, False), (similar.BLOCK_GRAMS, True)):
        found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar.similar_documents(documents, block, exact).collect()}
        assert found == {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(50, 60)] + [(3, 3), (None, 4)]
    found = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 7 for k in [7, *range(50, 60)]}


def test_common_lines_go(documents):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    counts = Counter(k for text in TEXTS.values() for k in {key(x) for x in (text or "").split("\n")} if k)
    found = {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in lines.drop_common_lines(documents).collect()}
    for doc_id, text in TEXTS.items():
        own = (text or "").split("\n")
        kept = [x for x in own if counts[key(x)] < 10]
        assert found[doc_id] == ("\n".join(kept), len(own), len(own) - len(kept))
    assert found[25][0] == "line 25"


def test_encoding_is_that_of_the_vocabulary(documents):
    ranks = bpe.read_ranks(in_folder("byte_bpe_50k.tiktoken"))
    reference = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.encode_documents(documents, in_folder("byte_bpe_50k.tiktoken")).collect():
        assert row.ids == reference.encode_ordinary(TEXTS[row.doc_id] or "")
        assert bytes(row.decoded).decode() == (TEXTS[row.doc_id] or "")


def test_prefixes_can_be_extended_and_edited():
    vocabulary = bpe.Vocabulary(bpe.read_ranks(in_folder("byte_bpe_50k.tiktoken")))
    table = bpe.PrefixTable(vocabulary, b"transla")
    table.append(b"tionally")
    assert table.ids() == bpe.PrefixTable(vocabulary, b"translationally").ids()
    table.replace_from(5, b"parently")
    assert table.ids() == bpe.PrefixTable(vocabulary, b"transparently").ids()


@pytest.mark.parametrize("length", [16, 2048])
def test_packing_keeps_every_id_once(documents, length):
    tokenizer = Tokenizer.from_file(in_folder("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(documents, in_folder("word_bpe_49k.json"), length, keep_ids=True).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = [*tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist() == ids
        assert set(own["doc_tokens"]) == {len(ids)}
        assert [zlib.crc32(x) for x in own["ids"]] == own["ids_crc32"].tolist()
    assert set(pieces["doc_id"]) == set(TEXTS)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    totals = ordered.groupby("sequence_id")["length"].sum()
    assert all(n == length or n < length and n & (n - 1) == 0 for n in totals)


def test_fingerprints_add_up_and_tell_likeness(documents):
    a, b, c = b"first line", b"second line of text", b"third"
    whole = fingerprints.fingerprint(b"\n".join([a, b, c]))
    assert (whole == fingerprints.fingerprint(b"\n".join([c, a, b]))).all()
    assert (whole - fingerprints.fingerprint(b) == fingerprints.fingerprint(a + b"\n" + c)).all()
    assert (fingerprints.from_text(fingerprints.as_text(whole)) == whole).all()
    order = sorted(TEXTS, reverse=True)
    found = {row.doc_id: row for row in fingerprints.compare_with_edits(documents).collect()}
    for doc_id, following in zip(order, order[1:] + order[:1], strict=True):
        text, row = TEXTS[doc_id] or "", found[doc_id]
        edited = text[: len(text) - len(text) // 3] + (TEXTS[following] or "")[: len(text) // 3]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.edited_fingerprint == fingerprints.as_text(fingerprints.fingerprint(edited.encode()))
    assert found[2].near_next == 1 and found[2].fingerprint == found[1].fingerprint and found[3].near_edited > 0.4


@pytest.mark.parametrize("text", ["a" * 100_000, "the same line again\n" * 150_000])
def test_long_repetitive_texts_are_like_their_edited_copies(text):
    whole, edited = (fingerprints.fingerprint(x.encode()) for x in (text, text[: len(text) * 2 // 3] + "another end"))
    assert fingerprints.likeness(whole, edited) > 0.99


def test_base_scores_follow_word_counts(documents):
    found = {row.doc_id: row for row in language_model.score_texts(documents, F.col("doc_id") % 5 != 1).collect()}
    counts = Counter(x for doc_id, text in TEXTS.items() if doc_id % 5 != 1 for x in [*words(text), 0])
    total, types = sum(counts.values()), len(counts)
    for doc_id, text in TEXTS.items():
        own, row = [*words(text), 0], found[doc_id]
        base = sum(math.log10((counts.get(x, 0) + 0.5) / (total + 0.5 * (types + 1))) for x in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(x in counts for x in own), total)
        assert row.base_score == pytest.approx(base) and row.score <= 1e-9


@pytest.mark.parametrize("tokens", [50, 2_000_000])
def test_scores_equal_a_model_of_all_word_runs(spark, monkeypatch, tokens):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", tokens)
    monkeypatch.setattr(language_model, "SUMMED_TOKENS", 4 * tokens)
    draw = np.random.default_rng(9)
    texts = [" ".join(f"w{int(k)}" for k in draw.zipf(1.5, draw.integers(0, 30)) % 40) for _ in range(200)] + ["", None, "new w1 w1 newer"]
    is_training = [k % 5 > 0 and k < 200 for k in range(len(texts))]
    counts = [Counter() for _ in range(3)]

    def read(text):
        """The runs of one to three words that end at each token; the start of a text counts as a word of its own."""
        own = ["<start>", *(text or "").split(), "<end>"]
        return [[tuple(own[k - n : k + 1]) for n in range(min(3, k + 1))] for k in range(1, len(own))]

    for text, trains in zip(texts, is_training, strict=True):
        for runs in read(text) if trains else ():
            for n, run in enumerate(runs):
                counts[n][run] += 1
    kinds, sums = np.zeros((2, 3, 128), dtype=np.int64)
    for n, seen in enumerate(counts):
        for count in seen.values():
            level = math.floor(2 * math.log2(count))
            kinds[n, level] += 1
            sums[n, level] += count
    model = language_model.Smoothing.fitted(kinds, sums)

    def likely(run):
        if len(run) == 1:
            return (counts[0][run] - model.discount if run in counts[0] else model.discount * len(counts[0])) / model.tokens
        state = counts[len(run) - 2][run[:-1]] if run[:-1] != ("<start>",) else counts[0]["<end>",]
        weight = model.weights[len(run) - 2]
        return (counts[len(run) - 1][run] + weight * likely(run[1:])) / (state + weight)

    rows = spark.createDataFrame([(k, text, trains) for k, (text, trains) in enumerate(zip(texts, is_training, strict=True))], "doc_id long, text string, t boolean")
    found = {row.doc_id: row.score for row in language_model.score_texts(rows.repartition(3), F.col("t")).collect()}
    for k, text in enumerate(texts):
        assert found[k] == pytest.approx(sum(math.log10(likely(runs[-1])) for runs in read(text))), text


def test_unknown_words_are_one_word(spark):
    texts = ["a b a b c", "a b d", "b c a", "c", "a new", "a newer", "a b", "b a"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {row.doc_id: row.score for row in language_model.score_texts(rows, F.col("doc_id") < 4).collect()}
    assert scores[4] == pytest.approx(scores[5])
    assert scores[6] > scores[7], "b was seen after a, and more often than a after b"
    assert all(score < 0 for score in scores.values())


def test_runs_of_rare_words_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 500)
    draw = np.random.default_rng(3)
    pairs = [f"left{k} right{k}" for k in range(1500)]
    texts = [" ".join(pairs[k] for k in draw.permutation(1500)) for _ in range(4)]
    triples = [f"{a} {b} {'yes' if a == b else 'no'}" for a in "pq" for b in "pq"] * 50
    asked = ["left7 right7", "left7 right8", "p p yes", "p p no", "q p no", "q p yes"]
    rows = spark.createDataFrame(list(enumerate([*asked, *texts, *triples])), "doc_id long, text string").repartition(3)
    found = {row.doc_id: row.score for row in language_model.score_texts(rows, F.col("doc_id") >= len(asked)).collect()}
    assert found[0] > found[1] + 1, "each of 3000 equally frequent words is known by the one before it"
    assert found[2] > found[3] + 0.3 and found[4] > found[5] + 0.3, "only two words together tell the third"


def test_quality_is_learned_from_labels(spark):
    good = [(k, " ".join(f"plain{(k * j) % 97}" for j in range(1, 40)), 1) for k in range(150)]
    junk = [(k, " ".join(f"BUY{(k * j) % 13}!!!" for j in range(1, 40)), 0) for k in range(150, 300)]
    rows = spark.createDataFrame([*good, *junk, (300, None, None), (301, "", None)], "doc_id long, text string, quality int")
    scored = quality.score_documents(rows.drop("quality"), rows.where("doc_id % 5 <> 0").select("doc_id", "quality"))
    found = {row.doc_id: row for row in scored.collect()}
    assert len(found) == 302 and all(0 <= row.score <= 1 for row in found.values())
    assert all(found[doc_id].predicted == label for doc_id, _, label in [*good, *junk])
    assert found[300].score == found[301].score
    unlearned = quality.score_documents(rows, rows.where("false").select("doc_id", "quality"))
    assert {row.score for row in unlearned.collect()} == {0.5}


def test_best_vectors_are_exact(spark):
    draw = np.random.default_rng(5)
    vectors = [(k, draw.normal(size=8).tolist()) for k in range(80)] + [(k, [0.5] * 8) for k in range(80, 100)]
    odd = [(100, None), (101, [float("nan")] * 8), (102, [None] * 8), (103, [float("inf")] * 8), (104, [1.0])]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>").repartition(4)
    whole = {k: np.pad(np.floor(256 * np.float32(x).astype(float)), (0, 8 - len(x))) for k, x in [*vectors, odd[-1]]}
    found = [tuple(row) for row in search.top_matches(table, F.col("vec_id") % 10 == 0, 5).collect()]
    wanted = []
    for query in range(0, 100, 10):
        best = sorted((-int(whole[query] @ x), k) for k, x in whole.items() if k != query)[:5]
        wanted += [(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert sorted(found) == wanted


def test_repeated_query_rows_take_no_places(spark):
    vectors = [(1, [9.0])] * 4 + [(k, [float(k)]) for k in (2, 3, 4)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").coalesce(1)
    found = [row.vec_id for row in search.top_matches(table, F.col("vec_id") == 1, 2).orderBy("rank").collect()]
    assert found == [4, 3]


def test_longest_url_rule_wins(spark):
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "https://WWW.Example.net/en/7?q": ("www.example.net", "/en/7", "example.net/en/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de/1#top": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "https://web.archive.org/web/2020/http://example.net/a": ("web.archive.org", "/web/2020/http://example.net/a", None, "allow"),
        "https://cdn.example.org/sites/foo.net/logo.png": ("cdn.example.org", "/sites/foo.net/logo.png", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]
    pages = spark.createDataFrame([(k, url, url) for k, url in enumerate([*cases, "http://a.net/x"])], "page_id long, url string, rule string")
    found = {row.page_id: tuple(row)[1:] for row in urls.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate([*cases.values(), cases["http://a.net/x"]]))


def test_licences_are_inherited_from_the_nearest_folder(spark):
    notices = licenses.NOTICES
    files = {
        "p/LICENSE": notices["MIT"], "p/a.py": "code", "p/q/COPYING.txt": "x\n" + notices["GPL-3.0"], "p/q/r/b.py": None,
        "p/q/c.py": notices["Apache-2.0"].upper(), "z/d.py": "licence unclear", None: "",
    }
    rows = spark.createDataFrame([(k, path, text, "x") for k, (path, text) in enumerate(files.items())], "doc_id long, path string, text string, license string")
    found = {row.path: (row.license, row.inherited_from) for row in licenses.scan_licenses(rows).collect()}
    assert found == {
        "p/LICENSE": ("MIT", None), "p/a.py": ("MIT", "p"), "p/q/COPYING.txt": ("GPL-3.0", None), "p/q/r/b.py": ("GPL-3.0", "p/q"),
        "p/q/c.py": ("Apache-2.0", None), "z/d.py": (None, None), None: (None, None),
    }


def test_url_rules_may_end_inside_a_word(spark):
    pages = spark.createDataFrame([(1, "http://example.com/ads/x"), (2, "http://example.com/bad")], "page_id long, url string")
    found = {row.page_id: row.verdict for row in urls.judge_urls(pages, [("block", "example.com/ad")]).collect()}
    assert found == {1: "block", 2: "allow"}


def test_usual_licence_files_and_headers_are_known(spark):
    full = {path.stem: path.read_text() for path in licenses.TEXTS.glob("*.txt")}
    gpl = full["GPL-2.0"].split("name of author>\n\n")[1].split("\n\nAlso add")[0]
    apache = full["Apache-2.0"].split("[name of copyright owner]\n\n")[1]
    # The names of authors and programs are made up for this test.
    files = {
        **{f"{name}/LICENSE": (name, "Copyright (c) 2020 Ann Example\n\n" + text) for name, text in full.items()},
        "a.c": ("GPL-2.0", "/*\n * Sorts numbers.\n" + "\n".join(" * " + x.strip() for x in gpl.split("\n")) + "\n */\n\nint main() {}"),
        "a.py": ("Apache-2.0", "\n".join("# " + x.strip() for x in apache.split("\n")) + "\n\nimport os"),
        "b.py": ("GPL-3.0", "# SPDX-License-Identifier: GPL-3.0-or-later\nimport os"),
        "c.md": ("MIT", "Sorter puts long lists of numbers in order. Released under the MIT License. Ask Ann for help with it."),
        "d.js": ("MIT", "// " + full["MIT"].replace("\n", "\n// ")),
    }
    rows = spark.createDataFrame([(k, path, text) for k, (path, (_, text)) in enumerate(files.items())], "doc_id long, path string, text string")
    found = {row.path: (row.license, row.inherited_from) for row in licenses.scan_licenses(rows).collect()}
    assert found == {path: (name, None) for path, (name, _) in files.items()}


@pytest.mark.parametrize("apply", [
    similar.similar_documents, lines.drop_common_lines, fingerprints.compare_with_edits, fingerprints.fingerprint_documents,
    lambda d: language_model.score_texts(d, F.lit(True)), lambda d: quality.score_documents(d, d.selectExpr("doc_id", "1 quality")),
    lambda d: packing.pack_documents(d, in_folder("word_bpe_49k.json")), lambda d: bpe.digest_encodings(d, in_folder("byte_bpe_50k.tiktoken")),
    lambda d: licenses.scan_licenses(d.withColumn("path", F.col("text"))),
    lambda d: urls.judge_urls(d.selectExpr("doc_id page_id", "text url"), [("block", "net/")]),
    lambda d: search.top_matches(d.selectExpr("doc_id vec_id", "array(1.0D) embedding"), F.lit(True), 5),
])
def test_empty_tables_and_null_ids(spark, apply):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert apply(empty).collect() == []
    apply(spark.createDataFrame([(None, "a b"), (None, None), (1, "a b"), (1, "a b")], "doc_id long, text string")).collect()


def test_exact_candidates_find_links_at_the_very_limit(spark):
    draw = np.random.default_rng(11)
    texts = []
    for base in range(8):
        own = [f"w{base}x{k}" for k in range(int(draw.integers(80, 200)))]
        texts += [" ".join(own), *(" ".join(own[:cut]) for cut in (len(own) * 3 // 4 + 2, len(own) * 3 // 4 - 1))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(text.split()[k : k + 5]) for k in range(len(text.split()) - 4)} for text in texts]
    group = list(range(len(texts)))
    for _ in range(3):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    assert {row.doc_id: row.component_id for row in similar.similar_documents(rows, exact=True).collect()} == dict(enumerate(group))


def test_only_similar_sets_draw_the_same_ngrams():
    draw = np.random.default_rng(3)
    phrase = draw.integers(1 << 63, size=16).astype(np.uint64)
    pages = [np.concatenate([phrase, draw.integers(1 << 63, size=400).astype(np.uint64)]) for _ in range(200)]
    keys = np.concatenate([np.unique(similar.draws(page)) for page in pages])
    assert len(np.unique(keys)) == len(keys)
    for page in pages:
        edited = np.concatenate([page[:357], draw.integers(1 << 63, size=59).astype(np.uint64)])
        assert np.isin(similar.draws(edited), similar.draws(page)).any()


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = (" ".join(f"Word{k}" for k in range(3000)) + "\t" + "x" * 5000 + "\n last").encode()
    whole = next(hashed_words([text]))
    monkeypatch.setattr("retainlens.llm.words.GROUP_BYTES", 1000)
    short, parts, empty = hashed_words([b"a b", text, b""])
    assert (len(short), len(empty)) == (2, 0)
    assert np.array_equal(parts, whole)


def test_queries_in_several_passes_find_the_same(spark, monkeypatch):
    draw = np.random.default_rng(5)
    vectors = spark.createDataFrame([(k, draw.normal(size=4).tolist()) for k in range(40)], "vec_id long, embedding array<double>")
    whole = search.top_matches(vectors, F.col("vec_id") % 3 == 0, 3).collect()
    monkeypatch.setattr(search, "QUERIES_IN_A_PASS", 5)
    assert sorted(search.top_matches(vectors, F.col("vec_id") % 3 == 0, 3).collect()) == sorted(whole)
