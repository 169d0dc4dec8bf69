"""Corpus operators against plain versions of them, on small rows made up for the tests."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm import curve_packing, licenses, main_text, queries, tokens, toxicity
from tillwise.llm import near_duplicates as near_duplicates_module
from tillwise.llm.components import connected_components
from tillwise.llm.decontamination import benchmark_overlap
from tillwise.llm.line_rules import line_rules
from tillwise.llm.near_duplicates import near_duplicates
from tillwise.llm.positive_unlabelled import fit_quality
from tillwise.llm.selection import drop_documents, keep_documents
from tillwise.llm.sequence_files import SequenceFile, read_sequences, write_sequences
from tillwise.llm.toxicity import fit_nearest_examples

ODD = [None, "", "   \n\t ", "one", "ONE", "é ñ ü", "a b c d e f", "a b c d e f", "word " * 30_000]
#: Extra columns take names that operators use themselves.
SCHEMA = "doc_id long, text string, source string, score double, row long, text_key string, n_words string"


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "s", 0.5, 1, "k", "n") for i, t in zip(ids, texts, strict=True)], SCHEMA)


def prose(seed, words=60, vocabulary=400):
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(vocabulary)}" for _ in range(words)]


@pytest.fixture(scope="module")
def texts():
    rnd, out = random.Random(1), list(ODD)
    for k in range(40):
        words = prose(k)
        for edits in (0, 0, 1, 2, 3, 6):
            copy = list(words)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = f"x{rnd.randrange(99)}"
            out.append(" ".join(copy))
    return out


def test_near_duplicates_equal_all_pairs(spark, texts):
    ids = [None, 3, 3, *range(3, len(texts))]  # a null id and repeated ids
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i in range(len(texts)):
        least[find(i)] = min(least.get(find(i), 1e9), 1e9 if ids[i] is None else ids[i])
    want = Counter((ids[i], len(sets[i]), None if least[find(i)] == 1e9 else least[find(i)]) for i in range(len(texts)))
    got = near_duplicates(table(spark, texts, ids)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_components_of_paths_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (70, 70), (61, 60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 60: 50, 61: 50}


def test_benchmark_overlap_counts_words_in_windows(spark):
    item = prose(7, 14)
    docs = [" ".join(prose(1) + item + prose(2)), " ".join(item[:9]), " ".join(item[2:12]).upper() + "!", "tiny item", *ODD]
    items = spark.createDataFrame([("b", " ".join(item)), ("b", " ".join(item)), ("a", "Tiny, ITEM"), ("c", None), ("d", ""), (None, "one")], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in benchmark_overlap(table(spark, docs), items).collect()}
    assert [got[k] for k in range(4)] == [(14, ["b"]), (0, []), (10, ["b"]), (2, ["a"])]
    assert got[7] == (1, []) and got[4] == (0, []) and len(got) == len(docs)
    assert benchmark_overlap(table(spark, docs), items.limit(0)).where("n_hit > 0").count() == 0


def test_line_rules_find_lines_that_many_documents_share(spark):
    shared = "Share  this PAGE with all of your friends and subscribe to our letter for more such news every day today now"
    docs = [f"{shared}\n{' '.join(prose(k))}" for k in range(12)] + [f"{shared}\nonly {k}" for k in range(3)] + [" ".join(["same"] * 40), *ODD]
    got = sorted(line_rules(table(spark, docs), max_documents=10).collect(), key=lambda r: r.doc_id)
    assert [r.kept for r in got[:16]] == [True] * 12 + [False] * 4
    assert got[0].n_frequent_words == 21 and got[15].n_repeat_words == 40 and got[15].base_failed
    assert [r.n_words for r in got[16:22]] == [0, 0, 0, 1, 1, 3]


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.read_tokenizer()


@pytest.mark.parametrize("ordinary_specials", [True, False])
def test_encoder_equals_the_tokenizer(tokenizer, ordinary_specials):
    plain, rnd = Tokenizer.from_str(tokenizer), random.Random(2)
    plain.encode_special_tokens = ordinary_specials
    texts = ["", None, "a  b", " \n\n x", "<|endoftext|>", "x  y", "don't 12ab"]
    texts += ["".join(rnd.choice([" ", "\n", "\t", "a", "é", "'s", "1", ",", "ab"]) for _ in range(rnd.randrange(25))) for _ in range(2000)]
    for part in (texts[:5] + texts[7:], texts[5:7]):
        for start, ids, first in tokens.text_encoder(tokenizer, ordinary_specials).encode(pa.array(part)):
            for k in range(len(first) - 1):
                assert ids[first[k] : first[k + 1]].tolist() == plain.encode(part[start + k] or "", add_special_tokens=False).ids


def test_sequence_files_give_back_every_token(spark, texts, tokenizer, tmp_path):
    plain = Tokenizer.from_str(tokenizer)
    files = write_sequences(table(spark, texts), str(tmp_path), tokenizer, length=64)
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_sequences(spark, files).collect())) == want
    file = SequenceFile(files.first()["file"])
    ids, mask = file[len(file) - 1]
    assert len(ids) == len(mask) == 64 and mask[0].as_py()
    assert write_sequences(table(spark, []), str(tmp_path), tokenizer).count() == 0


def test_hilbert_numbers_walk_through_neighbours(monkeypatch):
    monkeypatch.setattr(curve_packing, "BITS", 2)
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 4, indexing="ij"), -1).reshape(-1, 4)
    numbers = curve_packing.hilbert_numbers(cells)
    assert sorted(numbers) == list(range(256))
    assert (np.abs(np.diff(cells[np.argsort(numbers)], axis=0)).sum(axis=1) == 1).all()


def test_packing_places_every_token_once(spark, texts, tokenizer):
    rows = curve_packing.pack_along_curve(table(spark, texts), tokenizer, length=256).collect()
    plain = Tokenizer.from_str(tokenizer)
    whole, ends = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(whole.get(r.doc_id, b"")) // 4
        whole[r.doc_id] = whole.get(r.doc_id, b"") + r.ids
    assert whole == {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in enumerate(texts)}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in ends.values())


def test_licenses_with_and_without_errors():
    found = licenses.NoticeSearch().find(b"x Released under the MIT Licence. y; Apache License, Version 2.0")
    assert found["n_words"] == 12 and found["phrases"] == [{"label": "apache-2", "first_word": 7}]
    [notice] = [n for n in found["notices"] if n["label"] == "mit"]
    assert notice["first_word"] == 1 and 0 < notice["errors"] <= 2
    assert licenses.NoticeSearch().find(b"") == {"n_words": 0, "phrases": [], "notices": []}


@pytest.mark.parametrize(
    ("text", "want"),
    [
        ("licensed under the MPL license", {"mpl"}),
        ("released under the MS license", set()),
        ("licensed under the Apache License, Version 1.1", {"apache-1.1"}),
        ("Licenced under the Apache Licence, Version 2.0!", {"apache-2"}),
        ("licensed under the GNU General Public License version 1", {"gpl-1"}),
        ("licensed under the GNU Generel Public License version 2", {"gpl-2"}),
        ("licenced under the GNU General Public Licence version 2", {"gpl-2"}),
        ("licensed under the GNU Lesser General Public License", {"lgpl"}),
        ("licensed under CC BY-ND 4.0", {"cc-by-nd"}),
        ("relased under the MIT lisense", {"mit"}),
    ],
)
def test_names_of_licenses_allow_no_error(text, want):
    assert {n["label"] for n in licenses.NoticeSearch().find(text.encode())["notices"]} == want


def test_every_notice_of_a_long_text_is_found():
    notice = b"Released under the MIT licence. Apache License, Version 2. "
    found = licenses.NoticeSearch().find(notice * 5000)
    assert [n["first_word"] for n in found["notices"]] == list(range(0, 45000, 9))
    assert [n["first_word"] for n in found["phrases"]] == list(range(5, 45000, 9))


def test_main_text_leaves_out_what_surrounds_it():
    text = "Some long enough prose, with marks and more words. " * 3
    page = f"<nav><a href=/>Home</a></nav><script>a='</p>'</script><article><h1>A &amp; B</h1><p>{text}<p>x\n y</article><div class=comments><p>{text}</div><footer>c</footer>"
    nodes = main_text.page_tree(page)
    rows = np.c_[main_text.node_features(nodes), main_text.marked_labels(nodes)]
    model = main_text.fit_trees(*main_text._varied(np.concatenate([rows] * 40)))
    for shown in (page, page.replace("article>", "div>")):
        nodes = main_text.page_tree(shown)
        assert main_text.kept_blocks(nodes, model.margins(main_text.node_features(nodes))) == ["A & B", text.strip(), "x y"]
    assert main_text.kept_blocks(main_text.page_tree(""), np.zeros(1)) == []


def test_nearest_examples_equal_all_cosines(spark, monkeypatch):
    rude = ["grumblefish", "snarkwit"]  # stand for toxic words
    texts = [" ".join(prose(k) + ([rude[k // 4 % 2]] * (1 + k % 3) if k % 4 == 0 else [])) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    index = fit_nearest_examples(table(spark, texts), labels)
    dense = np.zeros((len(index.names), len(index.terms)))
    for term in range(len(index.terms)):
        span = slice(index.start[term], index.start[term + 1])
        dense[index.example[span], term] = index.weight[span]
    assert len(index.names) == 200 and dense.any(axis=1).all() and (dense**2).sum(axis=1) == pytest.approx(1)  # clean examples too, over all terms
    rnd = np.random.default_rng(3)
    vectors = [(np.sort(rnd.choice(len(index.terms), 40, replace=False)), rnd.integers(1, 5, 40)) for _ in range(30)] + [(np.arange(len(index.terms)), np.arange(1, len(index.terms) + 1))]
    without = rnd.integers(0, 200, len(vectors))
    monkeypatch.setattr(toxicity, "BLOCK", 8)  # so that some blocks are skipped
    for (places, times), own, (near, similar) in zip(vectors, without, index.nearest(vectors, without), strict=True):
        every = dense[:, places] @ index._scaled(places, times)
        every[own] = 0
        assert similar == pytest.approx(np.sort(every)[::-1][: len(near)], abs=1e-6) and every[near] == pytest.approx(similar, abs=1e-6)
        assert len(near) == min(15, (every > 0).sum())
    scores = {r.doc_id: r.s for r in table(spark, ["fine words", "Snarkwit!", None, ""]).select("doc_id", index.score("text")["score"].alias("s")).collect()}
    assert scores[1] > 0.7 and max(scores[0], scores[2], scores[3]) < 0.3


@pytest.mark.parametrize("report, label", [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")])
def test_classifiers_hold_on_documents_they_have_not_seen(spark, report, label):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    right = report(spark, root).where("held_out").join(labels, "doc_id").groupBy("label").agg(F.avg((F.col("predicted") == F.col("label")).cast("int")).alias("share")).collect()
    assert len(right) == 2 and all(r["share"] > 0.9 for r in right)


def test_models_without_labels_score_everything(spark):
    docs, labels = table(spark, ["a", None]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for column in (fit_quality(docs, labels).score("text"), fit_nearest_examples(docs, labels).score("text")["score"]):
        assert {round(r[0], 2) for r in docs.select(column).collect()} <= {0.45, 0.5}


def test_documents_are_kept_or_dropped_by_id_and_text(spark):
    docs = table(spark, ["a", "a", "b", None], [1, 1, 1, None])
    chosen = docs.where("text = 'a' or text is null").select("doc_id", F.xxhash64("text").alias("text_key"))
    assert sorted((r.doc_id or 0, r.text or "") for r in keep_documents(docs, chosen).collect()) == [(0, ""), (1, "a")]
    rest = drop_documents(docs, chosen)
    assert rest.columns == docs.columns and [r.text for r in rest.collect()] == ["b"]


def test_frequent_lines_are_a_share_of_their_host_or_long(spark):
    notice, passage = "read more news on our front page", " ".join(prose(900, 60))
    small = [f"{notice}\n{' '.join(prose(k))}" for k in range(12)] + [f"{passage}\n{' '.join(prose(k))}" for k in range(20, 32)]
    large = small + [" ".join(prose(k)) for k in range(1000, 1700)]
    for docs, want in ((small, 7), (large, 0)):  # 12 texts are half of the small host and less than 2 % of the large one
        got = {r.doc_id: r.n_frequent_words for r in line_rules(table(spark, docs)).collect()}
        assert [got[k] for k in range(24)] == [want] * 12 + [60] * 12


def test_copies_in_many_partitions_are_compared_once(spark, monkeypatch):
    compared, linked = [], near_duplicates_module._linked

    def counted(rows, alike):
        compared.append(rows.groupBy("grp", "node").count().agg(F.max("count")).first()[0])
        return linked(rows, alike)

    monkeypatch.setattr(near_duplicates_module, "_linked", counted)
    page = prose(5, 100)
    docs = table(spark, [" ".join([*page, f"v{k % 3}"]) for k in range(48)]).repartition(8)
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0} and compared == [1, 1]


def test_only_elements_that_end_are_left_out():
    page = "<div>a<svg-icon name=x></svg-icon> b<svg width='1' /> c<svg><title>no</title></svg> d<button-group>e</button-group><select>no</select><button>f<p>g</div><textarea>no"
    assert " ".join(node.text for node in main_text.page_tree(page) if node.text) == "a b c d e f g"


def test_siblings_count_to_the_last():
    nodes = main_text.page_tree("<div>" + "<h2>x</h2>" * 50 + "<p>y</p>" * 150 + "</div>")
    shares = {node.tag: row[11] for node, row in zip(nodes, main_text.node_features(nodes), strict=True) if not node.text}
    assert (shares["h2"], shares["p"]) == (0.25, 0.75)
