"""Text encoding, ranked search and collocations against plain versions, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillwise.llm.collocations import PhraseTrie, collocations
from tillwise.llm.shared_search import search, sharing_graph
from tillwise.llm.tokens import read_tokenizer
from tillwise.llm.word_trie import MergeTable, text_of_ids, token_ids

#: Extra columns take names that operators use themselves.
SCHEMA = "doc_id long, lang string, text string, n long, key string, terms string, score double"


def table(spark, rows):
    return spark.createDataFrame([(i, lang, text, 1, "k", "t", 0.5) for i, lang, text in rows], SCHEMA)


def lower(text):
    return re.sub("[A-Z]+", lambda x: x[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    texts = [None, "", " \n\t", "one", "ONE", "é ñ Ü w1", "w1 w2 w3. W4 w5", "w1 w2 w3. W4 w5", "w1 " * 3000, "<|endoftext|> w1<|endoftext|>"]
    for _ in range(400):
        words = [f"w{min(rnd.randrange(1, 30), rnd.randrange(1, 30))}" for _ in range(rnd.randrange(1, 60))]
        texts.append("".join(w + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "! "]) for w in words))
    return [(None if k == 3 else k // 2, [None, "en", "de"][k % 3], text) for k, text in enumerate(texts)]


def test_trie_encodes_and_decodes_as_the_tokenizer(spark, rows):
    rnd = random.Random(5)
    plain = Tokenizer.from_str(read_tokenizer())
    texts = [text for *_, text in rows] + ["aaaa aaaaa", "\x00\x01�", "=-" * 300, "日本 語テキスト 🙂🙂", "it's we'll 'tis", "a  b", "x  <|endoftext|>  y"]
    texts += ["".join(rnd.choice("ab 's\n\t!?é日0x<|>") for _ in range(rnd.randrange(60))) for _ in range(800)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").select("doc_id", token_ids("text", read_tokenizer()).alias("ids"))
    got = {r.doc_id: (r.ids, r.back) for r in docs.select("*", text_of_ids("ids", read_tokenizer()).alias("back")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == (plain.encode(text or "", add_special_tokens=False).ids, text or "")


def test_parts_of_characters_decode_as_the_tokenizer(spark):
    plain = Tokenizer.from_str(read_tokenizer())
    lists = [plain.encode("日本語🙂é").ids[k:] for k in range(6)] + [[], [50256]]
    docs = spark.createDataFrame([(x,) for x in lists] + [(None,)], "ids array<int>")
    assert [r[0] for r in docs.select(text_of_ids("ids", read_tokenizer())).collect()] == [plain.decode(x, skip_special_tokens=False) for x in lists] + [""]


def test_words_merged_in_two_ways_are_refused():
    with pytest.raises(ValueError, match="two ways"):
        MergeTable('{"model": {"vocab": {"a": 0, "aa": 1, "aaa": 2}, "merges": ["a a", "a aa", "aa a"]}}')


def plain_search(rows, items, best):
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [(i, c) for i, _, text in rows if (c := Counter(word.findall(lower(text))))]
    n_docs, n_words = len(docs), sum(c.total() for _, c in docs)
    having = Counter(t for _, c in docs for t in c)
    terms = defaultdict(set)
    for item, text in items:
        terms[item].update(word.findall(lower(text)))
    out = []
    for item, own in terms.items():
        found = []
        for i, c in docs:
            m = 10 + 90 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c)
            if score > 0:
                found.append((-score, i is not None, i))
        out += [(item, k + 1, i, -score) for k, (score, _, i) in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:best])]
    return Counter(out)


def test_search_equals_a_scan_of_each_query(spark, rows):
    rnd = random.Random(6)
    items = [(k, " ".join(f"w{rnd.randrange(40)}" for _ in range(rnd.randrange(1, 25)))) for k in range(30)]
    items += [(3, "w1 w2"), (31, None), (32, ""), (33, "nothing"), (None, "W3 w4"), (34, "w1 w2 w3 w4"), (34, "w1 w2 w3 w4")]
    queries = spark.createDataFrame([(i, t, "q") for i, t in items], "item_id long, text string, query string")
    want = plain_search(rows, items, 7)
    assert Counter(tuple(r) for r in search(table(spark, rows), queries, best=7).collect()) == want
    assert Counter(tuple(r) for r in search(table(spark, rows), queries, best=7, queries_at_once=9).collect()) == want
    assert search(table(spark, []), queries).count() == search(table(spark, rows), queries.limit(0)).count() == 0


def test_shared_terms_are_added_once():
    queries = [{0, 1, 2, 3}, {0, 1, 2, 4}, {0, 1, 5}, {6}]
    graph = sharing_graph(queries, 7)
    assert len(graph.nodes) < sum(map(len, queries))
    values = np.zeros((graph.size, 1), np.int64)
    values[:7, 0] = [1, 10, 100, 1000, 10_000, 100_000, 1_000_000]
    assert graph.sums(values)[:, 0].tolist() == [1111, 10_111, 100_011, 1_000_000]


def plain_collocations(rows, least, longest, best):
    count, total, out = defaultdict(Counter), Counter(), []
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                count[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in count.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]}
        ranked = []
        for p, a in known.items():
            if p not in inner:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:best])]
    return sorted(out)


@pytest.mark.parametrize(("least", "best", "at_once"), [(4, 50, 500_000), (6, 10_000, 20), (10_000, 5, 20)])
def test_collocations_equal_a_count_of_all_phrases(spark, rows, least, best, at_once):
    got = collocations(table(spark, rows), min_count=least, max_words=4, best=best, trie_phrases=at_once)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(rows, least, 4, best)


def test_collocations_without_rows_or_limit(spark, rows):
    assert collocations(table(spark, [])).count() == 0
    assert collocations(table(spark, rows), min_count=5, best=None).count() == len(plain_collocations(rows, 5, 5, 10**9))


def test_phrase_trie_finds_every_place():
    rnd = np.random.default_rng(2)
    text = rnd.integers(0, 40, 3000).astype(np.uint64) * np.uint64(1 << 57)
    phrases = np.unique(np.lib.stride_tricks.sliding_window_view(text, 3)[::7], axis=0)
    row = {tuple(p): i for i, p in enumerate(phrases.tolist())}
    assert PhraseTrie(phrases).find(text).tolist() == [row.get(tuple(text[i : i + 3].tolist()), -1) for i in range(len(text))]
