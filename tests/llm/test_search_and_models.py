"""Conversation trie, ranked search and language model against plain versions on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetspark.llm import conversation_trie, language_model, lexical_search
from fleetspark.session import ship_package

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def made_up_texts(seed, count=300):
    """Texts of few words, so that words, pairs and scores repeat; with copies, empty texts and one long text."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(60)] + ["Éa", "THE", "the", "x-y", "7"]
    texts = [" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(30))) for _ in range(count)]
    return [*texts, texts[5], texts[5], None, "", " \n\t", "lone", "w1 " * 300_000]


def expected_nodes(conversations):
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p, own in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += children[p] == 0
            saved[p[:d]] += (len(own) - 1) * len(p[-1][1].encode()) if p else 0
    return sorted((own[0], len(p), members[p[:-1]][0] if p else -1, len(own), children[p], leaves[p], saved[p], hashlib.sha256(
        ",".join(str(c) for c in own if len(conversations[c]) == len(p)).encode()).hexdigest()) for p, own in members.items())


@pytest.mark.parametrize("block", [3, 2048])
def test_trie_nodes(block, spark):
    rng = random.Random(block)  # the turns are made up for this test
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["a", "é", ""])) for _ in range(rng.randrange(5))] for c in range(-3, 90)}
    conversations[200] = [("user", "a")] * 60
    rows = [(c, None if k == 0 else k, r or None, t or None, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, key string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id int")
    got = conversation_trie.prefix_trie(turns, ids, block=block).collect()
    assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in got) == expected_nodes(conversations)
    assert conversation_trie.prefix_trie(turns.where("false")).count() == 0


def test_ranking_is_exact_with_ties(spark):
    texts = made_up_texts(4)
    items = [(1, "w0 W0 the w7 ?"), (2, texts[5]), (3, None), (3, "lone"), (4, "unknown"), (None, "Éa x"), (1, "w0 W0 the w7 ?")]
    docs = spark.createDataFrame([(n or None, t, 0) for n, t in enumerate(texts)], "doc_id long, text string, score int").repartition(4)
    frame = spark.createDataFrame(items, "item_id int, text string")
    got = [tuple(r) for r in lexical_search.rank_documents(docs, frame, 7).collect()]

    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOW))
    counted = {n: Counter(terms(t)) for n, t in enumerate(texts) if terms(t)}
    length, df = sum(c.total() for c in counted.values()), Counter(w for c in counted.values() for w in c)
    expected = []
    for item, text in set(items):
        scores = Counter()
        for w in terms(text):
            weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[w] + 1)))
            for n, c in counted.items():
                scores[n] += weight * (10**9 * c[w] // (1000 * c[w] + 12 * (75 + 25 * c.total() * len(counted) // length)))
        best = sorted((-s, n) for n, s in scores.items() if s > 0)[:7]
        expected += [(item, k + 1, n or None, -s) for k, (s, n) in enumerate(best)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert lexical_search.rank_documents(docs.where("false"), frame).count() == 0
    assert lexical_search.rank_documents(docs, frame.where("false")).count() == 0


def test_reading_stops_before_the_end_of_the_lists():
    reads = []

    class Impacts(np.ndarray):
        def __getitem__(self, at):
            reads.append(at)
            return super().__getitem__(at)

    many = np.arange(100_000)
    lists = [(many[:40], np.full(40, 1000).view(Impacts)), (many[::-1], np.sort(np.arange(100_000) % 9)[::-1].copy().view(Impacts))]
    docs, scores = lexical_search.read_until_resolved(lists, len(many), 5, 5000)
    assert len(docs) == 0 and max(r.stop for r in reads if isinstance(r, slice)) < 1000


def test_language_model_scores(spark):
    texts = made_up_texts(9)
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").repartition(4)
    train = docs.where("doc_id % 3 > 0")
    model = language_model.fit_language_model(train)
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOW)) + [None]
    counts, pairs = Counter(), Counter()
    for n, t in enumerate(texts):
        if n % 3:
            counts.update(words(t))
            pairs.update(zip([None, *words(t)], words(t)))
    total, norm = counts.total(), counts.total() + 0.1 * (len(counts) + 1)
    assert (model.total, model.distinct) == (total, len(counts))
    whole = {r["doc_id"]: r for r in language_model.score_texts(docs, model).collect()}
    cut = language_model.score_texts(docs, model, segment_bytes=sum(model.sizes) // 3).collect()
    assert len(model.segments(sum(model.sizes) // 3)) > 2 and len(cut) == len(texts) + 1
    for row in cut:
        own = words(texts[row["doc_id"]])
        alone = [(counts[w] + 0.1) / norm for w in own]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(sum(map(math.log10, alone)), rel=1e-9)
        assert row["score"] == pytest.approx(whole[row["doc_id"]]["score"], rel=1e-9)
        exact = sum(math.log10((pairs[b, w] + 50 * p) / (counts[b] + 50)) for b, w, p in zip([None, *own], own, alone))
        assert row["score"] == pytest.approx(exact, abs=0.16 * len(own) + 1)  # counts are known to within a factor of 1.42
    empty = language_model.fit_language_model(train.where("false"))
    assert {r["n_known"] for r in language_model.score_texts(docs, empty).collect()} == {0}
    assert language_model.score_texts(docs.where("false"), model).count() == 0


def test_filters_never_lose_a_key():
    rng = np.random.RandomState(1)
    keys = np.sort(rng.randint(0, 1 << 48, 20_000).astype(np.uint64))
    counts = rng.geometric(0.2, len(keys)) ** 3
    data, bits = language_model.filter_slice(keys, counts)
    part = language_model.Segment(0, 1, keys[:0], counts[:0], np.frombuffer(data, np.uint8), np.zeros(4, np.uint64), np.full(4, bits, np.uint64))
    found = part.pair_uses(keys, np.full(len(keys), 1 << 40))
    assert (language_model.levels_of(np.maximum(found, 1)) >= language_model.levels_of(counts)).all()
    absent = part.pair_uses(rng.randint(0, 1 << 48, 20_000).astype(np.uint64), np.full(20_000, 1 << 40))
    assert (absent > 0).mean() < 0.03
