"""Line, passage and near-duplicate removal against brute force on small texts with odd rows."""

import hashlib
import random

import pytest

from fleetspark.llm.jaccard_join import InvertedLists, keep_one_of_each, link_similar
from fleetspark.llm.line_dedup import drop_common_lines
from fleetspark.llm.suffix_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, line string, n_lines string"


def table(spark, texts, parts=3):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA).repartition(parts)


def test_lines_in_enough_documents_go_everywhere(spark):
    texts = [(1, "Menu\n\nown  line\n menu\t"), (2, "MENU\nother"), (3, None), (4, ""), (5, "Ümenu\nümenu"), (6, "menu"), (None, "menu\nlast\n")]
    out = {r["doc_id"]: r for r in drop_common_lines(table(spark, texts), min_docs=4).collect()}
    assert {k: (r["text"], r["n_lines"], r["n_dropped"]) for k, r in out.items()} == {
        1: ("\nown  line", 4, 2), 2: ("other", 2, 1), 3: ("", 1, 0), 4: ("", 1, 0), 5: ("Ümenu\nümenu", 2, 0), 6: ("", 1, 1), None: ("last\n", 3, 1)}
    assert out[1]["line"] == "x"


def test_rows_delivered_twice_count_as_one_document(spark):
    rows = table(spark, [(1, "a"), (1, "a"), (1, "a"), (2, "a")])
    assert [r["text"] for r in drop_common_lines(rows, min_docs=3).collect()] == ["a"] * 4
    assert drop_common_lines(rows.limit(0)).count() == 0


def brute_passages(texts, length):
    places = {}
    for n, t in enumerate(texts):
        for s in range(len(t) - length + 1):
            places.setdefault(t[s : s + length], []).append((n, s))
    gone = [bytearray(len(t)) for t in texts]
    for where in places.values():
        for n, s in where if len(where) > 1 else ():
            gone[n][s : s + length] = b"\1" * length
    return [bytes(b for b, g in zip(t, m) if not g) for t, m in zip(texts, gone)]


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnop", "äb "])
def test_repeated_passages_match_brute_force(spark, letters):
    rng = random.Random(letters)
    passage = "".join(rng.choices(letters, k=150))
    texts = [None, "", "short", "a" * 130]
    for _ in range(40):
        cut = sorted(rng.sample(range(len(passage)), 2))
        texts.append("".join(rng.choices(letters, k=rng.randrange(60))) + passage[cut[0] : cut[1]] + "".join(rng.choices(letters, k=rng.randrange(60))))
    texts += texts[-2:]
    out = {r["doc_id"]: r for r in drop_repeated_passages(table(spark, list(enumerate(texts))), length=50, gram=16).collect()}
    for n, kept in enumerate(brute_passages([(t or "").encode() for t in texts], 50)):
        assert bytes(out[n]["kept"]) == kept
        assert out[n]["n_removed"] == out[n]["n_bytes"] - len(kept)


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()


def test_links_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "two words", "Two  words", "one"]
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(10, 90))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(9)}"
            texts.append(" ".join(copy))
    sets, parent = [shingle_set(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    rows = table(spark, list(enumerate(texts)))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_similar(rows).collect()}
    assert got == {n: (len(s), parent[n]) for n, s in enumerate(sets)}
    assert {r["doc_id"] for r in keep_one_of_each(rows.union(rows)).collect()} == set(parent)


def test_a_set_with_many_copies_keeps_its_links_in_any_row_order(spark):
    words = [f"w{k}" for k in range(60)]
    texts = [(i, " ".join(words)) for i in range(150, 0, -1)] + [(0, " ".join([*words[:-1], "other"]))]
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA).coalesce(1)
    assert {r["component_id"] for r in link_similar(rows).collect()} == {0}


def test_lists_left_out_of_the_merge_still_count():
    import numpy as np
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.zipf(1.3, 60) % 300) for _ in range(200)]
    index = InvertedLists(np.concatenate(sets), np.repeat(np.arange(200), [len(s) for s in sets]))
    for query in sets[:20]:
        for least in (1, len(query) // 2, len(query)):
            found, counts = index.occurring(query, max(1, least))
            common = {k: len(np.intersect1d(query, s)) for k, s in enumerate(sets)}
            assert dict(zip(found.tolist(), counts.tolist())) == {k: c for k, c in common.items() if c >= max(1, least)}


def test_query_tokens_without_a_list_count_for_nothing():
    import numpy as np
    index = InvertedLists(np.array([10, 20, 30, 20]), np.array([0, 0, 0, 1]))
    for query, least, expected in (([5, 6, 10, 15, 20, 40], 1, {0: 2, 1: 1}), ([5, 6, 10, 15, 20, 40], 3, {}), ([40, 50], 1, {})):
        found, counts = index.occurring(np.array(query), least)
        assert dict(zip(found.tolist(), counts.tolist())) == expected


def test_kept_digest_is_that_of_the_remaining_bytes(spark):
    row = drop_repeated_passages(table(spark, [(1, "é" * 10)]), length=50, gram=16).first()
    assert hashlib.sha256(bytes(row["kept"])).hexdigest() == hashlib.sha256(("é" * 10).encode()).hexdigest()
