"""Packing, archives, fingerprints, licences, benchmark questions and text scores."""

import random
import zlib

import pyarrow as pa
import pytest

from fleetspark.llm import decontamination, fingerprints, license_scan, packing, quality, toxicity, warc
from fleetspark.llm.kernels import text_chunks


def table(spark, texts, column="text"):
    return spark.createDataFrame(list(enumerate(texts)), f"doc_id long, {column} string").repartition(3)


def test_pieces_are_powers_of_two_and_give_the_tokens_back(spark):
    from tokenizers import Tokenizer
    path = packing.tokenizer_file("word_bpe_49k.json")
    texts = [None, "", "  a,b. It's 3.5 kg!\tÉcole...\n", "word " * 700, "x" * 3000, "<|endoftext|>"]
    rows = packing.pack_by_powers_of_two(table(spark, texts), path, 2, 256).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(path)
    for n, text in enumerate(texts):
        own = [r for r in rows if r["doc_id"] == n]
        ids = b"".join(bytes(r["ids"]) for r in own)
        assert ids == b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 256 and r["doc_tokens"] == len(ids) // 4 for r in own)
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    with pytest.raises(ValueError):
        packing.pack_by_powers_of_two(table(spark, texts), path, 2, 100)


def test_archives_give_the_pages_back(spark, tmp_path):
    pages = ["<p>same</p>", "<p>same</p>", None, "", "<h1>é</h1>\r\n\r\nWARC/1.1\r\n", *[f"<p>{k}</p>" * 50 for k in range(200)]]
    frame = table(spark, pages, "html").withColumnsRenamed({"doc_id": "page_id"}).selectExpr("*", "if(page_id % 2 = 0, 'http://a/ü x', null) as url")
    index = warc.write_archives(frame, str(tmp_path))
    got = {r["id"]: r for r in warc.read_archives(index.select("archive").distinct(), str(tmp_path)).collect()}
    assert len(got) == len(pages) == index.count()
    for n, page in enumerate(pages):
        data = (page or "").encode()
        assert (got[n]["payload_bytes"], got[n]["payload_digest"]) == (len(data), warc.base32_sha1(data))
        assert (got[n]["record_type"], got[n]["refers_to"]) == {0: ("revisit", 1), 2: ("revisit", 3)}.get(n, ("response", None))
        assert got[n]["payload"] is None if n in (0, 2) else bytes(got[n]["payload"]) == data
    one = index.where("id = 50").first()
    with open(tmp_path / one["archive"], "rb") as f:
        reader = warc.archived_records(f)
        assert b"".join(iter(lambda: reader.read(1 << 16), b"")).count(b"WARC-Record-ID: <urn:page:50>") == 1


def test_fingerprints_are_equal_only_for_equal_texts_and_locate_edits(spark):
    rng = random.Random(3)
    paragraphs = [" ".join(f"w{rng.randrange(999)}" for _ in range(60)) for _ in range(12)]
    text = "\n\n".join("\n".join(paragraphs[k : k + 3]) for k in range(0, 12, 3))
    edited = text.replace(paragraphs[4][:20], "edit", 1)
    a, b, same, empty, blank = fingerprints.fingerprint_texts(pa.array([text, edited, text, None, " "]))
    assert a == same and a[:32] != b[:32] and empty != blank
    assert 0.8 < fingerprints.likeness(a, b) < 1 == fingerprints.likeness(a, same)
    assert fingerprints.likeness(a, empty) == 0
    lines = text.split("\n")
    assert [lines[k] for k in fingerprints.edited_paragraphs(a, b)] == [paragraphs[4]]
    out = fingerprints.with_fingerprints(table(spark, [text, None]).selectExpr("*", "'old' as print"), {"print": "text"}).orderBy("doc_id").collect()
    assert [r["print"] for r in out] == [a, empty]


def test_licences_by_phrase_and_by_most_words(spark):
    texts = ["Under the MIT\nLicense. under the mit license", None, "CC-BY-NC", "It is licensed under GNU General Public License, version 3",
             "Ümit license", "the license", "apache license Version 2.0"]
    out = {r["doc_id"]: tuple(r)[1:] for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert out[0] == (8, 2, 0, 4, "mit", "mit", 1.0)
    assert out[1] == (0, 0, None, None, "", "", 0.0)
    assert out[2][:5] == (3, 1, 0, 0, "cc-by-nc")
    assert out[3][1] == 0 and out[3][4:6] == ("", "gpl-3") and 0.8 <= out[3][6] < 1
    assert out[4][1] == out[5][1] == 0 and out[4][5] == out[5][5] == ""
    assert out[6][4] == "apache-2"


def test_licence_notices_may_have_words_in_between(spark):
    texts = ["Released under the terms of the MIT license.", "licensed under the terms of the GNU General Public License version 3",
             "Under the MIT license, as they say", "MIT " + "and so on " * 9 + "under the license"]
    out = {r["doc_id"]: (r["n_base"], r["labels"], r["score"]) for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert out == {0: (0, "mit", 1.0), 1: (0, "gpl-3", 1.0), 2: (1, "mit", 1.0), 3: (0, "", 0.0)}


def test_questions_are_found_with_other_numbers_and_names(spark):
    # Questions and documents are made up for the test.
    question = "A farmer called Anna sells 12 kg of apples to Paul and keeps 5 kg of apples for the winter, so how much did she have?"
    other = question.replace("Anna", "Rosa").replace("Paul", "Ivan").replace("12", "3,5").replace("5 kg", "9 kg")
    uneven = question.replace("Anna", "Rosa").replace("5 kg", "9 lb")
    docs = table(spark, ["Intro. " + question, other, None, "", "A farmer sells apples in the winter.", uneven])
    bench = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    got = {r["doc_id"]: r["reworded"] for r in decontamination.find_leaks(docs, bench).collect()}
    assert got[0] is False and got[1] is True and not got.keys() & {2, 3, 4}
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, bench).collect()} == set(range(6)) - got.keys()


def test_long_excerpts_of_long_questions_are_found(spark):
    # The passage is made up for the test.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    words[50:56] = ["Anna", "3", "kg", "Anna", "4", "kg"]
    excerpts = [words[100:150], words[40:62], words[100:110], words[100:110] + ["else"] + words[110:120],
                words[40:50] + ["Rosa", "3", "kg", "Ivan"] + words[54:90]]
    docs = table(spark, ["Before it " + " ".join(e) + " and after" for e in excerpts])
    bench = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.find_leaks(docs, bench).collect()} == {0, 1, 4}


@pytest.mark.parametrize("label, fit, score", [("toxic", toxicity.fit_toxicity, toxicity.score_toxicity),
                                               ("quality", quality.fit_quality, quality.score_quality)])
def test_scores_separate_held_out_labels(spark, data_root, label, fit, score):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    test = [r for r in labels.collect() if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1]
    model = fit(docs, labels.where("crc32(string(doc_id)) % 3 != 1"))
    scores = {r["doc_id"]: r["score"] for r in score(docs, model).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    groups = [[scores[r["doc_id"]] for r in test if r[label] == k] for k in (0, 1)]
    wins = sum((b > a) + 0.5 * (b == a) for b in groups[1] for a in groups[0])
    assert wins / len(groups[0]) / len(groups[1]) > 0.95


def test_every_part_of_a_word_counts_in_any_script():
    # Sentences are made up for the test.
    def features(*texts):
        rows, terms = toxicity.HASHING.terms(*next(text_chunks(pa.array(texts)))[2:])
        return [set(terms[rows == n].tolist()) for n in range(len(texts))]

    for calm, harsh, insult in (("今天天气很好我们去公园", "今天天气很好你这个笨蛋真烦", "笨蛋"), ("วันนี้อากาศดีมาก", "วันนี้อากาศดีคนโง่มาก", "โง่")):
        calm, harsh, insult = features(calm, harsh, insult)
        assert insult <= harsh and not insult <= calm
    for one, other in (("interesting", "interested"), ("переводчик", "переводить")):
        one, other = features(one, other)
        assert one & other and one - other and other - one
    assert features("笨", "蛋")[0].isdisjoint(features("笨", "蛋")[1])
    assert features("", "笨蛋", "a")[0] == set()


def test_scores_without_labels_are_constant(spark):
    docs, labels = table(spark, ["a b", None]), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity), (quality.fit_quality, quality.score_quality)):
        assert len({r["score"] for r in score(docs, fit(docs, labels)).collect()}) == 1


def test_fingerprints_do_not_depend_on_the_batch(data_root):
    import pyarrow.parquet as pq
    texts = pq.read_table(f"{data_root}/sf0.01/documents.parquet", columns=["text"])["text"].combine_chunks()
    together = fingerprints.fingerprint_texts(texts)
    assert together == [fingerprints.fingerprint_texts(texts.slice(k, 1))[0] for k in range(len(texts))]
