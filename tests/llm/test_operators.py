"""Each operator against a plain version in Python, over rows with NULLs, copies, empty and very long texts."""

from __future__ import annotations

import os
from collections import defaultdict
from hashlib import sha1

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import (credentials, decontaminate, language_id, line_dedup, near_dedup, packing, substring_dedup,
                          toxicity, vector_dedup, warc)


def test_passages_match_plain_search(spark, documents, texts):
    items = [(1, " ".join(texts[0][1].split()[2:16])), (2, "One"), (3, None), (None, texts[7][1]), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    wanted = defaultdict(set)
    for item, text in items:
        words = decontaminate.words_of((text or "").encode())
        for i in range(max(1, len(words) - 9) if words else 0):
            wanted[tuple(words[i:i + 10])].add(item)
    for passes in (200_000, 7):
        found = {r.doc_id: r for r in decontaminate.find_passages(documents, benchmark, windows_per_pass=passes).collect()}
        assert len(found) == len(texts)
        for i, text in texts:
            words, hit, held = decontaminate.words_of((text or "").encode()), set(), set()
            for window, ids in wanted.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        held |= {str(x) for x in ids if x is not None}
            assert sum(s.end - s.start for s in found[i].spans) == len(hit)
            assert found[i]["items"] == sorted(held)


def test_repeated_lines_stay_in_one_document(documents, texts):
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(documents).collect()}
    shared = [i for i, t in texts if t and "many pages" in t]
    assert [rows[i].n_dropped for i in shared] == [1] * (len(shared) - 1) + [0]
    copies = [i for i, t in texts if t == texts[3][1]]  # three documents of one line
    assert [rows[i].text for i in copies] == ["", "", texts[3][1]]
    for i, text in texts:
        if i not in shared + copies:
            assert rows[i].text == (text or "") and rows[i].n_dropped == 0
    assert rows[shared[0]].text == "\n".join(x for k, x in enumerate(dict(texts)[shared[0]].split("\n")) if k != 1)


def test_near_duplicates_match_all_pairs(documents, texts):
    sets = {}
    for i, text in texts:
        words = (text or "").split()
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, old = min(root[a], root[b]), {root[a], root[b]}
                root = {k: low if v in old else v for k, v in root.items()}
    rows = near_dedup.group_near_duplicates(documents, 2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (i, len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_dedup.group_near_duplicates(documents.limit(0), 2).count() == 0


def test_repeated_passages_match_plain_scan(documents, texts):
    seen, wanted = set(), {}
    for i, text in texts:
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        wanted[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(documents).collect()} == wanted


def test_packing_keeps_every_token(documents, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack(documents, file).collect()
    ids, sequences = defaultdict(list), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 2048
    for i, text in texts:
        assert ids[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a.example/ü", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example", None), (4, "x\r\ny", ""), (5, "u", "z" * 90_000)]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")
    rows = {r.page_id: r for r in warc.read_pages(spark, f"{scratch}/archives").collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    assert [rows[i].payload_bytes for i in range(1, 6)] == [len((h or "").encode()) for _, _, h in pages]
    assert sha1(rows[5].payload).digest() == sha1(b"z" * 90_000).digest()


def test_dictionary_is_embedded():
    records = [warc.write_record(i, "u", f"<html><p>number {i}</p> and the same tail of every page</html>".encode() * 9,
                                 sha1(f"<html><p>number {i}</p> and the same tail of every page</html>".encode() * 9).digest(),
                                 None, "2024-01-01T00:00:00Z") for i in range(3000)]
    archive = warc.write_archive(records)
    assert archive[:4] == b"\x5d\x2a\x4d\x18"
    assert [r["page_id"] for r in warc.read_archive(archive)] == list(range(3000))


def test_weak_parts_need_a_partner(spark):
    # the credentials are made up for the test
    sure, weak = 'token = "abcdef123"', "login: somebody"
    rows = spark.createDataFrame([(1, f"é {sure} then {weak}"), (2, weak), (3, f"{sure}{' ' * 900}{weak}"), (4, None), (5, "token=abc")],
                                 "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in credentials.find_secrets(rows).collect()}
    assert found[1] == [("assign", 2, 20), ("account", 27, 42)]
    assert found[2] == found[4] == found[5] == [] and [s[0] for s in found[3]] == ["assign"]


def test_vectors_match_all_pairs(spark):
    random = np.random.default_rng(1)
    base = random.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + random.normal(size=(20, 16)) * 0.03, base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r.vec_id: r for r in vector_dedup.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(len(vectors))] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 904))


def test_maximal_passages():
    # the best passages of a sequence, found by hand
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert toxicity.passages(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_toxic_texts_are_told_apart(spark, texts):
    rows = [(i, (t or "") + (" vile rubbish vile" if i % 3 == 0 else ""), int(i % 3 == 0)) for i, t in texts]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    scores = toxicity.score(table, model).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in scores]) > 0.9
    assert toxicity.fit(table, table.limit(0)).score("vile") < 0.5


@pytest.fixture(scope="module")
def tagger():
    samples = {"en": "the weather is nice and the children with them were thinking", "fr": "le temps est beau et les enfants avec eux pensaient"}
    return language_id.learn([(language_id.words(t), k) for k, t in samples.items()] * 40)


def test_switched_text_is_split(spark, tagger):
    rows = spark.createDataFrame([(1, "the children were with them les enfants pensaient avec eux"), (2, None), (3, "12 !?")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify(rows, tagger).collect()}
    assert [p.lang for p in got[1].parts] == ["en", "fr"]
    assert got[2].lang_pred == got[3].lang_pred == "und"


def test_forward_backward_matches_enumeration(tagger):
    emission, move = np.array([[0.2, 1], [1, 0.5], [0.3, 1]]), np.array([[2.0, 1], [0.5, 3]])
    ahead, back = language_id.forward_backward(emission, move, np.array([3]))
    both = ahead * back / (ahead * back).sum(1, keepdims=True)
    weight = {(a, b, c): emission[0, a] * move[a, b] * emission[1, b] * move[b, c] * emission[2, c]
              for a in (0, 1) for b in (0, 1) for c in (0, 1)}
    wanted = sum(w for path, w in weight.items() if path[1] == 0) / sum(weight.values())
    assert both[1, 0] == pytest.approx(wanted)


def test_both_encoders_give_the_same_ids(texts):
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks = packing.byte_ranks(vocabulary)
    quick, plain = packing.encoder(vocabulary.to_str(), ranks), packing.encoder(vocabulary.to_str(), None)
    odd = ["", " ", "  a  b\n\n c\t", "<|endoftext|> don't we'll I'M", "naïve 你好 \U0001f600‍ ½ 12٣", "x" * 3000, "\0 \x85  z"]
    for text in [*odd, *(text or "" for _, text in texts)]:
        assert quick(text).tolist() == plain(text).tolist()



def test_large_group_of_distinct_near_copies_is_linked_whole(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(4000, 64))
    vectors[:2000] = vectors[0] + random.normal(size=(2000, 64)) * 0.14
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vector_dedup.group_vectors(table).collect()}
    assert links.sum() > 3_000_000 and [got[i] for i in range(len(vectors))] == links.tolist()



def test_rows_of_one_document_number_lose_only_their_own_repeats(spark):
    def words(name, n=30):
        return " ".join(f"{name}{i}" for i in range(n))

    # 1 is there twice, 2 with two texts of which one repeats a passage of 1, and 3 twice with a text shorter than a window
    rows = [(1, words("a")), (1, words("a")), (2, words("b")), (2, words("a") + " " + words("c")), (3, "short"), (3, "short"),
            (None, words("a")), (None, words("a"))]
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text) for r in found) == sorted([
        (1, 0, words("a")), (1, 30, ""), (2, 0, words("b")), (2, 30, words("c")), (3, 0, "short"), (3, 0, "short"),
        (0, 0, words("a")), (0, 0, words("a"))])



def test_texts_are_named_once_to_find_their_repeats(spark, documents):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    texts = documents.selectExpr("doc_id", "0L AS version", "text")
    told = substring_dedup.told_stretches(texts.mapInArrow(counted, texts.schema), 20).collect()
    assert any(r.repeat for r in told) and read.value == documents.count()


def test_a_passage_within_many_texts_leaves_two_stretches_to_stand_for_it():
    # ten contents of one symbol, each in two places, one of them there twice, and a symbol of its own
    symbol, content = np.array([5] * 21 + [6], np.uint64), np.array([*range(10), *range(10), 0, 3], np.uint64)
    place = np.array([*range(20), 0, 21])
    copies, repeats, compare = substring_dedup.told_at_once(symbol, content, place)
    assert copies.sum() == 1 and set(place[copies]) == {0}
    assert place[repeats].tolist() == [*range(10, 20)] and place[compare].tolist() == [*range(2, 10)]


def test_words_are_hashed_as_split_at_blanks():
    texts = [b"one two\tone\x0btwo", b"", b" \n ", b"a a\0 \x1c " + b"x" * 64 + b" " + b"x" * 65 + b" " + b"x" * 65, "né né".encode(), b"12345678 123456789"]
    hashes = {}
    (numbers, words, owner), = substring_dedup._hashed(texts)
    for number, text in enumerate(texts):
        found = words[owner == number][:-1].tolist()
        assert len(found) == len(text.split())
        assert all(hashes.setdefault(word, value) == value for word, value in zip(text.split(), found, strict=True))
    assert numbers.tolist() == [*range(len(texts))] and len(set(hashes.values())) == len(hashes) == 10


def test_stretches_are_told_apart_by_all_bits_of_their_content(documents):
    versioned = documents.selectExpr("doc_id", "0L AS version", "text")
    contents = [r.content for r in substring_dedup.text_stretches(versioned, 20).select("content").distinct().collect()]
    assert len({c % 2**32 for c in contents}) > 100 and len({c >> 32 for c in contents}) > 100



def test_weak_parts_of_one_credential_are_linked(spark):
    # the credentials are made up for the test
    client, opaque, address = "client_id: somebody", "Zz9+" * 10, "https://a.example/x"
    long_address = address + "?q=" + "-" * 1500
    rows = spark.createDataFrame([(1, f"{client} {opaque} {address}"), (2, f"{client} {address}"), (3, f"{long_address} {opaque}"),
                                  (4, f"{opaque}{' ' * 900}{address}")], "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in credentials.find_secrets(rows).collect()}
    assert found == {1: ["account", "opaque", "endpoint"], 2: [], 3: ["endpoint", "opaque"], 4: []}



def test_very_long_runs_of_blanks_are_encoded():
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "before" + " " * 2_000_000 + "after"
    ids = packing.encoder(vocabulary.to_str(), packing.byte_ranks(vocabulary))(text)
    assert vocabulary.decode(ids.tolist()) == text



def test_lines_are_dropped_only_from_the_text_that_holds_them(spark):
    shared, own = "a line that is on many pages", "a line that is nowhere else"
    rows = [(1, f"{shared}\nx"), (1, f"{own}\nx"), (2, shared), (3, shared)]
    found = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_dropped, r.text) for r in found) == [(1, 0, f"{own}\nx"), (1, 1, "x"), (2, 1, ""), (3, 0, shared)]
