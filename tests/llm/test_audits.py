"""Token streams against the tokenizers package, and the corpus audits against SQL."""

from __future__ import annotations

import os
import random
import tracemalloc
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import tidemark.llm
from tidemark.llm import divergence, filter_audit, queries, token_stream

SQL = Path(tidemark.llm.__file__).parent


def rows_of_sql(name: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet/*.parquet')"
                    if os.path.isdir(f"{folder}/{table}.parquet") else f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return sorted(con.execute((SQL / f"{name}.sql").read_text()).fetchall())


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_and_decoded_texts_equal_the_tokenizers_package(spark, texts):
    odd = ["<|endoftext|>x<|startoftext|> <|endoftext|", "ΑΣ ΣΑΣ İI", "é" * 5000, "a" * 70_000 + "'re" + "!" * 70_001 + "'ll 3",
           "x\x1cy\x85z\xa0", "漢字" * 40_000, "각" * 300, "x" * 199 + "'re", "!'" * 40_000 + "re", "\U0001f600" * 900]
    rows = [*texts, *enumerate(odd, 1000), (1000, odd[0])]
    known = Tokenizer.from_file(vocabulary_file())
    table = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, ids string")
    found = token_stream.decode(token_stream.encode(table, vocabulary_file()), vocabulary_file()).collect()
    wanted = []
    for i, text in rows:
        ids = known.encode(text or "", add_special_tokens=False).ids
        wanted.append((i, len(ids), ids, known.decode(ids, skip_special_tokens=False)))
    assert sorted((r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in found) == sorted(wanted)
    assert token_stream.encode(table.limit(0), vocabulary_file()).count() == 0


@pytest.mark.parametrize("seed", range(200))
def test_blocks_merge_like_the_whole_word(seed):
    pick = random.Random(seed)
    tokens, merges = list("abc"[:2 + seed % 2]), {}
    for _ in range(pick.randint(1, 14)):
        pair = pick.choice(tokens), pick.choice(tokens)
        if pair not in merges and len("".join(pair)) <= 12:
            merges[pair] = len(merges)
            tokens.append("".join(pair))
    word = "".join(pick.choices("abc"[:2 + seed % 2], k=300))
    merger, found = token_stream.Merger(merges, token_stream.sufficient_lookahead(merges), block=1), []
    for i in range(0, len(word), 7):
        found += merger.push(word[i:i + 7])
    assert len(merger.held) < 100
    assert found + merger.finish(lambda rest: rest) == token_stream.merged(word, merges)


def test_characters_split_between_steps_are_decoded():
    known = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    decoder = token_stream.TextDecoder(known)
    for text in ["naïve 你好 \U0001f600‍", "", "plain"]:
        ids = known.encode(text).ids
        decoder.start()
        assert "".join(decoder.push([i]) for i in ids) + decoder.push([], last=True) == text
    decoder.start()
    broken = known.encode("你").ids[:1]
    assert decoder.push(broken) + decoder.push([], last=True) == known.decode(broken)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_audits_equal_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert sorted(map(tuple, queries.source_divergence(spark, folder).collect())) == rows_of_sql("source_divergence", folder)
    assert sorted(map(tuple, queries.filter_orders(spark, folder).collect())) == rows_of_sql("filter_orders", folder)


def test_small_corpora_and_clashing_columns(spark):
    rows = [(1, "Ab ab", "en", "a", 1), (1, "Ab ab", "en", "a", 1), (2, "ab", None, None, 1), (3, None, "en", "b", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term long")
    found = {tuple(r) for r in divergence.audit_sources(documents, min_documents=2).collect()}
    # shares of the only term: (4 + 2) / (4 + 2) for a, 2 / 2 for b
    assert found == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert divergence.audit_sources(documents.limit(0)).count() == 0


def test_shares_are_exact_beyond_64_bits():
    count, whole = np.array([0, 7, 8 * 10**14]), np.array([9 * 10**15, 3, 9 * 10**14])
    whole = np.maximum(whole, count + 2)
    assert divergence.share(count, whole).tolist() == [1 + 10**9 * (c + 2) // w for c, w in zip(count.tolist(), whole.tolist(), strict=True)]


def test_earlier_copies_that_arrive_later_are_corrected(spark, scratch):
    same, other = "the same words", "OTHER words $"
    batches = [[(5, same, "x"), (7, same, "y"), (8, other, None)], [(3, same, "y"), (9, same, "x")], [(3, same, "y"), (4, other, "x"), (None, same, "x")]]
    for rows in batches:  # one file each, in this order
        spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.mode("append").parquet(f"{scratch}/texts")
    labels = spark.createDataFrame([(5, 1, 0), (5, 0, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    stream = (spark.readStream.schema("doc_id long, text string, source string").option("maxFilesPerTrigger", 1)
              .parquet(f"{scratch}/texts"))
    found = {tuple(r) for r in filter_audit.count_failures(stream, labels, states=3).collect()}
    short, copy = filter_audit.SHORT, filter_audit.COPY
    loud = short | filter_audit.SHOUTING | filter_audit.SYMBOLS
    assert found == {("x", short | copy, True, True, 1), ("x", short | copy, False, False, 1), ("x", short, False, False, 1),
                     ("y", short | copy, False, False, 1), ("y", short, False, False, 2), ("x", loud, False, False, 1), ("", loud | copy, False, False, 1)}


def test_counting_terms_holds_the_words_of_one_text_at_a_time():
    word, texts, words = "a" * 100, 200, 1000
    batch = pa.RecordBatch.from_pylist([{"lang": "en", "text": " ".join([word] * words), "copies": [{"source": "web", "copies": 1}]}] * texts)
    tracemalloc.start()
    try:
        found = [row for counted in divergence._count_terms([batch]) for row in counted.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [{"lang": "en", "source": "web", "term": word, "count": texts * words, "documents": texts}]
    # the texts themselves take 101 bytes a word, all their words at once would take 141 more
    assert peak < 200 * texts * words, peak / texts / words


def test_texts_are_not_exchanged_to_count_their_terms(spark, capsys):
    rows = [(n, f"same words {n % 3}", "en", "web") for n in range(9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    table = divergence.term_table(documents, min_documents=3)
    table.explain()
    plan = capsys.readouterr().out
    # the only exchange carries the sums of terms
    assert plan.count("Exchange") == 1 and "Join" not in plan, plan
    assert {(r.lang, r.term, tuple(r.counts)) for r in table.collect()} == {("en", "same", (("web", 9),)), ("en", "words", (("web", 9),))}
