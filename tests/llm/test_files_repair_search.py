"""Token files, chat repair and lexical search against plain reckoning."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm import chat_repair, lexical_search, token_files

# Made-up parts of texts that a tokenizer splits in many ways.
SIGNS = [" ", "  ", "\n", "\t", "word", " bc", ",", ".", "'s", "12", "é", "漢", chr(0x3000), "\xa0", "\0", "_",
         chr(0x301), "²", "!", "\x1f", "<|endoftext|>"]
ODD = [(90, None), (91, ""), (92, " \n\t "), (94, "ab " * 40_000), (94, "ab " * 40_000), (None, "no id")]


@pytest.fixture(scope="module")
def tokenizer():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.DEFAULT_TOKENIZER))
    library.encode_special_tokens = True
    return library


def test_parts_encode_like_whole_texts(tokenizer):
    encoder = token_files.TextEncoder(tokenizer.to_str())
    rnd = random.Random(4)
    texts = ["".join(rnd.choices(SIGNS, k=rnd.randrange(14))) for _ in range(20_000)]
    for text, whole in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == [*whole.ids, token_files.END_ID], text


def test_grammars_give_any_stretch_back():
    rnd = np.random.default_rng(1)
    for n in (0, 1, 2, 5, 100, 5000, 100_000):
        for most in (1, 2, 5, 500, 50_000):
            ids = (rnd.zipf(1.3, n) % most).astype("<u2")
            for least in (2, 32):
                grammar = token_files.compress(ids, least, 0.0)
                assert np.array_equal(grammar.expand(), ids)
                assert grammar.lengths[grammar.symbols].sum() == n
                for _ in range(4):
                    start, stop = sorted(rnd.integers(0, n + 1, 2).tolist())
                    assert np.array_equal(grammar.expand(start, stop), ids[start:stop])
    repeated = token_files.compress(np.tile(np.arange(50, dtype="<u2"), 2000))
    assert len(repeated.symbols) < 10_000


def test_documents_come_back_in_order(spark, documents, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 300)
    rnd = random.Random(5)
    rows = [(i, " ".join(rnd.choices(["alpha", "beta,", "gam", "漢"], k=i % 60))) for i in range(900, 600, -1)]
    token_files.write_token_files(documents([*rows, *ODD]), str(tmp_path / "shards"))
    got = token_files.read_token_files(spark, str(tmp_path / "shards")).orderBy("start").collect()
    assert len(got) == len(rows) + len(ODD)
    assert [r["doc_id"] for r in got] == sorted((i for i, _ in [*rows, *ODD]), key=lambda i: (i is not None, i))
    start = 0
    for r in got:
        ids = np.frombuffer(r["token_ids"], "<u4").tolist()
        assert (r["start"], r["n_tokens"]) == (start, len(ids)) and ids[-1] == token_files.END_ID
        start += len(ids)
        text = dict([*rows, *ODD])[r["doc_id"]] or ""
        assert ids[:-1] == tokenizer.encode(text, add_special_tokens=False).ids
    none = documents([(1, "x")]).where("doc_id < 0")
    token_files.write_token_files(none, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def all_repairs(rows):
    """Cost and edits of every repair with at most two insertions in a row."""
    found = []

    def go(i, state, cost, edits, inserted):
        if i == len(rows) and state in chat_repair.ENDS:
            found.append((cost, edits))
        if inserted < 2:
            go(i, chat_repair.NEXT_STATE[state], cost + 5, edits + "I", inserted + 1)
        if i == len(rows):
            return
        initial, fault = rows[i]
        go(i + 1, state, cost + 2, edits + "D", 0)
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault == "truncated" else 0
            go(i + 1, chat_repair.NEXT_STATE[state], cost + 1 + extra, edits + "R", 0)
            if initial == chat_repair.NEXT_ROLE[state][0]:
                go(i + 1, chat_repair.NEXT_STATE[state], cost + extra, edits + "K", 0)
            if initial == "s" and state == chat_repair.START:
                go(i + 1, chat_repair.SYSTEM, cost + extra, edits + "K", 0)

    go(0, chat_repair.START, 0, "", 0)
    return found


def test_repairs_are_the_cheapest_and_first():
    rnd = random.Random(1)
    for _ in range(700):
        rows = [(rnd.choice("suuaax"), rnd.choice([None, None, None, "blank", "duplicate", "truncated"]))
                for _ in range(rnd.randrange(5))]
        assert "".join(chat_repair.cheapest_edits(rows)) == min(all_repairs(rows))[1], rows


def test_damaged_chats_are_mended(spark):
    # Made-up chats: a sound one, one with every fault, one of nulls, one very long.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Yes."),
            (2, 0, "assistant", "Go on."), (2, 2, "user", "What"), (2, 3, "user", "So?"), (2, 3, "user", "So?"),
            (2, 7, "assistant", " \t"), (2, None, "user", "First!"), (3, None, None, None)]
    rows += [(4, t, ("user", "assistant")[t % 2], f"{t}.") for t in range(3001)]
    edits = chat_repair.repair_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    named = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5)], "conv_id bigint")
    got = {r["conv_id"]: r for r in chat_repair.repair_report(edits, named).collect()}
    digest = hashlib.sha256(b"system:Be brief.\nuser:Hi?\nassistant:Yes.").hexdigest()
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest)
    assert (got[2]["gaps"], got[2]["blank"], got[2]["duplicate"], got[2]["truncated"]) == (4, 1, 1, 1)
    mended = edits.where("conv_id = 2 and edit <> 'D'").collect()
    assert [r["role"] for r in mended] == ["user", "assistant"] and got[2]["audit"] == "KKDDDD"
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert tuple(got[5])[1:] == empty and got[3]["audit"] == "D" and got[3]["blank"] == 1
    assert got[4]["cost"] == 2 and got[4]["audit"] == "D" + "K" * 3000 or len(got[4]["audit"]) == 3001


def test_rankings_equal_scoring_everything(spark, documents, monkeypatch):
    rnd = random.Random(3)
    words = [f"w{i}é" if i % 9 == 0 else f"w{i}" for i in range(300)]
    docs = [(i, " ".join(rnd.choices(words, weights=range(300, 0, -1), k=rnd.randrange(1, 90)))) for i in range(700)]
    docs += [(i + 2000, docs[5][1].upper().replace("É", "é")) for i in range(30)] + ODD
    items = [(i, " ".join(rnd.sample(words, 14))) for i in range(12)] + [(3, "w1 W2"), (50, None), (51, "nowhere"), (None, "w7")]
    monkeypatch.setattr(lexical_search, "FOCUS_TERMS", 3)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))

    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    want = {}
    for item in {i for i, _ in items}:
        own, scores = {t for i, text in items if i == item for t in terms(text)}, []
        for doc, c in counted:
            damped = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * damped)) for t in own if t in c)
            if score:
                scores.append((-score, doc is not None, doc))
        want |= {(item, rank): (doc, -score) for rank, (score, _, doc) in enumerate(
            sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:20], 1)}
    frame = spark.createDataFrame(items, "item_id bigint, text string")
    for blocks in (lexical_search.BLOCK_BYTES, 100):
        monkeypatch.setattr(lexical_search.item_blocks, "__defaults__", (blocks,))
        got = lexical_search.search_documents(documents(docs), frame, 20).collect()
        assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in got} == want
        assert len(got) == len(want)
    none = documents(docs).where("doc_id < 0")
    assert lexical_search.search_documents(none, frame).isEmpty()
    assert lexical_search.search_documents(documents(docs), frame.where(F.lit(False))).isEmpty()
