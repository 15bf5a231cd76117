"""Text operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tallyspark.llm import (
    chat, compression, fingerprints, lattice, longest_match, mixing, near_copies, passages, surrogates,
    transducer, vocabulary,
)

# Made-up words for the tests.
RND = random.Random(5)
WORDS = ["".join(RND.choice("aeioubdklmnrst") for _ in range(RND.randrange(2, 9))) for _ in range(3000)]
ODD = [(90, None), (91, ""), (92, " \n\t "), (93, "é漢😀▁ x"), (94, "a" * 60_000), (94, "a" * 60_000)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_repeated_words_are_counted_once():
    def brute(words):
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        return len({j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)})
    for seed in range(300):
        words = random.Random(seed).choices([b"a", b"b", b"c"], k=seed % 14)
        assert compression.repeated_words(words) == brute(words)


def test_quality_rules(documents):
    noise = random.Random(1).randbytes(9000).hex()
    rows = [(1, prose(400, 1)), (2, "spam " * 400), (3, " ".join(noise[i:i + 9] for i in range(0, 9000, 9)) * 1),
            (4, "too short"), *ODD]
    got = {r["doc_id"]: r for r in compression.judge_documents(documents(rows)).collect()}
    assert got[1]["kept"] and not got[2]["kept"] and not got[4]["kept"]
    assert got[2]["base_failed"] and got[2]["n_repeat_words"] == 400
    assert got[90]["n_words"] == got[91]["n_words"] == got[92]["n_words"] == 0
    assert [r["doc_id"] for r in compression.keep_good_documents(documents(rows)).collect()] == [
        i for i, _ in rows if got[i]["kept"]]


def test_bands_reject_what_the_word_rule_keeps(documents):
    # Made-up junk with many different words: encoded bytes, and phrases that differ in a number only.
    code = base64.b64encode(random.Random(1).randbytes(9000)).decode()
    rows = [(1, " ".join(code[i:i + 64] for i in range(0, len(code), 64))),
            (2, " ".join(f"shipped box {random.Random(i).randrange(10**4)}" for i in range(300))),
            *[(10 + n, prose(n, n)) for n in (60, 150, 400, 900, 3000)]]
    got = {r["doc_id"]: r for r in compression.judge_documents(documents(rows)).collect()}
    assert not any(r["base_failed"] for r in got.values())
    assert {i for i, r in got.items() if not r["kept"]} == {1, 2}


@pytest.fixture(scope="module")
def pieces():
    return vocabulary.read_vocabulary()


def test_encoding_equals_the_tokenizer(pieces):
    machine = transducer.PieceTransducer(pieces)
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary.model_path())
    parts = ["the", "th", " ", "  ", "\n", "\t", "é", "漢", "😀", "ing", "<s>", "<0x0A>", "1", ".", "ou", "▁"]
    texts = ["".join(random.Random(s).choices(parts, k=s % 25)) for s in range(3000)]
    runs = [f"{end}{' ' * n}{end}" for n in [*range(1, 300), 1999, 2000] for end in ("", "b")]
    for text in [*texts, prose(300, 2), *runs]:
        ids = np.frombuffer(machine.encode(text), np.int32).tolist()
        assert ids == library.encode(text), text
        assert machine.decode(ids) == text.replace("▁", " ")


def test_a_million_spaces_take_no_time(pieces):
    machine = transducer.PieceTransducer(pieces)
    begin = time.perf_counter()
    ids = np.frombuffer(machine.encode("a" + " " * 1_000_000 + "b"), np.int32)
    assert machine.decode(ids.tolist()) == "a" + " " * 1_000_000 + "b" and time.perf_counter() - begin < 10


def test_lightest_path_of_a_unigram_vocabulary():
    pieces = (*[None] * 256, "▁", "a", "b", "ab", "▁a", "ba", "▁ab")
    scores = (*[0.0] * 256, -1.5, -2.0, -2.5, -3.0, -2.2, -2.6, -5.5)
    machine = transducer.PieceTransducer(vocabulary.Vocabulary(
        pieces, scores, tuple(range(256)), False, tuple(map(bool, pieces))))

    def best(word):
        return min((best(word[:-len(p)]) - scores[i] for i, p in enumerate(pieces)
                    if p and word.endswith(p)), default=0.0 if not word else 1e9)
    for seed in range(60):
        word = "▁" + "".join(random.Random(seed).choices("ab", k=seed % 9))
        assert sum(-scores[i] for i in machine.shortest_path(word)) == pytest.approx(best(word))


def test_documents_come_back_from_their_pieces(documents, pieces):
    coded = transducer.encode_documents(documents([(1, prose(50, 3)), *ODD]))
    rows = coded.select("doc_id", "text", "n_tokens", transducer.decode_pieces(
        F.col("token_ids"), pieces).alias("back")).collect()
    assert all(r["back"] == (r["text"] or "").replace("▁", " ") for r in rows)
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (90, 91)} == {0}


def test_piece_counts_equal_greedy_matching(pieces, documents):
    counter, known = longest_match.PieceCounter(pieces), {p for p in pieces.pieces if p}

    def greedy(word):
        count = 0
        while word:
            size = next((n for n in range(len(word), 0, -1) if word[:n] in known), 0)
            count += 1 if size else len(word[0].encode())
            word = word[max(size, 1):]
        return count
    for word in [*WORDS, "é漢😀", "▁", "xx__x"]:
        assert counter.count(word) == greedy("▁" + word)
    got = {r["doc_id"]: r["n_tokens"] for r in longest_match.count_documents(
        documents([(1, "ab cd"), *ODD])).collect()}
    assert got[1] == greedy("▁ab") + greedy("▁cd") and got[90] == got[92] == 0


def test_chats_are_read_back_whole(spark):
    # Made-up chats that quote control strings.
    marks = ["</s>", "<s>", "[INST]", "<\\|", "\\", "ok", "\n", "<", "漢"]
    rnd = random.Random(3)
    turns = [(c, t, r, None if rnd.random() < .05 else "".join(rnd.choices(marks, k=rnd.randrange(60))))
             for c in range(12) for t, r in enumerate(["system", *["user", "assistant"] * rnd.randrange(6)])]
    table = spark.createDataFrame([*turns, (50, None, None, None)], "conv_id bigint, turn int, role string, text string")
    windows = chat.chat_windows(table, budget=200, history=60)
    assert windows.where("n_tokens > 200 and n_turns > 1").isEmpty()
    # Only a system turn that leaves no room for the window's first new turn is left out.
    own = {(r["conv_id"], r["window"]): r for r in windows.collect()}
    for (conv, number), r in own.items():
        if number and not r["formatted"].startswith("<s>system"):
            system = own[conv, 0]
            assert r["n_repeated"] == 0 and (system["n_turns"] > 1 or system["n_tokens"] + r["n_tokens"] > 200)
    got = {r["conv_id"]: r for r in chat.window_digests(windows).collect()}
    for conv in range(12):
        own = [(r, x or "") for c, _, r, x in turns if c == conv]
        whole, learnt = "".join(f"{r}\n{x}\n" for r, x in own), "".join(x for r, x in own if r == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
        assert (got[conv]["n_turns"], got[conv]["loss_chars"]) == (len(own), len(learnt))


def test_lattice_sums_all_segmentations(pieces):
    weights = lattice.first_weights(pieces)
    share = {p: float(np.exp(weights[i])) for i, p in enumerate(pieces.pieces) if p}

    def total(word):
        return 1.0 if not word else sum(s * total(word[len(p):]) for p, s in share.items() if word.startswith(p))
    words = ["the", "a", "sing"]
    got = lattice.Lattice(words, pieces).forward(weights)
    assert np.exp(got) == pytest.approx([total("▁" + w) for w in words])


def test_scores_of_held_out_texts(documents):
    rows = [(i, prose(80, i % 40)) for i in range(60)] + [(i + 200, t) for i, t in ODD]
    got = lattice.score_documents(documents(rows), F.col("doc_id") % 5 == 2).collect()
    train = [w for i, t in rows if i % 5 != 2 for w in [*(t or "").encode().lower().split(), b""]]
    for r in got:
        text = dict(rows)[r["doc_id"]] or ""
        times = 2 if r["doc_id"] == 294 else 1
        tokens = [*text.encode().lower().split(), b""] * times
        assert (r["n_tokens"], r["train_tokens"]) == (len(tokens), len(train))
        base = sum(np.log10((train.count(t) + 1) / (len(train) + len(set(train)) + 1)) for t in tokens)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
        assert r["n_known"] == sum(t in train for t in tokens)


def test_near_copies_equal_brute_force(documents):
    rows = [(i, prose(60, i)) for i in range(20)]
    for i, (_, text) in enumerate(rows[:12]):
        words = text.split()
        for j in range(i % 4 + 1):
            words[7 * j + i] = "changed"
            rows.append((100 + 10 * i + j, " ".join(words)))
    rows += [(i + 1000, t) for i, t in ODD] + [(None, "no id"), (2000, rows[3][1].upper())]
    sets = {i: near_copies.shingle_hashes((t or "").encode(), 5) for i, t in rows if i is not None}
    least = {i: i for i in sets}
    pairs = [(a, b) for a, b in combinations(sorted(sets), 2) if len(sets[a]) and len(sets[b])
             and len(np.intersect1d(sets[a], sets[b])) >= .8 * len(np.union1d(sets[a], sets[b]))]
    for _ in range(len(sets)):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    got = near_copies.group_near_copies(documents(rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == least
    assert all(r["kept"] == (r["doc_id"] == least[r["doc_id"]]) for r in got)


def test_shared_passages_stay_once(documents):
    passage = prose(60, 77)
    rows = [(i, f"{prose(30 + i, i)} {passage} {prose(40, 100 + i)}") for i in range(1, 9)]
    rows += [(20, prose(200, 50)), (21, rows[0][1]), *ODD]
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(documents(rows)).collect()}
    assert got[1]["text"] == rows[0][1] and not got[20]["repeats"] and got[21]["text"] == ""
    middle = passage[100:-100]
    assert all(got[i]["repeats"] and middle not in got[i]["text"] for i in range(2, 9))
    assert got[90]["text"] is None and got[91]["text"] == ""


def test_every_shared_passage_is_found_and_none_invented(documents):
    shared = [prose(60, 900 + i) for i in range(200)]
    assert min(len(p) for p in shared) >= passages.sure_bytes()
    rows = [(i, f"{prose(10 + i % 30, i)} {p} {prose(20, 300 + i)}") for i, p in enumerate(shared)]
    rows += [(1000 + i, f"{prose(15, 600 + i)} {p}{prose(25, 1500 + i)}") for i, p in enumerate(shared)]
    # Short phrases in a row, each from another document, are no passage.
    rows.append((3000, " ".join(p[40 * (i % 3):40 * (i % 3) + 50] for i, p in enumerate(shared))))
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(documents(rows)).collect()}
    assert all(got[1000 + i]["repeats"] and not got[i]["repeats"] for i in range(len(shared)))
    assert not got[3000]["repeats"]
    for r in got.values():
        assert all(any(p in text for i, text in rows if i < r["doc_id"]) for p in r["passages"])


def test_surrogates_keep_kind_and_identity(documents):
    # All personal data here is made up.
    text = "Mail ann.lee@site.example or +1 (555) 555-0101, card 4000 1234 5678 9010, from 10.1.2.3. Mrs Ann Lee"
    rows = [(1, text), (2, "again ann.lee@site.example, not bob.ray@site.example"), (3, "Госпожа Анна Петрова, 7 items"),
            (4, "nothing here: 2.0, 1984"), *ODD]
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(documents(rows), "k").collect()}
    mail, phone, card, ip, name = got[1]["surrogates"]
    assert mail.endswith(".example.org") and got[2]["surrogates"][0] == mail != got[2]["surrogates"][1]
    assert phone.startswith("+1 (") and len(card) == 19 and name.startswith("Mrs ")
    assert name.split()[1] in surrogates.GIVEN["f", "latin"] and int(ip.split(".")[0]) >= 240
    assert got[3]["surrogates"][0].split()[1] in surrogates.GIVEN["f", "cyrillic"]
    assert got[4]["text"] == rows[3][1] and got[90]["text"] is None
    assert "ann.lee" not in got[1]["text"] and got[1]["text"].startswith("Mail ")


def test_secrets_are_replaced_whole(documents):
    # All secrets here are made up.
    secrets = ["eyJ" + "hbGciOi.J9_x" * 400, "pl9kd7vw2q", "hunter2hunter2", "zq81mmx0", 'two words\\"more', "Пароль99"]
    forms = ["token = \"{}\"", "DB_PASSWORD={} x", '{{"password": "{}", "id": 7}}', "GITHUB_TOKEN={}", 'secret: "{}".',
             "dbPassword => '{}';"]
    rows = [(i, f.format(s)) for i, (f, s) in enumerate(zip(forms, secrets))]
    rows += [(70, "password: ********"), (71, "the secret is out: token by token"), (72, "token=" + "a" * 100_000)]
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(documents(rows), "k").collect()}
    for i, (form, secret) in enumerate(zip(forms, secrets)):
        before, after = form.format("\0").split("\0")
        text = got[i]["text"]
        assert text.startswith(before) and text.endswith(after) and len(text) == len(rows[i][1])
        assert not any(part in text for part in (secret[:6], secret[-6:]))
    assert got[70]["text"] == rows[-3][1] and got[71]["text"] == rows[-2][1] and "aaaaaa" not in got[72]["text"]


def test_names_are_replaced_whole(documents):
    # All names here are made up.
    names = ["Señor Gabriel García Márquez", "Mr McDonald", "Mr O'Brien", "Mrs Ann-Marie D’Arcy", "Herr Otto von Neudorf",
             "Mr John F. Kenley", "Sir A. B. Colm", "Frau Größe", "Господин Иван Петров"]
    rows = [(i, f"So {name}'s house. It stood") for i, name in enumerate(names)]
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(documents(rows), "k").collect()}
    for i, name in enumerate(names):
        title, *words = name.split()
        [other] = got[i]["surrogates"]
        assert got[i]["text"] == f"So {other}'s house. It stood" and other.startswith(f"{title} ")
        assert len(other.split()) == len(name.split())
        assert not {w for w in words if w != "von"} & set(other.split())


def test_mentions_of_a_person_agree(documents):
    # All names here are made up. More given names than surrogates for them share a surname.
    given = [f"{a}{b}" for a in ("Jo", "Ka", "Lu", "Mi") for b in ("rin", "sten", "vo", "zel", "min")]
    rows = [(1, "Mr John Smith met Mr Smith. Mr. SMITH left; Smith stayed, Smithson and smith too."), (2, "Smith alone"),
            *[(i + 10, f"Mr {name} Smith") for i, name in enumerate(given)]]
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(documents(rows), "k").collect()}
    full, short, loud, plain = got[1]["surrogates"]
    assert short == f"Mr {plain}" and full.split()[2] == plain != "Smith" and loud == f"Mr. {plain.upper()}"
    assert got[1]["text"] == f"{full} met {short}. {loud} left; {plain} stayed, Smithson and smith too."
    assert got[2]["text"] == "Smith alone"
    others = {got[i + 10]["text"] for i in range(len(given))} | {full}
    assert len(others) == len(given) + 1 and {o.split()[2] for o in others} == {plain}


def test_other_words_are_no_names(spark, documents):
    # All names here are made up.
    rows = [(1, "Mr Smith Goes To Washington. To be sure, To Let."), (2, "Mr President, The White House is near Mr White. White left."),
            (3, "Dr. Jane Rowan and Prof. Rowan met.")]
    docs = documents(rows).selectExpr("*", "7 AS pattern", "8 AS redrawn", "9 AS of")
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs).collect()}
    assert got[1]["text"].endswith(" To Washington. To be sure, To Let.") and "Smith" not in got[1]["text"]
    assert got[2]["text"].startswith("Mr President, The White House is near Mr ") and got[2]["text"].count("White") == 1
    assert "Rowan" not in got[3]["text"] and got[3]["text"].startswith("Dr. ") and " and Prof. " in got[3]["text"]
    assert all((r["pattern"], r["redrawn"], r["of"]) == (7, 8, 9) for r in got.values())


def test_crowded_forms_grow(spark):
    # Made-up values. After many collisions surrogates grow, so a form with few values can't run out.
    values = ["(55) 12 34", "123-45-6789", "4000 1234 5678 9010", "surname smith", "10.1.2.3"]
    first, late = (surrogates.draw_part(F.col("v"), "k", F.lit(n)) for n in (0, surrogates.CROWDED))
    got = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", first.alias("first"), late.alias("late")).collect()
    longer = f"surname (?:{'|'.join(surrogates.SYLLABLES['latin'])}){{{surrogates.SYLLABLES_IN_NAME + 1}}}"
    assert all(re.fullmatch(longer, r["late"]) or len(r["late"]) > len(r["first"]) for r in got), got


def test_colliding_surrogates_are_drawn_again(documents):
    rows = [(i, f"{a}@{b}.example x") for i, (a, b) in enumerate((a, b) for a in "abcdefghijklm" for b in "abcdefghijklm")]
    got = surrogates.replace_personal_data(documents(rows), "k").select("surrogates").collect()
    assert len({r["surrogates"][0] for r in got}) == len(rows)


def test_fitted_cells_meet_their_totals(documents):
    rows = [(i, prose(5 + i % 7, i)) for i in range(3000)]
    cells = mixing.count_cells(documents(rows), {"lang": F.col("lang"), "digit": F.col("doc_id") % 4}, F.lit(1))
    powers = {"lang": 0.5, "digit": 0.0}
    fitted = mixing.fit_cells(cells, powers).collect()
    by_digit = [sum(r["want"] for r in fitted if r["digit"] == str(d)) for d in range(4)]
    assert by_digit == pytest.approx([750] * 4, rel=2e-3)
    langs = [sum(r["want"] for r in fitted if r["lang"] == g) for g in ("en", None)]
    assert langs[0] / langs[1] == pytest.approx(2 ** 0.5, rel=2e-3)
    mixed = mixing.mix_documents(documents([*rows, *[(i + 5000, t) for i, t in ODD]]), sample=0.5).collect()
    assert sum(r["kept"] for r in mixed) == pytest.approx(1500, rel=0.1)
    assert not any(r["kept"] for r in mixed if r["doc_id"] in (5090, 5091, 5092))


def test_given_shares_are_met_or_reported(documents):
    rows = [(i, prose(20, i)) for i in range(6000)]
    docs = documents(rows).withColumn("size", F.when(F.col("doc_id") % 10 == 0, "rare").otherwise("common"))
    sides = {"size": F.col("size"), "half": F.col("doc_id") % 2}
    # "rare" has a tenth of the documents, all of them in half 0, and can give a fifth of half the corpus.
    got = mixing.mix_documents(docs, sides, {}, 0.5, {"size": {"rare": 0.19, "common": 0.81}, "half": {"0": 0.3, "1": 0.7}})
    kept = got.where("kept").collect()
    assert sum(r["size"] == "rare" for r in kept) / len(kept) == pytest.approx(0.19, abs=0.02)
    assert sum(r["doc_id"] % 2 for r in kept) / len(kept) == pytest.approx(0.7, abs=0.02)
    assert got.agg(F.max("unmet")).first()[0] <= mixing.TOLERANCE
    far = mixing.mix_documents(docs, sides, {}, 0.5, {"size": {"rare": 0.5, "common": 0.5}})
    assert far.where("size = 'rare'").agg(F.min("unmet")).first()[0] > 0.5


def test_fingerprints_add_up(spark):
    rows = [("a b. c\nd", "d\na b. c", "x, y\n\nz"), ("", "", "q"), (None, "", "é\né"), ("p\np", "p\np", "p")]
    table = spark.createDataFrame(rows, "a string, b string, c string")
    a, b, c = (fingerprints.fingerprint(F.col(x)) for x in "abc")
    both = fingerprints.fingerprint(F.concat(F.coalesce("a", F.lit("")), F.lit("\n"), "c"))
    got = table.select((a == b).alias("same"), (fingerprints.add_fingerprints(a, c) == both).alias("sum"),
                       (fingerprints.take_fingerprint(both, c) == a).alias("rest"), (a != c).alias("other"),
                       fingerprints.likeness(a, b).alias("like")).collect()
    assert all(r["same"] and r["sum"] and r["rest"] and r["other"] and r["like"] == 1.0 for r in got)


def test_likeness_needs_no_punctuation(spark):
    # Made-up texts: words alone, signs without spaces, clauses with wide punctuation, and one word repeated.
    signs = ["".join(chr(0x4E00 + r) for r in random.Random(s).choices(range(3000), k=400))
             for s in (1, 2)]
    wide = ["。".join(t[i:i + 9] for i in range(0, 400, 9)) for t in signs]
    pairs = [(prose(200, 1), prose(200, 2)), tuple(signs), tuple(wide), ("spam " * 100, prose(80, 3))]
    rows = [(a, a[:len(a) // 2] + b[len(b) // 2:], b) for a, b in pairs]
    a, half, b = (fingerprints.fingerprint(F.col(x)) for x in "abc")
    got = spark.createDataFrame(rows, "a string, b string, c string").select(
        fingerprints.likeness(a, half).alias("half"), fingerprints.likeness(a, b).alias("other")).collect()
    assert all(r["half"] > 0.25 and r["other"] < 0.35 and r["half"] > r["other"] for r in got), got


def test_empty_tables(documents):
    none = documents([(1, "x")]).where("doc_id < 0")
    frames = [compression.judge_documents(none), transducer.encode_documents(none), longest_match.count_documents(none),
              lattice.score_documents(none, F.lit(False)), near_copies.group_near_copies(none),
              passages.remove_repeated_passages(none), surrogates.replace_personal_data(none, "k"), mixing.mix_documents(none)]
    assert all(f.count() == 0 for f in frames)
