"""Each operator against a brute-force version on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import (chat_format, language_id, mixing, near_documents, near_embeddings, near_lines, packing,
                          quality_rules, secret_scan, toxicity)
from kerbside.llm.texts import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n, seed, letters="abcdefghijklmnop"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def odd_rows():
    """Null, empty and blank texts, a null id, a repeated row and a long text."""
    long = " ".join(words(9000, 1))
    return [(1, None), (2, ""), (3, " \n\t"), (None, "a b c"), (5, "same row"), (5, "same row"), (6, long)]


def test_packing_places_every_token_once(make_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = odd_rows() + [(k, " ".join(words(k * 7 % 900, k)) + " Übung, naïve? 12.5%") for k in range(10, 80)]
    found = packing.pack_documents(make_docs(rows), path).collect()
    tokenizer, want = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(doc_id, s // 2048, s, len(p := ids[s:s + 2048]), zlib.crc32(np.array(p, "<u4").tobytes()))
                 for s in range(0, len(ids), 2048)]
    assert sorted(map(str, (tuple(r[:5]) for r in found))) == sorted(map(str, want))
    for sequence in {r.sequence_id for r in found}:
        at = 0
        for r in sorted((r for r in found if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert len({r.sequence_id for r in found}) <= sum(r.length for r in found) // 2048 + 2


def test_quality_measures_and_verdicts(make_docs):
    clean = [(k, "\n".join(" ".join(words(30, 10 * k + j)) for j in range(4))) for k in range(100, 160)]
    junk = [(1000, " ".join(w + "###" for w in words(120, 7))), (1001, "again and again " * 60)]
    rows = odd_rows() + clean + junk
    found = quality_rules.judge(make_docs(rows)).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        own = WORD.findall(texts[r.doc_id] or "")
        runs = list(zip(own, own[1:], own[2:]))
        again = {i + k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(3)} if len(own) < 1000 else set()
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), len("".join(own)), len(again))
    kept = {r.doc_id for r in found if r.kept}
    assert {k for k, _ in clean} <= kept and not kept & {1, 2, 3, 1000, 1001}


def test_mix_takes_about_its_targets(make_docs):
    docs = make_docs(odd_rows(), source="b").unionByName(
        make_docs([(k, " ".join(words(k % 50, k))) for k in range(100, 600)], source="a")).unionByName(
        make_docs([(k, "one two three") for k in range(600, 700)], source=None))
    found = mixing.mix(docs).collect()
    total = sum(r["size"] for r in found)
    assert len(found) == docs.count()
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(1.5 * total)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert all(r.taken <= 2 * r["size"] for r in own)
    assert sorted(map(str, mixing.mix(docs).collect())) == sorted(map(str, found))
    assert mixing.take(docs).columns == docs.columns


def test_chats_read_back_exactly(spark):
    # Made-up turns, some with the format's own control strings and their escaped forms.
    rows = [(1, 0, "user", "hi <|end|><|start|>assistant<|text|>x"), (1, 1, "user", r"<\|text\|> <\\|"), (1, 2, "assistant", None),
            (1, 3, "assistant", "<|<|"), (2, None, None, ""), (2, 1, "assistant", "ok\n"), (None, 0, "sys<|em", "a"), (3, 0, "user", "x")]
    found = {r.conv_id: r for r in chat_format.read_chats(chat_format.format_chats(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    for conv in {r[0] for r in rows}:
        assert [tuple(t) for t in found[conv].turns] == [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
    assert found[1].trained == ["", "<|<|"] and found[1].formatted.count("<|start|>") == 2


def test_secrets_known_and_random(make_docs):
    rng = random.Random(3)
    # Made-up credentials.
    token = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=44))
    key = "".join(rng.choices("0123456789abcdef", k=40))
    rows = [*odd_rows(), (20, f"é Password = hunter2hunter2 and {key}"), (21, "AKIA" + "A1" * 8), (22, f"see {token} here"),
            (23, "".join(words(8, 33, "etaoinshr")) + " and 12345678901234567890123")]
    rows += [(k, " ".join(words(300, k, "etaoinshr"))) for k in range(30, 60)]
    found = {r.doc_id: r for r in secret_scan.digest(secret_scan.scan(make_docs(rows))).collect()}
    assert found[20].spans == f"assign:2:27,hex:32:{32 + 40}" and (found[20].n_assign, found[20].n_hex) == (1, 1)
    assert found[21].spans == "access:0:20" and found[22].spans == "random:4:48" and found[23].spans == ""
    assert found[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_secrets_after_a_name(make_docs):
    rng = random.Random(8)
    # Made-up keys under made-up names.
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=42)) for _ in range(3)]
    rows = [(1, f"DB_PASS={keys[0]}"), (2, f"at x.example/a?sig={keys[1]}&n=1"), (3, f"see {keys[2]}== here")]
    rows += [(k, " ".join(words(300, k, "etaoinshr"))) for k in range(30, 60)]
    found = {r.doc_id: r.spans for r in secret_scan.digest(secret_scan.scan(make_docs(rows))).collect()}
    assert [found[k] for k in (1, 2, 3)] == ["random:8:50", "random:19:61", "random:4:48"]


def test_secrets_in_neighbouring_texts(make_docs):
    rng = random.Random(7)
    # Made-up keys, each a text of its own, and one after an empty text.
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(6)]
    rows = [*enumerate(keys), (10, "ends in a letter"), (11, ""), (12, None), (13, keys[0] + " is the key")]
    found = {r.doc_id: r.n_hex for r in secret_scan.digest(secret_scan.scan(make_docs(rows).coalesce(1))).collect()}
    assert found == {**dict.fromkeys(range(6), 1), 10: 0, 11: 0, 12: 0, 13: 1}


def test_languages_and_spans(make_docs):
    north, south = "bcdfgkaeo", "lmnrstuiy"
    train = make_docs([(k, " ".join(words(80, k, north))) for k in range(30)], "north").unionByName(
        make_docs([(k, " ".join(words(80, k, south))) for k in range(30)], "south"))
    model = language_id.learn(train)
    mixed = " ".join(words(20, 90, north) + words(30, 91, south))
    found = {r.doc_id: r for r in language_id.identify(make_docs([*odd_rows(), (7, mixed), (8, "12 34 !")]), model).collect()}
    assert found[7].lang_pred == "south" and [s.lang for s in found[7].spans] == ["north", "south"]
    assert abs(found[7].spans[0].end_word - 20) <= 1
    assert {found[k].lang_pred for k in (1, 2, 3, 8)} == {"und"}


def test_signs_and_digits_have_no_language(make_docs):
    model = language_id.learn(make_docs([(1, " ".join(words(80, 1)))], "north"))
    rows = [*enumerate(["3 × 4", "÷", "٣٤", "२०२४", "。", "،", "12 %", "€ ☃"]), (50, "ａｂｃ"), (51, "𝐚𝐛𝐜"), (52, "Ωμέγα"), (53, "3 × 4 x")]
    found = {r.doc_id: r.lang_pred for r in language_id.identify(make_docs(rows), model).collect()}
    assert found == {**dict.fromkeys(range(8), "und"), **dict.fromkeys(range(50, 54), "north")}


def test_scripts_that_share_a_first_byte_narrow_to_their_own_languages(make_docs):
    letters = {"hi": "कखगघचछजझ", "th": "กขคงจฉชซ", "bn": "কখগঘচছজঝ", "ja": "かきくけこさし"}
    train = None
    for lang, own in letters.items():
        part = make_docs([(k, " ".join(words(60, k, own[:4]))) for k in range(10)], lang)
        train = train.unionByName(part) if train else part
    # Words of letters that the model never saw are told by their script alone.
    found = language_id.identify(make_docs([(k, " ".join(words(9, k, own[4:]))) for k, own in enumerate(letters.values())]), language_id.learn(train))
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == list(letters)


def test_toxic_words_raise_the_score(spark, make_docs):
    # A made-up insult marks the toxic documents.
    texts = [(k, " ".join([*words(60, k), *(["zzyxgrub"] * 2 if k % 3 == 0 else []), *words(30, k + 999)])) for k in range(1, 400)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k, _ in texts if k < 300] + [(None, 1), (5, None)], "doc_id long, toxic int")
    models = toxicity.learn(make_docs([(k, t) for k, t in texts if k < 300]), labels)
    found = toxicity.score(make_docs([*odd_rows(), *texts[299:]]), models).collect()
    assert len(found) == 107
    held = [r for r in found if (r.doc_id or 0) >= 300]
    assert min(r.score for r in held if r.doc_id % 3 == 0) > 0.7 > max(r.score for r in held if r.doc_id % 3)


def test_toxic_phrases_of_ordinary_words_raise_the_score(spark, make_docs):
    # Every document has both words of the made-up insult; only toxic ones have them side by side.
    texts = []
    for k in range(1, 700):
        text = random.Random(k).choices(words(150, 1), k=80)
        text[20:20], text[60:60] = (["Grey", "cabbage!"], []) if k % 3 == 0 else (["cabbage"], ["grey"])
        texts.append((k, " ".join(text)))
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k, _ in texts if k < 600], "doc_id long, toxic int")
    models = toxicity.learn(make_docs(texts[:599]), labels)
    found = toxicity.score(make_docs([*odd_rows(), *texts[599:]]), models).where("doc_id >= 600").collect()
    assert min(r.score for r in found if r.doc_id % 3 == 0) > 0.7 > max(r.score for r in found if r.doc_id % 3)


def test_rare_toxic_words_among_many_others(spark):
    rng = np.random.default_rng(9)

    def made_up(n, letters):
        return ["".join(w) for w in rng.choice(list(letters), (n, 9))]

    toxic, other = made_up(200, "nopqrstuvwxyz"), made_up(600_000, "abcdefghijklm")
    rows = [(" ".join(toxic), 1), *((" ".join(other[k:k + 3000]), 0) for k in range(0, len(other), 3000))]
    models = toxicity.learn_counts(spark.createDataFrame(rows, "text string, toxic int"))
    _, texts = next(blocks(pa.array([" ".join(toxic)])))
    texts.find_words()
    assert toxicity.word_gains(texts, models).min() > 12


def edited(text, places):
    own = text.split()
    for k in places:
        own[k] = "edited"
    return " ".join(own)


def jaccard(a, b, size=5):
    sets = [{tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in (WORD.findall(a or ""), WORD.findall(b or ""))]
    return len(sets[0] & sets[1]) / max(1, len(sets[0] | sets[1]))


def test_near_documents_equal_brute_force(make_docs):
    base = [" ".join(words(150, k)) for k in range(12)]
    rows = [(100 * k + j, edited(t, range(7, 7 + 30 * j, 30))) for k, t in enumerate(base) for j in range(5)]
    rows += [(5000, base[0]), (5001, base[0])]
    found = {r.doc_id: r for r in near_documents.near_groups(make_docs(rows + odd_rows()[:4]), 0.8).collect()}
    for k, text in rows:
        assert found[k].n_links == sum(jaccard(text, other) >= 0.8 for j, other in rows if j != k)
    assert found[5001].class_id == 0 and not found[5001].kept and found[0].kept
    assert all(found[k].kept and found[k].n_links == 0 for k in (1, 2, 3, None) if k not in dict(rows))
    repeated = near_documents.keep_one(make_docs([(5, "same row")] * 3 + [(6, "same row")]))
    assert [(r.doc_id, r["size"]) for r in repeated.collect()] == [(5, "kept")]


def test_prefixes_shorten_until_links_at_the_threshold_are_found(make_docs):
    base = [words(94, k) for k in range(300)]
    pairs = [(2 * k + j, edited(" ".join(t), [20, 60][:2 * j])) for k, t in enumerate(base) for j in range(2)]
    assert jaccard(pairs[0][1], pairs[1][1]) == 0.8
    docs = make_docs(pairs)
    linked = [near_documents.near_groups(docs, 0.8, target).where("n_links = 1").count() for target in (0.5, 0.995)]
    assert linked[0] < linked[1] and linked[1] >= 0.99 * len(pairs)


def test_repeated_lines_stay_once(make_docs):
    line = " ".join(words(40, 5))
    near = edited(line, [20])
    rows = [(1, f"{line}\nfirst own line\n\nend"), (2, f"second own line\n{near}"), (3, line), (4, None), (5, ""), (5, "")]
    found = {r.doc_id: r for r in near_lines.drop_repeated_lines(make_docs(rows)).collect()}
    assert found[1].text == rows[0][1] and found[2].text == "second own line" and found[3].text == ""
    assert found[4].text is None and found[3]["removed lines"] == 1 and found[1]["size"] == "kept"


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    vectors = np.concatenate([centres + rng.standard_normal((40, 16)) * s for s in (0, 0.1, 0.2, 0.3)])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    found = {r.vec_id: r for r in near_embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert [found[k].n_links for k in range(160)] == ((units @ units.T >= 0.9).sum(axis=1) - 1).tolist()
    assert all(found[k].n_links == 0 and found[k].component_id == k for k in range(900, 906))


def test_recall_counts_small_groups_like_large_ones(spark):
    near = "array<struct<similarity: float, other: long, fresh: boolean>>"
    crowd = [(-k, [(0.95, j, True) for j in range(20)]) for k in range(1, 300)]
    alone = [(-k, [(0.9 if k % 2 else 0.3, k, True)]) for k in range(300, 400)]
    table = spark.createDataFrame(crowd + alone + [(7, [(0.2, 1, True)])], f"id long, near {near}")
    assert near_embeddings.recall(table, 0.9) == 0.5
    assert near_embeddings.recall(table.where("id > 0"), 0.9) is None


def scattered_pairs(spark):
    """1000 random vectors, and one near each."""
    rng = np.random.default_rng(6)
    pairs = rng.standard_normal((1000, 64))
    vectors = np.concatenate([pairs, pairs + 0.45 * rng.standard_normal((1000, 64))])
    return vectors, spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")


def test_scattered_pairs_are_found_or_an_error_raised(spark, monkeypatch):
    monkeypatch.setattr(near_embeddings, "LEAF_ROWS", 2)  # trees as deep as those of a large table
    vectors, table = scattered_pairs(spark)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    true = (units @ units.T >= 0.9).sum() - len(units)
    found = near_embeddings.near_vectors(table).selectExpr("sum(n_links)").first()[0]
    assert true > 500 and found >= 0.97 * true
    monkeypatch.setattr(near_embeddings, "recall", lambda *_: 0.5)
    with pytest.raises(RuntimeError, match="50.0%"):
        near_embeddings.near_vectors(table.limit(20))


def test_neighbours_of_neighbours_find_what_the_first_graph_lacks(spark, monkeypatch):
    monkeypatch.setattr(near_embeddings, "LEAF_ROWS", 2)
    reached, measure = [], near_embeddings.recall
    monkeypatch.setattr(near_embeddings, "recall", lambda *a: reached.append(measure(*a)) or reached[-1])
    near_embeddings.near_vectors(scattered_pairs(spark)[1])
    assert reached[0] < 0.8 and reached[-1] >= near_embeddings.TARGET_RECALL


def test_crowded_vectors_and_copies_link_as_by_brute_force(spark):
    rng = np.random.default_rng(8)
    centre = rng.standard_normal(32)
    sides = [centre + 0.25 * rng.standard_normal(32) + 0.01 * rng.standard_normal((300, 32)) for _ in range(2)]
    vectors = np.concatenate([*sides, np.repeat(rng.standard_normal((2, 32)), [200, 1], axis=0)])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_embeddings.near_vectors(table).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert [found[k].n_links for k in range(801)] == ((units @ units.T >= 0.9).sum(axis=1) - 1).tolist()
    assert {found[k].component_id for k in range(600)} == {0} and found[700].component_id == 600 and found[800].kept


def test_empty_tables_give_no_rows(spark, make_docs):
    none = make_docs([(1, "x")]).where("false")
    for operator in (quality_rules.judge, mixing.mix, near_documents.near_groups, near_lines.drop_repeated_lines, secret_scan.scan):
        assert operator(none).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert near_embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
    assert language_id.identify(none, language_id.learn(none)).count() == 0
    models = toxicity.learn(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(none, models).count() == 0


def test_byte_shingles_are_the_texts_own_windows():
    texts = ["abcdefghijk", "abcdefgh", "abc", "", "é日x", "abcdefghi"]
    _, block = next(blocks(pa.array(texts)))
    for size in (5, 8):
        hashes, bounds = block.byte_shingles(size)
        known = {}
        for k, text in enumerate(map(str.encode, texts)):
            windows = [text[i:i + size] for i in range(max(1, len(text) - size + 1))] if text else []
            assert len(windows) == bounds[k + 1] - bounds[k]
            for window, found in zip(windows, hashes[bounds[k]:bounds[k + 1]].tolist()):
                assert known.setdefault(window, found) == found
        assert len(set(known.values())) == len(known)
