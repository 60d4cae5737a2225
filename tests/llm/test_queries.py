"""The named queries over whole tables against plain Python versions of what they count."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from kerbside.llm import chat_format, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def test_quality_measures_of_every_text(spark, folder):
    want = Counter()
    for row in rows(folder, "documents"):
        text = row["text"] or ""
        words = WORD.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[row["doc_id"], len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
             len(repeated), failed] += 1
    found = queries.quality_verdicts(spark, folder).collect()
    assert Counter(tuple(r)[:7] for r in found) == want
    assert not any(r.kept and r.base_failed for r in found) and any(r.kept for r in found)


def known_secrets(text):
    """Passwords, access keys and hexadecimal keys as kind:start:end."""
    found = []
    for rank, (kind, pattern, fits) in enumerate([
            ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
            ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32)]):
        flags = re.IGNORECASE | re.ASCII if kind == "assign" else 0
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text, flags) if fits(m)]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_known_secrets_of_every_text(spark, folder):
    want = Counter()
    for row in rows(folder, "documents"):
        spans = known_secrets(row["text"] or "")
        counts = Counter(x.split(":")[0] for x in spans)
        want[row["doc_id"], counts["assign"], counts["access"], counts["hex"], hashlib.sha256(",".join(spans).encode()).hexdigest()] += 1
    found = queries.secret_spans(spark, folder).collect()
    assert Counter(tuple(r)[:5] for r in found) == want


def test_source_targets_by_weight(spark, folder):
    docs, sizes = rows(folder, "documents"), Counter()
    for row in docs:
        sizes[row["source"]] += len(WORD.findall(row["text"] or ""))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    targets, left, free = {}, 1.5 * sum(sizes.values()), set(order)
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        targets |= {s: 2.0 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        free = free - full if full else set()
    found, taken, longest = queries.source_mix(spark, folder).collect(), Counter(), defaultdict(int)
    assert len(found) == len(docs)
    for r in found:
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r["size"])
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and r.taken <= 2 * r["size"]
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in order)


def test_chat_digests_of_every_conversation(spark, folder):
    chats = defaultdict(list)
    for row in rows(folder, "conversations"):
        chats[row["conv_id"]].append((row["turn"] is not None, row["turn"] or 0, row["role"] or "", row["text"] or ""))
    want = set()
    for conv, turns in chats.items():
        turns = [t[2:] for t in sorted(turns)]
        trained = "".join(text for role, text in turns if role == "assistant")
        want.add((conv, len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(trained),
                  hashlib.sha256(trained.encode()).hexdigest()))
    found = chat_format.chat_digest(spark.read.parquet(os.path.join(folder, "conversations.parquet"))).collect()
    assert {tuple(r)[:5] for r in found} == want and len(found) == len(want)


def test_held_out_documents_are_judged_well(spark, folder):
    docs = {r["doc_id"]: r for r in rows(folder, "documents")}
    found = queries.document_languages(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    judged = [r.lang_pred == docs[r.doc_id]["lang"] for r in found if r.held_out and docs[r.doc_id]["lang"] and r.lang_pred != "und"]
    assert sum(judged) >= 0.9 * len(judged) > 0
    scored = queries.toxicity_scores(spark, folder).collect()
    assert len(scored) == len(found) and all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)
