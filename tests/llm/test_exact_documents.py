"""Groups of equal texts against grouping the texts themselves."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from kerbside.llm import exact_documents


def test_groups_equal_brute_force(make_docs):
    rng = random.Random(5)
    letters = ["".join(rng.choices("abé \n", k=rng.choice([0, 1, 7, 16, 17, 150, 900]))) for _ in range(60)]
    rows = [(k, rng.choice(letters) + rng.choice(["", " ", "\t\t"])) for k in range(300)]
    # Texts that differ in one block only, or in their length only.
    long = "".join(rng.choices("abcdefgh", k=700))
    rows += [(400, long), (401, long[:-1]), (402, "x" + long[1:]), (403, long + " "), (404, long[:350] + "X" + long[351:]), (405, long * 2)]
    rows += [(500, None), (501, ""), (None, long), (502, "twice"), (502, "twice")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    want = Counter((doc_id, min(g)[3], len(g), hashlib.sha256(text.encode()).digest()) for text, g in groups.items() for *_, doc_id in g)
    found = exact_documents.exact_groups(make_docs(rows), block=16).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, bytes(r.text_digest)) for r in found) == want
    assert sum(r.kept for r in found) == len(groups) and all(r.doc_id == r.keep_id for r in found if r.kept)


def test_empty_table(make_docs):
    assert exact_documents.exact_groups(make_docs([(1, "x")]).where("false")).count() == 0
