"""SimHash groups against brute force: odd rows, long texts and dense neighbourhoods."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from plateflow.llm import queries
from plateflow.llm.fingerprints import fingerprint_groups, simhash
from plateflow.llm.words import word_blocks
from tests.llm.test_operators import SCHEMA, odd_texts, prose


def expected_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            near = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            if near < group[i]:
                group[i], changed = near, True
    return group


def texts() -> list[str | None]:
    rng = random.Random(4)
    base = prose(9, 400).split()
    near = []
    for _ in range(60):  # near copies with a word or two changed
        words = list(base)
        for _ in range(rng.randint(1, 2)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(999)}"
        near.append(" ".join(words))
    return odd_texts() + near + [near[0], near[0].upper()] + [prose(k, 50) for k in range(20, 50)]


@pytest.mark.parametrize("pair_up_to", [64, 3])
def test_groups_match_brute_force(spark, pair_up_to):
    rows = [(i, t, "en", "s", None, "x", 1, 2, 3, 0.5, 4) for i, t in enumerate(texts())]
    rows += [rows[3], (None, "one", None, None, None, None, None, None, None, None, None)]
    found = {r.id: r for r in fingerprint_groups(spark.createDataFrame(rows, SCHEMA), pair_up_to=pair_up_to).collect()}
    prints = {i: expected_fingerprint(t) for i, t in enumerate(texts())}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items() if i is not None} == prints
    assert {i: r.component_id for i, r in found.items() if i is not None} == expected_groups(prints)
    assert found[None].component_id == 3


def test_long_texts_are_read_in_blocks():
    text = b"  Aa bb\tcc " * 50 + b"x" * 300 + b" dd\n" + b" " * 500 + b"ee ff"
    blocks = list(word_blocks(text, 2, size=64))
    assert [word for words, fresh in blocks for word in words[fresh:]] == text.split()
    whole = np.random.default_rng(1).integers(97, 123, 3_000_000, dtype=np.uint8)
    whole[::7] = 32
    text = whole.tobytes().decode()
    assert simhash(text.encode()) == expected_fingerprint(text)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert fingerprint_groups(empty).collect() == []


def test_query_writes_fingerprints_as_hex(spark, tmp_path):
    rows = [(5, "a b c"), (7, None), (9, "A  b\nC"), (2, "")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.fingerprint_groups(spark, str(tmp_path)).collect()}
    known = f"{xxhash.xxh64_intdigest(b'a b c', 42):016x}"
    assert found == {5: (known, 5), 9: (known, 5), 7: ("0" * 16, 2), 2: ("0" * 16, 2)}
