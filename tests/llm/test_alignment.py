"""Aligned tokens against a plain reading of both tokenizers' output."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plateflow.llm import queries
from plateflow.llm.alignment import align_tokens, shared_cuts
from plateflow.llm.tokenizing import byte_pair_encoder, ranks_file, read_ranks
from tests.llm.test_operators import SCHEMA, odd_texts, prose

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")


def texts() -> list[str | None]:
    return [*odd_texts()[:5], *odd_texts()[6:], prose(3, 3000), "<s> </s> <|endoftext|> <unk>", "▁ ▁a", "ﬁ ½́ a b",
            "naïve café 漢字かな \U0001f468‍\U0001f469", "tabs\tand   spaces \n\n end  ", "\x00\x1f"]


def expected(texts: dict) -> dict:
    """Plain loops over the tokens of the reference tokenizer files."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    names = {i: token for token, i in read_ranks(ranks_file()).items()}
    pieces = SentencePieceProcessor(model_file=PIECES)

    def piece(i: int) -> bytes:
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    links, out = {}, {}
    for key, text in texts.items():
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if b"".join(map(names.get, a)) != whole or b"".join(map(piece, b)) != whole:
            a, b = [], []
        ends = [np.cumsum([len(name(i)) for i in ids]).tolist() for name, ids in ((names.get, a), (piece, b))]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = ";".join("|".join(",".join(str(i) for i, end in zip(ids, own) if low < end <= high)
                                   for ids, own in zip((a, b), ends)) for low, high in zip([0, *cuts], cuts))
        pairs, j = [], 0
        for i, end in zip(a, ends[0]):
            while True:
                pairs.append((i, b[j]))
                if ends[1][j] >= end:
                    j += ends[1][j] == end
                    break
                j += 1
        links[key], out[key] = pairs, (len(a), len(b), len(cuts), len(pairs), groups)
    held = Counter(pair for pairs in links.values() for pair in set(pairs))
    most = defaultdict(int)
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    return {key: (*numbers, sum(held[p] == most[p[0]] for p in links[key]), sum(held[p] for p in links[key]), groups)
            for key, (*numbers, groups) in out.items()}


def test_groups_and_counts_match_plain_loops(spark):
    rows = [(i, t, "en", "s", None, "x", 1, 2, 3, 0.5, 4) for i, t in enumerate(texts())]
    rows.append((None, "one", None, None, None, None, None, None, None, None, None))
    found = align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), ranks_file(), PIECES)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected({row[0]: row[1] for row in rows})


def test_cuts_are_all_shared_ends():
    rng = np.random.default_rng(5)
    for _ in range(200):
        size = int(rng.integers(1, 60))
        ends = [np.append(np.flatnonzero(rng.random(size - 1) < rng.random()) + 1, size) for _ in range(2)]
        a, b = shared_cuts(*ends, *(np.array([0, len(own)]) for own in ends))
        shared = np.intersect1d(*ends)
        assert ends[0][a - 1].tolist() == ends[1][b - 1].tolist() == shared.tolist()


@pytest.mark.parametrize("text", ["a" + " " * 120_000 + "b", "\n" * 120_001, " " * 120_000 + "\nx y"])
def test_long_white_space_is_encoded_as_by_the_tokenizer(text):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert byte_pair_encoder(read_ranks(ranks_file()))(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_two_million_spaces_are_no_obstacle():
    assert len(byte_pair_encoder(read_ranks(ranks_file()))("a" + " " * 2_000_000 + "b")) == 2_000_001


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), ranks_file(), PIECES).collect() == []


def test_query_hashes_the_written_groups(spark, tmp_path):
    rows = [(1, "Hello there, world"), (2, None), (3, "world"), (4, "")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    assert found == {key: (*numbers, sha256(groups.encode()).hexdigest() if groups else "")
                     for key, (*numbers, groups) in expected(dict(rows)).items()}
