"""Training-data operators against brute force, on small rows that include odd ones."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plateflow.llm import (domain_scores, languages, mixing, near_duplicates, packing, personal_data, quality,
                           toxicity, vectors, web_pages)
from plateflow.llm.columns import count_words, running_totals
from plateflow.llm.components import connected_components
from plateflow.llm.hashing import WordHasher
from plateflow.llm.tokenizing import ranks_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that the operators also use inside.
SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, id string, row int, "
          "words int, spans int, score double, size int")


def prose(seed: int, words: int, stems=("the", "river", "of", "stone", "and", "light", "falls", "over", "green",
                                        "hills", "in", "summer", "while", "birds", "sing")) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(stems) + rng.choice(("", "", "s", "ed", "ing")) for _ in range(words))


def odd_texts() -> list[str | None]:
    long_text = prose(1, 30000)
    return [None, "", " \n\t ", "one", "two words", long_text, prose(2, 80), prose(2, 80), "x" * 50000,
            "a b c " * 40, "line one\nline one\n\nline two", "!!! ### $$$", "é ü 漢字 \U0001f600 text"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, None, "x", 1, 2, 3, 0.5, 4) for i, t in enumerate(odd_texts())]
    rows += [rows[6], (None, None, None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, *columns):
    return {r[0]: tuple(r[1:]) if len(r) > 2 else r[1] for r in df.select(*columns).collect() if r[0] is not None}


def test_quality_measures_match_brute_force(docs):
    found = by_id(quality.quality_report(docs), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                  "n_repeat_words", "base_failed")
    for i, text in enumerate(odd_texts()):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert found[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                            len(lines) - len(set(lines)), len(covered),
                            len(words) < 50 or 100 * len(covered) > 50 * len(words)), i


def test_word_hashes_do_not_depend_on_pieces():
    texts = odd_texts()
    hashes, first = WordHasher()(pa.array(texts, pa.string()))
    assert np.diff(first).tolist() == [len(WORD.findall(t or "")) for t in texts]
    assert hashes[first[6]:first[7]].tolist() == hashes[first[7]:first[8]].tolist()


def brute_groups(texts: dict, width: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        size = min(width, len(words))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_match_brute_force(spark):
    texts = dict(enumerate(odd_texts()))
    base = prose(5, 150).split()
    for i in range(100, 180):  # more near copies than a small bucket holds, with their own edits
        rng, words = random.Random(i), list(base)
        for _ in range(rng.randrange(7)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
        texts[i] = " ".join(words)
    texts |= {i: prose(9, 60).upper() if i % 2 else prose(9, 60) for i in range(200, 240)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for settings in (near_duplicates.Settings(), near_duplicates.Settings(width=3, percent=85)):
        found = by_id(near_duplicates.near_duplicate_groups(rows, settings=settings), "id", "component_id")
        assert found == brute_groups(texts, settings.width, settings.percent)


def test_members_of_large_buckets_are_linked_to_others_than_the_central_one(spark):
    rng = random.Random(4)
    family = [prose(60, 150).split()]
    for _ in range(90):  # copies of copies drift away from the first text
        copy = list(rng.choice(family[-12:]))
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
        family.append(copy)
    texts = {i: " ".join(words) for i, words in enumerate(family)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    settings = near_duplicates.Settings(width=3, percent=85, pair_up_to=2, block=8)
    found = by_id(near_duplicates.near_duplicate_groups(rows, settings=settings), "id", "component_id")
    expected = brute_groups(texts, 3, 85)
    assert found == expected and 1 < len(set(expected.values())) < len(texts)


def test_components_of_a_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (7, 7)], "a bigint, b bigint")
    assert by_id(connected_components(chain), "node", "root") == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}
    assert connected_components(chain.limit(0)).count() == 0


def test_mixing_meets_targets_and_agrees_on_reruns(spark):
    rng = random.Random(3)
    rows = [(i, prose(i, rng.randrange(30)), rng.choice(["a", "a", "a", "b", None])) for i in range(600)]
    rows += [rows[0], (None, None, "empty")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    plan = mixing.schedule(table, count_words(F.col("text")))
    taken = plan.select(F.col("row.source").alias("source"), "size", "source_size", "target", "copies").collect()
    assert sorted(map(str, taken)) == sorted(map(str, plan.select(
        F.col("row.source").alias("source"), "size", "source_size", "target", "copies").collect()))
    sizes = {r.source: r.source_size for r in taken}
    targets = {r.source: r.target for r in taken}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    # Weights in order: a 5, b 2, "empty" 1, NULL 5; none above three times its source.
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    for source in sizes:
        served = sum(r.size * r.copies for r in taken if r.source == source)
        assert abs(served - targets[source]) <= 15
    mixed = mixing.mix_sources(table, count_words(F.col("text")))
    assert mixed.columns == table.columns and mixed.count() == sum(r.copies for r in taken)
    assert mixing.mix_sources(table.limit(0), count_words(F.col("text"))).count() == 0


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 16)).astype(np.float32)
    points[200:500] = points[200]  # many rows share one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0, 2.0]), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    settings = vectors.GraphSettings(shard_rows=500)
    found = {}
    for r in vectors.nearest_neighbours(table, table.where("vec_id % 100 = 0"), settings=settings).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.distance, r.id)
    hits = 0
    for query in range(0, 1500, 100):
        gaps = np.sqrt(((points.astype(np.float64) - points[query]) ** 2).sum(axis=1))
        nearest = sorted((gap, i) for i, gap in enumerate(gaps) if i != query)[:10]
        got = [found[query][k] for k in range(1, 11)]
        assert got == sorted(got) and all(gap == pytest.approx(gaps[i]) for gap, i in got)
        hits += len({i for _, i in nearest} & {i for _, i in got})
    assert hits >= 0.9 * 150 and set(found) == set(range(0, 1500, 100))
    assert vectors.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_searches_enter_every_tight_group_of_vectors():
    rng = np.random.default_rng(7)
    for groups in (20, 40):
        centres = rng.normal(size=(groups, 32))
        points = np.repeat(centres, 4000 // groups, axis=0) + 0.01 * rng.normal(size=(4000, 32))
        graph, starts = vectors.build_graph(points.astype(np.float32), vectors.GraphSettings())
        asked = np.arange(0, 4000, 50)
        found, _ = vectors.beam_search(points.astype(np.float32), graph, starts, points[asked].astype(np.float32), 64)
        hits = sum(len(set(np.argsort(((points - points[i]) ** 2).sum(axis=1))[:11]) & set(own[:11]))
                   for i, own in zip(asked, found))
        assert hits >= 0.9 * 11 * len(asked), groups


def test_running_totals_over_several_blocks(spark):
    sizes = [0, 1, 2, 255, 256, 257, 600]
    rows = spark.createDataFrame([(n, [(i * 7) % 5 for i in range(n)]) for n in sizes], "n int, v array<int>")
    for row in rows.select("n", "v", running_totals(F.col("v")).alias("sums")).collect():
        assert row.sums == np.cumsum(row.v).tolist(), row.n


def test_many_addresses_in_one_text(spark):
    # Made-up addresses of a documentation domain.
    addresses = [f"a{i}@example.com" for i in range(5000)]
    rows = spark.createDataFrame([(1, "x " + " ".join(addresses) + " y")], "doc_id bigint, text string")
    text, spans = by_id(personal_data.find_personal_data(rows), "doc_id", "text", "spans")[1]
    assert [text[s.start:s.end] for s in spans] == addresses
    assert by_id(personal_data.mask_personal_data(rows), "doc_id", "text")[1] == "x " + "<EMAIL> " * 5000 + "y"


def test_personal_data_is_found_and_masked(spark, docs):
    # Made-up personal data: documentation domains, test card and sample account numbers.
    texts = ["write to a.b@example.com_x@example.org, or call +1 (555) 010-9999.",
             "card 4111 1111 1111 1111 and 4111 1111 1111 1112; host 10.0.0.255, not 10.0.0.256",
             "IBAN GB82 WEST 1234 5698 7654 32 is valid, GB82 WEST 1234 5698 7654 33 is not", "1 " * 20000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = by_id(personal_data.find_personal_data(rows), "doc_id", "spans")
    cut = {i: [(s.kind, texts[i][s.start:s.end]) for s in found] for i, found in spans.items()}
    assert cut == {
        0: [("email", "a.b@example.com"), ("email", "_x@example.org"), ("phone", "+1 (555) 010-9999")],
        1: [("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")],
        2: [("iban", "GB82 WEST 1234 5698 7654 32")], 3: []}
    masked = by_id(personal_data.mask_personal_data(rows), "doc_id", "text")
    assert masked[0] == "write to <EMAIL><EMAIL>, or call <PHONE>."
    assert masked[3] == texts[3]
    unchanged = personal_data.mask_personal_data(docs)
    assert unchanged.columns == docs.columns and by_id(unchanged, "doc_id", "text") == dict(enumerate(odd_texts()))


def test_account_numbers_end_where_their_country_says(spark):
    # Made-up sentences around published sample account numbers.
    numbers = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    texts = [f"Pay {number}{after}" for number in numbers for after in
             (" Konto", " Please pay", " BIC COBADEFF", " 250 EUR", ".", "")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = by_id(personal_data.find_personal_data(rows), "doc_id", "spans")
    assert [[texts[i][s.start:s.end] for s in spans[i] if s.kind == "iban"] for i in range(len(texts))] == [
        [number] for number in numbers for _ in range(6)]


def test_context_reaches_over_neighbouring_matches(spark):
    # Made-up numbers.
    texts = ["SSN: 123-45-6789, 987-65-4321, 456-78-9012", "123-45-6789, 987-65-4321 (SSN)",
             "SSN: 123-45-6789" + " " * 40 + "987-65-4321", "123-45-6789, 987-65-4321"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = by_id(personal_data.find_personal_data(rows), "doc_id", "spans")
    assert [[s.start for s in spans[i] if s.kind == "ssn"] for i in range(4)] == [[5, 18, 31], [0, 13], [5], []]


def test_domain_scores_prefer_the_wanted_domain(spark, docs):
    cooking = ("salt", "pan", "butter", "stir", "oven", "flour")
    rows = [(i, prose(i, 60, cooking) if i % 2 else prose(i, 60)) for i in range(60)] + [(60, None), (61, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    wanted = table.where("doc_id % 2 = 1 and doc_id < 30").select("doc_id")
    scores = by_id(domain_scores.cross_entropy_difference(table, wanted), "id", "score")
    assert max(scores[i] for i in range(31, 60, 2)) < min(scores[i] for i in range(30, 60, 2))
    assert scores[60] == scores[61] == 0
    assert domain_scores.cross_entropy_difference(docs, wanted.limit(0)).count() == docs.count()


def test_domain_losses_use_exact_counts_of_words_and_pairs(spark):
    texts = {i: prose(i, 40) for i in range(30)} | {30: " ".join(f"w{k}" for k in range(400000)), 31: None}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = by_id(domain_scores.cross_entropy_difference(table, table.where("doc_id < 9").select("doc_id")),
                  "id", "n_words", "target_loss", "background_loss")
    words = {i: (text or "").split() for i, text in texts.items()}
    different = len({word for own in words.values() for word in own})
    for column, chosen in ((1, range(9)), (2, texts)):
        single = Counter(word for i in chosen for word in words[i])
        double = Counter(pair for i in chosen for pair in zip(words[i], words[i][1:]))
        size = single.total() + different
        for i, own in words.items():
            loss = 0.0
            for before, word in zip([None, *own], own):
                alone = (single[word] + 1) / size
                loss -= np.log(0.7 * double[before, word] / single[before] + 0.3 * alone if single[before] else alone)
            assert found[i][0] == len(own) and found[i][column] == pytest.approx(loss / max(1, len(own))), i


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, ranks_file()).collect()
    for i, text in enumerate(odd_texts()):
        if i == 6:  # this row comes twice
            continue
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.id == i)
        expected = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(ids for _, ids in own) == expected
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0
    assert packing.pack_documents(docs.limit(0), ranks_file()).count() == 0


def test_packing_reads_past_long_white_space(spark):
    text = "a" + " " * 2_000_000 + "word"
    pieces = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks_file()).collect()
    # One token for each letter, space and word, the last space being part of the word, and the separator.
    assert sum(len(p.ids) // 4 for p in pieces) == 2_000_002


def test_hilbert_curve_visits_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    path = grid[np.argsort(keys)]
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_languages_and_toxicity_on_held_out_documents(spark, sf001, docs):
    table = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    seen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2
    network = languages.train_network(table.where(seen).select(F.col("doc_id").alias("id"), "text", "lang"))
    rest = table.where(~seen)
    right = languages.identify_languages(rest, network).join(rest, F.col("id") == F.col("doc_id"))
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    found = by_id(languages.identify_languages(docs, network), "id", "lang_pred")
    assert [i for i in found if found[i] == "und"] == [0, 1, 2, 11]
    labelled = table.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").select(
        F.col("doc_id").alias("id"), "text", "toxic")
    known = labelled.where(F.crc32(F.col("id").cast("string").cast("binary")) % 4 != 2)
    gains, scores = toxicity.train_toxicity(known.select("id", "text"), known.select("id", "toxic"))
    scored = toxicity.score_toxicity(labelled, gains, scores, id_col="id").withColumnRenamed("id", "doc_id").join(
        labelled, F.col("doc_id") == F.col("id"))
    mean = {r.toxic: r.mean for r in scored.groupBy("toxic").agg(F.avg("score").alias("mean")).collect()}
    assert mean[1] > 2 * mean[0]
    assert all(0 <= s <= 1 for s in by_id(toxicity.score_toxicity(docs, gains, scores), "id", "score").values())
    nothing = languages.train_network(labelled.limit(0).select("id", "text", F.lit("en").alias("lang")))
    assert set(by_id(languages.identify_languages(docs, nothing), "id", "lang_pred").values()) == {"und"}
    assert toxicity.train_toxicity(labelled.limit(0), labelled.limit(0))[1] == [0.0]


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body class='has-menu'>"
            "<nav><ul><li><a href='/a'>Home</a></li></ul></nav><div class=\"ad\">Buy this now.</div>"
            "<article><h1>Head &amp; line</h1><p>First <b>bold</b>\n  words.<p>Short.</p>"
            "<div class='comments'><p>A reader writes quite a long comment about all of this.</p></div></article>"
            "<footer>&copy; somebody</footer>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<article><p>cut o")],
                                 "page_id bigint, html string")
    assert by_id(web_pages.extract_main_text(rows), "id", "text") == {
        1: "Head & line\nFirst bold words.\nShort.", 2: "", 3: "", 4: "cut o"}


def test_article_text_in_plain_elements_is_kept():
    tree = web_pages.grow_tree(web_pages.EXAMPLES)
    for last in (24, 25, 40, 90, 300):
        long, end = prose(1, 60), prose(2, last)
        page = f"<body><div><h2>Some head</h2><p>{long}</p><h2>Other head</h2><p>{long}</p><p>{end}</p></div>"
        kept = web_pages.main_text(page, tree).split("\n")
        assert [line for line in kept if len(line.split()) > 2] == [long, long, end], last
    for words in range(1, 200):
        page = f"<article><p>{prose(1, 50)}</p></article><footer><p>{prose(2, words)}</p></footer>"
        assert web_pages.main_text(page, tree) == prose(1, 50), words


def test_furniture_inside_articles_is_dropped():
    tree = web_pages.grow_tree(web_pages.EXAMPLES)
    text, other = prose(1, 50), prose(2, 30)
    for inner in (f"<p class='advert'>{other}</p>", f"<div class='post-comments'><p>{other}</p></div>",
                  f"<div class='related-articles'><p>{other}</p></div>", f"<p><button>{other}</button></p>", "<p>&nbsp;</p>"):
        assert web_pages.main_text(f"<main><p>{text}</p>{inner}<p>{text}</p></main>", tree) == f"{text}\n{text}", inner
    page = f"<article><p>One <span class='ad'>buy <span>this</span> now</span> two&nbsp; <button>Go</button> three.</p></article>"
    assert web_pages.main_text(page, tree) == "One two three."


def test_headings_and_lists_in_plain_elements_are_kept():
    tree = web_pages.grow_tree(web_pages.EXAMPLES)
    text = prose(1, 50)
    page = f"<div><h1>A first head</h1><p>{text}</p><ul><li>two eggs<li>some more flour<li>salt</ul><p>{text}</p></div>"
    assert web_pages.main_text(page, tree) == f"A first head\n{text}\ntwo eggs\nsome more flour\nsalt\n{text}"


def test_page_wrappers_named_after_furniture_keep_their_article():
    tree = web_pages.grow_tree(web_pages.EXAMPLES)
    text, other = prose(1, 50), prose(2, 30)
    for wrapper in ('class="has-sidebar"', 'id="header-fixed"', 'class="page nav-open"', 'class="menu"'):
        assert web_pages.main_text(f"<div {wrapper}><article><p>{text}</p></article></div>", tree) == text, wrapper
    assert web_pages.main_text(f'<div class="has-sidebar"><p>{text}</p></div>', tree) == text
    for furniture in ('div class="wide sidebar"', 'div id="site-footer"', "div class=comments", "aside"):
        page = f"<article><p>{text}</p></article><{furniture}><p>{other}</p><article class='comment'>{other}</article>"
        assert web_pages.main_text(page, tree) == text, furniture


def test_texts_without_an_id_link_their_neighbours(spark):
    words = prose(5, 150).split()
    left, right = list(words), list(words)
    left[10], right[100] = "first", "second"
    rows = spark.createDataFrame([(1, " ".join(left)), (None, " ".join(words)), (2, " ".join(right))],
                                 "doc_id bigint, text string")
    settings = near_duplicates.Settings(width=3, percent=95)
    assert brute_groups({1: " ".join(left), 2: " ".join(right)}, 3, 95) == {1: 1, 2: 2}
    assert by_id(near_duplicates.near_duplicate_groups(rows, settings=settings), "id", "component_id") == {1: 1, 2: 1}
