"""Operators against direct versions on small inputs made up for the test."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordstream.llm import chat, exact_dedup, mixing, near_dedup, packing, pii, sharding, token_trees, topk, toxicity
from wordstream.llm.components import components

SCHEMA = "doc_id long, text string, source string, score int, kept string, __x int"
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", "a", "a", "a b c", BASE, BASE, BASE + " more", BASE.replace("word30", "other"), "x " * 5000,
         "Straße 1\n\té", "A B C"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, 1, "k", 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated ids, and a row delivered twice."""
    return spark.createDataFrame([(None, "a", "s", 1, "", 1), (None, None, None, 1, "", 1), (7, "b", "s", 1, "", 1),
                                  (7, "b", "s", 1, "", 1), (7, BASE, "s", 1, "", 1)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates_match_grouping_by_text(docs, odd, none):
    found = {r.id: r for r in exact_dedup.exact_duplicates(docs, digest_unique=True).collect()}
    for i, text in enumerate(TEXTS):
        same = [j for j, t in enumerate(TEXTS) if (t or "") == (text or "")]
        assert (found[i].keep_id, found[i].group_size) == (max(same), len(same))
        assert bytes(found[i].digest) == hashlib.sha256((text or "").encode()).digest()
    unique = [r.digest for r in exact_dedup.exact_duplicates(docs).where("id = 9").collect()]
    assert unique == [None]  # a unique text is never read in full
    assert exact_dedup.exact_duplicates(odd).count() == 5
    assert exact_dedup.exact_duplicates(none).count() == 0


def best_largest(sizes, shards):
    """Smallest possible largest shard, by trying every way to cut."""
    n = len(sizes)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, n)))
               for k in range(shards) for cuts in itertools.combinations(range(1, n), k))


@pytest.mark.parametrize("sizes, shards", [([3, 1, 4, 1, 5, 9, 2, 6], 3), ([5, 5, 5, 5], 4), ([1, 1, 20, 1, 1], 4),
                                           ([7], 3), ([0, 0, 2, 0], 2), ([1] * 7 + [6] + [1] * 17, 6)])
def test_cuts_reach_the_smallest_largest_shard(sizes, shards):
    cuts = sharding.contiguous_cuts(sizes, shards)
    assert cuts[-1] == len(sizes) and len(cuts) <= shards
    assert max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts)) == best_largest(sizes, min(shards, len(sizes)))


def test_shards_keep_equal_texts_together_and_slots_without_gaps(docs, odd, none):
    rows = sharding.shard_by_size(docs, 3).collect()
    assert len(rows) == len(TEXTS)
    shard = {r.id: r.shard for r in rows}
    assert shard[2] == shard[3] and shard[5] == shard[6] and shard[0] == shard[1]
    for k in set(shard.values()):
        slots = sorted(r.slot for r in rows if r.shard == k)
        assert slots == list(range(len(slots)))
    assert {r.id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS)}
    assert sharding.shard_by_size(odd, 3).count() == 5 and sharding.shard_by_size(none, 3).count() == 0


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns: 1 and 2 are snapshots of 3, 4 equals 3, 5 differs early.
    logs = {1: "ab", 2: "abc", 3: "abcd", 4: "abcd", 5: "xbcd"}
    rows = [(c, i, "user" if i % 2 else None, t) for c, ts in logs.items() for i, t in enumerate(ts)]
    rows += [(3, 0, None, "a"), (None, 0, "user", "lost"), (6, 0, "user", "<|im_end|>"), (7, 0, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.render_chats(turns).collect()}
    assert {c: (r.n_turns, r.copies) for c, r in found.items()} == {3: (4, 2), 5: (4, 1), 6: (1, 1), 7: (1, 1)}
    assert found[3].text.startswith("<|im_start|>unknown\na<|im_end|>\n<|im_start|>user\nb<|im_end|>\n")
    assert found[6].text.count("<|im_end|>") == 1
    assert chat.render_chats(turns.limit(0)).count() == 0


# Made-up addresses and numbers; the card number is a public test number.
PERSONAL = ["mail a.b+c@x-y.example.org, now", "x@y", "10.0.0.256 1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
            "4111 1111 1111 1112", "+1 (555) 010-9999 ok", "a@b.cd_e@f.gh", "é 1.1.1.1", "9" * 30_000, "a" * 50_000 + "@",
            "IBAN GB82 WEST 1234 5698 7654 32", "", None]


def plain_spans(text):
    email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
          if all(int(p) <= 255 for p in m[0].split("."))]
    card = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
            if 13 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and pii.luhn(d)]
    phone = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
             if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(k, *s) for k, spans in zip(pii.BASE, (email, ip, card, phone)) for s in spans]


def test_personal_data_matches_the_plain_patterns(spark):
    for text in PERSONAL:
        if text and len(text) < 10_000:
            assert [s[:3] for s in pii.find_personal_data(text) if s[0] in pii.BASE] == plain_spans(text)
    assert not pii.luhn("4111111111111112") and pii.mod97("GB82 WEST 1234 5698 7654 32")
    rows = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r.id: [s.kind for s in r.spans] for r in pii.personal_data(rows).collect()}
    assert found[3] == ["card"] and found[10] == ["iban"] and found[8] == found[9] == found[12] == []


@pytest.mark.parametrize("text, codes", [
    ("IBAN DE89370400440532013000 BIC COBADEFF", ["DE89370400440532013000"]),
    ("GB29NWBK60161331926819 EUR 500", ["GB29NWBK60161331926819"]),
    ("GB29 NWBK 6016 1331 9268 19 DE89 3704 0044 0532 0130 00 NOW",
     ["GB29 NWBK 6016 1331 9268 19", "DE89 3704 0044 0532 0130 00"]),
    ("REF AB12 3456 7890 DE89370400440532013000", ["DE89370400440532013000"]),
    ("DE89370400440532013001 EUR", []), ("DE893704004405320130007", [])])
def test_account_codes_end_where_their_country_ends_them(text, codes):
    # Public sample account codes in made-up sentences.
    assert [text[s:e] for kind, s, e, _ in pii.find_personal_data(text) if kind == "iban"] == codes


def test_nearest_gives_every_row_of_a_repeated_id_its_own_places(spark):
    rows = [(50, [9.0, 0.0]), (50, [0.0, 9.0]), (50, [9.0, 9.0])] + [(i, [float(i), 10.0 - i]) for i in range(1, 9)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = [tuple(r) for r in topk.nearest(vectors, vectors.where("id = 50"), k=5, shard_rows=4).collect()]
    best = lambda v: sorted((-int(v[0] * w[0] + v[1] * w[1]), i) for i, w in rows if i != 50)[:5]
    assert sorted(found) == sorted((50, n, i, -s) for _, v in rows[:3] for n, (s, i) in enumerate(best(v), 1))
    tree = topk.BoxTree(np.array([7, 7, 1, 2]), np.array([[9.0], [8.0], [2.0], [1.0]]))
    assert tree.search(np.array([1.0]), 7, tree.bounds(np.array([[1.0]]))[0], 2) == [(2, -1), (1, -2)]


def test_nearest_matches_all_inner_products(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(700, 6)).round(2)
    points[100:400] = points[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(900, None), (901, [1.0, None]), (902, [float("nan")])]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "v long, e array<double>"), "v", "e", 256)
    found = {}
    for r in topk.nearest(vectors, vectors.where("id % 50 = 0"), shard_rows=300, query_rows=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    whole = np.floor(256 * points).astype(int)
    for q in range(0, 700, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)[:5]
        assert [found[q][k] for k in range(1, 6)] == [(i, -s) for s, i in best]


def test_best_fit_respects_every_capacity_and_wastes_little():
    counts = {2048: 3, 1500: 7, 700: 9, 500: 11, 40: 100, 1: 5}
    for documents, rule in ((2048, "norm"), (6, "norm"), (6, "dot")):
        filled = {}
        for length, first, sequence, each, offset in packing.best_fit(counts, 2048, documents, 2048 ** 2, (1, 1, 0), rule):
            filled.setdefault(length, []).append((first, sequence, each, offset))
        bins = {}
        for length, runs in filled.items():
            for n in range(counts[length]):
                first, sequence, each, offset = [r for r in runs if r[0] <= n][-1]
                bins.setdefault(sequence + (n - first) // each, []).append((offset + (n - first) % each * length, length))
        for parts in bins.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= 2048 and len(parts) <= documents
        if documents == 2048:
            assert len(bins) <= 1 + -(-sum(n * c for n, c in counts.items()) // 2048) + 1


def sequences_made(counts, weights):
    top = 0
    for length, runs in itertools.groupby(packing.best_fit(counts, 256, 256, 256 ** 2, weights), lambda run: run[0]):
        runs = list(runs)
        for run, end in zip(runs, [after[1] for after in runs[1:]] + [counts[length]]):
            top = max(top, run[2] - (run[1] - end) // run[3])
    return top


def test_documents_and_attention_decide_between_equal_room():
    # When the piece of 20 comes, one sequence holds 80 tokens and another 50 + 30.
    place = lambda weights: {run[0]: run[2] for run in packing.best_fit({80: 1, 50: 1, 30: 1, 20: 1}, 100, 100, 10_000, weights)}
    by_documents, by_attention, default = place((1, 1e-5, 0)), place((1, 0, 1e-5)), place(None)
    assert by_documents[20] == by_documents[50] != by_documents[80]
    assert by_attention[20] == by_attention[80] and default == by_attention
    random = np.random.default_rng(3)
    for _ in range(20):  # which costs no sequence
        counts = {int(n): int(c) for n, c in zip(random.integers(1, 257, 60), random.integers(1, 9, 60))}
        assert sequences_made(counts, None) == sequences_made(counts, (1, 0, 0))


def test_packing_round_trip(docs, odd, none):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    full = Tokenizer.from_file(path)
    packed = packing.pack(packing.saved(packing.token_pieces(docs, path, 64, keep_ids=True), "pieces"), 64)
    rows = packed.collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r.piece, r.start, bytes(r.ids)) for r in rows if r.id == i)
        ids = np.frombuffer(b"".join(p for _, _, p in own), "<u4").tolist()
        assert ids == full.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(s == 64 * p for p, s, _ in own)
    whole = packing.sequences(packed).collect()
    assert sum(len(r.ids) for r in whole) == sum(4 * r.length for r in rows) and max(len(r.ids) for r in whole) <= 256
    assert packing.packed_documents(odd, path).count() == 5 and packing.packed_documents(none, path).count() == 0


def test_mixture_meets_targets(spark, odd, none):
    assert mixing.mixture_targets([100, 100, 100], [5, 2, 1], 1.5, 2.0) == [200.0, 2 * 250 / 3, 250 / 3]
    rows = [(i, "w " * (i % 7), f"s{i % 3}" if i % 5 else None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = {r.id: r for r in mixing.mix_sources(docs, **mixing.RECIPE).collect()}
    again = {r.id: r.shards for r in mixing.mix_sources(docs, **mixing.RECIPE).collect()}
    assert {i: r.shards for i, r in first.items()} == again and len(first) == 900
    for source in {r.source for r in first.values()}:
        own = [r for r in first.values() if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size and max(len(r.shards) for r in own) <= 2
        assert abs(sum(r.size * len(r.shards) for r in own) - own[0].target) <= 6
    assert mixing.mix_sources(odd, **mixing.RECIPE).count() == 5
    assert mixing.mix_sources(none, **mixing.RECIPE).count() == 0


def test_components_are_the_smallest_reachable_ids(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (95, 100), (7, 7), (None, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(2, 41)}, 100: 90, 95: 90}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_similar_documents_match_all_pairs(spark, docs, odd, none, words, percent):
    rng = np.random.default_rng(1)
    texts = list(TEXTS)
    for _ in range(60):  # near copies with a few changed words, and short texts
        split = BASE.split()
        for at in rng.integers(0, 60, rng.integers(0, 4)):
            split[at] = f"new{rng.integers(0, 5)}"
        texts.append(" ".join(split[:rng.choice([2, 5, 20, 60])]))
    sets = []
    for text in texts:
        own = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(own[i:i + words]) for i in range(max(len(own) - words + 1, 1))} if own else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: (r.n_shingles, r.component_id) for r in near_dedup.similar_documents(rows, words, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    if words == 4:
        assert near_dedup.similar_documents(odd).count() == 5 and near_dedup.similar_documents(none).count() == 0


@pytest.mark.parametrize("bound, value", [("BLOCK", 3), ("BLOCK_BYTES", 1500)])
def test_blocks_of_a_large_cluster_are_all_compared(spark, monkeypatch, bound, value):
    monkeypatch.setattr(near_dedup, bound, value)
    rows = [(1, 9, 9 * len(BASE), i, f"{BASE} tail{i}") for i in range(9)]
    members = spark.createDataFrame(rows, "cluster long, size long, bytes long, id long, text string")
    found = dict(components(near_dedup.compare_clusters(members, 5, 80)).collect())
    assert found == {i: 0 for i in range(1, 9)}


def test_toxicity_learns_words_and_respects_exceptions(spark, none):
    # Made-up insults stand for a lexicon; every tenth text is toxic.
    rows = [(i, f"plain text number {'gromblix ' if i % 10 == 0 else ''}with words {i}") for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "you gr0mblix"), (1003, "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(300)], "doc_id long, label int")
    scores = {r.id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 10 == 0) for i in range(400))
    assert scores[1002] >= 0.5 > scores[1000] == scores[1001] == scores[1003]
    lexicon = toxicity.Lexicon({"trash": 2.0})
    assert lexicon.features("empty the trash can")[0] == 0 < lexicon.features("tra5h! the can")[0]
    assert toxicity.toxicity_scores(none, labels).count() == 0


def test_token_trees_count_as_a_full_encoding_does(spark):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    full = Tokenizer.from_file(path)
    full.encode_special_tokens = True
    count = lambda text: len(full.encode(text, add_special_tokens=False).ids)
    rng = np.random.default_rng(2)
    bits = ["hello", " ", "  ", "\n", "\t", "don't", " can't", "12", "é", "!!", "<|endoftext|>", " word word word"]
    draw = lambda n: "".join(rng.choice(bits, n))
    for _ in range(60):
        text = draw(rng.choice([0, 1, 400]))
        tree = token_trees.TokenTree.of(text, token_trees.counter(path))
        for _ in range(5):
            start = int(rng.integers(0, len(text) + 2))
            text, _ = tree.edit(text, start, start + int(rng.choice([0, 3, 300])), draw(rng.choice([0, 2, 90])),
                                token_trees.counter(path))
            assert (tree.chars[1], tree.tokens[1]) == (len(text), count(text))
    rows = spark.createDataFrame([(1, BASE * 20), (2, None)], "doc_id long, text string")
    edits = F.expr("array(struct(5 AS start, 9 AS end, 'new text' AS text))")
    after = {r.id: r for r in token_trees.apply_edits(
        token_trees.count_tokens(rows, path).withColumn("edits", edits), path).collect()}
    assert after[1].before == count(BASE * 20) and after[1].tokens == count(after[1].text)
    assert after[1].encoded < 1000 < len(after[1].text) and after[2].text == "new text"


def test_remembered_words_encode_like_whole_texts():
    import random

    from wordstream.llm.packing import WordEncoder

    rng = random.Random(5)
    letters = "ab'é<|>.,!́İक़ᅡ \n\t1_S"  # marks, letters that turn into letter and mark, parts of special tokens
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(2000)]
    texts += ["(don't), 'tis! \"we'll\" <|endoftext|>. (<|startoftext|>) Σας, ΣΑΣ.", "x", "(x)", ""]
    words = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), memo_words=5000)
    for at in range(0, len(texts), 100):
        assert words.encode(texts[at:at + 100]) == words._ids(texts[at:at + 100])


def test_long_units_and_words_are_not_remembered():
    long = "字" * 500
    words, units = packing.WordEncoder(tokenizer("word_bpe_49k.json")), token_trees.UnitCounter(tokenizer("byte_bpe_50k.json"))
    texts = [f"short {long}", f"{long}, again {long}!"]
    assert words.encode(texts) == words.encode(texts)
    assert units.counts([long, "a", long]) == units.counts([long, "a", long])
    assert max(map(len, [*words.memo, *units.memo])) <= 64


def test_an_edit_after_a_long_insertion_touches_few_characters():
    count = token_trees.counter(tokenizer("byte_bpe_50k.json"))
    text = "some words here " * 200
    tree = token_trees.TokenTree.of(text, count)
    text, _ = tree.edit(text, 100, 120, "more and more " * 9_000, count)
    text, encoded = tree.edit(text, 60_000, 60_001, "x", count)
    assert encoded < 4 * token_trees.LEAF
    assert tree.tokens[1] == sum(n for _, n in token_trees.leaves_of(text, count)) and tree.chars[1] == len(text)


@pytest.mark.parametrize("size", [100_000, 10 ** 8, 10 ** 12])
def test_large_components_are_compared_exactly(spark, size):
    rows = [(i, [float(size + i), float(size - 7 * i), 3.0]) for i in range(12)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = topk.nearest(vectors, vectors.where("id = 3"), k=4).orderBy("rank").collect()
    product = lambda a, b: min(sum(int(x) * int(y) for x, y in zip(a, b)), 2 ** 63 - 1)
    best = sorted((-sum(int(x) * int(y) for x, y in zip(rows[3][1], v)), i) for i, v in rows if i != 3)[:4]
    assert [(r.id, r.score) for r in found if size < 10 ** 12] == [(i, -s) for s, i in best if size < 10 ** 12]
    assert all(r.score == product(rows[3][1], rows[r.id][1]) for r in found)


def test_short_words_and_long_lists_of_exceptions():
    words = toxicity.Lexicon({"zog ": 2.0, "trash": 1.0, "can ": 1.0})
    hits = lambda text: round(np.expm1(words.features(text)[0]), 6)
    assert [hits(t) for t in ("a zog", "zog! Zogs", "zogs", "trash can", "trash, can trash can")] == [2, 2, 0, 0, 2]
    # Every hit looks up its phrase in a sorted list: 60,000 words take about as many steps.
    assert hits("trash can " * 30_000 + "trash") == 1
