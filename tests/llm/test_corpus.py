"""Corpus operators against plain Python on small made-up texts, and on odd rows."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from linkwright.llm import (language_model, mixing, passages, quality_rules, quality_votes, queries,
                            sentence_pieces, simhash, token_counts, topk_search, toxicity)
from linkwright.llm.queries import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file

WORDS = "river stone cloud walks under bright morning while nobody sings about seven green doors".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


def test_repeated_windows_by_definition():
    r = random.Random(3)
    for case in range(60):
        words = [r.choice("ab").encode() for _ in range(r.randrange(30))] + [b"x", b"y"] * r.randrange(8)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert quality_rules.repeated_window_words(words) == len(covered)


def test_quality_limits_follow_the_group(spark):
    rows = [(i, prose(i, 60), "en", "plain") for i in range(300)]
    rows += [(1000 + i, prose(i, 60).replace(" ", " | "), "en", "tables") for i in range(300)]
    rows += [(2000, prose(7, 60).replace(" ", " | "), "en", "plain"), (2001, "too short", "en", "plain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert {i for i in range(300)} | {1000 + i for i in range(300)} == kept


def test_limits_follow_the_spread_of_the_group(spark):
    def prices(i: int, most: float) -> str:
        r = random.Random(i)
        share = most * r.random()
        return " ".join(w + "$" * (r.random() < share) for w in prose(i, 200).split())

    rows = [(i, prices(i, 0.6), "en", "shop") for i in range(400)] + [(1000 + i, prices(i, 0.04), "en", "news") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    measured = quality_rules.measure(docs, keep_text=False).checkpoint()
    limits = {r.source: r for r in quality_rules.find_limits(measured).collect()}
    assert limits["shop"].spread_symbols > 2 * limits["news"].spread_symbols > 0
    assert sorted(limits.values()) == sorted(quality_rules.find_limits(measured.repartition(5)).collect())
    odd = " ".join(w + "$" * (k % 3 == 0) for k, w in enumerate(prose(3, 200).split()))
    more = docs.unionByName(spark.createDataFrame([(3000, odd, "en", "shop"), (3001, odd, "en", "news")], docs.schema))
    kept = {r.doc_id for r in quality_rules.keep_good(more).collect()}
    assert 3001 not in kept and len(kept) == 801


def test_large_components_and_repeated_queries(spark):
    big = [(1, [3e6, 0.0]), (2, [2e6, 1.0]), (3, [1.0, 1.0]), (3, [1.0, 1.0])]
    table = spark.createDataFrame(big, "vec_id long, embedding array<double>")
    found = topk_search.top_k(table, F.col("vec_id") == 3, 2).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [
        (1, 1, 256 * 256 * 3_000_000)] * 2 + [(2, 2, 256 * 256 * 2_000_001)] * 2
    with pytest.raises(Exception, match="too large"):
        topk_search.top_k(spark.createDataFrame([(1, [1e9]), (2, [1e9])], table.schema), F.lit(True), 1).collect()


def test_top_k_equals_full_scan(spark):
    r = np.random.default_rng(5)
    middle = r.normal(size=(8, 12))
    rows = [(i, (middle[i % 8] + 0.3 * r.normal(size=12)).astype(float).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[0][1]) for i in range(9)] + [(3000, None), (3001, [1.0, None]), (3002, [float("nan")] * 12),
                                                         (3003, [0.5, -0.5]), (3003, [0.5, -0.5])]
    found = topk_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                              F.col("vec_id") % 100 == 0, 5)
    valid = [(i, np.floor(256 * np.array(v + [0.0] * (12 - len(v)))).astype(int)) for i, v in rows
             if v and None not in v and np.isfinite(v).all()]
    expected = []
    for i, q in valid:
        if i % 100 == 0:
            best = sorted((-int(v @ q), j) for j, v in valid if j != i)[:5]
            expected += [(i, k, j, -s) for k, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_index_stops_early_and_is_right():
    r = np.random.default_rng(1)
    rows = np.floor(60 * r.normal(size=(6000, 16))).astype(np.int64)
    rows[:40] += 200
    index = topk_search.ImpactIndex(np.arange(6000), rows)
    asked = np.array([0, 7, 4000])
    for q, (ids, scores) in zip(asked, index.search(rows[asked], asked, 5)):
        full = [(-s, i) for i, s in enumerate(rows @ rows[q]) if i != q]
        assert list(zip((-scores).tolist(), ids.tolist())) == sorted(full)[:5]


@pytest.fixture(scope="module")
def pieces():
    with open(tokenizer_file(PIECE_MODEL), "rb") as file:
        return sentence_pieces.Pieces(file.read())


def test_scan_gives_the_ids_of_the_library(pieces):
    r = random.Random(2)
    parts = ["a", " ", "th", "ing", "..", "\n", "é", "日", "  ", "er", "0", "()"]
    for case in range(24):
        text = "".join(r.choice(parts if case % 2 else [p for p in parts if " " not in p]) for _ in range(60))
        full, step = " " + text, r.choice((17, 25, 40))
        cuts = [*range(0, len(full), step), len(full)]
        matrices = [pieces.transfer(full, a, b) for a, b in zip(cuts, cuts[1:])]
        over = [s[1] for s in sentence_pieces.best_states(matrices)]
        ids = [i for k in range(len(matrices)) for i in pieces.units([sentence_pieces.split_units(
            full[cuts[k] + over[k]:cuts[k + 1] + over[k + 1]])])[0].tolist()]
        assert ids == pieces.library.encode(text)


def test_matrix_product_is_associative(pieces):
    text = " unbrokenwordsthatrunonandonwithoutanyspace" * 2
    a, b, c = (pieces.transfer(text, x, x + 20) for x in (0, 20, 40))
    multiply = sentence_pieces.multiply
    assert multiply(multiply(a, b), c) == multiply(a, multiply(b, c))


def test_encoding_round_trip(spark, odd_docs, pieces):
    path = tokenizer_file(PIECE_MODEL)
    encoded = sentence_pieces.encode_texts(odd_docs, path, chunk=5000, verify="same")
    rows = sentence_pieces.decode_tokens(encoded, path).collect()
    assert len(rows) == 9 and encoded.columns == [*odd_docs.columns, "token_ids", "same"]
    for r in rows:
        assert r.decoded == r.text and r.same
        assert r.token_ids == (None if r.text is None else pieces.library.encode(r.text))


def test_toxic_words_are_learned_without_negatives(spark):
    bad = ["grobnik", "smurdle", "vextor"]  # made-up insults
    rows, marks = [], []
    for i in range(900):
        toxic = i % 6 == 0
        rows.append((i, prose(i, 40) + (" " + " ".join(random.Random(i).sample(bad, 2)) if toxic else "")))
        if i % 5 and i < 600:
            marks.append((i, int(toxic)))
    docs = spark.createDataFrame(rows + [(None, None), (9999, "")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs.where("doc_id < 600"), spark.createDataFrame(marks, "doc_id long, toxic int"))
    score = {r.doc_id: r.score for r in toxicity.add_toxicity(docs, model).collect()}
    held = range(600, 900)
    assert all((score[i] >= 0.3) == (i % 6 == 0) for i in held)
    assert 0 <= score[9999] < 0.3 and len(score) == 902


def test_risk_slopes_by_differences():
    r = np.random.default_rng(4)

    def risk(z, mine, prior):
        as_positive, as_negative = np.log1p(np.exp(-z)), np.log1p(np.exp(z))
        negative = as_negative[~mine].mean() - prior * as_negative[mine].mean()
        return prior * as_positive[mine].mean() + negative if negative >= 0 else -negative

    seen = set()
    for prior in (0.1, 0.5, 0.9):
        for shift in (-3, 0, 3):
            mine = np.arange(12) < 5
            z = r.normal(size=12) + np.where(mine, shift, -shift)
            slopes = toxicity.risk_slopes(1 / (1 + np.exp(-z)), mine, prior)
            for i, slope in enumerate(slopes):
                step = np.eye(12)[i] * 1e-6
                assert abs((risk(z + step, mine, prior) - risk(z - step, mine, prior)) / 2e-6 - slope) < 1e-6
            seen.add(bool(slopes[-1] > 0))
    assert seen == {True, False}  # both sides of zero were met


def test_long_texts_are_counted_in_parts(monkeypatch):
    with open(tokenizer_file(WORD_TOKENIZER), encoding="utf-8") as file:
        counter = token_counts.WordCounter(file.read())
    texts = ["", prose(1, 500), None, "x" * 300 + " y", " ", prose(2, 3), prose(3, 900)]
    whole = [len(counter.tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    calls, lengths = [], counter.lengths
    monkeypatch.setattr(counter, "lengths", lambda strings: calls.extend(strings) or lengths(strings))
    monkeypatch.setattr(token_counts, "PART_BYTES", 50)
    assert counter.texts(pa.array(texts, pa.string())).tolist() == whole
    assert max(len(s) for s in calls if " " in s and "xxx" not in s) <= 100  # a long word stays whole


def test_columns_with_the_new_names_are_replaced(spark):
    docs = spark.createDataFrame([(1, "one two", 5, 6, 7)], "doc_id long, text string, score int, n_tokens int, n_bytes int")
    none = docs.limit(0).select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("label"))
    for out in (toxicity.add_toxicity(docs, toxicity.fit_toxicity(docs, none)),
                quality_votes.add_quality(docs, quality_votes.learn_quality(docs, none)),
                token_counts.add_token_counts(docs, tokenizer_file(WORD_TOKENIZER)),
                language_model.add_scores(docs, language_model.train(docs))):
        assert len(set(out.columns)) == len(out.columns) and out.count() == 1


def test_token_counts_equal_the_library(spark, odd_docs):
    from tokenizers import Tokenizer

    path = tokenizer_file(WORD_TOKENIZER)
    whole = Tokenizer.from_file(path)
    more = spark.createDataFrame([(9, "<|endoftext|> it's  <|startoftext|>x y e ̈ ÀΣ 'll")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more)
    counts = token_counts.add_token_counts(docs, path).collect()
    expected = [(r.doc_id, len((r.text or "").encode()), len(whole.encode(r.text or "", add_special_tokens=False)))
                for r in docs.collect()]
    assert Counter(map(tuple, counts)) == Counter(expected)


def test_mix_reaches_its_targets(spark):
    r = random.Random(4)
    rows = [(i, prose(i, r.randrange(1, 300)), s) for i, s in
            enumerate(["a"] * 150 + ["b"] * 100 + ["c"] * 5 + [None] * 60)] + [(900, "", "a"), (901, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.taken_words(docs).collect()
    assert [tuple(x) for x in sorted(taken)] == [tuple(x) for x in sorted(mixing.taken_words(docs).collect())]
    source, size = {i: s for i, _, s in rows}, Counter()
    for i, text, s in rows:
        size[s] += len((text or "").split())
    # Plain filling: hand out by weight, hold what is above three sizes, share the rest again.
    weight, target, left = dict(zip(["a", "b", "c", None], (5, 2, 1, 5))), {}, float(sum(size.values()))
    while True:
        free = [s for s in weight if s not in target]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = [s for s in free if share[s] > 3 * size[s]]
        if not full:
            target |= share
            break
        target |= {s: 3.0 * size[s] for s in full}
        left -= sum(3 * size[s] for s in full)
    got = Counter()
    for x in taken:
        assert x.target == pytest.approx(target[source[x.doc_id]]) and 0 <= x.taken <= 3 * x.size
        got[source[x.doc_id]] += x.taken
    assert all(abs(got[s] - target[s]) <= 1 for s in target)


def test_schedule_spreads_sources_evenly(spark):
    targets = spark.createDataFrame([("a", 50_000, 50_000.0), ("b", 20_000, 25_000.0), ("c", 9000, 5000.0)],
                                    "source string, source_size long, target double")
    slots = [r.source for r in mixing.schedule(targets, block=100).orderBy("slot").collect()]
    assert len(slots) == 800
    for at in range(0, 800, 80):
        assert abs(Counter(slots[at:at + 80])["a"] - 50) <= 3


def test_votes_tell_junk_from_prose(spark):
    def junk(i: int) -> str:
        return " | ".join(prose(i, 50).split()) if i % 2 else prose(i, 50).upper() + "!!"

    rows = [(i, junk(i) if i % 3 == 0 else prose(i, 50)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(400)], "doc_id long, label int")
    voters = quality_votes.learn_quality(docs, labels)
    score = {r.doc_id: r.score for r in quality_votes.add_quality(docs, voters).collect()}
    assert all((score[i] >= 0.7) == (i % 3 != 0) for i in range(400, 600)) and 0 <= score[None] <= 1


def test_votes_tell_texts_of_equal_form_apart():
    spam = "pills cheap order online money casino winner bonus click offer loans credit prize".split()

    def text(i: int) -> str:  # made-up prose and spam, both in plain lower case
        return " ".join(random.Random(i).choice(WORDS if i % 2 else spam) for _ in range(60)) + "."

    counts = quality_votes.term_counts(pa.array([text(i) for i in range(300)]))
    voters = quality_votes.fit_voters(counts[:200], np.arange(200) % 2)
    assert ((quality_votes.vote(voters, counts[200:]) >= 0.7) == np.arange(100) % 2).all()


def test_vote_by_plain_python():
    r = np.random.default_rng(3)
    rows, labels = r.random((60, 40)).astype(np.float32), r.integers(0, 2, 60)
    voters = quality_votes.fit_voters(rows[:50], labels[:50], axes=40)  # all axes: angles stay
    weighted = rows * voters.weights
    weighted /= np.linalg.norm(weighted, axis=1, keepdims=True)
    for i, score in enumerate(quality_votes.vote(voters, rows[50:], 5), 50):
        near = sorted((float(weighted[i] @ weighted[j]), labels[j]) for j in range(50))[-5:]
        assert score == pytest.approx(sum(c ** 8 * y for c, y in near) / sum(c ** 8 for c, _ in near), abs=1e-3)


def plain_scores(train: list[str], texts: list[str]) -> list[float]:
    """Interpolated modified Kneser-Ney over pairs, word by word."""
    words = [[None, *t.lower().split(), "</s>"] for t in train]
    pairs = Counter(p for w in words for p in zip(w, w[1:]))
    after, context, kinds = Counter(b for _, b in pairs), Counter(), defaultdict(Counter)
    for (a, _), n in pairs.items():
        context[a] += n
        kinds[a][min(n, 3)] += 1

    def classes(counts):
        n = Counter(counts)
        return language_model.discounts(*(n[k] for k in (1, 2, 3, 4)))

    d, e = classes(pairs.values()), classes(after.values())
    held = Counter(min(n, 3) for n in after.values())

    def one(b):
        n = after[b]
        return (max(n - e[min(n, 3) - 1], 0) if n else 0) / len(pairs) + \
            sum(e[k - 1] * held[k] for k in (1, 2, 3)) / len(pairs) / (len(after) + 1)

    def two(a, b):
        if not context[a]:
            return one(b)
        n = pairs[a, b]
        return ((n - d[min(n, 3) - 1] if n else 0) + sum(d[k - 1] * kinds[a][k] for k in (1, 2, 3)) * one(b)) / context[a]

    return [sum(np.log10(two(a, b)) for a, b in zip([None, *t.lower().split()], [*t.lower().split(), "</s>"]))
            for t in texts]


def test_language_model_equals_plain_counts(spark):
    texts = [prose(i, 5 + i % 50) for i in range(200)] + ["", "River0 STONE1 unseen words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for size in (10 ** 6, 2000):  # one shard, and many
        model = language_model.train(docs.where("doc_id < 150"), shard_bytes=size)
        rows = sorted(language_model.add_scores(docs, model).collect())
        assert np.allclose([r.score for r in rows], plain_scores(texts[:150], texts))
        assert model.tokens == sum(len(t.split()) + 1 for t in texts[:150])
    assert rows[201].n_known == 3 and rows[201].n_tokens == 5


def test_pairs_of_a_frequent_word_are_spread(spark):
    r = random.Random(10)
    texts = [" ".join(f"the w{r.randrange(4000)}" for _ in range(60)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = language_model.train(docs.where("doc_id < 120"), shard_bytes=3000)
    pairs = [s[3] for s in model.shards]
    assert len(pairs) > 15 and max(pairs) < 4 * sum(pairs) / len(pairs)
    rows = sorted(language_model.add_scores(docs, model).collect())
    assert np.allclose([x.score for x in rows], plain_scores(texts[:120], texts))


def test_passages_are_cut_where_they_repeat(spark):
    passage = ". ".join(prose(70 + k, 12).capitalize() for k in range(6)) + "."
    rows = [(1, prose(1, 80) + ".\n" + passage), (2, f"Start {prose(2, 30)}. {passage} {prose(3, 30)}."),
            (3, prose(4, 90) + "."), (4, None), (5, ""), (None, passage)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, mark string")
    found = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert all(found[i].text == dict(rows)[i] and not found[i].removed for i in (1, 3, 4, 5) if dict(rows)[i])
    assert found[4].text is None and found[None].text == "" and passage not in found[2].text
    (cut,) = found[2].removed
    assert rows[1][1][cut.start:cut.end] == passage and cut.first_doc_id == 1
    assert {i for i, r in found.items() if r.removed} == {2, None}


def test_deduplicated_corpus_has_every_document(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.repeated_passages(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd_docs.collect())
    assert {r.doc_id for r in rows if r.removed} == {6} and all(r.removed is not None for r in rows)


def cut_in_order(texts: list[str]) -> list[str]:
    """What is left of each text when the windows of all earlier text are known."""
    seen, left = {}, []
    for i, text in enumerate(texts):
        places, digests = passages.unit_digests(text)
        repeats = {p: seen[d] for p, d in sorted(zip(places, digests)) if seen.setdefault(d, i) != i}
        left.append(passages.cut_repeats(text, repeats, passages.MIN_WORDS)[0])
    return left


def test_short_units_of_their_own_are_kept():
    head, foot = prose(80, 20), prose(81, 20)
    long_head, long_foot = prose(82, 30), prose(83, 30)
    first = f"{head}\nred\n{foot}\n{long_head}\nblue\n{long_foot}"
    assert cut_in_order([first, f"{head}\nfour\nfive six\n{foot}"])[1] == f"{head}\nfour\nfive six\n{foot}"
    assert cut_in_order([first, f"{long_head}\nfour\nfive six\n{long_foot}"])[1] == "\nfour\nfive six\n"


def test_passages_of_short_lines_are_found():
    lines = "\n".join(prose(90 + i, 1 + i % 3) for i in range(20))
    left = cut_in_order([f"{prose(84, 9)}\n{lines}\n{prose(85, 9)}", f"Ends here.\n{lines}\nlast one"])
    assert left[1] == "Ends here.\n\nlast one"


def test_passages_without_spaces_are_found():
    r = random.Random(9)
    for letters, stop in (("山川雨雪花鳥風月空海星雲", "。"), ("กขคงจฉชซญฐณด", "\n")):
        def lines(n: int) -> str:
            return "".join("".join(r.choice(letters) for _ in range(30)) + stop for _ in range(n))

        passage, start, end = lines(5), lines(2), lines(2)
        left = cut_in_order([lines(2) + passage + lines(1), start + passage + end])
        assert left[1].replace("\n", "") == (start + end).replace("\n", "")


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_near_fingerprints_share_an_anchor(max_bits):
    r, anchors = random.Random(6), simhash.Anchors(max_bits)
    left = [0, 2 ** 64 - 1] + [r.getrandbits(64) for _ in range(1500)]
    right = [m ^ sum(1 << b for b in r.sample(range(64), max_bits)) for m in left]
    copies = [set(zip(*(x.tolist() for x in anchors.near(np.array(m, np.uint64))))) for m in (left, right)]
    assert {at for at, _ in copies[0] & copies[1]} == set(range(len(left)))


def test_every_value_is_near_one_codeword():
    errors = simhash.Anchors(0)
    assert len(errors.errors) == 2 ** 11 == len(set(errors.remainder(errors.errors).tolist()))


def plain_groups(marks: dict[int, int]) -> dict[int, int]:
    group = {m: m for m in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("limit", [4096, 7])  # the small limit cuts the groups of an anchor into blocks
def test_links_join_all_near_fingerprints(spark, limit):
    r = random.Random(8)
    marks = {r.getrandbits(63) for _ in range(60)}
    for seed in list(marks)[:4]:
        near = seed
        for _ in range(30):
            near ^= 1 << r.randrange(63)
            marks.add(near)
    table = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    edges = simhash.link_fingerprints(table, limit=limit)
    from linkwright.llm.components import connected_components

    root = {x.node: x.root for x in connected_components(edges).collect()}
    plain = plain_groups(dict.fromkeys(marks))
    assert {frozenset(a for a in marks if root.get(a, a) == root.get(m, m)) for m in marks} == \
        {frozenset(a for a in marks if plain[a] == plain[m]) for m in marks}


def test_fingerprint_by_definition():
    for text in (None, "", "One two", prose(1, 4), prose(2, 700)):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64)
                                                if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_odd_rows_and_empty_tables_pass_every_stage(spark, odd_docs):
    import corpus_pipeline

    for docs in (odd_docs, odd_docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, "")
            assert out.columns == docs.columns, name
            assert out.count() <= 3 * docs.count(), name
        assert "token_ids" in corpus_pipeline.STAGES[-1][1](spark, docs, "").columns
    assert simhash.drop_near_copies(odd_docs).where("doc_id = 1").count() == 1


def test_odd_rows_and_empty_tables_pass_every_operator(spark, odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert quality_rules.judge(docs).count() == n
        assert simhash.near_duplicates(docs).count() == n
        assert mixing.taken_words(docs).count() == n
        assert language_model.add_scores(docs, language_model.train(docs)).count() == n
        none = docs.limit(0).select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("label"))
        assert toxicity.add_toxicity(docs, toxicity.fit_toxicity(docs, none)).count() == n
        assert quality_votes.add_quality(docs, quality_votes.learn_quality(docs, none)).count() == n
        assert token_counts.add_token_counts(docs, tokenizer_file(WORD_TOKENIZER)).count() == n
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk_search.top_k(empty, F.lit(True), 5).count() == 0
