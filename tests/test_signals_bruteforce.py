"""Text-pair signals equal a plain Python statement of the same rules on real lines."""

import math
import os
import re
from collections import Counter

import pytest

from linkwright.plans import textpairs as TXT


@pytest.fixture(scope="module")
def lines(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = TXT.parse_pair_lines(spark, d).filter("error IS NULL").collect()
    return d, {r["line_id"]: r for r in rows}


def value_len(side):
    at = side.find("VAL ")
    return 0 if at < 0 else len(side) - (at + 4)


def test_structure_and_repetition(spark, lines):
    d, rows = lines
    got_s = {r["line_id"]: r for r in TXT.structure_signals(spark, d).collect()}
    got_g = {r["line_id"]: r["max_repeat"] for r in TXT.ngram_repetition(spark, d).collect()}
    for lid, r in rows.items():
        t = r["left_text"] + " " + r["right_text"]
        assert got_s[lid]["value_len_left"] == value_len(r["left_text"])
        assert got_s[lid]["value_len_right"] == value_len(r["right_text"])
        assert got_s[lid]["control_char"] == bool(re.search(r"[\x00-\x1f\x7f]", t))
        assert got_s[lid]["unbalanced"] == any(t.count(o) != t.count(c) for o, c in ("()", "[]", "{}"))
        toks = re.findall(r"[a-z0-9]+", t.lower())
        grams = Counter(" ".join(toks[i:i + 3]) for i in range(len(toks) - 2))
        assert got_g[lid] == max(grams.values(), default=0)


def test_lexicon_signals(spark, lines):
    d, rows = lines
    lex = {r["word"]: r["zipf"] for r in TXT.lexicon(spark, d).collect()}
    got = {r["line_id"]: r for r in TXT.lexicon_signals(spark, d).collect()}
    for lid, r in rows.items():
        words = re.findall(r"[a-z]+", (r["left_text"] + " " + r["right_text"]).lower())
        hit = 1.0 if not words else sum(w in lex for w in words) / len(words)
        zipf = 0.0 if not words else sum(lex.get(w, 0.0) for w in words) / len(words)
        assert got[lid]["dict_hit"] == pytest.approx(hit)
        assert got[lid]["mean_zipf"] == pytest.approx(zipf)


def test_idf_document_frequencies(spark, lines):
    d, rows = lines
    got = {r["term"]: (r["df"], r["idf"]) for r in TXT.idf_index(spark, d).collect()}
    df = Counter()
    for r in rows.values():
        for side in (r["left_text"], r["right_text"]):
            df.update({w for w in re.findall(r"[^\W]+", side.lower()) if len(w) >= 2})
    n = 2 * len(rows)
    assert set(got) == set(df)
    for term, count in df.items():
        assert got[term][0] == count
        assert got[term][1] == pytest.approx(math.log((1 + n) / (1 + count)) + 1)


def normalize(tok):
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", tok):
        from decimal import ROUND_HALF_UP, Decimal
        v = Decimal(tok)
        if v == v.to_integral_value():
            return str(v.to_integral_value())
        return str(v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    if len(tok) >= 7 and re.search(r"[0-9]", tok):
        return "ID " + tok
    return tok


def test_normalize_and_canonical(spark, lines):
    d, rows = lines
    got = {r["line_id"]: r for r in TXT.normalize_tokens(spark, d).collect()}
    for lid, r in rows.items():
        assert got[lid]["left_text"] == " ".join(normalize(t) for t in r["left_text"].split(" "))
        assert got[lid]["right_text"] == " ".join(normalize(t) for t in r["right_text"].split(" "))
    raw = {r["line_id"]: r["line"] for r in TXT.lines(spark, d).collect()}
    canon = {r["line_id"]: r["canonical"] for r in TXT.canonicalize_pairs(spark, d).collect()}
    assert canon == {k: "\t".join(f.strip() for f in v.split("\t")) for k, v in raw.items()}


def test_parse_lines(spark, lines):
    d, _ = lines
    raw = {r["line_id"]: r["line"] for r in TXT.lines(spark, d).collect()}
    got = {r["line_id"]: r for r in TXT.parse_pair_lines(spark, d).collect()}
    for lid, line in raw.items():
        if not line.strip():
            assert lid not in got
            continue
        parts = line.rsplit("\t", 2)
        if len(parts) < 3:
            assert got[lid]["error"] == "missing_field" and got[lid]["left_text"] == line
            continue
        label = parts[2].strip()
        ok = re.fullmatch(r"[+-]?[0-9]+", label) is not None and int(label) in (0, 1)
        assert (got[lid]["left_text"], got[lid]["right_text"]) == (parts[0], parts[1])
        assert got[lid]["error"] == (None if ok else "bad_label")
        assert got[lid]["label"] == (int(label) if ok else None)


PRODUCT = {"GPE": "PRODUCT", "LOC": "PRODUCT", "NORP": "PRODUCT", "PERSON": "PRODUCT", "PRODUCT": "PRODUCT",
           "DATE": "NUM", "QUANTITY": "NUM", "TIME": "NUM", "PERCENT": "NUM", "MONEY": "NUM"}


def tag_side(side, phrases, longest):
    toks, out, i = side.split(" "), [], 0
    while i < len(toks):
        hit = None
        for n in range(min(longest, len(toks) - i), 0, -1):
            tag = phrases.get(" ".join(toks[i:i + n]).lower())
            if tag:
                hit = (n, tag)
                break
        if hit:
            out.append(hit[1])
            out.extend(toks[i:i + hit[0]])
            i += hit[0]
        else:
            out.append(toks[i])
            i += 1
    return " ".join(out)


def test_tag_entities(spark, lines):
    d, rows = lines
    types = {}
    for r in TXT.gazetteer(spark, d).collect():
        types.setdefault(r["phrase"].lower(), []).append(r["entity_type"])
    phrases = {}
    for p, ts in types.items():
        tagging = sorted(t for t in ts if t in PRODUCT)
        if tagging:
            phrases[p] = PRODUCT[tagging[0]]
    longest = max(len(p.split(" ")) for p in phrases)
    got = {r["line_id"]: r for r in TXT.tag_entities(spark, d).collect()}
    for lid, r in rows.items():
        assert got[lid]["left_text"] == tag_side(r["left_text"], phrases, longest)
        assert got[lid]["right_text"] == tag_side(r["right_text"], phrases, longest)


def summarize_side(side, counts, idf, stop, max_len):
    toks = side.split(" ")
    markers = sum(t in ("COL", "VAL") for t in toks)
    first = {}
    for i, t in enumerate(toks):
        if t not in ("COL", "VAL") and t not in first:
            first[t] = i

    def score(t):
        low = t.lower()
        if low in stop or low not in idf:
            return 0.0
        return idf[low] * counts[low]
    order = sorted(first, key=lambda t: (-score(t), first[t]))
    keep = set(order[:max(0, max_len - markers)])
    out, seen = [], set()
    for t in toks:
        if t in ("COL", "VAL"):
            out.append(t)
        elif t in keep and t not in seen:
            out.append(t)
            seen.add(t)
    return " ".join(out)


def test_summarize_pairs(spark, lines):
    d, rows = lines
    idf = {r["term"]: r["idf"] for r in TXT.idf_index(spark, d).collect()}
    stop = {w.lower() for w in TXT.stopwords()}
    budget = 12
    got = {r["line_id"]: r for r in TXT.summarize_pairs(spark, d, max_len=budget).collect()}
    for lid, r in rows.items():
        counts = Counter(t.lower() for t in (r["left_text"].split(" ") + r["right_text"].split(" ")))
        assert got[lid]["left_text"] == summarize_side(r["left_text"], counts, idf, stop, budget)
        assert got[lid]["right_text"] == summarize_side(r["right_text"], counts, idf, stop, budget)


def test_mean_tfidf(spark, lines):
    d, rows = lines
    words = lambda t: [w for w in re.findall(r"[^\W]+", t.lower()) if len(w) >= 2]
    train = [r for r in rows.values() if r["split"] == "train"]
    df, total = Counter(), Counter()
    for r in train:
        ws = words(r["left_text"] + " " + r["right_text"])
        df.update(set(ws))
        total.update(ws)
    kept = sorted((t for t in df if df[t] >= 2), key=lambda t: (-total[t], t))[:10000]
    n = len(train)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in kept}
    got = {r["line_id"]: r["score"] for r in TXT.mean_tfidf(spark, d).collect()}
    for lid, r in rows.items():
        tf = Counter(w for w in words(r["left_text"] + " " + r["right_text"]) if w in idf)
        w = [c * idf[t] for t, c in tf.items()]
        want = 0.0 if not w else sum(w) / math.sqrt(sum(x * x for x in w)) / len(idf)
        assert got[lid] == pytest.approx(want)


def items(side):
    out = []
    for piece in (" " + side).split(" COL ")[1:]:
        m = re.match(r"(?s)^(.*?)(?:^| )VAL(?: (.*))?$", piece)
        if m:
            out.append((m.group(1).strip(), (m.group(2) or "").strip()))
        else:
            out.append((piece.strip(), ""))
    return out


def test_pair_attributes(spark, lines):
    d, rows = lines
    order, seen = [], set()
    for lid in sorted(rows):
        for side in (rows[lid]["left_text"], rows[lid]["right_text"]):
            for a, _ in items(side):
                if a not in seen:
                    seen.add(a)
                    order.append(a)
    pos = {a: i for i, a in enumerate(order)}
    want = {}
    for lid, r in rows.items():
        left, right = dict(items(r["left_text"])), dict(items(r["right_text"]))
        for a in set(left) | set(right):
            want[(lid, a)] = (pos[a], left.get(a, ""), right.get(a, ""))
    got = {(r["line_id"], r["attr"]): (r["pos"], r["v1"], r["v2"])
           for r in TXT.pair_attributes(spark, d).collect()}
    assert got == want


def test_auto_thresholds(spark, lines):
    import statistics
    d, rows = lines
    sig = {r["line_id"]: r for r in TXT.structure_signals(spark, d).collect()}
    rep = {r["line_id"]: r["max_repeat"] for r in TXT.ngram_repetition(spark, d).collect()}
    tfidf = {r["line_id"]: r["score"] for r in TXT.mean_tfidf(spark, d).collect()}
    lex = {r["line_id"]: r for r in TXT.lexicon_signals(spark, d).collect()}
    pos = [lid for lid, r in rows.items() if r["label"] == 1]

    def ms(values):
        if not values:
            return 0.0, 0.0
        return statistics.fmean(values), (statistics.stdev(values) if len(values) > 1 else 0.0)
    vl = ms([max(sig[i]["value_len_left"], sig[i]["value_len_right"]) for i in pos])
    rp = ms([rep[i] for i in pos])
    tf = ms([tfidf[i] for i in pos])
    dh = ms([lex[i]["dict_hit"] for i in pos])
    zf = ms([lex[i]["mean_zipf"] for i in pos])
    got = TXT.auto_thresholds(spark, d).first()
    assert got["max_len"] == max(1, math.trunc(vl[0] + 2 * vl[1]))
    assert got["max_repeat"] == math.trunc(rp[0] + 2 * rp[1])
    assert got["min_tfidf"] == pytest.approx(tf[0] - 2 * tf[1])
    assert got["min_dict_hit"] == pytest.approx(max(0.0, dh[0] - 2 * dh[1]))
    assert got["min_zipf"] == pytest.approx(max(0.0, zf[0] - 2 * zf[1]))
