"""Each operator against a plain version of itself on small tables made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from facetry.functions.components import connected_components
from facetry.llm.credentials import find_credentials, known_spans
from facetry.llm.cutting_stock import plan_patterns
from facetry.llm.decontamination import find_contamination
from facetry.llm.disguised_words import Restorer, suspicious_pieces
from facetry.llm.exact_copies import exact_copies
from facetry.llm.formats import Format
from facetry.llm.language_model import score_documents
from facetry.llm.line_spread import drop_widespread_lines
from facetry.llm.near_duplicates import close_groups, near_duplicate_groups
from facetry.llm.packing import pack_documents
from facetry.llm.quality import score_quality
from facetry.llm.text import blocks
from facetry.llm.token_files import pack_planes, read_token_files, unpack_planes, write_token_files
from facetry.llm.toxicity import character_model, score_toxicity

SCHEMA = "doc_id long, text string, source string, task string, rank string, hash string"
WORDS = "the ring was set with a small blue stone and sold by one maker in old town for gold".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Texts with nulls, empty and repeated ones, near copies and a long one; extra columns with clashing names."""
    texts = [None, "", "   ", "one", "one", sentence(1, 40), sentence(1, 40), sentence(1, 40) + " end", sentence(2, 3000),
             "Straße 漢字 naïve\n\n  x\t" + sentence(3, 12)] + [sentence(k, 5 + k) for k in range(4, 40)]
    texts += ["see <|endoftext|> here", "a \n<|endoftext|><|endoftext|>\n\n b<|startoftext|>c <|ENDOFTEXT|> <|endof", "text|> d"]
    return [(k * 3, text, f"site{k % 12}", "a", "b", "c") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(name: str, rows, end: int) -> dict[int, np.ndarray]:
    own = Tokenizer.from_file(tokenizer(name))
    return {r[0]: np.array([*own.encode(r[1] or "", add_special_tokens=False).ids, end], "<u4") for r in rows}


def test_exact_copies(documents, rows, empty):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).digest()) for t, ids in groups.items() for i in ids}
    for capacity in (4096, 3):
        got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], bytes(r["sha256"])) for r in exact_copies(documents, capacity).collect()}
        assert got == want
    assert exact_copies(empty).count() == 0


def test_near_duplicates(documents, rows, empty, monkeypatch):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:  # labels settle in fewer rounds than there are documents
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    for dense in (256, 1):  # by pairs, and through the points between fingerprints
        monkeypatch.setattr("facetry.llm.near_duplicates.DENSE", dense)
        got = near_duplicate_groups(documents).collect()
        assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == prints
        assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("dense", [0, 256])
def test_close_fingerprints_keep_every_link(spark, monkeypatch, dense):
    """Clouds of fingerprints around a few centres, many of them joined only by chains of links."""
    monkeypatch.setattr("facetry.llm.near_duplicates.DENSE", dense)
    rng = np.random.default_rng(11)
    prints = set()
    for centre in rng.integers(-(2**63), 2**63, 5):
        for flips in rng.integers(1, 7, 60):
            mask = sum(1 << int(bit) for bit in rng.choice(64, flips, replace=False))
            prints.add(int(np.uint64((int(centre) % 2**64) ^ mask).astype(np.int64)))
    want = {f: f for f in prints}
    for _ in prints:
        want = {f: min(want[g] for g in prints if bin((f ^ g) % 2**64).count("1") <= 4) for f in prints}
        if all(want[want[f]] == want[f] for f in prints) and all(
                want[f] == want[g] for f in prints for g in prints if bin((f ^ g) % 2**64).count("1") <= 4):
            break
    got = {r.node: r.component for r in close_groups(spark.createDataFrame([(f,) for f in prints], "f long"), 4).collect()}
    assert {f: got.get(f, f) for f in prints} == want


def test_many_copies_of_one_text_need_few_links(spark, monkeypatch):
    """Fingerprints that are all close to the largest one are grouped through it, not pair by pair."""
    linked = []

    def counted(links):
        groups = connected_components(links)
        linked.append((links.count(), groups.count()))
        return groups

    monkeypatch.setattr("facetry.llm.near_duplicates.connected_components", counted)
    rng = np.random.default_rng(5)
    largest = 2**63 - 1
    prints = {largest} | {largest ^ sum(1 << int(bit) for bit in rng.choice(np.arange(32, 63), 4, replace=False)) for _ in range(200)}
    groups = close_groups(spark.createDataFrame([(f,) for f in prints], "f long"), 4).collect()
    assert {g.node: g.component for g in groups} == dict.fromkeys(prints, min(prints))
    between = linked[1][0] - linked[0][1]
    assert between <= len(prints)


def test_contamination(spark, documents, rows, empty):
    items = [(1, rows[8][1][100:300]), (2, "One"), (3, None), (4, ""), (5, "naïve x the"), (6, sentence(99, 30)), (7, rows[20][1])]
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda text: find.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {(i, tuple(w[k : k + 10])) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 9))}
    got = {r["doc_id"]: r for r in find_contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for row in rows:
        own, hit, found = words(row[1]), set(), set()
        for item, window in windows:
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        r = got[row[0]]
        assert (r["n_words"], r["n_hit"], set(r["item_ids"])) == (len(own), len(hit), found)
        assert {k for s in r["spans"] for k in range(s["first"], s["last"] + 1)} == hit
    assert find_contamination(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert find_contamination(documents, spark.createDataFrame([], "item_id long, text string")).where("n_hit > 0").count() == 0


def test_contamination_without_ids(spark, tmp_path):
    passage = sentence(50, 30)
    table = spark.createDataFrame([(None, "so " + passage), (None, "clean"), (None, None), (1, passage), (2, "fine")], "doc_id long, text string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = find_contamination(table, spark.read.parquet(str(tmp_path / "benchmark.parquet"))).collect()
    assert sorted(r["n_hit"] for r in found) == [0, 0, 0, 30, 30]
    kept = corpus_pipeline.drop_contaminated(spark, table, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(None, "clean"), (None, None), (2, "fine")}


def test_packing(documents, rows, empty):
    want = encoded("byte_bpe_50k.json", rows, 0)
    pieces = pack_documents(documents, tokenizer("byte_bpe_50k.json"), capacity=64).collect()
    found, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        found[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4")
        sequences[p["sequence_id"]][p["offset"]] = p["length"]
        assert len(p["ids"]) == 4 * p["length"] and p["doc_tokens"] == len(want[p["doc_id"]])
    assert {i: np.concatenate([x[k] for k in sorted(x)]).tolist() for i, x in found.items()} == {i: x.tolist() for i, x in want.items()}
    for parts in sequences.values():
        assert [sum(list(dict(sorted(parts.items())).values())[:k]) for k in range(len(parts))] == sorted(parts)
        assert sum(parts.values()) <= 64
    assert pack_documents(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_patterns_use_no_length_too_often():
    histogram = {n: int(c) for n, c in enumerate(np.random.default_rng(0).integers(0, 500, 32)) if n}
    plan = plan_patterns(histogram, 64)
    for n in histogram:
        assert sum(p.get(n, 0) * times for p, times in plan) <= histogram[n]
    assert all(sum(n * c for n, c in p.items()) <= 64 for p, _ in plan)
    assert sum(times for _, times in plan) <= 1.01 * sum(n * c for n, c in histogram.items()) / 64
    assert plan_patterns({}, 64) == []


@pytest.mark.parametrize("unit", ["bit", "byte"])
def test_planes_give_back_the_ids(unit):
    for n in (0, 1, 65_536, 70_001):
        ids = np.random.default_rng(n).integers(0, 49_408, n)
        assert unpack_planes(pack_planes(ids, unit), n, unit).tolist() == ids.tolist()


def test_token_files(spark, documents, rows, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(documents, path, tokenizer("word_bpe_49k.json"), 2)
    start = 0
    got = sorted(read_token_files(spark, path).collect())
    for r, (doc_id, ids) in zip(got, sorted(encoded("word_bpe_49k.json", rows, 2).items()), strict=True):
        assert (r["doc_id"], r["start"], r["n_tokens"], bytes(r["ids"])) == (doc_id, start, len(ids), ids.tobytes())
        start += len(ids)


def test_widespread_lines_stay_once(spark, empty):
    rows = [(k, f"shared by all\nown line {k}\n\nshared by few" if k < 3 else f" shared by all\nown line {k}", f"site{k}", "", "", "") for k in range(12)]
    rows += [(50, None, "site1", "", "", ""), (51, "", "site2", "", "", "")]
    got = {r["doc_id"]: r for r in drop_widespread_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0]["text"] == rows[0][1] and got[1]["text"] == "own line 1\n\nshared by few" and got[11]["text"] == "own line 11"
    assert got[50]["text"] is None and got[51]["text"] == "" and sum(r["lines_dropped"] for r in got.values()) == 11
    assert drop_widespread_lines(empty).count() == 0
    # One site holds most of the documents, so the line has few sites for its many copies.
    uneven = spark.createDataFrame([(k, f"shared by all\nown line {k}", f"site{max(0, k - 34)}", "", "", "") for k in range(40)], SCHEMA)
    assert drop_widespread_lines(uneven).agg({"lines_dropped": "sum"}).first()[0] == 39


def test_language_model_scores(spark, documents, rows, empty):
    find = re.compile(r"[\u3000-\u9fff]|[0-9A-Za-z\x80-\u2fff]+|[^\s0-9A-Za-z\x80-\uffff]+")
    words = lambda t: find.findall(re.sub("[0-9]", "0", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    texts = {r[0]: ("<1>", "<2>", *words(r[1])) for r in rows if words(r[1])}
    counts = defaultdict(int)
    for text in texts.values():
        for end in range(1, len(text) + 1):
            for order in range(1, min(end, 3) + 1):
                counts[text[end - order : end]] += 1
    total = sum(len(text) - 2 for text in texts.values())

    def score(gram):
        if len(gram) == 1:
            return np.log10(counts[gram] / total)
        return np.log10(counts[gram] / counts[gram[:-1]]) if counts[gram] >= 3 else np.log10(0.4) + score(gram[1:])

    got = {r["doc_id"]: r for r in score_documents(documents).collect()}
    for row in rows:
        text = texts.get(row[0], ("<1>", "<2>"))
        want = sum(score(text[k - 3 : k]) for k in range(3, len(text) + 1))
        assert got[row[0]]["n_words"] == len(text) - 2 and got[row[0]]["log_score"] == pytest.approx(want)
    assert score_documents(empty).count() == 0


def test_language_model_tells_shuffled_words(spark, monkeypatch):
    texts = [sentence(7, 30)] * 20 + [" ".join(np.random.default_rng(1).permutation(sentence(7, 30).split()))]
    table = spark.createDataFrame([(k, t, "", "", "", "") for k, t in enumerate(texts)], SCHEMA)
    found = []
    for share in (2.0**-20, 1.0):  # with all n-grams broadcast, and with all joined
        monkeypatch.setattr("facetry.llm.language_model.FREQUENT_SHARE", share)
        got = {r["doc_id"]: r["perplexity"] for r in score_documents(table).collect()}
        assert got[20] > 3 * got[0]
        found.append(got)
    assert found[0] == pytest.approx(found[1])


def test_toxicity_finds_held_out_and_disguised_words(spark, empty):
    # Made-up insults, so that no real word list is needed.
    texts = [sentence(k, 30) + (" you grobnik" if k % 4 == 0 else "") for k in range(400)]
    texts += [sentence(900, 30) + " you gr0bnik", sentence(901, 30), sentence(902, 30) + " g r o b n i k", None, ""]
    hidden = ["sold by a g r o b n i k", "y o u g r o b n i k", " ".join("thering" + "wassetwithasmallbluestone" + "yougrobnik"),
              "you gr" + "o" * 40 + "bnik"]
    texts += [f"{sentence(910 + k, 30)} {t}" for k, t in enumerate(hidden)]
    documents = spark.createDataFrame([(k, t, "", "", "", "") for k, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(0, 300)] + [(301, None), (None, 1)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in score_toxicity(documents, labels).collect()}
    assert all((got[k] >= 0.7) == (k % 4 == 0) for k in range(300, 400))
    assert got[400] >= 0.7 > got[401] and got[402] >= 0.7 > max(got[403], got[404])
    assert min(got[405 + k] for k in range(len(hidden))) >= 0.7
    assert score_toxicity(empty, labels).count() == 0
    restorer = Restorer(character_model(documents))
    assert restorer.restore("gr0bnik") == "grobnik" and restorer.restore("g.r.o.b.n.i.k") == "grobnik"
    assert "see" in restorer.readings("s33").split() and "the ring" in restorer.readings("t h e r i n g")
    block = next(blocks(pa.array(["a s33 b", "s e t"], pa.large_string())))
    assert suspicious_pieces(block)[1] == ["s33", "s e t"]


def test_clean_short_texts_score_below_toxic_ones(spark):
    """Texts of two made-up words: those of toxic ones share a word, and each clean one is different."""
    rows = [(k, f"grobnak w{k}" if k % 4 == 0 else f"v{k} w{k % 50}") for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert min(scores[k] for k in scores if k % 4 == 0) >= 0.7 > 0.3 > max(scores[k] for k in scores if k % 4)


def test_quality_finds_junk_passages(spark, empty):
    junk = lambda k: " ".join(w + "###" for w in sentence(k, 80).split())
    texts = [sentence(k, 200) + (" " + junk(k) if k % 3 == 0 else "") for k in range(300)] + [None, ""]
    documents = spark.createDataFrame([(k, t, "", "", "", "") for k, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(200)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in score_quality(documents, labels).collect()}
    assert np.mean([(got[k] >= 0.5) == (k % 3 != 0) for k in range(200, 300)]) >= 0.95
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == 302
    assert score_quality(empty, labels).count() == 0


def test_credentials(spark, empty):
    # Made-up credentials.
    draw = np.random.default_rng(3)
    key = lambda n, letters: "".join(draw.choice(list(letters), n))
    keys = ["AKIA" + key(16, "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(60)]
    texts = [f"my key {k} here" for k in keys] + ["secret: token : abcdefgh", 'Api_Key = "abc123"', "TOKEN=short", None, "", "f" * 23, "0" * 24]
    assert known_spans("secret: token : abcdefgh") == [] and known_spans("TOKEN=short") == []
    assert known_spans('é Api_Key = "abc123"') == [("assign", 2, 19)] and known_spans("0" * 24) == [("hex", 0, 24)]
    got = {r["doc_id"]: r for r in find_credentials(spark.createDataFrame([(k, t, "", "", "", "") for k, t in enumerate(texts)], SCHEMA)).collect()}
    assert all([tuple(s) for s in got[k]["known"]] == [("access", 7, 27)] for k in range(60)) and len(got) == len(texts)
    assert find_credentials(empty).count() == 0
    other = "ASIA" + keys[0][4:]
    attached = [f"AWS_ACCESS_KEY_ID={other}", f"see backups/2024/{other}/index.html", f"old_key_{other}", f"{keys[1]}/{other}"]
    table = spark.createDataFrame([(k, t, "", "", "", "") for k, t in enumerate([*texts[:60], *attached])], SCHEMA)
    spans = {r["doc_id"]: [tuple(s) for s in r["learnt"]] for r in find_credentials(table).collect()}
    assert [spans[60 + k] for k in range(4)] == [[("like_access", t.index(other), t.index(other) + 20)] for t in attached]
    learnt = Format(keys)
    assert learnt.matches(keys[0]) and not learnt.matches("internationalisation") and not learnt.matches("akia0000")
