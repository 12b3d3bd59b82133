"""Licences, mixtures, boilerplate and languages against plain versions on small tables."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from sparkcalls.llm.boilerplate import remove_boilerplate
from sparkcalls.llm.languages import LanguageModel, PieceTree, expected_pieces, fit_languages, identify_languages
from sparkcalls.llm.licenses import PHRASES, STATEMENTS, scan_licenses
from sparkcalls.llm.mixing import mix_sources
from sparkcalls.sources.tables import read_table

# Made-up texts around licence phrases.
BITS = ["MIT", "License", "license,", "apache", "General", "public", "the", "mıt", "é", "x9", "\n", "--", "under CC BY-NC 4.0", "licensed", "word", "K"]


def plain_licenses(text, step=17):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places, phrase, labels, score = [], set(), set(), 0.0
    for t in PHRASES:
        own = t.words.split()
        found = [i for i in range(len(words)) if words[i : i + len(own)] == own]
        if found:
            places += found
            phrase.add(t.label)
            labels.add(t.label)
            score = 1.0
    for t in STATEMENTS:
        own = set(t.words.split())
        for start in range(-step, len(words), step):
            share = len(own & set(words[max(0, start) : start + 2 * step])) / len(own)
            if share >= t.share:
                labels.add(t.label)
                score = max(score, share)
    first, last = (min(places), max(places)) if places else (None, None)
    return (len(words), len(places), first, last, ",".join(sorted(phrase)), ",".join(sorted(labels)), score)


def test_licenses_match_a_plain_search(spark):
    rng = random.Random(2)
    texts = [None, "", "...", " a", "a ", "MIT License", STATEMENTS[0].words.upper(), "word " * 40_000 + "mit license"]
    texts += [" ".join(rng.choices(BITS, k=rng.randrange(80))) for _ in range(250)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {r[0]: tuple(r)[1:] for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i] == pytest.approx(plain_licenses(text)), text
    assert scan_licenses(docs.limit(0)).collect() == []


def test_only_non_commercial_licenses_are_labelled_so(spark):
    texts = {
        "Licensed under CC BY 4.0": "",
        "Licensed under CC BY-SA 4.0": "",
        "Licensed under CC BY 4.0 by a group in Raleigh, NC": "",
        "Licensed under CC BY-NC 4.0": "cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc",
        "Licensed under CC BY-NC 3.0": "cc-by-nc",
        "Available under CC BY-NC 4.0": "cc-by-nc",
    }
    docs = spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")
    assert {r["doc_id"]: r["labels"] for r in scan_licenses(docs).collect()} == texts


def test_sources_reach_their_weights(spark):
    rows = [(i, f"text {i}", ["big", "small", None][0 if i % 10 < 7 else 1 if i % 10 < 9 else 2], 3) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    weight = F.when(F.col("source") == "big", 1).when(F.col("source") == "small", 3)
    mixed = mix_sources(docs, weight, total=8000).collect()
    counts = Counter(r["source"] for r in mixed)
    assert abs(counts["big"] - 2000) < 200 and abs(counts["small"] - 6000) < 350 and counts[None] == 0
    per_doc = Counter(r["doc_id"] for r in mixed if r["source"] == "small")
    rate, seen = 6000 / 1200, Counter(per_doc.values())
    assert abs(seen[5] / 1200 - 0.1755) < 0.04, "five copies are as likely as Poisson says"
    assert abs(sum(n * n for n in per_doc.values()) / 1200 - rate**2 - rate) < 3
    assert sorted(r["copy"] for r in mixed if r["doc_id"] == mixed[0]["doc_id"]) == list(range(1, 1 + sum(r["doc_id"] == mixed[0]["doc_id"] for r in mixed)))
    ids = [r["doc_id"] for r in mixed]
    assert sum(a < b for a, b in zip(ids, ids[1:])) < 0.6 * len(ids), "the order is random"
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, mix_sources(docs, weight, total=8000).collect()))
    assert mix_sources(docs.limit(0), weight).collect() == []
    assert mix_sources(docs.limit(5), F.lit(None)).collect() == []


def test_boilerplate_lines_stay_once(spark):
    rows = []
    for i in range(60):
        lines = [f"own line {i}", " Cookie notice\t" if i % 2 else "Cookie notice", "", f"shared by few {i % 30}", "nine" if i % 20 < 9 else "ten" if i % 20 < 19 else "z"]
        rows.append((i, "\n".join(lines), f"site{i % 20}", 1))
    rows += [(None, "Cookie notice", None, 1), (100, None, "site1", 1), (101, "", "site2", 1), (102, "Cookie notice\n" * 30_000 + "end", "site3", 1), (103, "end\nend", "site3", 1), (103, "end\nend", "site3", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mark int")
    sites, first = defaultdict(set), {}
    order = lambda r: (r[0] is not None, r[0] or 0)
    for r in sorted(rows, key=order):
        for line in (r[1] or "").split("\n"):
            sites[line.strip()].add(r[2])
            first.setdefault(line.strip(), r[0])
    common = {k for k, v in sites.items() if k and len(v - {None}) >= 10}
    assert common == {"Cookie notice", "ten"}
    want = []
    for i, text, source, mark in rows:
        lines = None if text is None else text.split("\n")
        kept = lines and [x for x in lines if x.strip() not in common or first[x.strip()] == i]
        want.append((i, None if lines is None else "\n".join(kept), source, mark, len(lines or []) - len(kept or [])))
    got = remove_boilerplate(docs)
    assert got.columns == ["doc_id", "text", "source", "mark", "lines_removed"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert remove_boilerplate(docs.limit(0)).collect() == []


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(word):
    yield from ([word[:i], *rest] for i in range(1, len(word)) for rest in segmentations(word[i:]))
    yield [word]


def test_scores_and_expectations_sum_all_segmentations():
    rng = random.Random(7)
    pieces = {"".join(rng.choices("abc", k=rng.randrange(1, 7))): [rng.random(), rng.random()] for _ in range(60)}
    words = sorted({"".join(rng.choices("abcé", k=rng.randrange(1, 10))) for _ in range(200)}, key=len, reverse=True)
    scores = PieceTree(LanguageModel(["x", "y"], pieces)).log_chances(words)
    for word, got in zip(words, scores):
        for language in (0, 1):
            chance = lambda piece: pieces.get(piece, [1e-8 * (len(piece) == 1)] * 2)[language]
            ways = {tuple(way): math.prod(map(chance, way)) for way in segmentations(word)}
            assert math.exp(got[language]) == pytest.approx(sum(ways.values()))
        found = Counter()
        for piece, n in expected_pieces(word, {p: c[0] for p, c in pieces.items()}, 6):
            found[piece] += n
        total = sum(math.prod(pieces.get(p, [1e-8 * (len(p) == 1)])[0] for p in way) for way in segmentations(word))
        for piece in set(word):
            want = sum(way.count(piece) * math.prod(pieces.get(p, [1e-8 * (len(p) == 1)])[0] for p in way) for way in segmentations(word))
            assert found[piece] == pytest.approx(want / total)


def test_long_words_are_scored_whole():
    tree = PieceTree(LanguageModel(["x"], {"a": [0.5], "aa": [0.125]}))
    ways = [1.0, 0.5]
    while len(ways) <= 300:
        ways.append(0.5 * ways[-1] + 0.125 * ways[-2])
    got = tree.log_chances(["a" * 5000, "a" * 300, "a" * 33, "a"])[:, 0]
    assert got[1:] == pytest.approx([math.log(ways[300]), math.log(ways[33]), math.log(0.5)])
    assert got[0] == pytest.approx(got[1] + 4700 * math.log(ways[300] / ways[299]))


def test_languages_of_unseen_texts(spark):
    en = "the house of my father stands near the river and we were walking there with our friends in the morning".split()
    fr = "la maison de mon père est près de la rivière et nous marchions avec nos amis dans le matin pour voir".split()
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(en if i % 2 else fr, k=12)), "en" if i % 2 else "fr", 1) for i in range(400)]
    odd = [(900, None, "en", 1), (901, "", None, 1), (902, "12 34 !", "fr", 1), (903, "日本語", None, 1), (904, "the river " * 100_000, None, 1), (905, "père" * 50_000, None, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    model = fit_languages(docs.where("doc_id < 300 or doc_id > 899"), model_file())
    got = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang, _ in rows[300:])
    assert [got[i]["lang_pred"] for i in (900, 901, 902, 904)] == ["und", "und", "und", "en"]
    assert {got[903]["lang_pred"], got[905]["lang_pred"]} <= {"en", "fr"}
    assert all(0 <= r["score"] <= 1 for r in got.values())
    empty = fit_languages(docs.limit(0), model_file())
    assert {r["lang_pred"] for r in identify_languages(docs.limit(5), empty).collect()} == {"und"}


# Made-up sentences on everyday matters; the test documents have hardly any of their words.
LEARNED = """The committee will publish its report on economic policy next week.
Please send me the invoice before Friday afternoon.
Our neighbours bought a small farm near the coast last summer.
She opened the window because the kitchen was full of smoke.
He plays guitar in a local band every Thursday.
Le gouvernement a présenté son nouveau budget devant le parlement.
Nous avons acheté du pain et du fromage au marché ce matin.
Les enfants jouent au ballon dans le jardin de leur grand-mère.
Il faut réserver votre billet avant la fin du mois.
Les trains sont souvent en retard pendant l'hiver.
Die Regierung hat gestern ein neues Gesetz beschlossen.
Wir fahren im Sommer mit dem Fahrrad an die Ostsee.
Der Zug nach München fährt heute leider nicht.
Kannst du mir bitte das Salz geben?
Viele Menschen trinken morgens gern Kaffee.
El gobierno aprobó ayer una nueva ley sobre la vivienda.
Los niños juegan al fútbol en la plaza del pueblo.
Necesitamos comprar leche y pan antes de cenar.
Me gusta leer novelas policiacas por la noche.
La biblioteca cierra a las ocho de la tarde.""".split("\n")
FOREIGN = """Hallitus julkaisi eilen uuden talousarvion ensi vuodelle.
Juna Helsingistä on tänään myöhässä kaksi tuntia.
Rząd przyjął wczoraj nową ustawę o mieszkaniach.
Dzieci bawią się w ogrodzie za domem babci.
De kinderen spelen in de tuin achter het huis van oma.
Hükümet dün yeni bir konut yasasını kabul etti.
Çocuklar büyükannelerinin bahçesinde oynuyor.
I bambini giocano nel giardino dietro la casa della nonna.
Regeringen antog i går en ny lag om bostäder.
Barnen leker i trädgården bakom mormors hus.
A kormány tegnap új törvényt fogadott el a lakásokról.
Правительство вчера приняло новый закон о жилье.
政府昨天通过了一项关于住房的新法律。
أقرت الحكومة أمس قانونا جديدا بشأن الإسكان.
Chính phủ hôm qua đã thông qua một đạo luật mới về nhà ở.
Pemerintah kemarin mengesahkan undang-undang baru tentang perumahan.
Vláda včera schválila nový zákon o bydlení.""".split("\n")


def test_only_texts_in_other_languages_are_dropped(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents").select("doc_id", "text", "lang")
    clean = docs.where("text RLIKE '[A-Za-z]'").count()
    more = [(-1 - i, t, None) for i, t in enumerate(LEARNED)] + [(-1001 - i, t, None) for i, t in enumerate(FOREIGN)]
    more += [(-2001, None, "en"), (-2002, "", "en"), (-2003, "12 34 !", "fr")]
    kept = [r["doc_id"] for r in keep_known_languages(spark, docs.union(spark.createDataFrame(more, docs.schema)), "").collect()]
    assert sum(i >= 0 for i in kept) == clean, "no document of the table is lost"
    assert sum(-1000 < i < 0 for i in kept) == len(LEARNED)
    assert sum(-2000 < i < -1000 for i in kept) <= len(FOREIGN) / 3
    assert not any(i < -2000 for i in kept)
