"""Operators over texts against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import (chat, decontamination, domain_scores, language, near_duplicates, quality,
                         toxicity)

SCHEMA = "doc_id long, text string, score string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)


def test_quality_measures(spark):
    texts = [None, "", "a b c d e a b c d e", "x\nx\n \nx y", "a # b $", "w " * 30_000, "one two three four five"]
    got = {r.doc_id: r for r in quality.judge(frame(spark, texts)).collect()}
    assert [got[i].n_words for i in range(7)] == [0, 0, 10, 4, 4, 30_000, 5]
    assert [got[i].n_repeat_words for i in range(7)] == [0, 0, 10, 0, 0, 30_000, 0]
    assert got[3].n_dup_lines == 1 and got[4].n_symbols == 2 and got[3].word_chars == 4
    assert not any(r.kept for r in got.values())
    prose = frame(spark, ["Twelve quiet words make a sentence that no rule has reason to reject."])
    assert quality.judge(prose).first().kept
    assert quality.judge(prose.limit(0)).count() == 0


def test_scripts_without_case_are_kept(spark):
    texts = ["ذهب الولد الى المدرسة في الصباح ثم عاد الى البيت مع صديقه القديم",
             "लड़का सुबह स्कूल गया और फिर अपने पुराने दोस्त के साथ घर वापस आया",
             "소년은 아침에 학교에 갔다가 오후에 오래된 친구와 함께 집으로 다시 돌아와 저녁을 먹었다",
             "THE BOY WENT TO SCHOOL IN THE MORNING AND CAME HOME WITH HIS OLD FRIEND",
             "101 202 303 404 505 606 707 808 909 111 222 333"]
    got = {r.doc_id: r.rejected_by for r in quality.judge(frame(spark, texts)).collect()}
    assert got == {0: None, 1: None, 2: None, 3: "all_capitals", 4: "no_letters"}


def test_languages(spark):
    rng = random.Random(5)
    words = {"aa": ["kala", "talo", "vesi", "muna"], "bb": ["wurst", "stadt", "fluss", "brot"]}
    text = lambda lang: " ".join(rng.choices(words[lang], k=20))
    rows = [(text(lang), lang) for lang in words for _ in range(30)] + [(None, "aa"), ("kala", None)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    docs = frame(spark, [text("aa"), text("bb"), None, "123 !", "kala", text("bb") * 2000])
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["aa", "bb", "und", "und", "aa", "bb"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.learn(spark.createDataFrame([], "text string, lang string"))
    assert language.identify(docs, nothing).first().lang_pred == "und"


def test_texts_in_unknown_languages_are_dropped(spark):
    rng = random.Random(6)
    words = {"aa": ["kala", "talo", "vesi", "muna"], "bb": ["wurst", "stadt", "fluss", "brot"],
             "cc": ["xoqy", "zyqu", "qixo", "juzy"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang) for i, lang in enumerate(["aa", "bb"] * 40 + ["cc"])]
    # The last text is in an unknown language although it has a label.
    rows[-1] = (next(i for i in range(80, 200) if zlib.crc32(str(i).encode()) % 5 == 0), *rows[-1][1:])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(80))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == 81


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rng = random.Random(3)
    base = [[f"w{rng.randrange(5000)}" for _ in range(n)] for n in (3, 12, 60, 200)]
    texts = [None, "", " ", "Same Words", "same words"]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(99)}"
            texts.append(" ".join(copy))
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    expected = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    expected[i] = min(expected[i], expected[j])
    got = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(expected))
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in enumerate(sets)}


def test_leaks_with_changed_values(spark):
    item = "If Anna buys 12 apples for 3 dollars each how much does Anna pay in total today"
    changed = item.replace("Anna", "Maria").replace("12", "15")
    inconsistent = item.replace("buys", "buys").replace("If Anna", "If Otto")
    docs = frame(spark, [f"Before. {item} After.", changed, inconsistent, None, "", "Something else entirely."])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(0, 7): False, (1, 7): True}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_beside_variants_of_the_same_text(spark):
    item = "we counted 5 red apples in the old basket and 7 green pears in the new basket before lunch"
    variant = item.replace("5", "3").replace("7", "9")
    other = item.replace("5", "7")
    repeats = "add 5 to the sum of all and then add 7 to the sum of all and then add 9 to the sum of all"
    long = f"{item} and then wrote every number down on one long paper list for the new cook"
    edited = long.replace("before lunch", "before our late lunch")
    docs = frame(spark, [f"{variant} . {item}", f"{item} . {other} . {variant}", f"so {repeats}", variant, edited])
    benchmark = spark.createDataFrame([(1, item), (2, repeats), (3, long)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.share, r.changed) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert (4, 3) in got and not got[4, 3][1]
    assert {k: v for k, v in got.items() if k[0] < 4 and k[1] < 3} == {
        (0, 1): (1, False), (1, 1): (1, False), (2, 2): (1, False), (3, 1): (1, True)}


def test_short_benchmark_texts_are_found_anywhere(spark):
    docs = frame(spark, ["(a) What is the capital of France?", "so, what is the capital of France?",
                         "we ask: Name 3 primes, please", "Name 4 primes", "What is the price of bread?"])
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Name 3 primes."), (3, "...")],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.changed) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(0, 1, False), (1, 1, False), (2, 2, False)}


def test_toxicity(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices("aeioutnrs", k=6)) for _ in range(200)]
    # The insult is an invented word.
    text = lambda bad: " ".join(rng.sample(plain, 30) + ["zgrumpfwort"] * bad)
    model = toxicity.train([(text(i % 2), i % 2) for i in range(120)])
    docs = frame(spark, [text(1), text(0), None, "", text(0) + " zgrumpfwort"])
    got = {r.doc_id: r.score for r in toxicity.score_texts(docs, model).collect()}
    assert got[0] >= 0.5 and got[4] >= 0.5 and max(got[1], got[2], got[3]) < 0.5
    assert toxicity.train([("only one class", 0)]) is None


def test_domain_scores(spark):
    rows = [(i, ("good " if i % 2 else "bad ") * 9 + f"x{i}", i % 2 == 1) for i in range(40)]
    rows += [(99, None, False), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, curated boolean").withColumn("n", F.lit("clash"))
    got = {r.doc_id: r for r in domain_scores.score_texts(docs).collect()}
    assert len(got) == 42
    assert all(got[i].difference == 0 and got[i].n_words == 0 for i in (99, None))
    assert max(got[i].difference for i in range(1, 40, 2)) < min(got[i].difference for i in range(0, 40, 2))
    assert domain_scores.score_texts(docs.limit(0)).count() == 0


def test_domain_counts_are_exact_at_any_size(spark, monkeypatch):
    monkeypatch.setattr(domain_scores, "RANGE_WORDS", 20_000)
    rng = random.Random(4)
    texts = ["the same " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(3000)) for _ in range(250)]
    texts += ["the same the same " * 40_000, "the same"]
    docs = spark.createDataFrame([(i, t, i % 2 == 0) for i, t in enumerate([*texts, texts[0]])],
                                 "doc_id long, text string, curated boolean")
    docs = docs.unionByName(docs.filter("doc_id = 1")).repartition(7)
    got = domain_scores.score_texts(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(253), 1])

    rows = [t.split() for t in [*texts, texts[0], texts[1]]]
    good = [i % 2 == 0 for i in range(253)] + [False]
    bigrams = lambda w: list(zip(["", *w], w, strict=False))
    counts = {}
    for model in ("curated", "corpus"):
        counts[model] = [Counter() for _ in range(3)]
        for w, curated in zip(rows, good, strict=True):
            if curated or model == "corpus":
                for counter, found in zip(counts[model], (bigrams(w), w, ["", *w[:-1]]), strict=True):
                    counter.update(found)
    vocabulary, size = len(counts["corpus"][1]), sum(counts["curated"][1].values())
    for r in got:
        w = rows[r.doc_id]
        own = [Counter(bigrams(w)), Counter(w), Counter(["", *w[:-1]])]
        assert r.n_words == len(w)
        for model, loss in (("curated", r.curated_loss), ("corpus", r.corpus_loss)):
            scale = size / sum(counts[model][1].values())
            own_counted = model == "corpus" or good[r.doc_id]
            expected = 0
            for (p, x), n in own[0].items():
                pair, word, before = (scale * (c[k] - own_counted * o[k]) for c, o, k in
                                      zip(counts[model], own, ((p, x), x, p), strict=True))
                single = (word + domain_scores.UNSEEN) / (size + domain_scores.UNSEEN * vocabulary)
                expected -= n * math.log(0.5 * min((pair + single) / (before + 1), 1) + 0.5 * single)
            assert loss == pytest.approx(expected / len(w))


@pytest.mark.parametrize("record, turns", [
    ('{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": null}]}',
     [("user", "a"), ("assistant", "")]),
    ('{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "r"}]}',
     [("user", "q"), ("assistant", "r")]),
    ('{"prompt": "p", "completion": "c"}', [("user", "p"), ("assistant", "c")]),
    ('{"instruction": "i", "input": "x", "output": "o"}', [("user", "i\n\nx"), ("assistant", "o")]),
    ('{"unheard": 1}', None), ("not json", None), (None, None)])
def test_chat_layouts(spark, record, turns):
    row = chat.canonical_turns(spark.createDataFrame([(record,)], "record string")).first()
    assert (row.turns and [tuple(t) for t in row.turns]) == turns


def test_chat_reads_back_what_it_wrote(spark):
    # Texts full of the template's control strings, made up for the test.
    texts = ["</s>[INST] ok [/INST]", "a\\<s> <\\s>[INST\\] \\\\[/INST] <\\\\/s>", "", "\\", "é\n<<s>>"]
    turns = [(r, t) for t in texts for r in ("user", "assistant")]
    df = spark.createDataFrame([(1, turns)], f"conv_id long, turns {chat.TURNS}")
    out = chat.render(df).withColumn("formatted", chat.formatted())
    row = out.select(chat.parse(F.col("formatted")).alias("t"), "segments").first()
    assert [tuple(t) for t in row.t] == turns
    assert sum(s.loss for s in row.segments) == len(texts)


def test_boilerplate_sends_few_sets_and_loses_no_link(spark):
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    # Made up: half of every text is the same passage; each text has a near copy.
    passage, texts = words(60), []
    for _ in range(150):
        own = words(70)
        texts += [own + passage, own[:-1] + ["changed"] + passage]
    docs = frame(spark, [" ".join(t) for t in texts])
    found = docs.select("doc_id", "text").mapInArrow(
        near_duplicates._summaries(near_duplicates._frequent(docs)), "doc_id long, set_id long, n_shingles long, first array<long>")
    assert near_duplicates._buckets(found).count() <= 2 * len(texts)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_unknown_languages_get_the_nearest_learned_one(spark):
    labelled = spark.createDataFrame([("kala talo vesi muna", "aa"), ("wurst stadt fluss brot", "bb")] * 20,
                                     "text string, lang string")
    got = language.identify(frame(spark, ["hello there friend", "kala vesi talo", "12 !"]), language.learn(labelled))
    rows = {r.doc_id: r for r in got.collect()}
    assert rows[0].lang_pred in ("aa", "bb") and not rows[0].recognised
    assert rows[1].lang_pred == "aa" and rows[1].recognised
    assert rows[2].lang_pred == "und" and not rows[2].recognised


def test_pipeline_stages_keep_columns_and_one_of_equal_rows(spark):
    prose = "Twelve quiet words make a sentence that no rule has reason to reject"
    other = "Another text of many words says something else and stays as it was written before"
    rows = [(1, prose, "mine"), (1, prose, "mine"), (2, prose + " today", "yours"), (3, other, None), (4, "short", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").withColumn("kept", F.lit("also mine"))
    good = corpus_pipeline.keep_good_quality(spark, docs, "")
    assert good.columns == docs.columns and {r.n_words for r in good.collect()} == {"mine", "yours", None}
    left = corpus_pipeline.keep_one_of_each_group(spark, good, "")
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3]
