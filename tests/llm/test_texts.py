"""Text operators against brute force, on given documents and on odd rows made up for the tests."""

import hashlib
import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from bidlake.llm import (
    decontamination, language, mixing, near_duplicates, quality_rules, repeated_spans, token_files, toxicity,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i}" for i in range(60))
DOCS = "doc_id long, text string, source string, lang string, label string"
#: Nulls, empty, white space alone, repeated rows, non-Latin text, control characters and a long text.
ODD = [None, "", " \n\t ", "one", "Same Text here now", "Same Text here now", "漢字 かな — 。", "a\x00b \x1f c\u00a0d",
       "It's <|endoftext|> don't", PROSE, PROSE + " more", "x" * 5000, PROSE * 200, "one\n\none\n one"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "s", None, "clash") for i, t in enumerate(ODD)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_counts(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, None, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality_rules.judge(odd_docs, labels).collect()}
    for i, text in enumerate(ODD):
        words, lines, repeated = WORDS.findall(text or ""), Counter(), set()
        lines.update(x for x in (text or "").split("\n") if WORDS.search(x))
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(runs)
        for k, run in enumerate(runs):
            repeated.update(range(k, k + 8) if times[run] > 1 else ())
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        assert (got[i].n_dup_lines, got[i].n_repeat_words) == (sum(lines.values()) - len(lines), len(repeated))
        assert got[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality_rules.judge(no_docs, labels).count() == 0


def test_cutoffs_keep_their_promise():
    good, poor = np.zeros(201, int), np.zeros(201, int)
    good[0], good[150], poor[100], poor[180] = 9990, 10, 300, 200
    assert 0 < quality_rules.choose_cutoff(good, poor, 0.05, 0.01) < 100
    assert quality_rules.choose_cutoff(good // 500, poor, 0.05, 0.01) is None  # too few labels to promise anything
    assert quality_rules.choose_cutoff(good, good, 0.05, 0.01) is None  # tells nothing


@pytest.mark.parametrize(("n", "p"), [(1, 0.3), (40, 0.007), (300, 0.05), (300, 0.9)])
def test_binomial_chances_are_exact(n, p):
    total = 0.0
    for k in range(n + 1):
        total += math.comb(n, k) * p**k * (1 - p)**(n - k)
        assert quality_rules.chance_of_at_most(k, n, p) == pytest.approx(total, rel=1e-9)


def test_cutoffs_reject_good_texts_as_rarely_as_promised():
    rng, risk, broken = np.random.default_rng(5), 0.05, 0
    share = np.linspace(2, 0, 201) / 201  # of good texts at each level
    for _ in range(300):
        good = rng.multinomial(2000, share / share.sum())
        level = quality_rules.choose_cutoff(good, np.bincount([150, 200], minlength=201) * 500, risk, 0.05)
        broken += level is not None and share[level + 1:].sum() / share.sum() > risk
    assert broken <= 300 * 0.05 + 12


def test_cutoffs_of_many_labels_take_little_memory():
    good, poor = np.zeros(201, int), np.zeros(201, int)
    good[0], good[150], good[199], poor[180] = 9 * 10**9, 10**8, 10**9, 10**7
    tracemalloc.start()
    quality_rules.choose_cutoff(good, poor, 0.05, 0.01)
    assert tracemalloc.get_traced_memory()[1] < 5e7
    tracemalloc.stop()


def components_by_force(texts, size, similarity):
    sets = {}
    for i, t in texts.items():
        w = WORDS.findall(fold(t))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and root[a] != root[b] and \
                    len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_long_lists_of_one_group_share_a_hub(spark):
    both = near_duplicates.INDEXED | near_duplicates.PROBING
    rows = [(i, 9.0 if i == 0 else 1.0, 1, both) for i in range(41)]  # an original and its near copies
    rows += [(i, 1.0, 2, both) for i in range(1, 21)]  # copies that lack the same part of it
    rows += [(i, 1.0, 3, both) for i in (50, 51)]
    short, long = near_duplicates._split_lists(spark.createDataFrame(rows, "id long, usual float, token long, role int"))
    assert sorted(map(tuple, long.collect())) == [(0, i) for i in range(1, 41)]
    assert sorted(r.id for r in short.collect()) == [50, 51]


def test_near_duplicates_with_a_large_group(spark, odd_docs, no_docs):
    texts = dict(enumerate(ODD))
    base = [f"w{i}" for i in range(80)]
    for i in range(150):  # near copies, each with its own changes
        own = list(base)
        for k in range(i % 4):
            own[(i * 7 + k * 31) % 80] = f"new{i}-{k}"
        texts[100 + i] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicates(docs, 3, 0.85).collect()}
    assert got == components_by_force(texts, 3, 0.85)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_copies_unlike_their_original_are_hardly_compared(spark, monkeypatch):
    rng, texts = np.random.default_rng(3), {}
    for i in range(240):  # made-up copies, each with 1 to 15 words taken out or replaced
        own = [f"w{k}" for k in range(150)]
        for k in rng.choice(150, rng.integers(1, 16), replace=False):
            own[k] = "" if rng.random() < 0.3 else f"new{i}-{k}"
        texts[i] = " ".join(own)
    pairs, compare = [], near_duplicates._pairs
    monkeypatch.setattr(near_duplicates, "_pairs", lambda lists: pairs.append(compare(lists)) or pairs[-1])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicates(docs, 3, 0.85).collect()}
    assert got == components_by_force(texts, 3, 0.85)
    assert sum(p.count() for p in pairs[1:]) < 12 * len(texts)


@pytest.mark.parametrize("block_chars", [2_000_000, 200])
def test_contamination(spark, odd_docs, no_docs, block_chars):
    items = [(1, PROSE[:200]), (1, PROSE[:200]), (2, "Same text HERE"), (None, "漢字 かな"), (3, None), (4, "... ---")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    known = {}
    for item, text in items:
        w = pattern.findall(fold(text))
        for k in range(max(1, len(w) - 12) if w else 0):
            known.setdefault(tuple(w[k:k + 13]), set()).add("" if item is None else str(item))
    got = {r.doc_id: r.benchmark_hits for r in
           decontamination.benchmark_hits(odd_docs, bench, ["doc_id"], block_chars=block_chars).collect()}
    for i, text in enumerate(ODD):
        w, hit, held = pattern.findall(fold(text)), set(), set()
        for window, names in known.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    held |= names
        assert tuple(got[i]) == (len(w), len(hit), len(held), hashlib.sha256(",".join(sorted(held)).encode()).hexdigest(),
                                 bool(hit) and 20 * len(hit) >= len(w)), text
    kept = decontamination.without_benchmark(odd_docs.withColumnRenamed("label", "benchmark_hits"), bench)
    assert kept.count() == sum(not r.contaminated for r in got.values())
    assert decontamination.without_benchmark(no_docs, bench).count() == 0


def test_repeated_spans(spark, no_docs):
    passage = "The first sentence has seven words here. Then comes another one of eight words. " \
              "A third closes it with a few more words."
    texts = [f"Own start of this text. {passage} Own end.", f"Other. {passage}\nTail stays.", passage, None, "", "Hm. Hm. Hm. Hm."]
    docs = spark.createDataFrame([*enumerate(texts), (None, passage)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_spans.remove_repeated_spans(docs).collect()}
    assert got == {0: texts[0], 1: "Other. Tail stays.", 2: "", 3: None, 4: "", 5: texts[5], None: passage}
    assert repeated_spans.remove_repeated_spans(no_docs).count() == 0


def test_repeated_runs_equal_a_plain_search(spark):
    # Short sentences made up for the test, with runs that documents share or repeat.
    rng, texts = np.random.default_rng(2), []
    for _ in range(150):
        texts.append([f"s{i} go on." for i in rng.integers(0, 40, rng.integers(0, 6))])
        if len(texts) > 9 and rng.random() < 0.5:
            texts[-1] += texts[rng.integers(len(texts) - 1)][:6]
    texts += [["Yes.", "No.", "Oh.", "Ok."]] * 3
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text.strip() for r in repeated_spans.remove_repeated_spans(docs.repartition(5)).collect()}
    first, expected = {}, {}
    for i, text in enumerate(texts):
        gone = set()
        for k in range(len(text) - 2):
            doc, at = first.setdefault(tuple(text[k:k + 3]), (i, k))
            gone.update(range(k, k + 3) if doc < i or k - at >= 3 else ())
        expected[i] = " ".join(x for k, x in enumerate(text) if k not in gone)
    assert got == expected and sum(got[i] != " ".join(t) for i, t in enumerate(texts)) > 20


def test_repeated_passages_wherever_they_begin(spark):
    # Passages made up for the test: without full stops, of short sentences, and one word too short.
    plain, short = [f"p{i}" for i in range(70)], [f"s{i}!!" for i in range(51)]
    brief = [f"b{i}" for i in range(50)]
    texts = [["x"] * 5 + plain + short + ["y"], ["start"] * 3 + plain[9:60] + ["end"], ["Hm", *short, "z"], ["q", *brief],
             ["r", "r", *brief, "t"], ["new", *plain, "more", *plain[:55], "last"]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in repeated_spans.remove_repeated_spans(docs).collect()}
    assert got == {0: (" ".join(texts[0]), 0), 1: ("start start start end", 51), 2: ("Hm z", 51), 3: (" ".join(texts[3]), 0),
                   4: (" ".join(texts[4]), 0), 5: ("new more last", 125)}


def test_token_files_round_trip(spark, odd_docs, no_docs):
    model, start = Tokenizer.from_file(token_files.os.path.join(
        token_files.os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)), 0
    got = {r.doc_id: tuple(r)[1:] for r in token_files.tokenized(odd_docs).collect()}
    for i, text in enumerate(ODD):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)
    assert token_files.tokenized(no_docs).count() == 0


def test_mix(spark, odd_docs, no_docs):
    rows, pieces = mixing.mix(odd_docs, block_words=100)
    rows = rows.toPandas()
    assert len(rows) == len(ODD) and (rows.taken <= 2 * rows["size"]).all()
    assert abs(rows.taken.sum() - 1.5 * rows["size"].sum()) <= 2
    for _, own in rows.groupby("source_size"):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 1
    again = mixing.mix(odd_docs, block_words=100)[1]
    assert pieces.exceptAll(again).count() == 0 and pieces.count() == again.count()
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mixed_documents(no_docs).count() == 0


def test_language(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = language.run_language(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    held = got[got.held_out]
    assert (held.lang == held.lang_pred).mean() > 0.95 and got.score.between(0, 1).all()
    model = language.learn(docs, language.vocabulary_path())
    odd = {r.doc_id: r.language for r in language.identify(odd_docs, model, ["doc_id"]).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and odd[6].lang_pred != "und"
    assert language.identify(no_docs, model, ["doc_id"]).count() == 0
    assert {r.language.lang_pred for r in language.identify(
        odd_docs, language.learn(no_docs, language.vocabulary_path()), ["doc_id"]).collect()} == {"und"}


def test_all_segmentations_are_summed(spark):
    rows = [("fr", "l'homme est l\u00e0 x2y"), ("fr", None), (None, "un"), ("ja", "\u6f22\u5b57" * 40)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = language.learn(docs, language.vocabulary_path())
    pieces = language.sentencepiece.SentencePieceProcessor(model_file=language.vocabulary_path())
    texts = {pieces.id_to_piece(i).replace("\u2581", "").lower() for i in range(pieces.get_piece_size())}
    texts = sorted(t for t in texts if t.isalpha())
    assert len(texts) == len(model.keys) and max(map(len, texts)) == model.longest_piece
    lattice = lambda text: language._lattice(language._codes([text]), model)[len(text) - 1][0, 0]
    chances = {t: model.chances[lattice(t)] for t in texts}

    def by_force(word):
        if not word:
            return 1
        unknown = language.UNKNOWN_CHARACTER if word[0] not in chances else 0
        return unknown * by_force(word[1:]) + sum(
            chances[word[:n]] * by_force(word[n:]) for n in range(1, len(word) + 1) if word[:n] in chances)
    for word in ("homme", "international", "\u6f22\u5b57x"):
        assert np.allclose(language.score_words([word], model)[0, :-1], np.log(by_force(word)), rtol=1e-4)


def test_words_are_learned_as_they_are_scored(spark):
    texts = ["l'homme est l\u00e0 x2y", "\u6f22\u5b57" * 40]
    batch = language.pa.record_batch([["fr", "ja"], texts], ["lang", "text"])
    learned = {(r["lang"], r["word"]): r["n"] for b in language._count_words(iter([batch])) for r in b.to_pylist()}
    assert learned == {("fr", "l"): 1, ("fr", "homme"): 1, ("fr", "est"): 1, ("fr", "l\u00e0"): 1, ("fr", "x"): 1, ("fr", "y"): 1,
                       ("ja", "\u6f22\u5b57" * 16): 2, ("ja", "\u6f22\u5b57" * 8): 1}


def test_without_known_languages_all_rows_stay(spark, odd_docs):
    assert language.in_known_language(odd_docs).count() == len(ODD)


@pytest.mark.parametrize(("text", "abusive"), [
    ("I said you are an idiot", True), ("you idiot, mark my words", True), ("the idiot", True), ('you "idiot"', True),
    ('she wrote "you are an idiot" to him', False), ("the word idiot is old", False), ("The term 'idiot' was medical", False),
    ('"Good day", he said, you idiot, "bye"', True)])
def test_quotation_is_told_from_abuse(text, abusive):
    words = text.split()
    at = next(i for i, x in enumerate(words) if "idiot" in x)
    assert (0.9 * toxicity._context(words, at) >= 0.3) == abusive


def test_toxicity_of_misspelt_and_quoted_terms(spark, no_docs):
    # Insults made up for the test.
    texts = ["you are an idiot and a moron", "you are an idoit and a morron", 'the word "idiot" is old', "a fine day", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = spark.createDataFrame([], "text string, toxic int")
    got = [r.score for r in toxicity.score_toxicity(docs, none).orderBy("doc_id").collect()]
    assert got[0] > got[1] > 0.3 > got[2] > 0 and got[3:] == [0, 0, 0]
    assert toxicity.score_toxicity(no_docs, none).count() == 0


def test_toxicity_of_misspelt_stems_and_first_letters(spark):
    # Labelled texts and insults made up for the test.
    labelled = [(f"n{i} blargen{'abcdefgh'[i % 8]}", 1) for i in range(40)] + [(f"fine words number{i}", 0) for i in range(200)]
    docs = spark.createDataFrame(enumerate(["a blxrgenz day", "a plargena day", "what a 1diot", "what a jdiot", "a fine day"]),
                                 "doc_id long, text string")
    got = [r.score for r in toxicity.score_toxicity(
        docs, spark.createDataFrame(labelled, "text string, toxic int")).orderBy("doc_id").collect()]
    assert min(got[:4]) >= 0.3 and got[4] == 0
