"""Text operators against brute force on small made-up documents, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coverwise.llm import bpe, chunks, jaccard_join, language, mixing, passages, quality, suffixes
from coverwise.llm.steps import joined_by_frequency, saved

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"


def made_up_texts() -> dict[int, str | None]:
    """Random words with copies, near copies, shared passages, odd letters, and empty, blank and long texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    texts: dict[int, str | None] = {i: " ".join(word() for _ in range(rng.choice([3, 30, 120]))) for i in range(1, 40)}
    shared = " ".join(word() for _ in range(60))
    for i in range(40, 50):
        texts[i] = f"{word()} {word()}  {shared}\n{word()}"
    for i in range(50, 60):
        words = texts[1 + i % 7].split()
        words[len(words) // 2] = word()
        texts[i] = " ".join(words)
    texts |= {60: texts[5], 61: (texts[5] or "").replace(" ", "\t"), 62: (texts[5] or "").upper(), 63: None, 64: "", 65: " \n ",
              66: "same " * 90, 67: "one two", 68: "One TWO", 69: " ".join(word() for _ in range(20_000)), 70: "日本語 <|endoftext|> ΑΣ 12 it's"}
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, None if i % 9 == 0 else f"s{i % 3}", None, "other", "other") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_equal_all_pairs_comparison(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_long_near_duplicates_are_split_at_the_threshold(spark):
    def words(n):
        return [f"w{next(fresh)}" for _ in range(n)]

    fresh = iter(range(10**6))
    rows, expected = [], {}
    for n in (1000, 1100, 2040, 2300, 5000):
        base = words(n + 4)
        tail, short = n // 9, -(-n * 4 // 5)
        first = 10 * len(rows)
        variants = [(base, first), (base[:n + 4 - tail] + words(tail), first), (base[:short + 4], first)]
        other, third = words(n + 4), words(n + 4)
        variants += [(other, None), (other[:n + 3 - tail] + words(tail + 1), None), (third, None), (third[:short + 3], None)]
        for i, (text, root) in enumerate(variants):
            rows.append((first + i, " ".join(text)))
            expected[first + i] = first + i if root is None else root
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected


def test_texts_with_one_opening_make_few_pairs_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PARTNERS", 64)
    rng = random.Random(8)
    opening = " ".join(f"o{i}" for i in range(17))
    texts = {i: f"{opening} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(25)) for i in range(1500)}
    texts |= {i + 1500: texts[i] + " more" for i in range(0, 1500, 10)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: i - 1500 if i >= 1500 else i for i in texts}

    signed = docs.mapInArrow(partial(jaccard_join._sign, width=5, percent=80), "signature long, set_id long")
    rows = saved(jaccard_join._between_groups(signed.select("set_id", "signature", F.col("set_id").alias("root"))), "test-signatures")
    pairs = lambda x: x.groupBy("signature").count().agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0]
    finer = jaccard_join.without_crowds(docs, rows, 5, 80)
    assert pairs(rows) > 100 * len(texts) and pairs(finer) < jaccard_join.PARTNERS * len(texts)


def test_signatures_are_shuffled_in_nine_bytes_and_meet_as_before(docs):
    batch = pa.RecordBatch.from_pylist([{"text": " ".join(f"w{i}-{j}" for j in range(400))} for i in range(3000)])
    plain = sum(len(b) for b in jaccard_join._sign([batch], 5, 80))
    assert sum(b.nbytes for b in jaccard_join._sign_in_buckets([batch], 5, 80)) < 9 * plain

    signed = docs.mapInArrow(partial(jaccard_join._sign, width=5, percent=80), "signature long, set_id long").distinct()
    low = "CAST(set_id & 4294967295 AS long)"
    expected = signed.groupBy("signature").agg(F.sort_array(F.collect_list(F.expr(low))).alias("sets")).where("size(sets) > 1")
    got = jaccard_join.shared_signatures(docs, 5, 80).groupBy("signature").agg(
        F.sort_array(F.collect_list(F.expr("short_id & 4294967295"))).alias("sets"))
    assert sorted(r.sets for r in got.collect()) == sorted(r.sets for r in expected.collect())


def test_sets_with_equal_short_ids_are_compared(spark):
    sets = spark.createDataFrame([(5,), (5 + (7 << 32),), (5 - (1 << 40),), (6,), (-1,), ((1 << 32) - 1,)], "set_id long")
    pairs = {(r.a, r.b) for r in jaccard_join._with_equal_short_ids(sets).collect()}
    assert pairs == {(5, 5 + (7 << 32)), (5 - (1 << 40), 5), (5 - (1 << 40), 5 + (7 << 32)), (-1, (1 << 32) - 1)}


def test_crowded_signatures_are_not_multiplied(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PARTNERS", 16)
    rng = random.Random(9)
    opening = " ".join(f"o{i}" for i in range(60))
    texts = [f"{opening} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(100)]
    docs = spark.createDataFrame([*enumerate(texts), (100, texts[7] + " more")], "doc_id long, text string")
    signed = docs.mapInArrow(partial(jaccard_join._sign, width=5, percent=80), "signature long, set_id long")
    rows = saved(jaccard_join._between_groups(signed.select("set_id", "signature", F.col("set_id").alias("root"))), "test-signatures")
    finer = jaccard_join.without_crowds(docs, rows, 5, 80)
    assert 2 <= finer.count() <= rows.count()
    assert finer.groupBy("signature").agg(F.count_distinct("set_id").alias("n")).where("n > 1").count() > 0


@pytest.mark.parametrize("division", [0, 32, 128])
def test_signatures_meet_for_every_similar_pair(division):
    rng = np.random.default_rng(2)
    for _ in range(300):
        n = int(rng.integers(5, 200))
        a = rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
        drop = int(rng.integers(0, n // 5 + 1))
        b = a[drop:]
        both = np.concatenate([np.sort(a), np.sort(b)])
        found, of = jaccard_join.signatures(both, np.array([0, n, n + len(b)]), 80, division)
        assert not drop or 100 * len(b) < 80 * n or set(found[of == 0]) & set(found[of == 1])


@pytest.mark.parametrize("partners", [32, 1])
def test_passages_equal_brute_force(docs, texts, partners):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            if window in seen:
                gone[j:j + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.without_repeated_passages(docs, partners=partners).collect()}
    assert got == expected


def test_matches_grow_from_the_anchor_to_both_sides():
    first, second = [1, 2, 3, 50, 51, 6, 7, 8, 9], [9, 2, 3, 50, 51, 6, 7, 0]
    table = pa.table({"doc_id": [4, 9], "anchor": [5, 5], "block": [1, 2], "before": [3, 3], "words": [first, second]})
    assert passages.extended(table, window=6, gram=2).to_pylist() == [{"doc_id": 9, "block": 2, "first": 1, "last": 6}]
    assert passages.extended(table, window=7, gram=2).num_rows == 0


@pytest.mark.parametrize("group", [4096, 5])
def test_repeated_strings_equal_brute_force(docs, texts, group):
    data = {i: (t or "").encode() for i, t in texts.items()}
    times: dict[bytes, int] = {}
    for text in data.values():
        for j in range(len(text) - 99):
            times[text[j:j + 100]] = times.get(text[j:j + 100], 0) + 1
    expected = {}
    for i, text in data.items():
        gone = np.zeros(len(text), bool)
        for j in range(len(text) - 99):
            if times[text[j:j + 100]] > 1:
                gone[j:j + 100] = True
        n_spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[i] = (len(text), int(gone.sum()), n_spans, np.frombuffer(text, np.uint8)[~gone].tobytes())
    found = suffixes.without_repeated_strings(docs, window=100, gram=40, group=group)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()} == expected


def test_frequent_keys_are_joined_where_their_rows_are(spark):
    rows = spark.createDataFrame([(i, i % 3000 if i % 3 else -1) for i in range(9000)], "doc_id long, k long")
    keys = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")).where("k % 2 <> 0")
    got = joined_by_frequency(rows, keys, "k")
    assert got.columns == ["k", "doc_id", "least"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rows.join(keys, "k").drop("n").collect()))
    assert joined_by_frequency(rows, keys.limit(0), "k").isEmpty()


def test_a_passage_in_every_document_goes_from_all_but_the_first(spark):
    # Made-up documents: own words around one shared passage, some of them whole copies.
    passage = [f"p{i}" for i in range(40)]
    texts = {i: " ".join([f"a{i % 900}x{j}" for j in range(30)] + passage + [f"b{i % 900}x{j}" for j in range(30)]) for i in range(1000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in passages.without_repeated_passages(docs).collect()}
    assert got == {i: 0 if not i else 40 if i < 900 else 100 for i in texts}
    spans = {r.doc_id: (r.n_removed, r.n_spans) for r in suffixes.without_repeated_strings(docs, window=100, gram=40).collect()}
    # Bytes beside the passage may agree too, so the exact length is known only for documents that have a copy.
    assert all(n == len(texts[i]) and spans_of == 1 for i, (n, spans_of) in spans.items() if i >= 900 or i < 100)
    assert all(n >= len(" ".join(passage)) and spans_of == 1 for n, spans_of in spans.values())


def test_suffixes_come_in_order():
    rng = np.random.default_rng(1)
    for limit in (1, 7, 30, 59):
        data = rng.integers(97, 99, 300).astype(np.uint8)
        data[100:160] = data[:60]
        order, same = suffixes.sort_suffixes(data, np.arange(300 - limit), limit)
        strings = [data[i:i + limit].tobytes() for i in order]
        assert strings == sorted(strings)
        assert [bool(x) for x in same[1:]] == [a == b for a, b in zip(strings, strings[1:], strict=False)]


def test_exact_duplicates_ignore_white_space_only(docs, texts):
    groups: dict[str, list[tuple[int, int]]] = {}
    for i, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    got = chunks.exact_duplicates(docs, average=64, longest=500).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == expected


def test_encoding_equals_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    for row in bpe.encoded(docs, path).collect():
        ids = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == reference.decode(ids, skip_special_tokens=False)


def test_marks_in_a_row_are_ordered_as_the_tokenizers_library_does(spark):
    import unicodedata

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    marks = [chr(i) for i in range(0x110000) if unicodedata.combining(chr(i))]
    texts = [f"a{m}\u0323 b\u0301{m} {m}e" for m in marks]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wrong = [r.doc_id for r in bpe.encoded(rows, path, with_decoded=False).collect() if r.ids != reference.encode(texts[r.doc_id], add_special_tokens=False).ids]
    assert len(marks) > 900 and not wrong


def test_mix_meets_targets_and_repeats(docs, texts):
    first, again = ([tuple(r) for r in mixing.mixed(docs, node=10).orderBy("doc_id").collect()] for _ in range(2))
    assert first == again and len(first) == len(texts)
    assert all(r[4] in (0, 1, 2) and r[5] == r[4] * r[1] for r in first)
    assert abs(sum(target for _, target in {(r[2], r[3]) for r in first}) - 1.5 * sum(r[1] for r in first)) < 1e-6


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Made-up languages: each draws its words from its own syllables.
    rng = random.Random(1)
    kinds = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "er", "ung", "ta"], "cc": ["é", "oi", "eau", "ta"]}
    text = lambda k: " ".join("".join(rng.choice(kinds[k]) for _ in range(3)) for _ in range(30))
    known = spark.createDataFrame([(k, text(k)) for k in kinds for _ in range(40)] + [(None, "x"), ("aa", None)], "lang string, text string")
    model = language.fit_languages(known)
    held = [(i, text(k), k) for i, k in enumerate(list(kinds) * 10)] + [(90, None, "und"), (91, "12 !", "und"), (92, "", "und")]
    got = language.identified(spark.createDataFrame(held, "doc_id long, text string, truth string"), model)
    assert {r.doc_id: r.lang_pred for r in got.collect()} == {i: k for i, _, k in held}
    alien = spark.createDataFrame([(1, "zzq xqw vvw qqz wxz " * 9)], "doc_id long, text string")
    assert language.identified(alien, model).first().rejected


def test_letters_beyond_the_first_plane_are_letters(spark):
    model = language.fit_languages(spark.createDataFrame([("xx", "\U00020020\U00020021 " * 9), ("yy", "ab " * 9)], "lang string, text string"))
    odd = spark.createDataFrame([(i, chr(c) * 5) for i, c in enumerate((0x10020 + 0x260, 0x20020, 0x30020))], "doc_id long, text string")
    assert all(r.lang_pred != "und" for r in language.identified(odd, model).collect())
    assert np.isfinite(model.ceilings).all()


def test_language_models_keep_every_sequence(spark):
    # Made-up text: random ideographs, so that nearly every sequence is a new one.
    texts = ["".join(map(chr, row)) for row in np.random.default_rng(3).integers(0x4E00, 0x9000, (8, 40_000))]
    model = language.fit_languages(spark.createDataFrame([("xx", t) for t in texts], "lang string, text string"))
    seen = {("   " + t)[i:i + 4] for t in texts for i in range(len(t))}
    assert len(seen) > 300_000
    assert len(model.models["xx"].levels[-1][0]) == len(seen)


def test_quality_model_finds_held_out_junk(spark):
    # Made-up documents: junk carries symbols after every word.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    rows = [(i, " ".join(word() + ("***" if i % 4 == 0 else "") for _ in range(50)), "en", f"s{i % 5}", None if i % 7 == 0 else 200) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality.scored(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(got) == 401 and all(got[i] == (i % 4 != 0) for i in range(200, 400))


@pytest.mark.parametrize("kinds", ["100000", "010101", "111110", "000111"])
def test_few_labels_of_both_kinds_give_a_model(spark, kinds):
    # Made-up documents: junk consists of symbols.
    rows = [(i, "good words here " * 9 if i >= 6 and i % 2 or i < 6 and kinds[i] == "1" else "*** ### " * 9, "en", "s", 100) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(k)) for i, k in enumerate(kinds)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.scored(docs, quality.fit_quality(docs, labels)).collect()}
    assert min(got[i] for i in range(7, 40, 2)) > max(got[i] for i in range(6, 40, 2))


def test_accepted_rows_are_judged_one_by_one(spark):
    # Made-up documents: junk consists of symbols; ids are shared or missing, and the extra columns clash with the scorer's own.
    good, junk = "good words here " * 9, "*** ### " * 9
    rows = [(i, good if i % 2 else junk, "en", "s", 100, {"a": i}, 0.5) for i in range(80)]
    rows += [(None, good, "en", "s", 100, None, 0.5), (None, junk, "en", "s", 100, None, 0.5), (7, junk, "en", "s", 100, {"b": 1}, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `row` map<string,int>, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60) if i != 7], "doc_id long, quality int")
    kept = quality.accepted(docs, quality.fit_quality(docs, labels))
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where(F.col("text") == good).collect()))


@pytest.mark.parametrize("fan", [2, 64])
def test_sums_of_many_tasks_are_added_in_a_tree(spark, fan):
    parts = spark.createDataFrame([([float(i), 1.0],) for i in range(50)], "sums array<double>").repartition(9)
    assert quality.summed(parts, 50, fan).tolist() == [1225, 50]


def test_quality_views_teach_each_other_about_all_unlabelled_documents(spark, monkeypatch):
    # Made-up documents: source and length tell junk from good ones, as symbols in the text do.
    rows = [(i, "good words here " * 9 if i % 2 else "*** ### " * 9, "en", f"s{i % 2}", 100 + i % 2) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    seen = []
    co_train = quality.co_train

    def watched(views, label, rounds, others):
        def counted(history, weights):
            sums = others(history, weights)
            if not weights[0].any():
                seen.append([s[-1, -1] / (0.25 + 1e-6) for s in sums])  # at zero weights each row adds as much
            return sums
        return co_train(views, label, rounds, counted)

    monkeypatch.setattr(quality, "co_train", watched)
    quality.fit_quality(docs, labels)
    assert np.allclose(seen, 5600)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = language.fit_languages(none)
    results = [jaccard_join.near_duplicates(none), passages.without_repeated_passages(none), suffixes.without_repeated_strings(none),
               chunks.exact_duplicates(none), mixing.mixed(none), bpe.encoded(none, path), language.identified(none, model),
               quality.scored(none, quality.fit_quality(none, spark.createDataFrame([], "doc_id long, quality int")))]
    assert [r.count() for r in results] == [0] * len(results)
