"""Corpus operators against brute force, on small rows that include odd ones."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from touchline.llm import (
    chat, components, decontamination, embedding_join, jaccard_join, mixing, pii, quality, sharding, sketch,
    substring_dedup, window_dedup)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts() -> list[str | None]:
    """Made-up texts: near copies, copies, shared passages, very long and odd ones."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)] + ["Ünï", "the", "THE"]
    base = [" ".join(rng.choices(words, k=n)) for n in (60, 90, 300, 45, 4)]
    shared = " ".join(rng.choices(words, k=50))
    near = [" ".join(w if rng.random() > p else "new" for w in base[1].split()) for p in (0.01, 0.03, 0.05, 0.2)]
    return [*base, *base[:2], *near, base[0].upper(), shared + " end", "start\t" + shared, shared + " " + shared,
            " ".join(rng.choices(words, k=30_000)), "same " * 300, "", None, " \n", "one", "one", "a b c d e"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    rows = [(k, t, "en", None if k % 7 == 3 else f"s{k % 3}", None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_jaccard_components_equal_all_pairs(docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in _texts():
        w = WORD.findall((text or "").translate(lower))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label, links = list(range(len(sets))), [0] * len(sets)
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = sorted((label[a], label[b]))[::-1]
                label = [new if x == old else x for x in label]
    for block in (1000, 2):
        got = jaccard_join.jaccard_components(docs, log_cells=16, block=block).collect()
        assert sorted(map(tuple, got)) == [(k, len(s), label[k], links[k]) for k, s in enumerate(sets)]
        got = jaccard_join.jaccard_components(docs, log_cells=16, block=block, count_links=False).collect()
        assert sorted(map(tuple, got)) == [(k, len(s), label[k]) for k, s in enumerate(sets)]


def test_items_that_occur_once_do_not_crowd_the_sketch(spark):
    items = np.random.default_rng(1).integers(0, 1 << 62, 300_000)
    df = spark.createDataFrame([(int(x),) for x in [*items, *items[:500]]], "item long")
    found = sketch.repeat_sketch(df, lambda batches: (np.asarray(b["item"]).astype(np.uint64) for b in batches), 16).value
    again = found.maybe_repeated(items.astype(np.uint64))
    assert again[:500].all() and again[500:].mean() < 0.01
    assert found.frequency(items[:500].astype(np.uint64)).min() == 2


def test_groups_that_are_known_already_take_one_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df: written.append(1) or df.localCheckpoint())
    edges = spark.createDataFrame([(k, k // 10 * 10) for k in range(40)] + [(50, 50)], "a long, b long")
    got = dict(map(tuple, components.components(edges).collect()))
    assert got == {k: k // 10 * 10 for k in [*range(40), 50]}
    assert len(written) == 2  # the edges themselves and one round
    chain = spark.createDataFrame([(k, k + 1) for k in range(30)], "a long, b long")
    assert {r.component for r in components.components(chain).collect()} == {0}


def test_windows_and_strings_are_removed_where_they_repeat(docs):
    def marked(rows: list, width: int) -> list[np.ndarray]:
        seen = Counter(tuple(r[k:k + width]) for r in rows for k in range(len(r) - width + 1))
        out = []
        for r in rows:
            gone = np.zeros(len(r), bool)
            for k in range(len(r) - width + 1):
                if seen[tuple(r[k:k + width])] > 1:
                    gone[k:k + width] = True
            out.append(gone)
        return out

    words = [WORD.findall(t or "") for t in _texts()]
    got = {r.doc_id: r for r in window_dedup.remove_repeated_windows(docs, log_cells=16).collect()}
    for k, (w, gone) in enumerate(zip(words, marked(words, 35))):
        assert (got[k].n_words, got[k].n_removed) == (len(w), gone.sum())
        assert got[k].kept_text == " ".join(x for x, g in zip(w, gone) if not g)
    data = [(t or "").encode() for t in _texts()]
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_strings(docs, width=80, log_cells=16).collect()}
    for k, (text, gone) in enumerate(zip(data, marked([t.decode("latin1") for t in data], 80))):
        assert (got[k].n_removed, bytes(got[k].kept_bytes)) == (gone.sum(), np.frombuffer(text, np.uint8)[~gone].tobytes())


def test_shards_are_even_and_slots_gapless(docs):
    rows = sharding.shard_by_size(docs.withColumn("size", docs.doc_id), shards=2, tolerance=0.0).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(_texts())))
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_mix_comes_near_its_targets(spark):
    assert mixing.targets([100, 100, 100]) == [200.0, 250 / 3, 500 / 3]
    rows = [(k, "a b c " * (k % 9), "en", None if k % 5 == 0 else f"s{k % 5}", None) for k in range(600)]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 600 and all(r.taken <= 2 * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.05)


def test_cosine_components_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 6))
    rows = [*(base[k % 40] + rng.standard_normal(6) * 0.1 for k in range(300)), base[0], base[0]]
    odd = [None, [], [0.0] * 6, [float("nan")] + [1.0] * 5, [None] + [1.0] * 5]
    table = [(k, None if r is None else [None if x is None else float(x) for x in r]) for k, r in enumerate([*rows, *odd])]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([min(label[k], label[near[k]].min(initial=label[k])) for k in range(len(rows))])
    want = {k: (int(n), int(c)) for k, (n, c) in enumerate(zip(near.sum(1), label))}
    want |= {len(rows) + k: (0, len(rows) + k) for k in range(len(odd))}
    for interval in (64, 12):
        got = embedding_join.cosine_components(spark.createDataFrame(table, "vec_id long, embedding array<double>"), interval=interval)
        assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == want


def test_distant_intervals_are_skipped():
    low = np.array([[0, 0], [1, 0], [5, 5]], np.float32)
    places = np.array([[0.1, 0.5], [0.95, 0.5]], np.float32)
    rows = pa.record_batch([pa.array([0, 0]), pa.FixedSizeListArray.from_arrays(places.ravel(), 2).cast(pa.list_(pa.float32()))],
                           ["block", "places"])
    pairs = [(b["pair"].to_pylist(), b["places"].to_pylist()) for b in embedding_join._to_pairs(low, low + 1, 0.3)([rows])]
    assert [p for p, _ in pairs] == [[0, 0], [1]] and pairs[1][1] == [places[1].tolist()]


def test_leaks_are_found_through_case_marks_and_replaced_words(spark, docs):
    passage = " ".join(f"b{k}" for k in range(30))
    changed = passage.replace("b7 ", "xx ").replace("b19 ", "yy ").upper().replace(" ", "!! ")
    rows = [(100, "so " + changed + " end", None, None, None), (101, passage[:20], None, None, None)]
    both = docs.unionAll(spark.createDataFrame(rows, SCHEMA))
    bench = spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(both, bench).collect()] == [(100, 1)]
    assert decontamination.without_leaks(both, bench).count() == both.count() - 1
    assert decontamination.find_leaks(both, bench.limit(0)).isEmpty()


def test_a_benchmark_of_several_blocks_rejects_the_same(spark, monkeypatch):
    items = [" ".join(f"q{k}w{j}" for j in range(20)) for k in range(12)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = spark.createDataFrame([(k, items[k // 2] if k % 2 else f"clean {k}") for k in range(24)], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    assert len(list(decontamination._indexes(bench, "item_id", "text"))) > 3
    assert sorted(r.doc_id for r in decontamination.without_leaks(texts, bench).collect()) == list(range(0, 24, 2))
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(texts, bench).collect()} == {(k, k // 2) for k in range(1, 24, 2)}


def test_leaks_in_capitals_are_found_in_any_alphabet(spark):
    passage = " ".join(f"é{k}ñ λόγος{k} ειδος" for k in range(10))
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    texts = spark.createDataFrame([(1, passage.upper()), (2, "ÉÑ"), (3, None)], "doc_id long, text string")
    # Made up for the test: a text with bytes that are no UTF-8.
    broken = texts.selectExpr("doc_id + 10", "cast(concat(X'ff20', cast(text as binary), X'20c3') as string)")
    found = decontamination.find_leaks(texts.unionAll(broken), bench).collect()
    assert sorted((r.doc_id, r.agreeing_words) for r in found) == [(1, 30), (11, 30)]
    assert decontamination.without_leaks(texts.unionAll(broken), bench).count() == 4


def test_no_choice_of_replaced_words_hides_a_leak():
    for size in range(1, 18):
        item = [f"b{k}" for k in range(size)]
        index = decontamination.BenchmarkIndex(pa.array([1]), pa.array([" ".join(item)]))
        most = min(size, 16) // 4
        texts = [" ".join("new" if k in gone else w for k, w in enumerate(item))
                 for gone in itertools.combinations(range(size), most) if size < 17 or 16 in gone]
        assert len(index.matches(pa.array(texts))[0]) == len(texts), size
    passage = [f"b{k}" for k in range(200)]
    index = decontamination.BenchmarkIndex(pa.array([1]), pa.array([" ".join(passage)]))
    every = [" ".join("new" if k % n == 0 else w for k, w in enumerate(passage)) for n in (5, 4, 3)]
    assert index.matches(pa.array(every))[:4].T.tolist() == [[0, 0, 160, 0], [1, 0, 150, 0]]


def test_items_of_few_words_reject_only_what_they_make_up(spark):
    bench = spark.createDataFrame([(1, "the"), (2, "who wrote this old play")], "item_id long, text string")
    texts = spark.createDataFrame([(1, "The!"), (2, "so the cat and the dog"), (3, "Who wrote this new play?"),
                                   (4, "tell me who wrote this old play"), (5, "none")], "doc_id long, text string")
    found = decontamination.find_leaks(texts, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.rejects) for r in found) == [
        (1, 1, True), (2, 1, False), (3, 2, True), (4, 2, False)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(texts, bench).collect()) == [2, 4, 5]


def test_quality_vote_separates_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for k in range(400):  # made-up good and junk texts
        words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(40)]
        rows.append((k, " ".join(words) + "." if k % 2 else "!! ".join(words).upper()))
    df = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(0, 200)], "doc_id long, quality int")
    got = {r.doc_id: r.quality_score for r in quality.with_quality(df, quality.fit_quality(df, labels)).collect()}
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    assert all((got[k] >= 0.3) == bool(k % 2) for k in range(200, 400))


def test_quality_is_the_weighted_vote_of_the_nearest_texts():
    rng = np.random.default_rng(2)
    counts = rng.poisson(1.0, (120, quality.TERMS)).astype(np.float32)
    labels = (np.arange(120) % 3 > 0).astype(np.float32)
    model = quality.QualityModel.fit(counts, labels)
    texts = rng.poisson(1.0, (10, quality.TERMS)).astype(np.float32)
    for text, score in zip(texts, model.scores(texts)):
        weighted = np.log1p(text) * model.weights
        point = weighted / np.linalg.norm(weighted) @ model.directions
        cosines = [float(v @ point / np.linalg.norm(v) / np.linalg.norm(point)) for v in model.vectors]
        nearest = sorted(range(120), key=lambda k: -cosines[k])[:quality.NEIGHBOURS]
        votes = [(max(cosines[k], 0), labels[k]) for k in nearest]
        assert score == pytest.approx(sum(w * y for w, y in votes) / sum(w for w, _ in votes), abs=1e-4)


def test_chat_round_trip_and_attachments(spark):
    tricky = "a \\ [INST] <|end|> \\\\</s> <<SYS>>"  # made up: control strings inside a text
    assert chat.unescape(chat.escape(tricky)) == tricky
    parts = [("text", tricky, None, None, None, None, None), ("image", None, "x.png", 56, 28, None, None)]
    turns = spark.createDataFrame([(1, 1, "assistant", parts[:1]), (1, 0, "user", parts), (2, 0, None, None)],
                                  f"conv_id long, turn int, role string, parts {chat.PARTS}")
    got = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert chat.read_turns(got[1].formatted)[1] == ("assistant", tricky)
    assert [chat.unescape(got[1].formatted[s.start:s.end]) for s in got[1].loss] == [tricky]
    assert [(a.reference, a.tokens) for a in got[1].attachments] == [("x.png", 2)]
    assert chat.read_turns(got[2].formatted) == [("", "")]


def test_surrogates_are_consistent_and_distinct(spark):
    text = "Mail ann@site.org or +1 (017) 555-7713. Card 4111 1111 1111 1111; Mrs. Jane Doe at 10.2.3.4."  # made up
    rows = [(1, text), (2, "card 4111111111111111, ANN@SITE.ORG"), (3, None), (4, ""), (5, "no 12 data @ all"),
            *((10 + k, f"host 10.0.{k // 200}.{k % 200}") for k in range(400))]
    got = {r.doc_id: r for r in pii.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert [got[k].text for k in (3, 4, 5)] == [None, "", "no 12 data @ all"]
    assert got[1].n_entities == 6 and not any(x in got[1].text for x in ("ann@", "7713", "4111", "Jane", "10.2.3.4"))
    card = re.search(r"Card ([\d ]+);", got[1].text)[1]
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", card) and card.replace(" ", "") in got[2].text
    assert re.search(r"\S+@\S+(?= or)", got[1].text)[0].upper() in got[2].text
    assert len({got[10 + k].text for k in range(400)}) == 400


def test_a_chain_of_texts_is_compared_along_the_chain(spark):
    # Made-up texts: each shares one half with the one before and one with the next.
    passages = [" ".join(f"p{k}w{j}" for j in range(20)) for k in range(121)]
    rows = [(k, f"{passages[k]} {passages[k + 1]}") for k in range(120)] + [(500, f"{passages[3]} {passages[4]} more")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    compared = []
    pairs = jaccard_join._block_pairs
    jaccard_join._block_pairs = lambda *a, **k: compared.append(pairs(*a, **k)) or compared[-1]
    try:
        got = {r.doc_id: r[2:] for r in jaccard_join.jaccard_components(df, log_cells=16, block=5).collect()}
    finally:
        jaccard_join._block_pairs = pairs
    assert got == {k: (3, 1) if k in (3, 500) else (k, 0) for k, _ in rows}
    # Of 25 blocks, a text meets its own and those of its neighbours.
    assert compared[0].count() <= 4 * len(rows)


def test_branches_that_cannot_reach_the_bound_are_left():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 60, n)).astype(np.uint64) for n in (12, 30, 45, 70, 90) for _ in range(12)]
    sizes = np.array([len(s) for s in sets])
    every = np.arange(len(sets))
    found = {(int(a), int(b)) for a, near in jaccard_join.tree_links(sets, sizes, every, every, 60) for b in near}
    assert found == {(a, b) for a in every for b in every
                     if 100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b]))}


def _surrogates(spark, texts: list[str], key: str = "k") -> list[str]:
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pii.with_surrogates(df, key).orderBy("doc_id").collect()]


def test_names_are_replaced_wherever_they_occur(spark):
    # Made-up people.
    got = _surrogates(spark, ["Mrs. Jane Doe left. Jane Doe's car, DOE said; Doe-Smith and Doesn't stay. Mrs. Doe came.",
                              "Mr. John Doe and Mr. Peter Doe-Smith.", "Jane Doe is not known here. My name is Ann.",
                              "Госпожа Анна Иванова пришла. Анна ушла.", "Κυρία Μαρία Παππά, Παππά"])
    words = re.fullmatch(r"Mrs\. (\w+) (\w+) left\. (\w+) (\w+)'s car, ([A-Z]+) said; Doe-Smith and Doesn't stay\. Mrs\. (\w+) came\.", got[0])
    first, last = words[1], words[2]
    assert words.groups()[2:] == (first, last, last.upper(), last) and first.endswith("na") and not {first, last} & {"Jane", "Doe"}
    men = re.fullmatch(r"Mr\. (\w+) (\w+) and Mr\. (\w+) (\w+)\.", got[1])
    assert men[2] == last and len({*men.groups(), first}) == 5 and men[1].endswith("n") and not men[1].endswith("na")
    assert re.fullmatch(r"Jane Doe is not known here\. My name is (?!Ann\b)\w+\.", got[2])
    russian = re.fullmatch(r"Госпожа ([а-яА-Я]+) ([а-яА-Я]+) пришла\. ([а-яА-Я]+) ушла\.", got[3])
    assert russian[1] == russian[3] != "Анна"
    greek = re.fullmatch(r"Κυρία ([Α-Ωα-ω]+) ([Α-Ωα-ω]+), ([Α-Ωα-ω]+)", got[4])
    assert greek[2] == greek[3] != "Παππά"


def test_surrogates_keep_script_and_check_digits(spark):
    def check_sum(number: str) -> int:
        digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
        return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10

    # Made-up cards: the first two are valid, the third is not.
    cards = ["4111 1111 1111 1111", "378282246310005", "4111-1111-1111-1112"]
    made = _surrogates(spark, [*cards, "анна@почта.рф"])
    for old, new in zip(cards, made):
        assert new != old and new[0] == old[0] and check_sum(new) == check_sum(old)
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
    assert re.fullmatch(r"[а-я]{4}@[а-я]{5}\.example\.org", made[3])
    assert _surrogates(spark, cards, "another key") != made[:3]
    with pytest.raises(ValueError, match="secret key"):
        _surrogates(spark, cards, "")


def test_pipeline_stages_accept_odd_and_empty_tables(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(5)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 5
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).isEmpty(), name


def test_each_pipeline_stage_removes_what_it_is_for(spark, tmp_path):
    """Made-up documents: good and junk ones, copies, and one that holds a benchmark passage."""
    rng = random.Random(9)

    def prose(words: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words)) + "."

    texts = {k: prose(60) for k in range(160)}
    junk = {k: "!! ".join(prose(40).upper().split()) for k in range(200, 300)}
    passage = prose(30)
    texts[160] = f"{prose(20)} {passage} {prose(20)}"
    copies = {161: texts[0], 162: texts[1].replace(" a", " A"), 163: texts[2] + " more", 164: " ".join(texts[3].split()[:55])}
    rows = [(k, t, "en", f"s{k % 3}", len(t)) for k, t in (texts | junk | copies).items()]
    rows += [(400, None, None, None, None), (401, "", "en", "s0", 0)]
    root, docs = str(tmp_path), spark.createDataFrame(rows, SCHEMA)
    labelled = [(k, int(k < 200), 0) for k in [*range(40, 120), *range(200, 260)]]
    spark.createDataFrame(labelled, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    stages, ids = dict(corpus_pipeline.STAGES), lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    every = {r[0] for r in rows}

    kept = stages["quality"](spark, docs, root)
    assert ids(kept) == every - set(junk) and kept.columns == docs.columns
    kept = stages["near_copies"](spark, docs, root)
    gone = every - ids(kept)
    assert len(gone) == 4 and all(len({a, b} & gone) == 1 for a, b in ((0, 161), (1, 162), (2, 163), (3, 164)))
    assert ids(stages["benchmark_leaks"](spark, docs, root)) == every - {160}
    mixed = Counter(r.doc_id for r in stages["source_mix"](spark, docs, root).collect())
    assert max(mixed.values()) == 2 and not {400, 401} & set(mixed)
    words = {s: sum(len((t or "").split()) * mixed[k] for k, t, _, own, _ in rows if own == s) for s in ("s0", "s1", "s2")}
    target = mixing.targets([sum(len((t or "").split()) for _, t, _, own, _ in rows if own == s) for s in words])
    assert all(words[s] == pytest.approx(t, rel=0.1) for s, t in zip(words, target))
    shards = stages["shards"](spark, docs, root)
    assert ids(shards) == every and {"shard", "slot"} <= set(shards.columns)
