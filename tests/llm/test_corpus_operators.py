"""Corpus operators against brute-force results on small made-up tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mercantile.llm import decontaminate, disguise, language_id, line_dedup, mixing, ngram_join, pii, quality_rules, substring_dedup, toxicity, warc
from mercantile.llm.components import connected_components, first_meetings, open_pairs
from mercantile.llm.storage import materialize, new_folder

SCHEMA = "doc_id long, text string, lang string, source string, score string, n long"
WORDS = "river stone cloud paper window garden silver mountain candle orange bridge forest table yellow winter summer".split()


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies, a NULL, blank and very long text, repeated rows and NULL ids."""
    rng = random.Random(7)
    texts = [_prose(rng, rng.randint(1, 200)) for _ in range(40)]
    texts += texts[:5] + [t.replace("river", "lake", 1) for t in texts[5:15]]
    texts += [None, "", " \n\t", "one", _prose(rng, 30_000), "a b " * 500]
    table = [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", None]), "old", 1) for i, t in enumerate(texts)]
    return [*table, table[3], (None, texts[20], "en", "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, rows, empty):
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in quality_rules.apply_quality_rules(docs).collect())
    expected = Counter()
    for doc_id, text, *_ in rows:
        w = _words(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
        expected[doc_id, len(w), sum(map(len, w)), len(covered)] += 1
    assert found == expected
    assert quality_rules.apply_quality_rules(empty).isEmpty()


def test_mix_meets_targets_and_repeats(docs, rows, empty):
    mix = [tuple(r) for r in mixing.mix_sources(docs).collect()]
    assert Counter(mix) == Counter(tuple(r) for r in mixing.mix_sources(docs).collect())
    assert len(mix) == len(rows)
    assert all(taken <= 2 * size for _, _, size, _, _, _, taken in mix)
    targets = {source: target for _, source, _, _, target, _, _ in mix}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size for _, _, size, *_ in mix))
    for source, target in targets.items():
        own = [r for r in mix if r[1] == source]
        assert abs(sum(r[6] for r in own) - target) <= max(r[2] for r in own)
    assert mixing.mix_sources(empty).isEmpty()


def test_similar_documents_equal_brute_force(docs, rows, empty):
    sets = []
    for _, text, *_ in rows:
        w = [x.lower() for x in _words(text)]
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = Counter()
    for i, (doc_id, *_) in enumerate(rows):
        ids = [rows[k][0] for k in range(len(rows)) if group[k] == group[i] and rows[k][0] is not None]
        expected[doc_id, len(sets[i]), min(ids)] += 1
    assert Counter(tuple(r) for r in ngram_join.similar_documents(docs, size=4, percent=85).collect()) == expected
    assert ngram_join.similar_documents(empty).isEmpty()


def test_long_chains_form_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert Counter(r.component for r in connected_components(links).collect()) == {0: 41, 100: 2}


def test_repeated_strings_equal_brute_force(docs, rows, empty):
    texts = [(text or "").encode() for _, text, *_ in rows]
    seen = Counter(t[i : i + 100] for t in texts for i in range(len(t) - 99))
    expected = Counter()
    for (doc_id, *_), text in zip(rows, texts, strict=True):
        covered = bytearray(len(text))
        for i in range(len(text) - 99):
            if seen[text[i : i + 100]] > 1:
                covered[i : i + 100] = b"\1" * 100
        spans = len(re.findall(b"\1+", bytes(covered)))
        expected[doc_id, len(text), sum(covered), spans, bytes(c for c, gone in zip(text, covered, strict=True) if not gone)] += 1
    found = substring_dedup.remove_repeats(docs, length=100).collect()
    assert Counter((*r[:4], bytes(r.kept)) for r in found) == expected
    assert substring_dedup.remove_repeats(empty).isEmpty()


def test_suffix_order_is_byte_order():
    rng = random.Random(1)
    for _ in range(200):
        texts = list({b"".join(rng.choice([b"ab", b"a", b"bbbbb", b"abababab"]) for _ in range(rng.randint(0, 25))) for _ in range(20)})
        assert [texts[i] for i in substring_dedup.deep_shallow_order(texts, 0, 3)] == sorted(texts)


def test_near_lines_leave_one_occurrence(spark, empty):
    line = "the old bridge over the silver river was closed again during the long winter months because of heavy snow"
    table = [(1, line), (2, line.upper() + "!"), (3, f"short\n{line}\n\nshort"), (4, None), (5, ""), (None, "another line with quite different words")]
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.dedup_lines(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert found == {1: (line, 0), 2: ("", 1), 3: ("short\n\nshort", 1), 4: (None, 0), 5: ("", 0), None: (table[-1][1], 0)}
    assert line_dedup.dedup_lines(empty).isEmpty()


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_stored_steps_leave_no_shuffle_files(spark):
    def shuffle_files():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (blocks.apply(i).getName() for i in range(blocks.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    stored = materialize(spark.range(5000).groupBy((F.col("id") % 700).alias("key")).count(), "counts")
    assert shuffle_files() <= before
    assert stored.count() == 700


def test_line_steps_leave_no_tables_behind(spark):
    docs = spark.createDataFrame([(i, f"the same seven words stand in line {i % 3}") for i in range(9)], "doc_id long, text string")
    folder = Path(new_folder(spark, "any").removeprefix("file:")).parent
    before = set(folder.glob("*")) if folder.exists() else set()
    assert line_dedup.repeated_lines(docs).count() == 8
    kinds = {path.name.rsplit("-", 1)[0] for path in set(folder.glob("*")) - before}
    assert "line-sketches" in kinds
    assert not kinds & {"line-draws", "line-pairs", "line-wanted", "line-texts"}


def test_most_lines_at_the_limit_are_found(spark):
    """Made-up lines of 5 to 150 words, each with a copy that has up to a fifth of its words changed, added or left out."""
    rng = random.Random(11)
    table, near = [], set()
    for i in range(300):
        line = [f"{rng.choice(WORDS)}{rng.randint(0, 50)}" for _ in range(rng.choice([5, 6, 8, 10, 15, 20, 40, 100, 150]))]
        copy = list(line)
        for k in range(rng.randint(1, len(line) // 5)):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([[f"new{k}"], [f"new{k}"], [], [copy[at], f"new{k}"]])
        table += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(copy))]
        if len(copy) >= 5 and 100 * _edits(line, copy) <= 20 * max(len(line), len(copy)):
            near.add(2 * i + 1)
    found = {r.doc_id for r in line_dedup.dedup_lines(spark.createDataFrame(table, "doc_id long, text string")).where("n_removed > 0").collect()}
    assert len(near) > 250
    assert found <= near
    assert len(found) >= 0.9 * len(near), f"{len(found)} of {len(near)}"


def test_benchmark_passages_are_found_when_edited(spark, docs, empty):
    rng = random.Random(5)
    items = [(i, _prose(rng, 40)) for i in range(20)] + [(98, None), (99, "two words")]
    # Made-up leaks: every other passage has one word changed.
    leaks = [(i, f"{_prose(rng, 50)}\n{' '.join(['changed' if i % 2 and k == 20 else w for k, w in enumerate(t.split())])} {_prose(rng, 50)}") for i, t in items[:20]]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(leaks, "doc_id long, text string"), items)
    assert len({(r.doc_id, r.item_id) for r in found.collect()} & {(i, i) for i in range(20)}) >= 18
    assert decontaminate.contaminated(docs, items).isEmpty()
    assert decontaminate.contaminated(docs, empty.selectExpr("doc_id item_id", "text")).isEmpty()


def test_benchmark_passages_are_found_between_wide_blanks(spark):
    item = "which river runs through the old town before it meets the northern sea"
    spaced = "first comes a long report\n" * 2000 + item.replace(" ", " \n\t" * 30) + " and more"
    docs = spark.createDataFrame([(1, spaced), (2, spaced[:9000])], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.contaminated(docs, items).collect()] == [(1, 7, 1.0)]


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(3)
    other = "fluss stein wolke papier fenster garten silber berg kerze brücke wald tisch gelb".split()
    table = [(i, _prose(rng, 30) if i % 2 else " ".join(rng.choices(other, k=30)), "en" if i % 2 else "de") for i in range(80)]
    docs = spark.createDataFrame([*table, (100, None, "en"), (101, "12 !", "de")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, docs.where("doc_id < 60")).collect()}
    assert found == {i: lang for i, _, lang in table} | {100: "und", 101: "und"}
    assert {r.lang_pred for r in language_id.identify_languages(docs, empty).collect()} == {"und"}


def test_more_languages_than_one_filter_word_holds(spark):
    """70 made-up languages, each with words of its own."""
    rng = random.Random(5)
    own = {f"l{k:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for k in range(70)}
    table = [(i, " ".join(rng.choices(list(own.values())[i % 70], k=25)), f"l{i % 70:02}") for i in range(280)]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, docs.where("doc_id < 210")).collect()}
    assert found == {i: lang for i, _, lang in table}


def test_disguised_insults_score_like_plain_ones(spark, empty):
    rng = random.Random(2)
    # Made-up training texts; "blockhead" stands for an insult.
    train = [(_prose(rng, 40) + (" blockhead" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    tests = [(1, "you blockhead"), (2, "you bl0ckh3ad"), (3, "you b l o c k h e a d"), (4, "a silver river"), (5, None), (6, "")]
    docs = spark.createDataFrame([*tests, (9, _prose(rng, 2000) + " blockhead " * 20)], "doc_id long, text string")
    training = spark.createDataFrame(train, "text string, toxic int")
    found = {r.doc_id: r.score > 0.5 for r in toxicity.score_toxicity(docs, training).collect()}
    assert found == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False, 9: True}
    assert {r.score for r in toxicity.score_toxicity(docs, training.where("toxic = 0")).collect()} == {0.0}


def test_corpus_decides_between_single_and_double_letters():
    counter = disguise.GramCounter()
    reader = disguise.Reader(disguise.letter_costs(counter.count("the fool and the clown kill time at school with an idiot " * 40)))
    words = {"f00l": "fool", "k1ll": "kill", "cl0000wn": "clown", "s-c-h-0-0-l": "school", "id1" + "o" * 60 + "t": "idiot"}
    assert {word: reader.plain(word)[-1] for word in words} == words
    assert reader.plain("school,") == ("school",)


def test_personal_data_spans(spark, empty):
    # Made-up addresses, numbers and secrets.
    text = "é mail a.b@c.example.com, 10.0.0.256 10.0.0.1 card 4111-1111-1111-1111 or +1 (555) 010-9999 password=ab12cd34ef56ab78"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "9" * 50_000), (4, "a@" * 20_000)], "doc_id long, text string")
    found = {r.doc_id: [(text[s.start : s.stop], s.kind) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert found[1][:4] == [
        ("a.b@c.example.com", "email"), ("10.0.0.1", "ip"), ("4111-1111-1111-1111", "card"), ("+1 (555) 010-9999", "phone"),
    ]
    assert found[2] == found[3] == found[4] == []
    assert pii.find_personal_data(empty).isEmpty()


def test_archives_round_trip(spark):
    big = "x" * (17 << 20)
    pages = [(1, "http://a", "<p>é"), (2, "http://b", "<p>é"), (3, None, None), (4, "u\r\nv", ""), (5, "c", big)]
    folder = new_folder(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(spark, folder).collect()}
    assert found == {
        "1": (5, "response", None), "2": (5, "revisit", "1"), "3": (0, "response", None), "4": (0, "revisit", "3"), "5": (len(big), "response", None),
    }


def test_items_sharing_many_tokens_meet_once(spark, monkeypatch):
    rng = random.Random(3)
    held = {item: sorted(rng.sample(range(15), 13)) for item in range(40)}
    component = {item: 0 if item < 15 else item for item in held}
    size = {item: 10 + item % 4 for item in held}
    tokens = spark.createDataFrame([(t, i) for i, ts in held.items() for t in ts], "token long, item long")
    items = spark.createDataFrame([(i, component[i], size[i], i % 8) for i in held], "item long, component long, n int, bits_0 long")
    joined = []

    def counted(*args):
        joined.append(first_meetings(*args).count())
        return first_meetings(*args)

    monkeypatch.setattr("mercantile.llm.components.first_meetings", counted)
    found = {tuple(r) for r in open_pairs(tokens, items, 80, lambda n_a, n_b: F.lit(1)).collect()}
    expected = {
        (a, b) for a in held for b in held
        if a < b and component[a] != component[b] and set(held[a]) & set(held[b])
        and 100 * min(size[a], size[b]) >= 80 * max(size[a], size[b]) and (a % 8 ^ b % 8).bit_count() <= 1
    }
    assert found == expected
    assert joined == [len(expected)]
