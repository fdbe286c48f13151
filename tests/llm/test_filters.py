"""Quality rules, near copies and personal data against plain statements of their rules."""

import math
import random
import re
import time
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

from postlens.llm import disclosure, near_copies, quality
from postlens.llm.columns import running

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed)


def test_quality_measures(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choice(["a", "b", " ", " ", "\n", "#", "é😀", "\t", "\xa0"]) for _ in range(draw.randrange(200))) for _ in range(500)]
    texts += [None, "", "\n\n", "a " * 5, "a " * 6, "word " * 9000]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, Kept int")
    found = quality.assess(table)
    assert [c.lower() for c in found.columns].count("kept") == 1
    for row in found.collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert got == _measures(texts[row.doc_id]), row.text
        assert not (row.kept and row.base_failed)


def test_lines_go_before_documents(spark):
    prose = "The river rose in the night and by morning it had reached the lower gardens."
    cases = {
        prose: (True, prose),
        f"{prose}\nHome | News | Sport | Weather | Travel | Contact |\nIt fell by noon.": (True, f"{prose}\nIt fell by noon."),
        " ".join(f"{w}***" for w in prose.split()): (False, ""),
        prose.upper(): (False, ""),
        f"{prose}\nSign in to read more\nAccept all cookies": (True, prose),
        f"{prose}\nThe court found that the privacy policy was unclear.": (True, f"{prose}\nThe court found that the privacy policy was unclear."),
        f"{prose}\n| town | level |\n|---|---|\n| Ulm | 3 |": (True, f"{prose}\n| town | level |\n|---|---|\n| Ulm | 3 |"),
        f"A heading\n\n{prose}\n- an item": (True, f"A heading\n\n{prose}\n- an item"),
    }
    table = spark.createDataFrame([(text,) for text in cases], "text string")
    assert {r.text: (r.kept, r.cleaned) for r in quality.assess(table).collect()} == cases


def _groups(rows, n, percent):
    sets, found = {}, {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
        found[doc_id] = doc_id
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and found[a] != found[b]:
                low, high = sorted((found[a], found[b]))
                found = {k: low if v == high else v for k, v in found.items()}
    return {k: (len(sets[k]), v) for k, v in found.items()}


def test_near_copies_are_exactly_the_linked_documents(spark):
    draw = random.Random(5)
    bases = [[draw.choice("abcdefgh") * 2 + draw.choice("abcdefgh") for _ in range(size)] for size in (1, 2, 5, 12, 30, 60, 150, 150)]
    rows = [(1000, None), (1001, ""), (1002, "\n ")]
    for i in range(260):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3])):
            words[draw.randrange(len(words))] = draw.choice("abcdefgh") * 3
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(table, 3, 90).collect()}
    assert found == _groups(rows, 3, 90)


def test_short_near_copies_share_as_many_keys_as_asked_for():
    draw, classes = np.random.default_rng(1), near_copies.SizeClasses(80)
    for _ in range(5000):
        longer = np.unique(draw.integers(1 << 64, size=12, dtype=np.uint64))
        found = [near_copies.group_keys(row, classes) for row in (longer, np.sort(draw.choice(longer, 10, replace=False)))]
        assert len(np.intersect1d(found[0][0], found[1][0])) >= max(least for _, least in found)


def test_linked_rows_share_as_many_first_ngrams_as_asked_for():
    draw = np.random.default_rng(2)
    for _ in range(5000):
        size = int(draw.integers(1, 200))
        longer = np.unique(draw.integers(1 << 64, size=size, dtype=np.uint64))
        shorter = np.sort(draw.choice(longer, -(-80 * size // 100), replace=False))
        found = [near_copies.first_grams(row, 80) for row in (longer, shorter)]
        assert len(np.intersect1d(found[0][0], found[1][0])) >= max(least for _, least in found)


def test_a_chain_of_near_copies_is_linked_in_one_block():
    draw = np.random.default_rng(3)
    row, rows = draw.integers(1 << 63, size=100, dtype=np.uint64), []
    for _ in range(300):
        row = row.copy()
        row[draw.integers(0, 100, 9)] = draw.integers(1 << 63, size=9, dtype=np.uint64)
        rows.append(np.unique(row))
    rows.append(np.unique(draw.integers(1 << 63, size=100, dtype=np.uint64)))
    links = near_copies.block_links(np.arange(301), [rows[i] for i in draw.permutation(301)], 80)
    assert len(links) == 299


def test_rows_without_an_id_join_no_group(spark):
    rows = [(None, "one two three four five six"), (3, "one two three four five six"), (None, None), (4, "other words")]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (3, 3), (4, 4)]


def test_rows_with_only_stock_phrases_in_common_stay_out_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_GRAMS", 1000)
    tables, store = {}, near_copies.stored
    monkeypatch.setattr(near_copies, "stored", lambda table, name: tables.setdefault(name, []).append(store(table, name)) or tables[name][-1])
    # Made-up texts: three quarters of each are the same passage; the last is the first with another end.
    stock = " ".join(f"stock{i}" for i in range(150))
    rows = [(i, f"{stock} " + " ".join(f"own{i}-{j}" for j in range(50))) for i in range(40)]
    rows.append((40, rows[0][1] + " end"))
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 40 for i in range(41)}
    assert {r.doc_id for r in tables["chosen"][-1].collect()} == {0, 40}


def test_near_copies_of_an_empty_table(spark):
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_clusters_meet_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_GRAMS", 300)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words[:i], "x", *words[i + 1 :]])) for i in range(50)] + [(99, " ".join(words))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in near_copies.near_copies(table, 3, 90).collect()} == {0}


def test_a_large_group_of_near_copies_grows_by_its_rows_alone(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_GRAMS", 2000)
    tables, store = {}, near_copies.stored
    monkeypatch.setattr(near_copies, "stored", lambda table, name: tables.setdefault(name, []).append(store(table, name)) or tables[name][-1])
    # Made-up texts: one letter with a word changed in each copy, and one with its end changed that links to few of them.
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words[: i % 100], f"new{i}", *words[i % 100 + 1 :]])) for i in range(300)]
    rows.append((300, " ".join([*words[:91], *(f"end{i}" for i in range(9))])))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(table, 3, 80).collect()}
    assert found == _groups(rows, 3, 80)
    assert tables["rarest"][0].count() <= len(rows)
    assert tables["chosen"][-1].count() < len(rows) / 10


def test_large_clusters_are_exactly_the_linked_documents(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_GRAMS", 400)
    draw = random.Random(8)
    bases = [[f"w{draw.randrange(40)}" for _ in range(60)] for _ in range(2)]
    rows = []
    for i in range(150):
        words = list(bases[i % 2])
        for _ in range(draw.randrange(6)):
            words[draw.randrange(len(words))] = f"w{draw.randrange(40)}"
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(table, 3, 80).collect()}
    assert found == _groups(rows, 3, 80)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(c) for c in match[0] if c.isdigit()]
            checksum = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            holds = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                "card": 13 <= len(digits) <= 19 and checksum % 10 == 0, "phone": 9 <= len(digits) <= 15,
            }
            if holds[kind]:
                found.append((kind, match.start(), match.end()))
    return found


def test_personal_data_by_pattern(spark):
    # Made-up numbers and addresses.
    parts = ["a", "b.c", "@", "x.y", "1", "22", "255", ".", "+", "-", " ", "4539 1488 0343 6467", "4111111111111111", "(", "😀", "+49 30 1234567",
             "1.2.3.4", "me@x.org", "_"]
    draw = random.Random(2)
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(1500)] + [None, "", "1" * 5000, "a" * 5000]
    table = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = table.select("doc_id", "text", disclosure._spans(F.col("text")).alias("found"))
    for row in found.collect():
        assert [tuple(s)[:3] for s in row.found] == _spans(row.text), row.text


def test_terms_that_reveal_an_entity_go_with_it(spark):
    # A made-up person whose name comes with the address in ever new surroundings; copies of one text prove nothing.
    rows = [(i, f"w{i} x{i} y{i} Quimby <jq@corp.example> z{i} u{i} v{i} t{i} s{i}") for i in range(12)]
    rows += [(100 + i, "Notice by Example Works, write to info@works.example for the terms.") for i in range(12)]
    rows += [(200 + i, f"nothing here {i}") for i in range(400)] + [(999, None)]
    found = {r.doc_id: r for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[3].sanitised == "w3 x3 y3 [TERM] <[EMAIL]> z3 u3 v3 t3 s3"
    assert found[103].sanitised == "Notice by Example Works, write to [EMAIL] for the terms."
    assert found[999].sanitised is None and found[999].spans == []
    assert len(found) == len(rows)


def test_revealing_terms_go_from_documents_without_the_entity(spark):
    # A made-up person whose name also stands in texts without the address.
    rows = [(i, f"w{i} x{i} y{i} Quimby <jq@corp.example> z{i} u{i} v{i} t{i} s{i}") for i in range(12)]
    rows += [(900, "Ask Quimby, please."), (None, "Or (quimby) again.")] + [(200 + i, f"nothing here {i}") for i in range(400)]
    found = {r.doc_id: r for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[900].sanitised == "Ask [TERM], please."
    assert found[None].sanitised == "Or ([TERM]) again."
    assert found[207].sanitised == "nothing here 7" and len(found) == len(rows)


def test_terms_far_from_the_entity_reveal_it(spark):
    # Made-up people: one named at the start of a long signature, one at the top of letters that end with the address.
    def filler(i, n):
        return " ".join(f"w{i}x{k}" for k in range(n))

    rows = [(i, f"{filler(i, 30)}\nHuberta, Head of Sales, Example Works, Vienna office: sales.head@works.example") for i in range(8)]
    rows += [(100 + i, f"From Quimby\n\n{filler(100 + i, 60)}\n\n{filler(200 + i, 60)}\n\n+49 30 1234567") for i in range(8)]
    rows += [(1000 + i, f"From the Head of Sales, Example Works, Vienna office {i}") for i in range(400)]
    found = {r.doc_id: r for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[3].sanitised == f"{filler(3, 30)}\n[TERM], Head of Sales, Example Works, Vienna office: [EMAIL]"
    assert found[103].sanitised == f"From [TERM]\n\n{filler(103, 60)}\n\n{filler(203, 60)}\n\n[PHONE]"
    assert found[1007].sanitised == rows[23][1]


def test_copies_neither_hide_nor_make_revealing_terms(spark):
    # A made-up person in ten letters, one of them copied often, and a notice whose near copies differ in a word each.
    def words(i, n):
        return [f"w{i}x{k}" for k in range(n)]

    rows = [(i, " ".join([*words(i, 40), "Quimby jq@corp.example"])) for i in range(10)]
    rows += [(100 + i, rows[0][1]) for i in range(300)]
    notice = [*words(99, 60), "info@works.example", *words(98, 60)]
    rows += [(1000 + i, " ".join([*notice[: 3 * i], f"new{i}", *notice[3 * i + 1 :]])) for i in range(20)]
    rows += [(2000 + i, f"nothing here {i}") for i in range(400)]
    found = {r.doc_id: r for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in (0, 7, 250):
        assert found[i].sanitised == " ".join([*words(i if i < 10 else 0, 40), "[TERM] [EMAIL]"])
    assert {s.kind for i in range(20) for s in found[1000 + i].spans} == {"email"}


def test_a_text_with_very_many_addresses_takes_seconds(spark):
    # Made-up addresses, one of them among letters outside ASCII.
    text = "ü " + " ".join(f"a{i}@b.example" for i in range(100_000))
    began = time.time()
    found = disclosure.sanitise(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.sanitised == "ü" + " [EMAIL]" * 100_000
    assert [text[s.start : s.end] for s in found.spans] == text.split(" ")[1:]
    assert time.time() - began < 60


def test_running_totals_cross_blocks(spark):
    for n in (0, 1, 255, 256, 257, 1000):
        numbers = [(i * 7919) % 1000 for i in range(n)]
        row = spark.createDataFrame([(numbers,)], "x array<int>").select(running("x", lambda a, b: a + b), running("x", F.greatest)).first()
        assert list(row) == [list(accumulate(numbers)), list(accumulate(numbers, max))]


def test_disclosure_is_the_share_of_the_entitys_information(spark):
    # Made-up letters: names stand beside addresses in some texts, and alone in others.
    draw = random.Random(11)
    texts = set()
    for i in range(300):
        words = [f"w{draw.randrange(10**6)}" for _ in range(30)]
        who = draw.randrange(6)
        if draw.random() < 0.3:
            words += [f"p{who}@corp.example", draw.choice([f"name{who}", f"name{who}", "name0", "Li"])]
        elif draw.random() < 0.2:
            words += [f"name{who}"]
        texts.add(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = disclosure.revealing_terms(docs, disclosure.entities(docs).checkpoint())
    sets = [set(text.lower().split()) for text in texts]
    want = []
    for entity in {w for s in sets for w in s if "@" in w}:
        for term in set.union(*(s for s in sets if entity in s)):
            both, held, told = (sum(x <= s for s in sets) for x in ({entity, term}, {entity}, {term}))
            if both >= 3 and held >= 3:
                share = math.log(both * len(sets) / (held * told)) / math.log(len(sets) / held)
                want += [(term, round(share, 6))] * (share >= disclosure.LEAST_DISCLOSED)
    assert sorted((r.term, round(r.disclosed, 6)) for r in terms.collect()) == sorted(want)
