"""Mixing, language identification, page text, fingerprints, transcripts and the pipeline on small rows."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlens.llm import fingerprints, language, main_text, mixing, transcripts


def test_targets_share_the_whole_by_weight():
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == [187.5, 75, 37.5]
    assert mixing.targets([10, 100, 190], [5, 2, 1]) == [30, 180, 90]
    assert mixing.targets([], []) == [] and mixing.targets([0, 0], [5, 2]) == [0, 0]


def test_draws_use_up_the_quotas_and_permutations_are_whole():
    quotas = np.array([50, 7, 0, 1000])
    draws = [mixing.shard_draws(quotas, shard, 9, 3) for shard in range(9)]
    assert (sum(own for _, own in draws) == quotas).all()
    assert all((draws[i][0] + draws[i][1] == draws[i + 1][0]).all() for i in range(8))
    for size in (1, 2, 3, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 5)) == list(range(size))


def test_large_mixes_are_drawn_at_random_too():
    quotas = np.array([2 * 10**9, 0, 400, 10**9])
    draws = np.array([mixing.shard_draws(quotas, 0, 2, seed)[1] for seed in range(200)])
    assert (draws.sum(axis=1) == quotas.sum() // 2).all() and (draws <= quotas).all() and (draws >= 0).all()
    for source, spread in ((0, (10**9 / 6) ** 0.5), (2, 10), (3, (10**9 / 6) ** 0.5)):
        assert abs(draws[:, source].mean() - quotas[source] / 2) < spread / 2
        assert 0.8 < draws[:, source].std() / spread < 1.2
    rest = [mixing.shard_draws(quotas, 1, 2, seed)[1] for seed in range(200)]
    assert (draws + rest == quotas).all()


def test_mix_meets_its_targets_and_repeats_itself(spark):
    draw = random.Random(4)
    rows = [(i, "w " * draw.choice([0, 1, 50, 400]), draw.choice(["a", "a", "a", "b", None])) for i in range(600)]
    rows += [(900, None, "b"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized, mixed = mixing.mix(docs, (5, 2, 1))
    found = mixing.taken_words(sized, mixed).collect()
    assert sorted(r.doc_id for r in found) == sorted({r[0] for r in rows})
    taken = Counter()
    for row in found:
        assert row.taken <= 3 * row["size"]
        taken[row.source] += row.taken
    for row in found:
        assert abs(taken[row.source] - row.target) <= 3 * mixing.BLOCK_WORDS
    again = mixing.taken_words(*mixing.mix(docs.repartition(7), (5, 2, 1)))
    assert {(r.doc_id, r.taken) for r in again.collect()} == {(r.doc_id, r.taken) for r in found}
    texts = mixing.mixed_documents(docs.dropDuplicates(["doc_id"]), mixed)
    assert {r.doc_id: len(r.text.split()) for r in texts.collect()} == {r.doc_id: r.taken for r in found if r.taken}


def test_mix_of_an_empty_table(spark):
    assert mixing.taken_words(*mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string"), (1,))).count() == 0


def test_language_is_found_on_texts_not_seen(spark):
    # Made-up languages: words from different syllables.
    draw = random.Random(6)
    syllables = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ein", "urg", "eit", "olt"], "cc": ["éa", "çon", "ou", "trê", "vi"]}

    def text(name):
        return " ".join("".join(draw.choice(syllables[name]) for _ in range(draw.randrange(1, 4))) for _ in range(40))

    rows = [(i, text(name), name) for i, name in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", "aa"), (902, text("aa"), None)], "doc_id int, text string, lang string")
    found = language.identify(docs, language.fit(docs.where("doc_id % 2 = 0"))).collect()
    for row in found:
        assert row.language == {900: "und", 901: "und", 902: "aa"}.get(row.doc_id, row.lang)
        assert 0 <= row.score <= 1
    assert {r.language for r in language.identify(docs, {}).collect()} == {"und"}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We store things on your device and want you to know all about it, at length.</div>
<article><h1>A &amp; B</h1><p>First   paragraph,
which is long enough to be the text of a page.<br>Same block.<p>Next.<script>x("</p>")</script></article>
<section id="comments"><p>Reader: I disagree with every single word of this long article.</p></section><footer>&copy; N</footer></body></html>"""


def test_main_text_is_the_whole_article(spark):
    want = "A & B\n\nFirst paragraph, which is long enough to be the text of a page. Same block.\n\nNext."
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p>Only this"), (5, "plain &lt;text&gt;"), (6, "<nav>Menu</nav>")]
    found = main_text.extract(spark.createDataFrame(rows, "page_id int, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: want, 2: "", 3: "", 4: "Only this", 5: "plain <text>", 6: ""}


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-sidebar", "post comments-open", "overflow-hidden"])
def test_a_layout_named_after_its_parts_is_kept(name):
    body = "<h1>Title</h1><p>A first paragraph that is long enough to be the text of a page.</p><p>Short.</p>"
    beside = '<div class="sidebar"><article>Another page</article></div>'
    comments = f'<div id="comments"><p>{"I disagree with all of it. " * 20}</p></div>'
    want = "Title\n\nA first paragraph that is long enough to be the text of a page.\n\nShort."
    assert main_text.main_text(f'<div class="{name}"><article>{body}</article>{beside}</div>{comments}') == want
    assert main_text.main_text(f'<main><article class="{name}">{body}</article>{comments}</main>') == want
    assert main_text.main_text(f'<div class="{name}">{body}<div class="share">Share this</div></div>') == want


LONG = "A sentence that is long enough to be taken for the text of a page, and then some more of it. " * 3


@pytest.mark.parametrize("page, want", [
    (f"<form action='/'><input type=hidden value=x><div><h1>Title</h1><p>{LONG}</p></div><button>Send</button></form>", f"Title\n\n{LONG.strip()}"),
    (f"<article><p>{LONG}</p></article><form><label>Your name</label><p>{LONG}</p></form>", LONG.strip()),
    (f"<article><p>{LONG}<ul><li class=share>Share<li>One<li>Two</ul><p>End.</article>", f"{LONG.strip()}\n\nOne\n\nTwo\n\nEnd."),
    (f"<article><table><tr><td class=ad>Buy<td>One<tr><td>Two</table><dl><dt class=promo>Offer<dd>Three</dl><p>{LONG}</article>", f"One\n\nTwo\n\nThree\n\n{LONG.strip()}"),
    (f"<article><p>{LONG}</p><div class='search results'>Found it</div></article>", f"{LONG.strip()}\n\nFound it"),
    (f"<article><p>{LONG}</p></article><div><p>{LONG}All rights reserved.</p></div>", LONG.strip()),
    (f"<div>Home</div><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div>Imprint</div>", f"{LONG.strip()}\n\nShort.\n\n{LONG.strip()}"),
])
def test_pages_as_servers_and_authors_write_them(page, want):
    assert main_text.main_text(page) == want
    assert main_text.main_text(f"<html><head><title>T</title></head><body>{page}</body></html>") == want


def test_very_long_and_deep_pages_are_read_whole():
    assert main_text.main_text("<article>" + "<p>word " * 50_000 + "</article>").count("word") == 50_000
    assert main_text.main_text("<div>" * 5000 + LONG) == LONG.strip()


def test_short_paragraphs_between_long_ones_stay_without_an_article():
    long = "A paragraph that is long enough to be taken for the text of a page, and then some more of it. " * 3
    parts = ["Title", long, long, *[f"Short {i}." for i in range(9)], long, "End."]
    page = "<div><div>Home</div><div>About</div></div><div>" + "".join(f"<div><div>{part}</div></div>" for part in parts) + "</div><div>Imprint</div>"
    assert main_text.main_text(f"<body>{page}</body>") == "\n\n".join(part.strip() for part in parts)


def test_fingerprints_show_where_texts_differ(spark):
    draw = random.Random(7)
    lines = [" ".join(f"w{draw.randrange(900)}" for _ in range(30)) for _ in range(12)]
    changed = [*lines[:5], lines[5] + " more", *lines[6:]]
    old, new = (fingerprints.fingerprint_of("\n".join(x)) for x in (lines, changed))
    assert fingerprints.changed_paragraphs(old, new) == [5]
    assert 0.9 < fingerprints.likeness_of(old, new) < 1 == fingerprints.likeness_of(old, old)
    assert fingerprints.likeness_of(old, fingerprints.fingerprint_of("something else altogether")) == 0
    table = spark.createDataFrame([(None,), ("",), ("a",), ("a",), ("a ",)], "text string")
    found = [r.fingerprint for r in fingerprints.fingerprint(table).collect()]
    assert found[0] == found[1] and found[2] == found[3] and len(set(found)) == 3


def test_speakers_are_recovered(spark):
    # Made-up chats in two ways of marking speakers.
    draw, rows = random.Random(8), []
    for i in range(80):
        marks, lines = (("User: ", "Bot: "), ("[user] ", "[bot] "))[i % 2], []
        for turn in range(6):
            role, text = ("user", "How does it work?") if turn % 2 == 0 else ("bot", f"Like this:\nstep {draw.randrange(9)}\nand so on.")
            for k, line in enumerate(text.split("\n")):
                lines.append({"text": marks[turn % 2] * (k == 0) + line, "role": role, "opens": k == 0})
        rows.append((i, "\n".join(x["text"] for x in lines), lines))
    chats = spark.createDataFrame(rows, "id int, text string, lines array<struct<text:string,role:string,opens:boolean>>")
    model = transcripts.fit(chats.where("id < 40"))
    more = spark.createDataFrame([(900, None, None), (901, " \n", None)], chats.schema)
    for row in transcripts.parse(chats.where("id >= 40").union(more), model).collect():
        assert [t.role for t in row.turns] == (["user", "bot"] * 3 if row.id < 900 else [])
        assert row.chat.startswith("<|user|>\nHow does it work?\n<|bot|>\nLike this:\nstep") or row.id >= 900
    untaught = transcripts.fit(chats.where(F.lit(False)))
    assert untaught.turns("User: one\ntwo\n\nBot: three") == [{"role": "", "text": "User: one\ntwo\n\nBot: three"}]
    assert transcripts.parse(chats.where(F.lit(False)), untaught).count() == 0


def test_viterbi_finds_the_likeliest_of_all_paths():
    draw = np.random.default_rng(5)
    states = [("a", True), ("a", False), ("b", True)]
    markers, shapes = ({k: draw.normal(size=3) for k in kinds} for kinds in (("", "?", "x", "y"), ("blank", "question", "long", "short")))
    model = transcripts.SpeakerModel(states, draw.normal(size=3), draw.normal(size=(3, 3)), markers, shapes)
    for _ in range(50):
        lines = [str(draw.choice(["x: hello", "y: why?", "", "z: so", "plain"])) for _ in range(6)]
        seen = [markers.get(transcripts._marker(x)[0], markers["?"]) + shapes[transcripts._shape(x)] for x in lines]

        def score(path):
            return model.first[path[0]] + sum(model.moves[a, b] for a, b in zip(path, path[1:])) + sum(s[k] for s, k in zip(seen, path))

        assert np.isclose(score(model.path(lines)), max(map(score, product(range(3), repeat=6))))


def test_texts_without_a_letter_have_no_language(spark):
    docs = spark.createDataFrame([(t, "x") for t in ("½ ²", "③", "12 + 3", "", None, "ab", "é")], "text string, Language string")
    found = language.identify(docs, {"aa": b"abab", "bb": b"cdcd"})
    assert [r.language != "und" for r in found.collect()] == [False] * 5 + [True] * 2
    assert language.fit(docs.where("false"), label="Language") == {} and language.identify(docs.where("false"), {}).count() == 0


def test_pipeline_stages_hand_on_documents(spark, tmp_path):
    draw = random.Random(9)
    prose = [" ".join(f"{draw.choice('bcdfgl')}{draw.choice('aeiou')}{draw.choice('nrst')}{draw.randrange(99)}" for _ in range(80)) + "." for _ in range(30)]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(prose)]
    rows += [(100 + i, t, "en", "s0", len(t)) for i, t in enumerate(prose[:5])] + [(200, None, None, None, None), (201, "too short", None, None, 9)]
    rows.append((202, prose[0][::-1].replace(".", "") + " write to me@x.example", "en", "s1", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    ids = [set(range(30)) | set(range(100, 105)) | {202}, set(range(30)) | {202}, set(range(30)) | {202}]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = out.checkpoint()
        if number < 3:
            assert {r.doc_id for r in docs.collect()} == ids[number]
    assert not docs.where("text LIKE '%me@x.example%'").count()
    encoded = corpus_pipeline.encode(spark, docs, str(tmp_path))
    assert encoded.where("n_tokens > 0").count() == docs.count()
    assert corpus_pipeline.clean(spark, docs.where(F.lit(False)), str(tmp_path)).count() == 0
