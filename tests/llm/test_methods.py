"""Operators without a brute-force version: held-out accuracy, planted cases, exact budgets and layouts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from decklens.llm import components, decontamination, grammar, html_text, jobs, language, mixing, quality_model
from decklens.llm.tables import held_out
from decklens.sources.tables import read_table


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (500, 500), (1, 0), (None, 3)]
    named = components.connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for node, component in named:
        groups.setdefault(component, set()).add(node)
    assert sorted(map(len, groups.values())) == [1, 41, 50]
    assert components.connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def test_mix_reaches_its_targets(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    rows = mixing.mix_sources(spark, docs.withColumn("size", F.lit("clash"))).toPandas()
    assert len(rows) == docs.count() and rows["copies"].between(0, 2).all() and (rows["taken"] == rows["copies"] * rows["size"]).all()
    sizes = rows.groupby("source", dropna=False)["size"].sum()
    names = sorted((s for s in sizes.index if isinstance(s, str)))
    weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate([*names, None])}
    size = {(s if isinstance(s, str) else None): int(n) for s, n in sizes.items()}
    full, total = {}, 1.5 * sum(size.values())
    while True:
        open_ = [s for s in size if s not in full]
        level = (total - sum(full.values())) / sum(weight[s] for s in open_)
        over = [s for s in open_ if weight[s] * level > 2 * size[s]]
        if not over:
            break
        full |= {s: 2 * size[s] for s in over}
    for source, part in rows.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        target = full.get(source, weight[source] * level)
        assert part["target"].iloc[0] == pytest.approx(target) and abs(part["taken"].sum() - target) <= part["size"].max()
    again = mixing.mix_sources(spark, docs.repartition(7)).toPandas()
    key = ["doc_id", "text", "copies"]
    assert sorted(map(str, rows[key].values.tolist())) == sorted(map(str, again[key].values.tolist()))
    assert mixing.mix_sources(spark, docs.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, medium_dir):
    named = jobs.document_languages(spark, medium_dir).join(read_table(spark, medium_dir, "documents").select("doc_id", "lang"), "doc_id")
    share = named.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 --- ²"), (4, "é"), (5, "the and of")], "doc_id long, text string")
    model = language.fit_languages(spark, read_table(spark, medium_dir, "documents"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(spark, odd, model).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3 and got[4][0] != "und" and got[5][0] == "en"
    assert language.identify_languages(spark, odd, language.fit_languages(spark, odd.withColumn("lang", F.lit(None)))).count() == 5


def test_texts_with_letters_stay_where_no_language_was_learned(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "123 --- ²"), (4, "é"), (5, "the and of")], "doc_id long, text string")
    assert sorted(r.doc_id for r in language.keep_identified(spark, docs, None).collect()) == [4, 5]


def test_context_tree_probabilities_add_up():
    import numpy as np

    model = language.build_model([("a", 0x20202061, 5), ("a", 0x20206162, 3), ("b", 0x20202062, 4), ("b", 0x61626163, 1)])
    sums = np.exp2(-model.bits.reshape(-1, model.symbols, 2).astype(float)).sum(axis=1)
    assert sums == pytest.approx(np.ones_like(sums), abs=1e-5)


def test_quality_of_held_out_documents(spark, medium_dir):
    scored = jobs.document_quality(spark, medium_dir).join(read_table(spark, medium_dir, "labels"), "doc_id").where("held_out")
    rows = scored.select("quality", "score").toPandas()
    good, bad = rows[rows.quality == 1].score, rows[rows.quality == 0].score
    assert (good.values[:, None] > bad.values[None, :]).mean() > 0.9 and (good >= 0.7).mean() > 0.95


def test_a_text_scores_the_same_in_pieces(monkeypatch):
    import numpy as np

    model = quality_model.train([b"good text here", b"%% ## %%"], [1, 0])
    text = np.frombuffer(b"some words, and then $$ again and again and again, to the end." * 9, np.uint8)
    whole = model.score(text)
    monkeypatch.setattr(quality_model, "PIECE", 64)
    assert model.score(text) == pytest.approx(whole) and 0 <= model.score(text[:0]) <= 1


def test_reparameterised_questions_are_found(spark):
    # Made-up questions.
    item = "A train leaves the station near Boston at 9 and travels 60 miles before Alice meets it again near Boston with her bags"
    texts = [
        "before that. " + item + " and after",
        item.replace("Boston", "Denver").replace("Alice", "Bob").replace("60 miles", "75 km").replace("9", "11"),
        item.replace("near Boston with", "near Denver with"),  # one name for two slots that were the same
        "A train leaves the station near Boston and nothing else of it follows here at all",
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    items = spark.createDataFrame([(70, item), (71, "too short"), (72, None), (73, "1 2 3 4 5 6 7 8 9 10 11 12")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in decontamination.find_contamination(spark, docs, items).collect()}
    assert found.keys() == {(0, 70), (1, 70), (4, 73)} and found[0, 70] == 0 and found[1, 70] >= 4
    left = decontamination.drop_contaminated(spark, docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 5, 6]
    assert decontamination.drop_contaminated(spark, docs, items.limit(0)).count() == 7


def test_copies_with_inserted_words_and_longer_names_are_found(spark):
    # Made-up questions.
    item = ("A baker in the old town sells bread to Tom every morning and keeps the coins in a jar until "
            "the jar weighs 5kg and then he walks with Tom over the bridge to the bank")
    texts = [item.replace("Tom", "Mary Ann"), item.replace("5kg", "5 kg"), item.replace("coins in", "coins safely in"),
             item.replace("Tom over", "Ben over")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.find_contamination(spark, docs, items).collect()) == [0, 1, 2]


def test_short_items_and_items_of_numbers_are_found_word_by_word(spark):
    # Made-up questions.
    items = ["Who wrote the odd song?", "7 miles 5 kg 3 hours 8 days 2 cm", "Divide 5 by 9", "Ask John Paul Smith where they keep 12 15 18"]
    texts = [f"He said {item} and left" for item in items] + ["who wrote the song", "7 miles 5 kg 3 hours 8 days 2 mm", "then ask Ann where they keep 3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_contamination(spark, docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (6, 3)]


def test_planted_benchmark_items_are_found(spark, medium_dir):
    docs, items = (read_table(spark, medium_dir, t) for t in ("documents", "benchmark"))
    texts = docs.select("doc_id", "text").collect()
    planted = {(d.doc_id, i.item_id) for i in items.collect() for d in texts if d.text and i.text in d.text}
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_copies(spark, medium_dir).collect()}
    assert planted and planted <= found and len(found - planted) <= 1


def test_automata_tell_formats_apart():
    import random

    rng = random.Random(3)
    # Made-up keys, none of them real.
    keys = ["ID-" + "".join(rng.choices("0123456789", k=12)) for _ in range(300)]
    automaton = grammar.Automaton(keys[:250])
    worst = max(map(automaton.bits, keys[250:]))
    assert len({t for moves in automaton.moves for t, _ in moves.values()}) > 3
    assert all(automaton.bits(s) > worst for s in ("hello-world-2024", "192.168.0.1", "IX-aaaaaaaaaaa1"))


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("a < b &amp; c", "a < b & c"), ("<p>one<p>two", "one\n\ntwo"), ("x<br>y<br><br>z", "x\ny\n\nz"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>end", "- a\n- b\n  1. c\n  2. d\n\nend"),
    ("<table><tr><th>Name<th>N<tr><td>kiwi pie<td>1</table>", "Name      N\nkiwi pie  1"), ("<table><td>1<td>2", "1  2"),
    ("<div hidden>no<p>no</div>yes<span style='display: none'>no</span><script>if (a<b) '</p>'</script>", "yes"),
    ("<pre>a\n  b</pre>c", "a\n  b\n\nc"), ("cut <b", "cut"), ("<!-- a --> b <!-- c", "b"), ("<b>" * 5000 + "deep", "deep"),
    ("<a title=it's>one</a> two <a title=it's>three</a>", "one two three"), ('<a href="x"">link</a> text', "link text"),
    ('<p title="the hidden garden">shown</p><p data-x="display:none">too</p>', "shown\n\ntoo"), ("<a href=>b</a> c", "b c"),
    ('<b title="a > b" HIDDEN>no</b><b style = "color:red;visibility:hidden">no</b><b class=hidden/>yes<b hidden=>no</b>', "yes"), ('a<b title="cut>b', "a"),
    ("<table><tr><td><ul><li>a" + "<b>" * 300 + "<li>b</ul><td>second" + "<b>" * 300 + "<td>third</table>", "- a  second  third\n- b"),
    ("<table><tr><td>" + "x" * 60 + "<td>1<tr><td>y<td>2</table>", "x" * 60 + "  1\ny" + " " * 61 + "2"),
    ("<table><tr><th colspan=2>name<th>age<tr><td>Ada<td>Byron<td>36</table>", "name        age\nAda  Byron  36"),
    ("<table><tr><td rowspan=2>both<td>1<tr><td>2<tr><td>one<td>3</table>", "both  1\n      2\none   3"),
    ("<table><tr><td rowspan=0>all<td colspan=99999>1<tr><td>2<td>3</table>", "all  1\n     2  3"),
    ("<table><tr><td colspan=2>a long heading<td>x<tr><td>1<td>2<td>3</table>", "a long heading  x\n1  2            3"),
    ("<p style='visibility:hidden'>no <b style='visibility:visible'>yes</b> no</p>end", "yes\n\nend"),
    ("<button>Go</button><textarea>a</textarea>b", "Go a b"),
    ("<title>t</title><nav>menu</nav>main<footer>foot</footer>", "menu\nmain\nfoot"),
])
def test_visible_text(html, text):
    assert html_text.visible_text(html) == text


def test_one_long_cell_does_not_widen_a_large_table():
    page = "<table>" + "<tr><td>k<td>v" * 3000 + "<tr><td>" + "long " * 20000 + "<td>v</table>"
    text = html_text.visible_text(page)
    assert len(text) < 12 * len(page) and text.startswith("k  v\nk  v\n") and text.count("long") == 20000


def test_held_out_is_the_quarter_by_checksum(spark):
    import zlib

    rows = spark.range(200).select("id", held_out(F.col("id"))).collect()
    assert all(flag == (zlib.crc32(str(i).encode()) % 4 == 2) for i, flag in rows)
    assert spark.range(1).select(held_out(F.lit(None).cast("long"))).first()[0] is False
