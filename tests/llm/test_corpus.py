"""Corpus operators against brute force on small made-up texts, odd rows included."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierwise.llm import (
    decontaminate,
    fmindex,
    linededup,
    mixing,
    neardup,
    nearest,
    pagetext,
    quality,
    repeats,
    sharding,
    textbytes,
    tokenfile,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdeéñ") for _ in range(pick.randint(2, 7))) for _ in range(n)]


LONG = " ".join(prose(1, 4000))
BASE = prose(2, 120)
NEAR = [*BASE[:60], "changed", *BASE[61:]]
# Made up: nulls, empty and blank texts, exact and near copies, a repeated row, a very long text.
TEXTS = [None, "", " \n\t", " ".join(BASE), " ".join(BASE), " ".join(NEAR), LONG, "x",
         "Intro.\n" + " ".join(BASE[20:80]) + "\nEnd.", *(" ".join(prose(s, 40)) for s in range(10, 30))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 4}", 1, "old", "old") for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, "no id here", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def low(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_mix_meets_targets(docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.size == len(re.findall("[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.copies <= 2 for r in rows)
    by_source = {r.source: r for r in rows}
    assert sum(r.target for r in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for source, one in by_source.items():
        own = [r for r in rows if r.source == source]
        assert one.target <= 2 * one.source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - one.target) <= max(r.size for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(3)).collect()))
    assert mixing.mix_sources(nothing).count() == 0


def test_curve_visits_neighbours_and_shards_are_even(docs, nothing):
    cells = sorted(((x, y, z) for x in range(4) for y in range(4) for z in range(4)),
                   key=lambda c: sharding.hilbert_index(c, 2))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(cells, cells[1:]))
    rows = sharding.shard_documents(docs, 4).collect()
    shards = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sum(map(len, shards.values())) == docs.count()
    assert all(v == list(range(len(v))) for v in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 2
    assert sharding.shard_documents(nothing, 4).count() == 0


def test_nearest_vectors_find_neighbours(spark):
    x = np.random.default_rng(0).standard_normal((900, 8)).round(3)
    x[5] = x[6]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, F.col("vec_id") % 100 == 5).collect()
    hits = 0
    for q in range(5, 900, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(900), distance))[:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(r.score == pytest.approx(distance[r.vec_id], abs=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 81
    assert nearest.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_classifier_separates_held_out_form(spark, docs):
    good, bad = [" ".join(prose(s, 60)) + "." for s in range(400)], ["!! ".join(prose(s, 60)).upper() for s in range(80)]
    every = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = every.select("doc_id", (F.col("doc_id") < 400).cast("int").alias("quality"))
    scorer = quality.fit_quality(every, labels)
    tested = quality.score_quality(every, scorer).filter(quality.held_out()).collect()
    assert sum((r.score >= quality.ACCEPTED) == (r.doc_id < 400) for r in tested) >= 0.95 * len(tested)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, scorer).collect())


def test_index_locates_every_occurrence():
    text = np.random.default_rng(1).integers(0, 4, 500)
    index = fmindex.FMIndex(text, 3)
    patterns = np.array([text[i: i + 4] for i in range(0, 100, 9) if text[i: i + 4].all()])
    pattern, place = index.locate(*index.ranges(patterns, np.full(len(patterns), 4)))
    expected = {(p, i) for p, own in enumerate(patterns) for i in range(497) if (text[i: i + 4] == own).all()}
    assert set(zip(pattern.tolist(), place.tolist())) == expected


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_benchmark_passages_are_found(spark, docs, nothing, block_bytes):
    items = [("a", " ".join(BASE[30:45])), ("b", "End"), ("c", ""), ("d", None), ("e", " ".join(prose(99, 12)))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        words = low(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i: i + 10]), set()).add(item)
    for r in decontaminate.find_overlaps(docs, benchmark, block_bytes=block_bytes).collect():
        words, hit, found = low(r.text), set(), set()
        for window, own in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i: i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= own
        assert (r.n_words, {i for a, b in r.hit_spans for i in range(a, b)}, r.hit_items) == (len(words), hit, sorted(found))
    assert decontaminate.find_overlaps(nothing, benchmark).count() == 0
    assert decontaminate.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_benchmark_items_without_an_id_are_searched(spark, docs):
    benchmark = spark.createDataFrame([(None, " ".join(BASE[30:45])), ("b", None)], "item_id string, text string")
    found = {r.doc_id: r for r in decontaminate.find_overlaps(docs, benchmark).collect()}
    assert (found[3].hit_spans, found[3].hit_items, found[6].hit_spans) == ([[30, 45]], [], [])
    assert not {3, 4, 5, 8} & {r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()}


def test_token_files_read_back(spark, docs, nothing, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    encoder = tokenfile.CachedEncoder(path)
    for text in [*filter(None, TEXTS), "It's foo's DON'T!! a\x1cb É ΟΔΟΣ x²!! <|endoftext|>there ___ 12.5%"]:
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
    index = tokenfile.write_token_files(docs, f"file:{tmp_path}/ids", path, 2)
    index.write.parquet(f"{tmp_path}/index")
    files = tokenfile.file_starts(spark.read.parquet(f"{tmp_path}/index"))
    rows = sorted(tokenfile.read_token_files(spark, files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    reader = tokenfile.Reader(files[0][0])
    assert reader.doc_id(0) is None
    assert reader.read(0).tolist() == [*whole.encode("no id here", add_special_tokens=False).ids, 2]
    assert tokenfile.write_token_files(nothing, f"file:{tmp_path}/none", path, 2).count() == 0


def check_repeats(docs):
    bodies = [(r.text or "").encode() for r in docs.collect()]
    seen = {}
    for body in bodies:
        for i in range(len(body) - 199):
            seen[body[i: i + 200]] = seen.get(body[i: i + 200], 0) + 1
    for r in repeats.find_repeats(docs).collect():
        body = (r.text or "").encode()
        expected = {j for i in range(len(body) - 199) if seen[body[i: i + 200]] > 1 for j in range(i, i + 200)}
        assert {i for a, b in r.repeats for i in range(a, b)} == expected


def test_repeats_match_brute_force(docs, nothing):
    check_repeats(docs)
    left = {r.doc_id: r.text for r in repeats.remove_repeats(docs).collect()}
    assert left[3] == "" and left[0] is None and left[6] == LONG
    assert repeats.find_repeats(nothing).count() == 0


def test_phrases_that_fill_texts_repeat(spark):
    # Made up: one phrase over and over, alone and between other words, and one run of a single character.
    phrase, shared = "so it goes on. ", " ".join(prose(40, 70))
    texts = [phrase * 60, phrase * 61, *(" ".join([*prose(s, 20), phrase * (s - 35), shared, *prose(s + 50, 20)])
                                         for s in range(41, 60)), "z" * 450, phrase * 13 + "once"]
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_common_passages_are_not_sorted_in_one_bucket(spark, monkeypatch):
    # Made up: one passage in many texts, each with other words around it.
    shared = " ".join(prose(40, 90))
    texts = [" ".join([*prose(s, 50), shared, *prose(s + 500, 50)]) for s in range(100, 160)]
    table = spark.createDataFrame(list(enumerate([*texts, "so it goes on. " * 40, *TEXTS[3:8]])), "doc_id long, text string")
    monkeypatch.setattr(repeats, "LEAD_BYTES", 5000)
    counted = []
    count = repeats._counted_spans
    monkeypatch.setattr(repeats, "_counted_spans", lambda blocks: counted.append(blocks.count()) or count(blocks))
    check_repeats(table)
    assert counted[0] > 60


def test_fuzzy_lines_keep_the_first(spark, nothing):
    line = " ".join(prose(5, 30))
    rows = [(1, f"{line}\n\nown words only"), (2, f"{line} more\n\nother things"), (3, f"{line}\n{line}"), (3, f"{line}\n{line}"),
            (4, None), (5, ""), (None, "own words")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.text) for r in linededup.drop_repeated_lines(table).collect() if r.text is not None)
    assert got == [("1", rows[0][1]), ("2", "\nother things"), ("3", ""), ("3", ""), ("5", ""), ("None", "own words")]
    assert linededup.drop_repeated_lines(nothing).count() == 0


def test_fuzzy_lines_compare_every_character(spark):
    # Made up: lines without spaces, of which some have a character put in or changed, and lines shorter than a shingle.
    pick = random.Random(7)
    lines = ["tiny", "tiny", "tiny."]
    for n in range(40):
        line = "".join(pick.choice("abcdefgh/,é文") for _ in range(120))
        at = pick.randrange(120)
        lines += [line, f"{line[:at]}#{line[at + n % 2:]}"]

    def shingles(line):
        return {line[i: i + 8] for i in range(max(1, len(line) - 7))}

    kept = []
    for line in lines:
        own = shingles(line)
        if all(len(own & shingles(k)) < 0.8 * len(own | shingles(k)) for k in kept):
            kept.append(line)
    assert len(kept) == 42
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [r.text for r in linededup.drop_repeated_lines(table).orderBy("doc_id").collect() if r.text] == kept


def test_lines_of_one_bucket_are_compared_by_their_marks_first(spark, monkeypatch):
    # Made up: lines of few words that all fall into one bucket, though only two of them are similar.
    pick = random.Random(5)
    lines = [" ".join(pick.choice(BASE) for _ in range(20)) for _ in range(60)]
    lines.append(lines[0] + "!")
    table = spark.createDataFrame([(line,) for line in lines], "line string").withColumn("line_id", F.xxhash64("line"))
    monkeypatch.setattr(linededup, "line_buckets", lambda rows: rows.select("line_id", F.lit(1).alias("bucket")))
    staged, stage = {}, linededup.stage
    monkeypatch.setattr(linededup, "stage", lambda df, name: staged.setdefault(name, stage(df, name)) if name == "line-texts" else stage(df, name))
    roots = {r.node: r.root for r in linededup.line_classes(table).collect()}
    ids = {r.line: r.line_id for r in table.collect()}
    assert roots[ids[lines[0]]] == roots[ids[lines[-1]]] and len(set(roots.values())) == 60
    marks = staged["line-texts"].select("line_id", "mark")
    pairs = marks.toDF("a", "mark_a").crossJoin(marks.toDF("b", "mark_b")).filter("a < b")
    assert pairs.filter(linededup.may_be_similar("mark_a", "mark_b", 0.8)).count() == 1


def test_lines_without_a_partner_are_not_written(spark, monkeypatch):
    staged, stage = [], linededup.stage
    monkeypatch.setattr(linededup, "stage", lambda df, name: staged.append(stage(df, name)) or staged[-1])
    table = spark.createDataFrame([(" ".join(prose(n, 20)),) for n in range(20, 40)], "line string")
    assert linededup.line_classes(table.withColumn("line_id", F.xxhash64("line"))).count() == 0
    assert sum(t.count() for t in staged) == 0


def test_near_duplicates_share_a_class(docs, nothing):
    rows = neardup.mark_near_duplicates(docs).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    assert classes[3] == classes[4] == classes[5] == 3 and classes[0] == classes[1] == 0
    assert all(classes[i] == i for i in (2, *range(6, len(TEXTS))))
    kept = sorted(r.doc_id for r in neardup.keep_one_of_each(docs).collect() if r.doc_id is not None)
    assert kept == [0, 2, 3, *range(6, len(TEXTS))]
    assert neardup.mark_near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("plain  words", "plain words"),
    ("<nav><a href='/x'>Menu</a></nav><article><h1>Title</h1><p><b>One &amp; two<br>three<p>Four\n five</article>"
     "<div class='comments'><p>Reader</p></div><footer>&copy; us</footer>", "Title\n\nOne & two three\n\nFour five"),
    ("<div class='ad'>Buy</div><div><p>Only block</div><script>var t='</p>';</script>", "Only block"),
])
def test_main_text(page, text):
    assert pagetext.main_text(page) == text


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body>{}", "<head><title>T</title>{}",
    "<body><form action='/'><input name=q>{}</form>", "<div class='content has-sidebar'>{}<div class='sidebar'>Side</div></div>",
    "<div class='has-sidebar'><div class='post category-social'>{}</div><div id='comments'><p>" + "Reader. " * 40 + "</div></div>",
    "{}<form><label>Your mail</label></form><div class='left-sidebar'>Side</div><div class='comments-area'>" + "Reader. " * 40 + "</div>",
])
def test_text_stays_in_marked_parts_that_hold_the_article(page):
    text = "Some words of the article, and then some more of them."
    for tag in ("article", "div"):
        assert pagetext.main_text(page.format(f"<{tag}><p>{text}</p><p>{text}</p></{tag}>")) == f"{text}\n\n{text}"


@pytest.mark.parametrize("name, kept", [("related-work", True), ("share-price", True), ("job-search", True), ("related", False),
                                        ("comments-area", False), ("related-work sidebar", False)])
def test_parts_named_for_their_topic_are_text(name, kept):
    text = "The price of a share fell again this week, and nobody in the trade could say why that was so."
    page = (f"<article><h1>Title</h1><p>{text}</p><p>{text}</p><section class='{name}'><h2>More</h2><p>{text}</p><p>{text}</p></section>"
            f"<div class='share-bar'>Share: <a href='/x'>here</a></div><ul class='related-posts'><li><a href='/y'>{text}</a></ul></article>")
    assert pagetext.main_text(page).split("\n\n") == ["Title", text, text, *["More", text, text] * kept]


@pytest.mark.parametrize("page", ["<article>{}</article>", "<main><div>{}</div></main>",
                                  "<div><ul><li><a href='/'>Home of the site</a></ul><div>{}</div></div>"])
def test_headings_and_all_sections_belong_to_the_article(page):
    words = [f"Paragraph {i} " + "of the text " * 15 + "ends." for i in range(9)]
    first, second = ("".join(f"<p>{w}</p>" for w in part) for part in (words[:5], words[5:]))
    html = (f"<h1>Title</h1><section><h2>One</h2><div>{first}</div></section>"
            f"<section><h2>Two</h2><div>{second}</div></section>")
    assert pagetext.main_text(page.format(html)).split("\n\n") == ["Title", "One", *words[:5], "Two", *words[5:]]


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Hi", "old"), (1, "u", "<p>Hi", "old"), (None, None, None, None)],
                                  "page_id long, url string, html string, text string")
    assert sorted(r.text for r in pagetext.extract_text(pages).collect()) == ["", "Hi", "Hi"]


# Names that the operators use for columns of their own.
HELPERS = ["epochs", "source_size", "copies", "key", "row", "document", "positions", "text_id", "spans", "found", "place", "score",
           "root", "n", "_size", "_tie", "_text", "_group"]


def test_extra_columns_may_have_any_name(spark, docs):
    wide = docs.withColumns({name: F.lit(f"own {name}") for name in HELPERS})
    benchmark = spark.createDataFrame([("a", " ".join(BASE[30:45]))], "item_id string, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    results = {
        "mix": (mixing.take_mix, {"source_size", "copies"}), "lines": (linededup.drop_repeated_lines, set()),
        "repeats": (repeats.find_repeats, set()), "kept": (repeats.remove_repeats, set()),
        "near": (neardup.keep_one_of_each, set()), "shards": (lambda d: sharding.shard_documents(d, 3), set()),
        "clean": (lambda d: decontaminate.remove_contaminated(d, benchmark), set()), "good": (lambda d: quality.keep_good(d, labels), {"score"}),
    }
    for name, (run, replaced) in results.items():
        found = run(wide).collect()
        assert found, name
        assert all(r[c] == f"own {c}" for r in found for c in HELPERS if c not in replaced), name


def test_classifier_without_anything_to_learn_from(spark, docs, nothing):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for known in (nothing, docs.filter("doc_id IS NULL"), docs.filter(quality.held_out())):
        scored = quality.score_quality(docs, quality.fit_quality(known, labels)).collect()
        assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert quality.score_quality(nothing, quality.fit_quality(docs, labels)).count() == 0


def test_equal_texts_share_a_place_on_the_curve(spark):
    rows = [(f"text {i // 4}", f"s{i % 4}", None if i % 3 else "en", i) for i in range(400)]
    table = spark.createDataFrame(rows, "text string, source string, lang string, size int")
    found = sharding.with_shared_place(table, "text", ["source", "lang"])
    assert found.columns == table.columns and found.count() == 400
    assert found.groupBy("text").agg(F.countDistinct(F.struct("source", "lang")).alias("n")).filter("n > 1").count() == 0
    sharded = sharding.shard_by_curve(found, ["source", "lang"], 8, [F.xxhash64("text"), F.col("size")])
    parted = sharded.groupBy("text").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count()
    assert parted <= 7


def test_special_tokens_in_any_case(tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, encoder, pick = Tokenizer.from_file(path), tokenfile.CachedEncoder(path), random.Random(3)
    added = [t.content for t in whole.get_added_tokens_decoder().values()]
    for _ in range(200):
        parts = [pick.choice([*added, "<|", "|>", "Word", "word's", " ", "  ", "\n", "x1"]) for _ in range(pick.randint(1, 12))]
        text = "".join(pick.choice([str, str.upper, str.lower, str.title])(p) for p in parts)
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_word_hashes_are_the_same_in_every_run():
    column = pa.array(TEXTS)
    seen = {}
    for size in (10, 1 << 20):
        for part in textbytes.texts_of(column, size):
            words = textbytes.words_of(part)
            for a, b, h in zip(words.start, words.end, words.hash):
                assert seen.setdefault(part.data[a:b].tobytes().lower(), h) == h
    assert set(seen) == {w.encode() for t in TEXTS for w in low(t)} and len(set(seen.values())) == len(seen)
