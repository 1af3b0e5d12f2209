"""Corpus operators against brute force, round trips and known answers, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import (
    archives, byte_pairs, class_model, decontamination, main_text, near_duplicates, personal_data, quality_classifier,
    quality_rules, repeated_passages,
)

SCHEMA = "doc_id long, text string, id string, word string, start int"
ODD = [None, "", "   \n\t ", "one", "é漢🙂 ß", "a b c"]


def _sentences(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(400)]
    return [" ".join(draw.choices(vocabulary, k=draw.randint(60, 140))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list:
    base = _sentences(1, 24)
    changed = base[0].split()
    changed[20] = "changed"
    shared = base[5][:260]
    return [*base, base[0], base[0].upper(), " ".join(changed), base[7][:100] + shared + base[8][:90], *ODD, *ODD,
            "stop " * 300, "x" * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Also holds columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5).cache()


def test_links_equal_brute_force(docs, texts):
    def grams(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    sets = list(map(grams, texts))
    want = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = {r["doc_id"]: r for r in near_duplicates.similar_documents(docs).collect()}
    assert [got[i]["n_links"] for i in range(len(texts))] == want
    assert got[24]["class_id"] == got[25]["class_id"] == got[26]["class_id"] == 0


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.999, 160)
    assert bands * rows <= 160 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_repeated_strings_go_and_the_first_stays(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[k:k + 200] for b in data for k in range(len(b) - 199))
    for keep_first in (False, True):
        got = {r["doc_id"]: r for r in repeated_passages.remove_repeats(docs, keep_first=keep_first).collect()}
        earlier: set[bytes] = set()
        for i, b in enumerate(data):
            gone = [False] * len(b)
            for k in range(len(b) - 199):
                string = b[k:k + 200]
                if (string in earlier) if keep_first else seen[string] > 1:
                    gone[k:k + 200] = [True] * 200
                earlier.add(string)
            kept = bytes(c for c, g in zip(b, gone) if not g)
            assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest(), (keep_first, i)
            assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(b), sum(gone))


def test_encoding_equals_the_reference_library_and_decodes(docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_pairs.read_ranks(path)
    known = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.encode_documents(docs, path).collect():
        text = texts[row["doc_id"]] or ""
        assert row["tokens"] == known.encode_ordinary(text)
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_an_edit_equals_encoding_anew():
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder, draw = byte_pairs.Encoder(ranks), random.Random(3)
    data, ends = b"", []
    for _ in range(60):
        start = draw.randint(0, len(data))
        stop = draw.randint(start, min(len(data), start + 3))
        data, ends = encoder.edit(data, ends, start, stop, bytes(draw.choices(b"therain", k=draw.randint(0, 6))))
        anew: list[bytes] = []
        encoder.extend(data, anew)
        assert ends == anew


def test_passages_with_replaced_words_are_found(spark):
    items = _sentences(9, 6)
    spoilt = items[2].split()[:40]
    spoilt[7] = spoilt[19] = spoilt[31] = "other"
    rows = [(0, "before " + items[0] + " after"), (1, " ".join(spoilt)), (2, _sentences(10, 1)[0]), (3, None), (4, "so it is")]
    benchmark = spark.createDataFrame([*enumerate(items), (6, "so it is"), (7, None)], "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 0), (1, 2), (4, 6)}


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    item = _sentences(11, 1)[0]
    spark.createDataFrame([(0, "yes"), (1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(0, "oh yes it is"), (1, "before " + item)], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [0]


def test_personal_data_spans_and_masking(spark):
    # Addresses and numbers made up for the test.
    rows = [(0, "é write to a.b@mail.example.com, or +1 (555) 555-0100."), (1, "host 10.0.0.256 or 10.0.0.25"),
            (2, "card 4111 1111 1111 1111 and 4111 1111 1111 1112"), (3, None), (4, "1" * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    spans = {r["doc_id"]: [tuple(s) for s in r["seeds"]] for r in found.collect()}
    assert spans[0] == [(11, 31, 0), (36, 53, 3)] and spans[1] == [(19, 28, 1)] and spans[2] == [(5, 24, 2)]
    masked = dict(personal_data.redact(docs, found).collect())
    assert masked[0] == "é write to <email>, or <phone>." and masked[3] is None and masked[4] == rows[4][1]


def test_trusted_patterns_find_unseen_identifiers(spark):
    # Numbers made up for the test; the last one lacks the country code that the strict pattern asks for.
    rows = [(i, f"please call +1 (555) 555-{i:04d} today") for i in range(40)] + [(99, "please call (555) 555-7777 today")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    row = found.where("doc_id = 99").first()
    assert row["seeds"] == [] and [tuple(s) for s in row["spans"]] == [(12, 26, 3)]


def test_identifiers_of_plain_digits_are_found_and_failed_ones_are_not(spark):
    # Numbers made up for the test; the second has the form of a card and fails its check, the third is part of a hash.
    rows = [(i, f"please call +1 555-555-{i:04d} today") for i in range(40)] + [
        (97, "please call 555-123-4567 today"), (98, "please call 4111 1111 111-1112 today"), (99, "please call ab555-123-4567 today")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found.where("doc_id > 90").collect()}
    assert spans.get(97) == [(12, 24, 3)] and not spans.get(98) and not spans.get(99)


def test_found_identifiers_lead_to_further_contexts(spark):
    # Numbers made up for the test: few have a country code, and "fax" is only followed by numbers known from "call".
    rows = [f"please call +1 555-555-{i:04d} today" for i in range(10)]
    rows += [f"please call 555-123-{i:04d} today" for i in range(60)] + [f"or fax 555-123-{i:04d} today" for i in range(30)]
    rows += ["or fax 555-999-0000 today", "on 2020-10-12 at noon", "about 555-444-3333 of them"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found.collect()}
    assert all(spans[i] == [(12, 24, 3)] for i in range(10, 70)) and spans[100] == [(7, 19, 3)] and not spans[101]


def test_quality_counts_and_verdict(docs, texts, spark):
    ratios = quality_rules.fit_log_ratios(docs, spark.range(0, 20).withColumnRenamed("id", "doc_id"))
    for row in quality_rules.judge(docs, ratios).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_every_trusted_document_counts(spark):
    docs = spark.range(20_500).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id") % 900).alias("text"))
    assert set(quality_rules.fit_log_ratios(docs, docs)) == {0.0}


def test_classifier_separates_held_out_rows(spark):
    good = _sentences(21, 120)
    rows = [(i, t if i % 2 else re.sub(r"(\w+)", r"\1##", t), i % 2) for i, t in enumerate(good)]
    table = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, quality int")
    model = quality_classifier.fit(table, table.where("doc_id < 80"), "quality")
    scored = quality_classifier.score(table, model).join(table, "doc_id").where("doc_id >= 80").collect()
    assert all((r["score"] > 0.5) == bool(r["quality"]) for r in scored if r["quality"] is not None)
    assert len(scored) == 41 and all(0 <= r["score"] <= 1 for r in scored)


def test_class_model_is_a_distribution_and_beats_word_frequencies(spark):
    draw = random.Random(5)
    nouns, verbs = [f"n{i}" for i in range(30)], [f"v{i}" for i in range(30)]
    rows = [(i, " ".join(w for _ in range(40) for w in (draw.choice(nouns), draw.choice(verbs)))) for i in range(60)]
    out = class_model.score_documents(spark.createDataFrame([*rows, (60, None)], "doc_id long, text string"), F.col("doc_id") % 5 != 1)
    scored = out.collect()
    held = [r for r in scored if not r["training"]]
    assert len(scored) == 61 and held and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert {r["n_tokens"] for r in scored} == {81, 1}


def test_rare_words_get_classes_from_their_neighbours(spark):
    draw = random.Random(6)
    nouns, verbs = [f"n{i}" for i in range(1500)], [f"v{i}" for i in range(1500)]
    rows = [(i, " ".join(w for _ in range(50) for w in (draw.choice(nouns), draw.choice(verbs)))) for i in range(600)]
    out = class_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 1)
    held = out.where("not training").agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert held > 0.2  # knowing which half of the words comes next is worth at most log10(2), about 0.3


def test_main_text_leaves_furniture_out():
    # A page made up for the test.
    page = """<header>Site</header><nav><a href=/>Home</a></nav><div class="post"><h1>Title</h1><p>First, with a
      comma &amp; more.<p>Second <b>bold</b><br>line</div><div id="comments"><p>Nice, nice, very nice indeed</p></div>
      <aside>Other</aside><script>if (a < b) "</p>"</script><footer>End"""
    assert main_text.extract(page) == "Title\nFirst, with a comma & more.\nSecond bold line"
    assert main_text.extract("") == "" and main_text.extract("<p>cut <a hre") == "cut"


def test_main_text_survives_names_of_furniture_around_it():
    # Pages made up for the test.
    article = "<h1>Title</h1><p>First, with a comma.</p><p>Second line</p>"
    comments = "<div id=comments>" + "<div class=comment><p>Nice, nice, nice</p></div>" * 9 + "</div>"
    for around in ('<div class="content has-sidebar">', '<div class="post social">', '<article class="post share">'):
        for page in (article, f"{article}{comments}"):
            assert main_text.extract(f"<div class=cookies>We use them</div>{around}{page}") == "Title\nFirst, with a comma.\nSecond line"
    assert main_text.extract("<div class=cookies>We use them</div>") == ""


def test_main_text_keeps_every_part_of_an_article():
    # A page made up for the test; one section outweighs all others together.
    long = "Many words, one after another, and on, and on, and on"
    parts = "<header><h1>Title</h1></header><section><p>Short</p></section><section>{}</section><div><ul><li>Item</ul></div>"
    page = parts.format(f"<p>{long}</p>" * 9) + "<div><table><tr><td>Cell</table></div><div><p><a href=/>Elsewhere</a></p></div>"
    want = "\n".join(["Title", "Short", *[long] * 9, "Item", "Cell"])
    for tag in ("article", "main"):
        assert main_text.extract(f"<div><p>Before</div><{tag}>{page}</{tag}><div><p>After</div>") == want
    assert main_text.extract(f"<main><header><h1>Title</h1></header><article><p>{long}</article></main>") == f"Title\n{long}"


def test_main_text_on_common_layouts():
    # Pages made up for the test.
    long = "<p>" + "Many words, one after another, and on. " * 20 + "</p>"
    line = ("Many words, one after another, and on. " * 20).strip()
    within_form = f"<form action=/x><div><h1>Title</h1><p>Short</p>{long}</div><input name=a></form><form><label>Search</label></form>"
    sections = f"<body><div id=wrap><div>Slogan</div><div id=text><div><h1>Title</h1></div><section><p>Short</p></section><section>{long}{long}</section></div></div>"
    apart = f'<div class=post><div class="entry-header"><h1>Title</h1></div><div class=entry-content><p>Short</p>{long}</div></div>'
    assert main_text.extract(within_form) == f"Title\nShort\n{line}"
    assert main_text.extract(sections) == f"Title\nShort\n{line}\n{line}"
    assert main_text.extract(apart) == f"Title\nShort\n{line}"
    assert main_text.extract(f"<article>{apart}</article>") == f"Title\nShort\n{line}"
    assert main_text.extract("<p title=don't>First</p><p>It's second</p>") == "First\nIt's second"
    comments = "<section id=comments>" + "<article><p>Nice, nice, very nice, and long, indeed</p></article>" * 9 + "</section>"
    assert main_text.extract(f"<article><h1>Title</h1><p>Short one.</p></article>{comments}") == "Title\nShort one."


def test_archives_convert_and_read_back(spark, tmp_path):
    # Captures made up for the test, one in each version of the format.
    def arc(version, line):
        fields = b"1 0 test\nA B\n" if version == 1 else b"2 0 test\nA B\n"
        bodies = [b"HTTP/1.1 200 OK\r\nX-Capture-Order: %d\r\n\r\n" % (k + version * 10) + body for k, body in enumerate((b"same", b"", b"own %d" % version))]
        return [b"filedesc://t 0 19970101 text/plain %d\n" % len(fields) + fields + b"\n",
                *(line % len(body) + body + b"\n" for body in bodies)]
    one = arc(1, b"http://a/ 192.0.2.1 199701010000 text/html %d\n")
    two = arc(2, b"http://b/ 192.0.2.1 19970101000000 text/html 200 - - 0 t.arc %d\n")
    parts = [(bytearray(b"".join(map(archives.member, part))),) for part in (one, two)]
    archives.write_archives(spark.createDataFrame(parts, "content binary"), f"{tmp_path}/arc")
    archives.convert_archives(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    rows = {int(r["http"]["x-capture-order"]): r for r in archives.list_warc(spark, f"{tmp_path}/warc").collect()}
    assert {k: r["record_type"] for k, r in rows.items()} == {
        10: "revisit", 11: "revisit", 12: "response", 20: "response", 21: "response", 22: "response"}
    assert rows[10]["refers_to"] == rows[20]["record_id"] and rows[20]["payload_digest"] == archives.digest(b"same")
    assert rows[12]["date"] == "1997-01-01T00:00:00Z" and rows[12]["uri"] == "http://a/"


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [near_duplicates.similar_documents(docs), repeated_passages.remove_repeats(docs),
               personal_data.find_personal_data(docs), decontamination.benchmark_overlaps(docs, items),
               quality_rules.judge(docs, quality_rules.fit_log_ratios(docs, labels)),
               quality_classifier.score(docs, quality_classifier.fit(docs, labels, "quality")),
               class_model.score_documents(docs, F.lit(True)),
               main_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize("length", [3, 8, 13, 200])
def test_suffix_order_finds_every_earlier_copy(length):
    draw = random.Random(length)
    parts = [bytes(draw.choices(b"ab", k=draw.randint(length, 3 * length))) for _ in range(5)]
    data = b"".join(draw.choice(parts)[draw.randint(0, 2):] for _ in range(12)) + b"a" * 2 * length
    starts = np.arange(len(data) - length + 1)
    later, earlier = repeated_passages._previous_factors(np.frombuffer(data, np.uint8), starts, length)
    strings = [data[k:k + length] for k in starts]
    assert set(later) == {k for k in starts if strings[k] in strings[:k]}
    assert {*later, *earlier} == {k for k in starts if strings.count(strings[k]) > 1}
