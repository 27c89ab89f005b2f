"""Corpus operators against brute-force versions on small rows with odd ones among them."""

import os
import random
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hourwise.llm import byte_pairs, language_model, near_duplicates, neighbours, packing, passages, quality, repeats, secrets, sentence_pieces, shards, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _rows():
    """Made-up texts: random words with copies, near copies, a shared passage and odd rows."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage = text(60)
    rows = [(i, text(draw.randint(12, 120)), "en", "a", "x") for i in range(60)]
    rows += [(100 + i, f"{text(20)}\n{passage} {text(9)}", "en", "b", "x") for i in range(6)]
    long = text(150).split(" ")
    rows += [(200 + i, " ".join([*long[: 10 * i], f"new{i}", *long[10 * i + 1 :]]), "de", "b", "x") for i in range(6)]
    rows += [(300, rows[0][1], "en", "a", "x"), (301, rows[0][1], "en", "a", "x"), (301, rows[0][1], "en", "a", "x")]
    rows += [(400, None, None, None, None), (401, "", "en", "a", "x"), (402, " \n\t ", "en", "a", "x"), (None, text(30), "en", None, None), (403, "ab " * 400, "en", "a", "x"), (404, "a" * 5000, "en", "a", "x")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


def test_repeated_passages(docs):
    rows = [(i, WORD.findall(text or "")) for i, text, *_ in _rows()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = Counter()
    for number, w in rows:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[number, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)] += 1
    found = passages.remove_repeated_passages(docs)
    assert found.columns == [*docs.columns, "n_removed"]  # a column of the same name is replaced
    assert Counter(tuple(x) for x in found.select("doc_id", "text", "n_words", "n_removed").collect()) == want


def test_repeated_strings(docs):
    rows = sorted((10**9 if i is None else i, (text or "").encode()) for i, text, *_ in _rows())
    seen, want = set(), Counter()
    for number, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(text[i : i + 100])
        want[number, bytes(x for x, y in zip(text, gone) if not y), len(re.findall(b"\1+", gone))] += 1
    found = repeats.remove_repeated_strings(docs).select(F.coalesce("doc_id", F.lit(10**9)), "kept", "n_spans").collect()
    assert Counter((a, bytes(b), c) for a, b, c in found) == want


def test_cut_characters_go_where_repeats_are_cut(spark):
    long = " ".join(str(i) for i in range(60))
    texts = [(1, f"first \u00e4{long}"), (2, f"second \u0124{long}"), (3, "alone \u0124"), (4, None)]  # both letters end with the same byte
    found = corpus_pipeline.cut_repeated_strings(spark, spark.createDataFrame(texts, "doc_id long, text string"), "")
    assert {r.doc_id: r.text for r in found.collect()} == dict(texts) | {2: "second "}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "ArrowEvalPython" not in plan  # one Python process for each task


def test_near_duplicates(docs):
    rows = [(i, WORD.findall((text or "").lower())) for i, text, *_ in _rows()]
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                group = [group[j] if x == group[i] else x for x in group]
    least = defaultdict(list)
    for x, (number, _) in zip(group, rows):
        least[x] += [number] if number is not None else []
    want = Counter((n, len(s), min(least[x], default=None), n == min(least[x], default=None)) for x, (n, _), s in zip(group, rows, sets))
    assert Counter(tuple(x) for x in near_duplicates.near_duplicates(docs, 3, 85).collect()) == want


def test_pairs_at_the_least_similarity_are_all_linked(spark):
    # made-up pairs that share 40 of 50 words
    pair = lambda i: [" ".join([*(f"w{i}x{j}" for j in range(40)), *(f"{own}{i}x{j}" for j in range(5))]) for own in "ab"]
    rows = [(2 * i + k, text) for i in range(4000) for k, text in enumerate(pair(i))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80)
    assert found.where("kept").count() == 4000


def test_shingles_of_any_number_of_texts():
    texts = pa.array([None if i == 4500 else f"a{i} b c d" for i in range(5000)])
    shingles, first = near_duplicates.shingle_sets(texts, 3)
    assert np.diff(first).tolist() == [0 if i == 4500 else 2 for i in range(5000)]
    for i in (0, 999, 1000, 4096, 4999):
        assert shingles[first[i] : first[i + 1]].tolist() == near_duplicates.shingle_sets(texts.slice(i, 1), 3)[0].tolist()


def test_blocks_asked_about_by_many_are_compared_in_turns(spark, monkeypatch):
    # made-up pages of one template: each has one near copy, and reaches into the surroundings of others
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "ASKING", 3)
    sizes, links = [], near_duplicates._links

    def counted(members, rows, *rest):
        sizes.extend(x["count"] for x in rows.groupBy("centre", "block").count().collect())
        return links(members, rows, *rest)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    page = lambda i, end: " ".join([*(f"t{j}" for j in range(70)), *(f"p{i}x{j}" for j in range(28)), end])
    rows = [(2 * i + k, page(i, end)) for i in range(60) for k, end in enumerate("ab")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80).collect()
    assert {x.doc_id: x.component_id for x in found} == {i: i - i % 2 for i in range(120)}
    assert 1 < max(sizes) < 15


def test_near_copies_are_removed_by_row_not_by_number(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")  # made-up texts
    rows = [(1, one), (2, f"{one} end"), (2, two), (None, f"{one} more"), (None, three), (None, f"{three} end")]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id or 0, x.text[0]) for x in kept) == [(0, "c"), (1, "a"), (2, "b")]


def test_shards_are_even_and_their_slots_have_no_gaps(docs):
    rows = shards.assign_shards(docs, 3).collect()
    assert len(rows) == len(_rows())
    for shard in range(3):
        own = [x for x in rows if x.shard == shard]
        assert sorted(x.slot for x in own) == list(range(len(own)))
        assert abs(3 * sum(x.size for x in own) / sum(x.size for x in rows) - 1) < 0.2


def test_quality_counts_and_outliers(spark):
    draw = random.Random(1)  # made-up sentences, and a few texts full of symbols
    text = lambda: " ".join("".join(draw.choices("aeiounrst", k=draw.randint(2, 8))) for _ in range(40))
    rows = [(i, text(), "en", "a") for i in range(300)] + [(1000 + i, text().replace(" ", "%% &&"), "en", "a") for i in range(5)] + [(2000, None, None, None)]
    counted = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {x.doc_id for x in quality.judge(counted).where("kept").collect()}
    assert kept == set(range(300))


def test_small_sources_are_judged_by_their_language_or_by_all_texts(spark):
    draw = random.Random(6)  # made-up sentences, and one text full of symbols in each small source
    text = lambda: " ".join("".join(draw.choices("aeiounrst", k=draw.randint(2, 8))) for _ in range(40))
    rows = [(i, text(), "en", "large") for i in range(200)]
    for number, (lang, source) in enumerate([("en", "small"), ("fi", "small"), (None, None)]):
        rows += [(1000 + 10 * number, text(), lang, source), (1001 + 10 * number, text().replace(" ", "%% &&"), lang, source)]
    counted = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    judged = quality.judge(counted)
    assert judged.where("distance is null").isEmpty()
    assert {x.doc_id for x in judged.where("not kept").collect()} == {1001, 1011, 1021}


def test_secrets_by_form_and_by_characters(spark):
    # Made-up credentials in four forms.
    draw = random.Random(2)
    key = lambda: "".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789", k=32))
    rows = [(i, f"token = '{key()}' then internationalisation and {'misunderstandings' * 2}") for i in range(60)]
    rows += [(100, f"é loose {key()} end"), (101, None), (102, "secret: abc and PassWord=abcdef"), (103, "AKIA" + "A1" * 8 + " " + "0f" * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {x.doc_id: [(y.kind, y.start, y.end) for y in x.secrets] for x in secrets.find_secrets(docs).collect()}
    assert found[100] == [("random", 8, 40)] and found[101] == []
    assert found[102] == [("assign", 16, 31)] and found[103] == [("access", 0, 20), ("hex", 21, 45)]
    assert all([y[0] for y in found[i]] == ["assign"] for i in range(60))
    masked = {x.doc_id: x.text for x in secrets.mask_secrets(docs).collect()}
    assert masked[100] == "é loose [secret] end" and masked[101] is None and masked[103] == "[secret] [secret]"


def test_language_model_beats_single_words_on_held_out_texts(spark):
    draw = random.Random(4)  # two made-up languages
    words = [["".join(draw.choices(x, k=4)) for _ in range(80)] for x in ("abcdef", "uvwxyz")]
    rows = [(i, " ".join(draw.choices(words[i % 2], k=400)), i % 5 == 0) for i in range(400)] + [(900, None, None)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    base, score = scored.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.92 * base
    assert scored.where("doc_id = 900").first().n_tokens == 1


def test_base_scores_and_known_tokens_equal_plain_counting(docs):
    rows = [(i, [x.lower() for x in WORD.findall(text or "")] + [None], (i or 0) % 3 == 1) for i, text, *_ in _rows()]
    seen = Counter(x for _, tokens, held_out in rows if not held_out for x in tokens)
    total = sum(seen.values())
    plain = lambda tokens: sum(np.log10((seen[x] + 0.5) / (total + 0.5 * (len(seen) + 1))) for x in tokens)
    want = sorted((i or -1, len(x), sum(seen[y] > 0 for y in x), total, round(plain(x), 6)) for i, x, _ in rows)
    found = language_model.score_texts(docs.withColumn("held_out", F.col("doc_id") % 3 == 1)).collect()
    assert sorted((x.doc_id or -1, x.n_tokens, x.n_known, x.train_tokens, round(x.base_score, 6)) for x in found) == want


def test_neighbours_are_found_in_tables_with_many_leaves(spark, monkeypatch):
    # with leaves of four vectors, this table has as many leaves as a much larger one
    monkeypatch.setattr(neighbours, "Forest", partial(neighbours.Forest, leaf=4))
    vectors = np.random.default_rng(8).normal(size=(10_000, 64))
    table = spark.createDataFrame([(i, x) for i, x in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 200 = 0"), 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = np.argsort(-(unit[::200] @ unit.T), axis=1)[:, 1:6]
    true = {(200 * i, int(x)) for i, row in enumerate(best) for x in row}
    assert len(true & {(x.query_id, x.vec_id) for x in found}) >= 0.9 * len(true)


def test_neighbours_are_exact_in_small_tables_and_skip_odd_vectors(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 1) for _ in range(8)]) for i in range(80)]
    rows += [(100 + i, rows[0][1]) for i in range(20)] + [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id in (0, 7, 200)"), 5).orderBy("query_id", "rank").collect()
    assert [x.vec_id for x in found if x.query_id == 0] == [100, 101, 102, 103, 104]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5
    best = sorted((-round(cosine(rows[7][1], v), 12), i) for i, v in rows[:100] if i != 7)[:5]
    assert [x.vec_id for x in found if x.query_id == 7] == [i for _, i in best]
    assert len(found) == 10


def test_added_tokens_in_texts_get_their_ids():
    import pyarrow as pa
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = "<|endoftext|>"
    texts = [f"one{end}two", "", f"{end}", f"a  {end}  b \n {end}{end}é", "plain text", f" {end} x", "<|endof", "text|>", None, "last "]
    ids, first = byte_pairs.encode(*words.text_bytes(pa.array(texts)), path)
    library = tokenizers.Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [library.encode(x or "", add_special_tokens=False).ids for x in texts]


def test_columns_of_any_name_stay_as_they_are(docs):
    names = ["_row", "_copy", "row", "doc", "copy", "mean", "inverse", "_source", "own", "_x", "x0", "_hex", "_assign", "_text", "group"]
    wide = docs.withColumns({x: F.concat_ws("/", F.lit(x), "doc_id", "source") for x in names})
    counted = quality.with_statistics(wide)
    want = {x.doc_id: x for x in wide.drop("text").collect()}
    for found in (near_duplicates.keep_first(wide), quality.judge(counted), secrets.find_secrets(wide), secrets.mask_secrets(wide)):
        rows = found.collect()
        assert rows and all(x[name] == want[x.doc_id][name] for x in rows for name in names)
    assert quality.judge(quality.judge(counted)).columns == quality.judge(counted).columns


def test_vectors_of_each_length_are_searched_and_of_any_size(spark):
    draw = random.Random(9)
    plain = [[draw.gauss(0, 1) for _ in range(4)] for _ in range(12)]
    scales = [1e-200, 1e200, 5e-310, 1.0]
    rows = [(i, [x * scales[i % 4] for x in v]) for i, v in enumerate(plain)] + [(100, [1.0, 2.0]), (101, [2.0, 1.0]), (102, [-1.0, 0.0]), (103, [3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id in (0, 100, 103)"), 3).orderBy("query_id", "rank").collect()
    unit = np.array(plain) / np.linalg.norm(plain, axis=1, keepdims=True)
    best = [int(x) for x in np.argsort(-(unit @ unit[0])) if x != 0][:3]
    assert [x.vec_id for x in found if x.query_id == 0] == best
    assert np.allclose([x.score for x in found if x.query_id == 0], (unit @ unit[0])[best])
    assert [(x.vec_id, round(x.score, 9)) for x in found if x.query_id == 100] == [(101, 0.8), (102, -round(0.2**0.5, 9))]
    assert len(found) == 5


def test_packing_fills_sequences_without_gaps(docs):
    rows = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 256, with_ids=True).collect()
    sequences = defaultdict(list)
    for x in rows:
        assert len(x.ids) == x.length
        sequences[x.sequence_id].append((x.offset, x.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 256
    assert len(sequences) <= 1 + 1.05 * sum(x.length for x in rows) / 256


def test_sentence_pieces_equal_the_library(docs):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = sentence_pieces.encode_texts(docs.withColumn("own", F.coalesce("text", F.lit(""))), model)
    assert all(x.ids == library.encode(x.own) for x in encoded.collect())
    assert sentence_pieces.decode_texts(encoded, model).where("text != own").isEmpty()


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    model = os.environ["TOKENIZER_DIR"]
    results = [
        passages.remove_repeated_passages(none), repeats.remove_repeated_strings(none), near_duplicates.near_duplicates(none), shards.assign_shards(none), quality.judge(quality.with_statistics(none)),
        secrets.find_secrets(none), language_model.score_texts(none.withColumn("held_out", F.lit(False))), packing.pack_documents(none, os.path.join(model, "byte_bpe_50k.json")), near_duplicates.keep_first(none), secrets.mask_secrets(none),
        neighbours.nearest(none.selectExpr("doc_id as vec_id", "array(1.0D) as embedding"), none.selectExpr("doc_id as vec_id")), sentence_pieces.encode_texts(none, os.path.join(model, "piece_bpe_32k.model")),
    ]
    assert [x.count() for x in results] == [0] * len(results)


def test_pages_of_one_template_are_linked_only_with_their_near_copies(spark, monkeypatch):
    # made-up pages: 190 words of a template each, 50 of their own; some have a near copy that differs in one word
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)
    template = [f"t{i}" for i in range(190)]
    own = lambda i: [f"p{i}x{j}" for j in range(50)]
    rows = [(i, " ".join(template + own(i))) for i in range(200)]
    rows += [(1000 + i, " ".join(template + own(i)[:-1] + [f"other{i}"])) for i in range(0, 200, 10)]
    asked = []
    links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda members, rows, *rest: asked.append(rows.select("centre", "block", "node").count()) or links(members, rows, *rest))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80).collect()
    assert {x.doc_id: x.component_id for x in found} == {i: i % 1000 for i, _ in rows}
    assert asked[1] < 100  # not all pages with all blocks
