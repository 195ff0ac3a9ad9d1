"""Corpus operators on small rows, against libraries, exact round trips and brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimlake.llm import bitplanes, bpe, imatch, language, neighbours, packing, quality, resharding, setsketch, urls
from claimlake.llm.queries import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, host string"
# Made-up texts with odd spaces, signs, scripts and a special token's name.
ODD = [
    None, "", " ", "one", "two  spaces \n and\tlines", "don't we'll, 42 x.", "ñandú größer 漢字 😀", "a" * 5000,
    "<|endoftext|> is text", "same text", "same text", "x " * 3000, "İ. İ, ọ. word.",
]


def documents(spark, texts=ODD):
    return spark.createDataFrame([(i, t, None, None, "extra") for i, t in enumerate(texts)], DOCS)


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    content = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    bitplanes.write_token_files(documents(spark), str(tmp_path / "t"), content, end_id=1)
    start = 0
    for row in bitplanes.read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        ids = [*library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    bitplanes.write_token_files(documents(spark, []), str(tmp_path / "empty"), content, end_id=1)
    assert bitplanes.read_token_files(spark, str(tmp_path / "empty")).count() == 0


def test_packing_places_every_id_once(spark):
    from tokenizers import Tokenizer

    content = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    rows = packing.pack_documents(documents(spark), content, end_id=0, capacity=64).orderBy("doc_id", "start").collect()
    for i, text in enumerate(ODD):
        ids = b"".join(r.ids for r in rows if r.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_best_fit_decreasing_takes_the_tightest_sequence():
    places, made = packing.best_fit_decreasing([4, 6, 5, 3, 2], 10)
    assert made == 2 and places == [(0, 6), (0, 0), (1, 0), (1, 5), (1, 8)]


def test_byte_pair_encoding_equals_the_library(spark):
    import tiktoken

    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding(
        "test", pat_str=packing.SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={t.encode("latin-1"): r for t, r in bpe.read_ranks(ranks).items()},
    )
    for row in bpe.decode_documents(bpe.encode_documents(documents(spark), ranks), ranks).collect():
        text = ODD[row.doc_id] or ""
        assert list(row.ids) == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_near_duplicates_equal_brute_force(spark):
    random.seed(3)
    texts = [None, "", "one two", "One  two"]
    for _ in range(12):
        base = [f"w{random.randrange(500)}" for _ in range(80)]
        for edits in (0, 0, 1, 2, 4, 9):
            words = list(base)
            for _ in range(edits):
                words[random.randrange(80)] = f"w{random.randrange(500)}"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = setsketch.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in found] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]
    assert setsketch.near_duplicates(documents(spark, [])).count() == 0


def test_pipeline_keeps_one_row_of_repeated_and_unnamed_copies(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(30)) for name in "abcd"}
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (3, "b"), (None, "c"), (None, "c"), (None, "d")]
    docs = spark.createDataFrame([(i, texts[name]) for i, name in rows], "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted(((r.text[0], r.doc_id) for r in kept), key=str) == [("a", 1), ("b", 3), ("c", None), ("d", None)]


def test_parity_maps_never_differ_more_than_their_sets():
    random_hashes = np.random.default_rng(3).integers(0, 2**64, 6000, dtype=np.uint64)
    for size, shared in [(0, 0), (1, 1), (150, 120), (3000, 100)]:
        a, b = random_hashes[:size], random_hashes[size - shared : 2 * size - shared]
        differ = np.bitwise_count(setsketch.parity_map(a) ^ setsketch.parity_map(b)).sum()
        assert differ <= 2 * (size - shared) and (differ > 0) == (size > shared)


def test_language_filters_judge_held_out_texts(spark):
    words = {"aa": "lorum ipsem dolar", "bb": "grünt weiß schöf", "cc": "кот дом лес"}  # made-up languages
    random.seed(5)
    rows = [(i, " ".join(random.choices(words[lang].split(), k=8)), lang, None, None) for i, lang in enumerate(list(words) * 20)]
    filters = language.fit_filters(spark.createDataFrame([*rows, (99, None, "aa", None, None), (100, "x", None, None, None)], DOCS))
    for lang, text in words.items():
        assert filters.judge(text)[0] == lang
    assert filters.judge("12 ...") == filters.judge(None) == ("und", 0.0)
    assert language.fit_filters(documents(spark, [])).judge("text") == ("und", 0.0)


def test_quality_uses_text_and_site(spark):
    good = [f"plain words number{i} stand here in good order today" for i in range(40)]
    bad = [f"BUY!! BUY!! #{i} $$$ BUY!! ###" for i in range(40)]
    rows = [(i, t, "en", "clean" if i < 40 else "spam", None) for i, t in enumerate(good + bad)] + [(80, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 80, 2)] + [(1, None)], "doc_id long, good int")
    judged = quality.judge_quality(docs, labels, F.col("source"), F.col("lang")).select("document.*", "accepted", "site_quality").collect()
    assert len(judged) == 81 and all(r.accepted == (r.doc_id < 40) for r in judged if r.doc_id < 80)
    assert min(r.site_quality for r in judged if r.source == "clean") > max(r.site_quality for r in judged if r.source == "spam")


def test_nearest_neighbours_reach_recall_and_break_ties(spark):
    random_vectors = np.random.default_rng(1).normal(size=(600, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)] + [(i, random_vectors[0].tolist()) for i in (700, 701)]
    odd = [(800, None), (801, [0.0] * 24), (802, [float("nan")] * 24), (803, []), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, "vec_id % 20 = 0", k=5).toPandas()
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    hits = 0
    for i in range(0, 600, 20):
        scores = unit @ unit[i]
        scores[i] = -2
        hits += len({rows[j][0] for j in np.argsort(-scores)[:5]} & set(found[found.query_id == i].vec_id))
    assert hits >= 0.9 * 5 * 30
    assert found[(found.query_id == 0) & (found["rank"] <= 2)].sort_values("rank").vec_id.tolist() == [700, 701]
    few = neighbours.nearest_neighbours(table.where("vec_id in (0, 1, 2)"), "vec_id = 0", k=5)
    assert {r.vec_id for r in few.collect()} == {1, 2}


def test_packed_queries_stay_off_the_driver(spark):
    vectors = spark.range(300).selectExpr("id vec_id", "transform(sequence(1, 8), x -> double(hash(id, x) % 97)) embedding")
    found = neighbours._search(vectors.where("vec_id % 20 = 0").hint("rebalance"), vectors, 5, 4, 8)
    assert found.select("query_id").distinct().count() == 15
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_vectors_push_out_no_neighbours(spark):
    # Vector 1 is nearest to vector 0 and has twenty rows.
    rows = [(i, [1.0, i / 100]) for i in [0, *[1] * 20, 2, 3, 4, 5, 6]]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0", k=5)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_urls_follow_rules_then_templates(spark):
    addresses = [f"http://a.org/{part}/{i}" for part in ("news", "spam") for i in range(40)]
    addresses += ["HTTP://Sub.Example.COM/en/1?q", "https://example.com", None, "no scheme", "http://a.org/news/1"]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    labels = pages.where("page_id < 80").select("url", F.when(F.col("page_id") < 40, 1).otherwise(0).alias("good"))
    found = {r.page_id: r for r in urls.judge_urls(pages, labels, {"com/": "allow", "example.com/en/": "block"}).collect()}
    assert len(found) == len(addresses)
    assert {found[i].verdict for i in range(40)} == {"allow"} and {found[i].verdict for i in range(40, 80)} == {"block"}
    assert (found[80].host, found[80].path, found[80].rule, found[80].verdict) == ("sub.example.com", "/en/1", "example.com/en/", "block")
    assert (found[81].path, found[81].rule) == ("", None) and (found[82].host, found[83].host) == ("", "")


def test_a_small_bad_section_of_a_large_host_is_blocked(spark):
    # 100 sections of one host, each with 1 % of its pages; those of every tenth are bad.
    addresses = [(s * 20 + i, f"http://a.org/s{s}/{i}-{s}", int(s % 10 != 0)) for s in range(100) for i in range(20)]
    pages = spark.createDataFrame(addresses, "page_id long, url string, good int")
    found = urls.judge_urls(pages.select("page_id", "url"), pages.where("page_id % 2 = 0").select("url", "good"), {}).collect()
    assert {r.page_id: r.verdict for r in found} == {i: "allow" if good else "block" for i, _, good in addresses}


@pytest.mark.parametrize("old", [[0, 1, 2], [None], [0, 9]])
def test_resharding_balances_and_keeps_copies_together(spark, tmp_path, old):
    texts = [f"text {i % 900} " * (i % 900 % 7 + 1) for i in range(1800)] + [None, ""]
    docs = documents(spark, texts).withColumn("shard", F.element_at(F.array(*map(F.lit, old)), (F.crc32(F.coalesce("text", F.lit("")).cast("binary")) % len(old) + 1).cast("int")).cast("int"))
    placed = resharding.number_rows(resharding.reshard(docs, 4, str(tmp_path / "shards"))).toPandas()
    sizes = placed.text.map(lambda t: len((t or "").encode()) + 1).groupby(placed.shard).sum()
    assert sorted(placed.doc_id) == list(range(1802)) and set(sizes.index) == set(range(4)) and sizes.max() < 1.05 * sizes.min()
    assert placed.groupby("text").shard.nunique().max() == 1
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard").slot)


def test_resharding_splits_only_the_text_that_outweighs_a_shard(spark, tmp_path):
    numbers = spark.range(40000).select(F.concat(F.lit("text "), "id").alias("text"))
    heavy = "text 0"
    block = numbers.where(F.col("text") == heavy).select(resharding.block_of(F.col("text"))).first()[0]
    beside = [r.text for r in numbers.where((resharding.block_of(F.col("text")) == block) & (F.col("text") != heavy)).collect()]
    assert beside
    docs = documents(spark, [heavy] * 3000 + beside * 20 + [f"other {i}" for i in range(1000)]).withColumn("shard", F.lit(0))
    placed = resharding.reshard(docs, 4, str(tmp_path / "shards")).toPandas()
    sizes = placed.text.str.len().add(1).groupby(placed.shard).sum()
    shards = placed.groupby("text").shard.nunique()
    assert len(placed) == docs.count() and sizes.max() < 1.1 * sizes.min()
    assert shards[heavy] > 1 and shards.drop(heavy).max() == 1


def test_flow_moves_the_fewest_bytes():
    flow = resharding.minimum_cost_flow({0: 60, 1: 30, 2: 0}, {0: 30, 1: 30, 2: 30})
    assert flow == {(0, 0): 30, (1, 1): 30, (0, 2): 30}
    with pytest.raises(ValueError):
        resharding.minimum_cost_flow({0: 2}, {0: 1})


def with_prints(rows, docs):
    return imatch.with_fingerprint(rows, F.col("text"), "fingerprint", imatch.lexicon(docs))


def test_fingerprints_tell_edits_from_other_texts(spark):
    random.seed(2)
    texts = [" ".join(f"t{random.randrange(3000)}" for _ in range(200)) for _ in range(150)]
    table = documents(spark, [*texts, texts[0], None, ""]).select("doc_id", "text")
    edited = table.where("doc_id < 150").select((F.col("doc_id") + 1000).alias("doc_id"), F.concat(F.expr("left(text, 800)"), F.lit(" new end")).alias("text"))
    prints = {r.doc_id: r.fingerprint for r in with_prints(table.union(edited), table).collect()}
    assert prints[0] == prints[150] and prints[151] == prints[152] == imatch.NO_TERMS
    pairs = spark.createDataFrame([(prints[i], prints[i + 1000], prints[(i + 1) % 150]) for i in range(150)], "a string, b string, c string")
    row = pairs.agg(F.avg(imatch.likeness(F.col("a"), F.col("b"))), F.avg(imatch.likeness(F.col("a"), F.col("c"))), F.min(imatch.likeness(F.col("a"), F.col("a")))).first()
    assert row[0] > 10 * row[1] and row[2] == 1


def test_a_text_with_many_copies_keeps_its_terms(spark):
    random.seed(3)
    texts = [" ".join(f"t{random.randrange(3000)}" for _ in range(100)) for _ in range(100)]
    alone, copied = documents(spark, texts), documents(spark, texts + texts[:1] * 50)
    terms = imatch.lexicon(copied)
    assert any(terms) and terms == imatch.lexicon(alone)
    prints = {r.fingerprint for r in with_prints(copied.where("doc_id = 0 or doc_id >= 100"), copied).collect()}
    assert len(prints) == 1 and prints != {imatch.NO_TERMS}


def test_fingerprints_tell_edits_of_long_texts(spark):
    random.seed(4)
    texts = [" ".join(f"t{random.randrange(20000)}" for _ in range(1500)) for _ in range(60)]
    table = documents(spark, texts).select("doc_id", "text")
    edited = table.select((F.col("doc_id") + 1000).alias("doc_id"), F.concat(F.expr("left(text, 6000)"), F.lit(" new end")).alias("text"))
    prints = {r.doc_id: r.fingerprint for r in with_prints(table.union(edited), table).collect()}
    pairs = spark.createDataFrame([(prints[i], prints[i + 1000], prints[(i + 1) % 60]) for i in range(60)], "a string, b string, c string")
    near, other = pairs.agg(F.avg(imatch.likeness(F.col("a"), F.col("b"))), F.avg(imatch.likeness(F.col("a"), F.col("c")))).first()
    assert near > 0.12 and other < 0.01
