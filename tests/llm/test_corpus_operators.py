"""Each corpus operator against a plain version of itself, on small tables with odd rows. All texts are made up."""

import random
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from demandsmith.llm import decontamination, language, mixing, quality, queries, records, samples, secret_scan, sharding, simhash, spot_signatures, warc
from demandsmith.llm.components import connected_components
from demandsmith.llm.queries import word_tokenizer

DOCS = "doc_id long, text string, lang string, source string, print string, shard int, mix_pass int, id string, _id string, _source string, _range int, kept_id int, found_id int"


def prose(seed: int, n: int, words: str = "river stone amber lantern quiet harbour meadow copper willow thunder velvet orchard the of and is") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words.split()) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, nulls, blanks, one very long text, repeated rows and repeated ids; some names clash with the operators' own."""
    texts = [prose(k, 40 + k) for k in range(30)]
    rows = [(k, t, "en", f"s{k % 3}") for k, t in enumerate(texts)]
    rows += [(40, texts[0], None, "s0"), (41, texts[1], "en", None), (42, None, "en", "s1"), (43, "", "en", "s1"), (44, " \n ", "en", "s1"), (45, "12 34", "en", "s1"),
             (46, prose(99, 30_000), "en", "s0"), (46, "other text under a known id", "en", "s0"), (None, texts[2], "en", "s0"), (5, texts[5], "en", "s2"), (47, "Ärger, ÉTÉ 東京 😀 it's", None, "s2")]
    return spark.createDataFrame([(*r, "p", 1, 2, "i", "j", "s", 3, 4, 5) for r in rows], DOCS)


def rows_of(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def groups(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components_match_union_find(spark):
    draw = random.Random(1)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(250)] + [(k, k + 1) for k in range(1000, 1060)] + [(7, 7)]
    found = dict(rows_of(connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")), "node", "root"))
    assert found == {k: v for k, v in groups([x for x in links if x[0] != x[1]]).items()}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_links_equal_all_pairs(spark, docs):
    found = rows_of(simhash.near_duplicates(docs), "doc_id", "fingerprint", "component_id")
    want = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    assert sorted((i is None, i or 0, p % (1 << 64)) for i, p, _ in found) == sorted((i is None, i or 0, p) for i, p in want)
    prints = {p for _, p in want}
    root = groups([(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4])
    least = {}
    for i, p in want:
        if i is not None:
            least[root[p]] = min(i, least.get(root[p], i))
    assert all(c == least[root[p % (1 << 64)]] for _, p, c in found)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(plain_fingerprint(r.text) for r in kept.collect()) == sorted(min((i, p) for i, p in want if i is not None and root[p] == g)[1] for g in set(root.values()))
    assert simhash.one_of_each(docs.limit(0)).count() == 0


def test_links_in_one_crowded_neighbourhood(spark):
    draw = np.random.default_rng(3)
    centre = int(draw.integers(0, 1 << 62))
    prints = sorted({centre ^ sum(1 << int(b) for b in draw.choice(62, draw.integers(0, 7), replace=False)) for _ in range(500)})
    links = rows_of(simhash.near_links(spark.createDataFrame([(p,) for p in prints], "p long")), "a", "b")
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    want = groups([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4])
    assert groups(links) == want


def test_crowded_cells_are_compared_in_parts(spark):
    draw = np.random.default_rng(4)
    prints = sorted({sum(1 << int(b) for b in draw.choice(62, draw.integers(0, 6), replace=False)) for _ in range(700)})
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch, 20)
    try:
        links = rows_of(simhash.near_links(spark.createDataFrame([(p,) for p in prints], "p long"), most=50), "a", "b")
    finally:
        spark.conf.unset(batch)
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert groups(links) == groups([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4])


def test_cell_before_a_crowded_one_keeps_its_links(spark):
    cells = [(1, [0b1, 0b11]), (2, [k << 20 for k in range(60)])]
    batches = [pa.record_batch([pa.array([c] * len(p)), pa.array(p)], ["cell", "print"]) for c, p in cells]
    found = [r for b in simhash._links(iter(batches), 4, most=50) for r in b.to_pylist()]
    assert [(r["a"], r["b"]) for r in found if not r["crowded"]] == [(1, 3)]
    assert [r["a"] for r in found if r["crowded"]] == [2] * 60
    whole = simhash._in_parts(spark.createDataFrame([(1, 1), (1, 3)], "cell long, print long"), 50).collect()
    assert sorted(r.print for r in whole) == [1, 3] and len({r.cell for r in whole}) == 1


def test_benchmark_items_equal_shingle_containment(spark, docs):
    first = prose(3, 43).split()
    items = spark.createDataFrame([(1, " ".join(first[4:34]).upper()), (2, prose(500, 30)), (3, None), (4, "river stone"), (5, ", ".join([*first[:26], "new", "words"])), (6, " ".join([*first[:15], *prose(501, 15).split()]))], "item_id long, text string")
    got = {(r.id, r.item): r.containment for r in decontamination.find_items(docs, items).collect()}

    def grams(text):
        words = decontamination_words(text)
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    def decontamination_words(text):
        return "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()

    want = {}
    for d in docs.collect():
        for i in items.collect():
            wanted = grams(i.text)
            if wanted and (share := len(wanted & grams(d.text)) / len(wanted)) >= 0.8:
                want[d.doc_id, i.item_id] = pytest.approx(share)
    assert got == want and (3, 1) in got and (3, 5) in got
    clean = decontamination.without_items(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - docs.where(F.col("doc_id").isin([d for d, _ in got])).count()
    assert decontamination.without_items(docs, items.limit(0)).count() == docs.count()


def test_short_items_and_scripts_without_blanks(spark):
    docs = spark.createDataFrame([(1, "so the quiet river, stone bridge fell"), (2, "quiet river bridge stone"), (3, "昔々、おじいさんとおばあさんが住んでいました。"), (4, "おじいさん")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Quiet river stone bridge"), (2, "river stone bridge"), (3, "river"), (4, "おじいさんとおばあさん"), (5, "the quiet river stone bridge fell")], "item_id long, text string")
    found = decontamination.find_items(docs, items)
    assert sorted(rows_of(found, "id", "item")) == [(1, 1), (1, 2), (1, 5), (3, 4)]


def test_every_group_has_a_part_in_a_sample():
    assert 0 < samples.places_for(1000, 10**10) / samples.PLACES < 2e-7
    assert samples.places_for(1000, 10) == samples.PLACES


def test_sources_are_mixed_within_blocks(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 4500, "large").otherwise("small").alias("source"), F.lit("a b c").alias("text"))
    mixed = mixing.mix(rows, max_passes=2, blocks=4)
    blocks = {}
    for r in mixed.orderBy("mix_block", "mix_place").collect():
        blocks.setdefault(r.mix_block, []).append(r.source)
    for sources in blocks.values():
        share = sources.count("small") / len(sources)
        assert share == pytest.approx(mixed.where("source = 'small'").count() / mixed.count(), abs=0.05)
        longest = max(len(run) for run in "".join("s" if s == "small" else "l" for s in sources).split("s"))
        assert longest < 30


def test_operators_keep_columns_of_any_name(spark, docs):
    for kept in (mixing.mix(docs, max_passes=1), simhash.one_of_each(docs), decontamination.without_items(docs, docs.limit(0).withColumnRenamed("doc_id", "item_id")), sharding.assign_shards(docs, 2, "text", "doc_id")):
        assert kept.select("id", "_id", "_source", "_range", "kept_id", "found_id").distinct().collect() == [("i", "j", "s", 3, 4, 5)]
    labels = docs.select("doc_id", F.lit(1).alias("quality"), "id")
    assert quality.train(docs, labels).bias > 0
    assert quality.train(docs.drop("id").withColumnRenamed("doc_id", "id"), labels.drop("id").withColumnRenamed("doc_id", "id"), id_col="id").bias > 0


@pytest.mark.parametrize("shares", [{"a": 900, "b": 90, "c": 10}, {"a": 5}, {None: 7, "b": 7}])
def test_mixture_meets_its_limits(shares):
    plan = mixing.temperature_mixture(shares, max_passes=2)
    assert min(plan.passes.values()) == pytest.approx(1) and max(plan.passes.values()) <= 2.0001
    assert sum(plan.weights.values()) == pytest.approx(1)
    target = 0.5 * np.log(len(shares))
    w = np.array(list(mixing.temperature_mixture(shares, entropy=target).weights.values()))
    assert -(w * np.log(w)).sum() <= max(target, -sum(n / sum(shares.values()) * np.log(n / sum(shares.values())) for n in shares.values())) + 1e-6


def test_mixed_documents_fill_each_budget(spark, docs):
    rows = docs.where("doc_id <> 46")
    tokens = {r[0]: r[1] for r in rows.groupBy("source").agg(F.sum(F.coalesce(mixing.word_count(F.col("text")), F.lit(1)))).collect()}
    plan = mixing.temperature_mixture(tokens, budget=4000.0, entropy=1.0)
    mixed = mixing.mix(rows, budget=4000.0, entropy=1.0, blocks=4)
    got = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(F.coalesce(mixing.word_count(F.col("text")), F.lit(1)))).collect()}
    assert all(-1 <= got[s] - w * 4000 <= 80 for s, w in plan.weights.items())
    assert {b for b, in rows_of(mixed, "mix_block")} == {0, 1, 2, 3}
    assert mixing.mix(docs.limit(0), max_passes=2).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    draw = random.Random(5)
    data = [(f"{draw.randrange(30):02}-{k:05}" if k % 3 else "one hot key", draw.choice([8, 100, 900])) for k in range(3000)] + [(None, None), ("x", 0)]
    found = sharding.assign_shards(spark.createDataFrame(data, "key string, size long"), 7, "key", "size").collect()
    size, slots, keys = [0] * 7, [[] for _ in range(7)], [[] for _ in range(7)]
    for r in found:
        size[r.shard] += r["size"] or 0
        slots[r.shard].append(r.slot)
        keys[r.shard].append(r.key or "")
    assert len(found) == len(data) and max(size) - min(size) <= 1800
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert all(max(a) <= min(b) for a, b in zip(keys, keys[1:]))
    assert sharding.assign_shards(spark.createDataFrame([], "key string, size long"), 7, "key", "size").count() == 0


def test_rows_of_one_key_are_split_over_tasks_and_shards(spark):
    rows = spark.range(6000).select(F.lit("same").alias("key"), F.lit(10).cast("long").alias("size"))
    ranges = []
    found = sharding.assign_shards(rows, 6, "key", "size")
    for r in found.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect():
        assert r.slots == r.n == r["last"] + 1
        ranges.append(r.n)
    assert sum(ranges) == 6000 and len(ranges) == 6 and max(ranges) - min(ranges) <= 1
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        most = found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset(coalesce)
    assert most < 2000


def test_token_records_round_trip(spark, docs, tmp_path):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    index = records.write_records(docs, str(tmp_path), word_tokenizer(), 2, by_word=True)
    back = records.read_records(index, str(tmp_path), seed=4).orderBy("start").collect()
    want = [(r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in docs.collect()]
    assert sorted(((r.id is not None, r.id or 0), bytes(r.ids)) for r in back) == sorted(((i is not None, i or 0), x) for i, x in want)
    assert [r.id or -1 for r in back] == sorted(r.id or -1 for r in back)
    assert [r.start for r in back] == [0, *np.cumsum([r.n_tokens for r in back]).tolist()[:-1]]
    assert sorted(rows_of(records.write_records(docs, str(tmp_path), word_tokenizer(), 2), "start", "n_tokens")) == [(r.start, r.n_tokens) for r in back]
    assert records.write_records(docs.limit(0), str(tmp_path), word_tokenizer()).count() == 0
    damaged = bytearray(records.framed(b"tokens"))
    damaged[13] ^= 1
    with pytest.raises(ValueError):
        records.unframed(bytes(damaged))


def test_words_with_white_space_keep_their_own_ids():
    tokenizer, encoder = Tokenizer.from_file(word_tokenizer()), records.Encoder(word_tokenizer(), by_word=True)
    texts = ["one\ttwo three\n\nfour", "three", "river\u00a0stone  amber", "a\x1cb c\r\nd", " \n\t"]
    for text in texts:
        assert [x.tolist() for x in encoder.encode(pa.array([text]))] == [tokenizer.encode(text, add_special_tokens=False).ids]


def test_words_of_every_kind_have_the_tokenizers_ids(monkeypatch):
    monkeypatch.setattr(records, "REMEMBERED_WORDS", 40)
    tokenizer, encoder = Tokenizer.from_file(word_tokenizer()), records.Encoder(word_tokenizer(), by_word=True)
    texts = ["it's THE end<|endoftext|>of <|ENDOFTEXT|> all,\x01 this... #1", "", " ", "e\u0301te\u0301 \u0301x ÅNGSTRÖM ǅ ß İ 東京 😀👍🏽 a\u200db a\u00a0b a\u3000b a\u0085b", "\x01 \x01\x01", None, prose(1, 90), "x1y22z 3.14 'll we'll don't", prose(2, 90, "ab,c d!e f?? g-h ij. klm n'o 'tis")]
    for _ in range(2):
        found = [x.tolist() for x in encoder.encode(pa.array(texts))]
        assert found == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_records_of_a_mixture_lie_in_its_order(spark, tmp_path):
    rows = [(k, prose(k, 20), "large" if k < 300 else "small") for k in range(340)]
    mixed = queries.mix_by_source(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), str(tmp_path)).cache()
    want = [r.doc_id for r in mixed.orderBy("mix_block", "mix_place", "doc_id").collect()]
    assert len(want) > len(rows)
    assert [r.doc_id for r in queries.encode(spark, mixed, str(tmp_path)).orderBy("start").collect()] == want


def test_archives_round_trip(spark, tmp_path):
    copy = "<p>" + "same " * 50
    data = [(k, f"http://www.Site{k % 5}.example.com:80/a?b={k}&a=1", copy if k % 3 == 0 else f"<p>{k}é") for k in range(1, 60)] + [(60, None, None), (61, "http://[bad", "x"), (61, "a\r\nb", "x"), (None, "http://e.com", copy)]
    pages = spark.createDataFrame(data, "page_id long, url string, html string").repartition(5)
    index = warc.write_archives(pages, str(tmp_path), "2026-01-01T00:00:00Z")
    order = rows_of(index.orderBy("place"), "url_key", "captured_at", "id")
    assert order == sorted(order, key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2])) and len(order) == len(data)
    back = warc.read_archives(index, str(tmp_path)).collect()
    want = []
    for i, _, html in data:
        raw = (html or "").encode()
        revisit = html == copy and i != 3
        want.append((i or 0, "revisit" if revisit else "response", len(raw), sha256(raw).hexdigest(), 3 if revisit else 0, b"" if revisit else raw))
    assert sorted((r.id or 0, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to or 0, bytes(r.payload or b"")) for r in back) == sorted(want)
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path), "2026-01-01T00:00:00Z"), str(tmp_path)).count() == 0


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges(runs):
    draw = random.Random(runs)
    lists = [sorted((draw.randrange(20),) for _ in range(draw.randrange(12))) for _ in range(runs)]
    assert list(warc.LoserTree(map(iter, lists))) == sorted(x for one in lists for x in one)


def test_runs_beyond_the_fan_in_are_merged_first(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FAN_IN", 2)
    pages = spark.createDataFrame([(k, f"http://e.com/{k * 7 % 50}", "x") for k in range(50)], "page_id long, url string, html string").repartition(7)
    assert [r[0] for r in rows_of(warc.write_archives(pages, str(tmp_path), "2026-01-01T00:00:00Z").orderBy("place"), "id")] == sorted(range(50), key=lambda k: str(k * 7 % 50))


def test_captures_of_one_url_are_merged_by_several_tasks(spark, tmp_path):
    pages = spark.createDataFrame([(k, "http://e.com/", "x") for k in range(400)], "page_id long, url string, html string").repartition(3)
    found = warc.write_archives(pages, str(tmp_path), "2026-01-01T00:00:00Z").orderBy("place").collect()
    assert [r.id for r in found] == list(range(400)) and len({r.place >> 40 for r in found}) > 4


def test_spot_signature_neighbours(spark, docs):
    found = {(r.doc_id, r.n_chars, r.edited_sha256): r for r in spot_signatures.fingerprints(docs.where("doc_id <> 46 AND doc_id <> 5")).collect()}
    ordered = sorted(((r.doc_id, r.text or "") for r in docs.where("doc_id <> 46 AND doc_id <> 5").collect()), reverse=True)
    for (i, text), (_, after) in zip(ordered, [*ordered[1:], ordered[0]]):
        half = len(text) // 2
        mixed = text[:len(text) - half] + after[:half]
        row = found[i, len(text), sha256(mixed.encode()).hexdigest()]
        one, other = spot_signatures.signatures(text), spot_signatures.signatures(after)
        exact = len(one & other) / len(one | other) if one | other else 1.0
        assert row.near_next == (pytest.approx(exact) if exact >= spot_signatures.LEAST else 0)
    assert len(found) == len(ordered)
    assert spot_signatures.fingerprints(docs.limit(0)).count() == 0


def test_secrets_and_their_owners(spark):
    live, copied = "q8Zr5tLm2Xw9", "b7f3a9c15e"  # made up for this test
    rows = [(1, f"é password = '{live}' and", "a"), (2, f"TOKEN:{copied}", "a"), (3, f"api_key={copied}", "b"), (4, f"secret: {copied}", "c"), (5, "password=token: abcdefgh", "a"), (6, None, None), (7, "AKIA" + "Z9" * 8 + " " + "0f" * 12, "a")]
    found = {r.doc_id: r for r in secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [(found[k].n_assign, found[k].n_access, found[k].n_hex) for k in range(1, 8)] == [(1, 0, 0)] * 4 + [(0, 0, 0)] * 2 + [(0, 1, 1)]
    assert found[1].spans == "assign:2:26" and found[1].base_sha256 == sha256(b"assign:2:26").hexdigest()
    assert [(found[k].n_live, found[k].n_copied) for k in (1, 2, 3, 4, 6)] == [(1, 0), (0, 1), (0, 1), (0, 1), (0, 0)]


def test_languages_of_held_out_texts(spark):
    vocabularies = {"xa": "tarol venda miskor pelun", "xb": "ushki brodna zelyi krasht", "xc": "oleaua iamoe auiro eilua", "xd": "thwick grund holbt schnarf", "xe": "qixxi zyqqa xoqui quxxa", "xf": "papapo bobabi mamumo pipopu"}
    rows = [(k, prose(k, 25, words), lang) for n, (lang, words) in enumerate(vocabularies.items()) for k in range(n * 100, n * 100 + 60)]
    docs = spark.createDataFrame(rows + [(900, None, "xa"), (901, "12 !", "xa"), (902, prose(1, 9), None)], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 3 <> 0"))
    found = docs.select("doc_id", "lang", language.identify(F.col("text"), model).alias("f")).where("doc_id % 3 = 0 OR doc_id > 899").collect()
    assert all(r.f.lang == r.lang for r in found if r.doc_id < 900)
    assert {r.doc_id: r.f.lang for r in found if r.doc_id in (900, 901)} == {900: "und", 901: "und"}
    nothing = language.train(docs.limit(0))
    assert {r[0].lang for r in docs.select(language.identify(F.col("text"), nothing)).collect()} == {"und"}


def test_unlabelled_documents_with_a_letter_stay(spark, docs):
    kept = queries.keep_identified(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    want = [r.doc_id or -1 for r in docs.collect() if any(c.isalpha() for c in r.text or "")]
    assert kept.columns == docs.columns and sorted(r.doc_id or -1 for r in kept.collect()) == sorted(want)


def test_quality_of_held_out_texts(spark):
    rows = [(k, prose(k, 60) if k % 4 else prose(k, 20).upper().replace(" ", " | ")) for k in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(400)] + [(None, 1), (3, None), (7777, 0)], "doc_id long, quality int")
    found = docs.select("doc_id", quality.score(F.col("text"), quality.train(docs, labels.where("doc_id % 5 <> 0"))).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id % 4 > 0) for r in found if r.doc_id < 400 and r.doc_id % 5 == 0)
    assert all(0 <= r.s <= 1 for r in found) and len(found) == 402
    assert {r[0] for r in docs.select(quality.score(F.col("text"), quality.train(docs, labels.limit(0)))).collect()} == {0.5}


def test_pairwise_terms_of_the_factorisation_machine():
    draw = np.random.default_rng(2)
    model = quality.QualityModel(0.3, draw.normal(size=6), draw.normal(size=(6, 3)))
    x = draw.normal(size=(4, 6))
    want = [0.3 + r @ model.weights + sum(model.factors[i] @ model.factors[j] * r[i] * r[j] for i in range(6) for j in range(i)) for r in x]
    assert np.allclose(model.margin(x), want)


def test_checksums_are_masked():
    crc = zlib.crc32(b"abc")
    assert records.masked_checksum(b"abc") == (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF
