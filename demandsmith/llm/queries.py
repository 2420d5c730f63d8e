"""Ready-made jobs over a folder of Parquet tables: documents, labels, pages and benchmark.

Each takes (spark, tables_dir), runs one operation over the whole table and returns its full result.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsmith.llm import centroids, decontamination, language, metric_tree, mixing, quality, records, secret_scan, sharding, simhash, spot_signatures, vector_codes, warc
from demandsmith.llm.storage import stored
from demandsmith.session import fresh_folder

SHARDS = 24
#: No source is read more than twice, and every source at least once.
MIX_PASSES = 2.0
QUALITY_LIMIT = 0.3
#: Components of the vectors in the embeddings table.
DIMS = 64
#: The id that the word tokenizer's files use to end a document.
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(of: int) -> Column:
    """Stable fold of a document: the checksum of its id as text, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in the order of a temperature mixture of their sources: what to read, how often, and when."""
    return mixing.mix(_table(spark, tables_dir, "documents"), max_passes=MIX_PASSES).select("doc_id", "source", "mix_pass", "mix_block", "mix_place")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in shards of equal bytes. The order is by text, then id, so that copies of a text lie together."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                                                          F.concat(*(F.lpad(F.hex(c), 16, "0") for c in (F.xxhash64(text), F.col("doc_id")))).alias("place"))
    return sharding.assign_shards(rows, SHARDS, "place", "size").select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to WARC archives with a sorted capture index, and reads the archives back."""
    folder = fresh_folder(spark, "archives")
    index = warc.write_archives(_table(spark, tables_dir, "pages"), folder, "2026-01-01T00:00:00Z")
    return warc.read_archives(index, folder, payloads=False).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    found = decontamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "containment")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot-signature fingerprints, and how they see an edited copy and an unrelated document."""
    return spot_signatures.fingerprints(_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes all documents to token records, reads the records back and returns a digest of each."""
    return _encoded(_table(spark, tables_dir, "documents")).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _encoded(docs: DataFrame, order_cols: Sequence[str] = ()) -> DataFrame:
    folder = fresh_folder(docs.sparkSession, "records")
    index = records.write_records(docs, folder, word_tokenizer(), END_ID, by_word=True, order_cols=order_cols)
    return records.read_records(index, folder).withColumnRenamed("id", "doc_id")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels of four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.train(docs, _table(spark, tables_dir, "labels").where(_fold(5) != 0), metadata=["n_chars"])
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.score(F.col("text"), model, [F.col("n_chars")]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_LIMIT).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, and whether one source or many use them."""
    return secret_scan.scan(_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    model = language.train(docs.where(_fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as codes of 16 numbers, with what the codes lose for each vector and for each label."""
    table = _table(spark, tables_dir, "embeddings")
    books = vector_codes.train(table, DIMS, parts=16, entries=64, rounds=2)
    codes = stored(vector_codes.encode(table, books).withColumnRenamed("id", "vec_id"), "vector-codes")
    labelled = codes.join(table.select("vec_id", "label"), "vec_id")
    lost = labelled.groupBy("label").agg(F.sum("error").alias("label_error"))
    return labelled.join(lost, labelled["label"].eqNullSafe(lost["label"])).select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))


def highest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner products."""
    table = _table(spark, tables_dir, "embeddings")
    return metric_tree.highest_products(table, table.where("vec_id % 50 = 0"), 5, DIMS).withColumnRenamed("id", "vec_id")


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, with the squared distances within each cluster and overall."""
    table = _table(spark, tables_dir, "embeddings")
    found, middles = centroids.cluster(table, DIMS, clusters=40, rounds=5, seed=2)
    given = stored(found.withColumnRenamed("id", "vec_id"), "clusters")
    sums = given.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    checksums = spark.createDataFrame(list(enumerate(map(centroids.checksum, middles))), "cluster int, centroid_sha256 string")
    # One row a cluster.
    facts = sums.join(checksums, "cluster").withColumn("inertia", sums.agg(F.sum("cluster_inertia")).scalar())
    return given.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


# Stages of a corpus pipeline: each takes (spark, docs, tables_dir) and, but for the last, returns documents with all their columns.


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language could be told; those without a letter, or between two languages, go.

    If no document has a language label, none can be told, and every document with a letter stays.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(~language.identify(F.col("text"), model)["ambiguous"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by four differing bits or fewer."""
    return simhash.one_of_each(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_items(docs, _table(spark, tables_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once; documents of small sources a second time, up to a quarter more than all their tokens.

    The columns that mixing adds stay, for they tell the order in which to read the documents.
    """
    return mixing.mix(docs, max_passes=1.25)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token records of mixed documents, in the mixture's order: the index, and a checksum of each record's ids."""
    found = _encoded(docs, ("mix_block", "mix_place"))
    return found.select("doc_id", "file", "offset", "length", "width", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
