"""Finding benchmark items inside documents by MinHash containment.

An item counts as contained if at least a share t of its distinct word shingles occurs in the document. Of an item with n
shingles, at most (1 - t) n may then be missing, so one more than that many of its smallest shingle hashes always
leave one that the document has. Items are partitioned by size, and each partition keeps as many hashes
as its largest items need. Documents of any length meet these few hashes; every pair found is verified by its shingles.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsmith.llm.storage import stored, unused

#: Hashes of items that are sent to every executor; about 16 bytes each. Beyond that, both sides are shuffled.
BROADCAST_HASHES = 1_000_000


#: Letters of scripts that put no blanks between words.
#: (Thai, Lao, Myanmar, Khmer, Japanese and Chinese).
UNSPACED = r"[\x{e00}-\x{eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}\x{3040}-\x{30ff}\x{3400}-\x{9fff}\x{f900}-\x{faff}\x{20000}-\x{323af}]"


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case; letters of scripts without blanks are words of their own."""
    # They take three bytes or more, so that most texts need no search for them.
    spaced = F.when((F.octet_length(text) > F.length(text) + 1) & text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")


def shingles(of: str, length: int, join) -> Column:
    """``join`` of every ``length`` neighbouring words in the array column ``of``; an empty array if it has fewer."""

    def from_word(word: Column, i: Column) -> Column:
        return join(word, *(F.get(F.col(of), i + k) for k in range(1, length)))

    return F.slice(F.transform(of, from_word), 1, F.greatest(F.size(of) - (length - 1), F.lit(0)))


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
               length: int = 5, least: float = 0.8, shortest: int = 3) -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    Returns (id, item, containment), one row a pair, for a containment of at least ``least``. Case and all characters but letters and digits
    are ignored. An item with fewer than ``length`` words is one shingle, all its words. Those with fewer than ``shortest`` words turn up in clean texts by chance
    and are never found, nor are null and empty ones. Repeated rows give one pair. Null ids are kept as null. Other columns of either table are ignored.
    """
    if not 0 < least <= 1:
        raise ValueError("least must lie above 0 and not above 1")
    join_words = partial(F.concat_ws, " ")

    def by_size(join) -> Column:
        """An item's shingles, shorter ones if it has too few words."""
        short = [F.when(F.size("w") == n, shingles("w", n, join)) for n in range(shortest, length)]
        return F.array_distinct(F.coalesce(*short, shingles("w", length, join)))

    known = items.select(F.col(item_id_col).alias("item"), words(F.col(item_text_col)).alias("w")).select("item", F.size("w").alias("size"), by_size(F.xxhash64).alias("hashes"), by_size(join_words).alias("wanted"))
    # Documents are cut into short shingles only if there are items of that length: a few numbers at most.
    lengths = [length, *(r[0] for r in known.where(F.col("size").between(shortest, length - 1)).select("size").distinct().collect())]
    known = known.drop("size")
    hashed, phrases = (F.array_distinct(F.concat(*(shingles("w", n, join) for n in lengths))) for join in (F.xxhash64, join_words))
    known = known.where(F.size("hashes") > 0)
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))  # of the item's size partition
    needed = F.floor((1 - least) * largest + 1e-9).cast("int") + 1
    sketches = stored(known.select(F.explode(F.slice(F.array_sort("hashes"), 1, needed)).alias("hash"), F.xxhash64("wanted").alias("which")).distinct(), "item-sketches")

    sides = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("same"), F.col(text_col).alias("t")).where("t IS NOT NULL")
    met = sides.select("id", "same", words(F.col("t")).alias("w")).select("id", "same", F.explode(hashed).alias("hash"))
    met = met.join(F.broadcast(sketches) if sketches.count() <= BROADCAST_HASHES else sketches, "hash")
    pairs = stored(met.select("id", "same", "which").distinct(), "item-candidates")

    chosen = pairs.select(F.col("id").alias("_id"), F.col("same").alias("_same")).distinct()
    texts = sides.join(chosen, F.col("id").eqNullSafe(F.col("_id")) & (F.col("same") == F.col("_same")), "left_semi").distinct()
    texts = texts.select("id", "same", words(F.col("t")).alias("w")).select(F.col("id").alias("_id"), F.col("same").alias("_same"), phrases.alias("has"))
    both = pairs.join(known.withColumn("which", F.xxhash64("wanted")).drop("hashes"), "which")
    both = both.join(texts, F.col("id").eqNullSafe(F.col("_id")) & (F.col("same") == F.col("_same")))
    share = F.size(F.array_intersect("wanted", "has")) / F.size("wanted")
    found = both.select("id", "item", share.alias("containment")).where(F.col("containment") >= least - 1e-9)
    return found.groupBy("id", "item").agg(F.max("containment").alias("containment"))


def without_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that contain none of the items, with all their columns; ``options`` are those of ``find_items``.

    All rows under the id of a document that contains an item go.
    """
    key = unused(docs, "found_id")
    found = stored(find_items(docs, items, id_col, **options).select(F.col("id").alias(key)).distinct(), "contaminated")
    return docs.join(found, F.col(id_col).eqNullSafe(F.col(key)), "left_anti")
