"""SimHash fingerprints and their search by permuted block tables.

Every pair of neighbouring words is a term, weighted by how often it occurs.
The bits of its hash vote for or against the bits of the fingerprint, so texts
that share most terms share most bits. All of it is done by SQL functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import BREAK_PATTERN, WORD_BREAKS, documents, stored

#: Bits of a fingerprint, held as this many longs.
LONGS = 2
#: Two 32-bit counters in one long.
LOW_BITS = 0x0000000100000001
QUANTILES = 64
ROWS_PER_BUCKET = 5_000


def terms(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words; the last word is paired with nothing.

    A text without words has one term, that of the empty word.
    """
    words = F.split(F.trim(text, F.lit(WORD_BREAKS)), BREAK_PATTERN)
    return F.transform(F.array(words), lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1))))[0]


def add_fingerprints(texts: DataFrame, keys: list[str], text: str, name: str) -> DataFrame:
    """One row per ``keys``, which must tell the rows apart, with the text's fingerprint as an array of longs."""
    hashes = texts.select(*keys, F.explode(terms(F.coalesce(text, F.lit("")))).alias("_0"))
    hashes = hashes.withColumns({f"_{k}": F.xxhash64("_0", F.lit(k)) for k in range(1, LONGS)})
    places = [(k, i) for k in range(LONGS) for i in range(32)]
    # Spark adds up each task's votes before the shuffle, so a row moves per text, not per term.
    sums = [F.sum(F.shiftrightunsigned(f"_{k}", i).bitwiseAND(F.lit(LOW_BITS))).alias(f"v{k}_{i}") for k, i in places]
    votes = hashes.groupBy(*keys).agg(F.count("*").alias("_n"), *sums)

    def bits(k: int) -> Column:
        found = F.lit(0).cast("long")
        for i in range(32):
            low, high = F.col(f"v{k}_{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"v{k}_{i}", 32)
            for count, bit in ((low, i), (high, i + 32)):
                value = (1 << bit) - (1 << 64 if bit == 63 else 0)
                found = found.bitwiseOR(F.when(2 * count > F.col("_n"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
        return found

    return votes.select(*keys, F.array(*map(bits, range(LONGS))).alias(name))


def differing_bits(a: Column, b: Column) -> Column:
    """Hamming distance of two fingerprints."""
    return sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(1, LONGS)), F.bit_count(a[0].bitwiseXOR(b[0])))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(fingerprint[k]), 16, "0") for k in range(LONGS))))


def near_fingerprints(queries: DataFrame, rows: DataFrame, radius: int = 3) -> DataFrame:
    """All distinct fingerprints of ``rows`` within ``radius`` bits of one of ``queries``.

    Both have a column ``fingerprint``. Its bits fall into ``radius + 2``
    blocks; at most ``radius`` of them can differ, so two equal blocks are left.
    For each choice of two blocks there is a table with these put first as the
    key. Returns query, found and distance; equal fingerprints count once.
    """
    width, size = 64 * LONGS, radius + 2
    edges = [width * i // size for i in range(size + 1)]
    text = F.concat(*(F.lpad(F.bin(F.col("fingerprint")[k]), 64, "0") for k in range(LONGS)))
    blocks = lambda bits: [F.substring(bits, a + 1, b - a) for a, b in zip(edges, edges[1:])]

    def tables(df: DataFrame, name: str) -> DataFrame:
        cut = df.select("fingerprint").where("fingerprint is not null").distinct().withColumn("bits", text)
        keys = [F.xxhash64(F.lit(t), blocks(F.col("bits"))[a], blocks(F.col("bits"))[b]) for t, (a, b) in enumerate(combinations(range(size), 2))]
        return cut.select(F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("key"))

    distance = differing_bits(F.col("query"), F.col("found"))
    pairs = tables(queries, "query").join(tables(rows, "found"), "key").withColumn("distance", distance)
    return pairs.where(F.col("distance") <= radius).select("query", "found", "distance").distinct()


def in_order(docs: DataFrame) -> DataFrame:
    """Number the rows by ascending ``doc_id`` (nulls first, equal ids by text): adds ``bucket`` and ``place`` in it.

    Buckets are ranges of ids of about ROWS_PER_BUCKET rows, cut at quantiles
    and evenly between these.
    """
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    n, cuts = docs.agg(F.count("*"), F.percentile_approx("doc_id", shares, 1000)).first()
    parts = max(1, n // (QUANTILES * ROWS_PER_BUCKET))
    bucket = F.when(F.col("doc_id").isNull(), -1)
    for i, (low, high) in enumerate(zip(cuts or [], (cuts or [])[1:])):
        inside = F.greatest(F.lit(0), F.floor((F.col("doc_id") - low) / F.lit(max(1, high - low)) * parts))
        bucket = bucket.when(F.col("doc_id") < high, i * parts + F.least(inside, F.lit(parts - 1)))
    placed = docs.withColumn("bucket", bucket.otherwise(QUANTILES * parts).cast("long"))
    return placed.withColumn("place", F.row_number().over(Window.partitionBy("bucket").orderBy("doc_id", "text")))


def with_next(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add the value that ``column``, never null, has in the next row by ``bucket`` and ``place``; the first follows the last."""
    firsts = rows.where("place = 1").select("bucket", F.col(column).alias("first"))
    every = Window.orderBy("bucket")  # one row per bucket
    following = F.coalesce(F.lead("bucket").over(every), F.min("bucket").over(Window.partitionBy()))
    ring = firsts.select("bucket").select(F.col("bucket").alias("from"), following.alias("bucket"))
    after = ring.join(firsts, "bucket").select(F.col("from").alias("bucket"), "first")
    inside = F.lead(column).over(Window.partitionBy("bucket").orderBy("place"))
    return rows.withColumn(name, inside).join(after, "bucket").withColumn(name, F.coalesce(name, "first")).drop("first")


def edited_texts(docs: DataFrame) -> DataFrame:
    """Each text with its last quarter replaced by as much of the start of the next document.

    Null texts count as empty. Adds bucket, place, n_chars and edited.
    """
    texts = in_order(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    tail = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.expr("left(text, n_chars - tail)"), F.expr("left(following, tail)"))
    texts = with_next(texts, "text", "following").withColumns({"n_chars": F.length("text").cast("int"), "tail": tail})
    return texts.withColumn("edited", edited).drop("following", "tail")


def fingerprint_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all stored documents, and how they hold up when a quarter of the text is replaced."""
    texts = edited_texts(documents(spark, data_dir))
    both = F.explode(F.array(F.struct(F.lit(0).alias("version"), "text"), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"))))
    keys = ["bucket", "place", "doc_id", "n_chars", "edited_sha256"]
    versions = texts.withColumn("edited_sha256", F.sha2("edited", 256)).select(*keys, both.alias("v")).select(*keys, "v.version", "v.text")
    prints = add_fingerprints(versions, [*keys, "version"], "text", "bits")
    pick = lambda version: F.max(F.when(F.col("version") == version, F.col("bits")))
    found = stored(prints.groupBy(*keys).agg(pick(0).alias("own"), pick(1).alias("changed")), "fingerprints")
    likeness = lambda other: 1 - differing_bits(F.col("own"), F.col(other)) / (64.0 * LONGS)
    return with_next(found, "own", "following").select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness("changed").alias("near_edited"),
        likeness("following").alias("near_next"),
    )
