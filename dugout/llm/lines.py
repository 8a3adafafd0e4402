"""Removal of lines that an earlier document already holds.

A line's key is the line without outer ASCII white space and with A-Z
lower-cased. Keys of at least ``min_chars`` code points found in two or more
documents stay only in the smallest document id holding them, with all their
repeats there. The result is a sparse keep bitmap per document, not text:
``apply_bitmaps`` turns it into text when that is wanted.

Null and empty texts are one empty line, which always stays. A null id sorts
before all others; rows equal in id and text count as one document, rows equal
only in id as two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.common import BLANKS, lower_ascii, sealed, stored

MIN_CHARS = 10
#: A line found in very many documents is spread over this many groups.
BANDS = 256
BITS = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(docs: DataFrame, id_col: str, text: str, min_chars: int) -> DataFrame:
    """``(doc, version, place, h1, h2)`` of every line long enough; h1 and h2 are a 128-bit hash of its key."""
    doc = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("version"),
                      F.posexplode(_lines(lower_ascii(F.col(text)))).alias("place", "line"))
    key = doc.select("doc", "version", "place", F.btrim("line", F.lit(BLANKS)).alias("key"))
    return key.where(F.length("key") >= min_chars).select(
        "doc", "version", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: ``(doc, version, keep)``.

    ``keep`` maps a word number to 64 bits, one per line, set for lines that
    stay; words without an entry keep all their lines. ``version`` is the hash
    of the text that the bitmap belongs to.

    Hashes are range-partitioned and sorted by document and place, and the
    first document of each run keeps its lines. A hash is dealt over bands of
    documents first; only the lines of each band's first document go on to be
    compared between bands, so a line found everywhere never meets in one task.
    """
    rows = stored(line_keys(docs, id_col, text, min_chars), "line-keys").withColumn(
        "band", F.pmod(F.xxhash64("doc", "version"), F.lit(BANDS)).cast("int"))
    order = ["h1", "h2", "band", "doc", "version", "place"]
    runs = rows.repartitionByRange("h1", "h2", "band").sortWithinPartitions(*order)
    holder = F.struct("doc", "version")
    first = F.first(holder).over(Window.partitionBy("h1", "h2", "band").orderBy("doc", "version", "place"))
    local = runs.withColumn("later", ~holder.eqNullSafe(first))
    heads = local.where(~F.col("later")).select("h1", "h2", "doc", "version", "place")
    overall = F.first(holder).over(Window.partitionBy("h1", "h2").orderBy("doc", "version", "place"))
    lost = local.where("later").select("doc", "version", "place").unionByName(
        heads.withColumn("later", ~holder.eqNullSafe(overall)).where("later").select("doc", "version", "place"))
    bit = F.expr(f"shiftleft(1L, place % {BITS})")
    by_word = lost.repartition("doc", "version").groupBy(
        "doc", "version", F.floor(F.col("place") / BITS).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return by_word.groupBy("doc", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("bits")))).alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``_lines`` (number of lines) and ``_kept`` (array of the lines that stay)."""
    b = bitmaps.select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("keep").alias("_keep"))
    joined = docs.join(b, docs[id_col].eqNullSafe(F.col("_doc")) & (F.xxhash64(docs[text]) == F.col("_version")), "left")
    last = F.array_max(F.map_keys("_keep"))
    joined = joined.withColumn("_words", F.when(F.col("_keep").isNotNull(), F.transform(
        F.sequence(F.lit(0), last), lambda w: F.coalesce(F.col("_keep")[w], F.lit(-1).cast("bigint")))))
    joined = joined.withColumn("_all", _lines(F.col(text)))
    stays = F.filter("_all", lambda line, i: F.coalesce(
        F.getbit(F.get("_words", F.floor(i / BITS).cast("int")), i % BITS), F.lit(1)) == 1)
    done = sealed(joined, "_done", F.struct(F.size("_all").cast("bigint").alias("_lines"),
                                            F.when(F.col("_keep").isNull(), F.col("_all")).otherwise(stays).alias("_kept")))
    return done.select(*[done[c] for c in docs.columns], "_done.*")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines removed from the text.

    A document that loses every line is left out; ``n_chars``, where there is
    such a column, follows the new text.
    """
    done = apply_bitmaps(docs, keep_bitmaps(docs, id_col, text), id_col, text).where(F.size("_kept") > 0)
    changed = F.size("_kept") < F.col("_lines")
    done = done.withColumn(text, F.when(changed, F.array_join("_kept", "\n")).otherwise(F.col(text)))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.when(changed, F.length(text)).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType))
    return done.select(*docs.columns)
