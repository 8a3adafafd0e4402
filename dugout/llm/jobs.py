"""Jobs of ``(spark, folder)`` that apply the training-data operators to whole tables.

``documents`` holds ``doc_id, text, lang, source, n_chars``; ``embeddings``
holds ``vec_id, embedding, label``; ``pages`` holds ``page_id, url, html``.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import bpe, clustering, credentials, embeddings, jaccard, licenses, lines, mixing, pages, passages, quality, urls, vector_codes
from dugout.sources.tables import read_raw


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality.quality_ledger(read_raw(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(F.col("fail_bits"), "base")).alias("base_failed"),
        quality.passes(F.col("fail_bits")).alias("kept"), "n_lines", "fail_bits")


def _listed(secret: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in credentials.KINDS])
    return F.array_join(F.transform(secret, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with how many of them look live and how many are widely copied."""
    docs = read_raw(spark, folder, "documents")
    found = credentials.scan_secrets(docs).withColumnRenamed("doc", "_doc")
    every = docs.select("doc_id", F.xxhash64("text").alias("_version"))
    s = every.join(found, every["doc_id"].eqNullSafe(found["_doc"]) & (F.col("_version") == F.col("version")), "left").withColumn(
        "secrets", F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType)))
    base = F.filter("secrets", lambda x: x["kind"] < credentials.BASE_KINDS)

    def count(test) -> Column:
        return F.size(F.filter("secrets", test)).cast("bigint")

    def of_kind(n: int) -> Column:
        return count(lambda x: x["kind"] == n).alias(f"n_{credentials.KINDS[n].name}")

    return s.select("doc_id", *[of_kind(n) for n in range(credentials.BASE_KINDS)],
                    F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
                    count(lambda x: x["live"]).alias("n_live"), count(lambda x: ~x["live"]).alias("n_shared"))


def bpe_round_trip_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its packed ids and of the text decoded from them."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    return bpe.with_tokens(docs, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many an earlier document holds, and a digest of the text without them."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    done = lines.apply_bitmaps(docs, lines.keep_bitmaps(docs))
    return done.select("doc_id", F.col("_lines").alias("n_lines"), (F.col("_lines") - F.size("_kept")).alias("n_dropped"),
                       F.sha2(F.array_join("_kept", "\n"), 256).alias("kept_sha256"))


def document_form() -> Column:
    """Domain of a document where the table names none: long-form or short-form text."""
    return F.when(F.octet_length("text") >= 4000, "long").otherwise("short")


#: Shares of the mix: long texts lead, and half of each form is English. Other languages and all sources follow their size.
MIX_TARGETS = {("long",): 0.6, ("short",): 0.4, ("long", "en"): 0.5, ("short", "en"): 0.5}


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen to meet the target weights, with the number of copies of each."""
    docs = read_raw(spark, folder, "documents")
    return mixing.mix(docs, document_form(), targets=MIX_TARGETS).select(
        "doc_id", document_form().alias("domain"), "lang", "source", mixing.estimated_tokens().alias("n_tokens"),
        F.col("_copies").alias("n_copies"))


def embedding_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector; the first of each component is kept."""
    found = embeddings.near_duplicates(read_raw(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = pages.main_text(read_raw(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in every document, with how alike each passage is to its template."""
    return licenses.with_licenses(read_raw(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("licenses").cast("bigint").alias("n_licenses"), "licenses")


def shingle_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of three-word shingles and component of every document, linked at 90 % Jaccard similarity."""
    found = jaccard.near_copies(read_raw(spark, folder, "documents"), size=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def passage_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans that every document loses to earlier ones, and a digest of what is left."""
    done = passages.without_repeats(read_raw(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return done.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                       F.coalesce(removed, F.lit(0)).cast("bigint").alias("n_removed"),
                       F.coalesce(F.size("_spans"), F.lit(0)).cast("bigint").alias("n_spans"), F.sha2("_left", 256).alias("kept_sha256"))


def centroid_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector of 64 components, with squared distances summed over its cluster and over all."""
    found = clustering.clusters(read_raw(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    # One row for each centroid.
    about = found.centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), digest.alias("centroid_sha256"))
    return found.vectors.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", F.lit(found.inertia).cast("bigint").alias("inertia"),
        "centroid_sha256")


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every vector, with its error, that of all vectors of its label, and a digest of the codebooks."""
    found = vector_codes.vector_codes(read_raw(spark, folder, "embeddings"))
    errors = found.vectors.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return found.vectors.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


#: Hosts and paths whose pages are known to be wanted or not.
URL_RULES = (urls.Rule("com", "/", urls.ALLOW), urls.Rule("example.com", "/en/", urls.BLOCK), urls.Rule("www.example.com", "/en/", urls.ALLOW),
             urls.Rule("net", "/es/", urls.BLOCK), urls.Rule("net", "/fr/", urls.BLOCK))


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's address, with the rule that decided it."""
    return urls.filtered(read_raw(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")
