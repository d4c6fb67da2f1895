"""The corpus operators applied to whole tables, with the parameters used in production.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds one
``<table>.parquet`` per table, and returns one row per input row unless it says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import article_text, language, line_dedup, max_score, mixing, packing, quality, secrets, simhash, token_alignment, url_rules, warc
from quarry.llm.common import stored
from quarry.session import run_folder, spread
from quarry.sources.tables import read_table

#: verdict, host, start of the path
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages the crawl rules allow or block, with the rule that decided."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    rules = url_rules.rule_table(spark, URL_RULES)
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document goes in the 2048-token training sequences, with a checksum of its ids."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(documents).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack(packing.stored(pieces, "pieces"), ["doc_id", "piece", "ids_crc32"])


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts per pattern, positions, and how many look live."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    found = secrets.find_secrets(documents)
    of = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{secrets.BASE[k]}")
    return found.select(
        "doc_id", *[of(k) for k in range(len(secrets.BASE))],
        F.sha2(secrets.listed(F.filter("found", lambda s: s["kind"] < len(secrets.BASE))), 256).alias("base_sha256"),
        secrets.listed(F.col("found")).alias("spans"), "n_live", "n_example")


def secret_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sources and documents that hold each credential, to tell live ones from copied examples without showing any."""
    return secrets.spread(read_table(spark, source_dir, "documents").select("text", "source"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    sized = mixing.size_documents(documents)
    return (mixing.take(sized, mixing.budget_thresholds(sized))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have, what was deleted, and whose passages they are."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_repeats(documents).select(
        "doc_id", "text", F.size("blocks").alias("deleted_blocks"),
        F.aggregate("blocks", F.lit(0), lambda n, b: n + b["words"]).alias("deleted_words"),
        F.array_distinct(F.transform("blocks", lambda b: b["earlier"])).alias("earlier_doc_ids"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as WARC archives to a new folder and return what the archives hold, read back."""
    folder = run_folder(spark, "page-archives")
    warc.write_archives(read_table(spark, source_dir, "pages"), folder)
    return warc.read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others, in whole 256ths."""
    vectors = max_score.scaled_vectors(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding")
    return max_score.top_k(vectors.where("id % 50 = 0"), vectors, 5)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(documents).select("doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts, distances from the language's reference, and the verdict on every document."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "lang", "text")
    return quality.judge(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "kept", "class_distance", "word_distance")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of two thirds of them; the others are held out."""
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "lang", "text")
    model = language.fit(documents.where("NOT held_out"))
    return language.identify(documents.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "text"), model)


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two tokenizers' tokens go together in every document, and how well that agrees with the whole corpus."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    aligned = token_alignment.align_documents(spread(documents)).withColumn(
        "groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    aligned = stored(aligned, "aligned-tokens")
    found = token_alignment.score_links(aligned, token_alignment.pair_counts(aligned))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, without what surrounds it."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return article_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
