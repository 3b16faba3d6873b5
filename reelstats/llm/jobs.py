"""Jobs that apply the corpus operators to a folder of tables.

Each job reads whole tables (`documents`, `pages`, `embeddings`, `labels`) and returns one
row per document, page, piece or neighbour. Tokenizer files are looked up in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (html_text, licence_scan, line_quality, near_duplicates, packing, piece_transducer,
                           token_alignment, token_counts, token_store, toxicity, url_rules, vector_search)
from reelstats.llm.tokenizing import read_text_file
from reelstats.session import new_work_dir
from reelstats.sources.tables import read_table

SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 1024
TOXIC_SCORE = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to a compact store, read it back, and return where each
    document starts, its number of ids (with the end id 1) and their checksum."""
    path = f"{new_work_dir(spark, 'token-store')}/store"
    token_store.write_token_store(read_table(spark, tables_dir, "documents", "doc_id", "text"), path,
                                  read_text_file(tokenizer_file("word_bpe_49k.json")), end_id=1)
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece with its place."""
    return pack_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, read_text_file(tokenizer_file("word_bpe_49k.json")),
                                  end_id=0, capacity=SEQUENCE_TOKENS)
    placed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         "ids_crc32", "sequence_id", F.col("offset").cast("long").alias("offset"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and bytes of each document, and whether it exceeds a context of 1024 tokens."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    counted = token_counts.count_tokens(docs, read_text_file(tokenizer_file("byte_bpe_50k.json")))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies (four-word shingles, similarity of 0.8 or more)
    and whether it's the one to keep."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return near_duplicates.near_duplicate_components(docs, shingle_words=4).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


#: Sites whose pages are taken or left out whatever else is known about them.
SITE_RULES = [
    url_rules.site_rule(url_rules.ALLOW, "org/"),
    url_rules.site_rule(url_rules.BLOCK, "example.org/es/"),
    url_rules.site_rule(url_rules.BLOCK, "example.org/en/1"),
    url_rules.site_rule(url_rules.ALLOW, "com/fr/"),
    url_rules.site_rule(url_rules.BLOCK, "com/de/"),
]


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages", "page_id", "url"), SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether to keep it."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "source")
    return line_quality.judge_quality(docs)


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents whose labels are never learned from, so that they can test a model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic").where(~is_held_out())
    return toxicity.fit_toxicity(docs, labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being toxic, learned from labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    scored = toxicity_model(spark, docs, tables_dir).score(docs)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


#: Short notices that always give their label, whatever else a text says.
NOTICES = [
    licence_scan.Licence("mit", "under the mit license"),
    licence_scan.Licence("apache-2", "apache license version 2"),
    licence_scan.Licence("cc-by-nc", "cc by nc"),
]


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes: how often and where it has one of the
    short notices, their labels, all labels, and the best score of any licence."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = licence_scan.find_licences(docs, NOTICES + licence_scan.LICENCES)
    notices = F.filter("licences", lambda p: p.licence < len(NOTICES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(
        F.transform(places, lambda p: p.label))), ",")
    return found.select("doc_id", "n_words", "licences", notices.alias("notices")).select(
        "doc_id", "n_words", F.size("notices").cast("long").alias("n_base"),
        F.array_min("notices.start").cast("long").alias("first_word"),
        F.array_max("notices.start").cast("long").alias("last_word"),
        labels(F.col("notices")).alias("base_labels"), labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max("licences.score"), F.lit(0.0)).alias("score"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return vector_search.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut each document: numbers of tokens,
    groups and links, how common the linked pairs are, and a digest of the groups."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    aligned = token_alignment.align_tokens(docs, read_text_file(tokenizer_file("byte_bpe_50k.json")), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether decoding them gives the text again."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    decoded = piece_transducer.decode_pieces(piece_transducer.encode_pieces(docs, model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
