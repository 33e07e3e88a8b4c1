"""Training-data jobs over a data folder's documents, pages, labels and embeddings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.llm.codes import vector_codes
from ordercast.llm.common import bounded_examples, cut_lineage
from ordercast.llm.exact import ascii_lower, exact_groups
from ordercast.llm.language import LanguageModel, fit_languages, identify
from ordercast.llm.mixing import mix_layout, mixed_sizes
from ordercast.llm.packing import cut_documents, most_pieces, pack, read_ranks
from ordercast.llm.pages import extract_main_text
from ordercast.llm.phrases import collocations, phrase_counts
from ordercast.llm.quality import QualityModel, fit_quality, score_quality
from ordercast.llm.secrets import find_secrets, learn_randomness
from ordercast.llm.simhash import simhash_groups
from ordercast.llm.toxicity import fit_toxicity, score_toxicity
from ordercast.llm.vectors import near_duplicate_vectors, nearest
from ordercast.sources.tables import read_table

#: Labelled texts of each class that a model is fitted on, at most.
EXAMPLES_PER_CLASS = 2000
LANGUAGE_EXAMPLES = 600
TOXICITY_EXAMPLES = 1000
SEQUENCE_TOKENS = 1024
#: Ends each document in a packed sequence.
END_ID = 2
#: Marks that the vocabulary has an id for.
SPECIAL_IDS = {"<|endoftext|>": 50256}
#: From this score on, a text counts as good or as toxic.
ACCEPT = 0.7


def held_out(folds: int, fold: int):
    """Whether a document is kept from learning: a fixed share by its id's checksum.

    One without an id is not, though no label can name it either.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return fit_quality(bounded_examples(docs, labels.where(~held_out(4, 2)), "quality",
                                        EXAMPLES_PER_CLASS))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learnt from three quarters of the quality labels."""
    docs = read_table(spark, folder, "documents")
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"))


def learn_languages(docs: DataFrame) -> LanguageModel:
    return fit_languages(bounded_examples(docs, docs.where(~held_out(4, 2)), "lang",
                                          LANGUAGE_EXAMPLES))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the tagged ones."""
    docs = read_table(spark, folder, "documents")
    return identify(docs, learn_languages(docs), keep=["doc_id"]).select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"), "accepted")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by the fingerprint of their 3-word shingles."""
    return simhash_groups(read_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_tokens(read_table(spark, folder, "documents"), with_ids=False)


def pack_tokens(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """The documents' pieces, with their token ids if asked for, and their places in the sequences."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = cut_documents(docs, ranks, END_ID, SEQUENCE_TOKENS, with_ids=with_ids,
                           special=SPECIAL_IDS)
    return pack(pieces, SEQUENCE_TOKENS, expected=most_pieces(docs, SEQUENCE_TOKENS))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the known shapes, their digest, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, learn_randomness(docs), keep=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("secrets", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of embeddings with a cosine of 0.9 and more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learnt from two thirds of the toxicity labels."""
    docs, labels = (read_table(spark, folder, x) for x in ("documents", "labels"))
    model = fit_toxicity(bounded_examples(docs, labels.where(~held_out(3, 1)), "toxic",
                                          TOXICITY_EXAMPLES))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(3, 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= ACCEPT).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = extract_main_text(read_table(spark, folder, "pages"), keep=["page_id", "url"])
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of each document, by source weights 3, 1, 2."""
    return mixed_sizes(mix_layout(read_table(spark, folder, "documents"))).drop("source")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text but for the case of A-Z, and which one of them stays."""
    docs = read_table(spark, folder, "documents")
    return exact_groups(docs.withColumn("text_sha256", F.sha2(ascii_lower(F.col("text")), 256)),
                        keep=["text_sha256"])


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for each embedding, with its error and that of all rows of its label."""
    coded, books = vector_codes(read_table(spark, folder, "embeddings"), keep=["label"])
    coded = cut_lineage(coded)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, coded.label.eqNullSafe(totals.of))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two to four words that stand out most in each language."""
    return collocations(phrase_counts(read_table(spark, folder, "documents")))
