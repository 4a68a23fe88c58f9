"""Ready-made corpus jobs over a folder of tables, one per operator.

Each takes ``(spark, folder)`` and returns a DataFrame. Tokenizer files are looked up in
``tokenizers``, a folder that defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trademill.llm.fixed_point import fixed_point
from trademill.llm.hard_negatives import mine_negatives
from trademill.llm.language import identify_languages, learn_languages
from trademill.llm.packing import pack_pieces, read_merges, tokenize_pieces
from trademill.llm.quality import learn_quality, learn_word_vectors, score_quality
from trademill.llm.sentence_pieces import decode_texts, encode_texts, read_piece_model
from trademill.llm.shingle_join import similar_documents
from trademill.llm.toxicity import learn_toxicity, score_toxicity
from trademill.llm.vector_codes import encode_vectors, learn_codebooks
from trademill.llm.vector_search import top_products
from trademill.llm.window_packing import pack_windows, read_word_merges
from trademill.llm.word_pieces import count_tokens, read_vocabulary
from trademill.sources.tables import materialize, read_table

#: A document is kept when its quality score reaches this.
QUALITY_THRESHOLD = 0.3
END_OF_TEXT = 2
END_OF_DOCUMENT = 1
#: Totals of at most so many labels go to every task.
FEW_LABELS = 100_000


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(key: str, folds: int) -> Column:
    """A document's fold: a stable number from its key, to hold some documents out of learning."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds of those with a known one."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 4) == 2
    model = learn_languages(documents.where(~held_out))
    return identify_languages(documents, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The number of word pieces of every document."""
    vocabulary = read_vocabulary(_tokenizer("byte_bpe_50k.json", tokenizers))
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of the toxicity categories for every document, and whether it is toxic."""
    documents = read_table(spark, folder, "documents")
    return score_toxicity(documents, learn_toxicity(documents, read_table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences of 1024 tokens."""
    merges = read_merges(_tokenizer("byte_bpe_50k.json", tokenizers))
    pieces = tokenize_pieces(read_table(spark, folder, "documents"), merges, END_OF_TEXT)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest product in fixed point (64ths)."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    fixed = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(finite).select("vec_id", fixed.alias("embedding"))
    found = top_products(vectors.where(F.col("vec_id") % 20 == 0), vectors)
    return found.withColumn("score", F.col("score").cast("long"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four of five folds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    vectors = learn_word_vectors(documents)
    model = learn_quality(documents.where(~held_out), read_table(spark, folder, "labels"), vectors=vectors)
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent, over all documents."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The piece ids of every document, and the MD5 digest of the text that they decode to."""
    model = read_piece_model(_tokenizer("piece_bpe_32k.model", tokenizers))
    encoded = encode_texts(read_table(spark, folder, "documents"), model)
    # Ids travel with their document's id, which several rows may share.
    decoded = decode_texts(encoded.select(F.struct("doc_id", "ids").alias("row"), "ids"), model, key="row")
    return decoded.select("row.doc_id", "row.ids", F.md5("text").alias("decoded_md5"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector (in 4096ths) as eight numbers of codebook entries, in hexadecimal digits.

    ``error`` is the squared distance to what the code stands for, ``label_error`` its sum over the vectors of one
    label, and ``codebooks_sha256`` the digest of all codebook entries.
    """
    rows = read_table(spark, folder, "embeddings").select(F.struct("vec_id", "label").alias("row"), "embedding")
    vectors = materialize(fixed_point(rows, 4096, key="row"))
    codebooks = learn_codebooks(vectors, key="row")
    coded = materialize(encode_vectors(vectors, codebooks, key="row").select("row.*", "code", "error"))
    totals = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    if totals.count() <= FEW_LABELS:
        totals = F.broadcast(totals)
    digest = F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))), 256)
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256")
    )


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives (in 256ths) for every hundredth vector and each of its five nearest of the same label."""
    vectors = fixed_point(embeddings.select(F.struct("vec_id", "label").alias("row"), "embedding"), 256, key="row")
    return mine_negatives(vectors.select("row.*", "vector"), "vec_id % 100 = 0")


def packed_windows(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in windows of 2048 tokens that hardly need padding."""
    merges = read_word_merges(_tokenizer("word_bpe_49k.json", tokenizers))
    packed = pack_windows(read_table(spark, folder, "documents"), merges, END_OF_DOCUMENT)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
