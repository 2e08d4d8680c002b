"""The operators of this package applied to whole tables of a folder.

Each function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Files that a job writes on the way
go under the session's ``spark.checkpoint.dir``.  Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvlake.llm import archive, byte_pairs, chat, filter_audit, language, mixing, near, neighbours, packing, phrases, quality, repeats, token_files
from kvlake.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether it passes the base rules and those of its language and source."""
    return quality.judged(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2, 1, 5, 2, 1 and so on."""
    return mixing.mixed_sizes(_table(spark, folder, "documents"), weights=(5, 2, 1), most_repeats=3)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many lie in passages of 35 words that recur, and a digest of the others."""
    cut = repeats.without_repeats(_table(spark, folder, "documents"), window=35)
    return cut.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of partners."""
    return near.near_duplicates(_table(spark, folder, "documents"), threshold=0.8)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report from them where each document lies."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_path(), end_id=2)
    return token_files.token_index(spark, path)


def _held_out(doc_id: Column) -> Column:
    """A quarter of the documents, which the language filter never learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(~_held_out(F.col("doc_id"))))
    found = language.identified(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", _held_out(F.col("doc.doc_id")).alias("held_out"), "lang_pred", "score")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where the pieces of each document lie in sequences of 2,048 tokens, with a checksum of their ids."""
    pieces = packing.packed(docs, tokenizer_path(), end_id=1, window=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences next to lexical neighbours."""
    return packed_pieces(_table(spark, folder, "documents"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one begins with, rendered as a transcript."""
    return chat.transcripts(_table(spark, folder, "conversations"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and report what the archives hold for each."""
    path = new_work_dir(spark, "archives")
    archive.write_archives(_table(spark, folder, "pages"), path)
    return archive.archive_index(spark, path)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), lambda: F.col("vec_id") % 100 == 0, k=10)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents by a rank file and decode them again, with digests of the ids and of the decoded bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    ids = byte_pairs.encoded(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    ids = ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return byte_pairs.decoded(ids, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order in which they may be applied."""
    return filter_audit.audited(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two or three words of each language."""
    return phrases.phrases(_table(spark, folder, "documents"), most=2000, least=10)
