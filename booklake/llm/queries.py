"""Ready-to-run jobs over the corpus tables of one folder; each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booklake.llm import alignment, chat, decontamination, html_text, near_duplicates, neighbours, personal_data, quality, repeated_passages, shingle_join, tokens, toxicity
from booklake.llm.labelled import held_out


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _training_labels(spark: SparkSession, root: str, column: str) -> DataFrame:
    """(doc_id, label) without the third of the documents that is held out."""
    return _table(spark, root, "labels").where(~held_out()).select("doc_id", F.col(column).alias("label"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learnt from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents")
    field = quality.fit_quality(docs, _training_labels(spark, root, "quality"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(field).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = near_duplicates.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word count, words removed as repeated passages, and a digest of the words kept."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learnt from toxic examples among two thirds of the labelled ones."""
    docs = _table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, _training_labels(spark, root, "toxic"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, and where."""
    return decontamination.benchmark_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in parts, and whether decoding them gives the text back."""
    model = tokens.read_model()
    parts = tokens.encode_texts(_table(spark, root, "documents"), model)
    same = tokens.decoded(model) == F.coalesce("text", F.lit(""))
    return parts.select("doc_id", "part", F.size("ids").alias("n_pieces"), same.alias("lossless"), "ids")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return _table(spark, root, "pages").select("page_id", "url", html_text.visible_text().alias("text"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of what the patterns find."""
    docs = _table(spark, root, "documents")
    found = docs.select("doc_id", personal_data.personal_spans(personal_data.fit_tagger(docs)).alias("f"))
    kind = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s.kind), s.start, s.stop)), ",")
    kinds = F.transform("f.base", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("f.base")), 256).alias("base_sha256"), listed(F.col("f.spans")).alias("spans"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Each formatted conversation's size, and digests of its turns and of the answers to learn, as read back from it."""
    read = chat.read_back(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of five-word shingles, and the group of documents that share 80 % of theirs."""
    return shingle_join.similar_documents(_table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How every document's tokens of a byte-level and of a SentencePiece vocabulary align."""
    return alignment.align_with_files(_table(spark, root, "documents"))
