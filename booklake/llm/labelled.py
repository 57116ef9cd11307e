"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and label; rows with a NULL in either are left out.
    The drawn labels are small by that limit, so they are sent to the
    documents instead of shuffling texts.
    """
    drawn = labels.select("doc_id", "label").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
