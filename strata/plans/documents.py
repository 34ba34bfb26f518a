"""Document and label table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table


def unlabelled_documents(spark: SparkSession, data_dir: str, form: str = "anti") -> DataFrame:
    """Documents without a quality label.

    ``form='anti'`` (the default) is an anti-join: NULL label keys never match.
    ``form='not_in'`` follows SQL NOT IN: one NULL among the label keys empties
    the result.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "n_chars")
    labels = read_table(spark, data_dir, "labels").select("doc_id")
    out = docs.join(labels, "doc_id", "left_anti")
    if form == "not_in":
        null_keys = labels.select(F.count_if(F.col("doc_id").isNull())).scalar()
        out = out.where(F.col("doc_id").isNotNull() & (null_keys == 0))
    elif form != "anti":
        raise ValueError("form must be 'anti' or 'not_in'")
    return out


UNLABELLED_DOCUMENTS_SQL = """
SELECT doc_id, lang, n_chars FROM documents
WHERE doc_id NOT IN (SELECT doc_id FROM labels)
"""


def document_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count, non-null count and distinct count of every column of documents ⟕ labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    joined = docs.join(labels, "doc_id", "left")
    cols = ["doc_id", "text", "lang", "source", "n_chars", "quality", "toxic"]
    types = {f.name: f.dataType.simpleString() for f in joined.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += [F.count(c).alias(f"nn_{c}"), F.countDistinct(c).alias(f"nd_{c}")]
    wide = joined.agg(*aggs)
    stacked = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"nn_{c}").alias("non_null"), F.col(f"nd_{c}").alias("distinct"))
        for c in cols])).alias("s"))
    return stacked.select("s.column_name", "s.data_type", F.col("_rows").alias("rows"),
                          "s.non_null", "s.distinct")
