"""Apply per-document decisions to the documents themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NO_ID = -(1 << 63)


def text_key(text: str = "text") -> Column:
    """A hash of the text that, with doc_id, tells rows apart that repeat a doc_id."""
    return F.xxhash64(F.col(text).cast("string"))


def keep_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that ``decisions (doc_id, text_key, kept)`` keep.

    Of rows that repeat both doc_id and text one stays. Rows without a decision stay.
    """
    def keys(doc_id: Column, text: Column) -> list[Column]:
        return [F.coalesce(doc_id.cast("long"), F.lit(_NO_ID)).alias("_kept_id"), text.alias("_kept_text")]

    gone = (decisions.groupBy(*keys(F.col("doc_id"), F.col("text_key"))).agg(F.max("kept").alias("kept"))
                     .where("not kept").drop("kept"))
    stays = docs.select("*", *keys(F.col("doc_id"), text_key())).join(gone, ["_kept_id", "_kept_text"], "left_anti")
    turn = F.row_number().over(Window.partitionBy("_kept_id", "_kept_text").orderBy("_kept_id"))
    return stays.withColumn("_kept_turn", turn).where("_kept_turn = 1").select(*docs.columns)
