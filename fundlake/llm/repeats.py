"""Removing runs of lines that documents share.

Every three consecutive lines form a window; windows overlap, and a text of fewer
lines is one window. One or two lines that already hold a long passage form a window
too, so that a copied paragraph is found between a document's own lines. Of equal
windows anywhere in the corpus, the first by ``doc_id`` and place stays and the lines of
the others go. A removed line so always has an earlier copy, and the earliest copy is
never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.common import staged, table

LINES = 3
#: One or two lines with more words than this form a window of their own.
PASSAGE_WORDS = 50

_LINES = r"split(text, '\n', -1)"
#: A blank line has no hash; words are counted by the spaces between them.
_HASHED = f"""
transform({_LINES}, line -> struct(
  if(trim(line) = '', null, xxhash64(line)) as hash,
  length(trim(line)) - length(replace(trim(line), ' ', '')) + 1 as words))
"""
_RUNS = f"""
transform(sequence(0, greatest(size(lines) - {LINES}, 0)), i -> struct(i as place, slice(lines, i + 1, {LINES}).hash as hashes))
"""
_PASSAGES = f"""
filter(
  transform(lines, (line, i) -> struct(i as place, case
    when line.words > {PASSAGE_WORDS} then array(line.hash)
    when line.words + get(lines, i + 1).words > {PASSAGE_WORDS} then array(line.hash, get(lines, i + 1).hash) end as hashes)),
  w -> w.hashes is not null)
"""


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` without repeated windows, ``n_lines`` and ``n_removed``.

    Rows without a ``doc_id`` are dropped. Rows that repeat both id and text count as one
    document and are treated alike. Null texts stay null. Windows of blank lines only are
    no repetition.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("version")).filter("doc_id is not null")
    windows = (
        documents.select("doc_id", "version", F.expr(_HASHED).alias("lines"))
        .select("doc_id", "version", F.expr(f"inline(concat({_RUNS}, {_PASSAGES}))"))
        .filter("exists(hashes, h -> h is not null)")
        .select("doc_id", "version", "place", F.size("hashes").alias("n"), F.xxhash64("hashes", F.size("hashes")).alias("hash"))
    )
    here = F.struct("doc_id", "version", "place")
    repeated = windows.groupBy("hash").agg(F.count("*").alias("copies"), F.min(here).alias("first")).filter("copies > 1").drop("copies")
    later = windows.join(repeated, "hash").filter(here != F.col("first"))
    covered = staged(later.groupBy("doc_id", "version").agg(F.collect_set(F.struct("place", "n")).alias("covered")), "covered")
    gone = F.expr("flatten(transform(covered, w -> sequence(w.place, w.place + w.n - 1)))")
    # What is covered grows with the corpus, so it is never broadcast.
    return documents.join(covered.hint("merge"), ["doc_id", "version"], "left").withColumn("all", F.expr(_LINES)).withColumn(
        "kept", F.when(F.col("covered").isNotNull(), F.array_except(F.expr("sequence(0, size(all) - 1)"), gone))
    ).select(
        "doc_id",
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.expr(r"array_join(transform(kept, i -> all[i]), '\n')")).alias("text"),
        F.coalesce(F.size("all"), F.lit(0)).alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(F.size("all") - F.size("kept")).alias("n_removed"),
    )


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents' texts without runs of lines that an earlier document holds."""
    return drop_repeated_lines(table(spark, root, "documents"))
