"""License notices in texts, found by diagonal voting over word pairs.

Every pair of neighbouring words of a text is hashed and joined to the places where the known
phrases hold that pair.  A match votes for a diagonal: the text position at which the phrase would
begin.  A diagonal that all pairs of a phrase vote for is an exact occurrence; in longer notices,
votes of neighbouring diagonals are merged, so that a word more or less doesn't hide them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.tables import table

#: Short phrases that name a license; each place where their words stand side by side counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Wording of whole notices, which tells versions and variants apart.
NOTICES = {
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this work is licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by nd 4 0": "cc-by-nd-4.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}
#: Share of a notice's word pairs that a span must hold, and how far apart merged diagonals may lie.
COVERAGE, DRIFT = 0.8, 2
#: Notices that begin within so many words of each other compete; those with the largest share found win.
RIVALS = 12
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands for the end of a text among the pair hashes, so that each text has a match that tells its length.
END = 0


def _pairs(words: Column) -> Column:
    """A hash of each word with its successor; the last word is hashed alone."""
    return F.transform(words, lambda word, i: F.xxhash64(word, F.coalesce(F.get(words, i + 1), F.lit(""))))


def _templates(spark: SparkSession) -> DataFrame:
    """Places of word pairs in phrases and notices; their number is fixed by the two tables above."""
    entries = [(p, label, True) for p, label in PHRASES.items()] + [(p, label, False) for p, label in NOTICES.items()]
    rows = F.array(*(F.struct(F.lit(i).alias("template"), F.lit(p).alias("phrase"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
                     for i, (p, label, exact) in enumerate(entries)))
    words = F.split("phrase", " ")
    places = (spark.range(1).select(F.inline(rows)).select("template", "label", "exact", (F.size(words) - 1).alias("pairs"), words.alias("words"))
              .select("template", "label", "exact", "pairs", F.posexplode(_pairs(F.col("words"))).alias("place", "hash")).where("place < pairs"))
    return places.union(spark.range(1).select(F.lit(-1), F.lit(""), F.lit(False), F.lit(0), F.lit(0), F.lit(END).cast("long")))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License labels of every whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of PHRASES), ``first_word`` and
    ``last_word`` (the first and last of these places, words counted from 0, else null),
    ``base_labels`` (labels of the phrases found), ``labels`` (those of NOTICES too; both sorted and
    joined by commas, empty without a find) and ``score`` (the best share of a phrase or notice found).

    A-Z are lower-cased; a null text is empty.  One row per input row; rows that repeat both id and
    text get equal results, as do rows without id.  Other columns are not read.
    """
    text = F.coalesce(F.translate(F.col(text_column), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))
    words = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), F.xxhash64(text).alias("text"))
    hashes = words.select("doc_id", "text", F.posexplode(F.concat(_pairs(F.col("words")), F.array(F.lit(END).cast("long")))).alias("word", "hash"))
    matches = hashes.join(F.broadcast(_templates(docs.sparkSession)), "hash")

    document = ["doc_id", "text"]
    diagonals = (matches.groupBy(*document, "template", "label", "exact", "pairs", (F.col("word") - F.col("place")).alias("start"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("found"), F.count("*").alias("rows")))
    order = Window.partitionBy(*document, "template").orderBy("start")
    apart = F.coalesce(F.col("exact") | (F.col("start") - F.lag("start").over(order) > DRIFT), F.lit(True))
    spans = (diagonals.withColumn("span", F.sum(apart.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*document, "template", "label", "exact", "pairs", "span")
             .agg(F.min("start").cast("long").alias("start"), F.bit_or("found").alias("found"), F.max("rows").alias("rows"))
             .withColumn("share", F.bit_count("found") / F.greatest("pairs", F.lit(1))))
    end, base = F.col("template") == -1, F.col("exact") & (F.col("share") == 1)
    whole = (F.col("template") >= 0) & ~F.col("exact") & (F.col("share") >= COVERAGE)
    rivals = Window.partitionBy(*document).orderBy("start").rangeBetween(-RIVALS, RIVALS)
    notice = F.coalesce(whole & (F.col("share") == F.col("best")), F.lit(False))
    joined = lambda of: F.array_join(F.sort_array(F.collect_set(F.when(of, F.col("label")))), ",")
    return (spans.withColumn("best", F.max(F.when(whole, F.col("share"))).over(rivals)).groupBy(*document)
            .agg(F.max(F.when(end, F.col("start"))).alias("n_words"), F.count_if(base).alias("n_base"),
                 F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
                 joined(base).alias("base_labels"), joined(base | notice).alias("labels"),
                 F.coalesce(F.max(F.when(base | notice, F.col("share"))), F.lit(0.0)).alias("score"), F.max(F.when(end, F.col("rows"))).alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).drop("text", "copies", "copy"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents."""
    return scan_licenses(table(spark, folder, "documents"))
