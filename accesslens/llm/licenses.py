"""License notices found by diagonal voting.

Every text becomes its rolling word pairs, which meet the word pairs of known
notices in a join.  A pair at word ``i`` of the text and word ``j`` of a notice
votes for the diagonal ``i - j``.  A phrase stands in the text word for word
where its diagonal has every vote.  Longer notices may have words added or left
out, which moves the rest to a diagonal nearby: neighbouring diagonals are
merged and the notice counts if enough of its pairs were met.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that must stand word for word, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wording of common notices and titles, met in part or with small changes, and their labels.
#: What tells a license from its relatives is in brackets and must stand word for word.
NOTICES = {
    "licensed under the [apache license] version [2 0]": "apache-2.0",
    "[apache license] version [2 0] january 2004 http www apache org licenses": "apache-2.0",
    "released under the [mit license]": "mit",
    "licensed under the [mit license]": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "licensed under the [isc license]": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the [bsd license]": "bsd",
    "licensed under [cc by nc] 4 0": "cc-by-nc-4.0",
    "licensed under a creative commons [attribution noncommercial 4 0] international license": "cc-by-nc-4.0",
    "licensed under [cc by sa] 4 0": "cc-by-sa-4.0",
    "licensed under a creative commons [attribution sharealike 4 0] international license": "cc-by-sa-4.0",
    "licensed under [cc by 4 0]": "cc-by-4.0",
    "licensed under a creative commons [attribution 4 0] international license": "cc-by-4.0",
    "released under [cc0 1 0] universal": "cc0-1.0",
    "this work is licensed under the [gnu general public license version 3]": "gpl-3.0",
    "[gnu general public license version 3] 29 june 2007": "gpl-3.0",
    "[gnu general public license version 2] june 1991": "gpl-2.0",
    "under the terms of the [gnu general public license] as published by the free software foundation either [version 3] of the license": "gpl-3.0",
    "under the terms of the [gnu general public license] as published by the free software foundation either [version 2] of the license": "gpl-2.0",
    "licensed under the [gnu lesser general public license version 3]": "lgpl-3.0",
    "under the terms of the [gnu lesser general public license] as published by the free software foundation either [version 3] of the license": "lgpl-3.0",
    "under the terms of the [gnu lesser general public license] as published by the free software foundation either [version 2 1] of the license": "lgpl-2.1",
    "licensed under the [gnu affero general public license version 3]": "agpl-3.0",
    "under the terms of the [gnu affero general public license] as published by the free software foundation either [version 3] of the license": "agpl-3.0",
    "subject to the terms of the [mozilla public license] v [2 0]": "mpl-2.0",
}


def _pairs(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """The word pairs of all templates with their place; a template has 2 to 64 words."""
    rows = []
    for exact, group in ((True, phrases), (False, notices)):
        for text, label in group.items():
            words = re.sub(r"[\[\]]", "", text).split()
            fixed, inside = 0, False  # bits of the pairs within brackets
            for j, word in enumerate(text.split()):
                fixed |= (inside and not word.startswith("[")) << max(j - 1, 0)
                inside = (inside or word.startswith("[")) and not word.endswith("]")
            if not 2 <= len(words) <= 64:
                raise ValueError(f"a template needs 2 to 64 words: {text!r}")
            rows += [(text, label, exact, len(words) - 1, fixed, j, a, b) for j, (a, b) in enumerate(zip(words, words[1:]))]
    schema = "template string, label string, exact boolean, n_pairs int, fixed bigint, at int, first string, second string"
    return spark.createDataFrame(rows, schema).withColumn("pair", F.xxhash64("first", "second"))


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    min_share: float = 0.8,
    max_shift: int = 3,
) -> DataFrame:
    """License labels of every document.

    ``phrases`` are counted at every place where their words stand
    consecutively.  ``notices`` are recognised from ``min_share`` of their word
    pairs on diagonals at most ``max_shift`` apart; a short one may lack the two
    pairs of one changed word, if half are met.  Words in [brackets] must all
    stand.  Columns: ``id_col``,
    ``n_words``, ``n_places`` of phrases, ``first_word`` and ``last_word`` (smallest
    and largest start of a place, from 0; null without one), ``phrase_labels``,
    ``labels`` (those and the notices'; both distinct, sorted and comma-joined)
    and ``score`` (the best template's share of pairs met).  Null and empty
    texts have no words and empty labels.  Rows that repeat an identifier are
    read as one document.
    """
    words = F.regexp_extract_all(
        F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0)
    )
    templates = _pairs(docs.sparkSession, phrases, notices)
    votes = (
        docs.select(F.col(id_col).alias("id"), words.alias("words"))
        .select("id", F.size("words").alias("n_words"), "words", F.posexplode_outer("words").alias("word_at", "one"))
        .select("id", "n_words", "word_at", "one", F.get("words", F.col("word_at") + 1).alias("two"))
        .withColumn("key", F.xxhash64("one", "two"))
        .join(
            F.broadcast(templates),  # a few hundred rows: the wording given above or by the caller
            (F.col("key") == F.col("pair")) & (F.col("one") == F.col("first")) & (F.col("two") == F.col("second")),
            "left",
        )
        .where("template IS NOT NULL OR coalesce(word_at, 0) = 0")
        .groupBy("id", "template", "label", "exact", "n_pairs", "fixed", (F.col("word_at") - F.col("at")).alias("diagonal"))
        .agg(F.max("n_words").alias("n_words"), F.bit_or(F.expr("shiftleft(1L, at)")).alias("met"))
    )
    # Neighbouring diagonals of a notice form one span; phrases stay on their own diagonal.
    along = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > max_shift)
    spans = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("id", "template", "label", "exact", "n_pairs", "fixed", "span")
        .agg(F.max("n_words").alias("n_words"), F.min("diagonal").alias("start"), F.bit_or("met").alias("met"))
        .withColumn("share", F.coalesce(F.bit_count("met") / F.col("n_pairs"), F.lit(0.0)))
    )
    place = F.col("exact") & (F.col("share") == 1)
    needed = F.least(F.col("n_pairs") * F.lit(min_share), F.greatest(F.col("n_pairs") - 2, F.col("n_pairs") / 2))
    notice = ~F.col("exact") & (F.bit_count("met") >= needed) & (F.col("met").bitwiseAND(F.col("fixed")) == F.col("fixed"))
    joined = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    return spans.groupBy("id").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.count(F.when(place, 1)).alias("n_places"),
        F.min(F.when(place, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(place, F.col("start"))).cast("bigint").alias("last_word"),
        joined(F.when(place, F.col("label"))).alias("phrase_labels"),
        joined(F.when(place | notice, F.col("label"))).alias("labels"),
        F.max("share").alias("score"),
    ).withColumnRenamed("id", id_col)
