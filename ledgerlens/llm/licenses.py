"""Finds licence notices in documents by Dice coefficient over word bigrams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import whole_text

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. ")
BSD_DISCLAIMER = "This software is provided by the copyright holders and contributors \"as is\""

# Licence notices as their publishers word them, by SPDX identifier where there is one.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be "
                     "used to endorse or promote products derived from this software without specific prior written "
                     "permission. " + BSD_DISCLAIMER),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("all-rights-reserved", "All rights reserved."),
]
for _short, _name, _versions in [("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")),
                                 ("LGPL", "Library General", ("2",)), ("AGPL", "Affero General", ("3",))]:
    for _version in _versions:
        _license = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        NOTICES += [
            (_license, f"This work is licensed under the GNU {_name} Public License, version {_version}."),
            (_license, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                       f"{_name} Public License as published by the Free Software Foundation, either version {_version} of "
                       f"the License, or (at your option) any later version.")]
for _short, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _port in [("3.0", "Unported"), ("4.0", "International")]:
        NOTICES += [
            (f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}."),
            (f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons {_name} {_version} {_port} License.")]


def normalised_words(text: Column) -> Column:
    """The runs of letters and digits in lower case; single spaces are not touched on the way."""
    other = r"[^\p{L}\p{N}]"
    return F.split(F.trim(F.regexp_replace(F.lower(text), rf" {other}+|[^\p{{L}}\p{{N}} ]{other}*", " ")), " ")


def word_bigrams(words: Column) -> Column:
    """All pairs of neighbouring words, in order."""
    others = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, others), F.slice(words, 2, others), lambda a, b: F.concat(a, F.lit(" "), b))


def best_window(least_dice: float) -> Column:
    """(common, dice, first, last) of the window around a seed that is most like the notice, or null.

    Reads the columns pairs, of, length (with repeated bigrams), seed_at, found (the notice's bigrams among the
    pairs) and before (the previous seed, whose own windows start up to there).
    Windows start and end with bigrams of the notice.  For each start the end
    is chosen by counts alone, and distinct bigrams are compared for those.
    """
    def best_end(start: Column) -> Column:
        return F.array_max(F.transform(F.filter("found", lambda e: e["at"] >= F.col("seed_at")), lambda e: F.struct(
            (2 * F.least(e["rank"] - start["rank"] + 1, "length") / (e["at"] - start["at"] + 1 + F.col("length"))).alias("most"),
            start["at"].alias("first"), e["at"].alias("last"))))

    def judged(window: Column) -> Column:
        own = F.array_distinct(F.slice("pairs", window["first"] + 1, window["last"] - window["first"] + 1))
        common = F.size(F.array_intersect(own, F.col("of")))
        return F.struct(common.alias("common"), (2 * common / (F.size(own) + F.size("of"))).alias("dice"),
                        window["first"].alias("first"), window["last"].alias("last"))

    starts = F.filter("found", lambda s: (s["at"] <= F.col("seed_at")) & (s["at"] > F.col("before")))
    windows = F.filter(F.transform(starts, best_end), lambda w: w["most"] >= least_dice / (2 - least_dice))
    return F.array_max(F.filter(F.transform(windows, judged), lambda w: w["dice"] >= least_dice))


def scan_licenses(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, least_dice: float = 0.8,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences that passages of a document state, wherever in a line or across lines they stand.

    A passage states a licence if 2 * common / (own + notice's), counted in
    distinct word bigrams, is ``least_dice`` or more.  It then has so many of
    the notice's bigrams that at least one of a few chosen ones, the seeds, is
    among them; only the surroundings of seeds are compared.  Of overlapping
    passages the one with most in common with its notice counts, so a notice
    isn't taken for that of a similar licence.  ``notices`` is broadcast: it is
    a list in the program, not a table that grows.

    Returns ``id_column``, license, dice (the best passage's) and passages
    (how many state it), one row per document and licence.  Documents that
    state none, null and empty texts have no row.  Rows that repeat an id are
    reported together.  Notices of one word can't be found.
    """
    spark = documents.sparkSession
    ratio = least_dice / (2 - least_dice)
    size = F.size("of")
    templates = (spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, text string")
                 .withColumn("all", word_bigrams(normalised_words(F.col("text"))))
                 .select("notice", "license", F.array_distinct("all").alias("of"), F.size("all").alias("length"))
                 .withColumn("reach", F.floor(size / ratio + 1e-9).cast("int") + F.col("length") - size))
    # Long bigrams are rare in other text.
    by_length = F.transform("of", lambda b: F.struct((-F.length(b)).alias("order"), b.alias("bigram")))
    seeds = F.slice(F.array_sort(by_length), 1, size - F.ceil(size * ratio - 1e-9).cast("int") + 1)
    by_seed = (templates.where(size > 0).withColumn("seeds", F.transform(seeds, lambda s: s["bigram"]))
               .withColumn("seed", F.explode("seeds")))

    words = documents.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                             normalised_words(whole_text(text_column)).alias("words"))
    pairs = (words.select("id", "row", "words", F.posexplode("words").alias("at", "word"))
             .withColumn("pair", F.concat("word", F.lit(" "), F.get("words", F.col("at") + 1))))
    start = F.greatest(F.col("at") - F.col("reach") + 1, F.lit(0))
    around_seed = F.slice("words", start + 1, F.col("at") - start + F.col("reach") + 1)
    # explode makes Spark cut the surroundings out at once, before it holds a whole text for each seed.
    near = (pairs.join(F.broadcast(by_seed), F.col("pair") == F.col("seed"))
            .select("id", "row", "notice", "license", "of", "length", "seeds", (F.col("at") - start).alias("seed_at"),
                    start.alias("start"), F.explode(F.array(around_seed)).alias("words"))
            .withColumn("pairs", word_bigrams(F.col("words"))))
    # Most surroundings have too little of the notice, which one comparison shows.
    likely = near.where(F.size(F.array_intersect("pairs", "of")) >= size * ratio - 1e-9)
    places = F.filter(F.sequence(F.lit(0), F.size("pairs") - 1), lambda i: F.array_contains("of", F.get("pairs", i)))
    earlier = F.filter("found", lambda f: (f["at"] < F.col("seed_at")) & F.array_contains("seeds", F.get("pairs", f["at"])))
    passages = (likely.withColumn("found", F.transform(places, lambda i, k: F.struct(i.alias("at"), k.alias("rank"))))
                .withColumn("before", F.coalesce(F.array_max(earlier)["at"], F.lit(-1)))
                .withColumn("best", F.explode(F.array_compact(F.array(best_window(least_dice)))))
                .select("id", "row", "license", (F.col("start") + F.col("best.first")).alias("first"), F.struct(
                    "best.common", "best.dice", (-F.col("start") - F.col("best.first")).alias("first"),
                    (F.col("start") + F.col("best.last")).alias("last"), "notice").alias("rank"))
                .distinct())
    longest = templates.agg(F.max("reach")).first()[0] or 0
    around = Window.partitionBy("row").orderBy("first").rangeBetween(-longest, longest)
    better = F.exists("others", lambda o: (o["rank"] > F.col("rank")) & (o["first"] <= F.col("rank.last"))
                      & (o["rank"]["last"] >= F.col("first")))
    return (passages.withColumn("others", F.collect_list(F.struct("first", "rank")).over(around)).where(~better)
            .groupBy(F.col("id").alias(id_column), "license")
            .agg(F.max("rank.dice").alias("dice"), F.count(F.lit(1)).alias("passages")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that all documents state."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
