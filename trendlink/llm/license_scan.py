"""License notices in documents, found with DataFrame functions only.

Texts are read in overlapping windows. MinHash bands of a window's word
n-grams retrieve notices that it may hold; the share of a notice's n-grams
that the window holds then decides. There are as many bands as it takes for
a window that holds a notice to be retrieved with ``1 - MISS`` odds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlink.llm.storage import stored

MISS = 1e-4

# Notices in common use, by SPDX identifier. Sentences that several licenses
# share are given with as much of what follows as tells them apart.
_FREE = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software; " + _FREE.format("General Public License", ";", "2")),
    ("GPL-3.0", "This program is free software: " + _FREE.format("General Public License", ",", "3")),
    ("AGPL-3.0", "This program is free software: " + _FREE.format("Affero General Public License", ",", "3")),
    ("LGPL-2.1", "This library is free software; " + _FREE.format("Lesser General Public License", ";", "2.1")),
    ("LGPL-3.0", "This library is free software: " + _FREE.format("Lesser General Public License", ",", "3")),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", _CC.format("Attribution")),
    ("CC-BY-SA-4.0", _CC.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", _CC.format("Attribution-NonCommercial")),
    ("CC-BY-ND-4.0", _CC.format("Attribution-NoDerivatives")),
    ("CC-BY-NC-SA-4.0", _CC.format("Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-NC-ND-4.0", _CC.format("Attribution-NonCommercial-NoDerivatives")),
]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _grams(words: str, n: int) -> Column:
    """Hash of every run of ``n`` words of an array column; a shorter array has
    none. The column must exist: an expression would be evaluated again for
    every run."""
    runs = F.sequence(F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(1)))
    return F.filter(F.transform(runs, lambda i: F.when(F.size(words) >= n, F.xxhash64(F.slice(words, i, n)))), lambda g: g.isNotNull())


def _bands(grams: Column, number: int) -> Column:
    """One least hash for each of ``number`` hash functions, marked with it."""
    return F.array(*[F.xxhash64(F.array_min(F.transform(grams, lambda g: F.xxhash64(g, F.lit(k)))), F.lit(k)) for k in range(number)])


def required_words(notice: list[str], n: int, share: float) -> set[str]:
    """Words of which a text must hold one to hold ``share`` of the notice's
    n-grams: without them too few n-grams are left."""
    grams, chosen = [set(notice[i:i + n]) for i in range(len(notice) - n + 1)], set()
    for word in sorted(set(notice), key=lambda w: (-len(w), w)):
        if sum(not (g & chosen) for g in grams) < share * len(grams):
            break
        chosen.add(word)
    return chosen


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, words: int = 5, share: float = 0.8,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every place where a document holds at least ``share`` of a notice's
    ``words``-word n-grams: ``doc_id``, ``license``, ``notice``, first word and
    end word (counting runs of letters and digits) and the share held.

    ``notices`` are pairs of a license name and a text of ``words`` words or
    more; their tables are small and travel with the plan. Null and empty
    texts hold none. Repeated rows give one match for each place.
    """
    spark = docs.sparkSession
    known = (spark.createDataFrame(notices, "license string, notice string").withColumn("words", _words(F.col("notice")))
             .withColumn("grams", F.array_distinct(_grams("words", words))))
    listed = [r for r in known.select("words", "license", "notice", "grams").collect() if r["grams"]]
    anchors = sorted(set().union(*(required_words(r["words"], words, share) for r in listed)))

    # Notices of like length, within a factor of two, share their windows.
    classes: dict[int, list] = {}
    for r in listed:
        classes.setdefault((len(r["grams"]) - 1).bit_length(), []).append(r)

    # Cheap and lossless: a text without any required word cannot hold a notice.
    # The others are cut and hashed once for all classes.
    rows = stored(docs.where(F.lower(text_column).rlike("|".join(anchors)))
                  .select(F.col(id_column).alias("doc_id"), _words(F.col(text_column)).alias("words"))
                  .select("doc_id", _grams("words", words).alias("grams")), "license-candidates")
    found = None
    for notices_ in classes.values():
        sizes = [len(r["grams"]) for r in notices_]
        step = max(1, max(sizes) // 2)
        size = max(sizes) + step - 1                   # some window holds any run of max(sizes)
        alike = min(math.ceil(share * n) / (size + n - math.ceil(share * n)) for n in sizes)
        number = math.ceil(math.log(MISS) / math.log(1 - alike)) if alike < 1 else 1
        same = (spark.createDataFrame([(r["license"], r["notice"], r["grams"]) for r in notices_], "license string, notice string, wanted array<long>")
                .withColumn("bands", _bands(F.col("wanted"), number)))
        marks = sorted({b for r in same.select("bands").collect() for b in r[0]})
        windows = (rows.select("doc_id", F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size("grams"), F.lit(1)), F.lit(step)), lambda i: F.struct(
                       i.alias("at"), F.slice("grams", i, size).alias("part")))).alias("w"))
                   .select("doc_id", "w.at", "w.part", F.explode(F.array_intersect(_bands(F.col("w.part"), number), F.array(*map(F.lit, marks)))).alias("band")))
        hits = (windows.join(F.broadcast(same.select("license", "notice", "wanted", F.explode("bands").alias("band"))), "band")
                .withColumn("held", F.size(F.array_intersect("part", "wanted")) / F.size("wanted")).where(F.col("held") >= share)
                # A window may also hold parts of a neighbouring notice: every run that is no longer than the notice allows is judged alone.
                .withColumn("run", F.explode(F.filter(F.transform("part", lambda g, i: F.struct(i.alias("at"), F.when(
                    F.array_contains("wanted", g), F.slice("part", i + 1, F.ceil(F.size("wanted") / share).cast("int"))).alias("grams"))), lambda r: r["grams"].isNotNull())))
                .withColumn("got", F.array_intersect("run.grams", "wanted"))
                .withColumn("held", F.size("got") / F.size("wanted")).where(F.col("held") >= share)
                .withColumn("start_word", F.col("at") + F.col("run.at") - 1)
                .select("doc_id", "license", "notice", "start_word", (F.col("start_word") - 1 + words + F.array_max(
                    F.transform("got", lambda g: F.array_position("run.grams", g)))).alias("end_word"), "held", F.size("wanted").alias("size")).distinct())
        found = hits if found is None else found.unionByName(hits)
    # Like notices share places: the best matches stay, each where no better one lies.
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("held")).alias("missed"), (-F.col("size")).alias("short"), (F.col("end_word") - F.col("start_word")).alias("span"),
                                                  "start_word", "end_word", "notice", "license", "held")))
    apart = lambda kept, hit: ~F.exists(kept, lambda k: (k["start_word"] < hit["end_word"]) & (hit["start_word"] < k["end_word"]))
    best = F.aggregate("ranked", F.filter("ranked", lambda hit: F.lit(False)), lambda kept, hit: F.when(apart(kept, hit), F.concat(kept, F.array(hit))).otherwise(kept))
    return (found.groupBy("doc_id").agg(ranked.alias("ranked")).select("doc_id", F.explode(best).alias("best"))
            .select("doc_id", *[f"best.{c}" for c in ("license", "notice", "start_word", "end_word", "held")]))
