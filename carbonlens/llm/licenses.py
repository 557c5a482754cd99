"""Licences of files: notices matched to templates, then inherited down directories.

Notices are the lines of a file that speak of a licence, or all of a licence
file.  Each is compared with short templates by the cosine of TF-IDF vectors,
kept sparse as rows of (notice, term).  A file without a notice of its own takes
the licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.llm.graphs import written

#: Licence identifiers with wordings by which files state them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("LicenseRef-Proprietary", "Copyright. All rights reserved."),
]
NOTICE = r"(?i)licen[cs]|copyright|all rights reserved|permission is hereby|redistribution|public domain"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0))


def _vectors(rows: DataFrame, keys: list[str], idf: DataFrame) -> DataFrame:
    """Unit TF-IDF vectors of ``rows (*keys, text)`` as rows of (keys, term, weight).

    ``idf`` has one row per template term and one with a null term for all others.
    """
    terms = rows.select(*keys, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*keys, "term").count()
    other = idf.where("term is null").select(F.col("idf").alias("other"))
    weighed = (terms.join(F.broadcast(idf.where("term is not null")), "term", "left").join(F.broadcast(other))
               .select(*keys, "term", (F.col("count") * F.coalesce("idf", "other")).alias("weight")))
    norms = weighed.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighed.join(norms, keys).select(*keys, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def stated_licences(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``(path, license, similarity)`` of the files that state a licence: the template closest to any notice."""
    templates = files.sparkSession.createDataFrame(
        [(i, *row) for i, row in enumerate(TEMPLATES)], "template int, license string, text string")
    terms = templates.select("template", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    idf = terms.groupBy("term").agg(F.log((1 + len(TEMPLATES)) / (1 + F.count("*"))).alias("idf")).select(
        "term", (F.col("idf") + 1).alias("idf")).unionByName(
        files.sparkSession.range(1).select(F.lit(None).cast("string").alias("term"),
                                           (F.log(F.lit(1.0 + len(TEMPLATES))) + 1).alias("idf")))
    known = _vectors(templates, ["template", "license"], idf).withColumnRenamed("weight", "known")

    notice = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOTICE))
    notices = files.where(F.col("path").isNotNull() & F.col("text").rlike(NOTICE)).select(
        "path", F.posexplode(F.when(F.col("path").rlike(LICENCE_FILE), F.array_union(notice, F.array("text")))
                             .otherwise(notice)).alias("notice", "text"))
    return (_vectors(notices, ["path", "notice"], idf).join(F.broadcast(known), "term")
            .groupBy("path", "notice", "template", "license")
            .agg(F.sum(F.col("weight") * F.col("known")).alias("similarity"))
            .where(F.col("similarity") >= least)
            .groupBy("path").agg(F.max_by("license", F.struct("similarity", -F.col("template"))).alias("license"),
                                 F.max("similarity").alias("similarity")))


def directory(path: Column) -> Column:
    """The directory part of a path, without a final slash; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``(path, license, origin, similarity)`` for every row of ``files (path, text)``.

    ``origin`` is ``file`` for a licence that the file states, ``directory`` for
    one inherited from the nearest licence file above it (or beside it), null
    without either.  If a directory has several licence files, the best match
    counts, then the first identifier.

    A null text states nothing but inherits; a null path has no licence.
    Repeated rows are reported each; other columns are not read.
    """
    stated = written(stated_licences(files.select("path", "text").distinct(), least), "stated-licences")
    places = (stated.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory(F.col("path")).alias("above"))
              .agg(F.min_by("license", F.struct(-F.col("similarity"), "license")).alias("inherited")))
    folders = files.where("path is not null").select(directory(F.col("path")).alias("folder")).distinct()
    steps = F.split("folder", "/")
    nearest = (folders.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(steps))))
               .withColumn("above", F.concat_ws("/", F.slice(steps, F.lit(1), F.col("depth"))))
               .join(places, "above").groupBy("folder")
               .agg(F.max_by("inherited", "depth").alias("inherited")))
    return (files.select("path", directory(F.col("path")).alias("folder"))
            .join(stated, "path", "left").join(nearest, "folder", "left")
            .select("path", F.coalesce("license", "inherited").alias("license"),
                    F.when(F.col("license").isNotNull(), "file").when(F.col("inherited").isNotNull(), "directory")
                    .alias("origin"), "similarity"))
