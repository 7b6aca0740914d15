"""Licence scans by canonical digest.

Texts that differ only in case, punctuation, white space, copyright lines or
equivalent spellings have one canonical form.  Its digest is joined to those of
known licences, so a scan compares whole texts without comparing any pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.license_texts import LICENSES

#: Spellings that licence lists treat as equal: (pattern, written as).
EQUIVALENT = [("licence", "license"), ("sub[- ]license", "sublicense"), ("non[- ]infringement", "noninfringement"), ("&", " and "),
              ("acknowledgement", "acknowledgment"), ("copyright owner", "copyright holder"), ("per cent", "percent"), ("https://", "http://")]
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*((copyright\b(?! (notice|holder|owner))|\(c\)|©)[^\n]*|all rights reserved[^\p{L}\n]*)$"


def canonical(text: Column) -> Column:
    """``text`` in lower case, without copyright lines, in single-spaced words."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    for pattern, written in EQUIVALENT:
        text = F.regexp_replace(text, pattern, written)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def known_licenses(like: DataFrame, licenses: list[tuple[str, str]]) -> DataFrame:
    """Digest and name of each known text; equal digests keep the first name in order."""
    rows = like.sparkSession.createDataFrame(licenses, "license string, text string")
    return rows.groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(F.min("license").alias("license"))


def license_matches(docs: DataFrame, licenses: list[tuple[str, str]] = LICENSES) -> DataFrame:
    """Per document ``doc_id, digest, license, notices``.

    ``license`` names the licence that the whole text is, or is null.  ``notices``
    lists the licences whose whole text is one line of the document.  Null texts
    count as empty and match nothing.  Repeated rows match alike; an empty table
    gives no rows.
    """
    known = known_licenses(docs, licenses).where(F.col("digest") != F.sha2(F.lit(""), 256))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.sha2(canonical(text), 256).alias("digest"),
                       # Every known one-line notice holds this word, in either spelling.
                       F.filter(F.split(text, "\n"), lambda x: F.lower(x).rlike("licen[cs]e")).alias("lines"))
    whole = rows.join(known, "digest", "left")
    lines = F.transform("lines", lambda x: F.sha2(canonical(x), 256))
    names = F.map_from_entries(F.array_distinct(F.array(*[F.struct(F.sha2(canonical(F.lit(t)), 256), F.lit(n)) for n, t in licenses if "\n" not in t])))
    notices = F.array_sort(F.array_distinct(F.filter(F.transform(lines, lambda d: F.try_element_at(names, d)), lambda n: n.isNotNull())))
    return whole.select("doc_id", "digest", "license", notices.alias("notices"))
