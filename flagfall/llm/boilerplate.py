"""Line deduplication by spread: a line that many different sites carry is boilerplate, however rare it is on each.

Every line hash gets a HyperLogLog sketch of its sites. Sketches have a fixed size and merge by aggregation, so a
line on every page costs one sketch per task, and the sketches of several crawls can be stored and united. Lines
whose estimate is close to the threshold are then counted exactly. Built-in functions do all the work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from flagfall.llm.corpus import DOC_KEY, doc_key, temp_column_name
from flagfall.operators.joins import broadcast_if_few_entries
from flagfall.sources.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 10
# An estimate decides alone only if it is six standard errors away from the threshold.
_SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**SKETCH_BITS)
_TRIM_CHARS = " \t\r"


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_lines(docs: DataFrame, *carried: Column) -> DataFrame:
    """``position`` and ``line_hash`` of each line that is not blank, after the ``carried`` columns."""
    rows = docs.select(*carried, "text").select(
        "*", posexplode(_split_lines()).alias("position", "line")
    )
    content = btrim("line", lit(_TRIM_CHARS))
    return (
        rows.filter(content != "")
        .withColumn("line_hash", xxhash64(content))
        .drop("text", "line")
    )


def _line_site_pairs(docs: DataFrame, site: str) -> DataFrame:
    return _hash_lines(docs, xxhash64(site).alias("site")).drop("position")


def build_site_sketches(docs: DataFrame, site: str = "source") -> DataFrame:
    """Per ``line_hash``, the ``sketch`` of the sites that carry the line."""
    return (
        _line_site_pairs(docs, site)
        .groupBy("line_hash")
        .agg(hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
    )


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    sketches: DataFrame | None = None,
) -> DataFrame:
    """``line_hash`` and ``n_sites`` of the lines on at least ``min_sites`` sites; ``exact`` if they were counted.

    ``sketches`` may hold the stored :func:`site_sketches` of all parts of ``docs``, which saves one pass.
    """
    if min_sites < 2:
        raise ValueError("a line needs at least two sites to be boilerplate")
    if sketches is None:
        sketches = build_site_sketches(docs, site)
    else:
        sketches = sketches.groupBy("line_hash").agg(
            hll_union_agg("sketch").alias("sketch")
        )
    n_sites = col("n_sites")
    margin = math.ceil(_SKETCH_ERROR_MARGIN * min_sites)
    estimates = sketches.select(
        "line_hash", hll_sketch_estimate("sketch").alias("n_sites")
    )
    estimates = materialize(
        estimates.filter(n_sites >= max(2, min_sites - margin)), "line-spread"
    )
    certain = n_sites > min_sites + margin
    counted = (
        _line_site_pairs(docs, site)
        .distinct()
        .join(
            broadcast_if_few_entries(estimates.filter(~certain).select("line_hash")),
            "line_hash",
            "left_semi",
        )
        .groupBy("line_hash")
        .agg(count("*").alias("n_sites"), lit(True).alias("exact"))
    )
    return (
        estimates.filter(certain)
        .withColumn("exact", lit(False))
        .union(counted.filter(n_sites >= min_sites))
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    keep_first: bool = False,
    counter: str = "n_lines_removed",
) -> DataFrame:
    """Every row of ``docs`` without the lines that ``min_sites`` or more sites carry, and their number in ``counter``.

    Lines end at a line feed and are compared without surrounding blanks, tabs and carriage returns. With
    ``keep_first``, the document with the smallest id keeps each such line, so that a text which is mirrored on many
    sites survives once.

    Blank lines stay. A null text stays null, and a text that loses every line becomes empty. All null sites count as
    one site. Repeated rows are all kept and treated alike; a null id comes first. Other columns pass through, except
    that one named like the ``counter`` is replaced.
    """
    widespread = materialize(
        find_boilerplate_lines(docs, min_sites, site).select("line_hash"), "boilerplate"
    )
    found = _hash_lines(docs, doc_key()).join(
        broadcast_if_few_entries(widespread), "line_hash", "left_semi"
    )
    found = materialize(found, "boilerplate-lines")
    occurrences = found.count()
    if keep_first:
        owners = materialize(
            found.groupBy("line_hash").agg(F.min(DOC_KEY).alias(DOC_KEY)), "line-owners"
        )
        found = found.join(
            broadcast_if_few_entries(owners), ["line_hash", DOC_KEY], "left_anti"
        )

    key = temp_column_name()
    cuts = temp_column_name()
    lines = temp_column_name()
    per_document = found.groupBy(DOC_KEY).agg(collect_set("position")).toDF(key, cuts)
    kept = array_except(sequence(lit(0), size(lines) - 1), cuts)
    cleaned = array_join(transform(kept, lambda position: get(lines, position)), "\n")
    return (
        docs.join(
            broadcast_if_few_entries(per_document, occurrences),
            doc_key() == col(key),
            "left",
        )
        .withColumn(lines, when(col(cuts).isNotNull(), _split_lines()))
        .withColumns(
            {
                "text": coalesce(cleaned, "text"),
                counter: coalesce(array_size(cuts), lit(0)),
            }
        )
        .drop(key, cuts, lines)
    )
