"""Finding benchmark items in a corpus, also where their numbers, names and units were exchanged for others.

Items and documents are reduced to templates, in which a typed placeholder stands for each such slot. Windows of the
templates are joined by their hashes. Windows that agree on where the item starts form an alignment, and an alignment
is believed if its slots are filled consistently: what the item says twice, the document says twice as well, and two
people stay two people. Built-in functions do all the work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    broadcast,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from flagfall.functions.columns import explode_structs, make_struct
from flagfall.llm.corpus import (
    DOC_KEY,
    filter_by_doc_keys,
    doc_key,
    spread,
    text_or_empty,
)
from flagfall.operators import joins
from flagfall.operators.joins import broadcast_if_few_entries, lookup_join
from flagfall.sources.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English words for numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of length, mass, volume, time, money and proportion: those with a plural in -s, then all others.
_COUNTABLE_UNITS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile milligram
    gram kilogram ton tonne ounce pound milliliter liter millilitre litre cup pint quart gallon second minute hour day
    week month year cent dollar euro rupee degree watt volt joule""".split()
_OTHER_UNITS = "inch inches foot feet mm cm km ft mg kg oz lb lbs ml mph kph yen usd eur percent % $ € £ ¥ °".split()
UNITS = [*_COUNTABLE_UNITS, *(f"{unit}s" for unit in _COUNTABLE_UNITS), *_OTHER_UNITS]
# English words that often open a sentence, and are no names for being capitalised there.
SENTENCE_OPENERS = """after all an and are as at before but by calculate can compute did do does each every find for
    from given he her his how if in is it its let no not now of on she since so solve suppose that the their then there
    these they this to was we were what when where which while who why with you""".split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[\p{N}%$€£¥°]"
# The Bloom filter has at most 2**20 blocks of 64 bits, in which a window sets three.
_BLOOM_FILTER_BITS = 20


@dataclass(frozen=True)
class MatchConfig:
    """How much a document must share with an item.

    A document is contaminated if believed windows of ``window`` tokens cover ``min_tokens`` of an item's tokens, or
    all of a shorter item, and as many of its own: a phrase that only the item repeats counts once. Items of fewer than
    ``shortest_item`` tokens occur by chance and mark nothing.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 4


def _required_tokens(matching: MatchConfig) -> Column:
    return least("item_tokens", lit(matching.min_tokens))


def _placeholder(token: Column, word: Column) -> Column:
    """What stands in the template for a ``token`` whose lower case is ``word``."""
    capitalised = (token != word) & (token != upper(token))
    return (
        when(
            F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS), NUMBER
        )
        .when(word.isin(UNITS), UNIT)
        .when(capitalised & ~word.isin(SENTENCE_OPENERS), NAME)
        .otherwise(word)
    )


def build_templates(texts: DataFrame, key: Column) -> DataFrame:
    """Per row its ``key``, its ``words`` in lower case and without punctuation, and their ``template``."""
    return (
        texts.select(
            key,
            regexp_extract_all(text_or_empty(), lit(_TOKEN_PATTERN), 0).alias("tokens"),
        )
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", _placeholder))
        .drop("tokens")
    )


def _window_hash(width: Column, widest: int) -> Column:
    at = col("at")
    return xxhash64(
        *[when(width > step, get("template", at + step)) for step in range(widest)]
    )


def _item_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """The windows of all items, in two readings: with names as slots, and with names as the words they are.

    The second finds copies that were put into lower or upper case, where no name can be recognised.
    """
    readings = explode_structs(
        make_struct(cased=lit(True), template="template"),
        make_struct(
            cased=lit(False), template=zip_with("words", "words", _placeholder)
        ),
    )
    item = make_struct(item_id="item_id", text_hash=xxhash64("text")).alias("item")
    length = col("item_tokens")
    width = col("width")
    at = col("at")
    return (
        build_templates(benchmark.select("item_id", "text").distinct(), item)
        .select("item", "words", size("words").alias("item_tokens"), readings)
        .filter(length >= max(1, matching.shortest_item))
        .withColumn("width", least(length, lit(matching.window)))
        .withColumn("at", explode(sequence(lit(0), length - width)))
        .select(
            _window_hash(width, matching.window).alias("window_hash"),
            "item",
            "item_tokens",
            "cased",
            "width",
            at.alias("item_at"),
            F.slice("template", at + 1, width).alias("kind"),
            F.slice("words", at + 1, width).alias("asked"),
        )
    )


def _document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    hashes = array(*[_window_hash(lit(width), width) for width in widths])
    return (
        build_templates(spread(docs), doc_key())
        .withColumn(
            "at",
            explode(sequence(lit(0), greatest(size("words") - min(widths), lit(0)))),
        )
        .withColumn("window_hash", explode(hashes) if len(widths) > 1 else hashes[0])
        .select(
            DOC_KEY,
            "at",
            "window_hash",
            F.slice("words", col("at") + 1, max(widths)).alias("given"),
        )
    )


def _join_benchmark_hashes(rows: DataFrame, hashes: DataFrame, count: int) -> DataFrame:
    """The ``rows`` joined to the benchmark's distinct ``hashes``, of which there are at most ``count``.

    If those are too many to broadcast, a Bloom filter of them is, so that few of the rows have to be shuffled.
    """
    if count <= joins.MAX_BROADCAST_KEYS:
        return rows.join(broadcast(hashes), "window_hash")
    block = shiftrightunsigned("window_hash", 64 - _BLOOM_FILTER_BITS)
    bits = expr(
        " | ".join(
            f"(1L << int((window_hash >> {6 * probe}) & 63))" for probe in range(3)
        )
    )
    blocks = hashes.groupBy(block.alias("block")).agg(bit_or(bits).alias("bits"))
    may_be_known = (block == col("block")) & (bits.bitwiseAND(col("bits")) == bits)
    return lookup_join(
        rows.join(broadcast(blocks), may_be_known, "left_semi"), hashes, ["window_hash"]
    )


def _find_candidate_docs(
    rows: DataFrame, windows: DataFrame, count: int, matching: MatchConfig
) -> DataFrame:
    """The keys of the documents whose known windows lie far enough apart to cover a leak.

    A document with just one stock phrase ends here, and so is never paired with all the items that have it too.
    """
    reaches = windows.groupBy("window_hash").agg(
        F.min(_required_tokens(matching) - col("width")).alias("reach")
    )
    far_enough = F.max("at") - F.min("at") >= F.min("reach")
    return (
        _join_benchmark_hashes(rows, reaches, count)
        .groupBy(DOC_KEY)
        .agg(far_enough.alias("suspect"))
        .filter("suspect")
    )


def _is_slot(token: Column) -> Column:
    return token["kind"].isin(NUMBER, NAME, UNIT)


def _is_consistent_mapping(slots: Column, source: str) -> Column:
    """Whether slots with the same value on the ``source`` side always have the same value on the other side too."""
    pairs = transform(slots, lambda slot: struct(slot["asked"], slot["given"]))
    return size(array_distinct(pairs)) == size(array_distinct(slots[source]))


def _compute_alignments(hits: DataFrame) -> DataFrame:
    """Per place at which an item fits a document: the item's tokens that are ``covered``, and the ``changed_slots``.

    Where the slots are inconsistent, only the windows that are copied word for word count.
    """
    places = sequence("item_at", col("item_at") + col("width") - 1)
    given = F.slice("given", 1, col("width"))
    verbatim = col("verbatim")
    slots = col("slots")

    def gathered(values: Column) -> Column:
        return array_distinct(flatten(collect_set(values)))

    aligned = (
        hits.withColumns(
            {"place": places, "given": given, "verbatim": given == col("asked")}
        )
        .withColumn(
            "slots", F.filter(arrays_zip("place", "kind", "asked", "given"), _is_slot)
        )
        # A window that is mostly slots fits any table of figures or list of names.
        .filter(verbatim | (4 * size(slots) <= 3 * col("width")))
        .groupBy(
            DOC_KEY,
            "item",
            "item_tokens",
            "cased",
            (col("at") - col("item_at")).alias("shift"),
        )
        .agg(
            F.min("at").alias("first_token"),
            gathered(col("place")).alias("fitting"),
            gathered(when(verbatim, col("place"))).alias("copied"),
            gathered(slots).alias("slots"),
        )
    )
    consistent = _is_consistent_mapping(slots, "asked") & _is_consistent_mapping(
        F.filter(slots, lambda slot: slot["kind"] == NAME), "given"
    )
    changed = size(F.filter(slots, lambda slot: slot["asked"] != slot["given"]))
    return aligned.withColumns(
        {
            "covered": when(consistent, col("fitting")).otherwise(col("copied")),
            "changed_slots": when(consistent, changed).otherwise(0),
        }
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    windows = materialize(_item_windows(benchmark, matching), "benchmark-windows")
    count, widths = windows.agg(F.count("*"), collect_set("width")).first()
    widths = widths or [matching.window]
    # The first pass moves hashes only. Slot values are cut out of just the few documents with enough hits.
    suspects = filter_by_doc_keys(
        docs,
        _find_candidate_docs(_document_windows(docs, widths), windows, count, matching),
    )
    hits = _document_windows(suspects, widths).join(
        broadcast_if_few_entries(windows, count * matching.window), "window_hash"
    )
    in_item = collect_set("place")
    in_document = collect_set(col("place") + col("shift"))
    return (
        _compute_alignments(hits)
        .withColumn("place", explode_outer("covered"))
        .dropna(subset="place")
        .groupBy(DOC_KEY, "item", "item_tokens")
        .agg(
            least(size(in_item), size(in_document)).alias("matched_tokens"),
            F.min("first_token").alias("first_token"),
            F.max("changed_slots").alias("changed_slots"),
        )
        .filter(col("matched_tokens") >= _required_tokens(matching))
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row per document and item of ``benchmark`` (``item_id``, ``text``) that it gives away.

    The columns are ``doc_id``, ``item_id``, ``item_tokens``, ``matched_tokens``, the position of the document's
    ``first_token`` that matches, and ``changed_slots``, which is 0 for a plain copy. Case, punctuation and white space
    do not matter. Null and empty texts match nothing, null ids are reported as they are, and repeated rows of either
    table are reported once. Other columns are ignored.
    """
    leaks = _match_benchmark_items(docs.select("doc_id", "text"), benchmark, matching)
    return leaks.select(
        f"{DOC_KEY}.doc_id", "item.item_id", *leaks.drop(DOC_KEY, "item").columns
    )


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows of ``docs``, unchanged and repeats included, in which :func:`find_leaks` finds nothing."""
    return filter_by_doc_keys(
        docs,
        _match_benchmark_items(docs.select("doc_id", "text"), benchmark, matching),
        "left_anti",
    )
