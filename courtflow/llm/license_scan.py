"""License scan: ordered signature rules behind a keyword prefilter, as DataFrame expressions.

A text is reduced to lower-case words. Most texts hold none of the few words that
every rule needs, and are done. The others are searched by the rules whose own
keyword they hold. A detection inside one that is at least as long and of the same
or a better priority is dropped, so that a lesser license's name does not also
count as the general one. Every step stays in the document's row: nothing is shuffled.

A text is searched in windows of ``WINDOW`` words, so that time grows with its length and
not with the square of its matches. Windows overlap by ``MARGIN`` words on either side, more
than any rule matches, and each keeps only the places that begin in its own part. So a
place and all that could contain it always lie in one window, and the result is that of
a search through the whole text.

Defined results: a NULL or empty text has no words, no detections and score 0.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.license_rules import BASE_PHRASES, ROOTS, RULES, Rule

# Everything but digits, ASCII letters and characters from U+0080 on.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PLACES = "array<struct<first:int,before_last:int,priority:int,label:string>>"
SPANS = "array<struct<first:int,last:int,priority:int,label:string>>"
PRIORITIES = 3
WINDOW = 500
MARGIN = 30
CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.6}


def as_words(text: Column) -> Column:
    """The text's words in lower case, with one space before, between and after them."""
    return F.concat(F.lit(" "), F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), GAP, " "))), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """Every place of one rule's pattern, in order.

    A match begins at the space before its first word, and there are as many
    spaces before that one as there are words. ``before_last`` is the last word's
    index with a minus, so that at one start longer places sort first.
    """
    pattern = F.concat(F.lit(" (?:"), rule["pattern"], F.lit(")(?= )"))
    pieces = F.arrays_zip(
        F.split(words, pattern).alias("gap"), F.regexp_extract_all(words, pattern, F.lit(0)).alias("match")
    )

    def add(state: Column, piece: Column) -> Column:
        first = state["at"] + _spaces(piece["gap"])
        last = first + _spaces(piece["match"]) - 1
        place = F.array(F.struct(first, -last, rule["priority"], rule["label"])).cast(PLACES)
        return F.struct((last + 1).alias("at"), F.concat(state["found"], place).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(PLACES).alias("found"))
    matched = F.filter(pieces, lambda piece: piece["match"].isNotNull())
    return F.aggregate(matched, start, add, lambda state: state["found"])


def _search(words: Column, rules: Iterable[Rule]) -> Column:
    """The places of all rules whose keyword the text holds."""
    table = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in rule._asdict().items())) for rule in rules))
    gated = F.filter(table, lambda rule: F.contains(words, rule["keyword"]))
    return F.flatten(F.transform(gated, lambda rule: _places(words, rule)))


def _outermost(places: Column) -> Column:
    """Drop places inside one of the same or a better priority.

    In sorted order whatever holds a place comes before it, so the furthest last
    word seen so far at each priority decides.
    """

    def add(state: Column, place: Column) -> Column:
        last = -place["before_last"]
        covered = F.exists(F.slice(state["reach"], F.lit(1), place["priority"]), lambda reach: reach >= last)
        reach = F.transform(
            state["reach"], lambda r, i: F.when(i + 1 == place["priority"], F.greatest(r, last)).otherwise(r)
        )
        kept = F.when(covered, state["kept"]).otherwise(F.concat(state["kept"], F.array(place)))
        return F.struct(reach.alias("reach"), kept.alias("kept"))

    start = F.struct(F.array_repeat(F.lit(-1), PRIORITIES).alias("reach"), F.array().cast(PLACES).alias("kept"))
    return F.aggregate(F.array_sort(places), start, add, lambda state: state["kept"])


def _spans(places: Column, number: Column) -> Column:
    """The places that begin in a window's own part, counted from the text's first word."""
    own = F.filter(
        places, lambda place: ((number == 0) | (place["first"] >= MARGIN)) & (place["first"] < WINDOW + MARGIN)
    )
    return F.transform(
        own,
        lambda place: F.struct(
            (place["first"] + number * WINDOW).alias("first"),
            (number * WINDOW - place["before_last"]).alias("last"),
            place["priority"].alias("priority"),
            place["label"].alias("label"),
        ),
    )


def _windows(words: Column) -> Column:
    """The text in windows that begin every ``WINDOW`` words and go on for two margins more."""
    word = "(?: [^ ]++)"
    return F.regexp_extract_all(
        words, F.lit(f"(?=({word}{{1,{WINDOW + 2 * MARGIN}}} )){word}{{1,{WINDOW}}}"), F.lit(1)
    )


def scan_licenses(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Rows of doc_id, n_words, base (places of the base phrases) and detections (what the rules found)."""
    base = [Rule(label, 1, phrase, phrase) for label, phrase in BASE_PHRASES.items()]
    words, rules = F.col("words"), list(rules)

    def worth(text: Column) -> Column:
        return reduce(lambda a, b: a | b, (F.contains(text, F.lit(root)) for root in ROOTS))

    def search(window: Column, number: Column) -> Column:
        return F.struct(
            _spans(_search(window, base), number).alias("base"),
            _spans(_outermost(_search(window, rules)), number).alias("detections"),
        )

    none = F.array().cast(SPANS)
    found = F.transform(_windows(words), lambda window, number: F.when(worth(window), search(window, number)))
    return (
        docs.select("doc_id", as_words(F.col("text")).alias("words"))
        .select(
            "doc_id",
            F.when(words == "  ", 0).otherwise(_spaces(words) - 1).cast("long").alias("n_words"),
            F.when(worth(words), F.filter(found, lambda window: window.isNotNull())).alias("found"),
        )
        .select(
            "doc_id",
            "n_words",
            F.coalesce(F.flatten("found.base"), none).alias("base"),
            F.coalesce(F.flatten("found.detections"), none).alias("detections"),
        )
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that each document names, with the places of the base phrases."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    base, found = F.col("base"), F.col("detections")
    confidence = F.create_map(*(F.lit(x) for pair in CONFIDENCE.items() for x in pair))
    scores = F.concat(
        F.transform(found["priority"], lambda p: F.element_at(confidence, p)),
        F.transform(base["first"], lambda _: F.lit(CONFIDENCE[2])),
    )
    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first"]).cast("long").alias("first_word"),
        F.array_max(base["first"]).cast("long").alias("last_word"),
        _joined(base["label"]).alias("base_labels"),
        _joined(F.concat(base["label"], found["label"])).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )
