"""Fingerprints of documents from closed syncmers, to tell how much two texts share.

A text is read as short pieces: up to four characters of a word, or one letter
of a script that is mostly written without spaces. Of every run of six pieces, the
inner pairs of pieces are ranked by hash; the run is an anchor if its smallest
pair is its first or its last. That depends on the run alone, so a passage
yields the same anchors in whatever text it stands, and one is found in every
few pieces. The fingerprint keeps the anchors with the smallest hashes and
where they stand. Two fingerprints are compared on the smallest hashes of both
together: an anchor counts as shared if it lies about as far from its place in
the other text as most of them do.

Everything is a column expression; no text is taken apart outside of Spark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.operators.ordinal import number_globally
from recallflow.sources.tables import read_table

# From U+0E00 (Thai) on, most scripts are written without spaces between words: there each letter is a piece.
PIECE = r"[!-\u0DFF]{1,4}|\S"
RUN, INNER = 6, 2
KEPT = 64
SLICE = 1 << 20
HASH_BITS, PLACE_BITS = 40, 16
PIECES_PER_PLACE = 16
NO_ID = -(1 << 63)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though the body names it often."""
    return F.transform(F.array(value), body)[0]


def _anchors(text: Column, first_place: Column) -> Column:
    """All anchors of one stretch of text: hash and place in one number each, in text order."""
    edge = F.array_repeat(F.lit(""), RUN - 1)
    pieces = F.concat(edge, F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), edge)
    reach = RUN - INNER

    def ranks(p: Column) -> Column:
        inner = F.slice(p, F.lit(1), F.size(p) - (INNER - 1))
        return F.transform(inner, lambda x, i: F.xxhash64(x, F.get(p, i + 1)))

    def closed(r: Column) -> Column:
        def anchor(x: Column, i: Column) -> Column:
            last = F.get(r, i + reach)
            least = F.least(x, *[F.get(r, i + j) for j in range(1, reach + 1)])
            whole = F.xxhash64(*[F.get(r, i + j) for j in range(0, reach + 1, INNER)])
            place = F.least(F.floor(i / PIECES_PER_PLACE) + first_place, F.lit((1 << PLACE_BITS) - 1))
            packed = F.shiftleft(whole.bitwiseAND((1 << HASH_BITS) - 1), PLACE_BITS) + place
            return F.when((least == x) | (least == last), packed)

        return F.filter(F.transform(F.slice(r, F.lit(1), F.size(r) - reach), anchor), lambda x: x.isNotNull())

    return _let(_let(pieces, ranks), closed)


def _smallest(anchors: Column) -> Column:
    """The anchors of the smallest hashes, each at its first place."""

    def fresh(s: Column) -> Column:
        return F.filter(s, lambda x, i: (i == 0) | (F.shiftright(x, PLACE_BITS) != F.shiftright(F.get(s, i - 1), PLACE_BITS)))

    return F.slice(_let(F.sort_array(anchors), fresh), 1, KEPT)


def fingerprint(text: Column) -> Column:
    """The text's fingerprint as an array of numbers; null, empty and blank texts have the same one.

    Equal texts have equal fingerprints. A text of more than a million
    characters is read in slices, so it needs no more memory than one slice.
    """
    text = F.coalesce(text, F.lit(""))
    slices = F.sequence(F.lit(0), F.floor(F.char_length(text) / SLICE).cast("int"))
    places = SLICE // (3 * PIECES_PER_PLACE)
    found = F.transform(slices, lambda s: _smallest(_anchors(F.substring(text, s * SLICE + 1, F.lit(SLICE)), s * places)))
    return F.when(F.size(slices) == 1, found[0]).otherwise(_smallest(F.flatten(found)))


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal digits, fourteen for each anchor."""
    digits = (HASH_BITS + PLACE_BITS) // 4
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.lower(F.hex(x)), digits, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """How much two texts share, from 0 to 1, by their fingerprints; 1 for equal texts."""
    apart = 1 << (PLACE_BITS + 1)

    def place(x: Column) -> Column:
        return F.shiftright(x, 1).bitwiseAND((1 << PLACE_BITS) - 1)

    def gaps(both: Column) -> Column:
        """For each anchor of either text: how far it moved, or ``apart`` if only one text has it."""

        def moved(x: Column, i: Column) -> Column:
            after, before = F.get(both, i + 1), F.get(both, i - 1)
            same = lambda a, b: F.shiftright(a, PLACE_BITS + 1) == F.shiftright(b, PLACE_BITS + 1)
            way = F.when(x.bitwiseAND(1) == 0, 1).otherwise(-1)
            gap = F.when(same(x, after), way * (place(after) - place(x))).otherwise(F.lit(apart))
            return F.when((i == 0) | ~same(x, before), gap)

        return F.slice(F.filter(F.transform(both, moved), lambda x: x.isNotNull()), 1, KEPT)

    length = F.greatest(*[F.array_max(F.transform(x, lambda v: v.bitwiseAND((1 << PLACE_BITS) - 1))) for x in (left, right)])

    def share(found: Column) -> Column:
        shared = F.sort_array(F.filter(found, lambda x: x != apart))
        usual = lambda s: F.get(s, F.floor(F.size(s) / 2).cast("int"))
        near = lambda s: _let(F.struct(usual(s).alias("usual"), (F.floor(length / 4) + 1).alias("reach")), lambda t: in_line(s, t))
        return _let(shared, near) / F.size(found)

    def in_line(shared: Column, terms: Column) -> Column:
        return F.size(F.filter(shared, lambda x: F.abs(x - terms["usual"]) <= terms["reach"]))

    both = F.sort_array(F.concat(F.transform(left, lambda x: x * 2), F.transform(right, lambda x: x * 2 + 1)))
    return _let(_let(both, gaps), share)


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How alike each document is to an edited version of itself and to its neighbour.

    Documents stand in descending order of their id; the last one's neighbour
    is the first. In the edited version the last third of the characters gives
    way to as many from the start of the neighbour. Returns one row per input
    row: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next. A null text counts as empty, a null id as the
    smallest. Repeated rows count once in the order and get equal results;
    different texts of one id are documents of their own. A lone document is
    its own neighbour. Other columns are ignored; an empty table gives no rows.
    """
    whole = F.coalesce(docs[text].cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(docs[key].cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(whole).alias("mark"), whole.alias("text"))
    third = F.floor(F.char_length("text") / 3).cast("int").alias("third")
    ordered = number_globally(rows.select("id", "mark", third).distinct(), "id", "mark")
    total = ordered.count()
    if not total:
        total = 1
    neighbour = ordered.select(F.col("ordinal").alias("before"), F.col("id").alias("next_id"), F.col("mark").alias("next_mark"))
    links = ordered.withColumn("before", F.pmod(F.col("ordinal") - 1, F.lit(total))).join(neighbour, "before")

    rows = rows.withColumn("print", fingerprint(F.col("text")))
    # Both joins deal the same columns of the documents by the same keys, so Spark prints and shuffles every text once.
    links = links.withColumnsRenamed({"id": "for_id", "mark": "for_mark"})
    to_next = (rows["id"] == links["next_id"]) & (rows["mark"] == links["next_mark"])
    head = F.substring("text", F.lit(1), F.col("third"))
    heads = rows.join(links, to_next).groupBy(F.col("for_id").alias("id"), F.col("for_mark").alias("mark"))
    heads = heads.agg(F.first(head).alias("head"), F.first("print").alias("next"))
    size = F.char_length("text")
    kept = F.substring("text", F.lit(1), size - F.floor(size / 3).cast("int"))
    edited = rows.join(heads, ["id", "mark"]).withColumn("edited", F.concat(kept, F.col("head")))
    edited = edited.withColumn("edited_print", fingerprint(F.col("edited")))
    return edited.select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"),
        size.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next")).alias("near_next"),
    )


def fingerprint_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and what they tell about an edit of known size."""
    return compare_with_next(read_table(spark, data_dir, "documents"))
