"""Words that differ by one letter, found by walking a distributed trie.

Every word walks the trie of all words with one edit to spend. A state is
(word, place, node, edit spent): the walk has read the word up to a place and
stands at a node, that is, at a beginning of some words. Edits in the first half
of a word are found in the trie of reversed words, so each walk reads half of
its word before it branches and never fans out from the crowded top of the
trie. From there the states are joined with the trie's edges level by level. An
edge carries several letters, twice as many on each level, so a long word needs
few levels. States that arrive at the end of a word name a neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.session import shared_root
from recallflow.sources.tables import read_table

LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST = 7
STEP = 8
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DROP_ONE_IN = 31
TIMES_AS_FREQUENT = 10


def word_counts(docs: DataFrame, shortest: int = SHORTEST, least: int = 2) -> DataFrame:
    """How often each word occurs: word, n.

    A word is a run of Latin letters with A-Z in lower case. In one run of 31,
    chosen by a checksum of document and run, one letter is left out, as a
    stand-in for typing errors.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    found = docs.select(F.col("doc_id").cast("string").alias("id"), F.explode(runs).alias("run"))
    found = found.select("id", F.translate("run", CAPITALS, CAPITALS.lower()).alias("run"))
    check = F.crc32(F.concat(F.coalesce("id", F.lit("null")), F.lit(":"), F.col("run")).cast("binary"))
    found = found.select("run", check.alias("h"))
    place = (F.col("h") % F.char_length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), place), _from(F.col("run"), place + 1))
    word = F.when(F.col("h") % DROP_ONE_IN == 0, shorter).otherwise(F.col("run"))
    counts = found.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.char_length("word") >= shortest) & (F.col("n") >= least))


def _from(text: Column, place: Column) -> Column:
    """The text from a place (from 0) on."""
    return F.substring(text, place + 1, F.char_length(text))


def _walks(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards, with the places from its middle on that the edit may take in that direction."""
    size = F.char_length("word")
    half = F.floor(size / 2).cast("int")
    ways = F.array(
        F.struct(F.lit(False).alias("back"), F.col("word").alias("text"), half.alias("middle")),
        F.struct(F.lit(True).alias("back"), F.reverse("word").alias("text"), (size - half).alias("middle")),
    )
    return words.select(F.inline(ways), size.alias("size"), "n")


def _name(node: Column, text: Column, place: Column, letters: int) -> Column:
    """Names an edge by its node, the letters read from a place of the text on, and whether the text ends with them."""
    return F.xxhash64("back", node, F.substring(text, place + 1, F.lit(letters)), F.col("size") - place <= letters)


def _at_places(walks: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row per walk and place from ``first`` to ``last``; none if there is no such place."""
    return walks.where(first <= last).withColumn("place", F.explode(F.sequence(first, last)))


def _edges(walks: DataFrame, first: Column, letters: int, passed: int, arriving: bool) -> DataFrame:
    """Edges of the trie from all nodes at ``first`` or deeper that read ``letters`` after ``passed`` free ones.

    An arriving edge ends a word and carries it with its count; the others lead to a node on the way.
    """
    place, text = F.col("place"), F.col("text")
    ends = F.col("size") - place - passed <= letters
    rows = _at_places(walks, first, F.col("size") - passed).where(ends == F.lit(arriving))
    node = text if arriving else F.substring(text, F.lit(1), place + passed + letters)
    edge = _name(F.substring(text, F.lit(1), place), text, place + passed, letters).alias("edge")
    if arriving:
        return rows.select(edge, node.alias("node"), F.col("n").alias("node_n"), F.lit(passed == 0).alias("straight"))
    return rows.select(edge, node.alias("node"), F.lit(passed == 0).alias("straight")).distinct()


def neighbours(words: DataFrame) -> DataFrame:
    """All ordered pairs of words that one inserted, deleted or replaced letter turns into each other.

    ``words`` holds distinct words and n. Returns word, n, near, near_n.
    """
    walks = _walks(words)
    place, size, text = F.col("place"), F.col("size"), F.col("text")
    longest = words.agg(F.max(F.ceil(F.char_length("word") / 2))).first()[0] or 0

    # The edit: the walk passes one letter. Joined with an edge that passes one too, it replaces the letter; with a
    # straight edge it deletes it. Of equal letters in a row only the word's last may go, as the others leave the same word.
    here, after, before = (F.substring(text, place + i, F.lit(1)) for i in (1, 2, 0))
    gaps = _at_places(walks, F.col("middle"), size - 1)
    gaps = gaps.select(
        "back", "text", "n", "size", (place + 1).alias("place"), F.substring(text, F.lit(1), place).alias("node"),
        (here != F.when(F.col("back"), before).otherwise(after)).alias("may_go"),
    )
    states, letters, read, pairs = gaps, STEP, 0, None
    while True:
        named = states.withColumn("edge", _name(F.col("node"), text, place, letters)).drop("node")
        ends = size - place <= letters

        def edges(arriving: bool) -> DataFrame:
            deep = walks.where(size - F.col("middle") > read) if read else walks
            straight = _edges(deep, F.col("middle") + read, letters, 0, arriving)
            return straight if read else straight.unionByName(_edges(walks, F.col("middle"), letters, 1, arriving))

        def joined(arriving: bool) -> DataFrame:
            if read:
                return named.where(ends == F.lit(arriving)).join(edges(arriving).drop("straight"), "edge")
            return named.where(ends == F.lit(arriving)).join(edges(arriving), "edge").where("may_go or not straight").drop("may_go")

        found = joined(True).where("node <> text").select("back", "text", "n", "node", "node_n", "straight")
        pairs = found if pairs is None else pairs.unionByName(found)
        if read + letters >= longest:
            break
        states = joined(False).withColumn("place", place + letters).drop("edge").checkpoint()
        read, letters = read + letters, letters * 2

    word, near = (F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)) for c in ("text", "node"))
    pairs = pairs.select(word.alias("word"), "n", near.alias("near"), F.col("node_n").alias("near_n"), "straight")
    # Edges are named by a hash; the words themselves decide. Deletions are found from the longer word only.
    pairs = pairs.where(F.levenshtein("word", "near", 1) == 1)
    there = F.struct("word", "n", "near", "near_n")
    swapped = {"word": "near", "n": "near_n", "near": "word", "near_n": "n"}
    back = F.struct(*[F.col(other).alias(name) for name, other in swapped.items()])
    return pairs.select(F.inline(F.when(F.col("straight"), F.array(there, back)).otherwise(F.array(there))))


def common_forms(words: DataFrame, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """For each word the spelling that it is probably meant to be.

    ``words`` holds distinct words and n. A word's form is its most frequent
    neighbour (ties: the smallest) if that is at least ``times`` as frequent.
    Returns word, form, root (the last word when forms are followed), n, n_near
    (how many neighbours), form_n. An empty table gives no rows.
    """
    shared_root(words.sparkSession)
    words = words.checkpoint()
    near = neighbours(words)
    best = F.min(F.when(F.col("near_n") >= F.col("n") * times, F.struct((-F.col("near_n")).alias("minus"), "near")))
    known = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    forms = words.join(known, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.col("best.near").alias("form"), (-F.col("best.minus")).alias("form_n"),
    ).checkpoint()
    follow = forms.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("further"))
    ends = forms.withColumn("root", F.coalesce("form", "word"))
    # Each form is ``times`` as frequent as the one before, which bounds how often one can be followed.
    most = forms.agg(F.max("form_n")).first()[0] or 0
    while most >= times * times:
        ends = ends.join(follow, "root", "left").withColumn("root", F.coalesce("further", "root")).drop("further")
        most //= times
    return ends.select("word", "form", "root", "n", "n_near", "form_n")


def corpus_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent long word of the corpus with its common spelling."""
    return common_forms(word_counts(read_table(spark, data_dir, "documents")))
