"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs.

Every row is a leaf. Within its group, and then among the groups, each run of
sixteen neighbouring nodes is hashed into their parent until one node is left.
A level is one equijoin: a node's place tells the place of the first node of
its run, under which the run's digests meet, and that first node brings forth
the parent. Proofs are handed down the same way, from the root to the leaves;
only digests travel, never the rows' texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.operators.ordinal import number_globally
from recallflow.sources.tables import read_table

FANOUT = 16
DIGEST = 64
GROUP_BLOCK = 1 << 20
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written with its length, so that no two rows run together alike."""
    written = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in written]), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests on the way to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def _run(place: Column) -> Column:
    return F.floor(place / FANOUT).cast("long")


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, and each tree's root. ``nodes`` holds tree, place (from 0), size (of the tree), digest."""
    levels, roots = [], [nodes.where("size = 1").select("tree", "digest")]
    widest = nodes.agg(F.max("size")).first()[0] or 1
    while widest > 1:
        first = F.col("place") - F.col("place") % FANOUT
        zeros = nodes.where((F.col("size") > 1) & (F.col("place") == first)).select("tree", "size", F.col("place").alias("zero"))
        siblings = nodes.select("tree", first.alias("zero"), "place", "digest")
        members = F.array_sort(F.collect_list(F.struct("place", "digest")))
        digests = F.array_join(F.transform(members, lambda m: m["digest"]), "").alias("digests")
        runs = zeros.join(siblings, ["tree", "zero"]).groupBy("tree", "zero", "size").agg(digests)
        runs = runs.select("tree", _run(F.col("zero")).alias("run"), "size", "digests").checkpoint()
        levels.append(runs)
        above = F.ceil(F.col("size") / FANOUT).cast("long").alias("size")
        nodes = runs.select("tree", F.col("run").alias("place"), above, F.sha2("digests", 256).alias("digest"))
        roots.append(nodes.where("size = 1").select("tree", "digest"))
        widest = -(-widest // FANOUT)
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return levels, every


def _step(digests: Column, slot: Column) -> Column:
    """A node's siblings in its run, to its left and to its right."""
    before = F.substring(digests, F.lit(1), slot * DIGEST)
    after = F.substring(digests, (slot + 1) * DIGEST + 1, F.lit(FANOUT * DIGEST))
    return F.array(F.struct(before.alias("before"), after.alias("after")))


def _handed_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """For each lowest run of each tree its digests and its parent's path; a lone leaf's digests are null.

    ``tops`` holds tree, size, path (from the tree's root on) and whatever else goes to all leaves.
    """
    given = [c for c in tops.columns if c not in ("tree", "size")]

    def rooted(level: int) -> DataFrame:
        """Trees whose root is a node of this level."""
        least = FANOUT ** (level - 1) if level else 0
        here = tops.where((F.col("size") <= FANOUT**level) & (F.col("size") > least))
        return here.select("tree", F.lit(0).cast("long").alias("place"), *given)

    paths = rooted(len(levels))
    for level in range(len(levels) - 1, -1, -1):
        runs = levels[level].join(paths.withColumnRenamed("place", "run"), ["tree", "run"])
        if not level:
            lone = rooted(0).withColumnRenamed("place", "run").withColumn("digests", F.lit(None).cast("string"))
            return runs.drop("size").unionByName(lone)
        slots = F.sequence(F.lit(0), (F.length("digests") / DIGEST).cast("int") - 1)
        nodes = runs.withColumn("slot", F.explode(slots))
        nodes = nodes.withColumn("path", F.concat(_step(F.col("digests"), F.col("slot")), F.col("path")))
        nodes = nodes.select("tree", (F.col("run") * FANOUT + F.col("slot")).alias("place"), *given)
        paths = nodes.unionByName(rooted(level))
    return paths.withColumnRenamed("place", "run").withColumn("digests", F.lit(None).cast("string"))


def _with_paths(nodes: DataFrame, carriers: DataFrame) -> DataFrame:
    """The nodes with their own run's siblings put before the path of their parent."""
    joined = nodes.withColumn("run", _run(F.col("place"))).join(carriers, ["tree", "run"])
    own = _step(F.col("digests"), (F.col("place") % FANOUT).cast("int"))
    path = F.when(F.col("digests").isNull(), F.col("path")).otherwise(F.concat(own, F.col("path")))
    return joined.withColumn("path", path).drop("run", "digests")


def manifest(leaves: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """Each leaf with ``subroot``, the digest of its group, ``root``, that of the whole dataset, and ``path``.

    ``path`` lists the siblings from the leaf up to the root. Groups stand in
    order of their value (null first), leaves in order of ``order`` and, where
    that ties, of their digest; repeated rows are leaves of their own. A lone
    leaf is its own subroot. Other columns, which should be small, are kept. An
    empty table gives no rows.
    """
    keys = {f"_{i}": F.col(c) for i, c in enumerate([group, *order, digest])}
    held = leaves.select(F.struct(*leaves.columns).alias("row"), F.col(digest).alias("digest"), *[c.alias(n) for n, c in keys.items()])
    numbered = number_globally(held, *keys).select("row", "digest", "ordinal", F.col("_0").alias("group"))
    # A tree is named by the number of its first leaf. A large group is cut into blocks for the join that tells its rows so.
    groups = numbered.groupBy("group").agg(F.min("ordinal").alias("tree"), F.count("*").alias("size")).checkpoint()
    first, last = (F.floor(c / GROUP_BLOCK).cast("long") for c in (F.col("tree"), F.col("tree") + F.col("size") - 1))
    blocks = groups.select(F.col("group").alias("name"), "tree", "size", F.explode(F.sequence(first, last)).alias("block"))
    same = F.col("group").eqNullSafe(F.col("name")) & (F.floor(F.col("ordinal") / GROUP_BLOCK).cast("long") == F.col("block"))
    nodes = numbered.join(blocks, same).select("tree", (F.col("ordinal") - F.col("tree")).alias("place"), "size", "digest", "row")

    levels, subroots = _grown(nodes.drop("row"))
    subroots = number_globally(subroots, "tree", name="place").withColumnRenamed("tree", "group").checkpoint()
    top = subroots.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(subroots.count()).alias("size"), "digest", "group")
    top_levels, roots = _grown(top.drop("group"))
    found = roots.first()
    root = F.lit(found["digest"] if found else None).cast("string")
    start = roots.select("tree", F.lit(subroots.count()).alias("size"), F.array().cast(PATH).alias("path"))
    tops = _with_paths(top, _handed_down(top_levels, start))
    tops = tops.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "path")
    tops = tops.join(groups.select("tree", "size"), "tree").checkpoint()
    return _with_paths(nodes, _handed_down(levels, tops)).select("row.*", "subroot", root.alias("root"), "path")


def tamper_proofs(docs: DataFrame) -> DataFrame:
    """The manifest of a table of documents, and whether a changed text would be noticed.

    Leaves cover doc_id, source, lang, n_chars and text; groups are sources. In
    every fifth document, chosen by the checksum of its id, the capitals A-Z of
    the text are lower-cased after the manifest was made, and the root is
    computed anew from that leaf and its old siblings. Returns one row per input
    row: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified. A
    changed document without any capital is the same as before, so it verifies.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", LETTERS, LETTERS.lower())
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select(
        "doc_id",
        "source",
        leaf_digest(*fields, F.col("text")).alias("leaf"),
        F.when(changed, leaf_digest(*fields, lowered)).alias("altered"),
    )
    proven = manifest(leaves, "source", ["doc_id"])
    proven = proven.withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("path")))
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def prove_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents of the corpus, with each one's proof tried out."""
    return tamper_proofs(read_table(spark, data_dir, "documents"))
