"""Mix sources to target weights under a token budget.

Leaves of a tree (domain, then language, then source) hold documents. The budget flows
from the root: siblings share their parent's tokens by weight. A branch with fewer
tokens than its share gives the rest to its siblings, and only what a whole family
can't use goes up a level; since each family is settled within its parent's share,
going down once does both.

A leaf may be read ``max_epochs`` times. Each epoch has a seeded order of its own; the
leaf gives whole epochs while the budget lasts, then a prefix of the next: the documents
that begin within what is left. To find where the prefix ends, tokens are summed by hash
range; only the range that the cut falls into is put in order, so no leaf is ever sorted
whole.

Rows: null texts have no tokens and go with their leaf. A null domain, language or
source is a branch of its own. Rows that share an id stay or go together. Branches with
weight 0 give nothing; if nothing has tokens, nothing is chosen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabspark.llm.tables import saved

ANY = "*"
RANGE_ROWS = 10_000

#: Share of a branch among its siblings; those not named weigh 1.
WEIGHTS = {("long",): 3.0, (ANY, "en"): 2.0}


def document_path() -> Column:
    """Domain (long or short form), language and source of a document."""
    form = F.when(F.length("text") >= 2000, "long").otherwise("short")
    return F.array(form, F.col("lang").cast("string"), F.col("source").cast("string"))


def weight_of(path: Column, depth: int, weights: Mapping[Sequence[str], float]) -> Column:
    """The weight of a branch; of several names that fit, the first counts."""
    found = F.lit(None).cast("double")
    for name, weight in weights.items():
        if len(name) == depth:
            fits = [F.get(path, F.lit(i)).eqNullSafe(F.lit(part)) for i, part in enumerate(name) if part != ANY]
            found = F.coalesce(found, F.when(F.forall(F.array(F.lit(True), *fits), lambda x: x), float(weight)))
    return F.coalesce(found, F.lit(1.0))


def share_out(leaves: DataFrame, budget: float, depth: int, weights: Mapping[Sequence[str], float]) -> DataFrame:
    """Give every leaf its tokens. ``leaves``: ``path`` and ``room``, the tokens it can give at most."""
    of = {d: weight_of(F.col("path"), d, weights) for d in range(1, depth + 1)}
    open_ = F.forall(F.array(*(w > 0 for w in of.values())), lambda x: x)
    leaves = leaves.withColumn("room", F.when(open_, F.col("room")).otherwise(0.0))
    given = leaves.agg(F.array().cast("array<string>").alias("parent"), F.least(F.sum("room"), F.lit(budget)).alias("given"))
    for d in range(1, depth + 1):
        nodes = leaves.groupBy(F.slice("path", 1, d).alias("path")).agg(F.sum("room").alias("room"))
        nodes = nodes.where("room > 0").withColumns({"parent": F.slice("path", 1, d - 1), "weight": of[d]})
        family = Window.partitionBy("parent")
        by_need = family.orderBy(F.col("room") / F.col("weight"), "path")
        before = F.coalesce(F.sum("room").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        # Branches that their share would fill come first; the largest level is what the others get per weight.
        level = nodes.join(given, "parent").withColumn("level", (F.col("given") - before) / rest)
        share = F.least("room", F.max("level").over(family) * F.col("weight"))
        given = level.select(F.col("path").alias("parent"), share.alias("given"))
    return given.withColumnRenamed("parent", "path")


def seeded(doc_id: str, seed: int, epoch: Column) -> Column:
    return F.xxhash64(doc_id, F.lit(seed), epoch)


def hash_range(order: Column, ranges: Column) -> Column:
    return F.floor((order / F.lit(2.0**64) + 0.5) * ranges)


def plan_mixture(
    docs: DataFrame,
    path: Column,
    depth: int = 3,
    share: float = 1.0,
    max_epochs: int = 2,
    weights: Mapping[Sequence[str], float] | None = None,
    seed: int = 7,
) -> DataFrame:
    """Per leaf: tokens, tokens given, whole epochs, and where the prefix of the next one ends.

    The budget is ``share`` of the corpus's words.
    """
    sizes = docs.select("doc_id", path.alias("path"), F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).alias("n"))
    sizes = saved(sizes, "document-sizes")
    leaves = saved(sizes.groupBy("path").agg(F.sum("n").alias("tokens"), F.count("*").alias("docs")), "leaves")
    budget = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    room = leaves.select("path", (F.col("tokens") * max_epochs).cast("double").alias("room"))
    given = share_out(room, float(budget), depth, weights or WEIGHTS)
    plan = leaves.join(given, "path").where("given > 0")
    epochs = F.least(F.floor(F.col("given") / F.col("tokens") + 1e-9), F.lit(max_epochs))
    plan = plan.withColumns({"epochs": epochs, "ranges": F.ceil(F.col("docs") / RANGE_ROWS)})
    plan = saved(plan.withColumn("rest", F.floor(F.col("given") - F.col("epochs") * F.col("tokens") + 1e-6)), "given")

    order = seeded("doc_id", seed, F.col("epochs"))
    drawn = sizes.join(plan.where("rest > 0"), "path").withColumn("order", order)
    drawn = drawn.withColumn("range", hash_range(F.col("order"), F.col("ranges")))
    sums = drawn.groupBy("path", "range", "rest").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("path").orderBy("range"))
    cut = sums.select("path", "range", (upto - F.col("n")).alias("before"), upto.alias("upto"), "rest")
    cut = saved(cut.where("before <= rest and upto > rest").groupBy("path").agg(F.min(F.struct("range", "before")).alias("c")), "cuts")
    last = drawn.join(cut.select("path", "c.range", "c"), ["path", "range"])
    upto = F.sum("n").over(Window.partitionBy("path").orderBy("order", "doc_id")) + F.col("c.before")
    ends = last.withColumn("upto", upto).where("upto - n < rest").groupBy("path").agg(F.max(F.struct("order", "doc_id")).alias("end"))
    return saved(plan.join(cut, "path", "left").join(ends, "path", "left"), "mixture")


def draw(docs: DataFrame, path: Column, plan: DataFrame, seed: int = 7) -> DataFrame:
    """All columns of the chosen documents, once per epoch they are chosen in, as struct ``d`` beside ``path`` and ``epoch``."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("d"), path.alias("path")).join(plan, "path")
    order = F.xxhash64("d.doc_id", F.lit(seed), F.col("epochs"))
    at = hash_range(order, F.col("ranges"))
    here = F.struct(order.alias("order"), F.col("d.doc_id").alias("doc_id"))
    in_prefix = F.coalesce((at < F.col("c.range")) | ((at == F.col("c.range")) & (here <= F.col("end"))), F.lit(False))
    times = F.col("epochs") + in_prefix.cast("int")
    chosen = rows.withColumn("times", times).where("times > 0")
    return chosen.select("d", "path", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("epoch"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents train in which epoch under the default weights."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    chosen = draw(docs, document_path(), plan_mixture(docs, document_path()))
    names = {n: F.get("path", F.lit(i)) for i, n in enumerate(("domain", "lang", "source"))}
    return chosen.select("d.doc_id", "epoch", *(c.alias(n) for n, c in names.items()))


def mixed(docs: DataFrame) -> DataFrame:
    """The chosen documents with all their columns, once per epoch."""
    chosen = draw(docs, document_path(), plan_mixture(docs, document_path()))
    return chosen.select("d.*")
