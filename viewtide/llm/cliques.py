"""Find cliques of near-duplicates using a similarity bound instead of pairwise comparison.

The *centre* of a group is the set of c n-grams present in most of its rows. Two rows containing p
and q of these share at least p + q - c n-grams. With n and m n-grams in total, they are linked at
Jaccard threshold t if they share at least t * (n + m) / (1 + t). This separates into one condition
per row, 2p - c >= 2t * n / (1 + t), and all rows that satisfy it are linked to each other. They
form a *clique*, which can be found and counted in linear time.

The bound holds for any centre. A poor grouping yields a smaller clique, never an incorrect one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.frames import settle
from viewtide.operators.joins import skew_aware_join


def find_cliques(
    matrix: DataFrame,
    members: DataFrame,
    threshold: tuple[int, int],
    weight_cutoff: int,
) -> DataFrame:
    """Return each clique ``node`` with the clique's minimum node (``root``) and ``n_links`` within it.

    ``matrix`` has ``node``, ``copies``, ``n_shingles`` and ``grams``. ``members`` lists the nodes
    of each block (``leader``) with their ``weight``. Only blocks whose total weight exceeds
    ``weight_cutoff`` are considered. ``threshold`` is a (numerator, denominator) pair. A node
    belongs to at most one clique, and its own exact duplicates do not count as links.
    """
    numerator, denominator = threshold
    candidates = matrix.join(_candidate_groups(members, weight_cutoff), "node")
    # Each centre n-gram occurs in over half the rows, so a centre is under twice the mean row length.
    centres = settle(
        candidates.select("group", "n_rows", F.explode("grams").alias("gram"))
        .groupBy("group", "n_rows", "gram")
        .count()
        .where(2 * F.col("count") > F.col("n_rows"))
        .groupBy("group")
        .agg(F.collect_list("gram").alias("centre"))
    )
    overlap = F.size(F.array_intersect("grams", "centre")).cast("long")
    meets_bound = (2 * overlap - F.size("centre")) * (
        numerator + denominator
    ) >= 2 * numerator * F.col("n_shingles")
    clique_nodes = settle(
        candidates.join(centres, "group")
        .where(meets_bound)
        .select("group", "node", "copies")
    )
    sizes = clique_nodes.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    n_links = (F.col("size") - F.col("copies")).alias("n_links")
    return settle(
        skew_aware_join(clique_nodes, sizes, ["group"]).select("node", "root", n_links)
    )


def _candidate_groups(members: DataFrame, weight_cutoff: int) -> DataFrame:
    """Assign each node of a block above ``weight_cutoff`` to one ``group`` of size ``n_rows``.

    Near-duplicates fall into a few mostly overlapping blocks. The label of the heaviest block
    propagates through its nodes to the other blocks, and from there to their remaining nodes.
    """
    totals = members.groupBy("leader").agg(F.sum("weight").alias("total"))
    heavy_members = skew_aware_join(
        members, totals.where(F.col("total") > weight_cutoff), ["leader"]
    )
    labelled = settle(
        heavy_members.select(
            "leader", "node", F.struct("total", "leader").alias("name")
        )
    )
    max_label = F.max("name").alias("name")
    for key in ("node", "leader"):
        labelled = skew_aware_join(
            labelled.drop("name"), labelled.groupBy(key).agg(max_label), [key]
        )
    nodes = labelled.groupBy("node").agg(F.max("name")["leader"].alias("group"))
    sizes = nodes.groupBy("group").agg(F.count("*").alias("n_rows"))
    return settle(skew_aware_join(nodes, sizes, ["group"]))
