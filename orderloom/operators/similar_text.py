"""An exact self-join on edit distance up to 2 that does not compare all pairs of a large block.

Between two such texts, one edit lies where their common beginning ends and the other where their
common ending begins. Deleting a character there, in one or both, makes them equal. So a text only
needs deleting at its forks: the few places at which it parts from some other text of its block,
seen from either end. What remains of it is its signature. Wording that many texts share holds no
fork and brings no texts together, however long it is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import materialize, stage
from orderloom.operators.joins import hash_salt, id_salt, splittable_join, salted_join

MAX_DISTANCE = 2
# In a block of up to this many texts, comparing is cheaper than making signatures.
SMALL_BLOCK = 32
# The texts with one signature meet in tiles of about this many, each in a task of its own.
TILE_TEXTS = 256


def find_similar_pairs(rows: DataFrame, block: Sequence[str], text: str) -> DataFrame:
    """Each pair of rows in a block whose texts are one or two edits apart.

    Texts must be distinct within a block. The result has the block's columns, the other columns
    of the two rows as structs ``a`` and ``b`` (the smaller text first), and ``distance``.
    """
    rows = materialize(rows)
    sizes = rows.groupBy(*block).agg(F.count("*").alias("block_size"))
    sized = salted_join(
        rows, sizes.where(F.col("block_size") > 1), block, hash_salt(text)
    )
    entries = stage(
        sized.select(
            F.monotonically_increasing_id().alias("id"),
            F.struct(*block).alias("block"),
            F.struct(*[name for name in rows.columns if name not in block]).alias(
                "row"
            ),
            (F.col("block_size") > SMALL_BLOCK).alias("crowded"),
        )
    )
    seed = F.xxhash64("block").alias("seed")
    texts = entries.select("id", "crowded", seed, F.col("row")[text].alias("text"))
    whole_blocks = texts.where(~F.col("crowded")).select(
        "id", F.col("seed").alias("signature")
    )
    signed = _deletion_signatures(texts.where("crowded"))
    pairs = _meetings(stage(signed.unionByName(whole_blocks, allowMissingColumns=True)))

    for side in ("x", "y"):
        named = entries.select(
            F.col("id").alias(f"{side}_id"), F.struct("*").alias(side)
        )
        pairs = splittable_join(pairs, named, [f"{side}_id"])
    x, y = F.col("x.row"), F.col("y.row")
    compared = pairs.where(F.col("x.block") == F.col("y.block")).select(
        "x.block.*",
        F.when(x[text] < y[text], x).otherwise(y).alias("a"),
        F.when(x[text] < y[text], y).otherwise(x).alias("b"),
        # As a generator, the distance is not computed a second time for the filter.
        F.explode(F.array(F.levenshtein(x[text], y[text], MAX_DISTANCE))).alias(
            "distance"
        ),
    )
    return compared.where(F.col("distance") > 0)


def _find_branch_positions(texts: DataFrame) -> DataFrame:
    """The positions at which each text parts from another, seen from the front and the back."""
    ends = F.posexplode(F.array("text", F.reverse("text"))).alias("from_back", "text")
    depth = F.explode(F.sequence(F.lit(0), F.length("text"))).alias("depth")
    steps = texts.select("id", "seed", ends).select("*", depth)
    position = F.when(F.col("from_back") == 0, F.col("depth") + 1)
    steps = steps.select(
        *("id", "from_back"),
        position.otherwise(F.length("text") - F.col("depth")).alias("position"),
        F.xxhash64("seed", "from_back", F.left("text", "depth")).alias("path"),
        F.ascii(F.substring("text", F.col("depth") + 1, 1)).alias("next"),
        (F.col("depth") < F.length("text")).alias("goes_on"),
    )
    next_step = F.when(F.col("goes_on"), F.col("next")).otherwise(-1)
    paths = steps.groupBy("path").agg(
        (F.min(next_step) != F.max(next_step)).alias("forks")
    )
    met = splittable_join(steps.where("goes_on"), stage(paths.where("forks")), ["path"])
    return met.groupBy("id").agg(
        F.collect_list(F.when(F.col("from_back") == 0, F.col("position"))).alias(
            "fronts"
        ),
        F.collect_list(F.when(F.col("from_back") == 1, F.col("position"))).alias(
            "backs"
        ),
    )


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Each text without up to one character at a front fork and one at a later back fork.

    The character after the front one may go instead, for two that were inserted side by side.
    ``front`` and ``back`` tell where in what remains the characters were; null if none went.
    """

    def without(value: Column, position: str) -> Column:
        return F.coalesce(F.overlay(value, F.lit(""), F.col(position), 1), value)

    none = F.array(F.lit(None).cast("int"))
    backs = F.array_union(F.concat("backs", none), F.array(F.col("front") + 1))
    choices = (
        texts.join(_find_branch_positions(texts), "id", "left")
        .withColumn("front", F.explode_outer(F.concat("fronts", none)))
        .withColumn("back", F.explode_outer(backs))
        .where(
            F.coalesce(
                F.col("back").between(F.col("front") + 1, F.length("text")), F.lit(True)
            )
        )
    )
    remainder = without(without(F.col("text"), "back"), "front")
    return choices.select(
        *("id", F.xxhash64("seed", remainder).alias("signature"), "front"),
        (F.col("back") - F.col("front").isNotNull().cast("int")).alias("back"),
    )


def _meetings(signed: DataFrame) -> DataFrame:
    """The distinct pairs ``x_id``, ``y_id`` that reach a signature by deleting at the same gaps."""
    crowds = signed.groupBy("signature").count().where(F.col("count") > 1)
    tiles = crowds.select(
        "signature", F.ceil(F.col("count") / TILE_TEXTS).alias("tiles")
    )
    shared = stage(salted_join(signed, tiles, ["signature"], id_salt("id")))
    own = F.pmod(F.xxhash64("id"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left = shared.withColumns({"row": own, "column": other}).alias("x")
    right = shared.withColumns({"column": own, "row": other}).alias("y")
    is_pair = F.col("x.id") < F.col("y.id")
    for gap in ("front", "back"):
        is_pair &= F.coalesce(F.col(f"x.{gap}") == F.col(f"y.{gap}"), F.lit(True))
    met = left.join(right, ["signature", "row", "column"]).where(is_pair)
    return met.select(
        F.col("x.id").alias("x_id"), F.col("y.id").alias("y_id")
    ).distinct()
