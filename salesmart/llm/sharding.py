"""Shards of near-equal bytes by a k-d tree over document metadata.

The tree splits the corpus again and again at a weighted median: at each
node it takes the metadata dimension (text size, source, language) in which
the node's documents are spread widest, and cuts it so that both sides hold
bytes in proportion to the shards they will become. A shard therefore covers
a narrow range of the metadata, and a reader of one source or language opens
few shards.

All medians are found from histograms that Spark aggregates. One level of
the tree costs one pass over a slim table with a row per distinct text; only
the splits, fewer than there are shards, are ever in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import packed, stored, unpacked

#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: Buckets of one dimension's axis, and bins of a node's histogram.
AXIS_BUCKETS, NODE_BINS = 4096, 65536
#: Equal texts stay together as long as they fit into one shard; a larger group is dealt in pieces of this share of a shard.
PIECE = 1 / 16
#: Texts are classed by their share of a shard. A cut places the heaviest class first, and lighter ones make up the difference.
CLASSES = (1 / 4, 1 / 64)
#: Rows that are numbered together within a shard.
SLOT_ROWS = 100_000

DIMENSIONS = ("text_size", "source", "lang")


def _size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _unit(value: Column) -> Column:
    """A hash as a number from 0 up to 1."""
    return F.shiftrightunsigned(value, 12) / F.lit(float(1 << 52))


def _with_piece(rows: DataFrame, target: float) -> DataFrame:
    """Number the pieces of texts with so many copies that no shard could hold them."""
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    # There are fewer groups of this size than shards, so the table is small.
    large = groups.filter(F.col("bytes") > target).select(
        "text_key", F.ceil(F.col("bytes") / (target * PIECE)).alias("pieces"))
    piece = F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.coalesce("pieces", F.lit(1)))
    return rows.join(F.broadcast(large), "text_key", "left").withColumn("piece", piece).drop("pieces")


def _axes(points: DataFrame) -> DataFrame:
    """Each dimension as a coordinate from 0 to 1 in which the corpus's bytes are spread evenly."""
    u = _unit(F.xxhash64("text_key", "piece"))
    buckets = {
        "text_size": F.least(F.lit(AXIS_BUCKETS - 1), (F.log2(F.col("size")) * 64).cast("int")),
        "source": F.pmod(F.xxhash64("source"), F.lit(AXIS_BUCKETS)).cast("int"),
        "lang": F.pmod(F.xxhash64("lang"), F.lit(AXIS_BUCKETS)).cast("int"),
    }
    points = stored(points.select("text_key", "piece", "weight", *[bucket.alias(f"{name}_bucket") for name, bucket in buckets.items()]), "shard-buckets")
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(f"{name}_bucket").alias("bucket")) for name in DIMENSIONS]))
    totals = points.select("weight", each.alias("at")).groupBy("at.dimension", "at.bucket").agg(F.sum("weight").alias("total"))
    upto = F.sum("total").over(Window.partitionBy("dimension").orderBy("bucket"))
    whole = F.sum("total").over(Window.partitionBy("dimension"))
    shares = stored(totals.select("dimension", "bucket", ((upto - F.col("total")) / whole).alias("low"), (F.col("total") / whole).alias("width")), "shard-axes")
    for name in DIMENSIONS:
        share = shares.filter(F.col("dimension") == name).select(F.col("bucket").alias(f"{name}_bucket"), "low", "width")
        points = points.join(F.broadcast(share), f"{name}_bucket").withColumn(
            name, F.col("low") + u * F.col("width")).drop("low", "width", f"{name}_bucket")
    return points


def _with_bin(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each point's bin on the dimension in which its node is cut; ``nodes`` has a row for each node, so fewer than there are shards."""
    inside = points.join(F.broadcast(nodes), ["first", "shards"], "left")
    value = F.coalesce(*[F.when(F.col("dimension") == d, F.col(d)) for d in DIMENSIONS])
    return inside.withColumn("bin", F.when(F.col("width") > 0, F.least(F.lit(NODE_BINS - 1), F.floor(
        (value - F.col("low")) / F.col("width") * NODE_BINS))).otherwise(0).cast("int"))


def _split_level(points: DataFrame) -> DataFrame:
    """Split every node that still stands for more than one shard."""
    open_nodes = points.filter("shards > 1")
    nodes = open_nodes.groupBy("first", "shards").agg(
        *[f(d).alias(f"{d}_{name}") for d in DIMENSIONS for name, f in (("min", F.min), ("max", F.max))])
    widest = F.greatest(*[F.struct((F.col(f"{d}_max") - F.col(f"{d}_min")).alias("width"), F.lit(d).alias("dimension"),
                                   F.col(f"{d}_min").alias("low")) for d in DIMENSIONS])
    nodes = nodes.select("first", "shards", widest.alias("cut_on")).select("first", "shards", "cut_on.*")

    # A node's histogram has a bounded number of bins, so one task can hold it.
    node = Window.partitionBy("first", "shards")
    bins = (_with_bin(open_nodes, nodes).groupBy("first", "shards", "dimension", "low", "width", "class", "bin").agg(F.sum("weight").alias("weight"))
            .repartition("first", "shards").withColumn("upto", F.sum("weight").over(node.orderBy("class", "bin"))))
    left = F.floor(F.col("shards") / 2)
    # Each class goes as far as brings it, and all heavier ones, nearest to the left side's part of them.
    part, classes = left / F.col("shards"), range(len(CLASSES) + 1)
    bins = bins.select("*", *[F.coalesce(F.sum(F.when(F.col("class") <= c, F.col("weight"))).over(node), F.lit(0)).alias(f"total_{c}") for c in classes])
    placed, heavier = F.lit(0), F.lit(0)
    for c in classes:
        # The last bin for the left side, -1 for none, so that its weight comes nearest to the goal.
        goal, upto = F.col(f"total_{c}") * part - placed, F.col("upto") - heavier
        nearest = F.min(F.when(F.col("class") == c, F.struct(F.abs(upto - goal).alias("off"), "bin", upto.alias("upto")))).over(node)
        none = F.struct(F.abs(goal).alias("off"), F.lit(-1).alias("bin"), F.lit(0).cast("long").alias("upto"))
        bins = bins.withColumn(f"cut_{c}", F.least(nearest, none))
        placed, heavier = placed + F.col(f"cut_{c}.upto"), F.col(f"total_{c}")
    cuts = bins.groupBy("first", "shards", "dimension", "low", "width").agg(*[F.first(f"cut_{c}.bin").alias(f"cut_{c}") for c in classes])

    inside = _with_bin(points, cuts)
    whole = F.col("shards") == 1
    goes_left = F.col("bin") <= F.element_at(F.array(*[f"cut_{c}" for c in classes]), F.col("class") + 1)
    return inside.select(
        *[c for c in points.columns if c not in ("first", "shards")],
        F.when(whole | goes_left, F.col("first")).otherwise(F.col("first") + left).cast("int").alias("first"),
        F.when(whole, F.lit(1)).when(goes_left, left).otherwise(F.col("shards") - left).cast("int").alias("shards"))


def _tree(items: DataFrame, shards: int, target: float) -> DataFrame:
    """The shard of every (text, piece)."""
    points = items.groupBy("text_key", "piece").agg(
        F.sum("size").alias("weight"), F.max("size").alias("size"), F.min("source").alias("source"), F.min("lang").alias("lang"))
    points = stored(_axes(points).select("text_key", "piece", "weight", *DIMENSIONS,
                                         sum((F.col("weight") <= target * share).cast("int") for share in CLASSES).alias("class"), F.lit(0).alias("first"),
                                         F.lit(shards).alias("shards")), "shard-points")
    for _ in range((shards - 1).bit_length()):
        points = stored(_split_level(points), "shard-points")
    return points.select("text_key", "piece", F.col("first").alias("shard"))


def kd_tree_shards(docs: DataFrame, shards: int | None = None, target_bytes: int = 256 << 20) -> DataFrame:
    """``docs`` with columns ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``shards`` fixes their number; else there are as many as ``target_bytes``
    asks for. Shards hold near-equal bytes. Equal texts share a shard unless
    they need more than one. ``slot`` numbers a shard's rows from 0
    in a shuffled order that depends only on the rows.

    Null texts count as texts without bytes, whose checksum is 0; null sources and languages are
    values of their own. Repeated rows are all kept. An empty table gives an
    empty result. Input columns of the same names are replaced.
    """
    text = F.col("doc.text")
    rows = packed(docs).select("doc", F.col("doc.doc_id").alias("doc_id"), _size(text).alias("size"),
                               F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    items = stored(rows.select("doc_id", F.col("doc.source").cast("string").alias("source"),
                               F.col("doc.lang").cast("string").alias("lang"), "size", "text_key"), "shard-sizes")
    total, count = items.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    shards = shards or max(1, -(-total // target_bytes))
    target = max(1.0, total / shards)
    rooms = max(1, -(-count // (shards * SLOT_ROWS)))
    order = F.xxhash64("doc_id", "text_key", F.lit("slot"))
    placed = (_with_piece(rows, target).join(_tree(_with_piece(items, target), shards, target), ["text_key", "piece"])
              .withColumn("order", order).withColumn("room", F.pmod("order", F.lit(rooms))))
    before = (placed.groupBy("shard", "room").count().select(
        "shard", "room", (F.sum("count").over(Window.partitionBy("shard").orderBy("room")) - F.col("count")).alias("before")))
    place = F.row_number().over(Window.partitionBy("shard", "room").orderBy("order", "doc_id"))
    slots = placed.withColumn("place", place).join(F.broadcast(before), ["shard", "room"]) if rooms > 1 else placed.select(
        "*", place.alias("place"), F.lit(0).alias("before"))
    return unpacked(slots, docs.columns, size=F.col("size"), text_crc32=F.col("text_crc32"), shard=F.col("shard"),
                    slot=(F.col("before") + F.col("place") - 1).cast("long"))


def near_equal_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes: each one's size, checksum, shard and slot."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return kd_tree_shards(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
