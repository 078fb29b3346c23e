"""Mix sources to target weights by drawing fixed-length blocks, in built-in functions only.

1. Each source's documents are laid end to end in a pseudorandom order and cut into blocks.
2. Every slot of every output shard draws a source. This makes a shard's source counts multinomial,
   conditioned on each source's total, so chance never moves a source off its target.
3. A source's n-th slot is mapped to a block by a permutation of that source's block indices, a new
   one for each epoch. No block repeats before all the others were taken.
4. Slots are joined to blocks by index.

Only sizes and positions are shuffled. Only ``Mix.blocks`` and ``Mix.texts`` read the texts again.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import (
    ROW,
    join_with_auto_broadcast,
    carry,
    evaluate_once,
    hash_range_bucket,
    unpack_rows,
    with_offsets,
)
from tidemark.llm.words import WORD_PATTERN
from tidemark.operators.running import preceding_frame
from tidemark.sources.workspace import materialize

_PERMUTATION_ROUNDS = 48
_TICKET_CELLS = 4096


@dataclass(frozen=True)
class Mix:
    """A drawn mixture, to be read as blocks, their layout, totals per document or texts."""

    _docs: DataFrame
    _placed: DataFrame
    _sources: DataFrame
    _pieces: DataFrame

    def layout(self) -> DataFrame:
        """What fills each slot of each shard: ``length`` words of a document from word ``start``
        on, at ``offset`` in the block."""
        return self._pieces.select(
            "shard",
            "slot",
            "offset",
            "source.source",
            "epoch",
            "doc.doc_id",
            "start",
            "length",
        )

    def blocks(self) -> DataFrame:
        """The ``words`` that fill each slot of each shard, and the ``doc_ids`` they come from.

        A text is split once, however many blocks take from it.
        """
        pieces = F.collect_list(F.struct("shard", "slot", "offset", "start", "length"))
        takes = self._pieces.groupBy("doc", "source", "position").agg(
            pieces.alias("pieces")
        )

        def cut(words: Column) -> Column:
            return F.transform(
                "pieces", lambda p: p.withField("words", _slice_words(words, p))
            )

        words = F.regexp_extract_all(F.col(ROW)["text"], F.lit(WORD_PATTERN), 0)
        in_order = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "words")))
        return (
            self._with_rows(takes)
            .select("source.source", "doc.doc_id", F.inline(evaluate_once(words, cut)))
            .groupBy("shard", "slot", "source")
            .agg(
                in_order["doc_id"].alias("doc_ids"),
                F.flatten(in_order["words"]).alias("words"),
            )
        )

    def taken(self) -> DataFrame:
        """For each input row its size, its source's size and target, and the words taken."""
        totals = self._pieces.groupBy("source", "position").agg(
            F.sum("length").alias("taken")
        )
        placed = join_with_auto_broadcast(self._placed, self._sources, ["source"])
        return placed.join(totals, ["source", "position"], "left").select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce(F.when(F.col("size") > 0, F.col("taken")), F.lit(0)).alias(
                "taken"
            ),
            "source.source",
        )

    def texts(self) -> DataFrame:
        """The input rows, once for each ``epoch`` that takes from them.

        ``text`` is cut down to the words taken, if an epoch takes only some of a row's blocks.
        """
        ranges = F.sort_array(F.collect_list(F.struct("start", "length"))).alias(
            "ranges"
        )
        is_whole = (F.sum("length") == F.col("size")).alias("is_whole")
        takes = self._pieces.groupBy("doc", "source", "position", "size", "epoch")
        joined = self._with_rows(takes.agg(ranges, is_whole))

        def excerpt(words: Column) -> Column:
            kept = F.transform("ranges", lambda piece: _slice_words(words, piece))
            return F.array_join(F.flatten(kept), "")

        text = F.col(ROW)["text"]
        spaced_words = F.regexp_extract_all(text, F.lit(rf"{WORD_PATTERN}\s*"), 0)
        taken = F.when(F.col("is_whole"), text).otherwise(
            evaluate_once(spaced_words, excerpt)
        )
        return unpack_rows(
            joined.withColumn(ROW, F.col(ROW).withField("text", taken)), "epoch"
        )

    def _with_rows(self, takes: DataFrame) -> DataFrame:
        # With the very type of the stored key, the join reuses the shuffle that drops repeats.
        doc = _document_key().cast(self._pieces.schema["doc"].dataType)
        return carry(self._docs, doc=doc).dropDuplicates(["doc"]).join(takes, "doc")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    scale: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Draw a mixture of ``docs`` (doc_id, text, source) by ``weights`` (source, weight).

    Sources share ``scale`` times the words of the corpus by weight. A target stops at
    ``max_epochs`` times its source's size, and the excess is shared among the others. Every source
    gives its target to the nearest word: its last draw is cut short, as is the block at its end.
    The same rows and seed give the same mixture however they are partitioned.

    Null is a source like any other. Sources without a positive weight give nothing, and repeated
    weights add up. Null and blank texts have size 0 and are never taken; long ones span blocks.
    Every row is a document, also if it is repeated or its id is null. No rows give an empty mix.
    Other columns play no part; ``Mix.texts`` passes them on, replacing one named ``epoch``.
    """
    if min(block_words, shard_blocks, max_epochs) < 1 or scale < 0:
        raise ValueError(
            "sizes and max_epochs must be positive, and scale must not be negative"
        )
    # Wrapped in a struct, a null source finds itself in joins.
    source = F.struct(F.col("source").cast("string").alias("source")).alias("source")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = materialize(
        docs.select(_document_key().alias("doc"), source, size.alias("size")), "sizes"
    )

    weights = weights.groupBy(source).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    targets = _compute_source_targets(sizes, weights, scale, max_epochs)
    sources = materialize(_with_ticket_ranges(targets, block_words), "sources")

    lots = sizes.withColumn("lot", F.xxhash64(F.lit(seed), "doc"))
    part = hash_range_bucket(lots, "lot")
    placed = with_offsets(
        lots, "position", F.col("size"), "source", part, ["lot", "doc"]
    )
    placed = materialize(placed.drop("lot"), "positions")

    slots = _with_blocks(
        _sample_sources(sources, shard_blocks, seed), block_words, seed
    )
    return Mix(docs, placed, sources, _pieces(placed, slots, block_words))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """The image of ``index`` under a keyed permutation of ``0 .. size - 1``, for any size.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway 2012): each round pairs the indices
    up and swaps a pair or not by a coin that both of its members toss alike.
    """

    def shuffle(fixed: Column) -> Column:
        def shuffle_once(place: Column, step: Column) -> Column:
            pivot = F.pmod(F.xxhash64(fixed["key"], step), fixed["size"])
            partner = F.pmod(pivot - place, fixed["size"])
            is_swapped = F.xxhash64(fixed["key"], step, F.greatest(place, partner)) < 0
            return F.when(is_swapped, partner).otherwise(place)

        steps = F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS))
        return F.aggregate(steps, index.cast("long"), shuffle_once)

    return evaluate_once(F.struct(key.alias("key"), size.alias("size")), shuffle)


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text", "source").alias("content"))


def _slice_words(words: Column, piece: Column) -> Column:
    return F.slice(words, piece["start"] + 1, piece["length"])


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Each source's size and target, by water-filling over one row per source.

    Sources reach their ceilings in the order of ceiling per weight. Assuming that just the first
    few do gives a level of words per weight, and the true level is the highest of these.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.greatest("weight", F.lit(0.0))
    ceiling = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
    everyone = Window.partitionBy()
    order = [F.try_divide(ceiling, weight), F.col("source")]
    capped = F.coalesce(
        F.sum(ceiling).over(preceding_frame(Window.orderBy(*order))), F.lit(0)
    )
    open_weight = F.sum(weight).over(
        Window.orderBy(*(column.desc() for column in order))
    )
    level = F.try_divide(
        scale * F.sum("source_size").over(everyone) - capped, open_weight
    )
    share = F.coalesce(weight * F.max("level").over(everyone), F.lit(0.0))
    return (
        totals.join(weights, "source", "left")
        .withColumn("level", level)
        .select("source", "source_size", F.least(ceiling, share).alias("target"))
    )


def _with_ticket_ranges(targets: DataFrame, block_words: int) -> DataFrame:
    """Give each source a range of tickets, one for each block that its target takes."""

    def blocks(words: str) -> Column:
        return F.expr(f"({words} + {block_words - 1}) div {block_words}")

    whole_epochs = F.expr("quota div source_size") * F.col("blocks")
    tickets = F.when(
        F.col("quota") > 0, whole_epochs + blocks("quota % source_size")
    ).otherwise(0)
    return (
        targets.withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", blocks("source_size"))
        .withColumn("end_ticket", F.sum(tickets).over(Window.orderBy("source")))
        .withColumn("first_ticket", F.col("end_ticket") - tickets)
    )


def _sample_sources(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Each slot's source and, from the source counts of the shards before, its ``draw`` number."""
    total = sources.agg(F.max("end_ticket")).first()[0] or 0
    cell_width = total // _TICKET_CELLS + 1
    slots = sources.sparkSession.range(total).select(
        F.expr(f"id div {shard_blocks}").alias("shard"),
        (F.col("id") % shard_blocks).alias("slot"),
        permute_index(F.col("id"), F.lit(max(total, 1)), F.lit(seed)).alias("ticket"),
    )
    cells = F.expr(
        f"sequence(first_ticket div {cell_width}, end_ticket div {cell_width})"
    )
    drawn = join_with_auto_broadcast(
        slots.withColumn("cell", F.expr(f"ticket div {cell_width}")),
        sources.filter("quota > 0").withColumn("cell", F.explode(cells)),
        ["cell"],
    ).filter("ticket >= first_ticket AND ticket < end_ticket")
    return with_offsets(drawn, "draw", F.lit(1), "source", F.col("shard"), ["slot"])


def _with_blocks(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Each slot's epoch and block, and the ``room`` that the source's quota leaves for it.

    The short block at the end of a source comes last in every epoch, so that the words drawn
    before a slot follow from its number.
    """
    epoch = F.expr("draw div blocks")
    turn = F.expr("draw % blocks")
    full_blocks = F.expr(f"source_size div {block_words}")
    shuffled = permute_index(
        turn, full_blocks, F.xxhash64(F.lit(seed), "source", epoch)
    )
    drawn_before = epoch * F.col("source_size") + turn * block_words
    return slots.select(
        "shard",
        "slot",
        "source",
        epoch.alias("epoch"),
        F.when(turn < full_blocks, shuffled).otherwise(turn).alias("block"),
        F.least(F.lit(block_words), F.col("quota") - drawn_before).alias("room"),
    )


def _pieces(placed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """The part of each document that lies in each drawn block."""
    ends = (
        F.expr(f"({word}) div {block_words}")
        for word in ("position", "position + size - 1")
    )
    blocks = placed.filter("size > 0").withColumn("block", F.explode(F.sequence(*ends)))
    block_start = F.col("block") * block_words
    start = F.greatest("position", block_start)
    end = F.least(F.col("position") + F.col("size"), block_start + F.col("room"))
    places = dict(
        offset=start - block_start, start=start - F.col("position"), length=end - start
    )
    return (
        blocks.join(slots, ["source", "block"]).withColumns(places).filter("length > 0")
    )
