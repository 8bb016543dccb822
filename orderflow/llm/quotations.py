"""Conversations without quotations: quoted passages become links to the messages they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.batches import stored

#: Marks at a line's start, one for each level of quotation, with spaces between or behind them.
MARKS = r"^((?:>\x20?)*)"


def _runs() -> F.Column:
    """The unbroken runs of ``lines`` of one level, in order, as (level, text)."""
    return F.expr(
        """transform(
            filter(sequence(0, size(lines) - 1), k -> k = 0 or lines[k].level <> lines[k - 1].level),
            (a, k) -> struct(lines[a].level as level, a as first))"""
    )


def _run_texts() -> F.Column:
    """``runs`` with the text of each, from its first line to the next run's."""
    return F.expr(
        """transform(runs, (run, k) -> struct(run.level as level, array_join(transform(
            slice(lines, run.first + 1, coalesce(get(runs, k + 1).first, size(lines)) - run.first), x -> x.line), '\n') as text))"""
    )


def _pieces(text) -> F.Column:
    """A text as a whole, its paragraphs and its lines, whatever their case and white space: (size, print)."""
    parts = F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, r"\n"))
    plain = F.transform(parts, lambda part: F.lower(F.trim(F.regexp_replace(part, r"\s+", " "))))
    filled = F.filter(F.array_distinct(plain), lambda part: part != "")
    return F.transform(filled, lambda part: F.struct(F.length(part).alias("size"), F.sha2(part, 256).alias("print")))


def _first_messages(links: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``thread``, the message that a chain of ``reply_to`` begins with.

    Each round doubles the links that a row has followed, so rounds grow with the logarithm of
    the longest chain. Rows that have arrived are only looked up.
    """
    chains = stored(links.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(True).alias("open")))
    while not chains.filter("open").isEmpty():
        ahead = chains.toDF("_c", "_t", "_further", "_open")
        found = chains.filter("open").join(ahead, (F.col("conv_id") == F.col("_c")) & (F.col("thread") == F.col("_t")), "left")
        found = found.select(
            "conv_id", "turn", F.coalesce("_further", "thread").alias("thread"), F.coalesce("_open", F.lit(False)).alias("open")
        )
        chains = stored(found.union(chains.filter("not open")))
    return chains.drop("open")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``thread``, ``turn``, ``role``, ``reply_to`` and ``text`` for every message.

    An unbroken run of lines with the same number of ``>`` marks is a quoted passage. It is looked
    up among the own texts of earlier messages of the conversation as a whole, by paragraph and by
    line. The largest piece found names its origin, the latest message that has it, if the sizes of
    the pieces found sum up to half of the passage at least. ``reply_to`` is the turn of the latest
    message quoted on the lowest level that is found, else null; ``thread`` the turn that the chain
    of replies begins with, the message's own if it replies to none. Conversations read in reply
    order by ``thread`` and ``turn``. ``text`` lacks all quoted lines and is null where the message
    is. Repeated rows stay repeated; a null turn or conversation is linked with nothing.
    """
    rows = messages.select("conv_id", "turn", "role", "text")
    lines = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), " ", "")).alias("level"),
            F.regexp_replace(line, MARKS, "").alias("line"),
        ),
    )
    rows = rows.withColumn("lines", lines)
    own = F.array_join(F.transform(F.filter("lines", lambda x: x.level == 0), lambda x: x.line), "\n")
    rows = rows.withColumn("own", F.when(F.col("text").isNotNull(), F.trim(own)))

    # The own text counts as a whole too, with the passages it was broken by left out.
    known = rows.filter("conv_id is not null and turn is not null and text is not null")
    runs = known.withColumn("runs", _runs()).withColumn("runs", _run_texts())
    whole = F.array(F.struct(F.lit(0).alias("level"), F.col("own").alias("text")))
    runs = runs.select("conv_id", "turn", F.posexplode(F.concat(whole, "runs")).alias("run", "passage"))
    pieces = runs.select(
        "conv_id", "turn", F.col("passage.level").alias("level"), "run", F.inline(_pieces(F.col("passage.text")))
    )
    # Sources and quotes of one piece in order of turns: the last source before a quote is its origin.
    pieces = pieces.withColumn("run", F.when(F.col("level") > 0, F.col("run")).otherwise(0)).distinct()
    before = Window.partitionBy("conv_id", "print").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    linked = pieces.withColumn("origin", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(before))
    found = F.when(F.col("origin").isNotNull(), F.col("size"))
    passages = (
        linked.filter("level > 0")
        .groupBy("conv_id", "turn", "level", "run")
        .agg(F.max("size").alias("all"), F.sum(found).alias("found"), F.max(F.struct(found, "origin"))["origin"].alias("origin"))
        .filter("origin is not null and 2 * found >= all")
    )
    nearest = F.max(F.struct(-F.col("level"), F.col("origin")))["origin"]
    links = stored(passages.groupBy("conv_id", "turn").agg(nearest.alias("reply_to")))
    links = links.join(_first_messages(links), ["conv_id", "turn"])
    return rows.join(links, ["conv_id", "turn"], "left").select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "role", "reply_to", F.col("own").alias("text")
    )
