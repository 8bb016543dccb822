"""Personal data in texts, and the terms that give it away.

Email addresses, IP addresses, card and phone numbers are found by pattern. Masking them is not
enough if a term beside them is hardly used with anything else, such as the name of an address's
owner. Following information theory, a term discloses an entity as far as their pointwise mutual information
reaches the entity's own information content. Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import sent_if_small, stored

#: Start of a run of some characters: at the end of the match before, or behind any other character.
_RUN = r"(?:\G|(?<![{0}]))[{0}]"
_LOCAL = _RUN.format("A-Za-z0-9._%+-")
_DIGIT = _RUN.format("0-9")

#: Patterns by kind. Possessive quantifiers and run starts keep long texts linear.
PATTERNS = {
    "email": _LOCAL + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _DIGIT + r"++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be tried.
_HINTS = {"email": "@", "ip": ".", "phone": "+"}
KINDS = [*PATTERNS, "term"]

#: Words on either side of an entity that count as its company, and the characters searched for them.
COMPANY_WORDS = 5
COMPANY_CHARACTERS = 120
TERM = r"[\p{L}\p{N}_]++"
NEVER = "(?!)"


def _for_kind(kind: str, compute: Callable[[str, Column], Column]) -> Callable[[Column], Column]:
    """A function of one array element that knows its kind."""
    return lambda element: compute(kind, element)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right counts double."""
    pairs = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, place: F.when(place % 2 == 0, digit.cast("int")).otherwise(
            F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), digit.cast("int") + 1)
        ),
    )
    return F.aggregate(pairs, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _sound(kind: str, found: Column) -> Column:
    """Whether a match of the pattern is one of its kind."""
    if kind == "ip":
        # At most 255, whatever zeros stand in front.
        return F.forall(F.split(found, r"\."), lambda part: part.rlike(r"^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    digits = F.regexp_replace(found, "[^0-9]++", "")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def running_sums(values: Column, block: int = 128) -> Column:
    """The sum of all values before each place of an array, block by block, so that long arrays stay cheap."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)

    count = F.ceil(F.size(values) / block).cast("int")
    numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(numbers, lambda k: F.slice(values, k * block + 1, block))
    sums = F.transform(blocks, total)
    return F.flatten(
        F.transform(
            F.arrays_zip(blocks.alias("own"), F.transform(numbers, lambda k: total(F.slice(sums, 1, k))).alias("before")),
            lambda x: F.transform(x["own"], lambda _, i: x["before"] + total(F.slice(x["own"], 1, i))),
        )
    )


def _matches(frame: DataFrame, text: str, pattern: Column, name: str, hint: Column | None = None) -> DataFrame:
    """Add ``name``: every match of a pattern with its start, its end and the texts before and after it."""
    given = F.col(text) if hint is None else F.when(hint, F.col(text)).otherwise("")
    frame = frame.withColumns({"matches found": F.regexp_extract_all(given, pattern, F.lit(0)), "texts between": F.split(given, pattern, -1)})
    some = F.size("matches found") > 0
    lengths = F.zip_with("texts between", "matches found", lambda a, b: (F.length(a) + F.coalesce(F.length(b), F.lit(0))).cast("long"))
    frame = frame.withColumn("lengths of both", F.when(some, lengths).otherwise(F.array().cast("array<bigint>")))
    frame = frame.withColumn("starts of both", running_sums(F.col("lengths of both")))

    def match(found: Column, k: Column) -> Column:
        before = F.get("texts between", k)
        start = F.get("starts of both", k) + F.length(before)
        near = F.right(before, F.lit(COMPANY_CHARACTERS)), F.left(F.get("texts between", k + 1), F.lit(COMPANY_CHARACTERS))
        return F.struct(
            start.alias("start"), (start + F.length(found)).alias("end"), found.alias("text"), near[0].alias("before"), near[1].alias("after")
        )

    return frame.withColumn(name, F.transform("matches found", match)).drop("matches found", "texts between", "lengths of both", "starts of both")


def find_entities(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a column for each of ``email``, ``ip``, ``card`` and ``phone``: its matches with start and end in code points.

    Matches of one kind don't overlap; those of different kinds may. A null text has none. Columns of these names
    are replaced.
    """
    frame = docs.withColumn("searched text", F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    for kind, pattern in PATTERNS.items():
        hint = F.contains("searched text", F.lit(_HINTS[kind])) if kind in _HINTS else F.col("searched text").rlike("[0-9][0-9 -]{12}")
        frame = _matches(frame, "searched text", F.lit(pattern), kind, hint)
        frame = frame.withColumn(kind, F.filter(kind, _for_kind(kind, lambda kind, m: _sound(kind, m["text"]))))
    return frame.drop("searched text")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def disclosing_terms(found: DataFrame, text_column: str = "text", share: float = 0.8, support: int = 5) -> DataFrame:
    """Terms that disclose a protected entity: ``term``, ``kind``, ``disclosure`` and ``times``.

    ``found`` comes from ``find_entities``. A term of at least three characters is judged by its occurrences within
    five words of an entity, on one line. Its disclosure is the pointwise mutual information of both, divided
    by the information content of the entity; 1 means that the term never stands anywhere else. Terms
    count from ``share`` on, if ``support`` different surroundings show them, so that copies prove nothing.
    """
    matches = [
        F.transform(kind, _for_kind(kind, lambda kind, m: F.struct(F.lit(kind).alias("kind"), m.alias("m")))) for kind in PATTERNS
    ]
    rows = found.select(F.explode(F.concat(*matches)).alias("x")).select("x.kind", "x.m.*")
    # Words cut off at the edge of the searched characters don't count.
    before = F.regexp_replace(F.substring_index("before", "\n", -1), F.lit(r"^(?=.{%d})\S++" % COMPANY_CHARACTERS), F.lit(""))
    after = F.regexp_replace(F.substring_index("after", "\n", 1), F.lit(r"(?<=^.{%d})$|(?<=\s)\S++$" % COMPANY_CHARACTERS), F.lit(""))
    company = F.concat(F.slice(F.reverse(_words(before)), 1, COMPANY_WORDS), F.slice(_words(after), 1, COMPANY_WORDS))
    near = rows.select("kind", F.lower("text").alias("entity"), F.array_distinct(company).alias("company")).distinct()
    near = stored(near.withColumn("surroundings", F.xxhash64("company")))
    entities = near.groupBy("kind", "entity").agg(F.count("*").alias("n_entity"))
    pairs = near.select("kind", "entity", F.explode("company").alias("term")).filter(F.length("term") >= 3)
    pairs = stored(pairs.groupBy("kind", "entity", "term").agg(F.count("*").alias("n_both")).filter(F.col("n_both") >= support))

    # How often these terms stand anywhere; all other words are counted together.
    wanted = stored(pairs.select(F.col("term").alias("wanted")).distinct())
    words = found.select(F.explode(_words(F.col(text_column).cast("string"))).alias("term"))
    words = words.join(sent_if_small(wanted), F.col("term") == F.col("wanted"), "left")
    counts = stored(words.groupBy(F.col("wanted").alias("term")).agg(F.count("*").alias("n_term")))
    size = counts.agg(F.coalesce(F.sum("n_term"), F.lit(1)).alias("size"))
    judged = pairs.join(counts, "term").join(entities, ["kind", "entity"]).join(F.broadcast(size))
    information = F.log2(F.col("size") / F.col("n_entity"))
    shared = F.log2(F.col("size") * F.col("n_both") / (F.col("n_term").cast("double") * F.col("n_entity")))
    disclosure = F.least(F.lit(1.0), shared / information)
    terms = judged.groupBy("term").agg(F.max_by("kind", disclosure).alias("kind"), F.max(disclosure).alias("disclosure"), F.max("n_both").alias("times"))
    return terms.filter(F.col("disclosure") >= share)


def _with_terms(found: DataFrame, text_column: str, share: float, support: int) -> DataFrame:
    """Add ``_terms``: a pattern for the disclosing terms that a text holds, or null."""
    terms = stored(disclosing_terms(found, text_column, share, support))
    text = F.col(text_column).cast("string")
    # Which terms a text holds depends on the text alone, so copies are looked up once.
    words = found.select(F.xxhash64(text).alias("hash of the text"), F.explode(F.array_distinct(_words(text))).alias("term"))
    held = words.join(sent_if_small(terms.select("term")), "term").groupBy("hash of the text")
    held = sent_if_small(stored(held.agg(F.sort_array(F.collect_set("term")).alias("held terms"))))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}_])(?:"), F.array_join("held terms", "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    return found.withColumn("hash of the text", F.xxhash64(text)).join(held, "hash of the text", "left").withColumn("pattern of terms", pattern).drop("hash of the text", "held terms")


def find_personal_data(docs: DataFrame, text_column: str = "text", share: float = 0.8, support: int = 5) -> DataFrame:
    """Add the columns of ``find_entities`` and ``term``: occurrences of disclosing terms, anywhere in the texts."""
    marked = _with_terms(find_entities(docs, text_column), text_column, share, support)
    marked = marked.withColumn("searched text", F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    marked = _matches(marked, "searched text", F.coalesce("pattern of terms", F.lit(NEVER)), "term", F.col("pattern of terms").isNotNull())
    return marked.drop("searched text", "pattern of terms")


def listed_spans(kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by kind as listed and then by start."""
    each = [
        F.transform(kind, _for_kind(kind, lambda kind, m: F.concat_ws(":", F.lit(kind), m["start"], m["end"]))) for kind in kinds
    ]
    return F.array_join(F.concat(*each), ",")


def sanitize(docs: DataFrame, text_column: str = "text", share: float = 0.8, support: int = 5) -> DataFrame:
    """Replace personal data by its kind, as in ``[EMAIL]``, then generalise or remove the terms that disclose it.

    A disclosing number becomes ``[NUMBER]`` and a capitalised word ``[NAME]``; other disclosing terms go. Null texts
    stay null.
    """
    # The rows travel apart from the columns that are added here, so that none of theirs is lost.
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).cast("string").alias("text"))
    found = _with_terms(find_entities(rows), "text", share, support)

    def replaced(pattern: Column, mark: Callable[[Column], Column]) -> Column:
        matches = F.regexp_extract_all("text", pattern, F.lit(0))
        # The text behind the last match has none of its own.
        marks = F.transform(matches, lambda m: F.coalesce(mark(m), F.lit("")))
        pieces = F.zip_with(F.split("text", pattern, -1), marks, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
        return F.array_join(pieces, "")

    for kind, pattern in PATTERNS.items():
        mark = _for_kind(kind, lambda kind, m: F.when(_sound(kind, m), f"[{kind.upper()}]").otherwise(m))
        found = found.withColumn("text", F.when(F.size(kind) > 0, replaced(F.lit(pattern), mark)).otherwise(F.col("text")))
    terms = F.coalesce("pattern of terms", F.lit(NEVER))
    general = replaced(terms, lambda m: F.when(m.rlike("^[0-9]"), "[NUMBER]").when(m.rlike(r"^\p{Lu}"), "[NAME]"))
    text = F.when(F.col("pattern of terms").isNotNull(), general).otherwise(F.col("text"))
    return found.select(F.col("row").withField(text_column, text).alias("row")).select("row.*")
