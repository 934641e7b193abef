"""Find and remove personal data, with built-in DataFrame functions only.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  Words
beside them can give the same person away after the value itself is gone, so
corpus statistics measure how much a word reveals: the pointwise mutual
information between a value and a word, over all documents, relative to the
information content of the value.  Words above a threshold are findings too,
wherever they stand in any text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_folder, shared_root
from tidewater.sources.tables import read_table

# Possessive repeats and tests of the characters before a match keep every
# pattern linear on long texts; the matches are those of the plain patterns
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+){3}
#   card   [0-9]([ -]?[0-9])+   of 14 to 19 digits
#   phone  \+[0-9][ ().0-9-]+[0-9]
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character without which a kind cannot occur.
MARKS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = (*PATTERNS, "term")
_SPANS = "array<struct<start:int,end:int,value:string,left:string,right:string>>"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
WORD = r"[\p{L}\p{N}]++(?:['_-][\p{L}\p{N}]++)*+"

#: Characters on each side of a value in which words count as occurring with it.
CONTEXT = 64
#: Share of a value's information that a word must carry to be a finding.
DISCLOSURE = 0.8
#: Different contexts of a value in which the word must stand.
SUPPORT = 3


def pattern_spans(text: Column, pattern: str | Column) -> Column:
    """``start``, ``end`` (code points, end exclusive), ``value`` and the text on
    both sides of every match, up to the next match or one character more than
    ``CONTEXT``, which tells that the text goes on."""
    values = F.regexp_extract_all(text, pattern if isinstance(pattern, Column) else F.lit(pattern), F.lit(0))
    # The parts between matches give the positions.
    gaps = F.split(text, pattern, -1)
    steps = F.arrays_zip(gaps.alias("gap"), values.alias("value"), F.slice(gaps, 2, F.size(values)).alias("next"))
    empty = F.array().cast(_SPANS)

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        left, right = F.substring(x["gap"], -CONTEXT - 1, CONTEXT + 1), F.substring(x["next"], 1, CONTEXT + 1)
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), left.alias("left"), right.alias("right"))
        return F.when(x["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))
        )

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(F.size(values) > 0, F.aggregate(steps, start, step, lambda s: s["spans"])).otherwise(empty)


def passes_luhn(value: Column) -> Column:
    """Luhn's checksum: double every second digit from the right, add all digits."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$")
    if kind == "card":
        return passes_luhn(value)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(10, 15)
    return F.lit(True)


def _kind_spans(text: Column, kind: str) -> Column:
    """Valid matches of one pattern, ordered by start and kind."""
    spans = F.filter(pattern_spans(text, PATTERNS[kind]), lambda x: _valid(kind, x["value"]))
    spans = F.when(text.contains(MARKS[kind]), spans).otherwise(F.array().cast(_SPANS))
    number = F.lit(KINDS.index(kind)).alias("kind")
    return F.transform(spans, lambda x: F.struct(x["start"], number, x["end"], x["value"], x["left"], x["right"]))


def find_values(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the pattern findings ``found`` of every row,
    each with its kind, place, value and the text on both sides."""
    text = F.coalesce("text", F.lit(""))
    kinds = [_kind_spans(text, kind) for kind in PATTERNS]
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.array_sort(F.concat(*kinds)).alias("found"))


def context_words(values: DataFrame) -> DataFrame:
    """Whole words beside each value."""
    one = values.select(F.explode("found").alias("x"))
    sides = []
    for side in ("left", "right"):
        size = F.length(f"x.{side}")
        words = one.withColumn("w", F.explode(pattern_spans(F.col(f"x.{side}"), WORD)))
        first, last = F.col("w.start") == 0, F.col("w.end") == size
        inner, outer = (last, first) if side == "left" else (first, last)
        # A word at the inner edge belongs to the value; one at the outer edge is cut off if the text goes on.
        sides.append(words.where(~inner & (~outer | (size <= CONTEXT))))
    return reduce(DataFrame.unionByName, sides).select(
        F.lower("x.value").alias("value"), F.xxhash64("x.left", "x.right").alias("context"), F.lower("w.value").alias("word")
    )


def _words_of(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table of known size: if it is small, joins needn't move the texts."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def term_places(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """``_id``, ``_hash`` and ``terms``: every place of a telling ``word`` in every text."""
    telling = _stored(telling.select("word").distinct(), "telling_words")
    keyed = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text")
    held = keyed.select("_id", "_hash", F.explode(_words_of(F.col("text"))).alias("word")).join(telling, "word")
    held = held.groupBy("_id", "_hash").agg(F.array_join(F.sort_array(F.collect_set("word")), "|").alias("words"))
    held = _stored(held.withColumnsRenamed({"_id": "_of", "_hash": "_of_hash"}), "texts_with_telling_words")
    same = F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_hash") == F.col("_of_hash"))
    # Words hold no signs with a meaning in patterns; the tests around them admit whole words only.
    pattern = F.concat(
        F.lit(r"(?iu)(?<![\p{L}\p{N}])(?<![\p{L}\p{N}]['_-])(?:"), F.col("words"), F.lit(r")(?![\p{L}\p{N}]|['_-][\p{L}\p{N}])")
    )
    found = keyed.join(held, same).select("_id", "_hash", pattern_spans(F.col("text"), pattern).alias("terms"))
    return found.dropDuplicates(["_id", "_hash"])


def disclosing_words(docs: DataFrame, words: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """Pairs of ``value`` and ``word`` where the word tells too much.

    Copied passages would make any word look telling, so occurrences together
    are counted by different contexts.
    """
    pairs = words.groupBy("value", "word").agg(F.countDistinct("context").alias("together")).where(F.col("together") >= support)
    of_value = words.select("value", "context").distinct().groupBy("value").agg(F.count("*").alias("value_count"))
    of_word = docs.select(F.explode(_words_of(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("word_count"))
    total = docs.agg(F.count("*").alias("total"))
    joined = pairs.join(of_value, "value").join(of_word, "word").join(F.broadcast(total))  # one row
    information = F.log2(F.col("total") / F.col("value_count"))
    together = F.log2(F.col("together") * F.col("total") / (F.col("value_count") * F.greatest("word_count", "together")))
    return joined.where((information > 0) & (together >= disclosure * information)).select("value", "word")


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """All findings: ``doc_id``, ``text_hash`` and ``spans`` (``start``, ``kind``
    as a position in ``KINDS``, ``end``), in order, one row per row of ``docs``.

    Null and empty texts have no findings.  Repeated rows get equal findings.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared_root(docs.sparkSession)
    values = find_values(docs).checkpoint()
    words = context_words(values.where(F.size("found") > 0)).checkpoint()
    terms = term_places(docs, disclosing_words(docs, words, disclosure, support))
    joined = values.join(terms, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    span = lambda x, kind: F.struct(x["start"].alias("start"), kind.alias("kind"), x["end"].alias("end"))
    base = F.transform("found", lambda x: span(x, x["kind"]))
    apart = lambda x: ~F.exists("found", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))
    added = F.transform(F.filter("terms", apart), lambda x: span(x, F.lit(KINDS.index("term"))))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return joined.select("doc_id", "text_hash", F.array_sort(F.concat(base, F.coalesce(added, none))).alias("spans"))


def redact(docs: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """``docs`` with every finding in ``text`` generalised to its kind, as in ``<email>``.

    Overlapping findings give one replacement.  Texts without findings stay as
    they are; other columns are kept.
    """
    found = find_personal_data(docs, disclosure, support).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    labels = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))

    def step(state: Column, x: Column) -> Column:
        before = F.substring("text", state["at"] + 1, x["start"] - state["at"])
        done = F.struct(x["end"].alias("at"), F.concat(state["out"], before, F.get(labels, x["kind"])).alias("out"))
        longer = F.struct(F.greatest(state["at"], x["end"]).alias("at"), state["out"].alias("out"))
        return F.when(x["start"] >= state["at"], done).otherwise(longer)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("_spans", start, step, lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text"))))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash"))
    joined = docs.join(found, same, "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean)
    return joined.select(*(text.alias("text") if c == "text" else docs[c] for c in docs.columns))


def privacy_report(docs: DataFrame) -> DataFrame:
    """Findings of each document: a count per pattern, ``base_sha256`` over the
    pattern findings and ``spans`` with all, written ``kind:start:end``."""
    names = F.array(*map(F.lit, KINDS))
    write = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    of_kind = lambda i: F.size(F.filter("spans", lambda x: x["kind"] == i)).cast("long")
    base = F.filter("spans", lambda x: x["kind"] < len(PATTERNS))
    return find_personal_data(docs).select(
        "doc_id",
        *(of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)),
        F.sha2(write(base), 256).alias("base_sha256"),
        write(F.col("spans")).alias("spans"),
    )


def privacy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return privacy_report(read_table(spark, tables_dir, "documents"))
