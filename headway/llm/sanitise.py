"""Find and mask personal data, and the words that give it away.

Four kinds of personal data have fixed patterns. Beyond them, a word that the
corpus uses almost only in documents with one person's data still points at that person
when the data are masked. How much a word reveals is its pointwise mutual
information with the protected value, as a share of the value's own
information content; words above a threshold are masked too, in the documents
that hold the value. All steps are Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.joins import join_measured
from headway.session import ensure_checkpoint_dir

# Possessive quantifiers and the looks behind change no match: they keep the
# search linear on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_HINT = {"email": "@", "ip": ".", "card": "", "phone": "+"}  # no match without it
_SPAN = "array<struct<start: int, end: int, value: string>>"
_WORD = r"(?<!\p{L})\p{L}{3,}+"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = lambda x: F.regexp_replace(x, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda x: (F.length(part(x)) <= 3) & (F.lpad(part(x), 3, "0") <= "255"))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column) -> Column:
    """Matches of a pattern from left to right: start, end (exclusive, in code points) and value."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(pair["value"].isNull(), done["spans"]).otherwise(
                            F.concat(done["spans"], F.array(span))).alias("spans"))

    return F.aggregate(pairs, start, step, lambda done: done["spans"])


def _labelled(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def pattern_spans(text: Column) -> Column:
    """Personal data with a fixed pattern: array of (kind, start, end, value), by kind, then start."""
    def of_kind(kind: str) -> Column:
        found = F.filter(_matches(text, F.lit(PATTERNS[kind])), lambda s: _valid(kind, s["value"]))
        return _labelled(kind, F.when(F.contains(text, F.lit(_HINT[kind])), found).otherwise(F.array().cast(_SPAN)))

    return F.concat(*map(of_kind, PATTERNS))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def _copy_key(words: Column) -> Column:
    """Equal for texts with the same words, and for most that differ in a few words of many."""
    return F.xxhash64(F.slice(F.sort_array(F.transform(words, lambda w: F.xxhash64(w))), 1, 16))


def revealing_terms(docs: DataFrame, disclosure: float = 0.8, chance: float = 0.05) -> DataFrame:
    """Words to mask by document: columns doc_id and terms (lower case).

    A term is a word of three letters or more, anywhere in a document that
    holds a protected value. Its disclosure is PMI(term, value) / IC(value),
    from the numbers of documents with either and with both. Copies and near
    copies of a text count as one document together. In a corpus of a few
    documents words meet a value by accident: a term counts if the chance of
    that, exp(-together * PMI), is `chance` at most.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", text.alias("text"), _words(text).alias("all_words")).withColumn("key", _copy_key(F.col("all_words")))
    found = read.select("doc_id", "key", "text", pattern_spans(F.col("text")).alias("spans"))
    value = lambda s: F.concat_ws(":", s["kind"], F.lower(s["value"]))
    signed = found.select(
        "doc_id", "key", F.array_distinct(F.transform("spans", value)).alias("values"),
        F.when(F.size("spans") > 0, _words(_blanked(F.col("text"), F.col("spans")))).alias("words")).checkpoint()
    groups = signed.groupBy("key").agg(F.count("*").alias("copies")).checkpoint()
    everything = float(max(groups.count(), 2))
    copies = groups.where("copies > 1").checkpoint()
    weight = (F.lit(1.0) / F.coalesce("copies", F.lit(1))).alias("weight")
    weighted = lambda rows: join_measured(rows, copies, "key", "left", most_rows=2_000_000)
    held = weighted(signed.where(F.size("values") > 0)).select("doc_id", "values", "words", weight).checkpoint()
    if held.isEmpty():
        return docs.select("doc_id", F.array().cast("array<string>").alias("terms")).limit(0)

    # Values that the same documents hold reveal the same, so they are judged as one.
    values = held.select("doc_id", "weight", F.explode("values").alias("value"))
    hashed = F.xxhash64("doc_id")
    holders = F.xxhash64(F.count("*"), F.sum(hashed.bitwiseAND(F.lit(0x7FFFFFFF))), F.sum(F.shiftrightunsigned(hashed, 33)))
    judged = values.groupBy("value").agg(holders.alias("holders"), F.sum("weight").alias("with_value"))
    of_doc = (join_measured(values, judged, "value").groupBy("doc_id", "holders").agg(F.max("with_value").alias("with_value"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("holders", "with_value")).alias("judged")))

    # Words are counted before the join: it then makes one row per term, not per document and term.
    beside = held.select("doc_id", "weight", F.explode("words").alias("term"))
    words = weighted(read.select("key", "all_words")).select(weight, F.explode("all_words").alias("term"))
    with_term = join_measured(words.groupBy("term").agg(F.sum("weight").alias("with_term")), beside.select("term").distinct(), "term")

    # Were a term always beside the value, it could be in no more documents than this.
    most = lambda with_value: F.pow(with_value, F.lit(disclosure)) * everything ** (1 - disclosure) * (1 + 1e-9)
    widest = F.array_max(F.transform("judged", lambda v: v["with_value"]))
    rare = (join_measured(beside, with_term, "term").join(of_doc, "doc_id").where(F.col("with_term") <= most(widest))
            .select("doc_id", "weight", "term", "with_term", F.explode("judged").alias("v")).select("*", "v.*").drop("v")
            .where(F.col("with_term") <= most(F.col("with_value")))).checkpoint()
    content = F.log(F.lit(everything) / F.col("with_value"))
    shared = F.log(F.lit(everything) * F.col("together") / (F.col("with_term") * F.col("with_value")))
    told = (rare.groupBy("holders", "term").agg(F.sum("weight").alias("together"), F.max("with_term").alias("with_term"),
                                                F.max("with_value").alias("with_value"))
            .where((content > 1e-9) & (shared >= disclosure * content - 1e-9)
                   & (F.greatest("together", F.lit(1.0)) * shared >= -math.log(chance)))
            .select("holders", "term"))
    return (join_measured(rare.select("doc_id", "holders", "term"), told, ["holders", "term"])
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("term")).alias("terms")))


def find_private(docs: DataFrame, **options) -> DataFrame:
    """All columns of `docs` and `spans`, which replaces one of that name: array of (kind, start, end, value).

    Spans come by kind (email, ip, card, phone, term), then start; ends are
    exclusive, positions count code points. A null text has none.
    """
    terms = revealing_terms(docs, **options).select(F.col("doc_id").alias("_id"), F.col("terms").alias("_terms"))
    joined = join_measured(docs, terms, F.col("doc_id") == F.col("_id"), "left")
    text = F.coalesce("text", F.lit(""))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    own = F.when(F.col("_terms").isNotNull(), _labelled("term", _matches(_blanked(text, F.col("_found")), pattern)))
    none = F.array().cast("array<struct<kind: string, start: int, end: int, value: string>>")
    return (joined.withColumn("_found", pattern_spans(text)).withColumn("spans", F.concat("_found", F.coalesce(own, none)))
            .drop("_id", "_terms", "_found"))


def _replaced(text: Column, spans: Column, write: Callable[[Column, Column], Column]) -> Column:
    """The text with `write(at, span)` in place of each span; `at` is where the spans before it end."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        more = F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), write(done["at"], s))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["parts"], more).alias("parts"))

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(in_order, begin, step, rest)).otherwise(text)


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, so that all else keeps its position."""
    return _replaced(text, spans, lambda at, s: F.repeat(F.lit(" "), s["end"] - F.greatest(at, s["start"])))


def mask(text: Column, spans: Column) -> Column:
    """The text with [EMAIL], [IP], [CARD], [PHONE] and [TERM] in place of the spans."""
    return _replaced(text, spans, lambda at, s: F.when(
        s["start"] >= at, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))


def mask_private(docs: DataFrame, **options) -> DataFrame:
    """`docs` with personal data and revealing terms masked in `text`; same columns and rows.

    Other columns stay as they are, whatever their names, but for n_chars.
    """
    found = find_private(docs.select("doc_id", "text", F.struct("*").alias("row")), **options)
    # In a step of its own: beside a new column named `text`, lambdas would read that one.
    masked = found.select("row", mask(F.col("text"), F.col("spans")).alias("masked"))
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length("masked"), F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return masked.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def span_digests(docs: DataFrame, **options) -> DataFrame:
    """Per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the pattern spans) and spans.

    Spans are written kind:start:end, joined by commas.
    """
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_private(docs, **options).select(
        "doc_id", *map(count, PATTERNS),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
