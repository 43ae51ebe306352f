"""Find and mask personal data, and terms that give protected entities away.

E-mail and IP addresses, card and phone numbers are found by their form. Then the
corpus is asked which terms reveal such an entity: of the ``IC = -log2 p(entity)``
bits that naming it would tell, a term tells the share ``1 + log2 p(entity | term)
/ IC``, where both chances come from how often they stand together. Terms that tell
more than a threshold are protected wherever they occur: generalised to what they
look like (a name, a number, a word), or removed if they tell almost everything.

Texts are only looked at in place with built-in functions; what is joined are
entities and terms.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bokslut.session import work_root

# Forms of the kinds, in the order of kinds that start at one place. Possessive repetitions and the
# look-behinds only spare the search from trying again inside a run that has failed.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
KINDS = [*PATTERNS, TERM]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
WORD = r"[\p{L}\p{N}]{3,}"
SPAN = "struct<start: int, rank: int, end: int, kind: string>"


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    n = F.length(digits)

    def worth(i: Column) -> Column:
        digit = F.substring(digits, n - i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(1), n), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(n.between(14, 19), luhn(digits)).otherwise(False)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def places(text: Column, pattern: str | Column, kind: str) -> Column:
    """Where a pattern matches, as spans of code points; texts without a match are not cut up."""
    wanted = F.lit(pattern) if isinstance(pattern, str) else pattern
    matches = F.regexp_extract_all(text, wanted, F.lit(0))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"))
        keep = valid(kind, pair["match"]) if kind in PATTERNS else F.lit(True)
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.zip_with(F.slice(F.split(text, wanted, -1), F.lit(1), F.size(matches)), matches,
                       lambda between, match: F.struct(between.alias("between"), match.alias("match")))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, first, step)["spans"]).otherwise(first["spans"])


def by_form(text: Column) -> Column:
    """Spans of personal data by form, in order of their start, then kind."""
    return F.array_sort(F.concat(*[places(text, pattern, kind) for kind, pattern in PATTERNS.items()]))


def stored(df: DataFrame) -> DataFrame:
    """A small table written to the shared folder, so that joins know its size before they are planned."""
    path = f"{work_root(df.sparkSession)}/privacy-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def telling_terms(texts: DataFrame, threshold: float, support: int, reach: int) -> DataFrame:
    """Terms (lower-cased) that reveal a protected entity, with the largest share of it they tell.

    ``texts`` has ``text`` and ``spans``. A term and an entity stand together
    when the term is within ``reach`` characters; equal surroundings count once,
    so copies of a text are no evidence, and ``support`` of them are needed.
    """
    text = F.col("text")
    near = (texts.where(F.size("spans") > 0).select("text", F.explode("spans").alias("span"))
            .select(F.lower(F.substring(text, F.col("span.start") + 1, F.col("span.end") - F.col("span.start"))).alias("entity"),
                    F.substring(text, F.greatest(F.col("span.start") - reach, F.lit(0)) + 1,
                                F.least(F.col("span.start"), F.lit(reach))).alias("before"),
                    F.substring(text, F.col("span.end") + 1, F.lit(reach)).alias("after"))
            .select("entity", F.lower(F.concat_ws("\n", F.regexp_replace("before", r"^[\p{L}\p{N}]+", ""),
                                                  F.regexp_replace("after", r"[\p{L}\p{N}]+$", ""))).alias("around"))
            .distinct())
    together = stored(near.select("entity", F.explode(F.array_distinct(F.regexp_extract_all(
        "around", F.lit(WORD), F.lit(0)))).alias("term"))
        .groupBy("entity", "term").agg(F.count("*").alias("together")).where(F.col("together") >= support))
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("term"))
    total = words.join(together.select("term").distinct(), "term").groupBy("term").agg(F.count("*").alias("uses"))
    entities = (texts.select(F.explode("spans").alias("span"), "text")
                .select(F.lower(F.substring(text, F.col("span.start") + 1, F.col("span.end") - F.col("span.start")))
                        .alias("entity")).join(together.select("entity").distinct(), "entity")
                .groupBy("entity").agg(F.count("*").alias("mentions")))
    n = texts.count() + 1
    told = 1 + F.log2(F.least(F.col("together") / F.col("uses"), F.lit(1.0))) / F.greatest(
        F.log2(F.lit(float(n)) / F.col("mentions")), F.lit(1e-9))
    return (together.join(total, "term").join(entities, "entity").groupBy("term").agg(F.max(told).alias("told"))
            .where(F.col("told") >= threshold))


def personal_data(docs: DataFrame, threshold: float = 0.85, support: int = 5, reach: int = 60,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``spans``, what to protect in each text.

    A span has ``start``, ``end`` (code points, end exclusive) and ``kind``: email,
    ip, card, phone, or term for words that reveal one of these. They come in
    order of start, then kind, and may overlap. Null and empty texts have none;
    repeated rows have the same; a column of ``docs`` named ``spans`` is replaced.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    key = F.xxhash64(docs[id_col].cast("string"), text)
    found = docs.select(text.alias("text"), key.alias("key")).withColumn("spans", by_form(F.col("text")))
    terms = stored(telling_terms(found.select("text", "spans"), threshold, support, reach))
    words = found.select("key", "text", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])\Q"), F.col("term"), F.lit(r"\E(?![\p{L}\p{N}])"))
    more = stored(words.join(terms, "term").select("key", F.explode(places(F.col("text"), pattern, TERM)).alias("span"))
                  .groupBy("key").agg(F.collect_set("span").alias("more")))
    own = docs.withColumn("spans", by_form(text)).withColumn("_privacy_key", key)
    return own.join(more, own["_privacy_key"] == more["key"], "left").select(
        *[own[c] for c in own.columns if c not in ("spans", "_privacy_key")],
        F.when(F.isnull("more"), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "more"))).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans count as the first."""
    first = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        said = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        looks = (F.when(said.rlike("^[0-9]+$"), "[NUMBER]").when(said.rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]"))
        name = F.when(span["kind"] == TERM, looks).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        added = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), name)
        return F.struct(F.when(span["start"] >= state["at"], added).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    rest = F.aggregate(spans, first, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
