"""Quality rules whose limits adapt to each language and source instead of being fixed.

Four measures of a text (mean length of its words, symbols a word, share of lines
that repeat an earlier one, share of words in repeated three-word windows) are
summarised by one quantile sketch for each language and source. Sketches merge:
those of a language's sources make the language's, and those of all languages
the corpus's, which serve where a source or language has few documents. A text is
dropped if a measure lies further from its group's median than ``spread`` times
the distance from the median to the quartile on that side.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bokslut.llm.texts import small_batches
from bokslut.session import work_root

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
LATER_BYTES = bytes(range(0x80, 0xC0))  # of characters that take several bytes in UTF-8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"]

# Each measure, and the least distance to count from the median to a quartile: in a
# group of equal texts the quartiles meet, and any other text would be dropped.
MEASURES = {
    "word_length": ("word_chars / n_words", 0.5),
    "symbols": ("n_symbols / n_words", 0.02),
    "repeated_lines": ("n_dup_lines / n_lines", 0.05),
    "repeated_words": ("n_repeat_words / n_words", 0.05),
}
TWO_SIDED = {"word_length"}  # of the others, only high values are bad
QUARTILES = [0.25, 0.5, 0.75]
SKETCH_SIZE = 1024  # values kept a level; a quantile's rank is off by about 0.3 %


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that the text holds twice or more."""
    if len(words) <= size:
        return 0
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    starts = len(ids) - size + 1
    window = ids[:starts]
    for k in range(1, size):  # numbers stay below words * distinct words
        window = np.unique(window * len(index) + ids[k:k + starts], return_inverse=True)[1]
    covered = np.zeros(len(ids), bool)
    again = np.bincount(window)[window] > 1
    for k in range(size):
        covered[k:k + starts] |= again
    return int(covered.sum())


def counts_of(text: bytes) -> tuple[int, ...]:
    words, solid = text.split(), text.translate(None, SPACES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(solid.translate(None, LATER_BYTES)), len(solid) - len(solid.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), len(lines), repeated_words(words))


def text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = [counts_of((t or "").encode("utf-8", "replace")) for t in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            batch.columns[:3] + [pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "lang", "source", *COUNTS])


def quartiles(sketch: Column) -> Column:
    return F.array(*[F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in QUARTILES])


def group_limits(measured: DataFrame, least: int, spread: float) -> DataFrame:
    """(lang, source, low and high of each measure): what a group's texts may have."""
    def merged(rows: DataFrame, by: list[str]) -> DataFrame:
        return rows.groupBy(*by).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES])

    def with_quartiles(rows: DataFrame, by: list[str], level: str) -> DataFrame:
        return rows.select(*by, F.col("n").alias(f"n_{level}"), *[quartiles(F.col(m)).alias(f"{m}_{level}") for m in MEASURES])

    own = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES])
    language = merged(own, ["lang"])
    corpus = with_quartiles(merged(language, []).where("n > 0"), [], "corpus").first()  # one row of a few numbers
    groups = with_quartiles(own, ["lang", "source"], "own").join(with_quartiles(language, ["lang"], "lang"), "lang")

    def limits(name: str) -> Column:
        everywhere = F.array(*map(F.lit, corpus[f"{name}_corpus"])) if corpus else F.lit(None).cast("array<double>")
        q = (F.when(F.col("n_own") >= least, F.col(f"{name}_own")).when(F.col("n_lang") >= least, F.col(f"{name}_lang"))
             .otherwise(everywhere))
        margin = F.lit(MEASURES[name][1])
        low = q[1] - spread * F.greatest(q[1] - q[0], margin) if name in TWO_SIDED else F.lit(0.0)
        return F.struct(low.alias("low"), (q[1] + spread * F.greatest(q[2] - q[1], margin)).alias("high")).alias(name)

    return groups.select("lang", "source", *map(limits, MEASURES))


def quality(docs: DataFrame, fewest_words: int = 50, most_repeated: float = 0.5, least: int = 100, spread: float = 6.0,
            id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts of each text, whether it fails a fixed rule, and whether it is kept.

    ``base_failed``: fewer than ``fewest_words`` words, or more than the share
    ``most_repeated`` of them in repeated windows. ``kept``: neither that nor outside
    the limits of its language and source; ``outside`` names the measures that are.
    Groups of under ``least`` documents take the limits of their language, or of the
    corpus. A null language or source is a group like any other. Null and empty texts
    have no words: they fail, and do not count for limits. Every row is kept in the
    result, repeated ones too.
    """
    spark = docs.sparkSession

    def group(column: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))

    path = f"{work_root(spark)}/quality-{uuid.uuid4().hex}"
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), group(lang_col).alias("lang"), group(source_col).alias("source"),
                 F.col(text_col).cast("string").alias("text"))
     .mapInArrow(text_counts, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))
     .write.parquet(path))  # read twice: for the sketches, then to be filtered
    counts = spark.read.parquet(path)
    with_words = counts.where("n_words > 0").select("lang", "source", *[F.expr(v).alias(m) for m, (v, _) in MEASURES.items()])
    limits = group_limits(with_words, least, spread)
    failed = (F.col("n_words") < fewest_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    outside = F.filter(F.array(*[F.when(~F.expr(v).between(F.col(m)["low"], F.col(m)["high"]), F.lit(m))
                                 for m, (v, _) in MEASURES.items()]), F.isnotnull)
    return (counts.join(limits, ["lang", "source"], "left")
            .withColumn("outside", F.when(F.col("n_words") > 0, outside).otherwise(F.array().cast("array<string>")))
            .select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.size("outside") == 0)).alias("kept"), "outside"))
