"""Group spelling variants: words one letter apart, and the most frequent form of each.

An index of grams of variable length finds the pairs. From every position of a word
starts one gram, which grows until it is rare among the words or ``LONGEST`` letters
long. A change of one letter touches only the grams over it, so of a word with g grams,
of which one change touches at most t, every near word has g - t. It is therefore enough
to look a word up in the lists of its t + 1 rarest grams. Words have at least ``LONGEST``
letters and, with both ends marked, more grams than that, so t is always smaller than g
and no near word is missed. The pairs found are then compared letter by letter.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bokslut.llm.texts import ASCII_LOWER, small_batches
from bokslut.session import work_root

SHORTEST, LONGEST = 2, 5  # letters in a gram
START, END = "<", ">"  # mark the ends of a word
FREQUENT_GRAMS = 2 ** 17  # at most so many of each length are sent to the tasks
RARE = 20  # a gram in no more words than this never grows
WORD = re.compile("[A-Za-zÀ-ÿ]+")


def counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        found: Counter[str] = Counter()
        for text in batch.column(0).to_pylist():
            found.update(WORD.findall((text or "").encode("utf-8", "replace").translate(ASCII_LOWER).decode()))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})


def short_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every gram that could grow, with the number of its places in the words."""
    for batch in batches:
        found: Counter[str] = Counter()
        for word in batch.column(0).to_pylist():
            marked = START + word + END
            found.update(marked[i:i + size] for size in range(SHORTEST, LONGEST) for i in range(len(marked) - size + 1))
        yield pa.RecordBatch.from_pydict({"gram": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})


def grams(word: str, frequent: set[str]) -> tuple[list[str], int]:
    """The grams of a word, repeats told apart by a number, and how many one change can touch."""
    marked, found, over = START + word + END, [], [0] * (len(word) + 2)
    seen: Counter[str] = Counter()
    for start in range(len(marked) - SHORTEST + 1):
        end = start + SHORTEST
        while end - start < LONGEST and end < len(marked) and marked[start:end] in frequent:
            end += 1
        gram = marked[start:end]
        seen[gram] += 1
        found.append(gram if seen[gram] == 1 else f"{gram}{seen[gram]}")
        for i in range(start, end):
            over[i] += 1
    return found, max(over[1:-1])


def lookup_lists(words: DataFrame) -> DataFrame:
    """(gram, word, n, length) for the grams in whose lists a word has to be looked up."""
    places = words.agg(F.sum(F.length("word") + 2)).first()[0] or 0
    frequent = words.select("word").mapInArrow(short_grams, "gram string, n long").groupBy("gram").agg(
        F.sum("n").alias("n")).where(F.col("n") > max(RARE, places // FREQUENT_GRAMS))
    frequent = words.sparkSession.sparkContext.broadcast({r.gram for r in frequent.select("gram").toLocalIterator()})

    def decomposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [grams(w, frequent.value) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([g for g, _ in parts], pa.list_(pa.string())), pa.array(
                [t for _, t in parts], pa.int32())], names=["word", "n", "grams", "touched"])

    rows = words.select("word", "n").mapInArrow(decomposed, "word string, n long, grams array<string>, touched int").select(
        "word", "n", "touched", F.explode("grams").alias("gram"))
    sizes = rows.groupBy("gram").agg(F.count("*").alias("size"))
    rarest = F.row_number().over(Window.partitionBy("word").orderBy("size", "gram"))
    return rows.join(sizes, "gram").withColumn("rank", rarest).where("rank <= touched + 1").select(
        "gram", "word", "n", F.length("word").alias("length"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, n_other) for every two words of the table that are one letter apart, both ways round."""
    lists = lookup_lists(words)
    shorter = lists.select("gram", F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("length").alias("own"),
                           F.explode(F.array("length", F.col("length") + 1)).alias("length"))
    pairs = shorter.join(lists.withColumnsRenamed({"word": "b", "n": "n_b"}), ["gram", "length"]).where(
        ((F.col("own") < F.col("length")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("n_other")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("n_other")))
    return pairs.select("a", "b", "n_a", "n_b").distinct().select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) by following forms to the end; each round doubles how far a word has come.

    A form is at least twice as frequent as its word, so there are no circles, and
    few rounds. They are checkpointed to the shared folder.
    """
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                            F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(texts: DataFrame, fewest: int = 3, least_letters: int = LONGEST, text_col: str = "text") -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for each frequent word of all texts.

    Words are runs of Latin letters, A-Z lower-cased, of ``least_letters`` or more and
    ``fewest`` or more occurrences. Near words differ by one letter put in, left out or
    changed; ``form`` is the most frequent of them (of equal ones the first by code
    point) if it is at least twice as frequent as the word. ``root`` follows forms to the
    last, which is the word itself where it has none. Null texts have no words.
    """
    if least_letters < LONGEST:
        raise ValueError(f"words of fewer than {LONGEST} letters can be near without sharing a gram")
    spark = texts.sparkSession
    path = f"{work_root(spark)}/spelling-{uuid.uuid4().hex}"
    (texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(counted_words, "word string, n long")
     .groupBy("word").agg(F.sum("n").alias("n")).where((F.length("word") >= least_letters) & (F.col("n") >= fewest))
     .write.parquet(f"{path}/words"))
    words = spark.read.parquet(f"{path}/words")
    best = F.min(F.struct((-F.col("n_other")).alias("n"), F.col("near").alias("word")))
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    taken = -F.col("best.n") >= 2 * F.col("n")
    (words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, F.col("best.word")).alias("form"), F.when(taken, -F.col("best.n")).alias("form_n"))
     .write.parquet(f"{path}/forms"))
    forms = spark.read.parquet(f"{path}/forms")
    return forms.join(last_forms(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))
