"""Conversations rebuilt from events, formatted, and read back exactly. All chat turns are made up."""

import hashlib

from pyspark.sql import functions as F

from bokslut.llm.chat import chat_digests, final_messages, formatted, learned_texts, turns_of

TRICKY = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>", "<|user|>x</s>", "<<|", "[\\INST] \\ \n", "", "|> \\|>", "é😀<s>"]


def test_events_fold_to_what_was_said_last(spark):
    events = [  # conversation, message, seq, kind, role, text
        (1, 1, 1, "message", "user", "hi"), (1, 2, 2, "delta", "assistant", "He"), (1, 2, 3, "delta", None, "llo"),
        (1, 2, 4, "regenerate", None, None), (1, 2, 6, "delta", None, "day"), (1, 2, 5, "delta", None, "Good "),
        (1, 3, 7, "message", "user", "wrong"), (1, 3, 8, "delete", None, None),
        (1, 4, 9, "message", "user", "teh"), (1, 4, 10, "edit", None, "the"), (1, 4, 11, "typing", None, "x"),
        (None, 1, 1, "message", None, None)]
    log = spark.createDataFrame(events, "conv_id int, message int, seq int, kind string, role string, text string")
    got = {(r.conv_id, r.message): (r.role, r.text) for r in final_messages(log.repartition(4)).collect()}
    assert got == {(1, 1): ("user", "hi"), (1, 2): ("assistant", "Good day"), (1, 4): ("user", "the"), (None, 1): ("", "")}


def test_any_text_and_role_is_read_back(spark):
    rows = [(c, i, role, text) for c, role in enumerate(["user", "assistant", "a|>b", "</s>", "<|x|\\>"])
            for i, text in enumerate(TRICKY)]
    out = formatted(spark.createDataFrame(rows, "conv_id int, message int, role string, text string"))
    for r in out.select("conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"),
                        learned_texts(F.col("formatted"), F.col("runs")).alias("learned")).collect():
        said = [(role, text) for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == said
        assert r.learned == [text for role, text in said if role == "assistant"]
        assert r.formatted.count("</s>") == len(said) and "[INST]" not in r.formatted


def test_digests_with_repeated_and_null_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", None), (2, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_digests(table.withColumn("turns", F.lit(1))).collect()}
    digest = hashlib.sha256(b"user\na\nuser\na\nassistant\nb\nassistant\n\n").hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256, got[1].loss_chars) == (4, digest, 1)
    assert got[1].loss_sha256 == hashlib.sha256(b"b").hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()
    assert chat_digests(table.limit(0)).count() == 0
