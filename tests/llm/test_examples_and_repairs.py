"""Conversation repair, fill-in-the-middle examples and token counts against brute force and exact round trips."""

import hashlib
import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import functions as F

from gustline.llm import dialogues, infills, tokens

SOUND = re.compile(r"(s?(ua)+)?")


def least_edits(turns):
    """Cheapest and ASCII-least edits, by trying every edit at every turn."""

    @lru_cache(None)
    def best(at, roles, inserted):
        found = [(0, "")] if at == len(turns) and SOUND.fullmatch(roles) else []
        options = [(3, "I", at, roles + role, inserted + 1) for role in "ua"] if inserted < 2 else []
        if at < len(turns):
            initial, fault = turns[at]
            options.append((4, "D", at + 1, roles, 0))
            if fault in "t ":
                extra = 3 * (fault == "t")
                options += [(extra, "K", at + 1, roles + initial, 0), *((3 + extra, "R", at + 1, roles + r, 0) for r in "ua")]
        for cost, edit, after, now, again in options:
            if SOUND.fullmatch(now) or SOUND.fullmatch(now + "a") or SOUND.fullmatch(now + "ua"):
                rest = best(after, now, again)
                found += [(cost + rest[0], edit + rest[1])] if rest else []
        return min(found, default=None)

    return best(0, "", 0)


def test_repairs_are_the_cheapest_and_least(monkeypatch):
    rng = np.random.default_rng(1)
    for case in range(600):
        turns = [(str(rng.choice(list("suuaaax"))), str(rng.choice(list("bdt    ")))) for _ in range(rng.integers(0, 9))]
        want = least_edits(tuple(turns))
        for block in (32, 3, 1):
            monkeypatch.setattr(dialogues, "BLOCK", block)
            assert dialogues.best_edits(turns) == want, turns


def test_conversations_are_repaired_and_counted(spark, monkeypatch):
    # The turns are made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
        (2, None, "user", " \t"), (2, None, None, None), (3, 5, "assistant", "no stop"), (None, 1, "user", "Alone?"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit(7))
    got = {r["conv_id"]: r for r in dialogues.repair_report(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:] == (1, 0, 1, 0, 1, 4, "KKKD", digest("system:Be kind.\nuser:Hi!\nassistant:Hello."))
    assert tuple(got[2])[1:] == (0, 2, 0, 0, 1, 8, "DD", digest(""))
    assert tuple(got[3])[1:] == (0, 0, 0, 1, 0, 4, "D", digest(""))
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 0, 3, "KI", digest("user:Alone?\nassistant:"))
    monkeypatch.setattr(dialogues, "HELD_BYTES", 5)
    repaired = [tuple(r) for r in dialogues.repaired_turns(turns).where("conv_id = 1").orderBy("position").collect()]
    assert repaired == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.")]
    assert dialogues.repair_report(turns.limit(0)).count() == 0


def test_long_conversations_are_repaired_in_blocks(spark):
    # The turns are made up for the test.
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000) if i % 97 != 5]
    got = dialogues.repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    missing = sum(i % 97 == 5 for i in range(5000))
    assert (got["gaps"], got["illegal"], got["cost"]) == (missing, missing, 3 * missing)


def plain_example(doc_id, text):
    """Form and output of an example, straight from the text."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if order % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_examples_match_plain_cuts_and_restore_their_texts(spark, monkeypatch):
    rng = np.random.default_rng(3)
    parts = ["word", "é", " ", "  ", "\n", " ", "語彙", "\U0001f600", "a.b", "\x0b"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 60))) for _ in range(300)] + [None, "", " ", "x <P> y", "word " * 200_000]
    for size in (infills.FRAME_BYTES, 16):
        monkeypatch.setattr(infills, "FRAME_BYTES", size)
        for doc_id, text in enumerate(texts[:-1]):
            *found, frames = infills.example(doc_id, text)
            assert (*found, b"".join(map(infills.unpacked, frames)).decode()) == plain_example(doc_id, text)
            assert b"".join(infills.restored(frames, found[1])).decode() == (text or "")
    monkeypatch.undo()
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    got = infills.infilled(rows).select("*", infills.example_text("frames").alias("output"), infills.digests("frames", "form").alias("digest")).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        text = texts[row["doc_id"]]
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == plain_example(row["doc_id"], text)
        assert row["digest"]["restored"] == hashlib.sha256((text or "").encode()).hexdigest()
        assert row["digest"]["output"] == hashlib.sha256(row["output"].encode()).hexdigest()


def test_token_counts_are_exact_and_kept(spark, tmp_path):
    folder, cache = os.environ["TOKENIZER_DIR"], str(tmp_path / "cache")
    texts = ["one  two\tthree", "one two three", "ONE two three", None, "", " ", "x<|endoftext|>y", "été 語彙", "word " * 100_000, "one two three"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    for name, by_word in (("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False), ("piece_bpe_32k.model", False)):
        path = os.path.join(folder, name)
        if name.endswith("json"):
            want = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for t in texts]
        else:
            want = [len(SentencePieceProcessor(model_file=path).encode(t or "")) for t in texts]
        for _ in range(2):
            got = {r["id"]: r for r in tokens.token_counts(rows, path, f"{cache}/{by_word}", by_word).collect()}
            assert [got[i]["n_tokens"] for i in range(len(texts))] == want
            assert [got[i]["n_bytes"] for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    stored = spark.read.schema(tokens.ENTRIES).parquet(f"{cache}/True/{tokens.tokenizer_version(os.path.join(folder, 'word_bpe_49k.json'))}")
    assert stored.count() == stored.select("content").distinct().count() == 7
    assert tokens.token_counts(rows.limit(0), os.path.join(folder, "word_bpe_49k.json"), cache, True).count() == 0
