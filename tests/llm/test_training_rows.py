"""Quality rules and classifier, packing and preference formatting."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from candleworks.llm.packing import TOKENIZER, first_fit_decreasing, packing_job
from candleworks.llm.preferences import format_preferences
from candleworks.llm.quality_classifier import quality_classifier_job
from candleworks.llm.quality_rules import quality_rules_job

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n = len(words)
    return (
        n,
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        n < 10 or 100 * len(repeated) > 20 * n,
    )


def test_classifier_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scores = quality_classifier_job(spark, root).join(labels, "doc_id").where("held_out").collect()
    right = {q: [r.predicted == q for r in scores if r.quality == q] for q in (0, 1)}
    assert min(np.mean(right[0]), np.mean(right[1])) > 0.95


def assert_packed(rows, texts, length):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        for r in pieces:
            assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert all(n == length or n < length and n & (n - 1) == 0 for n in used.values())


def test_first_fit_decreasing_takes_the_first_sequence_with_room():
    assert first_fit_decreasing([4, 8, 1, 4, 2, 1], 10) == [[1, 4], [0, 3, 2, 5]]
    assert first_fit_decreasing([10], 10) == [[0]] and first_fit_decreasing([], 10) == []


def test_preference_pairs(spark):
    # Made-up chat turns for the test.
    schema = "conv_id long, turn long, role string, text string, part string"
    start = [(1, 0, "user", "Hi", ""), (1, 1, "assistant", "Hello", ""), (1, 2, "user", "Sum?", "")]
    chosen = [*start, (1, 3, "assistant", "4", ""), (1, 4, "user", "Thanks", ""), (2, 0, "user", "same", ""), (3, 0, None, None, "")]
    rejected = [*start, (1, 3, "assistant", "5", ""), (2, 0, "user", "same", ""), (2, 0, "user", "same", ""), (None, 0, "user", "x", "")]
    frames = [spark.createDataFrame(rows, schema) for rows in (chosen, rejected)]
    first, second = format_preferences(*frames).orderBy("conv_id").collect()
    assert first.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nSum?<|end|>\n"
    assert [s.text for s in first.chosen if s.trained] == ["4<|end|>\n"]
    assert "".join(s.text for s in first.chosen).endswith("4<|end|>\n<|user|>\nThanks<|end|>\n")
    assert [tuple(s) for s in first.rejected] == [("<|assistant|>\n", False), ("5<|end|>\n", True)]
    assert (second.conv_id, second.chosen, second.rejected, second.n_prompt_turns) == (2, [], [], 1)
    assert format_preferences(frames[0].limit(0), frames[1]).count() == 0


def test_long_conversations_are_one_row(spark):
    # Made-up chat turns for the test; the conversations part after turn 1,000.
    schema = "conv_id long, turn long, role string, text string"
    start = [(1, i, "user", f"turn {i}") for i in range(2005)]
    after = [(1, i, "user", f"turn {i}") for i in range(2006, 3100)]
    frames = [
        spark.createDataFrame([*start, (1, 2005, "assistant", answer), *after, (2, 0, "assistant", answer)], schema)
        for answer in ("yes", "no")
    ]
    long, short = format_preferences(*frames).orderBy("conv_id").collect()
    assert long.prompt == "".join(f"<|user|>\nturn {i}<|end|>\n" for i in range(2005)) and long.n_prompt_turns == 2005
    rest = "".join(f"<|user|>\nturn {i}<|end|>\n" for i in range(2006, 3100))
    assert "".join(s.text for s in long.rejected) == "<|assistant|>\nno<|end|>\n" + rest
    assert (short.prompt, [tuple(s) for s in short.chosen]) == ("", [("<|assistant|>\n", False), ("yes<|end|>\n", True)])
