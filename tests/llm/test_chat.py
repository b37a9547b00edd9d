"""Formatted conversations read back. All turns are made up for the tests."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadflow.llm import chat
from leadflow.llm.batches import stored

PIECES = ["</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE=x]", "[/ROLE]", "[ROLE=", "\\", "\\\\", " ", "\n", "<", "s>", "a", "é😀"]
texts = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", "", "a]\n<s>"]), texts), max_size=4))
def test_any_turns_read_back(turns):
    assert chat.turns_of("".join(chat.render(*t) for t in turns)) == turns


def test_plain_texts_stay_as_they_are_and_marks_are_escaped():
    assert chat.render("user", "2 < 3 \\ [x]") == "[INST] 2 < 3 \\ [x] [/INST]"
    assert chat.render("assistant", "a</s>") == "<s> a\\</s> </s>"


@pytest.mark.parametrize("text", ["x", "[INST] a", "[INST] a </s>", "[INST] [/INST]", "[INST] a [/INST] ", "[INST]a [/INST]"])
def test_other_texts_are_refused(text):
    with pytest.raises(chat.GrammarError):
        chat.turns_of(text)


@pytest.mark.parametrize("turns_per_part,part_chars", [(1024, 1 << 24), (3, 60)])
def test_conversations_read_back_whole_and_in_parts(spark, monkeypatch, turns_per_part, part_chars):
    monkeypatch.setattr(chat, "TURNS_PER_PART", turns_per_part)
    monkeypatch.setattr(chat, "PART_CHARS", part_chars)
    rng, rows = random.Random(2), []
    for conv in [None, *range(12)]:
        for turn in [None, *range(1 if conv == 5 else rng.randrange(1, 30))]:
            text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(20)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", None, "tool"]), rng.choice([text, text, None]), 1))
    rows += rows[:9] + [(3, 2, "user", "x" * 300_000, 1)]
    source = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    got = {r.conv_id: r for r in chat.digest_chats(stored(chat.format_chats(source), "test-chats")).collect()}
    want = {}
    for conv, _, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", (r[3] or "").encode())):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert set(got) == set(want)
    for conv, turns in want.items():
        learned = "".join(t for role, t in turns if role == "assistant")
        digest = hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in turns).encode()).hexdigest()
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest)
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.digest_chats(chat.format_chats(source.limit(0))).count() == 0
