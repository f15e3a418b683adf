import json
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm.chat_format import format_chats, formatted_conversations, read_turn, turns_of, unescape, write_turn

# Made-up turns: pieces of control strings in any order.
PIECES = st.lists(st.sampled_from(["<", "[", "\\", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<<ROLE>>", " <<TEXT>> ", "s>", "/", "INST]", " ", "a", "\n"]), max_size=12).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.sampled_from(["user", "assistant", "system", "", "tool"]), PIECES), PIECES)
def test_turns_read_back(role, text):
    turn = write_turn(role, text)
    assert read_turn(turn.formatted) == (role, text)
    assert unescape(turn.formatted[turn.loss_start:turn.loss_end]) == (text if role == "assistant" else "")
    inner = turn.formatted[turn.formatted.index(" ") + 1:-len(turn.formatted.rsplit(" ", 1)[1])]
    assert role not in ("user", "assistant", "system") or not any(c in inner for c in ("</s>", "[INST]", "[/INST]", "<<SYS>>"))


@pytest.mark.parametrize("record", [
    {"prompt": "q", "completion": "a"}, {"prompt": "q", "response": "a", "score": 3}, {"instruction": "q", "output": "a"},
    {"instruction": "q", "input": None, "output": "a"}, {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
    {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}], "id": {"x": [1]}}])
def test_layouts_give_the_same_turns(record):
    assert turns_of(record) == [("user", "q"), ("assistant", "a")]


def test_records_of_unknown_layout_are_shown(spark):
    rows = [(1, 0, None), (1, 1, "no json"), (2, 0, "[1]"), (2, 0, json.dumps({"a": 1})), (3, 0, json.dumps({"role": None, "text": None}))]
    got = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, record string")).collect()
    assert len(got) == 5 and sorted(r.conv_id for r in got if r.formatted is None) == [1, 1, 2, 2]


def test_conversations(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    extra = [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]")]
    turns = defaultdict(list)
    for r in [*table.collect(), *extra]:
        turns[r[0]].append((r[1], write_turn(r[2] or "", r[3] or "").formatted, r[2] or "", r[3] or ""))
    want = set()
    for conv, rows in turns.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        learned = "".join(t for *_, role, t in rows if role == "assistant")
        want.add((conv, len(rows), sha256("".join(f"{role}\n{t}\n" for *_, role, t in rows).encode()).hexdigest(), len(learned),
                  sha256(learned.encode()).hexdigest(), sum(len(r[1]) for r in rows)))
    docs = table.select("conv_id", "turn", "role", "text").union(spark.createDataFrame(extra, "conv_id long, turn long, role string, text string"))
    assert set(map(tuple, formatted_conversations(docs).collect())) == want
    assert formatted_conversations(docs.limit(0)).count() == 0
