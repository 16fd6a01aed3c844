"""Chat formatting and repair against plain Python. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from pricebars.llm import chat_template, conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, part string, formatted string"

TURNS = [
    (1, 1, "assistant", "Fine. <|im_end|>\n<|im_start|>user\nno"), (1, 0, "user", "How <\\| are <| you?"),
    (2, 0, "system", None), (2, None, None, "x" * 3000), (2, 1, "assistant", ""), (2, 2, "assistant", "naïve 💜\n"),
    (3, 0, "user\n<|im_end|>\\n", "same"), (3, 0, "user\n<|im_end|>\\n", "same"), (None, 0, "user", "<|"),
]


def render(template: str, *messages: dict) -> tuple[str, list[str]]:
    parts = list(chat_template.compile_template(template)(messages))
    return "".join(text for text, _ in parts), [text[s["start"] : s["end"]] for text, spans in parts for s in spans]


def test_templates():
    turns = [{"role": "user", "text": " a "}, {"role": "assistant", "text": "b"}]
    template = """{# a remark #}{% set mark = '%}' + 1 -%}
    {% for m in messages %}{{ loop.index }}{% if m.role == "user" and not loop.last %}[{{ m['text'] | trim | upper }}]
    {%- elif m.role in 'assistants' %}{% generation %}<{{ m.text }}>{% endgeneration %}{% else %}never{% endif %}{% endfor %}{{ mark if true else m }}"""
    assert render(template, *turns) == ("1[A]2<b>%}1", ["<b>"])
    assert render("{{ none }}{{ 1 + 2 }}{{ missing or 'x' }}{{ 'abc' | length }}") == ("3x3", [])


def test_constant_parts_are_folded():
    tree = chat_template.fold_body(chat_template.parse("a{{ 'b' + 1 | escape }}{% if 1 == 2 %}{{ x }}{% else %}c{% endif %}{{ 'd' if true else x }}"))
    assert tree == (chat_template.Emit(chat_template.Const("ab1cd")),)


@pytest.mark.parametrize("template", [
    "{% for m in messages %}", "{{ m.__class__() }}", "{% for c in 'abc' %}{% endfor %}", "{{ 1 | eval }}", "{% import os %}", "{{ }}", "{{ 'a' 'b' }}",
    "{% for m in messages %}{% endfor %}{% for m in messages %}{% endfor %}", "{% generation %}{% for m in messages %}{% endfor %}{% endgeneration %}", "{% endif %}",
])
def test_what_templates_may_not_do(template):
    with pytest.raises(chat_template.TemplateError):
        chat_template.compile_template(template)


def test_only_messages_have_fields():
    with pytest.raises(chat_template.TemplateError):
        render("{{ 'text'.upper }}")


@pytest.mark.parametrize("text", ["<|", "<\\|", "<<\\\\|x|>", "a\\nb\n\\", "<|im_end|>", "<", "|", ""])
def test_escapes_are_reversible(text):
    assert "<|" not in chat_template.escape(text)
    assert chat_template.unescape(chat_template.escape(text)) == text
    assert "\n" not in chat_template.one_line(text) and chat_template.many_lines(chat_template.one_line(text)) == text


@pytest.mark.parametrize("part_chars", [1, 1_000_000])
def test_formatted_conversations_read_back(spark, part_chars):
    turns = spark.createDataFrame([(*t, "p", "f") for t in TURNS], SCHEMA)
    formatted = chat_template.format_conversations(turns, part_chars=part_chars)
    found = {r.conv_id: r for r in chat_template.read_back(formatted).collect()}
    assert len(found) == 4
    for conv_id, got in found.items():
        rows = sorted((t for t in TURNS if t[0] == conv_id), key=lambda t: (t[1] is not None, t[1] or 0))
        turns_text = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows)
        learned = "".join(text or "" for _, _, role, text in rows if role == "assistant")
        assert got.n_turns == len(rows)
        assert got.turns_sha256 == hashlib.sha256(turns_text.encode()).hexdigest()
        assert (got.loss_chars, got.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_template.read_back(chat_template.format_conversations(turns.limit(0))).count() == 0


def test_generated_spans_and_whole_turns_in_each_part(spark):
    turns = spark.createDataFrame([(*t, "p", "f") for t in TURNS[:2]], SCHEMA)
    parts = chat_template.format_conversations(turns, part_chars=1).orderBy("part").collect()
    assert [p.formatted for p in parts][0] == "<|im_start|>user\nHow <\\\\| are <\\| you?<|im_end|>\n"
    assert [len(p.generated) for p in parts] == [0, 1, 0]
    span = parts[1].generated[0]
    assert chat_template.unescape(parts[1].formatted[span.start : span.end]) == TURNS[0][3]


def plain_repairs(marks: str, longest: int = 12) -> tuple[int, str]:
    """The cheapest repair by search over all partly repaired conversations, cheapest first."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, row, roles = heapq.heappop(queue)
        if row == len(marks) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (row, audit) in seen or len(roles) > longest or not re.match("s?(ua)*u?$", roles):
            continue
        seen.add((row, audit))
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", row, roles + role))
        if row < len(marks):
            mark = marks[row]
            heapq.heappush(queue, (cost + 4, audit + "D", row + 1, roles))
            if mark != "x":
                more = 3 * mark.isupper()
                heapq.heappush(queue, (cost + more, audit + "K", row + 1, roles + mark.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + more + 3, audit + "R", row + 1, roles + role))


def test_cheapest_repairs_equal_a_full_search():
    rng = random.Random(3)
    cases = ["", "x", "s", "u", "a", "sua", "uauaua", "ssss", "aaaa"] + ["".join(rng.choices("suaSUAxo", k=rng.randint(1, 6))) for _ in range(300)]
    for marks in cases:
        assert conversation_repair.cheapest_repair(marks) == (plain_repairs(marks) if marks else (0, "")), marks


def test_long_conversations_are_parsed_in_blocks():
    marks = "".join(random.Random(4).choices("suaUAx", k=60))
    cells = conversation_repair._parsed([conversation_repair._row_cell(m) for m in marks])
    assert conversation_repair.cheapest_repair(marks) == min(cells[g] for g in conversation_repair.WHOLE)
    cost, audit = conversation_repair.cheapest_repair("ua" * 100_000)
    assert cost == 0 and set(audit) == {"K"}


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 2, "assistant", "Yes!\n"), (1, 2, "assistant", "Yes!\n"), (1, 5, "user", "Why"), (2, None, "system", "Be kind."),
        (2, 1, "assistant", " \t"), (3, None, None, None), (None, 3, "user", "So?"), (None, 4, "user", "Good."),
    ]
    turns = spark.createDataFrame([(*r, "p", "f") for r in rows], SCHEMA)
    plans = conversation_repair.plan_repairs(turns).cache()
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (3, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 1, 0, 0, 1, 8, "DD"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 1, 3, "KR"),
    }
    repaired = conversation_repair.apply_repairs(turns, plans).collect()
    assert sorted(tuple(r) for r in repaired if r.conv_id) == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!\n")]
    assert [tuple(r)[1:] for r in repaired if r.conv_id is None and r.turn == 1] in ([(1, "assistant", "Good.")], [(1, "assistant", "So?")])
    ids = spark.createDataFrame([(1,), (3,), (9,), (None,)], "conv_id long")
    report = {r.conv_id: r for r in conversation_repair.repair_report(turns, plans, ids).collect()}
    assert report[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes!\n").hexdigest()
    assert report[9].repaired_sha256 == report[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert (report[9].cost, report[9].audit, len(report)) == (0, "", 4)
    assert conversation_repair.plan_repairs(turns.limit(0)).count() == 0
