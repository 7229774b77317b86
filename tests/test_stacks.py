from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from crashlens.functions.signatures import SignatureRules
from crashlens.operators import stacks
from crashlens.plans.joins import BROADCAST_THRESHOLD_KEY
from crashlens.session import overridden
from crashlens.sources.rules import load_signature_rules
from tests.rows import report, stack, table, values

RULES = SignatureRules(
    irrelevant=["skip"],
    prefix=["pre"],
    line_number=["huge"],
    sentinels={"start": None, "maybe": "companion"},
)


def make_stack_texts_df(spark, *stack_texts):
    return table(spark, "id int, stack_text string", list(enumerate(stack_texts)))


def signatures(spark, stack_texts, rules=RULES, hangid=None):
    signatures_df = stacks.with_signature(
        stacks.with_crashing_thread_range(make_stack_texts_df(spark, *stack_texts)),
        F.lit(hangid),
        rules,
    )
    return [signature for _, signature in values(signatures_df, "id", "signature")]


def test_frame_name_falls_back_from_function_to_source_to_address(spark):
    cases = {
        "M.dll|f( *s , &n)|||0x1": "f(*s, &n)",
        "M.dll|f<3>(s,t,u)|||0x1": "f<int>(s, t, u)",
        "M.dll|huge()|a.c|23|0x1": "huge():23",
        "M.dll||/a/b/c/source/|23|0x1": "source#23",
        "M.dll||c:\\a\\b/c.c|23|0x1": "b/c.c#23",
        "M.dll||a.c||0xFFF\r": "m.dll@0xFFF",
        "||||0xFFF": "@0xFFF",
    }
    stack_text = stack() + "".join(
        f"\n0|{depth}|{fields}" for depth, fields in enumerate(cases)
    )
    frames_df = stacks.crashing_frames(make_stack_texts_df(spark, stack_text), RULES)
    assert values(frames_df, "frame_depth", "frame_name") == list(
        enumerate(cases.values())
    )


def test_signature_generation_applies_rules(spark):
    cases = {
        stack("skip1", "pre1", "skip2", "pre2", "draw", "main"): "pre1 | pre2 | draw",
        stack("a_skip", "main"): "a_skip",
        stack("draw", "start", "main"): "start",
        stack("draw", "maybe", "main"): "draw",
        stack("companion", "maybe", "start"): "maybe",
        stack("skip'1", "skip2"): "skip'1",
        stack("it's"): "it''s",
        stack("x" * 255): "x" * 255,
        stack("x" * 256): "x" * 252 + "...",
        stack(*["skip"] * 30, "too deep"): "skip",
        None: "",
    }
    assert signatures(spark, cases) == list(cases.values())


def test_hang_signatures_are_prefixed_and_quote_escaping_can_be_disabled(spark):
    rules = replace(RULES, double_quotes=False)
    assert signatures(spark, [stack("it's"), stack("skip")], rules, hangid="h") == [
        "hang | it's",
        "hang | ",
    ]


def test_signature_is_top_frame_without_rules(spark):
    assert signatures(spark, [stack("skip", "main")], SignatureRules()) == ["skip"]


def test_invalid_regex_rules_match_nothing_and_backreferences_are_preserved(spark):
    patterns = ["(unclosed", "a)(b", "(x)y", r"(z)\1"]
    rules = load_signature_rules(
        table(
            spark,
            "lookups",
            [{"kind": "irrelevant", "entry": pattern} for pattern in patterns],
        )
    )
    assert signatures(spark, [stack("xy", "zz", "ab")], rules) == ["ab"]


def test_stack_truncation_keeps_head_and_tail_and_is_idempotent(spark):
    def truncate(*stack_texts):
        truncated_df = stacks.with_short_text(
            stacks.with_crashing_thread_range(make_stack_texts_df(spark, *stack_texts))
        )
        return [
            row[1:]
            for row in values(
                truncated_df, "id", "truncated", "kept_frames", "short_text"
            )
        ]

    at_limit, just_over_limit, far_over_limit = (
        stack(*["f"] * size) + "\r\n1|0|m|other|||0x1\n" for size in (100, 101, 300)
    )
    lines = far_over_limit.split("\n")
    expected = "\n".join(lines[: 5 + 101] + lines[5 + 290 :])
    assert truncate(at_limit, just_over_limit, far_over_limit, expected, None) == [
        (False, 100, at_limit),
        (True, 101, just_over_limit),
        (True, 111, expected),
        (True, 111, expected),
        (False, 0, None),
    ]


def test_frame_frequencies_groups_by_given_field_and_rejects_unknown_fields(spark):
    reports_df = table(spark, "reports", [report(1, dump=stack("a", "b"))])
    assert values(
        stacks.frame_frequencies(reports_df, "module_file"),
        "module_file",
        "occurrences",
    ) == [("app.exe", 2)]
    with pytest.raises(ValueError, match="unknown frame field"):
        stacks.frame_frequencies(reports_df, "colour")


def test_source_link_placeholders_are_substituted_only_once(spark):
    template = {
        "kind": "source_link",
        "entry": "hg:host",
        "url": "http://host/100%/{repo}/{file}?{revision}#{line}",
    }
    stack_dumps_df = table(
        spark, "stack_dumps", [("a", 0, "\n0|0|m|f|hg:host/{file}:a{line}.c:%s|7|0x1")]
    )
    frames_df = stacks.extract_frames(
        stack_dumps_df, table(spark, "lookups", [template])
    )
    assert values(frames_df, "source_link") == [
        "http://host/100%/{file}/a{line}.c?%s#7"
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10000000", "-1"])
def test_flash_version_uses_first_versioned_module_with_large_debug_id_lookup(
    spark, broadcast_bytes
):
    lookups = [
        {"kind": "flash_debug_id", "entry": f"ID{n}", "entry_version": f"9.{n}"}
        for n in range(10_500)
    ]
    headers = [
        "Module|NPSWF32.dll||p|UNKNOWN\nModule|NPSWF32.dll||p|ID10499\nModule|NPSWF32.dll|1.0|p|ID1",
        "Module|libflashplayer1.2.so||p|ID1",
        "Module|Flash Player-7|8|p|ID1",
        "Module|npswf32.dll|1.0|p|ID1",
        None,
    ]
    stack_dumps_df = table(
        spark,
        "stack_dumps",
        [(str(number), 0, text) for number, text in enumerate(headers)],
    )
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: broadcast_bytes}):
        result_df = stacks.with_flash_version(
            stack_dumps_df, load_signature_rules(table(spark, "lookups", lookups))
        )
    assert [version for _, version in values(result_df, "uuid", "flash_version")] == [
        "9.10499",
        "1.2",
        "8",
        "[blank]",
        "[blank]",
    ]
