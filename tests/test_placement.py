"""Placing rows in large taxonomies with a made-up model that follows the digits of a text."""

from __future__ import annotations

from atheneum.operators.placement import place

LONGEST = 40


def follow_digits(prompts: list[str]) -> list[str]:
    """Choose the longest name that the text starts with; fails on some texts."""
    out = []
    for prompt in prompts:
        _, subject, listed = prompt.split("\n")
        choices = listed.removeprefix("Choices: ").split("; ")
        assert len(choices) <= LONGEST
        if subject.startswith("fail"):
            raise RuntimeError("no answer")
        fitting = [c for c in choices if subject.startswith(c)]
        out.append(f" {max(fitting, key=len)} " if fitting else "none")
    return out


def test_fifty_thousand_subjects(spark):
    # 00..99 at the top, each with 500 children; more than one prompt holds
    nodes = [(f"{a:02}", f"{a:02}", None) for a in range(100)]
    nodes += [(f"{a:02}{b:03}", f"{a:02}{b:03}", f"{a:02}") for a in range(100) for b in range(500)]
    # orphans and a cycle are never offered
    nodes += [("x", "42", "nowhere"), ("w", "42", ""), ("y", "07", "z"), ("z", "07", "y")]
    tree = spark.createDataFrame(nodes, "id string, name string, parent string")
    texts = ["42123 paper", "42123 paper", "07499", "99", "08999 no such child", "elsewhere", "fail", None]
    rows = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "k int, t string, note string")
    found = place(rows, rows["t"], tree, "choose", follow_digits, choices=LONGEST, retries=0, backoff=0).collect()
    assert {r.k: r.path for r in found} == {
        0: ["42", "42123"], 1: ["42", "42123"], 2: ["07", "07499"], 3: ["99"], 4: ["08"], 5: [], 6: [], 7: [],
    }
    assert {r.note for r in found} == {"kept"}


def test_no_tree_and_no_rows(spark):
    tree = spark.createDataFrame([], "id string, name string, parent string")
    rows = spark.createDataFrame([("a",)], "t string")
    assert [r.path for r in place(rows, rows["t"], tree, "choose", follow_digits).collect()] == [[]]
    tree = spark.createDataFrame([("a", "a", None)], "id string, name string, parent string")
    assert place(rows.limit(0), rows["t"], tree, "choose", follow_digits).count() == 0
