"""Template registry, resolution and rendering on small rows built here, plus rendering
of the registry's own templates checked against Python's str.format_map."""

from __future__ import annotations

import datetime as dt
import json
import re



from callscope.operators.templates import (
    deactivate_templates,
    import_templates,
    register_templates,
    render,
    render_templates,
    resolve_templates,
    validate_templates,
    variables_map,
)
from callscope.schemas import CALL_INPUTS, PROMPT_TEMPLATES, TEMPLATE_SUBMISSIONS
from callscope.sources.tables import read_table

NOW = dt.datetime(2026, 2, 1)


def registry(spark, rows):
    return spark.createDataFrame(
        [(i + 1, n, v, c, None, None, NOW, a) for i, (n, v, c, a) in enumerate(rows)], PROMPT_TEMPLATES
    )


def calls(spark, rows):
    names = CALL_INPUTS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CALL_INPUTS)


def test_render_escapes_and_missing(spark):
    df = spark.createDataFrame(
        [(1, "{{x}} {a} {b}", json.dumps({"a": "{b}", "b": "1"})), (2, "{{x}} {a} {b}", json.dumps({"a": "{b}"}))],
        "id int, content string, variables_json string",
    )
    parts = render("content", variables_map("variables_json"))
    got = {r["id"]: r for r in df.select("id", parts["rendered"].alias("r"), parts["missing"].alias("m")).collect()}
    assert got[1]["r"] == "{x} {b} 1" and got[1]["m"] == []
    assert got[2]["m"] == ["b"]


def test_registry_templates_render_like_format_map(spark, sf001):
    # Every registry template with only named placeholders, filled with a value per name.
    reg = read_table(spark, sf001, "prompt_templates").select("id", "content")
    placeholder = re.compile(r"\{([A-Za-z0-9_]+)\}")
    rows = []
    for r in reg.collect():
        names = placeholder.findall(r["content"].replace("{{", "").replace("}}", ""))
        rows.append((r["id"], r["content"], json.dumps({n: f"<{n}>" for n in names})))
    df = spark.createDataFrame(rows, "id bigint, content string, variables_json string")
    parts = render("content", variables_map("variables_json"))
    out = df.select("id", "content", "variables_json", parts["rendered"].alias("r"), parts["unsupported"].alias("u"))
    checked = 0
    for r in out.collect():
        try:
            want = r["content"].format_map(json.loads(r["variables_json"]))
        except (KeyError, ValueError, IndexError, AttributeError):
            assert r["u"] or r["r"] is None or "{" in r["content"]
            continue
        if r["u"]:
            continue  # format specs or attributes: Python accepts them, the renderer rejects them
        assert r["r"] == want, r["id"]
        checked += 1
    assert checked > 100


def test_resolution_and_next_version(spark):
    reg = registry(spark, [("t", 1, "v1 {q}", True), ("t", 2, "v2", False)])
    c = calls(
        spark,
        [
            dict(id=1, timestamp=NOW, model_name="m", template_name="t"),
            dict(id=2, timestamp=NOW, model_name="m", template_name="t", template_version=2),
            dict(id=3, timestamp=NOW, model_name="m", template_name="ghost"),
            dict(id=4, timestamp=NOW, model_name="m", prompt="raw"),
        ],
    )
    got = {r["id"]: r for r in resolve_templates(c, reg).collect()}
    assert got[1]["status"] == "ok" and got[1]["template_version_used"] == 1
    assert got[2]["status"] == "not_found" and got[3]["status"] == "not_found" and 4 not in got
    subs = spark.createDataFrame([(1, NOW, "t", "new", None, None)], TEMPLATE_SUBMISSIONS)
    accepted, rejected = register_templates(reg, subs)
    row = accepted.first()
    assert row["version"] == 3 and row["id"] == 3 and row["is_active"] and rejected.count() == 0


def test_render_statuses(spark):
    reg = registry(spark, [("t", 1, "Hi {name}", True), ("u", 1, "Bad {x:>3}", True)])
    c = calls(
        spark,
        [
            dict(id=1, timestamp=NOW, model_name="m", template_name="t", variables_json='{"name": "Ann", "extra": "e"}'),
            dict(id=2, timestamp=NOW, model_name="m", template_name="t", variables_json='{"name": 3}'),
            dict(id=3, timestamp=NOW, model_name="m", template_name="t"),
            dict(id=4, timestamp=NOW, model_name="m", template_name="u", variables_json='{"x": "1"}'),
            dict(id=5, timestamp=NOW, model_name="m", template_name="t", variables_json="not json"),
        ],
    )
    got = {r["id"]: r for r in render_templates(resolve_templates(c, reg)).collect()}
    assert got[1]["render_status"] == "ok" and got[1]["rendered"] == "Hi Ann"
    assert got[2]["render_status"] == "variables_invalid"
    assert got[3]["render_status"] == "missing_variable" and got[3]["missing"] == ["name"]
    assert got[4]["render_status"] == "unsupported_placeholder"
    assert got[5]["render_status"] == "variables_invalid"


def test_submission_rules(spark):
    subs = spark.createDataFrame(
        [
            (1, NOW, "good_name-1", "c", None, None),
            (2, NOW, "Invalid Name With Spaces!", "c", None, None),
            (3, NOW, "x" * 101, "", None, "d" * 501),
            (4, NOW, "ok", "   ", None, None),
            (5, NOW, "trail\n", "c", None, None),
        ],
        TEMPLATE_SUBMISSIONS,
    )
    got = {r["seq"]: r["reasons"] for r in validate_templates(subs).collect()}
    assert got == {
        1: [],
        2: ["name_invalid"],
        3: ["name_invalid", "content_empty", "description_too_long"],
        4: [],
        5: ["name_invalid"],
    }


def test_deactivate_is_idempotent_and_reports_unknown(spark):
    reg = registry(spark, [("t", 1, "a", True), ("t", 2, "b", True)])
    keys = spark.createDataFrame([("t", 1), ("t", 1), ("ghost", 99)], "name string, version int")
    once, unknown = deactivate_templates(reg, keys)
    twice, _ = deactivate_templates(once, keys)
    assert sorted((r["version"], r["is_active"]) for r in twice.collect()) == [(1, False), (2, True)]
    assert [(r["name"], r["version"]) for r in unknown.collect()] == [("ghost", 99)]


def test_import_skips_existing_pairs(spark):
    reg = registry(spark, [("t", 1, "a", True)])
    seed = spark.createDataFrame(
        [("t", 1, "dup", None, None), ("t", 2, "new", None, None), ("t", 2, "new", None, None)],
        "name string, version int, content string, system_prompt string, description string",
    )
    new = import_templates(reg, seed).collect()
    assert [(r["name"], r["version"], r["id"]) for r in new] == [("t", 2, 2)]


def test_running_number_matches_sorted_positions_with_a_hot_key(spark):
    import random

    from callscope.operators.window import running_number

    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 5)}", s) for s in rng.sample(range(10_000_000), 3000)]
    df = spark.createDataFrame(rows, "k string, s bigint")
    got = {(r["k"], r["s"]): r["position"] for r in running_number(df, ["k"], "s", bucket_width=100_000).collect()}
    want = {}
    for key in {k for k, _ in rows}:
        for i, s in enumerate(sorted(s for k, s in rows if k == key)):
            want[(key, s)] = i + 1
    assert got == want
