"""Tests for boilerplate removal using hand-computed cases and a Python reference. Names and addresses are fictional."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from beatbook.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import collect_rows

NAMES = ["Ann", "Bob", "Cy", "Di", "Eve"]


def mask_tokens(tokens):
    return tuple(
        "<*>" if re.fullmatch("[!-~]*[0-9@/][!-~]*", token) else token
        for token in tokens
    )


def plain_shape(line):
    tokens = re.findall(r"\S+", line, re.ASCII)
    return (
        mask_tokens(tokens)
        if any(map(str.isalpha, "".join(mask_tokens(tokens))))
        else tuple(tokens)
    )


def reference_remove_boilerplate(texts, min_documents):
    texts_by_shape = defaultdict(set)
    for text in filter(None, texts):
        for shape in filter(None, map(plain_shape, text.split("\n"))):
            texts_by_shape[shape].add(text)
    support = Counter()
    for shape, shape_texts in texts_by_shape.items():
        support.update(
            {
                (len(shape), mask_tokens(shape[:2]), *slot): len(shape_texts)
                for slot in enumerate(shape)
            }
        )
    templates = {}
    texts_by_template = defaultdict(set)
    for shape, shape_texts in texts_by_shape.items():
        counts = [
            support[len(shape), mask_tokens(shape[:2]), position, token]
            for position, token in enumerate(shape)
        ]
        support_cutoff = sorted(counts, reverse=True)[
            math.ceil(len(shape) * 7 / 10) - 1
        ]
        if support_cutoff >= min_documents:
            keep_mask = (
                count >= min_documents and 2 * count > support_cutoff
                for count in counts
            )
            templates[shape] = tuple(
                token if keep else "<*>" for token, keep in zip(shape, keep_mask)
            )
            texts_by_template[templates[shape]] |= shape_texts

    def is_boilerplate(line):
        return len(texts_by_template[templates.get(plain_shape(line))]) >= min_documents

    return [
        text
        and "\n".join(line for line in text.split("\n") if not is_boilerplate(line))
        for text in texts
    ]


def test_masks_variable_fields_and_preserves_non_boilerplate_lines(spark):
    rng = random.Random(1)
    bodies = [
        f"{generate_text(rng, 30)}\r\n\n{i} {i + 1}.5\n第{i}章很长\n  {generate_text(rng, 9)}"
        for i in range(5)
    ]
    bodies[:4] = [f"{body}\nSeen in only four texts" for body in bodies[:4]]
    texts = [
        f"Posted by {name} on {day}/4/2024\n{body}\n All  rights\treserved.\r\nWrite to {name}@example.com"
        for day, (name, body) in enumerate(zip(NAMES, bodies))
    ]
    docs = documents(spark, enumerate(texts))
    assert sorted(drop_template_lines(docs).collect()) == [
        (doc_id, body, 3) for doc_id, body in enumerate(bodies)
    ]
    assert sorted(find_recurring_templates(docs).collect()) == [
        ("All rights reserved.", 5, 5),
        ("Posted by <*> on <*>", 5, 5),
        ("Write to <*>", 5, 5),
    ]


def test_duplicate_texts_in_document_repeats_and_edge_cases_are_not_boilerplate(spark):
    long_line = generate_text(random.Random(2), 50_000)
    unchanged_texts = [
        *EDGE_CASE_TEXTS,
        *["A text copied\nmany times"] * 9,
        "chorus\n" * 9,
    ]
    footer_cases = [*((name, 1) for name in NAMES), ("", 1), (long_line, 40_000)]
    rows = [
        *enumerate(unchanged_texts),
        *(
            (None, (body + "\nShare this" * repeats).lstrip())
            for body, repeats in footer_cases
        ),
    ]
    actual = collect_rows(
        drop_template_lines(with_colliding_columns(documents(spark, rows + rows[-3:])))
    )
    expected = (
        [(text, 0) for text in unchanged_texts] + footer_cases + footer_cases[-3:]
    )
    assert Counter((row["text"], row["n_dropped_lines"]) for row in actual) == Counter(
        expected
    )
    assert_colliding_columns_preserved(actual)


@pytest.mark.usefixtures("as_if_large")
def test_large_parse_tree_leaves_match_reference(spark):
    rng = random.Random(3)

    def generate_line():
        tokens = [
            "a",
            "b",
            "c",
            "7",
            "x/y",
            "-",
            *(f"w{letter}" for letter in "defghijklmnop"),
        ]
        return " ".join(
            rng.choices(
                tokens,
                [30, 9, 4, 3, 1, 1, *[0.4] * 13],
                k=rng.choice([0, 1, 3, 4, 7, 10]),
            )
        )

    texts = ["\n".join(generate_line() for _ in range(6)) for _ in range(300)]
    result_df = drop_template_lines(
        documents(spark, enumerate(texts)), TemplateRules(min_documents=3)
    ).orderBy("doc_id")
    assert (
        [row.text for row in result_df.collect()]
        == reference_remove_boilerplate(texts, 3)
        != texts
    )


def test_plans_have_no_python_udfs_and_empty_input_returns_no_rows(
    spark, monkeypatch, capsys
):
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (writer._df.explain(), original_parquet(writer, path)),
    )
    drop_template_lines(documents(spark, [(1, "a line")])).explain()
    plans = capsys.readouterr().out
    assert "Generate" in plans and not re.search("Python|Pandas|Arrow", plans)
    assert drop_template_lines(documents(spark, [])).collect() == []
