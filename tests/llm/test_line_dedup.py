"""Tests for template mining against a brute-force field count. All log lines are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest

from shelfcast.llm import queries
from shelfcast.llm.line_dedup import WILDCARD, TemplateSettings, drop_template_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, random_words, split_words
from tests.support import collect_tuples


def brute_force_line_dedup(rows, settings):
    def extract_fields(line):
        tokens = split_words(line)
        masked = [None if re.search("[0-9]", token) else token for token in tokens]
        tokens = masked if any(masked) else tokens
        leaf = len(tokens), *tokens[: settings.leading_tokens]
        return [(leaf, position, token) for position, token in enumerate(tokens)]

    def infer_template(line):
        fields = extract_fields(line)
        supports = [len(docs_by_field[field]) for field in fields]
        ranked = sorted(supports, reverse=True)
        line_support = (
            ranked[math.ceil(settings.similarity * len(fields) - 1e-9) - 1]
            if fields
            else 0
        )
        if line_support >= settings.min_documents:
            min_support = max(settings.min_documents, line_support / 2)
            return fields[0][0], *(
                f[2] if count >= min_support else None
                for f, count in zip(fields, supports)
            )

    lines = [(row, line) for row in rows for line in (row[1] or "").split("\n")]
    docs_by_field = defaultdict(set)
    docs_by_template = defaultdict(set)
    for row, line in lines:
        for field in extract_fields(line):
            docs_by_field[field].add(row)
    for row, line in lines:
        docs_by_template[infer_template(line)].add(row)
    frequent_templates = {
        t
        for t in docs_by_template
        if t and len(docs_by_template[t]) >= settings.min_documents
    }
    return sorted(
        (
            doc_id,
            "\n".join(
                line
                for line in (text or "").split("\n")
                if infer_template(line) not in frequent_templates
            ),
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize("bucket_bytes", [2_000, 4_000_000])
def test_matches_brute_force_with_and_without_leaf_splitting(scattered, bucket_bytes):
    rng = random.Random(0)
    settings = TemplateSettings(min_documents=4)

    def random_line():
        rare_words = random_words(rng, 1)
        tokens = [
            rng.choices(["a", "b", "c", "7", *rare_words], [12, 3, 1, 1, 3])[0]
            for _ in range(6)
        ]
        return " ".join(tokens[: rng.choice([0, 1, 4, 6])])

    texts = ["\n".join(random_line() for _ in range(4)) for _ in range(200)]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                " ".join(random_words(rng, 20_000)),
                "a a a a\n" * 5000,
            ]
        )
    )
    cleaned_df = drop_template_lines(
        make_corpus(scattered, rows), settings, bucket_bytes
    )
    assert collect_tuples(cleaned_df, "doc_id", "text") == brute_force_line_dedup(
        rows, settings
    )


def test_variable_fields_become_wildcards_and_prose_is_preserved(spark):
    rng = random.Random(1)
    unique_lines = [" ".join(random_words(rng, 8)) for _ in range(6)]
    footer = "Last edited by {} on 2024-0{}-01 and never checked"
    texts = [
        f"{unique_lines[i]}\n\n{footer.format(name, i)}\n{i} {i}"
        for i, name in enumerate(random_words(rng, 6))
    ]
    rows = [*zip([0, 1, 2, 3, 3, None], texts), *[(9, "the same row")] * 9, (10, None)]
    cleaned_rows = drop_template_lines(make_corpus(spark, rows)).collect()
    template = f"Last edited by {WILDCARD} on {WILDCARD} and never checked"
    expected = [(f"{unique_lines[i]}\n\n{i} {i}", 4, 1, [template]) for i in range(6)]
    expected += [("the same row", 1, 0, [])] * 9 + [("", 0, 0, [])]
    assert sorted(row[1:] for row in cleaned_rows) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = collect_tuples(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    cleaned_rows = collect_tuples(
        queries.line_dedup(spark, small_dir), "doc_id", "text"
    )
    assert cleaned_rows == brute_force_line_dedup(rows, TemplateSettings()) != rows
