"""Tests for line deduplication against a brute-force pairwise reference."""

import pytest
from pyspark.sql import functions as F

from shopstream.llm import lines as lines_module
from shopstream.llm import queries
from shopstream.llm.edit_distance import bigram_sketch, edit_distance
from shopstream.llm.lines import LineRule, remove_repeated_lines
from tests.llm.texts import (
    TextGenerator,
    create_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
    split_words,
)


def is_within_edit_distance(left, right, max_edits):
    """Check that the edit distance is at most `max_edits` by recursively trying each edit at the first mismatch."""
    if left == right or abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[mismatch + a :], right[mismatch + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def expected_deduplicated_rows(rows, rule):
    seen, lines_by_length, results = set(), {}, {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        lines = [] if row[1] is None else row[1].split("\n")
        retained_lines = []
        for line in lines:
            is_eligible = len(line) >= rule.min_chars and bool(split_words(line))
            is_fuzzy_eligible = is_eligible and len(line) >= rule.min_near_chars
            lengths = (
                range(len(line) - rule.max_edits, len(line) + rule.max_edits + 1)
                if is_fuzzy_eligible
                else ()
            )
            candidates = (
                other for length in lengths for other in lines_by_length.get(length, ())
            )
            if not (
                is_eligible
                and line in seen
                or any(
                    is_within_edit_distance(line, other, rule.max_edits)
                    for other in candidates
                )
            ):
                retained_lines.append(line)
            seen.add(line)
            if is_fuzzy_eligible:
                lines_by_length.setdefault(len(line), set()).add(line)
        results[row] = (
            row[0],
            len(lines),
            len(lines) - len(retained_lines),
            None if row[1] is None else "\n".join(retained_lines),
        )
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_edit_distance_is_exact_up_to_limit_and_sketch_gives_lower_bound(spark, limit):
    generator = TextGenerator(limit)
    originals = [
        "".join(generator.choices("ab😀\r", k=generator.randrange(size)))
        for size in (3, 12, 150)
        for _ in range(700)
    ]
    pairs_df = create_df(
        spark,
        [
            (text, generator.mistyped(text, generator.randrange(9)))
            for text in originals
        ],
        "a string, b string",
    )
    a, b = F.col("a"), F.col("b")
    hamming_distance = F.bit_count(bigram_sketch(a).bitwiseXOR(bigram_sketch(b)))
    for actual, exact, differing_bits in pairs_df.select(
        edit_distance(a, b, limit), F.levenshtein(a, b), hamming_distance
    ).collect():
        assert actual == min(exact, limit + 1)
        assert differing_bits <= 4 * exact


@pytest.mark.parametrize(
    "rule", [LineRule(tile_lines=16), LineRule(3, 1, 4), LineRule(1, 5, 12)]
)
def test_matches_brute_force_on_typos_templates_and_edge_cases(spark, rule):
    generator = TextGenerator(13)
    originals = [
        "".join(generator.choices("abcdé ", k=size))
        for size in [*range(2, 100), 300, 3000]
    ]
    lines = [
        generator.mistyped(line, n_edits)
        for line in originals
        for n_edits in (0, 0, 1, 2, 2, 3, 4)
    ]
    lines += [
        f"This line was printed by the same template as number {generator.randrange(10**5)}"
        for _ in range(300)
    ]
    lines += ["", " " * 40, " " * 40]
    generator.shuffle(lines)
    rows = [
        *enumerate("\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)),
        *make_edge_case_rows(),
    ]
    result_df = remove_repeated_lines(create_df(spark, rows), rule)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_lines", "n_removed", "text"
    ) == expected_deduplicated_rows(rows, rule)


def test_keeps_repeated_short_footer_only_in_first_document(spark):
    generator = TextGenerator(15)
    bodies = [
        f"{generator.words(12)}\n \nPage {page_number}" for page_number in range(40)
    ]
    result_df = remove_repeated_lines(
        create_df(spark, enumerate(f"{body}\nBye.\n©" for body in bodies))
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == sort_rows(
        enumerate([f"{bodies[0]}\nBye.\n©", *bodies[1:]])
    )


@pytest.mark.parametrize("rule", [LineRule(tile_lines=3), LineRule(1, tile_lines=8)])
def test_splitting_skewed_buckets_misses_no_near_duplicates(spark, rule):
    generator = TextGenerator(14)
    original = generator.words(12)
    lines = [
        generator.mistyped(original, n_edits, "abcdefgh")
        for n_edits in (2, 3, 4)
        for _ in range(120)
    ]
    lines += [
        f"{original[:25]}{''.join(generator.choices('ab', k=n % 12))}{original[25:]}"
        for n in range(200)
    ]
    rows = list(enumerate(lines))
    result_df = remove_repeated_lines(create_df(spark, rows), rule)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_lines", "n_removed", "text"
    ) == expected_deduplicated_rows(rows, rule)


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = []
    original_verify = lines_module._verified

    def count_and_verify(entries_df, rule):
        comparison_counts.append(entries_df.agg(F.sum("crowd")).first()[0])
        return original_verify(entries_df, rule)

    monkeypatch.setattr(lines_module, "_verified", count_and_verify)
    code = F.substring(
        F.md5((F.col("id") % 29_990).cast("string")),
        1 + (F.col("id") / 29_990).cast("int"),
        16,
    )
    text = F.concat(
        F.lit("This page was made by the same template and has the code "), code
    )
    result_df = remove_repeated_lines(
        spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert collect_sorted_tuples(result_df.filter("n_removed > 0"), "doc_id") == [
        (doc_id,) for doc_id in range(29_990, 30_000)
    ]
    assert comparison_counts[0] < 20 * 30_000


def test_query_matches_brute_force_without_python_udfs(spark, small_dir, small_rows):
    result_df = queries.deduplicated_lines(spark, small_dir)
    assert collect_sorted_tuples(result_df) == expected_deduplicated_rows(
        small_rows, LineRule()
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
