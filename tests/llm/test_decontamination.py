import re

import pytest

from tests.llm.support import (
    create_documents_df,
    generate_fuzz_texts,
    generate_random_words,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from tillcast.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_benchmark_windows,
)


def create_benchmark_df(spark, items):
    return add_conflicting_columns(create_df(spark, items, "item_id long, text string"))


def split_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows, items, window_size):
    item_ids_by_window = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_window.setdefault(
                words[start : start + window_size], set()
            ).add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for length in {len(window) for window in item_ids_by_window}:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_item_ids.update(item_ids)
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize("size, block_windows", [(10, 500_000), (4, 25)])
def test_contamination_matches_brute_force(spark, size, block_windows):
    fragments = ["a ", "A-", "b,", "É ", "é_", "c\n", "😀 ", "7 "]
    passage = prose(1, 14)
    items = [
        *enumerate(generate_fuzz_texts(fragments, 8, 5)),
        (10, passage),
        (9, passage),
        (9, passage),
        (None, "7 7"),
        (11, "É é"),
    ]
    items += [(12, "solo"), (13, None), (14, "?!"), (15, "a " * 12)]
    texts = [
        *generate_fuzz_texts(fragments, 200, 30),
        "SOLO",
        "solos",
        "a " * 9,
        "a " * 40,
        " ".join(passage.split()[:9]),
    ]
    rows = [
        *enumerate(texts),
        (500, f"{prose(2, 100_000)} {passage.replace(' ', '; ')}"),
        *make_edge_case_rows(passage),
    ]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        size,
        block_windows=block_windows,
    )
    assert_rows_equal(result_df, brute_force_contamination(rows, items, size))


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    # Synthetic input: every character up to U+017F, plus a few higher code points, between two letters.
    characters = [*map(chr, range(0x180)), "\u2003", "\u212a", "\ufffd", "😀"]
    rows = [
        *enumerate(f"A{character}b" for character in characters),
        *make_edge_case_rows("a b"),
    ]
    items = [(1, "a b"), (2, "akb"), (3, "aéb"), (4, None), (5, "")]
    assert_rows_equal(
        find_contamination(
            create_documents_df(spark, rows), create_benchmark_df(spark, items)
        ),
        brute_force_contamination(rows, items, 10),
    )


def test_word_regex_has_no_character_ranges(spark):
    query_execution = build_benchmark_windows(
        spark.range(1).selectExpr("id AS item_id", "string(id) AS text"), 10
    )._jdf.queryExecution()
    char_classes = re.findall(
        r"\[\^(.*?)]\+", query_execution.optimizedPlan().toString()
    )
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_lower_containment_threshold_matches_passages_with_one_word_replaced(spark):
    words = generate_random_words(5, 10)

    def replace_words(*positions):
        return " ".join(
            "other" if position in positions else word
            for position, word in enumerate(words)
        )

    documents_df = create_documents_df(
        spark,
        enumerate(
            [*map(replace_words, range(10)), replace_words(3, 6), replace_words(0, 9)]
        ),
    )
    result_df = find_contamination(
        documents_df,
        create_benchmark_df(spark, [(1, replace_words())]),
        containment=0.625,
    )
    assert [
        bool(hits) for _, hits in collect_sorted_rows(result_df, "doc_id", "hit_words")
    ] == [True] * 10 + [False, True]


def test_drop_contaminated_preserves_clean_rows(spark):
    passage = prose(1, 10)
    clean_rows = [(1, prose(2, 30)), *make_edge_case_rows("nothing of it")]
    documents_df = create_documents_df(
        spark, [*clean_rows, (2, f"see {passage}"), (None, passage)]
    )
    result_df = drop_contaminated(
        documents_df, create_benchmark_df(spark, [(1, passage)])
    )
    assert result_df.columns == documents_df.columns
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        create_documents_df(spark, clean_rows)
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert_rows_equal(
        find_contamination(
            create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
        ),
        [(1, 2, [], [])],
    )
