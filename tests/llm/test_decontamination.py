"""Tests for decontamination using synthetic benchmark questions."""

from tests.llm.support import make_documents_df, text_of
from tests.support import logged_events, collect_sorted_rows
from weirstone.llm.decontamination import drop_contaminated, flag_contaminated
from weirstone.workspace import literal_frame

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market and buys {m} apples for {b}. On the way home {pronoun} drops some, so {c} "
    "gets only three. How many apples did {d} drop along the {unit2} of road?"
)
ORIGINAL_PARAMS = dict(
    a="Tom",
    n="5",
    unit="miles",
    m="12",
    b="Ann",
    pronoun="he",
    c="Ann",
    d="Tom",
    unit2="miles",
)
CHANGED_PARAMS = dict(
    a="Émilie",
    n="2.5",
    unit="km",
    m="1,000",
    b="Raj",
    pronoun="she",
    c="Raj",
    d="Émilie",
    unit2="km",
)
QUESTION = QUESTION_TEMPLATE.format(**ORIGINAL_PARAMS)
PASSAGE = text_of("item", 60)
SHORT = "Which große planet has rings?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, SHORT),
    (4, None),
    (5, ""),
    (6, "Yes or no"),
]
BENCHMARK_ITEMS += [(None, text_of("x", 20)), (7, "太阳系中哪一颗行星的卫星数量最多？")]


def make_benchmark_df(spark, items):
    return literal_frame(spark, items, "item_id bigint, text string")


def test_flags_only_copies_and_consistent_variants(spark):
    words = PASSAGE.split()
    cases = [
        (QUESTION, [1], False),
        (QUESTION.upper().replace(" ", " \n\xa0“"), [1], False),
        (QUESTION_TEMPLATE.format(**CHANGED_PARAMS), [1], True),
        (f"İ {QUESTION_TEMPLATE.format(**CHANGED_PARAMS)}", [1], True),
        (
            QUESTION_TEMPLATE.format(
                **ORIGINAL_PARAMS | {"n": "7", "m": "nine"}
            ).lower(),
            [1],
            True,
        ),
        (QUESTION_TEMPLATE.format(**CHANGED_PARAMS | {"d": "Olga"}), [], False),
        (
            QUESTION_TEMPLATE.format(**CHANGED_PARAMS | {"b": "Émilie", "c": "Émilie"}),
            [],
            False,
        ),
        (QUESTION_TEMPLATE.format(**CHANGED_PARAMS | {"unit2": "hours"}), [], False),
        (" ".join(words[20:33]), [2], False),
        (" ".join(words[20:32]), [], False),
        (" ".join(words[:10] + ["inserted"] + words[10:20]), [2], False),
        (f"{text_of(8, 100_000)} {PASSAGE} {SHORT.upper()}", [2, 3], False),
        ("yes or no", [], False),
        ("请问太阳系中哪一颗行星的卫星数量最多呢", [7], False),
    ]
    texts = [
        f"{text_of(n, 30)}. {text} {text_of(-n, 30)}"
        for n, (text, _, _) in enumerate(cases)
    ]
    flags = flag_contaminated(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert collect_sorted_rows(flags) == [
        (n, bool(ids), ids, is_variant) for n, (_, ids, is_variant) in enumerate(cases)
    ]


def test_keeps_clean_rows_with_null_or_duplicate_ids(spark):
    fragments = " ".join(PASSAGE.split()[:7]), " ".join(PASSAGE.split()[7:14])
    clean_rows = [
        (None, None),
        (None, "fine"),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, fragments[0]),
        (4, fragments[1]),
    ]
    documents = make_documents_df(
        spark,
        [
            (None, PASSAGE),
            (2, QUESTION),
            (2, QUESTION),
            (5, text_of("x", 20)),
            *clean_rows,
        ],
    )
    decontaminated = drop_contaminated(
        documents, make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert (
        decontaminated.columns,
        collect_sorted_rows(decontaminated, "doc_id", "text"),
    ) == (documents.columns, clean_rows)


def test_boilerplate_counts_towards_overlap_without_generating_candidate_pairs(spark):
    boilerplate, n_items = text_of("stock", 10), 200
    items = [(n, f"{boilerplate} {text_of(n, 30)}") for n in range(n_items)]
    texts = [
        f"{text_of(-n, 5)} {boilerplate} {text_of(('clean', n), 5)}"
        for n in range(n_items)
    ]
    texts += [
        f"{boilerplate} {text_of(7, 3)}",
        f"{boilerplate} {text_of(8, 2)}",
        f"{text_of(9, 8)} apart {boilerplate}",
    ]
    with logged_events(spark) as events:
        flags = collect_sorted_rows(
            flag_contaminated(
                make_documents_df(spark, enumerate(texts)),
                make_benchmark_df(spark, items),
            )
        )
    assert [
        (doc_id, ids) for doc_id, is_contaminated, ids, _ in flags if is_contaminated
    ] == [(n_items, [7]), (n_items + 2, [9])]
    shuffle_metrics = [
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    assert (
        sum(metrics["Shuffle Records Written"] for metrics in shuffle_metrics)
        < n_items * n_items / 2
    )


def test_long_boilerplate_matches_all_items_containing_it(spark):
    boilerplate = text_of("stock", 13)
    items = [(n, f"{boilerplate} {text_of(n, 30)}") for n in range(40)]
    flags = flag_contaminated(
        make_documents_df(spark, [(1, boilerplate)]), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(flags, "item_ids") == [(list(range(40)),)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert collect_sorted_rows(
        flag_contaminated(
            make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
        )
    ) == [(1, False, [], False)]
