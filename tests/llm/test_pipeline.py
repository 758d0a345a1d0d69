"""Test the pipeline end to end on synthetic cases, and every query on empty tables."""

import inspect

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ladlehouse.llm import queries
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    LABELS,
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    SYLLABLES,
    pack_uint32,
    documents,
    apply_random_edits,
    encode_with_reference_tokenizer,
    generate_prose,
)
from tests.support import make_arrow_table

QUERIES = [
    job
    for _, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
]


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    languages = list(SYLLABLES)
    clean = [
        (
            n,
            generate_prose(n, 150, languages[n % 3]),
            languages[n % 3] if n else None,
            "web",
        )
        for n in range(180)
    ]
    # Synthetic bad records: edge-case texts, a link farm, and one text with two conflicting language labels.
    low_quality = [
        (200 + n, text, "en", None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    low_quality += [(250, generate_prose("farm").replace(" ", " | "), "en", "web")]
    ambiguous_text = generate_prose("unclear").translate(
        str.maketrans("theronaidsg", "τηερωναιδσγ")
    )
    ambiguous = [(300, ambiguous_text, "xa", "web"), (301, ambiguous_text, "xb", "web")]
    duplicates = [
        clean[1],
        (400, clean[3][1].replace(" ", "  "), "en", "web"),
        (None, *clean[6][1:]),
    ]
    near_duplicates = [
        (500 + n, apply_random_edits(clean[9][1], n, 1), "en", "web") for n in range(70)
    ]

    df = documents(
        spark, [*clean, *low_quality, *ambiguous, *duplicates, *near_duplicates]
    )
    columns, (*filter_stages, (_, packing_stage)) = df.columns, corpus_pipeline.STAGES
    remaining_by_stage = [
        [*ambiguous, *duplicates, *near_duplicates],
        [*duplicates, *near_duplicates],
        near_duplicates,
        [],
    ]
    for (name, stage), remaining in zip(filter_stages, remaining_by_stage, strict=True):
        stage(spark, df, str(tmp_path)).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        assert df.columns == columns
        assert sorted((row[:4] for row in df.collect()), key=str) == sorted(
            [*clean, *remaining], key=str
        ), name
    packed_rows = sorted(
        (row.doc_id, row.ids)
        for row in packing_stage(spark, df, str(tmp_path)).collect()
    )
    assert packed_rows == [
        (
            row[0],
            pack_uint32(
                [*encode_with_reference_tokenizer("word_bpe_49k.json", row[1]), 1]
            ),
        )
        for row in clean
    ]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    schemas = {"documents": DOCUMENTS_SCHEMA, "pages": PAGES_SCHEMA, "labels": LABELS}
    for name, schema in schemas.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_quality_stage_uses_single_broadcast_join(spark, tmp_path, capsys):
    df = documents(
        spark, [(n, generate_prose(n), "en", f"site{n % 40}") for n in range(80)]
    )
    filtered_df = corpus_pipeline.quality_rules(spark, df, str(tmp_path))
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Join ") == plan.count("BroadcastHashJoin [group") == 1
    assert "hashpartitioning" not in plan
    assert filtered_df.count() == 80
